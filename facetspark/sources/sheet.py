"""The shop's product spreadsheet export (CSV) reshaped into the feed shapes.

The sheet has one row per product or variation: core columns, attribute
groups ('Attribute N name' / 'value(s)'), and 'Meta: <key>' columns. The
rules (the sheet has no official reader):

* ``Type`` is lower-cased; a row's id is ``ID``, or a positive hash of its SKU
  when ``ID`` is empty; its slug is the slugified SKU;
* the sale price wins over the regular price;
* ``Categories`` holds comma-separated paths ``A > B > C``; every path prefix
  becomes a category (id hashed from the prefix, parent the shorter prefix)
  and the product links the last one;
* ``Tags`` and the last part of each ``Collections`` path become tags;
* a variation names its parent by SKU in ``Parent``;
* ``Published`` filters rows only when asked to.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.functions import slugify, utrim
from facetspark.schemas import PRODUCT_FEED, VARIATION_FEED

META_PREFIX = "Meta: "
POSITIVE = 0x7FFFFFFFFFFFFFFF


class SheetFeeds(NamedTuple):
    products: DataFrame
    categories: DataFrame
    variations: DataFrame


def read_product_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The sheet as strings, one column per header cell; quoted cells may span lines."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(path)
    )


def _hash_id(c: Column) -> Column:
    return F.xxhash64(c).bitwiseAND(F.lit(POSITIVE))


def _split(c: Column, sep: str = ",") -> Column:
    parts = F.transform(F.split(F.coalesce(c, F.lit("")), sep), lambda p: utrim(p))
    return F.filter(parts, lambda p: p != "")


def _json_text(c: Column) -> Column:
    """A text cell as raw JSON string text, quotes and escapes included."""
    quoted = F.to_json(F.array(c))
    return F.regexp_replace(F.regexp_replace(quoted, r"^\[", ""), r"\]$", "")


def _term(name: Column, term_id: Column | None = None) -> Column:
    return F.struct(
        (term_id if term_id is not None else F.lit(0).cast("long")).alias("id"),
        name.alias("name"),
        slugify(name).alias("slug"),
    )


def sheet_to_feeds(sheet: DataFrame, published_only: bool = False) -> SheetFeeds:
    """Product, category and variation feeds from the sheet's rows."""
    cols = set(sheet.columns)
    numbers = sorted({int(m[1]) for c in cols if (m := re.fullmatch(r"Attribute ([1-9][0-9]*) name", c))})
    meta_cols = [c for c in sheet.columns if c.startswith(META_PREFIX)]
    rows = sheet.withColumn("_order", F.monotonically_increasing_id())
    if published_only:
        rows = rows.where(utrim("Published") == "1")
    rows = rows.select(
        "*",
        F.lower(utrim("Type")).alias("_type"),
        F.when(F.coalesce(utrim("ID"), F.lit("")) != "", utrim("ID").cast("long")).otherwise(_hash_id(F.col("SKU"))).alias("_id"),
        F.transform(_split(F.col("Categories")), lambda p: _split(p, ">")).alias("_paths"),
    )

    # Categories: one per path prefix; the id hashes the prefix path.
    prefixes = rows.select(F.explode("_paths").alias("path")).select(
        F.explode(F.transform(F.sequence(F.lit(1), F.size("path")), lambda n: F.slice("path", 1, n))).alias("prefix")
    ).distinct()
    categories = prefixes.select(
        _hash_id(F.array_join("prefix", " > ")).alias("id"),
        F.element_at("prefix", -1).alias("name"),
        slugify(F.array_join("prefix", " ")).alias("slug"),
        F.when(F.size("prefix") > 1, _hash_id(F.array_join(F.slice("prefix", 1, F.size("prefix") - 1), " > ")))
        .otherwise(F.lit(0).cast("long"))
        .alias("parent"),
    )

    def attributes(option_of) -> Column:
        groups = []
        for n in numbers:
            name_col, value_col = f"Attribute {n} name", f"Attribute {n} value(s)"
            if value_col in cols:
                groups.append(option_of(utrim(name_col), _split(F.col(f"`{value_col}`"))))
        return F.filter(F.array(*groups), lambda a: a.isNotNull()) if groups else F.array()

    product_attrs = attributes(
        lambda name, values: F.when(
            F.coalesce(name, F.lit("")) != "",
            F.struct(F.lit(0).cast("long").alias("id"), name.alias("name"), F.lit("").alias("slug"), values.alias("options")),
        )
    )
    meta = F.filter(
        F.array(*[F.struct(F.lit(c[len(META_PREFIX):]).alias("key"), F.when(utrim(F.col(f"`{c}`")) != "", _json_text(F.col(f"`{c}`"))).alias("value")) for c in meta_cols]),
        lambda m: m["value"].isNotNull(),
    )
    price = F.when(F.coalesce(utrim("Sale price"), F.lit("")) != "", F.col("`Sale price`")).otherwise(F.col("`Regular price`"))
    stock = F.when(utrim("In stock?") == "1", F.lit("instock")).otherwise(F.lit("outofstock"))
    images = F.transform(_split(F.col("Images")), lambda u: F.struct(u.alias("src")))
    tags = F.concat(
        F.transform(_split(F.col("Tags")), lambda t: _term(t)),
        F.transform(_split(F.col("Collections")), lambda p: _term(F.try_element_at(_split(p, ">"), F.lit(-1)))),
    )
    links = F.transform(
        F.filter("_paths", lambda p: F.size(p) > 0),
        lambda p: _term(F.element_at(p, -1), _hash_id(F.array_join(p, " > "))),
    )
    products = rows.where(F.col("_type") != "variation").select(
        F.col("_id").alias("id"),
        F.col("Name").alias("name"),
        slugify(F.col("SKU")).alias("slug"),
        F.col("SKU").alias("sku"),
        F.col("_type").alias("type"),
        price.alias("price"),
        F.col("Description").alias("description"),
        F.lit("").alias("short_description"),
        stock.alias("stock_status"),
        F.lit(0).cast("long").alias("parent_id"),
        links.alias("categories"),
        tags.alias("tags"),
        F.transform(_split(F.col("Brands")), lambda b: _term(b)).alias("brands"),
        images.alias("images"),
        product_attrs.alias("attributes"),
        meta.alias("meta_data"),
        F.lit("publish").alias("status"),
        F.col("_order").alias("feed_pos"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
    )

    parents = rows.select(F.col("SKU").alias("_parent_sku"), F.col("_id").alias("_parent_id"))
    variation_attrs = attributes(
        lambda name, values: F.when(
            (F.coalesce(name, F.lit("")) != "") & (F.size(values) > 0),
            F.struct(name.alias("name"), F.lit("").alias("slug"), F.try_element_at(values, F.lit(1)).alias("option")),
        )
    )
    variations = (
        rows.where(F.col("_type") == "variation")
        .join(parents, F.col("Parent") == F.col("_parent_sku"))
        .select(
            F.col("_id").alias("id"),
            F.col("SKU").alias("sku"),
            price.alias("price"),
            stock.alias("stock_status"),
            F.struct(F.coalesce(F.try_element_at(images, F.lit(1))["src"], F.lit("")).alias("src")).alias("image"),
            variation_attrs.alias("attributes"),
            F.col("_parent_id").alias("parent_id"),
            F.lit(None).cast("timestamp").alias("fetched_at"),
        )
    )
    return SheetFeeds(
        products.select(*[F.col(f.name).cast(f.dataType) for f in PRODUCT_FEED.fields]),
        categories,
        variations.select(*[F.col(f.name).cast(f.dataType) for f in VARIATION_FEED.fields]),
    )
