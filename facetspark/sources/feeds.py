"""Shop feeds: products, variations and categories as the import receives them.

The feeds are read with declared schemas, from Parquet (a landed feed) or
JSON (raw REST pages). Feed order matters to the import; every product record
carries ``feed_pos``, which grows with delivery order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.schemas import CATEGORY_FEED, PRODUCT_FEED, VARIATION_FEED

_TEXT_FIELDS = ("name", "slug", "sku", "type", "price", "description", "short_description", "stock_status")


def read_feed(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a feed with its declared schema; ``fmt`` is 'parquet' or 'json'."""
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.option("multiLine", True).json(path)
    return reader.format(fmt).load(path)


def published(feed: DataFrame) -> DataFrame:
    """Records whose status is exactly 'publish'."""
    return feed.where(F.col("status") == "publish")


def _blank(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def _or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.array().cast(PRODUCT_FEED[name].dataType))


def _terms(name: str) -> Column:
    return F.transform(
        _or_empty(name),
        lambda t: F.struct(t["id"].alias("id"), _blank(t["name"]).alias("name"), _blank(t["slug"]).alias("slug")),
    ).alias(name)


def read_product_feed(feed: DataFrame) -> DataFrame:
    """Published records with missing values filled: '' for text, 0 for parent, [] for lists.

    Inside lists, null names, slugs, keys and options become ''. An image's
    ``src`` and a custom field's value stay null when they are absent. Repeats are all kept.
    """
    return published(feed).select(
        "id",
        *[_blank(F.col(c)).alias(c) for c in _TEXT_FIELDS[:8]],
        F.coalesce("parent_id", F.lit(0)).cast("long").alias("parent_id"),
        _terms("categories"),
        _terms("tags"),
        _terms("brands"),
        F.transform(_or_empty("images"), lambda i: F.struct(i["src"].alias("src"))).alias("images"),
        F.transform(
            _or_empty("attributes"),
            lambda a: F.struct(
                a["id"].alias("id"),
                _blank(a["name"]).alias("name"),
                _blank(a["slug"]).alias("slug"),
                F.transform(F.coalesce(a["options"], F.array().cast("array<string>")), lambda o: _blank(o)).alias("options"),
            ),
        ).alias("attributes"),
        F.transform(
            _or_empty("meta_data"),
            lambda m: F.struct(_blank(m["key"]).alias("key"), m["value"].alias("value")),
        ).alias("meta_data"),
        "feed_pos",
        "fetched_at",
    ).select(
        "id", "name", "slug", "sku", "type", "price", "description", "short_description", "stock_status",
        "parent_id", "categories", "tags", "brands", "images", "attributes", "meta_data", "feed_pos", "fetched_at",
    )


def latest_records(feed: DataFrame) -> DataFrame:
    """The last delivered published record of every product id (largest feed_pos).

    ``max_by`` combines map-side, so an id sent many times never forms one big
    group; copies of a record share their feed_pos and are one record.
    """
    cols = [c for c in feed.columns if c != "id"]
    return (
        published(feed)
        .groupBy("id")
        .agg(F.max_by(F.struct(*cols), F.col("feed_pos")).alias("r"))
        .select("id", *[F.col("r")[c].alias(c) for c in cols])
    )


def latest_feed_records(feed: DataFrame) -> DataFrame:
    """(id, feed_pos) of the record that wins for each product id."""
    return published(feed).groupBy("id").agg(F.max("feed_pos").alias("feed_pos"))


def cap_feed(feed: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` published records by feed_pos (the importer's test mode).

    A bounded top-k: each partition keeps its first n rows before the merge.
    """
    return published(feed).orderBy("feed_pos").limit(n).select("id", "feed_pos")


def read_category_feed(categories: DataFrame) -> DataFrame:
    """One row per category id; a category listed on two pages is one row."""
    return categories.dropDuplicates(["id"]).select("id", "name", "slug", "parent")


def read_variation_feed(variations: DataFrame, feed: DataFrame) -> DataFrame:
    """Variation rows whose parent's latest published record is 'variable'.

    Rows naming other parents are left out; a parent without variations (a
    failed fetch) simply gives no rows.
    """
    types = feed.select("id", "status", "type", "feed_pos")
    parents = latest_records(types).where(F.col("type") == "variable").select(F.col("id").alias("parent_id"))
    return variations.join(parents, "parent_id", "left_semi").select(*[f.name for f in VARIATION_FEED.fields])


def read_product_feed_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_feed(spark, path, PRODUCT_FEED, fmt)


def read_category_feed_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_category_feed(read_feed(spark, path, CATEGORY_FEED, fmt))


def read_variation_feed_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_feed(spark, path, VARIATION_FEED, fmt)
