"""Product records: cards, terms, custom fields and variations per product.

Each child list is aggregated per product first and joined once, so a
product's row never multiplies with its numbers of terms, fields and
variations. All aggregates are keyed by product id, so the joins that follow
reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from facetspark.functions import fold, fold_text, pretty_label
from facetspark.operators.search import card_columns, top_level
from facetspark.schemas import PRICE

COLLECTION = StructType([StructField("id", LongType()), StructField("name", StringType()), StructField("slug", StringType())])
CATEGORY = StructType(COLLECTION.fields + [StructField("parent_id", LongType())])
TERM_ENTRY = StructType(COLLECTION.fields + [StructField("count", LongType())])
TERMS_BY_TYPE = MapType(StringType(), ArrayType(TERM_ENTRY))
META_ENTRY = StructType([StructField("key", StringType()), StructField("value", StringType())])
VARIATION = StructType(
    [
        StructField("id", LongType()),
        StructField("sku", StringType()),
        StructField("title", StringType()),
        StructField("slug", StringType()),
        StructField("price", PRICE),
        StructField("image_url", StringType()),
        StructField("stock_status", StringType()),
    ]
)


def _empty(dtype) -> Column:
    return F.array().cast(ArrayType(dtype))


def _linked(terms: DataFrame, links: DataFrame, term_type: str | None = None) -> DataFrame:
    """Links joined to the existing terms they point at (optionally one type)."""
    t = terms if term_type is None else terms.where(F.col("type") == term_type)
    t = t.select(
        F.col("id").alias("taxonomy_id"),
        "name",
        "slug",
        "type",
        F.col("parent_id").alias("term_parent_id"),
        F.col("count").alias("term_count"),
    )
    return links.select("product_id", "taxonomy_id").join(t, "taxonomy_id")


def _attach(top: DataFrame, per_product: DataFrame, column: str, empty: Column) -> DataFrame:
    joined = top.join(per_product, top["id"] == per_product["product_id"], "left")
    return joined.select(top["id"], F.coalesce(per_product[column], empty).alias(column))


def attach_collections(products: DataFrame, terms: DataFrame, links: DataFrame) -> DataFrame:
    """Each top-level product's collection terms in id order."""
    per = _linked(terms, links, "collection").groupBy("product_id").agg(
        F.sort_array(F.collect_set(F.struct(F.col("taxonomy_id").alias("id"), "name", "slug"))).alias("collections")
    )
    return _attach(top_level(products), per, "collections", _empty(COLLECTION))


def attach_categories(products: DataFrame, terms: DataFrame, links: DataFrame) -> DataFrame:
    """Each top-level product's categories: roots first, then by id."""
    per = _linked(terms, links, "category").groupBy("product_id").agg(
        F.sort_array(
            F.collect_set(
                F.struct(
                    F.col("term_parent_id").isNotNull().alias("is_child"),
                    F.col("taxonomy_id").alias("id"),
                    "name",
                    "slug",
                    F.col("term_parent_id").alias("parent_id"),
                )
            )
        ).alias("sorted")
    )
    per = per.select(
        "product_id",
        F.transform("sorted", lambda c: F.struct(c["id"].alias("id"), c["name"].alias("name"), c["slug"].alias("slug"), c["parent_id"].alias("parent_id"))).alias("categories"),
    )
    return _attach(top_level(products), per, "categories", _empty(CATEGORY))


def primary_category(products: DataFrame, terms: DataFrame, links: DataFrame) -> DataFrame:
    """The highest-id non-root linked category, else the highest-id root."""
    per = _linked(terms, links, "category").groupBy("product_id").agg(
        F.max_by(
            F.struct(F.col("taxonomy_id").alias("id"), "name"),
            F.struct(F.col("term_parent_id").isNotNull(), F.col("taxonomy_id")),
        ).alias("c")
    )
    top = top_level(products)
    j = top.join(per, top["id"] == per["product_id"], "left")
    return j.select(top["id"], F.col("c.id").alias("category_id"), F.col("c.name").alias("category_name"))


def last_collection(products: DataFrame, terms: DataFrame, links: DataFrame) -> DataFrame:
    """The linked collection term with the highest id, or nulls."""
    per = _linked(terms, links, "collection").groupBy("product_id").agg(
        F.max_by(F.struct(F.col("taxonomy_id").alias("id"), "name"), F.col("taxonomy_id")).alias("c")
    )
    top = top_level(products)
    j = top.join(per, top["id"] == per["product_id"], "left")
    return j.select(top["id"], F.col("c.id").alias("collection_id"), F.col("c.name").alias("collection_name"))


def terms_by_type(terms: DataFrame, links: DataFrame) -> DataFrame:
    """(product_id, terms): map type -> linked terms ordered by folded name, then id."""
    keyed = terms.withColumn("name_key", fold("name"))
    linked = links.select("product_id", "taxonomy_id").join(
        keyed.select(F.col("id").alias("taxonomy_id"), "name", "slug", "type", "count", "name_key"), "taxonomy_id"
    )
    grouped = linked.groupBy("product_id").agg(
        F.sort_array(
            F.collect_set(F.struct("type", "name_key", F.col("taxonomy_id").alias("id"), "name", "slug", "count"))
        ).alias("all")
    )
    types = F.array_distinct(F.transform("all", lambda x: x["type"]))
    lists = F.transform(
        types,
        lambda ty: F.transform(
            F.filter("all", lambda x: x["type"] == ty),
            lambda x: F.struct(x["id"].alias("id"), x["name"].alias("name"), x["slug"].alias("slug"), x["count"].alias("count")),
        ),
    )
    return grouped.select("product_id", F.map_from_arrays(types, lists).alias("terms"))


def _empty_terms_map() -> Column:
    return F.map_from_arrays(_empty(StringType()), F.array().cast(ArrayType(ArrayType(TERM_ENTRY)))).cast(TERMS_BY_TYPE)


def attach_terms_by_type(products: DataFrame, terms: DataFrame, links: DataFrame) -> DataFrame:
    return _attach(top_level(products), terms_by_type(terms, links), "terms", _empty_terms_map())


def meta_lists(meta: DataFrame) -> DataFrame:
    """(product_id, meta): custom fields by key (code point order), ties by pos."""
    return meta.groupBy("product_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("meta_key", "pos", F.coalesce("meta_value", F.lit("")).alias("v")))),
            lambda m: F.struct(m["meta_key"].alias("key"), m["v"].alias("value")),
        ).alias("meta")
    )


def attach_meta(products: DataFrame, meta: DataFrame) -> DataFrame:
    return _attach(top_level(products), meta_lists(meta), "meta", _empty(META_ENTRY))


def variation_lists(products: DataFrame) -> DataFrame:
    """(product_id, variations): child rows ordered by folded title, then id."""
    children = products.where(F.col("parent_id").isNotNull())
    return children.groupBy(F.col("parent_id").alias("product_id")).agg(
        F.transform(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        fold("title").alias("k"),
                        F.col("id"),
                        F.coalesce("sku", F.lit("")).alias("sku"),
                        "title",
                        "slug",
                        "price",
                        F.coalesce("image_url", F.lit("")).alias("image_url"),
                        "stock_status",
                    )
                )
            ),
            lambda v: F.struct(*[v[f.name].alias(f.name) for f in VARIATION.fields]),
        ).alias("variations")
    )


def attach_variations(products: DataFrame) -> DataFrame:
    return _attach(top_level(products), variation_lists(products), "variations", _empty(VARIATION))


def lookup_by_slug(products: DataFrame, slugs: Iterable[str] | DataFrame) -> DataFrame:
    """Top-level products whose folded slug equals a given folded slug.

    ``slugs`` is a list of slugs or a DataFrame with a ``slug`` column; only its
    distinct values are folded.
    """
    top = top_level(products).select("id", "slug").withColumn("slug_key", fold("slug"))
    if isinstance(slugs, DataFrame):
        keys = slugs.select("slug").where(F.col("slug").isNotNull()).distinct().select(fold("slug").alias("slug_key")).distinct()
        return top.join(keys, "slug_key", "left_semi").select("id", "slug")
    wanted = sorted({fold_text(s) for s in slugs if s is not None})
    return top.where(F.col("slug_key").isin(*wanted)).select("id", "slug")


def product_summary(products: DataFrame, terms: DataFrame, links: DataFrame, slugs) -> DataFrame:
    """Cards of the products found by slug, with collections in name order."""
    found = lookup_by_slug(products, slugs).select("id")
    cards = top_level(products).join(found, "id", "left_semi").select(*card_columns())
    per = terms_by_type(terms.where(F.col("type") == "collection"), links).select(
        "product_id", F.transform(F.col("terms")["collection"], lambda t: t["name"]).alias("collections")
    )
    j = cards.join(per, cards["id"] == per["product_id"], "left")
    return j.select(*[cards[c] for c in cards.columns], F.coalesce(per["collections"], _empty(StringType())).alias("collections"))


def product_detail(products: DataFrame, terms: DataFrame, links: DataFrame, meta: DataFrame, slugs=None) -> DataFrame:
    """Full nested records: core fields, terms by type, collections, fields, variations.

    Without ``slugs`` every top-level product is built.
    """
    top = top_level(products)
    if slugs is not None:
        top = top.join(lookup_by_slug(products, slugs).select("id"), "id", "left_semi")
    core = top.select(
        "id",
        F.coalesce("sku", F.lit("")).alias("sku"),
        "title",
        "slug",
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("short_description", F.lit("")).alias("short_description"),
        "price",
        F.coalesce("image_url", F.lit("")).alias("image_url"),
        "stock_status",
        "product_type",
    )
    t = terms_by_type(terms, links).withColumnRenamed("product_id", "t_id")
    m = meta_lists(meta).withColumnRenamed("product_id", "m_id")
    v = variation_lists(products).withColumnRenamed("product_id", "v_id")
    j = (
        core.join(t, core["id"] == t["t_id"], "left")
        .join(m, core["id"] == m["m_id"], "left")
        .join(v, core["id"] == v["v_id"], "left")
    )
    terms_col = F.coalesce(F.col("terms"), _empty_terms_map())
    return j.select(
        *[core[c] for c in core.columns],
        terms_col.alias("terms"),
        F.coalesce(F.transform(F.col("terms")["collection"], lambda x: x["name"]), _empty(StringType())).alias("collections"),
        F.coalesce(F.col("meta"), _empty(META_ENTRY)).alias("meta"),
        F.coalesce(F.col("variations"), _empty(VARIATION)).alias("variations"),
    )


def price_label(price: Column) -> Column:
    """'Price on request' for 0 or less, else '$' and exactly two decimals."""
    return F.when(price <= 0, F.lit("Price on request")).otherwise(F.concat(F.lit("$"), price.cast("decimal(38,2)").cast("string")))


def present_products(products: DataFrame, terms: DataFrame, links: DataFrame) -> DataFrame:
    """Display fields for a whole catalog: price label, stock flag, type labels, variation count."""
    top = top_level(products)
    types = (
        _linked(terms, links)
        .groupBy("product_id")
        .agg(F.sort_array(F.collect_set("type")).alias("types"))
        .select("product_id", F.transform("types", pretty_label).alias("type_labels"))
        .withColumnRenamed("product_id", "t_id")
    )
    counts = (
        products.where(F.col("parent_id").isNotNull())
        .groupBy(F.col("parent_id").alias("c_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    j = top.join(types, top["id"] == types["t_id"], "left").join(counts, top["id"] == counts["c_id"], "left")
    return j.select(
        top["id"],
        price_label(top["price"]).alias("price_label"),
        (top["stock_status"] == "in_stock").alias("in_stock"),
        F.coalesce("type_labels", _empty(StringType())).alias("type_labels"),
        F.coalesce("n", F.lit(0)).cast("long").alias("variation_count"),
    )
