"""Ingest: from feed records to product rows, terms, links and custom fields.

Order-dependent steps of the import (the first occurrence of a term gives its
name, the latest record of a product wins, new term ids follow first-seen
order) are expressed with ``min_by``/``max_by`` aggregates keyed on feed
positions and with distributed positions, never with a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from facetspark.functions import (
    clean,
    first_image,
    fold,
    meta_value_text,
    parent_or_null,
    price_is_parsable,
    price_value,
    product_type,
    slugify,
    stock_status,
)
from facetspark.functions.values import PRICE_LIMIT
from facetspark.operators.ordering import with_positions
from facetspark.schemas import PRICE
from facetspark.sources.feeds import latest_records, published

# The first id given to a term the shop sends without one.
FIRST_NEW_TERM_ID = 10_000_000_001

# Custom-field keys the import never stores (besides empty and '_' keys).
DENIED_META_KEYS = ("rank_math_internal_links_processed",)

# Attribute types that mean the shop's collections.
COLLECTION_TYPES = ("collection", "collections", "pa_collection", "pa_collections")

# Column length limits of the stored products table.
MAX_TITLE, MAX_SLUG, MAX_SKU, MAX_IMAGE_URL = 255, 255, 100, 512

_OCCURRENCE = StructType(
    [
        StructField("type", StringType()),
        StructField("slug", StringType()),
        StructField("raw_name", StringType()),
        StructField("id", LongType()),
    ]
)


def attribute_type(slug: Column, name: Column) -> Column:
    """Term type of an attribute's options.

    The attribute slug lower-cased, or 'pa_' + slugify(name) when the slug is
    empty; the collection spellings all become 'collection'.
    """
    raw = F.when(F.coalesce(slug, F.lit("")) != "", F.lower(slug)).otherwise(F.concat(F.lit("pa_"), slugify(F.coalesce(name, F.lit("")))))
    return F.when(raw.isin(*COLLECTION_TYPES), F.lit("collection")).otherwise(raw)


def _occurrences(list_name: str, term_type: str) -> Column:
    return F.transform(
        F.coalesce(F.col(list_name), F.array().cast(ArrayType(StructType([StructField("id", LongType()), StructField("name", StringType()), StructField("slug", StringType())])))),
        lambda t: F.struct(
            F.lit(term_type).alias("type"), t["slug"].alias("slug"), t["name"].alias("raw_name"), t["id"].alias("id")
        ),
    )


def _option_occurrences() -> Column:
    attrs = F.coalesce(F.col("attributes"), F.array().cast("array<struct<id:bigint,name:string,slug:string,options:array<string>>>"))
    return F.flatten(
        F.transform(
            attrs,
            lambda a: F.transform(
                F.coalesce(a["options"], F.array().cast("array<string>")),
                lambda o: F.struct(
                    attribute_type(a["slug"], a["name"]).alias("type"),
                    slugify(F.coalesce(o, F.lit(""))).alias("slug"),
                    o.alias("raw_name"),
                    F.lit(0).cast("long").alias("id"),
                ),
            ),
        )
    )


def extract_terms(feed: DataFrame) -> DataFrame:
    """One row per record and term occurrence, numbered from 1 per record.

    Order: categories, tags (as 'collection'), brands, then attribute options.
    Occurrences with an empty slug are skipped. Published records only; copies
    of a record (same feed_pos) count once.
    """
    records = published(feed).dropDuplicates(["feed_pos"])
    occ = F.concat(
        _occurrences("categories", "category"),
        _occurrences("tags", "collection"),
        _occurrences("brands", "brand"),
        _option_occurrences(),
    )
    kept = F.filter(occ, lambda o: F.coalesce(o["slug"], F.lit("")) != "")
    exploded = records.select(F.col("feed_pos"), F.col("id").alias("product_id"), F.posexplode(kept).alias("pos", "o"))
    return exploded.select(
        "feed_pos",
        "product_id",
        (F.col("pos") + 1).cast("int").alias("term_pos"),
        F.col("o.type").alias("type"),
        F.col("o.slug").alias("slug"),
        clean(F.coalesce(F.col("o.raw_name"), F.lit(""))).alias("name"),
        F.when(F.col("o.id") != 0, F.col("o.id")).alias("source_id"),
    )


def latest_terms(feed: DataFrame) -> DataFrame:
    """Term occurrences of each product's latest record only."""
    winners = latest_records(feed).select(F.col("id").alias("product_id"), "feed_pos")
    return extract_terms(feed).join(winners, ["product_id", "feed_pos"], "left_semi")


def dedupe_terms(occurrences: DataFrame) -> DataFrame:
    """One term per (type, slug); the first occurrence gives name and source id."""
    first = F.min_by(F.struct("name", "source_id", "feed_pos"), F.struct("feed_pos", "term_pos"))
    return (
        occurrences.groupBy("type", "slug")
        .agg(first.alias("f"))
        .select("type", "slug", "f.name", "f.source_id", F.col("f.feed_pos").alias("first_pos"))
    )


def stored_term_keys(terms: DataFrame) -> DataFrame:
    """(type, slug_key, stored_id): stored terms by type and folded slug."""
    return terms.groupBy("type", fold("slug").alias("slug_key")).agg(F.min("id").alias("stored_id"))


def assign_term_ids(deduped: DataFrame, terms: DataFrame) -> DataFrame:
    """(type, slug, id) for every feed term.

    A term stored under the same type and folded slug keeps the stored id;
    otherwise a source id is used; the rest are numbered consecutively above
    every stored id (and at least from 10,000,000,001) in first-seen order.
    """
    keyed = deduped.withColumn("slug_key", fold("slug")).join(stored_term_keys(terms), ["type", "slug_key"], "left")
    known = keyed.where(F.col("stored_id").isNotNull() | F.col("source_id").isNotNull()).select(
        "type", "slug", F.coalesce("stored_id", "source_id").alias("id")
    )
    fresh = keyed.where(F.col("stored_id").isNull() & F.col("source_id").isNull()).select("type", "slug", "first_pos")
    base = F.greatest(terms.agg(F.max("id") + 1).scalar(), F.lit(FIRST_NEW_TERM_ID))
    numbered = with_positions(fresh, [F.col("first_pos").asc(), F.col("slug").asc(), F.col("type").asc()], "n")
    return known.unionByName(numbered.select("type", "slug", (base + F.col("n") - 1).cast("long").alias("id")))


def resolve_term_ids(occurrences: DataFrame, terms: DataFrame) -> DataFrame:
    """(product_id, term_pos, taxonomy_id) for occurrences that match a stored term."""
    keyed = occurrences.withColumn("slug_key", fold("slug"))
    return keyed.join(stored_term_keys(terms), ["type", "slug_key"]).select(
        "product_id", "term_pos", F.col("stored_id").alias("taxonomy_id")
    )


def dedupe_links(resolved: DataFrame) -> DataFrame:
    """Distinct product-term pairs."""
    return resolved.select("product_id", "taxonomy_id").distinct()


def extract_meta(latest: DataFrame) -> DataFrame:
    """Kept custom fields of the latest records, numbered in list order before dropping."""
    entries = latest.select(F.col("id").alias("product_id"), F.posexplode("meta_data").alias("pos", "m"))
    text = clean(meta_value_text(F.col("m.value")))
    key = F.col("m.key")
    rows = entries.select("product_id", F.col("pos").cast("int").alias("pos"), key.alias("meta_key"), text.alias("meta_value"))
    return rows.where(
        F.col("meta_key").isNotNull()
        & (F.col("meta_key") != "")
        & ~F.col("meta_key").startswith("_")
        & ~F.col("meta_key").isin(*DENIED_META_KEYS)
        & F.col("meta_value").isNotNull()
        & (F.col("meta_value") != "")
    )


def resolve_parents(categories: DataFrame) -> DataFrame:
    """(id, parent_id, parent_state): keep a parent only when it is in the same feed."""
    ids = categories.select(F.col("id").alias("known_id")).distinct()
    j = categories.join(ids, categories["parent"] == ids["known_id"], "left")
    state = (
        F.when(F.col("parent") == 0, F.lit("root"))
        .when(F.col("known_id").isNotNull(), F.lit("known"))
        .otherwise(F.lit("unknown"))
    )
    return j.select("id", F.when(state == "known", F.col("parent")).alias("parent_id"), state.alias("parent_state"))


def price_too_large(price_text: Column | str) -> Column:
    """True for a number that the stored price column cannot hold."""
    value = price_value(price_text)
    return price_is_parsable(price_text) & (value.isNull() | (F.abs(value) >= PRICE_LIMIT))


def _broken_rules(latest: DataFrame) -> Column:
    title = clean(F.coalesce("name", F.lit("")))
    image = first_image("images")
    rules = [
        ("price", price_too_large("price")),
        ("title", F.length(title) > MAX_TITLE),
        ("slug", (F.coalesce("slug", F.lit("")) == "") | (F.length("slug") > MAX_SLUG)),
        ("sku", F.coalesce(F.length("sku"), F.lit(0)) > MAX_SKU),
        ("image_url", F.length(image) > MAX_IMAGE_URL),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull())


def quarantine_feed_rows(latest: DataFrame) -> DataFrame:
    """(id, feed_pos, rule) for latest records the stored schema cannot hold."""
    return latest.select("id", "feed_pos", F.explode(_broken_rules(latest)).alias("rule"))


def price_in_cents(price_text: Column | str) -> Column:
    """The stored price: rounded to cents, 0 for text that is no number."""
    return F.coalesce(price_value(price_text).try_cast(PRICE), F.lit(0).cast(PRICE))


def normalize_products(latest: DataFrame, rejects: DataFrame | None = None) -> DataFrame:
    """Stored product rows from the latest records, without quarantined ones."""
    rows = latest
    if rejects is not None:
        rows = rows.join(rejects.select("id").distinct(), "id", "left_anti")
    return rows.select(
        "id",
        F.coalesce("sku", F.lit("")).alias("sku"),
        clean(F.coalesce("name", F.lit(""))).alias("title"),
        F.coalesce("slug", F.lit("")).alias("slug"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.coalesce("short_description", F.lit("")).alias("short_description"),
        price_in_cents("price").alias("price"),
        first_image("images").alias("image_url"),
        stock_status("stock_status").alias("stock_status"),
        product_type("type").alias("product_type"),
        parent_or_null("parent_id").alias("parent_id"),
    )


def derive_variations(variations: DataFrame, latest: DataFrame) -> DataFrame:
    """Simple child product rows from variations, titled and slugged from their parent.

    ``variations`` are the rows of variable parents; per variation id the
    latest fetch wins.
    """
    cols = [c for c in variations.columns if c != "id"]
    v = variations.groupBy("id").agg(F.max_by(F.struct(*cols), F.col("fetched_at")).alias("v")).select(
        "id", *[F.col("v")[c].alias(c) for c in cols]
    )
    parents = latest.select(
        F.col("id").alias("parent_id"),
        F.col("name").alias("parent_name"),
        F.col("slug").alias("parent_slug"),
        F.col("images").alias("parent_images"),
    )
    j = v.join(parents, "parent_id")
    opts = F.filter(
        F.transform(F.coalesce("attributes", F.array().cast("array<struct<name:string,slug:string,option:string>>")), lambda a: a["option"]),
        lambda o: F.coalesce(o, F.lit("")) != "",
    )
    suffix = slugify(F.array_join(opts, "-"))
    title = F.concat(
        F.coalesce("parent_name", F.lit("")),
        F.when(F.size(opts) > 0, F.concat(F.lit(" — "), F.array_join(opts, ", "))).otherwise(F.lit("")),
    )
    own_image = F.col("image")["src"]
    return j.select(
        "id",
        "parent_id",
        F.coalesce("sku", F.lit("")).alias("sku"),
        clean(title).alias("title"),
        F.concat(F.coalesce("parent_slug", F.lit("")), F.when(suffix != "", F.concat(F.lit("-"), suffix)).otherwise(F.lit(""))).alias("slug"),
        price_in_cents("price").alias("price"),
        F.when(F.coalesce(own_image, F.lit("")) != "", own_image).otherwise(first_image("parent_images")).alias("image_url"),
        stock_status("stock_status").alias("stock_status"),
        F.lit("simple").alias("product_type"),
        F.lit("").alias("description"),
        F.lit("").alias("short_description"),
    )
