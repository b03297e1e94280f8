"""What changed: the versions of a product over all feed drops, and the difference between two catalog snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetspark.functions import clean, stock_status
from facetspark.operators.ingest import price_in_cents, price_too_large
from facetspark.sources.catalog import Catalog
from facetspark.sources.feeds import published

VERSIONED = ("published", "title", "slug", "sku", "price", "stock_status")


def product_history(feed: DataFrame) -> DataFrame:
    """(id, version, the six values, from_pos, to_pos, seen_at): each product's versions in feed order.

    A version is a run of records with equal values, null equal to null, so a
    value that comes back starts a new one. Records of every status count;
    copies of a record join its version. A price that the catalog cannot hold
    is null.
    """
    records = feed.select(
        "id",
        F.coalesce(F.col("status") == "publish", F.lit(False)).alias("published"),
        clean(F.coalesce("name", F.lit(""))).alias("title"),
        F.coalesce("slug", F.lit("")).alias("slug"),
        F.coalesce("sku", F.lit("")).alias("sku"),
        F.when(~price_too_large("price"), price_in_cents("price")).alias("price"),
        stock_status("stock_status").alias("stock_status"),
        F.col("feed_pos").alias("from_pos"),
        F.col("fetched_at").alias("seen_at"),
    )
    by_id = Window.partitionBy("id").orderBy("from_pos")
    values = F.struct(*VERSIONED)
    # All three windows share one shuffle and one sort.
    firsts = records.withColumn("changed", ~F.lag(values).over(by_id).eqNullSafe(values)).where("changed")
    return firsts.select(
        "id", F.row_number().over(by_id).alias("version"), *VERSIONED, "from_pos", F.lead("from_pos").over(by_id).alias("to_pos"), "seen_at"
    )


def _text(c: Column) -> Column:
    """A column's text; null and '' are the same."""
    return F.coalesce(c.cast("string"), F.lit(""))


def _net(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` with ``net``, how many more rows ``after`` has of them than ``before``, where that isn't 0."""
    both = before.select(*keys, F.lit(-1).alias("n")).unionByName(after.select(*keys, F.lit(1).alias("n")))
    return both.groupBy(*keys).agg(F.sum("n").alias("net")).where("net != 0")


def catalog_changes(before: Catalog, after: Catalog, product_feed: DataFrame, variation_feed: DataFrame) -> DataFrame:
    """(id, change, changed_columns, terms_added, terms_removed, fields_changed) of each listed product that differs.

    ``change`` is 'new', 'changed', or 'unsent' for a stored product that no
    feed sends any more. A product counts as listed when it is no variation
    before or after. Null and '' are equal. Repeated custom fields count, their
    order doesn't.
    """
    columns = sorted(c for c in after.products.columns if c not in ("id", "created_at"))
    old = before.products.select(F.col("id").alias("old_id"), F.struct(*columns).alias("old"))
    new = after.products.select(F.col("id").alias("new_id"), F.struct(*columns).alias("new"))
    differing = F.array(*(F.when(_text(F.col(f"old.{c}")) != _text(F.col(f"new.{c}")), F.lit(c)) for c in columns))
    listed = (F.col("old_id").isNotNull() & F.col("old.parent_id").isNull()) | (F.col("new_id").isNotNull() & F.col("new.parent_id").isNull())
    products = old.join(new, F.col("old_id") == F.col("new_id"), "full").where(listed)
    products = products.select(F.coalesce("new_id", "old_id").alias("id"), F.col("old_id").isNull().alias("is_new"), F.array_compact(differing).alias("columns"))

    links = _net(before.links.distinct(), after.links.distinct(), ["product_id", "taxonomy_id"])
    side = lambda way: F.array_sort(F.collect_list(F.when(F.signum("net") == way, F.col("taxonomy_id"))))
    terms = links.groupBy(F.col("product_id").alias("id")).agg(side(1).alias("added"), side(-1).alias("removed"))
    pairs = [x.meta.select("product_id", "meta_key", _text(F.col("meta_value")).alias("meta_value")) for x in (before, after)]
    fields = _net(*pairs, ["product_id", "meta_key", "meta_value"]).select(F.col("product_id").alias("id"), F.lit(True).alias("fields")).distinct()
    sent = published(product_feed).select("id").union(variation_feed.select("id")).distinct().withColumn("sent", F.lit(True))

    rows = products.join(terms, "id", "left").join(fields, "id", "left").join(sent, "id", "left")
    none = F.array().cast("array<bigint>")
    added, removed, fields_changed = F.coalesce("added", none), F.coalesce("removed", none), F.coalesce("fields", F.lit(False))
    differs = (F.size("columns") > 0) | (F.size(added) > 0) | (F.size(removed) > 0) | fields_changed
    change = F.when(F.col("is_new"), F.lit("new")).when(F.col("sent").isNull(), F.lit("unsent")).when(differs, F.lit("changed"))
    rows = rows.withColumn("change", change).where(F.col("change").isNotNull())
    unsent = F.col("change") == "unsent"
    return rows.select(
        "id",
        "change",
        F.when(F.col("change") == "changed", F.col("columns")).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.when(unsent, none).otherwise(added).alias("terms_added"),
        F.when(unsent, none).otherwise(removed).alias("terms_removed"),
        (fields_changed & ~unsent).alias("fields_changed"),
    )
