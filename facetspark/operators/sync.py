"""Sync: merge incoming feed rows into the stored catalog.

Parquet tables take no MERGE, so every merge is a join that produces the
whole new table, written to a new folder; the input snapshot is never
overwritten. Nothing stored is deleted by a sync.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetspark.functions import clean, fold
from facetspark.schemas import PRODUCT_COLUMNS, TERM_COLUMNS
from facetspark.storage import shared_dir

_INCOMING_COLUMNS = [c for c in PRODUCT_COLUMNS if c != "created_at"]


def incoming_products(normalized: DataFrame, variations: DataFrame) -> DataFrame:
    """Product rows and derived variation rows; a product record wins an id clash."""
    v = variations.join(normalized.select("id"), "id", "left_anti")
    return normalized.select(*_INCOMING_COLUMNS).unionByName(v.select(*_INCOMING_COLUMNS))


def dedupe_slugs(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """(id, slug) after the merge, with every slug held by one id.

    Of the ids sharing a slug, the one that holds it in the stored table keeps
    it, else the top-level row with the lowest id, else the lowest id; the
    others get '-<id>' appended. The keeper per slug is an aggregate (combined
    map-side), so a slug shared by many rows never becomes one large group.
    """
    merged = incoming.select("id", "slug", "parent_id").unionByName(
        stored.join(incoming.select("id"), "id", "left_anti").select("id", "slug", "parent_id")
    )
    held = merged.join(stored.select("id", F.col("slug").alias("stored_slug")), "id", "left").withColumn(
        "held", F.coalesce(F.col("stored_slug") == F.col("slug"), F.lit(False))
    )
    keepers = held.groupBy("slug").agg(
        F.min_by("id", F.struct(~F.col("held"), F.col("parent_id").isNotNull(), F.col("id"))).alias("keeper")
    )
    j = held.join(keepers, "slug", "left")
    return j.select(
        "id",
        F.when(F.col("keeper") == F.col("id"), F.col("slug"))
        .otherwise(F.concat(F.col("slug"), F.lit("-"), F.col("id").cast("string")))
        .alias("slug"),
    )


def upsert_products(stored: DataFrame, incoming: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Insert new ids, overwrite the ten columns of known ones, keep id and created_at.

    A full outer join on id picks a side by a presence flag, so an incoming
    null (such as a cleared parent) overwrites the stored value.
    """
    slugs = dedupe_slugs(stored, incoming)
    new = incoming.drop("slug").join(slugs, "id").withColumn("_in", F.lit(True))
    old = stored.withColumn("_st", F.lit(True))
    j = old.alias("o").join(new.alias("n"), "id", "full")
    cols = [F.col("id")]
    for c in _INCOMING_COLUMNS[1:]:
        if c == "slug":
            continue
        cols.append(F.when(F.col("n._in"), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
    out = j.select(
        *cols,
        F.when(F.col("n._in"), F.col("n.slug")).otherwise(F.col("o.slug")).alias("slug"),
        F.when(F.col("o._st"), F.col("o.created_at")).otherwise(F.lit(run_ts).cast("timestamp")).alias("created_at"),
    )
    # Stored rows that were not incoming may still lose a contested slug.
    final = out.join(slugs.withColumnRenamed("slug", "_slug"), "id", "left").withColumn(
        "slug", F.coalesce("_slug", "slug")
    )
    return final.select(*PRODUCT_COLUMNS)


def upsert_terms(terms: DataFrame, deduped: DataFrame, assigned: DataFrame) -> DataFrame:
    """Rename stored terms the feed names (same type, folded slug); add new ones.

    Matched terms keep id, slug, type, parent and count. When several feed
    terms fold to one stored term, the first seen names it.
    """
    feed = deduped.withColumn("slug_key", fold("slug"))
    stored = terms.withColumn("slug_key", fold("slug"))
    names = feed.groupBy("type", "slug_key").agg(F.min_by("name", F.struct("first_pos", "slug")).alias("feed_name"))
    renamed = stored.join(names, ["type", "slug_key"], "left").select(
        "id",
        F.coalesce("feed_name", "name").alias("name"),
        "slug",
        "type",
        "parent_id",
        "count",
    )
    new = (
        feed.join(stored.select("type", "slug_key").distinct(), ["type", "slug_key"], "left_anti")
        .join(assigned, ["type", "slug"])
        .select("id", "name", "slug", "type", F.lit(None).cast("long").alias("parent_id"), F.lit(0).cast("long").alias("count"))
    )
    return renamed.unionByName(new).select(*TERM_COLUMNS)


def upsert_category_tree(terms: DataFrame, categories: DataFrame, parents: DataFrame) -> DataFrame:
    """Merge the category feed into the stored terms in one pass.

    Feed categories take the cleaned feed name and the feed slug; parents are
    cleared for roots, set for parents the feed knows and left alone
    otherwise. New ids become categories with count 0.
    """
    feed = categories.join(parents, "id").select(
        "id",
        clean("name").alias("f_name"),
        F.col("slug").alias("f_slug"),
        F.col("parent_id").alias("f_parent"),
        "parent_state",
        F.lit(True).alias("_in"),
    )
    j = terms.withColumn("_st", F.lit(True)).join(feed, "id", "full")
    parent = (
        F.when(F.col("parent_state") == "root", F.lit(None).cast("long"))
        .when(F.col("parent_state") == "known", F.col("f_parent"))
        .otherwise(F.col("parent_id"))
    )
    return j.select(
        "id",
        F.when(F.col("_in"), F.col("f_name")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("_in"), F.col("f_slug")).otherwise(F.col("slug")).alias("slug"),
        F.when(F.col("_st"), F.col("type")).otherwise(F.lit("category")).alias("type"),
        parent.alias("parent_id"),
        F.when(F.col("_st"), F.col("count")).otherwise(F.lit(0).cast("long")).alias("count"),
    )


def recount_terms(terms: DataFrame, products: DataFrame, links: DataFrame) -> DataFrame:
    """Every term with count = its links to existing top-level products."""
    top_ids = products.where(F.col("parent_id").isNull()).select(F.col("id").alias("product_id"))
    counts = links.join(top_ids, "product_id", "left_semi").groupBy("taxonomy_id").agg(F.count(F.lit(1)).alias("n"))
    j = terms.join(counts, terms["id"] == counts["taxonomy_id"], "left")
    return j.select(*[terms[c] for c in TERM_COLUMNS if c != "count"], F.coalesce("n", F.lit(0)).cast("long").alias("count"))


def replace_rows(stored: DataFrame, synced_ids: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored rows of products not synced, plus the new rows of synced products."""
    ids = synced_ids.select(F.col("id").alias("product_id")).distinct()
    kept = stored.join(ids, "product_id", "left_anti")
    fresh = new_rows.join(ids, "product_id", "left_semi")
    return kept.unionByName(fresh.select(*stored.columns))


def replace_links(links: DataFrame, synced_ids: DataFrame, new_links: DataFrame) -> DataFrame:
    """Replace all links of every synced product, even with an empty set."""
    return replace_rows(links.select("product_id", "taxonomy_id"), synced_ids, new_links.distinct())


def replace_meta(meta: DataFrame, synced_ids: DataFrame, new_meta: DataFrame) -> DataFrame:
    """Replace all custom fields of every synced product; repeated keys are kept."""
    return replace_rows(meta.select("product_id", "pos", "meta_key", "meta_value"), synced_ids, new_meta)


def descendants(products: DataFrame, roots: DataFrame) -> DataFrame:
    """Ids of ``roots`` (existing products) and every product whose parent chain reaches them.

    Walks the parent edges level by level; each level is a join, and the
    accumulated set is checkpointed so lineage stays short however deep the
    tree. The loop ends when a level adds no id.
    """
    shared_dir(products.sparkSession)
    edges = products.select("id", "parent_id").where(F.col("parent_id").isNotNull())
    found = products.select("id").join(roots.select("id").distinct(), "id", "left_semi").checkpoint()
    frontier = found
    while True:
        children = (
            edges.join(frontier.select(F.col("id").alias("parent_id")), "parent_id", "left_semi")
            .select("id")
            .join(found, "id", "left_anti")
            .distinct()
            .checkpoint()
        )
        if children.isEmpty():
            return found
        found = found.unionByName(children).checkpoint()
        frontier = children


def delete_cascade(products: DataFrame, terms: DataFrame, links: DataFrame, meta: DataFrame,
                   product_ids: DataFrame, term_ids: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Remaining (products, terms, links, meta) after deleting products and terms.

    A deleted product takes its descendants, their links and their custom
    fields with it; a deleted term takes its links, and its child terms lose
    their parent. Unknown ids change nothing.
    """
    gone = descendants(products, product_ids)
    gone_terms = term_ids.select("id").distinct()
    kept_products = products.join(gone, "id", "left_anti")
    kept_links = links.join(gone.select(F.col("id").alias("product_id")), "product_id", "left_anti").join(
        gone_terms.select(F.col("id").alias("taxonomy_id")), "taxonomy_id", "left_anti"
    ).select("product_id", "taxonomy_id")
    kept_meta = meta.join(gone.select(F.col("id").alias("product_id")), "product_id", "left_anti")
    orphaned = gone_terms.select(F.col("id").alias("_gone_parent"))
    t = terms.join(gone_terms, "id", "left_anti")
    kept_terms = t.join(orphaned, t["parent_id"] == orphaned["_gone_parent"], "left").select(
        *[c for c in TERM_COLUMNS if c != "parent_id"],
        F.when(F.col("_gone_parent").isNull(), F.col("parent_id")).alias("parent_id"),
    ).select(*TERM_COLUMNS)
    return kept_products, kept_terms, kept_links, kept_meta


def stale_term_counts(terms: DataFrame, products: DataFrame, links: DataFrame) -> DataFrame:
    """(id, type, name, stored_count, fresh_count) for terms whose cached count drifted."""
    fresh = recount_terms(terms, products, links).select("id", F.col("count").alias("fresh_count"))
    return (
        terms.join(fresh, "id")
        .where(~F.col("count").eqNullSafe(F.col("fresh_count")))
        .select("id", "type", "name", F.col("count").alias("stored_count"), "fresh_count")
    )


def price_changes(stored: DataFrame, normalized: DataFrame) -> DataFrame:
    """(id, stored_price, feed_price) for stored products whose latest feed price differs."""
    feed = normalized.select("id", F.col("price").alias("feed_price"))
    return (
        stored.select("id", F.col("price").alias("stored_price"))
        .join(feed, "id")
        .where(~F.col("stored_price").eqNullSafe(F.col("feed_price")))
    )
