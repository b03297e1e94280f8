"""Sync jobs: merging feeds into a new catalog snapshot.

``sync_snapshot`` is the whole import. It writes every output table to a new
folder and reads it back before the next step uses it, so each step starts
from files (short lineage, cheap recovery when executors are lost) and the
input snapshot is never touched. Re-running it on its own output with the
same feeds and run time gives the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.operators import ingest as I
from facetspark.operators import sync as Y
from facetspark.operators.changes import catalog_changes
from facetspark.operators.search import build_search_table
from facetspark.plans import ingest as ingest_jobs
from facetspark.plans.storage import output_dir
from facetspark.sources import feeds
from facetspark.sources.catalog import Catalog, read_table, scan_catalog

# The run time of the example sync: the moment new products are stamped with.
RUN_TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
_RUN_TS_SQL = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def sync_snapshot(
    product_feed: DataFrame,
    variation_feed: DataFrame,
    category_feed: DataFrame,
    stored: Catalog,
    run_ts: dt.datetime,
    out: str,
) -> Catalog:
    """Run the whole import and write the new snapshot under ``out``.

    Writes products, terms, links, meta and rejects (and a staging folder for
    reused intermediates) and returns the four new catalog tables.
    """
    staged = f"{out}/_staging"
    latest = _write(feeds.latest_records(product_feed), f"{staged}/latest")
    rejects = _write(I.quarantine_feed_rows(latest), f"{out}/rejects")
    synced = latest.join(rejects.select("id"), "id", "left_anti").select("id")

    categories = feeds.read_category_feed(category_feed)
    tree = Y.upsert_category_tree(stored.terms, categories, I.resolve_parents(categories))
    tree = _write(tree, f"{staged}/category_tree")
    occurrences = _write(I.extract_terms(product_feed), f"{staged}/term_occurrences")
    deduped = I.dedupe_terms(occurrences)
    merged_terms = _write(Y.upsert_terms(tree, deduped, I.assign_term_ids(deduped, tree)), f"{staged}/terms")

    incoming = Y.incoming_products(
        I.normalize_products(latest, rejects),
        I.derive_variations(feeds.read_variation_feed(variation_feed, product_feed), latest),
    )
    products = _write(Y.upsert_products(stored.products, incoming, run_ts), f"{out}/products")

    winners = latest.select(F.col("id").alias("product_id"), "feed_pos")
    current = occurrences.join(winners, ["product_id", "feed_pos"], "left_semi")
    new_links = I.dedupe_links(I.resolve_term_ids(current, merged_terms))
    links = _write(Y.replace_links(stored.links, synced, new_links), f"{out}/links")
    meta = _write(Y.replace_meta(stored.meta, synced, I.extract_meta(latest)), f"{out}/meta")
    terms = _write(Y.recount_terms(merged_terms, products, links), f"{out}/terms")
    return Catalog(products, terms, links, meta)


def _sync(spark: SparkSession, base_dir: str, out: str, stored: Catalog) -> Catalog:
    inputs = [read_table(spark, base_dir, name) for name in ("product_feed", "variation_feed", "category_feed")]
    return sync_snapshot(*inputs, stored, RUN_TS, out)


def run_sync_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sync the feeds into a new snapshot of the stored catalog; return its products."""
    return _sync(spark, base_dir, output_dir(spark, "sync_catalog"), scan_catalog(spark, base_dir)).products


def publish_snapshot(snapshot: Catalog, out: str) -> DataFrame:
    """Write the search table that belongs to a snapshot beside its tables, sorted by slug key for lookups.

    Searches over the written table read only the columns they use, and join
    and fold nothing.
    """
    table = build_search_table(snapshot.products, snapshot.terms, snapshot.links)
    return _write(table.sortWithinPartitions("slug_key"), f"{out}/search_table")


def run_publish_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole import through to a searchable catalog; returns the new search table."""
    out = output_dir(spark, "publish_catalog")
    return publish_snapshot(_sync(spark, base_dir, out, scan_catalog(spark, base_dir)), out)


def run_preview_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the next import would change; it runs into a folder of its own, and the stored tables stay as they are."""
    stored = scan_catalog(spark, base_dir)
    after = _sync(spark, base_dir, output_dir(spark, "preview_sync"), stored)
    return catalog_changes(stored, after, read_table(spark, base_dir, "product_feed"), read_table(spark, base_dir, "variation_feed"))


def _incoming(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed's product rows, written once, as a merge uses them many times."""
    feed = read_table(spark, base_dir, "product_feed")
    latest = _write(feeds.latest_records(feed), output_dir(spark, "latest_records"))
    rows = Y.incoming_products(
        I.normalize_products(latest, I.quarantine_feed_rows(latest)),
        I.derive_variations(feeds.read_variation_feed(read_table(spark, base_dir, "variation_feed"), feed), latest),
    )
    return _write(rows, output_dir(spark, "incoming_products"))


def run_dedupe_slugs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unique slugs after a merge, the stored owner keeping a contested one."""
    return Y.dedupe_slugs(read_table(spark, base_dir, "catalog_products"), _incoming(spark, base_dir))


_ING = ingest_jobs
_INCOMING_SQL = f"""{_ING._PUB}, {_ING._LATEST}, {_ING._REJECTS}, {_ING._NORMALIZED}, {_ING._VARIATIONS},
incoming AS (SELECT * FROM normalized UNION ALL
    SELECT id, sku, title, slug, description, short_description, price, image_url, stock_status, product_type, parent_id
    FROM derived WHERE id NOT IN (SELECT id FROM normalized)),
merged AS (SELECT id, slug, parent_id FROM incoming
    UNION ALL SELECT id, slug, parent_id FROM catalog_products WHERE id NOT IN (SELECT id FROM incoming)),
ranked AS (SELECT m.*, row_number() OVER (PARTITION BY m.slug ORDER BY coalesce(s.slug = m.slug, false) DESC,
                                          m.parent_id IS NULL DESC, m.id) AS rn
           FROM merged m LEFT JOIN catalog_products s ON s.id = m.id),
final_slugs AS (SELECT id, CASE WHEN rn = 1 THEN slug ELSE slug || '-' || id END AS slug FROM ranked),
upserted AS (
    SELECT i.id, i.sku, i.title, f.slug, i.description, i.short_description, i.price, i.image_url, i.stock_status,
           i.product_type, i.parent_id, coalesce(s.created_at, {_RUN_TS_SQL}) AS created_at
    FROM incoming i JOIN final_slugs f ON f.id = i.id LEFT JOIN catalog_products s ON s.id = i.id
    UNION ALL
    SELECT s.id, s.sku, s.title, f.slug, s.description, s.short_description, s.price, s.image_url, s.stock_status,
           s.product_type, s.parent_id, s.created_at
    FROM catalog_products s JOIN final_slugs f ON f.id = s.id WHERE s.id NOT IN (SELECT id FROM incoming))"""

DEDUPE_SLUGS_SQL = f"WITH {_INCOMING_SQL} SELECT * FROM final_slugs"


def run_upsert_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge incoming rows, keeping ids and creation times, and write the new products table."""
    rows = Y.upsert_products(read_table(spark, base_dir, "catalog_products"), _incoming(spark, base_dir), RUN_TS)
    return _write(rows, output_dir(spark, "upsert_products"))


UPSERT_PRODUCTS_SQL = f"WITH {_INCOMING_SQL} SELECT * FROM upserted"
SYNC_CATALOG_SQL = UPSERT_PRODUCTS_SQL


def run_upsert_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rename known terms, add new ones, and write the new terms table."""
    terms = read_table(spark, base_dir, "catalog_terms")
    deduped = I.dedupe_terms(I.extract_terms(read_table(spark, base_dir, "product_feed")))
    return _write(Y.upsert_terms(terms, deduped, I.assign_term_ids(deduped, terms)), output_dir(spark, "upsert_terms"))


_FOLD = _ING._FOLD
UPSERT_TERMS_SQL = f"""WITH {_ING._PUB}, {_ING._EXTRACT}, {_ING._DEDUPE}, {_ING._STORED_KEYS}, {_ING._ASSIGNED},
m AS (SELECT * FROM (SELECT t.id, dd.name, row_number() OVER (PARTITION BY t.id ORDER BY dd.first_pos, dd.slug) AS rn
      FROM catalog_terms t JOIN dd ON dd.type = t.type AND {_FOLD.format('dd.slug')} = {_FOLD.format('t.slug')}) WHERE rn = 1)
SELECT t.id, coalesce(m.name, t.name) AS name, t.slug, t.type, t.parent_id, t.count
FROM catalog_terms t LEFT JOIN m ON m.id = t.id
UNION ALL
SELECT ids.id, dd.name, dd.slug, dd.type, NULL, 0 FROM dd JOIN ids ON ids.type = dd.type AND ids.slug = dd.slug
WHERE NOT EXISTS (SELECT 1 FROM catalog_terms t WHERE t.type = dd.type AND {_FOLD.format('t.slug')} = {_FOLD.format('dd.slug')})"""


def run_upsert_category_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the category feed, then its parents, and write the new terms table."""
    categories = feeds.read_category_feed(read_table(spark, base_dir, "category_feed"))
    terms = Y.upsert_category_tree(read_table(spark, base_dir, "catalog_terms"), categories, I.resolve_parents(categories))
    return _write(terms, output_dir(spark, "upsert_category_tree"))


UPSERT_CATEGORY_TREE_SQL = f"""WITH {_ING._PARENTS}
SELECT t.id, CASE WHEN c.id IS NOT NULL THEN {_ING._CLEAN.format('c.name')} ELSE t.name END AS name,
       coalesce(c.slug, t.slug) AS slug, t.type,
       CASE WHEN p.parent_state = 'root' THEN NULL WHEN p.parent_state = 'known' THEN p.parent_id ELSE t.parent_id END AS parent_id,
       t.count
FROM catalog_terms t LEFT JOIN cf c ON c.id = t.id LEFT JOIN parents p ON p.id = t.id
UNION ALL
SELECT c.id, {_ING._CLEAN.format('c.name')}, c.slug, 'category', CASE WHEN p.parent_state = 'known' THEN p.parent_id END, 0
FROM cf c JOIN parents p ON p.id = c.id WHERE c.id NOT IN (SELECT id FROM catalog_terms)"""


def run_recount_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh cached counts and write the refreshed terms table."""
    c = scan_catalog(spark, base_dir)
    return _write(Y.recount_terms(c.terms, c.products, c.links), output_dir(spark, "recount_terms"))


RECOUNT_TERMS_SQL = """
SELECT t.id, t.name, t.slug, t.type, t.parent_id, coalesce(c.n, 0) AS count FROM catalog_terms t LEFT JOIN (
  SELECT taxonomy_id, count(*) AS n FROM catalog_links l JOIN catalog_products p ON p.id = l.product_id AND p.parent_id IS NULL
  GROUP BY taxonomy_id) c ON c.taxonomy_id = t.id"""


def _synced(latest: DataFrame) -> DataFrame:
    return latest.join(I.quarantine_feed_rows(latest).select("id"), "id", "left_anti").select("id")


def run_replace_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace synced products' links and write the new links table."""
    feed = read_table(spark, base_dir, "product_feed")
    latest = feeds.latest_records(feed)
    new = I.dedupe_links(I.resolve_term_ids(I.latest_terms(feed), read_table(spark, base_dir, "catalog_terms")))
    out = Y.replace_links(read_table(spark, base_dir, "catalog_links"), _synced(latest), new)
    return _write(out, output_dir(spark, "replace_links"))


_SYNCED = "synced AS (SELECT id FROM latest WHERE id NOT IN (SELECT id FROM rejects))"
REPLACE_LINKS_SQL = f"""WITH {_ING._PUB}, {_ING._LATEST}, {_ING._EXTRACT}, {_ING._STORED_KEYS}, {_ING._RESOLVED}, {_ING._REJECTS}, {_SYNCED}
SELECT product_id, taxonomy_id FROM catalog_links WHERE product_id NOT IN (SELECT id FROM synced)
UNION ALL
SELECT DISTINCT product_id, taxonomy_id FROM resolved WHERE product_id IN (SELECT id FROM synced)"""


def run_replace_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace synced products' custom fields and write the new table."""
    latest = feeds.latest_records(read_table(spark, base_dir, "product_feed"))
    out = Y.replace_meta(read_table(spark, base_dir, "catalog_meta"), _synced(latest), I.extract_meta(latest))
    return _write(out, output_dir(spark, "replace_meta"))


REPLACE_META_SQL = f"""WITH {_ING._PUB}, {_ING._LATEST}, {_ING._META_ROWS}, {_ING._REJECTS}, {_SYNCED}
SELECT product_id, pos, meta_key, meta_value FROM catalog_meta WHERE product_id NOT IN (SELECT id FROM synced)
UNION ALL
SELECT product_id, pos, meta_key, meta_value FROM meta_kept WHERE product_id IN (SELECT id FROM synced)"""


def run_delete_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove discontinued products and placeholder terms.

    Discontinued: stored top-level products the feed no longer publishes.
    Placeholder terms: names such as N/A. Writes the four remaining tables and
    returns the remaining products.
    """
    from facetspark.functions import is_placeholder

    c = scan_catalog(spark, base_dir)
    sent = feeds.published(read_table(spark, base_dir, "product_feed")).select("id")
    discontinued = c.products.where(F.col("parent_id").isNull()).join(sent, "id", "left_anti").select("id")
    placeholders = c.terms.where(is_placeholder("name")).select("id")
    products, terms, links, meta = Y.delete_cascade(c.products, c.terms, c.links, c.meta, discontinued, placeholders)
    out = output_dir(spark, "delete_cascade")
    _write(terms, f"{out}/terms")
    _write(links, f"{out}/links")
    _write(meta, f"{out}/meta")
    return _write(products, f"{out}/products")


DELETE_CASCADE_SQL = """
WITH RECURSIVE gone(id) AS (
  SELECT id FROM catalog_products WHERE parent_id IS NULL
     AND id NOT IN (SELECT id FROM product_feed WHERE status = 'publish')
  UNION SELECT p.id FROM catalog_products p JOIN gone g ON p.parent_id = g.id)
SELECT * FROM catalog_products WHERE id NOT IN (SELECT id FROM gone)"""


def run_stale_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms whose cached count drifted from a recount."""
    c = scan_catalog(spark, base_dir)
    return Y.stale_term_counts(c.terms, c.products, c.links)


STALE_TERM_COUNTS_SQL = f"""WITH fresh AS ({RECOUNT_TERMS_SQL})
SELECT t.id, t.type, t.name, t.count AS stored_count, f.count AS fresh_count
FROM catalog_terms t JOIN fresh f ON f.id = t.id WHERE t.count IS DISTINCT FROM f.count"""


def run_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored products whose latest feed record carries another price."""
    latest = feeds.latest_records(read_table(spark, base_dir, "product_feed"))
    normalized = I.normalize_products(latest, I.quarantine_feed_rows(latest))
    return Y.price_changes(read_table(spark, base_dir, "catalog_products"), normalized)


PRICE_CHANGES_SQL = f"""WITH {_ING._PUB}, {_ING._LATEST}, {_ING._REJECTS}, {_ING._NORMALIZED}
SELECT s.id, s.price AS stored_price, n.price AS feed_price FROM catalog_products s JOIN normalized n ON n.id = s.id
WHERE s.price IS DISTINCT FROM n.price"""
