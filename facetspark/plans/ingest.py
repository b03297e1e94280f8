"""Ingest jobs: reading feeds and turning records into catalog rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetspark.operators import ingest as I
from facetspark.operators.changes import product_history
from facetspark.plans.storage import output_dir
from facetspark.sources import feeds
from facetspark.sources.catalog import read_table

CAP = 1000

# DuckDB forms of the shared rules, used by the SQL below.
_FOLD = "regexp_replace(lower(strip_accents({0})), '\\s+$', '')"
_SLUG = "regexp_replace(regexp_replace(lower({0}), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g')"
_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
_CLEAN = "replace(replace(replace(" + _TRIM + ", '&nbsp;', chr(160)), '&AMP;', '&'), '&amp;', '&')"
_NUMBER = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
_PRICE = "CASE WHEN regexp_matches(" + _TRIM + ", " + _NUMBER + ") THEN try_cast(" + _TRIM + " AS DECIMAL(38,2)) END"
_CENTS = "coalesce(try_cast(" + _PRICE + " AS DECIMAL(10,2)), 0::DECIMAL(10,2))"
_PARSABLE = "coalesce(regexp_matches(" + _TRIM + ", " + _NUMBER + "), false)"
_RAW_TYPE = "CASE WHEN coalesce(a.slug, '') <> '' THEN lower(a.slug) ELSE 'pa_' || " + _SLUG.format("coalesce(a.name, '')") + " END"
_ATTR_TYPE = (
    f"CASE WHEN ({_RAW_TYPE}) IN ('collection', 'collections', 'pa_collection', 'pa_collections') "
    f"THEN 'collection' ELSE ({_RAW_TYPE}) END"
)

_PUB = "pub AS (SELECT * FROM product_feed WHERE status = 'publish')"
_LATEST = """latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY feed_pos DESC) AS rn FROM pub) WHERE rn = 1)"""
_EXTRACT = f"""
rec AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY feed_pos) AS rn FROM pub) WHERE rn = 1),
occ AS (SELECT feed_pos, id AS product_id, list_filter(
    list_concat(list_concat(list_concat(
      list_transform(coalesce(categories, []), lambda c: {{'ty': 'category', 'slug': c.slug, 'raw': c.name, 'sid': c.id}}),
      list_transform(coalesce(tags, []), lambda c: {{'ty': 'collection', 'slug': c.slug, 'raw': c.name, 'sid': c.id}})),
      list_transform(coalesce(brands, []), lambda c: {{'ty': 'brand', 'slug': c.slug, 'raw': c.name, 'sid': c.id}})),
      flatten(list_transform(coalesce(attributes, []), lambda a: list_transform(coalesce(a.options, []), lambda o:
        {{'ty': {_ATTR_TYPE}, 'slug': {_SLUG.format("coalesce(o, '')")}, 'raw': o, 'sid': 0::BIGINT}})))),
    lambda o: coalesce(o.slug, '') <> '') AS l FROM rec),
terms_x AS (SELECT feed_pos, product_id, i::INTEGER AS term_pos, l[i].ty AS type, l[i].slug AS slug,
                   {_CLEAN.format("coalesce(l[i].raw, '')")} AS name, nullif(l[i].sid, 0) AS source_id
            FROM (SELECT *, unnest(generate_series(1, len(l))) AS i FROM occ))"""
_DEDUPE = """dd AS (SELECT type, slug, first(name ORDER BY feed_pos, term_pos) AS name,
                   first(source_id ORDER BY feed_pos, term_pos) AS source_id, min(feed_pos) AS first_pos
            FROM terms_x GROUP BY type, slug)"""
_STORED_KEYS = f"sk AS (SELECT type, {_FOLD.format('slug')} AS k, min(id) AS sid FROM catalog_terms GROUP BY 1, 2)"
_RESOLVED = f"""resolved AS (SELECT x.product_id, x.term_pos, sk.sid AS taxonomy_id
    FROM terms_x x JOIN latest l ON l.id = x.product_id AND l.feed_pos = x.feed_pos
    JOIN sk ON sk.type = x.type AND sk.k = {_FOLD.format('x.slug')})"""
_META_TEXT = (
    f"CASE WHEN v IS NULL OR {_TRIM.format('v')} = 'null' THEN '' "
    f"WHEN starts_with({_TRIM.format('v')}, '\"') THEN coalesce(json_extract_string({_TRIM.format('v')}, '$'), v) ELSE v END"
)
_META_ROWS = f"""meta_x AS (SELECT product_id, pos, k AS meta_key, {_CLEAN.format(_META_TEXT)} AS meta_value FROM (
    SELECT id AS product_id, (i - 1)::INTEGER AS pos, meta_data[i].key AS k, meta_data[i].value AS v
    FROM (SELECT *, unnest(generate_series(1, coalesce(len(meta_data), 0))) AS i FROM latest))),
meta_kept AS (SELECT * FROM meta_x WHERE coalesce(meta_key, '') <> '' AND NOT starts_with(meta_key, '_')
    AND meta_key <> 'rank_math_internal_links_processed' AND meta_value <> '')"""
_REJECTS = f"""rejects AS (
    SELECT id, feed_pos, 'price' AS rule FROM latest
      WHERE {_PARSABLE.format('price')} AND ({_PRICE.format('price')} IS NULL OR abs({_PRICE.format('price')}) >= 100000000)
    UNION ALL SELECT id, feed_pos, 'title' FROM latest WHERE length({_CLEAN.format("coalesce(name, '')")}) > 255
    UNION ALL SELECT id, feed_pos, 'slug' FROM latest WHERE coalesce(slug, '') = '' OR length(slug) > 255
    UNION ALL SELECT id, feed_pos, 'sku' FROM latest WHERE length(sku) > 100
    UNION ALL SELECT id, feed_pos, 'image_url' FROM latest WHERE length(coalesce(images[1].src, '')) > 512)"""
_NORMALIZED = f"""normalized AS (
    SELECT id, coalesce(sku, '') AS sku, {_CLEAN.format("coalesce(name, '')")} AS title, coalesce(slug, '') AS slug,
           coalesce(description, '') AS description, coalesce(short_description, '') AS short_description,
           {_CENTS.format('price')} AS price, coalesce(images[1].src, '') AS image_url,
           CASE WHEN stock_status = 'instock' THEN 'in_stock' ELSE 'out_of_stock' END AS stock_status,
           CASE WHEN type = 'variable' THEN 'variable' ELSE 'simple' END AS product_type,
           CASE WHEN parent_id <> 0 THEN parent_id END AS parent_id
    FROM latest WHERE id NOT IN (SELECT id FROM rejects))"""
_VARIATIONS = f"""vf AS (SELECT v.* FROM variation_feed v WHERE v.parent_id IN (SELECT id FROM latest WHERE type = 'variable')),
vl AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM vf) WHERE rn = 1),
vx AS (SELECT vl.*, p.name AS pname, p.slug AS pslug, p.images AS pimages,
              list_filter(list_transform(coalesce(vl.attributes, []), lambda a: a.option), lambda o: coalesce(o, '') <> '') AS opts
       FROM vl JOIN latest p ON p.id = vl.parent_id),
derived AS (SELECT id, parent_id, coalesce(sku, '') AS sku,
    {_CLEAN.format("coalesce(pname, '') || CASE WHEN len(opts) > 0 THEN ' — ' || array_to_string(opts, ', ') ELSE '' END")} AS title,
    coalesce(pslug, '') || CASE WHEN {_SLUG.format("array_to_string(opts, '-')")} <> ''
                                THEN '-' || {_SLUG.format("array_to_string(opts, '-')")} ELSE '' END AS slug,
    {_CENTS.format('price')} AS price,
    CASE WHEN coalesce(image.src, '') <> '' THEN image.src ELSE coalesce(pimages[1].src, '') END AS image_url,
    CASE WHEN stock_status = 'instock' THEN 'in_stock' ELSE 'out_of_stock' END AS stock_status,
    'simple' AS product_type, '' AS description, '' AS short_description FROM vx)"""


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_feed")


def run_read_product_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published records with missing values filled."""
    return feeds.read_product_feed(_feed(spark, base_dir))


READ_PRODUCT_FEED_SQL = """
SELECT id, coalesce(name, '') AS name, coalesce(slug, '') AS slug, coalesce(sku, '') AS sku, coalesce(type, '') AS type,
  coalesce(price, '') AS price, coalesce(description, '') AS description, coalesce(short_description, '') AS short_description,
  coalesce(stock_status, '') AS stock_status, coalesce(parent_id, 0) AS parent_id,
  list_transform(coalesce(categories, []), lambda t: {'id': t.id, 'name': coalesce(t.name, ''), 'slug': coalesce(t.slug, '')}) AS categories,
  list_transform(coalesce(tags, []), lambda t: {'id': t.id, 'name': coalesce(t.name, ''), 'slug': coalesce(t.slug, '')}) AS tags,
  list_transform(coalesce(brands, []), lambda t: {'id': t.id, 'name': coalesce(t.name, ''), 'slug': coalesce(t.slug, '')}) AS brands,
  list_transform(coalesce(images, []), lambda i: {'src': i.src}) AS images,
  list_transform(coalesce(attributes, []), lambda a: {'id': a.id, 'name': coalesce(a.name, ''), 'slug': coalesce(a.slug, ''),
     'options': list_transform(coalesce(a.options, []), lambda o: coalesce(o, ''))}) AS attributes,
  list_transform(coalesce(meta_data, []), lambda m: {'key': coalesce(m.key, ''), 'value': m.value}) AS meta_data,
  feed_pos, fetched_at
FROM product_feed WHERE status = 'publish'"""


def run_latest_feed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The winning record per product id."""
    return feeds.latest_feed_records(_feed(spark, base_dir))


LATEST_FEED_RECORDS_SQL = f"WITH {_PUB}, {_LATEST} SELECT id, feed_pos FROM latest"


def run_cap_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first n records, the importer's test mode."""
    return feeds.cap_feed(_feed(spark, base_dir), CAP)


CAP_FEED_SQL = f"SELECT id, feed_pos FROM product_feed WHERE status = 'publish' ORDER BY feed_pos LIMIT {CAP}"


def run_read_category_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every category once per id."""
    return feeds.read_category_feed(read_table(spark, base_dir, "category_feed"))


READ_CATEGORY_FEED_SQL = "SELECT DISTINCT id, name, slug, parent FROM category_feed"


def run_read_variation_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variations of products whose latest record is variable."""
    return feeds.read_variation_feed(read_table(spark, base_dir, "variation_feed"), _feed(spark, base_dir))


READ_VARIATION_FEED_SQL = f"WITH {_PUB}, {_LATEST}, {_VARIATIONS} SELECT * FROM vf"


def run_extract_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record and term occurrence."""
    return I.extract_terms(_feed(spark, base_dir))


EXTRACT_TERMS_SQL = f"WITH {_PUB}, {_EXTRACT} SELECT * FROM terms_x"


def run_dedupe_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """One term per type and slug, first occurrence naming it."""
    return I.dedupe_terms(I.extract_terms(_feed(spark, base_dir)))


DEDUPE_TERMS_SQL = f"WITH {_PUB}, {_EXTRACT}, {_DEDUPE} SELECT * FROM dd"


def run_assign_term_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored ids for known terms, fresh consecutive ids for new ones."""
    terms = read_table(spark, base_dir, "catalog_terms")
    return I.assign_term_ids(I.dedupe_terms(I.extract_terms(_feed(spark, base_dir))), terms)


_ASSIGNED = f"""assigned AS (
    SELECT dd.type, dd.slug, coalesce(sk.sid, dd.source_id) AS id, sk.sid, dd.source_id, dd.first_pos
    FROM dd LEFT JOIN sk ON sk.type = dd.type AND sk.k = {_FOLD.format('dd.slug')}),
ids AS (SELECT type, slug, id FROM assigned WHERE id IS NOT NULL
    UNION ALL
    SELECT type, slug, (SELECT greatest(max(id) + 1, 10000000001) FROM catalog_terms)
                       + row_number() OVER (ORDER BY first_pos, slug, type) - 1
    FROM assigned WHERE id IS NULL)"""

ASSIGN_TERM_IDS_SQL = f"WITH {_PUB}, {_EXTRACT}, {_DEDUPE}, {_STORED_KEYS}, {_ASSIGNED} SELECT * FROM ids"


def run_resolve_term_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term occurrences mapped to stored ids."""
    return I.resolve_term_ids(I.latest_terms(_feed(spark, base_dir)), read_table(spark, base_dir, "catalog_terms"))


RESOLVE_TERM_IDS_SQL = f"WITH {_PUB}, {_LATEST}, {_EXTRACT}, {_STORED_KEYS}, {_RESOLVED} SELECT * FROM resolved"


def run_dedupe_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct product-term links."""
    return I.dedupe_links(run_resolve_term_ids(spark, base_dir))


DEDUPE_LINKS_SQL = (
    f"WITH {_PUB}, {_LATEST}, {_EXTRACT}, {_STORED_KEYS}, {_RESOLVED} SELECT DISTINCT product_id, taxonomy_id FROM resolved"
)


def run_extract_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept custom fields of the latest records."""
    return I.extract_meta(feeds.latest_records(_feed(spark, base_dir)))


EXTRACT_META_SQL = f"WITH {_PUB}, {_LATEST}, {_META_ROWS} SELECT * FROM meta_kept"


def run_resolve_parents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category parents kept only when the feed knows them."""
    return I.resolve_parents(feeds.read_category_feed(read_table(spark, base_dir, "category_feed")))


_PARENTS = """cf AS (SELECT DISTINCT id, name, slug, parent FROM category_feed),
parents AS (SELECT id, CASE WHEN parent <> 0 AND parent IN (SELECT id FROM cf) THEN parent END AS parent_id,
       CASE WHEN parent = 0 THEN 'root' WHEN parent IN (SELECT id FROM cf) THEN 'known' ELSE 'unknown' END AS parent_state
FROM cf)"""

RESOLVE_PARENTS_SQL = f"WITH {_PARENTS} SELECT * FROM parents"


def run_quarantine_feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records the stored schema cannot hold, with the broken rule, written as the rejects table."""
    path = output_dir(spark, "rejects")
    I.quarantine_feed_rows(feeds.latest_records(_feed(spark, base_dir))).write.parquet(path)
    return spark.read.parquet(path)


QUARANTINE_FEED_ROWS_SQL = f"WITH {_PUB}, {_LATEST}, {_REJECTS} SELECT * FROM rejects"


def run_normalize_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored product rows from the latest records."""
    latest = feeds.latest_records(_feed(spark, base_dir))
    return I.normalize_products(latest, I.quarantine_feed_rows(latest))


NORMALIZE_PRODUCTS_SQL = f"WITH {_PUB}, {_LATEST}, {_REJECTS}, {_NORMALIZED} SELECT * FROM normalized"


def run_derive_variations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child product rows titled and slugged from their parent."""
    feed = _feed(spark, base_dir)
    rows = feeds.read_variation_feed(read_table(spark, base_dir, "variation_feed"), feed)
    return I.derive_variations(rows, feeds.latest_records(feed))


DERIVE_VARIATIONS_SQL = f"WITH {_PUB}, {_LATEST}, {_VARIATIONS} SELECT * FROM derived"


def run_product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every product over the feed's drops."""
    return product_history(_feed(spark, base_dir))


_TOO_LARGE = f"{_PARSABLE.format('price')} AND ({_PRICE.format('price')} IS NULL OR abs({_PRICE.format('price')}) >= 100000000)"
PRODUCT_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT id, coalesce(status = 'publish', false) AS published, {_CLEAN.format("coalesce(name, '')")} AS title,
                  coalesce(slug, '') AS slug, coalesce(sku, '') AS sku,
                  CASE WHEN NOT ({_TOO_LARGE}) THEN {_CENTS.format('price')} END AS price,
                  CASE WHEN stock_status = 'instock' THEN 'in_stock' ELSE 'out_of_stock' END AS stock_status,
                  feed_pos, fetched_at FROM product_feed),
c AS (SELECT *, lag((published, title, slug, sku, price, stock_status)) OVER w AS b, row_number() OVER w AS n FROM r
      WINDOW w AS (PARTITION BY id ORDER BY feed_pos)),
f AS (SELECT * FROM c WHERE n = 1 OR b IS DISTINCT FROM (published, title, slug, sku, price, stock_status))
SELECT id, row_number() OVER w AS version, published, title, slug, sku, price, stock_status, feed_pos AS from_pos,
       lead(feed_pos) OVER w AS to_pos, fetched_at AS seen_at
FROM f WINDOW w AS (PARTITION BY id ORDER BY feed_pos)"""
