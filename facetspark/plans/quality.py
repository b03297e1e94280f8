"""Profiling and integrity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetspark.operators import quality as Q
from facetspark.plans.storage import output_dir
from facetspark.sources import pages as P
from facetspark.sources.catalog import read_table, scan_catalog

_PRODUCTS = """ok AS (SELECT page_no, body, fetched_at FROM feed_pages
               WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
latest_pages AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_no ORDER BY fetched_at DESC) AS rn FROM ok)
                 WHERE rn = 1),
el AS (SELECT page_no, unnest(from_json(body, '["JSON"]')) AS e, generate_subscripts(from_json(body, '["JSON"]'), 1) AS pos
       FROM latest_pages),
prod AS (SELECT page_no, pos, e FROM el WHERE json_type(e) = 'OBJECT'),
fields AS (SELECT k AS key, count(*) AS count FROM (SELECT unnest(list_distinct(json_keys(e))) AS k FROM prod) GROUP BY k),
attrs AS (SELECT a FROM (SELECT unnest(from_json(e->'attributes', '["JSON"]')) AS a FROM prod
          WHERE json_type(e->'attributes') = 'ARRAY') WHERE json_type(a) = 'OBJECT'),
labels AS (SELECT (CASE WHEN json_type(a->'name') = 'VARCHAR' THEN a->>'name' ELSE '' END) || ' (' ||
                  (CASE WHEN json_type(a->'slug') = 'VARCHAR' THEN a->>'slug' ELSE '' END) || ')' AS label, count(*) AS count
           FROM attrs GROUP BY 1),
metas AS (SELECT m FROM (SELECT unnest(from_json(e->'meta_data', '["JSON"]')) AS m FROM prod
          WHERE json_type(e->'meta_data') = 'ARRAY') WHERE json_type(m) = 'OBJECT' AND json_type(m->'key') = 'VARCHAR'),
meta_keys AS (SELECT m->>'key' AS meta_key, count(*) AS count FROM metas GROUP BY 1)"""


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_pages")


def run_profile_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw products per top-level JSON key."""
    return Q.profile_fields(_pages(spark, base_dir))


PROFILE_FIELDS_SQL = f"WITH {_PRODUCTS} SELECT * FROM fields"


def run_profile_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each attribute label."""
    return Q.profile_attributes(_pages(spark, base_dir))


PROFILE_ATTRIBUTES_SQL = f"WITH {_PRODUCTS} SELECT * FROM labels"


def run_profile_meta_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each custom-field key before filtering."""
    return Q.profile_meta_keys(_pages(spark, base_dir))


PROFILE_META_KEYS_SQL = f"WITH {_PRODUCTS} SELECT * FROM meta_keys"


def run_profile_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed profile report; also writes the first 30 raw products as JSON."""
    pages = _pages(spark, base_dir)
    P.sample_feed(pages).write.json(f"{output_dir(spark, 'profile_feed')}/sample")
    return Q.profile_feed(pages)


PROFILE_FEED_SQL = f"""WITH {_PRODUCTS},
report AS (SELECT 'fields' AS section, key AS label, count FROM fields
           UNION ALL SELECT 'attributes', label, count FROM labels
           UNION ALL SELECT 'meta_keys', meta_key, count FROM meta_keys)
SELECT section, label, count, (row_number() OVER (PARTITION BY section ORDER BY label))::INTEGER AS rank FROM report"""


def run_decode_feed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed product records from the saved responses; unusable responses are written aside."""
    pages, out = _pages(spark, base_dir), output_dir(spark, "decode_feed_pages")
    P.unusable_pages(pages).write.parquet(f"{out}/unusable")
    P.decode_feed_pages(pages).write.parquet(f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def run_sample_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 30 raw products, written as JSON for inspection."""
    sample = P.sample_feed(_pages(spark, base_dir))
    path = f"{output_dir(spark, 'sample_feed')}/sample"
    sample.write.json(path)
    return spark.read.schema("position int, doc string").json(path)


def run_check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored row that breaks a key, reference, not-null, enum or length rule."""
    c = scan_catalog(spark, base_dir)
    return Q.check_constraints(
        c.products, c.terms, c.links, c.meta,
        read_table(spark, base_dir, "staff_accounts"), read_table(spark, base_dir, "login_sessions"),
    )


def run_orphan_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms nothing uses, candidates for pruning after syncs."""
    c = scan_catalog(spark, base_dir)
    return Q.orphan_terms(c.terms, c.links)


ORPHAN_TERMS_SQL = """
SELECT id, type, name, slug FROM catalog_terms t
WHERE NOT EXISTS (SELECT 1 FROM catalog_links l WHERE l.taxonomy_id = t.id)
  AND NOT EXISTS (SELECT 1 FROM catalog_terms c WHERE c.parent_id = t.id)"""
