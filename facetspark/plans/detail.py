"""Detail jobs: product records, card extras and display fields.

Jobs that look products up by slug resolve every slug the request log asked
for, which is how the catalog answers product pages in bulk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetspark.operators import detail as D
from facetspark.operators.substitutes import find_substitutes
from facetspark.sources.catalog import read_table, scan_catalog

_FOLD = "regexp_replace(lower(strip_accents({0})), '\\s+$', '')"
_TOP = "top AS (SELECT * FROM catalog_products WHERE parent_id IS NULL)"
_LINKED = """linked AS (SELECT l.product_id, t.* FROM (SELECT DISTINCT product_id, taxonomy_id FROM catalog_links) l
                        JOIN catalog_terms t ON t.id = l.taxonomy_id)"""
_SLUGS = f"""slugs AS (SELECT DISTINCT {_FOLD.format('slug')} AS k FROM request_log WHERE slug IS NOT NULL),
found AS (SELECT p.id, p.slug FROM top p WHERE {_FOLD.format('p.slug')} IN (SELECT k FROM slugs))"""


def _requested_slugs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "request_log").select("slug").where("slug IS NOT NULL")


def run_attach_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's collection terms in id order."""
    c = scan_catalog(spark, base_dir)
    return D.attach_collections(c.products, c.terms, c.links)


ATTACH_COLLECTIONS_SQL = f"""
WITH {_TOP}, {_LINKED},
c AS (SELECT product_id, list({{'id': id, 'name': name, 'slug': slug}} ORDER BY id) AS v FROM linked
      WHERE type = 'collection' GROUP BY product_id)
SELECT p.id, coalesce(c.v, []) AS collections FROM top p LEFT JOIN c ON c.product_id = p.id"""


def run_attach_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's categories, roots first."""
    c = scan_catalog(spark, base_dir)
    return D.attach_categories(c.products, c.terms, c.links)


ATTACH_CATEGORIES_SQL = f"""
WITH {_TOP}, {_LINKED},
c AS (SELECT product_id, list({{'id': id, 'name': name, 'slug': slug, 'parent_id': parent_id}}
                              ORDER BY parent_id IS NOT NULL, id) AS v
      FROM linked WHERE type = 'category' GROUP BY product_id)
SELECT p.id, coalesce(c.v, []) AS categories FROM top p LEFT JOIN c ON c.product_id = p.id"""


def run_primary_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The card's main category: highest-id non-root, else highest-id root."""
    c = scan_catalog(spark, base_dir)
    return D.primary_category(c.products, c.terms, c.links)


PRIMARY_CATEGORY_SQL = f"""
WITH {_TOP}, {_LINKED},
c AS (SELECT product_id, arg_max(id, (parent_id IS NOT NULL, id)) AS cid, arg_max(name, (parent_id IS NOT NULL, id)) AS cname
      FROM linked WHERE type = 'category' GROUP BY product_id)
SELECT p.id, c.cid AS category_id, c.cname AS category_name FROM top p LEFT JOIN c ON c.product_id = p.id"""


def run_last_collection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection term with the highest id."""
    c = scan_catalog(spark, base_dir)
    return D.last_collection(c.products, c.terms, c.links)


LAST_COLLECTION_SQL = f"""
WITH {_TOP}, {_LINKED},
c AS (SELECT product_id, max(id) AS cid, arg_max(name, id) AS cname FROM linked WHERE type = 'collection' GROUP BY product_id)
SELECT p.id, c.cid AS collection_id, c.cname AS collection_name FROM top p LEFT JOIN c ON c.product_id = p.id"""


def run_attach_terms_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """All linked terms grouped by type with cached counts."""
    c = scan_catalog(spark, base_dir)
    return D.attach_terms_by_type(c.products, c.terms, c.links)


_BY_TYPE = f"""
by_type AS (SELECT product_id, type, list({{'id': id, 'name': name, 'slug': slug, 'count': count}}
                                          ORDER BY {_FOLD.format('name')}, id) AS v
            FROM linked GROUP BY product_id, type),
tmap AS (SELECT product_id, map_from_entries(list({{'k': type, 'v': v}})) AS terms FROM by_type GROUP BY product_id)"""

ATTACH_TERMS_BY_TYPE_SQL = f"""
WITH {_TOP}, {_LINKED}, {_BY_TYPE}
SELECT p.id, coalesce(tmap.terms, MAP {{}}) AS terms FROM top p LEFT JOIN tmap ON tmap.product_id = p.id"""


def run_attach_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Custom fields in key order, repeats kept."""
    c = scan_catalog(spark, base_dir)
    return D.attach_meta(c.products, c.meta)


_META = """m AS (SELECT product_id, list({'key': meta_key, 'value': coalesce(meta_value, '')} ORDER BY meta_key, pos) AS v
      FROM catalog_meta GROUP BY product_id)"""

ATTACH_META_SQL = f"""
WITH {_TOP}, {_META}
SELECT p.id, coalesce(m.v, []) AS meta FROM top p LEFT JOIN m ON m.product_id = p.id"""


def run_attach_variations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child variations in title order."""
    return D.attach_variations(read_table(spark, base_dir, "catalog_products"))


_VARS = f"""v AS (SELECT parent_id, list({{'id': id, 'sku': coalesce(sku, ''), 'title': title, 'slug': slug, 'price': price,
                                     'image_url': coalesce(image_url, ''), 'stock_status': stock_status}}
                                    ORDER BY {_FOLD.format('title')}, id) AS v
      FROM catalog_products WHERE parent_id IS NOT NULL GROUP BY parent_id)"""

ATTACH_VARIATIONS_SQL = f"""
WITH {_TOP}, {_VARS}
SELECT p.id, coalesce(v.v, []) AS variations FROM top p LEFT JOIN v ON v.parent_id = p.id"""


def run_lookup_by_slug(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolve every slug the request log asked for."""
    return D.lookup_by_slug(read_table(spark, base_dir, "catalog_products"), _requested_slugs(spark, base_dir))


LOOKUP_BY_SLUG_SQL = f"WITH {_TOP}, {_SLUGS} SELECT id, slug FROM found"


def run_product_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cards of those products with collections in name order."""
    c = scan_catalog(spark, base_dir)
    return D.product_summary(c.products, c.terms, c.links, _requested_slugs(spark, base_dir))


PRODUCT_SUMMARY_SQL = f"""
WITH {_TOP}, {_SLUGS}, {_LINKED},
c AS (SELECT product_id, list(name ORDER BY {_FOLD.format('name')}, id) AS v FROM linked WHERE type = 'collection' GROUP BY product_id)
SELECT p.id, coalesce(p.sku, '') AS sku, p.title, p.slug, coalesce(p.short_description, '') AS short_description, p.price,
       coalesce(p.image_url, '') AS image_url, p.stock_status, p.product_type, coalesce(c.v, []) AS collections
FROM top p JOIN found f ON f.id = p.id LEFT JOIN c ON c.product_id = p.id"""


def run_product_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full records of every top-level product."""
    c = scan_catalog(spark, base_dir)
    return D.product_detail(c.products, c.terms, c.links, c.meta)


PRODUCT_DETAIL_SQL = f"""
WITH {_TOP}, {_LINKED}, {_BY_TYPE}, {_META}, {_VARS},
c AS (SELECT product_id, list(name ORDER BY {_FOLD.format('name')}, id) AS v FROM linked WHERE type = 'collection' GROUP BY product_id)
SELECT p.id, coalesce(p.sku, '') AS sku, p.title, p.slug, coalesce(p.description, '') AS description,
       coalesce(p.short_description, '') AS short_description, p.price, coalesce(p.image_url, '') AS image_url,
       p.stock_status, p.product_type, coalesce(tmap.terms, MAP {{}}) AS terms, coalesce(c.v, []) AS collections,
       coalesce(m.v, []) AS meta, coalesce(v.v, []) AS variations
FROM top p LEFT JOIN tmap ON tmap.product_id = p.id LEFT JOIN c ON c.product_id = p.id
LEFT JOIN m ON m.product_id = p.id LEFT JOIN v ON v.parent_id = p.id"""


def run_present_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price label, stock flag, readable type labels and variation count."""
    c = scan_catalog(spark, base_dir)
    return D.present_products(c.products, c.terms, c.links)


PRESENT_PRODUCTS_SQL = f"""
WITH {_TOP}, {_LINKED},
types AS (SELECT product_id, list(DISTINCT type ORDER BY type) AS types FROM linked GROUP BY product_id),
labels AS (SELECT product_id, list_transform(types, lambda x: array_to_string(list_transform(
              list_filter(regexp_split_to_array(regexp_replace(x, '^pa_', ''), '[_\\-\\s]+'), lambda y: y <> ''),
              lambda y: upper(y[1]) || y[2:]), ' ')) AS type_labels FROM types),
vc AS (SELECT parent_id, count(*) AS n FROM catalog_products WHERE parent_id IS NOT NULL GROUP BY parent_id)
SELECT p.id, CASE WHEN p.price <= 0 THEN 'Price on request' ELSE '$' || printf('%.2f', p.price) END AS price_label,
       p.stock_status = 'in_stock' AS in_stock, coalesce(labels.type_labels, []) AS type_labels, coalesce(vc.n, 0) AS variation_count
FROM top p LEFT JOIN labels ON labels.product_id = p.id LEFT JOIN vc ON vc.parent_id = p.id"""


def run_find_substitutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five in-stock products most like each out-of-stock one."""
    c = scan_catalog(spark, base_dir)
    return find_substitutes(c.products, c.terms, c.links)


FIND_SUBSTITUTES_SQL = """
WITH cats AS (SELECT l.product_id, arg_max(t.id, (t.parent_id IS NOT NULL, t.id)) AS c
              FROM catalog_links l JOIN catalog_terms t ON t.id = l.taxonomy_id WHERE t.type = 'category' GROUP BY 1),
p AS (SELECT p.id, p.stock_status, cats.c FROM catalog_products p JOIN cats ON cats.product_id = p.id WHERE p.parent_id IS NULL),
l AS (SELECT DISTINCT product_id, taxonomy_id FROM catalog_links JOIN catalog_terms t ON t.id = taxonomy_id
      WHERE lower(regexp_replace(t.name, '^\\s+|\\s+$', '', 'g')) NOT IN ('n/a', 'na', 'n-a', 'n\\a')),
pairs AS (SELECT a.id AS product_id, b.id AS substitute_id,
                 (SELECT count(*) FROM l x JOIN l y ON x.taxonomy_id = y.taxonomy_id WHERE x.product_id = a.id AND y.product_id = b.id) AS shared
          FROM p a JOIN p b ON a.c = b.c WHERE a.stock_status = 'out_of_stock' AND b.stock_status = 'in_stock')
SELECT product_id, position, substitute_id, shared FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared DESC, substitute_id)::INTEGER AS position FROM pairs)
WHERE position <= 5"""
