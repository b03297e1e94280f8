"""Search jobs over the stored catalog, with example filters.

The example filter is the shop's typical browse: products under the Fabrics
or Drapery categories, cheapest first, first page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetspark.operators import search as S
from facetspark.plans.storage import output_dir
from facetspark.sources.catalog import read_table, scan_catalog

EXAMPLE_FILTER = S.SearchFilter(categories=("Fabrics", "Drapery"))
EXAMPLE_SORT = "price_asc"
EXAMPLE_PAGE = 1
EXAMPLE_SEARCH = " Linen "
EXAMPLE_TERM = ("pa_color", "CREME")
EXAMPLE_ALL_TERMS = ("pa_features", ("Blackout", "washable", " ", "BLACKOUT"))
EXAMPLE_COLLECTION = "Night"
EXAMPLE_CATEGORIES = ("Fabrics", "drapery", "")

# DuckDB forms of the shared rules, used by the SQL below.
_FOLD = "regexp_replace(lower(strip_accents({0})), '\\s+$', '')"
_TERMS = f"terms AS (SELECT id, type, name, parent_id, {_FOLD.format('name')} AS k FROM catalog_terms)"
_TOP = "top AS (SELECT * FROM catalog_products WHERE parent_id IS NULL)"
_EXAMPLE_WHERE = """
    EXISTS (SELECT 1 FROM catalog_links l JOIN terms c ON c.id = l.taxonomy_id JOIN terms pa ON pa.id = c.parent_id
            WHERE l.product_id = p.id AND c.type = 'category' AND pa.k IN ('fabrics', 'drapery'))"""


def _table(spark: SparkSession, base_dir: str) -> DataFrame:
    c = scan_catalog(spark, base_dir)
    return S.build_search_table(c.products, c.terms, c.links)


def run_scan_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Make the four stored tables available as views under their names; return the products."""
    c = scan_catalog(spark, base_dir)
    for name, table in (("products", c.products), ("terms", c.terms), ("links", c.links), ("meta", c.meta)):
        table.createOrReplaceTempView(f"catalog_{name}")
    return c.products


SCAN_CATALOG_SQL = "SELECT * FROM catalog_products"


def run_top_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that are not variations, the base of every listing."""
    return S.top_level(read_table(spark, base_dir, "catalog_products"))


TOP_LEVEL_SQL = "SELECT * FROM catalog_products WHERE parent_id IS NULL"


def run_project_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card columns of top-level products, '' for missing text."""
    return S.project_cards(read_table(spark, base_dir, "catalog_products"))


PROJECT_CARDS_SQL = """
SELECT id, coalesce(sku, '') AS sku, title, slug, coalesce(short_description, '') AS short_description,
       price, coalesce(image_url, '') AS image_url, stock_status, product_type
FROM catalog_products WHERE parent_id IS NULL"""


def run_build_search_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the search table and write it, sorted by slug key for lookups."""
    path = output_dir(spark, "search_table")
    _table(spark, base_dir).sortWithinPartitions("slug_key").write.parquet(path)
    return spark.read.parquet(path)


def run_leaf_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category terms with no child, the collection facet's options."""
    return S.leaf_categories(read_table(spark, base_dir, "catalog_terms"))


LEAF_CATEGORIES_SQL = """
SELECT id, name, parent_id FROM catalog_terms t
WHERE type = 'category' AND NOT EXISTS (SELECT 1 FROM catalog_terms c WHERE c.parent_id = t.id)"""


def run_drop_placeholders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Terms whose names are not placeholders such as N/A."""
    return S.drop_placeholders(read_table(spark, base_dir, "catalog_terms"))


DROP_PLACEHOLDERS_SQL = """
SELECT id, type, name FROM catalog_terms
WHERE lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) NOT IN ('n/a', 'na', 'n-a', 'n\\a')"""


def run_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose folded title or SKU contains the search text, with LIKE wildcards and escapes."""
    return S.search(_table(spark, base_dir), EXAMPLE_SEARCH)


SEARCH_SQL = f"""
SELECT id FROM catalog_products
WHERE parent_id IS NULL AND ({_FOLD.format('title')} LIKE '%linen%' ESCAPE '\\'
                             OR {_FOLD.format('sku')} LIKE '%linen%' ESCAPE '\\')"""


def run_has_term(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products linked to a term of one type and folded name."""
    return S.has_term(_table(spark, base_dir), *EXAMPLE_TERM)


HAS_TERM_SQL = f"""
WITH {_TERMS}, {_TOP}
SELECT p.id FROM top p WHERE EXISTS (
  SELECT 1 FROM catalog_links l JOIN terms t ON t.id = l.taxonomy_id
  WHERE l.product_id = p.id AND t.type = 'pa_color' AND t.k = 'creme')"""


def run_has_all_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products carrying every chosen value of one facet type."""
    return S.has_all_terms(_table(spark, base_dir), *EXAMPLE_ALL_TERMS)


HAS_ALL_TERMS_SQL = f"""
WITH {_TERMS}, {_TOP}
SELECT p.id FROM top p WHERE
  EXISTS (SELECT 1 FROM catalog_links l JOIN terms t ON t.id = l.taxonomy_id
          WHERE l.product_id = p.id AND t.type = 'pa_features' AND t.k = 'blackout')
  AND EXISTS (SELECT 1 FROM catalog_links l JOIN terms t ON t.id = l.taxonomy_id
          WHERE l.product_id = p.id AND t.type = 'pa_features' AND t.k = 'washable')"""


def run_in_collection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products linked to a category of the chosen name, at any depth."""
    return S.in_collection(_table(spark, base_dir), EXAMPLE_COLLECTION)


IN_COLLECTION_SQL = f"""
WITH {_TERMS}, {_TOP}
SELECT p.id FROM top p WHERE EXISTS (
  SELECT 1 FROM catalog_links l JOIN terms t ON t.id = l.taxonomy_id
  WHERE l.product_id = p.id AND t.type = 'category' AND t.k = 'night')"""


def run_in_any_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products with a linked category directly under one of the chosen names."""
    return S.in_any_category(_table(spark, base_dir), EXAMPLE_CATEGORIES)


IN_ANY_CATEGORY_SQL = f"""
WITH {_TERMS}, {_TOP}
SELECT p.id FROM top p WHERE EXISTS (
  SELECT 1 FROM catalog_links l JOIN terms c ON c.id = l.taxonomy_id JOIN terms pa ON pa.id = c.parent_id
  WHERE l.product_id = p.id AND c.type = 'category' AND pa.k IN ('fabrics', 'drapery'))"""


def run_filter_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids passing a whole faceted filter."""
    return S.filter_products(_table(spark, base_dir), EXAMPLE_FILTER)


FILTER_PRODUCTS_SQL = f"WITH {_TERMS}, {_TOP} SELECT p.id FROM top p WHERE {_EXAMPLE_WHERE}"


def run_count_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of products passing a filter."""
    return S.count_matches(_table(spark, base_dir), EXAMPLE_FILTER)


COUNT_MATCHES_SQL = f"WITH {_TERMS}, {_TOP} SELECT count(*) AS total FROM top p WHERE {_EXAMPLE_WHERE}"

_RANKED = f"""
WITH {_TERMS}, {_TOP},
ranked AS (SELECT row_number() OVER (ORDER BY price ASC, id ASC)::INTEGER AS position, p.*
           FROM top p WHERE {_EXAMPLE_WHERE})"""


def run_sort_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """All matches with positions under one of five sort keys."""
    return S.sort_products(_table(spark, base_dir), EXAMPLE_FILTER, EXAMPLE_SORT)


SORT_PRODUCTS_SQL = f"{_RANKED} SELECT position, id FROM ranked"


def run_paginate(spark: SparkSession, base_dir: str) -> DataFrame:
    """One 30-row page of a sorted result, as a bounded top-k."""
    return S.paginate(_table(spark, base_dir), EXAMPLE_FILTER, EXAMPLE_SORT, EXAMPLE_PAGE)


PAGINATE_SQL = f"{_RANKED} SELECT position, id FROM ranked WHERE position BETWEEN 1 AND 30"


def run_page_envelope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total, page count and navigation flags."""
    return S.page_envelope(_table(spark, base_dir), EXAMPLE_FILTER, EXAMPLE_PAGE)


PAGE_ENVELOPE_SQL = f"""
WITH {_TERMS}, {_TOP}, c AS (SELECT count(*) AS total FROM top p WHERE {_EXAMPLE_WHERE})
SELECT total, 1::INTEGER AS page, 30::INTEGER AS page_size,
       CAST(ceil(total / 30.0) AS BIGINT) AS total_pages, false AS has_prev, 1 < ceil(total / 30.0) AS has_next
FROM c"""


def run_catalog_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: one page of cards for the example browse filter."""
    return S.catalog_page(_table(spark, base_dir), EXAMPLE_FILTER, EXAMPLE_SORT, EXAMPLE_PAGE)


CATALOG_PAGE_SQL = f"""
{_RANKED},
cats AS (SELECT l.product_id, t.id, t.name, t.parent_id FROM catalog_links l JOIN terms t ON t.id = l.taxonomy_id
         WHERE t.type = 'category'),
prim AS (SELECT product_id, arg_max(name, (parent_id IS NOT NULL, id)) AS primary_category FROM cats GROUP BY product_id),
colls AS (SELECT l.product_id, list(t.name ORDER BY t.id) AS collections
          FROM (SELECT DISTINCT product_id, taxonomy_id FROM catalog_links) l JOIN terms t ON t.id = l.taxonomy_id
          WHERE t.type = 'collection' GROUP BY l.product_id)
SELECT r.position, r.id, coalesce(r.sku, '') AS sku, r.title, r.slug, coalesce(r.short_description, '') AS short_description,
       r.price, coalesce(r.image_url, '') AS image_url, r.stock_status, r.product_type,
       (SELECT count(*) FROM ranked) AS total, prim.primary_category,
       coalesce(colls.collections, []::VARCHAR[]) AS collections
FROM ranked r LEFT JOIN prim ON prim.product_id = r.id LEFT JOIN colls ON colls.product_id = r.id
WHERE r.position BETWEEN 1 AND 30"""


def run_facet_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products per brand and attribute option under the filter."""
    return S.facet_attributes(_table(spark, base_dir), EXAMPLE_FILTER)


_FACET_BASE = f"""
WITH {_TERMS}, {_TOP},
leaf AS (SELECT * FROM terms t WHERE type = 'category' AND NOT EXISTS (SELECT 1 FROM catalog_terms c WHERE c.parent_id = t.id)),
matched AS (SELECT p.id FROM top p WHERE {_EXAMPLE_WHERE}),
no_cat AS (SELECT p.id FROM top p),
attrs AS (SELECT t.type AS facet, t.k, min(t.name) AS name, count(DISTINCT m.id) AS count
          FROM matched m JOIN catalog_links l ON l.product_id = m.id JOIN terms t ON t.id = l.taxonomy_id
          WHERE t.type IN ('brand', 'pa_application', 'pa_color', 'pa_composition', 'pa_features') GROUP BY t.type, t.k),
colls AS (SELECT 'collections' AS facet, t.k, min(t.name) AS name, count(DISTINCT m.id) AS count
          FROM matched m JOIN catalog_links l ON l.product_id = m.id JOIN leaf t ON t.id = l.taxonomy_id GROUP BY t.k),
cats AS (SELECT 'categories' AS facet, pa.k, min(pa.name) AS name, count(DISTINCT m.id) AS count
         FROM no_cat m JOIN catalog_links l ON l.product_id = m.id JOIN terms c ON c.id = l.taxonomy_id
         JOIN terms pa ON pa.id = c.parent_id WHERE c.type = 'category' GROUP BY pa.k)"""

FACET_ATTRIBUTES_SQL = f"{_FACET_BASE} SELECT facet AS type, name, count FROM attrs"
FACET_COLLECTIONS_SQL = f"{_FACET_BASE} SELECT name, count FROM colls"
FACET_CATEGORIES_SQL = f"{_FACET_BASE} SELECT name, count FROM cats"
FACET_PANEL_SQL = f"""{_FACET_BASE}
SELECT CASE WHEN facet = 'brand' THEN 'brands' ELSE facet END AS facet, name, count
FROM (SELECT * FROM attrs UNION ALL SELECT * FROM colls UNION ALL SELECT * FROM cats)
WHERE lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) NOT IN ('n/a', 'na', 'n-a', 'n\\a')"""


def run_facet_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products per leaf-category name, ignoring the collection condition."""
    return S.facet_collections(_table(spark, base_dir), EXAMPLE_FILTER)


def run_facet_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct products per parent-category name, ignoring the category condition."""
    return S.facet_categories(_table(spark, base_dir), EXAMPLE_FILTER)


def run_facet_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The side panel: all facets, placeholders hidden."""
    return S.facet_panel(_table(spark, base_dir), EXAMPLE_FILTER)


CHOSEN_FILTER = S.SearchFilter(brands=("Housebrand",))


def run_mark_facet_choices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The side panel of a brand's products in display order, the brand marked."""
    return S.mark_facet_choices(_table(spark, base_dir), CHOSEN_FILTER)


_CHOSEN_WHERE = """EXISTS (SELECT 1 FROM catalog_links l JOIN terms t ON t.id = l.taxonomy_id
                                 WHERE l.product_id = p.id AND t.type = 'brand' AND t.k = 'housebrand')"""
MARK_FACET_CHOICES_SQL = f"""
WITH panel AS ({FACET_PANEL_SQL.replace(_EXAMPLE_WHERE, _CHOSEN_WHERE).replace("no_cat AS (SELECT p.id FROM top p)", "no_cat AS (SELECT id FROM matched)")})
SELECT (row_number() OVER (ORDER BY list_position(['brands', 'collections', 'categories', 'pa_application', 'pa_color', 'pa_composition',
        'pa_features'], facet), {_FOLD.format('name')}))::INTEGER AS position, facet, name, count, facet = 'brands' AND name = 'Housebrand' AS selected
FROM panel"""


def run_export_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the example page as JSON documents and return what was written."""
    docs = S.export_documents(_table(spark, base_dir), EXAMPLE_FILTER, EXAMPLE_SORT, EXAMPLE_PAGE)
    path = f"{output_dir(spark, 'export_json')}/documents"
    docs.write.json(path)
    return spark.read.schema("position int, doc string").json(path)
