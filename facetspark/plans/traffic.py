"""Reports on how the shop answers its staff, from the request log and the shop's access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetspark.operators import traffic as T
from facetspark.sources.catalog import read_table

_FOLD = "regexp_replace(lower(strip_accents({0})), '\\s+$', '')"
_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
_ANSWERED = f"""lk AS (SELECT s.token, s.user_id, s.created_at, s.expires_at FROM login_sessions s JOIN staff_accounts a ON a.id = s.user_id),
top AS (SELECT {_FOLD.format('slug')} AS k, min(id) AS id FROM catalog_products WHERE parent_id IS NULL GROUP BY 1),
asked AS (SELECT r.*, lk.user_id, top.id AS product_id FROM request_log r
    LEFT JOIN lk ON r.token <> '' AND lk.token = r.token AND lk.created_at <= r.ts AND r.ts < lk.expires_at
    LEFT JOIN top ON top.k = {_FOLD.format('r.slug')})"""


def _tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, name) for name in names]


def run_search_follow_through(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches per text, how many led to a product page, and the pages seen."""
    return T.search_follow_through(*_tables(spark, base_dir, "request_log", "login_sessions", "staff_accounts", "catalog_products"))


SEARCH_FOLLOW_THROUGH_SQL = f"""WITH {_ANSWERED},
e AS (SELECT token, ts, req_id, product_id IS NOT NULL AS v, CASE WHEN path IN ('/products', '/api/v1/products')
             THEN {_FOLD.format(f"coalesce({_TRIM.format('search')}, '')")} END AS t
      FROM asked WHERE user_id IS NOT NULL),
p AS (SELECT *, last_value(t IGNORE NULLS) OVER (PARTITION BY token ORDER BY ts, req_id
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS shown FROM e),
s AS (SELECT *, coalesce(t <> '', false) AND t IS DISTINCT FROM shown AS starts FROM p),
n AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY token ORDER BY ts, req_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run FROM s),
vs AS (SELECT shown AS search, count(DISTINCT (token, run)) AS opened, count(*) AS views FROM n WHERE v AND shown <> '' GROUP BY 1)
SELECT t AS search, count(*) AS searches, coalesce(any_value(opened), 0) AS opened, coalesce(any_value(views), 0) AS views
FROM n LEFT JOIN vs ON vs.search = n.t WHERE starts GROUP BY t"""


def run_service_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, server errors and response times per day and route."""
    return T.service_report(*_tables(spark, base_dir, "request_log", "response_log"))


SERVICE_REPORT_SQL = """
SELECT CAST(timezone('UTC', r.ts) AS DATE) AS day,
       CASE WHEN starts_with(path, '/product/') THEN '/product/:slug'
            WHEN path IN ('/products', '/api/v1/products', '/login') THEN path ELSE 'other' END AS route,
       count(*) AS requests, count(a.req_id) AS answered, count(*) FILTER (WHERE a.status >= 500) AS errors,
       quantile_disc(latency_us, 0.5) AS p50_us, quantile_disc(latency_us, 0.95) AS p95_us, quantile_disc(latency_us, 0.99) AS p99_us
FROM request_log r LEFT JOIN response_log a ON a.req_id = r.req_id GROUP BY 1, 2"""


def run_compare_served_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that the shop answered otherwise than the stored tables would."""
    return T.compare_served_answers(*_tables(spark, base_dir, "request_log", "response_log", "login_sessions", "staff_accounts", "catalog_products"))


COMPARE_SERVED_ANSWERS_SQL = f"""WITH {_ANSWERED},
x AS (SELECT req_id, path, CASE WHEN user_id IS NULL AND path = '/api/v1/products' THEN 401 WHEN user_id IS NULL THEN 303
                                WHEN starts_with(path, '/product/') AND product_id IS NULL THEN 404 ELSE 200 END AS expected
      FROM asked WHERE path IN ('/products', '/api/v1/products') OR starts_with(path, '/product/'))
SELECT x.req_id, x.path, a.status AS served, x.expected FROM x JOIN response_log a ON a.req_id = x.req_id WHERE a.status <> x.expected"""
