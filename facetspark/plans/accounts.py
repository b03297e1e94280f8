"""Account and request-log jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from facetspark.operators import accounts as A
from facetspark.plans.storage import output_dir
from facetspark.sources.catalog import read_table

# The run time of the example account merge.
RUN_TS = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
MODE = "upsert"

_LOOKUP = """lk AS (SELECT s.token, s.user_id, a.email, s.created_at, s.expires_at
                    FROM login_sessions s JOIN staff_accounts a ON a.id = s.user_id),
attributed AS (SELECT r.req_id, r.ts, r.path, lk.user_id, lk.email FROM request_log r
               LEFT JOIN lk ON r.token <> '' AND lk.token = r.token AND lk.created_at <= r.ts AND r.ts < lk.expires_at)"""


def _tables(spark: SparkSession, base_dir: str):
    return (
        read_table(spark, base_dir, "request_log"),
        read_table(spark, base_dir, "login_sessions"),
        read_table(spark, base_dir, "staff_accounts"),
    )


def run_attribute_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account behind each request's live session."""
    return A.attribute_requests(*_tables(spark, base_dir))


ATTRIBUTE_REQUESTS_SQL = f"WITH {_LOOKUP} SELECT req_id, user_id, email FROM attributed"


def run_account_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per account and day by route kind."""
    return A.account_activity(*_tables(spark, base_dir))


ACCOUNT_ACTIVITY_SQL = f"""WITH {_LOOKUP}
SELECT user_id, any_value(email) AS email, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE path IN ('/products', '/api/v1/products')) AS listings,
       count(*) FILTER (WHERE starts_with(path, '/product/')) AS details,
       count(*) FILTER (WHERE path NOT IN ('/products', '/api/v1/products') AND NOT starts_with(path, '/product/')) AS others
FROM attributed WHERE user_id IS NOT NULL GROUP BY user_id, day"""


def run_detail_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product each product-page request showed, or not-found."""
    return A.detail_requests(read_table(spark, base_dir, "request_log"), read_table(spark, base_dir, "catalog_products"))


_FOLD = "regexp_replace(lower(strip_accents({0})), '\\s+$', '')"
DETAIL_REQUESTS_SQL = f"""
WITH top AS (SELECT id, {_FOLD.format('slug')} AS k FROM catalog_products WHERE parent_id IS NULL),
m AS (SELECT k, min(id) AS id FROM top GROUP BY k)
SELECT r.req_id, r.slug, m.id AS product_id, m.id IS NOT NULL AS found
FROM request_log r LEFT JOIN m ON m.k = {_FOLD.format('r.slug')} WHERE r.slug IS NOT NULL"""


def run_upsert_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the account list in upsert mode; writes the accounts and the rejected lines."""
    merged, rejects = A.upsert_accounts(
        read_table(spark, base_dir, "staff_accounts"), read_table(spark, base_dir, "account_imports"), MODE, RUN_TS
    )
    out = output_dir(spark, "upsert_accounts")
    rejects.write.parquet(f"{out}/rejects")
    merged.write.parquet(f"{out}/accounts")
    return spark.read.parquet(f"{out}/accounts")


_KEY = "lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))"
_UUID = "substr(md5('account:' || {0}), 1, 8) || '-' || substr(md5('account:' || {0}), 9, 4) || '-' || substr(md5('account:' || {0}), 13, 4) || '-' || substr(md5('account:' || {0}), 17, 4) || '-' || substr(md5('account:' || {0}), 21, 12)"
UPSERT_ACCOUNTS_SQL = f"""
WITH v AS (SELECT line_no, {_KEY} AS k, password_hash AS h FROM account_imports
           WHERE coalesce({_KEY}, '') <> '' AND coalesce(password_hash, '') <> ''),
agg AS (SELECT k, arg_max(h, line_no) AS h FROM v GROUP BY k),
s AS (SELECT {_KEY} AS k, password_hash, created_at, id FROM staff_accounts)
SELECT coalesce(s.k, agg.k) AS email, coalesce(agg.h, s.password_hash) AS password_hash,
       coalesce(s.created_at, TIMESTAMPTZ '2026-01-01 00:00:00+00') AS created_at,
       coalesce(s.id, {_UUID.format('agg.k')}) AS id
FROM s FULL JOIN agg ON s.k = agg.k"""


def run_product_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product pages served per product and day."""
    return A.product_views(read_table(spark, base_dir, "request_log"), read_table(spark, base_dir, "catalog_products"))


PRODUCT_VIEWS_SQL = f"""
WITH top AS (SELECT id, {_FOLD.format('slug')} AS k FROM catalog_products WHERE parent_id IS NULL),
m AS (SELECT k, min(id) AS id FROM top GROUP BY k)
SELECT m.id AS product_id, CAST(timezone('UTC', r.ts) AS DATE) AS day, count(*) AS views
FROM request_log r JOIN m ON m.k = {_FOLD.format('r.slug')} WHERE r.slug IS NOT NULL GROUP BY 1, 2"""
