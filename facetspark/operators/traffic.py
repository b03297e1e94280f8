"""How the shop answers its staff: searches that lead to products, response times, answers that a replay contradicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetspark.functions import fold, utrim
from facetspark.operators.accounts import DETAIL_PREFIX, LISTING_PATHS, attribute_requests, slug_products, utc_day
from facetspark.operators.ordering import with_last_before
from facetspark.operators.skew import lookup_join
from facetspark.storage import shared_dir

PERCENTILES = (50, 95, 99)
SLICE_SECONDS = 3600
ROUTES = (*LISTING_PATHS, "/login")


def _listing_texts(rows: DataFrame) -> DataFrame:
    """``rows`` with ``text``: the folded search text of a listing, '' for none; null for other requests.

    Only distinct texts are folded.
    """
    raw = F.when(F.col("path").isin(*LISTING_PATHS), F.coalesce(utrim("search"), F.lit("")))
    rows = rows.withColumn("raw_text", raw).drop("search", "path")
    texts = rows.select("raw_text").where(F.col("raw_text").isNotNull()).distinct().withColumn("text", fold("raw_text"))
    return lookup_join(rows, texts, "raw_text", "req_id").drop("raw_text")


def search_follow_through(requests: DataFrame, sessions: DataFrame, accounts: DataFrame, products: DataFrame,
                          slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """(search, searches, opened, views): how often signed-in staff open products after a search.

    A search is a run of one token's listings with the same text; paging and
    sorting don't end it. A product page belongs to the search of the last
    listing before it. One token may carry a large part of the log, so its
    requests are handled in slices of ``slice_seconds``; a search that goes on
    in the next slice stays one search.
    """
    shared_dir(requests.sparkSession)
    carried = ("ts", "token", "path", "search", "slug")
    signed_in = attribute_requests(requests, sessions, accounts, carry=carried).where(F.col("user_id").isNotNull())
    rows = lookup_join(signed_in.drop("user_id", "email"), slug_products(requests, products), "slug", "req_id")
    rows = _listing_texts(rows.withColumn("is_view", F.col("product_id").isNotNull()).drop("slug", "product_id"))
    hour = F.floor(F.unix_micros("ts") / (slice_seconds * 1_000_000))
    rows = rows.where(F.col("text").isNotNull() | F.col("is_view")).withColumn("slice", hour).checkpoint()

    order = ["ts", "req_id"]
    rows = with_last_before(rows, "token", "slice", order, "text", "shown")
    starts = F.coalesce(F.col("text") != "", F.lit(False)) & ~F.col("text").eqNullSafe(F.col("shown"))
    views = F.col("is_view") & F.coalesce(F.col("shown") != "", F.lit(False))
    rows = rows.withColumn("starts", starts).withColumn("views", views)
    # The first product page after a search's start is the one that opens it.
    rows = rows.withColumn("event", F.when(F.col("starts"), F.lit("start")).when(F.col("views"), F.lit("view"))).checkpoint()
    rows = with_last_before(rows, "token", "slice", order, "event", "last_event")
    opens = F.col("views") & (F.col("last_event") == "start")

    def counted(text: str, searches: Column, opened: Column, viewed: Column) -> Column:
        return F.struct(F.col(text).alias("search"), searches.cast("long").alias("searches"), opened.cast("long").alias("opened"), viewed.cast("long").alias("views"))

    no = F.lit(False)
    parts = F.array(counted("text", F.col("starts"), no, no), counted("shown", no, opens, F.col("views")))
    return (
        rows.select(F.explode(F.filter(parts, lambda p: p["searches"] + p["views"] > 0)).alias("p"))
        .groupBy("p.search")
        .agg(*(F.sum(f"p.{c}").alias(c) for c in ("searches", "opened", "views")))
    )


def route(path: Column | str) -> Column:
    """The route that serves a path: product pages are one route, unknown paths are 'other'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.when(p.startswith(DETAIL_PREFIX), F.lit("/product/:slug")).when(p.isin(*ROUTES), p).otherwise(F.lit("other"))


def service_report(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """(day, route, requests, answered, errors, p50_us, p95_us, p99_us) per UTC day and route.

    A percentile is the smallest logged latency that so many percent of the
    group's latencies do not exceed. It comes from the counts of distinct
    latencies, so a busy route is a short sorted list of values, not one of
    all its requests.
    """
    answers = responses.select("req_id", F.lit(1).alias("answer"), (F.col("status") >= 500).cast("int").alias("error"), "latency_us")
    logged = requests.select("req_id", utc_day("ts").alias("day"), route("path").alias("route")).join(answers, "req_id", "left")
    values = logged.groupBy("day", "route", "latency_us").agg(
        F.count(F.lit(1)).alias("requests"), F.count("answer").alias("answered"), F.sum("error").alias("errors"), F.count("latency_us").alias("timed")
    )
    group = Window.partitionBy("day", "route")
    upto = F.sum("timed").over(group.orderBy(F.col("latency_us").asc_nulls_first()))
    ranked = values.withColumn("upto", upto).withColumn("all", F.sum("timed").over(group))
    reached = lambda p: F.min(F.when(100 * F.col("upto") >= p * F.col("all"), F.col("latency_us"))).alias(f"p{p}_us")
    return ranked.groupBy("day", "route").agg(
        F.sum("requests").alias("requests"), F.sum("answered").alias("answered"), F.coalesce(F.sum("errors"), F.lit(0)).alias("errors"), *map(reached, PERCENTILES)
    )


def compare_served_answers(requests: DataFrame, responses: DataFrame, sessions: DataFrame, accounts: DataFrame,
                           products: DataFrame) -> DataFrame:
    """(req_id, path, served, expected) where the shop's status differs from what the stored tables give.

    Without a live session the API answers 401 and pages redirect to the login
    (303). Signed-in staff get 404 for product pages of unknown slugs, else 200.
    """
    is_page = F.col("path").startswith(DETAIL_PREFIX)
    asked = requests.where(F.col("path").isin(*LISTING_PATHS) | is_page)
    found = lookup_join(attribute_requests(asked, sessions, accounts, carry=("path", "slug")), slug_products(asked, products), "slug", "req_id")
    expected = (
        F.when(F.col("user_id").isNull(), F.when(F.col("path") == "/api/v1/products", 401).otherwise(303))
        .when(is_page & F.col("product_id").isNull(), 404)
        .otherwise(200)
    )
    both = found.select("req_id", "path", expected.cast("int").alias("expected")).join(responses.select("req_id", F.col("status").alias("served")), "req_id")
    return both.where(F.col("served") != F.col("expected")).select("req_id", "path", "served", "expected")
