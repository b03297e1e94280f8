"""Reports over small request logs; every request, token and account here is invented for the test."""

import datetime as dt

from facetspark.operators.traffic import compare_served_answers, search_follow_through, service_report
from facetspark.schemas import LOGIN_SESSIONS, PRODUCTS, REQUEST_LOG, STAFF_ACCOUNTS

T0 = dt.datetime(2025, 3, 1, 23, 0)
RESPONSES = "req_id long, status int, latency_us long"


def requests(spark, *rows):
    """Rows of (minutes after T0, path, further fields); ids follow their order."""
    made = [{"req_id": i, "ts": T0 + dt.timedelta(minutes=m), "token": "made-up", "path": path} | more for i, (m, path, more) in enumerate(rows, 1)]
    return spark.createDataFrame(made, REQUEST_LOG)


def staff(spark):
    days = dt.timedelta(days=7)
    sessions = [{"token": t, "user_id": u, "created_at": T0, "expires_at": T0 + days} for t, u in (("made-up", "u1"), ("other", "u1"), ("nobody", "gone"))]
    return spark.createDataFrame(sessions, LOGIN_SESSIONS), spark.createDataFrame([{"id": "u1", "email": "a@example.com"}], STAFF_ACCOUNTS)


def products(spark):
    return spark.createDataFrame([{"id": 1, "slug": "chair"}, {"id": 2, "slug": "lamp"}, {"id": 3, "slug": "chair-red", "parent_id": 1}], PRODUCTS)


def listing(minute, search=None, **more):
    return minute, "/products", {"search": search} | more


def page(minute, slug, **more):
    return minute, f"/product/{slug}", {"slug": slug} | more


def test_a_search_goes_on_over_the_edge_of_a_slice(spark):
    log = requests(
        spark,
        listing(50, "Crème "),
        listing(59, "creme", page=2),
        (61, "/login", {}),
        page(70, "chair"),
        listing(130, " CREME", sort="price_asc"),
        page(200, "Chair"),
        page(201, "unknown"),
        page(202, "chair-red"),
        listing(203, "linen"),
        listing(204),
        page(205, "lamp"),
        listing(206, "linen"),
        page(330, "lamp"),
        listing(331, "creme"),
        listing(10, "creme", token="other"),
        page(340, "lamp", token="nobody"),
        listing(341, "wool", token="nobody"),
    )
    expected = {("creme", 3, 1, 2), ("linen", 2, 1, 1)}
    for seconds in (3600, 60, 10**6):
        assert {tuple(r) for r in search_follow_through(log, *staff(spark), products(spark), slice_seconds=seconds).collect()} == expected


def test_percentiles_are_logged_values(spark):
    log = requests(spark, *[(0, "/products", {})] * 100, (0, "/product/x", {}), (0, "/product/y", {}), (0, "/about", {}), (61, "/products", {}))
    latencies = [(i, 503 if i == 7 else 200, 10 * i) for i in range(1, 101)]
    answers = spark.createDataFrame([*latencies, (101, 200, None), (102, 500, 40), (999, 500, 1)], RESPONSES)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in service_report(log, answers).collect()}
    first, second = T0.date(), T0.date() + dt.timedelta(days=1)
    assert got == {
        (first, "/products"): (100, 100, 1, 500, 950, 990),
        (first, "/product/:slug"): (2, 2, 1, 40, 40, 40),
        (first, "other"): (1, 0, 0, None, None, None),
        (second, "/products"): (1, 0, 0, None, None, None),
    }


def test_served_answers_that_a_replay_contradicts(spark):
    away = {"token": None}
    log = requests(spark, listing(1), page(1, "chair"), page(1, "unknown"), (1, "/api/v1/products", away), listing(1, **away), page(1, "unknown", **away), (1, "/login", {}), listing(1))
    answers = spark.createDataFrame([(i, 200, 1) for i in range(1, 8)], RESPONSES)
    got = {(r.req_id, r.served, r.expected) for r in compare_served_answers(log, answers, *staff(spark), products(spark)).collect()}
    assert got == {(3, 200, 404), (4, 200, 401), (5, 200, 303), (6, 200, 303)}
