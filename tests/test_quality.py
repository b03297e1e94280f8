"""Integrity report on a small catalog with deliberate faults (all rows made up for the test)."""

import datetime as dt
from decimal import Decimal

from facetspark.operators.quality import check_constraints
from facetspark.schemas import LINKS, LOGIN_SESSIONS, META, PRODUCTS, STAFF_ACCOUNTS, TERMS

T = dt.datetime(2024, 1, 1)


def test_every_fault_is_reported(spark):
    products = spark.createDataFrame([
        (1, None, "A", "Slug", None, None, Decimal("1.00"), None, "in_stock", "simple", None, T),
        (2, None, "B", "slug", None, None, Decimal("1.00"), None, "sold_out", "simple", None, T),
        (3, "x" * 101, "C", "c", None, None, Decimal("1.00"), None, "in_stock", "bundle", 99, T),
    ], PRODUCTS)
    terms = spark.createDataFrame([(10, "T", "t", "brand", 77, 0), (11, "U", "T", "brand", None, -1)], TERMS)
    links = spark.createDataFrame([(1, 10), (1, 10), (5, 10), (1, 12)], LINKS)
    meta = spark.createDataFrame([(1, 0, "k", "v"), (8, 0, "k", "v")], META)
    accounts = spark.createDataFrame([("u1", "a@x.org", "h", T), ("u2", "A@x.org", "h", T)], STAFF_ACCOUNTS)
    week = T + dt.timedelta(hours=168)
    sessions = spark.createDataFrame([("f" * 64, "u1", T, week), ("bad", "u9", T, T)], LOGIN_SESSIONS)
    got = {(r.table, r.rule, r.key) for r in check_constraints(products, terms, links, meta, accounts, sessions).collect()}
    expected = {
        ("products", "duplicate_slug", "1"), ("products", "duplicate_slug", "2"),
        ("products", "bad_stock_status", "2"), ("products", "bad_product_type", "3"),
        ("products", "too_long", "3"), ("products", "missing_parent", "3"),
        ("terms", "missing_parent", "10"), ("terms", "duplicate_type_slug", "10"),
        ("terms", "duplicate_type_slug", "11"), ("terms", "negative_count", "11"),
        ("links", "duplicate_link", "1:10"), ("links", "missing_product", "5:10"), ("links", "missing_term", "1:12"),
        ("meta", "missing_product", "8:0"),
        ("accounts", "duplicate_email", "u1"), ("accounts", "duplicate_email", "u2"),
        ("sessions", "bad_token", "bad"), ("sessions", "missing_account", "bad"), ("sessions", "bad_expiry", "bad"),
    }
    assert got == expected
