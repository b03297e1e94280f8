"""Merging account lists; every address and hash here is invented for the test."""

import datetime as dt

import pytest

from facetspark.operators.accounts import upsert_accounts
from facetspark.schemas import STAFF_ACCOUNTS

RUN = dt.datetime(2026, 1, 1)
LINES = [(1, " ANN@example.com", "new"), (2, "bob@example.com", "first"), (3, "Bob@example.com ", "second"), (4, " ", "x"), (5, "eve@example.com", "")]


@pytest.mark.parametrize("mode, hashes, rejected", [
    ("insert", {"ann@example.com": "old", "bob@example.com": "first"}, {(1, "exists"), (3, "duplicate"), (4, "blank_email"), (5, "blank_password")}),
    ("upsert", {"ann@example.com": "new", "bob@example.com": "second"}, {(4, "blank_email"), (5, "blank_password")}),
])
def test_known_repeated_and_blank_lines(spark, mode, hashes, rejected):
    stored = spark.createDataFrame([{"id": "u1", "email": "ann@example.com", "password_hash": "old", "created_at": dt.datetime(2024, 1, 1)}], STAFF_ACCOUNTS)
    merged, rejects = upsert_accounts(stored, spark.createDataFrame(LINES, "line_no long, email string, password_hash string"), mode, RUN)
    rows = {r.email: r for r in merged.collect()}
    assert {e: r.password_hash for e, r in rows.items()} == hashes
    assert rows["ann@example.com"].id == "u1" and rows["ann@example.com"].created_at.year == 2024 and rows["bob@example.com"].created_at == RUN
    assert {tuple(r) for r in rejects.collect()} == rejected
