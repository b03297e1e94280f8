"""Ingest and resync rules on small made-up feeds (every record here is invented for the test)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from facetspark.functions import clean, fold, pretty_label, slugify
from facetspark.functions.text import clean_text, fold_text
from facetspark.operators import accounts as A
from facetspark.operators import detail as D
from facetspark.operators import ingest as I
from facetspark.operators import sync as Y
from facetspark.plans.sync import sync_snapshot
from facetspark.schemas import (
    CATEGORY_FEED,
    LINKS,
    LOGIN_SESSIONS,
    META,
    PRODUCT_FEED,
    PRODUCTS,
    REQUEST_LOG,
    STAFF_ACCOUNTS,
    TERMS,
    VARIATION_FEED,
)
from facetspark.sources import feeds
from facetspark.sources.catalog import Catalog

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def record(id, feed_pos, name="Item", slug=None, price="10.00", type="simple", categories=(), tags=(), brands=(),
           attributes=(), meta=(), stock="instock", parent=0, status="publish", images=(), sku=None):
    return (
        id, name, slug if slug is not None else f"item-{id}", sku if sku is not None else f"SKU-{id}", type, price,
        "<p>d</p>", "", stock, parent, list(categories), list(tags), list(brands), [(u,) for u in images],
        [(0, n, s, list(o)) for n, s, o in attributes], list(meta), status, feed_pos, T0,
    )


def feed(spark, *records):
    return spark.createDataFrame(list(records), PRODUCT_FEED)


def values(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_clean_and_fold_rules(spark):
    assert clean_text(" A &amp; B ") == "A & B"
    assert clean_text("&amp;amp;") == "&amp;"
    assert clean_text("&nbsp;x") == "\xa0x"
    assert fold_text("Crème  ") == "creme"
    df = spark.createDataFrame([(" A &amp; B ", "CAFÉ ")], "a string, b string")
    assert df.select(clean("a"), fold("b")).first()[:] == ("A & B", "cafe")


@pytest.mark.parametrize("text,slug", [
    ("100% Linen", "100-linen"), ("Café Crème", "caf-cr-me"), ("N/A", "n-a"), ("A &amp; B", "a-amp-b"), ("红色", ""),
])
def test_slugify(spark, text, slug):
    assert spark.createDataFrame([(text,)], "t string").select(slugify("t")).first()[0] == slug


def test_attribute_types_and_option_slugs(spark):
    f = feed(spark, record(1, 1, attributes=[("Color", "PA_Color", ["Red"]), ("Fire Rating", "", ["M1"]),
                                             ("Collections", "", ["Zen"]), ("Tone", "", ["红色"])]))
    rows = values(I.extract_terms(f).orderBy("term_pos"), "term_pos", "type", "slug", "name")
    assert rows == [(1, "pa_color", "red", "Red"), (2, "pa_fire-rating", "m1", "M1"), (3, "collection", "zen", "Zen")]


def test_stock_type_price_and_rejects(spark):
    f = feed(
        spark,
        record(1, 1, price=" 12.5 ", stock="onbackorder", type="grouped"),
        record(2, 2, price="1e2"),
        record(3, 3, price=""),
        record(4, 4, price="1D"),
        record(5, 5, price="1,200"),
        record(6, 6, price="123456789"),
    )
    latest = feeds.latest_records(f)
    rejects = I.quarantine_feed_rows(latest)
    assert values(rejects, "id", "rule") == [(6, "price")]
    got = {r.id: r for r in I.normalize_products(latest, rejects).collect()}
    assert 6 not in got
    assert got[1].price == Decimal("12.50") and got[1].stock_status == "out_of_stock" and got[1].product_type == "simple"
    assert got[2].price == Decimal("100.00")
    assert got[3].price == got[4].price == got[5].price == Decimal("0.00")


def test_meta_fields_keep_falsy_values(spark):
    meta = [("_edit", '"x"'), ("a", None), ("b", '"  "'), ("c", "0"), ("d", "false"), ("e", "[]"), ("f", '"n/a"'),
            ("g", '{"a":1}'), ("c", "null"), ("c", "12"), ("rank_math_internal_links_processed", "1"), ("", "1")]
    rows = values(I.extract_meta(feeds.latest_records(feed(spark, record(1, 1, meta=meta)))).orderBy("pos"),
                  "pos", "meta_key", "meta_value")
    assert rows == [(3, "c", "0"), (4, "d", "false"), (5, "e", "[]"), (6, "f", "n/a"), (7, "g", '{"a":1}'), (9, "c", "12")]


def test_variation_titles_and_slugs(spark):
    parent = record(50, 1, name="Rug", slug="rug", type="variable", images=["p.jpg"])
    variations = spark.createDataFrame(
        [
            (51, None, "5", "instock", ("",), [("Color", "", "Red"), ("Size", "", ""), ("Length", "", "2 m")], 50, T0),
            (7, "V7", "5", "instock", ("v7.jpg",), [], 50, T0),
        ],
        VARIATION_FEED,
    )
    f = feed(spark, parent)
    derived = {r.id: r for r in I.derive_variations(feeds.read_variation_feed(variations, f), feeds.latest_records(f)).collect()}
    assert (derived[51].title, derived[51].slug, derived[51].image_url, derived[51].sku) == ("Rug — Red, 2 m", "rug-red-2-m", "p.jpg", "")
    assert (derived[7].title, derived[7].slug, derived[7].image_url) == ("Rug", "rug", "v7.jpg")
    stored = spark.createDataFrame([], PRODUCTS)
    latest = feeds.latest_records(f)
    incoming = Y.incoming_products(I.normalize_products(latest, I.quarantine_feed_rows(latest)),
                                   I.derive_variations(feeds.read_variation_feed(variations, f), latest))
    slugs = dict(values(Y.dedupe_slugs(stored, incoming), "id", "slug"))
    assert slugs[50] == "rug" and slugs[7] == "rug-7"


def test_display_fields(spark):
    df = spark.createDataFrame([(Decimal("0.00"),), (Decimal("1234.50"),)], "p decimal(10,2)")
    assert [r[0] for r in df.select(D.price_label(F.col("p"))).collect()] == ["Price on request", "$1234.50"]
    t = spark.createDataFrame([("pa_color",), ("fire_FR-rating",), ("brand",)], "t string")
    assert [r[0] for r in t.select(pretty_label(F.col("t"))).collect()] == ["Color", "Fire FR Rating", "Brand"]


def _empty_catalog(spark):
    return Catalog(
        spark.createDataFrame([], PRODUCTS),
        spark.createDataFrame([], TERMS),
        spark.createDataFrame([], LINKS),
        spark.createDataFrame([], META),
    )


def _sync(spark, tmp_path, stored, product_feed, run_ts, name="run", categories=None):
    cats = categories if categories is not None else spark.createDataFrame([], CATEGORY_FEED)
    return sync_snapshot(product_feed, spark.createDataFrame([], VARIATION_FEED), cats, stored, run_ts, str(tmp_path / name))


def test_resync_keeps_created_at_and_absent_rows(spark, tmp_path):
    first = _sync(spark, tmp_path, _empty_catalog(spark),
                  feed(spark, record(1, 1, name="Old"), record(2, 2)), dt.datetime(2025, 1, 1), "one")
    second = _sync(spark, tmp_path, first, feed(spark, record(1, 5, name="New")), dt.datetime(2025, 2, 1), "two")
    rows = {r.id: r for r in second.products.collect()}
    assert rows[1].title == "New" and rows[1].created_at == dt.datetime(2025, 1, 1)
    assert rows[2].created_at == dt.datetime(2025, 1, 1) and rows[2].title == "Item"


def test_first_name_wins_then_latest_run_renames(spark, tmp_path):
    f1 = feed(spark, record(1, 1, attributes=[("Color", "pa_color", ["Red"])]),
              record(2, 2, attributes=[("Color", "pa_color", ["RED"])]))
    first = _sync(spark, tmp_path, _empty_catalog(spark), f1, T0, "one")
    terms = values(first.terms.where("type = 'pa_color'"), "name", "slug")
    assert terms == [("Red", "red")]
    second = _sync(spark, tmp_path, first, feed(spark, record(3, 9, attributes=[("Color", "pa_color", ["RED"])])), T0, "two")
    assert values(second.terms.where("type = 'pa_color'"), "name") == [("RED",)]


def test_resync_with_no_terms_or_fields_clears_them(spark, tmp_path):
    f1 = feed(spark, record(1, 1, brands=[(5, "Acme", "acme")], meta=[("k", '"v"')]))
    first = _sync(spark, tmp_path, _empty_catalog(spark), f1, T0, "one")
    assert first.links.count() == 1 and first.meta.count() == 1
    second = _sync(spark, tmp_path, first, feed(spark, record(1, 2)), T0, "two")
    assert second.links.count() == 0 and second.meta.count() == 0
    assert values(second.terms, "id", "count") == [(5, 0)]


def test_new_terms_get_fresh_ids_and_old_ids_hold(spark, tmp_path):
    first = _sync(spark, tmp_path, _empty_catalog(spark),
                  feed(spark, record(1, 1, attributes=[("Color", "pa_color", ["Red"])])), T0, "one")
    red = dict(values(first.terms, "slug", "id"))["red"]
    assert red == 10_000_000_001
    second = _sync(spark, tmp_path, first,
                   feed(spark, record(2, 2, attributes=[("Color", "pa_color", ["Blue", "Red"])])), T0, "two")
    ids = dict(values(second.terms, "slug", "id"))
    assert ids["red"] == red and ids["blue"] == red + 1


def test_category_parent_rules(spark):
    terms = spark.createDataFrame([(1, "A", "a", "category", None, 3), (2, "B", "b", "category", 1, 4),
                                   (3, "C", "c", "category", 1, 0)], TERMS)
    cats = feeds.read_category_feed(spark.createDataFrame(
        [(1, "A", "a", 0), (2, " B &amp; Co ", "b", 0), (3, "C", "c", 99), (4, "D", "d", 1), (4, "D", "d", 1)], CATEGORY_FEED))
    tree = {r.id: r for r in Y.upsert_category_tree(terms, cats, I.resolve_parents(cats)).collect()}
    assert tree[2].parent_id is None and tree[2].name == "B & Co" and tree[2]["count"] == 4
    assert tree[3].parent_id == 1
    assert tree[4].parent_id == 1 and tree[4].type == "category" and tree[4]["count"] == 0


def test_later_record_wins_and_cap(spark):
    f = feed(spark, *[record(i, i) for i in range(1, 1002)], record(5, 2000, name="Later"))
    latest = {r.id: r for r in feeds.latest_records(f).collect()}
    assert latest[5].name == "Later"
    capped = feeds.cap_feed(f, 1000)
    assert capped.count() == 1000 and capped.agg(F.max("feed_pos")).first()[0] == 1000
    assert feeds.cap_feed(f, 5000).count() == 1002


def test_session_validity_window(spark):
    accounts = spark.createDataFrame([("u1", "a@x.org", "h", T0)], STAFF_ACCOUNTS)
    start = dt.datetime(2025, 1, 1)
    sessions = spark.createDataFrame([("t" * 64, "u1", start, start + dt.timedelta(hours=168))], LOGIN_SESSIONS)

    def req(i, ts, token):
        return (i, ts, token, "/products", None, None, None, [], [], [], [], [], [], None, None, "1.2.3.4", None)

    requests = spark.createDataFrame(
        [req(1, start, "t" * 64), req(2, start + dt.timedelta(hours=168), "t" * 64), req(3, start, ""),
         req(4, start, None), req(5, start, "revoked"), req(6, start - dt.timedelta(seconds=1), "t" * 64)],
        REQUEST_LOG,
    )
    got = dict(values(A.attribute_requests(requests, sessions, accounts), "req_id", "user_id"))
    assert got == {1: "u1", 2: None, 3: None, 4: None, 5: None, 6: None}


def test_sync_twice_changes_nothing(spark, tmp_path):
    f = feed(spark, record(1, 1, categories=[(9, "Cat", "cat")], attributes=[("Color", "pa_color", ["Red"])],
                           meta=[("k", '"v"')]), record(2, 2, slug="item-1"))
    cats = spark.createDataFrame([(9, "Cat", "cat", 0)], CATEGORY_FEED)
    once = _sync(spark, tmp_path, _empty_catalog(spark), f, T0, "one", categories=cats)
    twice = _sync(spark, tmp_path, once, f, T0, "two", categories=cats)
    for a, b in zip(once, twice):
        assert sorted(a.collect()) == sorted(b.collect())
