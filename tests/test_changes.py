"""Versions, previews and published snapshots of small catalogs that are invented for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from facetspark.operators.changes import catalog_changes, product_history
from facetspark.plans.sync import publish_snapshot, sync_snapshot
from facetspark.schemas import CATEGORY_FEED, LINKS, META, PRODUCTS, TERMS, VARIATION_FEED
from facetspark.sources.catalog import Catalog
from tests.test_ingest_rules import feed, record

RUN = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
OLD = dt.datetime(2024, 1, 1)


def test_a_value_that_comes_back_is_a_new_version(spark):
    rows = [
        record(1, 1, price="10"),
        record(1, 2, price="10.00", categories=[(5, "C", "c")]),
        record(1, 4, price="12"),
        record(1, 4, price="12"),
        record(1, 6, price="10"),
        record(1, 8, price="10", status="draft"),
        record(1, 9, price="10", status=None),
        record(2, 3, price="999999999", name=" A &amp; B "),
        record(2, 5, price="none", name="A & B"),
    ]
    got = [tuple(r) for r in product_history(feed(spark, *rows)).select("id", "version", "published", "title", "price", "from_pos", "to_pos").orderBy("id", "version").collect()]
    ten, twelve = Decimal("10.00"), Decimal("12.00")
    assert got == [
        (1, 1, True, "Item", ten, 1, 4),
        (1, 2, True, "Item", twelve, 4, 6),
        (1, 3, True, "Item", ten, 6, 8),
        (1, 4, False, "Item", ten, 8, None),
        (2, 1, True, "A & B", None, 3, 5),
        (2, 2, True, "A & B", Decimal("0.00"), 5, None),
    ]


def stored(id, **more):
    return {"id": id, "sku": f"SKU-{id}", "title": "Item", "slug": f"item-{id}", "description": "<p>d</p>", "short_description": None, "price": Decimal("10.00"),
            "image_url": None, "stock_status": "in_stock", "product_type": "simple", "created_at": OLD} | more


@pytest.fixture(scope="module")
def before(spark):
    products = [stored(1), stored(2, title="Old title", price=Decimal("9.00")), stored(3), stored(4), stored(5, parent_id=4), stored(6)]
    terms = [{"id": 70, "name": "Red", "slug": "red", "type": "pa_color", "count": 0}, {"id": 71, "name": "Blue", "slug": "blue", "type": "pa_color", "count": 0}]
    meta = [(1, 0, "width", "140"), (1, 1, "care", "wash"), (6, 0, "care", "wash"), (6, 1, "care", "wash")]
    return Catalog(spark.createDataFrame(products, PRODUCTS), spark.createDataFrame(terms, TERMS), spark.createDataFrame([(1, 70), (2, 70), (3, 70)], LINKS), spark.createDataFrame(meta, META))


@pytest.fixture(scope="module")
def feeds(spark):
    red, blue = [("Color", "pa_color", ["Red"])], [("Color", "pa_color", ["Blue"])]
    products = feed(
        spark,
        record(1, 1, attributes=red, meta=[("care", '"wash"'), ("width", "140")]),
        record(2, 2, attributes=blue),
        record(6, 3, meta=[("care", '"wash"')]),
        record(7, 4, attributes=blue, meta=[("care", '"wash"')]),
        record(3, 5, status="draft"),
    )
    return products, spark.createDataFrame([], VARIATION_FEED), spark.createDataFrame([], CATEGORY_FEED)


def test_preview_names_what_the_next_sync_does(spark, before, feeds, tmp_path):
    counts = [t.count() for t in before]
    after = sync_snapshot(*feeds, before, RUN, str(tmp_path / "next"))
    got = {tuple(map(lambda x: tuple(x) if isinstance(x, list) else x, r)) for r in catalog_changes(before, after, *feeds[:2]).collect()}
    assert got == {
        (2, "changed", ("price", "title"), (71,), (70,), False),
        (3, "unsent", (), (), (), False),
        (4, "unsent", (), (), (), False),
        (6, "changed", (), (), (), True),
        (7, "new", (), (71,), (), True),
    }
    assert [t.count() for t in before] == counts


def test_publishing_a_snapshot_again_gives_the_same_search_table(before, feeds, tmp_path):
    first = sync_snapshot(*feeds, before, RUN, str(tmp_path / "first"))
    table = publish_snapshot(first, str(tmp_path / "first"))
    again = publish_snapshot(sync_snapshot(*feeds, first, RUN, str(tmp_path / "second")), str(tmp_path / "second"))
    rows = sorted(map(tuple, table.collect()))
    assert rows == sorted(map(tuple, again.collect()))
    assert [r[0] for r in rows] == [1, 2, 3, 4, 6, 7]
    assert {r.id: [t.name for t in r.terms] for r in table.collect()} == {1: ["Red"], 2: ["Blue"], 3: ["Red"], 4: [], 6: [], 7: ["Blue"]}
    assert {r.id for r in table.where("year(created_at) >= 2025").collect()} == {7}
