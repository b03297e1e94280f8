"""Raw responses of a shop that is invented for the test, some broken on purpose."""

import datetime as dt
import json

from facetspark.sources.pages import decode_feed_pages, sample_feed, unusable_pages

T0 = dt.datetime(2025, 3, 1)
FULL = """{"id": 7, "id": 8, "name": "A &amp; B \\u00e9", "price": 12.5, "sku": null, "extra": 1,
 "categories": [{"id": 3, "name": null, "slug": "c"}, {}], "images": [{"src": "u"}], "attributes": [{"id": 1, "name": "Color", "options": ["Red", null]}],
 "meta_data": [{"key": "a", "value": "x"}, {"key": "b", "value": {"n": [1, null]}}, {"key": "c", "value": null}, {"key": "d"}, {"value": 2}]}"""
PAGES = [
    (1, 0, 200, f"[{FULL}, 5, {{}}]"),
    (2, 0, 429, '{"code": "too_many"}'),
    (2, 1, 200, '[{"id": 1}]'),
    (2, 2, 200, '[{"id": 2}, {"id": 3}]'),
    (2, 3, 200, '[{"id": 9}, {"id'),
    (3, 0, 200, "[]"),
    (4, 0, 500, '[{"id": 10}]'),
]


def pages(spark):
    return spark.createDataFrame([(n, T0 + dt.timedelta(minutes=m), s, b) for n, m, s, b in PAGES], "page_no long, fetched_at timestamp, status_code int, body string")


def test_decoded_records(spark):
    rows = {(r.page_no, r.position): r for r in decode_feed_pages(pages(spark)).collect()}
    assert {k: r.id for k, r in rows.items()} == {(1, 1): 8, (1, 3): 0, (2, 1): 2, (2, 2): 3}
    r, empty = rows[1, 1], rows[1, 3]
    assert (r.name, r.price, r.sku, r.slug, r.parent_id) == ("A &amp; B é", "12.5", "", "", 0)
    assert [tuple(c) for c in r.categories] == [(3, "", "c"), (0, "", "")] and [i.src for i in r.images] == ["u"]
    assert tuple(r.attributes[0]) == (1, "Color", "", ["Red", ""])
    assert [(m.key, m.value is not None and json.loads(m.value)) for m in r.meta_data] == [("a", "x"), ("b", {"n": [1, None]}), ("c", None), ("d", False), ("", 2)]
    assert (empty.name, empty.tags, empty.meta_data) == ("", [], [])


def test_unusable_responses_are_set_aside(spark):
    assert {(r.page_no, r.status_code) for r in unusable_pages(pages(spark)).collect()} == {(2, 429), (2, 200), (4, 500)}


def test_samples_follow_the_pages(spark):
    docs = lambda **choice: [json.loads(r.doc).get("id") for r in sample_feed(pages(spark), **choice).orderBy("position").collect()]
    assert docs() == [8, None, 2, 3] and docs(n=3) == [8, None, 2] and docs(product_id=3) == [3] and docs(n=-1) == []
