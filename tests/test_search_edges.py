"""Search semantics on a small hand-made catalog (names and ids are made up for the test).

Covers AND within attribute facets, OR within categories, name matching with
case and accent folding, one-level category climbing, placeholders, search
wildcards and escapes, facets that drop their own filter, sorting and counts.
"""

import datetime as dt
import json
from decimal import Decimal

import pytest

from facetspark.operators import detail as D
from facetspark.operators import search as S
from facetspark.operators import sync as Y
from facetspark.schemas import LINKS, META, PRODUCTS, TERMS

TERM_ROWS = [
    (1, "Fabrics", None, "category"), (2, "Drapery", 1, "category"), (3, "Night", 2, "category"),
    (4, "Leather", None, "category"), (5, "Atlas", 4, "category"), (6, "Night", 4, "category"),
    (7, "Objects", None, "category"), (10, "Acme", None, "brand"), (11, "Birch", None, "brand"),
    (20, "Red", None, "pa_color"), (21, "Blue", None, "pa_color"), (22, "N/A", None, "pa_color"),
    (23, "Crème", None, "pa_color"), (24, "creme", None, "pa_color"), (30, "Large", None, "pa_size"),
    (40, "Zen", None, "collection"), (41, "Alpha", None, "collection"),
]
PRODUCT_ROWS = [
    (101, "F-100", "Linen Sheer", "10.00", None, 1, [1, 2, 3, 10, 20, 21, 40, 41]),
    (102, "F_200", "linen 100% Heavy", "10.00", None, 1, [3, 10, 20]),
    (103, "L-1", "Café Hide", "0.00", None, 2, [5, 6, 11, 23, 30]),
    (104, None, "Atlas Hide", "25.50", None, 2, [5, 11, 22, 24]),
    (105, "", "Vase", "5.00", None, 3, [7, 21]),
    (106, "X-1", "Zip", "7.00", None, 1, []),
    (201, "L-1-L", "Café Hide — Large", "30.00", 103, 3, [20]),
]


def catalog(spark, renumber=None):
    renumber = renumber or {}
    terms = spark.createDataFrame(
        [(renumber.get(i, i), n, f"t-{i}", ty, renumber.get(p, p), 0) for i, n, p, ty in TERM_ROWS], TERMS
    )
    products = spark.createDataFrame(
        [
            (i, sku, title, f"p-{i}", None, None, Decimal(price), None, "in_stock", "simple", parent,
             dt.datetime(2024, 1, day, 12, 0, 0) + dt.timedelta(minutes=i))
            for i, sku, title, price, parent, day, _ in PRODUCT_ROWS
        ],
        PRODUCTS,
    )
    links = spark.createDataFrame([(i, renumber.get(t, t)) for i, *_, ts in PRODUCT_ROWS for t in ts], LINKS)
    return products, terms, links


@pytest.fixture(scope="module")
def table(spark):
    return S.build_search_table(*catalog(spark)).cache()


CASES = [
    (S.SearchFilter(), [101, 102, 103, 104, 105, 106]),
    (S.SearchFilter(colors=("Red",)), [101, 102]),
    (S.SearchFilter(colors=("Red", "Blue")), [101]),
    (S.SearchFilter(colors=("CREME",)), [103, 104]),
    (S.SearchFilter(colors=("N/A",)), [104]),
    (S.SearchFilter(brands=("Acme", "Birch")), []),
    (S.SearchFilter(collection="Night"), [101, 102, 103]),
    (S.SearchFilter(collection="Fabrics"), [101]),
    (S.SearchFilter(collection="Zen"), []),
    (S.SearchFilter(categories=("Fabrics",)), [101]),
    (S.SearchFilter(categories=("Drapery", "Leather")), [101, 102, 103, 104]),
    (S.SearchFilter(collection="Night", categories=("Leather",)), [103]),
    (S.SearchFilter(search="cafe"), [103]),
    (S.SearchFilter(search="F_1"), [101]),
    (S.SearchFilter(search="F\\_"), [102]),
    (S.SearchFilter(search="100%"), [101, 102]),
    (S.SearchFilter(search="atlas"), [104]),
    (S.SearchFilter(search="  ", colors=(" ", "")), [101, 102, 103, 104, 105, 106]),
]


@pytest.mark.parametrize("f,expected", CASES)
def test_filter_matches(table, f, expected):
    assert sorted(r.id for r in S.filter_products(table, f).collect()) == expected


def panel(table, f):
    out = {}
    for r in S.facet_panel(table, f).collect():
        out.setdefault(r.facet, {})[r.name] = r["count"]
    return out


def test_panel_without_filter(table):
    p = panel(table, S.SearchFilter())
    assert p["brands"] == {"Acme": 2, "Birch": 2}
    assert p["pa_color"] == {"Blue": 2, "Crème": 2, "Red": 2}
    assert p["collections"] == {"Atlas": 2, "Night": 3, "Objects": 1}
    assert p["categories"] == {"Drapery": 2, "Fabrics": 1, "Leather": 2}
    assert "pa_size" not in p


def test_panel_red(table):
    p = panel(table, S.SearchFilter(colors=("Red",)))
    assert p == {"brands": {"Acme": 2}, "pa_color": {"Blue": 1, "Red": 2}, "collections": {"Night": 2},
                 "categories": {"Drapery": 2, "Fabrics": 1}}


def test_panel_placeholder(table):
    p = panel(table, S.SearchFilter(colors=("N/A",)))
    assert p == {"brands": {"Birch": 1}, "pa_color": {"creme": 1}, "collections": {"Atlas": 1}, "categories": {"Leather": 1}}


def test_panel_zen_keeps_collections(table):
    p = panel(table, S.SearchFilter(collection="Zen"))
    assert p == {"collections": {"Atlas": 2, "Night": 3, "Objects": 1}}


def test_panel_each_facet_drops_its_own_filter(table):
    p = panel(table, S.SearchFilter(collection="Night", categories=("Leather",)))
    assert p == {"brands": {"Birch": 1}, "pa_color": {"Crème": 1}, "collections": {"Atlas": 2, "Night": 1},
                 "categories": {"Drapery": 2, "Fabrics": 1, "Leather": 1}}


@pytest.mark.parametrize("sort,expected", [
    ("price_asc", [103, 105, 106, 101, 102, 104]),
    ("price_desc", [104, 101, 102, 106, 105, 103]),
    ("title_asc", [104, 103, 102, 101, 105, 106]),
    ("title_desc", [106, 105, 101, 102, 103, 104]),
    ("newest", [105, 104, 103, 106, 102, 101]),
    ("bogus", [105, 104, 103, 106, 102, 101]),
])
def test_sort_orders(table, sort, expected):
    rows = S.sort_products(table, S.SearchFilter(), sort).orderBy("position").collect()
    assert [r.id for r in rows] == expected
    assert [r.position for r in rows] == list(range(1, 7))


def test_paging_and_envelope(table):
    page2 = S.paginate(table, S.SearchFilter(), "price_asc", 2).collect()
    assert page2 == []
    env = S.page_envelope(table, S.SearchFilter(), 9).first()
    assert (env.total, env.page, env.total_pages, env.has_prev, env.has_next) == (6, 9, 1, True, False)
    empty = S.page_envelope(table, S.SearchFilter(brands=("Acme", "Birch")), 0).first()
    assert (empty.total, empty.page, empty.total_pages, empty.has_prev, empty.has_next) == (0, 1, 0, False, False)


def test_catalog_page_cards(table):
    rows = {r.id: r for r in S.catalog_page(table, S.SearchFilter(), "price_asc", 1).collect()}
    assert set(rows) == {101, 102, 103, 104, 105, 106}
    assert rows[101].total == 6
    assert rows[101].primary_category == "Night"
    assert rows[101].collections == ["Zen", "Alpha"]
    assert rows[104].sku == "" and rows[106].primary_category is None and rows[106].collections == []


def test_primary_category_is_highest_id_not_deepest(spark):
    products, terms, links = catalog(spark, renumber={2: 9})
    rows = {r.id: r.category_name for r in D.primary_category(products, terms, links).collect()}
    assert rows[101] == "Drapery"


def test_term_counts(spark):
    products, terms, links = catalog(spark)
    counts = {r.id: r["count"] for r in Y.recount_terms(terms, products, links).collect()}
    assert counts[4] == 0
    assert all(counts[i] == 2 for i in (3, 5, 10, 11, 20, 21))
    assert all(counts[i] == 1 for i in (1, 2, 6, 7, 22, 23, 24, 30, 40, 41))


def test_choices_are_marked_exactly_and_in_display_order(table):
    chosen = S.SearchFilter(colors=("red", "Blue"), collection="Night", brands=("Nobody", "Acme"))
    assert S.mark_facet_choices(table, chosen).count() == 0
    rows = S.mark_facet_choices(table, S.SearchFilter(colors=("red",), brands=("Acme",), collection="Night")).orderBy("position").collect()
    assert [(r.position, r.facet, r.name, r["count"], r.selected) for r in rows] == [
        (1, "brands", "Acme", 2, True),
        (2, "collections", "Night", 2, True),
        (3, "categories", "Drapery", 2, False),
        (4, "categories", "Fabrics", 1, False),
        (5, "pa_color", "Blue", 1, False),
        (6, "pa_color", "Red", 2, False),
    ]


def test_exported_page_holds_its_cards_and_envelope(table):
    docs = {r.position: json.loads(r.doc) for r in S.export_documents(table, S.SearchFilter(colors=("Red",)), "title_asc", 1).collect()}
    assert [docs[i]["id"] for i in (1, 2)] == [102, 101]
    assert docs[2]["collections"] == ["Zen", "Alpha"] and docs[2]["categories"] == ["Fabrics", "Drapery", "Night"]
    assert (docs[0]["total"], docs[0]["total_pages"], docs[0]["has_next"]) == (2, 1, False)
    assert docs[0]["facets"]["brands"] == [{"name": "Acme", "count": 2}]
    assert len(docs) == 3


def test_deleting_takes_children_links_and_fields_along(spark):
    products, terms, links = catalog(spark)
    meta = spark.createDataFrame([(103, 0, "k", "v"), (201, 0, "k", "v"), (104, 0, "k", "v")], META)
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "id long")
    kept, kept_terms, kept_links, kept_meta = Y.delete_cascade(products, terms, links, meta, ids(103, 999), ids(4, 21))
    assert {r.id for r in kept.collect()} == {101, 102, 104, 105, 106}
    assert {r.id: r.parent_id for r in kept_terms.collect()} == {i: None if p == 4 else p for i, _, p, _ in TERM_ROWS if i not in (4, 21)}
    assert {tuple(r) for r in kept_links.collect()} == {(i, t) for i, *_, ts in PRODUCT_ROWS for t in ts if i not in (103, 201) and t != 21}
    assert [r.product_id for r in kept_meta.collect()] == [104]
