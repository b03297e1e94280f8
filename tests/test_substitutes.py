"""Substitutes in a small catalog that is invented for the test."""

import random

import pytest

from facetspark.operators.substitutes import find_substitutes
from facetspark.schemas import LINKS, PRODUCTS, TERMS

# Two categories share a name; term 12 is a placeholder.
TERM_ROWS = [(1, "Chairs", "category", None), (2, "Chairs", "category", None), (10, "Red", "pa_color", None), (11, "Oak", "pa_composition", None), (12, " N/A ", "pa_color", None)]
LINKED = {
    1: (1, 10, 11, 12),
    2: (1, 10, 11),
    3: (1, 10, 12),
    4: (1, 10),
    5: (1, 11),
    6: (1, 12),
    7: (1,),
    8: (2, 10, 11, 12),
    9: (10, 11),
    20: (2, 10, 99),
    21: (10, 11),
}
OUT = {1, 20, 21}


def catalog(spark, terms, linked, out):
    products = [{"id": i, "stock_status": "out_of_stock" if i in out else "in_stock"} for i in linked]
    rows = [{"id": i, "name": n, "type": t, "parent_id": p} for i, n, t, p in terms]
    return spark.createDataFrame(products, PRODUCTS), spark.createDataFrame(rows, TERMS), spark.createDataFrame([(i, t) for i, ts in linked.items() for t in ts], LINKS)


@pytest.mark.parametrize("combined", [10, 1, 0])
def test_ties_placeholders_and_categories_of_one_name(spark, combined):
    got = [tuple(r) for r in find_substitutes(*catalog(spark, TERM_ROWS, LINKED, OUT), combined_terms=combined).orderBy("product_id", "position").collect()]
    assert got == [(1, 1, 2, 3), (1, 2, 3, 2), (1, 3, 4, 2), (1, 4, 5, 2), (1, 5, 6, 1), (20, 1, 8, 2)]


def test_equals_a_comparison_of_all_pairs(spark):
    made = random.Random(3)
    terms = [(1, "n/a", "category", None), (2, "Lamps", "category", None), *((t, f"t{t}", "brand", None) for t in range(10, 22))]
    linked = {i: (1 + i % 2, *made.sample(range(10, 22), made.choice([0, 1, 2, 3, 4, 8]))) for i in range(1, 200)}
    out = set(range(1, 200, 4))
    counts = lambda i, j: len(set(linked[i]) & set(linked[j]) - {1})
    expected = []
    for i in sorted(out):
        ranked = sorted((-counts(i, j), j) for j in linked if j not in out and linked[j][0] == linked[i][0])[:5]
        expected += [(i, n, j, -s) for n, (s, j) in enumerate(ranked, 1)]
    got = find_substitutes(*catalog(spark, terms, linked, out), combined_terms=4).orderBy("product_id", "position")
    assert [tuple(r) for r in got.collect()] == expected
