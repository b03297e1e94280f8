"""Search-pattern helpers and paging properties."""
from pyspark.sql import functions as F
import pytest
from facetspark.operators import search as S
from facetspark.sources.catalog import scan_catalog
from tests.conftest import data_dir


def test_like_pattern_matches_search_rules(spark):
    from pyspark.sql import functions as F

    from facetspark.functions import like_pattern

    rows = spark.createDataFrame(
        [("f_200", "f\\_"), ("f-200", "f\\_"), ("linen 100%", "100%"), ("a\\b", "\\\\"), ("ab", "a\\b")], "t string, s string"
    )
    got = [r[0] for r in rows.select(F.like("t", like_pattern(F.col("s")))).collect()]
    assert got == [True, False, True, True, True]


def test_pages_partition_the_sorted_result(spark):
    c = scan_catalog(spark, data_dir("sf0.001"))
    table = S.build_search_table(c.products, c.terms, c.links).cache()
    f = S.SearchFilter()
    ranked = [r.id for r in S.sort_products(table, f, "title_asc").orderBy("position").collect()]
    paged = []
    for page in range(1, len(ranked) // S.PAGE_SIZE + 3):
        rows = S.paginate(table, f, "title_asc", page).orderBy("position").collect()
        assert [r.position for r in rows] == list(range((page - 1) * S.PAGE_SIZE + 1, (page - 1) * S.PAGE_SIZE + 1 + len(rows)))
        paged.extend(r.id for r in rows)
    assert paged == ranked


def test_page_past_ten_thousand_rows(spark):
    rows = spark.range(40_000).select("id", F.pmod(F.xxhash64("id"), F.lit(97)).alias("price"), F.lit("").alias("title_key"), F.lit(0).alias("created_at"), F.col("id").alias("extra"))
    want = [r.id for r in rows.orderBy("price", "id").collect()]
    page = S.page_rows(rows, "price_asc", 500).orderBy("position").collect()
    assert [r.id for r in page] == want[499 * 30 : 500 * 30]
    assert page[0].position == 499 * 30 + 1 and all(r.extra == r.id for r in page)
    assert S.page_rows(rows, "price_asc", 2**31 - 1).isEmpty()
