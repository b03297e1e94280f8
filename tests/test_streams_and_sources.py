"""Streaming jobs, the paged REST source and the plans the search jobs produce."""

import json
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from facetspark.operators import accounts as A
from facetspark.operators import search as S
from facetspark.plans.accounts import run_attribute_requests
from facetspark.plans.streams import run_attribute_requests_stream
from facetspark.plans.sync import sync_snapshot
from facetspark.sources.catalog import read_table, scan_catalog
from facetspark.sources.rest import FetchError, RecordedTransport, fetch_page, read_rest_pages
from facetspark.streaming.attribute_stream import start_attribution
from facetspark.streaming.sync_stream import current_snapshot, start_sync
from tests.conftest import data_dir

BASE = "sf0.001"


def _split_by(df, column, tiebreak, parts, out_dir):
    """Write ``df`` as ``parts`` single-file folders, ordered by ``column``."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column, tiebreak)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(out_dir, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(src_dir, inbox):
    """Copy a staged drop's files into the folder a stream watches."""
    for name in sorted(os.listdir(src_dir)):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src_dir, name), os.path.join(inbox, f"{os.path.basename(src_dir)}-{name}"))


def test_attribution_stream_equals_batch_across_restart(spark, tmp_path):
    base = data_dir(BASE)
    requests = read_table(spark, base, "request_log")
    sessions = read_table(spark, base, "login_sessions")
    accounts = read_table(spark, base, "staff_accounts")
    parts = _split_by(requests, "ts", "req_id", 3, str(tmp_path / "staged"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _arrive(parts[0], str(inbox))
    start_attribution(spark, str(inbox), sessions, accounts, out, ck, max_files_per_trigger=1).awaitTermination()
    for p in parts[1:]:
        _arrive(p, str(inbox))
    start_attribution(spark, str(inbox), sessions, accounts, out, ck, max_files_per_trigger=1).awaitTermination()
    streamed = sorted(spark.read.parquet(out).collect())
    batch = sorted(A.attribute_requests(requests, sessions, accounts).collect())
    assert streamed == batch


def test_attribution_stream_reads_a_table_of_several_files(spark, tmp_path):
    base = data_dir(BASE)
    for name, files in (("request_log", 3), ("login_sessions", 1), ("staff_accounts", 1)):
        read_table(spark, base, name).repartition(files).write.parquet(str(tmp_path / f"{name}.parquet"))
    streamed = sorted(run_attribute_requests_stream(spark, str(tmp_path)).collect())
    assert streamed and streamed == sorted(run_attribute_requests(spark, base).collect())


def test_sync_stream_equals_batch_applied_in_order(spark, tmp_path):
    base = data_dir(BASE)
    feed = read_table(spark, base, "product_feed")
    variations = read_table(spark, base, "variation_feed")
    categories = read_table(spark, base, "category_feed")
    stored = scan_catalog(spark, base)
    parts = _split_by(feed, "feed_pos", "id", 2, str(tmp_path / "drops"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    root = str(tmp_path / "stream")
    _arrive(parts[0], str(inbox))
    start_sync(spark, str(inbox), variations, categories, stored, root, max_files_per_trigger=1).awaitTermination()
    _arrive(parts[1], str(inbox))
    start_sync(spark, str(inbox), variations, categories, stored, root, max_files_per_trigger=1).awaitTermination()
    streamed = current_snapshot(spark, root, stored)

    snapshot = stored
    for i, part in enumerate(parts):
        drop = spark.read.parquet(part)
        run_ts = drop.agg(F.max("fetched_at")).first()[0]
        snapshot = sync_snapshot(drop, variations, categories, snapshot, run_ts, str(tmp_path / f"batch{i}"))
    for a, b in zip(streamed, snapshot):
        assert sorted(a.collect()) == sorted(b.collect())


def _record_pages(root, pages):
    for page, attempts in pages.items():
        d = os.path.join(root, f"page_no={page}")
        os.makedirs(d)
        with open(os.path.join(d, "part-0.json"), "w") as fh:
            for i, (status, body) in enumerate(attempts):
                fh.write(json.dumps({"status_code": status, "body": body, "fetched_at": f"2025-01-01 00:00:0{i}"}) + "\n")


def test_rest_retries_and_failures(tmp_path):
    root = str(tmp_path / "shop")
    # Made-up responses of a shop: a rate limit, a cut-off body, a missing page.
    _record_pages(root, {
        1: [(429, '{"code":"rate"}'), (200, '[{"id": 1}]')],
        2: [(200, '[{"id": 2'), (503, ""), (200, '[{"id": 2}]')],
        3: [(404, '{"code":"gone"}')],
        4: [(500, "")] * 4,
    })
    t = RecordedTransport(root)
    waits = []
    assert fetch_page(t, "products", 1, 100, {}, sleep=waits.append)[:2] == (200, 2)
    assert fetch_page(t, "products", 2, 100, {}, sleep=waits.append)[:2] == (200, 3)
    assert waits == [3.0, 3.0, 6.0]
    with pytest.raises(FetchError):
        fetch_page(t, "products", 3, 100, {}, sleep=waits.append)
    with pytest.raises(FetchError):
        fetch_page(t, "products", 4, 100, {}, sleep=waits.append)
    assert waits[-3:] == [3.0, 6.0, 12.0]


def test_rest_source_reads_pages_on_executors(spark, tmp_path):
    root = str(tmp_path / "shop")
    # Made-up pages: page 2 fails once before answering.
    _record_pages(root, {1: [(200, '[{"id": 1}]')], 2: [(502, ""), (200, '[{"id": 2}, {"id": 3}]')], 3: [(200, "[]")]})
    rows = read_rest_pages(spark, transport="recorded", root=root, backoff_seconds=0, max_partitions=2).collect()
    assert sorted((r.page_no, r.status_code, r.attempts) for r in rows) == [(1, 200, 1), (2, 200, 2), (3, 200, 1)]
    unsized = read_rest_pages(spark, transport="recorded", root=root, backoff_seconds=0, pages=0).collect()
    assert sorted(r.page_no for r in unsized) == [1, 2]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_plans_stay_on_the_jvm_and_page_with_top_k(spark, tmp_path):
    c = scan_catalog(spark, data_dir(BASE))
    path = str(tmp_path / "search_table")
    S.build_search_table(c.products, c.terms, c.links).write.parquet(path)
    table = spark.read.parquet(path)
    f = S.SearchFilter(search="linen", categories=("Fabrics",), colors=("Red",))
    page = S.catalog_page(table, f, "price_asc", 2)
    plan = _plan(page)
    assert "TakeOrderedAndProject" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    panel_plan = _plan(S.facet_panel(table, f))
    assert panel_plan.count("FileScan parquet") == 1
    assert "ArrowEvalPython" not in panel_plan


def test_results_do_not_depend_on_partition_count(spark):
    c = scan_catalog(spark, data_dir(BASE))
    table = S.build_search_table(c.products, c.terms, c.links)
    f = S.SearchFilter(categories=("Fabrics", "Drapery"))
    before = sorted(S.sort_products(table, f, "title_desc").collect())
    after = sorted(S.sort_products(table.repartition(7), f, "title_desc").collect())
    assert before == after


def test_sheet_with_seven_attribute_groups(spark):
    from facetspark.sources.sheet import sheet_to_feeds

    core = {"ID": "1", "Type": "simple", "SKU": "A-1", "Name": "Lamp", "Parent": ""}
    core |= dict.fromkeys(["Published", "Description", "Sale price", "Regular price", "In stock?", "Categories", "Tags", "Collections", "Brands", "Images", "Meta: colour"], "1")
    groups = {k: v for n in range(1, 8) for k, v in ((f"Attribute {n} name", f"name {n}"), (f"Attribute {n} value(s)", f"value {n}"))}
    sheet = spark.createDataFrame([tuple((core | groups).values())], ", ".join(f"`{c}` string" for c in core | groups))
    attributes = sheet_to_feeds(sheet).products.first().attributes
    assert [(a.name, a.options) for a in attributes] == [(f"name {n}", [f"value {n}"]) for n in range(1, 8)]
