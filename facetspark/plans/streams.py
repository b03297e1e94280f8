"""Streaming jobs run to completion over the files present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetspark.plans.storage import output_dir
from facetspark.sources.catalog import read_table, scan_catalog
from facetspark.streaming.attribute_stream import start_attribution
from facetspark.streaming.sync_stream import current_snapshot, start_sync


def run_attribute_requests_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute the request log as a stream; return the sink's table."""
    out = output_dir(spark, "attribute_requests_stream")
    query = start_attribution(
        spark,
        base_dir,
        read_table(spark, base_dir, "login_sessions"),
        read_table(spark, base_dir, "staff_accounts"),
        f"{out}/table",
        f"{out}/checkpoint",
        file_glob="request_log.parquet",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/table")


def run_sync_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sync the product feed as a stream of drops; return the latest snapshot's products."""
    root = output_dir(spark, "sync_stream")
    base = scan_catalog(spark, base_dir)
    query = start_sync(
        spark,
        base_dir,
        read_table(spark, base_dir, "variation_feed"),
        read_table(spark, base_dir, "category_feed"),
        base,
        root,
        file_glob="product_feed.parquet",
    )
    query.awaitTermination()
    return current_snapshot(spark, root, base).products
