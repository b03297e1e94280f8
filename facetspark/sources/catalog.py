"""Reading stored tables with their declared schemas."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from facetspark.schemas import TABLES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, with the declared schema when there is one."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Catalog(NamedTuple):
    """The four stored catalog tables."""

    products: DataFrame
    terms: DataFrame
    links: DataFrame
    meta: DataFrame


def scan_catalog(spark: SparkSession, base_dir: str) -> Catalog:
    """Read the stored products, terms, links and custom fields, unchanged."""
    return Catalog(
        read_table(spark, base_dir, "catalog_products"),
        read_table(spark, base_dir, "catalog_terms"),
        read_table(spark, base_dir, "catalog_links"),
        read_table(spark, base_dir, "catalog_meta"),
    )
