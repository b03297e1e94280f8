"""Intermediate tables, written to the cluster's shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from facetspark.plans.storage import output_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table.

    Later steps then start from files that outlive any executor, and Spark
    knows their true size when it plans joins.
    """
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
