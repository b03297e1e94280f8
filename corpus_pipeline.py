"""Prepare a text corpus for training: drop poor, repeated and leaked text, then mix the sources.

Each stage takes the documents that its predecessor kept, as written to
Parquet. The last one returns the documents of the mix, each with its number
of copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.llm.decontaminate import drop_contaminated
from facetspark.llm.near_duplicates import drop_near_duplicates
from facetspark.llm.quality_rules import drop_low_quality
from facetspark.llm.repeated_lines import drop_repeated_lines
from facetspark.llm.source_mix import mixed_documents
from facetspark.llm.staging import staged

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_low_quality(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that lose all their text go; ``n_chars`` follows the new text."""
    rest = drop_repeated_lines(docs).where(F.coalesce(F.length("text"), F.lit(0)) > 0)
    return rest.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else rest


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
