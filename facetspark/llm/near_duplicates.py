"""Near-duplicate documents: SuperMinHash bands, exact confirmation, components.

Documents are alike when their sets of five-word shingles overlap by 75% or
more. Equal sets collapse to one representative first, so a text copied a
million times costs one. Representatives that share a band of four signature
slots meet in a bucket. Comparing all pairs of a bucket would grow with its
square, so it happens in two steps:

1. every member is compared with the bucket's smallest document, and
   components are formed from the confirmed links;
2. only members outside a bucket's largest component are compared with the
   others, and only where sizes and short sketches allow a similarity of 75%.

Every pair that shares a bucket is thus confirmed on its full sets, or already
connected, or ruled out for certain. Two documents at exactly 75% share none of
the 32 buckets about once in 200,000 pairs, more alike ones less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.llm.components import connected_components
from facetspark.llm.minhash import bands, parity_sketch, signatures
from facetspark.llm.staging import staged
from facetspark.llm.words import mix, shingles, slices, split_words, text_bytes

SLOTS = 128
BAND_ROWS = 4
SKETCH_WORDS = 16


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = split_words(*text_bytes(batch.column("text")))
        sets = [shingles(found.of(i)) for i in range(batch.num_rows)]
        signed = signatures(sets, SLOTS)
        as_lists = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.reshape(-1)), x.shape[1]).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                as_lists(bands(signed, BAND_ROWS)),
                as_lists(np.array([parity_sketch(s) for s in sets])),
            ],
            ["doc_id", "n_shingles", "digest_1", "digest_2", "buckets", "sketch"],
        )


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text_b"):
        firsts = batch.column("text_a").dictionary_encode()
        a, b = (split_words(*text_bytes(x)) for x in (firsts.dictionary, batch.column("text_b")))
        sets = [shingles(a.of(i)) for i in range(len(firsts.dictionary))]
        alike = []
        for i, first in enumerate(firsts.indices.to_pylist()):
            x, y = sets[first], shingles(b.of(i))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            alike.append(100 * shared >= 75 * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are alike."""
    side = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(_confirm, "a long, b long")


def _may_be_alike(a: str, b: str) -> Column:
    """False only for rows whose sizes and sketches rule out a similarity of 75%.

    At 75%, sets of x and y shingles differ in (x + y) / 7 of them at most.
    """
    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    differing = sum(F.bit_count(F.col(f"{a}.bits_{k}").bitwiseXOR(F.col(f"{b}.bits_{k}"))) for k in range(SKETCH_WORDS))
    return (100 * F.least(x, y) >= 75 * F.greatest(x, y)) & (7 * differing <= x + y)


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept`` for each row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over alike
    documents; ``kept`` marks that document. Words are runs without white
    space, A-Z equal to a-z; fewer than five words form one shingle. A null or
    blank text is like nothing, and neither is a row without ``doc_id``, whose
    component is null; both are kept. Rows that repeat a ``doc_id`` count as
    one document. Other columns are ignored.
    """
    signed = staged(
        documents.select("doc_id", "text").mapInArrow(
            _sign, "doc_id long, n_shingles long, digest_1 long, digest_2 long, buckets array<long>, sketch array<long>"
        ),
        "signatures",
    )
    digest = ["n_shingles", "digest_1", "digest_2"]
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    first = filled.groupBy(digest).agg(F.min("doc_id").alias("first_id")).hint("rebalance")
    members = staged(filled.select("doc_id", *digest).join(first, digest).select("doc_id", "n_shingles", "first_id").distinct(), "equal-sets")

    single = filled.join(members.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    in_bucket = single.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = in_bucket.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n").hint("rebalance")
    met = staged(in_bucket.join(shared, "bucket"), "buckets")
    ids = met.select("doc_id").distinct()
    texts = staged(documents.select("doc_id", "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    sketch = single.select("doc_id", "n_shingles", *(F.col("sketch")[k].alias(f"bits_{k}") for k in range(SKETCH_WORDS)))
    sketch = staged(sketch.join(ids, "doc_id", "left_semi"), "sketches")

    sketched = lambda pairs: (
        pairs.join(sketch.alias("x"), F.col("a") == F.col("x.doc_id")).join(sketch.alias("y"), F.col("b") == F.col("y.doc_id")).where(_may_be_alike("x", "y")).select("a", "b")
    )
    with_hub = met.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = staged(_links(sketched(with_hub), texts), "hub-links")
    grouped = connected_components(links)

    labelled = met.join(grouped.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    largest = (
        labelled.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(F.max_by("component", "n").alias("main"), F.count("*").alias("parts")).where("parts > 1")
    )
    mixed = labelled.join(largest.drop("parts").hint("rebalance"), "bucket").join(sketch, "doc_id")
    mixed = staged(mixed, "mixed-buckets")
    x, y = mixed.where("component != main").alias("x"), mixed.alias("y")
    others = x.join(
        y,
        (F.col("x.bucket") == F.col("y.bucket"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id")))
        & (F.col("x.doc_id") != F.col("x.hub"))
        & (F.col("y.doc_id") != F.col("y.hub"))
        & _may_be_alike("x", "y"),
    ).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    more = staged(_links(others.distinct(), texts), "more-links")
    if not more.isEmpty():
        grouped = connected_components(grouped.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    found = members.join(grouped.withColumnRenamed("id", "first_id").hint("rebalance"), "first_id", "left").select("doc_id", F.coalesce("component", "first_id").alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles")
        .join(found, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each group of alike ones, the one with the smallest ``doc_id``."""
    dropped = near_duplicates(documents).where("not kept").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti")


def run_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
