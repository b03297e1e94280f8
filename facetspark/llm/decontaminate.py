"""Benchmark passages inside training documents, found by winnowed fingerprints.

A passage counts when 13 words in a row of a benchmark item stand in a
document; an item with fewer words must stand there whole. Of every 7
neighbouring 7-word hashes the smallest is kept as a fingerprint, so any 13
shared words leave at least one shared fingerprint. Items too short for that
are looked up by the hash of all their words.

Fingerprints of the benchmark fill a bitmap of fixed size, whatever its number
of items, and documents only pass on fingerprints that the bitmap knows. A join
then names the items, and each document is compared with those items alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.llm.staging import staged
from facetspark.llm.words import NON_WORD, distinct, grams, slices, split_words, text_bytes

WINDOW = 13
GRAM = 7
_BITS = 1 << 24
_Batches = Iterator[pa.RecordBatch]


def fingerprints(words: np.ndarray) -> np.ndarray:
    """The smallest of each ``WINDOW - GRAM + 1`` neighbouring hashes of ``GRAM`` words."""
    found = grams(words, GRAM)
    span = WINDOW - GRAM + 1
    return distinct(np.lib.stride_tricks.sliding_window_view(found, span).min(axis=1)) if len(found) >= span else found[:0]


def _of_items(batches: _Batches) -> _Batches:
    for batch in slices(batches):
        found = split_words(*text_bytes(batch.column("text")), NON_WORD)
        for i in range(batch.num_rows):
            words = found.of(i)
            marks = fingerprints(words) if len(words) >= WINDOW else grams(words, len(words)) if len(words) else words
            n = len(marks)
            yield pa.RecordBatch.from_arrays(
                [pa.array(marks.view(np.int64)), pa.array(np.full(n, min(len(words), WINDOW), np.int32)), pa.array([batch.column("item_key")[i].as_py()] * n, pa.int64())],
                ["mark", "length", "item_key"],
            )


def _of_documents(bitmap: np.ndarray, short: list[int]) -> Callable[[_Batches], _Batches]:
    def scan(batches: _Batches) -> _Batches:
        known = np.unpackbits(bitmap).astype(bool)
        for batch in slices(batches):
            found = split_words(*text_bytes(batch.column("text")), NON_WORD)
            marks, rows = [], []
            for i in range(batch.num_rows):
                words = found.of(i)
                for part in (fingerprints(words), *(grams(words, n) for n in short)):
                    part = distinct(part[known[part & np.uint64(_BITS - 1)]])
                    marks.append(part)
                    rows.append(np.full(len(part), i))
            rows = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(marks).view(np.int64)), batch.column("doc_id").cast(pa.int64()).take(pa.array(rows))], ["mark", "doc_id"])

    return scan


def _compare(batches: _Batches) -> _Batches:
    for batch in slices(batches):
        found = split_words(*text_bytes(batch.column("text")), NON_WORD)
        items = batch.column("items").to_pylist()
        n_hit, hits = [], []
        for i in range(batch.num_rows):
            words, edges, names = found.of(i), None, []
            if items[i]:
                theirs = split_words(*text_bytes(pa.array([x["text"] for x in items[i]])), NON_WORD)
                edges = np.zeros(len(words) + 1, np.int64)
                windows: dict[int, np.ndarray] = {}
                for k, item in enumerate(items[i]):
                    n = min(WINDOW, len(theirs.of(k)))
                    own = windows.setdefault(n, grams(words, n))
                    at = np.flatnonzero(np.isin(own, grams(theirs.of(k), n)))
                    if len(at):
                        names.append(item["item_id"])
                        np.add.at(edges, at, 1)
                        np.add.at(edges, at + n, -1)
            n_hit.append(0 if edges is None else int(np.count_nonzero(np.cumsum(edges[:-1]))))
            hits.append(names)
        columns = [batch.column("doc_id").cast(pa.int64()), pa.array(np.diff(found.first).astype(np.int64)), pa.array(n_hit, pa.int64()), pa.array(hits, pa.list_(pa.string()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "items"])


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``items``, ``contaminated`` for each row of ``documents``.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z equal
    to a-z. ``n_hit`` counts words inside any shared passage, ``items`` lists
    the ``item_id`` of those passages as text, and a document is contaminated
    when at least 5% of its words are hit. Null or empty texts have no words;
    such items are never found. Rows without ``doc_id`` are compared with
    nothing. Items that repeat are named once.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null").distinct()
    items = staged(items.withColumn("item_key", F.xxhash64("item_id", "text")), "items")
    known = staged(items.select("text", "item_key").mapInArrow(_of_items, "mark long, length int, item_key long"), "item-marks")

    places = known.select(F.col("mark").bitwiseAND(_BITS - 1).cast("int").alias("p")).distinct().toArrow().column("p").to_numpy()
    bitmap = np.zeros(_BITS, np.uint8)
    bitmap[places] = 1
    short = sorted(r["length"] for r in known.where(F.col("length") < WINDOW).select("length").distinct().collect())

    marks = documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(_of_documents(np.packbits(bitmap), short), "mark long, doc_id long")
    pairs = marks.join(known.select("mark", "item_key").distinct(), "mark").select("doc_id", "item_key").distinct()
    texts = pairs.join(items, "item_key").groupBy("doc_id").agg(F.collect_set(F.struct("item_id", "text")).alias("items"))
    texts = staged(texts.withColumnRenamed("doc_id", "hit_id"), "candidates")
    found = documents.select("doc_id", "text").join(texts, F.col("doc_id") == F.col("hit_id"), "left").select("doc_id", "text", "items")
    return found.mapInArrow(_compare, "doc_id long, n_words long, n_hit long, items array<string>").select(
        "doc_id", "n_words", "n_hit", F.array_sort(F.array_distinct("items")).alias("items"), ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the contaminated ones."""
    found = find_contamination(documents, benchmark).where("contaminated").select("doc_id")
    return documents.join(staged(found, "contaminated"), "doc_id", "left_anti")


def run_decontaminate(spark: SparkSession, tables: str) -> DataFrame:
    """The benchmark passages inside every document."""
    found = find_contamination(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )
