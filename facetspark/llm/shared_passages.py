"""Passages of 50 words or more that several documents share.

A paragraph here is any 50 words in a row, so a passage is found wherever it
stands. Two paragraphs are alike when 6/7 of their five-word shingles are
shared. At most one change fits in between then, so alike paragraphs have 24
words in a row in common. Of every 24 words in a row, the run of 16 with the
smallest hash is a key. Documents with alike paragraphs thus always have a key
in common, and neighbouring words mostly have the same one.

First, documents with a common key are compared with the smallest ``doc_id``
among them. Often they share a whole passage with it. Where two of them share
one that the first lacks, it has a shingle that the first lacks too. So in a
second step, documents are compared with each other if they have such a shingle
in common and one at least has words left there that are in no passage yet.
Equal texts count as one. No passage is thus lost, and copies are not compared
pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.llm.components import connected_components
from facetspark.llm.minhash import window_minima
from facetspark.llm.staging import staged
from facetspark.llm.words import grams, slices, split_words, text_bytes

PARAGRAPH = 50
SHINGLE = 5
#: Words in a row that alike paragraphs have in common at least: of 46 shingles 40 are shared, in two runs at most.
COMMON = 24
#: Words of a key.
KEY = 16
#: Matches belong together when their places in the two texts drift apart by no more than this.
DRIFT = 12
_RUN = PARAGRAPH - SHINGLE + 1
_Batches = Iterator[pa.RecordBatch]


def _keys(batches: _Batches) -> _Batches:
    for batch in slices(batches):
        found = split_words(*text_bytes(batch.column("text")))
        # All texts are one row of words here; runs that reach from one text into the next are left out.
        sizes = np.diff(found.first)
        n = np.where(sizes < PARAGRAPH, 0, sizes - COMMON + 1)
        owner = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(owner)) + np.repeat(found.first[:-1] - np.cumsum(n) + n, n)
        low = window_minima(grams(found.hashes, KEY), COMMON - KEY + 1, 0)[at]
        new = np.flatnonzero((np.diff(owner, prepend=-1) > 0) | (np.diff(low, prepend=low[:1]) != 0))
        yield pa.RecordBatch.from_arrays([pa.array(low[new].view(np.int64)), batch.column("doc_id").take(pa.array(owner[new]))], ["key", "doc_id"])


class Ranked:
    """The shingles of a text in sorted order, with their places."""

    def __init__(self, shingles: np.ndarray) -> None:
        self.shingles = shingles
        self.order = np.argsort(shingles, kind="stable")
        self.sorted = shingles[self.order]
        self.single = np.ones(len(shingles), bool)
        self.single[:-1] = self.sorted[1:] != self.sorted[:-1]

    def first_places(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each shingle of ``own`` stands first, or -1, and whether it stands there alone."""
        if not len(self.order):
            return np.full(len(own), -1), np.zeros(len(own), bool)
        at = np.minimum(np.searchsorted(self.sorted, own), len(self.order) - 1)
        known = self.sorted[at] == own
        return np.where(known, self.order[at], -1), known & self.single[at]

    def matching_places(self, own: np.ndarray, places: np.ndarray, single: np.ndarray) -> np.ndarray:
        """For each shingle of ``own``, where it stands, or -1, given its ``first_places``.

        Of several places the one counts that goes on where the last shingle
        with a single place left off. A match whose neighbours lie elsewhere
        is chance.
        """
        here, alone = np.arange(len(own)), np.flatnonzero(single)
        if len(alone) and len(alone) < np.count_nonzero(places >= 0):
            last = alone[np.maximum(np.cumsum(single) - 1, 0)]
            going_on = np.clip(places[last] + here - last, 0, len(self.order) - 1)
            places = np.where((places >= 0) & (self.shingles[going_on] == own), going_on, places)
        known = np.flatnonzero(places >= 0)
        near = np.abs(np.diff(places[known] - known)) <= DRIFT
        places[known[~(np.append(near, False) | np.append(False, near))]] = -1
        return places


def shared_words(own: np.ndarray, others: Ranked) -> np.ndarray:
    """Which words of the text with shingles ``own`` stand in a paragraph that is 75% alike to a single one of ``others``.

    Two paragraphs are that alike when 6/7 of the shingles of each are shared.
    Where the matches of a paragraph spread over more than one, those beyond
    its length don't count.
    """

    def full(known: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(known)])
        return np.flatnonzero((7 * (sums[_RUN:] - sums[:-_RUN]) >= 6 * _RUN) & known[: len(known) - _RUN + 1])

    edges = np.zeros(len(own) + SHINGLE, np.int64)
    places, single = others.first_places(own)
    if len(own) >= _RUN and len(full(places >= 0)):
        places = others.matching_places(own, places, single)
        at = full(places >= 0)
        spread = np.lib.stride_tricks.sliding_window_view(places, _RUN)[at]
        known = np.count_nonzero(spread >= 0, axis=1)
        first = np.where(spread < 0, len(others.order), spread).min(axis=1)
        beyond = np.maximum(spread.max(axis=1) - first + 1 - _RUN, 0)
        at = at[7 * (known - beyond) >= 6 * _RUN]
        np.add.at(edges, at, 1)
        np.add.at(edges, at + PARAGRAPH, -1)
    return np.cumsum(edges[:-1]) > 0


def _near(marks: np.ndarray, before: int, after: int) -> np.ndarray:
    """Whether a mark stands at most so far before or after each place."""
    sums, at = np.concatenate([[0], np.cumsum(marks)]), np.arange(len(marks))
    return sums[np.minimum(at + after + 1, len(marks))] > sums[np.maximum(at - before, 0)]


def _compare(batches: _Batches) -> _Batches:
    """The passages of each pair, and the shingles of ``b`` that ``a`` lacks, in paragraphs with one that it has.

    Shingles are ``open`` where such a paragraph has words outside the passages.
    """
    for batch in slices(batches, "text_b"):
        firsts = batch.column("text_a").dictionary_encode()
        a, b = (split_words(*text_bytes(x)) for x in (firsts.dictionary, batch.column("text_b")))
        known = [Ranked(grams(a.of(i), SHINGLE)) for i in range(len(firsts.dictionary))]
        spans, left, is_open = [], [], []
        for i, first in enumerate(firsts.indices.to_pylist()):
            shingles = grams(b.of(i), SHINGLE)
            shared = shared_words(shingles, known[first])
            marks = np.diff(shared.astype(np.int8), prepend=0, append=0)
            spans.append([{"start": int(s), "end": int(e)} for s, e in zip(np.flatnonzero(marks == 1), np.flatnonzero(marks == -1), strict=True)])
            had = known[first].first_places(shingles)[0] >= 0
            lacks = np.flatnonzero(~had & _near(had, _RUN - 1, _RUN - 1))
            left.append(shingles[lacks].view(np.int64))
            is_open.append(_near(~shared, _RUN - 1, PARAGRAPH - 1)[lacks])
        ends = np.cumsum([0, *map(len, left)]).astype(np.int32)
        rows = pa.StructArray.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(is_open))], ["key", "open"])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([*map(batch.column, ("a", "b", "copy")), pa.array(spans, kind), pa.ListArray.from_arrays(ends, rows)], ["a", "b", "copy", "spans", "left"])


def _with_first(rows: DataFrame) -> DataFrame:
    """``a``, ``b``: each document with the smallest ``doc_id`` that has one of its keys.

    The rows are dealt out by key once, for the aggregate and for the join. A
    document has many keys, so none has a large share.
    """
    dealt = rows.repartition("key")
    first = dealt.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a != last").drop("last")
    return dealt.join(first, "key").where("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct()


def _with_each_other(found: DataFrame) -> DataFrame:
    """``a``, ``b``: documents that have a shingle in common that their first one lacks, where one of them is open."""
    firsts = found.groupBy("a", "copy").agg(F.min("b").alias("first"))
    known = found.join(firsts, ["a", "copy"])
    copies = known.where((F.col("b") != F.col("first")) & F.exists("left", lambda x: x["open"])).select("first", "b")
    rows = known.where("b = first").select("a", "b", F.inline("left")).repartition("a", "key")
    several = rows.groupBy("a", "key").agg(F.min("b").alias("low"), F.max("b").alias("high"), F.max("open").alias("any_open")).where("low != high and any_open")
    rows = rows.join(several.select("a", "key"), ["a", "key"])
    others = rows.select("a", "key", F.col("b").alias("other"), F.col("open").alias("other_open"))
    met = rows.join(others, ["a", "key"]).where("b < other and (open or other_open)").select("b", "other")
    return copies.union(met).toDF("a", "b").distinct()


def shared_passages(documents: DataFrame) -> DataFrame:
    """``a``, ``b``, ``spans``: the passages that document ``b`` has from document ``a``, the smaller ``doc_id``.

    Spans count words of ``b`` from 0, the end excluded. Words are runs without
    white space, A-Z equal to a-z. Null texts and texts under 50 words share
    nothing; neither do rows without ``doc_id``. Rows that repeat a ``doc_id``
    count as one document.
    """
    docs = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    pairs = staged(_with_first(docs.mapInArrow(_keys, "key long, doc_id long")), "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = staged(docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    side = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))

    def compared(pairs: DataFrame) -> DataFrame:
        both = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", F.xxhash64("text_b").alias("copy"), "text_a", "text_b")
        return both.mapInArrow(_compare, "a long, b long, copy long, spans array<struct<start: long, end: long>>, left array<struct<key: long, open: boolean>>")

    found = staged(compared(pairs), "passages")
    others = staged(_with_each_other(found).join(pairs, ["a", "b"], "left_anti"), "pairs")
    more = staged(compared(others).select("a", "b", "spans"), "passages")
    return found.select("a", "b", "spans").union(more).where(F.size("spans") > 0)


def passage_report(documents: DataFrame) -> DataFrame:
    """Documents that share passages: ``doc_id``, ``component_id``, ``sources``, ``spans``.

    ``component_id`` is the smallest ``doc_id`` reachable over shared passages.
    ``spans`` are the places to cut, as each passage stays in the document that
    ``sources`` names; both are empty for a document that only others copy.
    """
    found = shared_passages(documents)
    groups = connected_components(found).select(F.col("id").alias("doc_id"), F.col("component").alias("component_id"))
    cuts = found.groupBy(F.col("b").alias("doc_id")).agg(F.array_sort(F.collect_set("a")).alias("sources"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    return groups.join(cuts, "doc_id", "left").select("doc_id", "component_id", *(F.coalesce(c, F.array()).alias(c) for c in ("sources", "spans")))


def run_shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that shares a passage with another one."""
    return passage_report(spark.read.parquet(f"{tables}/documents.parquet"))
