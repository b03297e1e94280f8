"""Hard negatives: for an anchor and a positive, the wrong rows that score nearly as high.

Each positive of an anchor asks for the best rows in a window of scores that
ends at its own score. The windows overlap, and a search for each would look at
every row again. Instead the positives' scores, the windows' upper limits, cut
all scores into disjoint slots, and a row belongs to one slot. Tasks keep the
best few rows of each slot, as do the merges of their results. The best rows
below any upper limit are then the first few of the slots from there on, so
reading the slots downwards answers all windows.

Scores come from comparing a stated set of anchors with all rows, in blocks: a
block of anchors goes to every task, which holds no more than the best rows so
far. Work grows with anchors times rows, memory with neither.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facetspark.llm.staging import staged
from facetspark.llm.vectors import as_matrix, whole_vectors

POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
ANCHORS_AT_ONCE = 4096
_ROWS_AT_ONCE = 1024
_NONE = np.iinfo(np.int64).min
_Batches = Iterator[pa.RecordBatch]
_FOUND = "anchor_id long, slot int, score long, vec_id long"


def products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """All inner products, exactly: as doubles where they hold every partial sum, else as 64-bit integers."""
    largest = int(np.abs(rows).max(initial=0)) * int(np.abs(anchors).max(initial=0)) * rows.shape[1]
    return (rows.astype(float) @ anchors.T.astype(float)).astype(np.int64) if largest < 1 << 53 else rows @ anchors.T


def best_of_groups(group: np.ndarray, score: np.ndarray, vec_id: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``most`` best rows of each group, and their ranks from 0; higher scores first, then smaller ids."""
    order = np.lexsort((vec_id, -score, group))
    new = np.flatnonzero(np.diff(group[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(new, np.diff(np.append(new, len(order))))
    return order[rank < most], rank[rank < most]


def _search(anchors: dict[str, np.ndarray], limits: np.ndarray | None, least: np.ndarray | None, most: int) -> Callable[[_Batches], _Batches]:
    """Find the ``most`` best rows for each anchor and slot.

    Without ``limits``, rows of the anchor's label share slot 0. Otherwise the
    rows of other labels count: those from an upper limit down to the next one
    belong to the slot of that limit, those under ``least`` to none.
    """
    slots = 1 if limits is None else limits.shape[1]

    def search(batches: _Batches) -> _Batches:
        held = [np.zeros(0, np.int64)] * 3
        # The score a row needs to be among the best of an anchor and slot.
        needed = np.full(len(anchors["vec_id"]) * slots, _NONE)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(start, _ROWS_AT_ONCE)
                ids, labels = (part.column(c).to_numpy() for c in ("vec_id", "label"))
                scores = products(as_matrix(part.column("embedding"), anchors["vectors"].shape[1]), anchors["vectors"])
                same = labels[:, None] == anchors["label"]
                if limits is None:
                    row, anchor = np.nonzero(same & (scores >= needed) & (ids[:, None] != anchors["vec_id"]))
                    group = anchor
                else:
                    row, anchor = np.nonzero(~same & (scores >= least) & (scores <= limits[:, 0]))
                    group = anchor * slots + (limits[anchor] >= scores[row, anchor][:, None]).sum(axis=1) - 1
                score = scores[row, anchor]
                good = score >= needed[group]
                held = [np.concatenate(x) for x in zip(held, (group[good], score[good], ids[row[good]]), strict=True)]
                places, rank = best_of_groups(*held, most)
                held = [x[places] for x in held]
                needed[held[0][rank == most - 1]] = held[1][rank == most - 1]
        group, score, vec_id = held
        yield pa.RecordBatch.from_arrays([pa.array(anchors["vec_id"][group // slots]), pa.array((group % slots).astype(np.int32)), pa.array(score), pa.array(vec_id)], ["anchor_id", "slot", "score", "vec_id"])

    return search


def _best(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best rows for each anchor and slot over all tasks."""
    ranked = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= most)


def _windows(positives: pa.Table, anchors: np.ndarray, least_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each anchor's distinct upper limits, falling, and the least score that any of its windows holds."""
    limits = np.full((len(anchors), POSITIVES), _NONE)
    least = np.full(len(anchors), np.iinfo(np.int64).max)
    anchor_id, slot, score = (positives.column(c).to_numpy() for c in ("anchor_id", "slot", "score"))
    at = np.searchsorted(anchors, anchor_id)
    limits[at, slot] = score
    np.minimum.at(least, at, -(-score * least_percent // 100))
    return limits, least


def hard_negatives(vectors: DataFrame, anchor: Column, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    A score is the inner product with the anchor, in steps of 1/256 for each
    component; higher ones come first, then smaller ids. The positives of an
    anchor, a row for which ``anchor`` holds, are the 5 best others of its
    ``label``, a whole number. Each has up to 5 negatives: the best rows of
    other labels that score no more than it does, and at least
    ``least_percent`` of that.

    Rows without ``vec_id`` or ``label`` take no part, nor do those whose
    vector is null or holds null, NaN or an infinite value. Shorter vectors
    count as if zeros followed. A row that repeats is a candidate each time,
    but never for an anchor of its own id; of anchors that share an id, the one
    with the smallest label, then vector counts.
    """
    rows = whole_vectors(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()).withColumn("_anchor", F.coalesce(anchor, F.lit(False))))
    rows = staged(rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", "_anchor"), "whole-vectors")
    anchors = rows.where("_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*")
    blocks = -(-anchors.count() // ANCHORS_AT_ONCE) or 1
    anchors = staged(anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), "anchors")
    rows = rows.drop("_anchor")

    answers = []
    for k in range(blocks):
        table = anchors.where(F.col("block") == k).orderBy("vec_id").toArrow().combine_chunks()
        width = max(map(len, table.column("embedding").to_pylist()), default=0)
        block = {c: table.column(c).to_numpy() for c in ("vec_id", "label")} | {"vectors": as_matrix(pa.concat_arrays(table.column("embedding").chunks) if len(table) else pa.array([], pa.list_(pa.int32())), width)}
        positives = _best(rows.mapInArrow(_search(block, None, None, POSITIVES), _FOUND), POSITIVES)
        falling = Window.partitionBy("anchor_id").orderBy(F.desc("score"))
        # A negative score has no window: 80% of it is more than itself.
        positives = positives.where("score >= 0").withColumn("slot", F.dense_rank().over(falling) - 1)
        positives = staged(positives.select("anchor_id", F.col("vec_id").alias("positive_id"), "score", "slot"), "positives")
        limits, least = _windows(positives.toArrow(), block["vec_id"], least_percent)
        in_slots = _best(rows.mapInArrow(_search(block, limits, least, NEGATIVES), _FOUND), NEGATIVES)
        downwards = F.array_sort(F.collect_list(F.struct("slot", "rank", "vec_id", F.col("score").alias("negative_score"))))
        below = in_slots.groupBy("anchor_id").agg(downwards.alias("below"))
        first = F.slice(F.filter("below", lambda x: x["slot"] >= F.col("slot")), 1, NEGATIVES)
        hard = F.filter(first, lambda x: 100 * x["negative_score"] >= least_percent * F.col("score"))
        answer = positives.join(below, "anchor_id").select("anchor_id", "positive_id", "score", F.posexplode(hard).alias("place", "row"))
        columns = ["anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("row.vec_id").alias("negative_id"), F.col("score").alias("positive_score"), "row.negative_score"]
        answers.append(staged(answer.select(*columns), "hard-negatives"))
    return reduce(DataFrame.unionByName, answers)
