"""Compress vectors to short codes: one codebook entry for each part of a vector.

Codebooks improve in rounds: every part goes to its nearest entry, then each
entry moves to the mean of its parts. Comparing every part with every entry is
most of that work, and blocks save it. The parts of a chunk of vectors are
sorted along a Hilbert curve and cut into blocks of neighbours. A block knows
its box, the least and largest value of each component, and the sum of its
parts. In each round the distances from box to entries tell which few entries
can be the nearest of any part inside. With one such entry, the block's sum
says all; otherwise its parts are compared with this shortlist alone.

All numbers are whole, so results don't depend on the order of rows or tasks.
Chunks are written once and read in each round; only sums for each entry
travel between tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.llm.staging import staged
from facetspark.llm.vectors import as_matrix, whole_vectors
from facetspark.operators.skew import salted_join

PARTS = 16
ENTRIES = 64
ROUNDS = 2
BLOCK = 16
_CHUNK = "vec_ids array<long>, labels array<string>, places array<int>, points array<int>, low array<int>, high array<int>, sums array<long>"
_Batches = Iterator[pa.RecordBatch]


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The rows of ``points`` in their order along a Hilbert curve, by Skilling's transform of coordinates."""
    x = (points - points.min(axis=0)).T[:64].copy()
    bits = min(max(1, int(x.max()).bit_length()), 63 // len(x) or 1)
    x >>= max(0, int(x.max()).bit_length() - bits)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            turned = (x[i] & q) != 0
            swapped = np.where(turned, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(turned, q - 1, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flips ^= np.where(x[-1] & q, q - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> b) & 1)
    return np.argsort(key, kind="stable")


def _chunks(width: int) -> Callable[[_Batches], _Batches]:
    def cut(batches: _Batches) -> _Batches:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            vectors = as_matrix(batch.column("embedding"), width).reshape(n, PARTS, -1)
            starts = np.arange(0, n, BLOCK)
            of_part = []
            for k in range(PARTS):
                places = hilbert_order(vectors[:, k])
                points = vectors[places, k]
                of_part.append((places, points, np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts), np.add.reduceat(points, starts)))
            numbers = [np.stack(x).reshape(-1) for x in zip(*of_part, strict=True)]
            columns = [batch.column("vec_id").cast(pa.int64()), batch.column("label"), *(pa.array(x, pa.int32()) for x in numbers[:4]), pa.array(numbers[4], pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(x)], x) for x in columns], ["vec_ids", "labels", "places", "points", "low", "high", "sums"])

    return cut


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks with equally many candidates, and for each the entries that can be nearest to a point of its box.

    An entry is out when even its least distance to the box is more than the
    largest distance of another one.
    """
    under, over = entries - low[:, None], high[:, None] - entries
    least = (np.maximum(np.maximum(-under, -over), 0) ** 2).sum(axis=2)
    most = (np.maximum(under, over) ** 2).sum(axis=2)
    possible = least <= most.min(axis=1, keepdims=True)
    sizes = possible.sum(axis=1)
    ordered = np.argsort(~possible, axis=1, kind="stable")
    for size in np.unique(sizes):
        blocks = np.flatnonzero(sizes == size)
        yield blocks, ordered[blocks, :size]


def nearest(points: np.ndarray, short: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point in some blocks and its squared distance; ties go to the lower index."""
    gaps = sum((points[:, :, None, i] - entries[short][:, None, :, i]) ** 2 for i in range(points.shape[2]))
    return np.take_along_axis(short, gaps.argmin(axis=2), axis=1), gaps.min(axis=2)


def _unpacked(chunk: dict, codebooks: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each part: its number, the sorted points in blocks (the last one filled up), and the blocks' boxes and sums."""
    n, d = len(chunk["vec_ids"]), codebooks.shape[2]
    points = chunk["points"].reshape(PARTS, n, d)
    points = np.concatenate([points, np.repeat(points[:, -1:], -n % BLOCK, axis=1)], axis=1).reshape(PARTS, -1, BLOCK, d)
    boxes = [chunk[x].reshape(PARTS, -1, d) for x in ("low", "high", "sums")]
    for k in range(PARTS):
        yield k, points[k], *(x[k] for x in boxes)


def _rows(batches: _Batches) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].values for name in batch.schema.names}
            yield {name: x if name in ("vec_ids", "labels") else x.to_numpy().astype(np.int64) for name, x in row.items()}


def _sums(codebooks: np.ndarray) -> Callable[[_Batches], _Batches]:
    def add(batches: _Batches) -> _Batches:
        counts, totals = np.zeros(codebooks.shape[:2], np.int64), np.zeros_like(codebooks)
        for chunk in _rows(batches):
            filled = np.full(-(-len(chunk["vec_ids"]) // BLOCK), BLOCK)
            filled[-1] -= -len(chunk["vec_ids"]) % BLOCK
            for k, points, low, high, sums in _unpacked(chunk, codebooks):
                for blocks, short in shortlists(low, high, codebooks[k]):
                    if short.shape[1] == 1:
                        np.add.at(counts[k], short[:, 0], filled[blocks])
                        np.add.at(totals[k], short[:, 0], sums[blocks])
                    else:
                        real = np.arange(BLOCK) < filled[blocks, None]
                        entry = nearest(points[blocks], short, codebooks[k])[0][real]
                        np.add.at(counts[k], entry, 1)
                        np.add.at(totals[k], entry, points[blocks][real])
        part, entry = np.nonzero(counts)
        total = pa.array(totals[part, entry].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), total], ["part", "entry", "n", "total"])

    return add


def _codes(codebooks: np.ndarray) -> Callable[[_Batches], _Batches]:
    def encode(batches: _Batches) -> _Batches:
        digits = np.array([f"{i:02x}" for i in range(codebooks.shape[1])])
        for chunk in _rows(batches):
            n = len(chunk["vec_ids"])
            places = chunk["places"].reshape(PARTS, n)
            picked, error = np.zeros((n, PARTS), np.int64), np.zeros(n, np.int64)
            for k, points, low, high, _ in _unpacked(chunk, codebooks):
                entry, gap = np.zeros(points.shape[:2], np.int64), np.zeros(points.shape[:2], np.int64)
                for blocks, short in shortlists(low, high, codebooks[k]):
                    entry[blocks], gap[blocks] = nearest(points[blocks], short, codebooks[k])
                picked[places[k], k] = entry.reshape(-1)[:n]
                error[places[k]] += gap.reshape(-1)[:n]
            code = pa.array(["".join(x) for x in digits[picked]])
            yield pa.RecordBatch.from_arrays([chunk["vec_ids"], chunk["labels"], code, pa.array(error)], ["vec_id", "label", "code", "error"])

    return encode


def compress_vectors(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label`` (as text), ``code`` and ``error`` of each row, and the codebooks by part, entry and component.

    A vector has 16 parts of equal length; shorter vectors, and those whose
    length 16 doesn't divide, count as if zeros followed. ``code`` has two hex
    digits for each part, ``error`` is the squared distance to the vector that
    the code stands for, in steps of 1/256. Codebooks start with the vectors of
    the smallest ids; ``entries`` may be 256 at most. Rows go whose vector is
    null or holds null, NaN or an infinite value. Rows that repeat count each
    time. Without rows the codebooks are empty.
    """
    kept = whole_vectors(vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding"))
    width = -(-(kept.agg(F.max(F.size("embedding"))).first()[0] or 1) // PARTS) * PARTS
    first = kept.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).toArrow()
    codebooks = as_matrix(first.column("embedding").combine_chunks(), width).reshape(len(first), PARTS, width // PARTS).transpose(1, 0, 2).copy()

    chunks = staged(kept.mapInArrow(_chunks(width), _CHUNK), "vector-chunks")
    for _ in range(rounds):
        sums = chunks.drop("places").mapInArrow(_sums(codebooks), "part int, entry int, n long, total array<long>")
        total = F.array(*(F.sum(F.col("total")[i]) for i in range(codebooks.shape[2])))
        for r in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), total.alias("total")).collect():
            codebooks[r["part"], r["entry"]] = [x // r["n"] for x in r["total"]]
    return chunks.mapInArrow(_codes(codebooks), "vec_id long, label string, code string, error long"), codebooks


def run_vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """The code of every vector, its error and that of all vectors with its label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    codes = staged(codes.withColumn("group", F.to_json(F.struct("label"))), "vector-codes")
    of_label = codes.groupBy("group").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return salted_join(codes, of_label, ["group"], "vec_id").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
