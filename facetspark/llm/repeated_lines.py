"""Lines that many documents share: drop every copy but the last document's.

Hashes of lines are kept in sorted runs. Each batch of documents adds a run
with, for each line, its number of documents and the largest ``doc_id`` that
holds it. Once a level has ``FANOUT`` runs they are merged into one run of the
next level, so a line is rewritten only as often as there are levels, and new
batches never rewrite the whole index. A document's lines are then joined with
the runs, and those that the runs know from enough other documents go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facetspark.llm.staging import staged

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3
BATCHES = 4
FANOUT = 2
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASH = ["hash_1", "hash_2"]


class LineRuns:
    """Sorted runs of line hashes, merged level by level."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch with lines ``doc_id``, ``hash_1``, ``hash_2``; no document may come in two batches."""
        self._put(lines.distinct().groupBy(_HASH).agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_id")), 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(staged(run.sortWithinPartitions(_HASH), f"line-run-{level}"))
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._put(self._merged(full), level + 1)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        return rows.groupBy(_HASH).agg(F.sum("documents").alias("documents"), F.max("last_id").alias("last_id"))

    def repeated(self) -> DataFrame:
        """The lines found in ``LEAST_DOCUMENTS`` documents or more."""
        return self._merged([run for level in self.levels for run in level]).where(F.col("documents") >= LEAST_DOCUMENTS)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _with_cuts(documents: DataFrame) -> DataFrame:
    """``row`` with the whole document, ``cut`` with the positions of the lines that it loses, or null."""
    line = F.translate(F.btrim("line", F.lit(" \t\n\x0b\x0c\r")), _UPPER, _LOWER)
    lines = (
        documents.where("doc_id is not null")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
        .select("doc_id", "text_hash", "pos", line.alias("line"))
        .where(F.length("line") >= LEAST_CHARS)
        .select("doc_id", "text_hash", "pos", F.xxhash64("line").alias("hash_1"), F.xxhash64(F.lit(1), "line").alias("hash_2"))
    )
    lines = staged(lines, "lines")
    runs = LineRuns()
    for k in range(BATCHES):
        runs.add(lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)) == k).select("doc_id", *_HASH))
    repeated = runs.repeated().select(*_HASH, "last_id").hint("rebalance")
    cuts = lines.join(repeated, _HASH).where("doc_id != last_id").groupBy("doc_id", "text_hash").agg(F.collect_set("pos").alias("cut"))
    cuts = staged(cuts.select(F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash"), "cut"), "line-cuts")
    rows = documents.select(F.struct("*").alias("row"))
    return rows.join(cuts, (F.col("row.doc_id") == F.col("cut_id")) & (F.xxhash64("row.text") == F.col("cut_hash")), "left")


def _kept_text() -> Column:
    """The text without its cut lines. It is split once, however many lines stay."""
    places = F.array_except(F.sequence(F.lit(0), F.size(_lines(F.col("row.text"))) - 1), F.col("cut"))
    kept = F.transform(F.array(_lines(F.col("row.text"))), lambda lines: F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n"))
    return F.when(F.col("cut").isNull(), F.col("row.text")).otherwise(kept[0])


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the lines that three or more of them share.

    Lines are compared without white space at their ends and with A-Z equal to
    a-z; lines under 20 characters always stay. A repeated line stays, however
    often, in the document with the largest ``doc_id`` that holds it. A
    document may be left with an empty text. Rows without ``doc_id`` stay as
    they are and don't count; rows that repeat a ``doc_id`` count as one
    document. All columns are returned; null texts stay null.
    """
    return _with_cuts(documents).select(F.col("row").withField("text", _kept_text()).alias("row")).select("row.*")


def run_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """For each document: its lines, how many it loses, and the SHA-256 of what stays."""
    return _with_cuts(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "row.doc_id",
        F.size(_lines(F.col("row.text"))).cast("long").alias("n_lines"),
        F.coalesce(F.size("cut"), F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(F.coalesce(_kept_text(), F.lit("")), 256).alias("kept_sha256"),
    )
