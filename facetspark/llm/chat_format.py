"""Chat transcripts for training: keep each conversation once, at its full length.

Chat logs often save a conversation again after every turn. A hash of the first
k turns is kept for every k; a conversation whose own hash is such a prefix of a
longer one is an earlier snapshot and goes. What stays is rendered as one text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from facetspark.llm.staging import staged

_PREFIX = ["place", "hash_1", "hash_2"]


def _with_prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its place from 1 and two hashes of all turns up to it.

    The hash of a turn includes its place, so the running XOR tells orders apart.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select("conv_id", "turn", "role", "text").distinct().withColumn("place", F.row_number().over(in_order))
    said = F.coalesce("role", F.lit("\0")), F.coalesce("text", F.lit("\0"))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    running = lambda seed: F.bit_xor(F.xxhash64(F.lit(seed), "place", *said)).over(so_far)
    return placed.withColumn("hash_1", running(1)).withColumn("hash_2", running(2)).withColumn("n_turns", F.count("*").over(Window.partitionBy("conv_id")))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns``, ``copies``: conversations that aren't the beginning of a longer one.

    Of equal conversations the one with the smallest ``conv_id`` stays;
    ``copies`` is their number. Turns go by ``turn``, nulls first, then by role
    and text; a repeated row counts once. Rows without ``conv_id`` are ignored.
    """
    seen = staged(_with_prefixes(turns.where("conv_id is not null")).select("conv_id", "n_turns", *_PREFIX), "turn-prefixes")
    whole = seen.where("place = n_turns").groupBy(_PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    begun = seen.where("place < n_turns").select(_PREFIX).distinct()
    return whole.join(begun, _PREFIX, "left_anti").select("conv_id", F.col("place").cast("long").alias("n_turns"), "copies")


def format_chats(turns: DataFrame) -> DataFrame:
    """``longest_conversations`` with their ``text``: ``<|role|>``, a new line, the turn and ``<|end|>``, turn after turn.

    A null role is ``unknown``, a null text empty. ``<|`` inside a turn becomes
    ``< |``, so that no turn can imitate a marker.
    """
    kept = staged(longest_conversations(turns), "conversations")
    plain = lambda column, missing: F.replace(F.coalesce(column, F.lit(missing)), F.lit("<|"), F.lit("< |"))
    rows = turns.select("conv_id", "turn", "role", "text").join(kept, "conv_id").distinct()
    said = F.concat(F.lit("<|"), plain("role", "unknown"), F.lit("|>\n"), plain("text", ""), F.lit("<|end|>\n"))
    listed = rows.groupBy("conv_id", "n_turns", "copies").agg(F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("has"), "turn", F.coalesce("role", F.lit("")).alias("r"), F.coalesce("text", F.lit("")).alias("t"), said.alias("said")))).alias("all"))
    return listed.select("conv_id", "n_turns", "copies", F.array_join(F.col("all.said"), "").alias("text"))


def run_chat_format(spark: SparkSession, tables: str) -> DataFrame:
    """Every full-length conversation, rendered."""
    return format_chats(spark.read.parquet(f"{tables}/conversations.parquet"))
