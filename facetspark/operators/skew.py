"""Lookup joins that stay balanced when one key carries a large share of rows.

A shuffle join sends all rows of one key to one task. When a key holds a
third of a large table, that task holds a third of the data. Both joins here
spread every key of the large side over several tasks by repeating the small
side once per salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salt_count(df: DataFrame) -> int:
    """Tasks to spread a key over: an eighth of the shuffle partitions, so that a key with an eighth of all rows fills average tasks."""
    return max(SALTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 8)


def lookup_join(big: DataFrame, lookup: DataFrame, key: str, spread_by: str, condition: Column | None = None) -> DataFrame:
    """Every row of ``big`` with the columns of its row in ``lookup`` (unique on ``key``), or nulls.

    ``condition`` may add a predicate over columns that only one side has.
    ``spread_by`` is a column of ``big`` that varies within a key.
    """
    salts = salt_count(big)
    b = big.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int")).alias("_b")
    lk = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))).alias("_l")
    match = (F.col(f"_b.{key}") == F.col(f"_l.{key}")) & (F.col("_b._salt") == F.col("_l._salt"))
    if condition is not None:
        match = match & condition
    extra = [F.col(f"_l.{c}") for c in lookup.columns if c != key]
    return b.join(lk, match, "left").select(*(F.col(f"_b.{c}") for c in big.columns), *extra)


def salted_join(big: DataFrame, small: DataFrame, on: list[str], spread_by: str,
                how: str = "inner", salts: int | None = None) -> DataFrame:
    """Join where one value of ``on`` may carry a large share of ``big``.

    Rows of ``big`` get a salt from the hash of ``spread_by`` (a column that
    varies within a key, such as a row id), and ``small`` is repeated once per
    salt, so each key's rows spread over ``salts`` tasks. ``how`` is 'inner'
    or 'left'.
    """
    salts = salts or salt_count(big)
    salt = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts))
    b = big.withColumn("_salt", salt.cast("int"))
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return b.join(s, on + ["_salt"], how).drop("_salt")


def spread_join(big: DataFrame, small: DataFrame, on: str, spread_by: str, share: int = 10_000) -> DataFrame:
    """Inner join where rows of ``small`` are wide and only few keys of ``big`` are frequent.

    A key with more than ``share`` rows is spread over one task for each
    ``share`` rows, and only its row of ``small`` is repeated. There is at most
    one such key for each ``share`` rows of ``big``.
    """
    frequent = big.groupBy(on).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > share)
    frequent = F.broadcast(frequent.select(on, F.ceil(F.col("_n") / share).alias("_tasks")))
    tasks = F.coalesce("_tasks", F.lit(1))
    b = big.join(frequent, on, "left").withColumn("_salt", F.pmod(F.xxhash64(spread_by), tasks)).drop("_tasks")
    s = small.join(frequent, on, "left").withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1))).drop("_tasks")
    return b.join(s.hint("merge"), [on, "_salt"]).drop("_salt")
