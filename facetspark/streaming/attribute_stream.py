"""Attribute requests to accounts continuously as the request log grows.

The request log is read as a file stream; sessions and accounts are static
lookups. The join is salted on the request id, so a token carried by a large
share of requests (or the many requests without one) spreads over several
tasks in every micro-batch. Results go to a Parquet file sink, whose commit
log together with the stream checkpoint makes a restart neither lose nor
repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from facetspark.operators.accounts import session_accounts
from facetspark.schemas import REQUEST_LOG
from facetspark.streaming.files import file_stream

SALTS = 16


def attribution_stream(stream: DataFrame, sessions: DataFrame, accounts: DataFrame, salts: int = SALTS) -> DataFrame:
    """(req_id, user_id, email) for a stream of requests; stateless, so any batching gives the same rows."""
    lookup = session_accounts(sessions, accounts).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    r = stream.select("req_id", "ts", "token", F.pmod(F.xxhash64("req_id"), F.lit(salts)).cast("int").alias("_salt")).alias("r")
    lk = lookup.alias("lk")
    cond = (
        (F.col("r.token") == F.col("lk.token"))
        & (F.col("r._salt") == F.col("lk._salt"))
        & (F.col("r.token") != "")
        & (F.col("lk.s_created") <= F.col("r.ts"))
        & (F.col("r.ts") < F.col("lk.s_expires"))
    )
    return r.join(lk, cond, "left").select("r.req_id", "lk.user_id", "lk.email")


def start_attribution(spark: SparkSession, requests_dir: str, sessions: DataFrame, accounts: DataFrame,
                      out: str, checkpoint: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over Parquet files in ``requests_dir``; processes what is there, then stops."""
    requests = file_stream(spark, requests_dir, file_glob, REQUEST_LOG, max_files_per_trigger)
    attributed = attribution_stream(requests, sessions, accounts)
    return (
        attributed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )
