"""Keep the catalog current by syncing every new drop of product-feed files.

Each micro-batch holds the records of newly arrived files and is applied
with the batch import to the latest committed snapshot, writing a new one.
A batch commits by creating a marker file that names its snapshot folder.
``foreachBatch`` may run a batch again after a failure: a batch whose
marker exists is skipped, and an interrupted attempt's folder is never named
by a marker, so it is never read. Later arrivals win, as in the batch import;
the run time of a batch is the latest fetch time among its records, so a
replayed batch produces the same snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from facetspark.schemas import PRODUCT_FEED
from facetspark.streaming.files import file_stream
from facetspark.sources.catalog import Catalog


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _commit(spark: SparkSession, root: str, batch_id: int, snapshot: str) -> None:
    """Name the batch's snapshot in a file that appears complete or not at all."""
    fs, path, jvm = _fs(spark, f"{root}/commits/{batch_id:012d}")
    unfinished = jvm.org.apache.hadoop.fs.Path(f"{root}/commits/_{uuid.uuid4().hex}")
    out = fs.create(unfinished, False)
    out.write(bytearray(snapshot.encode("utf-8")))
    out.close()
    if not fs.rename(unfinished, path):
        raise OSError(f"batch {batch_id} is committed already")


def _committed(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(batch id, snapshot folder) of every committed batch, in batch order."""
    fs, path, jvm = _fs(spark, f"{root}/commits")
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.isdigit():
            continue
        stream = fs.open(status.getPath())
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        found.append((int(name), reader.readLine()))
        reader.close()
    return sorted(found)


def current_snapshot(spark: SparkSession, root: str, base: Catalog) -> Catalog:
    """The catalog of the last committed batch, or ``base`` before the first."""
    done = _committed(spark, root)
    if not done:
        return base
    folder = done[-1][1]
    read = spark.read.parquet
    return Catalog(read(f"{folder}/products"), read(f"{folder}/terms"), read(f"{folder}/links"), read(f"{folder}/meta"))


def start_sync(spark: SparkSession, feed_dir: str, variation_feed: DataFrame, category_feed: DataFrame,
               base: Catalog, root: str, file_glob: str = "*.parquet",
               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start syncing feed files from ``feed_dir`` into snapshots under ``root``.

    Processes the files present when started, in arrival order, then stops;
    starting again later picks up only newer files.
    """
    from facetspark.plans.sync import sync_snapshot

    def apply(batch: DataFrame, batch_id: int) -> None:
        if any(b == batch_id for b, _ in _committed(spark, root)):
            return
        run_ts = batch.agg(F.max("fetched_at")).first()[0]
        if run_ts is None:
            return
        out = f"{root}/snapshots/{batch_id:012d}-{uuid.uuid4().hex}"
        sync_snapshot(batch, variation_feed, category_feed, current_snapshot(spark, root, base), run_ts, out)
        _commit(spark, root, batch_id, out)

    return (
        file_stream(spark, feed_dir, file_glob, PRODUCT_FEED, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
