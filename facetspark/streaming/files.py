"""Reading files as a stream as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, folder: str, names: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet tables in ``folder`` whose names match ``names``, each a file or a folder of files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Braces make a plain name a pattern: the stream source takes other paths for folders.
    return reader.parquet(f"{folder.rstrip('/')}/{{{names}}}")
