"""Where jobs write their tables: a fresh folder under the shared checkpoint dir."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from facetspark.storage import shared_dir

__all__ = ["output_dir", "shared_dir"]


def output_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, for the outputs of job ``name``."""
    return f"{shared_dir(spark)}/facetspark-out/{name}-{uuid.uuid4().hex}"
