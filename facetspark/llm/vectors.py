"""Vectors as whole numbers, so that distances and products are exact on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
#: Larger components count as this one, so that no sum of squares leaves 64 bits.
MOST = 1 << 26


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` with ``vector`` in steps of 1/256, rounded down.

    Rows go whose vector is null or holds null, NaN or an infinite value.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))

    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(MOST))), F.lit(float(-MOST)))).cast("int")

    return rows.where(finite).withColumn(vector, F.transform(vector, whole))


def as_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """The first ``width`` numbers of each list as a row; shorter ones end in zeros."""
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    longest = max(width, sizes.max(initial=0))
    out = np.zeros((len(lists), longest), np.int64)
    out[np.arange(longest) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out[:, :width]
