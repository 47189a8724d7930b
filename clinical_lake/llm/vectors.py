"""Embedding columns: which take part in a comparison, and as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared. Vectors that are
    NULL, empty, zero or hold a NULL or non-finite component are left out, as
    are rows without an id and vectors of another length than most have."""
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.select(F.col(id_column).alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    )
    common = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return kept.where(F.size("vector") == (common["length"] if common else 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    # Scaled first, so that very large or small components don't over- or underflow.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
