"""Choosing the usable rows of a table of vectors and handing them to numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def finite(vector: Column | str) -> Column:
    """True for a vector without null, NaN or infinite entries; null for a null vector."""
    return F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def usable(vectors: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Rows whose vector is finite and of the most frequent length (of equally frequent ones the greatest), and that length."""
    rows = vectors.where(finite(column))
    common = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    return rows.where(F.size(column) == size), size


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), size)
