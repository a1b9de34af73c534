"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(embedding: str) -> Column:
    """True for vectors with a direction: neither null nor zero, every component present and finite."""
    large = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(embedding, large) & F.exists(embedding, lambda x: x != 0), F.lit(False))


def usable_vectors(vectors: DataFrame, id_column: str, embedding: str) -> DataFrame:
    """The rows of usable vectors as (id long, vector array of doubles)."""
    return vectors.where(usable(embedding)).select(F.col(id_column).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An array column of equally long vectors as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))
