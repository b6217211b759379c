"""Vectors of an embedding table as the search operators see them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of rows whose vector can be compared with others of its length.

    Left out are vectors that are null, zero, or hold a null or a number that is not finite.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"),
                        F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(finite & F.exists("vector", lambda x: x != 0))


def by_length(rows: pa.Table | pa.RecordBatch) -> dict[int, pa.Table | pa.RecordBatch]:
    """Rows apart by the length of their ``vector``."""
    sizes = pc.list_value_length(rows.column("vector"))
    return {size: rows.filter(pc.equal(sizes, size)) for size in pc.unique(sizes).to_pylist()}


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length in an Arrow list column as rows of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, first by their largest entry so that squares stay in range."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
