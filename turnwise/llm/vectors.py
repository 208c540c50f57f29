"""Helpers for working with embedding columns as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwise.llm.arrays import flatten_lists


def is_finite_nonzero(vector_col: str) -> Column:
    """Return a predicate that is false for vectors that are null, empty, all zero, or contain null, NaN or infinity."""
    is_finite = F.forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return (is_finite & F.exists(vector_col, lambda value: value != 0)).eqNullSafe(True)


def get_matrix_shape(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum `vector` length (1 if there are no vectors)."""
    return tuple(df.selectExpr("count(*)", "coalesce(max(size(vector)), 1)").first())


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded or truncated to `width`."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    return matrix[:, :width]


def normalized(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Prescaling by a power of two is exact and avoids overflow or underflow when squaring."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny
    )


def split_probe_and_index_rows(tile: pa.RecordBatch) -> list[np.ndarray]:
    """Return the row indices of a tile's probe side and index side."""
    return [
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("probing", "indexed")
    ]
