"""Helpers for converting Arrow columns to the dense indices used by kernels."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def encode(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode a column as sorted distinct values and per-row indices, independent of row order."""
    values = pc.unique(column).sort()
    return values, lookup_indices(column, values)


def lookup_indices(column: pa.ChunkedArray, values: pa.Array) -> np.ndarray:
    """Return each row's index in `values`, or -1 if not found."""
    return pc.index_in(column, value_set=values).fill_null(-1).to_numpy()


class Adjacency:
    """Sorted adjacency lists (`members`) from (source, target) index pairs. Every source must have a target."""

    def __init__(self, sources: np.ndarray, targets: np.ndarray):
        self._flat = targets[np.lexsort((targets, sources))]
        self._bounds = np.append(0, np.bincount(sources).cumsum())
        flat = self._flat.tolist()
        self.members = [
            flat[begin:end] for begin, end in pairwise(self._bounds.tolist())
        ]

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count each source's selected targets for every row of `mask`, which has one column per target."""
        return np.add.reduceat(
            mask[:, self._flat], self._bounds[:-1], axis=1, dtype=np.int64
        )


def repeat_key_columns(
    table: pa.Table, key_columns: list[str], num_rows: int
) -> dict[str, pa.Array]:
    """Repeat a group's key values for each of its output rows."""
    return {name: pa.repeat(table[name][0], num_rows) for name in key_columns}
