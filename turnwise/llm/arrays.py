"""Executor-side helpers for ragged arrays, stored as a flat NumPy array plus `offsets` marking segment boundaries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from numpy.typing import DTypeLike

_CACHE_LINE_BYTES = 64

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def aligned_ones(shape: tuple[int, ...], dtype: DTypeLike) -> np.ndarray:
    """Return a cache-line-aligned array of ones. Alignment makes wide SIMD instructions up to twice as fast."""
    size = prod(shape)
    itemsize = np.dtype(dtype).itemsize
    buffer = np.ones(size + _CACHE_LINE_BYTES // itemsize, dtype)
    return buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES // itemsize :][:size].reshape(
        shape
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal keys."""
    changes = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.concatenate([[True], changes, [len(keys[0]) > 0]]))


def batch_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split items into consecutive slices, each costing less than `budget` plus the cost of one item."""
    return (
        slice(start, end)
        for start, end in pairwise(
            find_run_offsets(lengths_to_offsets(costs)[:-1] // budget)
        )
    )


def iter_segment_pairs(
    offsets: np.ndarray, budget: int, cost: np.ndarray | int = 1
) -> Iterator[tuple]:
    """Yield within-segment index pairs in batches costing about `budget`. A pair has its first element's cost."""
    indices = np.arange(offsets[-1])
    pair_counts = offsets[1:][offsets_to_segment_ids(offsets)] - indices - 1
    for batch in batch_by_cost(pair_counts * cost, budget):
        yield np.repeat(indices[batch], pair_counts[batch]), concat_ranges(
            indices[batch] + 1, pair_counts[batch]
        )


def unpack(
    values: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Reinterpret string or binary values as a flat `dtype` array with offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into its elements and offsets. Nulls are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.LargeListArray.from_arrays(offsets, flat)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance, and each row's index into them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def find_indices(unique_values: pa.Array, dictionary: pa.Array) -> np.ndarray:
    """Return each value's index in `dictionary`, or -1. Hashes `unique_values`, as it is usually the smaller side."""
    positions = (
        pc.index_in(dictionary, value_set=unique_values).fill_null(-1).to_numpy()
    )
    indices, (matched,) = np.full(len(unique_values), -1), np.nonzero(positions >= 0)
    indices[positions[matched]] = matched
    return indices


def byte_strings(texts: pa.Array) -> list[bytes]:
    """Convert texts to a list of byte strings. Nulls are treated as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def code_points(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded texts' code points and offsets. Nulls are treated as empty; invalid UTF-8 becomes U+FFFD."""
    strings = [
        before + text.decode(errors="replace") + after for text in byte_strings(texts)
    ]
    return np.frombuffer(
        "".join(strings).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets(list(map(len, strings)))


def translate(codes: np.ndarray, map_char: Callable[[str], str]) -> np.ndarray:
    """Replace each character using `map_char`, which is called once per distinct character."""
    table = np.zeros(int(codes.max(initial=0)) + 1, np.uint32)
    table[codes] = 1
    unique_codes = np.flatnonzero(table)
    table[unique_codes] = [ord(map_char(chr(code))) for code in unique_codes]
    return table[codes]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_rows(matrix: np.ndarray, dtype: DTypeLike = np.uint64) -> np.ndarray:
    """Compute a multiplicative hash of unsigned integers along the last axis. Only the high bits are well mixed."""
    multiplier = _GOLDEN_RATIO_64.astype(dtype)
    hashes = np.full(matrix.shape[:-1], multiplier)
    for column in np.moveaxis(matrix, -1, 0):
        hashes ^= column
        hashes *= multiplier
    return hashes


class NgramBatch(NamedTuple):
    """An ordered batch of n-grams. Those from offset `cuts[i]` up to the next offset belong to segment `owners[i]`."""

    starts: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    cuts: np.ndarray


def hash_ngrams(
    codes: np.ndarray,
    offsets: np.ndarray,
    n: int,
    batch_size: int,
    dtype: DTypeLike = np.uint64,
) -> Iterator[NgramBatch]:
    """Hash every n-gram that lies within a segment, in batches of bounded size regardless of segment length."""
    is_valid_start = np.ones(len(codes) + n, bool)
    for distance in range(1, n):
        is_valid_start[offsets[1:] - distance] = False
    for batch_start in range(0, len(codes) - n + 1, batch_size):
        windows = sliding_window_view(
            codes[batch_start : batch_start + batch_size + n - 1].astype(
                dtype, copy=False
            ),
            n,
        )
        starts = np.flatnonzero(
            is_valid_start[batch_start : batch_start + len(windows)]
        )
        bounds = np.searchsorted(starts, offsets - batch_start)
        segment_ids = np.flatnonzero(np.diff(bounds))
        if len(starts):
            yield NgramBatch(
                starts + batch_start,
                hash_rows(windows, dtype).take(starts),
                segment_ids,
                bounds[segment_ids],
            )
