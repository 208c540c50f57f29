"""MinHash signatures using fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

One permutation per slot would cost O(set size * signature length). Instead, each pass hashes every
element once, to a slot and a value, and a slot keeps the minimum value from the first pass that hits
it. Every element of a set is equally likely to fill a slot, so two signatures match in that slot with
probability equal to the sets' Jaccard similarity. A set is done once all its slots are filled, which
takes about 1,500 hashes for 210 slots, or a single pass if the set is larger than that.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from turnwise.llm.arrays import NgramBatch

_EMPTY_SLOT = np.uint32(2**32 - 1)

# The pass number is stored above these bits, so a later pass cannot overwrite an earlier value.
_VALUE_BITS = 24
_MAX_PASSES = 255

# The slot index comes from the hash bits the value does not use. Longer signatures concatenate several sketches.
_NUM_SLOTS = 1 << 32 - _VALUE_BITS

_HASHES_PER_BATCH = 1 << 15


def _sketch(
    hashes: np.ndarray, sizes: np.ndarray, length: int, multipliers: np.ndarray
) -> np.ndarray:
    """Return the first `length` slots for each consecutive set in `hashes`. Each pass permutes by an odd multiplier."""
    table = np.full((len(sizes), _NUM_SLOTS), _EMPTY_SLOT)
    pending = np.arange(len(sizes))
    passes_done = 0
    while len(pending) and passes_done < _MAX_PASSES:
        # Dropping the finished sets costs about as much as a pass, so it is done at growing intervals.
        passes = np.arange(
            passes_done,
            min(passes_done + max(2, passes_done // 2), _MAX_PASSES),
            dtype=np.uint32,
        )[:, None]
        row_offsets = np.repeat(pending * _NUM_SLOTS, sizes[pending])
        step = _HASHES_PER_BATCH // len(passes)
        for start in range(0, len(hashes), step):
            values = hashes[start : start + step] * multipliers[passes]
            slots = (values >> _VALUE_BITS).astype(np.intp)
            slots += row_offsets[start : start + step]
            values &= (1 << _VALUE_BITS) - 1
            values |= passes << _VALUE_BITS
            np.minimum.at(table.ravel(), slots.ravel(), values.ravel())
        has_empty_slots = table[pending, :length].max(axis=1) == _EMPTY_SLOT
        hashes = hashes[np.repeat(has_empty_slots, sizes[pending])]
        pending = pending[has_empty_slots]
        passes_done += len(passes)
    return table[:, :length]


def compute_signatures(
    batches: Iterable[NgramBatch], n_sets: int, length: int, seed: int
) -> np.ndarray:
    """Return a signature of `length` values per set of 32-bit hashes, independent of order, duplicates and batching."""
    starts = range(0, length, _NUM_SLOTS)
    odd_multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=(len(starts), _MAX_PASSES), dtype=np.uint32
        )
        | 1
    )
    signatures = np.full((n_sets, length), _EMPTY_SLOT)
    for batch in batches:
        hashes = batch.hashes ^ batch.hashes >> 16
        sizes = np.diff(batch.cuts, append=len(batch.hashes))
        for start, multipliers in zip(starts, odd_multipliers):
            block = signatures[:, start : start + _NUM_SLOTS]
            block[batch.owners] = np.minimum(
                block[batch.owners], _sketch(hashes, sizes, block.shape[1], multipliers)
            )
    # Only very small sets still have empty slots. Fill them, or they would match between unrelated sets.
    return np.where(
        signatures == _EMPTY_SLOT, signatures.min(axis=1, keepdims=True), signatures
    )
