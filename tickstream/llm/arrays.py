"""NumPy and Arrow helpers that several operators use inside their tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The two multipliers of the SplitMix64 finaliser, and the golden ratio in 64 bits.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def combine_hashes(prefix_hash: np.ndarray, item_hash: np.ndarray) -> np.ndarray:
    """Combine the hash of a sequence prefix with the hash of the next item."""
    return mix64(prefix_hash * GOLDEN_RATIO_64 + item_hash)


def expand_ranges(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def split_by_owner(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> list[np.ndarray]:
    """Split ``values`` into one array per group. ``group_ids`` must be sorted ascending."""
    return [
        values[a:b]
        for a, b in pairwise(np.searchsorted(group_ids, np.arange(num_groups + 1)))
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def batch_slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Return consecutive slices, each totalling at most ``target_size`` excluding its last item."""
    starts = run_starts((np.cumsum(sizes) - sizes) // target_size).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column ``key`` so that no group spans batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch.column(key).to_numpy()
        last_group_start = int(run_starts(keys)[-1])
        if last_group_start or (
            pending and pending[-1].column(key)[0].as_py() != keys[0]
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps each item to the minimum of its set."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
