"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

from __future__ import annotations

import numpy as np

from tickstream.llm.arrays import run_starts

# Batch size in bytes for comparing adjacent suffixes.
_COMPARED_BYTES = 1 << 20


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of a sequence of positive integers."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.pad(symbols.astype(np.int64), (0, 3))
    sampled = _sort_sampled(text, size)
    ranks = np.zeros(size + 3, np.int64)
    ranks[sampled] = np.arange(1, len(sampled) + 1)
    return _merge_remaining(text, ranks, sampled, size)


def repeated_prefixes(
    data: bytes, candidate_mask: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of candidate positions whose next ``length`` bytes match another candidate's.

    Suffixes with equal prefixes are adjacent in the suffix array, so only neighbours are compared.
    """
    order = suffix_array(np.frombuffer(data, np.uint8).astype(np.int64) + 1)
    order = order[candidate_mask[order]]
    prefixes = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(data, np.uint8), length
    )
    is_duplicate = np.zeros(len(data), bool)
    batch_size = _COMPARED_BYTES // length + 1
    for start in range(0, len(order), batch_size):
        positions = order[start : start + batch_size + 1]
        batch = prefixes[positions]
        is_match = (batch[1:] == batch[:-1]).all(axis=1)
        is_duplicate[positions[1:][is_match]] = is_duplicate[
            positions[:-1][is_match]
        ] = True
    return is_duplicate


def _sort_sampled(text: np.ndarray, size: int) -> np.ndarray:
    """Sort suffixes at positions not divisible by 3, ranking triples and recursing on ties."""
    # A sentinel past the end may be included so comparisons never cross between the two halves.
    indices = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = _composite_keys(
        _composite_keys(text[indices], text[indices + 1]), text[indices + 2]
    )
    ranks, order = _dense_ranks(triples)
    if ranks.max() < len(ranks):
        order = suffix_array(ranks)
    sorted_indices = indices[order]
    return sorted_indices[sorted_indices < size]


def _merge_remaining(
    text: np.ndarray, ranks: np.ndarray, sampled: np.ndarray, size: int
) -> np.ndarray:
    """Merge the suffixes at positions divisible by 3 into the sorted sample.

    Advancing by one or two symbols puts both compared suffixes at sampled, ranked positions.
    """
    pair_keys = _composite_keys(text[: size + 1], ranks[1 : size + 2])
    triple_keys = _composite_keys(text[:size], pair_keys[1:])
    unsampled = np.argsort(pair_keys[:size:3]) * 3
    is_mod1 = sampled % 3 == 1
    merged_positions = (
        np.arange(len(unsampled))
        + np.searchsorted(pair_keys[sampled[is_mod1]], pair_keys[unsampled])
        + np.searchsorted(triple_keys[sampled[~is_mod1]], triple_keys[unsampled])
    )
    merged = np.full(size, -1)
    merged[merged_positions] = unsampled
    merged[merged < 0] = sampled
    return merged


def _dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's one-based dense rank and the indices that sort the keys."""
    order = np.argsort(keys)
    is_run_start = np.zeros(len(keys), np.int64)
    is_run_start[run_starts(keys[order])] = 1
    ranks = np.empty_like(is_run_start)
    ranks[order] = np.cumsum(is_run_start)
    return ranks, order


def _composite_keys(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Pack pairs into integer sort keys, dense-ranking first if they would overflow 63 bits."""
    if (int(major.max()) + 1) * (int(minor.max()) + 1) >> 63:
        major = _dense_ranks(major)[0]
        minor = _dense_ranks(minor)[0]
    return major * (minor.max() + 1) + minor
