"""Shingle sets, MinHash signatures, and the LSH bands and odd sketches derived from them.

An odd sketch flips one bit per MinHash value. Values that two texts share cancel in the XOR of
their sketches, so its population count estimates how many differ, most accurately when few do
(Mitzenmacher, Pagh and Pham, 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tickstream.llm.arrays import combine_hashes, distinct, mix64, split_by_owner
from tickstream.llm.texts import TextBuffer

NUM_PERMUTATIONS = 256
SKETCH_BITS = 1024

# Two texts are a candidate pair if they collide in at least this many bands.
MIN_SHARED_BANDS = 3

_SEEDS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64))
_MULTIPLIERS = _SEEDS.astype(np.uint32) | 1

# An estimate may fall short of the threshold by this many standard deviations.
_TOLERATED_DEVIATIONS = 6


@dataclass(frozen=True)
class MinHashConfig:
    """Texts match if the Jaccard similarity of their ``words``-word shingles reaches ``percent``.

    ``miss_rate`` bounds the LSH false negative probability for a pair exactly at that threshold.
    """

    words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the threshold is 1 to 100 percent"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the band count and band size, using the largest size that meets ``miss_rate``."""
        for band_size in range(NUM_PERMUTATIONS // MIN_SHARED_BANDS, 0, -1):
            band_counts = range(MIN_SHARED_BANDS, NUM_PERMUTATIONS // band_size + 1)
            if self._keeps_rate(band_counts[-1], band_size):
                return (
                    next(n for n in band_counts if self._keeps_rate(n, band_size)),
                    band_size,
                )
        raise ValueError(
            f"{NUM_PERMUTATIONS} samples cannot reach this miss rate at this threshold"
        )

    def _keeps_rate(self, num_bands: int, band_size: int) -> bool:
        p_match = (self.percent / 100) ** band_size
        p_miss = sum(
            math.comb(num_bands, shared)
            * p_match**shared
            * (1 - p_match) ** (num_bands - shared)
            for shared in range(MIN_SHARED_BANDS)
        )
        return p_miss <= self.miss_rate

    def shingle_sets(self, texts: TextBuffer) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, ignoring ASCII case.

        A text shorter than the shingle size yields one shingle; a text with no words yields none.
        """
        texts = texts.lowered()
        words = texts.words()
        shingles = texts.hashes(words)
        text_idx = words.owners
        word_counts = np.bincount(text_idx, minlength=len(texts))
        remaining = np.cumsum(word_counts)[text_idx] - np.arange(len(text_idx))
        padded = np.pad(shingles, (0, self.words))
        for offset in range(1, self.words):
            shingles = combine_hashes(
                shingles, padded[offset : offset + len(text_idx)] * (remaining > offset)
            )
        is_complete = remaining >= np.minimum(word_counts, self.words)[text_idx]
        return list(
            map(
                distinct,
                split_by_owner(
                    shingles[is_complete], text_idx[is_complete], len(texts)
                ),
            )
        )

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Return the LSH bucket key for each text and band."""
        num_bands, band_size = self.banding()
        keys = _SEEDS[:num_bands]
        for row in range(band_size):
            keys = combine_hashes(
                keys, signatures[:, row * num_bands : (row + 1) * num_bands]
            )
        return keys.view(np.int64)

    def sketches_agree(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of odd sketches is close enough to be a possible match."""
        threshold = self.percent / 100
        expected_diff = 2 * NUM_PERMUTATIONS * (1 - threshold)
        minhash_var = threshold * (1 - threshold) / NUM_PERMUTATIONS
        sketch_var = (
            SKETCH_BITS / 4 * math.expm1(4 * expected_diff / SKETCH_BITS)
            - expected_diff
        )
        stddev = math.sqrt(minhash_var + sketch_var / (2 * NUM_PERMUTATIONS) ** 2)
        return (
            estimate_similarity(left, right)
            >= threshold - _TOLERATED_DEVIATIONS * stddev
        )

    def sets_agree(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        union_size = len(distinct(np.concatenate([left, right])))
        return 100 * (len(left) + len(right) - union_size) >= self.percent * union_size


def minhash_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's MinHash signature of ``NUM_PERMUTATIONS`` values; zeros if it is empty."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = np.concatenate(shingle_sets).astype(np.uint32) | 1
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    signatures = np.zeros((len(shingle_sets), NUM_PERMUTATIONS), np.uint64)
    min_hashes = [
        np.minimum.reduceat(hashes * multiplier, starts) for multiplier in _MULTIPLIERS
    ]
    signatures[sizes > 0] = np.stack(min_hashes, axis=1)
    return signatures


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Hash each signature's values to bits and return the per-bit parities as 64-bit words."""
    bits = (combine_hashes(_SEEDS, signatures) % SKETCH_BITS).astype(np.int64)
    bits += SKETCH_BITS * np.arange(len(signatures))[:, None]
    parities = np.bincount(bits.ravel(), minlength=SKETCH_BITS * len(signatures)) & 1
    return np.packbits(parities).view(np.uint64).reshape(len(signatures), -1)


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity of pairs of sets from their odd sketches."""
    hamming_distance = np.minimum(
        np.bitwise_count(left ^ right).sum(axis=-1), SKETCH_BITS // 2 - 1
    )
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log1p(
        hamming_distance * (-2 / SKETCH_BITS)
    )
