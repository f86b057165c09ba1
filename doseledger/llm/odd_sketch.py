"""MinHash signatures, LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014) of a text's word shingles.

An odd sketch is a bitmap in which every MinHash sample flips one bit. Samples that two texts share cancel in the XOR
of their sketches, so its population count measures only the differences. At high similarities, the 64-byte sketch is
therefore nearly as precise as the 1,024-byte signature it is built from.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

from doseledger.llm.batches import run_starts, splitmix64_mix

SAMPLES = 256
SKETCH_BITS = 512
_SHINGLE_BATCH_SIZE = 256


class Sketcher:
    """Computes shingles, LSH band keys and odd sketches for a Jaccard similarity threshold.

    The bands and the sketch distance cut-off are each chosen to miss a pair at ``threshold`` with probability at most
    ``miss_rate``. The false negative rate is far lower for more similar pairs.
    """

    def __init__(self, shingle_words: int, threshold: float, miss_rate: float = 1e-6):
        if shingle_words < 1 or not 0.1 <= threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie between 0.1 and 1"
            )
        self.shingle_words = shingle_words
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.band_rows, self.bands = _choose_lsh_bands(threshold, miss_rate)
        self.max_distance = _distance_quantile(threshold, miss_rate)
        self._multipliers, self._addends = np.random.default_rng(0).integers(
            2**32, size=(2, SAMPLES), dtype=np.uint32
        )
        self._multipliers |= np.uint32(1)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *[
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ]
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's ``shingles``."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[offset:]
        hashes = np.sort(splitmix64_mix(hashes))
        return hashes[run_starts(hashes)]

    def sign(self, hash_sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH band keys and the odd sketch bytes, each with one row per set of shingle hashes."""
        signatures = np.full((len(hash_sets), SAMPLES), 2**32 - 1, np.uint32)
        for signature, hashes in zip(signatures, hash_sets):
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                permuted = (
                    hashes[start : start + _SHINGLE_BATCH_SIZE, None].astype(np.uint32)
                    * self._multipliers
                )
                permuted += self._addends
                np.minimum(signature, permuted.min(axis=0), out=signature)
        salted = splitmix64_mix(
            signatures | np.arange(1, SAMPLES + 1, dtype=np.uint64) << np.uint64(32)
        )
        band_keys = (
            salted[:, : self.bands * self.band_rows]
            .reshape(-1, self.bands, self.band_rows)
            .sum(axis=2)
        )
        bits = (salted % np.uint64(SKETCH_BITS)).view(
            np.int64
        ) + SKETCH_BITS * np.arange(len(hash_sets))[:, None]
        flip_counts = np.bincount(bits.ravel(), minlength=SKETCH_BITS * len(hash_sets))
        return band_keys.view(np.int64), np.packbits(
            flip_counts.reshape(-1, SKETCH_BITS) & 1, axis=1
        )

    def suffices(self, overlap, left_size, right_size):
        """Check whether this overlap and these set sizes meet the threshold. Accepts numbers, arrays or columns."""
        return (
            overlap * self.threshold.denominator
            >= (left_size + right_size - overlap) * self.threshold.numerator
        )

    def linked(self, left: bytes, right: bytes) -> bool:
        """Check whether the exact Jaccard similarity of two non-blank texts meets the threshold."""
        left_shingles = self.shingles(left)
        right_shingles = self.shingles(right)
        return self.suffices(
            len(left_shingles & right_shingles), len(left_shingles), len(right_shingles)
        )


def sketch_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between each pair of rows."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int32)


def estimated_similarity(distance: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity from a sketch distance."""
    bit_correlation = np.maximum(
        1 - 2 * distance / SKETCH_BITS, math.exp(-4 * SAMPLES / SKETCH_BITS)
    )
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log(bit_correlation)


def _choose_lsh_bands(similarity: float, miss_rate: float) -> tuple[int, int]:
    """Return the most rows per band, then the fewest bands, that keep false negatives within ``miss_rate``."""
    for rows in range(SAMPLES, 0, -1):
        for bands in range(1, SAMPLES // rows + 1):
            if (1 - similarity**rows) ** bands <= miss_rate:
                return rows, bands
    raise ValueError(
        f"{SAMPLES} samples cannot keep the chance of a miss below {miss_rate}"
    )


def _distance_quantile(similarity: float, miss_rate: float) -> int:
    """Return the ``1 - miss_rate`` quantile of the exact sketch distance distribution at ``similarity``.

    The number of differing samples is binomial, and each of them flips two random bits of the XOR.
    """
    set_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS
    popcount_pmf = (set_fraction == 0).astype(float)
    distribution = np.zeros_like(popcount_pmf)
    for n_diff in range(SAMPLES + 1):
        probability = (
            math.comb(SAMPLES, n_diff)
            * (1 - similarity) ** n_diff
            * similarity ** (SAMPLES - n_diff)
        )
        distribution += float(probability) * popcount_pmf
        for _ in range(2):
            popcount_pmf = np.roll(popcount_pmf * (1 - set_fraction), 1) + np.roll(
                popcount_pmf * set_fraction, -1
            )
    return int(np.searchsorted(np.cumsum(distribution), 1 - miss_rate))
