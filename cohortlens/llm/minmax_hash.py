"""Shingle sets and their min-max hash signatures (Ji, Li, Yan, Zhang and Tian, 2013).

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard
similarity, and likewise for the maximum. Keeping both halves the number of permutations needed.
The two matches are negatively correlated, so the estimate also has lower variance than MinHash.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortlens.llm.words import (
    Words,
    splitmix64_mix,
    sizes_to_offsets,
    positions_in_runs,
    run_starts,
    window_hashes,
)

SIGNATURE_TYPE = np.dtype("<u2")


class ShingleSets(NamedTuple):
    """Sorted 64-bit shingle hashes per text. Set i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build distinct shingles of ``width`` lower-cased words; a shorter text is one shingle."""
        words = Words.of(texts)
        counts = words.counts
        sizes = np.minimum(counts, np.maximum(counts - width + 1, 1))
        is_shingle_start = positions_in_runs(counts) < np.repeat(sizes, counts)
        values = window_hashes(words.hashes(), counts, width)[is_shingle_start]
        bounds = sizes_to_offsets(sizes)
        values = values.view(np.int64)
        for start, end in pairwise(bounds.tolist()):
            values[start:end].sort()
        distinct_idx = run_starts(values, np.repeat(np.arange(len(sizes)), sizes))
        return cls(values[distinct_idx], np.searchsorted(distinct_idx, bounds))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums that identify each set."""
        hashes = self.values.view(np.uint64)
        prefix_sums = np.zeros((len(hashes) + 1, 2), dtype=np.uint64)
        prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(hashes), np.cumsum(
            splitmix64_mix(hashes)
        )
        return np.diff(prefix_sums[self.bounds], axis=0)

    def signatures(self, n_permutations: int) -> np.ndarray:
        """Return 16-bit hashes of each set's minimum and maximum shingle under each permutation."""
        non_empty = self.sizes > 0
        starts = self.bounds[:-1][non_empty]
        keys = self.values.astype(np.uint32)
        multipliers = (
            splitmix64_mix(np.arange(1, n_permutations + 1)).astype(np.uint32) | 1
        )
        extrema = np.zeros((n_permutations, 2, len(starts)), dtype=np.uint32)
        permuted = np.empty_like(keys)
        for multiplier, (minima, maxima) in zip(multipliers, extrema):
            np.multiply(keys, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=minima)
            np.maximum.reduceat(permuted, starts, out=maxima)
        signatures = np.zeros(
            (len(non_empty), 2 * n_permutations), dtype=SIGNATURE_TYPE
        )
        signatures[non_empty] = (
            splitmix64_mix(extrema).reshape(2 * n_permutations, len(starts)).T >> 48
        )
        return signatures


class Banding(NamedTuple):
    """LSH banding parameters and the number of matching signature values a candidate pair needs."""

    n_bands: int
    band_size: int
    least_agreement: int

    @classmethod
    def for_similarity(
        cls, threshold: float, miss_rate: float, band_size: int = 6
    ) -> "Banding":
        """Choose the fewest bands for a false negative rate of ``miss_rate`` at ``threshold``."""
        if threshold == 1:
            return cls(1, band_size, band_size)
        n_bands = math.ceil(
            math.log(miss_rate / 2) / math.log1p(-(threshold**band_size))
        )
        n = n_bands * band_size
        log_ratios = np.log(
            np.arange(n, 0, -1) / np.arange(1, n + 1) * threshold / (1 - threshold)
        )
        binomial_pmf = np.exp(
            n * math.log1p(-threshold) + np.append(0, np.cumsum(log_ratios))
        )
        return cls(
            n_bands,
            band_size,
            int(np.searchsorted(np.cumsum(binomial_pmf), miss_rate / 2)),
        )

    @property
    def n_permutations(self) -> int:
        """The number of permutations needed, at two signature values per permutation."""
        return self.n_bands * self.band_size // 2
