"""Shingle sets, their MinHash signatures, and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
for Fast Similarity Search" (VLDB 2012).
"""

from bisect import bisect_left
from dataclasses import dataclass
from functools import partial
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest

VALUE_BYTES = 2

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_SIZE = 1024


@dataclass
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their sets of `shingle_words` consecutive words is
    at least `threshold`. A pair is a candidate if all `band_values` MinHash values match in any of
    the `bands`; with the defaults, the false negative rate at the threshold is three in a million.
    Values are then compared `step` at a time, and the pair is pruned as soon as its probability of
    reaching the threshold is below `tolerance`. Lower thresholds need fewer values per band.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if (miss_rate := (1 - self.threshold**self.band_values) ** self.bands) > 1e-3:
            raise ValueError(
                f"these bands would miss {miss_rate:.1%} of the pairs at the threshold"
            )
        self.values = self.bands * self.band_values
        prefix_lengths = [*range(self.step, self.values, self.step), self.values]
        self._matches_needed = {
            compared: self._fewest_matches(compared) for compared in prefix_lengths
        }
        multipliers = [
            xxh3_64_intdigest(b"", seed) >> 32 | 1 for seed in range(self.values)
        ]
        self._multipliers = np.array(multipliers, np.uint32)[:, None]

    def shingles(self, text: str) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. Text with too few words is one shingle."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.encode().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (
                hashes + word_hashes[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
        hashes.sort()
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature over `values` permutations, keeping 16 bits per value."""
        odd_hashes = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(self.values, 2**32 - 1, np.uint32)
        for start in range(0, len(odd_hashes), _CHUNK_SIZE):
            permuted = self._multipliers * odd_hashes[start : start + _CHUNK_SIZE]
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes >> 1).astype("<u2")

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one hash key per band and signature. Equal band values give equal keys."""
        keys = np.zeros((self.bands, len(signatures)), np.uint64)
        for i in range(self.band_values):
            keys = (keys + signatures[:, i :: self.band_values].T) * _HASH_MULTIPLIER
        return keys

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs that may still reach the threshold after comparing all values."""
        matches, start = np.zeros(len(left), np.int64), 0
        for compared, min_matches in self._matches_needed.items():
            chunk = signatures[:, start:compared]
            matches += np.count_nonzero(chunk[left] == chunk[right], axis=1)
            is_candidate = matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
            start = compared
        return left, right

    def posterior(self, matches: int, compared: int) -> float:
        """Return P(similarity >= threshold) under a uniform prior (beta tail as a binomial sum)."""
        trials, p = compared + 1, self.threshold
        return sum(
            comb(trials, n) * p**n * (1 - p) ** (trials - n) for n in range(matches + 1)
        )

    def _fewest_matches(self, compared: int) -> int:
        """Return the minimum number of matches a pair needs to avoid being pruned."""
        posterior_fn = partial(self.posterior, compared=compared)
        return bisect_left(range(compared), self.tolerance, key=posterior_fn)


def jaccard(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity for pairs of non-empty `sets`.

    Intersection sizes come from products of the incidence matrix, computed in column chunks. Only
    shingles that occur in more than one set, but not in all of them, need a column.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    all_shingles = np.concatenate(sets)
    order = np.argsort(all_shingles)
    doc_freqs = np.unique(all_shingles[order], return_counts=True)[1]
    needs_column = (doc_freqs > 1) & (doc_freqs < len(sets))
    rows = np.repeat(np.arange(len(sets)), sizes)[
        order[np.repeat(needs_column, doc_freqs)]
    ]
    columns = np.repeat(np.arange(needs_column.sum()), doc_freqs[needs_column])
    intersection_sizes = np.full(len(left), np.count_nonzero(doc_freqs == len(sets)))
    for start in range(0, needs_column.sum(), _CHUNK_SIZE):
        chunk = slice(*np.searchsorted(columns, [start, start + _CHUNK_SIZE]))
        incidence = np.zeros((len(sets), _CHUNK_SIZE), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T)[left, right].astype(np.int64)
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
