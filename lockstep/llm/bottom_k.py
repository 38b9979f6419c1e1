"""Shingle sets, bottom-k sketches and Jaccard similarity checks for bounded batches of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from xxhash import xxh3_128_digest

from lockstep.llm.words import shingle_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Each text is represented as a set of 64-bit shingle hashes, computed after lowercasing ASCII
    letters and splitting on ASCII whitespace. A text shorter than ``shingle_words`` forms a single
    shingle. The bottom-k sketch contains the smallest hashes in the set.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity for a near-duplicate pair, as a percentage.
        sketch_size: Maximum number of hashes in a sketch.
        miss_probability: False negative rate of the sketch filter for a pair at the threshold.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 128
    miss_probability: float = 1e-9

    @cached_property
    def least_shared(self) -> int:
        """Minimum number of hashes a candidate pair must share in its union's bottom-k sketch."""
        k = self.sketch_size
        match_pct = self.percent
        mismatch_pct = 100 - self.percent
        binomial_cdf = accumulate(
            math.comb(k, n) * match_pct**n * mismatch_pct ** (k - n) / 100**k
            for n in range(k)
        )
        return max(
            1, sum(probability <= self.miss_probability for probability in binomial_cdf)
        )

    def shingle_set(self, text_bytes: bytes) -> np.ndarray:
        """Return the text's distinct shingle hashes in ascending order."""
        words = text_bytes.lower().split()
        shingle_size = max(1, min(self.shingle_words, len(words)))
        hashes = np.sort(shingle_hashes(words, shingle_size).view(np.int64))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def sketch(self, text_bytes: bytes) -> tuple[bytes, int, np.ndarray]:
        """Return the 128-bit digest, size and bottom-k sketch of the text's shingle set."""
        hashes = self.shingle_set(text_bytes)
        return (
            xxh3_128_digest(hashes.tobytes()),
            len(hashes),
            hashes[: self.sketch_size].copy(),
        )

    def merge_labels(
        self, shingle_sets: list[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Label connected components, linking sets that share a label or are near duplicates.

        Sets that already have the same label are not compared, so a near-duplicate cluster costs
        one comparison per member rather than one per pair.
        """
        labels = labels.copy()
        set_sizes = np.array([len(hashes) for hashes in shingle_sets])
        sketches = np.full(
            (len(shingle_sets), self.sketch_size), np.iinfo(np.int64).max
        )
        for sketch, hashes in zip(sketches, shingle_sets):
            sketch[: len(hashes)] = hashes[: self.sketch_size]
        for index, hashes in enumerate(shingle_sets):
            candidates = index + np.flatnonzero(labels[index:] != labels[index])
            if len(candidates):
                candidates = candidates[
                    self._seem_similar(
                        hashes, sketches[candidates], set_sizes[candidates]
                    )
                ]
            if len(candidates):
                matches = candidates[
                    self._are_similar(hashes, [shingle_sets[i] for i in candidates])
                ]
                labels[np.isin(labels, labels[matches])] = labels[index]
        return labels

    def _seem_similar(
        self, hashes: np.ndarray, sketches: np.ndarray, set_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of likely matches, based on the overlap in each pair's union sketch."""
        k = self.sketch_size
        query_sketch = hashes[:k]
        query_ranks = np.searchsorted(query_sketch, sketches)
        is_shared = query_sketch.take(query_ranks, mode="clip") == sketches
        union_ranks = query_ranks + np.cumsum(~is_shared, axis=1)
        shared_counts = (is_shared & (union_ranks < k)).sum(axis=1)
        sample_sizes = np.minimum(
            k, len(query_sketch) + np.minimum(k, set_sizes) - is_shared.sum(axis=1)
        )
        return shared_counts * k >= self.least_shared * sample_sizes

    def _are_similar(
        self, hashes: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of candidates whose exact Jaccard similarity meets the threshold."""
        set_sizes = np.array([len(candidate) for candidate in candidate_sets])
        candidate_hashes = np.concatenate(candidate_sets)
        is_shared = (
            hashes.take(np.searchsorted(hashes, candidate_hashes), mode="clip")
            == candidate_hashes
        )
        intersection_sizes = np.add.reduceat(
            is_shared, set_sizes.cumsum() - set_sizes, dtype=np.int64
        )
        return 100 * intersection_sizes >= self.percent * (
            len(hashes) + set_sizes - intersection_sizes
        )
