"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and landmarks.

Similarity is measured by the three-character subsequences that two words share. Subsequences may
contain gaps, with a decay applied per skipped character, so a word with an inserted or deleted
letter stays close to the original. Spans are bounded (Seewald and Kleedorfer, 2007), so the cost
is linear in word length.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pandas as pd

GAP_DECAY = 0.6
MAX_SPAN = 5
# Exponent applied to the normalised kernel to suppress weak, coincidental similarity.
DEGREE = 3

_SUBSEQUENCE_OFFSETS = [*combinations(range(1, MAX_SPAN), 2)]
# Subsequences per lookup batch, sized to fit in the CPU cache.
_BATCH_SIZE = 1024


class LandmarkKernel:
    """Evaluates the kernel between arbitrary words and a fixed list of landmark words."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = [*landmarks]
        batches = [*_subsequences(self.landmarks)]
        self._known = pd.Index(
            np.unique(np.concatenate([keys.ravel() for _, keys, _ in batches]))
        )
        # The last row stays zero and is used for subsequences not found in any landmark.
        self._table = np.zeros((len(self._known) + 1, len(self.landmarks)), np.float32)
        for indices, keys, weights in batches:
            np.add.at(self._table, (self._rows(keys), indices[:, None]), weights)

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix of shape (words, landmarks), with values in [0, 1]."""
        result = np.empty((len(words), len(self.landmarks)), np.float32)
        for indices, values in self._values(words):
            result[indices] = values
        return result

    def weighted_sums(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Compute `matrix(words) @ weights` without materializing the full matrix."""
        result = np.empty(len(words))
        for indices, values in self._values(words):
            result[indices] = np.einsum("wl,l->w", values, weights.astype(np.float32))
        return result

    def nystrom_map(self) -> np.ndarray:
        """Return the map from kernel rows to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.matrix(self.landmarks).astype(float)
        )
        significant = eigenvalues > 1e-4
        return eigenvectors[:, significant] / np.sqrt(eigenvalues[significant])

    def _rows(self, keys: np.ndarray) -> np.ndarray:
        return self._known.get_indexer(keys.ravel()).reshape(keys.shape)

    def _values(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for indices, keys, weights in _subsequences(words):
            rows = self._rows(keys)
            step = max(1, _BATCH_SIZE // keys.shape[1])
            cosines = np.zeros((len(indices), len(self.landmarks)), np.float32)
            for top in range(0, len(indices), step):
                for left in range(0, keys.shape[1], _BATCH_SIZE):
                    tile = np.s_[top : top + step, left : left + _BATCH_SIZE]
                    cosines[tile[0]] += np.vecmat(
                        weights[tile], self._table[rows[tile]]
                    )
            yield indices, np.multiply.reduce([cosines] * DEGREE)


def _subsequences(
    words: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (word indices, subsequence keys, unit-norm weights) per batch of equal-length words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    for length in np.unique(lengths).tolist():
        positions = [
            np.arange(length - last)[:, None] + [0, middle, last]
            for middle, last in _SUBSEQUENCE_OFFSETS
        ]
        first, second, third = np.concatenate(positions).T
        weights = (GAP_DECAY ** (third - first - 2)).astype(np.float32)
        bucket = np.flatnonzero(lengths == length)
        for indices in np.array_split(
            bucket, min(len(bucket), 1 + len(bucket) * length // 32_768)
        ):
            # Boundary markers let subsequences capture the start and end of a word.
            padded = "^" + "$^".join([words[index] for index in indices.tolist()]) + "$"
            codes = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.int64)
            codes = codes.reshape(-1, length)
            keys = codes[:, first] << 42 | codes[:, second] << 21 | codes[:, third]
            yield indices, keys, weights / _norms(keys, weights)[:, None]


def _norms(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row's feature vector, summing weights of repeated subsequences."""
    order = keys.argsort(axis=1)
    run_starts = np.flatnonzero(
        np.diff(np.take_along_axis(keys, order, axis=1), prepend=-1)
    )
    features = np.add.reduceat(weights[order].ravel(), run_starts)
    return np.sqrt(np.bincount(run_starts // keys.shape[1], features**2)).astype(
        np.float32
    )
