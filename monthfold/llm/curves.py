"""Shifted Hilbert curves: sort orders that keep vectors with large inner products close together."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from monthfold.llm.words import arrow_to_numpy

# Number of grid axes and bits per axis, chosen so that a Hilbert key fits in a bigint.
AXES, BITS = 12, 5


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each row of grid coordinates (Skilling, 2004)."""
    axes = np.array(coords.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaving the bits of the axes now gives the Gray code of the key.
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | (((axis >> level) ^ keys) & 1)
    return keys


def matrices_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and float64 matrix."""
    dims = arrow_to_numpy(pc.list_value_length(embeddings))
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        flat = arrow_to_numpy(pc.list_flatten(embeddings.take(indices)))
        yield indices, flat.astype(np.float64).reshape(-1, dim)


@dataclass(frozen=True)
class Curves:
    """A set of `count` Hilbert curves, each with its own random projection and shift.

    An extra coordinate pads the norm of each indexed vector to `largest_norm` and is 0 for queries.
    This reduces maximum inner product search to nearest neighbours (Neyshabur and Srebro, 2015).
    """

    count: int
    largest_norm: float
    seed: int = 0
    centre: np.ndarray | float = 0.0
    spread: np.ndarray | float = 1.0

    def fitted(self, sample: pa.Array) -> "Curves":
        """Return a copy fitted to `sample`, so similarly distributed vectors fill the grids evenly."""
        projected = self._projected(sample, are_queries=False)
        std = np.maximum(projected.std(axis=0), 1e-6)
        return replace(self, centre=projected.mean(axis=0), spread=std)

    def keys(self, embeddings: pa.Array, are_queries: bool) -> np.ndarray:
        """Return Hilbert keys with one row per vector and one column per curve."""
        z_scores = (
            self._projected(embeddings, are_queries) - self.centre
        ) / self.spread
        unit_coords = (1 + np.tanh(z_scores)) / 2
        shifts = np.repeat(np.arange(1, self.count + 1) / (self.count + 1), AXES)
        grid_coords = ((unit_coords + shifts) * 2 ** (BITS - 1)).astype(np.int64)
        return hilbert_keys(grid_coords.reshape(-1, AXES), BITS).reshape(-1, self.count)

    def _projected(self, embeddings: pa.Array, are_queries: bool) -> np.ndarray:
        projected = np.empty((len(embeddings), self.count * AXES))
        for indices, matrix in matrices_by_dimension(embeddings):
            norms = np.linalg.norm(matrix, axis=1, keepdims=True)
            radius = np.maximum(
                norms if are_queries else self.largest_norm, np.finfo(float).tiny
            )
            extra_coord = np.sqrt(np.maximum(0, 1 - (norms / radius) ** 2))
            shape = (matrix.shape[1] + 1, projected.shape[1])
            projection = np.random.default_rng(self.seed).standard_normal(shape)
            projected[indices] = np.hstack([extra_coord, matrix / radius]) @ projection
        return projected
