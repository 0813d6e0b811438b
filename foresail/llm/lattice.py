"""Locality-sensitive hashing (LSH) of unit vectors with the E8 lattice.

E8 consists of the eight-dimensional points whose coordinates are all integers or all half-integers and have an even
sum. Its Voronoi cells are more spherical than cubes, so at the same cell volume nearby points are more likely to
collide. Each cell has 240 faces, one per nearest lattice neighbour.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np

# Offsets from a lattice point to its 240 nearest neighbours.
NEIGHBOUR_OFFSETS = np.array(
    [
        offset
        for offset in itertools.product((-1, 0, 1), repeat=8)
        if offset.count(0) == 6
    ]
    + [
        offset
        for offset in itertools.product((-0.5, 0.5), repeat=8)
        if sum(offset) % 2 == 0
    ]
)


def find_nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point for each row of eight coordinates."""
    integers = _round_to_even_sum(points)
    half_integers = _round_to_even_sum(points - 0.5) + 0.5
    is_integer_nearer = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(is_integer_nearer[:, None], integers, half_integers)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers. If a row's sum is odd, round its coordinate with the largest rounding error the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_dims = np.abs(points[odd_rows] - rounded[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.where(
        points[odd_rows, max_error_dims] >= rounded[odd_rows, max_error_dims], 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH based on random projections and E8 lattice quantisation.

    Each of the ``tables`` hash tables projects a unit vector to ``blocks`` blocks of eight coordinates. A cell is the
    tuple of the blocks' nearest lattice points. Another ``probes`` cells are searched, across the nearest faces.
    ``spread`` is the typical difference, per projected coordinate, between two vectors at the similarity threshold: a
    smaller value improves recall, while a larger value or more blocks reduce collisions between unrelated vectors.
    """

    tables: int = 12
    blocks: int = 3
    probes: int = 4
    spread: float = 0.09
    seed: int = 0

    @classmethod
    def sized_for(cls, n_vectors: int, miss_rate: float = 1e-5) -> LatticeHash:
        """Choose enough blocks for a vector to collide with about one unrelated vector, and enough tables to miss at
        most ``miss_rate`` of the pairs exactly at the threshold. More similar pairs are missed far less often.

        Each additional block retains 1% of the unrelated pairs and 70% of the pairs at the threshold.
        """
        blocks = max(3, math.ceil(math.log(max(n_vectors, 1), 100) + 0.5))
        recall_per_table = 0.63 * 0.7 ** (blocks - 3)
        return cls(
            tables=math.ceil(math.log(miss_rate, 1 - recall_per_table)), blocks=blocks
        )

    def cells(
        self, unit_vectors: np.ndarray, table: int, min_cosine: float
    ) -> np.ndarray:
        """Return 1 + ``probes`` hash keys per vector: its own cell, then the neighbouring cells to probe."""
        rng = np.random.default_rng([self.seed, table, unit_vectors.shape[1]])
        projected_dim = 8 * self.blocks
        # An orthogonal projection distorts distances less than independent random directions.
        u, _, vh = np.linalg.svd(
            rng.normal(size=(unit_vectors.shape[1], projected_dim)), full_matrices=False
        )
        projection = u @ vh * math.sqrt(max(unit_vectors.shape[1], projected_dim))
        scale = self.spread / math.sqrt(max(2 - 2 * min_cosine, 1e-9))
        points = (
            unit_vectors @ projection * scale + rng.uniform(0, 2, projected_dim)
        ).reshape(-1, 8)
        centres = find_nearest_points(points)

        # The key is linear in the coordinates, so each neighbour offset adds a constant to it.
        multipliers = rng.integers(1 << 63, size=(self.blocks, 8))
        cell_keys = (2 * centres).astype(np.int64).reshape(
            len(unit_vectors), projected_dim
        ) @ multipliers.ravel() + table
        key_offsets = (multipliers @ (2 * NEIGHBOUR_OFFSETS).astype(np.int64).T).ravel()
        face_margins = ((centres - points) @ NEIGHBOUR_OFFSETS.T).reshape(
            len(unit_vectors), -1
        )
        nearest_faces = np.argpartition(face_margins, self.probes, axis=1)[
            :, : self.probes
        ]
        return np.column_stack(
            [cell_keys, cell_keys[:, None] + key_offsets[nearest_faces]]
        )
