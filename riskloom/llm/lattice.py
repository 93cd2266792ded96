"""Multi-probe locality-sensitive hashing (LSH) of unit vectors using the E8 lattice.

Each hash table randomly projects a unit vector into several 8-dimensional blocks and quantises each
block to its nearest E8 point (Conway and Sloane, "Fast quantizing and decoding algorithms for
lattice quantizers and codes"). Together these points identify the vector's cell. The closest
neighbouring cells are also probed, and two vectors collide if they share any cell.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass, replace

import numpy as np

from riskloom.llm.arrays import splitmix64

# Typical distance per projected coordinate, in lattice units, between a pair at the threshold.
_THRESHOLD_SPREAD = 0.16
_MAX_FALSE_CANDIDATES_PER_CELL = 1.0
_MAX_BLOCKS = 12
_N_TRIAL_PAIRS = 2000


def _shortest_vectors() -> np.ndarray:
    integers = np.array(list(itertools.product((-1.0, 0.0, 1.0), repeat=8)))
    half_integers = np.array(list(itertools.product((-0.5, 0.5), repeat=8)))
    points = np.vstack([integers, half_integers])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


# The 240 offsets from an E8 point to the lattice points of its adjacent Voronoi cells.
NEIGHBOUR_OFFSETS = _shortest_vectors()


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each 8-dimensional row."""
    integers = _nearest_even_sum(points)
    half_integers = _nearest_even_sum(points - 0.5) + 0.5
    integer_is_nearer = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integers, half_integers)


def _nearest_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers; if a row's sum is odd, round its largest-error coordinate the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(errors[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        errors[odd_rows, max_error_cols] >= 0, 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """LSH tables of ``n_blocks`` E8 lattices each, probing ``n_probes`` cells per vector and table."""

    scale: float
    n_blocks: int
    n_tables: int
    n_probes: int
    seed: int

    @classmethod
    def design(
        cls, n_vectors: int, threshold: float, recall: float, n_probes: int, seed: int
    ) -> LatticeHash:
        """Choose enough blocks to limit false candidates and enough tables to reach ``recall``.

        Both are estimated by simulating random pairs; the result is independent of the dimension.
        """
        distance = max(math.sqrt(2 - 2 * threshold), 1e-3)
        base_hash = cls(_THRESHOLD_SPREAD / distance, 1, 1, 1, seed)
        false_positive_rate = base_hash._meeting_rate(math.sqrt(2), 10 * _N_TRIAL_PAIRS)
        min_blocks = math.log(
            _MAX_FALSE_CANDIDATES_PER_CELL / max(n_vectors * n_probes, 2),
            false_positive_rate,
        )
        single_table = replace(
            base_hash,
            n_blocks=min(math.ceil(min_blocks), _MAX_BLOCKS),
            n_probes=n_probes,
        )
        miss_rate = 1 - single_table._meeting_rate(distance, _N_TRIAL_PAIRS)
        return replace(
            single_table, n_tables=math.ceil(math.log(1 - recall, miss_rate))
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell keys, ordered by table. Different dimensions share no keys."""
        dimension, table_keys = unit_vectors.shape[1], []
        for table in range(self.n_tables):
            rng = np.random.default_rng([self.seed, dimension, table])
            projection = (
                _random_rotations(rng, dimension, 8 * self.n_blocks) * self.scale
            )
            shift = rng.uniform(0, 2, 8 * self.n_blocks)
            table_keys.append(self._probe(unit_vectors @ projection + shift, rng))
        return np.hstack(table_keys)

    def _probe(self, projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return the keys of each vector's own cell and its closest neighbouring cells.

        Before mixing, keys are linear in the lattice point, so a neighbour's differs by a constant.
        """
        n_vectors = len(projected)
        blocks = projected.reshape(-1, 8)
        points = nearest_e8(blocks)
        coefficients = rng.integers(-(2**63), 2**63, (self.n_blocks, 8))
        base_keys = (2 * points).astype(np.int64).reshape(
            n_vectors, -1
        ) @ coefficients.ravel()
        keys = base_keys[:, None] + rng.integers(2**63)
        if self.n_probes > 1:
            key_deltas = (
                coefficients @ (2 * NEIGHBOUR_OFFSETS).astype(np.int64).T
            ).ravel()
            distance_scores = ((points - blocks) @ NEIGHBOUR_OFFSETS.T).reshape(
                n_vectors, -1
            )
            closest = np.argpartition(distance_scores, self.n_probes - 2)[
                :, : self.n_probes - 1
            ]
            keys = np.hstack([keys, keys + key_deltas[closest]])
        return splitmix64(keys.view(np.uint64)).view(np.int64)

    def _meeting_rate(self, distance: float, n_pairs: int) -> float:
        """Estimate the per-table collision probability at ``distance``, smoothed to avoid 0 and 1."""
        rng = np.random.default_rng(self.seed)
        left = rng.uniform(0, 2, (n_pairs, 8 * self.n_blocks))
        right = left + rng.normal(0, distance * self.scale, left.shape)
        left_keys, right_keys = np.split(self._probe(np.vstack([left, right]), rng), 2)
        n_collisions = (
            (left_keys[:, :, None] == right_keys[:, None, :]).any(axis=(1, 2)).sum()
        )
        return (n_collisions + 1) / (n_pairs + 2)


def _random_rotations(
    rng: np.random.Generator, dimension: int, n_columns: int
) -> np.ndarray:
    """Return a random projection matrix that maps unit vectors to coordinates of variance 1.

    Columns are orthogonal in groups as large as the dimension allows, which distorts distances less
    than independent columns do.
    """
    width = min(dimension, n_columns)
    orthonormal_blocks = [
        np.linalg.qr(rng.standard_normal((dimension, width)))[0]
        for _ in range(math.ceil(n_columns / width))
    ]
    return np.hstack(orthonormal_blocks)[:, :n_columns] * math.sqrt(dimension)
