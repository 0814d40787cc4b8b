"""Multi-probe locality-sensitive hashing (LSH) of unit vectors on the E8 lattice.

Each hash table randomly projects a vector onto a few eight-dimensional blocks, shifts it, and
decodes each block to its nearest lattice point (Conway and Sloane, 1982). These points identify the
vector's cell. The lattice's 240 shortest vectors are normal to the cell's faces, so those best
aligned with the decoding residual give the nearest neighbouring cells, which are also probed.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

# Number of neighbouring cells probed per vector in each table.
PROBES = 2
# Lattice scale, as a multiple of the distance between a pair at the similarity threshold.
CELL_WIDTH = 5.5
# Blocks are added until the expected number of random collisions per entry is at most this value.
RANDOM_COLLISIONS_PER_CELL = 0.25

# Per-dimension variance of a point distributed uniformly over an E8 cell.
_CELL_VARIANCE = 929 / 12960
_NARROWEST_CELL, _WIDEST_CELL = 0.05, 3.0
_TRIALS = 10_000


def shortest_vectors() -> np.ndarray:
    """Return the 240 shortest non-zero vectors of the E8 lattice."""
    integers = [
        coords for coords in product((-1, 0, 1), repeat=8) if coords.count(0) == 6
    ]
    half_integers = [
        coords for coords in product((-0.5, 0.5), repeat=8) if sum(coords) % 2 == 0
    ]
    return np.array(integers + half_integers)


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice points, decoding along the last axis.

    E8 is the union of the integer vectors with an even sum and the same vectors shifted by 1/2.
    """
    integers = _round_to_even_sum(points)
    half_integers = _round_to_even_sum(points - 0.5) + 0.5
    errors = [
        np.square(points - candidate).sum(axis=-1, keepdims=True)
        for candidate in (integers, half_integers)
    ]
    return np.where(errors[0] <= errors[1], integers, half_integers)


@dataclass(frozen=True)
class LatticeTables:
    """Configuration of the LSH tables. All randomness is derived from the seed."""

    width: float
    blocks: int
    tables: int
    seed: int
    neighbours: np.ndarray

    @classmethod
    def plan(
        cls, num_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> "LatticeTables":
        """Size the cells for ``num_vectors`` and choose enough tables to reach ``recall``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        distance = math.sqrt(2 - 2 * threshold)
        min_width = float(np.clip(CELL_WIDTH * distance, _NARROWEST_CELL, _WIDEST_CELL))
        max_collision_prob = RANDOM_COLLISIONS_PER_CELL / (
            max(num_vectors, 1) * (1 + PROBES)
        )
        num_blocks = math.ceil(
            math.log(max_collision_prob, _collision_probability(min_width))
        )
        # Rounding up the block count leaves slack for wider cells, which need fewer tables.
        widths = np.linspace(min_width, min(2 * min_width, _WIDEST_CELL))
        width = float(
            widths[
                _collision_probability(widths) ** num_blocks <= max_collision_prob
            ].max(initial=min_width)
        )

        trial = cls(width, num_blocks, 1, seed, shortest_vectors())
        num_tables = math.ceil(
            math.log1p(-recall) / math.log1p(-trial.hit_rate(distance))
        )
        return cls(width, num_blocks, num_tables, seed, trial.neighbours)

    def hit_rate(self, distance: float) -> float:
        """Return a Monte Carlo lower bound on per-table collision probability at ``distance``."""
        rng = np.random.default_rng(self.seed)
        left = rng.uniform(0, 2, (_TRIALS, self.blocks, 8))
        right = left + rng.normal(0, distance / self.width, left.shape)
        factors = self._factors(rng)
        collisions = (
            self._cells(left, factors)[:, :, None]
            == self._cells(right, factors)[:, None]
        )
        hits = collisions.any(axis=(1, 2)).sum()
        return max(hits - 2 * math.sqrt(hits), 1) / _TRIALS

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit IDs of each unit vector's base and probed cells in all tables."""
        cell_ids = []
        for table in range(self.tables):
            rng = np.random.default_rng([self.seed, table, unit_vectors.shape[1]])
            projection = rng.normal(
                0, 1 / self.width, (unit_vectors.shape[1], 8 * self.blocks)
            )
            points = unit_vectors @ projection + rng.uniform(0, 2, 8 * self.blocks)
            cell_ids.append(
                self._cells(points.reshape(-1, self.blocks, 8), self._factors(rng))
            )
        return np.hstack(cell_ids)

    def _factors(self, rng: np.random.Generator) -> np.ndarray:
        return rng.integers(-(1 << 63), 1 << 63, (self.blocks + 1, 8))

    def _cells(self, points: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return the base and probed cell IDs for one table.

        IDs are linear in the coordinates, so a neighbour's ID differs by a constant offset.
        """
        salt, factors = factors[0, 0], factors[1:]
        centres = nearest_points(points)
        base_ids = salt + ((2 * centres).astype(np.int64) * factors).sum(axis=(1, 2))
        id_offsets = (factors @ (2 * self.neighbours.T).astype(np.int64)).ravel()
        residuals = (points - centres).reshape(-1, 8).astype(np.float32)
        probe_scores = (residuals @ self.neighbours.T.astype(np.float32)).reshape(
            len(points), -1
        )
        cell_ids = [base_ids]
        for _ in range(PROBES):
            nearest = probe_scores.argmax(axis=1)
            probe_scores[np.arange(len(points)), nearest] = -np.inf
            cell_ids.append(base_ids + id_offsets[nearest])
        return np.column_stack(cell_ids)


def _collision_probability(width: float | np.ndarray) -> float | np.ndarray:
    """Estimate the per-block collision probability of orthogonal vectors.

    The estimate is based on the probability density of their difference.
    """
    return (2 * math.pi * (2 / width**2 + 2 * _CELL_VARIANCE)) ** -4


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to the nearest integer vector with an even sum.

    If the rounded sum is odd, the coordinate with the largest error is rounded the other way.
    """
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.abs(errors).argmax(axis=-1, keepdims=True) == np.arange(8)
    is_odd = rounded.sum(axis=-1, keepdims=True) % 2
    return rounded + is_max_error * is_odd * np.where(errors >= 0, 1, -1)
