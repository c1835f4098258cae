"""Locality-sensitive hashing on the E8 lattice, the densest sphere packing in 8 dimensions.

See Conway and Sloane, "Fast quantizing and decoding algorithms for lattice quantizers and codes"
(1982), and Jegou, Amsaleg, Schmid and Gros, "Query-adaptative locality sensitive hashing" (2008).
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np


def _shortest_vectors() -> np.ndarray:
    integer_points = np.array(list(product((-1.0, 0.0, 1.0), repeat=8)))
    half_integer_points = np.array(list(product((-0.5, 0.5), repeat=8)))
    points = np.concatenate([integer_points, half_integer_points])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


# Offsets from a lattice point to the 240 neighbours whose Voronoi cells are adjacent to its own.
NEIGHBOUR_STEPS = _shortest_vectors()


def nearest_points(vectors: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row. E8 is the union of D8 and its coset D8 + 1/2."""
    d8_points = _nearest_in_d8(vectors)
    coset_points = _nearest_in_d8(vectors - 0.5) + 0.5
    d8_is_nearer = ((vectors - d8_points) ** 2).sum(axis=1) <= (
        (vectors - coset_points) ** 2
    ).sum(axis=1)
    return np.where(d8_is_nearer[:, None], d8_points, coset_points)


def _nearest_in_d8(vectors: np.ndarray) -> np.ndarray:
    """Round each row to the nearest D8 point.

    If the rounded sum is odd, the coordinate with the largest error is rounded the other way.
    """
    points = np.rint(vectors)
    odd_rows = np.flatnonzero(points.sum(axis=1) % 2)
    errors = vectors[odd_rows] - points[odd_rows]
    max_error_dims = np.abs(errors).argmax(axis=1)
    points[odd_rows, max_error_dims] += np.where(
        errors[np.arange(len(odd_rows)), max_error_dims] < 0, -1, 1
    )
    return points


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH for unit vectors, with ``tables`` independent hash functions.

    Each randomly projects a vector to ``8 * blocks`` coordinates, in units of ``cell_width``, and
    quantises every block to its nearest E8 point; together these points identify a cell. A lookup
    also probes the ``probes`` nearest adjacent cells. More blocks or a smaller width give fewer
    false positives; more tables or probes give higher recall.
    """

    tables: int = 12
    blocks: int = 3
    probes: int = 6
    cell_width: float = 2.8
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's 64-bit cell key, followed by the keys of the cells it probes."""
        projection, shift, multipliers, salt = self._draw(table, unit_vectors.shape[1])
        projected = (unit_vectors @ projection + shift).reshape(-1, 8)
        points = nearest_points(projected)

        # The key is linear in the point, so a neighbour's key is the cell's key plus the offset's.
        cell_keys = (2 * points).astype(np.int64).reshape(
            -1, multipliers.size
        ) @ multipliers.ravel()
        offset_keys = (multipliers @ (2 * NEIGHBOUR_STEPS).astype(np.int64).T).ravel()
        distance_scores = ((points - projected) @ NEIGHBOUR_STEPS.T).reshape(
            -1, len(offset_keys)
        )
        nearest = np.argpartition(distance_scores, self.probes, axis=1)[
            :, : self.probes
        ]
        return (
            np.column_stack([cell_keys, cell_keys[:, None] + offset_keys[nearest]])
            + salt
        )

    @lru_cache(maxsize=256)
    def _draw(self, table: int, dimensions: int) -> tuple[np.ndarray, ...]:
        rng = np.random.default_rng([self.seed, table, dimensions])
        projection = (
            rng.standard_normal((dimensions, 8 * self.blocks)) / self.cell_width
        )
        shift = rng.uniform(0, 2, 8 * self.blocks)
        coefficients = rng.integers(-(2**63), 2**63, 8 * self.blocks + 1)
        return (
            projection,
            shift,
            coefficients[1:].reshape(self.blocks, 8),
            coefficients[:1],
        )
