"""Locality-sensitive hashing (LSH) of unit vectors with the E8 lattice, the densest packing in eight dimensions."""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from walletwatch.llm.words import mix64

# The 240 shortest lattice vectors, which are the offsets from a cell to its neighbours.
ROOTS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if np.count_nonzero(point) == 2]
    + [point for point in product((-0.5, 0.5), repeat=8) if math.prod(point) > 0]
)
# Cell width as a multiple of the distance between vectors at the threshold.
CELL_WIDTH_FACTOR = 4.4
CALIBRATION_PAIRS = 8_000


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each 8-D row. E8 is the union of D8 (integer points with an even sum) and D8 + 1/2."""
    integer = _round_to_even_sum(points)
    half_integer = _round_to_even_sum(points - 0.5) + 0.5
    integer_is_nearer = np.square(points - integer).sum(axis=1) <= np.square(
        points - half_integer
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integer, half_integer)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_dims = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_dims] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_dims]
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH. Each table quantises random projections to `lattices` E8 points and adds `probes` neighbours."""

    width: float
    lattices: int
    tables: int
    probes: int = 7
    seed: int = 0

    @classmethod
    def calibrated(
        cls, threshold: float, recall: float, lattices: int, seed: int = 0
    ) -> "LatticeHash":
        """Use enough tables to reach `recall` at cosine similarity `threshold`. Recall is higher for more similar pairs.

        Gaussian projections are rotation invariant and independent of the input dimension, so the per-table
        collision probability can be estimated by sampling projections directly, without any data.
        """
        single_table = cls(
            CELL_WIDTH_FACTOR * math.sqrt(max(2 - 2 * threshold, 1e-6)),
            lattices,
            tables=1,
            seed=seed,
        )
        rng = np.random.default_rng(seed)
        shape = (CALIBRATION_PAIRS, 8 * lattices)
        left = rng.standard_normal(shape)
        shifts = rng.uniform(0, 2, shape)
        right = threshold * left + math.sqrt(1 - threshold**2) * rng.standard_normal(
            shape
        )
        left_cells, right_cells = (
            single_table._cells_at(projected / single_table.width + shifts)
            for projected in (left, right)
        )
        collisions = (
            (left_cells[:, :, None] == right_cells[:, None, :]).any(axis=(1, 2)).sum()
        )
        collision_prob = (collisions + 1) / (CALIBRATION_PAIRS + 2)
        return replace(
            single_table,
            tables=math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
        )

    @property
    def cells_per_vector(self) -> int:
        return self.tables * (self.probes + 1)

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the hashes of each unit vector's cell and its nearest neighbouring cells in every table."""
        rng = np.random.default_rng([self.seed, 1])
        num_projections = 8 * self.lattices * self.tables
        shifts = rng.uniform(0, 2, num_projections)
        projected = unit_vectors @ rng.standard_normal(
            (unit_vectors.shape[1], num_projections)
        )
        return self._cells_at(projected / self.width + shifts)

    def _cells_at(self, coordinates: np.ndarray) -> np.ndarray:
        # A cell's hash is linear in its doubled coordinates, so each neighbour's hash differs by a constant.
        coefficients = np.random.default_rng([self.seed, 2]).integers(
            0, 2**63, (self.tables, self.lattices + 1, 8)
        )
        num_vectors, cells = len(coordinates), []
        for table_coeffs, points in zip(
            coefficients, np.hsplit(coordinates, self.tables), strict=True
        ):
            points = points.reshape(-1, 8)
            centres = nearest_lattice_points(points)
            base_hashes = (2 * centres).astype(np.int64).reshape(
                num_vectors, 8 * self.lattices
            ) @ table_coeffs[1:].ravel() + table_coeffs[0, 0]
            hash_deltas = (table_coeffs[1:] @ (2 * ROOTS.T).astype(np.int64)).ravel()
            distances = ((centres - points) @ ROOTS.T).reshape(
                num_vectors, len(hash_deltas)
            )
            nearest = np.argpartition(distances, self.probes, axis=1)[:, : self.probes]
            cells += [base_hashes[:, None], base_hashes[:, None] + hash_deltas[nearest]]
        return mix64(np.hstack(cells).view(np.uint64))
