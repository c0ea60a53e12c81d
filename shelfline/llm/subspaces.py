"""Subspace partitioning for a cosine similarity join based on the pigeonhole principle.

Unit vectors with cosine similarity at least c are within squared distance 2 - 2c. The vectors are
rotated, their coordinates are split into blocks, and each block gets a share of that distance
budget proportional to its width. A matching pair must then be within budget in at least one block.
The rotation distributes distance evenly across blocks, so non-matching pairs rarely qualify.
"""

import math
from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np

from shelfline.llm.tasks import concat_ranges

# Coordinates are quantised to multiples of 1 / _QUANTISATION_SCALE so that all tasks compute identical
# distances and assign each pair to the same block. The radii include a margin for this rounding.
_QUANTISATION_SCALE = 2.0**24
_PAIRS_PER_BATCH = 4_096
_STRIPE_ROWS = 256


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow when squaring. Cosines are unchanged."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1))
    return np.ldexp(vectors.astype(np.float64), -exponents[:, None])


class Subspaces:
    """Random rotation, coordinate blocks and distance budgets for a given dimensionality."""

    def __init__(
        self, dimensions: int, block_width: int, threshold: float, seed: int = 0
    ):
        self.dimensions = dimensions
        self.threshold = threshold
        gaussian_matrix = np.random.default_rng(seed).normal(
            size=(dimensions, dimensions)
        )
        self._rotation = np.rint(np.linalg.qr(gaussian_matrix)[0] * _QUANTISATION_SCALE)
        self.blocks = np.array_split(
            np.arange(dimensions), math.ceil(dimensions / block_width)
        )
        radii = (
            math.sqrt((2 - 2 * threshold) * len(axes) / dimensions)
            for axes in self.blocks
        )
        self._budgets = [
            (radius * _QUANTISATION_SCALE + 8 * dimensions) ** 2 for radius in radii
        ]

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise, rotate and quantise ``vectors``, which must be non-zero."""
        scaled = _rescale_rows(vectors)
        unit = np.rint(
            scaled / np.linalg.norm(scaled, axis=1)[:, None] * _QUANTISATION_SCALE
        )
        return np.rint(unit @ self._rotation / _QUANTISATION_SCALE)

    def cells(
        self, rotated: np.ndarray, block: int, depth: int
    ) -> tuple[np.ndarray, ...]:
        """Return (row, cell, is home cell) arrays for a grid of 2^``depth`` cells over a block.

        Each row is assigned to its home cell and replicated to higher-numbered cells within the
        block's distance budget. A pair in range is therefore compared exactly once, in the lower
        of its two home cells.
        """
        num_rows = len(rotated)
        axes = self.blocks[block]
        budget = self._budgets[block]
        rows = np.arange(num_rows)
        sq_distances = np.zeros(num_rows)
        cells = np.zeros(num_rows, np.int64)
        home_cells = np.zeros(num_rows, np.int64)
        distribution = NormalDist(0, _QUANTISATION_SCALE / math.sqrt(self.dimensions))
        for i, axis in enumerate(axes[:depth]):
            num_bins = 2 ** math.ceil((depth - i) / len(axes))
            splits = np.rint(
                [
                    distribution.inv_cdf(bin_id / num_bins)
                    for bin_id in range(1, num_bins)
                ]
            )
            home_cells = home_cells * num_bins + np.searchsorted(
                splits, rotated[:, axis]
            )
            values = rotated[rows, axis]
            radius = np.sqrt(np.maximum(budget - sq_distances, 0)) + 1
            first_bin, last_bin = np.searchsorted(
                splits, [values - radius, values + radius]
            )
            bin_id = concat_ranges(first_bin, last_bin - first_bin + 1)
            source = np.repeat(np.arange(len(rows)), last_bin - first_bin + 1)
            edges = np.concatenate([[-np.inf], splits, [np.inf]])
            delta = values[source] - np.clip(
                values[source], edges[bin_id], edges[bin_id + 1]
            )
            rows = rows[source]
            cells = cells[source] * num_bins + bin_id
            sq_distances = sq_distances[source] + delta**2
        keep_mask = cells >= home_cells[rows]
        return rows[keep_mask], cells[keep_mask], (cells == home_cells[rows])[keep_mask]

    def links(
        self,
        vectors: np.ndarray,
        block: int,
        left_rows: np.ndarray,
        pair_filter: Callable,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Range-join ``left_rows`` with all rows on one block, then verify cosine similarity.

        ``pair_filter`` selects the row pairs this task is responsible for. Each pair is assigned to
        the first block where it is within budget, so the union over blocks has no duplicates.
        """
        rotated = self.rotate(vectors)
        scaled = _rescale_rows(vectors)
        sq_norms = np.vecdot(scaled, scaled)
        projections = [rotated[:, axes].copy() for axes in self.blocks[: block + 1]]
        coords = projections[block]
        block_sq_norms = np.vecdot(projections[block], projections[block])
        for start in range(0, len(left_rows), _STRIPE_ROWS):
            stripe = left_rows[start : start + _STRIPE_ROWS]
            sq_distances = (
                block_sq_norms[stripe, None]
                + block_sq_norms
                - 2 * coords[stripe] @ coords.T
            )
            rows, right_rows = np.nonzero(sq_distances <= self._budgets[block])
            pairs = np.stack([stripe[rows], right_rows])[
                :, pair_filter(stripe[rows], right_rows)
            ]
            for batch_start in range(0, pairs.shape[1], _PAIRS_PER_BATCH):
                left, right = pairs[:, batch_start : batch_start + _PAIRS_PER_BATCH]
                for projection, budget in zip(projections[:block], self._budgets):
                    delta = projection[left] - projection[right]
                    exceeds_budget = np.vecdot(delta, delta) > budget
                    left = left[exceeds_budget]
                    right = right[exceeds_budget]
                dot_products = np.vecdot(scaled[left], scaled[right])
                is_match = (
                    dot_products / np.sqrt(sq_norms[left] * sq_norms[right])
                    >= self.threshold
                )
                yield left[is_match], right[is_match]
