"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash: fast sketching for weighted sets", 2020).

Each element has a (weight, rank) quadrant in which hashing generates pseudorandom points, called darts, at a density
of one per unit area. A dart hits a set if its weight is below that of its element. Each dart is hashed to one
signature coordinate, which keeps its lowest-ranked hit. Two sets then match in a coordinate with probability equal to
their weighted Jaccard similarity, and a signature costs O(k log k + elements) rather than O(k * elements).

To enumerate only the low-ranked darts, the quadrant is partitioned into regions whose sides double along both axes,
and each region into unit-area cells with a Poisson-distributed number of darts.
"""

import math

import numpy as np

from linemill.llm.hashing import GOLDEN_GAMMA, mix64

# Poisson(1) CDF scaled to 64 bits: a cell whose hash exceeds n of these thresholds contains n darts.
POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(15)]) * 2.0**64
).astype(np.uint64)


class DartMinHash:
    """Computes signatures of ``n_coordinates`` hashes. Signatures of the same length are comparable."""

    def __init__(self, n_coordinates: int) -> None:
        self.n_coordinates = n_coordinates
        self._cell_tables: dict[tuple[int, int], np.ndarray] = {}

    def signature(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the hash of the lowest-ranked dart in each coordinate.

        Requires at least one element. Elements must be distinct 64-bit values with positive weights.
        """
        k = self.n_coordinates
        # This rank limit leaves a coordinate empty for about 5% of sets, which retry with a higher limit.
        max_rank = k * (math.log(k) + 3) / weights.sum()
        while True:
            dart_hashes, ranks = self.darts(elements, weights, max_rank)
            coordinates = (mix64(dart_hashes) % k).astype(np.intp)
            min_ranks = np.full(k, np.inf)
            np.minimum.at(min_ranks, coordinates, ranks)
            if min_ranks.max() < np.inf:
                break
            max_rank *= 1.5
        is_min_rank = ranks == min_ranks[coordinates]
        signature = np.zeros(k, np.uint64)
        np.maximum.at(signature, coordinates[is_min_rank], dart_hashes[is_min_rank])
        return signature

    def darts(
        self, elements: np.ndarray, weights: np.ndarray, max_rank: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and ranks of all darts that hit the set with a rank below ``max_rank``."""
        hits_by_level = []
        for weight_level in range(math.ceil(weights.max()).bit_length()):
            is_active = weights > 2**weight_level - 1
            elements = elements[is_active]
            weights = weights[is_active]
            cells = self._cells(weight_level, max_rank)
            cell_hashes = mix64((elements[:, None] ^ cells["salt"]).ravel())
            n_darts = POISSON_CDF_THRESHOLDS.searchsorted(cell_hashes)
            flat_idx = np.repeat(np.arange(len(n_darts)), n_darts)
            dart_numbers = (
                n_darts.cumsum()[flat_idx] - np.arange(len(flat_idx))
            ).astype(np.uint64)
            dart_hashes = mix64(cell_hashes[flat_idx] + dart_numbers * GOLDEN_GAMMA)
            element_idx, cell_idx = np.divmod(flat_idx, len(cells))
            cell_widths = cells["width"][cell_idx]
            dart_weights = (
                cells["weight"][cell_idx] + (dart_hashes >> 32) * 2.0**-32 * cell_widths
            )
            dart_ranks = (
                cells["rank"][cell_idx]
                + (dart_hashes & 0xFFFFFFFF) * 2.0**-32 / cell_widths
            )
            is_hit = (dart_weights < weights[element_idx]) & (dart_ranks < max_rank)
            hits_by_level.append((dart_hashes[is_hit], dart_ranks[is_hit]))
        dart_hashes, ranks = zip(*hits_by_level)
        return np.concatenate(dart_hashes), np.concatenate(ranks)

    def _cells(self, weight_level: int, max_rank: float) -> np.ndarray:
        """Return the cached cells of a weight level that start below ``max_rank``.

        The level covers weights from ``2 ** weight_level - 1`` to ``2 ** (weight_level + 1) - 1``.
        """
        cache_key = (weight_level, math.ceil(math.log2(max_rank)))
        if cache_key not in self._cell_tables:
            self._cell_tables[cache_key] = _build_cell_table(
                weight_level, 2.0 ** cache_key[1]
            )
        cells = self._cell_tables[cache_key]
        return cells[: cells["rank"].searchsorted(max_rank)]


def _build_cell_table(weight_level: int, max_rank: float) -> np.ndarray:
    """Build cells in ascending rank order, each with its lower corner, weight-axis width and position-based salt.

    The region for a weight level and a rank level has ``2 ** rank_level`` columns and ``2 ** weight_level`` rows.
    """
    regions = []
    for rank_level in range(math.ceil(max_rank).bit_length()):
        width = 2.0 ** (weight_level - rank_level)
        start_rank = 2**rank_level - 1
        n_rows = min(2**weight_level, math.ceil((max_rank - start_rank) * width))
        row, column = np.divmod(
            np.arange(n_rows * 2**rank_level, dtype=np.uint64), np.uint64(2**rank_level)
        )
        cells = np.empty(
            len(row),
            [("weight", "f8"), ("rank", "f8"), ("width", "f8"), ("salt", "u8")],
        )
        cells["weight"], cells["rank"], cells["width"] = (
            2**weight_level - 1 + column * width,
            start_rank + row / width,
            width,
        )
        cells["salt"] = mix64(
            mix64(2**weight_level + row) + (2**rank_level + column) * GOLDEN_GAMMA
        )
        regions.append(cells)
    return np.concatenate(regions)
