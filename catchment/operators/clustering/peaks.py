"""Peak detection within one tile of weighted grid cells: find local density maxima and merge insignificant ones.

This module is pickled by value for Spark workers, so it imports nothing else from the library.
"""

from itertools import product

import numpy as np

# Binomial kernel approximating a Gaussian with a standard deviation of 1.2 cells. An isolated point has density 1.
_KERNEL = np.array([1, 6, 15, 20, 15, 6, 1]) / 20
KERNEL_REACH = len(_KERNEL) // 2

# A peak stays separate if the saddle to any higher peak is below this fraction of its density, and the square roots
# of the two densities differ by this much. Square roots of counts have a constant standard error, here about 0.35.
_HIGHEST_PASS = 0.85
_LEAST_RELIEF = 0.7


def find_peaks(
    cells: np.ndarray, weights: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each cell, the index of the densest cell in its cluster and its own smoothed density.

    `cells` holds row and column indices in [0, `size`). The density is incomplete near the tile boundary, so
    cells there join no cluster. Density ties are broken by position, consistently across tiles.
    """
    low = np.maximum(cells.min(axis=1) - KERNEL_REACH, 0)
    high = np.minimum(cells.max(axis=1) + KERNEL_REACH + 1, size)
    density = np.zeros(high - low)
    flat_indices = np.ravel_multi_index(cells - low[:, None], density.shape)
    density.flat[flat_indices] = weights
    for axis in (0, 1):
        density = sum(
            weight * np.roll(density, offset, axis)
            for offset, weight in enumerate(_KERNEL, -KERNEL_REACH)
        )
    interior = slice(KERNEL_REACH, -KERNEL_REACH)
    is_interior = np.zeros(density.shape, bool)
    is_interior[interior, interior] = True
    flat_density = np.where(is_interior, density, 0).ravel()

    nonzero = np.flatnonzero(flat_density)
    neighbours = nonzero[:, None] + [
        row * density.shape[1] + column for row, column in product((1, 0, -1), repeat=2)
    ]
    parents = np.arange(len(flat_density))
    parents[nonzero] = neighbours[
        np.arange(len(nonzero)), flat_density[neighbours].argmax(axis=1)
    ]
    labels = _merge_peaks(
        _resolve_roots(parents), flat_density, nonzero, neighbours[:, :4]
    )[flat_indices]

    density_order = np.lexsort((flat_indices, flat_density[flat_indices]))
    max_rank = np.zeros(len(flat_density), np.int64)
    np.maximum.at(max_rank, labels[density_order], np.arange(len(flat_indices)))
    return density_order[max_rank[labels]], flat_density[flat_indices]


def _resolve_roots(parents: np.ndarray) -> np.ndarray:
    while not np.array_equal(parents, grandparents := parents[parents]):
        parents = grandparents
    return parents


def _merge_peaks(
    labels: np.ndarray, density: np.ndarray, nonzero: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Merge poorly separated peaks with union-find, highest saddle first, and return each cell's final peak."""
    src = np.repeat(nonzero, neighbours.shape[1])
    dst = neighbours.ravel()
    is_boundary = (labels[src] != labels[dst]) & (density[dst] > 0)
    src, dst = src[is_boundary], dst[is_boundary]
    saddle_densities = np.minimum(density[src], density[dst])
    saddles = sorted(
        zip(saddle_densities.tolist(), labels[src].tolist(), labels[dst].tolist()),
        reverse=True,
    )
    parents = np.arange(len(density))

    def find_root(index: int) -> tuple[float, int]:
        while parents[index] != index:
            parents[index] = parents[parents[index]]
            index = parents[index]
        return density[index], index

    for saddle_density, src_peak, dst_peak in saddles:
        (lower_density, lower_peak), (_, higher_peak) = sorted(
            (find_root(src_peak), find_root(dst_peak))
        )
        if (
            saddle_density > _HIGHEST_PASS * lower_density
            or lower_density**0.5 - saddle_density**0.5 < _LEAST_RELIEF
        ):
            parents[lower_peak] = higher_peak
    return _resolve_roots(parents)[labels]
