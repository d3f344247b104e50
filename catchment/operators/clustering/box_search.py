"""Task-local search of a large but bounded list of candidate centroids for a bounded block of points.

The points are split recursively, and each half prunes the candidates that cannot be best in its bounding box. Ties go
to the lowest cid. Spark pickles this module by value for its workers, so it imports nothing else from the library.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Below this many point-candidate pairs, brute force is faster than splitting again.
_DIRECT_PAIRS = 32_768
# A candidate dominated within its chunk is dominated overall, so long lists are pruned in chunks to save memory.
_PRUNED_AT_ONCE = 32_768


def iter_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.Table]:
    """Combine Arrow batches into tables of about `block_size` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= block_size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def with_nearest(
    points: pa.Table, candidates: pa.Table, method: str, slack: float
) -> pa.Table:
    """Append `cid` and `distance` of each point's nearest candidate."""
    cids = candidates["cid"].to_numpy()
    if (cids[1:] < cids[:-1]).any():
        candidates = candidates.sort_by("cid")
    positions = _get_coordinates(points, "")
    centres = _get_coordinates(candidates, "centre_")

    def compute_distances(rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
        dx, dy = positions[:, None, rows] - centres[:, cols, None]
        return np.hypot(dx, dy) if method == "hypot" else np.sqrt(dx * dx + dy * dy)

    def is_viable(
        _: np.ndarray, cols: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return _non_dominated_mask(
            centres.take(cols, axis=1), 0.0, low, high, slack, anchors=1
        )

    nearest, distances = _find_min_cost_candidates(
        positions, len(candidates), compute_distances, is_viable
    )
    return points.append_column("cid", candidates["cid"].take(nearest)).append_column(
        "distance", [distances]
    )


def nearest_other(
    points: pa.Table, candidates: pa.Table, than: str, slack: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest cid and its distance, excluding the cid in column `than`.

    The `handicap` penalty is added to the squared distance. The distance is NaN if there is no other candidate.
    """
    candidates = candidates.sort_by("cid")
    positions = _get_coordinates(points, "")
    centres = _get_coordinates(candidates, "centre_")
    cids = candidates["cid"].to_numpy()
    handicaps = candidates["handicap"].to_numpy()
    excluded = points[than].to_numpy()

    def compute_distances(rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
        dx, dy = positions[:, None, rows] - centres[:, cols, None]
        distance_matrix = np.sqrt(dx * dx + dy * dy + handicaps[cols, None])
        return np.where(cids[cols, None] == excluded[rows], np.nan, distance_matrix)

    def is_viable(
        _: np.ndarray, cols: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return _non_dominated_mask(
            centres.take(cols, axis=1), handicaps[cols], low, high, slack, anchors=2
        )

    nearest, distances = _find_min_cost_candidates(
        positions, len(candidates), compute_distances, is_viable
    )
    return cids[nearest], distances


def find_worst_overlap(
    clusters: pa.Table, candidates: pa.Table, than: str, slack: float
) -> tuple[np.ndarray, np.ndarray]:
    """Like `nearest_other`, but the cost is the negated Davies-Bouldin ratio: summed `scatter` divided by distance."""
    candidates = candidates.sort_by("cid")
    positions = _get_coordinates(clusters, "")
    centres = _get_coordinates(candidates, "centre_")
    scatter = clusters["scatter"].to_numpy()
    other_scatter = candidates["scatter"].to_numpy()
    cids = candidates["cid"].to_numpy()
    excluded = clusters[than].to_numpy()

    def compute_costs(rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
        ratios = (scatter[rows] + other_scatter[cols, None]) / np.hypot(
            *(positions[:, None, rows] - centres[:, cols, None])
        )
        return np.where(cids[cols, None] == excluded[rows], np.nan, -ratios)

    def is_viable(
        rows: np.ndarray, cols: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        others = centres.take(cols, axis=1)
        upper_bound = (scatter[rows].max() + other_scatter[cols]) / np.hypot(
            *(others - others.clip(low, high))
        )
        lower_bound = (scatter[rows].min() + other_scatter[cols]) / np.hypot(
            *np.maximum(others - low, high - others)
        )
        # Use the second-largest lower bound, since the largest may belong to the cluster itself.
        return ~(
            upper_bound * (1 + slack) < np.sort(np.nan_to_num(lower_bound))[-2:][0]
        )

    worst, min_costs = _find_min_cost_candidates(
        positions, len(candidates), compute_costs, is_viable
    )
    return cids[worst], min_costs


def update_min_cost(block: pa.Table, cids: np.ndarray, costs: np.ndarray) -> pa.Table:
    """Update the block's `cid` and `cost`, initially null, where the new cost is lower (ties: lowest cid)."""
    best_cids = block["cid"].fill_null(0).to_numpy()
    best_costs = block["cost"].fill_null(np.nan).to_numpy()
    improved = (
        np.isnan(best_costs)
        | (costs < best_costs)
        | (costs == best_costs) & (cids < best_cids)
    )
    cids = np.where(improved, cids, best_cids)
    costs = np.where(improved, costs, best_costs)
    for name, values in (("cid", cids), ("cost", costs)):
        block = block.set_column(
            block.schema.get_field_index(name),
            name,
            pa.array(values, mask=np.isnan(costs)),
        )
    return block


def _get_coordinates(table: pa.Table, prefix: str) -> np.ndarray:
    return np.array([table[prefix + axis].to_numpy() for axis in "xy"], dtype=float)


def _find_min_cost_candidates(
    positions: np.ndarray, count: int, cost_fn: Callable, is_viable: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per position, the index and cost of the first of `count` candidates minimising `cost_fn(rows, cols)`.

    `rows` indexes the positions and `cols` the candidates. A cost of NaN excludes a pair.
    `is_viable(rows, cols, low, high)` returns a mask of the candidates to keep for a bounding box.
    """
    best_indices = np.zeros(positions.shape[1], dtype=np.int64)
    min_costs = np.zeros(positions.shape[1])
    stack = (
        [(np.arange(len(best_indices)), positions, np.arange(count))]
        if len(best_indices)
        else []
    )
    with np.errstate(all="ignore"):
        while stack:
            rows, coords, cols = stack.pop()
            low, high = coords.min(axis=1, keepdims=True), coords.max(
                axis=1, keepdims=True
            )
            if len(cols) > _PRUNED_AT_ONCE:
                chunks = np.array_split(cols, len(cols) // _PRUNED_AT_ONCE + 1)
                cols = np.concatenate(
                    [chunk[is_viable(rows, chunk, low, high)] for chunk in chunks]
                )
            if len(cols) <= _PRUNED_AT_ONCE:
                cols = cols[is_viable(rows, cols, low, high)]
            if len(rows) == 1 or len(rows) * (len(cols) - 1) <= _DIRECT_PAIRS:
                pair_costs = cost_fn(rows, cols)
                min_costs[rows] = np.fmin.reduce(pair_costs)
                best_indices[rows] = cols[
                    (pair_costs == min_costs[rows]).argmax(axis=0)
                ]
                continue
            axis = (high - low).argmax()
            is_lower = coords[axis] < max(
                low[axis] / 2 + high[axis] / 2, np.nextafter(low[axis], np.inf)
            )
            if is_lower.all():
                is_lower[len(rows) // 2 :] = False
            # Process the smaller half first, or every split-off outlier would hold a candidate list on the stack.
            halves = sorted((is_lower, ~is_lower), key=np.count_nonzero, reverse=True)
            stack += [
                (rows[half], coords.compress(half, axis=1), cols) for half in halves
            ]
    return best_indices, min_costs


def _non_dominated_mask(
    centres: np.ndarray,
    handicaps: np.ndarray | float,
    low: np.ndarray,
    high: np.ndarray,
    slack: float,
    anchors: int,
) -> np.ndarray:
    """Return a mask of centres not dominated throughout the box by all `anchors` centres nearest its midpoint."""
    to_low = np.square(low - centres) + handicaps / 2
    to_high = np.square(high - centres) + handicaps / 2
    corner_costs = (to_low + to_high).sum(axis=0)
    dominated = np.full(centres.shape[1], True)
    for anchor in np.argpartition(corner_costs, min(anchors, len(dominated)) - 1)[
        :anchors, None
    ]:
        margin = np.minimum(
            to_low - to_low[:, anchor], to_high - to_high[:, anchor]
        ).sum(axis=0)
        dominated &= margin > slack * (to_low[:, anchor] + to_high[:, anchor]).sum()
    return ~dominated
