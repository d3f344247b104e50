"""Capacity-constrained assignment of points to fixed centroids.

Spark aggregates the points into a fixed number of cells. The number of points each cell sends to each centroid
is then a small transportation problem that is solved exactly, and Spark applies the resulting quotas. Large
centroid sets are first partitioned into regions, each with no more points than its centroids have capacity for.
"""

import math
from fractions import Fraction
from functools import reduce

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.geometry import XY, distance
from catchment.operators.clustering.centroids import Centroids, build_centroid_set
from catchment.operators.clustering.nearest import CENTRE
from catchment.plans.local import create_local_df
from catchment.plans.ordering import with_rank
from catchment.plans.scratch import materialize


def balanced_assignment(
    points: DataFrame,
    centroids: DataFrame,
    id_col: str,
    slack: float = 1.25,
    num_bins: int = 40,
    region: int = 512,
) -> DataFrame:
    """Return `id_col`, `cid` and `distance` per point, approximately minimising the sum of squared distances.

    Each centroid's capacity is `slack` times the mean cluster size, rounded up. `id_col` must be unique. Cells are
    formed from `num_bins` quantile bins per axis, and up to `region` centroids are solved together. Increasing
    either gives a result closer to the optimum at the cost of more compute time on the client.
    """
    if slack < 1 or region < 1:
        raise ValueError("slack and region must be at least 1")
    model = build_centroid_set(centroids)
    points = materialize(points.select(id_col, *XY))
    limit = math.ceil(Fraction(str(slack)) * points.count() / len(model))
    pending = [(points, model.table, len(model))]
    assignments = []
    while pending:
        points, centroids, num_centroids = pending.pop()
        if num_centroids > region:
            pending += _bisect_region(points, centroids, num_centroids, id_col, limit)
        else:
            local_model = Centroids(
                points.sparkSession, centroids.collect(), centroids.schema
            )
            assignments.append(
                _assign_region(points, local_model, id_col, limit, num_bins)
            )
    return reduce(DataFrame.unionByName, assignments)


def _bisect_region(
    points: DataFrame, centroids: DataFrame, num_centroids: int, id_col: str, limit: int
) -> list[tuple[DataFrame, DataFrame, int]]:
    """Split a region on its higher-variance axis, shifting the point split only as far as `limit` requires."""
    axis = "x" if centroids.agg(F.var_pop("x") >= F.var_pop("y")).first()[0] else "y"
    half = num_centroids // 2
    centres = with_rank(centroids, [axis, "cid"], "_place")
    boundary = (
        centres.filter(F.col("_place").isin(half - 1, half)).agg(F.avg(axis)).first()[0]
    )
    num_points, num_below = points.agg(
        F.count("*"), F.count_if(F.col(axis) <= boundary)
    ).first()
    split = min(
        max(num_below, num_points - (num_centroids - half) * limit), half * limit
    )
    ranked = with_rank(points, [axis, id_col], "_place")
    rank = F.col("_place")
    return [
        (
            ranked.filter(rank < split).drop("_place"),
            centres.filter(rank < half).drop("_place"),
            half,
        ),
        (
            ranked.filter(rank >= split).drop("_place"),
            centres.filter(rank >= half).drop("_place"),
            num_centroids - half,
        ),
    ]


def _assign_region(
    points: DataFrame, model: Centroids, id_col: str, limit: int, num_bins: int
) -> DataFrame:
    binned = _with_cell(points, model, num_bins)
    cells = sorted(
        binned.groupBy("cell").agg(F.count("*"), F.avg("x"), F.avg("y")).collect()
    )
    cell_ids, sizes = (
        np.array([cell[column] for cell in cells], dtype=np.int64) for column in (0, 1)
    )
    means = np.array([cell[2:] for cell in cells]).reshape(-1, 2)
    quotas = solve_min_cost_quotas(
        np.square(means[:, None] - model.positions).sum(axis=2), sizes, limit
    )
    assigned = _assign_by_quota(binned, cell_ids, quotas, model.cids, id_col)
    return model.attach(assigned, model.centres()).select(
        id_col, "cid", distance(XY, CENTRE).alias("distance")
    )


def _with_cell(points: DataFrame, model: Centroids, num_bins: int) -> DataFrame:
    """Add a `cell` id hashed from both bins and the nearest centroid, so that no cell spans a cluster boundary."""
    quantiles = points.approxQuantile(
        list(XY), [i / num_bins for i in range(1, num_bins)], 0.2 / num_bins
    )
    bucketizer = Bucketizer(
        splitsArray=[
            [-math.inf, *sorted({0.0, *splits}), math.inf] for splits in quantiles
        ],
        inputCols=list(XY),
        outputCols=["band_x", "band_y"],
    )
    binned = bucketizer.transform(model.assign(points))
    return binned.select(
        *points.columns, F.xxhash64("band_x", "band_y", "cid").alias("cell")
    )


def _assign_by_quota(
    binned: DataFrame,
    cell_ids: np.ndarray,
    quotas: np.ndarray,
    cids: np.ndarray,
    id_col: str,
) -> DataFrame:
    """Add `cid` according to the quotas. Most cells map to one centroid; only points in split cells are ranked."""
    spark = binned.sparkSession
    is_split = np.count_nonzero(quotas, axis=1) > 1
    unsplit_rows = zip(
        cell_ids[~is_split].tolist(), cids[quotas[~is_split].argmax(axis=1)].tolist()
    )
    unsplit_cells = F.broadcast(
        create_local_df(spark, unsplit_rows, "cell bigint, cid bigint")
    )

    rows, cols = np.nonzero(quotas * is_split[:, None])
    ends = np.cumsum(quotas[rows, cols])
    ranges = zip(
        cell_ids[rows].tolist(),
        cids[cols].tolist(),
        (ends - quotas[rows, cols]).tolist(),
        ends.tolist(),
    )
    ranges_df = F.broadcast(
        create_local_df(
            spark, ranges, "cell bigint, cid bigint, first bigint, past bigint"
        )
    )

    ranked = with_rank(
        binned.join(unsplit_cells, "cell", "left_anti"), ["cell", id_col], "place"
    )
    allocated = (
        ranked.join(ranges_df, "cell")
        .filter("place >= first AND place < past")
        .drop("place", "first", "past")
    )
    return binned.join(unsplit_cells, "cell").unionByName(allocated)


def solve_min_cost_quotas(
    costs: np.ndarray, sizes: np.ndarray, limit: int
) -> np.ndarray:
    """Return the integer quotas[cell, centroid] of minimum total cost with at most `limit` points per centroid.

    Every cell starts at its cheapest centroid. Excess is then pushed along the cheapest augmenting path to a
    centroid with spare capacity (successive shortest paths), while node potentials keep reduced costs non-negative.
    """
    k = costs.shape[1]
    quotas = np.zeros(costs.shape, dtype=np.int64)
    quotas[np.arange(len(sizes)), costs.argmin(axis=1)] = sizes
    loads = quotas.sum(axis=0)
    potentials = np.zeros(k)
    edge_costs = np.empty((k, k))
    best_cell = np.zeros((k, k), dtype=int)

    path = range(k)
    while loads.max() > limit:
        for node in path:
            cells = np.flatnonzero(quotas[:, node])
            cost_deltas = costs[cells] - costs[cells, node, None]
            edge_costs[node] = cost_deltas.min(axis=0, initial=np.inf)
            best_cell[node] = cells[cost_deltas.argmin(axis=0)] if len(cells) else 0
        path, dist = _find_augmenting_path(
            edge_costs + potentials - potentials[:, None], loads.argmax(), loads < limit
        )
        potentials -= dist

        sources, targets = path[:-1], path[1:]
        moved_cells = best_cell[sources, targets]
        flow = min(
            loads[sources[0]] - limit,
            limit - loads[targets[-1]],
            quotas[moved_cells, sources].min(),
        )
        quotas[moved_cells, sources] -= flow
        quotas[moved_cells, targets] += flow
        loads[[sources[0], targets[-1]]] += [-flow, flow]
    return quotas


def _find_augmenting_path(
    costs: np.ndarray, source: int, has_capacity: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Return Dijkstra's path to the nearest centroid with spare capacity, and all distances capped at its length."""
    dist = np.full(len(has_capacity), np.inf)
    predecessors = np.full(len(has_capacity), source)
    unvisited = np.ones(len(has_capacity), dtype=bool)
    dist[source], node = 0.0, source
    while not has_capacity[node]:
        unvisited[node] = False
        new_dist = dist[node] + costs[node]
        improved = unvisited & (new_dist < dist)
        dist[improved], predecessors[improved] = new_dist[improved], node
        node = np.flatnonzero(unvisited)[dist[unvisited].argmin()]
    path = [node]
    while path[0] != source:
        path.insert(0, predecessors[path[0]])
    return path, np.minimum(dist, dist[node])
