"""Fit a separate k-means model per group of points, scaling from many tiny groups to a few very large ones.

Small groups are shuffled once into hash buckets, and a task runs all their steps in memory. Hot groups are never sent
to one task: their points stay distributed, and each step is a Spark job that transfers only models and partial sums.
If the initial centroids do not fit on the client, all groups are fitted stepwise, and a task searches one group's model.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catchment import settings
from catchment.functions.geometry import REQUIRE_POSITION, XY
from catchment.operators.clustering import box_search
from catchment.operators.clustering.centroids import (
    Centroids,
    CentroidSet,
    build_centroid_set,
)
from catchment.operators.clustering.lloyd import DEFAULT_STEPS, cluster_means
from catchment.operators.clustering.nearest import PRUNING_SLACK, assign_nearest_by_key
from catchment.plans.joins import Salting, prepare_skew_join, lookup_join
from catchment.plans.scratch import cached, materialize

# Target number of point-centroid pairs per bucket, which also bounds the size of the bucket's models.
_PAIRS_PER_BUCKET = 600_000


def kmeans_per_group(
    points: DataFrame, centroids: DataFrame, group_col: str, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Fit k-means per non-null value of `group_col` from the same centroids, returning `cid`, `x`, `y` and `n`."""
    if steps < 1:
        raise ValueError("steps must be at least 1")
    start = build_centroid_set(centroids)
    keyed_points = points.select(group_col, *XY).filter(F.isnotnull(group_col))
    if not isinstance(start, Centroids):
        return _fit_stepwise(keyed_points, start, group_col, steps)
    group_sizes = materialize(
        keyed_points.groupBy(group_col).agg(F.count("*").alias("size"))
    )
    is_hot = F.col("size") > settings.HOT_KEY_ROWS.of(points.sparkSession)
    num_hot_groups, small_group_rows = group_sizes.agg(
        F.count_if(is_hot), F.sum(F.when(~is_hot, F.col("size")))
    ).first()

    num_buckets = 1 + (small_group_rows or 0) * len(start) // _PAIRS_PER_BUCKET
    if not num_hot_groups:
        return _fit_small_groups(keyed_points, start, group_col, steps, num_buckets)
    small, hot = (
        lookup_join(keyed_points, group_sizes.filter(is_hot), group_col, how)
        for how in ("left_anti", "left_semi")
    )
    return _fit_small_groups(small, start, group_col, steps, num_buckets).unionByName(
        _fit_stepwise(hot, start, group_col, steps)
    )


def _fit_stepwise(
    points: DataFrame, start: CentroidSet, group_col: str, steps: int
) -> DataFrame:
    with cached(points):
        models = materialize(cluster_means(start.assign(points), by=[group_col]))
        for _ in range(steps - 1):
            candidates = models.selectExpr(
                group_col, "cid", "x AS centre_x", "y AS centre_y"
            )
            if isinstance(start, Centroids):
                assigned = assign_nearest_by_key(
                    *prepare_skew_join(points, candidates, group_col)
                )
            else:
                assigned = _assign_within_groups(points, candidates, group_col)
            models = materialize(
                cluster_means(assigned, by=[group_col]), replacing=models
            )
    return models


def _assign_within_groups(
    points: DataFrame, candidates: DataFrame, group_col: str
) -> DataFrame:
    salting = Salting.detect(points, group_col)
    columns = points.columns

    def assign_block(block: pa.Table, model: pa.Table) -> pa.Table:
        return box_search.with_nearest(
            block.select(columns), model, "sqrt", PRUNING_SLACK
        )

    blocks, models = (
        df.groupBy(*salting.keys)
        for df in (salting.split(points), salting.repeat(candidates))
    )
    schema = StructType(
        [*points.schema, *StructType.fromDDL("cid bigint, distance double")]
    )
    return blocks.cogroup(models).applyInArrow(assign_block, schema)


def _fit_small_groups(
    points: DataFrame, start: Centroids, group_col: str, steps: int, num_buckets: int
) -> DataFrame:
    cids, positions = start.cids, start.positions

    def fit_bucket(bucket: pa.Table) -> pa.Table:
        """Fit a bucket's models as (groups, centroids) arrays. Dropped centroids are NaN and never selected."""
        encoded = bucket[group_col].combine_chunks().dictionary_encode()
        group_ids = encoded.indices.to_numpy().astype(np.int64)
        x = bucket["x"].to_numpy()
        y = bucket["y"].to_numpy()
        shape = (len(encoded.dictionary), len(cids))
        model_x, model_y = (np.broadcast_to(coords, shape) for coords in positions.T)
        for _ in range(steps):
            nearest, min_distance = np.full(len(x), -1), np.full(len(x), np.inf)
            for index in reversed(range(len(cids))):
                distance = np.sqrt(
                    np.square(x - model_x[group_ids, index])
                    + np.square(y - model_y[group_ids, index])
                )
                nearest, min_distance = np.where(
                    distance <= min_distance, index, nearest
                ), np.fmin(distance, min_distance)
            n, sum_x, sum_y = (
                np.bincount(
                    group_ids * len(cids) + nearest, weights, model_x.size
                ).reshape(shape)
                for weights in (None, x, y)
            )
            model_x, model_y = (
                total / np.where(n > 0, n, np.nan) for total in (sum_x, sum_y)
            )
        group_indices, centroid_indices = nonempty = np.nonzero(n)
        columns = (
            encoded.dictionary.take(group_indices),
            cids[centroid_indices],
            model_x[nonempty],
            model_y[nonempty],
            n[nonempty],
        )
        return pa.table(list(columns), [group_col, "cid", "x", "y", "n"])

    schema = StructType(
        [
            points.schema[group_col],
            *StructType.fromDDL("cid bigint, x double, y double, n bigint"),
        ]
    )
    bucketed = points.filter(f"{REQUIRE_POSITION} IS NULL").withColumn(
        "_bundle", F.pmod(F.xxhash64(group_col), num_buckets)
    )
    return bucketed.groupBy("_bundle").applyInArrow(fit_bucket, schema)
