"""Multi-start k-means: fit several initial centroid sets in shared passes over the points."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchment import settings
from catchment.errors import CentroidError
from catchment.functions.geometry import XY
from catchment.operators.clustering.centroids import (
    Centroids,
    CentroidSet,
    build_centroid_set,
)
from catchment.operators.clustering.grid import CandidateGrid
from catchment.operators.clustering.lloyd import DEFAULT_STEPS, Step, cluster_means, fit
from catchment.plans.local import create_local_df
from catchment.plans.scratch import cached

# Starts whose SSE is within this factor of the minimum are treated as tied for best.
_SSE_TIE_RATIO = 1.000001


def assign_per_model(points: DataFrame, models: Sequence[Centroids]) -> DataFrame:
    """Return one row per point and model, with the `model` index and the nearest centroid's `cid` and `distance`."""
    grid = CandidateGrid(
        np.concatenate([model.cids for model in models]),
        np.concatenate([model.positions for model in models]),
        models=np.repeat(np.arange(len(models)), [len(model) for model in models]),
    )
    return grid.search(
        points.withColumn("model", F.expr(f"explode(sequence(0, {len(models) - 1}))"))
    )


def fit_multi_start(
    points: DataFrame, starts: Sequence[CentroidSet], steps: int = DEFAULT_STEPS
) -> list[Step]:
    """Return the final k-means step for each start. If all are local to the client, they share one pass per step."""
    if not all(isinstance(start, Centroids) for start in starts):
        return [fit(points, start, steps) for start in starts]
    previous_models = models = list(starts)
    with cached(points.select(*XY)) as positions:
        for _ in range(steps):
            means = cluster_means(assign_per_model(positions, models), by=["model"])
            rows = means.collect()
            previous_models, models = models, [
                Centroids(
                    means.sparkSession,
                    [row for row in rows if row.model == index],
                    means.schema,
                )
                for index in range(len(starts))
            ]
    return [Step(steps, old, new, "sqrt") for old, new in zip(previous_models, models)]


def compare_starts(
    points: DataFrame, start_sets: DataFrame, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Fit each `set_name` in `start_sets` and report `k_start`, `k_final`, `sse` and whether it is `best` for its k."""
    max_local_centroids = settings.LOCAL_CENTROIDS.of(points.sparkSession)
    reports, batch, centroid_count = [], [], 0
    for name, size in (
        start_sets.groupBy("set_name").count().orderBy("set_name").toLocalIterator()
    ):
        if batch and centroid_count + size > max_local_centroids:
            reports.append(_evaluate_starts(points, start_sets, batch, steps))
            batch, centroid_count = [], 0
        batch = [*batch, name]
        centroid_count = centroid_count + size
    if not batch:
        raise CentroidError("there is no starting set")
    report = reduce(
        DataFrame.unionByName,
        reports,
        _evaluate_starts(points, start_sets, batch, steps),
    )
    return report.withColumn(
        "best",
        F.col("sse")
        <= _SSE_TIE_RATIO * F.min("sse").over(Window.partitionBy("k_start")),
    )


def _evaluate_starts(
    points: DataFrame, start_sets: DataFrame, set_names: Sequence[str], steps: int
) -> DataFrame:
    """Return `set_name`, `k_start`, `k_final` and `sse` for one large set, or a batch that fits on the client."""
    starts = [
        build_centroid_set(start_sets.filter(F.col("set_name") == name))
        for name in set_names
    ]
    models = [step.after for step in fit_multi_start(points, starts, steps)]
    if len(models) == 1:
        assigned = models[0].assign(points.select(*XY)).withColumn("model", F.lit(0))
    else:
        assigned = assign_per_model(points.select(*XY), models)
    sse_by_model = dict(
        assigned.groupBy("model").agg(F.expr("sum(distance * distance)")).collect()
    )
    rows = (
        (set_names[index], len(starts[index]), len(models[index]), sse)
        for index, sse in sse_by_model.items()
    )
    return create_local_df(
        points.sparkSession,
        rows,
        "set_name string, k_start bigint, k_final bigint, sse double",
    )
