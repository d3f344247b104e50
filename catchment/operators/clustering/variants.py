"""K-means variants with different stopping criteria, centroid updates or input representations."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment import settings
from catchment.functions.geometry import XY, grid_cell_columns
from catchment.operators.clustering.centroids import CentroidSet, build_centroid_set
from catchment.operators.clustering.lloyd import (
    DEFAULT_STEPS,
    fit,
    merge_sums,
    sum_columns,
    with_means,
)
from catchment.plans.medians import compute_exact_medians
from catchment.plans.ordering import with_rank
from catchment.plans.scratch import cached, materialize


def fit_until_converged(
    points: DataFrame, centroids: DataFrame, tolerance: float, most_steps: int
) -> DataFrame:
    """Run k-means until no centroid moves more than `tolerance`, for at most `most_steps` iterations.

    Returns the centroids with `steps_run` and `converged` columns added.
    """
    last_step = fit(points, centroids, most_steps, tolerance=tolerance)
    return last_step.after.table.withColumns(
        {
            "steps_run": F.lit(last_step.number),
            "converged": F.lit(last_step.shift() <= tolerance),
        }
    )


def step_history(
    points: DataFrame, centroids: DataFrame, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Return per-iteration metrics: remaining `clusters`, pre-update `sse`, `max_shift` and points `reassigned`.

    Each point's previous assignment is recomputed in the same pass, so no per-point state is stored.
    """
    previous = None
    current = build_centroid_set(centroids)
    history = []
    with cached(points.select(*XY)) as positions:
        for step_no in range(1, steps + 1):
            if previous is None:
                with_old_cid = positions.withColumn("old_cid", F.lit(None))
            else:
                with_old_cid = previous.assign(positions).withColumnRenamed(
                    "cid", "old_cid"
                )
            updated = current.successor(
                current.assign(with_old_cid)
                .groupBy("cid")
                .agg(
                    F.avg("x").alias("x"),
                    F.avg("y").alias("y"),
                    F.expr("sum(distance * distance) AS sse"),
                    F.expr("sum(int(cid <> old_cid)) AS reassigned"),
                )
            )
            shift = current.largest_shift(updated)
            history.append(
                updated.table.withColumns(
                    {"step_no": F.lit(step_no), "max_shift": F.lit(shift)}
                )
            )
            previous, current = current, updated
    return (
        reduce(DataFrame.unionByName, history)
        .groupBy("step_no")
        .agg(
            F.count("*").alias("clusters"),
            F.sum("sse").alias("sse"),
            F.max("max_shift").alias("max_shift"),
            F.sum("reassigned").alias("reassigned"),
        )
    )


def fit_with_reseeding(
    points: DataFrame, centroids: DataFrame, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Run k-means, reseeding empty clusters. Returns `cid`, `x`, `y`, the last iteration's `n`, and `refills`.

    After each iteration, the centroids of empty clusters move, in cid order, to the distinct positions that were
    farthest from their assigned centroid. Ties are broken by lower x, then lower y.
    """
    current = build_centroid_set(centroids)
    current = current.successor(current.table.withColumn("refills", F.lit(0)))
    with cached(points.select(*XY)) as positions:
        for _ in range(steps):
            assigned = current.assign(positions)
            current = current.successor(
                _update_keeping_empty_clusters(current, assigned)
            )
            if empty_count := current.table.filter("n = 0").count():
                current = current.successor(
                    _reseed_empty_clusters(
                        current,
                        _find_farthest_positions(current, assigned, empty_count),
                    )
                )
    return current.table.select("cid", *XY, "n", "refills")


def _update_keeping_empty_clusters(
    centroids: CentroidSet, assigned: DataFrame
) -> DataFrame:
    """Return the updated centroid table with `n` and `radius`. Empty clusters keep their position."""
    cluster_stats = assigned.groupBy("cid").agg(
        *sum_columns(), F.max("distance").alias("radius")
    )
    joined = centroids.table.drop("n", "radius").join(cluster_stats, "cid", "left")
    updated = joined.withColumns(
        {axis: F.expr(f"coalesce(sum_{axis} / n, {axis})") for axis in XY}
    )
    return updated.drop("sum_x", "sum_y").fillna(0, ["n", "radius"])


def _find_farthest_positions(
    centroids: CentroidSet, assigned: DataFrame, count: int
) -> DataFrame:
    """Return at least the `count` farthest distinct positions as `new_x` and `new_y`, ranked by `place`."""
    # Each cluster's farthest point is a distinct position, so the `count`-th largest radius is a safe lower bound.
    radii = centroids.with_rank(
        centroids.table.selectExpr("-radius AS rank_by", "radius"), ["rank_by"], "place"
    )
    candidates = assigned.filter(
        F.col("distance") >= radii.filter(F.col("place") == count - 1).first().radius
    )
    candidates = candidates.select(*XY, "distance").distinct()
    order = [F.desc("distance"), *XY]
    if count <= settings.LOCAL_ROWS.of(candidates.sparkSession):
        candidates = candidates.orderBy(*order).limit(count)
    return with_rank(candidates, order, "place").selectExpr(
        "place", "x AS new_x", "y AS new_y"
    )


def _reseed_empty_clusters(centroids: CentroidSet, targets: DataFrame) -> DataFrame:
    reseeds = centroids.with_rank(
        centroids.table.filter("n = 0").select("cid"), ["cid"], "place"
    ).join(targets, "place")
    position_exprs = (f"coalesce(new_{axis}, {axis}) AS {axis}" for axis in XY)
    refills_expr = "refills + int(place IS NOT NULL) AS refills"
    return centroids.table.join(reseeds, "cid", "left").selectExpr(
        "cid", *position_exprs, "n", refills_expr
    )


def fit_k_medians(
    points: DataFrame, centroids: DataFrame, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Run k-medians, updating each centroid to the exact median x and median y for robustness to outliers."""
    current = build_centroid_set(centroids)
    with cached(points.select(*XY)) as positions:
        for _ in range(steps):
            assigned = current.attach(current.assign(positions), current.centres())
            axis_medians = compute_exact_medians(
                assigned.withColumn("is_x", F.expr("explode(array(true, false))")),
                ["cid", "is_x"],
                value="if(is_x, x, y)",
                guess="if(is_x, centre_x, centre_y)",
            )
            agg_exprs = (
                "max_by(median, is_x) AS x",
                "min_by(median, is_x) AS y",
                "max(n) AS n",
            )
            current = current.successor(
                axis_medians.groupBy("cid").agg(*map(F.expr, agg_exprs))
            )
    return current.table


def aggregate_to_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Aggregate points into mergeable summaries: `n`, `sum_x` and `sum_y` per non-empty square grid cell."""
    return points.groupBy(*grid_cell_columns(cell_size)).agg(*sum_columns())


def fit_weighted_cells(
    cells: DataFrame, centroids: DataFrame, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Run k-means on the output of `aggregate_to_cells`, treating each cell as one point weighted by its `n`."""

    def compute_weighted_means(assigned: DataFrame) -> DataFrame:
        return merge_sums(assigned).selectExpr("cid", "x", "y", "parts AS cells", "n")

    last_step = fit(
        with_means(cells),
        centroids,
        steps,
        update=compute_weighted_means,
        carry=["n", "sum_x", "sum_y"],
    )
    return last_step.after.table


def fit_minibatch(
    points: DataFrame,
    centroids: DataFrame,
    num_batches: int = 6,
    points_per_centroid: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Run mini-batch k-means with a batch size that does not grow with the data. Returns `cid`, `x`, `y` and `n`.

    Each batch is one iteration, in which empty clusters keep their position. Earlier batches are not averaged in,
    as they would slow down centroids that are still far from converging. All batches come from one sampling pass,
    and `n` counts all points, not only the sampled ones.
    """
    current = build_centroid_set(centroids)
    positions = points.select(*XY)
    batch_fraction = min(
        1.0, points_per_centroid * len(current) / max(positions.count(), 1)
    )
    pool_fraction = min(1.0, batch_fraction * num_batches)
    with cached(materialize(positions.sample(pool_fraction, seed))) as sample_pool:
        for batch_seed in (
            np.random.default_rng(seed).integers(2**31, size=num_batches).tolist()
        ):
            batch = sample_pool.sample(batch_fraction / pool_fraction, batch_seed)
            current = current.successor(
                _update_keeping_empty_clusters(current, current.assign(batch))
            )
    sizes = current.assign(positions).groupBy("cid").agg(F.count("*").alias("n"))
    return current.table.select("cid", *XY).join(sizes, "cid", "left").fillna(0, "n")
