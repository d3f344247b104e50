"""K-means (Lloyd's algorithm) from given initial centroids: single steps, mergeable sums and iterative fitting.

A step assigns each point to its nearest centroid and moves each centroid to the mean of its points. Centroids
of empty clusters are dropped permanently, and the others keep their cids.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.geometry import XY, distance
from catchment.operators.clustering.centroids import (
    CentroidSet,
    assign_nearest,
    build_centroid_set,
)
from catchment.operators.clustering.nearest import CENTRE
from catchment.plans.scratch import cached

_log = logging.getLogger(__name__)

DEFAULT_STEPS = 5

# Aggregates points with a `cid` into one row per cluster: `cid`, `x`, `y` and any other metrics.
Update = Callable[[DataFrame], DataFrame]


def cluster_means(assigned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `cid`, mean `x` and `y`, and `n` for every non-empty cluster."""
    return assigned.groupBy(*by, "cid").agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("n")
    )


def cluster_sums(assigned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `n`, `sum_x` and `sum_y` per cluster and `by` columns. Unlike means, these sums can be merged later."""
    return assigned.groupBy(*by, "cid").agg(*sum_columns())


def sum_columns() -> list[Column]:
    """Return the aggregate expressions for `n`, `sum_x` and `sum_y`."""
    return [
        F.count("*").alias("n"),
        F.sum("x").alias("sum_x"),
        F.sum("y").alias("sum_y"),
    ]


def merge_sums(partial_sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial sums from `cluster_sums`, then compute the means. `parts` is the number of rows merged."""
    totals = partial_sums.groupBy(*by, "cid").agg(
        F.count("*").alias("parts"),
        *(F.sum(name).alias(name) for name in ("n", "sum_x", "sum_y"))
    )
    return with_means(totals)


def with_means(sums: DataFrame) -> DataFrame:
    """Add the mean position `x`, `y` to rows with `n`, `sum_x` and `sum_y`."""
    return sums.selectExpr("*", "sum_x / n AS x", "sum_y / n AS y")


def kmeans_step(
    points: DataFrame, centroids: DataFrame | CentroidSet, method: str = "sqrt"
) -> DataFrame:
    """Run one step and return `cid`, new `x` and `y`, and `n`. Each task shuffles one partial sum per cluster."""
    return cluster_means(assign_nearest(points.select(*XY), centroids, method))


def order_by_old_position(updated: DataFrame, previous: CentroidSet) -> DataFrame:
    """Add `out_pos`, each centroid's row index in an output file sorted by previous x, then previous y."""
    return previous.with_rank(
        updated.join(previous.centres(), "cid"), [*CENTRE, "cid"], "out_pos"
    ).drop(*CENTRE)


@dataclass(frozen=True)
class Step:
    """A completed k-means step: points were assigned to `before`, and `after` holds the updated centroids."""

    number: int
    before: CentroidSet
    after: CentroidSet
    method: str

    def shift(self) -> float:
        """Return the maximum distance that any remaining centroid moved."""
        return self.before.largest_shift(self.after)

    def members(self, points: DataFrame) -> DataFrame:
        """Return the points with the `cid` assigned in this step and their `distance` to its updated centre."""
        assigned = self.after.attach(
            self.before.assign(points, self.method), self.after.centres()
        )
        return assigned.withColumn("distance", distance(XY, CENTRE, self.method))


def fit(
    points: DataFrame,
    centroids: DataFrame | CentroidSet,
    steps: int = DEFAULT_STEPS,
    method: str = "sqrt",
    tolerance: float = 0.0,
    update: Update = cluster_means,
    carry: Sequence[str] = (),
) -> Step:
    """Run up to `steps` k-means steps and return the last.

    Stops early once no centroid moves farther than `tolerance`; the default of 0 means full convergence, where
    further steps would have no effect. `carry` lists the columns besides `x` and `y` that `update` reads.
    """
    if steps < 1:
        raise ValueError("steps must be at least 1")
    current = build_centroid_set(centroids)
    with cached(points.select(*XY, *carry)) as positions:
        for iteration in range(1, steps + 1):
            step = Step(
                iteration,
                current,
                current.successor(update(current.assign(positions, method))),
                method,
            )
            _log.info("finished k-means step %d of at most %d", iteration, steps)
            if iteration < steps and step.shift() <= tolerance:
                break
            current = step.after
    return step


def kmeans(
    points: DataFrame,
    centroids: DataFrame | CentroidSet,
    steps: int = DEFAULT_STEPS,
    method: str = "hypot",
) -> DataFrame:
    """Return the centroids after a fixed number of steps: `cid`, `x`, `y`, and `n` from the last step."""
    return fit(points, centroids, steps, method).after.table
