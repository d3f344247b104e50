"""Descriptive statistics for clusters. `assigned` means points with the `cid` and `distance` of their centroid."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchment.functions.draws import random_sort_key
from catchment.functions.geometry import XY, distance
from catchment.functions.time import utc_day
from catchment.operators.clustering.lloyd import Step, cluster_means
from catchment.operators.clustering.quality import TIE_MARGIN
from catchment.plans.ordering import top_n_per_group
from catchment.plans.scratch import materialize

ALL_CLUSTERS = -1

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def profile_clusters(points: DataFrame, fitted: Step, id_col: str) -> DataFrame:
    """Return each cluster's size, centre, `sse`, `radius`, bounding box and most central point (`central_id`)."""
    members = fitted.members(points.select(id_col, *XY))
    stats = materialize(
        members.groupBy("cid").agg(
            F.expr("sum(distance * distance) AS sse"),
            F.max("distance").alias("radius"),
            *(
                F.expr(f"{agg}({axis}) AS {agg}_{axis}")
                for axis in XY
                for agg in ("min", "max")
            ),
            F.min("distance").alias("closest"),
        )
    )
    central_ids = (
        fitted.after.attach(members, stats.select("cid", "closest"))
        .filter(F.col("distance") <= F.col("closest") + TIE_MARGIN)
        .groupBy("cid")
        .agg(F.min(id_col).alias("central_id"))
    )
    return (
        fitted.after.table.select("cid", "n", *XY)
        .join(stats.drop("closest"), "cid")
        .join(central_ids, "cid")
    )


def find_outliers(
    points: DataFrame, fitted: Step, id_col: str, top_n: int
) -> DataFrame:
    """Return the `top_n` distinct points farthest from each cluster's centre, ranked in `place` (ties: lowest id).

    A first pass hashes the ids into buckets and takes each bucket's maximum distance. These belong to distinct
    points, so the `top_n`-th largest is a lower bound, and only the few points at or above it are shuffled.
    """
    members = fitted.members(points.select(id_col, *XY))
    buckets = members.groupBy("cid", F.pmod(F.xxhash64(id_col), 4 * top_n)).agg(
        F.max("distance").alias("floor")
    )
    thresholds = top_n_per_group(
        buckets, ["cid"], [F.desc("floor")], top_n, "place"
    ).filter(F.col("place") == top_n)
    candidates = (
        fitted.after.attach(members, thresholds.select("cid", "floor"), "left")
        .filter("distance >= coalesce(floor, 0)")
        .select("cid", id_col, *XY, "distance")
        .distinct()
    )
    ranked = top_n_per_group(
        candidates, ["cid"], [F.desc("distance"), id_col], top_n, "place"
    )
    return ranked.select("cid", "place", id_col, *XY, "distance")


def daily_drift(assigned: DataFrame, time_col: str) -> DataFrame:
    """Return size, mean, daily `share` and `shift` since the previous non-empty day, per cluster and UTC day."""
    daily = cluster_means(
        assigned.filter(F.isnotnull(time_col)).withColumn("utc_day", utc_day(time_col)),
        ["utc_day"],
    )
    previous_xy = tuple(
        F.lag(axis).over(Window.partitionBy("cid").orderBy("utc_day")) for axis in XY
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy("utc_day"))
    return daily.select(
        "cid",
        "utc_day",
        "n",
        *XY,
        share.alias("share"),
        distance(XY, previous_xy).alias("shift"),
    )


def approximate_radii(
    assigned: DataFrame, quantiles: Mapping[str, float], rank_error: float = 0.0005
) -> DataFrame:
    """Return `n` and one column per named distance quantile for each cluster, estimated from mergeable sketches."""
    radii = F.percentile_approx(
        "distance", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        assigned.groupBy("cid")
        .agg(F.count("*").alias("n"), radii.alias("radii"))
        .select(
            "cid",
            "n",
            *(
                F.col("radii")[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def approximate_distincts(assigned: DataFrame, source_col: str) -> DataFrame:
    """Return `n` and approximate distinct counts of `positions` and `sources` for each cluster.

    The row with cid -1 covers all points. It merges the clusters' HyperLogLog sketches to avoid a second scan.
    """
    # Adding 0.0 turns -0.0 into 0.0.
    position_hash = F.xxhash64(*(F.col(axis) + 0.0 for axis in XY))
    sketches = assigned.groupBy("cid").agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(position_hash, _SKETCH_BITS).alias("positions"),
        F.hll_sketch_agg(source_col, _SKETCH_BITS).alias("sources"),
    )
    return (
        sketches.withColumn("cid", F.explode(F.array("cid", F.lit(ALL_CLUSTERS))))
        .groupBy("cid")
        .agg(
            F.sum("n").alias("n"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("positions", "sources")
            ),
        )
    )


def sample_clusters(
    assigned: DataFrame, id_col: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Return a reproducible uniform sample of `sample_size` distinct points per cluster, with the cluster size `n`."""
    members = assigned.select("cid", id_col, *XY).distinct()
    sampled = top_n_per_group(
        members, ["cid"], [random_sort_key(seed, id_col), id_col], sample_size, "draw"
    )
    cluster_sizes = members.groupBy("cid").agg(F.count("*").alias("n"))
    return sampled.join(cluster_sizes, "cid").select("cid", "draw", "n", id_col, *XY)
