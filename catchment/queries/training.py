"""Queries that fit centroids to `point_feed`, mostly initialised from a named set in `start_centroids`."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.functions.geometry import has_position
from catchment.jobs import assignment, totals
from catchment.operators.clustering import (
    bisecting,
    lloyd,
    mixture,
    multi_start,
    per_group,
    quality,
    seeding,
    split_merge,
    variants,
    vectors,
)
from catchment.operators.clustering.centroids import assign_nearest
from catchment.plans.local import collect_top_n
from catchment.plans.scratch import new_output_path
from catchment.sources.points import write_centroids
from catchment.sources.tables import TableCatalog, save_table

CELL_SIDE = 0.25
# One tenth of the maximum cluster width in `field_points` and `shifting_feed`.
CLOUD_CELL_SIDE = 0.3


def kmeans_step(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the `grid` centroids after one k-means step."""
    tables = TableCatalog(spark, sf_dir)
    return lloyd.kmeans_step(tables.points(), tables.centroids("grid"))


def kmeans_step_merged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the same result as `kmeans_step` using only the stored per-source partial sums."""
    return lloyd.merge_sums(cluster_partial_sums(spark, sf_dir)).select(
        "cid", "x", "y", "n"
    )


def kmeans_iterate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the `grid` centroids after five k-means steps."""
    tables = TableCatalog(spark, sf_dir)
    return lloyd.kmeans(tables.points(), tables.centroids("grid"), steps=5)


def cluster_partial_sums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a count and coordinate sums per source and `grid` cluster, to be merged for any group of sources."""
    tables = TableCatalog(spark, sf_dir)
    partial_sums = lloyd.cluster_sums(
        assign_nearest(tables.points(), tables.centroids("grid")), by=["source_id"]
    )
    return save_table(partial_sums, new_output_path(spark, "source-sums"))


def cluster_sums_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the running totals of every `grid` cluster after upserting each day's arrivals.

    The latest day is then resubmitted to simulate a scheduler restart, and is skipped as already processed.
    """
    tables = TableCatalog(spark, sf_dir)
    totals_store = totals.DailyTotals(spark, new_output_path(spark, "cluster-totals"))
    daily_sums = totals_store.daily_sums(
        assign_nearest(tables.points(), tables.centroids("grid")), "arrived_at"
    )
    merged_days = totals_store.merge_days(daily_sums)
    totals_store.merge_days(
        daily_sums.filter(F.col("utc_day") == max(merged_days, default=date.max))
    )
    return totals_store.by_day()


def kmeans_fit_and_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train from `grid`, save the model, and write the points partitioned by cluster."""
    tables = TableCatalog(spark, sf_dir)
    output_dir = new_output_path(spark, "clustered")
    return assignment.fit_and_assign(
        tables.read("point_feed"), tables.centroids("grid"), "point_id", output_dir
    )


def kmeans_until_stable(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run k-means from `grid` until no centroid moves more than 0.01, for at most 20 steps."""
    tables = TableCatalog(spark, sf_dir)
    return variants.fit_until_converged(
        tables.points(), tables.centroids("grid"), tolerance=0.01, most_steps=20
    )


def kmeans_step_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report SSE, centroid shift and reassignments for each of five steps from `rough`, to assess convergence."""
    tables = TableCatalog(spark, sf_dir)
    return variants.step_history(tables.points(), tables.centroids("rough"))


def kmeans_compare_starts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the SSE after five steps from each initial centroid set, flagging the best set for each k."""
    tables = TableCatalog(spark, sf_dir)
    return multi_start.compare_starts(tables.points(), tables.read("start_centroids"))


def kmeans_per_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a separate five-step k-means model from `rough` for each non-null `source_id`."""
    tables = TableCatalog(spark, sf_dir)
    return per_group.kmeans_per_group(
        tables.points(), tables.centroids("rough"), "source_id"
    )


def kmeans_step_many_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one exact step from `fine_centroids`, which grows with the data and may be far too large to broadcast."""
    tables = TableCatalog(spark, sf_dir)
    return lloyd.kmeans_step(tables.points(), tables.read("fine_centroids"))


def kmeans_weighted_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the points pre-aggregated into small cells, then run five weighted k-means steps on them from `grid`."""
    tables = TableCatalog(spark, sf_dir)
    cells = save_table(
        variants.aggregate_to_cells(tables.points(), CELL_SIDE),
        new_output_path(spark, "cell-sums"),
    )
    return variants.fit_weighted_cells(cells, tables.centroids("grid"))


def kmeans_refill_empty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run five steps from `rough`, preserving k by reseeding empty clusters at the points farthest from a centroid."""
    tables = TableCatalog(spark, sf_dir)
    return variants.fit_with_reseeding(tables.points(), tables.centroids("rough"))


def kmeans_median_centres(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run five k-medians steps from `rough`, using exact medians."""
    tables = TableCatalog(spark, sf_dir)
    return variants.fit_k_medians(tables.points(), tables.centroids("rough"))


def kmeans_minibatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run mini-batch k-means from `grid`, which fits nearly as well as full-batch k-means."""
    tables = TableCatalog(spark, sf_dir)
    return variants.fit_minibatch(tables.points(), tables.centroids("grid"))


def kmeans_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run five steps on the 64-dimensional `embeddings`, starting from the ten valid vectors with the lowest ids."""
    valid_embeddings = (
        TableCatalog(spark, sf_dir)
        .read("embeddings")
        .filter(vectors.is_usable_vector("embedding", 64))
    )
    initial_centroids = np.array(
        [row.embedding for row in collect_top_n(valid_embeddings, ["vec_id"], 10)]
    )
    return vectors.kmeans_vectors(valid_embeddings, "embedding", initial_centroids)


def farthest_first_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select 16 centroids by farthest-first traversal and write them to a centroid file."""
    centroids = seeding.farthest_first(TableCatalog(spark, sf_dir).points(), 16)
    write_centroids(centroids, new_output_path(spark, "farthest-first"))
    return centroids


def kmeans_self_started(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and write 100 centroids using automatic initialisation; `baseline_sse` is the SSE of the `grid` model."""
    tables = TableCatalog(spark, sf_dir)
    points = tables.points()
    centroids = seeding.self_started(points, 100)
    write_centroids(centroids.table, new_output_path(spark, "self-started"))
    baseline_errors = quality.squared_errors(
        points, lloyd.fit(points, tables.centroids("grid")).after
    )
    baseline_sse = baseline_errors.agg(F.sum("sse")).first()[0]
    return quality.squared_errors(points, centroids).withColumn(
        "baseline_sse", F.lit(baseline_sse).cast("double")
    )


def bisecting_kmeans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run four levels of bisecting k-means to build a tree of up to 16 leaf clusters."""
    return bisecting.bisect(TableCatalog(spark, sf_dir).points(), levels=4)


def gaussian_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a full-covariance Gaussian mixture model initialised from the `rough` clusters."""
    tables = TableCatalog(spark, sf_dir)
    return mixture.fit_gaussian_mixture(tables.points(), tables.centroids("rough"))


def choose_cluster_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the clusters in the points and write a centroid for each.

    Return one row per centroid with its point count `n` and `sse`; `clusters` is the number of clusters detected.
    """
    return _detect_and_score_clusters(TableCatalog(spark, sf_dir).points())


def field_cloud_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect clusters as in `choose_cluster_count`, but on `field_points`, whose cluster count grows with the data."""
    return _detect_and_score_clusters(
        TableCatalog(spark, sf_dir).read("field_points").filter(has_position()),
        CLOUD_CELL_SIDE,
    )


def _detect_and_score_clusters(
    points: DataFrame, side: float | None = None
) -> DataFrame:
    centroids = split_merge.choose_centroids(points, side)
    write_centroids(
        centroids.table, new_output_path(points.sparkSession, "chosen-centroids")
    )
    return quality.squared_errors(points, centroids).withColumn(
        "clusters", F.lit(len(centroids))
    )
