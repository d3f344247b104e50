"""Find an unknown number of clusters by splitting the plane around density peaks and merging insignificant ones.

Points are aggregated into square cells, which are partitioned into overlapping tiles. Within a tile, hill climbing
assigns every cell to a peak, and adjacent peaks merge unless a significant density drop separates them. Clusters wider
than the overlap are merged afterwards. No step limits the number of clusters or collects them to the client.
"""

import math
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.geometry import REQUIRE_POSITION, XY
from catchment.operators.clustering import peaks
from catchment.operators.clustering.centroids import CentroidSet, build_centroid_set
from catchment.plans.joins import lookup_join
from catchment.plans.ordering import with_rank
from catchment.plans.scratch import materialize, materialize_coalesced
from catchment.plans.sums import BUCKET_COLUMN, sum_by

cloudpickle.register_pickle_by_value(peaks)

CELL_TYPE = "struct<x: bigint, y: bigint>"

_TILE_CELLS = 256
_TILE_OVERLAP_CELLS = 48
# Cell indices are clamped to this magnitude, so that arithmetic on them cannot overflow for extreme coordinates.
_MAX_CELL_INDEX = 2.0**60

# A cluster is noise if it has fewer points than this, or less than this fraction of a typical cluster's peak density.
_MIN_CLUSTER_POINTS = 5
_MIN_PEAK_RATIO = 0.03

# Cells blur the clusters if halving their side gains this many nats per point. For a Gaussian cluster that holds down
# to about 2.3 standard deviations, and a few cells across that width resolve it well.
_BLUR_GAIN_THRESHOLD = 0.25
_CELLS_PER_CLUSTER_WIDTH = 4.5
_SIZES_PER_PASS = 6


def choose_centroids(points: DataFrame, cell_side: float | None = None) -> CentroidSet:
    """Return one centroid per detected cluster, numbered by x, then y. Sparse noise and outliers get no centroid.

    `cell_side` should be about a tenth of a cluster's width; by default it is estimated from the points.
    Duplicate positions count towards a centroid but not the density, so a stuck sensor does not split a cluster.
    """
    validated = points.filter(f"{REQUIRE_POSITION} IS NULL").selectExpr(*XY, "1L AS n")
    positions = materialize(sum_by(validated, XY, points.count()).drop(BUCKET_COLUMN))
    binned = positions.select(
        grid_cell(cell_side or estimate_cell_side(positions)).alias("cell"),
        F.lit(1.0).alias("height"),
        F.col("n").alias("weight"),
        *((F.col(axis) * F.col("n")).alias(f"sum_{axis}") for axis in XY),
    )
    cells = sum_by(binned, ["cell"], positions.count()).drop(BUCKET_COLUMN)
    centres = summarise_prominent_clusters(with_peaks(cells)).select(*XY)
    return build_centroid_set(with_rank(centres, XY, "cid"), allow_empty=True)


def grid_cell(cell_side: float) -> Column:
    """Return the indices of the square grid cell that contains (`x`, `y`), as a struct."""
    return F.struct(
        *(
            F.expr(
                f"floor(greatest(-{_MAX_CELL_INDEX}D, least({_MAX_CELL_INDEX}D, {axis} / {cell_side}D))) AS {axis}"
            )
            for axis in XY
        )
    )


def with_peaks(cells: DataFrame) -> DataFrame:
    """Add each cell's smoothed `density` and its cluster's `peak` cell, and materialize the result.

    The input has one row per `cell`, with its count in `height`.
    """
    padded_size = _TILE_CELLS + 2 * _TILE_OVERLAP_CELLS

    def explode_tile_corners(axis: str) -> Column:
        bounds = (
            F.col(f"cell.{axis}") + offset
            for offset in (-_TILE_OVERLAP_CELLS, _TILE_OVERLAP_CELLS)
        )
        return F.explode(
            F.array_distinct(
                F.array(
                    *(
                        bound - F.pmod(bound, _TILE_CELLS) - _TILE_OVERLAP_CELLS
                        for bound in bounds
                    )
                )
            )
        )

    def label_tile(tile: pa.Table) -> pa.Table:
        cell = tile["cell"].combine_chunks()
        coords = np.array(
            [
                cell.field(axis).to_numpy() - tile[f"_corner_{axis}"].to_numpy()
                for axis in XY
            ]
        )
        peak_indices, density = peaks.find_peaks(
            coords, tile["height"].to_numpy(), padded_size
        )
        labelled = tile.append_column("density", [density]).append_column(
            "peak", cell.take(peak_indices)
        )
        is_interior = (
            (coords >= _TILE_OVERLAP_CELLS)
            & (coords < padded_size - _TILE_OVERLAP_CELLS)
        ).all(axis=0)
        return labelled.filter(is_interior).drop_columns(["_corner_x", "_corner_y"])

    schema = cells.selectExpr(
        "*", "double(NULL) AS density", "cell AS peak"
    ).schema.toNullable()
    tiled = cells.withColumn("cell", F.col("cell").cast(CELL_TYPE))
    tiled = tiled.withColumn("_corner_x", explode_tile_corners("x")).withColumn(
        "_corner_y", explode_tile_corners("y")
    )
    labelled = materialize_coalesced(
        tiled.groupBy("_corner_x", "_corner_y").applyInArrow(label_tile, schema)
    )
    # A peak found in one tile's overlap may point to a higher peak in the tile that owns the cell.
    while True:
        non_peaks = labelled.filter("cell <> peak").selectExpr(
            "cell AS peak", "peak AS higher"
        )
        corrections = non_peaks.join(labelled.select("peak").distinct(), "peak")
        if corrections.isEmpty():
            return labelled
        corrected = lookup_join(labelled, materialize(corrections), "peak", "left")
        labelled = materialize(
            corrected.withColumn("peak", F.coalesce("higher", "peak")).drop("higher"),
            labelled,
        )


def summarise_prominent_clusters(labelled: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate cells by `peak` into `weight`, mean `x` and `y`, and `extra_aggs`, dropping noise clusters."""
    clusters = labelled.groupBy("peak").agg(
        F.max("density").alias("density"),
        *((F.sum(f"sum_{axis}") / F.sum("weight")).alias(axis) for axis in XY),
        *extra_aggs,
        F.sum("weight").alias("weight"),
    )
    # Rounded logarithms have low cardinality, which keeps this weighted percentile's aggregation state small.
    density_quartile = F.exp(
        F.percentile(F.round(F.ln("density"), 1), 0.25, F.ceil("weight"))
    )
    typical_density, max_weight = clusters.agg(
        density_quartile, F.max("weight")
    ).first()
    is_dense = F.col("density") >= _MIN_PEAK_RATIO * (typical_density or 0)
    return clusters.filter(
        is_dense & (F.col("weight") >= min(_MIN_CLUSTER_POINTS, (max_weight or 0) / 2))
    ).drop("density")


def estimate_cell_side(positions: DataFrame) -> float:
    """Estimate a cell side that resolves the smallest clusters in materialized, deduplicated positions.

    Data with many clusters looks uniform at coarse resolution, so the search refines the grid until most cells
    hold a single point, then scans from fine to coarse for the first size that blurs the clusters.
    """
    ranges = filter(None, positions.approxQuantile(list(XY), [0.01, 0.99], 0.001))
    extent = 2.0 ** math.ceil(
        math.log2(max((high / 2 - low / 2 for low, high in ranges), default=0) or 1)
    )
    cell_sides, log_occupancy = [], []
    for step in count(1):
        finest_side = extent * 2.0 ** (2 - step * _SIZES_PER_PASS)
        cell_sides = [
            finest_side * 2**level for level in range(_SIZES_PER_PASS)
        ] + cell_sides
        log_occupancy = _mean_log_occupancy(positions, finest_side) + log_occupancy
        if not log_occupancy or log_occupancy[1] < 0 or finest_side < 1e-290:
            break
    if not log_occupancy or log_occupancy[-1] < math.log(2 * _MIN_CLUSTER_POINTS):
        # Too few positions to infer any structure, so treat each as its own cluster.
        return cell_sides[0] / _CELLS_PER_CLUSTER_WIDTH

    # For uniform data, halving the cell side quarters the counts; any smaller drop is information gain. Nearly
    # empty cells produce a spurious gain, which unlike a real one decreases as the cells grow.
    gains = [math.log(4) - (coarse - fine) for fine, coarse in pairwise(log_occupancy)]
    for level, (finer_gain, gain) in enumerate(pairwise(gains), 1):
        if gain > max(_BLUR_GAIN_THRESHOLD, finer_gain) and log_occupancy[level] > 0:
            return (
                cell_sides[level]
                * 2 ** (max(_BLUR_GAIN_THRESHOLD - finer_gain, 0) / (gain - finer_gain))
                / _CELLS_PER_CLUSTER_WIDTH
            )
    return extent / _CELLS_PER_CLUSTER_WIDTH


def _mean_log_occupancy(positions: DataFrame, finest_side: float) -> list[float]:
    """Return the mean log of the expected count in a point's cell, for `finest_side` and each successive doubling."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Count the `cells` that hold `n` points at each `level`. Only one level's cells are in memory at a time."""
        if not (buffered := list(batches)):
            return
        cells = pa.Table.from_batches(buffered)
        coords = np.array([cells[axis].to_numpy() for axis in XY])
        n = cells["n"].to_numpy()
        for level in range(_SIZES_PER_PASS):
            parents = np.rint((coords + 0.5) / 2**level - 0.5)
            order = np.lexsort(parents)
            is_first = np.append(
                True, (parents[:, order[1:]] != parents[:, order[:-1]]).any(axis=0)
            )
            occupancies, counts = np.unique(
                np.add.reduceat(n[order], np.flatnonzero(is_first)), return_counts=True
            )
            yield pa.record_batch(
                {
                    "level": np.full_like(occupancies, level),
                    "n": occupancies,
                    "cells": counts,
                }
            )

    coarsest_cell = [
        F.rint((F.col(axis) + 0.5) / 2 ** (_SIZES_PER_PASS - 1) - 0.5) for axis in XY
    ]
    binned = positions.select(
        *(F.rint(F.col(axis) / finest_side).alias(axis) for axis in XY),
        F.expr("1L AS n"),
    )
    # Partition by the coarsest cell so that each task can count all levels without another shuffle.
    cell_counts = sum_by(binned, XY, positions.count(), together=coarsest_cell).drop(
        BUCKET_COLUMN
    )
    histograms = cell_counts.mapInArrow(
        compute_histograms, "level bigint, n bigint, cells bigint"
    ).withColumn("even", F.expr("n - n % 2"))
    # Grassberger's estimator, which unlike ln(n) is nearly unbiased for small counts.
    log_count_sql = "if(even = 0, -1.27D, ln(even) + 1 / (6D * even * even))"
    means = histograms.groupBy("level").agg(
        F.expr(f"sum(cells * n * {log_count_sql}) / sum(cells * n)")
    )
    return [mean for _, mean in sorted(means.collect())]
