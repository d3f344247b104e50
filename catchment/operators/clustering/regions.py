"""Density-based region growing from centroids over adjacent grid cells, combining clustering and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.geometry import grid_cell_columns
from catchment.operators.graph.labels import BREADTH_FIRST, propagate_labels
from catchment.plans.scratch import materialize


def find_dense_regions(
    points: DataFrame,
    centroids: DataFrame,
    side: float,
    max_iterations: int = BREADTH_FIRST.rounds,
) -> DataFrame:
    """Assign each dense grid cell to its nearest centroid by hop count.

    Returns one row per dense cell with `cell_x`, `cell_y`, `n` (point count), `depth` (hop count) and `cid`.

    A cell is dense if its point count is at least the mean over non-empty cells. A hop connects dense
    cells that share an edge or a corner. Unlike k-means clusters, regions follow the shape of the data and
    stop at low-density cells. Centroids outside dense cells do not seed a region.
    """
    cell_id = F.struct(*grid_cell_columns(side)).alias("vertex_id")
    cell_counts = materialize(
        points.groupBy(*grid_cell_columns(side)).agg(F.count("*").alias("n"))
    )
    num_points, num_cells = cell_counts.agg(F.sum("n"), F.count("*")).first()
    min_points = -(-num_points // num_cells) if num_cells else 0
    dense_cells = cell_counts.filter(F.col("n") >= min_points).select(
        F.struct("cell_x", "cell_y").alias("vertex_id"), "*"
    )

    neighbors_sql = ", ".join(
        f"struct(try_add(cell_x, {dx}) AS cell_x, try_add(cell_y, {dy}) AS cell_y)"
        for dx in (-1, 0, 1)
        for dy in (-1, 0, 1)
        if dx or dy
    )
    edges = dense_cells.selectExpr(
        "vertex_id AS src", f"explode(array({neighbors_sql})) AS dst"
    ).join(dense_cells.selectExpr("vertex_id AS dst"), "dst", "left_semi")
    seeds = (
        centroids.groupBy(cell_id)
        .agg(F.min("cid").alias("label"), F.lit(0).alias("depth"))
        .join(dense_cells, "vertex_id", "left_semi")
    )
    labeled_cells = propagate_labels(seeds, edges, max_iterations)
    return dense_cells.join(labeled_cells, "vertex_id", "left").selectExpr(
        "cell_x", "cell_y", "n", "depth", "label AS cid"
    )
