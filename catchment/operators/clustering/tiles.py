"""Exact nearest-centroid search for sets that are too large for a candidate grid.

A set within the broadcast limit is broadcast to every executor, so the points are not shuffled. Above the limit,
the points are recursively partitioned into tiles. A tile inherits its parent's candidates and prunes those that
cannot be nearest anywhere in the bounding box of its points, until they fit in a task. Only non-empty tiles are
created, so empty space and distant outliers cost nothing. Points and candidates are then cogrouped in one shuffle.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catchment import settings
from catchment.functions.geometry import REQUIRE_POSITION, distance
from catchment.operators.clustering import box_search
from catchment.operators.clustering.nearest import CENTRE, PRUNING_SLACK
from catchment.plans.joins import can_broadcast, lookup_join
from catchment.plans.scratch import materialize

cloudpickle.register_pickle_by_value(box_search)

_POINTS_PER_BLOCK = 1_000_000
_POINTS_PER_STRIP = 150_000
_CUTS = 16
_BOX = ["low_x", "high_x", "low_y", "high_y"]
_HAS_EXTENT = "(low_x < high_x OR low_y < high_y)"


def assign_by_broadcast(
    points: DataFrame, centroids: DataFrame, method: str = "sqrt"
) -> DataFrame:
    """Add `cid` and `distance` of each point's nearest centroid, for a set that satisfies `can_broadcast`.

    Each partition is sorted by `x`, so a worker processes one narrow strip at a time and can prune most centroids.
    """
    points = points.drop("cid", "distance").where(f"{REQUIRE_POSITION} IS NULL")
    if not points.isStreaming:
        points = points.sortWithinPartitions("x")
    broadcast_centroids = points.sparkSession.sparkContext.broadcast(
        _deduplicate_centroids(centroids).toArrow().sort_by("cid")
    )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in box_search.iter_blocks(batches, _POINTS_PER_STRIP):
            yield from box_search.with_nearest(
                block, broadcast_centroids.value, method, PRUNING_SLACK
            ).to_batches()

    return points.mapInArrow(assign_partition, _assigned_schema(points))


def assign_by_tiles(
    points: DataFrame, centroids: DataFrame, method: str = "sqrt"
) -> DataFrame:
    """Add `cid` and `distance` of each point's nearest centroid, for a set of any size."""
    points = points.drop("cid", "distance")
    tiled, candidates = _partition_into_tiles(points, centroids, method)

    # Tiles with many points are salted into several shards. The salt includes the input partition id so that
    # even duplicate positions are spread across shards.
    candidates = candidates.withColumn(
        "_shards", F.ceil(F.col("_points") / _POINTS_PER_BLOCK)
    )
    sharded_points = lookup_join(
        tiled, materialize(candidates.select("_tile", "_shards").distinct()), "_tile"
    ).selectExpr(
        "* EXCEPT (_shards)",
        "pmod(xxhash64(x, y, spark_partition_id()), _shards) AS _shard",
    )
    sharded_candidates = candidates.selectExpr(
        "_tile", "explode(sequence(0, _shards - 1)) AS _shard", "cid", *CENTRE
    )
    keys = ["_tile", "_shard"]
    schema = _assigned_schema(points)

    def assign_block(block: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        assigned = box_search.with_nearest(
            block.drop_columns(keys), tile_candidates, method, PRUNING_SLACK
        )
        # Input timestamps use the session time zone, but output timestamps must be in UTC.
        return assigned.cast(to_arrow_schema(schema))

    return (
        sharded_points.groupBy(*keys)
        .cogroup(sharded_candidates.groupBy(*keys))
        .applyInArrow(assign_block, schema)
    )


def _deduplicate_centroids(centroids: DataFrame) -> DataFrame:
    """Keep the lowest `cid` per position. Duplicates always lose the tie-break, and no tile split separates them."""
    return centroids.groupBy("x", "y").agg(F.min("cid")).toDF(*CENTRE, "cid")


def _assigned_schema(points: DataFrame) -> StructType:
    return StructType(
        [*points.schema, *StructType.fromDDL("cid bigint, distance double")]
    )


def _partition_into_tiles(
    points: DataFrame, centroids: DataFrame, method: str
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their leaf `_tile`, and each leaf tile's candidates with its `_points` count."""
    max_candidates = max(1, settings.TILE_CANDIDATES.of(points.sparkSession))
    tiled = points.selectExpr("*", f"coalesce({REQUIRE_POSITION}, 0L) AS _tile")
    candidates = materialize(
        _deduplicate_centroids(centroids).withColumn("_tile", F.expr("0L"))
    )
    tiles_to_split = materialize(centroids.agg(F.expr("0L AS _tile"), *_bounding_box()))
    leaves = []
    for level in count():
        with_child = (
            lookup_join(tiled, tiles_to_split, "_tile", "left")
            .withColumn("_child", _child_tile(level))
            .drop(*_BOX)
        )
        children = with_child.groupBy("_tile", "_child").agg(
            *_bounding_box(), F.count("*").alias("_points")
        )
        tiled = with_child.withColumn("_tile", F.coalesce("_child", "_tile")).drop(
            "_child"
        )

        candidates = materialize(
            _propagate_candidates(
                candidates, materialize(children.where("_child IS NOT NULL"))
            )
        )
        candidate_counts = candidates.where(_HAS_EXTENT).groupBy("_tile", *_BOX).count()
        tiles_to_split = materialize(
            candidate_counts.where(f"count > {max_candidates}").drop("count")
        )
        leaves.append(candidates.join(tiles_to_split, "_tile", "left_anti"))
        if tiles_to_split.isEmpty():
            break
    return tiled, _resolve_single_position_tiles(
        reduce(DataFrame.unionByName, leaves), method
    )


def _bounding_box() -> list[Column]:
    return [
        agg(axis).alias(f"{bound}_{axis}")
        for axis in "xy"
        for bound, agg in (("low", F.min), ("high", F.max))
    ]


def _child_tile(level: int) -> Column:
    """Return the id of the child tile that contains a point, or null if its tile is not being split.

    Points on a bounding box's upper edge get their own bucket, so every split makes progress.
    """
    row, column = (
        f"width_bucket({axis}, low_{axis}, high_{axis}, {_CUTS})" for axis in "xy"
    )
    return F.expr(f"if(low_x IS NULL, NULL, xxhash64({level}, _tile, {row}, {column}))")


def _propagate_candidates(candidates: DataFrame, children: DataFrame) -> DataFrame:
    """Propagate candidates to each child tile, pruning those dominated by the one nearest its midpoint (the anchor)."""
    # The join fans each candidate out to hundreds of child tiles, so repartition even a small table across all cores.
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    candidates = candidates.select("_tile", "cid", *CENTRE).repartition(
        parallelism, "cid"
    )
    use_broadcast = can_broadcast(children)
    midpoint_sq_distance = " + ".join(
        _square_sql(f"low_{axis} / 2 + high_{axis} / 2 - centre_{axis}")
        for axis in "xy"
    )
    anchors = (
        lookup_join(candidates, children, "_tile", small=use_broadcast)
        .groupBy("_child")
        .agg(
            *(
                F.expr(
                    f"min_by(centre_{axis}, {midpoint_sq_distance}) AS anchor_{axis}"
                )
                for axis in "xy"
            )
        )
        .join(children, "_child")
    )
    min_sq_distance_diff = " + ".join(
        f"least({_squared_distance_diff_sql('low', axis)}, {_squared_distance_diff_sql('high', axis)})"
        for axis in "xy"
    )
    tolerance_scale = " + ".join(
        _square_sql(f"{bound}_{axis} - anchor_{axis}")
        for bound in ("low", "high")
        for axis in "xy"
    )
    return (
        lookup_join(candidates, anchors, "_tile", small=use_broadcast)
        .where(
            f"nanvl({min_sq_distance_diff}, 0) <= {PRUNING_SLACK}D * ({tolerance_scale})"
        )
        .selectExpr("_child AS _tile", "_points", "cid", *CENTRE, *_BOX)
    )


def _resolve_single_position_tiles(leaves: DataFrame, method: str) -> DataFrame:
    """Keep only the nearest candidate for single-position tiles, which cannot be split however many candidates tie."""
    sort_key = F.struct(distance(("low_x", "low_y"), CENTRE, method), "cid", *CENTRE)
    nearest = (
        leaves.where(f"NOT {_HAS_EXTENT}")
        .groupBy("_tile", "_points")
        .agg(F.min(sort_key).alias("winner"))
    )
    other_leaves = leaves.where(_HAS_EXTENT).drop(*_BOX)
    return other_leaves.unionByName(
        nearest.select("_tile", "_points", "winner.*").select(*other_leaves.columns)
    )


def _squared_distance_diff_sql(bound: str, axis: str) -> str:
    return f"{_square_sql(f'{bound}_{axis} - centre_{axis}')} - {_square_sql(f'{bound}_{axis} - anchor_{axis}')}"


def _square_sql(term: str) -> str:
    return f"({term}) * ({term})"
