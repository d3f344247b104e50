"""Bisecting k-means: a binary tree of clusters, built level by level without initial centroids.

Node 1 holds all points and the children of node k are 2k and 2k + 1. The points are joined to a table of each level's
nodes, so every pass processes the whole level and the tree may be of any depth.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment import settings
from catchment.functions.geometry import XY, distance
from catchment.plans.joins import lookup_join
from catchment.plans.scratch import cached, materialize

# Recomputing a point's node takes one broadcast join per level; after this many, checkpointing is cheaper.
_LEVELS_PER_CHECKPOINT = 5
_MAX_INT32_LEVELS = 30


def bisect(points: DataFrame, levels: int = 4, refinements: int = 2) -> DataFrame:
    """Return `node`, `n`, mean `x` and `y`, and `sse` for every non-empty node, including internal nodes.

    A node with at least two distinct positions is first split at its mean on the higher-variance axis (ties use x).
    Its points are then reassigned `refinements` times to the child with the nearer mean (ties go to 2k).
    """
    with cached(points.select(*XY)) as positions:
        members = positions.withColumn(
            "node", F.lit(1).cast("int" if levels <= _MAX_INT32_LEVELS else "bigint")
        )
        tree, checkpoint = [materialize(_summarise_nodes(members))], None
        for level in range(1, levels + 1):
            parents = tree[-1].filter("divisible")
            if not (num_parents := parents.count()):
                break
            use_broadcast = num_parents <= settings.BROADCAST_ROWS.of(
                points.sparkSession
            )
            members = _split_nodes(members, parents, refinements, use_broadcast)
            if not use_broadcast or level % _LEVELS_PER_CHECKPOINT == 0:
                members = checkpoint = materialize(members, replacing=checkpoint)
            tree.append(materialize(_summarise_nodes(members)))
    return reduce(DataFrame.unionByName, tree).selectExpr(
        "node", "n", *XY, "n * (var_x + var_y) AS sse"
    )


def _summarise_nodes(members: DataFrame) -> DataFrame:
    return members.groupBy("node").agg(
        F.count("*").alias("n"),
        F.expr("min(x) < max(x) OR min(y) < max(y) AS divisible"),
        *(F.var_pop(axis).alias(f"var_{axis}") for axis in XY),
        *(F.avg(axis).alias(axis) for axis in XY),
    )


def _split_nodes(
    members: DataFrame, parents: DataFrame, refinements: int, use_broadcast: bool
) -> DataFrame:
    """Return the points of the parent nodes, with `node` set to the child each is assigned to."""

    def assign_children(splits: DataFrame, goes_right: Column) -> DataFrame:
        child = F.expr("2 * node") + F.coalesce(goes_right.cast("int"), F.lit(0))
        return lookup_join(members, splits, "node", small=use_broadcast).select(
            *XY, child.alias("node")
        )

    initial_splits = parents.selectExpr(
        "node", "var_x >= var_y AS across_x", "if(var_x >= var_y, x, y) AS cut"
    )
    children = assign_children(initial_splits, F.expr("if(across_x, x, y) > cut"))
    means = [
        F.expr(f"avg({axis}) FILTER (WHERE node % 2 = {side}) AS {axis}{side}")
        for side in (0, 1)
        for axis in XY
    ]
    for _ in range(refinements):
        child_means = materialize(
            children.groupBy(F.shiftright("node", 1).alias("parent")).agg(*means)
        )
        nearer_right = distance(XY, ("x1", "y1")) < distance(XY, ("x0", "y0"))
        children = assign_children(
            child_means.withColumnRenamed("parent", "node"), nearer_right
        )
    return children
