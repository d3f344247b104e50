"""Nearest-centroid join, written so that whole-stage code generation compiles it into a single loop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.geometry import XY, distance, squared_distance

CENTRE = ("centre_x", "centre_y")

# A candidate is pruned only if it is farther than another by this fraction of the squared distance, which is
# well above floating-point error. Near-ties are therefore always resolved by the distance formula itself.
PRUNING_SLACK = 1e-11


def assign_nearest_by_key(
    points: DataFrame,
    candidates: DataFrame,
    join_keys: Sequence[str],
    method: str = "sqrt",
    excluded_cid_col: str | None = None,
) -> DataFrame:
    """Add `cid` and `distance` of the nearest among the few candidates that match a point's join keys.

    Candidates have the join keys, `cid`, `centre_x` and `centre_y`, and optionally a `handicap` penalty that is
    added to the squared distance. `excluded_cid_col` names a column holding a cid to exclude for that point.

    Each point is joined to its candidates, and an anti join then removes every pair with a better alternative.
    Exactly one pair remains, so points need no id or aggregation. With broadcast candidates they are not
    shuffled either, and unlike a higher-order array function both joins support code generation.
    """
    if "handicap" in candidates.columns:
        distance_expr = F.sqrt(squared_distance(XY, CENTRE) + F.col("handicap"))
    else:
        distance_expr = distance(XY, CENTRE, method)
    pairs = (
        points.drop("cid", "distance", *CENTRE)
        .join(candidates, list(join_keys))
        .withColumn("distance", distance_expr)
        .drop(*CENTRE, "handicap")
    )
    conditions = [f"own.{key} = rival.{key}" for key in join_keys] + [
        "rival.cid <> own.cid"
    ]
    if excluded_cid_col is not None:
        pairs = pairs.filter(f"cid <> {excluded_cid_col}")
        conditions.append(f"rival.cid <> own.{excluded_cid_col}")
    own_distance = F.col("distance")
    is_better = F.when(
        F.expr("rival.cid < own.cid"), distance_expr <= own_distance
    ).otherwise(distance_expr < own_distance)
    return pairs.alias("own").join(
        candidates.alias("rival"),
        F.expr(" AND ".join(conditions)) & is_better,
        "left_anti",
    )
