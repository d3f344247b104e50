"""Exact medians for groups that are too large to sort in one task.

Each pass builds a histogram of the values in a group's current interval and narrows the interval to the
bin that contains the median. Only histograms are shuffled.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchment import settings
from catchment.plans.joins import lookup_join
from catchment.plans.scratch import materialize

_NUM_BINS = 2048


def compute_exact_medians(
    df: DataFrame, group_cols: Sequence[str], value: str, guess: str
) -> DataFrame:
    """Return one row per group with the `median` and count `n` of its finite values.

    For an even `n`, the median is the mean of the two middle values. `guess` must be constant within a group
    and only affects performance: the closer it is to the median, the fewer passes are needed.
    """
    gap_expr = f"greatest(-1e290, least(1e290, {value} - {guess})) AS gap"
    values_df = df.selectExpr(
        f"struct({', '.join(group_cols)}) AS _group", f"{value} AS value", gap_expr
    )
    # Veltkamp splitting rounds the gap to six significant bits. The resulting bins need no precomputed
    # bounds and are narrowest near the guess.
    scaled_gap = f"gap * {2.0**47 + 1}D"
    binned_df = values_df.selectExpr(
        "*",
        "bigint(NULL) AS n",
        "0L AS below",
        f"{scaled_gap} - ({scaled_gap} - gap) AS bin",
    )

    converged_dfs = []
    is_converged = F.expr("inside <= 2 OR low = high")
    while True:
        intervals_df = materialize(
            _narrow_median_interval(
                binned_df.selectExpr("_group.*", "* EXCEPT (_group)"), group_cols
            )
        )
        converged_dfs.append(intervals_df.filter(is_converged))
        pending_df = (
            intervals_df.filter(~is_converged)
            .withColumn("_group", F.struct(*group_cols))
            .drop(*group_cols)
        )
        if not (num_pending := pending_df.count()):
            break
        candidates_df = lookup_join(
            values_df,
            pending_df,
            "_group",
            small=num_pending <= settings.BROADCAST_ROWS.of(df.sparkSession),
        )
        binned_df = _with_equal_width_bins(
            candidates_df.filter("value BETWEEN low AND high")
        )
    median_expr = "CASE WHEN n % 2 = 0 AND low < high THEN low / 2 + high / 2 WHEN below = n DIV 2 THEN low ELSE high END"
    return reduce(DataFrame.unionByName, converged_dfs).selectExpr(
        *group_cols, f"{median_expr} AS median", "n"
    )


def _with_equal_width_bins(df: DataFrame) -> DataFrame:
    """Split each interval into equal-width bins, or one bin per distinct value once it has few enough rows."""
    max_local_rows = settings.LOCAL_ROWS.of(df.sparkSession)
    return df.withColumn(
        "bin",
        F.expr(
            f"if(inside <= {max_local_rows}, value, width_bucket(value, low, high, {_NUM_BINS}))"
        ),
    )


def _narrow_median_interval(
    binned_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Narrow each group's interval to the bin containing both middle values.

    If they fall in different bins, the interval contains only those two values. `low` and `high` are the interval
    bounds. Of the group's `n` values, `inside` counts those within the interval and `below` those before it.
    """
    group_window = Window.partitionBy(*group_cols)
    histogram_df = (
        binned_df.groupBy(*group_cols, "n", "below", "bin")
        .agg(
            F.count("*").alias("inside"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumns(
            {
                "n": F.coalesce("n", F.sum("inside").over(group_window)),
                "below": F.expr("below - inside")
                + F.sum("inside").over(group_window.orderBy("bin")),
            }
        )
    )
    return (
        histogram_df.filter("below <= n DIV 2 AND below + inside >= (n + 1) DIV 2")
        .groupBy(*group_cols, "n")
        .agg(
            F.expr("min(below) AS below"),
            F.expr("if(count(*) = 1, min(inside), 2) AS inside"),
            F.expr("if(count(*) = 1, min(low), min(high)) AS low"),
            F.expr("if(count(*) = 1, max(high), max(low)) AS high"),
        )
    )
