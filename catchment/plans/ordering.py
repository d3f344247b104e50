"""Distributed ranking, lag and top-N operations that avoid shuffling a whole table or group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchment.plans.joins import lookup_join
from catchment.plans.local import literal_array
from catchment.plans.scratch import materialize

# monotonically_increasing_id() stores a row's index within its partition in the low 33 bits.
_INDEX_MASK = 2**33 - 1


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 0-based global row number in the given sort order.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the row count of each
    partition is collected to the driver.
    """
    indexed_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"monotonically_increasing_id() & {_INDEX_MASK} AS _index",
        )
    )
    partition_sizes = dict(indexed_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    rank = literal_array(offsets, "bigint")[F.col("_range")] + F.col("_index")
    return indexed_df.select(*df.columns, rank.alias(rank_col))


def with_rank_in_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 0-based row number within each group, for groups of any size. Group keys must not be null."""
    ranked_df = with_rank(df, [group_col, *order_by], rank_col)
    offsets_df = materialize(
        ranked_df.groupBy(group_col).agg(F.min(rank_col).alias("_start"))
    )
    return lookup_join(ranked_df, offsets_df, group_col).select(
        *df.columns, (F.col(rank_col) - F.col("_start")).alias(rank_col)
    )


def with_previous(
    ranked_df: DataFrame, group_col: str, rank_col: str, **lag_cols: str
) -> DataFrame:
    """Add values from the row at rank - 1 in the same group, like `lag` but for groups of any size.

    Each keyword argument maps a new column name to its source column.
    """
    lagged_df = ranked_df.selectExpr(
        group_col,
        f"{rank_col} + 1 AS {rank_col}",
        *(f"{source} AS {alias}" for alias, source in lag_cols.items()),
    )
    return ranked_df.join(lagged_df, [rank_col, group_col], "left").select(
        *ranked_df.columns, *lag_cols
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group with their 1-based row number.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark applies the limit in
    each task before the shuffle, so a large group shuffles only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
