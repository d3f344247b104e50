"""Grouped sums over high-cardinality keys, with per-task memory that does not grow with table size."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment import settings

BUCKET_COLUMN = "_bucket"

_BUCKETS_PER_TASK = 256


def sum_by(
    df: DataFrame, keys: Sequence[str], row_count: int, together: Sequence[Column] = ()
) -> DataFrame:
    """Group by `keys` and sum all other columns. The result includes and is partitioned by `BUCKET_COLUMN`.

    A plain `groupBy` holds all groups of an input split or shuffle partition in memory. Here the number of tasks
    scales with `row_count`. Rows are pre-aggregated per input split, so a skewed group stays as widely distributed
    as its input. Groups with equal values for `together` (expressions over the keys) are co-located in one bucket
    and can be aggregated further by bucket without another shuffle.
    """
    spark = df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        ceil(row_count / max(1, settings.SUMMED_ROWS.of(spark))),
    )
    sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    for hash_cols in ([F.spark_partition_id(), *keys], together or keys):
        bucketed_df = df.withColumn(
            BUCKET_COLUMN, F.pmod(F.xxhash64(*hash_cols), num_tasks * _BUCKETS_PER_TASK)
        )
        df = (
            bucketed_df.repartition(num_tasks, BUCKET_COLUMN)
            .groupBy(BUCKET_COLUMN, *keys)
            .agg(*sum_exprs)
        )
    return df
