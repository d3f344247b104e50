"""Joins between a large, potentially skewed table and a lookup table with few rows per join key."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment import settings
from catchment.plans.local import create_local_df
from catchment.plans.scratch import cached

_log = logging.getLogger(__name__)

SALT_COLUMN = "_shard"
_SALT_COUNT_COLUMN = "_shard_count"

# Any key outside the top 10,000 accounts for at most 1/10,000 of the rows and is joined without salting.
_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 50_000
_SAMPLES_PER_HOT_KEY = 64
_SAMPLES_PER_SALT_BUCKET = 16


@dataclass(frozen=True)
class Salting:
    """Splits the hot keys of a large table into salt buckets and replicates the other side's rows for each bucket."""

    key: str
    shard_counts: DataFrame | None

    @classmethod
    def detect(cls, rows: DataFrame, key: str) -> "Salting":
        """Detect hot keys from a sample. Sampling affects only the plan; the join still processes every row."""
        spark = rows.sparkSession
        hot_key_threshold = settings.HOT_KEY_ROWS.of(spark)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_threshold)
        num_buckets_expr = (
            f"int(least(ceil(count / {_SAMPLES_PER_SALT_BUCKET}), {_MAX_SALT_BUCKETS}))"
        )
        hot_keys_df = (
            rows.select(key)
            .sample(fraction, seed=0)
            .groupBy(key)
            .count()
            .filter(f"count >= {hot_key_threshold * fraction}")
            .selectExpr(key, f"{num_buckets_expr} AS {_SALT_COUNT_COLUMN}")
        )
        hot_keys = (
            hot_keys_df.orderBy(F.desc(_SALT_COUNT_COLUMN))
            .limit(_MAX_HOT_KEYS)
            .collect()
        )
        _log.info("found %d hot values of %s", len(hot_keys), key)
        return cls(
            key,
            create_local_df(spark, hot_keys, hot_keys_df.schema) if hot_keys else None,
        )

    @property
    def keys(self) -> list[str]:
        """The columns to join on."""
        return [self.key] if self.shard_counts is None else [self.key, SALT_COLUMN]

    def split(self, rows: DataFrame) -> DataFrame:
        """Assign each row of the large table to one salt bucket.

        The salt hashes both the row, to spread a key concentrated in one input partition, and the partition id, to
        spread duplicate rows. Unlike a random salt, it is deterministic across task retries.
        """
        hashable_columns = (
            f"`{name}`" for name, dtype in rows.dtypes if "map<" not in dtype
        )
        salt = f"xxhash64(spark_partition_id(), {', '.join(hashable_columns)})"
        return self._with_shard(
            rows,
            f"if({_SALT_COUNT_COLUMN} IS NULL, 0, int(pmod({salt}, {_SALT_COUNT_COLUMN})))",
        )

    def repeat(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row of the lookup table across all salt buckets of its key."""
        return self._with_shard(
            lookup_df, f"explode(sequence(0, coalesce({_SALT_COUNT_COLUMN}, 1) - 1))"
        )

    def _with_shard(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        if self.shard_counts is None:
            return rows
        with_bucket_counts = rows.join(F.broadcast(self.shard_counts), self.key, "left")
        return with_bucket_counts.withColumn(SALT_COLUMN, F.expr(salt_expr)).drop(
            _SALT_COUNT_COLUMN
        )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow DataFrame is within the broadcast row limit. Triggers a count."""
    return df.count() <= settings.BROADCAST_ROWS.of(df.sparkSession)


def prepare_skew_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, small: bool | None = None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join sides and the join keys, broadcasting `lookup_df` if it is small and salting otherwise.

    `lookup_df` is counted, so it should be materialized. Pass `small` if the `can_broadcast` result is already known.
    """
    if can_broadcast(lookup_df) if small is None else small:
        return rows, F.broadcast(lookup_df), [key]
    salting = Salting.detect(rows, key)
    return salting.split(rows), salting.repeat(lookup_df), salting.keys


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join skewed rows to a lookup table with an inner, left, semi or anti join. See `prepare_skew_join`."""
    left, right, join_keys = prepare_skew_join(rows, lookup_df, key, small)
    return left.join(right, join_keys, how).drop(SALT_COLUMN)


def lookup_join_many(
    rows: DataFrame, lookups: Mapping[str, DataFrame], how: str, small: bool
) -> DataFrame:
    """Join each lookup table on its key, as in `lookup_join`.

    Hot keys are detected on the original `rows`, so no join is executed just to find them.
    """
    joined = rows
    for key, lookup_df in lookups.items():
        if small:
            joined = joined.join(F.broadcast(lookup_df), key, how)
        else:
            salting = Salting.detect(rows, key)
            joined = (
                salting.split(joined)
                .join(salting.repeat(lookup_df), salting.keys, how)
                .drop(SALT_COLUMN)
            )
    return joined


@dataclass(frozen=True)
class ColocatedTable:
    """A large, cached table that is partitioned and sorted by its join key."""

    rows: DataFrame
    salting: Salting

    def join(self, lookup_df: DataFrame) -> DataFrame:
        """Perform an inner join that shuffles only `lookup_df`."""
        return self.rows.join(self.salting.repeat(lookup_df), self.salting.keys).drop(
            SALT_COLUMN
        )


@contextmanager
def colocated(
    rows: DataFrame, key: str, distinct: bool = False
) -> Iterator[ColocatedTable]:
    """Partition, sort and cache a table once, so it can be joined repeatedly without being reshuffled.

    If `distinct` is set, rows are deduplicated. This happens in the same shuffle unless there are hot keys.
    """
    salting = Salting.detect(rows, key)
    if salting.shard_counts is None:
        partitioned = (
            rows.repartition(key).distinct() if distinct else rows.repartition(key)
        )
    else:
        partitioned = salting.split(rows.distinct() if distinct else rows).repartition(
            *salting.keys
        )
    with cached(partitioned.sortWithinPartitions(*salting.keys)) as cached_df:
        # Populate the cache eagerly so the joins in a chained query do not all try to populate it concurrently.
        cached_df.count()
        yield ColocatedTable(cached_df, salting)
