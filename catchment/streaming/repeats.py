"""Deduplication of streaming rows across micro-batches."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from catchment import settings
from catchment.functions.time import DAY_MICROS, day_number
from catchment.plans.joins import lookup_join
from catchment.plans.local import create_local_df
from catchment.plans.scratch import materialize_with_metrics
from catchment.sources.batch_tables import CompactingTable


class StreamDeduplicator:
    """Deduplicates a stream on `key_col` using a state table of seen keys, however late duplicates arrive.

    Duplicates must match the original in every column, including `arrived_at`, the time of first receipt. The state
    table is partitioned by arrival day, and each batch reads only the days present in its input.
    """

    def __init__(self, spark: SparkSession, path: str, key_col: str):
        self.ledger = CompactingTable(
            spark,
            path,
            f"{key_col} bigint, arrived_at timestamp",
            day_number("arrived_at"),
        )
        self._identity = key_col

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the distinct rows not seen in earlier batches, backed by materialized data."""
        # The state table stores rows with a null timestamp under day 0.
        days = F.collect_set(F.coalesce(day_number("arrived_at"), F.lit(0)))
        distinct_df, metrics = materialize_with_metrics(
            batch_df.distinct(), size=F.count("*"), days=days
        )
        is_first_batch = self.ledger.last_batch(before=batch_id) is None
        new_df = (
            distinct_df
            if is_first_batch
            else self._without_repeats(distinct_df, metrics, batch_id)
        )
        self.ledger.append(new_df, batch_id)
        return new_df

    def _without_repeats(
        self, batch_df: DataFrame, metrics: Row, batch_id: int
    ) -> DataFrame:
        """Drop rows already in the state table. `metrics` holds the batch's row count (`size`) and arrival `days`."""
        spark, key = self.ledger.spark, self._identity
        day_starts = create_local_df(
            spark, ([day * DAY_MICROS] for day in metrics.days), "micros bigint"
        )
        seen = self.ledger.rows(
            before=batch_id,
            near=day_starts.selectExpr("timestamp_micros(micros) AS arrived_at"),
        )
        can_broadcast = metrics.size <= settings.BROADCAST_ROWS.of(spark)
        matches = lookup_join(
            seen.select(key), batch_df.select(key), key, "left_semi", can_broadcast
        )
        duplicate_keys, duplicate_metrics = materialize_with_metrics(
            matches, size=F.count("*")
        )
        return (
            batch_df.join(duplicate_keys, key, "left_anti")
            if duplicate_metrics.size
            else batch_df
        )
