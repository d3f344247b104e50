"""Cluster totals updated incrementally per batch, without rescanning earlier points."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.errors import BatchOrderError
from catchment.functions.time import utc_day
from catchment.operators.clustering.lloyd import cluster_sums, with_means
from catchment.plans.scratch import materialize
from catchment.sources.batch_tables import BatchTable

_SCHEMA = (
    "cid bigint, added bigint, n bigint, sum_x double, sum_y double, x double, y double"
)
_SUMS = ("n", "sum_x", "sum_y")
_EPOCH = date(1970, 1, 1)


class ClusterTotals(BatchTable):
    """Running totals per cluster and batch: count `n`, coordinate sums, mean, and the number of points `added`.

    A batch's totals also serve as its commit record, so the two are always consistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _SCHEMA)

    def merge(self, sums: DataFrame, batch: int) -> bool:
        """Add a batch's `cluster_sums` to the totals. Returns False without writing if it was already merged."""
        if self.has(batch):
            return False
        last_batch = self.last_batch()
        if last_batch is not None and batch < last_batch:
            raise BatchOrderError(f"batch {batch} comes after batch {last_batch}")
        batch_sums = sums.selectExpr("cid", "n AS added", *_SUMS)
        previous_totals = self.last().selectExpr("cid", "0L AS added", *_SUMS)
        agg_exprs = (F.sum(name).alias(name) for name in ("added", *_SUMS))
        self.write(
            with_means(
                batch_sums.unionByName(previous_totals).groupBy("cid").agg(*agg_exprs)
            ),
            batch,
        )
        return True


class DailyTotals(ClusterTotals):
    """Cluster totals with one batch per UTC day, numbered by days since the Unix epoch."""

    @staticmethod
    def daily_sums(assigned: DataFrame, timestamp_col: str) -> DataFrame:
        """Materialize `cluster_sums` per `utc_day`, so the points are scanned once for any number of days."""
        return materialize(
            cluster_sums(
                assigned.withColumn("utc_day", utc_day(timestamp_col)), by=["utc_day"]
            )
        )

    def merge_days(self, sums: DataFrame) -> list[date]:
        """Merge `daily_sums` in date order, and return the newly merged days."""
        days = sorted(day for (day,) in sums.select("utc_day").distinct().collect())
        return [
            day
            for day in days
            if self.merge(sums.filter(F.col("utc_day") == day), (day - _EPOCH).days)
        ]

    def by_day(self) -> DataFrame:
        """Return the running totals for each merged day: `utc_day`, `cid`, `added`, `n`, `x`, `y`."""
        return self.history().selectExpr(
            "date_from_unix_date(int(batch)) AS utc_day", "cid", "added", "n", "x", "y"
        )
