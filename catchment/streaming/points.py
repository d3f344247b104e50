"""Streaming jobs that assign points to fixed centroids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.functions.geometry import XY, has_position
from catchment.functions.time import HOUR_MICROS, day_number, utc_hour
from catchment.jobs.kmeans import aggregate_point_lines
from catchment.jobs.totals import ClusterTotals
from catchment.operators.clustering.centroids import build_centroid_set
from catchment.operators.clustering.lloyd import sum_columns, with_means
from catchment.sources.batch_tables import BatchTable, UpsertTable
from catchment.sources.lines import QUARANTINE_SCHEMA, bad_lines, filter_valid_lines
from catchment.sources.tables import SCHEMAS
from catchment.streaming.job import StreamJob
from catchment.streaming.repeats import StreamDeduplicator


class FileClusterMeansJob(StreamJob):
    """Updates each cluster's mean as point text files arrive. Expects a stream from `read_text_stream`."""

    def __init__(self, spark: SparkSession, base_dir: str, centroids: DataFrame):
        super().__init__(spark, base_dir)
        self._centroids = build_centroid_set(centroids)
        self.totals = ClusterTotals(spark, f"{base_dir}/means")
        self.quarantine = BatchTable(spark, f"{base_dir}/quarantine", QUARANTINE_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = aggregate_point_lines(batch_df, self._centroids)
        self.quarantine.write(bad_lines(lines), batch_id)
        self.totals.merge(filter_valid_lines(lines), batch_id)

    def result(self) -> DataFrame:
        return self.totals.last().select("cid", "n", *XY)


class PointAssignmentJob(StreamJob):
    """Appends every reading to a table exactly once, with its cluster and distance to the centroid."""

    def __init__(self, spark: SparkSession, base_dir: str, centroids: DataFrame):
        super().__init__(spark, base_dir)
        self._centroids = build_centroid_set(centroids)
        self._readings = StreamDeduplicator(spark, f"{base_dir}/readings", "point_id")
        self.quarantine = BatchTable(
            spark, f"{base_dir}/quarantine", SCHEMAS["point_feed"]
        )
        schema = "point_id bigint, source_id bigint, cid bigint, distance double"
        self.assignments = BatchTable(spark, f"{base_dir}/assignments", schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        readings = self._readings.admit(batch_df, batch_id)
        self.quarantine.write(readings.filter(~has_position()), batch_id)
        self.assignments.write(
            self._centroids.assign(readings.filter(has_position())), batch_id
        )

    def result(self) -> DataFrame:
        return self.assignments.rows()


class HourlyClusterStatsJob(StreamJob):
    """Maintains the count and mean per cluster and UTC event-time hour; late points update their original hour.

    A point is late if it arrives more than an hour after it was observed.
    """

    _HOURS = "cid bigint, hour_start timestamp, n bigint, sum_x double, sum_y double, late_n bigint"

    def __init__(self, spark: SparkSession, base_dir: str, centroids: DataFrame):
        super().__init__(spark, base_dir)
        self._centroids = build_centroid_set(centroids)
        self._points = StreamDeduplicator(spark, f"{base_dir}/points", "point_id")
        self.hours = UpsertTable(
            spark,
            f"{base_dir}/hours",
            self._HOURS,
            ["cid", "hour_start"],
            day_number("hour_start"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        points = stream_df.filter(has_position() & F.isnotnull("observed_at"))
        return points.select("point_id", *XY, "observed_at", "arrived_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late = (
            F.unix_micros("arrived_at") - F.unix_micros("observed_at") > HOUR_MICROS
        )
        increments = (
            self._centroids.assign(self._points.admit(batch_df, batch_id))
            .groupBy("cid", utc_hour("observed_at").alias("hour_start"))
            .agg(*sum_columns(), F.count_if(is_late).alias("late_n"))
        )
        self.hours.add(increments, batch_id)

    def result(self) -> DataFrame:
        return with_means(self.hours.current()).select(
            "cid", "hour_start", "n", *XY, "late_n"
        )
