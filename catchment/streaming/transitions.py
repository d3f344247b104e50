"""Track each source's cluster transitions in a stream of readings.

A *segment* is a run of consecutive points from one source, summarised as `first_cid`, `last_cid` and transition
counts (`moves`). Adjacent segments can be merged without rereading their points, so even a skewed source with a
third of all readings never has to be processed by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchment.functions.geometry import XY, has_position
from catchment.functions.time import utc_day
from catchment.operators.clustering.centroids import build_centroid_set
from catchment.plans.joins import lookup_join
from catchment.plans.scratch import materialize
from catchment.sources.batch_tables import CompactingTable, UpsertTable
from catchment.streaming.job import StreamJob

_SOURCE_DAY_KEYS = ["source_id", "utc_day"]
_VISITS_SCHEMA = (
    "source_id bigint, utc_day date, observed bigint, point_id bigint, cid bigint"
)
_SEGMENTS_SCHEMA = (
    "source_id bigint, utc_day date, first_cid bigint, last_cid bigint, "
    "moves array<struct<from_cid: bigint, to_cid: bigint, times: bigint>>"
)


class ClusterTransitionJob(StreamJob):
    """Counts cluster transitions in event-time order, so late points are sequenced correctly.

    Stores one segment per source and UTC day. Each batch reads only the days present in its input and recomputes
    only the affected segments. A duplicate reading sorts next to its original and adds no transition.
    """

    def __init__(self, spark: SparkSession, base_dir: str, centroids: DataFrame):
        super().__init__(spark, base_dir)
        self._centroids = build_centroid_set(centroids)
        self.visits = CompactingTable(
            spark, f"{base_dir}/visits", _VISITS_SCHEMA, F.unix_date("utc_day")
        )
        self.days = UpsertTable(
            spark, f"{base_dir}/days", _SEGMENTS_SCHEMA, keys=_SOURCE_DAY_KEYS
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        points = stream_df.filter(
            has_position() & F.isnotnull("source_id") & F.isnotnull("observed_at")
        )
        times = (
            utc_day("observed_at").alias("utc_day"),
            F.unix_micros("observed_at").alias("observed"),
        )
        return points.select("source_id", *times, "point_id", *XY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.visits.append(self._centroids.assign(batch_df), batch_id)
        self.days.upsert(
            _build_daily_segments(self._touched_visits(batch_df, batch_id)), batch_id
        )

    def result(self) -> DataFrame:
        return (
            _stitch_segment_transitions(self.days.current(), ["source_id"], "utc_day")
            .filter("from_cid <> to_cid")
            .groupBy("from_cid", "to_cid")
            .agg(
                F.sum("times").alias("moves"),
                F.count_distinct("source_id").alias("sources"),
            )
        )

    def _touched_visits(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored visits, including this batch's, for each (source, day) key in the batch."""
        if self.visits.last_batch(before=batch_id) is None:
            return self.visits.rows(before=batch_id + 1)
        # Hash collisions are harmless: they only cause an unaffected segment to be recomputed.
        day_hash = F.xxhash64(*_SOURCE_DAY_KEYS).alias("day_hash")
        affected_keys = materialize(batch_df.select(*_SOURCE_DAY_KEYS).distinct())
        candidate_visits = self.visits.rows(
            before=batch_id + 1, near=affected_keys
        ).select("*", day_hash)
        return lookup_join(
            candidate_visits, affected_keys.select(day_hash), "day_hash", "left_semi"
        )


def _build_daily_segments(visits: DataFrame) -> DataFrame:
    """Range-partition the visits into balanced slices, aggregate each, and merge the slices per source and day."""
    # The input partition ID acts as a salt, spreading even large numbers of identical rows across partitions.
    partitioned = (
        visits.withColumn("slice", F.spark_partition_id())
        .repartitionByRange("source_id", "observed", "point_id", "slice")
        .withColumn("slice", F.spark_partition_id())
    )
    window = Window.partitionBy(*_SOURCE_DAY_KEYS, "slice").orderBy(
        "observed", "point_id"
    )
    transitions = partitioned.select(
        *_SOURCE_DAY_KEYS,
        "slice",
        F.lag("cid").over(window).alias("from_cid"),
        F.col("cid").alias("to_cid"),
        F.lead("cid").over(window).isNull().alias("is_last"),
    ).selectExpr("*", "1L AS times", "if(is_last, to_cid, NULL) AS final_cid")
    return _aggregate_transitions(
        _stitch_segment_transitions(
            _aggregate_transitions(transitions, [*_SOURCE_DAY_KEYS, "slice"]),
            _SOURCE_DAY_KEYS,
            "slice",
        ),
        _SOURCE_DAY_KEYS,
    )


def _aggregate_transitions(transitions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one segment per key. A null `from_cid` marks the first transition and a non-null `final_cid` the last."""
    transition_counts = transitions.groupBy(*keys, "from_cid", "to_cid").agg(
        F.sum("times").alias("times"), F.max("final_cid").alias("final_cid")
    )
    return transition_counts.groupBy(*keys).agg(
        F.expr("max(if(from_cid IS NULL, to_cid, NULL)) AS first_cid"),
        F.expr("max(final_cid) AS last_cid"),
        F.expr(
            "collect_list(if(from_cid <> to_cid, struct(from_cid, to_cid, times), NULL)) AS moves"
        ),
    )


def _stitch_segment_transitions(
    segments: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the transitions within each segment, plus the boundary transition from the previous segment."""
    window = Window.partitionBy(*keys).orderBy(order_col)
    boundary = F.struct(
        F.lag("last_cid").over(window).alias("from_cid"),
        F.expr("first_cid AS to_cid"),
        F.expr("1L AS times"),
    )
    final_cid = F.when(F.lead("first_cid").over(window).isNull(), F.col("last_cid"))
    stitched = segments.select(
        *keys,
        final_cid.alias("final_cid"),
        F.array_append("moves", boundary).alias("steps"),
    )
    return stitched.select(*keys, "final_cid", F.inline("steps"))
