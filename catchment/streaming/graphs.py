"""Streaming jobs that process edge change events."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment import settings
from catchment.functions.time import utc_day
from catchment.jobs.edge_store import EdgeStore
from catchment.jobs.partitioning import StoredAssignment
from catchment.operators.graph import labels
from catchment.operators.graph.changes import is_valid_change, relabel_after_additions
from catchment.operators.graph.cuts import with_endpoint_labels
from catchment.operators.graph.model import Graph, concat_slices, build_adjacency_slices
from catchment.plans.scratch import cached, materialize, temporary_tables
from catchment.sources.batch_tables import HashBuckets, CompactingTable, UpsertTable
from catchment.streaming.job import StreamJob
from catchment.streaming.repeats import StreamDeduplicator

_MAX_VERTEX_ID = 2**63 - 1


class AdjacencyUpsertJob(StreamJob):
    """Incrementally maintains a table of adjacency lists.

    Each list is stored in bounded-size slices covering neighbour IDs from `low` to `high`. A batch reads only
    the buckets of the affected vertices and rewrites only the affected slices, splitting any that grow too large.
    """

    _SLICES = "src bigint, low bigint, high bigint, adjacent array<bigint>, length int, changed_at timestamp"

    def __init__(self, spark: SparkSession, folder: str, edges: DataFrame):
        super().__init__(spark, folder)
        self.store = EdgeStore(spark, folder, edges)
        self.slices = UpsertTable(
            spark,
            f"{folder}/slices",
            self._SLICES,
            ["src", "low"],
            self.store.buckets.by("src"),
        )
        if not self.slices.has(0):
            with temporary_tables():
                neighbours = self.store.table.current().select(
                    _slice_range(F.lit(None), F.lit(None)), "dst"
                )
                self._save(
                    _split_into_slices(neighbours).withColumn(
                        "changed_at", F.expr("timestamp(NULL)")
                    ),
                    0,
                )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        with cached(batch_df):
            applied_edits = self.store.merge(batch_df, batch)
        stored_slices = self.slices.current(before=batch, near=applied_edits)
        bounds = stored_slices.selectExpr(
            "src AS owner", "low", "high", "length", "changed_at AS changed_before"
        )
        edits_with_bounds = applied_edits.join(
            bounds, F.expr("src = owner AND dst BETWEEN low AND high"), "left"
        )
        span = _slice_range(F.col("low"), F.col("high"))
        changed_at = F.greatest("changed_at", "changed_before")
        edits = materialize(
            edits_with_bounds.select(
                span, "length", "dst", "present", changed_at.alias("changed_at")
            )
        )

        old_slices = self.slices.find(
            edits.select("span.*").distinct(), before=batch
        ).select(span, "src", "low", "adjacent")
        oversized = materialize(_find_oversized_ranges(edits))
        if oversized.isEmpty():
            updated_slices = _apply_edits_to_slices(old_slices, edits)
        else:
            old_slices = materialize(old_slices)
            unsplit_slices = _apply_edits_to_slices(
                old_slices, edits.join(oversized, "span", "left_anti")
            )
            split_slices = _apply_edits_and_split(
                old_slices.join(oversized, "span", "left_semi"),
                edits.join(oversized, "span", "left_semi"),
            )
            updated_slices = unsplit_slices.unionByName(
                split_slices.join(oversized, "span").drop("span")
            )
        self._save(updated_slices, batch)

    def result(self) -> DataFrame:
        return concat_slices(
            self.slices.current(),
            "src",
            F.max("changed_at").alias("last_changed_at"),
            order="low",
        )

    def _save(self, slices: DataFrame, batch: int) -> None:
        """Upsert slices with their `length`, so potential overflows can be detected without reading the arrays."""
        self.slices.upsert(slices.withColumn("length", F.size("adjacent")), batch)


def _slice_range(low: Column, high: Column) -> Column:
    """Build the `span` struct for a slice's ID range. A vertex's first slice has null bounds and covers all IDs."""
    low = F.coalesce(low, F.lit(-_MAX_VERTEX_ID - 1))
    high = F.coalesce(high, F.lit(_MAX_VERTEX_ID))
    return F.struct("src", low.alias("low"), high.alias("high")).alias("span")


def _find_oversized_ranges(edits: DataFrame) -> DataFrame:
    """Return each `span` whose existing neighbours plus edits exceed the slice size limit, with its `changed_at`."""
    span_stats = edits.groupBy("span").agg(
        F.expr("coalesce(max(length), 0) + count(*) AS size"),
        F.max("changed_at").alias("changed_at"),
    )
    return span_stats.filter(
        F.col("size") > settings.HOT_KEY_ROWS.of(edits.sparkSession)
    ).drop("size")


def _apply_edits_to_slices(old_slices: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits to slices that stay within the size limit, without exploding their arrays."""
    edits_by_slice = edits.groupBy("span.src", "span.low").agg(
        F.max("span.high").alias("high"),
        F.max("changed_at").alias("changed_at"),
        F.collect_list("dst").alias("edited"),
        F.expr("collect_list(if(present, dst, NULL)) AS added"),
    )
    adjacent_expr = "sort_array(concat(array_except(coalesce(adjacent, array()), edited), added)) AS adjacent"
    return edits_by_slice.join(old_slices, ["src", "low"], "left").selectExpr(
        "src", "low", "high", adjacent_expr, "changed_at"
    )


def _apply_edits_and_split(old_slices: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits to oversized slices and split them. Neighbours are exploded into rows to handle any number."""
    unchanged_df = old_slices.select("span", F.explode("adjacent").alias("dst")).join(
        edits, ["span", "dst"], "left_anti"
    )
    return _split_into_slices(
        materialize(
            unchanged_df.unionByName(
                edits.selectExpr("span", "if(present, dst, NULL) AS dst")
            )
        )
    )


def _split_into_slices(neighbours: DataFrame) -> DataFrame:
    """Split the sorted neighbours of each `span` into slices whose disjoint ranges cover the span."""
    slices = materialize(build_adjacency_slices(neighbours, "span"))
    next_bounds = slices.filter("slice > 0").selectExpr(
        "span", "slice - 1 AS slice", "adjacent[0] AS next_low"
    )
    return slices.join(next_bounds, ["span", "slice"], "left").selectExpr(
        "span",
        "span.src",
        "if(slice = 0, span.low, adjacent[0]) AS low",
        "coalesce(next_low - 1, span.high) AS high",
        "adjacent",
    )


class PartitionTrafficJob(StreamJob):
    """Counts deduplicated edge edits per UTC day and partition pair, using a static, materialized vertex state."""

    def __init__(self, spark: SparkSession, folder: str, state_df: DataFrame):
        super().__init__(spark, folder)
        self._state = state_df
        self._changes = StreamDeduplicator(spark, f"{folder}/changes", "change_id")
        schema = "utc_day date, src_label bigint, dst_label bigint, adds bigint, removes bigint"
        keys = ["utc_day", "src_label", "dst_label"]
        self.traffic = UpsertTable(
            spark, f"{folder}/traffic", schema, keys, F.unix_date("utc_day")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_valid_change())

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        changes = self._changes.admit(batch_df, batch).withColumn(
            "utc_day", utc_day("changed_at")
        )
        increments = (
            with_endpoint_labels(changes, self._state)
            .groupBy(*self.traffic.keys)
            .agg(
                F.expr("count_if(op = 'add') AS adds"),
                F.expr("count_if(op = 'remove') AS removes"),
            )
        )
        self.traffic.add(increments, batch)

    def result(self) -> DataFrame:
        return self.traffic.current()


class NearestRootJob(StreamJob):
    """Incrementally updates each vertex's nearest root as edges are added. Removals are ignored.

    Edges and labels are bucketed by vertex, and a batch reads only the buckets that its changes propagate to.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        graph: Graph,
        roots: DataFrame,
        rounds: int = labels.BREADTH_FIRST.rounds,
    ):
        super().__init__(spark, folder)
        self._rounds = rounds
        buckets = HashBuckets(f"{folder}/buckets", graph.edges)
        self.edges = CompactingTable(
            spark, f"{folder}/edges", "src bigint, dst bigint", buckets.by("src")
        )
        self.assignment = StoredAssignment(
            spark, f"{folder}/assignment", buckets.by("vertex_id")
        )
        if not self.assignment.has(0):
            self.edges.append(graph.edges, 0)
            with temporary_tables():
                self.assignment.upsert(
                    labels.partition(
                        graph, roots, replace(labels.BREADTH_FIRST, rounds=rounds)
                    ),
                    0,
                )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter(is_valid_change())
            .filter("op = 'add'")
            .select("src", "dst")
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        added_edges = materialize(batch_df)
        self.edges.append(added_edges, batch)
        label_updates = relabel_after_additions(
            added_edges,
            states_of=lambda vertex_ids: self.assignment.find(vertex_ids, before=batch),
            edges_from=lambda src_vertices: self.edges.rows(
                before=batch + 1, near=src_vertices
            ),
            rounds=self._rounds,
        )
        self.assignment.upsert(label_updates, batch)

    def result(self) -> DataFrame:
        return self.assignment.current()
