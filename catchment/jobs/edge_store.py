"""A persistent edge table maintained by merging change feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment.functions.time import day_number
from catchment.operators.graph.changes import get_latest_changes, is_valid_change
from catchment.operators.graph.model import drop_null_edges
from catchment.plans.scratch import materialize
from catchment.sources.batch_tables import (
    HashBuckets,
    UpsertDeltaReader,
    CompactingTable,
    UpsertTable,
)
from catchment.sources.tables import SCHEMAS

_EDGE_KEY_COLUMNS = ["src", "dst"]
_SCHEMA = (
    "src bigint, dst bigint, present boolean, changed_at timestamp, change_id bigint"
)


class EdgeStore:
    """Manages the `edges` and `quarantine` tables.

    Each edge records its latest change, and deleted edges are kept as tombstones (`present` is false), so a
    late or duplicate change never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str, edges: DataFrame):
        """Write the deduplicated, non-null edges as batch 0, unless the store already exists."""
        self.buckets = HashBuckets(f"{folder}/buckets", edges)
        self.table = UpsertTable(
            spark,
            f"{folder}/edges",
            _SCHEMA,
            _EDGE_KEY_COLUMNS,
            self.buckets.by(*_EDGE_KEY_COLUMNS),
        )
        self._edits = UpsertDeltaReader(
            spark,
            self.table.path,
            _SCHEMA,
            _EDGE_KEY_COLUMNS,
            self.buckets.by(*_EDGE_KEY_COLUMNS),
        )
        self.quarantine = CompactingTable(
            spark,
            f"{folder}/quarantine",
            SCHEMAS["edge_changes"],
            day_number("arrived_at"),
        )
        if not self.table.has(0):
            initial_edges = (
                drop_null_edges(edges)
                .distinct()
                .selectExpr(*_EDGE_KEY_COLUMNS, "true AS present")
            )
            self.table.upsert(
                initial_edges.selectExpr(
                    "*", "timestamp(NULL) AS changed_at", "bigint(NULL) AS change_id"
                ),
                0,
            )

    def merge(self, changes: DataFrame, batch: int) -> DataFrame:
        """Upsert changes as the given batch (numbered from 1) and return the applied changes, materialized.

        Any change overrides an initial edge, so only earlier changes in the affected buckets are read.
        Invalid changes are deduplicated and quarantined.
        """
        invalid = changes.filter(~is_valid_change())
        already_quarantined = self.quarantine.rows(before=batch, near=invalid)
        self.quarantine.append(
            invalid.distinct().join(already_quarantined, "change_id", "left_anti"),
            batch,
        )

        latest_changes = materialize(get_latest_changes(changes))
        stored_changes = self._edits.find(latest_changes, before=batch)
        stored_versions = stored_changes.selectExpr(
            *_EDGE_KEY_COLUMNS, "struct(changed_at, change_id) AS last_edit"
        )
        newer_changes = latest_changes.join(
            stored_versions, _EDGE_KEY_COLUMNS, "left"
        ).filter(
            "last_edit.change_id IS NULL OR struct(changed_at, change_id) > last_edit"
        )
        applied_changes = materialize(
            newer_changes.select(*self.table.columns), replacing=latest_changes
        )
        self.table.upsert(applied_changes, batch)
        return applied_changes

    def edges(self) -> DataFrame:
        """Return the current edges, each with its latest `change_id` (if any) and an `is_new` flag."""
        initial_edges = self.table.current(before=1).select(*_EDGE_KEY_COLUMNS)
        changes = self._edits.current().select(
            *_EDGE_KEY_COLUMNS, "present", "change_id"
        )
        retained_edges = (
            initial_edges.join(changes, _EDGE_KEY_COLUMNS, "left")
            .filter("coalesce(present, true)")
            .withColumn("is_new", F.lit(False))
        )
        additions = changes.filter("present")
        new_edges = additions.join(
            initial_edges.join(additions, _EDGE_KEY_COLUMNS, "left_semi"),
            _EDGE_KEY_COLUMNS,
            "left_anti",
        ).withColumn("is_new", F.lit(True))
        return retained_edges.unionByName(new_edges).drop("present")
