"""Snapshots saved after each step so that a run can be resumed."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from catchment import filesystem

_log = logging.getLogger(__name__)

STATE_SCHEMA = "vertex_id bigint, label bigint, depth int"
_RUN_MARKER = "_RUN"


@dataclass(frozen=True)
class StepSnapshots:
    """Per-step snapshots in numbered subdirectories, starting at `<prefix><first>`.

    A step is complete only if it has the same run marker as the first step. This excludes partially written steps
    and stale steps from a previous run that have not been overwritten yet.
    """

    spark: SparkSession
    folder: str
    prefix: str = "i"
    first: int = 0

    def path(self, step: int) -> str:
        return f"{self.folder}/{self.prefix}{step}"

    def mark_complete(self, step: int) -> None:
        """Mark a newly written step as complete. Marking the first step starts a new run."""
        marker = (
            filesystem.unique_name(_RUN_MARKER)
            if step == self.first
            else self._marker(self.first)
        )
        if marker is None:
            raise ValueError(f"step {self.first} must be saved first")
        filesystem.touch(self.spark, f"{self.path(step)}/{marker}")
        _log.info("saved %s", self.path(step))

    def last_complete(self) -> int | None:
        """Return the last complete step of the current run, or None if there is none."""
        marker = self._marker(self.first)
        if marker is None:
            return None
        step = self.first
        while self._marker(step + 1) == marker:
            step += 1
        return step

    def last_to_write(self, target_step: int) -> int:
        """Return the last step to write in order to reach `target_step` and overwrite any left by a longer run."""
        while filesystem.exists(self.spark, self.path(target_step + 1)):
            target_step += 1
        return target_step

    def _marker(self, step: int) -> str | None:
        if not filesystem.is_complete(self.spark, self.path(step)):
            return None
        return next(
            iter(filesystem.list_names(self.spark, self.path(step), _RUN_MARKER)), None
        )


class RoundSnapshots(StepSnapshots):
    """Stores the vertex state after graph partitioning round `r` as a Parquet table in the subdirectory `i<r>`."""

    def write(self, state_df: DataFrame, round_no: int) -> DataFrame:
        """Overwrite a round's snapshot and return a DataFrame backed by it. Writing round 0 starts a new run."""
        state_df.write.options(**filesystem.SUCCESS_MARKER_OPTIONS).parquet(
            self.path(round_no), mode="overwrite"
        )
        self.mark_complete(round_no)
        return self.read(round_no)

    def read(self, round_no: int) -> DataFrame:
        return self.spark.read.schema(STATE_SCHEMA).parquet(self.path(round_no))
