"""Base class for streaming jobs."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from catchment.plans.scratch import temporary_tables

_log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one directory.

    Micro-batches are numbered from 1; batch 0 is reserved for the initial state. After a failure, Spark replays
    the last micro-batch with the same ID, so `apply` must be idempotent: it may read only the output of earlier
    batches and write only under its own batch ID.

    State is stored in the job's tables rather than on the executors, so no watermark is needed and late data is
    processed correctly regardless of the delay.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply any filters and projections to the input stream. Spark pushes them down to the file scan."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start or restart the streaming query. Keyword arguments are passed to `DataStreamWriter.trigger`."""
        writer = self.prepare(stream_df).writeStream.foreachBatch(self._run_batch)
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            self.apply(batch_df, batch_id + 1)
        _log.info("applied batch %d to %s", batch_id + 1, self.folder)
