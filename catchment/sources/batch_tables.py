"""Parquet tables written incrementally in numbered batches.

Each batch has its own `batch=<number>` directory and becomes visible only once complete. Writes are idempotent:
rewriting a batch overwrites it, so a restarted job can replay its last batch without data loss or duplicates.
"""

from collections.abc import Iterator, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from catchment import filesystem, settings
from catchment.plans.local import create_local_df
from catchment.plans.scratch import materialize

_BATCH_PREFIX = "batch="
# Check up to this many partition directories individually. Above it, Spark lists them all in parallel and prunes.
_MAX_PROBED_PARTITIONS = 32


class BatchTable:
    """A table of appended batches. Pass `before` to read its state prior to a given batch.

    If `partition` (an integer column expression) is set, each batch is partitioned on disk by its value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = StructType.fromDDL(schema).names
        self._partition = None if partition is None else F.coalesce(partition, F.lit(0))
        self._schema = f"{schema}, batch bigint" + (
            "" if partition is None else ", part bigint"
        )

    def write(self, df: DataFrame, batch: int) -> DataFrame:
        """Write `df` as the given batch and return a DataFrame backed by the written files."""
        df = df.select(*self.columns)
        if self._partition is None:
            writer = df.write
        else:
            writer = (
                df.withColumn("part", self._partition)
                .hint("rebalance", "part")
                .write.partitionBy("part")
            )
        options = filesystem.SUCCESS_MARKER_OPTIONS | {
            "partitionOverwriteMode": "static"
        }
        writer.options(**options).parquet(self._folder(batch), mode="overwrite")
        return self._read([batch]).drop("batch")

    def has(self, batch: int) -> bool:
        """Return whether the batch has been completely written."""
        return filesystem.is_complete(self.spark, self._folder(batch))

    def last_batch(self, before: int | None = None) -> int | None:
        """Return the ID of the latest complete batch, or None if there is none."""
        if before is not None and self.has(before - 1):
            return before - 1
        return next(self._newest_first(before), None)

    def last(self, before: int | None = None) -> DataFrame:
        """Read the latest complete batch. Intended for tables where each batch is a full snapshot."""
        batch = self.last_batch(before)
        return self._read([] if batch is None else [batch]).drop("batch")

    def history(self, before: int | None = None) -> DataFrame:
        """Read all complete batches, including the `batch` column."""
        return self._read(list(self._newest_first(before)))

    def rows(self, before: int | None = None) -> DataFrame:
        """Read all complete batches, without the `batch` column."""
        return self.history(before).drop("batch")

    def _newest_first(self, before: int | None) -> Iterator[int]:
        dir_names = filesystem.list_names(self.spark, self.path, _BATCH_PREFIX)
        batch_ids = sorted(
            (int(name.removeprefix(_BATCH_PREFIX)) for name in dir_names), reverse=True
        )
        return (
            batch
            for batch in batch_ids
            if (before is None or batch < before) and self.has(batch)
        )

    def _read(
        self, batch_ids: Sequence[int], partitions: Sequence[int] | None = None
    ) -> DataFrame:
        paths = list(map(self._folder, batch_ids))
        if partitions is not None and len(partitions) <= _MAX_PROBED_PARTITIONS:
            partition_paths = (
                f"{path}/part={partition}" for path in paths for partition in partitions
            )
            paths = [
                path for path in partition_paths if filesystem.exists(self.spark, path)
            ]
        if not paths:
            return create_local_df(self.spark, [], self._schema).drop("part")
        df = (
            self.spark.read.schema(self._schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return (
            df
            if partitions is None
            else df.filter(f"part IN ({', '.join(map(str, partitions))})")
        ).drop("part")

    def _folder(self, batch: int) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch}"


class CompactingTable(BatchTable):
    """A batch table that compacts on append, for state that a stream reads in every micro-batch.

    Every second batch merges in the previous one, every fourth the previous three, and so on; batch 0 is left as is.
    After n batches, reads open at most log2(n) + 2 directories, and the same bound applies to rewrites per row.
    Passing `near` prunes a read to the partitions that those rows map to.
    """

    def append(self, df: DataFrame, batch: int) -> None:
        """Append `df` as the given batch. Batch IDs start at 0."""
        batches_to_compact = [
            batch_id
            for batch_id in self._live_batches(batch)
            if batch_id > batch & (batch - 1)
        ]
        new_df = df.select(*self.columns, F.lit(batch).alias("batch"))
        self.write(
            (
                self._merge(self._read(batches_to_compact).unionByName(new_df))
                if batches_to_compact
                else new_df
            ),
            batch,
        )

    def rows(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        return self._read(self._live_batches(before), self._parts_of(near)).drop(
            "batch"
        )

    def _merge(self, versions_df: DataFrame) -> DataFrame:
        return versions_df

    def _live_batches(self, before: int | None) -> list[int]:
        """Return the IDs of batches not yet compacted into a later batch, newest first."""
        batch_ids = []
        while (before is None or before > 1) and (batch := self.last_batch(before)):
            batch_ids.append(batch)
            before = (batch & (batch - 1)) + 1
        return [*batch_ids, 0] if before != 0 and self.has(0) else batch_ids

    def _parts_of(self, df: DataFrame | None) -> list[int] | None:
        if df is None or self._partition is None:
            return None
        return [
            partition
            for (partition,) in df.select(self._partition).distinct().collect()
        ]


class UpsertTable(CompactingTable):
    """A table with one current row per key. Keys must be non-null, and `partition` must depend only on the keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: Column | None = None,
    ):
        super().__init__(spark, path, schema, partition)
        self.keys = list(keys)
        self._values = [name for name in self.columns if name not in self.keys]

    def upsert(self, updates_df: DataFrame, batch: int) -> None:
        """Insert or replace rows by key. Keys must be unique within `updates_df`."""
        self.append(updates_df, batch)

    def add(self, increments: DataFrame, batch: int) -> None:
        """Upsert running totals by adding `increments` to the stored values for the same keys."""
        increments = materialize(increments.select(*self.columns))
        sum_exprs = (F.sum(name).alias(name) for name in self._values)
        self.upsert(
            self.find(increments, batch)
            .unionByName(increments)
            .groupBy(*self.keys)
            .agg(*sum_exprs),
            batch,
        )

    def find(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Look up the current rows for a materialized set of keys. Small sets are broadcast to avoid a table shuffle."""
        versions_df = self._read(self._live_batches(before), self._parts_of(keys_df))
        return self._merge(versions_df.join(keys_df, self.keys, "left_semi")).select(
            *self.columns
        )

    def current(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key."""
        batch_ids = self._live_batches(before)
        partitions = self._parts_of(near)
        base_df = self._read(batch_ids[-1:], partitions).drop("batch")
        delta_batches = batch_ids[:-1]
        if not delta_batches:
            return base_df
        updates_df = self._read(delta_batches, partitions)
        updates_df = (
            self._merge(updates_df) if len(delta_batches) > 1 else updates_df
        ).select(*self.columns)
        return (
            base_df.join(updates_df, self.keys, "left_anti")
            .select(*self.columns)
            .unionByName(updates_df)
        )

    def _merge(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.groupBy(*self.keys).agg(
            *(F.max_by(name, "batch").alias(name) for name in self._values)
        )


class UpsertDeltaReader(UpsertTable):
    """Reads only the rows upserted after the initial load. The files of batch 0 are never opened."""

    def _live_batches(self, before: int | None) -> list[int]:
        return [batch for batch in super()._live_batches(before) if batch > 0]


class HashBuckets:
    """Hash partitioning sized from a job's initial table. The bucket count is persisted, so it never changes."""

    def __init__(self, path: str, start: DataFrame):
        table = BatchTable(start.sparkSession, path, "buckets bigint")
        if not table.has(0):
            num_buckets = ceil(start.count() / settings.BUCKET_ROWS.of(table.spark))
            table.write(
                create_local_df(table.spark, [(num_buckets,)], "buckets bigint"), 0
            )
        self._count = table.last().first().buckets

    def by(self, *columns: str) -> Column | None:
        """Return the `partition` expression for a table, or None if a single bucket is enough."""
        key_cols = (F.col(name).cast("bigint") for name in columns)
        return F.pmod(F.xxhash64(*key_cols), self._count) if self._count > 1 else None
