"""Materialized intermediate results that survive executor loss.

Lineage is truncated by writing Parquet under the session's `spark.checkpoint.dir`. Unlike a checkpoint, the
resulting table is compressed, supports column pruning and gives the optimizer accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from catchment.errors import SharedFolderError
from catchment.filesystem import ManagedFolder, unique_name

_folder_by_df: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()
_scope_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "block_folders", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. The checkpoint directory may be unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise SharedFolderError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="catchment-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/catchment"


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder for persistent output."""
    return f"{get_shared_root(spark)}/{unique_name(purpose)}"


def materialize(
    rows: DataFrame, replacing: DataFrame | None = None, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage.

    The table is kept until the enclosing `temporary_tables` block or the application ends. Iterative callers
    pass their previous state as `replacing`; if this function created it, its files are deleted. `compression`
    overrides the session's Parquet codec.
    """
    spark = rows.sparkSession
    folder = ManagedFolder(spark, get_shared_root(spark))
    if (scope_folders := _scope_folders.get()) is not None:
        scope_folders.append(folder)
    rows.write.parquet(folder.path, compression=compression)
    folder.remove_at_exit()
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _folder_by_df[materialized_df] = folder
    if replacing is not None and replacing in _folder_by_df:
        _folder_by_df.pop(replacing).remove()
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Materialize a DataFrame and collect aggregate metrics during the write, without an extra scan."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, Row(**observation.get)


def materialize_coalesced(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame, coalescing single-file output to one partition to avoid downstream shuffles."""
    materialized_df = materialize(rows)
    return (
        materialized_df.coalesce(1)
        if len(materialized_df.inputFiles()) <= 1
        else materialized_df
    )


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. Long-running applications need this cleanup."""
    folders: list[ManagedFolder] = []
    token = _scope_folders.set(folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on local disk for reuse in the block. An existing cache is left unchanged."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
