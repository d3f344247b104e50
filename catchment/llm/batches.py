"""Helpers for running NumPy code over text columns in Spark tasks, in memory-bounded batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are roughly 40x the size of the input text, so this bounds a Python worker's memory usage.
SLICE_BYTES = 2 << 20

Columns = Mapping[str, Sequence]


def slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding the last row, is less than `max_size`."""
    slice_ids = (np.cumsum(sizes) - sizes) // max_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def get_byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def to_bytes_list(values: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert a string or binary array to a list of bytes, replacing nulls with empty bytes."""
    return (
        values.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False).tolist()
    )


def to_string_array(texts: Sequence[bytes | None]) -> pa.StringArray:
    """Convert bytes to an Arrow string array. Like Spark, this does not validate UTF-8."""
    return pa.array(texts, pa.binary()).view(pa.string())


def counts_to_offsets(counts: Sequence[int]) -> np.ndarray:
    """Convert group sizes to start offsets, with the total size as the final offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_list_array(values: pa.Array, counts: Sequence[int]) -> pa.ListArray:
    """Group a flat array into lists whose lengths are given by `counts`."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the values between each pair of consecutive offsets into one binary row."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_rows(rows: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Unpack binary rows produced by `pack_rows` into one flat array."""
    return np.frombuffer(b"".join(to_bytes_list(rows)), dtype)


def ddl_to_arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named NumPy arrays, lists or Arrow arrays, cast to `schema`."""

    def to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def apply_text_udf(
    func: Callable[..., Columns], schema_ddl: str, *extra_cols: Column
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF and return a struct column matching `schema_ddl`.

    `func` receives a list of UTF-8 texts, followed by one Arrow array per extra column. The UDF is marked
    nondeterministic only to stop Spark from evaluating it twice when its result is used in a filter.
    """
    schema = ddl_to_arrow_schema(schema_ddl)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(get_byte_lengths(batch.field(0)), SLICE_BYTES):
                texts, *extra_arrays = batch[row_slice].flatten()
                yield to_record_batch(
                    func(to_bytes_list(texts), *extra_arrays), schema
                ).to_struct_array()

    udf_input = F.struct(F.col("text").cast("binary"), *extra_cols)
    return F.arrow_udf(evaluate, StructType.fromDDL(schema_ddl)).asNondeterministic()(
        udf_input
    )


class WorkerSingleton:
    """An object that is lazily built once per Python worker and reused across tasks.

    Everything `build` captures is broadcast, so its size must be bounded.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], object]):
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self):
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]
