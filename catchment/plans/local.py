"""Helpers for transferring small data between Spark and the driver without starting Python workers."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_FETCHED_ROWS = 4_000_000


def collect_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> list[Row]:
    """Collect the first `n` rows in the given sort order.

    Each task sends its own top rows to the driver, so the number of tasks is capped for large tables.
    """
    return (
        df.coalesce(1 + _MAX_FETCHED_ROWS // max(n, 100))
        .orderBy(*order_by)
        .limit(n)
        .collect()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows so that the optimizer knows its exact size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def literal_array(
    values: Iterable[float | None], element_type: str = "double"
) -> Column:
    """Build a numeric array literal, sending it to Spark in one call instead of one call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").try_cast(
        f"array<{element_type}>"
    )
