"""DataFrame helpers that handle null or duplicate ids and arbitrary column names."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from catchment.functions.draws import uniform
from catchment.plans.local import collect_top_n

KEY_TYPE = "struct<no_id: boolean, id: bigint, content: bigint>"


def row_key(id_col: str = "doc_id", content_col: str = "text") -> Column:
    """Build a non-null join key shared only by rows with the same id and content.

    Keys sort by id, nulls last, then by content hash.
    """
    return F.struct(
        F.isnull(id_col).alias("no_id"),
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(0)).alias("id"),
        F.xxhash64(content_col).alias("content"),
    )


def unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name."""
    temp_col = unused_column_name(df, "record")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_derived_fields(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive: Callable[[Column], Column],
) -> DataFrame:
    """Left join `lookup_df` and add the fields that `derive` computes from each row's match.

    `lookup_df` must have at most one row per `key`. `derive` receives that row as a struct, or null if unmatched.
    """
    key_col = unused_column_name(df, "key")
    lookup_col = unused_column_name(df, "finding")
    packed_df = lookup_df.select(
        F.col("key").alias(key_col),
        F.struct(*lookup_df.drop("key").columns).alias(lookup_col),
    )
    joined_df = df.withColumn(key_col, join_key).join(packed_df, key_col, "left")
    return with_struct_fields(joined_df, derive(F.col(lookup_col))).drop(
        key_col, lookup_col
    )


def collect_sample(df: DataFrame, max_rows: int, seed: int) -> list[Row]:
    """Collect up to `max_rows` random rows, deterministic for a given seed. Few extra rows are sent to the driver."""
    random_value = uniform(seed, *df.columns)
    return collect_top_n(
        df.filter(random_value * df.count() < 1.1 * max_rows + 100),
        [random_value],
        max_rows,
    )
