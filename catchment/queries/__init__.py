"""Predefined queries over a folder of Parquet tables.

Each query takes a SparkSession and the folder path, `sf_dir`, and returns a DataFrame. Any data a query writes
goes to a new subfolder of the session's `spark.checkpoint.dir`. Each module has a matching `_sql` module with
equivalent DuckDB SQL, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from catchment.queries import files, graphs, streams, training

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (files, training, graphs, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
