"""Root selection strategies for graph partitioning. Each returns distinct values of `vertex_id`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.draws import random_sort_key
from catchment.operators.graph.model import Graph
from catchment.plans.ordering import top_n_per_group


def first_line_roots(
    lines: DataFrame, count: int, splits: int = 1, split_bytes: int | None = None
) -> DataFrame:
    """Select the vertices on the first `count` lines of each file split, using `file_name` and `line_no`.

    Each file is divided by `byte_offset` into a number of equal `splits` or into splits of `split_bytes`. A line that
    starts exactly on a boundary belongs to the earlier split. The roots therefore depend only on the data, not on how
    Spark partitions the file.
    """
    if splits < 1 or split_bytes is not None and (split_bytes < 1 or splits > 1):
        raise ValueError(
            "give either a positive number of splits or a positive split size"
        )
    if split_bytes is not None:
        split_expr = f"greatest(byte_offset - 1, 0) DIV {split_bytes}"
    else:
        split_expr = (
            "0"
            if splits == 1
            else f"greatest(byte_offset::decimal(19) * {splits} - 1, 0) DIV file_bytes"
        )
    lines_with_split = lines.selectExpr(
        "file_name", f"{split_expr} AS split", "line_no", "vertex_id"
    )
    return (
        top_n_per_group(
            lines_with_split, ["file_name", "split"], ["line_no"], count, "place"
        )
        .select("vertex_id")
        .distinct()
    )


def random_roots(graph: Graph, count: int, seed: int = 0) -> DataFrame:
    """Sample declared vertices uniformly. The result is deterministic for a given seed."""
    return graph.vertices.orderBy(
        random_sort_key(seed, "vertex_id"), "vertex_id"
    ).limit(count)


def top_degree_roots(graph: Graph, count: int) -> DataFrame:
    """Return the declared vertices with the highest out-degree, along with that `degree`.

    Self-loops and duplicate edges are ignored. Ties are broken by smallest id.
    """
    distinct_edges = graph.without_loops().edges.distinct()
    degrees = distinct_edges.groupBy(F.col("src").alias("vertex_id")).agg(
        F.count("*").alias("degree")
    )
    candidates = graph.vertices.join(degrees, "vertex_id", "left").fillna(0, "degree")
    return candidates.orderBy(F.desc("degree"), "vertex_id").limit(count)
