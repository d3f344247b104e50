"""Metrics for edges within and between partitions. Unlabelled ids are treated as partition -1."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.operators.graph.labels import UNREACHED, partition_sizes
from catchment.operators.graph.model import Graph
from catchment.plans.joins import can_broadcast, lookup_join_many


def with_endpoint_labels(
    edges: DataFrame, state: DataFrame, label_cols: Sequence[str] = ("label",)
) -> DataFrame:
    """Add `src_label` and `dst_label` from a materialized state, or one such pair for each of `label_cols`."""
    output_cols = {
        endpoint: [f"{endpoint}_{name}" for name in label_cols]
        for endpoint in ("src", "dst")
    }
    lookups = {
        endpoint: state.select("vertex_id", *label_cols).toDF(
            endpoint, *output_cols[endpoint]
        )
        for endpoint in output_cols
    }
    return lookup_join_many(edges, lookups, "left", can_broadcast(state)).fillna(
        UNREACHED, output_cols["src"] + output_cols["dst"]
    )


def quotient_graph(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Contract each partition to one vertex, counting `edges` and distinct `senders` per `src_label` and `dst_label`."""
    return (
        with_endpoint_labels(edges, state)
        .groupBy("src_label", "dst_label")
        .agg(F.count("*").alias("edges"), F.count_distinct("src").alias("senders"))
    )


def halo_vertices(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Return each external `vertex_id` that a `label` links to, with its `home_label` and distinct `senders` count."""
    return (
        with_endpoint_labels(edges, state)
        .filter("src_label <> dst_label")
        .selectExpr(
            "src_label AS label", "dst AS vertex_id", "dst_label AS home_label", "src"
        )
        .groupBy("label", "vertex_id", "home_label")
        .agg(F.count_distinct("src").alias("senders"))
    )


def edge_cut(graph: Graph, state: DataFrame) -> DataFrame:
    """Compute edge-cut metrics per `label`.

    Returns the `declared` vertex count, the `inside`, `leaving` and `entering` edge counts, `cut_share` and `modularity`.
    """
    count_cols = ("declared", "inside", "leaving", "entering")
    pair_counts = (
        with_endpoint_labels(graph.edges, state)
        .groupBy("src_label", "dst_label")
        .agg(
            F.expr("count_if(src_label = dst_label) AS kept"),
            F.expr("count_if(src_label <> dst_label) AS cut"),
        )
    )
    endpoint_counts = pair_counts.selectExpr(
        f"stack(2, src_label, 0L, kept, cut, 0L, dst_label, 0L, 0L, 0L, cut) AS (label, {', '.join(count_cols)})"
    )
    sizes = partition_sizes(graph.vertices.join(state, "vertex_id", "left")).selectExpr(
        "label", "size AS declared", *(f"0L AS {name}" for name in count_cols[1:])
    )
    totals = (
        endpoint_counts.unionByName(sizes)
        .groupBy("label")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    total_edges = f"{graph.edges.count()}D"
    expected_fraction = f"try_divide(double(inside + leaving) * (inside + entering), {total_edges} * {total_edges})"
    return totals.selectExpr(
        "*",
        "try_divide(leaving, inside + leaving) AS cut_share",
        f"try_divide(inside, {total_edges}) - {expected_fraction} AS modularity",
    )
