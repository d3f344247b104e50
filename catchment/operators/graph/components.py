"""Weakly connected components.

In each phase, every vertex picks as its leader the vertex with the lowest random priority within a few hops, and
each resulting group is contracted to one vertex. The graph shrinks by a constant factor regardless of its
diameter, so the number of phases is logarithmic. Once it fits the `localRows` limit, it is finished on the driver.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment import settings
from catchment.functions.draws import random_sort_key
from catchment.operators.graph.cuts import with_endpoint_labels
from catchment.operators.graph.messages import run_rounds, union_with_messages
from catchment.operators.graph.model import Graph, symmetrize_edges
from catchment.plans.joins import ColocatedTable, colocated, lookup_join
from catchment.plans.local import create_local_df
from catchment.plans.scratch import materialize

_HOPS_PER_PHASE = 4


def connected_components(edges: DataFrame, local_edges: int | None = None) -> DataFrame:
    """Return `vertex_id` and `component` (the smallest id in its component) for every edge endpoint.

    `local_edges` overrides the session's limit on edges collected to the driver. With 0, none are collected.
    """
    if local_edges is None:
        local_edges = settings.LOCAL_ROWS.of(edges.sparkSession)
    phases, edge_count = [], None
    while edge_count is None or edge_count > local_edges:
        phases.append(_propagate_leader_labels(edges, seed=len(phases)))
        edges = materialize(
            with_endpoint_labels(edges, phases[-1])
            .filter("src_label <> dst_label")
            .selectExpr(
                "least(src_label, dst_label) AS src",
                "greatest(src_label, dst_label) AS dst",
            )
            .distinct()
        )
        edge_count = edges.count()

    components = _find_components_locally(edges)
    for phase_labels in reversed(phases):
        merged = lookup_join(
            phase_labels, components.toDF("label", "merged"), "label", "left"
        )
        components = materialize(
            merged.selectExpr("vertex_id", "coalesce(merged, label) AS label"),
            replacing=phase_labels,
        )
    component_ids = materialize(
        components.groupBy("label").agg(F.min("vertex_id").alias("component"))
    )
    return lookup_join(components, component_ids, "label").select(
        "vertex_id", "component"
    )


def _propagate_leader_labels(edges: DataFrame, seed: int) -> DataFrame:
    leader = F.min_by("label", random_sort_key(seed, "label")).alias("label")

    def update_leaders(
        state: DataFrame, edges_by_src: ColocatedTable, _: int
    ) -> DataFrame:
        return (
            union_with_messages(state, edges_by_src, "true", label=("label", "label"))
            .groupBy("vertex_id")
            .agg(leader)
        )

    with colocated(symmetrize_edges(edges), "src") as edges_by_src:
        candidates = edges_by_src.rows.selectExpr(
            "src AS vertex_id", "explode(array(src, dst)) AS label"
        )
        return run_rounds(
            candidates.groupBy("vertex_id").agg(leader),
            edges_by_src,
            update_leaders,
            _HOPS_PER_PHASE,
            first_round=2,
        )


def _find_components_locally(edges: DataFrame) -> DataFrame:
    parent: dict[int, int] = {}

    def find(vertex: int) -> int:
        while parent.setdefault(vertex, vertex) != vertex:
            parent[vertex] = parent[parent[vertex]]
            vertex = parent[vertex]
        return vertex

    for src, dst in edges.collect():
        parent[find(src)] = find(dst)
    rows = [(vertex, find(vertex)) for vertex in parent]
    return create_local_df(edges.sparkSession, rows, "vertex_id bigint, label bigint")


def root_coverage(graph: Graph, roots: DataFrame) -> DataFrame:
    """Count the ids (`size`), `declared` vertices, `edges` and `roots` in each `component`.

    A component without a root is never labelled, regardless of the number of rounds.
    """
    vertex_tables = [
        connected_components(graph.edges),
        graph.edges.groupBy(F.col("src").alias("vertex_id")).agg(
            F.count("*").alias("edges")
        ),
        graph.vertices.withColumn("declared", F.lit(1)),
        graph.declared(roots).withColumn("roots", F.lit(1)),
    ]
    count_cols = ("declared", "edges", "roots")
    vertex_stats = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), vertex_tables)
        .groupBy("vertex_id")
        .agg(
            F.max("component").alias("component"),
            *(F.expr(f"coalesce(max({name}), 0) AS {name}") for name in count_cols),
        )
    )
    return vertex_stats.groupBy(
        F.coalesce("component", "vertex_id").alias("component")
    ).agg(F.count("*").alias("size"), *(F.sum(name).alias(name) for name in count_cols))


def label_unreached(graph: Graph, reached: DataFrame) -> DataFrame:
    """Assign every declared vertex a `label`: its root or, if unreached (`leftover`), the smallest id in its component.

    Components are computed on the subgraph induced by the unreached vertices.
    """
    unreached = Graph(
        graph.vertices.join(reached, "vertex_id", "left_anti"), graph.edges
    ).among_declared()
    components = connected_components(unreached.edges)
    return (
        graph.vertices.join(reached, "vertex_id", "left")
        .join(components, "vertex_id", "left")
        .selectExpr(
            "vertex_id",
            "coalesce(label, component, vertex_id) AS label",
            "label IS NULL AS leftover",
        )
    )
