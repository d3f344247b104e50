"""Partition graphs from adjacency files, and persist the partition assignments of loaded graphs."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from catchment.functions.text import format_delimited_line, format_tuple_line
from catchment.jobs.options import BadLinePolicy, require_no_path_overlap
from catchment.operators.graph import labels
from catchment.operators.graph.labels import BREADTH_FIRST, MAX_LABEL, UNREACHED, Rule
from catchment.operators.graph.messages import frontier_condition
from catchment.operators.graph.model import Graph
from catchment.operators.graph.roots import first_line_roots
from catchment.plans.joins import colocated
from catchment.plans.ordering import with_rank, with_rank_in_group
from catchment.plans.scratch import materialize
from catchment.sources.adjacency import read_adjacency
from catchment.sources.batch_tables import UpsertTable
from catchment.sources.lines import write_lines
from catchment.sources.snapshots import STATE_SCHEMA, RoundSnapshots
from catchment.sources.tables import save_table


def run_breadth_first(
    spark: SparkSession,
    graph_path: str,
    intermediate_path: str,
    output_path: str,
    bad_lines: BadLinePolicy = BadLinePolicy(),
    rounds: int = BREADTH_FIRST.rounds,
    roots_per_file: int = BREADTH_FIRST.roots_per_file,
    splits: int = 1,
    split_bytes: int | None = None,
    resume: bool = False,
) -> DataFrame:
    """Assign each vertex to its nearest root and write `label<tab>size` lines in ascending label order.

    The roots are the vertices on the first lines of each file or file split. Every round is checkpointed
    under the intermediate path. Returns `label`, `size`, `out_pos`, `out_line`.
    """
    require_no_path_overlap(spark, output_path, graph_path, intermediate_path)
    require_no_path_overlap(spark, intermediate_path, graph_path)
    is_split = splits > 1 or split_bytes is not None
    lines = read_adjacency(
        spark, graph_path, bad_lines.table_path(output_path, "graph"), offsets=is_split
    )
    roots = first_line_roots(lines, roots_per_file, splits, split_bytes)
    state = run_checkpointed_rounds(
        Graph.from_lists(lines), roots, intermediate_path, rounds, resume
    )
    sizes = with_rank(labels.partition_sizes(state), ["label"], "out_pos").withColumn(
        "out_line", format_delimited_line("label", "size", separator="\t")
    )
    write_lines(sizes, "out_line", output_path, order=["out_pos"])
    return sizes


def run_checkpointed_rounds(
    graph: Graph,
    roots: DataFrame,
    checkpoint_path: str,
    rounds: int,
    resume: bool = False,
) -> DataFrame:
    """Run BFS rounds, checkpointing them to subfolders `i0`, `i1`, ..., and return the state after `rounds`.

    A fresh run overwrites these subfolders, including any extra ones left by an earlier, longer run, so that
    no stale state remains. With `resume`, it continues from the last completed round instead.
    """
    snapshots = RoundSnapshots(roots.sparkSession, checkpoint_path)
    last_completed = snapshots.last_complete() if resume else None
    final_round = snapshots.last_to_write(rounds)
    if last_completed is None:
        snapshots.write(labels.initial_labels(graph, roots), 0)
        last_completed = 0
    if last_completed < final_round:
        with colocated(graph.edges, "src") as edges:
            state, converged = snapshots.read(last_completed), False
            for round_no in range(last_completed + 1, final_round + 1):
                converged = (
                    converged or state.filter(frontier_condition(round_no)).isEmpty()
                )
                state = snapshots.write(
                    (
                        state
                        if converged
                        else labels.run_frontier_round(state, edges, round_no)
                    ),
                    round_no,
                )
    return snapshots.read(rounds)


def run_max_label(
    spark: SparkSession,
    graph_path: str,
    output_path: str,
    bad_lines: BadLinePolicy = BadLinePolicy(),
    rounds: int = MAX_LABEL.rounds,
    roots_per_file: int = MAX_LABEL.roots_per_file,
    splits: int = 1,
    split_bytes: int | None = None,
) -> DataFrame:
    """Run max-label propagation and write `(label,size)` lines. Returns `label`, `size`, `out_line`."""
    require_no_path_overlap(spark, output_path, graph_path)
    is_split = splits > 1 or split_bytes is not None
    lines = read_adjacency(
        spark, graph_path, bad_lines.table_path(output_path, "graph"), offsets=is_split
    )
    rule = replace(MAX_LABEL, rounds=rounds, roots_per_file=roots_per_file)
    reached = run_bfs_from_first_lines(lines, rule, splits, split_bytes)
    # Ids without their own adjacency line have no out-edges, so it is safe to filter them out after propagation.
    state = Graph.from_lists(lines).vertices.join(reached, "vertex_id", "left")
    sizes = materialize(
        labels.partition_sizes(state).withColumn(
            "out_line", format_tuple_line("label", "size")
        )
    )
    write_lines(sizes, "out_line", output_path)
    return sizes


def run_bfs_from_first_lines(
    lines: DataFrame, rule: Rule, splits: int = 1, split_bytes: int | None = None
) -> DataFrame:
    """Return the materialized state of all ids reached from each file's first-line roots, including undeclared ids."""
    seeds = labels.root_labels(
        first_line_roots(lines, rule.roots_per_file, splits, split_bytes)
    )
    return labels.propagate_labels(
        seeds, Graph.from_lists(lines).edges, rule.rounds, rule.tie_break
    )


def export_by_partition(graph: Graph, state: DataFrame, path: str) -> DataFrame:
    """Overwrite the path with a table partitioned by `label`, and return the saved table.

    Every declared vertex or edge endpoint gets a `label`, a dense `local_id` within that label, and `adjacent`.
    """
    ids = materialize(graph.all_ids().select("vertex_id"))
    labelled = (
        ids.join(state, "vertex_id", "left")
        .select("vertex_id", "label")
        .fillna(UNREACHED, "label")
    )
    ranked = with_rank_in_group(labelled, "label", ["vertex_id"], "local_id")
    return save_table(
        ranked.join(Graph(ids, graph.edges).adjacency(), "vertex_id"),
        path,
        partition_by=["label"],
    )


class StoredAssignment(UpsertTable):
    """A vertex state table maintained incrementally by upserting only the changed vertices."""

    def __init__(self, spark: SparkSession, path: str, partition: Column | None = None):
        super().__init__(spark, path, STATE_SCHEMA, ["vertex_id"], partition)

    def update_to(self, state: DataFrame, batch: int) -> DataFrame:
        """Upsert the vertices that differ in the new state, and return them with their old and new values."""
        old_state, new_state = (
            df.selectExpr(
                "vertex_id", f"label AS {prefix}_label", f"depth AS {prefix}_depth"
            )
            for prefix, df in (("old", self.current(before=batch)), ("new", state))
        )
        changes = materialize(
            old_state.join(new_state, "vertex_id", "full").filter(
                "NOT (old_label <=> new_label AND old_depth <=> new_depth)"
            )
        )
        self.upsert(
            changes.selectExpr("vertex_id", "new_label AS label", "new_depth AS depth"),
            batch,
        )
        return changes
