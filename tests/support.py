"""Test helpers and brute-force reference implementations of the core algorithms."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchment import Graph, settings
from catchment.plans.local import create_local_df
from catchment.queries import Query
from catchment.sources.tables import SCHEMAS

LARGE_DATA_CONF = {
    settings.BROADCAST_ROWS.key: 0,
    settings.HOT_KEY_ROWS.key: 20,
    settings.LOCAL_ROWS.key: 0,
    settings.BUCKET_ROWS.key: 200,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def create_session(spark: SparkSession, conf: Mapping[str, object]) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, str(value))
    return session


def create_points_df(
    spark: SparkSession, positions: Iterable[Sequence[float]]
) -> DataFrame:
    rows = ((point_id, float(x), float(y)) for point_id, (x, y) in enumerate(positions))
    return create_local_df(spark, rows, "point_id bigint, x double, y double")


def create_centroids_df(
    spark: SparkSession, positions: Iterable[Sequence[float]]
) -> DataFrame:
    return create_points_df(spark, positions).withColumnRenamed("point_id", "cid")


def create_vertices_df(spark: SparkSession, ids: Iterable[int | None]) -> DataFrame:
    return create_local_df(spark, ([vertex] for vertex in ids), "vertex_id bigint")


def create_graph(
    spark: SparkSession, vertices: Iterable[int], edges: Iterable[Sequence[int | None]]
) -> Graph:
    return Graph.from_tables(
        create_vertices_df(spark, vertices),
        create_local_df(spark, edges, "src bigint, dst bigint"),
    )


def timestamp_at_hour(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def write_text(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def with_file_basename(df: DataFrame) -> DataFrame:
    return df.withColumn("file_name", F.substring_index("file_name", "/", -1))


def read_output_lines(output_dir: Path | str) -> list[str]:
    return [
        line
        for part_file in sorted(Path(output_dir).glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, converting timestamps to naive UTC datetimes."""

    def normalize_value(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return sorted(
        (tuple(map(normalize_value, row)) for row in df.collect()), key=_sort_key
    )


def measure_shuffle_write(df: DataFrame, metric_name: str) -> int:
    """Execute the DataFrame and sum a metric over the exchanges in its own plan. AQE must be disabled."""

    def sum_metric(plan) -> int:
        metric = plan.metrics().get(metric_name)
        children = plan.children()
        children_total = sum(
            sum_metric(children.apply(i)) for i in range(children.size())
        )
        return children_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_metric(df._jdf.queryExecution().executedPlan())


def measure_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows read from files across all stages of its Spark jobs."""
    context, tag = spark.sparkContext, uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    scala_context = context._jsc.sc()
    tracker = context.statusTracker()
    scala_context.listenerBus().waitUntilEmpty()
    job_ids = scala_context.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        scala_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def _sort_key(row: Sequence) -> list:
    return [
        (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, allowing for floating-point summation error."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if both_floats
                else a == b
            ), f"{actual_row} != {expected_row}"


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir / table}.parquet'")
    return connection


@dataclass(frozen=True)
class DataFolder:
    """A directory of tables, queryable with both Spark and DuckDB. Its points form about `cloud_count` clusters."""

    spark: SparkSession
    path: Path
    cloud_count: int

    def run(self, query: Query) -> list[tuple]:
        return collect_sorted_rows(query(self.spark, str(self.path)))

    def rows(self, sql: str) -> list[tuple]:
        with connect_duckdb(self.path) as connection:
            return connection.execute(sql).fetchall()

    def array(self, sql: str) -> np.ndarray:
        return np.array(self.rows(sql))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pairwise_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return Euclidean distances indexed by [point, centre]. A row-wise `argmin` breaks ties by lowest index."""
    return np.sqrt(
        np.square(points[:, None, 0] - centres[:, 0])
        + np.square(points[:, None, 1] - centres[:, 1])
    )


def reference_kmeans(
    points: np.ndarray, centres: np.ndarray, iterations: int
) -> np.ndarray:
    for _ in range(iterations):
        labels = pairwise_distances(points, centres).argmin(axis=1)
        centres = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centres


def build_adjacency_sets(edges: Iterable[Sequence[int]]) -> dict[int, set[int]]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
    return neighbours


def compute_hop_distances(
    neighbours: Mapping[int, set[int]], root: int, max_depth: float
) -> dict[int, int]:
    hops, frontier, depth = {root: 0}, {root}, 0
    while frontier and depth < max_depth:
        depth += 1
        frontier = (
            set().union(*(neighbours.get(vertex, ()) for vertex in frontier))
            - hops.keys()
        )
        hops.update(dict.fromkeys(frontier, depth))
    return hops


def nearest_roots(
    edges: Iterable[Sequence[int]], roots: Iterable[int], max_depth: float = 8
) -> list[tuple[int, int, int]]:
    """Return (vertex, nearest root, depth) for every vertex reached, running a separate BFS from each root."""
    neighbours = build_adjacency_sets(edges)
    candidates_by_vertex = defaultdict(list)
    for root in roots:
        for vertex, depth in compute_hop_distances(neighbours, root, max_depth).items():
            candidates_by_vertex[vertex].append((depth, root))
    return sorted(
        (vertex, *reversed(min(candidates)))
        for vertex, candidates in candidates_by_vertex.items()
    )


def generate_blobs(
    centres: Sequence[Sequence[float]], size: int, spread: float = 0.3, seed: int = 0
) -> np.ndarray:
    """Generate `size` normally distributed points around each centre."""
    rng = np.random.default_rng(seed)
    return np.vstack([rng.normal(centre, spread, (size, 2)) for centre in centres])
