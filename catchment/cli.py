"""Command-line interface: `python -m catchment <job> <paths>`."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from catchment import queries
from catchment.errors import BadLineError, CatchmentError
from catchment.jobs import comparison, kmeans, loading, partitioning
from catchment.jobs.options import BadLinePolicy
from catchment.operators.graph.labels import BREADTH_FIRST, MAX_LABEL
from catchment.plans.scratch import materialize, temporary_tables
from catchment.session import session_builder
from catchment.sources.adjacency import parse_adjacency
from catchment.sources.lines import read_lines
from catchment.sources.points import parse_points
from catchment.sources.tables import save_table

Job = Callable[..., DataFrame]

_PARSERS = {"points": parse_points, "centroids": parse_points, "graph": parse_adjacency}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show the first rows of its result, and return the exit status."""
    options = vars(_build_arg_parser().parse_args(argv))
    run_job = options.pop("run")
    if "strict" in options:
        options["bad_lines"] = BadLinePolicy(
            options.pop("strict"), options.pop("quarantine")
        )
    spark = session_builder().getOrCreate()
    try:
        with temporary_tables():
            run_job(
                spark,
                **{name: value for name, value in options.items() if value is not None},
            ).show(truncate=60)
    except (CatchmentError, AnalysisException) as error:
        print(f"catchment: {error}", file=sys.stderr)
        return 1
    return 0


def _build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="catchment", description="Cluster points and partition graphs with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, run_job: Job, summary: str, *path_args: str
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(name, help=summary, description=summary)
        job_parser.set_defaults(run=run_job)
        for path_arg in path_args:
            job_parser.add_argument(f"{path_arg}_path", metavar=path_arg)
        return job_parser

    def add_file_job(
        name: str, run_job: Job, summary: str, *path_args: str
    ) -> argparse.ArgumentParser:
        job_parser = add_job(name, run_job, summary, *path_args, "output")
        job_parser.add_argument(
            "--strict",
            action="store_true",
            help="fail on a bad line instead of quarantining it",
        )
        job_parser.add_argument(
            "--quarantine", help="folder for bad lines (default: <output>.quarantine)"
        )
        return job_parser

    inputs = ("points", "centroids")
    add_file_job("kmeans-step", kmeans.run_step, "one k-means step", *inputs)
    add_file_job(
        "kmeans-partial-sums",
        kmeans.run_partial_sums,
        "one step by way of stored per-file sums",
        *inputs,
    )
    kmeans_parser = add_file_job(
        "kmeans", kmeans.run_steps, "several k-means steps", *inputs
    )
    kmeans_parser.add_argument("--steps", type=int, help="default: 5")
    chain_parser = add_file_job(
        "kmeans-chain",
        kmeans.run_chain,
        "resumable one-step runs, chained through files",
        *inputs,
    )
    chain_parser.add_argument("--runs", type=int, help="default: 3")
    chain_parser.add_argument(
        "--resume", action="store_true", help="continue after the last complete run"
    )
    compare_parser = add_file_job(
        "compare-centroids",
        comparison.compare_centroid_files,
        "pair up two centroid files",
        "result",
        "expected",
    )
    compare_parser.add_argument(
        "--tolerance",
        type=float,
        help="the distance that still counts as similar (default: 0.01)",
    )

    bfs_parser = add_file_job(
        "bfs-partition",
        partitioning.run_breadth_first,
        "partition a graph by nearest root",
        "graph",
        "intermediate",
    )
    bfs_parser.add_argument(
        "--resume", action="store_true", help="continue from the last saved round"
    )
    max_label_parser = add_file_job(
        "max-label-partition",
        partitioning.run_max_label,
        "partition by largest label",
        "graph",
    )
    for job_parser, rule in (
        (bfs_parser, BREADTH_FIRST),
        (max_label_parser, MAX_LABEL),
    ):
        job_parser.add_argument("--rounds", type=int, help=f"default: {rule.rounds}")
        job_parser.add_argument(
            "--roots-per-file", type=int, help=f"default: {rule.roots_per_file}"
        )
        split_group = job_parser.add_mutually_exclusive_group()
        split_group.add_argument(
            "--splits",
            type=int,
            help="take roots from each of so many equal splits of a file",
        )
        split_group.add_argument(
            "--split-bytes", type=int, help="take roots from every split of this size"
        )

    add_job(
        "load-points",
        _load_points,
        "add point files to a typed table and a quarantine",
        "points",
        "store",
    )
    validate_parser = add_job(
        "validate",
        _validate,
        "check whether a strict job would accept some files",
        "input",
    )
    validate_parser.add_argument("--kind", choices=sorted(_PARSERS), required=True)
    query_parser = add_job(
        "query",
        _run_query,
        "run a ready-made query over a folder of Parquet tables",
        "tables",
        "output",
    )
    query_parser.add_argument(
        "--name", choices=sorted(queries.catalogue()), required=True, metavar="NAME"
    )
    return parser


def _load_points(spark: SparkSession, points_path: str, store_path: str) -> DataFrame:
    parsed = read_lines(spark, points_path, parse_points)
    loading.PointStore(spark, store_path).load(parsed)
    return loading.validate({"points": parsed})


def _validate(spark: SparkSession, input_path: str, kind: str) -> DataFrame:
    report = materialize(
        loading.validate({kind: read_lines(spark, input_path, _PARSERS[kind])})
    )
    rejected = report.filter("NOT accepted")
    if not rejected.isEmpty():
        rejected.orderBy("file_name").show(truncate=60)
        raise BadLineError(
            f"{rejected.count()} of {report.count()} files have bad lines"
        )
    return report


def _run_query(
    spark: SparkSession, tables_path: str, output_path: str, name: str
) -> DataFrame:
    return save_table(queries.catalogue()[name](spark, tables_path), output_path)
