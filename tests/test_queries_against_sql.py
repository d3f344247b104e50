"""Check that each query with an exact result matches its DuckDB reference SQL on normal, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from catchment.queries import catalogue
from catchment.sources.tables import TableCatalog
from tests.awkward_tables import write_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    create_session,
)

QUERIES = catalogue()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module", params=["ordinary", "hostile", "empty"])
def outcomes(request, spark, data_dir, tmp_path_factory):
    """Yield the input directory and a future per selected query. Small jobs mostly wait, so they run concurrently."""
    if request.param == "ordinary":
        input_dir = data_dir / "sf0.001"
    else:
        input_dir = write_tables(
            tmp_path_factory.mktemp(request.param), empty=request.param == "empty"
        )
    if request.param == "hostile":
        spark = create_session(
            spark, LARGE_DATA_CONF | {"spark.sql.files.maxPartitionBytes": 8192}
        )

    def run_query(name: str) -> tuple[list[str], list[tuple]]:
        result_df = QUERIES[name](spark, str(input_dir))
        return result_df.columns, collect_sorted_rows(result_df)

    cases = (
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    )
    selected_names = [
        case["name"] for case in cases if case["outcomes"] == request.param
    ]
    with ThreadPoolExecutor(6) as pool:
        yield input_dir, {name: pool.submit(run_query, name) for name in selected_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(outcomes, name):
    input_dir, futures = outcomes
    columns, rows = futures[name].result()
    with connect_duckdb(input_dir) as connection:
        expected = connection.execute(STATEMENTS[name])
        assert columns == [column[0] for column in expected.description]
        assert_same_rows(rows, expected.fetchall())


def test_queries_without_reference_sql_accept_empty_tables(spark, tmp_path):
    input_dir = str(write_tables(tmp_path, empty=True))
    names = sorted(QUERIES.keys() - STATEMENTS.keys())
    with ThreadPoolExecutor(6) as pool:
        results = dict(
            zip(
                names,
                pool.map(
                    lambda name: collect_sorted_rows(QUERIES[name](spark, input_dir)),
                    names,
                ),
            )
        )
    assert results.pop("approx_hop_plot") == [(hops, 0) for hops in range(9)]
    initial_centroids = collect_sorted_rows(
        TableCatalog(spark, input_dir).centroids("grid")
    )
    assert results.pop("kmeans_minibatch") == [
        (*centroid, 0) for centroid in initial_centroids
    ]
    assert results == dict.fromkeys(results, [])
