from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from catchment.functions.draws import uniform
from catchment.functions.geometry import XY, grid_cell_columns, distance, has_position
from catchment.functions.time import utc_day, utc_hour
from catchment.plans.local import create_local_df
from catchment.sources.adjacency import parse_adjacency
from catchment.sources.points import parse_points
from tests.support import create_points_df, collect_sorted_rows

# The malformed lines below are synthetic test data.
POINT_LINES = {
    "1.5,2.5": (1.5, 2.5, "ok"),
    '1.5,2.5,"extra': (1.5, 2.5, "ok"),
    " +.5 , -5.e1 ,": (0.5, -50.0, "ok"),
    "1e-999,0": (0.0, 0.0, "ok"),
    None: (None, None, "blank"),
    "   ": (None, None, "blank"),
    "\t": (None, None, "one_field"),
    "1.5": (None, None, "one_field"),
    **dict.fromkeys(
        [
            "a,b",
            "1,",
            ",1",
            "1,.",
            "1,2e",
            "1.2.3,4",
            "NaN,1",
            "1,1e999",
            "1f,2",
            "0x10,1",
            "1,2\t",
        ],
        (None, None, "bad_number"),
    ),
    "1,\N{FULLWIDTH DIGIT FOUR}": (None, None, "bad_number"),
    "1,2\N{LINE SEPARATOR}": (None, None, "bad_number"),
}

GRAPH_LINES = {
    "7": (7, [], "ok"),
    "7,,,": (7, [], "ok"),
    "0,8,0,8": (0, [8, 0, 8], "ok"),
    f"{'0' * 30}7,9223372036854775807": (7, [2**63 - 1], "ok"),
    "1" + ",2" * 100_000: (1, [2] * 100_000, "ok"),
    None: (None, None, "blank"),
    "": (None, None, "blank"),
    **dict.fromkeys(
        [",", ",7", "7,,8", "7,-1", "7, 8", "7,8.0", "7,9223372036854775808"],
        (None, None, "bad_id"),
    ),
}


@pytest.mark.parametrize(
    ("parse", "columns", "cases"),
    [
        (parse_points, XY, POINT_LINES),
        (parse_adjacency, ("vertex_id", "adjacent"), GRAPH_LINES),
    ],
)
def test_parsers_return_values_or_error_status(spark, parse, columns, cases):
    parsed_df = parse(
        create_local_df(spark, ([line] for line in cases), "raw_line string")
    )
    assert {
        line: tuple(fields)
        for line, *fields in parsed_df.select("raw_line", *columns, "status").collect()
    } == cases


def test_only_hypot_distance_avoids_overflow(spark):
    distances_df = create_points_df(spark, [(3, 4), (3e200, 4e200)]).select(
        *(distance(XY, (0, 0), m) for m in ("sqrt", "hypot"))
    )
    assert collect_sorted_rows(distances_df) == [
        (5.0, 5.0),
        (float("inf"), pytest.approx(5e200)),
    ]
    with pytest.raises(ValueError):
        distance(XY, XY, "manhattan")


def test_has_position_is_never_null(spark):
    rows = [(1.0, 2.0), (None, 2.0), (1.0, float("nan")), (float("-inf"), None)]
    result_df = create_local_df(spark, rows, "x double, y double").select(
        has_position()
    )
    assert [is_valid for (is_valid,) in result_df.collect()] == [
        True,
        False,
        False,
        False,
    ]


def test_grid_cell_indices_round_down(spark):
    assert collect_sorted_rows(
        create_points_df(spark, [(-0.1, 0.25), (0.24, -0.25)]).select(
            *grid_cell_columns(0.25)
        )
    ) == [(-1, 1), (0, -1)]


def test_utc_day_and_hour_ignore_session_time_zone(spark):
    timestamps = [
        [datetime(2025, 3, 3, 23, 59, 59, 999999, UTC)],
        [datetime(1969, 12, 31, 23, 30, tzinfo=UTC)],
    ]
    buckets_df = create_local_df(spark, timestamps, "at timestamp").select(
        utc_day("at"), utc_hour("at")
    )
    assert collect_sorted_rows(buckets_df) == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23)),
        (date(2025, 3, 3), datetime(2025, 3, 3, 23)),
    ]


def test_uniform_samples_cover_open_unit_interval(spark):
    samples_df = spark.range(20_000).select(uniform(3, "id").alias("draw"))
    minimum, mean, maximum = samples_df.agg(
        F.min("draw"), F.avg("draw"), F.max("draw")
    ).first()
    assert (
        0 < minimum < 0.001
        and 0.999 < maximum < 1
        and mean == pytest.approx(0.5, abs=0.01)
    )
