import numpy as np
import pytest
from pyspark.sql import functions as F

from catchment import settings
from catchment.operators.clustering import split_merge
from catchment.plans.sums import sum_by
from tests.support import (
    generate_blobs,
    create_points_df,
    collect_sorted_rows,
    create_session,
    measure_shuffle_write,
)


@pytest.mark.parametrize("groups", [4000, 16_000])
def test_groups_per_partition_stay_bounded_as_table_grows(spark, groups):
    spark = create_session(spark, {settings.SUMMED_ROWS.key: 1000})
    input_df = spark.range(-groups, groups).selectExpr(
        "double(greatest(id, 0)) AS x", "1L AS n"
    )
    sums_df = sum_by(input_df, ["x"], 2 * groups)
    assert collect_sorted_rows(sums_df.select("x", "n")) == [
        (0, groups + 1),
        *((x, 1) for x in range(1, groups)),
    ]
    assert (
        max(
            row_count
            for _, row_count in collect_sorted_rows(
                sums_df.groupBy(F.spark_partition_id()).count()
            )
        )
        <= 1000
    )


def test_cell_side_is_independent_of_partition_count(spark):
    points = generate_blobs([(0, 0), (-4, 3), (5, 5)], 500)
    sessions = (spark, create_session(spark, {settings.SUMMED_ROWS.key: 70}))
    default_side, repartitioned_side = (
        split_merge.estimate_cell_side(create_points_df(session, points))
        for session in sessions
    )
    assert repartitioned_side == pytest.approx(default_side, rel=1e-9)


def test_multiple_cell_sizes_do_not_increase_peak_task_memory(spark, monkeypatch):
    spark = create_session(spark, {"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    points_df = spark.range(400_000).selectExpr("id * 64D AS x", "double(id) AS y")
    cells_df = sum_by(points_df.selectExpr("*", "1L AS n"), ["x", "y"], 400_000)
    # Both queries aggregate to six groups, since every task that holds a group allocates a memory page.
    baseline_df = cells_df.groupBy(F.expr("bigint(y) % 6")).sum("n")
    original_collect = type(points_df).collect
    collected_dfs = []
    with monkeypatch.context() as patch:
        patch.setattr(
            type(points_df),
            "collect",
            lambda df: collected_dfs.append(df.select("*")) or original_collect(df),
        )
        split_merge._mean_log_occupancy(points_df, 1.0)
    peak_memory = max(measure_shuffle_write(df, "peakMemory") for df in collected_dfs)
    assert peak_memory < 1.1 * measure_shuffle_write(baseline_df, "peakMemory")


def test_mean_log_occupancy_matches_numpy_for_each_cell_size(spark):
    points = generate_blobs([(0, 0), (-4, 3), (5, 5)], 500)
    expected = []
    for level in range(6):
        _, counts = np.unique(
            np.rint(points / 0.03).astype(int) >> level, axis=0, return_counts=True
        )
        even_counts = np.maximum(counts - counts % 2, 1)
        expected.append(
            np.average(
                np.where(
                    counts < 2, -1.27, np.log(even_counts) + 1 / (6 * even_counts**2)
                ),
                weights=counts,
            )
        )
    assert split_merge._mean_log_occupancy(
        create_points_df(spark, points), 0.03
    ) == pytest.approx(expected, rel=1e-12)
