import statistics
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from catchment import settings
from catchment.errors import SharedFolderError
from catchment.plans.joins import SALT_COLUMN, Salting, colocated, lookup_join
from catchment.plans.local import literal_array, create_local_df
from catchment.plans.medians import compute_exact_medians
from catchment.plans.ordering import top_n_per_group, with_previous, with_rank_in_group
from catchment.plans.scratch import (
    cached,
    materialize,
    get_shared_root,
    temporary_tables,
)
from tests.support import get_physical_plan, collect_sorted_rows, create_session


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def skewed_df(spark):
    """Return a skewed DataFrame in which half of the rows are identical."""
    return spark.range(0, 4000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, id % 500) AS key", "id % 2 * id AS value"
    )


def test_temporary_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    outer_df = materialize(spark.range(3))
    with temporary_tables():
        inner_dir = get_table_dir(materialize(spark.range(3)))
        assert (
            inner_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and inner_dir.exists()
        )
    assert not inner_dir.exists() and outer_df.count() == 3


def test_materialize_deletes_replaced_table_only_if_temporary(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "table"))
    source_df = spark.read.parquet(str(tmp_path / "table"))
    temp_df = materialize(source_df, replacing=source_df)
    temp_dir = get_table_dir(temp_df)
    assert materialize(temp_df, replacing=temp_df).count() == 3
    assert not temp_dir.exists() and source_df.count() == 3


def test_cluster_requires_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SharedFolderError):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_cached_unpersists_only_dataframes_it_persisted(spark):
    df = spark.range(11)
    precached_df = spark.range(12).cache()
    with cached(df), cached(precached_df):
        assert df.storageLevel != StorageLevel.NONE
    assert df.storageLevel == StorageLevel.NONE != precached_df.storageLevel
    precached_df.unpersist()


def test_literal_array_preserves_float_precision(spark):
    values = [0.1 + 0.2, -5e-324, float("inf"), None]
    assert spark.range(1).select(literal_array(values)).first()[0] == values


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_regular_join(either_spark, how):
    df = skewed_df(either_spark)
    lookup_df = either_spark.range(0, 300, 3).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(df, lookup_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert ("_shard" in get_physical_plan(joined_df)) == (
        settings.BROADCAST_ROWS.of(either_spark) == 0
    )


def test_colocated_distributes_duplicate_rows_across_partitions(large_data_spark):
    with colocated(skewed_df(large_data_spark), "key") as table:
        partition_sizes = table.rows.groupBy(F.spark_partition_id()).count()
        assert max(row["count"] for row in partition_sizes.collect()) < 1000


def test_salting_distributes_hot_key_from_one_partition_across_all_shards(
    large_data_spark,
):
    edges = large_data_spark.range(1, numPartitions=1).selectExpr(
        "id AS src", "explode(sequence(1, 4000)) AS dst"
    )
    salting = Salting.detect(edges, "src")
    shard_sizes = [
        size for _, size in salting.split(edges).groupBy(SALT_COLUMN).count().collect()
    ]
    assert (
        len(shard_sizes) == salting.shard_counts.first()[1] == 250
        and max(shard_sizes) < 40
    )


def test_colocated_with_distinct_removes_duplicates(either_spark):
    with colocated(skewed_df(either_spark), "key", distinct=True) as table:
        assert collect_sorted_rows(
            table.rows.select("key", "value")
        ) == collect_sorted_rows(skewed_df(either_spark).distinct())


def test_rank_and_lag_are_correct_across_partition_boundaries(spark):
    no_coalesce_spark = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    df = no_coalesce_spark.range(900).selectExpr(
        "least(id % 4, 1) AS part", "id * 7919 % 907 AS value"
    )
    ranked_df = with_previous(
        with_rank_in_group(df, "part", ["value"], "rank"),
        "part",
        "rank",
        before="value",
    )
    groups = [
        [value for part, value in collect_sorted_rows(df) if part == group_key]
        for group_key in (0, 1)
    ]
    assert collect_sorted_rows(ranked_df) == [
        (part, value, rank, values[rank - 1] if rank else None)
        for part, values in enumerate(groups)
        for rank, value in enumerate(values)
    ]


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_n_df = top_n_per_group(skewed_df(spark), ["key"], ["value"], 2, "place")
    assert "Partial" in get_physical_plan(top_n_df).split("Exchange")[1]
    assert collect_sorted_rows(top_n_df.filter("key < 2")) == [
        (0, 0, 1),
        (0, 0, 2),
        (1, 1, 1),
        (1, 501, 2),
    ]


def test_medians_are_exact(either_spark):
    rng = np.random.default_rng(1)
    groups = [rng.normal(50, 1, size).tolist() for size in [*range(1, 60), 3000, 3001]]
    groups += [
        [-1e308, 1e308],
        [1e300, 1.5e300, 1.7e308],
        [0.0, -0.0, 5e-324],
        [7.0] * 99 + [8.0] * 99,
        [2.0] * 50,
    ]
    groups.append([1 + i * 2**-52 for i in range(100)] + [1.01, 1e9])
    df = create_local_df(
        either_spark,
        ((key, v) for key, values in enumerate(groups) for v in values),
        "key int, v double",
    )
    expected = [
        (key, statistics.median(values), len(values))
        for key, values in enumerate(groups)
    ]
    assert (
        collect_sorted_rows(compute_exact_medians(df, ["key"], "v", guess="0"))
        == expected
    )
