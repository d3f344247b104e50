from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from catchment.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpora import documents
from tests.support import get_physical_plan, collect_sorted_rows, create_session

DOCS = [(doc_id, "copy" if doc_id % 3 else f"text {doc_id}") for doc_id in range(1003)]


def test_every_permutation_is_equally_likely():
    counts = Counter(
        tuple(fisher_yates(3, seed, 0).tolist()) for seed in range(-3000, 3000)
    )
    assert len(counts) == 6 and all(880 < count < 1120 for count in counts.values())


def test_shards_are_balanced_shuffled_and_written_with_consecutive_slots(
    spark, tmp_path
):
    output_dir = tmp_path / "shards"
    rows = write_shards(
        documents(spark, DOCS), str(output_dir), shards=7, bucket_bytes=1000
    ).collect()
    assert sorted((row.doc_id, row.text) for row in rows) == DOCS
    shuffled_ids = []
    for shard in range(7):
        files = sorted((output_dir / f"shard={shard}").glob("part-*"))
        shard_rows = [row for path in files for row in pq.read_table(path).to_pylist()]
        assert len(shard_rows) in (143, 144)
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        shuffled_ids += [row["doc_id"] for row in shard_rows]
    assert abs(np.corrcoef(shuffled_ids, range(len(shuffled_ids)))[0, 1]) < 0.1
    assert 450 < np.count_nonzero(np.diff(shuffled_ids) > 0) < 550


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    def collect_shards(session, partitions: int, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            shuffle_into_shards(
                documents(session, DOCS, partitions), 7, seed, bucket_bytes=1000
            )
        )

    other_session = create_session(
        spark,
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
        },
    )
    assert (
        collect_shards(spark, 1, seed=0)
        == collect_shards(other_session, 5, seed=0)
        != collect_shards(spark, 1, seed=1)
    )


def test_records_are_shuffled_once(spark):
    sharded_df = shuffle_into_shards(
        spark.range(50).selectExpr("id AS doc_id", "'a' AS text"), 60, bucket_bytes=100
    )
    assert get_physical_plan(sharded_df).count("Exchange") == 1
    assert {row.slot for row in sharded_df.collect()} == {0}
