"""Find each row's best centroid other than its assigned one, for any number of centroids.

Centroids are broadcast in chunks, so the rows are not shuffled. Each task prunes a chunk to the few centroids
that could be the best match for the area its rows cover.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame

from catchment.operators.clustering import box_search
from catchment.operators.clustering.nearest import PRUNING_SLACK
from catchment.plans.shares import fold_chunks, split_into_chunks

cloudpickle.register_pickle_by_value(box_search)

_ROWS_PER_BLOCK = 1_000_000

# Signature of the `box_search` functions that exclude one cid per row.
Search = Callable[[pa.Table, pa.Table, str, float], tuple[np.ndarray, np.ndarray]]


def with_best_alternative(
    points: DataFrame, candidates: DataFrame, search: Search, excluded_cid_col: str
) -> DataFrame:
    """Add `cid` and `cost` of the lowest-cost candidate other than `excluded_cid_col`, or nulls if there is none.

    `points` must have `x` and `y`. `candidates` must be materialized, with `cid`, `centre_x`, `centre_y` and any
    columns that `search` requires.
    """

    def update_with_chunk(current_best: DataFrame, chunk: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in box_search.iter_blocks(batches, _ROWS_PER_BLOCK):
                matches = search(block, chunk.value, excluded_cid_col, PRUNING_SLACK)
                yield from box_search.update_min_cost(block, *matches).to_batches()

        return (
            current_best.mapInArrow(search_partition, current_best.schema)
            if len(chunk.value)
            else current_best
        )

    unmatched = points.drop("cid", "cost").selectExpr(
        "*", "bigint(NULL) AS cid", "double(NULL) AS cost"
    )
    return fold_chunks(
        unmatched, split_into_chunks(candidates, "cid"), update_with_chunk
    )
