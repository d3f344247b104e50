"""K-means for high-dimensional vectors stored in an array column.

Grid pruning is ineffective in high dimensions, so each task compares whole Arrow batches with the centroids in
NumPy and emits one partial sum per centroid and dimension.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.functions.geometry import is_finite
from catchment.operators.clustering.lloyd import DEFAULT_STEPS
from catchment.plans.local import create_local_df
from catchment.plans.scratch import cached

_RESULT_SCHEMA = "cid bigint, dim int, coordinate double, n bigint"


def is_usable_vector(vector_col: str, dimensions: int) -> Column:
    """Check that an array has the given length and only finite elements."""
    # Nulls sort first and NaN sorts last, so checking the two extremes catches every invalid element.
    lowest = F.get(F.sort_array(vector_col), 0)
    highest = F.array_max(vector_col)
    return (F.size(vector_col) == dimensions) & is_finite(lowest) & is_finite(highest)


def kmeans_vectors(
    vectors: DataFrame,
    vector_col: str,
    initial_centroids: np.ndarray,
    steps: int = DEFAULT_STEPS,
) -> DataFrame:
    """Run k-means on vectors and return one row per remaining centroid and dimension.

    The columns are `cid`, `dim`, `coordinate` and the last iteration's `n`. Row i of `initial_centroids` is
    centroid i. Ties go to the lowest cid, and empty clusters are dropped.
    """
    cids, centroids, rows = (
        np.arange(len(initial_centroids)),
        np.asarray(initial_centroids, dtype=float),
        [],
    )
    with cached(vectors.select(vector_col)) as points:
        for _ in range(steps):
            if not len(cids):
                break
            rows = sorted(_run_lloyd_step(points, cids, centroids).collect())
            cids = np.unique([row.cid for row in rows])
            centroids = np.array([row.coordinate for row in rows]).reshape(
                len(cids), centroids.shape[1]
            )
    return create_local_df(vectors.sparkSession, rows, _RESULT_SCHEMA)


def _run_lloyd_step(
    points: DataFrame, cids: np.ndarray, centroids: np.ndarray
) -> DataFrame:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(centroids), dtype=np.int64)
        sums = np.zeros_like(centroids)
        for batch in batches:
            vectors = (
                batch.column(0)
                .flatten()
                .to_numpy()
                .astype(float)
                .reshape(len(batch), centroids.shape[1])
            )
            nearest = np.argmin(
                [
                    np.sqrt(np.square(vectors - centroid).sum(axis=1))
                    for centroid in centroids
                ],
                axis=0,
            )
            counts += np.bincount(nearest, minlength=len(centroids))
            np.add.at(sums, nearest, vectors)
        indices, dims = np.nonzero(np.broadcast_to(counts[:, None], sums.shape))
        yield pa.record_batch(
            {
                "cid": cids[indices],
                "dim": dims.astype(np.int32),
                "total": sums[indices, dims],
                "n": counts[indices],
            }
        )

    return (
        points.mapInArrow(
            compute_partial_sums, "cid bigint, dim int, total double, n bigint"
        )
        .groupBy("cid", "dim")
        .agg(F.expr("sum(total) / sum(n) AS coordinate"), F.sum("n").alias("n"))
    )
