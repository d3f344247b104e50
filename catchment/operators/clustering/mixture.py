"""Gaussian mixture models: soft, elliptical clusters initialised from hard ones and fitted by expectation-maximisation.

Every point contributes to every component, so the components are broadcast and only their moments are
shuffled. If they span several broadcast chunks, an initial set of passes accumulates each point's total density.
"""

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.geometry import XY
from catchment.operators.clustering.centroids import build_centroid_set
from catchment.plans.scratch import cached, materialize
from catchment.plans.shares import broadcast_each, fold_chunks, split_into_chunks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOMENT_COLUMNS = ("mass", "dx", "dy", "dxx", "dyy", "dxy")
# Point-component pairs evaluated per block, sized so that the working arrays fit in the CPU cache.
_PAIRS_PER_BLOCK = 16_384


def fit_gaussian_mixture(
    points: DataFrame, centroids: DataFrame, steps: int = 5, ridge: float = 0.001
) -> DataFrame:
    """Fit a mixture and return each component's `cid`, `weight`, mean `x` and `y`, `var_x`, `var_y` and `cov_xy`.

    Components are initialised from the clusters of the given centroids; centroids without points are dropped.
    `ridge` is added to both variances in every fit, so that duplicate positions cannot collapse a component.
    """
    with cached(points.select(*XY)) as positions:
        clusters = build_centroid_set(centroids).assign(positions).groupBy("cid")
        components = materialize(
            clusters.agg(
                F.count("*").cast("double").alias("weight"),
                *((F.var_pop(axis) + ridge).alias(f"var_{axis}") for axis in XY),
                F.covar_pop("x", "y").alias("cov_xy"),
                *(F.avg(axis).alias(axis) for axis in XY),
            )
        )
        num_points = positions.count()
        for _ in range(steps if num_points else 0):
            components = _refit_components(
                positions, split_into_chunks(components, "cid"), ridge
            )
    return components.selectExpr(
        "cid", f"weight / {num_points} AS weight", *XY, "var_x", "var_y", "cov_xy"
    )


def _refit_components(
    positions: DataFrame, chunks: list[DataFrame], ridge: float
) -> DataFrame:
    if len(chunks) > 1:
        positions = fold_chunks(
            positions.withColumn("log_total", F.lit(-np.inf)), chunks, _add_density
        )
    refitted = (
        materialize(_estimate_from_moments(positions, chunk, ridge))
        for chunk in broadcast_each(chunks)
    )
    return reduce(DataFrame.unionByName, refitted)


def _add_density(positions: DataFrame, share: Broadcast) -> DataFrame:
    def accumulate_density(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_totals = batch["log_total"].to_numpy().copy()
            for rows, log_density, _ in _iter_log_densities(batch, share.value):
                log_totals[rows] = np.logaddexp(
                    log_totals[rows], np.logaddexp.reduce(log_density)
                )
            yield batch.drop_columns("log_total").append_column(
                "log_total", pa.array(log_totals)
            )

    return positions.mapInArrow(
        accumulate_density, "x double, y double, log_total double"
    )


def _estimate_from_moments(
    positions: DataFrame, share: Broadcast, ridge: float
) -> DataFrame:
    """Re-estimate the components in the broadcast chunk `share` from responsibility-weighted moments.

    Tasks sum the moments about the previous means to avoid catastrophic cancellation.
    """

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((len(_MOMENT_COLUMNS), len(share.value)))
        for batch in batches:
            for rows, log_density, terms in _iter_log_densities(batch, share.value):
                if "log_total" in batch.column_names:
                    responsibilities = np.exp(
                        log_density - batch["log_total"].to_numpy()[rows]
                    )
                else:
                    responsibilities = np.exp(log_density - log_density.max(axis=0))
                    responsibilities /= responsibilities.sum(axis=0)
                moments[0] += responsibilities.sum(axis=1)
                moments[1:] += [
                    np.einsum("kn,kn->k", responsibilities, term) for term in terms
                ]
        previous_means = {name: share.value[name].to_numpy() for name in ("cid", *XY)}
        yield pa.record_batch(previous_means | dict(zip(_MOMENT_COLUMNS, moments)))

    schema = ", ".join(
        ["cid bigint", *(f"{name} double" for name in (*XY, *_MOMENT_COLUMNS))]
    )
    return (
        positions.mapInArrow(compute_partial_moments, schema)
        .groupBy("cid", *XY)
        .agg(
            F.sum("mass").alias("weight"),
            *(
                F.try_divide(F.sum(name), F.sum("mass")).alias(name)
                for name in _MOMENT_COLUMNS[1:]
            ),
        )
        .filter("weight > 0")
        .selectExpr(
            "cid",
            "weight",
            "x + dx AS x",
            "y + dy AS y",
            f"dxx - dx * dx + {ridge}D AS var_x",
            f"dyy - dy * dy + {ridge}D AS var_y",
            "dxy - dx * dy AS cov_xy",
        )
    )


def _iter_log_densities(
    points: pa.RecordBatch, components: pa.Table
) -> Iterator[tuple[slice, np.ndarray, tuple]]:
    """Yield each block's row slice, weighted log densities (components by points) and moment terms."""
    columns = ("weight", "x", "y", "var_x", "var_y", "cov_xy")
    weight, mean_x, mean_y, var_x, var_y, cov_xy = (
        components[name].to_numpy()[:, None] for name in columns
    )
    determinant = var_x * var_y - cov_xy * cov_xy
    log_scale = np.log(weight) - np.log(determinant) / 2
    inverse_xx = var_y / determinant
    inverse_yy = var_x / determinant
    inverse_xy = -cov_xy / determinant
    x = points["x"].to_numpy()
    y = points["y"].to_numpy()
    block_size = 1 + _PAIRS_PER_BLOCK // (1 + len(components))
    for rows in (
        slice(start, start + block_size) for start in range(0, len(points), block_size)
    ):
        dx, dy = x[rows] - mean_x, y[rows] - mean_y
        dxx, dyy, dxy = dx * dx, dy * dy, dx * dy
        yield rows, log_scale - (
            inverse_xx * dxx + inverse_yy * dyy
        ) / 2 - inverse_xy * dxy, (dx, dy, dxx, dyy, dxy)
