"""Centroid initialisation from the input points."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.functions.geometry import XY
from catchment.operators.clustering.centroids import Centroids
from catchment.operators.clustering.lloyd import cluster_sums
from catchment.plans.local import collect_top_n, create_local_df
from catchment.plans.scratch import cached

# Number of farthest points collected per pass. It does not affect the result; larger values need fewer passes.
_SHORTLIST_SIZE = 500

_OVERSAMPLING_PASSES = 4
_GREEDY_TRIALS = 8
_SUMMARY_STEPS = 15


def farthest_first(points: DataFrame, k: int) -> DataFrame:
    """Select up to `k` positions by farthest-first traversal: `cid`, `x`, `y`, and the `gap` to earlier selections.

    The first has the lowest x, then y. Each subsequent one is the farthest from all selected so far (ties: lower x,
    then lower y). One pass usually yields several, since distances to the selected set can only decrease.
    """
    spark = points.sparkSession
    with cached(points.select(*XY)) as positions:
        selected = [
            (row.x, row.y, None) for row in collect_top_n(positions, XY, min(k, 1))
        ]
        while 0 < len(selected) < k:
            assigned = Centroids.at(
                spark, np.array([centre[:2] for centre in selected])
            ).assign(positions)
            remaining = assigned.filter("distance > 0").select(*XY, "distance")
            shortlist = collect_top_n(
                remaining, [F.desc("distance"), *XY], _SHORTLIST_SIZE
            )
            if not shortlist:
                break
            selected += _select_farthest_from_shortlist(
                np.array(shortlist), k - len(selected)
            )
    rows = ((cid, *centre) for cid, centre in enumerate(selected))
    return create_local_df(spark, rows, "cid bigint, x double, y double, gap double")


def _select_farthest_from_shortlist(
    shortlist: np.ndarray, limit: int
) -> list[tuple[float, float, float]]:
    """Select up to `limit` (x, y, distance) rows, stopping once a position outside the shortlist could be farthest."""
    x, y, distances = shortlist.T
    cutoff_distance = distances[-1] if len(shortlist) == _SHORTLIST_SIZE else 0.0
    selected = []
    while len(selected) < limit:
        farthest = np.lexsort((y, x, -distances))[0]
        if selected and distances[farthest] <= cutoff_distance:
            break
        selected.append(
            (float(x[farthest]), float(y[farthest]), float(distances[farthest]))
        )
        distances = np.minimum(
            distances, np.sqrt(np.square(x - x[farthest]) + np.square(y - y[farthest]))
        )
    return selected


def self_started(points: DataFrame, k: int, steps: int = 2, seed: int = 0) -> Centroids:
    """Fit `k` distinct centroids, or one per position if there are fewer, numbered by x, then y.

    Uses k-means|| (Bahmani et al., 2012): a few passes sample several times `k` candidates, favouring points
    far from the existing ones; the candidates are weighted by their point counts and clustered; and Lloyd
    steps over the full dataset refine the result.
    """
    spark = points.sparkSession
    with cached(points.select(*XY)) as positions:
        centres = _oversample(positions, k, seed)
        if len(centres) > k:
            centres = _cluster_weighted_candidates(
                *_run_lloyd_step(positions, centres), k, np.random.default_rng(seed)
            )
        for _ in range(steps):
            centres, _ = _run_lloyd_step(positions, centres)
    return Centroids.at(spark, np.unique(centres, axis=0))


def _run_lloyd_step(
    positions: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres after one Lloyd step, and the number of points assigned to each."""
    counts = np.zeros(len(centres))
    sums = np.zeros_like(centres)
    for cid, n, *coord_sums in cluster_sums(
        Centroids.at(positions.sparkSession, centres).assign(positions)
    ).collect():
        counts[cid], sums[cid] = n, coord_sums
    return _compute_means(counts, sums, centres), counts


def _compute_means(
    counts: np.ndarray, sums: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return the mean of each cluster, or its previous centre if the cluster is empty."""
    return np.divide(
        sums, counts[:, None], out=centres.copy(), where=counts[:, None] > 0
    )


def _oversample(positions: DataFrame, k: int, seed: int) -> np.ndarray:
    """Sample distinct candidates, weighting each pass by the squared distance to the nearest earlier candidate."""
    candidates = np.array(collect_top_n(positions, XY, 1)).reshape(-1, 2)
    rng = np.random.default_rng(seed)
    passes = 0
    while len(candidates) and (passes < _OVERSAMPLING_PASSES or len(candidates) < k):
        remaining = (
            Centroids.at(positions.sparkSession, candidates)
            .assign(positions)
            .filter("distance > 0")
        )
        # Taking the smallest exponentially distributed keys gives a weighted sample without replacement.
        sample_key = F.expr(
            f"-ln(1 - rand({rng.integers(2**31)})) / distance / distance"
        )
        sampled = collect_top_n(
            remaining.select(*XY, sample_key.alias("wait")), ["wait"], 2 * k
        )
        if not sampled:
            break
        candidates = np.unique(
            np.vstack([candidates, np.array(sampled)[:, :2]]), axis=0
        )
        passes += 1
    return candidates


def _cluster_weighted_candidates(
    means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Cluster the weighted candidates locally with greedy k-means++ followed by Lloyd steps."""

    def compute_sq_distances(centres: np.ndarray) -> np.ndarray:
        return np.square(centres[:, :1] - means[:, 0]) + np.square(
            centres[:, 1:] - means[:, 1]
        )

    selected = [weights.argmax()]
    min_sq_distances = compute_sq_distances(means[selected])[0]
    while len(selected) < k:
        trials = rng.choice(
            len(means),
            _GREEDY_TRIALS,
            p=weights * min_sq_distances / (weights @ min_sq_distances),
        )
        trial_sq_distances = np.minimum(
            min_sq_distances, compute_sq_distances(means[trials])
        )
        best_trial = (trial_sq_distances @ weights).argmin()
        selected.append(trials[best_trial])
        min_sq_distances = trial_sq_distances[best_trial]

    centres = means[selected]
    for _ in range(_SUMMARY_STEPS):
        nearest = compute_sq_distances(centres).argmin(axis=0)
        sums = np.stack(
            [np.bincount(nearest, weights * coords, k) for coords in means.T], axis=1
        )
        centres = _compute_means(np.bincount(nearest, weights, k), sums, centres)
    return centres
