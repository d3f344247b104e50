"""Maximal scoring segments of a sequence (Ruzzo-Tompa) and their statistical significance (Karlin-Altschul)."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Reference sequence length at which the fitted `location` is the median of the best score arising by chance.
_UNIT_LENGTH = 300
_SLOPES = np.geomspace(0.25, 4, 13)
_LOCATIONS = 200
_LABEL_NOISE = 1e-3


class _Segment(NamedTuple):
    start: int
    stop: int
    before: float
    after: float
    # Index of the nearest earlier segment that starts at a lower cumulative score, or -1.
    lower: int


def find_maximal_segments(
    positive_entries: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return (start, stop, score) for the highest-scoring segment and, recursively, those on either side of it.

    The input holds only the sequence's positive entries, each as its position and the cumulative scores before and
    after it. Runs in linear time.
    """
    segments: list[_Segment] = []
    for position, sum_before, sum_after in positive_entries:
        start, lower_index = position, len(segments) - 1
        while True:
            while lower_index >= 0 and segments[lower_index].before >= sum_before:
                lower_index = segments[lower_index].lower
            if lower_index < 0 or segments[lower_index].after >= sum_after:
                break
            to_merge = segments[lower_index]
            del segments[lower_index:]
            start = to_merge.start
            sum_before = to_merge.before
            lower_index = to_merge.lower
        segments.append(
            _Segment(start, position + 1, sum_before, sum_after, lower_index)
        )
    return [
        (segment.start, segment.stop, segment.after - segment.before)
        for segment in segments
    ]


def gumbel_confidence(evidence: np.ndarray) -> np.ndarray:
    """Evaluate the Gumbel CDF, shifted so that zero evidence maps to 0.5."""
    return 0.5 ** np.exp(-np.maximum(evidence, -30))


@dataclass(frozen=True)
class ExtremeValues:
    """Null distribution of the best segment score, which grows with the logarithm of the sequence length."""

    slope: float = 1.0
    location: float = float("inf")

    @classmethod
    def fit(
        cls,
        best_scores: np.ndarray,
        lengths: np.ndarray,
        is_positive: np.ndarray,
        counts: np.ndarray,
    ) -> "ExtremeValues":
        """Fit by maximum-likelihood grid search, given sequence counts per best score, length and label."""
        if not len(best_scores):
            return cls()

        def neg_log_likelihood(model: "ExtremeValues") -> float:
            probability = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * gumbel_confidence(
                model.evidence(best_scores, lengths)
            )
            return -(
                counts * np.log(np.where(is_positive, probability, 1 - probability))
            ).sum()

        locations = np.geomspace(
            best_scores.min() / 2, best_scores.max() * 2, _LOCATIONS
        ).tolist()
        return min(
            (
                cls(slope, location)
                for slope in _SLOPES.tolist()
                for location in locations
            ),
            key=neg_log_likelihood,
        )

    def evidence(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Normalize scores for sequence length. A segment is significant if its result is at least 0."""
        return self.slope * (scores - self.location) - np.log(lengths / _UNIT_LENGTH)
