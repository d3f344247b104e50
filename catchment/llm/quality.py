"""Quality filtering with two fixed heuristic rules and an isolation forest over text statistics.

The forest is trained on a bounded sample of good documents. Its threshold is calibrated on all labelled rows, but
only a histogram of their scores is collected to the driver. Texts are read once and never shuffled.
"""

from dataclasses import dataclass
from string import ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.llm.batches import Columns, apply_text_udf
from catchment.llm.isolation_forest import IsolationForest
from catchment.llm.rows import collect_sample, with_struct_fields
from catchment.llm.words import WHITESPACE, Words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

_SHORT_WORD_BYTES = 3
_THRESHOLD_STEPS = 1000

# UTF-8 leading bytes of non-ASCII characters.
_NON_ASCII = bytes(range(0xC0, 0x100))

# Character count statistics, mapped to the leading bytes of the characters they count.
_CHARACTER_CLASSES = {
    "word_chars": bytes(range(0x80)).translate(None, WHITESPACE) + _NON_ASCII,
    "n_symbols": b"#*$%&|<>",
    "n_marks": punctuation.encode(),
    "n_capitals": ascii_uppercase.encode(),
}
STATISTIC_COLUMNS = [
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
    "n_short_words",
]

# Model features as (numerator, denominator). All are ratios, so length alone does not make a document anomalous.
_FEATURE_RATIOS = [
    ("word_chars", "n_words"),
    ("n_short_words", "n_words"),
    ("n_echoes", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_marks", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_dup_lines", "n_lines"),
]


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add text statistics columns, all 0 for a null or empty text. Words are split on ASCII whitespace.

    - `n_words`: word count, of which `n_short_words` have at most three bytes and `n_echoes` repeat the previous word.
    - `n_repeat_words`: words covered by eight-word windows that occur at least twice in the text.
    - `word_chars`: code points in words, including `n_capitals` (A to Z) and `n_marks` (ASCII punctuation).
      `n_symbols` counts the punctuation subset `#*$%&|<>`.
    - `n_lines`: non-blank lines, of which `n_dup_lines` duplicate an earlier line.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            _compute_statistics,
            ", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS),
        ),
    )


def fails_base_rules() -> Column:
    """Return whether a document is too short or too repetitive, regardless of its anomaly score."""
    return F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest
    threshold: float

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add `anomaly`, `base_failed` and `kept` columns to the output of `with_statistics`."""
        scored_df = stats_df.withColumn(
            "anomaly", _anomaly_score(self.forest, _feature_vector())
        )
        is_kept = ~fails_base_rules() & (F.col("anomaly") < self.threshold)
        return scored_df.withColumns(
            {"base_failed": fails_base_rules(), "kept": is_kept}
        )


def fit_quality(
    stats_df: DataFrame,
    labels_df: DataFrame,
    most_examples: int = 20_000,
    num_trees: int = 200,
    samples_per_tree: int = 256,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on materialized `with_statistics` output and labels (`doc_id`, `quality`: 1 is good, 0 is bad).

    The forest is trained on at most `most_examples` good documents. The threshold minimizes classification errors
    on all labelled documents that pass the base rules; ties go to the middle candidate. Null labels are ignored
    and conflicting labels count as bad. Without examples of both classes, the forest rejects nothing.
    """
    doc_labels_df = (
        labels_df.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    features_df = stats_df.filter(~fails_base_rules()).select(
        "doc_id", _feature_vector().alias("features")
    )
    labelled_df = features_df.join(doc_labels_df, "doc_id")
    sample = collect_sample(labelled_df.filter("good"), most_examples, seed)
    train_features = np.array([row.features for row in sample]).reshape(
        -1, len(_FEATURE_RATIOS)
    )
    forest = IsolationForest(train_features, num_trees, samples_per_tree, seed)

    score_bin = F.floor(_anomaly_score(forest, F.col("features")) * _THRESHOLD_STEPS)
    histogram = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
    for is_good, bin_index, count in (
        labelled_df.withColumn("step", score_bin)
        .groupBy("good", "step")
        .count()
        .collect()
    ):
        histogram[int(is_good), bin_index] = count
    return QualityModel(forest, _find_best_threshold(*histogram))


def _feature_vector() -> Column:
    return F.array(
        *(
            F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))
            for numerator, denominator in _FEATURE_RATIOS
        )
    )


def _anomaly_score(forest: IsolationForest, features: Column) -> Column:
    def score_batch(batch: pa.Array) -> pa.Array:
        rows = batch.flatten().to_numpy().reshape(-1, len(_FEATURE_RATIOS))
        return pa.array(
            np.concatenate(
                [
                    forest.anomaly(chunk)
                    for chunk in np.array_split(rows, 1 + len(rows) // 500)
                ]
            )
        )

    return F.arrow_udf(score_batch, "double")(features)


def _find_best_threshold(bad_counts: np.ndarray, good_counts: np.ndarray) -> float:
    if not bad_counts.any() or good_counts.sum() < 2:
        return float("inf")
    errors = good_counts.sum() + np.concatenate(
        [[0], np.cumsum(bad_counts - good_counts)]
    )
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _THRESHOLD_STEPS)


def _compute_statistics(texts: list[bytes]) -> Columns:
    words = Words(texts)
    _, word_ids = words.vocabulary
    bigram_starts = words.window_starts(2)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    non_blank_lines = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_words": words.counts,
        "n_lines": [len(lines) for lines in non_blank_lines],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in non_blank_lines],
        "n_repeat_words": words.count_per_text(_repeated_window_mask(words)),
        "n_echoes": words.count_per_text(
            bigram_starts[word_ids[bigram_starts] == word_ids[bigram_starts + 1]]
        ),
        "n_short_words": words.count_per_text(words.lengths <= _SHORT_WORD_BYTES),
        **{
            name: byte_counts[:, list(leading_bytes)].sum(axis=1)
            for name, leading_bytes in _CHARACTER_CLASSES.items()
        },
    }


def _repeated_window_mask(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    doc_scoped_hashes = words.window_hashes(starts, REPEAT_WINDOW) + words.owner[
        starts
    ].astype(np.uint64)
    _, window_ids, counts = np.unique(
        doc_scoped_hashes, return_inverse=True, return_counts=True
    )
    repeated_starts = starts[counts[window_ids] > 1]
    return words.covered(repeated_starts, repeated_starts + REPEAT_WINDOW)
