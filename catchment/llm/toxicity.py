"""Toxicity scoring based on maximal-scoring segments.

Each word is scored by the log-odds that it, or its stem, appears in toxic rather than clean documents, under a
Dirichlet prior. Words without significant odds get a small penalty, so a segment ends where toxic terms become sparse.
All maximal segments are found in one pass, and an extreme value distribution determines which are significant for a
text of that length. A short toxic passage is therefore not diluted by a long text, and chance matches are not flagged.

Training reads a bounded sample. Scoring is a narrow transformation with a broadcast lexicon of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchment.llm.batches import (
    SLICE_BYTES,
    Columns,
    WorkerSingleton,
    to_bytes_list,
    get_byte_lengths,
    apply_text_udf,
    slices,
)
from catchment.llm.rows import collect_sample, with_struct_fields
from catchment.llm.segments import (
    ExtremeValues,
    gumbel_confidence,
    find_maximal_segments,
)
from catchment.llm.words import Words
from catchment.plans.local import collect_top_n, create_local_df
from catchment.plans.ordering import top_n_per_group
from catchment.plans.scratch import materialize, temporary_tables
from catchment.session import eager_shuffle_cleanup

# Byte lengths of the prefixes used as language-independent stems.
_STEM_BYTES = (4, 5, 6, 7)
# Longer words are represented only by their stems, which bounds the size of the lexicon.
_MAX_TERM_LENGTH = 100
_MINHASH_SHINGLE_SIZE = 3

# The weight of the Dirichlet prior, in documents per term. Its mean is the fraction of toxic text.
_PRIOR_DOCUMENTS = 2.0
# The minimum log-likelihood ratio against chance, and the minimum log-odds, for a term to be scored.
_MIN_SIGNIFICANCE = 6.0
_MIN_LOG_ODDS = 2.0
# Odds come from document frequencies, so repeats of a word are not new evidence. Each one decays by this factor.
_REPEAT_DISCOUNT = 0.5

_SCORES_SCHEMA = (
    "score double, toxic_spans array<struct<start: int, stop: int, log_odds: double>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Terms with their log-odds, and the negative `drift` score assigned to all other words.

    `log_odds` has three rows: with one clean document containing the term held out, with one toxic document held
    out, and with the full counts. The first two allow leave-one-out scoring of the training documents.
    """

    terms: list[bytes]
    log_odds: np.ndarray
    drift: float

    def segments(
        self, words: Words, held_out_labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the starts, stops and scores of the maximal segments in each text."""
        vocab, codes = words.vocabulary
        known_terms = pa.array(self.terms, pa.binary())
        padded_odds = np.pad(self.log_odds, ((0, 0), (0, 1)))
        term_indices = (
            pc.index_in(terms, known_terms).fill_null(-1).to_numpy()
            for terms in _extract_terms(vocab)
        )
        vocab_odds = np.maximum.reduce(
            [padded_odds[:, indices] for indices in term_indices]
        )
        odds = (
            vocab_odds[-1][codes]
            if held_out_labels is None
            else vocab_odds[held_out_labels[words.owner], codes]
        )

        hits = np.flatnonzero(odds > 0)
        hit_scores = odds[hits] * _REPEAT_DISCOUNT ** _count_preceding_repeats(
            words.owner[hits] << 32 | codes[hits]
        )
        segments = []
        for text_index, text_hits in groupby(
            zip(hits.tolist(), hit_scores.tolist()), lambda hit: words.owner[hit[0]]
        ):
            segments += find_maximal_segments(
                self._running_totals(int(words.bounds[text_index]), text_hits)
            )
        starts, stops, scores = np.array(segments).reshape(-1, 3).T
        return starts.astype(np.int64), stops.astype(np.int64), scores

    def _running_totals(
        self, cursor: int, hits: Iterator[tuple[int, float]]
    ) -> Iterator[tuple[int, float, float]]:
        total = 0.0
        for position, score in hits:
            total_before = total + (position - cursor) * self.drift
            total, cursor = total_before + score, position + 1
            yield position, total_before, total


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of segment scores (`law`), and the score of a text with no evidence (`floor`)."""

    lexicon: Lexicon
    law: ExtremeValues
    floor: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` from 0 to 1, `predicted` (1 if the score is at least 0.5) and the significant `toxic_spans`.

        Spans use word offsets, with words split on ASCII whitespace and punctuation. Only the text is read. Null or
        empty texts get the lowest score.
        """
        shared_model = WorkerSingleton(docs.sparkSession, lambda: self)
        scored_df = with_struct_fields(
            docs,
            apply_text_udf(
                lambda texts: shared_model.get()._scores(texts), _SCORES_SCHEMA
            ),
        )
        return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def _scores(self, texts: list[bytes]) -> Columns:
        """Score each text by the total evidence of its significant segments, falling back to its best segment."""
        words = Words.normalised(texts)
        starts, stops, scores = self.lexicon.segments(words)
        text_indices = words.owner[starts]
        evidence = self.law.evidence(scores, words.counts[text_indices])
        significant = evidence >= 0
        totals = np.bincount(
            text_indices[significant], evidence[significant], len(texts)
        )
        confidence = gumbel_confidence(
            np.where(
                totals > 0,
                totals,
                _max_per_group(text_indices, evidence, len(texts), -np.inf),
            )
        )
        return {
            "score": np.where(
                confidence < 0.5,
                self.floor + (1 - 2 * self.floor) * confidence,
                confidence,
            ),
            "toxic_spans": words.to_spans(
                starts[significant], stops[significant], log_odds=scores[significant]
            ),
        }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 100_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on up to `max_examples` documents sampled from `labels`, which has `doc_id` and `toxic` (1 or 0).

    The lexicon keeps the `max_terms` most significant terms. Duplicates and most near-duplicates count as one
    example. Null labels are ignored, and a document with conflicting labels is treated as toxic. Unless both classes
    are present, nothing is learned and every text scores below 0.5.
    """
    with temporary_tables(), eager_shuffle_cleanup(docs.sparkSession):
        examples = materialize(
            _sample_training_examples(docs, labels, max_examples, seed)
        )
        return _calibrate(_learn_lexicon(examples, max_terms), examples)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample `text` and `toxic`, deduplicated by MinHash and label so that duplicates do not skew term counts."""
    labels_df = (
        labels.groupBy("doc_id")
        .agg((F.max("toxic") > 0).cast("int").alias("toxic"))
        .dropna()
    )
    sample_df = create_local_df(
        docs.sparkSession,
        collect_sample(labels_df, max_examples, seed),
        labels_df.schema,
    )
    labelled_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    hashed_df = with_struct_fields(
        labelled_df, apply_text_udf(_compute_minhashes, "family bigint")
    )
    return top_n_per_group(
        hashed_df, ["family", "toxic"], ["doc_id", "text"], 1, "place"
    ).select("text", "toxic")


def _compute_minhashes(texts: list[bytes]) -> Columns:
    """Return each text's largest shingle hash, which near-duplicates usually share. Short texts use word hashes."""
    words = Words.normalised(texts)
    starts = words.window_starts(_MINHASH_SHINGLE_SIZE)
    unigram_starts = np.flatnonzero(words.counts[words.owner] < _MINHASH_SHINGLE_SIZE)
    hashes = np.concatenate(
        [
            words.window_hashes(starts, _MINHASH_SHINGLE_SIZE),
            words.window_hashes(unigram_starts, 1),
        ]
    )
    return {
        "family": _max_per_group(
            words.owner[np.concatenate([starts, unigram_starts])], hashes, len(texts), 0
        ).view(np.int64)
    }


def _extract_terms(words: pa.BinaryArray) -> list[pa.BinaryArray]:
    """Return the words and one array per stem length, formatted as `stem*`. A stem is null if the word is shorter."""
    word_lengths = pc.binary_length(words)
    stems = (
        pc.if_else(
            pc.less(word_lengths, stem_length),
            None,
            pc.binary_replace_slice(words, stem_length, 2**31, b"*"),
        )
        for stem_length in _STEM_BYTES
    )
    return [pc.if_else(pc.greater(word_lengths, _MAX_TERM_LENGTH), None, words), *stems]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the `clean` and `toxic` document frequencies of each `term`, per batch slice."""
    for batch in batches:
        for row_slice in slices(get_byte_lengths(batch["text"]), 2 * SLICE_BYTES):
            words = Words.normalised(to_bytes_list(batch["text"][row_slice]))
            labels = batch["toxic"][row_slice].to_numpy()
            vocab, codes = words.vocabulary
            for terms in _extract_terms(vocab):
                encoded = terms.dictionary_encode(null_encoding="encode")
                term_doc_pairs = np.sort(
                    encoded.indices.to_numpy().astype(np.int64)[codes] << 32
                    | words.owner
                )
                term_doc_pairs = term_doc_pairs[
                    np.diff(term_doc_pairs, prepend=-1) != 0
                ]
                bin_indices = (
                    2 * (term_doc_pairs >> 32) + labels[term_doc_pairs & 0xFFFFFFFF]
                )
                counts = np.bincount(bin_indices, minlength=2 * len(encoded.dictionary))
                columns = {
                    "term": encoded.dictionary,
                    "clean": counts[::2],
                    "toxic": counts[1::2],
                }
                yield pa.record_batch(columns).drop_null()


def _learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    sum_exprs = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    partial_counts = examples.mapInArrow(
        _count_terms, "term binary, clean bigint, toxic bigint"
    )
    counts = materialize(partial_counts.groupBy("term").agg(*sum_exprs))
    total_clean, total_toxic = counts.agg(*sum_exprs).first()
    if not total_clean or not total_toxic:
        return Lexicon([], np.zeros((3, 0)), drift=-1.0)
    toxic_rate = total_toxic / (total_clean + total_toxic)

    def log_likelihood_ratio(clean: Column, toxic: Column) -> Column:
        classes = ((clean, 1 - toxic_rate), (toxic, toxic_rate))
        return sum(
            F.when(count > 0, count * F.ln(count / (clean + toxic) / prior)).otherwise(
                0
            )
            for count, prior in classes
        )

    def log_odds(clean: Column, toxic: Column) -> Column:
        odds = F.ln(
            (toxic / toxic_rate + _PRIOR_DOCUMENTS)
            / (clean / (1 - toxic_rate) + _PRIOR_DOCUMENTS)
        )
        return F.when(
            (log_likelihood_ratio(clean, toxic) >= _MIN_SIGNIFICANCE)
            & (odds >= _MIN_LOG_ODDS),
            odds,
        ).otherwise(0)

    clean, toxic = F.col("clean"), F.col("toxic")
    clean_minus_one = F.greatest(clean - 1, F.lit(0))
    odds_variants = F.array(
        log_odds(clean_minus_one, toxic),
        log_odds(clean, toxic - 1),
        log_odds(clean, toxic),
    )
    candidates = (
        counts.filter("toxic > 0")
        .withColumn("views", odds_variants)
        .filter(F.array_max("views") > 0)
    )
    top_terms = collect_top_n(
        candidates, [log_likelihood_ratio(clean, toxic).desc(), "term"], max_terms
    )

    # The drift is the pooled log-odds of all other terms.
    scored_terms = [row for row in top_terms if row.views[-1]]
    other_toxic = (total_toxic - sum(row.toxic for row in scored_terms) + 1) / (
        total_toxic + 2
    )
    other_clean = (total_clean - sum(row.clean for row in scored_terms) + 1) / (
        total_clean + 1
    )
    odds_matrix = np.array([row.views for row in top_terms]).reshape(-1, 3).T
    return Lexicon(
        [bytes(row.term) for row in top_terms],
        odds_matrix,
        drift=log(other_toxic / other_clean),
    )


def _calibrate(lexicon: Lexicon, examples: DataFrame) -> ToxicityModel:
    score_fn = partial(
        _score_leave_one_out, WorkerSingleton(examples.sparkSession, lambda: lexicon)
    )
    scored_df = with_struct_fields(
        examples, apply_text_udf(score_fn, "best double, length bigint", F.col("toxic"))
    )
    histogram = scored_df.groupBy(
        F.round("best", 1), F.expr("pow(2, round(log2(length + 1), 1))"), "toxic"
    ).count()
    best_scores, lengths, toxic, counts = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 4).T
    )
    has_segment = best_scores > 0
    false_omission_rate = ((toxic * counts)[~has_segment].sum() + 0.5) / (
        counts[~has_segment].sum() + 2
    )
    distribution = ExtremeValues.fit(
        best_scores[has_segment],
        lengths[has_segment],
        toxic[has_segment] > 0,
        counts[has_segment],
    )
    return ToxicityModel(
        lexicon, distribution, floor=min(float(false_omission_rate), 0.25)
    )


def _score_leave_one_out(
    lexicon: WorkerSingleton, texts: list[bytes], labels: pa.Array
) -> Columns:
    words = Words.normalised(texts)
    starts, _, scores = lexicon.get().segments(words, labels.to_numpy())
    return {
        "best": _max_per_group(words.owner[starts], scores, len(texts), 0),
        "length": words.counts,
    }


def _count_preceding_repeats(values: np.ndarray) -> np.ndarray:
    """Count the consecutive equal values immediately preceding each value."""
    indices = np.arange(len(values))
    return indices - np.maximum.accumulate(
        np.where(np.diff(values, prepend=-1) != 0, indices, 0)
    )


def _max_per_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int, default: float
) -> np.ndarray:
    max_values = np.full(num_groups, default, values.dtype)
    np.maximum.at(max_values, group_ids, values)
    return max_values
