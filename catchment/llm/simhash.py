"""Near-duplicate detection using SimHash fingerprints.

Exact duplicates share a fingerprint and are searched only once. Edges and clusters are never collected to the driver.
"""

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from catchment.llm.batches import Columns, apply_text_udf
from catchment.llm.hamming_join import TASK_ROWS, find_hamming_edges
from catchment.llm.rows import KEY_TYPE, unused_column_name, row_key
from catchment.llm.words import Words
from catchment.operators.graph.components import connected_components
from catchment.plans.joins import lookup_join
from catchment.plans.scratch import materialize

_HASH_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def fingerprint(shingle: int = 4) -> Column:
    """Compute the SimHash of `text` as a bigint. A bit is set if it is set in more than half of the shingle hashes.

    A shingle is `shingle` consecutive words, or all words of a shorter text. Each is ASCII-lowercased, joined with
    single spaces and hashed with XXH64. Repeated shingles count every time. A text with no words has fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle), "fingerprint bigint"
    )["fingerprint"]


def near_duplicate_classes(
    docs: DataFrame, shingle: int = 4, distance: int = 4, rows_per_task: int = TASK_ROWS
) -> DataFrame:
    """Return only `doc_id`, `fingerprint` and `component_id` (the smallest id in the cluster) for each row.

    Clusters are connected components of fingerprints within Hamming distance `distance`, so all texts with no words
    share one cluster. `component_id` is null only if every id in the cluster is null.
    """
    fingerprints_df, clusters_df = _compute_duplicate_classes(
        docs, shingle, distance, rows_per_task
    )
    # With a fresh shuffle on both sides, Spark can also split skewed duplicate groups that are too small to be salted.
    return lookup_join(
        fingerprints_df,
        materialize(clusters_df.drop("key")),
        "fingerprint",
        small=False,
    ).selectExpr(
        "if(key.no_id, NULL, key.id) AS doc_id",
        "fingerprint",
        "if(first.no_id, NULL, first.id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, rows_per_task: int = TASK_ROWS
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_classes` cluster: the one with the smallest id, nulls last."""
    _, clusters_df = _compute_duplicate_classes(docs, shingle, distance, rows_per_task)
    key_col = unused_column_name(docs, "key")
    row_number_col = unused_column_name(docs, "copy")
    canonical_keys_df = clusters_df.filter("key = first").select(
        F.col("key").alias(key_col)
    )
    # Cast the key to its stored type up front so the join needs no cast and the window can reuse the join's shuffle.
    canonical_df = docs.withColumn(key_col, row_key().cast(KEY_TYPE)).join(
        canonical_keys_df, key_col
    )
    numbered_df = canonical_df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
    )
    return numbered_df.filter(F.col(row_number_col) == 1).drop(key_col, row_number_col)


def _compute_duplicate_classes(
    docs: DataFrame, shingle: int, distance: int, rows_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `fingerprint`, and each fingerprint's minimum `key` and cluster minimum (`first`)."""
    fingerprints_df = materialize(
        docs.select(row_key().alias("key"), fingerprint(shingle).alias("fingerprint"))
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    edges_df = materialize(
        find_hamming_edges(distinct_df.select("fingerprint"), distance, rows_per_task)
    )
    components_df = connected_components(edges_df, local_edges=0).withColumnRenamed(
        "vertex_id", "fingerprint"
    )
    members_df = materialize(distinct_df.join(components_df, "fingerprint"))
    canonical_keys_df = materialize(
        members_df.groupBy("component").agg(F.min("key").alias("first"))
    )
    assignments_df = lookup_join(
        members_df, canonical_keys_df, "component", small=False
    ).select("fingerprint", "first")
    return fingerprints_df, distinct_df.join(
        assignments_df, "fingerprint", "left"
    ).withColumn("first", F.coalesce("first", "key"))


def _compute_fingerprints(shingle: int, texts: list[bytes]) -> Columns:
    words = Words([text.lower() for text in texts])
    is_short = (words.counts > 0) & (words.counts < shingle)
    full_starts = words.window_starts(shingle)
    starts = np.concatenate([full_starts, words.bounds[:-1][is_short]])
    stops = np.concatenate([full_starts + shingle, words.bounds[1:][is_short]])
    hashes = np.fromiter(
        map(xxh64_intdigest, words.joined(starts, stops), repeat(_HASH_SEED)),
        "<u8",
        len(starts),
    )

    # Deriving bit counts from per-text byte histograms takes eight passes over the hashes instead of 64.
    bin_offsets = words.owner[starts] * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > words.count_per_text(starts)[:, None]
    return {
        "fingerprint": np.packbits(majority_bits, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }
