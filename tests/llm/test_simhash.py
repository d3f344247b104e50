import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catchment.llm.hamming_join import find_hamming_edges, compute_root_masks
from catchment.llm.hamming_trie import find_spanning_edges
from catchment.llm.simhash import drop_near_duplicates, near_duplicate_classes
from catchment.plans.local import create_local_df
from tests.llm.brute_force import (
    find_connected_components,
    cluster_by_hamming_distance,
    simhash,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def generate_clustered_fingerprints(
    seed: int, n_clusters: int, cluster_size: int, n_variable_bits: int
) -> list[int]:
    """Return distinct signed fingerprints that mimic near-duplicates by varying a fixed set of bits per cluster."""
    rng, fingerprints = random.Random(seed), set()
    for _ in range(n_clusters):
        centre, bits = rng.getrandbits(64), rng.sample(range(64), n_variable_bits)
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(10)))
            for _ in range(cluster_size)
        }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


@given(st.integers(), st.integers(0, 6), st.integers(0, 40))
@settings(deadline=None, max_examples=60)
def test_trie_spanning_edges_match_brute_force_components(
    seed, max_distance, cluster_size
):
    fingerprints = generate_clustered_fingerprints(seed, 3, cluster_size, 20)
    src, dst = find_spanning_edges(
        np.zeros(len(fingerprints), int),
        np.array(fingerprints, np.int64).view(np.uint64),
        max_distance,
    )
    edges = list(zip(src.view(np.int64).tolist(), dst.view(np.int64).tolist()))
    expected = cluster_by_hamming_distance(fingerprints, max_distance)
    assert find_connected_components(fingerprints, edges) == expected
    assert len(edges) == len(fingerprints) - len(expected)


@pytest.mark.parametrize("count", [10, 10**7, 10**11])
def test_at_least_one_root_mask_excludes_all_flipped_bits(count):
    masks = compute_root_masks(count, 4)
    bits = random.Random(count).sample(range(64), 16)
    assert all(
        any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)
        for flipped_bits in combinations(bits, 4)
    )


@pytest.mark.parametrize("task_rows", [100_000, 8])
def test_splitting_skewed_subtries_preserves_connected_components(
    either_spark, task_rows
):
    fingerprints = generate_clustered_fingerprints(
        1, 1, 500, 18
    ) + generate_clustered_fingerprints(2, 30, 6, 64)
    fingerprints_df = create_local_df(
        either_spark, zip(fingerprints), "fingerprint bigint"
    )
    expected = cluster_by_hamming_distance(fingerprints, 2)
    assert 20 < len(expected) < len(fingerprints) - 100
    assert (
        find_connected_components(
            fingerprints,
            collect_sorted_rows(find_hamming_edges(fingerprints_df, 2, task_rows)),
        )
        == expected
    )


def test_near_duplicate_clusters_match_brute_force(spark):
    words = generate_text(0, 400).split(" ")
    sliding_windows = [
        " ".join(words[offset : offset + 300]) for offset in range(0, 100, 2)
    ]
    docs = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *sliding_windows,
                *(generate_text(seed % 20, 50) for seed in range(30)),
                "ONE",
            ],
            -5,
        )
    )
    fingerprints = {doc_id: simhash(text) for doc_id, text in docs}
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in cluster
            ),
        )
        for cluster in cluster_by_hamming_distance(list(fingerprints.values()), 4)
        for doc_id, fingerprint in fingerprints.items()
        if fingerprint in cluster
    ]
    actual = collect_sorted_rows(near_duplicate_classes(documents(spark, docs)))
    assert [
        (doc_id, fingerprint % 2**64, cluster_id)
        for doc_id, fingerprint, cluster_id in actual
    ] == sorted(expected)


def test_keeps_exactly_one_row_per_cluster(spark):
    a = generate_text(1, 80)
    b = generate_text(2, 80)
    long_text = generate_text(3, 450_000)
    docs = [
        (5, a),
        (5, a),
        (6, a.upper()),
        (None, a),
        (None, b),
        (None, b),
        (5, long_text),
        (8, None),
        (9, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, docs))
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert set(collect_sorted_rows(deduplicated_df.select("doc_id", "text"))) == {
        (5, a),
        (None, b),
        (5, long_text),
        (8, None),
    }
    assert deduplicated_df.count() == 4


def test_cluster_id_is_null_only_when_all_doc_ids_are_null(spark):
    docs_df = documents(spark, [(None, "a"), (3, "a"), (3, "a"), (None, "b")])
    clusters_df = near_duplicate_classes(
        with_conflicting_columns(docs_df, "fingerprint")
    ).drop("fingerprint")
    assert collect_sorted_rows(clusters_df) == [(None, None), (None, 3), (3, 3), (3, 3)]
