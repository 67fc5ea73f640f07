import itertools
from collections import Counter

import numpy as np
import pytest

from scorewatch.llm import queries
from scorewatch.llm.jaccard_join import (
    SIGNATURE_SIZE,
    BayesianVerifier,
    JaccardJoin,
    posterior_above_threshold,
)
from scorewatch.llm.minhash import MinHash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    make_df,
    prose,
    expected_components,
    to_sorted_tuples,
)

NEAR_DUPLICATE_TEXTS = [
    replace_random_words(prose(group, 150), variant, variant % 5)
    for group in range(3)
    for variant in range(45)
]
CHAINED_TEXTS = list(
    itertools.accumulate(
        range(15),
        lambda text, seed: replace_random_words(text, seed, 2),
        initial=prose(9, 150),
    )
)
# Sharing 40 of 50 shingles is exactly at the Jaccard threshold; 40 of 51 is just below it.
BORDERLINE_TEXTS = [prose(20, 44), prose(20, 54), prose(21, 44), prose(21, 55)]
LONG_TEXTS = [prose(30, 20_000), replace_random_words(prose(30, 20_000), 0, 50)]
DOCS = (
    list(
        enumerate(
            [
                *NEAR_DUPLICATE_TEXTS,
                *CHAINED_TEXTS,
                *BORDERLINE_TEXTS,
                *LONG_TEXTS,
                "Too short",
                "too\nSHORT",
                "too short too",
            ]
        )
    )
    + EDGE_CASE_ROWS * 2
)


def brute_force(docs):
    """Return each row's key, the smallest key in its cluster, and its degree in the similarity graph."""
    shingles_by_key = {}
    for index, (doc_id, text) in enumerate(docs):
        words = (text or "").lower().split()
        shingles = {
            " ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        shingles_by_key[doc_id is not None, doc_id, index] = shingles
    pairs = (
        (a, b, len(x & y), len(x) + len(y))
        for (a, x), (b, y) in itertools.combinations(shingles_by_key.items(), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap, total_size in pairs
        if overlap and 5 * overlap >= 4 * (total_size - overlap)
    ]
    degrees = Counter(itertools.chain(*edges))
    return [
        (key, representative, degrees[key])
        for key, representative in expected_components(shingles_by_key, edges).items()
    ]


def expected_clusters(docs):
    return to_sorted_tuples(
        (key[1], representative[1], degree)
        for key, representative, degree in brute_force(docs)
    )


def test_clusters_and_degrees_match_brute_force_when_large_buckets_are_split(spark):
    assert to_sorted_tuples(
        JaccardJoin(block_texts=7).classes(make_df(spark, DOCS)).collect()
    ) == expected_clusters(DOCS)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [(*row, "d", None, "w") for row in DOCS]
    docs_df = make_df(
        spark,
        rows,
        "doc_id long, text string, doc string, repeated string, weight string",
    )
    expected = [
        rows[key[2]]
        for key, representative, _ in brute_force(DOCS)
        if key == representative
    ]
    assert to_sorted_tuples(
        JaccardJoin(block_texts=7).keep_first_of_each_class(docs_df).collect()
    ) == to_sorted_tuples(expected)


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    density = grid**22 * (1 - grid) ** 10
    assert posterior_above_threshold(0.8, 22, 32) == pytest.approx(
        density[grid >= 0.8].sum() / density.sum(), rel=1e-3
    )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    texts = [
        prose(seed, num_words) for seed in range(300) for num_words in (104, 84, 54)
    ]
    signatures = MinHash("word", 5, 32, 5).shingles(texts).signatures(SIGNATURE_SIZE)
    verifier = BayesianVerifier(0.8, 1e-5)
    full_text_indices = np.arange(0, len(texts), 3)
    assert (
        signatures[full_text_indices] == signatures[full_text_indices + 1]
    ).mean() == pytest.approx(0.8, abs=0.01)
    assert (
        len(verifier.survivors(signatures, full_text_indices, full_text_indices + 1))
        == 300
    )
    assert (
        len(verifier.survivors(signatures, full_text_indices, full_text_indices + 2))
        == 0
    )


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin().classes(make_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_provided_dataset(spark, small_dir):
    docs = (
        queries.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert to_sorted_tuples(
        queries.near_duplicate_classes(spark, small_dir).collect()
    ) == expected_clusters(docs)
