import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shrinkfit.llm.graph import label_components
from shrinkfit.llm.jaccard_join import (
    JaccardJoinLimits,
    cluster_near_duplicates,
    find_similar_pairs,
)
from shrinkfit.llm.signatures import PartEnum, SimilarityThreshold
from shrinkfit.sources.tables import create_small_df
from tests.comparison import collect_sorted_tuples
from tests.llm import brute_force, corpora

TIGHT_LIMITS = JaccardJoinLimits(crowd=3, block_sets=4)


def assert_matches_brute_force(
    spark, rows, similarity=SimilarityThreshold(), limits=JaccardJoinLimits()
):
    shingle_sets = {
        doc_id: brute_force.shingle_set(text, similarity.width) for doc_id, text in rows
    }
    component_ids = brute_force.find_connected_components(
        shingle_sets, brute_force.find_jaccard_pairs(shingle_sets, similarity.percent)
    )
    expected = sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    )
    assert (
        collect_sorted_tuples(
            cluster_near_duplicates(
                corpora.create_documents_df(spark, rows), similarity, limits
            ).drop("text")
        )
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 400),
    st.floats(0, 1),
    st.sampled_from([50, 75, 90, 100]),
    st.integers(0, 10**6),
)
def test_sets_at_the_threshold_share_a_signature(
    n_shared, split_fraction, percent, salt
):
    similarity = SimilarityThreshold(1, percent)
    n_differences = n_shared * 100 // percent - n_shared
    n_first_only = round(split_fraction * n_differences)
    words = [f"w{salt + i}" for i in range(n_shared + n_differences)]
    batch = pa.record_batch(
        {
            "text": [
                " ".join(words[: n_first_only + n_shared]),
                " ".join(words[n_first_only:]),
            ]
        }
    )
    signatures_by_parity = [
        PartEnum(similarity, parity, crowd=64).marks(batch) for parity in (0, 1)
    ]
    assert any(
        set(signatures["hash"][signatures["row"] == 0])
        & set(signatures["hash"][signatures["row"] == 1])
        for signatures in signatures_by_parity
    )


def test_clusters_match_brute_force(spark):
    assert_matches_brute_force(spark, corpora.generate_duplicate_texts())


def test_clusters_match_brute_force_with_hot_signatures_and_oversized_buckets(
    no_broadcast,
):
    assert_matches_brute_force(
        no_broadcast, corpora.generate_duplicate_texts(1), limits=TIGHT_LIMITS
    )


@pytest.mark.parametrize(
    "limits",
    [JaccardJoinLimits(crowd=10**6), JaccardJoinLimits(crowd=5, block_sets=16)],
)
def test_finds_all_similar_pairs_among_small_overlapping_sets(spark, limits):
    rng = random.Random(3)
    similarity = SimilarityThreshold(1, 75)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 12))))
        for doc_id in range(300)
    ]
    shingle_sets = {doc_id: brute_force.shingle_set(text, 1) for doc_id, text in rows}
    min_id_by_set = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    expected_pairs = brute_force.find_jaccard_pairs(
        {doc_id: shingles for shingles, doc_id in min_id_by_set.items()}, 75
    )

    pairs_df, members_df = find_similar_pairs(
        corpora.create_documents_df(spark, rows), similarity, limits
    )
    assert collect_sorted_tuples(pairs_df) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in expected_pairs
    ]
    assert collect_sorted_tuples(members_df.drop("text")) == [
        (doc_id, min_id_by_set[shingles]) for doc_id, shingles in shingle_sets.items()
    ]


def test_very_long_texts_are_compared_without_truncation(spark):
    words = corpora.words(random.Random(2), 400_000)
    word_lists = [
        words[:300_000],
        words[10_000:310_000],
        words[:200_000] + words[300_000:],
    ]
    assert_matches_brute_force(spark, list(enumerate(map(" ".join, word_lists))))


def test_handles_null_ids_ties_and_column_name_collisions(spark):
    rows = [
        (None, "a b"),
        (None, "c"),
        (5, "A  b"),
        (5, "A  b"),
        (6, "x"),
        (6, "X"),
        (7, None),
        (7, None),
    ]
    result = cluster_near_duplicates(
        corpora.with_clashing_columns(
            corpora.create_documents_df(spark, rows), "component_id"
        )
    )
    assert collect_sorted_tuples(
        result.select("doc_id", "component_id", "is_first")
    ) == [
        (None, None, True),
        (None, 5, False),
        (5, 5, True),
        (5, 5, True),
        (6, 6, False),
        (6, 6, True),
        (7, 7, True),
        (7, 7, True),
    ]
    corpora.assert_columns_preserved(result, "component_id")


def test_empty_input_returns_no_clusters(spark):
    assert (
        cluster_near_duplicates(corpora.create_documents_df(spark, [])).collect() == []
    )


def test_labels_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(200)]
        + [(1000, node) for node in range(900, 1000)]
        + [(-1, -2)]
    )
    labels = dict(
        label_components(
            create_small_df(spark, edges, "a bigint, b bigint"), links_per_task=20
        ).collect()
    )
    component_ids = brute_force.find_connected_components(labels, edges)
    assert len(set(labels.values())) == 3
    assert all(
        component_ids[label] == component_ids[node] for node, label in labels.items()
    )
