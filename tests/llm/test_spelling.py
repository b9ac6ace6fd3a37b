"""Tests for spelling variant grouping and its k-d tree. All words and misspellings are synthetic."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shrinkfit.llm import spelling
from shrinkfit.llm.kd_tree import KdTree
from shrinkfit.llm.spelling import group_spelling_variants, extract_words
from shrinkfit.sources.tables import create_small_df
from tests.comparison import collect_sorted_tuples
from tests.llm import brute_force, corpora


def create_occurrences_df(spark, counts):
    counts_df = create_small_df(
        spark, counts.items(), "word string, n int"
    ).repartition(3)
    return counts_df.select(F.explode(F.array_repeat("word", "n")).alias("word"))


def generate_misspelled_words(seed, count):
    rng = random.Random(seed)
    letters = "aabcdeeéß質😀"
    words = [
        "".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(count // 10)
    ]
    while len(words) < count:
        word = rng.choice(words)
        position = rng.randrange(len(word) + 1)
        words.append(
            word[:position]
            + rng.choice(["", *letters])
            + word[position + rng.randint(0, 1) :]
            or "a"
        )
    return {word: rng.choice([1, 1, 2, 5, 5, 25, 125]) for word in words}


def find_nearby_leaves(tree, queries, max_surplus, max_deficit):
    return sorted(
        pair
        for batch in tree.leaves_near(queries, max_surplus, max_deficit)
        for pair in zip(*batch)
    )


@pytest.mark.parametrize(("over", "under"), [(0, 0), (1, 0), (1, 1), (3, 2)])
def test_range_search_returns_exactly_the_points_in_range(over, under):
    rng = np.random.default_rng(0)
    points = np.unique(rng.poisson([0.2, 0.5, 1, 1, 90], (700, 5)), axis=0).astype(
        np.int32
    )
    queries = rng.poisson([0.2, 0, 3, 1, 90], (200, 5)).astype(np.int32)
    tree, leaves = KdTree.build(points)
    deltas = queries[:, None] - points
    query_indices, point_indices = np.nonzero(
        (deltas.clip(0).sum(axis=2) <= over) & ((-deltas).clip(0).sum(axis=2) <= under)
    )
    assert len(query_indices) and find_nearby_leaves(
        tree, queries, over, under
    ) == sorted(zip(query_indices, leaves[point_indices]))


def test_tree_built_from_sample_assigns_every_vector_to_exactly_one_cell():
    rng = np.random.default_rng(0)
    sample, out_of_sample = (
        rng.poisson(mean, (500, 6)).astype(np.int32) for mean in (1, 4)
    )
    tree, leaves = KdTree.build(sample, leaf_size=20)
    assert np.bincount(leaves).max() <= 20
    assignments = find_nearby_leaves(
        tree.filling_space(), np.vstack((sample, out_of_sample)), 0, 0
    )
    assert [row for row, _ in assignments] == list(range(1000))
    assert [leaf for _, leaf in assignments[:500]] == leaves.tolist()


@pytest.mark.parametrize(
    ("session", "cell_letters"), [("spark", 10**6), ("no_broadcast", 200)]
)
def test_groups_match_brute_force(request, session, cell_letters):
    counts = generate_misspelled_words(0, 1500)
    occurrences_df = create_occurrences_df(request.getfixturevalue(session), counts)
    expected = brute_force.spelling_groups(counts)
    assert any(form and root != form for _, form, root, *_ in expected)
    assert (
        collect_sorted_tuples(
            group_spelling_variants(
                occurrences_df, min_length=1, min_count=1, cell_letters=cell_letters
            )
        )
        == expected
    )


def test_large_anagram_groups_are_split_into_bounded_tiles(spark, monkeypatch):
    def checked_search(tile, original_search=spelling._search):
        assert len(tile) < 2 * 5 * 400 / 6
        return original_search(tile)

    monkeypatch.setattr(spelling, "_search", checked_search)
    counts = {
        "".join(word): 1
        for letters in ("abcdef", "abcdeg", "abcde")
        for word in permutations(letters)
    }
    result = group_spelling_variants(
        create_occurrences_df(spark, counts),
        min_length=1,
        min_count=1,
        cell_letters=400,
    )
    assert Counter(n_near for (n_near,) in result.select("n_near").collect()) == {
        2: 1440,
        12: 120,
    }


def test_handles_thresholds_ties_and_variant_chains(spark):
    counts = {
        "colour": 625,
        "colours": 125,
        "colourss": 25,
        "colourssx": 5,
        "colourz": 126,
        "color": 999,
        "coloor": 4,
    }
    counts |= {"tiesxx": 5, "tieséx": 25, "tieszx": 25}
    assert collect_sorted_tuples(
        group_spelling_variants(create_occurrences_df(spark, counts))
    ) == [
        ("colour", None, "colour", 625, 2, None),
        ("colours", "colour", "colour", 125, 3, 625),
        ("colourss", "colours", "colour", 25, 2, 125),
        ("colourssx", "colourss", "colour", 5, 1, 25),
        ("colourz", None, "colourz", 126, 2, None),
        ("tiesxx", "tieszx", "tieszx", 5, 2, 25),
        ("tieszx", None, "tieszx", 25, 2, None),
        ("tieséx", None, "tieséx", 25, 2, None),
    ]


def test_extract_words_splits_on_non_letters_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLE l'Été2x Ωmega"),
        (2, None),
        (3, ""),
        (None, "Twice"),
        (None, "Twice"),
    ]
    docs_df = corpora.with_clashing_columns(
        corpora.create_documents_df(spark, rows), "word", "run"
    )
    assert collect_sorted_tuples(extract_words(docs_df, min_length=2)) == [
        (None, "twice")
    ] * 2 + [(1, "mega"), (1, "École"), (1, "Été")]


def test_handles_very_long_words_nulls_column_name_collisions_and_empty_input(spark):
    long_word = "ab" * 60_000
    counts = {long_word: 25, long_word[1:]: 5, "c" * len(long_word): 5, None: 9, "": 9}
    occurrences_df = corpora.with_clashing_columns(
        create_occurrences_df(spark, counts), "n", "form"
    )
    assert collect_sorted_tuples(
        group_spelling_variants(occurrences_df).selectExpr(
            "length(word)", "length(root)", "n", "n_near"
        )
    ) == [
        (119_999, 120_000, 5, 1),
        (120_000, 120_000, 5, 0),
        (120_000, 120_000, 25, 1),
    ]
    assert group_spelling_variants(occurrences_df.limit(0)).collect() == []
    with pytest.raises(ValueError, match="dominance"):
        group_spelling_variants(occurrences_df, dominance=1)
