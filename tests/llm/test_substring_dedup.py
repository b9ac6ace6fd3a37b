import random

import pytest

from shrinkfit.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_words
from tests.comparison import collect_sorted_tuples
from tests.llm import brute_force, corpora


def assert_matches_brute_force(spark, rows, window):
    words_by_doc = {
        doc_id: tuple(corpora.WORD_PATTERN.findall(text or "")) for doc_id, text in rows
    }
    removed_by_doc = brute_force.find_repeated_positions(words_by_doc, window)
    result = remove_repeated_words(
        corpora.create_documents_df(spark, rows), window
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        words, removed_positions = words_by_doc[row.doc_id], removed_by_doc[row.doc_id]
        assert corpora.WORD_PATTERN.findall(row.text or "") == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert list(map(tuple, row.removed_spans)) == brute_force.find_maximal_runs(
            removed_positions
        )
        assert removed_positions or row.text == dict(rows)[row.doc_id]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [2, 20, 50])
def test_removals_match_brute_force(spark, window):
    assert_matches_brute_force(spark, corpora.generate_duplicate_texts(), window)


def test_detects_minimum_length_duplicate_at_every_offset_pair(no_broadcast):
    rng, texts = random.Random(1), []
    for offsets in ((a, b) for a in range(13) for b in range(13)):
        passage = corpora.words(rng, 20)
        texts += [" ".join(corpora.words(rng, offset) + passage) for offset in offsets]
    assert_matches_brute_force(no_broadcast, list(enumerate(texts)), 20)


def test_texts_longer_than_a_batch_are_not_truncated(spark):
    words = corpora.words(random.Random(2), 300_000)
    rows = [
        (1, " ".join(words + words[5:30])),
        (2, " ".join(words[-20:])),
        (3, "ha " * 100_000),
    ]
    assert_matches_brute_force(spark, rows, 20)


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    rows = [
        (None, "a b c"),
        (None, "x y"),
        (7, "a b"),
        (7, "a b"),
        (8, "p q r"),
        (8, "p q s"),
    ]
    result = collect_sorted_tuples(
        remove_repeated_words(corpora.create_documents_df(spark, rows), 2).select(
            "doc_id", "text"
        )
    )
    assert result[:4] == [(None, "c"), (None, "x y"), (7, "a b"), (7, "a b")]
    assert result[4:] in ([(8, "p q r"), (8, "s")], [(8, "p q s"), (8, "r")])


def test_handles_column_name_collisions_and_empty_input(spark):
    docs_df = corpora.with_clashing_columns(
        corpora.create_documents_df(spark, [(1, "a b"), (2, "a b")]), "n_words"
    )
    corpora.assert_columns_preserved(remove_repeated_words(docs_df, 2), "n_words")
    assert remove_repeated_words(docs_df.limit(0)).collect() == []
