"""Tests for detecting benchmark contamination in documents. All benchmark items and documents are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shrinkfit.llm.decontamination import drop_contaminated, find_contamination
from shrinkfit.llm.wu_manber import PhraseTable, HashedWords
from shrinkfit.sources.scratch import materialize
from shrinkfit.sources.tables import create_small_df
from tests.comparison import collect_sorted_tuples
from tests.llm import corpora

WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def create_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


def tokenize_words(text):
    return WORD_PATTERN.findall((text or "").encode().lower())


def brute_force_contamination(text, items, window):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item))
        for item_id, item in items
        if tokenize_words(item)
    ):
        ngram_size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + ngram_size]) in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            matched_ids.add(item_id)
    return (
        len(words),
        [words[i] for i in sorted(hit_positions)],
        sorted(map(str, matched_ids - {None})),
    )


def generate_contaminated_corpus(seed):
    rng = random.Random(seed)
    shared_suffix = corpora.words(rng, 12)
    passages = [
        corpora.words(rng, rng.randint(1, 30)) + shared_suffix * (i % 4 == 0)
        for i in range(30)
    ]
    passages += [["ha"] * 11, ["7"], ["ha", "ho"]]
    items = [(7 * i, " ".join(words)) for i, words in enumerate(passages)]
    items += [
        items[0],
        (0, items[5][1]),
        (None, "no id at all"),
        (1, None),
        (2, ""),
        (3, "?!"),
    ]
    bodies = [["ha"] * 700, ["no", "id", "at", "all"], passages[1][:5], passages[1][5:]]
    for _ in range(150):
        excerpts = [
            rng.choice(passages)[rng.randint(0, 3) : rng.randint(5, 45)]
            for _ in range(rng.randint(0, 3))
        ]
        bodies.append(
            [
                word
                for excerpt in excerpts
                for word in corpora.words(rng, rng.choice([0, 1, 150])) + excerpt
            ]
        )
    texts = [
        "".join(word + rng.choice([" "] * 9 + [", ", "\n", "_", "\0"]) for word in body)
        for body in bodies
    ]
    return items, list(
        enumerate(texts + [text.upper() for text in texts[:20]] + [None, ""])
    )


@pytest.mark.parametrize(
    ("session", "window", "shard_bytes"),
    [("spark", 10, 10**6), ("spark", 2, 10**6), ("no_broadcast", 10, 3_000)],
)
def test_hits_match_brute_force_sliding_window(request, session, window, shard_bytes):
    spark, (items, rows) = request.getfixturevalue(
        session
    ), generate_contaminated_corpus(window)
    result = find_contamination(
        corpora.create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        window,
        shard_bytes,
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        hit_words = [
            word
            for span in row.hit_spans
            for word in WORD_PATTERN.findall(row.text.encode().lower()[slice(*span)])
        ]
        assert (row.n_words, hit_words, row.item_ids) == brute_force_contamination(
            row.text, items, window
        )
        assert row.n_hit == len(hit_words)


def test_search_skips_most_positions_in_uncontaminated_text(monkeypatch):
    rng = random.Random(0)
    benchmark, document = (
        HashedWords.of(pa.array([" ".join(corpora.words(rng, size))]))
        for size in (500, 20_000)
    )
    table = PhraseTable(benchmark, np.arange(491), 10)
    lookup_counts = []
    original_slots = PhraseTable._slots
    monkeypatch.setattr(
        PhraseTable,
        "_slots",
        lambda *args: lookup_counts.append(len(args[2])) or original_slots(*args),
    )
    assert not len(table.search(document)[0])
    assert sum(lookup_counts) < 20_000 / 6


def test_hash_collisions_are_not_reported_as_matches():
    benchmark, document = (
        HashedWords.of(pa.array([text]))
        for text in ("one two three four", "one two tree four one two three")
    )
    benchmark, document = (
        words._replace(hashes=np.ones_like(words.hashes))
        for words in (benchmark, document)
    )
    match_starts, phrase_ids = PhraseTable(benchmark, np.arange(2), 3).search(document)
    assert (match_starts.tolist(), phrase_ids.tolist()) == ([4], [0])


def test_matches_do_not_cross_document_boundaries():
    table = PhraseTable(HashedWords.of(pa.array(["a b c d"])), np.arange(1), 4)
    assert table.search(HashedWords.of(pa.array(["a b", None, "c d", "a b c d"])))[
        0
    ].tolist() == [4]


def test_single_shard_benchmark_avoids_shuffle(spark):
    docs_df = materialize(corpora.create_documents_df(spark, [(1, "a b")]))
    plan = (
        find_contamination(docs_df, create_benchmark_df(spark, [(1, "a")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_handles_edge_case_rows_column_collisions_and_empty_inputs(spark):
    rows = [
        (None, "the secret answer"),
        (1, None),
        (2, "clean " * 900_000 + "Secret, answer!"),
        (3, "x"),
        (3, "x"),
    ]
    docs_df = corpora.with_clashing_columns(
        corpora.create_documents_df(spark, rows), "n_words", "n_hit"
    )
    benchmark_df = corpora.with_clashing_columns(
        create_benchmark_df(spark, [(10, "secret answer"), (9, "ANSWER")])
    )
    result_df = find_contamination(docs_df, benchmark_df).drop("text")
    assert collect_sorted_tuples(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == [
        (None, 3, 2, ["10", "9"]),
        (1, 0, 0, []),
        (2, 900_002, 2, ["10", "9"]),
        (3, 1, 0, []),
        (3, 1, 0, []),
    ]
    corpora.assert_columns_preserved(result_df, "n_words", "n_hit")
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert (
        find_contamination(docs_df, benchmark_df.limit(0)).filter("n_hit > 0").isEmpty()
    )

    clean_df = drop_contaminated(docs_df, benchmark_df, max_share=0.01)
    assert clean_df.dtypes == docs_df.dtypes and collect_sorted_tuples(
        clean_df.select("doc_id")
    ) == [(1,), (2,), (3,), (3,)]
