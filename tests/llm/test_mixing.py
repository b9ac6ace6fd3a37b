import random
from collections import Counter

import pytest

from shrinkfit.llm import queries
from shrinkfit.llm.mixing import MixingRecipe, allocate_word_budget, mix_corpus
from shrinkfit.sources.tables import read_table, create_small_df
from tests.comparison import collect_sorted_tuples
from tests.llm import brute_force, corpora


def create_corpus_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, text string, source string")


def generate_imbalanced_sources():
    """Return rows for sources B, a, é and null (in code-point order), with 10, 100, 690 and 200 words."""
    rng = random.Random(0)
    sources = ["B"] + ["a"] * 10 + ["é"] * 69 + [None] * 20
    rows = [
        (doc_id, " \n".join(corpora.words(rng, 10)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (None, None, "a"), (500, "\t", None)]


def test_redistributes_excess_from_capped_sources_and_meets_budgets_exactly(
    no_broadcast,
):
    result = allocate_word_budget(
        create_corpus_df(no_broadcast, generate_imbalanced_sources()),
        MixingRecipe((5, 7, 1)),
    ).collect()
    # B is capped first. Of the remaining 970 words, a would get 522 but is capped at 300. The last two split 670 1:5.
    targets = {"B": 30, "a": 300, "é": 670 / 6, None: 670 * 5 / 6}
    assert {row.source: row.target for row in result} == pytest.approx(targets)
    assert {row.source: row.source_size for row in result} == {
        "B": 10,
        "a": 100,
        "é": 690,
        None: 200,
    }
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        assert sum(row.taken for row in source_rows) == round(target)
        assert sum(row.taken % 10 > 0 for row in source_rows) <= 1
        assert all(
            abs(row.taken - row.size * target / row.source_size) <= row.size
            for row in source_rows
        )


def test_mix_matches_allocation_regardless_of_partitioning(spark):
    docs_df = create_corpus_df(spark, generate_imbalanced_sources())
    recipe = MixingRecipe({"a": 1, None: 2.5}, share=0.555)
    word_counts = Counter()
    texts = {doc_id: text for doc_id, text, _ in generate_imbalanced_sources()}
    for row in mix_corpus(docs_df.repartition(7), recipe).collect():
        assert (
            texts[row.doc_id].startswith(row.text)
            and len(row.text.split()) == row.n_words
        )
        word_counts[row.doc_id] += row.n_words
    assert word_counts.total() == 555
    assert sorted(word_counts.items()) == collect_sorted_tuples(
        allocate_word_budget(docs_df, recipe)
        .filter("taken > 0")
        .select("doc_id", "taken")
    )


def test_source_mix_query_matches_brute_force(spark, larger_tables):
    docs = (
        read_table(spark, larger_tables, "documents")
        .selectExpr("*", "xxhash64(0, doc_id, text) AS key")
        .collect()
    )
    doc_sizes = [
        (row.source, row.key, len(corpora.WORD_PATTERN.findall(row.text or "")))
        for row in docs
    ]
    expected = zip(
        (row.doc_id for row in docs),
        brute_force.count_sampled_words(doc_sizes, (5, 2, 1), max_epochs=3),
    )
    assert collect_sorted_tuples(
        queries.source_mix(spark, larger_tables).select("doc_id", "taken")
    ) == sorted(expected)


def test_duplicate_rows_share_the_remaining_budget(spark):
    docs_df = corpora.with_clashing_columns(
        create_corpus_df(spark, [(None, "a b c d", "x")] * 5), "taken"
    )
    result = allocate_word_budget(docs_df, MixingRecipe([1], share=0.5))
    assert collect_sorted_tuples(result.select("taken")) == [
        (0,),
        (0,),
        (2,),
        (4,),
        (4,),
    ]
    corpora.assert_columns_preserved(result, "taken")


def test_counts_and_truncates_very_long_text(spark):
    result = mix_corpus(
        create_corpus_df(spark, [(1, "word " * 1_000_000, "x")]),
        MixingRecipe([1], share=1.5),
    )
    sizes_df = result.selectExpr("epoch", "n_words", "length(text)")
    assert collect_sorted_tuples(sizes_df) == [
        (0, 10**6, 5 * 10**6),
        (1, 500_000, 2_499_999),
    ]


def test_handles_empty_input_and_null_text(spark):
    assert (
        allocate_word_budget(create_corpus_df(spark, []), MixingRecipe([1])).collect()
        == []
    )
    assert collect_sorted_tuples(
        allocate_word_budget(
            create_corpus_df(spark, [(1, None, None)]), MixingRecipe([1])
        )
    ) == [(1, None, None, 0, 0, 0.0, 0)]
