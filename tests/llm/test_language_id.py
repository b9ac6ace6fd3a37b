import base64
import random

import numpy as np
import pytest
from pyspark import cloudpickle

from shrinkfit.llm import language_id
from shrinkfit.llm.context_trees import (
    BIT_RESOLUTION,
    LanguageModels,
    train_language_models,
)
from shrinkfit.llm.language_id import identify_languages, with_code_lengths
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.tables import create_small_df
from tests.comparison import collect_sorted_tuples
from tests.llm import brute_force, corpora

TRAINING_SAMPLES = [
    ("en", "The cat sat on the mat with the other cats."),
    ("en", "there and then"),
    ("de", "Die Katze saß auf der Matte über den Dächern."),
    ("de", ""),
    ("fr", None),
    (None, "unlabelled text"),
]


def train(spark, rows=TRAINING_SAMPLES, **settings):
    return train_language_models(
        create_small_df(spark, rows, "lang string, text string"), **settings
    )


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    folder = OutputFolder(spark, tmp_path_factory.mktemp("languages"))
    train(spark).save(folder)
    return LanguageModels.load(folder)


def code_lengths(spark, texts, models, **settings):
    scored_df = with_code_lengths(
        corpora.create_documents_df(spark, list(enumerate(texts))), models, **settings
    )
    return [
        bits for _, bits in collect_sorted_tuples(scored_df.select("doc_id", "bits"))
    ]


@pytest.mark.parametrize(("order", "frequent_grams"), [(0, 1_000), (3, 20), (6, 0)])
def test_code_lengths_match_reference_ppm(spark, order, frequent_grams):
    texts = ["the Cat", "", "Dächer saßen", "質問? qx", "t", "the Cat", "qx qx qx qx"]
    samples_by_language = [
        [sample for sample_lang, sample in TRAINING_SAMPLES if sample_lang == lang]
        for lang in ("de", "en")
    ]
    reference_models = [
        brute_force.train_reference_ppm(samples, order)
        for samples in samples_by_language
    ]
    actual = code_lengths(
        spark, texts, train(spark, order=order), frequent_grams=frequent_grams
    )
    np.testing.assert_allclose(
        actual,
        [[model(text) for model in reference_models] for text in texts],
        atol=1e-5,
    )


def test_large_context_tree_is_not_pruned_or_serialized_into_tasks(
    no_broadcast, monkeypatch
):
    # Random labelled text that produces over a million distinct tree nodes.
    text = base64.b64encode(random.Random(0).randbytes(1_300_000)).decode()
    models = train(
        no_broadcast, [("large", text), *((f"rare{n}", "a") for n in range(9))]
    )
    data = b"\xff" * 3 + text.encode().lower()
    nodes = {
        data[stop - length : stop]
        for stop in range(4, len(data) + 1)
        for length in range(1, 5)
    }
    assert (
        models.terms.filter("lang = 'large' AND key > 0").count()
        == len(nodes)
        > 1_000_000
    )
    assert len(models.n_bytes) == 10

    kernels = []
    original_computed = language_id.computed
    monkeypatch.setattr(
        language_id,
        "computed",
        lambda *args: kernels.append(args[0]) or original_computed(*args),
    )
    texts = [text[:3_000], text[:3_000][::-1]]
    actual = [
        bits[0]
        for bits in code_lengths(no_broadcast, texts, models, frequent_grams=5_000)
    ]
    assert actual == pytest.approx(
        list(map(brute_force.train_reference_ppm([text], 3), texts)), abs=1e-3
    )
    assert len(cloudpickle.dumps(kernels)) < 100 * 5_000


def test_next_byte_probabilities_sum_to_one_for_any_context(spark, models):
    contexts = [
        int.from_bytes(context) for context in (b"the", b"zzz", b"\xff\xff\xff")
    ]
    ngrams_df = create_small_df(
        spark,
        [(context * 256 + byte,) for context in contexts for byte in range(256)],
        "gram bigint",
    )
    quantized_lengths = np.array(collect_sorted_tuples(models.code_lengths(ngrams_df)))[
        :, 1:
    ].reshape(len(contexts), 256, -1)
    np.testing.assert_allclose(
        np.exp2(-quantized_lengths * BIT_RESOLUTION).sum(axis=1), 1, atol=1e-6
    )


def test_predicts_expected_languages_for_edge_case_texts(spark, models):
    long_text = "the cat sat " * 200_000 + "die Katze saß " * 500_000
    rows = [
        (None, "the cat"),
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (4, long_text),
        (5, "über"),
        (5, "über"),
    ]
    docs_df = corpora.with_clashing_columns(
        corpora.create_documents_df(spark, rows), "score"
    )
    result = identify_languages(docs_df, models)
    assert [
        lang for _, lang in collect_sorted_tuples(result.select("doc_id", "lang_pred"))
    ] == "en und und und de de de".split()
    assert result.filter(
        "NOT if(lang_pred = 'und', score = 0, score BETWEEN 0.5 AND 1)"
    ).isEmpty()
    corpora.assert_columns_preserved(result, "score")


def test_handles_empty_training_set_and_empty_input(spark, models):
    docs_df = corpora.create_documents_df(spark, [(1, "the cat")])
    assert collect_sorted_tuples(identify_languages(docs_df, train(spark, []))) == [
        (1, "the cat", "und", 0.0, None)
    ]
    assert identify_languages(docs_df.limit(0), models).collect() == []
