import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shrinkfit.llm.nystrom_svm import BIAS, SvmModel
from shrinkfit.llm.sentences import WINDOW_BYTES, Sentences
from shrinkfit.llm.string_kernel import SubsequenceKernel
from shrinkfit.llm.toxicity import score_toxicity, train_toxicity_model
from shrinkfit.llm.toxicity_model import ToxicityScorer
from shrinkfit.sources.tables import create_small_df
from tests.comparison import collect_sorted_tuples
from tests.llm import corpora

# The insulting and deliberately misspelled sentences are synthetic test data.
INSULTS = ["nincompoop", "blockhead", "dimwit"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (None, "no id"),
        (900, None),
        (901, ""),
        (902, "a" * 200_000),
        (903, "b" * 200_000),
    ]
    labels = [(None, 1), (900, 1), (901, 1), (902, 0), (903, 1), (1, None), (0, 0)]
    for doc_id in range(300):
        sentences = [
            corpora.words(rng, rng.randint(2, 9)) for _ in range(rng.randint(1, 4))
        ]
        if doc_id % 4 == 0:
            rng.choice(sentences).insert(1, rng.choice(INSULTS))
        rows.append((doc_id, ". ".join(map(" ".join, sentences))))
        labels.append((doc_id, int(doc_id % 4 == 0)))
    docs_df = corpora.with_clashing_columns(
        corpora.create_documents_df(spark, rows + rows[:9]), "toxic", "ticket"
    )
    return train_toxicity_model(
        docs_df, create_small_df(spark, labels, LABELS_SCHEMA), n_landmarks=128
    )


def features(text, kernel):
    data, weights, sum_of_squares = text.encode(), Counter(), 0
    for start in range(len(data)):
        next_positions = range(len(data))[
            start + 1 : start + kernel.length + kernel.max_gaps
        ]
        for positions in combinations(next_positions, kernel.length - 1):
            gaps = positions[-1] - start + 1 - kernel.length
            weights[bytes(data[i] for i in (start, *positions))] += kernel.decay**gaps
            sum_of_squares += kernel.decay ** (2 * gaps)
    return Counter(
        {key: weight / sum_of_squares**0.5 for key, weight in weights.items()}
    )


def compute_reference_kernels(texts, landmarks, kernel):
    landmark_features = [features(landmark, kernel) for landmark in landmarks]
    text_features = [features(text, kernel) for text in texts]
    return np.array(
        [
            [
                sum(a[key] * b[key] for key in a.keys() & b.keys())
                for b in landmark_features
            ]
            for a in text_features
        ]
    )


def compute_holdout_flag_rates(spark, texts):
    """Train on all but the last 200 texts and return the holdout flag rate per label. Every fourth text is toxic."""
    docs_df = corpora.create_documents_df(spark, list(enumerate(texts)))
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    is_holdout = F.col("doc_id") >= len(texts) - 200
    scored_df = score_toxicity(
        docs_df.filter(is_holdout),
        train_toxicity_model(docs_df, labels_df.filter(~is_holdout)),
    )
    return dict(scored_df.groupBy(F.expr("doc_id % 4 = 0")).avg("predicted").collect())


@pytest.mark.parametrize(
    "kernel",
    [SubsequenceKernel(), SubsequenceKernel(2, 1, 0.5), SubsequenceKernel(5, 0)],
)
def test_kernel_counts_gapped_subsequences(kernel):
    words = [" dimwit ", " dimxwit ", "", "a", " dim wit", "bananas", "überall"]
    expected = compute_reference_kernels(words, words, kernel)
    np.testing.assert_allclose(
        kernel.matrix(pa.array(words), pa.array(words)), expected, atol=1e-9
    )
    scorer = ToxicityScorer(SvmModel(kernel, pa.array(words[:5]), np.arange(5.0) - 2))
    expected_margins = expected[:, :5] @ scorer.machine.coefficients + BIAS
    np.testing.assert_allclose(
        scorer.margins_of(pa.array(words)), expected_margins, atol=1e-7
    )


def test_windows_cross_word_but_not_sentence_boundaries():
    sentences = Sentences.of(
        pa.array(["Go, NOW - go! internationalization considerations", None, "你好吗"])
    )
    (windows,) = sentences.windows()
    assert sentences.text_offsets.tolist() == [0, 2, 2, 3]
    assert sentences.spell(windows.starts, windows.stops).to_pylist() == [
        *(" go ", " go now ", " go now go ", " now ", " now go ", " go "),
        *(
            " internationalization ",
            " internationalization considerations ",
            " considerations ",
        ),
        *(" 你", " 你好", " 你好吗 ", "好", "好吗 ", "吗 "),
    ]


def test_scores_match_reference_kernel_sum_over_landmarks(spark, model):
    kernel, landmarks, coefficients = model.machine

    def compute_reference_score(text):
        margins, toxic_spans = [], 0
        for words in map(str.split, text.split(". ")):
            sentence_margins = []
            for start in range(len(words)):
                ngrams = (
                    f" {' '.join(words[start:stop])} "
                    for stop in range(start + 1, len(words) + 1)
                )
                windows = [
                    ngram
                    for n, ngram in enumerate(ngrams)
                    if n < 2 or len(ngram.encode()) <= WINDOW_BYTES
                ]
                sentence_margins.append(
                    max(
                        compute_reference_kernels(
                            windows, landmarks.to_pylist(), kernel
                        )
                        @ coefficients
                    )
                    + BIAS
                )
            toxic_spans += (
                np.diff(np.clip(np.add(sentence_margins, 0.5), 0, 1), prepend=0)
                .clip(0)
                .sum()
            )
            margins += sentence_margins
        calibration_features = [
            np.clip(max(margins), -1, 1),
            np.log1p(toxic_spans),
            min(toxic_spans, 1) * np.log1p(len(margins) / 10),
            1,
        ]
        return 1 / (1 + np.exp(-model.calibration @ calibration_features))

    texts = [
        "ka dimwit lo tu. a blockxhead and a nincompoop",
        "a dim wit on the block. né ßa",
        "blockhe",
        "ven osh",
    ]
    result = score_toxicity(
        corpora.create_documents_df(spark, list(enumerate(texts))), model
    )
    assert [
        score for _, score in collect_sorted_tuples(result.select("doc_id", "score"))
    ] == pytest.approx(list(map(compute_reference_score, texts)))


def test_detects_insult_made_of_two_benign_words(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(600):
        prefix, filler, suffix = (
            corpora.words(rng, rng.randint(1, 6)) for _ in range(3)
        )
        middle = (
            ["drop", "dead", *filler] if doc_id % 4 == 0 else ["drop", *filler, "dead"]
        )
        texts.append(" ".join(prefix + middle + suffix))
    rates = compute_holdout_flag_rates(spark, texts)
    assert rates[True] >= 0.9 and rates[False] <= 0.02


def test_detects_insults_in_long_texts_without_spaces(spark):
    rng, texts = random.Random(0), []
    scripts = [
        ([chr(0x4E00 + 7 * n) for n in range(300)], 84, "笨蛋"),
        (string.ascii_lowercase, 250, "nincompoop"),
    ]
    for doc_id in range(600):
        alphabet, length, insult = rng.choice(scripts)
        characters = rng.choices(alphabet, k=length)
        characters.insert(rng.randrange(length), insult if doc_id % 4 == 0 else "")
        texts.append("".join(characters))
    rates = compute_holdout_flag_rates(spark, texts)
    assert rates[True] >= 0.9 and rates[False] <= 0.02


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    obfuscated_insults = [
        "Dimwit!",
        "d.i.m.w.i.t",
        "d i m w i t",
        "blockxhead",
        "blocckhead",
        "nincmpoop",
        "ninxcompxoop",
    ]
    clean_text = " ".join(corpora.words(random.Random(1), 40))
    texts = [f"ka {insult} lotu" for insult in obfuscated_insults] + [
        clean_text,
        "a dim light on the block",
    ]
    result = score_toxicity(
        corpora.create_documents_df(spark, list(enumerate(texts))), model
    )
    assert [
        predicted
        for _, predicted in collect_sorted_tuples(result.select("doc_id", "predicted"))
    ] == [1] * 7 + [0] * 2


def test_edge_case_rows_have_valid_scores(spark, model):
    long_text = "kalo tuven. " * 700_000
    rows = [
        (None, "dimwit"),
        (1, None),
        (2, ""),
        (3, "?!"),
        (3, "?!"),
        (4, long_text),
        (5, long_text + "dimwit " * 9),
    ]
    docs_df = corpora.with_clashing_columns(
        corpora.create_documents_df(spark, rows), "score"
    )
    result = score_toxicity(docs_df, model).drop("text").filter("score BETWEEN 0 AND 1")
    assert [
        predicted
        for _, predicted in collect_sorted_tuples(result.select("doc_id", "predicted"))
    ] == [1, 0, 0, 0, 0, 0, 1]
    corpora.assert_columns_preserved(result, "score")
    assert score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    docs_df = corpora.create_documents_df(spark, [(1, "some words"), (2, "")])
    model = train_toxicity_model(docs_df, create_small_df(spark, labels, LABELS_SCHEMA))
    assert (
        collect_sorted_tuples(score_toxicity(docs_df, model).select("predicted"))
        == [(predicted,)] * 2
    )
