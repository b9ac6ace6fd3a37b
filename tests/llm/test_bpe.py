import random
import struct
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shrinkfit.llm import bpe
from shrinkfit.llm.bpe_codec import Codec
from shrinkfit.llm.queries import tokenizer_path
from shrinkfit.sources.tables import create_small_df
from tests.llm import corpora

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "it's",
        "'LL",
        "!'s",
        "1234",
        "½²",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "　",
        "​",
        "\0",
        "a" * 37,
        "=" * 70,
    ),
    *("ΟΔΟΣ", "İ", "é", "́", "ß", "한", "한", "質問", "😀", "the", "ing"),
]


@cache
def both(name):
    path = tokenizer_path().with_name(name)
    return Codec(path), Tokenizer.from_file(str(path))


def assert_matches_library(name, texts):
    codec, hf_tokenizer = both(name)
    expected = [
        hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == expected
    assert codec.decode(token_ids).to_pylist() == [
        hf_tokenizer.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_edge_case_texts_match_hf_tokenizer(name, texts):
    assert_matches_library(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_latin_characters_match_hf_tokenizer(name):
    assert_matches_library(
        name, [f"a{chr(code)}b {chr(code) * 2}  !{chr(code)}1" for code in range(0x400)]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_very_long_words_match_hf_tokenizer(name):
    rng = random.Random(0)
    alphabets = [
        "a",
        "ab",
        "acgt",
        "-=",
        "ha",
        "etaoinshrdlu",
        ["a" * 50, "h", "o" * 33, "n"],
        ["!" * 41, ".", "?!"],
    ]
    assert_matches_library(
        name, ["".join(rng.choices(alphabet, k=20_000)) for alphabet in alphabets]
    )


def test_encodes_and_decodes_each_dataframe_row(spark):
    rows = [
        *corpora.generate_duplicate_texts(),
        (None, "Null id"),
        (1, "twice"),
        (1, "twice"),
        (2, "long text " * 300_000),
    ]
    docs_df = corpora.with_clashing_columns(
        corpora.create_documents_df(spark, rows), "n_tokens"
    )
    hf_tokenizer = both(TOKENIZER_FILES[0])[1]
    path = tokenizer_path()
    result_df = bpe.decode(
        bpe.encode(
            bpe.round_trip(docs_df, path).withColumnRenamed("decoded", "at_once"), path
        ),
        path,
    )
    assert result_df.count() == len(rows)
    for row in result_df.collect():
        ids = hf_tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens, row.packed_ids) == (
            ids,
            len(ids),
            struct.pack(f"<{len(ids)}I", *ids),
        )
        assert (
            row.decoded
            == row.at_once
            == hf_tokenizer.decode(ids, skip_special_tokens=False)
        )
    corpora.assert_columns_preserved(bpe.encode(docs_df.limit(3), path), "n_tokens")
    assert bpe.round_trip(docs_df.limit(0), path).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    df = create_small_df(
        spark, [(None,), ([320, None, -1, 10**6, 321],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(df, tokenizer_path()).collect()] == [
        "",
        "a</w> b</w>",
    ]
