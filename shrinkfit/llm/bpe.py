"""Encode documents as BPE token ids and decode them, without a shuffle.

`tokenizer_path` is the local path to a byte-level or word-level BPE `tokenizer.json` file. It is read once on the
driver and serialized with the job. Rows are processed independently, so document ids and duplicate rows don't matter.
"""

from __future__ import annotations

from hashlib import sha256
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkfit.llm.frames import computed, restore_columns, stash_columns
from shrinkfit.llm.texts import Texts

if TYPE_CHECKING:
    from shrinkfit.llm.bpe_codec import Codec


def encode(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Tokenize each text without truncation, adding `token_ids` and the token count `n_tokens`.

    Null text is treated as empty and has no tokens. Special tokens are not added, but any that appear in the text are
    encoded as their ids. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    codec = _load_codec(tokenizer_path)
    tokens = computed(
        lambda batch: pa.record_batch({"ids": codec.encode(batch["text"])}),
        "ids array<int>",
        "text",
    )
    df = _prepare_text(docs).withColumn("token_ids", tokens["ids"])
    return restore_columns(df, "token_ids", n_tokens=F.size("token_ids").cast("bigint"))


def decode(df: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Decode `token_ids` into a `decoded` column, including special tokens.

    Null lists count as empty, and null or unknown ids are skipped. Without a decoder, tokens are joined with spaces.
    """
    codec = _load_codec(tokenizer_path)
    text = computed(
        lambda batch: pa.record_batch({"text": codec.decode(batch["ids"])}),
        "text string",
        "ids",
    )
    return restore_columns(
        stash_columns(df, ids=F.col("token_ids").cast("array<int>")),
        decoded=text["text"],
    )


def encode_with_digest(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Like `encode`, but also decode the ids in the same pass and add the decoded text's digest as `decoded_sha256`."""
    codec = _load_codec(tokenizer_path)

    def encode_and_digest_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = codec.encode(batch["text"])
        digests = [
            sha256(text).hexdigest()
            for text in codec.decode(ids).cast(pa.binary()).to_pylist()
        ]
        return pa.record_batch(
            {"token_ids": ids, "decoded_sha256": pa.array(digests, pa.string())}
        )

    result = computed(
        encode_and_digest_batch, "token_ids array<int>, decoded_sha256 string", "text"
    )
    df = _prepare_text(docs).withColumn("both", result).select("*", "both.*")
    return restore_columns(
        df,
        "token_ids",
        n_tokens=F.size("token_ids").cast("bigint"),
        decoded_sha256=df.decoded_sha256,
    )


def round_trip(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Encode and decode in one pass, adding `n_tokens`, `packed_ids` (little-endian, 32 bits each) and `decoded`."""
    codec = _load_codec(tokenizer_path)

    def round_trip_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = codec.encode(batch["text"])
        offsets = ids.offsets.to_numpy().astype(np.int64)
        packed = Texts(
            ids.values.to_numpy().astype("<u4").view(np.uint8), 4 * offsets
        ).to_arrow()
        return pa.record_batch(
            {
                "n_tokens": np.diff(offsets),
                "packed_ids": packed,
                "decoded": codec.decode(ids),
            }
        )

    result = computed(
        round_trip_batch, "n_tokens bigint, packed_ids binary, decoded string", "text"
    )
    return restore_columns(
        _prepare_text(docs).withColumn("both", result).select("*", "both.*"),
        "n_tokens",
        "packed_ids",
        "decoded",
    )


def _load_codec(tokenizer_path: str | Path) -> Codec:
    """Load the codec, importing it lazily because only this operator needs the `regex` and `tokenizers` packages."""
    from shrinkfit.llm.bpe_codec import Codec

    return Codec(tokenizer_path)


def _prepare_text(docs: DataFrame) -> DataFrame:
    return stash_columns(docs, text=F.make_valid_utf8(F.col("text").cast("string")))
