"""Batched byte-pair encoding using the vocabulary and merges from a `tokenizer.json` file."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Sequence
from functools import partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from shrinkfit.llm.arrays import (
    find_sorted,
    offsets_of,
    segment_ids,
    run_start_mask,
    run_offsets,
    stable_argsort,
)
from shrinkfit.llm.texts import Texts

# Pre-tokenizer patterns for byte-level and word-level BPE. In both, whitespace after a word starts a new pre-token.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORD_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = {"NFC": partial(unicodedata.normalize, "NFC"), "Lowercase": str.lower}
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# In the vocabulary, printable bytes map to themselves and the rest map to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(zip(_PRINTABLE, _PRINTABLE)) | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100)
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Below the combining marks, all recent Unicode versions agree on character classes, case mappings and composition.
_FIRST_COMBINING_CHAR = "\u0300"

_NO_MERGE = np.iinfo(np.int32).max
_CHUNKS_PER_ROUND = 16_384
_MAX_CACHE_BYTES = 64 << 20
_BYTES_PER_ENTRY = 130


class MergeTable:
    """BPE merge rules, stored as sorted pair keys and their ranks."""

    def __init__(self, vocabulary: dict[str, int], rules: Sequence[Sequence[str]]):
        left, right, self.products = np.array(
            [[vocabulary[token] for token in (a, b, a + b)] for a, b in rules]
        ).T
        rank_by_token = np.full(max(vocabulary.values()) + 1, -1)
        rank_by_token[self.products] = np.arange(len(rules))
        if np.any(
            np.maximum(rank_by_token[left], rank_by_token[right])
            >= np.arange(len(rules))
        ):
            raise ValueError("each merge must rank after those that make its parts")
        self.ranks = np.argsort(left << 32 | right).astype(np.int32)
        self.keys = (left << 32 | right)[self.ranks]
        self.reach = max(map(len, vocabulary))

    def apply(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to a batch of words, given each symbol's word id. Return the tokens and their word ids.

        Each iteration merges the lowest-ranked pair of every word at once and sets aside words with no merges left.
        """
        ranks = self._ranks_at(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            merge_indices = self._due(ranks, word_ids)
            has_merge = np.zeros(word_ids[-1] + 1, bool)
            has_merge[word_ids[merge_indices]] = True
            active = has_merge[word_ids]
            finished.append((symbols[~active], word_ids[~active]))
            symbols[merge_indices], ranks[merge_indices], active[merge_indices + 1] = (
                self.products[ranks[merge_indices]],
                -1,
                False,
            )
            active = np.flatnonzero(active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            stale_indices = np.flatnonzero((ranks < 0) | np.roll(ranks < 0, -1))
            ranks[stale_indices] = self._ranks_at(symbols, word_ids, stale_indices)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        order = stable_argsort(word_ids)
        return symbols[order], word_ids[order]

    def _ranks_at(
        self, symbols: np.ndarray, word_ids: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        next_indices = np.minimum(indices + 1, len(symbols) - 1)
        key_indices, found = find_sorted(
            self.keys, symbols[indices] << 32 | symbols[next_indices]
        )
        found &= (word_ids[indices] == word_ids[next_indices]) & (
            indices < next_indices
        )
        return np.where(found, self.ranks.take(key_indices, mode="clip"), _NO_MERGE)

    def _due(self, ranks: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs to merge in this iteration.

        Only pairs within the maximum token length can conflict, so a long word can merge at many positions at once.
        """
        block_offsets = run_offsets(word_ids, np.arange(len(word_ids)) // self.reach)
        block_min = np.minimum.reduceat(ranks, block_offsets[:-1])
        local_min = block_min.copy()
        continuations = np.flatnonzero(~run_start_mask(word_ids[block_offsets[:-1]]))
        np.minimum.at(
            local_min,
            np.append(continuations, continuations - 1),
            np.append(block_min[continuations - 1], block_min[continuations]),
        )
        candidates = np.flatnonzero(
            (ranks == np.repeat(local_min, np.diff(block_offsets)))
            & (ranks < _NO_MERGE)
        )
        # Overlapping identical pairs merge left to right, so take every other pair from the start of the run.
        run_starts = np.maximum.accumulate(
            candidates
            * run_start_mask(candidates - np.arange(len(candidates)), ranks[candidates])
        )
        return candidates[
            ((candidates - run_starts) % 2 == 0)
            & (ranks[run_starts - 1] != ranks[run_starts])
        ]


class PreTokenizer:
    """Normalizes a short text and splits it into words (pre-tokens), each of which is merged independently."""

    def __init__(self, settings: dict, tokenizer: Tokenizer):
        *split_steps, byte_level = _steps(
            settings["pre_tokenizer"], "pretokenizers"
        ) or [{}]
        patterns = [
            step.get("invert") and step["pattern"].get("Regex") for step in split_steps
        ]
        patterns += [_BYTE_LEVEL_PATTERN] * byte_level.get("use_regex", True)
        if byte_level.get("add_prefix_space", True) or patterns not in (
            [_BYTE_LEVEL_PATTERN],
            [_WORD_LEVEL_PATTERN],
        ):
            raise ValueError("this pre-tokenizer is not supported")
        self.pattern = regex.compile(patterns[0])
        steps = _steps(settings["normalizer"], "normalizers")
        # The word-level pattern drops all whitespace, so there is no need to collapse it first.
        steps = [
            step
            for step in steps
            if step != _COLLAPSE_SPACES or patterns != [_WORD_LEVEL_PATTERN]
        ]
        if any(step["type"] not in _NORMALIZERS for step in steps):
            raise ValueError("this normalizer is not supported")
        self.normalizers = [_NORMALIZERS[step["type"]] for step in steps]
        self.library_normalizer = tokenizer.normalizer
        self.library_splitter = tokenizer.pre_tokenizer

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or max(text) < _FIRST_COMBINING_CHAR:
            for normalize in self.normalizers:
                text = normalize(text)
            return self.pattern.findall(text)
        # Fall back to `tokenizers` for other scripts, which need its exact Unicode tables to tokenize identically.
        if self.library_normalizer:
            text = self.library_normalizer.normalize_str(text)
        pre_tokens = self.library_splitter.pre_tokenize_str(text)
        return [
            pre_token.translate(_CODE_POINT_TO_BYTE).encode("latin-1").decode()
            for pre_token, _ in pre_tokens
        ]


class Codec:
    """BPE encoder and decoder that matches the `tokenizers` library. Does not add special tokens, truncate or pad."""

    def __init__(self, path: str | Path):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        settings = json.loads(tokenizer_json)
        model = settings["model"]
        added_tokens = settings["added_tokens"]
        decoder = settings["decoder"]
        unsupported = [
            model["type"] != "BPE",
            *map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")),
        ]
        unsupported += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        unsupported += [regex.search(r"\s", token["content"]) for token in added_tokens]
        if any(unsupported) or (decoder and decoder["type"] != "ByteLevel"):
            raise ValueError(f"{path} uses options that are not supported")

        vocabulary = model["vocab"]
        self.byte_level = bool(decoder)
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self.merges = MergeTable(vocabulary, rules)
        self.split = PreTokenizer(settings, Tokenizer.from_str(tokenizer_json))
        self.specials = {token["content"]: token["id"] for token in added_tokens}
        self.special_pattern = (
            regex.compile(r"(\L<specials>)", specials=list(self.specials))
            if added_tokens
            else None
        )
        alphabet = [
            chr(code_point)
            for code_point in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ]
        self.inner_ids = np.array([vocabulary[char] for char in alphabet])
        self.final_ids = np.array(
            [
                vocabulary[char + (model["end_of_word_suffix"] or "")]
                for char in alphabet
            ]
        )
        id_to_bytes = {
            token_id: self._spell(token) for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.specials.items()
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, values: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Texts are split before whitespace, and each distinct chunk is encoded once."""
        texts = Texts.of(values)
        word_stops = texts.words().stops
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[
            word_stops[~np.isin(texts.data[word_stops - 2], _WIDE_SPACE_BYTES)]
        ] = is_boundary[texts.offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = (
            Texts(texts.data, chunk_offsets).to_arrow(pa.string()).dictionary_encode()
        )
        packed = Texts.of(self._packed_ids(chunks.dictionary).take(chunks.indices))
        offsets = packed.offsets[np.searchsorted(chunk_offsets, texts.offsets)] // 4
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), packed.data.view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = self.spellings.take(np.minimum(flat_ids, len(self.spellings) - 1))
        offsets = offsets_of(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                offsets_of(tokens.is_valid().to_numpy(zero_copy_only=False))[offsets],
            )
        token_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens)
        if not self.byte_level:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(token_lists, b"").to_pylist()
            ],
            pa.string(),
        )

    def _spell(self, token: str) -> bytes:
        return (
            token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
            if self.byte_level
            else token.encode()
        )

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks as packed bytes, encoding only those not in the task's cache."""
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        chunks = chunks.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._known.get, chunks)), pa.binary())
        if not cached.null_count:
            return cached
        cache_misses = chunks[cached.is_null().to_numpy(zero_copy_only=False)]
        packed = pa.concat_arrays(
            map(self._encode_chunks, batched(cache_misses, _CHUNKS_PER_ROUND))
        )
        self._known.update(zip(cache_misses, packed.to_numpy(zero_copy_only=False)))
        self._known_bytes += packed.nbytes + _BYTES_PER_ENTRY * len(cache_misses)
        return pc.replace_with_mask(cached, cached.is_null(), packed)

    def _encode_chunks(self, chunks: Sequence[str]) -> pa.Array:
        has_specials = self.special_pattern and any(
            map("".join(chunks).__contains__, self.specials)
        )
        words_by_chunk = list(
            map(self._split_at_specials if has_specials else self.split, chunks)
        )
        flat_words = list(chain.from_iterable(words_by_chunk))
        special_ids = (
            {
                index: word
                for index, word in enumerate(flat_words)
                if isinstance(word, int)
            }
            if has_specials
            else {}
        )
        for index in special_ids:
            flat_words[index] = "?"
        words = Texts.of(pa.array(flat_words, pa.string()))
        symbols = self.inner_ids[words.data]
        last_indices = words.offsets[1:] - 1
        symbols[last_indices] = self.final_ids[words.data[last_indices]]
        symbols[last_indices[list(special_ids)]] = list(special_ids.values())
        tokens, word_ids = self.merges.apply(symbols, segment_ids(words.offsets))
        offsets = np.searchsorted(word_ids, offsets_of(list(map(len, words_by_chunk))))
        return Texts(tokens.astype(np.int32).view(np.uint8), 4 * offsets).to_arrow()

    def _split_at_specials(self, chunk: str) -> list[str | int]:
        """Split a chunk into words, replacing each special token with its id."""
        words = []
        for part in self.special_pattern.split(chunk):
            words += (
                [self.specials[part]] if part in self.specials else self.split(part)
            )
        return words


def _steps(component: dict | None, sequence_key: str) -> list[dict]:
    return [] if component is None else component.get(sequence_key, [component])
