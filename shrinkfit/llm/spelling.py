"""Group spelling variants of a word under its most frequent spelling.

A single edit changes a word's letter-count vector by an L1 distance of at most two: one letter is added, one is removed,
or both. Words of each length are indexed in a k-d tree over these vectors. The upper levels are fitted to a sample and
partition the words into cells for the shuffle; the lower levels are built by the task that processes a cell. Each word
runs a range query on the trees for its own length and for one letter shorter, and the candidates are then verified by
edit distance. The sample only affects partitioning, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkfit.llm.arrays import equal_ranges, mix_hash, iter_range_chunks, run_offsets
from shrinkfit.llm.frames import split_batches, materialize_stage
from shrinkfit.llm.kd_tree import KdTree
from shrinkfit.llm.texts import Texts
from shrinkfit.llm.tiles import map_tiles
from shrinkfit.operators.joins import lookup

LATIN_LETTERS = "A-Za-zÀ-ÿ"
CELL_LETTERS = 400_000

_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
# Letters a to z get one axis each, and other characters are hashed into the rest. Collisions can only reduce distances.
_AXES = 48
_SAMPLED_LETTERS_PER_CELL = 4_000
_MAX_SAMPLED_LETTERS = 2_000_000
_MIN_SAMPLED_WORDS_PER_CELL = 16
_VISITORS_PER_RESIDENT = 4
_LETTERS_PER_STEP = 1 << 20

_ROUTED_SCHEMA = "word string, n bigint, length int, cell bigint, is_query boolean"
_FOUND_SCHEMA = "word string, n_near bigint, best string, best_n bigint"


def extract_words(
    docs: DataFrame, letters: str = LATIN_LETTERS, min_length: int = 1
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_length` letters, with ASCII letters lowercased.

    `letters` is the body of a regex character class. Null texts yield no words, and duplicate rows are not deduplicated.
    """
    tokens = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"[{letters}]{{{max(min_length, 1)},}}"), 0
    )
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    is_ascii = F.octet_length("run") == F.length("run")
    word = F.when(is_ascii, F.lower("run")).otherwise(
        F.translate("run", _ALPHABET.upper(), _ALPHABET)
    )
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: int = 5,
    cell_letters: int = CELL_LETTERS,
) -> DataFrame:
    """Return one row per `word` that has at least `min_length` code points and occurs in at least `min_count` rows.

    `n` is the word's row count, and `n_near` is the number of qualifying words at Levenshtein distance 1, measured in
    code points. `form` is the most frequent of these neighbors, with ties broken by code point order, provided its count
    `form_n` is at least `dominance` times `n`; otherwise both are null. `root` is the canonical spelling reached by
    following `form` transitively, or the word itself if `form` is null.

    Null words and all other columns are ignored. Words may be of any length. A task holds about five times
    `cell_letters` letters, and an oversized cell of anagrams that the tree cannot split is spread over several tasks.
    """
    if dominance <= 1:
        raise ValueError(
            "the dominance must be above 1, or two words could be each other's form"
        )
    words = occurrences.select(
        F.make_valid_utf8(F.col("word").cast("string")).alias("word")
    )
    word_counts = (
        words.filter(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary = materialize_stage(word_counts.filter(F.col("n") >= min_count))

    is_dominant = F.col("best_n") >= dominance * F.col("n")
    with_forms = lookup(
        vocabulary,
        materialize_stage(_find_similar_words(vocabulary, cell_letters)),
        ["word"],
    ).select(
        "word",
        F.when(is_dominant, F.col("best")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_dominant, F.col("best_n")).alias("form_n"),
    )
    with_forms = materialize_stage(with_forms)
    with_roots = lookup(
        with_forms,
        _resolve_roots(with_forms.filter("form IS NOT NULL").select("word", "form")),
        ["word"],
    )
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _find_similar_words(vocabulary: DataFrame, cell_letters: int) -> DataFrame:
    """For each word with neighbors one edit away, return their number, the most frequent as `best`, and its count."""
    route = partial(
        _route_to_cells, trees=_build_partition_trees(vocabulary, cell_letters)
    )
    routed = materialize_stage(vocabulary.mapInArrow(route, _ROUTED_SCHEMA))
    load = (
        F.col("length")
        / cell_letters
        / F.when(F.col("is_query"), _VISITORS_PER_RESIDENT).otherwise(1)
    )
    matches = map_tiles(
        routed, ["length", "cell"], "word", load, _search, _FOUND_SCHEMA
    )
    best_match = F.min(F.struct((-F.col("best_n")).alias("rarity"), "best")).alias(
        "leader"
    )
    merged = matches.groupBy("word").agg(F.sum("n_near").alias("n_near"), best_match)
    return merged.selectExpr(
        "word", "n_near", "leader.best", "-leader.rarity AS best_n"
    )


def _build_partition_trees(
    vocabulary: DataFrame, cell_letters: int
) -> dict[int, KdTree]:
    """Build a k-d tree per word length whose leaves are the cells. Lengths missing from the capped sample get one cell."""
    n_letters = vocabulary.agg(F.sum(F.length("word"))).first()[0] or 0
    if n_letters <= cell_letters:
        return {}
    sample_rate = min(
        _SAMPLED_LETTERS_PER_CELL / cell_letters, _MAX_SAMPLED_LETTERS / n_letters, 1
    )
    sample = (
        vocabulary.filter(F.crc32("word") < sample_rate * 2**32)
        .select("word")
        .toArrow()
    )
    trees = {}
    for length, words in _group_by_length(sample):
        leaf_size = max(
            int(sample_rate * cell_letters / length), _MIN_SAMPLED_WORDS_PER_CELL
        )
        tree, _ = KdTree.build(
            _letter_counts(_to_code_point_matrix(words["word"], length)), leaf_size
        )
        trees[length] = tree.filling_space()
    return trees


def _route_to_cells(
    batches: Iterator[pa.RecordBatch], trees: Mapping[int, KdTree]
) -> Iterator[pa.RecordBatch]:
    """Assign each word to one cell for indexing, and as a query to all in-range cells of its length and one shorter."""
    for batch in split_batches(batches, "word"):
        for length, words in _group_by_length(batch):
            counts = _letter_counts(_to_code_point_matrix(words["word"], length))
            for target_length, max_surplus, max_deficit in (
                (length, 0, 0),
                (length, 1, 1),
                (length - 1, 1, 0),
            ):
                rows = np.arange(len(words))
                cells = np.zeros(len(words), np.int64)
                if target_length in trees:
                    rows, cells = map(
                        np.concatenate,
                        zip(
                            *trees[target_length].leaves_near(
                                counts, max_surplus, max_deficit
                            )
                        ),
                    )
                routing_columns = (
                    np.full(len(rows), target_length, np.int32),
                    cells,
                    np.full(len(rows), max_surplus > 0),
                )
                yield pa.record_batch(
                    [*words.take(rows).columns, *routing_columns],
                    ["word", "n", "length", "cell", "is_query"],
                )


def _search(tile: pa.Table) -> pa.Table:
    """Count each word's neighbors in a tile. Equal-length pairs are found in both directions, so only one side counts."""
    tile = tile.sort_by([("n", "descending"), ("word", "ascending")])
    words = tile["word"]
    length = tile["length"][0].as_py()
    is_query = np.asarray(tile["is_query"])
    indexed_rows = np.flatnonzero(~is_query)
    index = _WordIndex(_to_code_point_matrix(words.take(indexed_rows), length))

    n_near = np.zeros(len(tile), np.int64)
    best = np.full(len(tile), len(tile))
    for query_length in (length, length + 1):
        query_rows = np.flatnonzero(
            is_query & (np.asarray(pc.utf8_length(words)) == query_length)
        )
        for query_ids, word_ids in index.one_edit_from(
            _to_code_point_matrix(words.take(query_rows), query_length)
        ):
            pair = indexed_rows[word_ids], query_rows[query_ids]
            for word, neighbor in (
                [pair] if query_length == length else [pair, pair[::-1]]
            ):
                np.add.at(n_near, word, 1)
                np.minimum.at(best, word, neighbor)
    matched_rows = np.flatnonzero(n_near)
    best_matches = tile.select(["word", "n"]).take(best[matched_rows])
    return pa.table(
        [words.take(matched_rows), n_near[matched_rows], *best_matches.columns],
        ["word", "n_near", "best", "best_n"],
    )


class _WordIndex:
    """A k-d tree index of equal-length words, where each leaf holds the words with identical letter counts.

    A single edit leaves either the first or the second half of a word unchanged. Each leaf's words are sorted by the
    hash of each half, so a query does not have to be compared with every word in a large anagram group.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self.length = words.shape[1]
        self.middle = words.shape[1] // 2
        members, offsets, counts = _group_anagrams(words)
        self.tree, leaves = KdTree.build(counts)
        self.by_half = []
        for half_hashes in self._halves(words):
            keys = half_hashes[members] + np.repeat(leaves, np.diff(offsets)).view(
                np.uint64
            )
            self.by_half.append((np.sort(keys), members[np.argsort(keys)]))

    def one_edit_from(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, word) index pairs at edit distance 1 in bounded chunks. Queries may be one letter longer."""
        if not len(queries):
            return
        members, offsets, counts = _group_anagrams(queries)
        halves = self._halves(queries)
        chunk_size = max(_LETTERS_PER_STEP // self.length, 1)
        for groups, leaves in self.tree.leaves_near(
            counts, over=1, under=int(queries.shape[1] == self.length)
        ):
            for pair_idx, member_idx in iter_range_chunks(
                offsets[groups], offsets[groups + 1] - offsets[groups], chunk_size
            ):
                probe_ids = members[member_idx]
                for is_first_half, half_hashes, (keys, indexed_ids) in zip(
                    (True, False), halves, self.by_half
                ):
                    probe_keys = half_hashes[probe_ids] + leaves[pair_idx].view(
                        np.uint64
                    )
                    for probe_idx, key_idx in iter_range_chunks(
                        *equal_ranges(keys, probe_keys), chunk_size
                    ):
                        query_ids = probe_ids[probe_idx]
                        word_ids = indexed_ids[key_idx]
                        is_match, prefix_length = _check_single_edit(
                            queries[query_ids], self.words[word_ids]
                        )
                        is_unique_match = is_match & (
                            (prefix_length >= self.middle) == is_first_half
                        )
                        yield query_ids[is_unique_match], word_ids[is_unique_match]

    def _halves(self, words: np.ndarray) -> list[np.ndarray]:
        return [
            _row_hashes(words[:, : self.middle]),
            _row_hashes(words[:, self.middle - self.length :]),
        ]


def _check_single_edit(
    queries: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each query is exactly one edit from its word, and the length of their common prefix."""
    length = words.shape[1]
    prefix_length = np.logical_and.accumulate(queries[:, :length] == words, axis=1).sum(
        axis=1
    )
    suffix_length = np.logical_and.accumulate(
        (queries[:, -length:] == words)[:, ::-1], axis=1
    ).sum(axis=1)
    return (
        prefix_length + suffix_length >= length
        if queries.shape[1] > length
        else prefix_length + suffix_length == length - 1
    ), prefix_length


def _group_anagrams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group words by letter counts. Return the word indices in group order, the group offsets, and each group's counts."""
    counts = _letter_counts(words)
    members = np.argsort(_row_hashes(counts))
    offsets = run_offsets(*counts[members].T)
    return members, offsets, counts[members[offsets[:-1]]]


def _letter_counts(words: np.ndarray) -> np.ndarray:
    letter_axes = words - ord("a")
    hashed_axes = len(_ALPHABET) + words % (_AXES - len(_ALPHABET))
    bins = (
        np.where(letter_axes < len(_ALPHABET), letter_axes, hashed_axes)
        + _AXES * np.arange(len(words))[:, None]
    )
    return (
        np.bincount(bins.ravel(), minlength=_AXES * len(words))
        .astype(np.int32)
        .reshape(-1, _AXES)
    )


def _row_hashes(matrix: np.ndarray) -> np.ndarray:
    return mix_hash(
        matrix.astype(np.uint64)
        @ mix_hash(np.arange(1, matrix.shape[1] + 1, dtype=np.uint64))
    )


def _to_code_point_matrix(words: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert equal-length words to a matrix of code points with one row per word."""
    joined = Texts.of(words).data.tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(-1, length)


def _group_by_length[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows,
) -> Iterator[tuple[int, Rows]]:
    lengths = pc.utf8_length(rows["word"])
    for length in lengths.unique().to_pylist():
        yield length, rows.filter(pc.equal(lengths, length))


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the `root` of each word with a form by pointer jumping. Chains are short, as counts grow geometrically."""
    roots = forms.toDF("word", "root")
    while True:
        next_hops = materialize_stage(
            lookup(roots, roots.toDF("root", "further"), ["root"])
        )
        roots = next_hops.select("word", F.coalesce("further", "root").alias("root"))
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return roots
