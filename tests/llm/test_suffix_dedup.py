import os
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shrinkfit.llm import suffix_dedup
from shrinkfit.llm.suffix_array import build_lcp_array, merge_runs, build_suffix_array
from shrinkfit.llm.suffix_dedup import SuffixDedupLimits, remove_repeated_bytes
from tests.comparison import collect_sorted_tuples
from tests.llm import brute_force, corpora

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 7]), max_size=40
).map(b"".join)


def assert_matches_brute_force(spark, rows, length, limits=SuffixDedupLimits()):
    bytes_by_doc = {doc_id: (text or "").encode() for doc_id, text in rows}
    removed_by_doc = brute_force.find_repeated_positions(bytes_by_doc, length)
    result = remove_repeated_bytes(
        corpora.create_documents_df(spark, rows), length, limits
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        doc_bytes, removed_positions = (
            bytes_by_doc[row.doc_id],
            removed_by_doc[row.doc_id],
        )
        assert list(map(tuple, row.removed_spans)) == brute_force.find_maximal_runs(
            removed_positions
        )
        assert row.kept_bytes == bytes(
            byte
            for position, byte in enumerate(doc_bytes)
            if position not in removed_positions
        )
        assert (row.n_bytes, row.n_removed) == (len(doc_bytes), len(removed_positions))


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.sampled_from([1, 7, 16, 1000]))
def test_suffix_array_is_sorted_and_lcp_array_is_correct(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected = [len(os.path.commonprefix(pair)) for pair in pairwise([b"", *prefixes])]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


def test_merge_runs_reports_all_but_the_first_occurrence_as_duplicates():
    data = np.frombuffer(b"cdab" b"abef" b"efcdab", np.uint8)
    runs = [np.array([12, 10, 8]), np.array([4, 6]), np.array([2, 0])]
    merged, duplicates = merge_runs(data, runs, 2)
    assert (merged.tolist(), sorted(duplicates)) == ([2, 0, 6], [4, 8, 10, 12])


@pytest.mark.parametrize("length", [16, 100])
def test_removals_match_brute_force(spark, length):
    assert_matches_brute_force(spark, corpora.generate_duplicate_texts(), length)


def test_removals_match_brute_force_with_small_shards_and_oversized_buckets(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    assert_matches_brute_force(
        session, corpora.generate_duplicate_texts(1), 100, SuffixDedupLimits(2_000, 400)
    )


def test_line_shared_by_all_documents_does_not_skew_merge_tasks(spark, monkeypatch):
    # Synthetic texts. Substrings that span the shared line's boundaries have the same seeds but are all distinct.
    rng = random.Random(3)
    shared_line = rng.randbytes(52).hex()
    rows = [
        (doc_id, rng.randbytes(40).hex() + shared_line + rng.randbytes(40).hex())
        for doc_id in range(600)
    ]
    bytes_per_task = []
    original_assign = suffix_dedup._deal_to_tasks

    def assign_and_record_task_sizes(*args):
        runs_df = original_assign(*args)
        task_sizes_df = runs_df.groupBy("task").agg(
            F.sum(F.length("text") + F.length("starts"))
        )
        bytes_per_task.extend(n_bytes for _, n_bytes in task_sizes_df.collect())
        return runs_df

    monkeypatch.setattr(suffix_dedup, "_deal_to_tasks", assign_and_record_task_sizes)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    assert_matches_brute_force(session, rows, 100)
    assert len(bytes_per_task) == 16
    assert max(bytes_per_task) < 1.5 * np.median(bytes_per_task)


def test_texts_longer_than_a_shard_are_not_truncated(spark):
    text = " ".join(corpora.words(random.Random(2), 30_000))
    rows = [(1, text + text[5:105]), (2, text[:-1] + "!"), (3, "a" * 100_000)]
    assert_matches_brute_force(spark, rows, 100, SuffixDedupLimits(shard_bytes=50_000))


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text_a = "0123456789abcdef"
    text_b = "ghijklmnopqrstuv"
    rows = [
        (None, text_a + "!"),
        (7, text_a),
        (7, text_a),
        (8, text_b + "1"),
        (8, text_b + "2"),
    ]
    result = remove_repeated_bytes(corpora.create_documents_df(spark, rows), 16)
    assert collect_sorted_tuples(result.select("doc_id", "n_removed")) == [
        (None, 16),
        (7, 0),
        (7, 0),
        (8, 0),
        (8, 16),
    ]


def test_handles_column_name_collisions_and_empty_input(spark):
    docs_df = corpora.with_clashing_columns(
        corpora.create_documents_df(spark, [(1, "ab" * 60), (2, "ab" * 60)]), "n_bytes"
    )
    corpora.assert_columns_preserved(remove_repeated_bytes(docs_df), "n_bytes")
    assert remove_repeated_bytes(docs_df.limit(0)).collect() == []
