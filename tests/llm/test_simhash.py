import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shrinkfit.llm import queries, simhash
from shrinkfit.llm.arrays import mix_hash
from shrinkfit.llm.block_tables import BlockTableLayout
from shrinkfit.llm.simhash import (
    cluster_similar_fingerprints,
    likeness,
    with_fingerprints,
)
from shrinkfit.llm.texts import Texts
from shrinkfit.sources.tables import create_small_df
from tests.comparison import collect_sorted_tuples
from tests.llm import brute_force, corpora


def reference_simhash(text):
    shingles = Texts.of(pa.array([text], pa.string())).lower_case().shingles(3)
    votes = [0] * 128
    for high, low, count in zip(
        shingles.hashes, mix_hash(shingles.hashes), shingles.counts
    ):
        for position, bit in enumerate(
            f"{int.from_bytes(high.tobytes() + low.tobytes()):0128b}"
        ):
            votes[position] += int(count).bit_length() * (1 if bit == "1" else -1)
    combined_hash = mix_hash(shingles.hashes.sum(keepdims=True))
    tiebreak_bits = f"{int.from_bytes(combined_hash.tobytes() + mix_hash(combined_hash).tobytes()):0128b}"
    return f"{int(''.join(str(int(vote > 0)) if vote else bit for vote, bit in zip(votes, tiebreak_bits)), 2):032x}"


def test_fingerprints_match_reference_simhash(spark):
    rows = with_fingerprints(
        corpora.create_documents_df(spark, corpora.generate_duplicate_texts())
    ).collect()
    assert all(row.fingerprint == reference_simhash(row.text) for row in rows)
    assert {row.fingerprint for row in rows if not row.text} == {"0" * 32}


def test_similarity_decreases_as_more_words_are_replaced(spark):
    words = corpora.words(random.Random(0), 400_000)
    original, unrelated = words[:200_000], words[200_000:]
    rows = [
        (n, " ".join(original), " ".join(original[: len(original) - n] + unrelated[:n]))
        for n in (0, 2_000, 100_000, 200_000)
    ]
    fingerprints_df = with_fingerprints(
        create_small_df(spark, rows, "shift int, old string, new string"),
        a="old",
        b="new",
    )
    identical, near_duplicate, half_replaced, unrelated = (
        value
        for _, value in collect_sorted_tuples(
            fingerprints_df.select("shift", likeness(F.col("a"), F.col("b")))
        )
    )
    assert identical == 1 > near_duplicate > 0.9 > half_replaced > unrelated > 0.35


@pytest.mark.parametrize(("radius", "block_rows"), [(0, 1000), (6, 32_000), (3, 40)])
def test_finds_exactly_the_pairs_within_hamming_radius(
    no_broadcast, radius, block_rows
):
    rng = random.Random(radius)
    bases = [0, 2**128 - 1, *(rng.getrandbits(128) for _ in range(4))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(128), rng.randint(0, 7)))
        for _ in range(400)
    ]
    fingerprints = dict(enumerate(rng.choice(bases) ^ mask for mask in flip_masks))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    component_ids = brute_force.find_connected_components(fingerprints, edges)

    hex_rows = [(doc_id, f"{bits:032x}") for doc_id, bits in fingerprints.items()]
    fingerprints_df = create_small_df(
        no_broadcast, hex_rows, "doc_id int, fingerprint string"
    )
    result = cluster_similar_fingerprints(fingerprints_df, radius, block_rows).drop(
        "fingerprint"
    )
    assert collect_sorted_tuples(result) == [
        (doc_id, sum(doc_id in edge for edge in edges), component_ids[doc_id])
        for doc_id in fingerprints
    ]


@pytest.mark.parametrize(
    ("radius", "block_rows"), [(24, 250_000), (24, 40), (30, 250_000)]
)
def test_large_radius_search_is_exact_at_the_boundary(spark, radius, block_rows):
    rng = random.Random(radius)
    flip_positions = [rng.sample(range(128), rng.randint(8, 32)) for _ in range(200)]
    # When the differing bits are spread evenly across the keys, only one table can find the pair.
    for first_block in range(8):
        flip_positions += [
            [(first_block + n) % 8 * 16 + n // 8 for n in range(distance)]
            for distance in (0, radius, radius + 1)
        ]
    base = rng.getrandbits(128)
    fingerprints = dict(
        enumerate(
            base ^ sum(1 << bit for bit in positions) for positions in flip_positions
        )
    )
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    component_ids = brute_force.find_connected_components(fingerprints, edges)

    fingerprints_df = create_small_df(
        spark,
        [(doc_id, f"{bits:032x}") for doc_id, bits in fingerprints.items()],
        "doc_id int, fingerprint string",
    )
    result = cluster_similar_fingerprints(fingerprints_df, radius, block_rows).drop(
        "fingerprint"
    )
    assert collect_sorted_tuples(result) == [
        (doc_id, sum(doc_id in edge for edge in edges), component_ids[doc_id])
        for doc_id in fingerprints
    ]


@pytest.mark.parametrize(
    ("radius", "n_parts"),
    [(0, 1), (6, 1), (24, 2), (24, 3), (24, 4), (24, 7), (24, 25), (30, 4)],
)
def test_each_near_pair_is_found_by_exactly_one_table_and_shares_its_prefix(
    radius, n_parts
):
    rng = np.random.default_rng(n_parts)
    layout = BlockTableLayout.of(radius, n_parts, prefix_bits=3)
    flip_masks = np.zeros((150, 128), bool)
    for mask in flip_masks[1:50]:
        mask[rng.choice(128, rng.integers(radius + 3), replace=False)] = True
    # Exceed the allowed distance by one bit in all parts but one, so only that part can find the pair.
    for index, mask in enumerate(flip_masks[50:]):
        for part, bits in enumerate(np.array_split(np.arange(128), n_parts)):
            mask[
                rng.choice(
                    bits, layout.slacks[part] + (part != index % n_parts), replace=False
                )
            ] = True
    lanes = np.packbits(flip_masks ^ (rng.random(128) < 0.5), axis=1).view(np.uint64).T

    actual_pairs = []
    for index, route in enumerate(layout.routes):
        for a, b in layout.near_pairs(index, lanes, np.zeros(len(flip_masks), np.int8)):
            assert not ((lanes[:, a] ^ lanes[:, b]) & route.prefix[:, None]).any()
            actual_pairs += zip(a, b)
    assert sorted(actual_pairs) == list(
        zip(
            *np.nonzero(
                np.triu((flip_masks[:, None] ^ flip_masks).sum(axis=2) <= radius, 1)
            )
        )
    )


def test_longer_keys_reduce_candidate_pair_fraction_as_row_count_grows():
    def estimate_candidate_fraction(n_rows):
        keys = np.vstack(BlockTableLayout.cheapest(24, n_rows, prefix_bits=2).keys)
        return (0.5 ** np.bitwise_count(keys).sum(axis=1)).sum()

    assert (
        estimate_candidate_fraction(10**5) < 1 / 100
        and estimate_candidate_fraction(10**7) < 1 / 500
        and estimate_candidate_fraction(10**9) < 1 / 20_000
    )


def test_partitions_fingerprints_by_prefix_and_tiles_skewed_prefixes(
    spark, monkeypatch
):
    def checked_probe(tile, layout, original_probe=simhash._probe):
        prefix = layout.routes[tile["route"][0].as_py()].prefix
        assert prefix.any() and len(tile) <= 3 * 100
        assert (
            len(
                np.unique(
                    np.column_stack((tile["high"], tile["low"])).view(np.uint64)
                    & prefix,
                    axis=0,
                )
            )
            == 1
        )
        return original_probe(tile, layout)

    monkeypatch.setattr(simhash, "_probe", checked_probe)
    rng = random.Random(0)
    skewed_fingerprints = [
        (1 << a) | (1 << b)
        for a, b in rng.sample(list(combinations(range(128), 2)), 500)
    ]
    hex_rows = [
        (doc_id, f"{bits:032x}")
        for doc_id, bits in enumerate(
            skewed_fingerprints + [rng.getrandbits(128) for _ in range(1000)]
        )
    ]
    result = cluster_similar_fingerprints(
        create_small_df(spark, hex_rows, "doc_id int, fingerprint string"),
        block_rows=100,
    )
    assert collect_sorted_tuples(result.drop("fingerprint")) == [
        (doc_id, 499, 0) if doc_id < 500 else (doc_id, 0, doc_id)
        for doc_id in range(1500)
    ]


def test_synthetic_near_duplicates_share_a_component(spark, tmp_path):
    # Each synthetic text has a copy with every 50th word replaced: a Jaccard similarity of 0.82 on 5-word shingles.
    rng, texts = random.Random(0), []
    for _ in range(100):
        words = corpora.words(rng, 400)
        texts += [
            " ".join(words),
            " ".join(
                "edited" if position % 50 == 25 else word
                for position, word in enumerate(words)
            ),
        ]
    corpora.create_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    component_ids = dict(
        collect_sorted_tuples(
            queries.fingerprints(spark, str(tmp_path)).select("doc_id", "component_id")
        )
    )
    assert sum(component_ids[doc_id + 1] == doc_id for doc_id in range(0, 200, 2)) >= 97
    assert all(
        component_id // 2 == doc_id // 2
        for doc_id, component_id in component_ids.items()
    )


def test_unrelated_short_texts_are_not_clustered(spark):
    texts = ["", *(f"a{n} b{n} c{n} d{n}" for n in range(300))]
    result = cluster_similar_fingerprints(
        with_fingerprints(corpora.create_documents_df(spark, list(enumerate(texts))))
    )
    assert result.filter("n_links > 0").isEmpty()


def test_handles_nulls_duplicates_column_name_collisions_and_empty_input(spark):
    docs_df = corpora.create_documents_df(
        spark, [(None, "a b"), (4, "A b"), (4, "A b"), (None, "c"), (9, "a b")]
    )
    fingerprints_df = with_fingerprints(
        corpora.with_clashing_columns(docs_df, "fingerprint", "n_links")
    )
    result = cluster_similar_fingerprints(
        fingerprints_df.withColumn(
            "fingerprint", F.expr("if(doc_id <=> 9, NULL, fingerprint)")
        )
    )
    expected = [(None, 0, None), (None, 2, 4), (4, 2, 4), (4, 2, 4), (9, 0, 9)]
    assert (
        collect_sorted_tuples(result.select("doc_id", "n_links", "component_id"))
        == expected
    )
    corpora.assert_columns_preserved(result, "fingerprint", "n_links")
    assert (
        cluster_similar_fingerprints(with_fingerprints(docs_df.limit(0))).collect()
        == []
    )
