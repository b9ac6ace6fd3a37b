"""SimHash text fingerprints and a similarity self-join on Hamming distance.

Fingerprints follow Charikar, "Similarity estimation techniques from rounding algorithms", 2002. The search partitions
them by a prefix of the `block_tables` keys, so only fingerprints that share a prefix are compared.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkfit.llm.arrays import mix_hash, segment_ids
from shrinkfit.llm.block_tables import FINGERPRINT_BITS, BlockTableLayout
from shrinkfit.llm.frames import (
    bucket_count,
    computed,
    restore_columns,
    stash_columns,
    materialize_stage,
)
from shrinkfit.llm.graph import (
    EDGE_SUMMARY_SCHEMA,
    build_edge_summary,
    with_component_stats,
    update_component_roots,
)
from shrinkfit.llm.texts import Texts
from shrinkfit.operators.joins import lookup, union_all

# Texts with a Jaccard similarity of 0.75 on 5-word shingles share 6/7 of them. The cosine similarity of their 3-word
# terms is then about 0.91 for scattered edits and 0.86 for contiguous ones. Each bit differs with probability
# acos(cosine) / pi, or 17 to 22 bits on average. Unrelated texts fall within 24 bits about twice in 10**13 pairs.
NEAR_COPY_RADIUS = 24

_MIN_PREFIX_BITS = 2
_ROUTES_PER_SHUFFLE = 32
_ROWS_PER_PARTITION = 400_000
_TILE = ("route", "prefix", "tile")
_MAX_RADIUS = 30
_SIGNED_BITS = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1


def with_fingerprints(
    docs: DataFrame, term_words: int = 3, **text_columns: str
) -> DataFrame:
    """Add the 128-bit SimHash of `text` as a hex `fingerprint` column, or one column per `name="column"` argument.

    Terms are shingles of `term_words` words, with ASCII letters lowercased. Each term adds its weight,
    1 + floor(log2(count)), to the bits set in its hash and subtracts it from the rest. Bits with a positive sum are set.
    Ties are broken by a hash of all terms, since they would otherwise make unrelated short texts look similar.
    Identical texts get identical fingerprints. A null text or one without words gets all zeros.
    """
    text_columns = text_columns or {"fingerprint": "text"}

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                name: _compute_fingerprints(batch[name], term_words)
                for name in text_columns
            }
        )

    rows = stash_columns(
        docs,
        **{name: F.col(column).cast("string") for name, column in text_columns.items()},
    )
    fingerprints = computed(
        fingerprint_batch,
        ", ".join(f"{name} string" for name in text_columns),
        *text_columns,
    )
    return restore_columns(
        rows.withColumn("_votes", fingerprints),
        **{name: F.col("_votes")[name] for name in text_columns},
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return (
        1
        - sum(
            F.bit_count(a.bitwiseXOR(b)) for a, b in zip(_halves(left), _halves(right))
        )
        / FINGERPRINT_BITS
    )


def cluster_similar_fingerprints(
    rows: DataFrame, radius: int = NEAR_COPY_RADIUS, block_rows: int = 1 << 20
) -> DataFrame:
    """Cluster rows whose `fingerprint` values are within Hamming distance `radius`. The input is scanned twice.

    The default radius targets texts with a Jaccard similarity of at least 0.75 on 5-word shingles. Fingerprints are
    deduplicated before the search. Table keys and their partitioning prefixes grow with the number of distinct
    fingerprints. A task holds up to about twice `block_rows` rows. Every pair in a near-duplicate group is counted.

    Adds `n_links`, the number of other rows within the radius, and `component_id`, the minimum `doc_id` in the connected
    component, or null if all its ids are null. Duplicate rows match each other, and null fingerprints match nothing.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"the radius must be from 0 to {_MAX_RADIUS} bits")
    high, low = _halves(F.col("fingerprint"))
    rows = stash_columns(rows, id=F.col("doc_id").cast("bigint"), high=high, low=low)
    distinct = rows.filter("high IS NOT NULL").groupBy("high", "low")
    distinct = distinct.agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
    nodes = materialize_stage(
        distinct.withColumn("node", F.monotonically_increasing_id())
    )

    edge_summaries = _search(nodes, radius, block_rows)
    joined = lookup(
        rows,
        with_component_stats(nodes, edge_summaries).drop("node", "copies"),
        ["high", "low"],
    )
    return restore_columns(
        joined,
        n_links=F.coalesce("n_links", F.lit(0)),
        component_id=F.coalesce("component_id", "id"),
    )


def _compute_fingerprints(texts: pa.Array, term_words: int) -> pa.Array:
    terms = Texts.of(texts).lower_case().shingles(term_words)
    weights = np.frexp(terms.counts)[1].astype(np.float64)
    bin_offsets = 256 * segment_ids(terms.offsets)
    # Sum the weights per hash byte value first, then apply each sum to all eight bits at once.
    hash_bytes = [
        byte
        for hashes in (terms.hashes, mix_hash(terms.hashes))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bit_sums = [
        np.bincount(bin_offsets + byte, weights, 256 * len(texts)).reshape(-1, 256)
        @ _SIGNED_BITS
        for byte in hash_bytes
    ]
    hash_sums = np.zeros(len(texts), np.uint64)
    np.add.at(hash_sums, bin_offsets // 256, terms.hashes)
    tie_breakers = np.unpackbits(
        np.column_stack((mix_hash(hash_sums), mix_hash(mix_hash(hash_sums)))).view(
            np.uint8
        ),
        axis=1,
    )
    return pa.array(
        [
            bits.tobytes().hex()
            for bits in np.packbits(np.hstack(bit_sums) + tie_breakers > 0, axis=1)
        ]
    )


def _halves(fingerprint: Column) -> list[Column]:
    return [
        F.conv(F.substring(fingerprint, start, 16), 16, -10).cast("bigint")
        for start in (1, 17)
    ]


def _search(nodes: DataFrame, radius: int, block_rows: int) -> DataFrame:
    """Return the edge summaries of all tables. Routes run in batches, releasing shuffle files between batches."""
    n_nodes = nodes.count()
    prefix_bits = max((n_nodes // block_rows).bit_length(), _MIN_PREFIX_BITS)
    layout = BlockTableLayout.cheapest(radius, n_nodes, prefix_bits)
    edge_summaries = []
    for route_batch in batched(enumerate(layout.routes), _ROUTES_PER_SHUFFLE):
        masks = ", ".join(
            "({}, {}L, {}L)".format(route_id, *route.prefix.view(np.int64))
            for route_id, route in route_batch
        )
        routed = nodes.drop("first_id").selectExpr(
            "*", f"inline(array({masks})) AS (route, in_high, in_low)"
        )
        routed = routed.withColumn(
            "prefix", F.expr("xxhash64(high & in_high, low & in_low)")
        ).drop("in_high", "in_low")
        # Tiles are small but CPU-heavy, so set the partition count explicitly to stop Spark coalescing by size.
        n_partitions = bucket_count(
            nodes, len(route_batch) * n_nodes, _ROWS_PER_PARTITION
        )
        tiles = (
            _assign_tiles(routed, n_nodes, block_rows)
            .repartition(n_partitions, *_TILE)
            .groupBy(*_TILE)
        )
        edge_summaries.append(
            materialize_stage(
                tiles.applyInArrow(
                    lambda tile: _probe(tile, layout), EDGE_SUMMARY_SCHEMA
                )
            )
        )
    return union_all(edge_summaries)


def _assign_tiles(routed: DataFrame, n_nodes: int, block_rows: int) -> DataFrame:
    """Add `tile` and `side`. Each prefix is one tile, but skewed ones are salted into blocks with a tile per block pair."""
    if n_nodes <= 2 * block_rows:
        return routed.selectExpr("*", "0L AS tile", "0Y AS side")
    block_counts = routed.groupBy("route", "prefix").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    salted = lookup(
        routed,
        materialize_stage(block_counts.filter("blocks > 2")),
        ["route", "prefix"],
    ).fillna(1, "blocks")
    salted = salted.selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS own",
        "explode(sequence(0L, blocks - 1)) AS other",
    )
    tile_expr = "least(own, other) * blocks + greatest(own, other) AS tile"
    return salted.selectExpr(
        *routed.columns, tile_expr, "tinyint(sign(own - other)) AS side"
    )


def _probe(tile: pa.Table, layout: BlockTableLayout) -> pa.Table:
    """Find and summarize the edges between a tile's two blocks, or within the block if there is only one."""
    node_ids, row_counts, sides = map(
        np.asarray, tile.select(["node", "copies", "side"])
    )
    fingerprints = np.vstack((tile["high"], tile["low"])).view(np.uint64)
    roots = np.arange(len(node_ids))
    n_links = np.zeros(len(node_ids), np.int64)
    for src, dst in layout.near_pairs(tile["route"][0].as_py(), fingerprints, sides):
        np.add.at(n_links, src, row_counts[dst])
        np.add.at(n_links, dst, row_counts[src])
        roots = update_component_roots(roots, src, dst)
    return build_edge_summary(node_ids, roots, n_links)
