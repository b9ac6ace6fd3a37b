"""Exact Jaccard self-join of documents on word shingles, using PartEnum signatures.

1. PartEnum assigns shingle sets to candidate buckets (`venue`) so that any two similar sets share a bucket. Most sets
   get no bucket and need no further work.
2. Identical sets are deduplicated into one node. Nodes that would need a hot (very frequent) signature are flagged
   `crowded` and bucketed again with a finer partitioning of their domain.
3. The members of each bucket (`guests`) are compared exactly. Large buckets are split into overlapping blocks, which
   connects a large cluster of near-duplicates in linear time.
4. Nodes still outside a large bucket's largest component are compared with all of the bucket's members, tile by tile.

Only the last step can be quadratic, and only for sets that share most of their text but are not connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkfit.llm.arrays import (
    duplicate_run_mask,
    mix_hash,
    run_start_mask,
    run_offsets,
)
from shrinkfit.llm.corpus import DOC_KEY, NULL_ID, Corpus
from shrinkfit.llm.frames import (
    split_batches,
    computed,
    restore_columns,
    materialize_stage,
)
from shrinkfit.llm.graph import (
    label_components,
    find_component_roots,
    with_component_labels,
    with_component_min,
)
from shrinkfit.llm.repeats import VolumeEstimate, find_repeated_fingerprints
from shrinkfit.llm.signatures import (
    CANDIDATE_BUCKETS_SCHEMA,
    SIZE_ORDER_COLUMNS,
    PartEnum,
    SimilarityThreshold,
    SingleShingleScheme,
)
from shrinkfit.llm.texts import Shingles, Texts
from shrinkfit.operators.joins import lookup, lookup_all, union_all
from shrinkfit.sources.scratch import materialize_and_clean_up

_PAIRS_SCHEMA = "a bigint, b bigint, n_shared bigint, n_either bigint"
_BYTES_PER_SIGNATURE = 7
_MATRIX_CELLS = 1 << 22


class JaccardJoinLimits(NamedTuple):
    """Tuning limits that control how the work is partitioned. They don't affect the results."""

    crowd: int = 64
    block_sets: int = 256
    block_shingles: int = 256_000


class SimilarPairs(NamedTuple):
    """`pairs` has `doc_id_a`, `doc_id_b`, `n_shared` and `n_either` for each similar pair of distinct sets, identified
    by their lowest ids. `members` is the input plus `representative_id`, the lowest id with the same shingle set.
    """

    pairs: DataFrame
    members: DataFrame


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityThreshold = SimilarityThreshold(),
    limits: JaccardJoinLimits = JaccardJoinLimits(),
) -> DataFrame:
    """Cluster documents into the connected components formed by pairs that meet the similarity threshold.

    Each document is represented by its distinct shingles, with A-Z lowercased; a text shorter than a shingle counts as
    one. Adds `n_shingles`, `component_id` (the cluster's lowest id) and `is_first`, true for one document per cluster.

    A null text or one without words has an empty set and matches nothing. Null ids sort last, so `component_id` is null
    only if all ids in the cluster are null. Ties on id are broken by a hash of the text; rows equal in both are treated
    as one document and get the same result.
    """

    def count_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"size": np.diff(similarity.sets(batch["text"]).offsets)}
        )

    corpus = Corpus(docs)
    representatives = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _CandidateJoin(corpus, similarity, limits).firsts_of_groups(),
    )
    with_counts = corpus.rows.withColumn(
        "n_shingles", computed(count_shingles, "size bigint", "text")["size"]
    )
    rows = _with_representative(
        lookup_all(with_counts, [(representatives, DOC_KEY)], like=corpus.rows)
    )
    return restore_columns(
        rows,
        "n_shingles",
        component_id=_doc_id_from_key("first"),
        is_first=F.col("first") == F.struct(*DOC_KEY),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityThreshold = SimilarityThreshold(),
    limits: JaccardJoinLimits = JaccardJoinLimits(),
) -> DataFrame:
    """Keep the first document of each cluster found by `cluster_near_duplicates`, once even if its row is repeated."""
    corpus = Corpus(docs)
    representatives = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _CandidateJoin(corpus, similarity, limits).firsts_of_groups(),
    )
    deduplicated = _with_representative(corpus.rows_with(representatives)).filter(
        F.col("first") == F.struct(*DOC_KEY)
    )
    return restore_columns(
        deduplicated.dropDuplicates(DOC_KEY) if corpus.ids_tie else deduplicated
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityThreshold = SimilarityThreshold(),
    limits: JaccardJoinLimits = JaccardJoinLimits(),
) -> SimilarPairs:
    """Find all similar pairs of distinct sets; `cluster_near_duplicates` finds only enough to connect each cluster."""
    corpus = Corpus(docs)
    join = _CandidateJoin(corpus, similarity, limits)
    comparison_groups = join.blocks().unionByName(
        join.tiles(join.guests_of_large_venues)
    )
    node_pairs = materialize_stage(
        join.compare(comparison_groups, spanning=False).distinct()
    )
    doc_ids = join.nodes.select("node", _doc_id_from_key("first"))
    pairs_with_ids = lookup_all(
        node_pairs, [(doc_ids.toDF(side, f"id_{side}"), [side]) for side in "ab"]
    )
    sorted_ids = F.array_sort(F.array("id_a", "id_b"))
    pairs = pairs_with_ids.select(
        sorted_ids[0].alias("doc_id_a"),
        sorted_ids[1].alias("doc_id_b"),
        "n_shared",
        "n_either",
    )
    members = restore_columns(
        _with_representative(corpus.rows_with(join.firsts(join.nodes))),
        representative_id=_doc_id_from_key("first"),
    )
    return SimilarPairs(pairs, members)


class _CandidateJoin:
    """Holds the distinct sets that may have a match (`nodes`) and their candidate bucket assignments (`guests`)."""

    def __init__(
        self, corpus: Corpus, similarity: SimilarityThreshold, limits: JaccardJoinLimits
    ):
        self.similarity, self.limits = similarity, limits
        schemes = [PartEnum(similarity, parity, limits.crowd) for parity in (0, 1)]
        assignments = union_all(
            _assign_candidate_buckets(corpus.texts, corpus.n_bytes, scheme)
            for scheme in schemes
        )
        has_hot_signature = F.bool_or(F.isnull("venue")).alias("crowded")
        doc_buckets = assignments.groupBy(*DOC_KEY).agg(
            F.max("size").alias("size"),
            F.collect_set("venue").alias("venues"),
            has_hot_signature,
        )

        digest = computed(
            lambda batch: _hash_sets(similarity.sets(batch["text"])),
            "digest binary",
            "text",
        )
        self.members = materialize_stage(
            corpus.texts_with(doc_buckets).withColumn("digest", digest["digest"])
        )
        set_attributes = [
            F.first(name).alias(name) for name in ("text", "size", "venues", "crowded")
        ]
        distinct_sets = self.members.groupBy("digest").agg(
            F.min(F.struct(*DOC_KEY)).alias("first"), *set_attributes
        )
        self.nodes = materialize_stage(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )

        assignments = self.nodes.select(
            "node", "size", F.explode("venues").alias("venue")
        ).union(self._crowd_seats())
        pivot = F.min_by("node", "size").alias("host")
        buckets = assignments.groupBy("venue").agg(
            self._n_blocks("blocks"), pivot, F.expr("min(node) < max(node) AS meets")
        )
        self.venues = materialize_stage(buckets.filter("meets").drop("meets"))
        self.guests = materialize_stage(
            lookup(assignments, self.venues.drop("host"), ["venue"], "inner")
        )
        self.guests_of_large_venues = self.guests.filter("blocks > 1")

    def firsts_of_groups(self) -> DataFrame:
        """Map each document that has a node to `first`, the key of its component's representative document."""
        labels = label_components(self.compare(self.blocks(), spanning=True))
        if self.venues.filter("blocks > 1").count():
            labeled_members = materialize_stage(
                with_component_labels(self.guests_of_large_venues, labels)
            )
            component_sizes = labeled_members.groupBy("venue", "label").count()
            largest_components = materialize_stage(
                component_sizes.groupBy("venue").agg(
                    F.max_by("label", "count").alias("label")
                )
            )
            unconnected = lookup(
                labeled_members,
                largest_components,
                ["venue", "label"],
                "anti",
                reuse=True,
            )
            if unconnected.count():
                labels = label_components(
                    labels.union(self.compare(self.tiles(unconnected), spanning=True))
                )
        return self.firsts(
            with_component_min(
                self.nodes.select("node", "digest", "first"), labels, "first"
            )
        )

    def firsts(self, nodes: DataFrame) -> DataFrame:
        """Propagate each node's representative key (`first`) to its documents."""
        return lookup(
            self.members.select(*DOC_KEY, "digest"),
            nodes.select("digest", "first"),
            ["digest"],
        ).drop("digest")

    def blocks(self) -> DataFrame:
        """Hash-partition each large bucket into blocks in two independent rounds, adding its smallest set to each."""
        rounds_expr = "explode(sequence(0, least(blocks - 1, 1))) AS row"
        block_members = self.guests.selectExpr("*", rounds_expr).withColumn(
            "column", F.pmod(F.xxhash64("node", "row"), "blocks")
        )
        pivots = self.venues.filter("blocks > 1").selectExpr("*", rounds_expr)
        pivots = pivots.selectExpr(
            "venue", "row", "explode(sequence(0, blocks - 1)) AS column", "host AS node"
        )
        return block_members.select(*pivots.columns).union(pivots)

    def tiles(self, probe_members: DataFrame) -> DataFrame:
        """Build tiles that pair each block of `probe_members` with each block of all members of the same bucket."""
        probe_block_counts = materialize_stage(
            probe_members.groupBy("venue").agg(self._n_blocks("rows"))
        )
        probe_side = lookup(probe_members, probe_block_counts, ["venue"]).selectExpr(
            "venue",
            "pmod(xxhash64(node), rows) AS row",
            "explode(sequence(0, blocks - 1)) AS column",
            "node",
        )
        bucket_side = lookup(
            self.guests_of_large_venues, probe_block_counts, ["venue"], "inner"
        ).selectExpr(
            "venue",
            "explode(sequence(0, rows - 1)) AS row",
            "pmod(xxhash64(node), blocks) AS column",
            "node",
        )
        return probe_side.unionByName(bucket_side)

    def compare(self, comparison_groups: DataFrame, spanning: bool) -> DataFrame:
        """Find the similar pairs in each block or tile, or with `spanning` just enough edges to connect their nodes."""
        assignments = comparison_groups.select(
            F.xxhash64("venue", "row", "column").alias("meeting"), "node"
        )
        candidates = lookup(assignments, self.nodes.select("node", "text"), ["node"])
        verify = partial(
            _verify_candidates, similarity=self.similarity, spanning=spanning
        )
        schema = "a bigint, b bigint" if spanning else _PAIRS_SCHEMA
        return (
            candidates.repartition("meeting")
            .sortWithinPartitions("meeting", "node")
            .mapInArrow(verify, schema)
        )

    def _crowd_seats(self) -> DataFrame:
        hot_nodes = self.nodes.filter("crowded")
        n_bytes = hot_nodes.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        texts = hot_nodes.selectExpr("node AS doc", "0L AS variant", "text")
        return _assign_candidate_buckets(
            texts, n_bytes, SingleShingleScheme(self.similarity)
        ).select("doc", "size", "venue")

    def _n_blocks(self, name: str) -> Column:
        """Build an aggregate for the number of blocks needed, given the per-block limits on sets and shingles."""
        required_blocks = F.greatest(
            F.count("*") / self.limits.block_sets,
            F.sum("size") / self.limits.block_shingles,
        )
        return F.least(F.ceil(required_blocks), F.count("*")).alias(name)


def _assign_candidate_buckets(
    texts: DataFrame, n_bytes: int, scheme: PartEnum | SingleShingleScheme
) -> DataFrame:
    volume = VolumeEstimate(n_bytes, n_bytes // _BYTES_PER_SIGNATURE)
    fields = {"size": np.int32}
    return materialize_stage(
        find_repeated_fingerprints(
            texts,
            scheme.marks,
            scheme.seats,
            CANDIDATE_BUCKETS_SCHEMA,
            volume,
            fields,
            SIZE_ORDER_COLUMNS,
        )
    )


def _with_representative(rows: DataFrame) -> DataFrame:
    """Fill in `first` so that a document without a node is its own representative."""
    return rows.withColumn("first", F.coalesce("first", F.struct(*DOC_KEY)))


def _doc_id_from_key(key_column: str) -> Column:
    return F.nullif(F.col(key_column)["doc"], F.lit(NULL_ID))


def _hash_sets(sets: Shingles) -> pa.RecordBatch:
    """Compute a 128-bit digest of each shingle set. The sets must be non-empty."""
    halves = [
        np.add.reduceat(hashes, sets.offsets[:-1])
        for hashes in (sets.hashes, mix_hash(sets.hashes))
    ]
    digests = Texts(
        np.column_stack(halves).view(np.uint8).ravel(),
        16 * np.arange(len(sets.offsets)),
    )
    return pa.record_batch({"digest": digests.to_arrow()})


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityThreshold, spanning: bool
) -> Iterator[pa.RecordBatch]:
    for candidates in _rebatch_by_bucket(batches):
        candidates = candidates.filter(
            run_start_mask(
                candidates["meeting"].to_numpy(), candidates["node"].to_numpy()
            )
        )
        sets = similarity.sets(candidates["text"])
        nodes = candidates["node"].to_numpy()
        matches = []
        sizes = np.diff(sets.offsets)
        for start, stop in pairwise(run_offsets(candidates["meeting"].to_numpy())):
            overlaps = _intersection_sizes(
                sets.hashes[sets.offsets[start] : sets.offsets[stop]], sizes[start:stop]
            )
            a, b = np.nonzero(
                similarity.links(overlaps, sizes[start:stop, None] + sizes[start:stop])
            )
            matches.append(np.array([start + a, start + b, overlaps[a, b]])[:, a < b])
        a, b, intersection_sizes = np.hstack(matches)
        if spanning:
            yield pa.record_batch(
                {"a": nodes[find_component_roots(len(nodes), a, b)], "b": nodes}
            )
        else:
            union_sizes = sizes[a] + sizes[b] - intersection_sizes
            yield pa.record_batch(
                {
                    "a": nodes[a],
                    "b": nodes[b],
                    "n_shared": intersection_sizes,
                    "n_either": union_sizes,
                }
            )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted candidates into small batches without splitting a comparison group (`meeting`)."""
    carryover = []
    for batch in split_batches(batches, "text"):
        batch = pa.concat_batches([*carryover, batch])
        last_group_start = run_offsets(batch["meeting"].to_numpy())[-2]
        if last_group_start:
            yield batch.slice(0, last_group_start)
        carryover = [batch.slice(last_group_start)]
    yield from carryover


def _intersection_sizes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sets, by multiplying slices of their incidence matrix."""
    n_sets = len(sizes)
    order = np.argsort(hashes, kind="stable")
    is_run_start = run_start_mask(hashes[order])
    is_shared = duplicate_run_mask(is_run_start)
    rows = np.repeat(np.arange(n_sets), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    overlaps = np.zeros((n_sets, n_sets), np.int64)
    width = _MATRIX_CELLS // n_sets
    for first_column in range(0, columns.max(initial=-1) + 1, width):
        start, stop = np.searchsorted(columns, [first_column, first_column + width])
        incidence = np.zeros((n_sets, columns[stop - 1] - first_column + 1), np.float32)
        incidence[rows[start:stop], columns[start:stop] - first_column] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
