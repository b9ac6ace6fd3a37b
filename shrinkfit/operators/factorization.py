"""Matrix factorization by alternating least squares (ALS), implemented as a chain of cogroups over a tiled matrix.

The entries are shuffled at most once. In each half-step, every bucket solves for its own keys' vectors and sends them
to the buckets on the other side that need them, or sends partial sums where those are smaller. MLlib's ALS supports
only 32-bit ids and holds all ratings of an item in one task. Here a hot key's entries are spread across all buckets,
and each bucket contributes a partial sum to its normal equations.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from shrinkfit.functions.sql_text import quoted
from shrinkfit.functions.statistics import root_mean_square
from shrinkfit.operators.buckets import Lookup, IterativeJoinInput, bucketed_joins
from shrinkfit.operators.joins import lookup_all
from shrinkfit.operators.tiled_matrix import Side, TiledMatrix, numbered
from shrinkfit.session import saturates_cluster, shuffle_cleanup
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.scratch import ScratchSlot, materialize

# A message from bucket `peer` to a `bucket` on the other side: the `vectors` of their shared tile's keys, the positions
# of the hot keys among them, the sender's partial sums for all hot keys, and the `sums` of the entries that only the
# sender holds, indexed by `sum_codes`.
_MESSAGE_SCHEMA = "bucket int, peer int, vectors binary, hot_places binary, hot_sums binary, sum_codes binary, sums binary"
_TILE_COLUMNS = (
    "bucket",
    "peer",
    "keys",
    "codes",
    "peer_codes",
    "values",
    "n_shared",
    "n_sent",
)

# Checkpoint the messages at this interval to bound the query plan size and the number of live shuffle files.
_ITERATIONS_PER_QUERY = 3
_SYSTEMS_PER_STEP = 10_000


@dataclass(frozen=True)
class FactorizationSettings:
    rank: int = 6
    """The dimension of each latent vector."""
    penalty: float = 12.0
    """The L2 regularization strength. It isn't scaled by a key's row count, so rare keys shrink most."""
    iterations: int = 6
    seed: int = 1

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or not self.penalty > 0:
            raise ValueError(
                f"rank, penalty and iterations must be positive, got {self}"
            )


@dataclass(frozen=True)
class Factorization:
    rank: int
    vectors: Mapping[str, DataFrame]
    """Maps each of the two key columns to a table of that column and `vector`."""

    def predict(self, df: DataFrame, output_col: str = "interaction") -> DataFrame:
        """Add the dot product of each row's two vectors, or 0 if either key is unseen."""
        lookups = [
            (table.withColumnRenamed("vector", f"_vector{side}"), [key])
            for side, (key, table) in enumerate(self.vectors.items())
        ]
        return lookup_all(df, lookups).selectExpr(
            *map(quoted, df.columns), f"{self._product_sql()} AS {output_col}"
        )

    def rmse(self, join_input: IterativeJoinInput, value_col: str) -> float | None:
        """Return the RMSE of the dot products against `value_col`, on an input reused across factorizations."""
        sides = enumerate(self.vectors.items())
        joined = join_input.joined(
            Lookup(table, key, [f"vector AS _vector{side}"])
            for side, (key, table) in sides
        )
        with bucketed_joins(joined.sparkSession):
            return joined.agg(
                root_mean_square(F.expr(f"{quoted(value_col)} - {self._product_sql()}"))
            ).first()[0]

    def save(self, folder: OutputFolder, name: str = "vectors") -> Factorization:
        """Publish both sides' vectors as a single new version and return the reloaded copy."""
        folder.publish_bundle(name, self.vectors, self.rank)
        return Factorization.load(folder, name)

    @staticmethod
    def load(folder: OutputFolder, name: str = "vectors") -> Factorization:
        vectors, rank = folder.read_bundle(name)
        return Factorization(rank, vectors)

    def _product_sql(self) -> str:
        product = " + ".join(f"_vector0[{i}] * _vector1[{i}]" for i in range(self.rank))
        return f"coalesce({product}, 0D)"


def factorize(
    df: DataFrame,
    left_col: str,
    right_col: str,
    value_col: str,
    settings: FactorizationSettings = FactorizationSettings(),
) -> Factorization:
    """Learn a latent vector per key of `left_col` and `right_col` whose dot products approximate `value_col`.

    `df` is scanned several times, so it should be materialized. Duplicate key pairs count as separate observations.
    """
    return factorize_tiles(TiledMatrix.of(df, left_col, right_col, value_col), settings)


def factorize_tiles(
    matrix: TiledMatrix, settings: FactorizationSettings = FactorizationSettings()
) -> Factorization:
    """Like `factorize`, but for an already tiled matrix, which can be reused with different settings."""
    left, right, labels, n_entries = matrix
    spark = left.tiles.sparkSession
    left_step = _AlsHalfStep(left, labels, settings)
    right_step = _AlsHalfStep(right, labels, settings)
    messages_to_left, checkpoint = None, ScratchSlot()
    with (
        shuffle_cleanup(spark) if saturates_cluster(spark, n_entries) else nullcontext()
    ):
        for iteration in range(1, settings.iterations):
            messages_to_left = right_step.messages(left_step.messages(messages_to_left))
            if (settings.iterations - iteration) % _ITERATIONS_PER_QUERY == 1:
                messages_to_left = checkpoint.replace(messages_to_left)
        vectors = {
            right.key.name: right_step.vectors(left_step.messages(messages_to_left)),
            left.key.name: left_step.vectors(messages_to_left),
        }
    return Factorization(settings.rank, vectors)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


class _NormalEquations(NamedTuple):
    """The normal equations of one bucket's keys, accumulated from its local entries."""

    bucket: int
    keys: pa.Array
    sums: np.ndarray
    """For each key, the upper triangle of its Gram matrix followed by the right-hand side vector."""
    places: dict[int, np.ndarray]
    """Maps each peer to the indices of its tile's keys within `keys`."""
    tiles: pa.Table


class _AlsHalfStep(NamedTuple):
    """One ALS half-step: for each key of a side, a ridge regression of its values on the other side's vectors.

    Those vectors arrive as messages. Without messages, they are initialized deterministically from the keys and seed.
    """

    side: Side
    labels: tuple[int, ...]
    settings: FactorizationSettings

    def messages(self, incoming: DataFrame | None) -> DataFrame:
        """Solve for this side's vectors and return them as messages to the other side."""
        build_output = partial(
            _build_messages,
            hot_keys=self.side.hot_keys,
            labels=self.labels,
            settings=self.settings,
        )
        return self._per_bucket(incoming, build_output, _MESSAGE_SCHEMA)

    def vectors(self, incoming: DataFrame | None) -> DataFrame:
        """Solve for this side's vectors and return them as a materialized table of the key and `vector`."""
        settings = self.settings
        hot_keys = self.side.hot_keys
        schema = (
            StructType()
            .add("key", self.side.key.dataType)
            .add("vector", ArrayType(DoubleType()))
        )

        def solve_hot_key(partial_sums: pa.Table) -> pa.Table:
            sums = lists_to_matrix(partial_sums["vector"].combine_chunks()).sum(
                axis=0, keepdims=True
            )
            return pa.table(
                {
                    "key": partial_sums["key"][:1],
                    "vector": matrix_to_lists(_solve_normal_equations(sums, settings)),
                }
            )

        build_output = partial(_build_output_rows, hot_keys=hot_keys, settings=settings)
        results = materialize(
            self._per_bucket(
                incoming, build_output, StructType([*schema]).add("is_share", "boolean")
            )
        )
        vectors = results.filter("NOT is_share").drop("is_share")
        if len(hot_keys):
            vectors = vectors.union(
                materialize(
                    results.filter("is_share")
                    .groupBy("key")
                    .applyInArrow(solve_hot_key, schema)
                )
            )
        return vectors.toDF(self.side.key.name, "vector")

    def _per_bucket(
        self,
        incoming: DataFrame | None,
        build_output: Callable[[_NormalEquations], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        settings, columns = self.settings, _TILE_COLUMNS

        def solve_from_init(tiles: pa.Table) -> pa.Table:
            init_vectors = (
                flat.values.to_numpy().reshape(-1, settings.rank)
                for flat in tiles["start"]
            )
            return build_output(
                _build_normal_equations(
                    tiles,
                    dict(zip(tiles["peer"].to_pylist(), init_vectors)),
                    settings.rank,
                )
            )

        def solve_from_messages(tiles: pa.Table, messages: pa.Table) -> pa.Table:
            if not len(tiles):
                return pa.table({})
            equations = _build_normal_equations(
                tiles, _read_messages(messages, settings), settings.rank
            )
            _add_received_sums(equations, messages)
            return build_output(equations)

        if incoming is None:
            init_sql = ", ".join(
                f"xxhash64(key, {i}, {settings.seed}) / pow(2, 64)"
                for i in range(settings.rank)
            )
            init_col = F.expr(
                f"flatten(transform(peer_keys, key -> array({init_sql}))) AS start"
            )
            return (
                self.side.tiles.select(*columns, init_col)
                .groupBy("bucket")
                .applyInArrow(solve_from_init, schema)
            )
        grouped_messages = incoming.repartition(len(self.labels), "bucket").groupBy(
            "bucket"
        )
        # Re-alias the columns to disambiguate them from the same tiles earlier in the lineage.
        tiles = self.side.tiles.select(*(F.col(name).alias(name) for name in columns))
        return (
            tiles.groupBy("bucket")
            .cogroup(grouped_messages)
            .applyInArrow(solve_from_messages, schema)
        )


def _build_normal_equations(
    tiles: pa.Table, peer_vectors: Mapping[int, np.ndarray], rank: int
) -> _NormalEquations:
    keys, key_indices = numbered(pc.list_flatten(tiles["keys"]))
    ends = np.cumsum(pc.list_value_length(tiles["keys"]).to_numpy())
    indices_by_peer = dict(
        zip(tiles["peer"].to_pylist(), np.split(key_indices, ends[:-1]))
    )
    sums = np.zeros((len(keys), rank * (rank + 3) // 2))
    for tile_index, (peer, indices) in enumerate(indices_by_peer.items()):
        codes, peer_codes, values = _unpack_tile_entries(tiles, tile_index)
        sums[indices] += _sum_by_code(
            codes, len(indices), peer_vectors[peer].take(peer_codes, axis=0), values
        )
    return _NormalEquations(
        tiles["bucket"][0].as_py(), keys, sums, indices_by_peer, tiles
    )


def _unpack_tile_entries(
    tiles: pa.Table, tile_index: int, start: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the codes, peer codes and values of a tile's entries, beginning at offset `start`."""
    codes = (
        _unpack_array(tiles[name][tile_index], np.int32)[start:].astype(np.intp)
        for name in ("codes", "peer_codes")
    )
    return *codes, _unpack_array(tiles["values"][tile_index])[start:]


def _sum_by_code(
    codes: np.ndarray, n_codes: int, vectors: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Sum the entries' contributions to the normal equations, grouped by code."""
    rank = vectors.shape[1]
    x = [*vectors.T.copy(), values]
    terms = [*zip(*np.triu_indices(rank)), *((i, rank) for i in range(rank))]
    return np.array(
        [np.bincount(codes, x[i] * x[j], n_codes) for i, j in terms], np.float64
    ).T


def _compute_peer_sums(
    tiles: pa.Table, tile_index: int, vectors: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the peer's partial sums for the entries it doesn't hold, given the vectors of the tile's keys."""
    codes, peer_codes, values = _unpack_tile_entries(
        tiles, tile_index, tiles["n_shared"][tile_index].as_py()
    )
    is_present = np.bincount(peer_codes) > 0
    sum_codes = np.flatnonzero(is_present).astype(np.int32)
    dense_indices = np.cumsum(is_present) - 1
    sums = _sum_by_code(
        dense_indices[peer_codes], len(sum_codes), vectors.take(codes, axis=0), values
    )
    return {"sum_codes": sum_codes, "sums": sums}


def _add_received_sums(equations: _NormalEquations, messages: pa.Table) -> None:
    for peer, i in sorted(
        (peer, i) for i, peer in enumerate(messages["peer"].to_pylist())
    ):
        if len(codes := _unpack_array(messages["sum_codes"][i], np.int32)):
            equations.sums[equations.places[peer][codes]] += _unpack_array(
                messages["sums"][i]
            ).reshape(len(codes), -1)


def _solve_normal_equations(
    sums: np.ndarray, settings: FactorizationSettings
) -> np.ndarray:
    rank = settings.rank
    triu_rows, triu_cols = np.triu_indices(rank)
    term_indices = np.empty((rank, rank), np.intp)
    term_indices[triu_rows, triu_cols] = term_indices[triu_cols, triu_rows] = np.arange(
        len(triu_rows)
    )
    vectors = np.empty((len(sums), rank))
    for start in range(0, len(sums), _SYSTEMS_PER_STEP):
        batch = slice(start, start + _SYSTEMS_PER_STEP)
        gram_matrices = sums[batch].take(
            term_indices, axis=1
        ) + settings.penalty * np.eye(rank)
        vectors[batch] = np.linalg.solve(gram_matrices, sums[batch, -rank:, None])[
            ..., 0
        ]
    return vectors


def _build_messages(
    equations: _NormalEquations,
    hot_keys: pa.Array,
    labels: tuple[int, ...],
    settings: FactorizationSettings,
) -> pa.Table:
    vectors = _solve_normal_equations(equations.sums, settings)
    hot_indices = _find_hot_key_indices(equations.keys, hot_keys)
    hot_sums = np.zeros((len(hot_keys), equations.sums.shape[1]))
    hot_sums[hot_indices[hot_indices >= 0]] = equations.sums[hot_indices >= 0]
    messages = []
    tile_index_by_peer = {peer: i for i, peer in enumerate(equations.places)}
    for label in labels:
        key_indices = equations.places.get(label, np.empty(0, np.intp))
        peer_sums = {"sum_codes": np.empty(0), "sums": np.empty(0)}
        if label in tile_index_by_peer:
            peer_sums = _compute_peer_sums(
                equations.tiles,
                tile_index_by_peer[label],
                vectors.take(key_indices, axis=0),
            )
            key_indices = key_indices[
                : equations.tiles["n_sent"][tile_index_by_peer[label]].as_py()
            ]
        hot_positions = np.full(len(hot_keys), -1, np.int32)
        hot_rows = np.flatnonzero(hot_indices[key_indices] >= 0)
        hot_positions[hot_indices[key_indices[hot_rows]]] = hot_rows
        header = {"bucket": np.int32([label]), "peer": np.int32([equations.bucket])}
        payload = {
            "vectors": vectors.take(key_indices, axis=0),
            "hot_places": hot_positions,
            "hot_sums": hot_sums,
        } | peer_sums
        messages.append(
            pa.table(
                header | {name: [values.tobytes()] for name, values in payload.items()}
            )
        )
    return pa.concat_tables(messages)


def _read_messages(
    messages: pa.Table, settings: FactorizationSettings
) -> dict[int, np.ndarray]:
    """Return each peer's vectors for its tile's keys. Hot keys are solved here from all peers' partial sums."""
    rank = settings.rank
    sorted_peers = sorted(
        (peer, i) for i, peer in enumerate(messages["peer"].to_pylist())
    )
    hot_sums = sum(_unpack_array(messages["hot_sums"][i]) for _, i in sorted_peers)
    hot_vectors = _solve_normal_equations(
        hot_sums.reshape(-1, rank * (rank + 3) // 2), settings
    )
    vectors = {}
    for peer, i in sorted_peers:
        hot_positions = _unpack_array(messages["hot_places"][i], np.int32)
        vectors[peer] = _unpack_array(messages["vectors"][i]).reshape(-1, rank).copy()
        vectors[peer][hot_positions[hot_positions >= 0]] = hot_vectors[
            hot_positions >= 0
        ]
    return vectors


def _build_output_rows(
    equations: _NormalEquations, hot_keys: pa.Array, settings: FactorizationSettings
) -> pa.Table:
    """Return one row per key with its solved vector, or with this bucket's partial sums for a hot key."""
    is_hot = _find_hot_key_indices(equations.keys, hot_keys) >= 0
    parts = (~is_hot, _solve_normal_equations(equations.sums, settings)[~is_hot]), (
        is_hot,
        equations.sums[is_hot],
    )
    return pa.concat_tables(
        pa.table(
            {
                "key": equations.keys.filter(mask),
                "vector": matrix_to_lists(values),
                "is_share": is_hot[mask],
            }
        )
        for mask, values in parts
    )


def _find_hot_key_indices(keys: pa.Array, hot_keys: pa.Array) -> np.ndarray:
    """Return each key's index in `hot_keys`, or -1 if it isn't hot."""
    return pc.index_in(keys, hot_keys.cast(keys.type)).fill_null(-1).to_numpy()


def _unpack_array(packed: pa.BinaryScalar, dtype: type = np.float64) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), dtype)
