"""Permanent streaming history, laid out so that each micro-batch reads only the key ranges it needs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shrinkfit.operators.joins import lookup, union_all
from shrinkfit.sources.outputs import OutputFolder

_MAX_COLLECTED_VALUES = 100_000
_MAX_RANGES = 256


@dataclass(frozen=True)
class SegmentedTable:
    """An append-only table sorted by `key` within segments, so that key filters can skip data using Parquet statistics.

    Each batch is written as a tier-0 segment, and every `fan_in` segments of a tier are compacted into one segment of
    the next tier. A reader therefore opens fewer than `fan_in` segments per tier, and the number of tiers is
    logarithmic in the number of batches. The active segments depend only on the batch ID, so retries are idempotent.
    """

    name: str
    key: str
    fan_in: int = 8

    def add(self, folder: OutputFolder, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch, compact any full tiers, and return the batch as read back from storage."""
        written_df = folder.append(
            self._tier(0), df.sortWithinPartitions(self.key), batch_id
        )
        tier, n_segments = 0, batch_id + 1
        while n_segments % self.fan_in == 0:
            segments_df = folder.read_batches(
                self._tier(tier), range(n_segments - self.fan_in, n_segments)
            )
            tier = tier + 1
            n_segments = n_segments // self.fan_in
            folder.append(
                self._tier(tier),
                self._compacted(segments_df).orderBy(self.key),
                n_segments - 1,
            )
        return written_df

    def before(self, folder: OutputFolder, batch_id: int) -> DataFrame:
        """Read the rows of all batches before `batch_id`, which must be greater than 0."""
        return union_all(
            folder.read_batches(name, segments)
            for name, segments in self._segments(batch_id)
        )

    def _compacted(self, df: DataFrame) -> DataFrame:
        return df

    def _segments(self, n_batches: int) -> Iterator[tuple[str, range]]:
        tier, n_segments = 0, n_batches
        while n_segments:
            if n_uncompacted := n_segments % self.fan_in:
                yield self._tier(tier), range(n_segments - n_uncompacted, n_segments)
            tier = tier + 1
            n_segments = n_segments // self.fan_in

    def _tier(self, tier: int) -> str:
        return f"{self.name}/tier{tier}"


@dataclass(frozen=True)
class KeyedTotals(SegmentedTable):
    """Totals by integer key. Each batch appends its partial aggregates and reads only the key ranges it touches.

    Compaction merges the rows of each key, so keys are unique within a segment. A row is rewritten once per tier,
    which avoids rewriting the totals of all keys at a fixed interval.
    """

    combine: Mapping[str, str] = field(kw_only=True)
    """Maps each non-key column to the name of the aggregate function that merges its values."""

    def read_for(
        self, folder: OutputFolder, batch_id: int, keys_df: DataFrame
    ) -> DataFrame:
        """Return the totals over all batches before `batch_id` (> 0) for the keys in the materialized `keys_df`."""
        lookup_keys = keys_df.select(self.key)
        candidates = self.before(folder, batch_id).filter(
            build_range_filter(lookup_keys)
        )
        return self._compacted(lookup(candidates, lookup_keys, [self.key], how="semi"))

    def _compacted(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.key).agg(
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in self.combine.items()
            )
        )


def build_range_filter(keys_df: DataFrame) -> Column:
    """Build a predicate of a few ranges that tightly covers all values in a DataFrame with a single integer column.

    Unlike a join, it can be pushed down to file statistics; unlike a single min/max range, it is robust to outliers.
    """
    (name,) = keys_df.columns
    for shift in count(0, 7):
        bucket_rows = (
            keys_df.select(F.shiftright(name, shift))
            .distinct()
            .take(_MAX_COLLECTED_VALUES + 1)
        )
        if len(bucket_rows) <= _MAX_COLLECTED_VALUES:
            break
    buckets = sorted(bucket for bucket, in bucket_rows)
    gaps = sorted(
        ((high - low, index) for index, (low, high) in enumerate(pairwise(buckets), 1)),
        reverse=True,
    )
    split_points = sorted(
        {
            0,
            len(buckets),
            *(index for width, index in gaps[: _MAX_RANGES - 1] if width > 1),
        }
    )
    ranges = [
        (buckets[start] << shift, (buckets[stop - 1] + 1 << shift) - 1)
        for start, stop in pairwise(split_points)
    ]
    return F.expr(
        _build_balanced_or(
            [f"({name} >= {low} AND {name} <= {high})" for low, high in ranges]
        )
    )


def _build_balanced_or(conditions: Sequence[str]) -> str:
    """Combine conditions into a balanced OR tree, as a long chain would overflow the stack in Spark and Parquet."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else "false"
    middle = len(conditions) // 2
    return f"({_build_balanced_or(conditions[:middle])} OR {_build_balanced_or(conditions[middle:])})"
