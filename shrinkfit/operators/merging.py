"""Merge an incoming batch into a much larger table. The table is not shuffled if the batch can be broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shrinkfit.functions.sql_text import quoted
from shrinkfit.operators.joins import fits_broadcast, lookup
from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.scratch import materialize
from shrinkfit.sources.sizes import estimate_source_bytes


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by `columns`, compared in order with nulls lowest."""
    max_df = df.groupBy(*map(quoted, keys)).agg(
        F.max(F.struct(*map(quoted, columns))).alias("_winner")
    )
    return max_df.select(*map(quoted, keys), "_winner.*")


def find_new_rows(incoming_df: DataFrame, table: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that are not already in the table, using null-safe comparison."""
    distinct_df = materialize(incoming_df.distinct())
    existing_df = table.select(*map(quoted, incoming_df.columns))
    if fits_broadcast(distinct_df):
        existing_df = lookup(existing_df, distinct_df, incoming_df.columns, how="semi")
    union_df = distinct_df.withColumn("_held", F.lit(False)).unionByName(
        existing_df.withColumn("_held", F.lit(True))
    )
    flagged_df = union_df.groupBy(*map(quoted, incoming_df.columns)).agg(
        F.bool_or("_held").alias("_held")
    )
    return flagged_df.filter("NOT _held").drop("_held")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with unique, non-null keys, where each upsert writes only the changed rows.

    It consists of a published base version and a change log, in which the latest change per key wins. Once the log
    reaches `compact_at` times the base size, or `max_batches`, the next upsert first compacts it into a new version.
    Each step is atomic, so the table stays readable if an upsert is interrupted.
    """

    folder: OutputFolder
    name: str
    keys: Sequence[str]
    compact_at: float = 0.25
    max_batches: int = 100

    def exists(self) -> bool:
        return bool(self.folder.versions(self.name))

    def start(self, df: DataFrame) -> None:
        self.folder.publish(self.name, df)

    def read(self) -> DataFrame:
        """Return the current rows, each with its `outcome` in the latest upsert: 'inserted', 'updated' or 'kept'."""
        base_df = self.folder.read(self.name)
        log = self._change_log()
        snapshot_df = base_df.withColumn("outcome", F.lit("kept"))
        if not (batches := self.folder.batches(log)):
            return snapshot_df
        changes_df = self.folder.read_batches(log, batches)
        value_columns = [
            column for column in base_df.columns if column not in self.keys
        ]
        latest_df = greatest_per_key(
            changes_df, self.keys, ["_merge_no", "outcome", *value_columns]
        )
        latest_df = latest_df.withColumn(
            "outcome", F.expr(f"if(_merge_no = {batches[-1]}, outcome, 'kept')")
        )
        unchanged_df = lookup(
            snapshot_df,
            changes_df.select(*map(quoted, self.keys)),
            self.keys,
            how="anti",
        )
        return unchanged_df.unionByName(latest_df.drop("_merge_no"))

    def upsert(
        self, incoming_df: DataFrame, only_if_greater: bool = False
    ) -> DataFrame:
        """Upsert a batch with one row per key, and return the table as `read` does.

        With `only_if_greater`, a row is updated only if the new non-key values compare greater, in batch column order.
        """
        self._compact_if_due()
        incoming_df, log = materialize(incoming_df), self._change_log()
        keys = list(map(quoted, self.keys))
        values = F.struct(
            *[
                quoted(column)
                for column in incoming_df.columns
                if column not in self.keys
            ]
        )
        existing_df = lookup(
            self.read(), incoming_df.select(*keys), self.keys, how="semi"
        ).select(*keys, values.alias("_old"))
        should_update = (
            values > F.col("_old") if only_if_greater else values != F.col("_old")
        )
        outcome = F.when(F.isnull("_old"), "inserted").when(should_update, "updated")
        batch_id = len(self.folder.batches(log))
        changes_df = (
            incoming_df.join(existing_df, list(self.keys), "left")
            .withColumn("outcome", outcome)
            .dropna(subset="outcome")
        )
        self.folder.append(
            log,
            changes_df.drop("_old").withColumn("_merge_no", F.lit(batch_id)),
            batch_id,
        )
        return self.read()

    def _change_log(self) -> str:
        return f"{self.name}/changes-after-v{self.folder.versions(self.name)[-1]:06d}"

    def _compact_if_due(self) -> None:
        if batches := self.folder.batches(log := self._change_log()):
            max_log_bytes = self.compact_at * estimate_source_bytes(
                self.folder.read(self.name)
            )
            if (
                len(batches) >= self.max_batches
                or estimate_source_bytes(self.folder.read_batches(log, batches))
                >= max_log_bytes
            ):
                self.start(self.read().drop("outcome"))
