"""Helpers for running `foreachBatch` queries and maintaining running totals across micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shrinkfit.sources.outputs import OutputFolder
from shrinkfit.sources.scratch import materialize, scratch_scope
from shrinkfit.sources.tables import create_small_df

BatchHandler = Callable[[DataFrame, int], object]


def start(
    stream: DataFrame,
    folder: OutputFolder,
    handler: BatchHandler,
    interval: str | None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to `handler`. A batch may be replayed after a restart.

    With an `interval` such as '1 minute', the query keeps running; otherwise it processes all available data and stops.
    Set `stateful` for a streaming aggregation; it runs in update mode, so each batch contains only the changed groups.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            # Evaluating a stateful batch updates the state store, which must happen exactly once whatever `handler` does.
            handler(materialize(batch_df) if stateful else batch_df, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(
        "update" if stateful else "append"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", folder.path("_checkpoint")).start()


@dataclass(frozen=True)
class RunningTotals:
    """A keyed merge-on-read table to which each batch appends its partial aggregates.

    Every `batches_per_snapshot` batches, a full snapshot is written instead, so readers can skip all earlier
    batches. For totals that the stream itself looks up, see `history.KeyedTotals`.
    """

    name: str
    schema: str
    keys: Sequence[str]
    combine: Mapping[str, str]
    """Maps each non-key column to the name of the aggregate function that merges its values."""
    batches_per_snapshot: int = 16

    def add(self, folder: OutputFolder, totals: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and batch_id % self.batches_per_snapshot == 0:
            totals = self._combined(
                self._since_snapshot(folder, batch_id - 1).unionByName(totals)
            )
        folder.append(self.name, totals, batch_id)

    def read(self, folder: OutputFolder, last_batch_id: int | None = None) -> DataFrame:
        """Return the current totals, or the totals as of the given batch."""
        if last_batch_id is None:
            last_batch_id = max(folder.batches(self.name), default=-1)
        if last_batch_id < 0:
            return create_small_df(folder.spark, [], self.schema)
        return self._combined(self._since_snapshot(folder, last_batch_id))

    def _since_snapshot(self, folder: OutputFolder, batch_id: int) -> DataFrame:
        return folder.read_batches(
            self.name,
            range(batch_id - batch_id % self.batches_per_snapshot, batch_id + 1),
        )

    def _combined(self, partial_totals: DataFrame) -> DataFrame:
        aggregates = [
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in self.combine.items()
        ]
        return partial_totals.groupBy(*self.keys).agg(*aggregates)
