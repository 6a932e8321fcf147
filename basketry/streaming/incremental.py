"""Exactly-once incremental aggregation with Structured Streaming.

* **totals** - sums, counts, minima and distinct keys. Each micro-batch is aggregated by itself and its
  result appended to a published table; reading combines what all batches have added. So a batch
  costs what its own lines cost, however long the history is, and no line is
  compared with state kept for all earlier ones;
* **batches** - a job that merges each micro-batch into tables of its own.

Whatever a batch writes is tagged with the checkpoint and the batch's number, so a batch that
is run again after a failure does not write twice, and a stream with a new checkpoint is
not mistaken for the old one. A line may arrive weeks late and still counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from basketry.sources.tables import TableStore


def run_of(batch: DataFrame) -> str:
    """The identity of the stream that a micro-batch belongs to: it lives as long as the checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId").replace("-", "")


def batch_tag(batch: DataFrame, batch_id: int) -> str:
    return f"{run_of(batch)}-{batch_id:012d}"


@dataclass
class Totals:
    """A published table with one row of totals for each of its keys.

    `rows` turns staged lines into rows of all columns in `schema`; `values` says how those that are
    not keys are combined (F.sum, F.min, F.max). Without values the table holds distinct keys.
    """

    name: str
    schema: str
    rows: Callable[[DataFrame], DataFrame]
    values: dict[str, Callable[[str], Column]] = field(default_factory=dict)

    def combine(self, rows: DataFrame) -> DataFrame:
        keys = [c for c in rows.columns if c not in self.values]
        if not self.values:
            return rows.distinct()
        return rows.groupBy(*keys).agg(*(how(c).alias(c) for c, how in self.values.items()))

    def read(self, store: TableStore) -> DataFrame:
        return store.combined(self.name, self.combine, self.schema)


def start_batches(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_root: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Run `handler` on every micro-batch, with progress kept below `checkpoint_root`."""
    writer = (
        df.writeStream.queryName(name)
        .option("checkpointLocation", f"{checkpoint_root}/{name}")
        .foreachBatch(handler)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_totals(
    lines: DataFrame, store: TableStore, checkpoint_root: str, totals: Totals, available_now: bool = True
) -> StreamingQuery:
    """Add the totals of every micro-batch to their table."""

    def add(batch: DataFrame, batch_id: int) -> None:
        store.add(totals.combine(totals.rows(batch)), totals.name, batch_tag(batch, batch_id), totals.combine)

    return start_batches(lines, add, checkpoint_root, totals.name, available_now)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for every query (available-now triggers stop once the input is consumed)."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
