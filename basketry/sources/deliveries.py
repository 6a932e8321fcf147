"""Staged lines of export deliveries, kept by appending.

A re-sent export file replaces its earlier delivery, yet no stored line is ever rewritten: each
batch appends its own lines and a short list of the deliveries they belong to. Readers take,
of every file, the lines of the newest delivery that is complete. So a re-sent file takes over
in one step, and until its last line has arrived the earlier delivery stays in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.tables import TableStore

DELIVERY = ["source_file", "loaded_at"]


class DeliveryLog:
    """Lines with source_file and loaded_at, under two append-only tables of a store.

    A run is one source of batches that may each bring a part of a delivery, in the order of
    loaded_at: one merge of whole deliveries, or a stream and its restarts. If several runs
    brought the same delivery, the lines of one of them count, so sending it again
    changes nothing.
    """

    def __init__(self, store: TableStore, name: str = "staged_deliveries"):
        self.store, self.lines, self.list = store, name, f"{name}_list"

    def append(self, lines: DataFrame, run: str, batch: str) -> None:
        """Add a batch, once. The lines are seen when their delivery is complete."""
        tag = f"{run}-{batch}"
        self.store.append_part(lines.withColumn("_run", F.lit(run)), self.lines, tag)
        written = self.store.read_part(self.lines, tag)
        pieces = written.groupBy(*DELIVERY, "_run").agg(F.count(F.lit(1)).alias("n")).withColumn("closed", F.lit(False))
        self.store.append_part(pieces, self.list, tag)

    def close(self, run: str) -> None:
        """Declare complete what the run has brought so far: nothing more of it will arrive."""
        brought = self.store.read_parts(self.list).where(F.col("_run") == run)
        last = brought.agg(F.max("loaded_at").alias("loaded_at"), F.count_if("closed").alias("closings"), F.max(F.when(F.col("closed"), F.col("loaded_at"))).alias("closed")).first()
        if last.loaded_at is None or last.loaded_at == last.closed:
            return
        closing = brought.agg(F.lit(None).cast("string").alias("source_file"), F.max("loaded_at").alias("loaded_at"), F.lit(run).alias("_run"), F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("closed"))
        self.store.append_part(closing, self.list, f"{run}-closed{last.closings}")

    def complete(self) -> DataFrame:
        """(source_file, loaded_at, _run) of every file's newest complete delivery.

        A delivery is complete once its run has brought a later one or was closed.
        """
        pieces = self.store.read_parts(self.list)
        runs = pieces.groupBy("_run").agg(F.max("loaded_at").alias("latest"), F.max(F.when(F.col("closed"), F.col("loaded_at"))).alias("closed_at"))
        whole = pieces.where("NOT closed").groupBy(*DELIVERY, "_run").agg(F.sum("n").alias("n")).join(runs, "_run").where(
            "loaded_at < latest OR loaded_at <= closed_at"
        )
        newest = whole.groupBy("source_file").agg(F.max(F.struct("loaded_at", "n", "_run")).alias("d"))
        return newest.select("source_file", "d.loaded_at", "d._run")

    def read(self) -> DataFrame:
        """The lines of the newest complete delivery of every file."""
        lines = self.store.read_parts(self.lines)
        return lines.join(self.complete(), [*DELIVERY, "_run"], "left_semi").select(*[c for c in lines.columns if c != "_run"])
