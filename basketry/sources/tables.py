"""Reading input tables and publishing result tables.

Results are published as versioned Parquet folders: every write goes to a new
folder `<root>/<name>/v<millis>-<id>` and Spark's commit marker (`_SUCCESS`)
makes it visible. Readers take the newest committed version, so a reader never
sees a half-written table, a failed write leaves the previous version in
place, and a rerun simply publishes a newer version. Nothing is deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SUMMARY = "summary"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan `<data_dir>/<name>.parquet` (a file or a folder of part files)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class TableStore:
    """Versioned Parquet tables under one root folder (any Hadoop file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file-system access through the session's Hadoop configuration -------
    def _fs_path(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def _committed_versions(self, name: str) -> list[str]:
        fs, p = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        versions = []
        for status in fs.listStatus(p):
            child = status.getPath()
            if status.isDirectory() and child.getName().startswith("v"):
                marker = self.spark._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")
                if fs.exists(marker):
                    versions.append(child.getName())
        return sorted(versions)

    # -- public API -----------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self._committed_versions(name))

    def path(self, name: str) -> str:
        """Folder of the newest committed version of `name`."""
        versions = self._committed_versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return f"{self.root}/{name}/{versions[-1]}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def new_version_path(self, name: str, tag: str | None = None) -> str:
        """A fresh version folder for `name` (not yet committed), optionally tagged."""
        version = f"v{int(time.time() * 1000):015d}-{tag or uuid.uuid4().hex[:8]}"
        return f"{self.root}/{name}/{version}"

    def has_tag(self, name: str, tag: str) -> bool:
        """Whether a committed version of `name` carries `tag` (e.g. a micro-batch id)."""
        return any(v.endswith(f"-{tag}") for v in self._committed_versions(name))

    def write_with(self, write: Callable[[str], None], name: str, tag: str | None = None) -> str:
        """Publish a new version of `name` with a custom Spark writer called on its folder."""
        target = self.new_version_path(name, tag)
        write(target)
        return target

    def mark_committed(self, path: str) -> None:
        """Create the commit marker of a version folder written by a non-DataFrame writer."""
        fs, p = self._fs_path(f"{path}/_SUCCESS")
        if not fs.exists(p):
            fs.create(p, False).close()

    def write(
        self, df: DataFrame, name: str, partition_by: list[str] | None = None, tag: str | None = None
    ) -> str:
        """Publish `df` as the new version of `name` in Parquet; returns the version folder."""

        def parquet(path: str) -> None:
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)

        return self.write_with(parquet, name, tag)

    def replace(self, df: DataFrame, name: str, tag: str | None = None) -> DataFrame:
        """Write a new version and return a DataFrame reading exactly that version."""
        return self.spark.read.parquet(self.write(df, name, tag=tag))

    # -- append-only tables: one committed part folder per tag ------------------
    def _committed_parts(self, name: str) -> dict[str, str]:
        """tag -> folder of the first committed part written for that tag."""
        fs, p = self._fs_path(f"{self.root}/{name}")
        if not fs.exists(p):
            return {}
        parts: dict[str, str] = {}
        for status in sorted(fs.listStatus(p), key=lambda st: st.getPath().getName()):
            child = status.getPath()
            folder = child.getName()
            if status.isDirectory() and folder.startswith("part-"):
                if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                    tag = folder[len("part-") :].rsplit("-", 1)[0]
                    parts.setdefault(tag, f"{self.root}/{name}/{folder}")
        return parts

    def has_part(self, name: str, tag: str) -> bool:
        return tag in self._committed_parts(name)

    def part_count(self, name: str) -> int:
        return len(self._committed_parts(name))

    def read_part(self, name: str, tag: str) -> DataFrame:
        return self.spark.read.parquet(self._committed_parts(name)[tag])

    def append_part(self, df: DataFrame, name: str, tag: str) -> None:
        """Add rows to an append-only table as part `tag`, once; each attempt gets its own folder."""
        if not self.has_part(name, tag):
            df.write.mode("errorifexists").parquet(f"{self.root}/{name}/part-{tag}-{uuid.uuid4().hex[:8]}")

    def read_parts(self, name: str, schema: str | None = None) -> DataFrame:
        """All committed parts of an append-only table (empty with `schema` when none)."""
        parts = sorted(self._committed_parts(name).values())
        if not parts:
            if schema is None:
                raise FileNotFoundError(f"append-only table {name!r} has no parts under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*parts)

    # -- tables whose parts are combined on reading -----------------------------
    #: After so many parts all rows are written once more as a part of their own, so that reads stay short.
    PARTS_PER_SUMMARY = 24

    def add(self, rows: DataFrame, name: str, tag: str, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Append rows, once for each tag, to a table that `combined` reads with the same `combine`.

        One job at a time may write to a table; readers are never disturbed.
        """
        self._add(rows, name, tag, lambda: self.combined(name, combine))

    def combined(self, name: str, combine: Callable[[DataFrame], DataFrame], schema: str | None = None) -> DataFrame:
        """What `combine` makes of all rows added; it must accept its own results beside new rows."""
        return combine(self._since_summary(name, schema).drop("_part"))

    def upsert(self, changed: DataFrame, name: str, keys: list[str], tag: str) -> None:
        """Give the `keys` of `changed` new rows, once for each tag. Rows of other keys are not written.

        One job at a time may write to a table; readers are never disturbed.
        """
        self._add(changed, name, tag, lambda: self.newest(name, keys))

    def newest(self, name: str, keys: list[str]) -> DataFrame:
        """The latest row of every key of a table kept by `upsert`."""
        rows = self._since_summary(name)
        others = [c for c in rows.columns if c not in (*keys, "_part")]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "_part").alias("_row"))
        return newest.select(*(F.col(f"_row.{c}").alias(c) if c in others else F.col(c) for c in rows.columns if c != "_part"))

    def _add(self, rows: DataFrame, name: str, tag: str, summary: Callable[[], DataFrame]) -> None:
        if self.has_part(name, tag):
            return
        number = self.part_count(name) + 1
        self.append_part(rows.withColumn("_part", F.lit(number).cast("bigint")), name, tag)
        if number % self.PARTS_PER_SUMMARY == 0:
            self.append_part(summary().withColumn("_part", F.lit(number + 1).cast("bigint")), name, f"{_SUMMARY}{number + 1}")

    def _since_summary(self, name: str, schema: str | None = None) -> DataFrame:
        """The rows of the last summary and of all later parts."""
        summaries = [int(tag.removeprefix(_SUMMARY)) for tag in self._committed_parts(name) if tag.startswith(_SUMMARY)]
        # Each file has one part number, so Parquet's statistics leave out all files before the last summary.
        return self.read_parts(name, schema and f"{schema}, _part bigint").where(F.col("_part") >= max(summaries, default=0))


class Releases:
    """Several tables that readers see change together.

    A job writes all its tables to the store that `start` returns, then calls `publish`. Until then,
    and after a failure, `current` is the store of the release before.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._all = TableStore(spark, root)

    def start(self) -> TableStore:
        return TableStore(self._all.spark, self._all.new_version_path("releases"))

    def publish(self, release: TableStore) -> None:
        self._all.mark_committed(release.root)

    def current(self) -> TableStore:
        return TableStore(self._all.spark, self._all.path("releases"))
