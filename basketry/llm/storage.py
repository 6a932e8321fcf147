"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from basketry.session import scratch_folder

#: Has Spark remove a job's shuffle files when the job ends. Otherwise they stay until the driver collects its garbage.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folder of each table that this process has stored and not yet removed.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(table: DataFrame) -> DataFrame:
    """Write a table to the folder that spark.checkpoint.dir names, and read it from there.

    This ends its lineage, so that a lost executor costs no earlier work, and tells Spark
    its true size, so that small tables are broadcast. Plain checkpoints do neither as
    compactly. What the job shuffled is removed as soon as the table is written.
    """
    spark = table.sparkSession
    path = scratch_folder(spark, "stored")
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        table.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    result = spark.read.schema(table.schema).parquet(path)
    _folders[result] = path
    return result


def discard(*tables: DataFrame) -> None:
    """Remove stored tables that nothing will read again; only what `stored` wrote in this process is removed."""
    for table in tables:
        path = _folders.pop(table, None)
        if path is not None:
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
