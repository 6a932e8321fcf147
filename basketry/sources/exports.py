"""Pick the raw export source: CSV export files when there are any, else workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.parsing import RAW_COLUMNS
from basketry.sources.csv_files import read_export_csv
from basketry.sources.workbooks import read_workbooks


def _has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    matches = fs.globStatus(p)
    return bool(matches) and len(matches) > 0


def read_source(
    spark: SparkSession, csv_path: str | None = None, sheet_rows: DataFrame | None = None
) -> DataFrame:
    """Raw all-string invoice lines from CSV export files, or from workbook rows when no
    CSV file exists; raises when neither source is available."""
    if csv_path and _has_files(spark, csv_path):
        return read_export_csv(spark, csv_path)
    if sheet_rows is not None:
        return read_workbooks(sheet_rows).select(*(F.col(c) for c in RAW_COLUMNS))
    raise FileNotFoundError(
        f"no raw export source: no CSV files at {csv_path!r} and no workbook rows given"
    )
