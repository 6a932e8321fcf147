"""CSV exports: reading Latin-1 export files and writing dashboard CSV folders.

Export files are Latin-1, comma-separated, with a header row; fields holding
commas, quotes or line breaks are quoted and quotes are doubled. Values are
read back byte for byte (no trimming, no type inference). Because quoted
fields may span lines, files are parsed whole (`multi_line`), which still
reads many files in parallel, one task per file. Where no field holds a line break,
`multi_line=False` lets Spark split large files over tasks.
"""

from __future__ import annotations

import csv
import uuid
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.parsing import RAW_COLUMNS

EXPORT_ENCODING = "ISO-8859-1"


def _reader(spark: SparkSession, multi_line: bool):
    return (
        spark.read.option("header", True)
        .option("encoding", EXPORT_ENCODING)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )


def _null_if_empty(columns: list[str]) -> list:
    return [F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns]


def read_export_csv(spark: SparkSession, path: str, columns: list[str] = RAW_COLUMNS, multi_line: bool = True) -> DataFrame:
    """The named columns of the export files as strings; empty fields come back as NULL.

    Columns are matched by the header's names; others are dropped. All files of one
    path must have the same header, or reading them fails; `read_export_folder` takes
    files with different headers.
    """
    raw = _reader(spark, multi_line).option("enforceSchema", False).csv(path)
    if missing := [c for c in columns if c not in raw.columns]:
        raise ValueError(f"export files lack the columns {', '.join(missing)}")
    return raw.select(*_null_if_empty(columns))


def _csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all .csv files below the folder, leaving out hidden and temporary ones."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    root = hadoop.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    paths, found = fs.listFiles(root, True), []
    base = fs.makeQualified(root).toString()
    while paths.hasNext():
        path = paths.next().getPath().toString()
        below = path.removeprefix(base).strip("/").split("/")
        if path.lower().endswith(".csv") and not any(part.startswith(("_", ".")) for part in below):
            found.append(path)
    return sorted(found)


def _header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names in a file's first row, which may span lines; an empty file has none."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark._jsc.hadoopConfiguration()).open(p)
    try:
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, EXPORT_ENCODING))
        text = lines.readLine() or ""
        while text.count('"') % 2 and (more := lines.readLine()) is not None:
            text += "\n" + more
        return tuple(next(csv.reader([text]), ()))
    finally:
        stream.close()


def read_export_folder(spark: SparkSession, folder: str, columns: list[str] = RAW_COLUMNS, multi_line: bool = True) -> DataFrame:
    """The named columns of every .csv file below a folder, whatever the order of each file's columns.

    The driver reads only the first row of each file. Files with equal headers are then read by
    Spark together, so the plan has one scan for each different header. Other columns are dropped. A
    missing column stops the load before any line is read, and the error names each
    such file with what it lacks; a folder without files is an error too.
    """
    files = _csv_files(spark, folder)
    if not files:
        raise FileNotFoundError(f"no .csv files in {folder}")
    with ThreadPoolExecutor(max_workers=32, thread_name_prefix="headers") as pool:
        headers = dict(zip(files, pool.map(lambda f: _header(spark, f), files)))
    if short := [f"{f} lacks {', '.join(m)}" for f, h in headers.items() if (m := [c for c in columns if c not in h])]:
        raise ValueError("export files without all required columns: " + "; ".join(short))
    alike = defaultdict(list)
    for file, header in headers.items():
        alike[header].append(file)

    def read(header: tuple[str, ...], paths: list[str]) -> DataFrame:
        # Further columns get names of their own, since they may be empty or repeated.
        names = [name if name in columns and header.index(name) == i else f"_further_{i}" for i, name in enumerate(header)]
        schema = ", ".join(f"`{name}` string" for name in names)
        return _reader(spark, multi_line).schema(schema).csv(paths).select(*_null_if_empty(columns))

    return reduce(DataFrame.unionAll, (read(header, paths) for header, paths in sorted(alike.items())))


def csv_writer(df: DataFrame, encoding: str = "UTF-8"):
    """A writer for comma-separated text with a header, quoting as spreadsheets expect."""
    return (
        df.write.option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def write_export_csv(df: DataFrame, path: str, encoding: str = EXPORT_ENCODING) -> None:
    """Write lines as export-style CSV files into a new folder `path`."""
    csv_writer(df, encoding).mode("errorifexists").csv(path)


def replace_csv(df: DataFrame, folder: str) -> None:
    """Write df as the CSV files part-00000.csv, ... of a folder, in place of an earlier export's.

    The new files are written beside the old ones first, and each then takes the place of the old one of
    its name. If the earlier export had more files, the rest are left with a header only. Files of
    other names are not touched.
    """
    spark = df.sparkSession
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    new = f"{folder.rstrip('/')}/_new-{uuid.uuid4().hex}"
    csv_writer(df).csv(new)
    fs = path(new).getFileSystem(conf)
    written = sorted(st.getPath().getName() for st in fs.listStatus(path(new)) if st.getPath().getName().startswith("part-"))
    before = sum(1 for st in fs.listStatus(path(folder)) if st.getPath().getName().startswith("part-"))
    if before > len(written):
        nothing = f"{new}/nothing"
        csv_writer(df.limit(0).coalesce(1)).csv(nothing)
        header = next(st.getPath() for st in fs.listStatus(path(nothing)) if st.getPath().getName().startswith("part-"))
        for k in range(len(written), before):
            written.append(f"header-{k}")
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, header, fs, path(f"{new}/header-{k}"), False, True, conf)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf)
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    for k, name in enumerate(written):
        files.rename(fs.makeQualified(path(f"{new}/{name}")), fs.makeQualified(path(f"{folder}/part-{k:05d}.csv")), overwrite)
    fs.delete(path(new), True)


def export_csv_tables(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Export each table to a CSV folder of its name, in place of its earlier export; (table_name, row_count).

    Inputs are stored tables, so their row counts come from file metadata.
    """
    counts = []
    for name, df in tables.items():
        replace_csv(df, f"{folder.rstrip('/')}/{name}")
        counts.append((name, df.count()))
    return df.sparkSession.createDataFrame(counts, "table_name string, row_count bigint")
