"""Workbook exports: cell rows to raw invoice lines.

A workbook arrives as rows of cells (`sheet_rows`: workbook, sheet_index,
sheet_name, row_index, cells). Only the first sheet holds lines; its row 0
is the header, and each later row's k-th cell belongs to the column named by
the header's k-th cell. Columns are matched by exact name, so header order
does not matter and extra columns (e.g. Comment) are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.parsing import RAW_COLUMNS


def read_workbooks(sheet_rows: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """One row per (workbook, row_index >= 1) of sheet 0, cells mapped to `columns` by header.

    The header lookup is an equi-join on workbook with one header row each.
    AQE measures the header side at run time: it is broadcast when small, and
    otherwise the join's skew handling splits a very large workbook over tasks.
    Counting headers up front would cost a second scan of the cell rows.
    """
    first = sheet_rows.where(F.col("sheet_index") == 0)
    header = first.where(F.col("row_index") == 0).select("workbook", F.col("cells").alias("_header"))
    rows = first.where(F.col("row_index") >= 1).select("workbook", "row_index", "cells")
    joined = rows.join(header, "workbook", "left").withColumn(
        "_header",
        F.coalesce(
            F.col("_header"),
            F.raise_error(F.concat(F.lit("workbook without a header row: "), F.col("workbook"))).cast("array<string>"),
        ),
    )

    def cell(name: str):
        pos = F.array_position(F.col("_header"), name)
        return F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int"))).alias(name)

    return joined.select("workbook", F.col("row_index").cast("int"), *(cell(c) for c in columns))
