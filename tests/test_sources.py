"""CSV exports, workbook rows and .xlsx decoding."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketry.functions.parsing import RAW_COLUMNS
from basketry.operators.staging import normalise_lines
from basketry.plans import jobs
from basketry.sources.csv_files import read_export_csv, read_export_folder, write_export_csv
from basketry.sources.tables import TableStore
from basketry.sources.workbooks import read_workbooks

HEADER = ",".join(RAW_COLUMNS)


def test_dirty_latin1_csv(spark):
    # A made-up export file: accents, a quoted comma, a doubled quote, NA tokens,
    # a tab-padded id, a blank id, '6.0', 'NaN' and an impossible date.
    text = (
        HEADER + "\n"
        '536365,85123A,"CAFÉ SET, ""LARGE""",6.0,2/30/2010 8:26,NaN,\t17850,United Kingdom\n'
        '536366,71053,crème brûlée,NA,12/1/2010 8:28,3.39,   ,France\n'
    )
    folder = tempfile.mkdtemp(prefix="basketry-csv-")
    with open(os.path.join(folder, "export.csv"), "wb") as fh:
        fh.write(text.encode("latin-1"))
    raw = read_export_csv(spark, folder)
    rows = raw.orderBy("InvoiceNo").collect()
    assert rows[0].Description == 'CAFÉ SET, "LARGE"' and rows[0].CustomerID == "\t17850"
    assert rows[1].Description == "crème brûlée" and rows[1].CustomerID == "   "
    staged = normalise_lines(raw).orderBy("invoice_no").collect()
    assert staged[0].quantity == 6 and staged[0].unit_price is None and staged[0].invoice_date is None
    assert staged[0].customer_id == "17850"
    assert staged[1].quantity is None and staged[1].customer_id == ""
    assert staged[1].invoice_date == dt.datetime(2010, 12, 1, 8, 28)


def test_csv_round_trip(spark):
    rows = [
        ("1", "A", "multi\nline, \"quoted\"", " 3 ", "1/1/2024 0:00", "1.5", "\t9", "Éire"),
        ("2", "B", None, "", "x", None, "", "UK"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    folder = tempfile.mkdtemp(prefix="basketry-csv-") + "/out"
    write_export_csv(df, folder)
    back = sorted(map(tuple, read_export_csv(spark, folder).collect()))
    expected = sorted(tuple(None if v in ("", None) else v for v in r) for r in rows)
    assert back == expected


def test_read_workbooks_maps_cells_by_header(spark):
    rows = [
        ("w1.xlsx", 0, "Lines", 0, ["Country", "InvoiceNo", "Comment", "StockCode", "Quantity",
                                    "InvoiceDate", "UnitPrice", "CustomerID", "Description"]),
        ("w1.xlsx", 0, "Lines", 1, ["UK", "10", "note", "S1", "2", "2024-01-02 10:00:00", "1.5", "7", "Mug"]),
        ("w1.xlsx", 0, "Lines", 2, ["UK", "11", None, "S2"]),
        ("w1.xlsx", 1, "Notes", 0, ["anything"]),
        ("w1.xlsx", 1, "Notes", 1, ["more"]),
    ]
    sheet_rows = spark.createDataFrame(
        rows, "workbook string, sheet_index int, sheet_name string, row_index int, cells array<string>"
    )
    got = {r.row_index: r for r in read_workbooks(sheet_rows).collect()}
    assert set(got) == {1, 2}
    assert (got[1].InvoiceNo, got[1].StockCode, got[1].Description, got[1].Country) == ("10", "S1", "Mug", "UK")
    assert got[2].Quantity is None and got[2].StockCode == "S2"


def test_workbook_without_header_fails_by_name(spark):
    rows = [("headless.xlsx", 0, "Lines", 1, ["10"])]
    sheet_rows = spark.createDataFrame(
        rows, "workbook string, sheet_index int, sheet_name string, row_index int, cells array<string>"
    )
    with pytest.raises(Exception, match="headless.xlsx"):
        read_workbooks(sheet_rows).collect()


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    names = ["StockCode", "InvoiceNo", "Extra", "Quantity", "Description", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    (tmp_path / "export.csv").write_text(",".join(names) + "\nS1,10,x,2,Mug,,1.5,C,UK\n")
    got = read_export_csv(spark, str(tmp_path)).first()
    assert (got.InvoiceNo, got.StockCode, got.Quantity, got.InvoiceDate) == ("10", "S1", "2", None)
    (tmp_path / "short").mkdir()
    (tmp_path / "short" / "export.csv").write_text("InvoiceNo,Quantity\n1,2\n")
    with pytest.raises(ValueError, match="StockCode"):
        read_export_csv(spark, str(tmp_path / "short"))


def test_read_source_prefers_csv_then_workbooks(spark):
    import pytest

    from basketry.sources.exports import read_source

    rows = spark.createDataFrame(
        [("w.xlsx", 0, "Lines", 0, RAW_COLUMNS), ("w.xlsx", 0, "Lines", 1, [str(i) for i in range(8)])],
        "workbook string, sheet_index int, sheet_name string, row_index int, cells array<string>",
    )
    missing = tempfile.mkdtemp(prefix="basketry-none-") + "/nothing*.csv"
    assert read_source(spark, missing, rows).columns == RAW_COLUMNS
    folder = tempfile.mkdtemp(prefix="basketry-csv-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="latin-1") as fh:
        fh.write(HEADER + "\n1,A,x,1,1/1/2024 0:00,1.0,7,UK\n")
    assert read_source(spark, folder, rows).count() == 1
    with pytest.raises(FileNotFoundError):
        read_source(spark, missing, None)


def test_folder_of_exports_with_different_headers(spark, tmp_path):
    # Made-up export files: reordered columns, further columns with repeated and empty names, a quoted line break.
    (tmp_path / "a.csv").write_text(HEADER + '\n1,A,"two\nlines",1,1/1/2024 0:00,1.0,7,UK\n')
    (tmp_path / "below").mkdir()
    names = ["Country", "Note", *RAW_COLUMNS[:-1], "Note", ""]
    (tmp_path / "below" / "b.CSV").write_bytes((",".join(names) + "\nÉire,x,2,B,Mug,2,,2.0,8,y,\n").encode("latin-1"))
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "_temporary" / "c.csv").write_text("unfinished")
    got = {r.InvoiceNo: r for r in read_export_folder(spark, str(tmp_path)).collect()}
    assert set(got) == {"1", "2"} and got["1"].Description == "two\nlines"
    assert (got["2"].Country, got["2"].CustomerID, got["2"].InvoiceDate) == ("Éire", "8", None)
    (tmp_path / "d.csv").write_text("InvoiceNo,Quantity,StockCode,Description,InvoiceDate,UnitPrice,Country\n")
    with pytest.raises(ValueError, match="d.csv lacks CustomerID"):
        read_export_folder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no .csv files"):
        read_export_folder(spark, str(tmp_path / "nowhere"))


def test_loading_a_folder_replaces_staged_lines_and_reports(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    store = TableStore(spark, str(tmp_path / "store"))
    for day, rows in (("1", "1,A,x,1,1/{d}/2024 0:00,1.0,7,UK\nC2,A,x,-1,1/{d}/2024 9:00,1.0,7,UK\n"), ("2", "3,A,x,1,1/{d}/2024 0:00,1.0,7,France\n" * 3)):
        (tmp_path / "in" / f"{day}.csv").write_text(HEADER + "\n" + rows.format(d=day))
        staged = jobs.load_csv_exports(str(tmp_path / "in"), store)
    assert staged.count() == store.read("invoice_lines").count() == 5
    report = capsys.readouterr().out.split("5 lines staged")[1].split("\n")
    assert report[1].split() == ["clean", "4", "80.0%"] and report[2].split() == ["cancellation", "1", "20.0%"]
    assert report[3] == "invoices from 2024-01-01 00:00:00 to 2024-01-02 00:00:00" and report[4].split() == ["France", "3"]
