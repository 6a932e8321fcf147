"""Streaming jobs give the batch answer, survive a restart and never count a line twice."""

import datetime as dt
import tempfile
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.parsing import RAW_COLUMNS
from basketry.plans import jobs
from basketry.sources.tables import TableStore
from basketry.streaming.incremental import Totals

AS_OF = dt.date(2024, 12, 9)


def land(df, folder, parts):
    ordered = df.withColumn("_k", F.monotonically_increasing_id())
    ids = ordered.select(F.min("_k"), F.max("_k")).first()
    step = (ids[1] - ids[0]) // parts + 1
    for i in range(parts):
        lo = ids[0] + i * step
        chunk = ordered.where((F.col("_k") >= lo) & (F.col("_k") < lo + step)).drop("_k")
        chunk.coalesce(1).write.mode("append").parquet(folder)


def test_upsert_replaces_changed_keys_once(spark, monkeypatch):
    monkeypatch.setattr(TableStore, "PARTS_PER_SUMMARY", 3)
    store = TableStore(spark, tempfile.mkdtemp(prefix="basketry-state-"))

    def put(tag, *rows):
        store.upsert(spark.createDataFrame(rows, "k string, n bigint"), "t", ["k"], tag)

    def now():
        return {r.k: r.n for r in store.newest("t", ["k"]).collect()}

    put("1", ("a", 2), ("b", 1), (None, 7))
    put("2", ("a", 5), (None, 8))
    put("2", ("a", 99))
    assert now() == {"a": 5, "b": 1, None: 8}
    assert store.read_parts("t").count() == 5
    # The third part is followed by a summary of all keys; later changes still count.
    put("3", ("c", 3))
    assert store.part_count("t") == 4 and now() == {"a": 5, "b": 1, None: 8, "c": 3}
    for i in range(4, 9):
        put(str(i), ("a", i * 10))
    assert now() == {"a": 80, "b": 1, None: 8, "c": 3}


RAW = "source_file string, loaded_at timestamp_ntz, line_no int, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)


def delivery(spark, file, day, numbers):
    """Lines of a made-up export delivery; the invoice number tells day and line."""
    at = dt.datetime(2024, 1, day)
    return spark.createDataFrame([(file, at, n, f"{day}-{n}", "S", "x", "1", None, "1.0", "c", "UK") for n in numbers], RAW)


def invoices(lines):
    return sorted(r.invoice_no for r in lines.select("invoice_no").collect())


def test_merged_deliveries_write_only_new_lines(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = delivery(spark, "a", 2, [1, 2]).union(delivery(spark, "b", 1, [1]))
    assert invoices(jobs.merge_delivery_batch(first, store)) == ["1-1", "2-1", "2-2"]
    assert invoices(jobs.merge_delivery_batch(first, store)) == ["1-1", "2-1", "2-2"]
    assert store.read_parts("staged_deliveries").count() == 3
    later = delivery(spark, "a", 1, [7, 8, 9]).union(delivery(spark, "b", 3, [5, 6]))
    assert invoices(jobs.merge_delivery_batch(later, store)) == ["2-1", "2-2", "3-5", "3-6"]
    assert store.read_parts("staged_deliveries").count() == 5


def test_totals_are_added_once_and_summed_up(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(TableStore, "PARTS_PER_SUMMARY", 3)
    store, totals = TableStore(spark, str(tmp_path)), Totals("t", "k string, n bigint", lambda lines: lines, {"n": F.sum})
    assert totals.read(store).collect() == []
    for tag, rows in (("1", [("a", 2), (None, 1)]), ("2", [("a", 3)]), ("2", [("a", 99)]), ("3", [("b", 1), (None, 4)]), ("4", [("a", 1)])):
        store.add(totals.combine(spark.createDataFrame(rows, totals.schema)), "t", tag, totals.combine)
    # The third part is followed by a summary, which takes the place of the parts before it.
    assert store.part_count("t") == 5
    assert {r.k: r.n for r in totals.read(store).collect()} == {"a": 6, "b": 1, None: 5}
