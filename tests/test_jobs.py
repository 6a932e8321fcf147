"""Whole jobs: versioned publishing, load checks, delivery merges and incremental profiles."""

import dataclasses
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from basketry.operators import campaigns, cohorts
from basketry.operators import customers as cust
from basketry.operators import staging as stg
from basketry.plans import jobs
from basketry.plans import queries as q
from basketry.plans.settings import DEFAULT
from basketry.sources.tables import Releases, TableStore, read_table
from compare import data_dir, same_rows


def new_store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="basketry-store-"))


def test_build_marts_publishes_six_tables(spark):
    store = new_store(spark)
    lines = read_table(spark, data_dir("sf0.001"), "invoice_lines")
    counts = {r.table_name: r.row_count for r in jobs.build_marts(lines, store).collect()}
    assert list(counts) == list(jobs.MART_TABLES)
    for name, n in counts.items():
        assert store.read(name).count() == n
    first = store.path("rfm_segments")
    jobs.build_marts(lines, store)
    assert store.path("rfm_segments") != first
    assert same_rows(store.read("rfm_segments"), spark.read.parquet(first))


def test_load_staging_checks(spark):
    store = new_store(spark)
    raw = read_table(spark, data_dir("sf0.001"), "invoice_lines_raw")
    with pytest.raises(ValueError, match="missing required columns: UnitPrice"):
        jobs.load_staging(raw.drop("UnitPrice"), None, store)
    with pytest.raises(ValueError, match="no source has rows"):
        jobs.load_staging(raw.limit(0), raw.limit(0).select(F.lit("w").alias("workbook")).limit(0), store)
    staged = jobs.load_staging(raw, None, store)
    assert staged.count() == raw.count()
    assert store.exists("load_quality_audit") and store.exists("load_top_countries")


def test_validate_raw_schema(spark):
    raw = read_table(spark, data_dir("sf0.001"), "invoice_lines_raw").drop("Country").withColumn("Extra", F.lit(1))
    report = {r.column_name: (r.present, r.data_type) for r in stg.raw_schema_report(raw).collect()}
    assert report["Country"] == (False, None) and report["InvoiceNo"] == (True, "string")
    assert "Extra" not in report


def test_delivery_merge_is_idempotent_and_order_free(spark):
    raw = read_table(spark, data_dir("sf0.001"), "invoice_lines_raw")
    lines = stg.normalise_lines(raw, keep=stg.DELIVERY_KEYS)
    expected = sorted(map(tuple, stg.latest_deliveries(lines).collect()))
    loads = [r.loaded_at for r in lines.select("loaded_at").distinct().orderBy(F.desc("loaded_at")).collect()]
    half = loads[len(loads) // 2]
    newer, older = lines.where(F.col("loaded_at") >= half), lines.where(F.col("loaded_at") < half)
    merged = stg.merge_deliveries(stg.latest_deliveries(newer), older)
    merged = stg.merge_deliveries(merged, newer)
    assert sorted(map(tuple, merged.collect())) == expected


def test_profile_upsert_equals_full_rebuild(spark):
    lines = read_table(spark, data_dir("sf0.001"), "invoice_lines")
    first, second = lines.randomSplit([0.5, 0.5], seed=3)
    store = new_store(spark)
    jobs.upsert_profiles(first, store, "one")
    customers = jobs.current_profiles(store).count()
    jobs.upsert_profiles(second, store, "two")
    merged = jobs.upsert_profiles(second, store, "two")
    full = q.profile(spark, data_dir("sf0.001"))
    assert same_rows(merged, full)
    # The second batch wrote rows only for the customers it touched.
    touched = stg.clean_lines(second).select("customer_id").distinct().count()
    assert store.read_part("profile_totals", "two").count() == touched
    assert store.read_part("profile_totals", "one").count() == customers
    # Days since the last purchase follow the day of analysis for customers that no batch touches.
    later = jobs.current_profiles(store, dataclasses.replace(DEFAULT, as_of=DEFAULT.as_of + dt.timedelta(days=30)))
    assert later.agg(F.sum("recency_days")).first()[0] == full.agg(F.sum("recency_days") + 30 * F.count("recency_days")).first()[0]


def test_export_dashboard_tables(spark, tmp_path):
    marts, exports = new_store(spark), str(tmp_path / "exports")
    jobs.build_marts(read_table(spark, data_dir("sf0.001"), "invoice_lines"), marts)
    # Made-up customers whose ids need quoting.
    rows = [("c, 1", 0.25, 0, False), ('c "2"', 0.75, 1, True), ("c3", 0.5, 0, True)]
    schema = "customer_id string, churn_probability double, churn_predicted bigint, churn_actual boolean"
    for n in (3, 2):
        marts.write(spark.createDataFrame(rows[:n], schema).repartitionByRange(n, "customer_id"), "churn_predictions")
        counts = {r.table_name: r.row_count for r in jobs.export_dashboard_tables(marts, exports).collect()}
    assert counts["churn_predictions"] == 2 and counts["rfm_segments"] == marts.read("rfm_segments").count()
    assert sorted(os.listdir(exports)) == sorted(counts)
    # The second export took the place of the first, of which one file more is left without rows.
    folder = tmp_path / "exports" / "churn_predictions"
    files = [f for f in sorted(os.listdir(folder)) if not f.startswith(".")]
    assert files == [f"part-{k:05d}.csv" for k in range(len(files))]
    lines = [line for f in files for line in (folder / f).read_text().splitlines()]
    assert set(lines) == {",".join(c.split()[0] for c in schema.split(", ")), '"c, 1",0.25,0,false', '"c ""2""",0.75,1,true'}
    back = spark.read.option("header", True).csv(f"{exports}/fct_cohort_retention")
    keys = [
        (r.cohort_month, r.period_number is None, int(r.period_number or 0)) for r in back.collect()
    ]
    assert keys == sorted(keys) and len(keys) == counts["fct_cohort_retention"]


def test_refresh_publishes_all_tables_together(spark, tmp_path, monkeypatch, capsys):
    raw = read_table(spark, data_dir("sf0.001"), "invoice_lines_raw")
    releases = Releases(spark, str(tmp_path))
    counts = {r.table_name: r.row_count for r in jobs.refresh_dashboard(raw, releases).collect()}
    assert set(counts) == {"stg_transactions", "churn_predictions", *jobs.MART_TABLES}
    first = releases.current()
    lines = first.read("stg_transactions")
    assert same_rows(lines, jobs.merge_delivery_batch(raw, new_store(spark)))
    clean = stg.clean_lines(lines)
    expected = {
        "int_customers": cust.customer_profile(clean, DEFAULT.as_of), "int_cohort_orders": cohorts.cohort_activity(clean),
        "fct_cohort_retention": cohorts.cohort_retention(clean), "fct_campaign_uplift": campaigns.campaign_uplift(clean, DEFAULT.holiday),
    }
    for name, table in expected.items():
        assert same_rows(first.read(name), table), name
    assert all(first.read(name).count() == n for name, n in counts.items())
    assert {r[0] for r in first.read("fct_rfm_scores").select("customer_id").collect()} == {r[0] for r in first.read("int_customers").select("customer_id").collect()}
    assert len(os.listdir(f"{first.root}/exports")) == 4
    report = capsys.readouterr().out
    assert f"{counts['stg_transactions']:,} lines staged" in report and "churn model: ROC area" in report

    def fail(*args):
        raise OSError("no space left")

    monkeypatch.setattr(jobs, "export_dashboard_tables", fail)
    with pytest.raises(OSError, match="no space"):
        jobs.refresh_dashboard(raw, releases)
    assert releases.current().root == first.root


def test_load_staging_falls_back_to_workbooks(spark):
    store = new_store(spark)
    raw = read_table(spark, data_dir("sf0.001"), "invoice_lines_raw")
    sheets = read_table(spark, data_dir("sf0.001"), "sheet_rows")
    staged = jobs.load_staging(raw.limit(0), sheets, store)
    expected = sheets.where((F.col("sheet_index") == 0) & (F.col("row_index") >= 1)).count()
    assert staged.count() == expected
    assert staged.columns == ["invoice_no", "stock_code", "description", "quantity", "invoice_date",
                              "unit_price", "customer_id", "country"]
