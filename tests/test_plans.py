"""Plan shape: filters reach the scan, no single-partition sort over customers, no Python UDFs."""

from basketry.plans import queries as q
from compare import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_campaign_window_filter_is_pushed_to_the_scan(spark):
    text = plan_text(q.campaign_uplift(spark, data_dir("sf0.001")))
    assert "PushedFilters" in text and "invoice_date" in text.split("PushedFilters")[1][:600]


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(q.top_countries(spark, data_dir("sf0.001")))
    schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "description" not in schema and "country" in schema


def test_rfm_has_no_single_partition_exchange_or_python(spark):
    text = plan_text(q.rfm_segments(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_profile_uses_partial_aggregation(spark):
    text = plan_text(q.customer_profile(spark, data_dir("sf0.001")))
    assert "partial_" in text


def test_clean_line_conditions_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        text = plan_text(q.customer_profile(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line for line in text.split("\n") if "FileScan" in line][0].split("PushedFilters:")[1]
    assert "IsNotNull(customer_id)" in pushed and "GreaterThan(quantity,0)" in pushed


def test_no_python_udf_in_core_queries(spark):
    names = ["customer_profile", "cohort_retention", "rfm_segments", "campaign_uplift_by_campaign",
             "monthly_activity_kpis", "normalise_lines", "segment_trend_monthly", "read_workbooks"]
    for name in names:
        text = plan_text(getattr(q, name)(spark, data_dir("sf0.001")))
        assert "PythonUDF" not in text and "EvalPython" not in text, name


def test_command_line_runs_a_query(spark, capsys):
    from basketry.__main__ import main

    assert main(["query", "top_countries", "--data", data_dir("sf0.001")]) == 0
    assert "country" in capsys.readouterr().out
