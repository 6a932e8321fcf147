"""Approximate queries stay inside their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from basketry.operators import rfm
from basketry.plans import queries
from basketry.plans.reference_sql import reference_sql
from compare import data_dir, duckdb_rows

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_monthly_active_customers_within_five_percent(spark, scale):
    folder = data_dir(scale)
    _, exact = duckdb_rows(reference_sql("monthly_active_customers_exact"), folder)
    approx = {r.activity_month: r.active_customers for r in queries.monthly_active_customers_approx(spark, folder).collect()}
    assert set(approx) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(approx[month] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_cohort_retention_approx_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = {(r.cohort_month, r.period_number): r for r in queries.cohort_retention(spark, folder).collect()}
    approx = {(r.cohort_month, r.period_number): r for r in queries.cohort_retention_approx(spark, folder).collect()}
    assert set(approx) == set(exact)
    for key, e in exact.items():
        a = approx[key]
        assert a.cohort_label == e.cohort_label
        assert abs(a.cohort_size - e.cohort_size) <= 0.05 * e.cohort_size
        assert abs(a.active_customers - e.active_customers) <= 0.05 * e.active_customers
        ratio = 100.0 * e.active_customers / e.cohort_size
        assert abs(a.retention_rate - ratio) <= 0.05 * ratio + 0.01


@pytest.mark.parametrize("scale", SCALES)
def test_quartile_bounds_rank_error(spark, scale):
    folder = data_dir(scale)
    profile = queries.profile(spark, folder)
    bounds = queries.rfm_quartile_bounds_approx(spark, folder).collect()
    for metric in ("recency_days", "frequency", "monetary"):
        values = sorted(
            float(r[0]) for r in profile.where(F.col(metric).isNotNull()).select(metric).collect()
        )
        m = len(values)
        rows = sorted((r.q, r.value) for r in bounds if r.metric == metric)
        assert [q for q, _ in rows] == [0.25, 0.5, 0.75]
        assert [v for _, v in rows] == sorted(v for _, v in rows)
        for q, value in rows:
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions, (metric, value)
            target = math.ceil(q * m)
            assert min(abs(p - target) for p in positions) <= 0.01 * m


def test_approx_scores_equal_for_equal_values(spark):
    folder = data_dir("sf0.01")
    scores = queries.rfm_scores_approx(spark, folder)
    joined = scores.join(queries.profile(spark, folder), "customer_id")
    for metric, score in (("frequency", "f_score"), ("monetary", "m_score"), ("recency_days", "r_score")):
        spread = joined.groupBy(metric).agg(F.countDistinct(score).alias("k")).where("k > 1").count()
        assert spread == 0, metric


def test_approx_scores_without_dates_or_customers(spark):
    schema = "customer_id string, recency_days int, frequency bigint, monetary double"
    undated = spark.createDataFrame([("a", None, 1, 5.0), ("b", None, 2, 7.0)], schema)
    for profile, recency_scores in ((undated, [4, 4]), (undated.limit(0), [])):
        scores = rfm.approx_scores(profile, rfm.collect_bounds(rfm.quartile_bounds(profile)))
        assert [r.r_score for r in scores.collect()] == recency_scores
