"""A small hand-checked set of invoice lines run through every customer table.

The 18 lines are made up for the test; each one exercises a rule (midnight
window ends, one-minute recency, repeated lines, a padded id, cancellations,
NULL handling). Expected values were worked out by hand from the rules.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.operators import campaigns as camp
from basketry.operators import cohorts as coh
from basketry.operators import customers as cust
from basketry.operators import rfm
from basketry.operators import staging as stg
from basketry.operators.campaigns import Window2
from basketry.operators.churn import churn_features

AS_OF = dt.date(2011, 12, 9)
HOLIDAY = Window2.of(("2011-09-02", "2011-10-31"), ("2011-11-01", "2011-12-31"))

RAW = [
    ("1001", "P1", "2", "1/31/2011 23:00", "5.00", "A", "UK"),
    ("1001", "P2", "1", "1/31/2011 23:00", "20.00", "A", "UK"),
    ("1002", "P1", "4", "2/1/2011 8:00", "5.00", "A", "FR"),
    ("1003", "P3", "10", "10/5/2011 10:00", "10.00", "A", "UK"),
    ("1004", "P3", "5", "12/8/2011 23:59", "10.00", "A", "UK"),
    ("1005", "P1", "1", "1/10/2011 9:00", "5.00", "B", "UK"),
    ("1006", "P1", "3", "9/10/2011 12:00", "5.00", "B", "UK"),
    ("1007", "P2", "2", "9/9/2011 23:59", "20.00", "C", "DE"),
    ("1008", "P2", "3", "10/31/2011 9:00", "20.00", "D", "UK"),
    ("1009", "P4", "1", "12/9/2011 10:00", "1.25", "E", "UK"),
    ("1009", "P4", "1", "12/9/2011 10:00", "1.25", "E", "UK"),
    ("1010", "P1", "1", "10/31/2011 0:00", "5.00", " F ", "UK"),
    ("1011", "P1", "2", "10/1/2011 11:00", "5.00", "F", "UK"),
    ("C1012", "P1", "-2", "2/2/2011 9:00", "5.00", "A", "UK"),
    ("C1013", "P1", "-1", "3/1/2011 9:00", "5.00", None, "UK"),
    ("1014", "P1", "0", "3/1/2011 9:00", "0", "B", "UK"),
    ("1015", "P1", "1", "3/1/2011 9:00", "0", "G", "UK"),
    ("1016", "P1", "x", "3/1/2011 9:00", "5.00", "B", "UK"),
]
RAW_SCHEMA = (
    "InvoiceNo string, StockCode string, Quantity string, InvoiceDate string, "
    "UnitPrice string, CustomerID string, Country string"
)


@pytest.fixture(scope="module")
def lines(spark):
    raw = spark.createDataFrame(RAW, RAW_SCHEMA).withColumn("Description", F.lit("item"))
    return stg.normalise_lines(raw).cache()


@pytest.fixture(scope="module")
def clean(lines):
    return stg.clean_lines(lines)


@pytest.fixture(scope="module")
def profile(clean):
    return cust.customer_profile(clean, AS_OF)


def as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_quality_audit(lines):
    got = {r.status: (r.n, r.pct) for r in stg.quality_audit(lines).collect()}
    assert got == {
        "clean": (14, 77.8),
        "null_customer_id": (1, 5.6),
        "cancellation": (1, 5.6),
        "non_positive_qty": (1, 5.6),
        "non_positive_price": (1, 5.6),
    }


def test_date_range_and_countries(lines):
    r = stg.date_range(lines).first()
    assert r.first_invoice_date == dt.datetime(2011, 1, 10, 9, 0)
    assert r.last_invoice_date == dt.datetime(2011, 12, 9, 10, 0)
    assert [tuple(x) for x in stg.top_countries(lines).collect()] == [("UK", 15), ("DE", 1), ("FR", 1)]


def test_clean_lines_keep_repeats_and_strip_ids(clean):
    assert clean.count() == 13
    assert clean.where(F.col("customer_id") == "F").count() == 2
    assert clean.where(F.col("customer_id") == "E").count() == 2


def test_profile(profile):
    got = as_dict(profile, "customer_id")
    expected = {
        # cohort, recency, frequency, monetary, mean line, products, countries, age, churned
        "A": (dt.date(2011, 1, 1), 1, 4, 200.0, 40.0, 3, 2, 312, False),
        "B": (dt.date(2011, 1, 1), 90, 2, 20.0, 10.0, 1, 1, 333, False),
        "C": (dt.date(2011, 9, 1), 91, 1, 40.0, 40.0, 1, 1, 91, True),
        "D": (dt.date(2011, 10, 1), 39, 1, 60.0, 60.0, 1, 1, 39, False),
        "E": (dt.date(2011, 12, 1), 0, 1, 2.5, 1.25, 1, 1, 0, False),
        "F": (dt.date(2011, 10, 1), 39, 2, 15.0, 7.5, 1, 1, 69, False),
    }
    assert set(got) == set(expected)
    for cid, exp in expected.items():
        r = got[cid]
        assert (
            r["cohort_month"],
            r["recency_days"],
            r["frequency"],
            r["monetary"],
            r["avg_order_value"],
            r["unique_products"],
            r["countries_count"],
            r["customer_age_days"],
            r["is_churned"],
        ) == exp, cid


def test_scores_and_segments(profile):
    scored = rfm.score_customers(profile)
    got = as_dict(rfm.rfm_segments(scored), "customer_id")
    cells = as_dict(rfm.rfm_scores(scored), "customer_id")
    expected = {
        "A": ("344", 3.6, "High Value"),
        "B": ("122", 1.6, "Lapsed"),
        "C": ("112", 1.3, "Lapsed"),
        "D": ("213", 2.0, "New"),
        "E": ("421", 2.5, "Promising"),
        "F": ("231", 2.0, "At-Risk"),
    }
    for cid, (cell, score, segment) in expected.items():
        assert cells[cid]["rfm_cell"] == cell, cid
        assert got[cid]["rfm_score"] == score, cid
        assert got[cid]["segment"] == segment, cid


def test_cohort_activity_and_retention(clean):
    activity = coh.cohort_activity(clean)
    assert activity.count() == 11
    assert activity.where(F.col("customer_id") == "F").distinct().count() == 1
    got = {(r.cohort_month, r.period_number): (r.cohort_size, r.retention_rate) for r in coh.cohort_retention(clean).collect()}
    jan = dt.date(2011, 1, 1)
    assert got == {
        (jan, 0): (2, 100.0),
        (jan, 1): (2, 50.0),
        (jan, 8): (2, 50.0),
        (jan, 9): (2, 50.0),
        (jan, 11): (2, 50.0),
        (dt.date(2011, 9, 1), 0): (1, 100.0),
        (dt.date(2011, 10, 1), 0): (2, 100.0),
        (dt.date(2011, 12, 1), 0): (1, 100.0),
    }


def test_campaign_uplift(clean):
    got = as_dict(camp.campaign_uplift(clean, HOLIDAY), "customer_id")
    assert "D" not in got
    expected = {
        "A": (1, 100.0, 100.0, 1, 50.0, 50.0, 0, -50.0, "retained"),
        "B": (1, 15.0, 15.0, 0, 0.0, 0.0, -1, -15.0, "lapsed_post"),
        "C": (1, 40.0, 40.0, 0, 0.0, 0.0, -1, -40.0, "lapsed_post"),
        "E": (0, 0.0, 0.0, 1, 2.5, 1.25, 1, 2.5, "new_post"),
        "F": (2, 15.0, 7.5, 0, 0.0, 0.0, -2, -15.0, "lapsed_post"),
    }
    assert set(got) == set(expected)
    for cid, exp in expected.items():
        r = got[cid]
        assert tuple(r[c] for c in camp.UPLIFT_COLUMNS[1:]) == exp, cid


def test_whole_day_windows_keep_the_gap_day(clean):
    got = as_dict(camp.campaign_uplift(clean, HOLIDAY, whole_end_day=True), "customer_id")
    assert got["D"]["pre_orders"] == 1 and got["D"]["campaign_response"] == "lapsed_post"


def test_by_campaign_matches_single(spark, clean):
    windows = spark.createDataFrame(
        [(1, "Holiday", HOLIDAY.pre_start, HOLIDAY.pre_end, HOLIDAY.post_start, HOLIDAY.post_end)],
        "campaign_id bigint, campaign_name string, pre_start date, pre_end date, post_start date, post_end date",
    )
    many = camp.campaign_uplift_by_campaign(clean, windows).drop("campaign_id")
    one = camp.campaign_uplift(clean, HOLIDAY)
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, one.collect()))


def test_churn_features_exclude_age_zero(profile):
    segments = rfm.rfm_segments(rfm.score_customers(profile))
    ids = {r.customer_id for r in churn_features(segments).collect()}
    assert ids == {"A", "B", "C", "D", "F"}
