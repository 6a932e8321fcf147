"""Invariants: results do not depend on row order or partitioning; cohort identities hold."""

import datetime as dt

from pyspark.sql import functions as F

from basketry.operators import cohorts as coh
from basketry.operators import customers as cust
from basketry.operators import rfm
from basketry.operators import staging as stg
from basketry.sources.tables import read_table
from compare import data_dir, same_rows

AS_OF = dt.date(2024, 12, 9)


def lines(spark):
    return read_table(spark, data_dir("odd"), "invoice_lines")


def test_scores_ignore_row_order_and_partitioning(spark):
    base = stg.clean_lines(lines(spark))
    shuffled = base.repartition(13).orderBy(F.rand(5)).repartition(3)
    a = rfm.rfm_segments(rfm.score_customers(cust.customer_profile(base, AS_OF)))
    b = rfm.rfm_segments(rfm.score_customers(cust.customer_profile(shuffled, AS_OF)))
    assert same_rows(a, b)


def test_period_zero_is_full_and_sizes_add_up(spark):
    clean = stg.clean_lines(lines(spark))
    retention = coh.cohort_retention(clean)
    assert retention.where((F.col("period_number") == 0) & (F.col("retention_rate") != 100.0)).count() == 0
    sizes = retention.where(F.col("period_number") == 0).agg(F.sum("cohort_size")).first()[0]
    dated = cust.customer_profile(clean, AS_OF).where(F.col("first_purchase_date").isNotNull()).count()
    assert sizes == dated


def test_snapshot_profiles_equal_profiles_cut_at_each_day(spark):
    from basketry.operators.snapshots import snapshot_profiles

    clean = stg.clean_lines(lines(spark))
    days = [dt.date(2024, 3, 31), dt.date(2024, 9, 15)]
    snaps = snapshot_profiles(clean, days)
    for day in days:
        direct = cust.customer_profile(cust.lines_up_to(clean, day), day)
        assert same_rows(snaps.where(F.col("as_of") == F.lit(day)).drop("as_of"), direct)
