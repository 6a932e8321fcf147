"""Customer profiles as they stood on several past days, from one pass over the lines.

Re-scoring the base at many snapshot days would naively rescan the lines once
per day. Instead every clean dated line is assigned to the first snapshot
whose day is on or after its date (a bucket), and per (customer, bucket)
partial figures are computed once:

* additive figures (revenue, lines) and min/max dates per bucket;
* distinct invoices, products and countries counted in the bucket where each
  value is first seen, so running sums over buckets stay exact.

A customer's profile at snapshot s is then a running total over its own
buckets up to s: a window per customer over at most one row per snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.dates import days_until, midnight_after, month_start
from basketry.functions.money import half_up_ratio, round_money
from basketry.operators.customers import DISTINCT_KINDS, PROFILE_COLUMNS


def _bucket(day: Column, snapshots: Sequence[dt.date]) -> Column:
    expr = None
    for i, d in enumerate(snapshots):
        cond = day <= F.lit(d)
        expr = F.when(cond, i) if expr is None else expr.when(cond, i)
    return expr


def snapshot_profiles(
    clean: DataFrame, snapshots: Sequence[dt.date], churn_days: int = 90
) -> DataFrame:
    """Profiles at every snapshot day: PROFILE_COLUMNS plus `as_of`.

    At snapshot D only clean lines dated on or before D count (undated lines
    never do), and recency, age and churn are measured to D.
    """
    days = sorted(set(snapshots))
    last = days[-1]
    dated = clean.where(
        F.col("invoice_date") < midnight_after(last)
    ).withColumn("bucket", _bucket(F.to_date(F.col("invoice_date")), days))

    totals = dated.groupBy("customer_id", "bucket").agg(
        F.sum("revenue").alias("revenue_sum"),
        F.count(F.lit(1)).alias("line_count"),
        F.min("invoice_date").alias("first_ts"),
        F.max("invoice_date").alias("last_ts"),
    )
    kinds = F.array(
        *(F.struct(F.lit(k).alias("kind"), F.col(c).alias("value")) for k, c in DISTINCT_KINDS.items())
    )
    first_seen = (
        dated.select("customer_id", "bucket", F.inline(kinds))
        .where(F.col("value").isNotNull())
        .groupBy("customer_id", "kind", "value")
        .agg(F.min("bucket").alias("bucket"))
        .groupBy("customer_id", "bucket")
        .agg(
            F.count_if(F.col("kind") == "invoice").alias("new_invoices"),
            F.count_if(F.col("kind") == "product").alias("new_products"),
            F.count_if(F.col("kind") == "country").alias("new_countries"),
        )
    )
    per_bucket = totals.join(first_seen, ["customer_id", "bucket"], "left").fillna(
        0, ["new_invoices", "new_products", "new_countries"]
    )

    # Every customer appears at each snapshot from its first bucket on.
    n = len(days)
    start = per_bucket.groupBy("customer_id").agg(F.min("bucket").alias("b0"))
    grid = start.select(
        "customer_id", F.explode(F.sequence(F.col("b0"), F.lit(n - 1))).alias("bucket")
    )
    filled = grid.join(per_bucket, ["customer_id", "bucket"], "left")
    upto = Window.partitionBy("customer_id").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = filled.select(
        "customer_id",
        "bucket",
        F.sum("revenue_sum").over(upto).alias("revenue_sum"),
        F.sum("line_count").over(upto).alias("line_count"),
        F.min("first_ts").over(upto).alias("first_purchase_date"),
        F.max("last_ts").over(upto).alias("last_purchase_date"),
        F.sum("new_invoices").over(upto).alias("frequency"),
        F.sum("new_products").over(upto).alias("unique_products"),
        F.sum("new_countries").over(upto).alias("countries_count"),
    )
    as_of = F.element_at(F.array(*(F.lit(d) for d in days)), F.col("bucket") + 1)
    with_day = running.withColumn("as_of", as_of)
    recency = F.datediff(F.col("as_of"), F.to_date(F.col("last_purchase_date"))).cast("bigint")
    return with_day.select(
        "as_of",
        "customer_id",
        month_start(F.col("first_purchase_date")).alias("cohort_month"),
        "first_purchase_date",
        "last_purchase_date",
        recency.alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        round_money(F.col("revenue_sum")).alias("monetary"),
        half_up_ratio(F.col("revenue_sum"), F.col("line_count"), 2).alias("avg_order_value"),
        F.col("unique_products").cast("bigint").alias("unique_products"),
        F.col("countries_count").cast("bigint").alias("countries_count"),
        F.datediff(F.col("as_of"), F.to_date(F.col("first_purchase_date")))
        .cast("bigint")
        .alias("customer_age_days"),
        F.coalesce(recency > churn_days, F.lit(False)).alias("is_churned"),
    )


def churn_label_outcomes(clean: DataFrame, as_of: dt.date, horizon_days: int = 90, churn_days: int = 90) -> DataFrame:
    """Per customer at as_of: the churn label, and whether they bought again within the horizon.

    One aggregation over clean dated lines up to as_of + horizon: the last
    purchase on or before as_of gives the label, any line after it `returned`.
    """
    cut = midnight_after(as_of)
    end = midnight_after(as_of, horizon_days + 1)
    ts = F.col("invoice_date")
    per_customer = (
        clean.where(ts < end)
        .groupBy("customer_id")
        .agg(
            F.max(F.when(ts < cut, ts)).alias("last_before"),
            F.count_if(ts >= cut).alias("later_lines"),
        )
        .where(F.col("last_before").isNotNull())
    )
    return per_customer.select(
        "customer_id",
        (days_until(F.col("last_before"), as_of) > churn_days).alias("is_churned"),
        (F.col("later_lines") > 0).alias("returned"),
    )


__all__ = ["PROFILE_COLUMNS", "churn_label_outcomes", "snapshot_profiles"]
