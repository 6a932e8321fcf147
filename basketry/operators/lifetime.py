"""How long customers keep buying: survival curves and lifetime value.

Both shrink the customers to one row per day or month before anything is ordered, so their
windows hold no more rows than the history has days or months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.dates import months_between_starts


def survival_curves(segments: DataFrame, by: str = "segment") -> DataFrame:
    """Kaplan-Meier curve of each group: (group, day, at_risk, churned, survival).

    `segments` needs customer_age_days, recency_days and is_churned. A churned customer's days run
    from the first purchase to the last; others are known to be active up to their age.
    Customers acquired on the day of analysis are left out. There is a row for day 0 and for
    each day on which a customer of the group churned.
    """
    age, churned = F.col("customer_age_days"), F.col("is_churned")
    leaving = (
        segments.where(age > 0)
        .groupBy(by, F.when(churned, age - F.col("recency_days")).otherwise(age).alias("day"))
        .agg(F.count(F.lit(1)).alias("leaving"), F.count_if(churned).alias("churned"))
    )
    start = leaving.select(by).distinct().select(by, F.lit(0).cast("bigint").alias("day"), *(F.lit(0).cast("bigint").alias(c) for c in ("leaving", "churned")))
    days = leaving.unionByName(start).groupBy(by, "day").agg(F.sum("leaving").alias("leaving"), F.sum("churned").alias("churned"))
    on = Window.partitionBy(by).orderBy("day")
    at_risk = days.withColumn("at_risk", F.sum("leaving").over(on.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    staying = F.product(1 - F.col("churned") / F.col("at_risk")).over(on.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.withColumn("survival", staying).where("day = 0 OR churned > 0").select(by, "day", "at_risk", "churned", "survival")


def pooled_retention(retention: DataFrame, as_of: dt.date) -> DataFrame:
    """(period, rate): the share of customers active so many months after their first purchase.

    A period counts the cohorts old enough to have reached it by `as_of`. `retention` has one row
    per cohort and period, as `cohort_retention` returns it.
    """
    age = months_between_starts(F.col("cohort_month"), F.trunc(F.lit(as_of), "month"))
    reached = retention.withColumn("age", age)
    sizes = reached.where("period_number = 0 AND age >= 0").select("cohort_size", F.explode(F.sequence(F.lit(0).cast("bigint"), "age")).alias("period"))
    active = reached.where("period_number <= age").groupBy(F.col("period_number").alias("period")).agg(F.sum("active_customers").alias("active"))
    pooled = sizes.groupBy("period").agg(F.sum("cohort_size").alias("customers")).join(active, "period", "left")
    return pooled.select("period", (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("rate"))


def customer_lifetime_value(profile: DataFrame, months: DataFrame, retention: DataFrame, as_of: dt.date) -> DataFrame:
    """Spend so far and the spend to come of every customer with a dated purchase.

    months: distinct (customer_id, order_month). A customer goes on spending as much per active month
    as so far, for the months in which older cohorts were still active at a greater age.
    """
    # One row for each month of history.
    later = Window.orderBy("period").rowsBetween(1, Window.unboundedFollowing)
    expected = pooled_retention(retention, as_of).select(F.col("period").alias("age"), F.coalesce(F.sum("rate").over(later), F.lit(0.0)).alias("expected_months"))
    active = months.where("order_month IS NOT NULL").groupBy("customer_id").agg(F.count(F.lit(1)).alias("active_months"))
    aged = profile.where("cohort_month IS NOT NULL").select(
        "customer_id", "cohort_month", "monetary", months_between_starts(F.col("cohort_month"), F.trunc(F.lit(as_of), "month")).alias("age")
    )
    valued = aged.join(active, "customer_id").join(expected, "age", "left").withColumn("expected_months", F.coalesce("expected_months", F.lit(0.0)))
    to_come = F.col("monetary") / F.col("active_months") * F.col("expected_months")
    return valued.select(
        "customer_id", "cohort_month", "monetary", "active_months", "expected_months",
        to_come.alias("projected_spend"), (F.col("monetary") + to_come).alias("lifetime_value"),
    )
