"""Monthly acquisition cohorts, their retention, and monthly trading figures.

Retention is computed from distinct (customer, month) pairs. That shrinks
even the busiest account to at most one row per month before anything is
keyed by customer, so the per-customer cohort (the first month) is a window
over a bounded partition and no step is skewed by a hot customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.dates import month_label, month_start, months_between_starts
from basketry.functions.money import half_up_percent, round_money

RETENTION_COLUMNS = [
    "cohort_month",
    "cohort_label",
    "period_number",
    "cohort_size",
    "active_customers",
    "retention_rate",
]


def customer_cohorts(clean: DataFrame) -> DataFrame:
    """(customer_id, cohort_month) for every customer; NULL cohort if all lines are undated."""
    return clean.groupBy("customer_id").agg(
        month_start(F.min("invoice_date")).alias("cohort_month")
    )


def cohort_activity(
    clean: DataFrame | None, cohorts: DataFrame | None = None, invoice_months: DataFrame | None = None
) -> DataFrame:
    """Each distinct (customer, invoice, month) tagged with cohort month and period.

    invoice_no is not output, so two invoices in one month give two equal rows.
    `cohorts` (customer_id, cohort_month), e.g. from a stored profile, is
    derived from the lines when not given, as are the distinct (customer_id,
    invoice_no, order_month) rows `invoice_months`. The cohort lookup is an equi-join on
    customer; AQE broadcasts it when the runtime size allows and splits skewed
    partitions otherwise.
    """
    if invoice_months is None:
        invoice_months = clean.select(
            "customer_id", "invoice_no", month_start(F.col("invoice_date")).alias("order_month")
        ).distinct()
    cohorts = customer_cohorts(clean) if cohorts is None else cohorts.select("customer_id", "cohort_month")
    return invoice_months.join(cohorts, "customer_id").select(
        "customer_id",
        "cohort_month",
        "order_month",
        months_between_starts(F.col("cohort_month"), F.col("order_month")).alias("period_number"),
    )


def tag_cohorts(pairs: DataFrame) -> DataFrame:
    """Add cohort_month and period_number to distinct (customer_id, order_month) pairs.

    A customer's cohort is its earliest month: a window per customer over at
    most one row per month. Customers with no dated month are dropped.
    """
    cohort = F.min("order_month").over(Window.partitionBy("customer_id"))
    return (
        pairs.withColumn("cohort_month", cohort)
        .where(F.col("cohort_month").isNotNull())
        .withColumn(
            "period_number", months_between_starts(F.col("cohort_month"), F.col("order_month"))
        )
    )


def customer_month_pairs(clean: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_month); order_month is NULL for undated lines."""
    return clean.select(
        "customer_id", month_start(F.col("invoice_date")).alias("order_month")
    ).distinct()


def customer_months(clean: DataFrame) -> DataFrame:
    """Distinct (customer, order_month, cohort_month, period_number) with a known cohort.

    order_month is NULL for undated lines of dated customers (period NULL).
    """
    return tag_cohorts(customer_month_pairs(clean))


def retention_from_counts(active: DataFrame) -> DataFrame:
    """Add cohort size, label and rate to (cohort_month, period_number, active_customers).

    The size of a cohort is its period-0 activity: every dated customer is
    active in its first month. The input has one row per (cohort, period) — at
    most months² rows — so the per-cohort window is small.
    """
    size = F.max(F.when(F.col("period_number") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        month_label(F.col("cohort_month")).alias("cohort_label"),
        F.col("period_number").cast("bigint").alias("period_number"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        half_up_percent(F.col("active_customers"), F.col("cohort_size"), 2).alias("retention_rate"),
    )


def retention_from_pairs(pairs: DataFrame) -> DataFrame:
    """Cohort retention from distinct (customer_id, order_month) pairs."""
    active = tag_cohorts(pairs).groupBy("cohort_month", "period_number").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return retention_from_counts(active)


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Share of each monthly cohort active in each month since acquisition (%, 2 dp)."""
    return retention_from_pairs(customer_month_pairs(clean))


def cohort_retention_from_activity(activity: DataFrame, profile: DataFrame) -> DataFrame:
    """Retention from stored cohort activity and profile tables (distinct customers)."""
    sizes = (
        profile.where(F.col("cohort_month").isNotNull())
        .groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    active = activity.groupBy("cohort_month", "period_number").agg(
        F.count_distinct("customer_id").alias("active_customers")
    )
    # One row per cohort month: bounded by the months of history.
    joined = active.join(F.broadcast(sizes), "cohort_month")
    return joined.select(
        "cohort_month",
        month_label(F.col("cohort_month")).alias("cohort_label"),
        "period_number",
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        half_up_percent(F.col("active_customers"), F.col("cohort_size"), 2).alias("retention_rate"),
    )


def retention_matrix(retention: DataFrame, periods: int = 13) -> DataFrame:
    """Cohorts as rows and periods 0..periods-1 as columns p0, p1, ... (rate or NULL)."""
    values = list(range(periods))
    pivoted = (
        retention.where(F.col("period_number").between(0, periods - 1))
        .groupBy("cohort_month", "cohort_label", "cohort_size")
        .pivot("period_number", values)
        .agg(F.first("retention_rate"))
    )
    return pivoted.select(
        "cohort_month",
        "cohort_label",
        "cohort_size",
        *(F.col(str(p)).cast("double").alias(f"p{p}") for p in values),
    )


def cohort_retention_approx(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Retention with HyperLogLog++ distinct counts: per-task sketches merged per cohort.

    Customer-months (at most one row per customer and month) feed the
    sketches, so neither count needs an exact distinct shuffle.
    """
    tagged = customer_months(clean)
    active = tagged.groupBy("cohort_month", "period_number").agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_customers")
    )
    sizes = tagged.groupBy("cohort_month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("cohort_size")
    )
    joined = active.join(F.broadcast(sizes), "cohort_month")
    return joined.select(
        "cohort_month",
        month_label(F.col("cohort_month")).alias("cohort_label"),
        "period_number",
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        half_up_percent(F.col("active_customers"), F.col("cohort_size"), 2).alias("retention_rate"),
    )


def monthly_activity(clean: DataFrame) -> DataFrame:
    """Per month of dated clean lines: revenue, invoices, active and new customers, lines."""
    dated = clean.where(F.col("invoice_date").isNotNull()).withColumn(
        "activity_month", month_start(F.col("invoice_date"))
    )
    monthly = dated.groupBy("activity_month").agg(
        F.sum("revenue").alias("revenue_sum"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.count(F.lit(1)).alias("lines"),
    )
    newcomers = (
        dated.groupBy("customer_id")
        .agg(F.min("activity_month").alias("activity_month"))
        .groupBy("activity_month")
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )
    # Both sides hold one row per month.
    joined = monthly.join(F.broadcast(newcomers), "activity_month", "left")
    return joined.select(
        "activity_month",
        round_money(F.col("revenue_sum")).alias("revenue"),
        F.col("invoices").cast("bigint").alias("invoices"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        F.coalesce(F.col("new_customers"), F.lit(0)).cast("bigint").alias("new_customers"),
        F.col("lines").cast("bigint").alias("lines"),
    )


def monthly_active_customers_approx(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active customers per month of dated clean lines."""
    return (
        clean.where(F.col("invoice_date").isNotNull())
        .groupBy(month_start(F.col("invoice_date")).alias("activity_month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("active_customers"))
    )
