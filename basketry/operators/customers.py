"""Per-customer profile: cohort, recency, frequency, spend, breadth, tenure, churn label.

The profile is one `groupBy(customer_id)` over clean lines. Sums, counts and
min/max combine on the map side; the three exact distinct counts are planned
by Catalyst as an Expand keyed by (customer, value), so even an account that
holds a large share of all lines is spread over many tasks before the final
per-customer merge.

For incremental maintenance the same figures are also available as mergeable
partial state: additive totals per customer plus the distinct
(customer, kind, value) rows behind the distinct counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import days_until, midnight_after, month_start
from basketry.functions.money import REVENUE_TYPE, half_up_ratio, round_money

PROFILE_COLUMNS = [
    "customer_id",
    "cohort_month",
    "first_purchase_date",
    "last_purchase_date",
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "unique_products",
    "countries_count",
    "customer_age_days",
    "is_churned",
]

# Distinct-value kinds kept in partial state, and the profile column each feeds.
DISTINCT_KINDS = {"invoice": "invoice_no", "product": "stock_code", "country": "country"}
DISTINCT_COUNT_NAMES = {"invoice": "frequency", "product": "unique_products", "country": "countries_count"}


def finish_profile(agg: DataFrame, as_of: dt.date, churn_days: int) -> DataFrame:
    """Turn per-customer raw aggregates into the published profile columns."""
    recency = days_until(F.col("last_purchase_date"), as_of)
    return agg.select(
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
        days_until(F.col("first_purchase_date"), as_of).alias("customer_age_days"),
        F.coalesce(recency > churn_days, F.lit(False)).alias("is_churned"),
    )


def customer_profile(clean: DataFrame, as_of: dt.date, churn_days: int = 90) -> DataFrame:
    """One row per customer with clean lines (see PROFILE_COLUMNS).

    recency_days and customer_age_days are calendar days from the last and
    first purchase date to as_of; monetary and avg_order_value are the exact
    sum and per-line mean of revenue, rounded half up to 2 places; is_churned is
    recency_days > churn_days and false for customers with only undated lines.
    """
    agg = clean.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase_date"),
        F.max("invoice_date").alias("last_purchase_date"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("revenue").alias("revenue_sum"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("stock_code").alias("unique_products"),
        F.count_distinct("country").alias("countries_count"),
    )
    return finish_profile(agg, as_of, churn_days)


def lines_up_to(clean: DataFrame, as_of: dt.date) -> DataFrame:
    """Clean lines dated on or before as_of (undated lines are dropped).

    The bound is a plain timestamp comparison, so it is pushed to the scan.
    """
    return clean.where(F.col("invoice_date") < midnight_after(as_of))


# ---------------------------------------------------------------------------
# Mergeable partial state (incremental and streaming maintenance)
# ---------------------------------------------------------------------------
def profile_totals(clean: DataFrame) -> DataFrame:
    """Additive per-customer figures: revenue sum, line count, first and last purchase."""
    return clean.groupBy("customer_id").agg(
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue_sum"),
        F.count(F.lit(1)).alias("line_count"),
        F.min("invoice_date").alias("first_purchase_date"),
        F.max("invoice_date").alias("last_purchase_date"),
    )


def merge_totals(parts: DataFrame) -> DataFrame:
    """One row per customer from totals with distinct counts (sums and counts add, dates take min and max)."""
    return parts.groupBy("customer_id").agg(
        F.sum("revenue_sum").cast(REVENUE_TYPE).alias("revenue_sum"),
        F.sum("line_count").alias("line_count"),
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.max("last_purchase_date").alias("last_purchase_date"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in DISTINCT_COUNT_NAMES.values()),
    )


def profile_distinct_values(clean: DataFrame) -> DataFrame:
    """Distinct (customer_id, kind, value) rows behind the three distinct counts."""
    kinds = F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), F.col(col).alias("value"))
            for kind, col in DISTINCT_KINDS.items()
        )
    )
    return (
        clean.select("customer_id", F.inline(kinds))
        .where(F.col("value").isNotNull())
        .dropDuplicates(["customer_id", "kind", "value"])
    )


def distinct_counts(distinct_values: DataFrame) -> DataFrame:
    """Per customer: frequency, unique_products and countries_count from distinct values."""
    return distinct_values.groupBy("customer_id").agg(
        *(F.count_if(F.col("kind") == kind).alias(DISTINCT_COUNT_NAMES[kind]) for kind in DISTINCT_KINDS)
    )
