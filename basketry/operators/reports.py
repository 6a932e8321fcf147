"""Dashboard report tables built from the customer tables.

Each is a small aggregate over customer-level rows; shares are taken over
results with a fixed, tiny number of rows (segments, response classes), so
the totals are windows over those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import half_up_percent


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Customers and percent share (1 dp, half up) per segment."""
    counts = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select(
        "segment",
        F.col("customers").cast("bigint").alias("customers"),
        half_up_percent(F.col("customers"), total, 1).alias("pct"),
    )


def churn_rate_by(rows: DataFrame, key: str) -> DataFrame:
    """Customers, churned customers and churn % (2 dp, half up) per value of `key`."""
    agg = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("is_churned")).alias("churned"),
    )
    return agg.select(
        key,
        F.col("customers").cast("bigint").alias("customers"),
        F.col("churned").cast("bigint").alias("churned"),
        half_up_percent(F.col("churned"), F.col("customers"), 2).alias("churn_pct"),
    )


def uplift_with_segments(uplift_exact: DataFrame, segments: DataFrame) -> DataFrame:
    """Attach each uplift customer's segment (one row per customer on both sides)."""
    return uplift_exact.join(segments.select("customer_id", "segment"), "customer_id")
