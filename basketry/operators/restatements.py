"""How late and corrected export files change the revenue of months already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.dates import month_start
from basketry.functions.money import REVENUE_TYPE, round_money
from basketry.operators.staging import clean_lines


def revenue_restatements(deliveries: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """The change each delivery made to each month, and the month's revenue known from then on.

    `deliveries` are normalised lines with source_file and loaded_at. A delivery replaces the file's one
    before, so a month's figures count when a delivery arrives and are taken back when the next one does. Only
    sums per delivery and month are ordered.
    """
    file = Window.partitionBy("source_file").orderBy("loaded_at")
    arrivals = deliveries.select("source_file", "loaded_at").distinct().withColumn("replaced_at", F.lead("loaded_at").over(file))
    monthly = clean_lines(deliveries, cancel_prefix).where("invoice_date IS NOT NULL").groupBy(
        "source_file", "loaded_at", month_start(F.col("invoice_date")).alias("activity_month")
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))

    def change(at: str, sign: int):
        return F.struct(F.col(at).alias("at"), (F.col("lines") * sign).alias("lines"), (F.col("revenue") * sign).cast(REVENUE_TYPE).alias("revenue"))

    changes = monthly.join(arrivals, ["source_file", "loaded_at"]).select(
        "source_file", "activity_month", F.inline(F.array(change("loaded_at", 1), change("replaced_at", -1)))
    ).where("at IS NOT NULL")
    per_delivery = changes.groupBy("source_file", F.col("at").alias("loaded_at"), "activity_month").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast(REVENUE_TYPE).alias("revenue")
    )
    known = F.sum("revenue").over(Window.partitionBy("activity_month").orderBy("loaded_at", "source_file"))
    return per_delivery.select(
        "source_file", "loaded_at", "activity_month", F.col("lines").alias("lines_change"),
        round_money(F.col("revenue")).alias("revenue_change"), round_money(known.cast(REVENUE_TYPE)).alias("revenue_known"),
    )
