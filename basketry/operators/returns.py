"""Revenue after cancellations, each matched to an earlier sale of the same product and price.

A cancelled unit can only take back a unit that was sold before it. Along one customer's
sales and cancellations of a product at one price, the balance of units sold minus
units cancelled says how many cancelled units had no sale to take back: as many as the balance
ever falls below zero. So a running sum and its minimum replace matching unit by unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.money import REVENUE_TYPE, round_money
from basketry.functions.quality import is_cancellation, is_clean_line


def net_customer_revenue(lines: DataFrame, cancel_prefix: str = "C") -> DataFrame:
    """(customer_id, gross_revenue, reversed_revenue, net_revenue) for every customer with a sale.

    Sales at the time of a cancellation count as earlier. Undated sales come first and
    undated cancellations last. Lines are first added up per moment, so even an account
    with very many lines has one row per product, price and minute to order.
    """
    sold = F.coalesce(is_clean_line(cancel_prefix), F.lit(False))
    cancelled = F.coalesce(is_cancellation(F.col("invoice_no"), cancel_prefix) & (F.col("quantity") < 0), F.lit(False))
    item = ["customer_id", "stock_code", "unit_price"]
    moves = lines.where(F.col("customer_id").isNotNull() & (sold | cancelled)).select(
        *item,
        F.when(F.col("invoice_date").isNotNull(), 1).when(sold, 0).otherwise(2).alias("phase"),
        F.col("invoice_date").alias("moment"),
        F.when(sold, F.col("quantity")).otherwise(0).cast("decimal(20,0)").alias("sold"),
        F.when(sold, 0).otherwise(-F.col("quantity")).cast("decimal(20,0)").alias("cancelled"),
    )
    moments = moves.groupBy(*item, "phase", "moment").agg(F.sum("sold").alias("sold"), F.sum("cancelled").alias("cancelled"))
    order = Window.partitionBy(*item).orderBy("phase", "moment")
    balance = F.sum(F.col("sold") - F.col("cancelled")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    items = moments.withColumn("balance", balance).groupBy(*item).agg(
        F.sum("sold").alias("sold"), (F.sum("cancelled") + F.least(F.min("balance"), F.lit(0))).alias("reversed")
    )

    def money(units: str):
        return F.sum((F.col(units).cast("decimal(20,0)") * F.col("unit_price")).cast(REVENUE_TYPE)).cast(REVENUE_TYPE)

    totals = items.where("sold > 0").groupBy("customer_id").agg(money("sold").alias("gross"), money("reversed").alias("reversed"))
    return totals.select(
        "customer_id",
        round_money(F.col("gross")).alias("gross_revenue"),
        round_money(F.col("reversed")).alias("reversed_revenue"),
        round_money(F.col("gross") - F.col("reversed")).alias("net_revenue"),
    )
