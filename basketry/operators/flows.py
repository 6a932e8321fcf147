"""Monthly flow of the customer base: who is new, stops buying, comes back and stays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.dates import midnight_after


def rolling_churn(clean: DataFrame, as_of: dt.date, churn_days: int = 90) -> DataFrame:
    """New, churned, returned and active customers of every month up to as_of, and the churn rate.

    A customer is churned on every day that lies more than `churn_days` after the latest purchase, and
    active from the first purchase on otherwise. Purchases are first reduced to days, so no customer has more
    rows than the history has days, and the running total is over one row per month.
    """
    days = clean.where(F.col("invoice_date") < midnight_after(as_of)).select("customer_id", F.to_date("invoice_date").alias("day")).distinct()
    of = Window.partitionBy("customer_id").orderBy("day")
    turns = days.withColumns({"before": F.lag("day").over(of), "after": F.lead("day").over(of)})
    lapse = F.date_add("day", churn_days + 1)

    def event(kind: str, day, happens):
        return F.when(happens, F.struct(F.lit(kind).alias("kind"), day.alias("on")))

    events = F.array_compact(F.array(
        event("new", F.col("day"), F.col("before").isNull()),
        event("returned", F.col("day"), F.col("day") > F.date_add("before", churn_days + 1)),
        event("churned", lapse, (lapse <= F.lit(as_of)) & (F.col("after").isNull() | (F.col("after") > lapse))),
    ))
    monthly = turns.select(F.inline(events)).groupBy(F.trunc("on", "month").alias("activity_month")).agg(
        *(F.count_if(F.col("kind") == kind).alias(f"{kind}_customers") for kind in ("new", "churned", "returned"))
    )
    first = monthly.agg(F.min("activity_month").alias("first")).where("first IS NOT NULL")
    months = first.select(F.explode(F.sequence("first", F.trunc(F.lit(as_of), "month"), F.expr("INTERVAL 1 MONTH"))).alias("activity_month"))
    every = months.join(monthly, "activity_month", "left").fillna(0)
    order = Window.orderBy("activity_month")
    active = F.sum(F.col("new_customers") + F.col("returned_customers") - F.col("churned_customers")).over(order)
    counted = every.withColumn("active_customers", active)
    before = F.lag("active_customers").over(order)
    return counted.select(
        "activity_month", "new_customers", "churned_customers", "returned_customers", "active_customers",
        F.when(before > 0, F.col("churned_customers") / before).alias("churn_rate"),
    )
