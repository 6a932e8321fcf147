"""Before-and-after campaign comparison per customer.

The two windows are computed with one conditional aggregation over clean
lines filtered to either window (the filter reaches the Parquet scan as a
timestamp range), which gives the same rows as aggregating each window and
full-outer-joining them, with one shuffle instead of three.

Comparing many campaigns at once turns each window into the calendar days it
covers and equi-joins lines to those days, so no line is compared with every
campaign.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.dates import as_date, midnight
from basketry.functions.money import half_up_ratio

UPLIFT_COLUMNS = [
    "customer_id",
    "pre_orders",
    "pre_revenue",
    "pre_avg_order",
    "post_orders",
    "post_revenue",
    "post_avg_order",
    "order_uplift",
    "revenue_uplift",
    "campaign_response",
]



@dataclass(frozen=True)
class Window2:
    """A campaign's pre and post windows, first and last day inclusive."""

    pre_start: dt.date
    pre_end: dt.date
    post_start: dt.date
    post_end: dt.date

    @classmethod
    def of(cls, pre: tuple, post: tuple) -> "Window2":
        return cls(as_date(pre[0]), as_date(pre[1]), as_date(post[0]), as_date(post[1]))


def in_window(ts: Column, start: dt.date, end: dt.date, whole_end_day: bool) -> Column:
    """start 00:00 <= ts, and ts <= end 00:00 (dates mean midnight) or ts < end+1 00:00."""
    if whole_end_day:
        return (ts >= midnight(start)) & (ts < midnight(end + dt.timedelta(days=1)))
    return ts.between(midnight(start), midnight(end))


def _rounded(amount: Column) -> Column:
    return F.round(F.coalesce(amount, F.lit(0).cast("decimal(38,4)")), 2)


def uplift_from_sides(agg: DataFrame, keys: list[str]) -> DataFrame:
    """Finish conditional aggregates into the uplift columns, keeping exact decimals.

    Adds pre_revenue_exact, post_revenue_exact and revenue_uplift_exact
    (decimal, cents) next to the published doubles, for exact summaries.
    """
    pre_rev, post_rev = _rounded(F.col("pre_rev")), _rounded(F.col("post_rev"))
    response = (
        F.when((F.col("pre_lines") > 0) & (F.col("post_lines") > 0), "retained")
        .when(F.col("pre_lines") > 0, "lapsed_post")
        .when(F.col("post_lines") > 0, "new_post")
    )
    return agg.select(
        *keys,
        F.col("pre_orders").cast("bigint").alias("pre_orders"),
        pre_rev.cast("double").alias("pre_revenue"),
        F.coalesce(half_up_ratio(F.col("pre_rev"), F.col("pre_lines"), 2), F.lit(0.0)).alias("pre_avg_order"),
        F.col("post_orders").cast("bigint").alias("post_orders"),
        post_rev.cast("double").alias("post_revenue"),
        F.coalesce(half_up_ratio(F.col("post_rev"), F.col("post_lines"), 2), F.lit(0.0)).alias("post_avg_order"),
        (F.col("post_orders") - F.col("pre_orders")).cast("bigint").alias("order_uplift"),
        (post_rev - pre_rev).cast("double").alias("revenue_uplift"),
        response.alias("campaign_response"),
        (post_rev - pre_rev).alias("revenue_uplift_exact"),
    )


def _side_aggregates(in_pre: Column, in_post: Column) -> list[Column]:
    return [
        F.count_distinct(F.when(in_pre, F.col("invoice_no"))).alias("pre_orders"),
        F.sum(F.when(in_pre, F.col("revenue"))).alias("pre_rev"),
        F.count(F.when(in_pre, F.lit(1))).alias("pre_lines"),
        F.count_distinct(F.when(in_post, F.col("invoice_no"))).alias("post_orders"),
        F.sum(F.when(in_post, F.col("revenue"))).alias("post_rev"),
        F.count(F.when(in_post, F.lit(1))).alias("post_lines"),
    ]


def campaign_uplift_exact(clean: DataFrame, windows: Window2, whole_end_day: bool = False) -> DataFrame:
    """Uplift per customer active in either window, with exact decimal uplift kept."""
    ts = F.col("invoice_date")
    in_pre = in_window(ts, windows.pre_start, windows.pre_end, whole_end_day)
    in_post = in_window(ts, windows.post_start, windows.post_end, whole_end_day)
    agg = (
        clean.where(in_pre | in_post)
        .groupBy("customer_id")
        .agg(*_side_aggregates(in_pre, in_post))
    )
    return uplift_from_sides(agg, ["customer_id"])


def campaign_uplift(clean: DataFrame, windows: Window2, whole_end_day: bool = False) -> DataFrame:
    """Per customer: orders, revenue and mean line revenue before and after, uplift, response.

    Windows compare timestamps with dates meaning midnight, ends inclusive,
    unless whole_end_day, when each window covers its last day entirely.
    """
    return campaign_uplift_exact(clean, windows, whole_end_day).select(*UPLIFT_COLUMNS)


def campaign_days(campaigns: DataFrame, whole_end_day: bool = False) -> DataFrame:
    """(campaign_id, side, day, whole_day) for every calendar day a window touches.

    With dates meaning midnight, a window's last day only counts at 00:00,
    so that day is flagged whole_day = false. A window that ends before it
    starts touches no day.
    """
    sides = []
    for side in ("pre", "post"):
        start, end = F.col(f"{side}_start"), F.col(f"{side}_end")
        sides.append(
            campaigns.where(start <= end).select(
                "campaign_id",
                F.lit(side).alias("side"),
                F.explode(F.sequence(start, end)).alias("day"),
                end.alias("_end"),
            ).select(
                "campaign_id",
                "side",
                "day",
                (F.lit(whole_end_day) | (F.col("day") < F.col("_end"))).alias("whole_day"),
            )
        )
    return sides[0].unionByName(sides[1])


def campaign_uplift_by_campaign(
    clean: DataFrame, campaigns: DataFrame, whole_end_day: bool = False
) -> DataFrame:
    """The uplift table for every campaign at once, keyed by (campaign_id, customer_id).

    Lines join the campaign-day table on their calendar day. That table has
    one row per campaign day; Spark broadcasts it when it is small.
    """
    days = campaign_days(campaigns, whole_end_day)
    lines = clean.where(F.col("invoice_date").isNotNull()).withColumn(
        "day", F.to_date(F.col("invoice_date"))
    )
    hits = lines.join(days, "day").where(
        F.col("whole_day") | (F.col("invoice_date") == F.col("day").cast("timestamp_ntz"))
    )
    in_pre, in_post = F.col("side") == "pre", F.col("side") == "post"
    agg = hits.groupBy("campaign_id", "customer_id").agg(*_side_aggregates(in_pre, in_post))
    return uplift_from_sides(agg, ["campaign_id", "customer_id"]).select(
        "campaign_id", *UPLIFT_COLUMNS
    )


def uplift_summary(uplift_exact: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Customers, total and mean revenue uplift per response (and optional extra keys).

    Totals are exact sums of cent amounts; means round halves away from zero.
    """
    keys = (by or []) + ["campaign_response"]
    agg = uplift_exact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue_uplift_exact").alias("total"),
    )
    return agg.select(
        *keys,
        F.col("customers").cast("bigint").alias("customers"),
        F.col("total").cast("double").alias("total_revenue_uplift"),
        half_up_ratio(F.col("total"), F.col("customers"), 2).alias("mean_revenue_uplift"),
    )


def campaign_ab_test(clean: DataFrame, campaigns: DataFrame, groups: DataFrame) -> DataFrame:
    """Uplift of every campaign from a treated and a control group, with its 95% confidence interval.

    `groups` says who was treated: (campaign_id, customer_id, treated). Customers take part if they had bought
    before the campaign's post window began; those who then bought nothing count with a revenue of
    0. The interval allows for unequal variances. Groups too small for a figure leave it NULL.
    """
    starts = campaigns.select("campaign_id", F.col("post_start").cast("timestamp_ntz").alias("start"))
    first = clean.groupBy("customer_id").agg(F.min("invoice_date").alias("first"))
    revenue = campaign_uplift_by_campaign(clean, campaigns).select("campaign_id", "customer_id", "post_revenue")
    members = groups.join(first, "customer_id").join(starts, "campaign_id").where(F.col("first") < F.col("start"))
    spent = members.join(revenue, ["campaign_id", "customer_id"], "left").withColumn("spent", F.coalesce("post_revenue", F.lit(0.0)))
    figures = []
    for name, chosen in (("treated", F.col("treated")), ("control", ~F.col("treated"))):
        own = F.when(chosen, F.col("spent"))
        figures += [F.count(own).alias(f"{name}_customers"), F.avg(own).alias(f"{name}_mean"), F.var_samp(own).alias(f"{name}_variance")]
    counted = campaigns.select("campaign_id").join(spent.groupBy("campaign_id").agg(*figures), "campaign_id", "left").fillna(0, ["treated_customers", "control_customers"])
    error = F.sqrt(
        F.when(F.col("treated_customers") > 1, F.col("treated_variance") / F.col("treated_customers"))
        + F.when(F.col("control_customers") > 1, F.col("control_variance") / F.col("control_customers"))
    )
    uplift = counted.withColumn("uplift", F.col("treated_mean") - F.col("control_mean")).withColumn("standard_error", error)
    return uplift.select(
        "campaign_id", "treated_customers", "control_customers", "treated_mean", "control_mean", "uplift", "standard_error",
        (F.col("uplift") - 1.96 * F.col("standard_error")).alias("ci_low"), (F.col("uplift") + 1.96 * F.col("standard_error")).alias("ci_high"),
    )
