"""Rolling churn, restatements, recommendations and A/B tests against plain recomputation."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import mean, variance

import pytest

from basketry.operators import affinity, campaigns, flows
from basketry.operators import staging as stg
from basketry.operators.restatements import revenue_restatements
from basketry.plans import queries as q
from basketry.sources.tables import read_table
from compare import data_dir


def test_rolling_churn_equals_looking_at_every_day(spark):
    rng = random.Random(3)
    start, as_of = dt.date(2023, 11, 20), dt.date(2024, 4, 9)
    lines = [(f"c{rng.randrange(12)}", dt.datetime.combine(start + dt.timedelta(days=rng.randrange(150)), dt.time(rng.randrange(24)))) for _ in range(40)]
    # Gaps of exactly 10, 11 and 12 days around the limit, and an undated purchase.
    edge = [("e", dt.datetime(2024, 1, 1)), ("e", dt.datetime(2024, 1, 11)), ("e", dt.datetime(2024, 1, 22)), ("e", dt.datetime(2024, 2, 3)), ("n", None)]
    got = {r.activity_month: tuple(r)[1:] for r in flows.rolling_churn(spark.createDataFrame(lines + edge, "customer_id string, invoice_date timestamp_ntz"), as_of, 10).collect()}

    bought = defaultdict(set)
    for c, at in lines + edge:
        if at and at.date() <= as_of:
            bought[c].add(at.date())
    first_day = min(min(days) for days in bought.values())
    want, state, day = defaultdict(Counter), {}, first_day
    while day <= as_of:
        month = want[day.replace(day=1)]
        for c, days in bought.items():
            past = [d for d in days if d <= day]
            now = None if not past else "active" if (day - max(past)).days <= 10 else "churned"
            was = state.get(c)
            month["new"] += was is None and now is not None
            month["churned"] += (was, now) == ("active", "churned")
            month["returned"] += (was, now) == ("churned", "active")
            state[c] = now
        month["active"] = sum(s == "active" for s in state.values())
        day += dt.timedelta(days=1)
    assert set(got) == set(want) and sum(m["returned"] for m in want.values()) > 3
    before = 0
    for month in sorted(want):
        m = want[month]
        assert got[month] == (m["new"], m["churned"], m["returned"], m["active"], pytest.approx(m["churned"] / before) if before else None)
        before = m["active"]


def test_restatements_add_up_to_the_merged_revenue(spark):
    # Made-up deliveries: file a comes three times, its last one empty of sales; file b once.
    def line(file, day, month, price, units=1):
        return file, dt.datetime(2024, 5, day), "1", "S", units, dt.datetime(2024, month, 3), Decimal(price), "c"

    rows = [line("a", 1, 1, "10.00"), line("a", 1, 2, "5.00"), line("b", 2, 1, "2.50"), line("a", 3, 1, "12.00"), line("a", 3, 1, "1.00"), line("a", 4, 1, "9.00", -1)]
    schema = "source_file string, loaded_at timestamp_ntz, invoice_no string, stock_code string, quantity bigint, invoice_date timestamp_ntz, unit_price decimal(18,4), customer_id string"
    got = sorted((r.loaded_at.day, r.source_file, r.activity_month.month, *tuple(r)[3:]) for r in revenue_restatements(spark.createDataFrame(rows, schema)).collect())
    assert got == [
        (1, "a", 1, 1, 10.0, 10.0), (1, "a", 2, 1, 5.0, 5.0), (2, "b", 1, 1, 2.5, 12.5),
        (3, "a", 1, 1, 3.0, 15.5), (3, "a", 2, -1, -5.0, 0.0), (4, "a", 1, -2, -13.0, 2.5),
    ]
    folder = data_dir("sf0.001")
    last = {}
    for r in sorted(q.revenue_restatements(spark, folder).collect(), key=lambda r: (r.loaded_at, r.source_file)):
        last[r.activity_month] = r.revenue_known
    lines = stg.latest_deliveries(stg.normalise_lines(read_table(spark, folder, "invoice_lines_raw"), keep=stg.DELIVERY_KEYS))
    merged = {r.m: float(r.revenue) for r in stg.clean_lines(lines).where("invoice_date is not null").groupBy(
        stg.F.trunc("invoice_date", "month").alias("m")).agg(stg.F.round(stg.F.sum("revenue"), 2).alias("revenue")).collect()}
    assert {m: v for m, v in last.items() if v} == merged


def test_recommended_products_go_with_those_bought(spark):
    baskets = {"x": "1 2", "y": "1 3", "z": "1 2 3 4", "w": "4"}
    bought = spark.createDataFrame([(c, p) for c, b in baskets.items() for p in b.split()], "customer_id string, stock_code string")
    partners = affinity.product_affinity(bought).collect()
    want = {}
    for c, basket in baskets.items():
        score = Counter()
        for r in partners:
            if r.stock_code in basket.split() and r.partner_code not in basket.split():
                score[r.partner_code] += round(r.share, 6)
        want |= {(c, i + 1): (p, pytest.approx(s)) for i, (p, s) in enumerate(sorted(score.items(), key=lambda kv: (-kv[1], kv[0]))[:5])}
    got = affinity.recommend_products(bought, spark.createDataFrame(partners)).collect()
    assert {(r.customer_id, r.rank): (r.stock_code, r.score) for r in got} == want and not any(r.customer_id == "z" for r in got)


def test_ab_test_compares_customers_known_before_the_campaign(spark):
    folder = data_dir("sf0.001")
    windows, clean = read_table(spark, folder, "campaign_windows"), q.clean(spark, folder)
    ids = sorted(r.customer_id for r in clean.select("customer_id").distinct().collect())
    groups = {(k, c): i % 3 == 0 for k in (1, 2) for i, c in enumerate(ids)}
    rows = campaigns.campaign_ab_test(clean, windows, spark.createDataFrame([(*k, t) for k, t in groups.items()], "campaign_id bigint, customer_id string, treated boolean")).collect()
    spent = {(r.campaign_id, r.customer_id): r.post_revenue for r in q.campaign_uplift_by_campaign(spark, folder).collect()}
    first = {r.customer_id: r.first_purchase_date for r in q.customer_profile(spark, folder).collect()}
    starts = {r.campaign_id: dt.datetime.combine(r.post_start, dt.time()) for r in windows.collect()}
    assert {r.campaign_id for r in rows} == set(starts)
    for r in rows:
        part = [(t, spent.get((k, c), 0.0)) for (k, c), t in groups.items() if k == r.campaign_id and first[c] and first[c] < starts[k]]
        treated, control = [s for t, s in part if t], [s for t, s in part if not t]
        assert (r.treated_customers, r.control_customers) == (len(treated), len(control))
        if r.campaign_id > 2:
            assert (r.treated_mean, r.uplift, r.standard_error, r.ci_low) == (None,) * 4
            continue
        error = math.sqrt(variance(treated) / len(treated) + variance(control) / len(control))
        assert (r.uplift, r.standard_error) == (pytest.approx(mean(treated) - mean(control)), pytest.approx(error))
        assert r.ci_high - r.ci_low == pytest.approx(2 * 1.96 * error)


def test_recommending_sends_purchases_once(spark):
    bought = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "1")], "customer_id string, stock_code string")
    partners = spark.createDataFrame([("1", 1, "2", 1, 0.5), ("2", 1, "1", 1, 1.0)], "stock_code string, rank bigint, partner_code string, customers bigint, share double")
    offers = affinity.recommend_products(bought, partners)
    assert offers._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in offers.collect()] == [("b", 1, "2", 0.5)]
