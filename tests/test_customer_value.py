"""Netted revenue, survival, lifetime value and product affinity on small worked examples."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from basketry.operators import affinity, lifetime, returns

LINE = "invoice_no string, stock_code string, quantity bigint, invoice_date timestamp_ntz, unit_price decimal(18,4), customer_id string"


def unit_by_unit(lines):
    """Reverse each cancelled unit against a unit sold before it, one after the other."""
    def order(line):
        no, _, _, at, *_ = line
        return (1, at) if at else (2 if no.startswith("C") else 0, dt.datetime.min)

    stock, gross, back = Counter(), Counter(), Counter()
    for no, code, units, _, price, who in sorted(lines, key=lambda r: (order(r), r[0].startswith("C"))):
        if who is None or units is None or price is None:
            continue
        if not no.startswith("C"):
            if units > 0 and price > 0:
                stock[who, code, price] += units
                gross[who] += units * price
            continue
        for _ in range(-units):
            if stock[who, code, price]:
                stock[who, code, price] -= 1
                back[who] += price
    return {who: tuple(float(round(x, 2)) for x in (gross[who], back[who], gross[who] - back[who])) for who in gross}


def test_cancelled_units_take_back_earlier_units(spark):
    rng = random.Random(8)
    days = [None, *(dt.datetime(2024, 1, d, 9) for d in range(1, 7))]
    lines = [
        (rng.choice(["1", "2", "C3", "C4", "c5"]), rng.choice("PQ"), rng.choice([-3, -2, -1, 0, 1, 2, 4, None]), rng.choice(days),
         rng.choice([Decimal("1.50"), Decimal("2.00"), Decimal("0.00"), None]), rng.choice(["a", "b", "", None]))
        for _ in range(400)
    ]
    got = {r[0]: tuple(r)[1:] for r in returns.net_customer_revenue(spark.createDataFrame(lines, LINE)).collect()}
    assert got == unit_by_unit(lines) and all(r[1] > 0 for r in got.values())


def test_survival_with_customers_still_active(spark):
    # Churned after 0, 10 and 10 days; still active after 5 and 20 days; one customer is new today.
    rows = [("A", 100, 100, True), ("A", 110, 100, True), ("A", 110, 100, True), ("A", 5, 1, False), ("A", 20, 0, False), ("A", 0, 0, False), ("B", 7, 7, False)]
    segments = spark.createDataFrame(rows, "segment string, customer_age_days bigint, recency_days bigint, is_churned boolean")
    got = sorted(tuple(r) for r in lifetime.survival_curves(segments).collect())
    assert got == [("A", 0, 5, 1, 0.8), ("A", 10, 3, 2, pytest.approx(0.8 / 3)), ("B", 0, 1, 0, 1.0)]


def test_lifetime_value_follows_older_cohorts(spark):
    # On 5 March: the January cohort has two customers, of whom one came back in February and none in March.
    jan, feb, mar = (dt.date(2024, m, 1) for m in (1, 2, 3))
    profile = spark.createDataFrame([("a", jan, 30.0), ("b", jan, 10.0), ("c", feb, 8.0), ("d", mar, 4.0), ("e", None, 1.0)], "customer_id string, cohort_month date, monetary double")
    months = spark.createDataFrame([("a", jan), ("a", feb), ("b", jan), ("c", feb), ("d", mar), ("d", None), ("e", None)], "customer_id string, order_month date")
    retention = spark.createDataFrame([(jan, 0, 2, 2), (jan, 1, 2, 1), (feb, 0, 1, 1), (mar, 0, 1, 1)], "cohort_month date, period_number bigint, cohort_size bigint, active_customers bigint")
    got = {r.customer_id: r for r in lifetime.customer_lifetime_value(profile, months, retention, dt.date(2024, 3, 5)).collect()}
    # Of the three customers old enough for month 1, one was active; of two in month 2, none.
    assert set(got) == set("abcd")
    assert [got[c].expected_months for c in "abcd"] == [0.0, 0.0, 0.0, pytest.approx(1 / 3)]
    assert (got["a"].active_months, got["d"].active_months) == (2, 1)
    assert got["d"].lifetime_value == pytest.approx(4 + 4 / 3)


def test_affinity_equals_counting_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(affinity, "BASKET_PART", 7)
    monkeypatch.setattr(affinity, "POPULAR", 9)
    rng = random.Random(4)
    products = [f"{i}x" for i in range(60)]
    baskets = {f"c{k}": set(rng.choices(products, weights=range(1, 61), k=rng.randrange(1, 12))) for k in range(80)}
    baskets["everything"] = set(products)
    bought = spark.createDataFrame([(c, p) for c, basket in baskets.items() for p in basket] + [("z", "99only")], "customer_id string, stock_code string")
    got = {(r.stock_code, r.rank): (r.partner_code, r.customers, r.share) for r in affinity.product_affinity(bought).collect()}
    want = {}
    for p in products:
        owners = [b for b in baskets.values() if p in b]
        counts = Counter(q for b in owners for q in b if q != p)
        for i, (q, n) in enumerate(sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]):
            want[p, i + 1] = (q, n, n / len(owners))
    assert got == want


def test_each_task_sends_a_pair_once(spark, monkeypatch):
    monkeypatch.setattr(affinity, "PAIRS_AT_ONCE", 4)
    baskets = spark.createDataFrame([([0, 1, 2, 3], 0, 4)] * 50 + [([1, 3, 7], 1, 3)], "basket array<long>, start int, stop int").coalesce(1)
    got = [(r.pair >> 32, r.pair & 0xFFFFFFFF, r.n) for r in affinity._pair_counts(baskets, 8).collect()]
    assert sorted(got) == [(0, 1, 50), (0, 2, 50), (0, 3, 50), (1, 2, 50), (1, 3, 50), (2, 3, 50), (3, 7, 1)]


def test_affinity_beyond_the_table_of_popular_products(spark, monkeypatch):
    bought = spark.createDataFrame([(f"c{c}", f"{p}") for c in range(30) for p in range(40) if (c * p) % 7 < 3], "customer_id string, stock_code string")
    whole = sorted(affinity.product_affinity(bought).collect())
    monkeypatch.setattr(affinity, "TABLE_SIDE", 6)
    monkeypatch.setattr(affinity, "BASKET_PART", 5)
    monkeypatch.setattr(affinity, "BROADCAST_PRODUCTS", 0)
    assert sorted(affinity.product_affinity(bought).collect()) == whole and len(whole) == 200
