"""Raw text parsing and exact half-up money rounding."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from basketry.functions.money import half_up_ratio, round_money
from basketry.functions.parsing import (
    clean_customer_id,
    parse_invoice_date,
    parse_price,
    parse_quantity,
    unparseable,
)


def col_values(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_quantity(spark):
    got = col_values(spark, ["6", "6.0", " -3 ", "+2", "abc", "1O", "NA", "", None, "6.5", "99999999999999999999"], parse_quantity)
    assert got == [6, 6, -3, 2, None, None, None, None, None, None, None]


def test_price(spark):
    got = col_values(spark, ["4.32", "18", "2.550", "NaN", "1,25", "£2.10", "", " 3.1 ", "-1.5", ".5"], parse_price)
    assert got == [
        Decimal("4.3200"), Decimal("18.0000"), Decimal("2.5500"), None, None, None, None,
        Decimal("3.1000"), Decimal("-1.5000"), Decimal("0.5000"),
    ]


def test_dates(spark):
    values = ["10/28/2024 13:22", "2024-12-01 10:00:00", "2/30/2024 8:26", "31/12/2024 10:00",
              "2/29/2024 0:05", "N/A", "2024-13-01 00:00:00", "1/1/2024 24:00"]
    got = col_values(spark, values, parse_invoice_date)
    assert got == [
        dt.datetime(2024, 10, 28, 13, 22), dt.datetime(2024, 12, 1, 10, 0), None, None,
        dt.datetime(2024, 2, 29, 0, 5), None, None, None,
    ]


def test_customer_ids(spark):
    # Tab- and space-padded ids are made up for the test.
    got = col_values(spark, ["\t123", " 45 ", "   ", "NA", None, "7"], clean_customer_id)
    assert got == ["123", "45", "", None, None, "7"]


def test_unparseable_flags_only_real_failures(spark):
    df = spark.createDataFrame([("abc",), ("NA",), (None,), ("5",)], "v string")
    got = [r[0] for r in df.select(unparseable(F.col("v"), parse_quantity(F.col("v")))).collect()]
    assert got == [True, False, False, False]


def test_half_up_rounding(spark):
    df = spark.createDataFrame(
        [(Decimal("1.0050"), 1), (Decimal("2.0100"), 2), (Decimal("-0.0050"), 1), (Decimal("-7.4450"), 1), (Decimal("10"), 3)],
        "a decimal(38,4), n bigint",
    )
    got = [r[0] for r in df.select(half_up_ratio(F.col("a"), F.col("n"), 2)).collect()]
    # 1.005 -> 1.01; 2.01/2 = 1.005 -> 1.01; halves go away from zero; 10/3 -> 3.33
    assert got == [1.01, 1.01, -0.01, -7.45, 3.33]
    assert [r[0] for r in df.select(round_money(F.col("a"), 1)).collect()] == [1.0, 2.0, -0.0, -7.4, 10.0]


def test_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(Decimal("1"), 0)], "a decimal(38,4), n bigint")
    assert df.select(half_up_ratio(F.col("a"), F.col("n"), 2)).first()[0] is None


def test_custom_na_tokens(spark):
    from basketry.operators.staging import normalise_lines
    from basketry.functions.parsing import RAW_COLUMNS

    row = ("1", "A", "-", "5", "1/2/2024 3:04", "2.5", "?", "UK")
    raw = spark.createDataFrame([row], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    got = normalise_lines(raw, na_tokens=("-", "?")).first()
    assert got.description is None and got.customer_id is None and got.quantity == 5


def test_dates_are_parsed_without_splitting_the_text_for_each_number(spark):
    parsed = spark.createDataFrame([("10/28/2024 13:22",)], "t string").select(parse_invoice_date(F.col("t")).alias("d"))
    plan = parsed._jdf.queryExecution().analyzed().toString()
    assert plan.count("split(") == 0 and plan.count("RLIKE") == 2
    assert str(parsed.first().d) == "2024-10-28 13:22:00"
