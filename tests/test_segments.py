"""Segment rules: the full truth table over scores 1-4 and raw frequency 2 or 3."""

from pyspark.sql import functions as F

from basketry.operators.rfm import assign_segment


def test_truth_table(spark):
    rows = [(r, f, m, q) for r in range(1, 5) for f in range(1, 5) for m in range(1, 5) for q in (2, 3)]
    df = spark.createDataFrame(rows, "r_score long, f_score long, m_score long, frequency long")
    got = {r.segment: r["count"] for r in df.select(assign_segment().alias("segment")).groupBy("segment").count().collect()}
    assert got == {
        "At-Risk": 32, "Promising": 32, "High Value": 16, "Loyal": 16,
        "Lapsed": 16, "New": 8, "Needs Attention": 8,
    }


def test_promising_and_at_risk_are_equally_large(spark):
    # With exact quartiles as many customers have r >= 3 as f >= 3.
    from basketry.operators.rfm import score_customers
    df = spark.range(400).select(
        F.format_string("c%03d", "id").alias("customer_id"),
        ((F.col("id") * 37) % 101).cast("bigint").alias("recency_days"),
        ((F.col("id") * 13) % 7).cast("bigint").alias("frequency"),
        ((F.col("id") * 17) % 89).cast("double").alias("monetary"),
    )
    seg = score_customers(df).select(assign_segment().alias("segment"))
    counts = {r.segment: r["count"] for r in seg.groupBy("segment").count().collect()}
    assert counts.get("Promising", 0) == counts.get("At-Risk", 0)
