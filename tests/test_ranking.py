"""The distributed n-tile equals SQL NTILE, including under heavy ties."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.operators.ranking import exact_ntile, with_global_rank


def tile_sizes(df, col="t"):
    return [r[1] for r in df.groupBy(col).count().orderBy(col).collect()]


@pytest.mark.parametrize("n,expected", [(3, [1, 1, 1]), (10, [3, 3, 2, 2]), (4338, [1085, 1085, 1084, 1084])])
def test_tile_sizes(spark, n, expected):
    df = spark.range(n).select(F.format_string("c%05d", "id").alias("id"), (F.col("id") % 7).alias("metric"))
    tiled = exact_ntile(df, [F.col("metric").asc(), F.col("id").asc()], 4, "t")
    assert tile_sizes(tiled) == expected


def test_equals_window_ntile_with_heavy_ties(spark):
    # 50,003 rows with only five distinct metric values, over many partitions.
    df = spark.range(50003).select(
        F.format_string("id%06d", (F.col("id") * 7919) % 50003).alias("id"), (F.col("id") % 5).alias("metric")
    ).repartition(7)
    order = [F.col("metric").desc(), F.col("id").asc()]
    ours = exact_ntile(df, order, 4, "t")
    ref = df.withColumn("t_ref", F.ntile(4).over(Window.orderBy(*order)))
    bad = ours.join(ref, ["id", "metric"]).where(F.col("t") != F.col("t_ref")).count()
    assert bad == 0


def test_ranks_within_groups(spark):
    df = spark.createDataFrame(
        [("a", g, v) for g in ("x", "y") for v in range(5)] + [("b", "x", 9)], "k string, g string, v int"
    ).withColumn("id", F.concat_ws("-", "k", "g", F.col("v").cast("string")))
    ranked = with_global_rank(df, [F.col("v").asc(), F.col("id").asc()], "r", within=["g"], size_col="n")
    got = {(r.g, r.v): (r.r, r.n) for r in ranked.collect()}
    assert got[("x", 0)] == (0, 6) and got[("x", 9)] == (5, 6) and got[("y", 4)] == (4, 5)


def test_nulls_last_descending(spark):
    df = spark.createDataFrame([("a", None), ("b", 5), ("c", 1), ("d", None), ("e", 3)], "id string, m int")
    tiled = exact_ntile(df, [F.col("m").desc_nulls_last(), F.col("id").asc()], 4, "t")
    got = {r.id: r.t for r in tiled.collect()}
    assert got == {"b": 1, "e": 1, "c": 2, "a": 3, "d": 4}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=3), min_size=0, max_size=60), st.integers(2, 6))
def test_property_matches_ntile(spark, values, tiles):
    rows = [(f"c{i:03d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id string, m int")
    order = [F.col("m").asc(), F.col("id").asc()]
    ours = {r.id: r.t for r in exact_ntile(df, order, tiles, "t").collect()}
    ref = {r.id: r.t for r in df.withColumn("t", F.ntile(tiles).over(Window.orderBy(*order))).collect()}
    assert ours == ref
