"""Exact global ranks and n-tiles without moving every row to one task.

`F.ntile(k).over(Window.orderBy(...))` is the definition, but Spark runs a
window without PARTITION BY in a single task. The operator here gives the same
answer distributed:

1. range-partition on the sort key (the unique tie-break spreads heavy ties
   over partitions) and sort inside each partition;
2. record each row's partition and position, then checkpoint to the shared
   checkpoint folder, because range bounds are sampled and the next steps must
   see exactly this layout even if an executor is lost;
3. count rows per partition (and group): at most partitions + groups
   numbers, collected like `RDD.zipWithIndex` does, whose running totals give
   every partition's offset; they are broadcast back with that size bound;
4. global rank = offset + position in partition, and the tile follows from
   the rank and the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from basketry.session import ensure_checkpointing

_POS_BITS = 33  # monotonically_increasing_id keeps the in-partition position in its low 33 bits


def with_global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank0",
    within: Sequence[str] = (),
    size_col: str | None = None,
) -> DataFrame:
    """Add a zero-based rank in `order` (within each `within` group).

    `order` must be a total order (end it with a unique key). Optionally adds
    the group's row count as `size_col`.
    """
    spark = df.sparkSession
    ensure_checkpointing(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc() for c in within] + list(order)
    laid = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__rank_part", F.spark_partition_id())
        .withColumn("__rank_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
        .checkpoint(eager=True)
    )
    group = list(within)
    # Rows per (partition, group): at most partitions + groups of them, so they
    # are collected like zipWithIndex does and turned into offsets here.
    stats = (
        laid.groupBy("__rank_part", *group)
        .agg(F.count(F.lit(1)).alias("cnt"), F.min("__rank_pos").alias("first"))
        .collect()
    )
    stats.sort(key=lambda r: (tuple(_sortable(r[g]) for g in group), r["__rank_part"]))
    sizes: dict[tuple, int] = {}
    for r in stats:
        key = tuple(r[g] for g in group)
        sizes[key] = sizes.get(key, 0) + r["cnt"]
    rows, seen = [], {}
    for r in stats:
        key = tuple(r[g] for g in group)
        before = seen.get(key, 0)
        rows.append((r["__rank_part"], *key, before - r["first"], sizes[key]))
        seen[key] = before + r["cnt"]
    schema = laid.select(F.col("__rank_part").cast("int"), *group).schema
    offsets = spark.createDataFrame(
        rows,
        schema.add("__rank_shift", LongType()).add("__rank_size", LongType()),
    )
    ranked = laid.join(F.broadcast(offsets), ["__rank_part", *group]).withColumn(
        rank_col, (F.col("__rank_pos") + F.col("__rank_shift")).cast("bigint")
    )
    if size_col:
        ranked = ranked.withColumn(size_col, F.col("__rank_size"))
    return ranked.drop("__rank_part", "__rank_pos", "__rank_shift", "__rank_size")


def _sortable(value):
    """Sort key that places NULL group values first without comparing None to values."""
    return (value is not None, value)


def _idiv(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative longs."""
    return F.call_function("div", a.cast("bigint"), b.cast("bigint"))


def ntile_from_rank(rank0: Column, size: Column, tiles: int) -> Column:
    """SQL NTILE from a zero-based rank: the first size mod tiles tiles get one extra row."""
    q = _idiv(size, F.lit(tiles))
    r = size - q * tiles
    big = r * (q + 1)
    head = _idiv(rank0, q + 1) + 1
    # Only rows past the first r tiles reach this branch, and then q >= 1.
    tail = r + _idiv(rank0 - big, F.greatest(q, F.lit(1))) + 1
    return F.when(rank0 < big, head).otherwise(tail).cast("bigint")


def exact_ntile(
    df: DataFrame,
    order: Sequence[Column],
    tiles: int,
    name: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add column `name` = NTILE(tiles) over `order` (within groups), computed distributed."""
    ranked = with_global_rank(df, order, "__rank0", within, size_col="__rank_n")
    return ranked.withColumn(name, ntile_from_rank(F.col("__rank0"), F.col("__rank_n"), tiles)).drop(
        "__rank0", "__rank_n"
    )
