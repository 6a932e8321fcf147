"""Products bought by the same customers, exact for every product and every customer.

Comparing all products of a customer with one another grows with the square of the basket, so
pairs never become rows of a table: each task counts the pairs of all its baskets, and only
its counts are sent. A large basket is dealt to several
tasks, each pairing a part of its products with all. Of the counted pairs, those with popular
products set a floor for each product, and only partners that reach it are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.ranking import with_global_rank
from basketry.session import ensure_checkpointing

#: Popular products whose pairs set the floors.
POPULAR = 64
#: Products of one customer that one task pairs with all others.
BASKET_PART = 256
#: Pairs that a task makes at once, and products (the most popular) whose pairs it counts in a table of 8 bytes each.
PAIRS_AT_ONCE = 1 << 23
TABLE_SIDE = 4096
#: Products whose partners are sent to every task; with more, they are shuffled.
BROADCAST_PRODUCTS = 500_000


def purchases(clean: DataFrame) -> DataFrame:
    """Distinct (customer_id, stock_code) of products; codes that do not start with a digit are services."""
    return clean.where(F.col("stock_code").rlike("^[0-9]")).select("customer_id", "stock_code").distinct()


def _pair_counts(baskets: DataFrame, products: int) -> DataFrame:
    """(pair, n): how many of the ascending arrays `basket` hold two products; a sum may come in several rows.

    A pair is a number with the smaller product in its upper half. Each basket is paired from its places
    `start` to `stop` with all later places. A task keeps one table of fixed size for the pairs of
    the first products and writes it once, at its end.
    """
    at_once, side = PAIRS_AT_ONCE, min(products, TABLE_SIDE)

    def rows(pairs: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(side * side, np.int64)
        for batch in batches:
            basket = batch.column("basket")
            ids, ends = basket.values.to_numpy(), basket.offsets.to_numpy().astype(np.int64)
            start, stop = (ends[:-1] + batch.column(c).to_numpy() for c in ("start", "stop"))
            n = stop - start
            place = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
            later = np.repeat(ends[1:], n) - place - 1
            total = np.concatenate([[0], np.cumsum(later)])
            a = 0
            while a < len(place):
                b = max(a + 1, int(np.searchsorted(total, total[a] + at_once, "right")) - 1)
                first, m = place[a:b], later[a:b]
                second = ids[np.repeat(first + 1 - np.cumsum(m) + m, m) + np.arange(m.sum())]
                first = np.repeat(ids[first], m)
                common = second < side
                inside = (first * side + second)[common]
                if len(inside) > len(table) // 8:
                    table += np.bincount(inside, minlength=len(table))
                else:
                    np.add.at(table, inside, 1)
                if not common.all():
                    yield rows(*np.unique(((first << 32) | second)[~common], return_counts=True))
                a = b
        for row in range(0, side, 64):
            part = table[row * side : (row + 64) * side]
            met = np.flatnonzero(part)
            yield rows(((met // side + row) << 32) | (met % side), part[met])

    return baskets.select("basket", "start", "stop").mapInArrow(count, "pair long, n long")


def product_affinity(bought: DataFrame, top: int = 5) -> DataFrame:
    """(stock_code, rank, partner_code, customers, share): the `top` partners of every product.

    `bought` holds distinct (customer_id, stock_code). Partners are ranked by the customers who bought
    both, ties by code; share is their part of all who bought stock_code.
    """
    ensure_checkpointing(bought.sparkSession)
    bought = bought.checkpoint()
    buyers = bought.groupBy("stock_code").agg(F.count(F.lit(1)).alias("buyers"))
    # Products are numbered from the most popular one.
    products = with_global_rank(buyers, [F.desc("buyers"), F.col("stock_code").asc()], "product").checkpoint()

    # A basket is at most as long as the list of products.
    baskets = bought.where("customer_id is not null").join(products, "stock_code").groupBy("customer_id").agg(
        F.sort_array(F.collect_list("product")).alias("basket")
    )
    parts = baskets.where(F.size("basket") > 1).withColumn("start", F.explode(F.sequence(F.lit(0), F.size("basket") - 1, F.lit(BASKET_PART))))
    tasks = bought.sparkSession.sparkContext.defaultParallelism
    dealt = parts.withColumn("stop", F.least(F.col("start") + BASKET_PART, F.size("basket"))).repartition(tasks, "customer_id", "start")
    # A task has each pair about once, so adding up starts after the shuffle.
    counted = _pair_counts(dealt, products.count()).repartition("pair").groupBy("pair").agg(F.sum("n").alias("customers")).checkpoint()

    first, second = F.shiftright("pair", 32), F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    directions = F.array(*(F.struct(x.alias("product"), y.alias("partner")) for x, y in ((first, second), (second, first))))
    partners = counted.select("customers", F.inline(directions))
    floors = partners.where(F.col("partner") < POPULAR).groupBy("product").agg(
        F.try_element_at(F.sort_array(F.collect_list("customers"), asc=False), F.lit(top)).alias("floor")
    )
    known = products.join(floors, "product", "left").withColumn("floor", F.coalesce("floor", F.lit(1))).checkpoint()
    codes = products.select(F.col("product").alias("partner"), F.col("stock_code").alias("partner_code"))
    near = partners.join(_small(known), "product").where("customers >= floor").join(codes, "partner")
    rank = F.row_number().over(Window.partitionBy("stock_code").orderBy(F.desc("customers"), "partner_code"))
    return near.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top).select(
        "stock_code", "rank", "partner_code", "customers", (F.col("customers") / F.col("buyers")).alias("share")
    )


def _small(products: DataFrame) -> DataFrame:
    """A stored table with a row for each product, marked for broadcast unless there are very many."""
    return F.broadcast(products) if products.count() <= BROADCAST_PRODUCTS else products


def recommend_products(bought: DataFrame, partners: DataFrame, top: int = 5) -> DataFrame:
    """(customer_id, rank, stock_code, score): products a customer has not bought that go with those bought.

    `partners` is the result of `product_affinity`. A candidate's score adds up the shares, to 6 decimals, with which the
    customer's products lead to it. A customer meets a few partners for each product bought, so
    even the largest basket stays small. Purchases are sent once, by customer; all further steps stay in place.
    """
    ensure_checkpointing(bought.sparkSession)
    # Shares in millionths add up exactly as whole numbers.
    millionths = (F.round("share", 6).cast("decimal(20,6)") * 1_000_000).cast("bigint")
    leads = partners.groupBy("stock_code").agg(F.collect_list(F.struct(F.col("partner_code").alias("code"), millionths.alias("part"))).alias("leads")).checkpoint()
    itself = F.array(F.struct(F.col("stock_code").alias("code"), F.lit(None).cast("bigint").alias("part")))
    met = bought.repartition("customer_id").join(_small(leads), "stock_code").select("customer_id", F.inline(F.concat("leads", itself)))
    scores = met.groupBy("customer_id", F.col("code").alias("stock_code")).agg(F.sum("part").alias("score"), F.count_if(F.col("part").isNull()).alias("owned"))
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "stock_code"))
    ranked = scores.where("owned = 0").withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("customer_id", "rank", "stock_code", (F.col("score") / 1_000_000).alias("score"))
