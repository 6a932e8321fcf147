"""Mix sources to target weights by capped water-filling.

Every source gets a share of the corpus in proportion to its weight, but no
source is repeated more than `max_epochs` times. What a capped source cannot use
is shared among the others by weight, until no target is above its cap. Each
document is then taken a whole number of times, and a seeded random part of the
source once more, so that the words taken meet the target exactly.

Null sources form one source; null texts have size 0 and are taken 0 times.
An empty table gives an empty result. Columns named like a result column are
replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents are dealt to this many bins of a seeded hash, to find where a partial epoch ends.
BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Add `weight`: the given weights, dealt in turn to the sources by name, null last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(dealt, (turn % len(weights) + 1).cast("int")))


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add `target` to one row per source (source, source_size, weight).

    Clamping sources one after the other ends where the sources that reach their
    cap first (lowest cap per weight) are full and the rest share one water level,
    so one ordered pass over the sources finds the level.
    """
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level = (F.sum("source_size").over(Window.partitionBy()) - (F.sum("cap").over(order) - F.col("cap"))) / (
        F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    )
    return (
        sources.withColumn("cap", cap)
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("full", F.col("fills_at") <= F.col("level"))
        .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy()))
        .withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.col("level") * F.col("weight")))
        .drop("cap", "fills_at", "level", "full")
    )


def measured(docs: DataFrame) -> DataFrame:
    """Add `size` (words) and `mix_order`, the place in a random order, to documents with doc_id and text."""
    return docs.withColumns({"size": word_count(F.col("text")), "mix_order": F.xxhash64("doc_id", "text")})


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: float = 3, seed: int = 17) -> DataFrame:
    """Add source_size, target, taken (words) and repeats (epochs) to every `measured` document.

    docs needs source, size and mix_order, and is read three times: store it first if that
    is costly. `repeats` is the whole number of times a document is taken; the one document
    at which a partial epoch ends has a fraction. Only sums per source and per hash bin are
    shuffled, so a source that holds most of the rows costs no more than the others.
    """
    docs = docs.drop("source_size", "target", "taken", "repeats")
    order = F.col("place")
    own_bin = F.pmod(order, F.lit(BINS)).cast("int")
    # The documents' own columns stay inside one, so that no name can clash.
    whole = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), "source", "size", F.xxhash64(F.lit(seed), F.col("mix_order")).alias("place")
    )
    narrow = whole.select("source", "size", "place", own_bin.alias("bin"))

    bins = narrow.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    targets = water_fill(cyclic_weights(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights), max_epochs)
    epochs = (
        targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("part", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
        .select(F.col("source").alias("name"), "source_size", "target", "epochs", "part")
    )

    def last(rows: DataFrame, by: str, size: str, start: str) -> DataFrame:
        """Per source, the first row in the order of `by` at which the partial epoch is complete."""
        so_far = F.sum(size).over(Window.partitionBy("name").orderBy(by))
        return rows.withColumn("end", F.col(start) + so_far).where("end >= part").groupBy("name").agg(
            F.min_by(F.struct(by, size, (F.col("end") - F.col(size)).alias("start")), by).alias("last")
        )

    # The bin in which a partial epoch ends, then the place within it.
    named = F.col("source").eqNullSafe(F.col("name"))
    last_bin = last(bins.join(epochs, named).withColumn("zero", F.lit(0)), "bin", "bin_size", "zero")
    within = narrow.join(last_bin.withColumnRenamed("name", "bin_name"), F.col("source").eqNullSafe(F.col("bin_name")) & (F.col("bin") == F.col("last.bin")))
    places = within.groupBy("source", "place").agg(F.sum("size").alias("place_size"), F.first("last.start").alias("start"))
    last_place = last(places.join(epochs, named), "place", "place_size", "start")
    # Stored, so that Spark knows the table's size: few sources are broadcast, and a large source is not gathered.
    ends = stored(
        epochs.join(last_bin.select(F.col("name").alias("b"), F.col("last.bin").alias("last_bin")), F.col("name").eqNullSafe(F.col("b")))
        .join(last_place.select(F.col("name").alias("p"), "last"), F.col("name").eqNullSafe(F.col("p")))
        .select("name", "source_size", "target", "epochs", "part", "last_bin", "last")
    )
    before = (own_bin < F.col("last_bin")) | ((own_bin == F.col("last_bin")) & (order < F.col("last.place")))
    share = F.col("size") * (F.col("part") - F.col("last.start")) / F.col("last.place_size")
    extra = F.when(before, F.col("size")).when(order == F.col("last.place"), F.coalesce(F.round(share), F.lit(0))).otherwise(0)
    return (
        whole.join(ends, named)
        .withColumn("taken", (F.col("epochs") * F.col("size") + extra).cast("long"))
        .withColumn("repeats", F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(F.lit(0.0)))
        .select(*(F.col(f"document.`{c}`") for c in docs.columns), "source_size", "target", "taken", "repeats")
    )
