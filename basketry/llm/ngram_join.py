"""Groups of documents whose sets of word n-grams are similar (Jaccard), without comparing all pairs.

Each document's n-grams are put in one order for the whole corpus, rarest words first.
Two similar sets must share an n-gram among the first few of each, so only those
prefixes are joined. Candidates pass filters on length, on the place of the shared
n-gram and on sketches, which tell in which parts of the hash range a set has an odd
number of n-grams; each pair that is left is verified once, on the whole sets.

Documents with equal sets are one node. In a bucket of documents that share an n-gram,
members are first compared with one pivot of the bucket's largest group, round by round;
only pairs that are still in different groups after that are compared one by one. So a
group of thousands of copies needs thousands of comparisons, not millions, and no link
that would join two groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrow_text import LOWER, scramble, span_hashes, text_bytes, text_slices, word_bounds
from basketry.llm.components import connected_components
from basketry.llm.key_filter import key_filter, may_hold
from basketry.llm.storage import discard, stored

#: Word counts are kept in this many slots; they only decide the order of n-grams.
SLOTS = 1 << 16
#: Numbers of 64 bits in a sketch of fixed size, which filters pairs where they meet.
WORDS = 8
PIVOT_ROUNDS = 2
STEPS = np.random.default_rng(9).integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_sets(texts: pa.Array, n: int, levels: np.ndarray | None = None):
    """Distinct n-gram hashes of each text, ascending, and where each text's set starts (one more: the end).

    Then the slots of all words or, with `levels`, the n-grams in an order for the whole
    corpus: how common their words are, before most of their hash. A text of fewer than n
    words has its whole word sequence as its only n-gram.
    """
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_bounds(data, bounds)
    words = span_hashes(data, starts, ends)
    slots = (words >> np.uint64(48)).astype(np.int64)
    counts = np.diff(first)
    grams = np.minimum(np.maximum(counts - n + 1, 1), counts)
    before = np.concatenate([[0], np.cumsum(grams)])
    at = np.repeat(first[:-1] - before[:-1], grams) + np.arange(before[-1])
    last = np.repeat(first[1:], grams)
    hashes, common = np.repeat(np.minimum(counts, n), grams).astype(np.uint64), np.zeros(len(at), np.uint64)
    for k in range(n):
        inside = at + k < last
        word = np.minimum(at + k, len(words) - 1)
        hashes += np.where(inside, words[word], 0).astype(np.uint64) * STEPS[k]
        if levels is not None:
            common += np.where(inside, levels[slots[word]], 0).astype(np.uint64)
    hashes = scramble(hashes)
    ordered = None if levels is None else (common << np.uint64(48)) | (hashes >> np.uint64(16))
    for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
        hashes[a:b].sort()
        if ordered is not None:
            ordered[a:b].sort()
    hashes, bounds = _distinct(hashes, before)
    return hashes, bounds, slots if ordered is None else _distinct(ordered, before)[0]


def _distinct(ordered: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop repeats within each of the ascending runs that start at `before`."""
    keep = np.ones(len(ordered), bool)
    keep[1:] = ordered[1:] != ordered[:-1]
    keep[before[:-1][np.diff(before) > 0]] = True
    return ordered[keep], np.concatenate([[0], np.cumsum(keep)])[before]


def _node(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set, whatever the order of its n-grams; 0 for the empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(hashes ^ STEPS[0]), dtype=np.uint64)])
    return np.where(np.diff(bounds) > 0, scramble(sums[bounds[1:]] - sums[bounds[:-1]] + np.uint64(1)), 0).astype(np.uint64).view(np.int64)


def _sketch(hashes: np.ndarray) -> np.ndarray:
    """One bit for each part of the hash range: whether the set has an odd number of n-grams there.

    Where two sketches differ, the sets differ by an n-gram at least. There are two parts
    for each n-gram or more, so that long texts are told apart as well as short ones.
    """
    parts = max(64 * WORDS, 1 << (2 * len(hashes)).bit_length())
    counts = np.bincount((hashes & np.uint64(parts - 1)).astype(np.int64), minlength=parts)
    return np.packbits((counts & 1).astype(np.uint8))


def _fold(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch of the same set with fewer parts, in `size` bytes."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


def _row_key() -> Column:
    """Tells a document's row from others; rows that share it are the same in id and text."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def _describe(docs: DataFrame, n: int) -> DataFrame:
    """Per document: doc_id, row_key, node, size of its set and its sketches; and word counts of each task."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, kind = np.zeros(SLOTS, np.int64), None
        names = ["doc_id", "row_key", "node", "size", "words", "sketch", "counts"]
        for part in text_slices(batches):
            hashes, bounds, slots = word_sets(part.column("text"), n)
            counts += np.bincount(slots, minlength=SLOTS)
            sizes = np.diff(bounds)
            sketches = [_sketch(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            words = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate([_fold(x, 8 * WORDS) for x in sketches]).view(np.int64)), WORDS).cast(pa.list_(pa.int64()))
            kind = part.column("doc_id").type
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row_key"), pa.array(_node(hashes, bounds)), pa.array(sizes), words,
                 pa.array([x.tobytes() for x in sketches], pa.binary()), pa.nulls(len(sizes), pa.binary())], names
            )
        if kind is not None:
            packed = pa.array([np.minimum(counts, 2**32 - 1).astype("<u4").tobytes()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.nulls(1, kind), *(pa.nulls(1, t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary())), packed], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", _row_key()).mapInArrow(
        describe, f"doc_id {id_type}, row_key long, node long, size long, words array<long>, sketch binary, counts binary"
    )


def _word_levels(counts: DataFrame) -> np.ndarray:
    """How common the words of each slot are in the whole corpus, on a scale of 0 to 255."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for x in batch.column(0):
                total += np.frombuffer(x.as_py(), total.dtype if len(x.as_py()) == 8 * SLOTS else "<u4").astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    # A fixed number of sums, of fixed size, reaches the driver.
    sums = counts.coalesce(16).mapInArrow(add, "counts binary").collect()
    total = sum((np.frombuffer(r.counts, np.int64) for r in sums), np.zeros(SLOTS, np.int64))
    return np.minimum(255, 8 * np.log2(1 + total)).astype(np.uint8)


def _prefixes(docs: DataFrame, n: int, percent: int, levels: np.ndarray, wanted: Broadcast | None = None) -> DataFrame:
    """(gram, node, size, place) for the first n-grams of each document's set, rarest first; with a filter, only for those it lets through."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes, bounds, ordered = word_sets(part.column("text"), n, levels)
            sizes = np.diff(bounds)
            length = np.where(sizes > 0, sizes + (-percent * sizes) // 100 + 1, 0)
            before = np.cumsum(length) - length
            place = np.arange(length.sum()) - np.repeat(before, length)
            grams = ordered[np.repeat(bounds[:-1], length) + place].view(np.int64)
            columns = [grams, np.repeat(_node(hashes, bounds), length), np.repeat(sizes, length).astype(np.int32), place.astype(np.int32)]
            if wanted is not None:
                keep = may_hold(wanted.value, grams)
                columns = [x[keep] for x in columns]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["gram", "node", "size", "place"])

    return docs.select("text").mapInArrow(prefixes, "gram long, node long, size int, place int")


def _whole_sets(docs: DataFrame, n: int, wanted: Broadcast) -> DataFrame:
    """(node, grams): the whole n-gram sets of the documents whose row key the filter lets through."""

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = (batch.filter(pa.array(may_hold(wanted.value, batch.column("row_key").to_numpy()))) for batch in batches)
        for part in text_slices(asked):
            hashes, bounds, _ = word_sets(part.column("text"), n)
            sets = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(_node(hashes, bounds)), pa.array(sets, pa.binary())], ["node", "grams"])

    return docs.select("text", _row_key()).mapInArrow(whole_sets, "node long, grams binary").dropDuplicates(["node"])


def _plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(a, b, row_a, row_b): the pairs whose sketches do not show too many different n-grams, with a document of each node."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y, both in zip(batch.column("sketch_a"), batch.column("sketch_b"), batch.column("both").to_pylist(), strict=True):
                x, y = (np.frombuffer(z.as_buffer(), np.uint8) for z in (x, y))
                size = min(len(x), len(y))
                apart = int(np.bitwise_count(_fold(x, size) ^ _fold(y, size)).sum())
                keep.append(_near(apart, both, percent))
            yield batch.select(["a", "b", "row_a", "row_b"]).filter(pa.array(keep, pa.bool_()))

    one, two = (nodes.select(F.col("node").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("sketch", "n", "row"))) for x in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", "row_a", "row_b", "sketch_a", "sketch_b", (F.col("n_a") + F.col("n_b")).alias("both")).mapInArrow(
        compare, "a long, b long, row_a long, row_b long"
    )


def _near(apart: Column | int, both: Column | int, percent: int) -> Column | bool:
    """Whether sets of `both` n-grams together can be similar if `apart` of them are in one set only."""
    # At intersection i, both - 2i n-grams differ, and (100 + percent) * i >= percent * both.
    return apart * (100 + percent) <= both * (100 - percent)


def _verified(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose whole sets are similar enough; row_a and row_b name a document of each.

    Only the sets of these pairs are made and sent, from the texts, so that no table of all sets is kept.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("grams_a"), batch.column("grams_b"), strict=True):
                x, y = (np.frombuffer(z.as_buffer(), np.uint64) for z in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs)
    sets = _whole_sets(docs, n, key_filter(pairs.select(F.explode(F.array("row_a", "row_b")).alias("row_key")), F.col("row_key")))
    one = sets.select(F.col("node").alias("a"), F.col("grams").alias("grams_a"))
    two = sets.select(F.col("node").alias("b"), F.col("grams").alias("grams_b"))
    links = stored(pairs.join(one, "a").join(two, "b").select("a", "b", "grams_a", "grams_b").mapInArrow(verify, "a long, b long"))
    discard(pairs)
    return links


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles (size of its set) and component_id.

    Documents link when 100 * intersection >= percent * union; component_id is the
    smallest doc_id that links lead to. Words are lower-cased (A-Z) runs of anything but
    ASCII white space. Texts without words, null ones included, link with nothing. Rows
    may share a doc_id or have none; extra columns are ignored.
    """
    described = stored(_describe(docs, n))
    rows = described.where("counts is null").select("doc_id", "row_key", "node", "size", "words", "sketch")
    levels = _word_levels(described.where("counts is not null").select("counts"))

    grams = _prefixes(docs, n, percent, levels)
    shared = stored(grams.groupBy("gram").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b").select("gram"))
    met = _prefixes(docs, n, percent, levels, key_filter(shared, F.col("gram")))
    entries = stored(met.join(shared, "gram", "left_semi").distinct())
    discard(shared)

    # One document for each set that may have a partner.
    nodes = stored(rows.join(entries.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.first("words").alias("words"), F.first("sketch").alias("sketch"), F.first("size").alias("n"), F.min("row_key").alias("row")
    ))

    def possible(other: str) -> Column:
        """Whether lengths, and the n-grams left after the shared one, allow a similar pair."""
        size, place = F.col(f"{other}size"), F.col(f"{other}place")
        left = F.least(size - place, F.col("size") - F.col("place"))
        return (F.least(size, "size") * 100 >= F.greatest(size, "size") * percent) & (left * (100 + percent) >= percent * (size + F.col("size")))

    links = entries.sparkSession.createDataFrame([], "a long, b long")
    groups = None
    length_class = F.floor(F.log("size") / -np.log(percent / 100)) if percent < 100 else F.col("size")
    for turn in range(PIVOT_ROUNDS):
        members = entries if groups is None else entries.join(groups, "node", "left")
        members = members.withColumn("group", F.col("node") if groups is None else F.coalesce("component", "node")).withColumn("class", length_class)
        largest = members.groupBy("gram", "class", "group").agg(
            F.count("*").alias("rows"), F.min_by(F.struct("node", "size", "place"), F.xxhash64("node", "gram", F.lit(turn))).alias("pivot")
        ).groupBy("gram", "class").agg(F.max_by(F.struct("group", "pivot"), F.struct("rows", F.xxhash64("pivot", F.lit(turn)))).alias("top"))
        partners = members.join(largest, ["gram", "class"]).where("group <> top.group").where(possible("top.pivot.")).groupBy("node").agg(
            F.min_by("top.pivot.node", F.xxhash64("top.pivot.node", "node", F.lit(turn))).alias("pivot")
        )
        pairs = partners.select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
        links = links.unionByName(_verified(_plausible(pairs, nodes, percent), docs, n, percent))
        groups = stored(connected_components(links))

    # What is left: members outside their bucket's largest group, against all of other groups.
    members = entries.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    largest = members.groupBy("gram", "group").agg(F.count("*").alias("rows")).groupBy("gram").agg(
        F.max_by("group", F.struct("rows", "group")).alias("top"), F.count("*").alias("groups")
    ).where("groups > 1")
    words = [f"word{i}" for i in range(WORDS)]
    short = nodes.select("node", *(F.col("words")[i].alias(w) for i, w in enumerate(words)))
    open_ = members.join(largest.select("gram", "top"), "gram").join(short, "node")
    few = open_.where("group <> top").select("gram", F.struct("node", "group", "size", "place", *words).alias("few"))
    apart = sum((F.bit_count(F.col(w).bitwiseXOR(F.col(f"few.{w}"))) for w in words), F.lit(0))
    once = (F.col("group") == F.col("top")) | (F.col("few.node") < F.col("node"))
    crossing = few.join(open_, "gram").where((F.col("group") != F.col("few.group")) & possible("few.") & once & _near(apart, F.col("size") + F.col("few.size"), percent))
    pairs = crossing.select(F.least("node", "few.node").alias("a"), F.greatest("node", "few.node").alias("b")).distinct()
    links = links.unionByName(_verified(_plausible(pairs, nodes, percent), docs, n, percent))
    groups = connected_components(links)

    named = stored(rows.select("doc_id", "node", "size").join(groups, "node", "left"))
    discard(described, entries, nodes)
    names = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("linked_id"))
    equal = named.where("component is null and size > 0").groupBy("node").agg(F.min("doc_id").alias("equal_id"))
    return named.join(names, "component", "left").join(equal, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("linked_id", "equal_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
