"""Remove lines that repeat an earlier line, exactly or but for one character.

Two lines of one length that differ in one character are equal once that character is
deleted from both; a line with one character more equals the other once it is deleted.
So each line's deletion variants are hashed, lines with equal variants meet, and each
group needs only its earliest line: groups are aggregated, never expanded into pairs.

Variants are made only where they can meet another line's. A line is cut into
`BLOCKS` blocks; lines one edit apart agree outside the block that holds the edit, so a
line whose text outside every block is found nowhere else needs no variants.

In a short line one character often makes another word, so short lines repeat only
exactly. Lines without letters (blank lines, brackets, rulers) always stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrow_text import BASE, BYTE_CODE, powers, scramble, text_bytes, text_slices
from basketry.llm.key_filter import key_filter, may_hold
from basketry.llm.storage import discard, stored

BLOCKS = 3
_bytes = np.arange(256)
IS_LETTER = ((_bytes | 32) >= 97) & ((_bytes | 32) <= 122) | (_bytes >= 128)


class _Lines:
    """The lines of a string column that hold a letter: the text each is from, its number there, bytes, length n and hash key.

    Characters beyond ASCII count as letters.
    """

    def __init__(self, texts: pa.Array):
        data, bounds = text_bytes(texts)
        # One more byte than the text ends it, so that every text has a last line.
        breaks = np.flatnonzero(data == 10)
        breaks = breaks[np.searchsorted(bounds, breaks, "right") - 1 < len(texts)]
        starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([bounds[1:], breaks]), kind="stable")
        owner = np.sort(np.concatenate([np.arange(len(texts)), np.searchsorted(bounds[1:], breaks, "right")]), kind="stable")
        number = np.arange(len(owner)) - np.searchsorted(owner, owner)

        letters = np.flatnonzero(IS_LETTER[data])
        keep = np.searchsorted(letters, ends) > np.searchsorted(letters, starts)
        self.data, self.owner, self.number, self.starts, self.ends = data, owner[keep], number[keep], starts[keep], ends[keep]
        self.chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        self.first = np.searchsorted(self.chars, self.starts)
        self.n = np.searchsorted(self.chars, self.ends) - self.first
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODE[data] * powers(BASE, len(data)), dtype=np.uint64)])
        self.back = powers(pow(BASE, -1, 2**64), len(data) + 1)
        whole = (self.sums[self.ends] - self.sums[self.starts]) * self.back[self.starts]
        self.key = scramble(whole + self.n.astype(np.uint64)).view(np.int64)

    def rests(self, min_length: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Which lines are long enough for near copies, and for each block their hashes outside it."""
        long = np.flatnonzero(self.n >= min_length)
        starts, ends, first, n = self.starts[long], self.ends[long], self.first[long], self.n[long]
        sums, back, ahead, found = self.sums, self.back, powers(BASE, len(self.data) + 1), []
        for longer in (0, 1):
            short = n - longer
            for k in range(BLOCKS):
                p, q = self.chars[first + short * k // BLOCKS], self.chars[first + short * (k + 1) // BLOCKS + longer]
                outside = (sums[p] - sums[starts]) * back[starts] + (sums[ends] - sums[q]) * back[q] * ahead[p - starts]
                found.append(scramble(outside + (short * BLOCKS + k).astype(np.uint64)).view(np.int64))
        return long, found


def _keyed_lines(docs: DataFrame) -> DataFrame:
    """One row for each line: at (doc_id, text_key, line_no), its length n and its hash key."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            lines = _Lines(part.column("text"))
            ids = [part.column(c).take(pa.array(lines.owner)) for c in ("doc_id", "text_key")]
            columns = [*ids, pa.array(lines.number.astype(np.int32)), pa.array(lines.n), pa.array(lines.key)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "line_no", "n", "key"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    lines = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).where("text is not null").mapInArrow(
        keys, f"doc_id {id_type}, text_key long, line_no int, n long, key long"
    )
    return lines.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "line_no").alias("at"), "n", "key")


def _outsides(docs: DataFrame, min_length: int, wanted: Broadcast | None = None) -> DataFrame:
    """(rest, key, block): what lies outside each block of each line; with a filter, only what it lets through."""

    def outsides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            lines = _Lines(part.column("text"))
            long, rests = lines.rests(min_length)
            # A line that a slice repeats is sent once.
            keys, once = np.unique(lines.key[long], return_index=True)
            for block, rest in enumerate(rests):
                rest = rest[once]
                keep = slice(None) if wanted is None else may_hold(wanted.value, rest)
                found = keys[keep]
                yield pa.RecordBatch.from_arrays([pa.array(rest[keep]), pa.array(found), pa.array(np.full(len(found), block, np.int32))], ["rest", "key", "block"])

    return docs.select("text").where("text is not null").mapInArrow(outsides, "rest long, key long, block int")


def _line_texts(docs: DataFrame, wanted: Broadcast) -> DataFrame:
    """(key, line): the text of each line whose key the filter lets through, once for each key."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            lines = _Lines(part.column("text"))
            keys, once = np.unique(lines.key, return_index=True)
            keep = may_hold(wanted.value, keys)
            found = [lines.data[lines.starts[i] : lines.ends[i]].tobytes() for i in once[keep]]
            yield pa.RecordBatch.from_arrays([pa.array(keys[keep]), pa.array(found, pa.binary()).cast(pa.string())], ["key", "line"])

    return docs.select("text").where("text is not null").mapInArrow(texts, "key long, line string").dropDuplicates(["key"])


def _repeats(docs: DataFrame, min_length: int) -> DataFrame:
    """Lines to drop (at), and the earlier line that each repeats (kept)."""
    keyed = stored(_keyed_lines(docs))
    firsts = keyed.groupBy("key").agg(F.min("at").alias("first"), F.first("n").alias("n"))

    # Lines that agree with a different line outside one block. Filters of fixed size keep other lines from being sent.
    shared = stored(_outsides(docs, min_length).groupBy("rest").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a <> b").select("rest"))
    rests = _outsides(docs, min_length, key_filter(shared, F.col("rest")))
    blocks = stored(rests.join(shared, "rest", "left_semi").groupBy("key").agg(F.collect_set("block").alias("blocks")))
    lines = _line_texts(docs, key_filter(blocks, F.col("key")))
    near = stored(firsts.join(blocks, "key").join(lines, "key").select("key", "first", "n", "blocks", "line"))
    discard(shared, blocks)

    # All ways to leave out one character of those blocks; place 0 stands for the whole line.
    longer, k = F.floor(F.col("block") / BLOCKS), F.col("block") % BLOCKS
    lo = F.floor((F.col("n") - longer) * k / BLOCKS) + 1
    hi = F.floor((F.col("n") - longer) * (k + 1) / BLOCKS) + longer
    places = near.withColumn("block", F.explode("blocks")).where(lo <= hi).select("key", "first", "n", "line", F.explode(F.sequence(lo, hi)).alias("cut"))
    one_less = F.concat(
        F.substring(F.col("line"), F.lit(1), (F.col("cut") - 1).cast("int")), F.substring(F.col("line"), (F.col("cut") + 1).cast("int"), F.col("n").cast("int"))
    )
    line = F.struct("first", "key").alias("line")
    deleted = places.select(F.xxhash64(one_less).alias("variant"), "cut", "n", line).distinct()
    whole = near.select(F.xxhash64("line").alias("variant"), F.lit(0).cast("long").alias("cut"), "n", line)
    variants = stored(deleted.unionByName(whole))
    # Most variants are met by no other line. Narrow rows tell which, before whole ones are grouped.
    met_again = stored(variants.groupBy("variant").agg(F.count("*").alias("rows")).where("rows > 1").select("variant"))
    every, variants = variants, stored(variants.join(met_again, "variant", "left_semi"))
    discard(every, met_again)

    # Same length and place: one character replaced. A whole line and a variant: one character added.
    replaced = variants.where("cut > 0").groupBy("variant", "cut", "n").agg(F.min("line").alias("kept"), F.count("*").alias("rows")).where("rows > 1")
    added = variants.groupBy("variant").agg(
        F.min(F.when(F.col("cut") == 0, F.col("line"))).alias("short"), F.min(F.when(F.col("cut") > 0, F.col("line"))).alias("long")
    ).where("short is not null and long is not null")
    pairs = (
        variants.join(replaced, ["variant", "cut", "n"]).select("line", "kept")
        .unionByName(variants.join(added, "variant").select("line", F.when(F.col("cut") > 0, F.col("short")).otherwise(F.col("long")).alias("kept")))
        .where(F.col("kept.first") < F.col("line.first")).distinct()
    )
    texts = near.select(F.col("key").alias("text_key"), F.col("line").alias("text"))
    verified = (
        pairs.join(texts, F.col("line.key") == F.col("text_key")).select("line", "kept", F.col("text").alias("own"))
        .join(texts, F.col("kept.key") == F.col("text_key")).where(F.levenshtein("own", "text", 1) >= 0)
    )
    earlier = stored(verified.groupBy("line.key").agg(F.min("kept.first").alias("near")))
    discard(near, variants)
    kept = firsts.join(earlier, "key", "left").select("key", F.least("first", F.coalesce("near", "first")).alias("kept"))
    return keyed.select("key", "at").join(kept, "key").where(F.col("kept") < F.col("at")).select("at", "kept")


def repeated_lines(docs: DataFrame, min_length: int = 20) -> DataFrame:
    """Lines to drop: doc_id, line_no, and the earlier line they repeat (kept_doc_id, kept_line_no).

    Earlier means a smaller doc_id (null last), then a smaller line number; texts that share
    a doc_id, or have none, are put in the order of a hash. A line is dropped if some earlier
    line is the same or, from `min_length` characters on, one edit away, whether or not that
    line is itself dropped. Rows equal in doc_id and text count as one document. Null texts
    have no lines, and lines without letters never repeat.
    """
    return _repeats(docs, min_length).select(
        F.col("at.doc_id").alias("doc_id"), F.col("at.line_no").alias("line_no"),
        F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no"),
    )


def dedupe_lines(docs: DataFrame, min_length: int = 20) -> DataFrame:
    """The documents without their `repeated_lines`, and `lines_dropped`; a null text stays null.

    Rows equal in doc_id and text lose the same lines. Other columns may have any name but
    `lines_dropped`, which is replaced.
    """
    docs = docs.drop("lines_dropped")
    drops = _repeats(docs, min_length).groupBy("at.doc_id", "at.text_key").agg(F.collect_set("at.line_no").alias("drops"))
    # The documents' own columns stay inside one, so that no name can clash.
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), F.xxhash64("text").alias("own_key"))
    text, same_id = F.col("document.text"), F.col("document.doc_id").eqNullSafe(F.col("doc_id"))
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("drops", i)), "\n")
    return whole.join(drops, (F.col("own_key") == F.col("text_key")) & same_id, "left").select(
        *(F.when(F.col("drops").isNull(), text).otherwise(left).alias(c) if c == "text" else F.col(f"document.`{c}`") for c in docs.columns),
        F.coalesce(F.size("drops"), F.lit(0)).alias("lines_dropped"),
    )
