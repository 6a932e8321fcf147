"""Remove passages that also stand in an earlier document, byte by byte, with a suffix array.

A passage counts as repeated from `length` bytes on. Sorting every suffix of a corpus
would move `length` times its size, so texts are first thinned out: of every `length`
bytes, the run of GRAM bytes with the smallest hash is looked up in the whole corpus, and
only stretches whose run occurs elsewhere go on. Equal stretches are kept once. Their
suffixes are range-partitioned by sampled splitters on the bytes that lead from that run
on, sorted within each partition by a multikey quicksort on eight bytes at a time, and
compared with their neighbours; suffixes at the edge of a partition are compared across it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrow_text import BASE, BYTE_CODE, powers, scramble, text_bytes, text_slices
from basketry.llm.storage import discard, stored

GRAM = 24
#: One in so many runs cuts a stretch.
CUT_EVERY = 2
#: Entries that a task collects before it deals them out.
DEALT = 2_000_000
#: Suffixes that a task writes out and sorts at a time; those of one anchor stay together.
SORTED = 1_000_000
#: A piece of text and its anchor's distance in it share one number; distances are below this.
ROOM = 1 << 20
#: Bytes that a run's hash, its document's whole key and its place take when packed.
FIELDS = (4, 8, 4)


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least (or greatest) of each `width` neighbours."""
    size = 1
    while 2 * size <= width:
        x = pick(x[:-size], x[size:])
        size *= 2
    return pick(x[: len(x) - (width - size)], x[width - size :]) if width > size else x


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODE[data] * powers(BASE, len(data)), dtype=np.uint64)])
    return scramble((sums[GRAM:] - sums[:-GRAM]) * powers(pow(BASE, -1, 2**64), len(data))[: len(data) - GRAM + 1])


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs that are the smallest of some `length` bytes of one text."""
    width = length - GRAM + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = _gram_hashes(data)
    # Runs that reach into the next text take no part.
    across = (bounds[1:-1, None] - np.arange(1, GRAM)).ravel()
    hashes[across[(across >= 0) & (across < len(hashes))]] = np.uint64(2**64 - 1)
    least = _sliding(hashes, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
    at = np.flatnonzero((_sliding(padded, width, np.maximum) == hashes) & (hashes != np.uint64(2**64 - 1)))
    return at, hashes[at]


def _pack(columns: tuple[np.ndarray, ...]) -> bytes:
    """Columns of numbers as planes of equal bytes of all rows, which compress well."""
    return b"".join(c.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :n].T.tobytes() for c, n in zip(columns, FIELDS, strict=True))


def _unpack(packed: bytes) -> list[np.ndarray]:
    planes, columns = np.frombuffer(packed, np.uint8).reshape(sum(FIELDS), -1), []
    for n, end in zip(FIELDS, np.cumsum(FIELDS), strict=True):
        wide = np.zeros((planes.shape[1], 8), np.uint8)
        wide[:, :n] = planes[end - n : end].T
        columns.append(wide.view("<u8").ravel())
    return columns


def _repeated(gram: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by gram, which of its entries stand in several documents, and the first entry of each gram."""
    order = np.lexsort((doc, gram))
    gram, doc = gram[order], doc[order]
    first = np.append(True, gram[1:] != gram[:-1])
    group = np.cumsum(first) - 1
    several = np.zeros(group[-1] + 1, bool)
    several[group[1:][(doc[1:] != doc[:-1]) & ~first[1:]]] = True
    return order, several[group], first


def shared_runs(docs: DataFrame, length: int) -> DataFrame:
    """(run_key, places): runs of each document that may stand in another one. docs has key and text."""
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def dealt() -> pa.RecordBatch:
            gram, doc, place = (np.concatenate(x) for x in zip(*waiting, strict=True))
            # Runs that several documents here share are settled; one entry stands for them elsewhere,
            # however frequent they are.
            order, several, first = _repeated(gram, doc)
            gram, doc, place = gram[order], doc[order], place[order]
            bucket = (gram >> np.uint64(32)).astype(np.int64) % buckets
            rows = []
            for settled, own in ((False, first | ~several), (True, several)):
                own = np.flatnonzero(own)
                to = bucket[own] if not settled else doc[own].astype(np.int64) % buckets
                own, to = own[np.argsort(to, kind="stable")], np.sort(to)
                ends = np.searchsorted(to, np.arange(buckets + 1))
                rows += [(b, settled, _pack((gram[x], doc[x], place[x]))) for b in range(buckets) if len(x := own[ends[b] : ends[b + 1]])]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.bool_(), pa.binary()), strict=True)], ["bucket", "settled", "packed"])

        for part in text_slices(batches):
            data, bounds = text_bytes(part.column("text"))
            at, gram = anchors(data, bounds, length)
            if not len(at):
                continue
            owner = np.searchsorted(bounds, at, "right") - 1
            waiting.append((gram, part.column("key").to_numpy().view(np.uint64)[owner], (at - bounds[owner]).astype(np.uint64)))
            size += len(at)
            if size >= DEALT:
                yield dealt()
                waiting, size = [], 0
        if waiting:
            yield dealt()

    def meet(bucket: pa.Table) -> pa.Table:
        found = []
        for settled in (False, True):
            rows = [_unpack(x.as_py()) for x, s in zip(bucket["packed"], bucket["settled"].to_pylist(), strict=True) if s == settled]
            if rows:
                gram, doc, place = (np.concatenate(x) for x in zip(*rows, strict=True))
                keep = slice(None)
                if not settled:
                    order, several, _ = _repeated(gram, doc)
                    keep = order[several]
                found.append((doc[keep].astype(np.int64), place[keep].astype(np.int64)))
        doc, place = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"run_key": doc, "place": place})

    return docs.select("key", "text").mapInArrow(deal, "bucket long, settled boolean, packed binary").groupBy("bucket").applyInArrow(
        meet, "run_key long, place long"
    ).groupBy("run_key").agg(F.collect_set("place").alias("places"))


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    """(key, owner, start, stretch): bytes of each document around its shared runs."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for i, (text, places) in enumerate(zip(part.column("text").cast(pa.binary()), part.column("places"), strict=True)):
                text, places = text.as_py(), places.values.to_numpy()
                if len(text) < length:
                    continue
                change = np.zeros(len(text) + 2, np.int64)
                np.add.at(change, np.clip(places - (length - GRAM), 0, len(text) - length), 1)
                np.add.at(change, np.clip(places + 1, 0, len(text) - length + 1), -1)
                marked = np.cumsum(change) > 0
                starts, ends = _runs(marked)
                # Cuts that depend on the text alone make most pieces of near copies equal.
                head = np.frombuffer(text, np.uint8)[places[:, None] + np.arange(8)].copy().view(np.uint64).ravel()
                cuts = places[(scramble(head) % np.uint64(CUT_EVERY) == 0) & marked[places]]
                starts, ends = np.union1d(starts, cuts), np.union1d(ends, np.setdiff1d(cuts, starts))
                rows += [(i, a, text[a : b + length - 1]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            at = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(at), part.column("owner").take(at), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.binary())],
                ["key", "owner", "start", "stretch"],
            )

    kind = docs.schema["owner"].dataType.simpleString()
    return docs.select("key", "owner", "text", "places").mapInArrow(cut, f"key long, owner {kind}, start long, stretch binary")


def multikey_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows of big-endian words, and the group of equal rows each entry is in.

    Rows are sorted by their first word; only rows that are still equal go on to the next.
    """
    order = np.argsort(words[:, 0], kind="stable")
    new = np.append(True, words[order[1:], 0] != words[order[:-1], 0])
    for k in range(1, words.shape[1]):
        group = np.cumsum(new)
        alone = new & np.append(new[1:], True)
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            break
        word = words[order[open_], k]
        inner = np.lexsort((word, group[open_]))
        order[open_] = order[open_][inner]
        word = word[inner]
        new[open_[1:]] |= word[1:] != word[:-1]
    return order, np.cumsum(new) - 1


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for counts[0] numbers, then the same from starts[1] on, and so on."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _earlier_suffixes(stretches: DataFrame, length: int) -> DataFrame:
    """(stretch_id, at, count): `count` neighbouring suffixes from `at` on of which equal ones have smaller owners. Owners are numbers.

    Suffixes that are equal for `length` bytes have their anchor, the first of the runs with
    the smallest hash there, at the same distance. So neighbouring suffixes with one anchor
    travel as one piece of text, to the partition in whose range the anchor's bytes fall.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "stretch"):
            data, bounds = text_bytes(part.column("stretch"))
            starts = _spread(bounds[:-1], np.diff(bounds) - length + 1)
            # The place in the lower half makes the first of equal runs the smallest.
            ranked = _gram_hashes(data) >> np.uint64(32) << np.uint64(32) | np.arange(len(data) - GRAM + 1, dtype=np.uint64)
            anchor = (_sliding(ranked, length - GRAM + 1, np.minimum)[starts] & np.uint64(2**32 - 1)).astype(np.int64)
            new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
            first, sizes = starts[new], np.diff(np.append(new, len(starts))) + length - 1
            own = np.searchsorted(bounds, first, "right") - 1
            offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
            piece = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data[_spread(first, sizes)])])
            place = (first - bounds[own]) * ROOM + anchor[new] - first
            yield pa.RecordBatch.from_arrays(
                [piece, part.column("stretch_id").take(pa.array(own)), pa.array(place), part.column("owner").take(pa.array(own))], ["piece", "stretch_id", "place", "owner"]
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        data, bounds = text_bytes(pa.concat_arrays([b.column("piece").cast(pa.large_binary()) for b in batches]))
        stretch, place, owner = (np.concatenate([b.column(c).to_numpy() for b in batches]) for c in ("stretch_id", "place", "owner"))
        grams = np.lib.stride_tricks.sliding_window_view(data, GRAM)[bounds[:-1] + place % ROOM]
        order, gram = multikey_order(grams.view(">u8").astype(np.uint64))
        counts = np.diff(bounds)[order] - length + 1
        # Suffixes are written out and sorted for some anchors at a time.
        before = (np.cumsum(counts) - counts)[np.searchsorted(gram, gram)] // SORTED
        for rows in np.split(np.arange(len(order)), np.flatnonzero(np.diff(before)) + 1):
            own, n = order[rows], counts[rows]
            text = np.zeros((n.sum(), -(-length // 8) * 8), np.uint8)
            text[:, :length] = np.lib.stride_tricks.sliding_window_view(data, length)[_spread(bounds[own], n)]
            by_text, group = multikey_order(text.view(">u8").astype(np.uint64))
            owners = np.repeat(owner[own], n)[by_text]
            least = np.full(group[-1] + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, group, owners)
            found = least[group] < owners
            # The first and last anchor may go on in the next partition. Only suffixes without an earlier equal here
            # are open then, so a very common passage sends few rows.
            edge = by_text[np.repeat((gram[rows] == 0) | (gram[rows] == gram[-1]), n)[by_text] & ~found]
            # Neighbours in one piece that are found make one row.
            piece = np.repeat(np.arange(len(n)), n)
            marked, new = np.zeros(len(piece), bool), np.append(True, piece[1:] != piece[:-1])
            marked[by_text[found]] = True
            first = np.flatnonzero(marked & (new | ~np.append(False, marked[:-1])))
            last = np.flatnonzero(marked & np.append(new[1:] | ~marked[1:], True))
            at = np.append(first, edge)
            columns = stretch[own][piece[at]], _spread(place[own] // ROOM, n)[at], np.append(last - first + 1, np.ones(len(edge), np.int64)), owner[own][piece[at]]
            suffix = pa.array([None] * len(first) + [text[i, :length].tobytes() for i in edge], pa.binary())
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), suffix], ["stretch_id", "at", "count", "owner", "edge"])

    partitions = int(stretches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leading = F.substring("piece", (F.col("place") % ROOM + 1).cast("int"), F.lit(GRAM))
    found = stored(
        stretches.mapInArrow(pieces, "piece binary, stretch_id long, place long, owner long")
        .repartitionByRange(partitions, leading, "stretch_id")
        .mapInArrow(compare, "stretch_id long, at long, count long, owner long, edge binary")
    )
    edges = found.where("edge is not null").groupBy("edge").agg(F.min("owner").alias("across"))
    # Most suffixes are at no edge; they stay out of the join, where nulls would gather in one task.
    across = found.join(edges, "edge").where("across < owner")
    columns = ["stretch_id", "at", "count"]
    earlier = stored(found.where("edge is null").select(columns).unionByName(across.select(columns)))
    discard(found)
    return earlier


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept (the bytes that stay).

    A byte goes if it lies in `length` bytes that also start in a text with a smaller
    doc_id, judged on the input. doc_id must be an integer; a null counts as the largest.
    Rows with one doc_id do not repeat each other. A null text is empty. `kept` is binary,
    because a repeat may begin or end within a character.
    """
    if length <= GRAM:
        raise ValueError(f"length must be over {GRAM}")
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    keyed = docs.select("doc_id", "text", owner.alias("owner"), F.xxhash64("doc_id", "text").alias("key"))
    # Each step is stored, so that the disk never holds more than one step's shuffles.
    runs = stored(shared_runs(keyed, length))
    stretches = stored(_stretches(keyed.join(runs, F.col("key") == F.col("run_key")), length).select(
        "*", F.octet_length("stretch").alias("n"), F.xxhash64("stretch").alias("stretch_id")
    ))
    discard(runs)
    distinct = stored(stretches.groupBy("stretch_id").agg(F.min("owner").alias("owner"), F.first("stretch").alias("stretch")))
    found = _earlier_suffixes(distinct, length)
    earlier = found.groupBy("stretch_id").agg(F.collect_list(F.struct("at", "count")).alias("runs"))

    # A stretch that an earlier document holds as a whole goes as a whole.
    first = distinct.select("stretch_id", F.col("owner").alias("first"))
    spans = stored(stretches.drop("stretch").join(first, "stretch_id").join(earlier, "stretch_id", "left").select(
        "key", F.when(F.col("owner") > F.col("first"), F.array(F.struct(F.col("start").alias("a"), (F.col("start") + F.col("n")).alias("b")))).otherwise(
            F.transform("runs", lambda x: F.struct((F.col("start") + x["at"]).alias("a"), (F.col("start") + x["at"] + x["count"] - 1 + length).alias("b")))
        ).alias("spans")
    ).where("spans is not null").groupBy(F.col("key").alias("span_key")).agg(F.flatten(F.collect_set("spans")).alias("spans")))
    discard(stretches, distinct, found)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            rows = []
            for text, starts, ends in zip(part.column("text").cast(pa.binary()), part.column("a"), part.column("b"), strict=True):
                text = text.as_py() or b""
                if not starts.is_valid:
                    rows.append((len(text), 0, 0, text))
                    continue
                change = np.zeros(len(text) + 1, np.int64)
                np.add.at(change, starts.values.to_numpy(), 1)
                np.add.at(change, ends.values.to_numpy(), -1)
                gone = np.cumsum(change)[:-1] > 0
                rows.append((len(text), int(gone.sum()), len(_runs(gone)[0]), np.frombuffer(text, np.uint8)[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(spans, F.col("key") == F.col("span_key"), "left").select("doc_id", "text", F.col("spans.a"), F.col("spans.b")).mapInArrow(
        remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
