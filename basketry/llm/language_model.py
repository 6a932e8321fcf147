"""Log-likelihood of whole documents under a small recurrent language model.

Word counts over all training documents give a unigram base. A gated recurrent network
then predicts each word from the words before it: first the word's class, then the word
within its class. The most frequent words have classes of equal size; all other words,
unseen ones included, form one more class, in which they keep their unigram shares. The
network's state runs through a document from its first word to its end.

The network starts from a few documents on the driver. Then every task goes on from there
with its own documents, and the tasks' networks are averaged, until all documents were read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrow_text import LOWER, span_hashes, text_bytes, text_slices, word_bounds
from basketry.llm.gru import Adam, Params, backward, forward, gru_params, step
from basketry.llm.sampling import distinct_texts
from basketry.llm.storage import stored

HIDDEN, CLASSES, PER_CLASS = 24, 48, 48
#: Words whose counts every task holds (16 bytes each); the counts of all others are joined.
FREQUENT = 1 << 18
#: Documents that give the network its start, and the longest text among them. It then learns from all.
SAMPLE, SAMPLE_BYTES = 1500, 30_000
#: Parts of the documents, after each of which the tasks' networks are averaged; the first part's learning rate.
ROUNDS, RATE = 4, 0.01
#: Words that a task learns from at a time, and parameters that are averaged at a time.
LEARNT, SLICE = 1_000_000, 4096
#: Steps between two updates in training, and two softmaxes in scoring. The state is carried over.
SPAN = 24
#: The key of the end of a document, which counts as a word.
END = 0


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, each text followed by END, and where each text starts (one more: the end)."""
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, ends, first = word_bounds(data, bounds)
    keys = span_hashes(data, starts, ends).view(np.int64)
    return np.insert(keys, first[1:], END), first + np.arange(len(first))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts. Each task adds up its words before they are shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, size = [], [], 0

        def merged() -> pa.RecordBatch:
            every, where = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.bincount(where, np.concatenate(counts)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(every), pa.array(total)], ["word", "n"])

        for part in text_slices(batches, n_bytes=2 << 20):
            own, n = np.unique(_tokens(part.column("text"))[0], return_counts=True)
            keys.append(own), counts.append(n)
            size += len(own)
            if size > 3_000_000:
                yield merged()
                keys, counts, size = [], [], 0
        if keys:
            yield merged()

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Counts of the frequent words, and the places of the most frequent ones in the model."""

    def __init__(self, top: pd.DataFrame, n_tokens: int, n_words: int) -> None:
        top = top.sort_values(["n", "word"], ascending=[False, True])
        place = np.minimum(np.arange(len(top)), CLASSES * PER_CLASS)
        order = np.argsort(top["word"].to_numpy())
        self.words, self.places = top["word"].to_numpy()[order], place[order].astype(np.int32)
        self.logs = np.log10(top["n"].to_numpy()[order] + 0.5)
        in_model = top["n"].to_numpy()[: CLASSES * PER_CLASS]
        self.log_all = np.log10(n_tokens + 0.5 * (n_words + 1))
        self.log_rest = np.log10(n_tokens - in_model.sum() + 0.5 * (n_words - len(in_model) + 1))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word is frequent, its place in the model, and log10(count + 0.5) or 0."""
        if not len(self.words):
            return np.zeros(len(keys), bool), np.full(len(keys), CLASSES * PER_CLASS), np.zeros(len(keys))
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        known = self.words[at] == keys
        return known, np.where(known, self.places[at], CLASSES * PER_CLASS), np.where(known, self.logs[at], 0)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(1, keepdims=True)
    return x - np.log(np.exp(x).sum(1, keepdims=True))


def _by_class(places: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Rows of each class but the last, which has no words of its own."""
    classes = places // PER_CLASS
    order = np.argsort(classes, kind="stable")
    ends = np.searchsorted(classes[order], np.arange(CLASSES + 1))
    for c in range(CLASSES):
        if ends[c] < ends[c + 1]:
            yield c, order[ends[c] : ends[c + 1]]


def log_likelihood(states: np.ndarray, places: np.ndarray, p: Params) -> np.ndarray:
    """Natural log-probability of each next word (for the last class: of the class)."""
    found = _log_softmax(states @ p["C"] + p["c"])[np.arange(len(places)), places // PER_CLASS]
    for c, rows in _by_class(places):
        inner = _log_softmax(states[rows] @ p["W"][c] + p["w"][c])
        found[rows] += inner[np.arange(len(rows)), places[rows] % PER_CLASS]
    return found


def train(documents: list[np.ndarray], counts: np.ndarray, epochs: int = 3, seed: int = 0) -> Params:
    """Fit the network to documents given as places. counts: how often each place occurs in all documents."""
    rng = np.random.default_rng(seed)
    n_places = CLASSES * PER_CLASS + 1
    log_counts = np.log(np.append(np.resize(np.append(counts, np.zeros(n_places)), n_places - 1), max(1.0, counts[n_places - 1 :].sum())) + 0.5)
    inner = log_counts[:-1].reshape(CLASSES, PER_CLASS)
    p = {
        "E": 0.3 * rng.standard_normal((n_places, 3 * HIDDEN)), "C": 0.1 * rng.standard_normal((HIDDEN, CLASSES + 1)),
        "W": 0.1 * rng.standard_normal((CLASSES, HIDDEN, PER_CLASS)), "w": inner - inner.mean(1, keepdims=True),
        "c": np.append(np.log(np.exp(inner).sum(1)), log_counts[-1]),
    }
    p["c"] -= p["c"].max()
    p = {k: v.astype(np.float32) for k, v in (p | gru_params(rng, HIDDEN)).items()}
    if not documents:
        return p
    adam = Adam(p, 0.01)
    for epoch in range(epochs):
        adam.rate = 0.01 / (1 + 2 * epoch)
        learn(np.concatenate([documents[i] for i in rng.permutation(len(documents))]), adam, 64)
    return p


def learn(stream: np.ndarray, adam: Adam, width: int) -> None:
    """Read documents that follow each other once, in at most `width` parallel streams, and update the network."""
    p = adam.params
    width = max(1, min(width, len(stream) // (4 * SPAN)))
    # The last stream is filled up from the start of the first.
    stream = np.resize(stream, -(-len(stream) // width) * width).reshape(width, -1).T
    h = np.zeros((width, HIDDEN), np.float32)
    for start in range(0, len(stream) - 1, SPAN):
        given, asked = stream[start : start + SPAN], stream[start + 1 : start + SPAN + 1]
        given = given[: len(asked)]
        states, cache = forward(p["E"][given], p["U"], h)
        flat, places = states.reshape(-1, HIDDEN), asked.ravel()
        g = {k: np.zeros_like(v) for k, v in p.items()}
        d = np.exp(_log_softmax(flat @ p["C"] + p["c"]))
        d[np.arange(len(places)), places // PER_CLASS] -= 1
        g["C"], g["c"], back = flat.T @ d, d.sum(0), d @ p["C"].T
        for c, rows in _by_class(places):
            d = np.exp(_log_softmax(flat[rows] @ p["W"][c] + p["w"][c]))
            d[np.arange(len(rows)), places[rows] % PER_CLASS] -= 1
            g["W"][c], g["w"][c] = flat[rows].T @ d, d.sum(0)
            back[rows] += d @ p["W"][c].T
        dx, g["U"] = backward(back.reshape(states.shape), cache, p["U"])
        order = np.argsort(given, axis=None, kind="stable")
        first = np.flatnonzero(np.diff(given.ravel()[order], prepend=-1))
        g["E"][given.ravel()[order[first]]] = np.add.reduceat(dx.reshape(-1, 3 * HIDDEN)[order], first)
        adam.update({k: v / len(places) for k, v in g.items()})
        h = states[-1]


def train_on_all(training: DataFrame, vocabulary: Vocabulary, p: Params) -> Params:
    """Go on training with every document, in the tasks that read them.

    Each round takes its share of every task's documents; the networks that come out are
    averaged by the words they have read. Tasks add them up slice by slice, so the driver
    receives one network a round, however many tasks there are.
    """
    sc = training.sparkSession.sparkContext
    texts = training.select("text", F.monotonically_increasing_id().alias("row"))
    words, kind = sc.broadcast(vocabulary), "slice long, words long, sums binary"

    def rows(found: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
        columns = pa.array([*found], pa.int64()), pa.array([n for n, _ in found.values()], pa.int64()), pa.array([x.tobytes() for _, x in found.values()], pa.binary())
        return pa.RecordBatch.from_arrays([*columns], ["slice", "words", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {}
        for batch in batches:
            for k, n, sums in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                before = found.get(k, (0, 0))
                found[k] = before[0] + n, before[1] + np.frombuffer(sums)
        yield rows(found)

    for turn in range(ROUNDS):
        start = sc.broadcast(p)

        def fit(batches: Iterator[pa.RecordBatch], start=start, rate=RATE / (1 + turn)) -> Iterator[pa.RecordBatch]:
            adam = Adam({k: v.copy() for k, v in start.value.items()}, rate)
            waiting, size, total = [], 0, 0
            for part in text_slices(batches):
                waiting.append(words.value.find(_tokens(part.column("text"))[0])[1].astype(np.int32))
                size += len(waiting[-1])
                total += len(waiting[-1])
                if size >= LEARNT:
                    learn(np.concatenate(waiting), adam, 256)
                    waiting, size = [], 0
            if waiting:
                learn(np.concatenate(waiting), adam, 256)
            sums = np.concatenate([v.ravel() for v in adam.params.values()]).astype(np.float64) * total
            yield rows({k: (total, sums[k : k + SLICE]) for k in range(0, len(sums), SLICE) if total})

        own = texts.where(F.col("row") % ROUNDS == turn).select("text").mapInArrow(fit, kind)
        means = [np.frombuffer(r["sums"]) / r["words"] for r in sorted(own.repartition("slice").mapInArrow(add, kind).collect(), key=lambda r: r["slice"])]
        if means:
            flat = np.split(np.concatenate(means).astype(np.float32), np.cumsum([v.size for v in p.values()])[:-1])
            p = {k: x.reshape(v.shape) for (k, v), x in zip(p.items(), flat, strict=True)}
    return p


def document_scores(places: np.ndarray, bounds: np.ndarray, p: Params) -> np.ndarray:
    """Natural log-probability of each document, with the state carried from its start to its end."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    first, ordered, score = bounds[:-1][order], lengths[order], np.zeros(len(lengths))
    h, last = np.zeros((len(order), HIDDEN), np.float32), np.full(len(order), p["end"][0])
    for start in range(0, int(ordered.max(initial=0)), SPAN):
        states, asked, rows = [], [], []
        for t in range(start, min(start + SPAN, int(ordered[0]))):
            # The documents that are longer than t come first.
            n = int(np.searchsorted(-ordered, -t, "left"))
            h = step(p["E"][last[:n]], h[:n], p["U"])[0]
            last = places[first[:n] + t]
            states.append(h), asked.append(last), rows.append(np.arange(n))
        rows = np.concatenate(rows)
        score += np.bincount(rows, log_likelihood(np.concatenate(states), np.concatenate(asked), p), len(score))
    out = np.empty_like(score)
    out[order] = score
    return out


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Add n_tokens, n_known, train_tokens, base_score and score (log10) to every document.

    Both tables have a text; the model learns from all of `training`. Words are lower-cased (A-Z)
    runs of anything but ASCII white space, and each document ends with one more token, so
    null and empty texts have one. Columns named like the new ones are replaced.
    """
    counts = stored(count_words(training))
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    vocabulary = Vocabulary(top, n_tokens, n_words)
    sample = distinct_texts(training.where(F.octet_length("text") <= SAMPLE_BYTES), SAMPLE)
    model = train([vocabulary.find(_tokens(pa.array([text], pa.string()))[0])[1] for text in sample], np.sort(top["n"].to_numpy())[::-1].astype(float))
    model = train_on_all(training, vocabulary, model)
    model["end"] = vocabulary.find(np.array([END]))[1]
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.drop(*new)
    kept = [c for c in docs.columns if c != "text"]
    # The documents' other columns travel inside one, by number, so that no name can clash.
    document = F.struct(F.lit(True).alias("is_document"), *(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)))
    docs = docs.select(document.alias("document"), "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, p = shared.value
        waiting, size = [], 0

        def scored() -> Iterator[pa.RecordBatch]:
            places = np.concatenate([x[1] for x in waiting])
            lengths = np.concatenate([np.diff(x[2]) for x in waiting])
            logs = document_scores(places, np.concatenate([[0], np.cumsum(lengths)]), p) / np.log(10)
            at = 0
            for part, _, bounds, columns in waiting:
                columns["model"] = pa.array(logs[at : at + part.num_rows])
                at += part.num_rows
                yield pa.RecordBatch.from_arrays([part.column("document"), *columns.values()], ["document", *columns])

        for part in text_slices(batches):
            keys, bounds = _tokens(part.column("text"))
            known, places, logs = words.find(keys)
            total = lambda x, starts=bounds[:-1]: pa.array(np.add.reduceat(x.astype(np.float64), starts))
            before = np.concatenate([[0], np.cumsum(~known)])[bounds].astype(np.int32)
            waiting.append((part, places, bounds, {
                "n_tokens": pa.array(np.diff(bounds)), "known": total(known), "logs": total(logs),
                "outside": total(places == CLASSES * PER_CLASS), "outside_logs": total(np.where(places == CLASSES * PER_CLASS, logs, 0)),
                "others": pa.ListArray.from_arrays(pa.array(before), pa.array(keys[~known])),
            }))
            size += len(keys)
            if size > 4_000_000:
                yield from scored()
                waiting, size = [], 0
        if waiting:
            yield from scored()

    added = "n_tokens long, known double, logs double, outside double, outside_logs double, others array<long>, model double"
    parts = stored(docs.mapInArrow(score, f"document {docs.schema['document'].dataType.simpleString()}, {added}").withColumn("row", F.monotonically_increasing_id()))
    # Words that are not frequent get their counts by a join; unseen ones have none.
    others = parts.select("row", F.explode("others").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs"), F.count("n").alias("more_known")
    )
    more = F.coalesce("more_logs", F.lit(0.0))
    return parts.join(others, "row", "left").select(
        *(F.col(f"document.c{i}").alias(c) for i, c in enumerate(kept)), "n_tokens", (F.col("known").cast("long") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * float(vocabulary.log_all)).alias("base_score"),
        (F.col("model") + F.col("outside_logs") + more - F.col("outside") * float(vocabulary.log_rest)).alias("score"),
    )
