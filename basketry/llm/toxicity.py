"""Toxicity of documents, by a bidirectional recurrent network with attention pooling.

The network reads words in overlapping windows that cover the whole text. A word comes
with two inputs, both learned from the labelled documents: how strongly the word itself
speaks for a toxic text, and how strongly the most telling run of characters in it does,
so that unseen forms of a known word count too. A document scores as its worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrow_text import LOWER, scramble, span_hashes, text_bytes, text_slices, word_bounds
from basketry.llm.gru import Adam, Params, backward, forward, gru_params, sigmoid
from basketry.llm.sampling import distinct_texts
from basketry.llm.storage import stored

WINDOW, STRIDE, HIDDEN = 64, 48, 8
SLOTS, GRAM = 1 << 18, 5
#: Clean and toxic documents the network learns from, at most, and the longest text among them.
SAMPLE, SAMPLE_BYTES = (4000, 2000), 50_000


def _slots(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Slot of each word; slots of the character runs, first run of each word; words before each text."""
    data, bounds = text_bytes(texts)
    # A space before each text: a run of characters may start at the space before its word.
    data = np.insert(LOWER[data], bounds[:-1], 32)
    bounds = bounds + np.arange(len(bounds))
    starts, ends, first = word_bounds(data, bounds)
    words = (span_hashes(data, starts, ends) >> np.uint64(46)).astype(np.int64)
    runs = np.zeros(len(data), np.uint32)
    for k in range(GRAM):
        runs[: len(data) - k] += data[k:].astype(np.uint32) * np.uint32(2654435761 * (2 * k + 1) ** 3 % 2**32 | 1)
    runs = ((runs ^ (runs >> np.uint32(15))) * np.uint32(2246822519) >> np.uint32(14)).astype(np.int64)
    # Runs that start in [start - 1, end - GRAM]; a short word has its first run only, cut at its end.
    return words, runs, starts - 1, np.maximum(starts, ends - GRAM + 1), first


def _run_values(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.float32)
    edges = np.stack([starts, stops], axis=1).ravel()
    return np.maximum.reduceat(np.append(values, np.float32(-9)), edges)[::2]


def _inputs(texts: pa.Array, word_weight: np.ndarray, run_weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two inputs for each word, and the words before each text."""
    words, runs, starts, stops, first = _slots(texts)
    return np.stack([word_weight[words], _run_values(run_weight[runs], starts, stops)], axis=1), first


def _evidence(in_toxic: np.ndarray, in_clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How much more often, at least, a slot occurs in toxic texts: log ratio less three standard errors."""
    toxic, clean = in_toxic + 0.5, in_clean + 0.5
    ratio = np.log(toxic / (n_toxic + 1)) - np.log(clean / (n_clean + 1))
    return (np.maximum(0, ratio - 3 * np.sqrt(1 / toxic + 1 / clean)) / 2).astype(np.float32)


def _weights(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each slot of words, and of character runs, says about the labels."""
    counts = np.zeros((2, 2, SLOTS), np.int64)
    for text, label in zip(texts, labels, strict=True):
        words, runs, starts, stops, _ = _slots(pa.array([text], pa.string()))
        inside = np.zeros(len(runs) + 1, np.int64)
        np.add.at(inside, starts, 1)
        np.add.at(inside, stops, -1)
        counts[0, label, np.unique(words)] += 1
        counts[1, label, np.unique(runs[np.cumsum(inside)[:-1] > 0])] += 1
    n = np.bincount(labels, minlength=2)
    return tuple(_evidence(c[1], c[0], n[1], n[0]) for c in counts)


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and number of words of each window; a text without words has none."""
    n = np.diff(first)
    count = np.where(n > 0, np.maximum(0, -(-(n - WINDOW) // STRIDE)) + 1, 0)
    text = np.repeat(np.arange(len(n)), count)
    start = first[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    return text, start, np.minimum(WINDOW, first[text + 1] - start)


def _network(x: np.ndarray, length: np.ndarray, p: Params) -> tuple[np.ndarray, tuple]:
    """Logit of each window. x: (time, window, 2), padded after `length`."""
    t, b, _ = x.shape
    zero = np.zeros((b, HIDDEN), np.float32)
    inside = np.arange(t)[:, None] < length
    # Padding comes last for one direction; the other reads each window from its own end.
    turned = np.where(inside, length - 1 - np.arange(t)[:, None], np.arange(t)[:, None])
    xb = np.take_along_axis(x, turned[:, :, None], 0)
    hf, cf = forward(x @ p["fW"] + p["fb"], p["fU"], zero)
    hb, cb = forward(xb @ p["bW"] + p["bb"], p["bU"], zero)
    h = np.concatenate([hf, np.take_along_axis(hb, turned[:, :, None], 0)], axis=2)
    a = np.tanh(h @ p["A"])
    weight = np.where(inside, np.exp(a @ p["v"]), 0)
    weight /= weight.sum(0)
    pooled = (weight[:, :, None] * h).sum(0)
    return pooled @ p["w"] + p["c"][0], (x, xb, turned, cf, cb, h, a, weight, pooled)


def _gradients(d: np.ndarray, saved: tuple, p: Params) -> Params:
    x, xb, turned, cf, cb, h, a, weight, pooled = saved
    g = {"w": pooled.T @ d, "c": d.sum(keepdims=True)}
    dpool = d[:, None] * p["w"]
    score = weight * ((h - pooled) * dpool).sum(2)
    g["v"] = np.einsum("tb,tbk->k", score, a)
    da = score[:, :, None] * p["v"] * (1 - a**2)
    g["A"] = np.einsum("tbi,tbk->ik", h, da)
    dh = weight[:, :, None] * dpool + da @ p["A"].T
    for name, own, xs, cache in (("f", dh[:, :, :HIDDEN], x, cf), ("b", np.take_along_axis(dh[:, :, HIDDEN:], turned[:, :, None], 0), xb, cb)):
        dx, g[f"{name}U"] = backward(own, cache, p[f"{name}U"])
        g[f"{name}W"], g[f"{name}b"] = np.einsum("tbi,tbk->ik", xs, dx), dx.sum((0, 1))
    return {k: v.astype(np.float32) for k, v in g.items()}


def _gather(inputs: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    at = np.arange(length.max(initial=1))[:, None]
    return np.where((at < length)[:, :, None], inputs[np.minimum(start + at, len(inputs) - 1)], 0).astype(np.float32)


def _originals(texts: list[str]) -> list[int]:
    """One text of each group of near copies, which would speak as one witness many times."""
    seen, kept = set(), []
    mixers = np.random.default_rng(5).integers(1, 2**62, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for i, text in enumerate(texts):
        data, bounds = text_bytes(pa.array([text], pa.string()))
        starts, ends, _ = word_bounds(data, bounds)
        if len(starts):
            pairs = span_hashes(data, starts, ends)
            pairs = pairs + np.uint64(3) * np.roll(pairs, 1)
            least = [int(scramble(pairs * m).min()) for m in mixers]
            bands = set(zip(least[::2], least[1::2], strict=True))
            if not bands & seen:
                kept.append(i)
            seen |= bands
    return kept


def train(texts: list[str], labels: list[int], updates: int = 600, seed: int = 0) -> Params:
    """Fit the network in so many small steps, whatever the number of texts.

    The evidence a training text's words carry is taken from the other half of the texts.
    """
    kept = _originals(texts)
    rng, labels, texts = np.random.default_rng(seed), np.asarray(labels, np.int64)[kept], [texts[i] for i in kept]
    half = np.zeros(len(labels), np.int64)
    for label in (0, 1):
        own = rng.permutation(np.flatnonzero(labels == label))
        half[own] = np.arange(len(own)) % 2
    word, run = _weights(texts, labels)
    xs, lengths, ys = [], [], []
    for side in (0, 1):
        told = _weights([t for t, h in zip(texts, half, strict=True) if h != side], labels[half != side])
        own = np.flatnonzero(half == side)
        # Slice by slice, since hashing takes many times the memory of the text.
        batch = pa.RecordBatch.from_arrays([pa.array([texts[i] for i in own], pa.string())], ["text"])
        parts = [_inputs(part.column("text"), *told) for part in text_slices(iter([batch]))]
        if not parts:
            continue
        inputs = np.concatenate([x for x, _ in parts])
        text, start, length = _windows(np.append(0, np.cumsum(np.concatenate([np.diff(first) for _, first in parts]))))
        if not len(text):
            continue
        x = _gather(inputs, start, length)
        # The most telling window stands for its text; of clean texts another one is used as well.
        telling = np.maximum(x[:, :, 0], x[:, :, 1]).max(0)
        order = np.lexsort((telling, text))
        last = np.append(text[order][1:] != text[order][:-1], True)
        other = (labels[own][text[order]] == 0) & (rng.random(len(order)) < 0.1)
        pick = order[last | other]
        full = np.zeros((WINDOW, len(pick), 2), np.float32)
        full[: len(x)] = x[:, pick]
        xs.append(full), lengths.append(length[pick]), ys.append(labels[own][text[pick]])
    p = {"word": word, "run": run}
    k = 2 * HIDDEN
    p |= {"A": 0.3 * rng.standard_normal((k, HIDDEN)), "v": 0.3 * rng.standard_normal(HIDDEN), "w": 0.3 * rng.standard_normal(k), "c": np.zeros(1)}
    for name in "fb":
        p |= gru_params(rng, HIDDEN, name) | {f"{name}W": 0.5 * rng.standard_normal((2, 3 * HIDDEN)), f"{name}b": np.zeros(3 * HIDDEN)}
    p = {name: v.astype(np.float32) for name, v in p.items()}
    if not xs:
        return p
    x, length, y = np.concatenate(xs, axis=1), np.concatenate(lengths), np.concatenate(ys)
    adam = Adam({name: v for name, v in p.items() if name not in ("word", "run")}, 0.01)
    size = min(128, max(8, len(y) // 16))
    per_pass = -(-len(y) // size)
    for done in range(0, updates, per_pass):
        order = rng.permutation(len(y))
        for at in range(0, min(per_pass, updates - done) * size, size):
            own = order[at : at + size]
            logit, saved = _network(x[:, own], length[own], p)
            adam.update(_gradients(((sigmoid(logit) - y[own]) / len(own)).astype(np.float32), saved, p))
    return p


def predict(texts: pa.Array, p: Params) -> np.ndarray:
    """Score of each text from 0 to 1, that of its worst window; 0 for a text without words."""
    inputs, first = _inputs(texts, p["word"], p["run"])
    text, start, length = _windows(first)
    score = np.zeros(len(texts))
    for at in range(0, len(text), 2048):
        own = slice(at, at + 2048)
        logit, _ = _network(_gather(inputs, start[own], length[own]), length[own], p)
        np.maximum.at(score, text[own], sigmoid(logit.astype(np.float64)))
    return score


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) for `score_toxicity`, from documents and labels (doc_id, toxic).

    Labels meet short hashes of the texts. Only the texts then chosen are fetched: per label, the SAMPLE
    different ones with the smallest hashes, of SAMPLE_BYTES at most. Labels other than 0
    and 1 and rows without doc_id or text do not count.
    """
    hashed = F.xxhash64("text")
    short = docs.where(F.octet_length("text") <= SAMPLE_BYTES).select("doc_id", hashed.alias("hash"))
    known = stored(short.join(labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id").select("hash", "toxic").distinct())
    chosen = reduce(DataFrame.unionAll, (known.where(F.col("toxic") == label).orderBy("hash").limit(n) for label, n in enumerate(SAMPLE)))
    texts = docs.select("text", hashed.alias("hash")).join(F.broadcast(chosen), "hash")
    return stored(texts.dropDuplicates(["hash", "toxic"]).select("text", "toxic"))


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add `toxicity` (0 to 1) to every document, learned from labelled rows (text, toxic).

    At most SAMPLE different labelled texts of SAMPLE_BYTES at most, in an order that depends on
    them alone, reach the driver for training; every document is scored as a whole. Null and
    empty texts score 0. A column already named toxicity is replaced.
    """
    known = labelled.where(F.col("toxic").isin(0, 1) & (F.octet_length("text") <= SAMPLE_BYTES)).select("text", F.col("toxic").cast("int").alias("toxic"))
    rows = [(text, label) for label in (0, 1) for text in distinct_texts(known.where(F.col("toxic") == label), SAMPLE[label])]
    model = docs.sparkSession.sparkContext.broadcast(train([text for text, _ in rows], [label for _, label in rows]))
    docs = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.append_column("toxicity", pa.array(predict(part.column("text"), model.value)))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(score, f"{fields}, toxicity double")
