import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from basketry.llm import language_model as lm
from basketry.llm import toxicity
from basketry.llm.sampling import distinct_texts
from tests.llm.rows import SCHEMA, documents, prose

#: Made-up insults for the test.
RUDE = ["zorbface", "zorbnose", "grumplet", "zorbling"]


def made_up_labels(n=400, seed=1):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        words = prose(rng, rng.randrange(5, 150)).split()
        toxic = rng.random() < 0.3
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(RUDE)
        rows.append((" ".join(words), int(toxic)))
    return rows


def test_toxicity_on_held_out_texts(spark):
    labelled = spark.createDataFrame([*made_up_labels(), (None, 1), ("x", None), ("", 0)], "text string, toxic int")
    tests = made_up_labels(200, seed=2)
    docs = spark.createDataFrame([(i, t, "old") for i, (t, _) in enumerate(tests)], "doc_id long, text string, toxicity string")
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, labelled).collect()}
    right = np.mean([(got[i] >= 0.5) == bool(y) for i, (_, y) in enumerate(tests)])
    assert right >= 0.95
    odd = toxicity.score_toxicity(spark.createDataFrame(documents(6), SCHEMA), labelled)
    assert odd.count() == len(documents(6)) and odd.where("toxicity is null or toxicity not between 0 and 1").count() == 0
    assert {r.toxicity for r in odd.where("text is null or text = ''").collect()} == {0.0}
    assert toxicity.score_toxicity(docs.limit(0), labelled.limit(0)).count() == 0


def test_copies_of_a_toxic_text_leave_room_for_others(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE", (400, 200))
    # A made-up toxic text that comes first in the sample's order.
    made_up = spark.range(1000).select(F.concat(F.lit("copied words "), "id").alias("text"))
    copy = made_up.orderBy(F.xxhash64("text")).first().text
    labelled = spark.createDataFrame(made_up_labels() + [(copy, 1)] * 300, "text string, toxic int")
    tests = made_up_labels(200, seed=2)
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(tests)], "doc_id long, text string")
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, labelled).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(y) for i, (_, y) in enumerate(tests)]) >= 0.95


def test_labelled_texts_are_chosen_by_short_hashes(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE", (3, 2))
    rows = [(i, f"text {i % 20}") for i in range(200)] + [(900, None), (None, "no id"), (901, "x" * 60_000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, hash string")
    labels = spark.createDataFrame([(i, 1.0 if i % 20 < 10 else 0.0, 0) for i in range(0, 200)] + [(900, 1.0, 0), (901, 1.0, 0), (None, 1.0, 0), (3, None, 0), (7, 5.0, 0)], "doc_id long, toxic double, text int")
    got = [tuple(r) for r in toxicity.labelled_texts(docs, labels).collect()]
    assert len(got) == len(set(got)) == 5 and sum(toxic for _, toxic in got) == 2
    assert all(int(text.split()[1]) < 10 if toxic else int(text.split()[1]) >= 10 for text, toxic in got)


def test_gradients_of_the_toxicity_network():
    rng = np.random.default_rng(0)
    p = toxicity.train(["a b c d e f", "zorb c d e g"] * 4, [0, 1] * 4, updates=1)
    p = {k: v.astype(np.float64) for k, v in p.items() if k not in ("word", "run")}
    x, length, y = rng.standard_normal((7, 4, 2)), np.array([7, 3, 1, 5]), np.array([0, 1, 1, 0])

    def loss():
        logit = toxicity._network(x, length, p)[0]
        return float((np.log1p(np.exp(logit)) - y * logit).sum())

    logit, saved = toxicity._network(x, length, p)
    grads = toxicity._gradients(1 / (1 + np.exp(-logit)) - y, saved, p)
    for k, v in p.items():
        at = tuple(rng.integers(0, s) for s in v.shape)
        v[at] += 1e-4
        up = loss()
        v[at] -= 2e-4
        assert math.isclose((up - loss()) / 2e-4, grads[k][at], rel_tol=2e-2, abs_tol=2e-4), k
        v[at] += 1e-4


def test_model_beats_word_counts_and_counts_are_exact(spark):
    rng = random.Random(6)
    # Two made-up languages: the first words of a text tell which one it is in.
    speech = [[f"{lang}{i}" for i in range(30)] for lang in "pq"]
    rows = [(i, " ".join(rng.choices(speech[i % 2], k=rng.randrange(5, 80))), *[None] * 5) for i in range(300)]
    rows += [(1000 + i, *r[1:]) for i, r in enumerate(documents(10))]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = lm.score_documents(docs, docs.where(F.col("doc_id") % 5 != 1)).collect()
    tokens = {r[0]: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")), None] for r in rows}
    counts = Counter(w for i, words in tokens.items() if i % 5 != 1 for w in words)
    total = sum(counts.values())
    assert len(got) == len(rows)
    for r in got:
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held_out = [r for r in got if r.doc_id % 5 == 1 and r.doc_id < 300]
    assert sum(r.score for r in held_out) > 0.9 * sum(r.base_score for r in held_out)
    assert lm.score_documents(docs.limit(0), docs.limit(0)).count() == 0


def test_model_learns_from_documents_beyond_its_start(spark, monkeypatch):
    monkeypatch.setattr(lm, "SAMPLE", 0)
    rng = random.Random(8)
    # Made-up texts in which each word tells the next one.
    rows = [(i, " ".join(f"w{(k + i) % 40}" for k in range(rng.randrange(100, 200)))) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score, base = lm.score_documents(docs, docs.where("doc_id % 5 <> 1")).where("doc_id % 5 = 1").agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.9 * base


def test_samples_count_copies_once(spark):
    # Made-up texts, one of which fills most of the table.
    table = spark.createDataFrame([("copy",)] * 500 + [(f"text {i}",) for i in range(30)] + [(None,)], "text string")
    assert sorted(distinct_texts(table, 100)) == sorted(["copy", *(f"text {i}" for i in range(30))])
    assert len(set(distinct_texts(table, 20))) == 20 and distinct_texts(table.limit(0), 5) == []


def test_probabilities_sum_to_one():
    p = lm.train([np.arange(300) % 90] * 3, np.arange(5000, 0, -1.0), epochs=1)
    places = np.arange(lm.CLASSES * lm.PER_CLASS + 1)
    states = np.repeat(np.random.default_rng(0).standard_normal((1, lm.HIDDEN)).astype(np.float32), len(places), 0)
    assert math.isclose(np.exp(lm.log_likelihood(states, places, p).astype(float)).sum(), 1, rel_tol=1e-4)
