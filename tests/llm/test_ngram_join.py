import random
import re
from collections import Counter

import pytest

from basketry.llm import ngram_join
from basketry.llm.ngram_join import similar_groups
from tests.llm.rows import SCHEMA, documents, prose


def made_up_rows():
    """Copies at distances around the threshold, and a large group of near copies, besides the odd rows."""
    rng = random.Random(8)
    rows = documents(15)
    for i in range(12):
        words = prose(rng, 60).split()
        for k in range(8):
            copy = words.copy()
            for _ in range(k % 4):
                copy[rng.randrange(60)] = f"new{rng.random()}"
            rows.append((1000 + 10 * i + k, " ".join(copy), *[None] * 5))
    words = prose(rng, 80).split()
    for i in range(120):
        copy = words.copy()
        copy[rng.randrange(80)] = f"X{i}"
        rows.append((2000 + i, "\t".join(copy), *[None] * 5))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_comparing_every_pair(spark, n, percent):
    rows = made_up_rows()
    sets = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    component = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= percent * len(x | sets[j]) and component[i] != component[j]:
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    least = {}
    for c, (doc_id, *_) in zip(component, rows, strict=True):
        if doc_id is not None:
            least[c] = min(doc_id, least.get(c, doc_id))
    want = Counter((r[0], len(s), least.get(c)) for r, s, c in zip(rows, sets, component, strict=True))
    got = similar_groups(spark.createDataFrame(rows, SCHEMA).repartition(4), n, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_texts_that_share_a_passage_are_not_compared_whole(spark, monkeypatch):
    rng = random.Random(4)
    # Made-up texts of random words, each with the same rare words at its end.
    rare = " ".join(f"rare{i}" for i in range(12))
    rows = [(i, " ".join(f"w{rng.randrange(300)}" for _ in range(2000)) + " " + rare) for i in range(12)]
    verified, compared = ngram_join._verified, []
    monkeypatch.setattr(ngram_join, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    got = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(compared) == 0
    assert all(r.doc_id == r.component_id for r in got)
