from collections import Counter

import numpy as np

from basketry.llm.components import connected_components
from basketry.llm.graph_search import nearest
from basketry.llm.vector_dedup import near_duplicates

ODD = [(None, 1), ([0.0] * 8, 1), ([float("nan")] * 8, 1), ([1.0, None, *[0.0] * 6], 1), ([float("inf")] + [1.0] * 7, 2)]
SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def made_up_vectors(n=700):
    """Random vectors, groups of close ones, a group larger than the window, copies, and odd rows."""
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((n, 8))
    rows[200:300] = rows[0] + 0.04 * rng.standard_normal((100, 8))
    rows[300:340] = rows[range(40)] * 2 + 0.1 * rng.standard_normal((40, 8))
    rows[340:420] = rows[1]
    rows = rows.astype(np.float32)
    out = [(int(i), r.tolist(), None if i % 50 == 49 else int(i % 2 if i < 200 else 0), "x") for i, r in zip(rng.permutation(n), rows, strict=True)]
    return [*out, *((n + i, v, l, None) for i, (v, l) in enumerate(ODD)), out[0]]


def arrays(rows):
    good = [(i, r, l) for i, r, l, _ in rows if r and None not in r and np.isfinite(r).all() and np.any(r)]
    return np.array([x[0] for x in good]), np.array([x[1] for x in good], np.float32).astype(float), [x[2] for x in good]


def test_components(spark):
    rng = np.random.default_rng(0)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 400, (230, 2))] + [(i, i + 1) for i in range(1000, 1200)] + [(5, 5)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {x: root(x) for x in parent}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_comparing_every_pair(spark):
    rows = made_up_vectors()
    ids, vectors, labels = arrays(rows)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    close = (unit @ unit.T >= 0.98) & same
    component = ids.copy()
    for _ in range(50):
        component = np.where(close, component[None], 10**9).min(1).clip(max=component)
    want = Counter((int(i), max(0, int(c.sum()) - 1), int(m)) for i, c, m in zip(ids, close, component, strict=True))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    good = set(ids.tolist())
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in got if r.vec_id in good) == want
    assert all((r.n_links, r.component_id, r.kept) == (0, r.vec_id, True) for r in got if r.vec_id not in good)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_graph_search_finds_what_brute_force_finds(spark):
    rows = made_up_vectors(3000)
    ids, vectors, _ = arrays(rows[:-1])
    table = spark.createDataFrame(rows, SCHEMA)
    got = nearest(table, table.where("vec_id % 20 = 0")).collect()
    by = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        by.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = total = 0
    for i in np.flatnonzero(ids % 20 == 0):
        d = np.sqrt(((vectors - vectors[i]) ** 2).sum(1))
        order = [j for j in np.lexsort((ids, d)) if j != i][:10]
        found = by.pop(int(ids[i]))
        assert len(found) == 10 and found == sorted(found, key=lambda x: (x[1], x[0]))
        hits += len({int(ids[j]) for j in order} & {x[0] for x in found})
        total += 10
    assert not by and hits / total >= 0.95


def test_graph_search_on_few_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 2.0]), (3, None)], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest(few, few.where("vec_id = 0")).orderBy("rank").collect()] == [(0, 1, 1), (0, 2, 2)]
    assert nearest(few.limit(0), few.limit(0)).count() == 0
