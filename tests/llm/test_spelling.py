import random
from collections import Counter

import pytest

from basketry.llm import spelling


def near(a, b):
    """Whether one letter inserted, deleted or replaced turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(occurrences, min_letters, min_count, ratio):
    n = {w: c for w, c in Counter(occurrences).items() if w is not None and len(w) >= min_letters and c >= min_count}
    form, rows = {}, {}
    for w in n:
        others = sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v))
        form[w] = others[0] if others and n[others[0]] >= ratio * n[w] else None
        rows[w] = len(others)
    out = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n[w], rows[w], n.get(form[w])))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_equal_comparing_all_pairs(spark, seed):
    rng = random.Random(seed)
    # Few letters, so that runs of equal letters, ties and long chains are frequent.
    made = {"".join(rng.choice("aabé") for _ in range(rng.randrange(1, 7))) for _ in range(150)}
    occurrences = [w for w in made for _ in range(5 ** rng.randrange(0, 5) // 3 + 1)] + [None] * 5 + [""] * 4
    rng.shuffle(occurrences)
    rows = spark.createDataFrame([(w, "clash") for w in occurrences], "word string, n string")
    got = [tuple(r) for r in spelling.group_variants(rows, min_letters=2, min_count=2, ratio=3).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(occurrences, 2, 2, 3)
    assert any(root not in (word, form) for word, form, root, *_ in got)


def test_words_are_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "It's ÉCOLE-Straße, 3x7 ÷ Zoë_Ünal", 0), (2, None, 0), (2, "", 0), (None, "ab", 0)], "doc_id long, text string, word int")
    got = [tuple(r) for r in spelling.words(docs).collect()]
    # The range of letters also holds the signs for multiplying and dividing.
    assert got == [(1, w) for w in ("it", "s", "École", "straße", "x", "÷", "zoë", "Ünal")] + [(None, "ab")]


def test_empty_table(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0
