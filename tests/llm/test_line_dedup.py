import random
import re

from basketry.llm.line_dedup import dedupe_lines, repeated_lines
from tests.llm.rows import SCHEMA, documents, prose


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else a[i:] == b[i + 1 :]


def made_up_rows():
    """Lines with one character replaced, added or removed at random places, besides the odd rows."""
    rng = random.Random(5)
    rows = documents(12)
    for i in range(100, 130):
        line = list(prose(rng, 6))
        near = line.copy()
        at = rng.randrange(len(line) + 1)
        near[at : at + rng.randrange(2)] = rng.choice(["", "é", "z"])
        rows += [(i, "".join(line), None, None, None, None, None), (i + 100, "head\n" + "".join(near), None, None, None, None, None)]
    return rows


def test_equals_comparing_every_pair(spark):
    rows = made_up_rows()
    lines = {((r[0] is None, r[0] or 0, i), x) for r in rows for i, x in enumerate((r[1] or "").split("\n")) if re.search("[A-Za-z\x80-\uffff]", x)}
    repeats = lambda x, y: x == y or (len(x) >= 20 and len(y) >= 20 and one_edit(x, y))
    want = {(a[1] if not a[0] else None, a[2]) for a, x in lines if any(b < a and repeats(x, y) for b, y in lines)}
    got = {(r.doc_id, r.line_no) for r in repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert got == want and len(want) > 30


def test_texts_lose_only_repeated_lines(spark):
    rows = [(1, "a line that is long enough\n}\nanother line, also long enough"), (2, "}\na line that is long enouGh\nnew words of the second text"), (3, None), (4, "")]
    got = dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in got] == [rows[0][1], "}\nnew words of the second text", None, ""]
    assert [r.lines_dropped for r in got] == [0, 1, 0, 0]


def test_short_lines_repeat_exactly_and_lines_without_letters_stay(spark):
    ruler = "-" * 30
    rows = [(1, f"Home\n\n{ruler}\n42"), (2, f"Home\n\n{ruler}\n42\nHose"), (3, "Home")]
    got = dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in got] == [rows[0][1], f"\n{ruler}\n42\nHose", ""]


def test_rows_without_id_or_with_one_id_keep_their_own_lines(spark):
    rows = [(None, "first text alone\nshared"), (None, "second text\nshared"), (7, "third\nfourth"), (7, "fifth\nthird"), (7, "fifth\nthird")]
    got = dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    lines = [x for text in {(r.doc_id, r.text) for r in got} for x in text[1].split("\n")]
    assert len(got) == 5 and sorted(lines) == ["fifth", "first text alone", "fourth", "second text", "shared", "third"]


def test_columns_named_like_internal_ones(spark):
    rows = [(1, "Home", 1, 2, 3, 4), (2, "Home", 5, 6, 7, 8)]
    got = dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string, drops int, text_key int, own_key int, document int"))
    assert sorted(map(tuple, got.collect())) == [(*rows[0], 0), (2, "", *rows[1][2:], 1)]


def test_empty_table(spark):
    assert repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
