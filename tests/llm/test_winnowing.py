import pytest
from pyspark.sql import functions as F

from basketry.llm import winnowing
from tests.llm.rows import SCHEMA, documents


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def gram_hashes(spark, texts, k):
    """The 32-bit hash of every k-gram of the texts."""
    grams = {t[i : i + k] for t in texts for i in range(max(len(t) - k, 0) + 1)}
    rows = spark.createDataFrame([(bytearray(g),) for g in grams], "gram binary")
    return {bytes(r.gram): r.h for r in rows.select("gram", F.shiftrightunsigned(F.xxhash64("gram"), 32).alias("h")).collect()}


def winnowed(text, k, window, hashes):
    """(position, hash) of each window's smallest hash, the rightmost if several are equal."""
    if not text:
        return []
    values = [hashes[text[i : i + k]] for i in range(max(len(text) - k, 0) + 1)]
    chosen = {}
    for start in range(max(len(values) - window, 0) + 1):
        seen = values[start : start + window]
        at = max(i for i, v in enumerate(seen) if v == min(seen))
        chosen[start + at] = values[start + at]
    return sorted(chosen.items())


@pytest.mark.parametrize("k,window", [(12, 8), (5, 6), (1, 2)])
def test_entries_equal_a_scan_of_every_window(spark, docs, k, window):
    texts = {(r.text or "").encode() for r in docs.select("text").collect()}
    hashes = gram_hashes(spark, texts, k)
    entries = winnowing.fingerprint(F.col("text"), k, window)
    rows = docs.select("text", entries.alias("e")).select("text", winnowing.positions(F.col("e")).alias("at"), F.transform("e", lambda e: F.shiftright(e, 31)).alias("hash"))
    for r in rows.collect():
        assert list(zip(r["at"], r["hash"], strict=True)) == winnowed((r.text or "").encode(), k, window, hashes)


def test_texts_longer_than_a_block_are_whole(spark):
    # Many equal bytes give ties in every window, across the edges of the blocks too.
    text = "a" * 70_000 + "the end of a very long text"
    found = spark.createDataFrame([(text,)], "text string").select(winnowing.positions(winnowing.fingerprint(F.col("text"))).alias("at")).first()[0]
    assert found[:3] == [7, 8, 9] and len(found) == len(set(found)) and found == sorted(found)
    assert max(b - a for a, b in zip(found, found[1:], strict=False)) <= 8 and found[-1] >= len(text) - 12 - 7


def test_shared_passages_share_an_entry(spark):
    shared = "nineteen bytes here"
    rows = spark.createDataFrame([("abc " + shared + " qrs tuvw", "0123456789 " + shared + "!")], "a string, b string")
    found = rows.select(winnowing.likeness(*(winnowing.hashes(winnowing.fingerprint(F.col(c))) for c in "ab"))).first()[0]
    assert len(shared) == 12 + 8 - 1 and 0 < found < 1


def test_likeness_and_checksums(spark):
    rows = spark.createDataFrame([("", None), ("x", "x"), ("x", ""), ("one text of some length", "quite another one of them")], "a string, b string")
    marks = rows.select(*(winnowing.fingerprint(F.col(c)).alias(c) for c in "ab"))
    got = marks.select(winnowing.likeness(winnowing.hashes(F.col("a")), winnowing.hashes(F.col("b"))), winnowing.checksum(F.col("a")) == winnowing.checksum(F.col("b"))).collect()
    assert [tuple(r) for r in got] == [(1.0, True), (1.0, True), (0.0, False), (0.0, False)]


def test_only_spark_functions_run(spark, docs):
    plan = docs.select(winnowing.fingerprint(F.col("text")))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
