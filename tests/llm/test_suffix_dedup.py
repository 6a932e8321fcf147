import random
from collections import Counter

from pyspark.sql import functions as F

from basketry.llm.suffix_dedup import remove_repeats
from tests.llm.rows import SCHEMA, documents, prose


def test_equals_looking_up_every_window(spark):
    rng = random.Random(2)
    shared = [prose(rng, 12)[:n] for n in (49, 50, 51, 60)]
    rows = documents(12)
    for i in range(60):
        # Made-up texts around shared passages of about the least length.
        rows.append((500 + i, prose(rng, 5) + rng.choice("xyz") + rng.choice(shared) + rng.choice("uvw") + prose(rng, 5), *[None] * 5))
    rows += [(700, "ab" * 200, *[None] * 5), (701, "x" + "ba" * 90, *[None] * 5)]
    first = {}
    order = lambda r: 2**63 if r[0] is None else r[0]
    texts = [(r, (r[1] or "").encode()) for r in rows]
    for r, t in texts:
        for i in range(len(t) - 49):
            first[t[i : i + 50]] = min(order(r), first.get(t[i : i + 50], 2**64))
    want = Counter()
    for r, t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - 49):
            if first[t[i : i + 50]] < order(r):
                gone[i : i + 50] = [True] * 50
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want[r[0], len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone, strict=True) if not g)] += 1
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_steps_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        blocks = disk.getAllBlocks()
        return {b.name() for b in map(blocks.apply, range(blocks.size())) if b.isShuffle()}

    before = shuffles()
    remove_repeats(spark.createDataFrame(documents(12), SCHEMA))
    assert not shuffles() - before


def test_documents_whose_keys_differ_in_high_bits_only(spark):
    passage = "a passage of more than fifty bytes that only two documents share"
    # Made-up documents, with ids for which the low 40 bits of their keys are equal.
    rows = [(332881, "first " + passage), (2898570, passage + " and a longer end than the other text has")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert docs.select(F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**40 - 1))).distinct().count() == 1
    got = {r.doc_id: bytes(r.kept).decode() for r in remove_repeats(docs).collect()}
    assert got == {332881: rows[0][1], 2898570: " and a longer end than the other text has"}
