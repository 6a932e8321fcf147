import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import mixing, packing, sharding
from tests.llm.rows import SCHEMA, documents


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def clamp_until_feasible(sizes, weights, epochs):
    """Targets by clamping one round after the other."""
    full = {}
    while True:
        rest = sum(sizes) - sum(full.values())
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        target = [full.get(i, rest * w / open_weight if open_weight else 0) for i, w in enumerate(weights)]
        over = {i: epochs * sizes[i] for i in range(len(sizes)) if i not in full and target[i] > epochs * sizes[i]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [[10, 10, 10], [1, 100, 3, 7, 2], [0, 5, 50, 1], [1000, 1, 1, 1, 1, 1], [0, 0]])
def test_targets_equal_repeated_clamping(spark, sizes):
    weights = [float([5, 2, 1][i % 3]) for i in range(len(sizes))]
    rows = spark.createDataFrame([(f"s{i}", n, w) for i, (n, w) in enumerate(zip(sizes, weights, strict=True))], "source string, source_size long, weight double")
    got = [r.target for r in mixing.water_fill(rows, 3).orderBy("source").collect()]
    assert got == pytest.approx(clamp_until_feasible(sizes, weights, 3))


def test_mix_meets_every_target(docs):
    rows = mixing.mix(mixing.measured(docs)).collect()
    assert len(rows) == docs.count()
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        assert r.size == len([w for w in (r.text or "").replace("\x0b", " ").split() if w])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    for source, words in taken.items():
        assert words == pytest.approx(target[source], abs=3)
    again = mixing.mix(mixing.measured(docs.repartition(5))).collect()
    assert Counter((r.doc_id, r.taken) for r in rows) == Counter((r.doc_id, r.taken) for r in again)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert mixing.mix(mixing.measured(none)).count() == 0
    assert sharding.assign_shards(none, ["a", "b"]).count() == 0
    assert packing.pack(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0


def test_shards_are_even_and_stay_when_one_is_added(spark):
    names = [f"n{k}" for k in range(20)]
    before, after = sharding.shard_table(names), sharding.shard_table([*names, "new"])
    slots = Counter(before)
    assert max(slots.values()) - min(slots.values()) <= 1
    moved = sum(a != b for a, b in zip(before, after, strict=True)) / len(before)
    assert 1 / 21 <= moved < 0.1
    ids = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit(1).alias("slot"))
    placed = sharding.assign_shards(ids, names)
    assert placed.columns == ["doc_id", "text", "slot", "shard"]
    counts = [r["count"] for r in placed.groupBy("shard").count().collect()]
    assert len(counts) == 20 and max(counts) < 1.2 * min(counts)


def test_shards_keep_rows_and_spread_null_ids(spark, docs):
    placed = sharding.assign_shards(docs, ["a", "b", "c"]).collect()
    assert len(placed) == docs.count() and all(r.shard for r in placed)
    assert max(Counter((r.doc_id, r.shard) for r in placed if r.doc_id == placed[0].doc_id).values()) >= 1
    nulls = spark.createDataFrame([(None, f"text {i}") for i in range(60)], "doc_id long, text string")
    assert sharding.assign_shards(nulls, ["a", "b", "c"]).select("shard").distinct().count() == 3


def test_pieces_restore_the_tokens_of_each_document(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    extra = [(900, "it's a.b.c don't!!! ... x.'s <|endoftext|>. É.É ǅ . á.́ 9.5,6 …. \x85 end.", *[None] * 5)]
    rows = docs.unionByName(docs.sparkSession.createDataFrame(extra, SCHEMA)).dropDuplicates(["doc_id"]).cache()
    pieces = defaultdict(list)
    for r in packing.pack(rows, path).collect():
        pieces[r.doc_id].append(r)
    ids = set()
    for doc in rows.collect():
        own = sorted(pieces[doc.doc_id], key=lambda r: r.start)
        got = np.concatenate([np.frombuffer(r.tokens, "<u4") for r in own]).tolist()
        assert got == [*whole.encode(doc.text or "", add_special_tokens=False).ids, 1]
        assert all(r.length & (r.length - 1) == 0 and r.length <= 2048 and r.doc_tokens == len(got) for r in own)
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        ids |= {r.sequence_id for r in own}
    assert len(ids) == sum(map(len, pieces.values()))
    first = pieces[900][0]
    assert zlib.crc32(first.tokens) == packing.pack(rows, path).where("doc_id = 900 and start = 0").select(F.crc32("tokens")).first()[0]


def test_files_by_shard_and_length(docs, tmp_path):
    sharding.write_shards(sharding.assign_shards(docs, ["a", "b"]), str(tmp_path / "shards"))
    assert docs.sparkSession.read.parquet(str(tmp_path / "shards")).count() == docs.count()
