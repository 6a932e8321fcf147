import os

from pyspark.sql import functions as F

import corpus_pipeline
from basketry.llm import language_model, mixing, queries


def test_every_stage_takes_effect(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder).checkpoint()
        assert result.columns == docs.columns
        counts.append(result.count())
        docs = result
    assert counts[0] > counts[1] > counts[3] > 0 and counts[2] >= counts[3]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.agg(F.sum("length")).first()[0] == packed.where("start = 0").agg(F.sum("doc_tokens")).first()[0]


def test_one_of_similar_stays_whatever_the_ids(spark):
    words = [f"w{i}" for i in range(60)]
    long, near, other = " ".join(words), " ".join([*words, "end"]), " ".join(reversed(words))
    rows = [(None, long), (None, near), (3, near), (3, other), (3, other), (4, long), (None, "alone"), (None, None), (5, ""), (5, "")]
    docs = spark.createDataFrame([(*r, "en", "s", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars int")
    got = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted([("3", near), ("3", other), ("None", "alone"), ("None", "None"), ("5", "")])


def test_extra_columns_may_have_internal_names(spark):
    names = ["name", "part", "place", "document", "row", "model", "known", "word"]
    docs = spark.createDataFrame(
        [(i, f"some words of text {i}", f"s{i % 2}", *range(8)) for i in range(6)], "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names)
    )
    for result in (mixing.mix(mixing.measured(docs)), language_model.score_documents(docs, docs)):
        assert [tuple(r) for r in result.select(names).collect()] == [tuple(range(8))] * 6


def test_queries_keep_every_row(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").count()
    for query in (queries.source_mix, queries.document_shards, queries.similar_documents, queries.document_toxicity, queries.document_likelihood, queries.repeated_passages):
        assert query(spark, folder).count() == docs, query.__name__
