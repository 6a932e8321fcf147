"""From raw documents to training sequences, in five stages.

Each stage is a function of (spark, docs, folder); what it returns is written as Parquet
and read again as the next stage's documents. All stages but the last keep the columns
doc_id, text, lang, source and n_chars.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import line_dedup, mixing, ngram_join, packing, toxicity
from basketry.llm.storage import stored
from basketry.session import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model, trained on the folder's labels, rejects."""
    labelled = toxicity.labelled_texts(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.score_toxicity(docs, labelled).where("toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier line repeats; documents of which nothing is left go as well."""
    lines = line_dedup.dedupe_lines(docs)
    left = lines.where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"\S"))
    length = F.when(F.col("lines_dropped") == 0, F.col("n_chars")).otherwise(F.length("text"))
    return left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of documents similar in their five-word shingles, keep the one with the smallest id.

    Ids may be null (they come last) or shared by different texts. Of rows equal in id and
    text one stays. Texts without words are similar to none.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_key"))
    groups = ngram_join.similar_groups(docs.select(key.alias("doc_id"), "text"), n=5, percent=80)
    marks = stored(
        groups.groupBy(F.col("doc_id").alias("row_key")).agg(F.count("*").alias("copies"), F.min("component_id").alias("stays"))
        .where("copies > 1 or row_key <> stays")
    )
    repeated = docs.join(marks.where("row_key = stays"), key == F.col("row_key"), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(marks, key == F.col("row_key"), "left_anti").unionByName(repeated).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    sized = mixing.measured(docs)
    # The plan is made from narrow rows; documents are read again only to be repeated.
    plan = mixing.mix(stored(sized.select("doc_id", "source", "size", "mix_order")))
    times = plan.select(F.col("mix_order").alias("planned"), F.round("repeats").cast("int").alias("times")).where("times > 0").dropDuplicates(["planned"])
    order = F.xxhash64("doc_id", "text")
    return docs.join(times, order == F.col("planned")).withColumn("turn", F.explode(F.sequence(F.lit(1), "times"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of power-of-two length; the vocabulary lies in TOKENIZER_DIR."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("similar_documents", keep_one_of_similar),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the training sequences."""
    out = scratch_folder(spark, "corpus")

    def apply(docs: DataFrame, stage: tuple) -> DataFrame:
        name, function = stage
        function(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    return reduce(apply, STAGES, spark.read.parquet(f"{sf_dir}/documents.parquet"))
