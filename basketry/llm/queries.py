"""The corpus operators with production parameters, over a folder of tables.

Each function takes (spark, folder) and reads the folder's `documents`, `embeddings` or
`labels`. Results are compact digests: ids, counts and checksums instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    graph_search, language_model, line_dedup, mixing, ngram_join, packing, sharding, suffix_dedup, toxicity, vector_dedup,
)
from basketry.llm.storage import stored

SHARDS = [f"shard-{k:03d}" for k in range(64)]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at most three epochs of any."""
    sized = mixing.measured(_table(spark, folder, "documents")).select("doc_id", "source", "size", "mix_order")
    return mixing.mix(stored(sized)).select("doc_id", "size", "source_size", "target", "taken", "source", "repeats")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every training sequence of the corpus, with a checksum of its token ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = packing.pack(_table(spark, folder, "documents"), vocabulary)
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, of 64."""
    return sharding.assign_shards(_table(spark, folder, "documents"), SHARDS).select("doc_id", "slot", "shard")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that repeat an earlier line of the corpus, but for one character at most."""
    return line_dedup.repeated_lines(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    vectors = _table(spark, folder, "embeddings")
    return graph_search.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def near_equal_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.98."""
    return vector_dedup.near_duplicates(_table(spark, folder, "embeddings"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.similar_groups(_table(spark, folder, "documents"), n=3, percent=90)


def _fold(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents has each number from 0 to 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5, F.lit(2))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; the labels of fold 0 are held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_fold() != 0)
    scored = toxicity.score_toxicity(docs, toxicity.labelled_texts(docs, labels))
    return scored.select(
        "doc_id", (_fold() == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; fold 1 is held out of the model and its counts."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = language_model.score_documents(docs, docs.where(_fold() != 1))
    return scored.select("doc_id", (_fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that an earlier one holds."""
    cleaned = suffix_dedup.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
