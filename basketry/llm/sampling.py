"""Bounded samples of texts for the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_texts(rows: DataFrame, n: int) -> list[str]:
    """At most `n` different texts, those with the smallest hashes, however often each occurs.

    Hashes alone tell how far the sample reaches, so that no other texts are shuffled.
    """
    hashed = rows.where("text is not null").select("text", F.xxhash64("text").alias("hash"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(n).agg(F.max("hash")).first()[0]
    chosen = hashed.where(F.col("hash") <= F.lit(last)).distinct()
    return [r.text for r in chosen.orderBy("hash", "text").limit(n).collect()]
