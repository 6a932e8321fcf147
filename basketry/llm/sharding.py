"""Deal documents to shards through a permutation-filled lookup table.

The shards take turns to claim free slots of a table of prime size, each in its own
order of preference. Every shard ends with almost the same number of slots, and when
a shard is added or removed only few slots change hands. A document's shard is one
lookup of its hashed id.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Prime, and over 100 times the number of shards it is meant for, so that shares differ by under 1%.
TABLE_SIZE = 65_537


def shard_table(shards: Sequence[str], table_size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the position in `shards` of the shard that claimed it.

    `table_size` must be prime, so that every step width visits all slots. The table's
    size is fixed, whatever the number of documents.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > table_size:
        raise ValueError("shards must be distinct, and no more than the table has slots")
    at = [zlib.crc32(f"start {name}".encode()) % table_size for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (table_size - 1) + 1 for name in shards]
    owner = [-1] * table_size
    free = table_size
    while free:
        for k in range(min(len(shards), free)):
            while owner[at[k]] >= 0:
                at[k] = (at[k] + step[k]) % table_size
            owner[at[k]] = k
            free -= 1
    return owner


def assign_shards(docs: DataFrame, shards: Sequence[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """Add `slot` and `shard` to every document, by its doc_id (by its text where that is null).

    Rows with one doc_id go to one shard. Columns already named slot or shard are
    replaced. The table is broadcast: two small columns of `table_size` rows.
    """
    owners = ",".join(map(str, shard_table(shards, table_size)))
    names = F.array(*[F.lit(name) for name in shards])
    table = docs.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner")).select(
        "slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard")
    )
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    slotted = docs.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(table_size)).cast("int"))
    return slotted.join(F.broadcast(table), "slot", "left").select(*docs.drop("slot", "shard").columns, "slot", "shard")


def write_shards(docs: DataFrame, path: str) -> None:
    """Write documents that have a `shard` as one Parquet folder for each shard; `path` must be new."""
    docs.write.partitionBy("shard").parquet(path)
