"""A filter of fixed size that tells tasks which keys another table may hold.

Rows whose key the other table lacks are then mostly dropped where they are read, instead
of being sent over the network to find no partner. The filter never misses a key. It lets
some others through, more of them as the other table grows, so a join must still follow.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter has one bit for each value of a key's low bits, 8 MB in all.
BITS = 1 << 26


def key_filter(table: DataFrame, key: Column) -> Broadcast:
    """The filter of a column of 64-bit hashes, sent to all executors.

    At most BITS / 64 rows reach the driver, whatever the size of the table.
    """
    bit = key.bitwiseAND(F.lit(BITS - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    words = table.select(F.floor(bit / 64).alias("word"), one.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.sparkSession.sparkContext.broadcast(bits)


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key (int64), whether the filter lets it through."""
    at = keys & np.int64(BITS - 1)
    return (bits[at >> 6] >> (at & 63)) & 1 == 1
