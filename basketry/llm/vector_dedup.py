"""Groups of near-equal vectors, found by sorted projection passes.

Each pass turns a vector into a row of sign bits of random projections and sorts the
vectors of a label by them. Close vectors share leading bits and so land near each
other; every vector is compared with the next `window` ones. Pairs verified in any pass
are joined into groups. Within a group all links are then counted exactly, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.llm.vectors import matrix, usable
from basketry.llm.storage import stored

#: Members of a group that are compared with each other in one piece.
BLOCK = 1024


def _unit(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = matrix(column).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _linked_neighbours(rows: np.ndarray, label: np.ndarray, threshold: float, window: int) -> np.ndarray:
    """For each row in sorted order, the first row that links of close neighbours lead to."""
    links = []
    for k in range(1, min(window, len(rows) - 1) + 1):
        close = (np.einsum("ij,ij->i", rows[:-k], rows[k:]) >= threshold) & (label[:-k] == label[k:])
        at = np.flatnonzero(close)
        links.append(np.stack([at, at + k]))
    root = np.arange(len(rows))
    if links:
        a, b = np.concatenate(links, axis=1)
        while len(a):
            least = np.minimum(root[a], root[b])
            before = root.copy()
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
            root = root[root]
            if (root == before).all():
                break
    return root


def near_links(vectors: DataFrame, threshold: float, passes: int, window: int) -> DataFrame:
    """(a, b): keys of vectors that a chain of links joins. vectors has key, label and embedding.

    Neighbours that the edge of a partition separates in one pass meet in another one.
    """

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _unit(batch.column("embedding"))
            for k in range(passes):
                planes = np.random.default_rng(k).standard_normal((rows.shape[1], 63))
                bits = ((rows @ planes) > 0) @ (1 << np.arange(62, -1, -1, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), k)), pa.array(bits), *(batch.column(c) for c in ("key", "label", "embedding"))],
                    ["pass", "bits", "key", "label", "embedding"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            if not table.num_rows:
                continue
            _, label = np.unique(np.stack([table["pass"].to_numpy(), table["label"].to_numpy()]), axis=1, return_inverse=True)
            root = _linked_neighbours(_unit(table["embedding"]), label.ravel(), threshold, window)
            keys = table["key"].to_numpy()
            own = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(keys[own]), pa.array(keys[root[own]])], ["a", "b"])
            rest = table.slice(max(0, table.num_rows - window))

    kind = vectors.schema["embedding"].dataType.simpleString()
    signed = vectors.select("key", F.col("label").cast("long").alias("label"), "embedding").mapInArrow(
        signatures, f"pass long, bits long, key long, label long, embedding {kind}"
    )
    order = ["pass", "label", "bits", "key"]
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return signed.repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long")


def _count_links(threshold: float):
    def count(block: pa.Table) -> pa.Table:
        """Links of each member in the role of a row to members in the role of a column."""
        block = block.sort_by("component")
        component, is_row = block["component"].to_numpy(), block["is_row"].to_numpy()
        rows, keys, copies = _unit(block["embedding"]), block["key"].to_numpy(), block["copies"].to_numpy()
        found = np.zeros(len(rows), np.int64)
        edges = np.flatnonzero(np.diff(component, prepend=component[0] - 1, append=component[-1] + 1))
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            a = start + np.flatnonzero(is_row[start:stop])
            b = start + np.flatnonzero(~is_row[start:stop])
            close = (rows[a] @ rows[b].T >= threshold) & (keys[a][:, None] != keys[b][None])
            found[a] = close @ copies[b]
        return pa.table({"key": keys[is_row], "links": found[is_row]})

    return count


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, passes: int = 12, window: int = 32) -> DataFrame:
    """Per row of (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Rows link when their labels are equal and the cosine is at least `threshold`. A null
    label, and a vector that is null, zero or not finite, link with nothing. Equal vectors
    of one label are compared once and counted as often as they occur. All usable vectors
    must have one length. Extra columns are ignored.
    """
    usable_row = usable("embedding") & F.col("label").isNotNull()
    keyed = vectors.select("vec_id", "label", "embedding", F.when(usable_row, F.xxhash64("label", "embedding")).alias("key"))
    distinct = stored(keyed.where("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    ))
    members = stored(connected_components(near_links(distinct, threshold, passes, window)).withColumnRenamed("node", "key"))

    # Each group is cut into blocks; every block meets every block of its group.
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = members.join(sizes, "component").join(distinct, "key").withColumn("own", F.pmod("key", "blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    kept = ["component", "key", "embedding", "copies"]
    pairs = dealt.select(*kept, F.col("own").alias("i"), every.alias("j"), F.lit(True).alias("is_row")).unionByName(
        dealt.select(*kept, every.alias("i"), F.col("own").alias("j"), F.lit(False).alias("is_row"))
    )
    links = (
        pairs.withColumn("block", F.pmod(F.xxhash64("component", "i", "j"), F.lit(4 * partitions)))
        .withColumn("component", F.xxhash64("component", "i", "j"))
        .groupBy("block").applyInArrow(_count_links(threshold), "key long, links long")
        .groupBy("key").agg(F.sum("links").alias("links"))
    )
    names = members.join(distinct.select("key", "first_id"), "key").groupBy("component").agg(F.min("first_id").alias("group_id"))
    groups = distinct.select("key", "first_id", "copies").join(members.join(names, "component"), "key", "left").join(links, "key", "left").select(
        "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("group_id", "first_id").alias("component_id")
    )
    return keyed.join(groups, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
