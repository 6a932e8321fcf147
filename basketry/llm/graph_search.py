"""Nearest neighbours through pruned directed graphs, one for each shard of the vectors.

A graph links every vector to a few others: a greedy search for the vector itself
proposes neighbours, and pruning keeps those that no kept neighbour is much closer to,
so that edges lead in all directions. A query walks the graph of each shard with a beam
of the best vectors found so far; the shards' answers are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.vectors import matrix, usable
from basketry.llm.storage import stored

DEGREE, BEAM, RELAX = 24, 40, 1.2
#: Vectors in a shard, about, and queries that walk a shard's graph together.
SHARD_ROWS, QUERY_ROWS = 2048, 512


def _distances(rows: np.ndarray, norms: np.ndarray, query: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distances, less the query's norm, of each query to its own list of rows."""
    return norms[ids] - 2 * np.einsum("qkd,qd->qk", rows[ids], query)


def beam_search(rows: np.ndarray, graph: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """For each query, the `beam` nearest rows that a walk through the graph finds, nearest first (-1: none)."""
    norms = np.einsum("ij,ij->i", rows, rows)
    n, q = len(rows), np.arange(len(queries))
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True  # stands for missing edges
    near = np.full((len(queries), beam), n)
    dist = np.full((len(queries), beam), np.inf, np.float32)
    done = np.ones((len(queries), beam), bool)
    new = np.broadcast_to(entries, (len(queries), len(entries)))
    while True:
        fresh = ~seen[q[:, None], new]
        seen[q[:, None], new] = True
        d = np.where(fresh, _distances(rows, norms, queries, np.minimum(new, n - 1)), np.inf).astype(np.float32)
        near, dist, done = (np.concatenate(x, axis=1) for x in ((near, new), (dist, d), (done, ~fresh)))
        order = np.argsort(dist, axis=1, kind="stable")[:, :beam]
        near, dist, done = (np.take_along_axis(x, order, 1) for x in (near, dist, done))
        done |= np.isinf(dist)
        if done.all():
            return np.where(np.isinf(dist), -1, near)
        # Follow the edges of the nearest row not yet visited.
        at = np.argmin(done, axis=1)
        new = np.where(done[q, at][:, None], n, graph[np.minimum(near[q, at], n - 1)])
        done[q, at] = True


def _prune(rows: np.ndarray, owner: np.ndarray, offered: np.ndarray, degree: int) -> np.ndarray:
    """Of the rows offered to each owner (n: none), up to `degree` that lead in different directions."""
    n = len(rows)
    offered = np.sort(offered, axis=1)
    offered[:, 1:][offered[:, 1:] == offered[:, :-1]] = n
    offered[offered == owner[:, None]] = n
    points = rows[np.minimum(offered, n - 1)]
    to_owner = ((points - rows[owner][:, None]) ** 2).sum(2)
    to_owner[offered == n] = np.inf
    left, kept = to_owner.copy(), np.full((len(owner), degree), n)
    q = np.arange(len(owner))
    for k in range(degree):
        best = np.argmin(left, axis=1)
        open_ = np.isfinite(left[q, best])
        if not open_.any():
            break
        kept[open_, k] = offered[q, best][open_]
        gap = ((points - points[q, best][:, None]) ** 2).sum(2)
        left[(RELAX**2 * gap <= to_owner) | ~open_[:, None]] = np.inf
        left[q, best] = np.inf
    return kept


def build_graph(rows: np.ndarray, degree: int = DEGREE, beam: int = BEAM, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Edges of each row (row count: no edge), and the rows at which searches start."""
    n, rng = len(rows), np.random.default_rng(seed)
    graph = rng.integers(0, n, (n, degree))
    middle = np.argmin(((rows - rows.mean(0)) ** 2).sum(1))
    entries = np.unique(np.append(rng.integers(0, n, min(n, 31)), middle))
    order = rng.permutation(n)
    for start in range(0, n, 256):
        own = order[start : start + 256]
        found = beam_search(rows, graph, entries, rows[own], beam)
        graph[own] = _prune(rows, own, np.concatenate([np.where(found < 0, n, found), graph[own]], axis=1), degree)
        # The new edges also lead back; rows offered too many edges are pruned again.
        to, back = graph[own].ravel(), np.repeat(own, degree)
        to, back = to[to < n], back[to < n]
        sort = np.argsort(to, kind="stable")
        to, back = to[sort], back[sort]
        ends, first, count = np.unique(to, return_index=True, return_counts=True)
        offered = np.full((len(ends), count.max(initial=0)), n)
        offered[np.repeat(np.arange(len(ends)), count), np.arange(len(to)) - np.repeat(first, count)] = back
        for part in range(0, len(ends), 256):
            own = ends[part : part + 256]
            graph[own] = _prune(rows, own, np.concatenate([offered[part : part + 256], graph[own]], axis=1), degree)
    return graph, entries


def build_index(vectors: DataFrame, keep: int) -> DataFrame:
    """One row for each shard: its distinct vectors, their graph, and up to `keep` ids of each vector.

    vectors has vec_id and embedding; vectors that are null, zero or not finite are left out.
    """
    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = vectors.where(usable("embedding")).select("vec_id", "embedding").withColumn("rank", rank).where(F.col("rank") <= keep)
    distinct = distinct.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    shards = max(1, round(vectors.count() / SHARD_ROWS))

    def build(shard: pa.Table) -> pa.Table:
        rows = matrix(shard["embedding"]).astype(np.float32)
        graph, entries = build_graph(rows)
        lists = shard["ids"].combine_chunks()
        return pa.table({
            "shard": shard["shard"][:1], "size": pa.array([len(rows)]), "rows": pa.array([matrix(shard["embedding"]).astype(np.float64).tobytes()]),
            "graph": pa.array([graph.astype(np.int32).tobytes()]), "entries": pa.array([entries.astype(np.int32).tobytes()]),
            "ids": pa.array([lists.flatten().to_numpy().astype(np.int64).tobytes()]), "counts": pa.array([np.asarray(lists.value_lengths()).astype(np.int32).tobytes()]),
        })

    return distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards))).groupBy("shard").applyInArrow(
        build, "shard long, size long, rows binary, graph binary, entries binary, ids binary, counts binary"
    )


def _search(k: int, beam: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                rows = np.frombuffer(r["rows"]).reshape(r["size"], -1)
                graph = np.frombuffer(r["graph"], np.int32).reshape(r["size"], -1)
                queries = np.array(r["queries"], np.float64)
                query_ids = np.array(r["query_ids"], np.int64)
                found = beam_search(rows.astype(np.float32), graph, np.frombuffer(r["entries"], np.int32), queries.astype(np.float32), beam)
                at, column = np.nonzero(found >= 0)
                row = found[at, column]
                score = np.sqrt(((rows[row] - queries[at]) ** 2).sum(1))
                counts = np.frombuffer(r["counts"], np.int32).astype(np.int64)
                first = np.cumsum(counts) - counts
                times = counts[row]
                pick = np.repeat(first[row] - (np.cumsum(times) - times), times) + np.arange(times.sum())
                ids, own, score = np.frombuffer(r["ids"], np.int64)[pick], np.repeat(query_ids[at], times), np.repeat(score, times)
                order = np.lexsort((ids, score, own))
                order = order[ids[order] != own[order]]
                rank = np.arange(len(order)) - np.searchsorted(own[order], own[order])
                order = order[rank < k]
                yield pa.RecordBatch.from_arrays([pa.array(own[order]), pa.array(ids[order]), pa.array(score[order])], ["query_id", "vec_id", "score"])

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, beam: int = 2 * BEAM) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank, vec_id, score (Euclidean distance).

    Both tables have vec_id and embedding, all of one length. A query's own id is no
    answer to it; ties go to the smaller id. Rows whose vector is null, zero or not
    finite, or whose id is null, take no part. Queries meet every shard in blocks.
    """
    index = stored(build_index(vectors.where("vec_id is not null"), k + 1))
    shards = index.select("shard")
    asked = queries.where(usable("embedding") & F.col("vec_id").isNotNull()).dropDuplicates(["vec_id"])
    blocks = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, round(asked.count() / QUERY_ROWS))))).groupBy("block").agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("q")
    ).select("block", F.col("q.vec_id").alias("query_ids"), F.col("q.embedding").alias("queries"))
    meets = blocks.crossJoin(shards).join(index, "shard")
    found = meets.select("query_ids", "queries", *index.columns[1:]).mapInArrow(_search(k, beam), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
