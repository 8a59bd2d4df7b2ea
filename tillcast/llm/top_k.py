"""Exact top-k search by inner product, with the threshold algorithm.

A block of vectors keeps one sorted list for each dimension. The lists are read from both ends,
deeper in every round. Vectors met for the first time are scored in full, for all queries of a
block at once. No vector beyond the depth reached can score more than the sum of what the lists
hold there, so a query is done once that bound lies below its k-th best score.

Blocks of queries meet blocks of vectors in separate tasks of bounded size; a last ranking merges
the best of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.tables import kept_step


def whole_vectors(vectors: DataFrame, scale: int = 64, vec_id: str = "vec_id",
                  embedding: str = "embedding") -> DataFrame:
    """``vec_id, v``: each component as ``floor(scale * x)``. Vectors that are NULL, or hold NULL
    or a number that is not finite, are left out, as are rows without an id."""
    x = F.transform(embedding, lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & finite).select(
        F.col(vec_id).cast("bigint").alias("vec_id"),
        F.transform(x, lambda c: F.floor(c * scale)).alias("v")).distinct()


def _matrix(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros. Whole numbers stay exact."""
    lists = rows.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def block_top_k(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray,
                ids: np.ndarray, k: int, depth: int = 32) -> tuple[np.ndarray, ...]:
    """The ``k`` best of ``vectors`` for each query, ties to the smaller id, never one with the
    query's own id: the number of the query, the number of the vector, the score."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    n, lists = len(vectors), np.argsort(vectors, axis=0, kind="stable")
    ends = np.take_along_axis(vectors, lists, axis=0)
    none = -(1 << 62)
    best_score = np.full((len(queries), k), none)
    best_row = np.full((len(queries), k), n)
    active, seen, read = np.arange(len(queries)), np.zeros(n, bool), 0
    while len(active) and read < n:
        upto = min(n, read + depth)
        new = np.zeros(n, bool)
        new[lists[read:upto]] = new[lists[n - upto:n - read]] = True
        rows = np.flatnonzero(new & ~seen)
        seen |= new
        score = (queries[active] @ vectors[rows].T).astype(np.int64)
        score[query_ids[active][:, None] == ids[rows]] = none
        score = np.hstack([best_score[active], score])
        row = np.hstack([best_row[active], np.broadcast_to(rows, (len(active), len(rows)))])
        # One number for score and row: higher scores first, then smaller ids.
        rank = np.where(score == none, none, score * (n + 1) + (n - row))
        top = np.argpartition(-rank, k - 1, axis=1)[:, :k] if rank.shape[1] > k else np.argsort(-rank, axis=1)
        best_score[active] = np.take_along_axis(score, top, 1)
        best_row[active] = np.take_along_axis(row, top, 1)
        if seen.all():
            break
        q = queries[active]
        bound = np.maximum(q, 0) @ ends[n - upto] + np.minimum(q, 0) @ ends[upto - 1]
        active = active[bound >= best_score[active].min(axis=1)]
        read, depth = upto, depth * 4
    query, place = np.nonzero(best_score != none)
    return query, order[best_row[query, place]], best_score[query, place]


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20, query_block: int = 1024,
          vector_block: int = 8192) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best ``vectors`` for each of ``queries``
    (both as from ``whole_vectors``); all of them where there are fewer."""
    width, n = vectors.agg(F.coalesce(F.max(F.size("v")), F.lit(0)), F.count("*")).first()
    query_blocks = -(-queries.count() // query_block) or 1
    vector_blocks = -(-n // vector_block) or 1
    block = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    each = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = queries.select("vec_id", "v", block(query_blocks).alias("q"), each(vector_blocks).alias("b"))
    right = vectors.select("vec_id", "v", block(vector_blocks).alias("b"), each(query_blocks).alias("q"))

    def search(wanted: pa.Table, held: pa.Table) -> pa.Table:
        ids = [t.column("vec_id").to_numpy() for t in (wanted, held)]
        found = ([np.zeros(0, np.int64)] * 3 if not len(ids[0]) or not len(ids[1]) else
                 block_top_k(_matrix(wanted.column("v"), width), ids[0],
                             _matrix(held.column("v"), width), ids[1], k))
        return pa.table({"query_id": ids[0][found[0]], "vec_id": ids[1][found[1]], "score": found[2]})

    cell = [F.col("q").cast("long"), F.col("b").cast("long")]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
