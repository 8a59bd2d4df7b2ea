"""Hard negatives by exact searches in a multiway hyperplane tree (GNAT).

A node of the tree has split points, and each vector below it belongs to the nearest one. Every split
point stores the range of its distances to the vectors of each sibling. A search asks for the best
vectors within a window of scores. The window is a ring around the anchor, so a sibling whose ranges
do not meet the ring is left out unseen. The leaves that remain are searched exactly.

The uppermost node is made by Spark: its split points are a bounded sample of vectors, its ranges an
aggregate over all of them. Its children are stored in parts of bounded size, so a cluster that holds
most vectors is many parts. Each part meets a bounded block of anchors in a task of its own, where the
lower nodes are built.

Inner products become distances by one more component that gives all stored vectors one length.
Vectors hold whole numbers, so scores are exact; distances only ever decide what may be left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.tables import kept_step

SPLIT_POINTS = 32
PART_ROWS = 8192
ANCHOR_BLOCK = 1024
LEAF_ROWS = 256
NONE = -(1 << 62)


def labelled_vectors(vectors: DataFrame, scale: int = 256, vec_id: str = "vec_id",
                     embedding: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id, label, v``: each component as ``floor(scale * x)``. Rows with a NULL id, label or
    vector, or with a component that is NULL or not finite, are left out; repeated rows count once."""
    x = F.transform(embedding, lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull()
                         & F.col(embedding).isNotNull() & finite).select(
        F.col(vec_id).cast("bigint").alias("vec_id"), F.col(label).cast("bigint").alias("label"),
        F.transform(x, lambda c: F.floor(c * scale)).alias("v")).distinct()


class Space(NamedTuple):
    """The components of the vectors, and the square of the greatest length among them."""

    width: int
    longest: float

    def matrix(self, rows: pa.Array) -> np.ndarray:
        """Vectors as rows; shorter ones end in zeros."""
        rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
        out = np.zeros((len(rows), self.width))
        out[np.arange(self.width) < np.diff(rows.offsets.to_numpy())[:, None]] = rows.flatten().to_numpy()
        return out

    def lifted(self, x: np.ndarray) -> np.ndarray:
        """Stored vectors with the component that gives them all the same length."""
        return np.hstack([x, np.sqrt(np.maximum(self.longest - (x * x).sum(1), 0))[:, None]])

    def distance(self, square: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """How far a lifted vector of this score lies from an anchor with this squared length."""
        return np.sqrt(np.maximum(square + self.longest - 2 * scores, 0))

    @property
    def slack(self) -> float:
        """More than rounding can change a distance by."""
        return 1e-6 * (1 + self.longest ** 0.5)


def nearest(x: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``points`` to each lifted vector, and its distances to all of them."""
    squares = (x * x).sum(1)[:, None] + (points * points).sum(1) - 2 * (x @ points.T)
    return squares.argmin(1), np.sqrt(np.maximum(squares, 0))


def ranges(distances: np.ndarray, child: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each child (row) the least and greatest distance to each split point (column)."""
    low, high = np.full((n, distances.shape[1]), np.inf), np.full((n, distances.shape[1]), -np.inf)
    np.minimum.at(low, child, distances)
    np.maximum.at(high, child, distances)
    return low, high


class Queries(NamedTuple):
    """Searches for the ``k`` best vectors that score from ``low`` to ``high`` for an anchor and
    share its label or, where ``same`` is false, do not."""

    x: np.ndarray
    ids: np.ndarray
    label: np.ndarray
    same: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def may_meet(self, rows: np.ndarray, least: np.ndarray, split: np.ndarray, low: np.ndarray,
                 high: np.ndarray, space: Space) -> np.ndarray:
        """Which children (columns) can hold what each of the queries ``rows`` asks for, when only
        scores from ``least`` on still count."""
        x = self.x[rows]
        square = (x * x).sum(1)
        near = space.distance(square, self.high[rows]) - space.slack
        far = space.distance(square, least) + space.slack
        to_split = space.distance(square[:, None], x @ split[:, :-1].T)
        out = np.ones((len(rows), len(low)), bool)
        for p in range(len(split)):
            d = to_split[:, p, None]
            out &= (np.maximum(d - high[:, p], low[:, p] - d) <= far[:, None]) & (d + high[:, p] >= near[:, None])
        return out


def search_part(q: Queries, x: np.ndarray, ids: np.ndarray, label: np.ndarray, k: int, space: Space
                ) -> tuple[np.ndarray, ...]:
    """The ``k`` best of the vectors ``x`` for each query, ties to smaller ids: the number of the
    query, the id, the score."""
    best = np.full((len(q.ids), k), NONE)
    best_id = np.zeros((len(q.ids), k), np.int64)
    least = lambda rows: np.maximum(q.low[rows], best[rows, -1])

    def scan(rows: np.ndarray, leaf: np.ndarray) -> None:
        anchors, of = np.unique(q.ids[rows], return_inverse=True)
        first = np.zeros(len(anchors), np.int64)
        first[of] = rows
        score = (q.x[first] @ x[leaf].T).astype(np.int64)[of]
        fits = ((label[leaf] == q.label[rows][:, None]) == q.same[rows][:, None]) \
            & (ids[leaf] != q.ids[rows][:, None]) & (score >= q.low[rows][:, None]) & (score <= q.high[rows][:, None])
        some = fits.any(1)
        rows, score, fits = rows[some], score[some], fits[some]
        score = np.hstack([best[rows], np.where(fits, score, NONE)])
        found = np.hstack([best_id[rows], np.broadcast_to(ids[leaf], fits.shape)])
        order = np.lexsort((found, -score), axis=1)[:, :k]
        best[rows], best_id[rows] = np.take_along_axis(score, order, 1), np.take_along_axis(found, order, 1)

    def visit(rows: np.ndarray, held: np.ndarray) -> None:
        if len(held) > LEAF_ROWS:
            lifted = space.lifted(x[held])
            split = np.unique(lifted[::len(held) // 16], axis=0)
            child, distances = nearest(lifted, split)
            sizes = np.bincount(child, minlength=len(split))
            if sizes.max() < len(held):
                low, high = ranges(distances, child, len(split))
                for c in np.flatnonzero(sizes):
                    # Asked anew for each child, as the results so far raise the bound.
                    alive = rows[q.may_meet(rows, least(rows), split, low[[c]], high[[c]], space)[:, 0]]
                    if len(alive):
                        visit(alive, held[child == c])
                return
        for at in range(0, len(held), LEAF_ROWS):
            scan(rows, held[at:at + LEAF_ROWS])

    if len(x):
        visit(np.arange(len(q.ids)), np.arange(len(x)))
    query, place = np.nonzero(best != NONE)
    return query, best_id[query, place], best[query, place]


class Tree(NamedTuple):
    """The uppermost node, and its children in parts (``child, part, vec_id, label, v``)."""

    parts: DataFrame
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    part_counts: dict[int, int]
    space: Space


def build_tree(vectors: DataFrame) -> Tree:
    """The stored tree of ``vectors`` (as from ``labelled_vectors``)."""
    vectors = kept_step(vectors, "labelled-vectors")
    square = F.aggregate("v", F.lit(0).cast("bigint"), lambda s, x: s + x * x)
    space = Space(*vectors.agg(F.coalesce(F.max(F.size("v")), F.lit(0)),
                               F.coalesce(F.max(square), F.lit(0)).cast("double")).first())
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SPLIT_POINTS).select("v").collect()
    split = np.zeros((len(sample), space.width))
    for row, (v,) in zip(split, sample):
        row[:len(v)] = v
    split = np.unique(space.lifted(split), axis=0)
    n = len(split)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            child = nearest(space.lifted(space.matrix(b.column("v"))), split)[0] if b.num_rows else np.zeros(0, int)
            yield b.append_column("child", pa.array(child, pa.int32()))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high, sizes = np.full((n, n), np.inf), np.full((n, n), -np.inf), np.zeros(n, np.int64)
        for b in batches:
            child = b.column("child").to_numpy()
            lows, highs = ranges(nearest(space.lifted(space.matrix(b.column("v"))), split)[1], child, n)
            low, high = np.minimum(low, lows), np.maximum(high, highs)
            sizes += np.bincount(child, minlength=n)
        yield pa.RecordBatch.from_pydict({
            "child": np.repeat(np.arange(n), n), "point": np.tile(np.arange(n), n), "low": low.ravel(),
            "high": high.ravel(), "size": np.repeat(sizes, n)})

    placed = kept_step(vectors.mapInArrow(place, "vec_id long, label long, v array<long>, child int"), "placed")
    low, high, counts = np.full((n, n), np.inf), np.full((n, n), -np.inf), {}
    for r in placed.mapInArrow(measure, "child long, point long, low double, high double, size long").groupBy(
            "child", "point").agg(F.min("low"), F.max("high"), F.sum("size")).collect():
        low[r[0], r[1]], high[r[0], r[1]] = r[2], r[3]
        counts[r[0]] = -(-r[4] // PART_ROWS)
    return Tree(placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), _by_child(counts, F.col("child")))),
                split, low, high, counts, space)


def _by_child(counts: dict[int, int], child: Column) -> Column:
    """The number of parts of a child, at least 1."""
    return F.greatest(F.element_at(F.array(F.lit(1), *[F.lit(counts.get(c, 1)) for c in range(SPLIT_POINTS)]),
                                   child.cast("int") + 2), F.lit(1))


QUERY = "vec_id long, tag long, label long, same boolean, low long, high long, v array<long>"


def _queries(t: pa.Table | pa.RecordBatch, space: Space) -> Queries:
    column = lambda c: t.column(c).to_numpy(**({} if isinstance(t, pa.Table) else {"zero_copy_only": False}))
    return Queries(space.matrix(t.column("v")), *[column(c) for c in ("vec_id", "label", "same", "low", "high")])


def search(tree: Tree, queries: DataFrame, k: int) -> DataFrame:
    """``anchor_id, tag, rank, vec_id, score``: the ``k`` best vectors for each of ``queries`` (columns
    as in ``QUERY``), which ``vec_id`` and ``tag`` tell apart."""
    space, split, low, high = tree.space, tree.split, tree.low, tree.high

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            q = _queries(b, space)
            meets = q.may_meet(np.arange(b.num_rows), q.low, split, low, high, space) & np.isfinite(low[:, 0])
            yield b.append_column("child", pa.array([np.flatnonzero(m) for m in meets], pa.list_(pa.int32())))

    def find(asked: pa.Table, held: pa.Table) -> pa.Table:
        q = _queries(asked, space)
        row, ids, score = search_part(q, space.matrix(held.column("v")), held.column("vec_id").to_numpy(),
                                      held.column("label").to_numpy(), k, space) \
            if len(asked) and len(held) else [np.zeros(0, np.int64)] * 3
        return pa.table({"anchor_id": q.ids[row], "tag": asked.column("tag").to_numpy()[row],
                         "vec_id": ids, "score": score})

    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1))
    blocks = F.lit(-(-queries.select("vec_id").distinct().count() // ANCHOR_BLOCK) or 1)
    asked = (queries.mapInArrow(route, QUERY + ", child array<int>").withColumn("child", F.explode("child"))
             .withColumn("part", each(_by_child(tree.part_counts, F.col("child"))))
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks)))
    cell = [F.col("child"), F.col("part").cast("long"), F.col("block").cast("long")]
    found = asked.groupBy(*cell).cogroup(tree.parts.withColumn("block", each(blocks)).groupBy(*cell)).applyInArrow(
        find, "anchor_id long, tag long, vec_id long, score long")
    best_first = Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "anchor_id", "tag", "rank", "vec_id", "score")


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                   floor_percent: int = 80) -> DataFrame:
    """For each row of ``vectors`` (as from ``labelled_vectors``) that meets ``anchors``, its best rows
    of the same label, and for each of them the best rows of other labels that score at most as much
    and at least ``floor_percent`` of it: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Equal scores go by the smaller id.

    A positive of a negative score has no such rows. Neither has an anchor without positives.
    """
    tree = build_tree(vectors)
    wanted = tree.parts.where(anchors).select("vec_id", "label", "v")
    ask = lambda tag, same, low, high: [
        F.col("vec_id"), tag.cast("long").alias("tag"), F.col("label"), F.lit(same).alias("same"),
        low.cast("long").alias("low"), high.cast("long").alias("high"), F.col("v")]
    own = kept_step(search(tree, wanted.select(*ask(F.lit(0), True, F.lit(-(1 << 61)), F.lit(1 << 61))), positives)
                    .select("anchor_id", F.col("vec_id").alias("positive_id"),
                            F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    windows = wanted.join(own.where("positive_score >= 0"), F.col("vec_id") == F.col("anchor_id")).select(
        *ask(F.col("positive_id"), False, F.ceil(score * floor_percent / 100), score))
    return search(tree, windows, negatives).withColumnRenamed("tag", "positive_id").join(
        own, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
