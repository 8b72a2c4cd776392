"""Exact mining of hard negatives: rows of another label that score almost as high as a positive.

Vectors are dealt into shards, each held by a tree. A node deals its vectors out to the
nearest of a few split points and knows, for each split point and each child, the range of
distances between them. With a further coordinate that gives all vectors of a shard the same
length, a window of scores around an anchor is a ring of distances. Children whose ranges
don't meet the ring are left out; in the leaves every score is computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.session import shared_dir, ship_package

# Vectors of a shard, searches of a block, vectors of a leaf, split points of a node, scores held at once.
SHARD_ROWS = 50_000
BLOCK_ROWS = 2_000
LEAF_ROWS = 200
SPLITS = 8
SCORES = 1 << 21
# Whole numbers up to here are exact as doubles. NONE stands for no score and no limit.
EXACT = float(1 << 53)
NONE = -(1 << 62)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distance of each row of ``a`` to each of ``b``."""
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


class SplitTree:
    """``points``: whole-numbered vectors, one a row, with their ids and labels."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.points, self.ids, self.labels = points[order], ids[order], labels[order]
        squares = (self.points ** 2).sum(axis=1)
        self.longest = squares.max(initial=0)
        self.raised = np.hstack((self.points, np.sqrt(self.longest - squares)[:, None]))
        # Leaves are rows; other nodes are split points, nearest and farthest distances, and children.
        self.top = self.divide(np.arange(len(points)))

    def divide(self, rows: np.ndarray) -> np.ndarray | tuple:
        if len(rows) <= LEAF_ROWS:
            return rows
        part = self.raised[rows]
        # Each further split point is the vector farthest from those before it.
        chosen, away = [0], distances(part, part[:1])
        while len(chosen) < SPLITS and away.min(axis=1).max() > 1e-6 * (1 + self.longest ** 0.5):
            chosen.append(int(away.min(axis=1).argmax()))
            away = np.hstack((away, distances(part, part[chosen[-1:]])))
        if len(chosen) == 1:
            return rows
        nearest = away.argmin(axis=1)
        members = [np.flatnonzero(nearest == i) for i in range(len(chosen))]
        members = [m for m in members if len(m)]
        if len(members) == 1:
            return rows
        low, high = (np.array([f(away[m], axis=0) for m in members]).T for f in (np.min, np.max))
        return part[chosen], low, high, [self.divide(rows[m]) for m in members]

    def search(self, asked: np.ndarray, own: np.ndarray, labels: np.ndarray, same: np.ndarray,
               least: np.ndarray, most: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the first k vectors of each search whose score lies from ``least`` to
        ``most``, of the search's label where ``same`` and of any other elsewhere. Missing ones score NONE."""
        scores, found = np.full((len(asked), k), NONE), np.full((len(asked), k), NONE)
        squares = (asked ** 2).sum(axis=1)
        raised = np.hstack((asked, np.zeros((len(asked), 1))))
        room = 1e-6 * (1 + np.sqrt(squares) + self.longest ** 0.5)
        whole = np.abs(asked).max(initial=0) * np.abs(self.points).max(initial=0) * asked.shape[1] >= EXACT
        ring = lambda score, some: np.sqrt(np.maximum(squares[some] + self.longest - 2.0 * score, 0))
        waiting = [(self.top, np.arange(len(asked)), np.zeros(len(asked)))]
        while waiting:
            node, active, nearest = waiting.pop()
            # A child in waiting may have been overtaken by better scores. Equal ones stay in play.
            floor = np.maximum(scores[active, -1], least[active])
            active = active[(floor == NONE) | (nearest <= ring(floor, active) + room[active])]
            if not len(active):
                continue
            if isinstance(node, np.ndarray):
                step = max(1, SCORES // max(len(node), 1))
                for at in range(0, len(active), step):
                    self.compare(node, active[at:at + step], asked, own, labels, same, least, most, whole, scores, found)
                continue
            splits, low, high, children = node
            away = distances(raised[active], splits)[:, :, None]
            nearest = np.maximum(away - high, low - away).max(axis=1)
            farthest = (away + high).min(axis=1)
            meets = (most[active] == -NONE)[:, None] | (farthest >= (ring(most[active], active) - room[active])[:, None])
            for i in np.argsort(-nearest.mean(axis=0)):
                some = np.flatnonzero(meets[:, i])
                waiting.append((children[i], active[some], nearest[some, i]))
        return scores, found

    def compare(self, rows, active, asked, own, labels, same, least, most, whole, scores, found) -> None:
        """Put the vectors of a leaf among the first k of each search."""
        kind = np.int64 if whole else np.float64
        made = (asked[active].astype(kind) @ self.points[rows].T.astype(kind)).astype(np.int64)
        fits = (self.labels[rows] == labels[active][:, None]) == same[active][:, None]
        fits &= (self.ids[rows] != own[active][:, None]) & (made >= least[active][:, None]) & (made <= most[active][:, None])
        made[~fits] = NONE
        # Rows stand by id, so a stable order gives equal scores to the smaller one.
        best = np.argsort(-made, axis=1, kind="stable")[:, :scores.shape[1]]
        both = np.hstack((scores[active], np.take_along_axis(made, best, 1)))
        names = np.hstack((found[active], self.ids[rows][best]))
        order = np.lexsort((names, -both), axis=1)[:, :scores.shape[1]]
        scores[active], found[active] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _first(searches: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``id``, ``most``, ``rank``, ``found`` and ``score`` of the first k vectors of each search.
    A search has id, vector, label, same, least and most; id and most tell it from others."""
    ship_package(vectors.sparkSession)
    shards, blocks = (max(1, -(-t.count() // n)) for t, n in ((vectors, SHARD_ROWS), (searches, BLOCK_ROWS)))
    dealt = lambda name, n: F.pmod(F.xxhash64(*name), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["length", "shard", "block"]
    points = vectors.select("*", F.size("vector").alias("length"), dealt(["id"], shards).alias("shard"), every(blocks).alias("block"))
    asked = searches.select("*", F.size("vector").alias("length"), dealt(["id", "most"], blocks).alias("block"), every(shards).alias("shard"))

    def search(asked: pa.Table, points: pa.Table) -> pa.Table:
        own, most = asked["id"].to_numpy(), asked["most"].to_numpy()
        scores = found = np.zeros((len(own), 0), np.int64)
        if len(own) and len(points):
            tree = SplitTree(_matrix(points["vector"]), points["id"].to_numpy(), points["label"].to_numpy())
            scores, found = tree.search(_matrix(asked["vector"]), own, asked["label"].to_numpy(),
                                        asked["same"].to_numpy(), asked["least"].to_numpy(), most, k)
        hit = scores != NONE
        n = hit.sum(axis=1)
        return pa.table({"id": np.repeat(own, n), "most": np.repeat(most, n), "found": found[hit], "score": scores[hit]})

    made = asked.groupBy(*keys).cogroup(points.groupBy(*keys)).applyInArrow(search, "id long, most long, found long, score long")
    best = Window.partitionBy("id", "most").orderBy(F.desc("score"), "found")
    return made.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   lower: int = 80, upper: int = 100) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels whose
    score lies between ``lower`` and ``upper`` percent of the positive's.

    ``vectors`` has id and label (whole numbers) and ``vector`` (whole numbers as doubles);
    scores are inner products and must fit into a long. An anchor's positives are the rows of
    its label with the highest scores. Returns anchor_id, positive_id, rank from 1,
    negative_id, positive_score and negative_score; equal scores rank by id.

    Rows with a null id, label, vector or component take no part, a vector meets only those of
    its length, and never rows of its own id. Of repeated anchors one is asked; as candidates,
    repeated rows count each for themselves. Negative scores of a positive leave its window empty.
    """
    whole = F.forall("vector", lambda x: x.isNotNull()) & F.col("id").isNotNull() & F.col("label").isNotNull()
    anchors = vectors.where(is_anchor)
    vectors, anchors = (t.where(whole).select(F.col("id").cast("long"), F.col("label").cast("long"), "vector") for t in (vectors, anchors))
    anchors = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("one")).select("id", "one.*")
    unbounded = [F.lit(True).alias("same"), F.lit(NONE).alias("least"), F.lit(-NONE).alias("most")]
    near = _first(anchors.select("*", *unbounded), vectors, positives).select(
        "id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    # Whole-number division cuts toward zero, which is the right way for scores above zero.
    shared_dir(vectors.sparkSession)
    near = near.where("positive_score >= 0").withColumn("most", F.expr(f"positive_score * {upper} div 100")).checkpoint()
    windows = near.select(
        "id", F.expr(f"(positive_score * {lower} + 99) div 100").alias("least"), "most").distinct()
    asked = anchors.join(windows, "id").select("*", F.lit(False).alias("same"))
    return near.join(_first(asked, vectors, negatives), ["id", "most"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
