"""Exact search for the vectors with the highest inner products, by ball trees.

Vectors are dealt into shards. Each shard is cut into balls of nearby vectors, halved
again and again. No vector in a ball can score higher with a query q than
q . centre + |q| * radius, so the search opens the ball with the highest bound first
and leaves out those below the query's k-th best score so far. One shard is searched
ahead; its k-th scores are passed on to the search of all others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.session import ship_package

# Vectors of a shard, queries of a block, and vectors of an undivided ball.
SHARD_ROWS = 50_000
BLOCK_ROWS = 2_000
BALL_ROWS = 256
EXACT = float(1 << 53)


class BallTree:
    """``points``: whole-numbered vectors, one a row, with their ids."""

    def __init__(self, points: np.ndarray, ids: np.ndarray):
        self.balls: list[tuple] = []
        self.points, self.ids = points, ids
        self.divide(np.arange(len(points)))

    def divide(self, rows: np.ndarray) -> int:
        part = self.points[rows]
        centre = part.mean(axis=0)
        away = np.sqrt(((part - centre) ** 2).sum(axis=1))
        at = len(self.balls)
        self.balls.append(())
        halves = ()
        if len(rows) > BALL_ROWS:
            far = part[away.argmax()]
            other = part[((part - far) ** 2).sum(axis=1).argmax()]
            order = np.argpartition(part @ (other - far), len(rows) // 2)
            halves = self.divide(rows[order[:len(rows) // 2]]), self.divide(rows[order[len(rows) // 2:]])
        # Some room for rounding keeps the bound above every true score.
        self.balls[at] = centre, away.max() * (1 + 1e-9) + 1e-6, rows[np.argsort(self.ids[rows])], halves
        return at

    def search(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's best k points whose score reaches its floor, in
        order; an empty place has id -1. ``own``: the id each query must not find."""
        scores = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), -1, np.int64)
        norms = np.sqrt((queries ** 2).sum(axis=1))
        whole = queries.astype(np.int64) if np.abs(queries).max(initial=0) * np.abs(self.points).max(initial=0) \
            * queries.shape[1] >= EXACT else None
        everyone = np.arange(len(queries))
        heap = [(0.0, 0, everyone, np.full(len(queries), np.inf))]
        while heap:
            _, at, active, bound = heapq.heappop(heap)
            _, _, rows, halves = self.balls[at]
            # Equal scores stay in play, for a smaller id may win the place.
            active = active[bound >= np.maximum(scores[active, -1], floor[active])]
            if not len(active):
                continue
            for half in halves:
                centre, radius = self.balls[half][:2]
                most = queries[active] @ centre + norms[active] * radius
                most += np.abs(most) * 1e-9
                heapq.heappush(heap, (-most.max(), half, active, most))
            if not halves:
                ids = self.ids[rows]
                if whole is None:
                    made = queries[active] @ self.points[rows].T
                else:
                    made = (whole[active] @ self.points[rows].astype(np.int64).T).astype(np.float64)
                made[(ids[None, :] == own[active][:, None]) | (made < floor[active][:, None])] = -np.inf
                some = np.flatnonzero(made.max(axis=1) >= scores[active, -1])
                active, made = active[some], made[some]
                # Points stand by id, so a stable order gives ties to the smaller one.
                best = np.argsort(-made, axis=1, kind="stable")[:, :k]
                both = np.hstack((scores[active], np.take_along_axis(made, best, 1)))
                names = np.hstack((found[active], np.where(np.isneginf(both[:, k:]), -1, ids[best])))
                order = np.lexsort((names, -both), axis=1)[:, :k]
                scores[active] = np.take_along_axis(both, order, 1)
                found[active] = np.take_along_axis(names, order, 1)
        return scores, found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def highest_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each row of ``queries`` the k rows of ``vectors`` with the highest inner product.

    Both tables hold ``id`` (long) and ``vector`` (an array of whole numbers, as
    doubles); scores are whole numbers too and must fit into a long. Returns query_id,
    rank from 1, id and score; equal scores rank by id. A vector is compared only with
    those of its length and never with rows of its own id. Rows with a null id, null
    vector or null component take no part, and repeated rows count each for themselves.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.col("vector").isNotNull() & F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    vectors, queries = (t.select("id", "vector", F.size("vector").alias("length")).where(whole) for t in (vectors, queries))
    n, asked, at_once = vectors.count(), queries.count(), spark.sparkContext.defaultParallelism
    shards, blocks = max(n // SHARD_ROWS, min(at_once, n // 1000), 1), max(asked // BLOCK_ROWS, 1)
    dealt = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard")
    every = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    points = vectors.select(F.col("length").alias("length"), F.col("id").alias("point_id"), F.col("vector").alias("point"), dealt)
    asked = queries.select("length", "id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"))

    def search(asked: pa.Table, points: pa.Table) -> pa.Table:
        own = asked["id"].to_numpy()
        scores, found = np.zeros((len(own), 0)), np.zeros((len(own), 0), np.int64)
        if len(own) and len(points):
            tree = BallTree(_matrix(points["point"]), points["point_id"].to_numpy())
            scores, found = tree.search(_matrix(asked["vector"]), own, asked["floor"].to_numpy(), k)
        hit = ~np.isneginf(scores)
        return pa.table({"query_id": np.repeat(own, hit.sum(axis=1)), "id": found[hit], "score": scores[hit].astype(np.int64)})

    def searched(asked: DataFrame, points: DataFrame) -> DataFrame:
        keys = ["length", "shard", "block"]
        return asked.groupBy(*keys).cogroup(points.groupBy(*keys)).applyInArrow(
            search, "query_id long, id long, score long")

    spread = points.select("*", every("block", blocks))
    first = searched(asked.select("*", F.lit(0).alias("shard"), F.lit(float("-inf")).alias("floor")), spread.where("shard = 0"))
    # What k vectors of one shard reach, the k best of all reach too.
    reached = (first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
               .where(F.col("n") >= k).select(F.col("query_id").alias("id"), F.col("least").cast("double").alias("floor")))
    ahead = asked.join(reached, "id", "left").fillna(float("-inf"), ["floor"]).select(
        "length", "id", "vector", "block", "floor", every("shard", shards))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (searched(ahead, spread).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the highest inner product, in steps of 1/1024."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").where(finite).select(
        F.col("vec_id").alias("id"), whole.alias("vector"))
    return highest_inner_products(vectors, vectors.where(F.col("id") % 100 == 0), 10).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
