"""Groups of documents whose sets of word shingles overlap, by a blocked sparse matrix product.

The matrix has a row for each different set and a column for each shingle; its product with
its transpose counts the shingles that two sets share. Almost all of that product is left out:
two similar sets differ in few shingles, a number that follows from their sizes. When the
columns are dealt into more parts than that, the sets agree on a whole part. Sets that agree on
a part, directly or through others, make up a block, and only blocks are multiplied.

Within a block, rows that are linked already needn't be compared with each other, so a large
group of near copies costs little more than one pass. Blocks too large for one task are cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.llm.components import component_roots, smallest_linked
from zoneflow.llm.tables import read_documents
from zoneflow.llm.word_hashes import Texts, mix, run_hashes, window_hashes
from zoneflow.operators.dims import broadcast_bounded
from zoneflow.session import shared_dir, ship_package

# Shingles that one task multiplies, and texts that are worked on at once.
TILE_SHINGLES = 1 << 20
ROWS_AT_ONCE = 256
# Greatest size of one level by that of the level below.
GROWTH = 1.35
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The hashes of each text's different shingles, ascending. A text with fewer words is one shingle."""
    words = Texts(texts)
    every = window_hashes(words.codes, width)
    first = words.first
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < width))
    whole = dict(zip(short.tolist(), run_hashes(words.codes, first[short], first[short + 1])))
    return [np.array([whole[i]]) if i in whole else np.unique(every[a:max(a, b - width + 1)])
            for i, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist()))]


def set_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a set."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


class Parts:
    """Keys of which two sets have one in common if they share at least ``percent`` of their union.

    Sizes are cut into levels. A pair meets at the level of its larger set, so a set has keys for
    its own level and, if it is large enough for a partner there, for the next.
    """

    def __init__(self, percent: int):
        self.percent, self.limits = percent, [1]

    def level(self, size: int) -> int:
        while self.limits[-1] < size:
            last = self.limits[-1]
            self.limits.append(max(int(last * GROWTH), -(-last * 100 // self.percent), last + 1))
        return int(np.searchsorted(self.limits, size))

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        size, own = len(shingles), self.level(len(shingles))
        smallest_above = self.limits[own] + 1
        levels = [own] if 100 * size < self.percent * smallest_above else [own, self.level(smallest_above)]
        found = [np.zeros(0, np.uint64)]
        spread = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
        for level in levels:
            # Shingles in which two sets of this level can differ at most; without any, they are equal.
            differ = 2 * self.limits[level] * (100 - self.percent) // (100 + self.percent)
            if not differ:
                continue
            parts = differ + 2 + differ // 64
            part = (spread % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            filled, starts = np.unique(part[order], return_index=True)
            content = np.zeros(parts, np.uint64)
            content[filled] = np.add.reduceat(shingles[order], starts)
            # A pair agrees on a filled part if either set has more of these than they can differ in.
            use = filled if len(filled) > differ else np.arange(parts)
            found.append(mix(mix(content[use]) + (use + (level << 40)).astype(np.uint64)))
        return np.concatenate(found)


def linked_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same sets as all pairs which share at least ``percent`` of their union."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    columns = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    here, mark = np.arange(len(order)), np.zeros(columns.max() + 1, bool)
    # ``here``: rows still in the matrix; ``free``: those of them that no link has reached.
    free = np.ones(len(order), bool)
    left, right, waiting = [], [], []
    while True:
        if not waiting:
            if not free.any():
                break
            at = int(free.argmax())
            free[at] = False
            waiting.append((here[at], columns[starts[at]:starts[at] + sizes[at]]))
        row, own = waiting.pop()
        # Sets outside these sizes can't share enough.
        low, high = np.searchsorted(sizes, [-(-len(own) * percent // 100), len(own) * 100 // percent + 1])
        if low < high:
            mark[own] = True
            stop = starts[high - 1] + sizes[high - 1]
            shared = np.add.reduceat(mark[columns[starts[low]:stop]], starts[low:high] - starts[low], dtype=np.int64)
            mark[own] = False
            near = free[low:high] & (100 * shared >= percent * (len(own) + sizes[low:high] - shared))
            for at in np.flatnonzero(near) + low:
                left.append(row)
                right.append(here[at])
                free[at] = False
                waiting.append((here[at], columns[starts[at]:starts[at] + sizes[at]]))
        if 2 * free.sum() < len(free):
            columns = columns[np.repeat(free, sizes)]
            here, sizes = here[free], sizes[free]
            starts, free = np.cumsum(sizes) - sizes, np.ones(len(here), bool)
    return order[np.array(left, np.int64)], order[np.array(right, np.int64)]


def _multiplied(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links ``a``, ``b`` among the sets of each block that stand in one tile. ``rows``: block, node, shingles and the tile's keys."""
    def links(tile: pa.Table) -> pa.Table:
        blocks, nodes = tile["block"].to_numpy(), tile["node"].to_numpy()
        order = np.lexsort((nodes, blocks))
        # A set may have been sent for two reasons.
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(nodes[order]) != 0) | (np.diff(blocks[order]) != 0)
        order = order[new]
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for some in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
            if len(some) > 1:
                left, right = linked_sets([np.frombuffer(tile["shingles"][int(i)].as_py(), np.uint64) for i in some], percent)
                a.append(nodes[some[left]])
                b.append(nodes[some[right]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return rows.select("block", "node", "shingles", *keys).groupBy(*keys).applyInArrow(links, "a long, b long")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id``: the smallest doc_id reachable through documents
    whose sets of ``width``-word shingles share at least ``percent`` of their union.

    Letters A-Z count as lower case, words end at ASCII white space, and a text with fewer words
    is one shingle. Texts that are null or have no words, and rows without a doc_id, are linked
    with nothing and keep their doc_id. Rows that repeat, and all documents with the same set, count as
    one. Shingles and sets are compared by 64 bits of hash. Lower percentages stay
    exact but rule out less.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.translate(F.col("text").cast("string"), CAPITALS, SMALL).alias("text"))

    def in_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE)
                yield some, shingle_sets(some.column("text"), width)

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts(percent)
        for batch, sets in in_sets(batches):
            keys = [parts.keys(s).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_hash(s) for s in sets], pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "node", "keys"])

    made = docs.mapInArrow(summaries, "doc_id long, n_shingles long, node long, keys array<long>").checkpoint()
    nodes = made.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.first("n_shingles").alias("size"), F.first("keys").alias("keys"))

    def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of the sets that share a key here, one goes on under it; links to the others go their own way.
        for batch in batches:
            lists = batch.column("keys")
            keys, owner = lists.flatten().to_numpy(), np.repeat(batch.column("node").to_numpy(), lists.value_lengths().to_numpy())
            order = np.lexsort((owner, keys))
            keys, owner = keys[order], owner[order]
            first = np.ones(len(keys), bool)
            first[1:] = keys[1:] != keys[:-1]
            leader = owner[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
            a, b = smallest_linked(owner[~first], leader[~first]) if not first.all() else (keys[:0], keys[:0])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate((keys[first], a))), pa.array(np.concatenate((owner[first], a))),
                                              pa.array(np.concatenate((owner[first], b)))], names=["key", "a", "b"])

    met = nodes.select("node", "keys").mapInArrow(meetings, "key long, a long, b long")
    met = met.withColumn("b", F.least("b", F.min("a").over(Window.partitionBy("key")))).where("a <> b").select("a", "b")
    found = component_roots(met)
    blocks = found.select("node", F.col("root").alias("block")).union(found.select("root", "root").distinct())
    blocks = nodes.select("node", "least", "size").join(blocks, "node").checkpoint()

    weights = blocks.groupBy("block").agg(F.ceil(F.sum("size") / TILE_SHINGLES).alias("slices"))
    packs = max(1, -(-(blocks.agg(F.sum("size")).first()[0] or 0) // TILE_SHINGLES))
    blocks = blocks.join(weights, "block").withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))
    members = docs.join(broadcast_bounded(blocks.withColumnRenamed("least", "doc_id")), "doc_id")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in in_sets(batches):
            # One doc_id may stand for several texts.
            right = pa.array(np.array([set_hash(s) for s in sets], np.int64) == batch.column("node").to_numpy())
            columns = [batch.column(c) for c in ("block", "node", "slices", "slice")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["block", "node", "slices", "slice", "shingles"]).filter(right)

    matrix = members.select("text", "block", "node", "slices", "slice").mapInArrow(
        rows, "block long, node long, slices long, slice long, shingles binary")
    # The first slice of a cut block goes to all its tiles, which links groups that were cut.
    tiles = F.when(F.col("slice") == 0, F.sequence(F.lit(0), F.col("slices") - 1)).otherwise(F.array("slice"))
    pack = F.when(F.col("slices") == 1, F.pmod(F.xxhash64("block"), F.lit(packs))).otherwise(F.col("block"))
    links = _multiplied(matrix.withColumns({"pack": pack, "tile": F.explode(tiles)}), ["pack", "tile"], percent).checkpoint()
    roots = component_roots(links)

    cut = blocks.where("slices > 1")
    if not cut.isEmpty():
        # In a cut block, any pair not linked yet has a set outside the largest group: these meet all others.
        groups = cut.join(roots, "node", "left").select("block", "node", "size", F.coalesce("root", "node").alias("root"))
        largest = groups.groupBy("block", "root").agg(F.count("*").alias("n")).groupBy("block").agg(F.max_by("root", F.struct("n", "root")).alias("largest"))
        others = groups.join(largest, "block").where("root <> largest")
        columns = others.groupBy("block").agg(F.ceil(F.sum("size") / TILE_SHINGLES).alias("columns"))
        others = others.join(columns, "block").select("node", F.pmod(F.xxhash64("node"), "columns").alias("column"))
        every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        whole = matrix.join(columns, "block")
        across = whole.select("block", "node", "shingles", "slice", every("columns").alias("column")).union(
            whole.join(others, "node").select("block", "node", "shingles", every("slices").alias("slice"), "column"))
        roots = component_roots(links.union(_multiplied(across.withColumn("pack", F.col("block")), ["pack", "slice", "column"], percent)))

    named = nodes.select("node", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = named.join(named.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "component_id")
    linked = made.where("n_shingles > 0 and doc_id is not null").join(named, "node")
    alone = made.where("n_shingles = 0 or doc_id is null").withColumn("component_id", F.col("doc_id"))
    return linked.select("doc_id", "n_shingles", "component_id").union(alone.select("doc_id", "n_shingles", "component_id"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_documents(spark, root), width=3, percent=90)
