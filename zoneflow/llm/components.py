"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.session import shared_dir


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some links but the smallest of each component, each with that smallest node."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[x], label[y])
        lower = label.copy()
        # The labels themselves are lowered too, so that whole trees move at once.
        for at in (x, y, label[x], label[y]):
            np.minimum.at(lower, at, least)
        lower = lower[lower]
        if np.array_equal(lower, label):
            break
        label = lower
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``) but the smallest
    of each component, which is the root.

    Every round links each node's larger neighbours to its smallest one, then the node
    and its smaller neighbours likewise, until nothing changes; the number of links
    never grows. Each round is written to the shared checkpoint folder. Links that
    repeat, lead from a node to itself or lack an end change nothing.
    """
    shared_dir(links.sparkSession)

    def toward_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        ends = edges.select("a", "b")
        if larger:
            ends = ends.union(edges.select("b", "a"))
        # With a > b in every link, the rows as they are list each node's smaller neighbours.
        least = ends.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        moved = ends.join(least, "a")
        if larger:
            found = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            found = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(moved.select("a", "least"))
        return found.where("a > b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first())

    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before, now = None, state(edges)
    while now != before:
        edges = toward_smallest(toward_smallest(edges, True), False).checkpoint()
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
