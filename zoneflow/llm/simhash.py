"""Near-duplicate documents by SimHash fingerprints of their word shingles.

Fingerprints that differ in at most t bits are found by a ring of t + 1 segments.
Somewhere on the ring a chain of segments starts whose first l segments together
differ in at most l * t / (t + 1) bits, for every l: so the first segment is equal and
the first two differ in one bit at most. These two make the key under which
fingerprints meet; longer chains are checked next, and all 64 bits last.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.components import component_roots, smallest_linked
from zoneflow.llm.tables import read_documents
from zoneflow.session import shared_dir, ship_package

# For each byte value, which of its bits are set, the highest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
# Pairs of fingerprints that are compared at once.
PAIRS = 1 << 21


def fingerprint(text: str | None, width: int = 4) -> int:
    """64-bit SimHash of a text's shingles of ``width`` words.

    Letters A-Z count as lower case and words end at ASCII white space. Each
    shingle, joined by single spaces, is hashed by XXH64 with seed 42, repeats
    included; a bit is set if more than half of the hashes set it. A text with
    fewer words is one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_digest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    width = min(width, len(words))
    digests = b"".join([xxh64_digest(joined[a:b - 1], 42) for a, b in zip([0, *ends], ends[width - 1:])])
    columns = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    counts = [np.bincount(columns[:, i], minlength=256) @ BITS for i in range(8)]
    return int.from_bytes(np.packbits(2 * np.concatenate(counts) > len(columns)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """doc_id and the fingerprint of each text, its 64 bits held by a signed long."""
    ship_package(docs.sparkSession)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([fingerprint(v.as_py(), width) for v in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(rows, "doc_id long, fingerprint long"))


class Ring:
    """The segments of a fingerprint for one greatest distance."""

    def __init__(self, distance: int):
        self.distance, self.parts = distance, distance + 1
        cuts = [64 * i // self.parts for i in range(self.parts + 1)]
        self.shifts = [np.uint64(c) for c in cuts[:-1]]
        self.widths = [b - a for a, b in zip(cuts, cuts[1:])]
        masks = [((1 << w) - 1) << c for w, c in zip(self.widths, cuts)]
        # By length of the chain and first segment: the bits of a chain.
        self.chains = np.array([[sum(masks[(i + j) % self.parts] for j in range(n)) for i in range(self.parts)]
                                for n in range(self.parts + 1)], np.uint64)

    def segment(self, prints: np.ndarray, i: int) -> np.ndarray:
        i %= self.parts
        return (prints >> self.shifts[i]) & np.uint64((1 << self.widths[i]) - 1)

    def meetings(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys under which fingerprints meet: the row of each, the key, and whether the
        fingerprint only visits it. Of two segments that differ in one bit, the one
        that has the bit visits the other."""
        rows, keys, visits = [], [], []
        everyone = np.arange(len(prints))
        for i in range(self.parts):
            head, tail = self.segment(prints, i), self.segment(prints, i + 1)
            width = self.widths[(i + 1) % self.parts]
            for bit in range(-1, width):
                flip = np.uint64(1 << bit if bit >= 0 else 0)
                here = everyone if bit < 0 else np.flatnonzero(tail & flip)
                rows.append(here)
                key = (head[here] << np.uint64(width)) | (tail[here] ^ flip)
                keys.append(key * np.uint64(self.parts) + np.uint64(i))
                visits.append(np.full(len(here), bit >= 0))
        return np.concatenate(rows), np.concatenate(keys), np.concatenate(visits)

    def near(self, a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Which pairs stay in budget along the chain from their segment ``start``, and over all bits."""
        left = np.arange(len(a))
        differ = a ^ b
        for n in range(3, self.parts + 1):
            budget = n * self.distance // self.parts
            left = left[np.bitwise_count(differ[left] & self.chains[n][start[left]]) <= budget]
        return left[np.bitwise_count(differ[left]) <= self.distance]


def _links(ring: Ring, keys: np.ndarray, visits: np.ndarray, prints: np.ndarray, nodes: np.ndarray):
    """Links that join the same nodes as all near pairs among those that share a key."""
    order = np.lexsort((visits, keys))
    keys, visits, prints, nodes = keys[order], visits[order], prints[order], nodes[order]
    ends = np.searchsorted(keys, keys, side="right")
    hosts = np.flatnonzero(~visits & (ends - np.arange(len(keys)) > 1))
    pairs = np.cumsum(ends[hosts] - hosts - 1)
    a = b = np.zeros(0, np.int64)
    at = done = 0
    while at < len(hosts):
        to = max(at + 1, int(np.searchsorted(pairs, done + PAIRS, side="right")))
        some = hosts[at:to]
        count = ends[some] - some - 1
        left = np.repeat(some, count)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
        found = ring.near(prints[left], prints[right], (keys[left] % np.uint64(ring.parts)).astype(np.int64))
        # Only a tree of each component goes on, so that a large group gives no more links than nodes.
        a, b = smallest_linked(np.concatenate((a, nodes[left[found]])), np.concatenate((b, nodes[right[found]])))
        at, done = to, int(pairs[to - 1])
    return a, b


def near_duplicate_groups(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, ``fingerprint`` (signed long) and ``component_id``: the smallest doc_id
    that is reachable through fingerprints which differ in at most ``distance`` bits.

    Rows with equal fingerprints count as one node, so copies cost nothing further.
    Empty and null texts have fingerprint 0 and are linked like others. Rows without a
    doc_id get a component too, but never name one: it is null if no row near them has an id.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    ship_package(spark)
    ring = Ring(distance)
    prints = fingerprints(docs, width).checkpoint()
    # Nodes are named by their smallest document; those without any come last.
    nameless = (1 << 63) - 1
    nodes = prints.groupBy("fingerprint").agg(F.coalesce(F.min("doc_id"), F.lit(nameless)).alias("node"))

    def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            row, key, visits = ring.meetings(values.view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(visits), pa.array(values[row]),
                 pa.array(batch.column("node").to_numpy()[row])], names=["key", "visits", "fingerprint", "node"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := list(batches):
            met = pa.Table.from_batches(parts)
            a, b = _links(ring, met["key"].to_numpy().view(np.uint64), met["visits"].to_numpy(),
                          met["fingerprint"].to_numpy().view(np.uint64), met["node"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    met = nodes.mapInArrow(meetings, "key long, visits boolean, fingerprint long, node long").repartition("key")
    roots = component_roots(met.mapInArrow(links, "a long, b long"))
    named = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", "fingerprint", F.nullif("component_id", F.lit(nameless)).alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, in hexadecimal, and the group of near duplicates it belongs to."""
    return near_duplicate_groups(read_documents(spark, root)).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
