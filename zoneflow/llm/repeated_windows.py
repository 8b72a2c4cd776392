"""Removal of text that the corpus holds earlier: level-wise doubling of repeated windows.

A window of n words can only repeat if the window of half its length that it holds
repeats. So each text first names short windows, one for every place a long one can
stand at: the smallest hash among the short windows inside it, which equal long
windows share. Only long windows around short ones that occur twice are hashed and
compared themselves.

Documents are dealt into blocks of a few megabytes by their id. A block sends the
hashes it holds to shards by value, each of them once, packed in one row for each
shard; the shards answer. A window that a third of all documents hold costs a shard
one entry a block. Every pass reads the same shuffle of the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.tables import read_documents
from zoneflow.llm.word_hashes import Texts, minimisers, mix, smallest_in, window_hashes
from zoneflow.session import ship_package

# Text that one task step works on, and text whose hashes one shard compares.
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 32 << 20


class Windows:
    """The windows of ``length`` words in a block of documents, in order of doc_id and place."""

    def __init__(self, docs: pa.Table, length: int):
        self.docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = Texts(self.docs["text"])
        self.length, self.half = length, max(1, length // 2)
        self.places = np.flatnonzero(self.texts.within(length))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the chosen windows of half length, once for each occurrence, and
        for each full window the one it is known by."""
        short = window_hashes(self.texts.codes, self.half)
        width = self.length - self.half + 1
        known_by = smallest_in(short, width)
        inside = np.zeros(len(known_by), bool)
        inside[self.places] = True
        chosen = short[minimisers(short, width, inside)]
        return chosen, known_by[self.places]

    def hashes(self) -> np.ndarray:
        return window_hashes(self.texts.codes, self.length)[self.places]

    def doc_ids(self) -> np.ndarray:
        """The document of each window."""
        last = np.iinfo(np.int64).max  # documents without an id come last
        ids = pc.fill_null(self.docs["doc_id"].cast(pa.int64()), last).to_numpy()
        return np.repeat(ids, np.diff(self.texts.first))[self.places]


def _packed(block: int, hashes: np.ndarray, shards: int, **more: np.ndarray) -> pa.Table:
    """One row for each shard that has hashes of this block; ``hashes`` ascend."""
    shard = (hashes >> np.uint64(40)).astype(np.int64) * shards >> 24
    cuts = np.flatnonzero(np.diff(shard, prepend=-1))
    bounds = [*cuts.tolist(), len(hashes)]
    pack = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
    return pa.table({"shard": pa.array(shard[cuts], pa.int64()), "block": pa.array(np.full(len(cuts), block), pa.int64()),
                     "hashes": pack(hashes), **{k: pack(v) for k, v in more.items()}})


def _unpacked(rows: pa.Table, column: str, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column, and the row each came from."""
    parts = [np.frombuffer(x.as_buffer(), dtype) for x in rows[column]]
    return (np.concatenate(parts) if parts else np.zeros(0, dtype)), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def _answer(rows: pa.Table, hashes: np.ndarray, source: np.ndarray) -> pa.Table:
    """Each row's block with those of its hashes that are given, in the order of ``source``."""
    bounds = np.searchsorted(source, np.arange(len(rows) + 1))
    return pa.table({"block": rows["block"], "found": pa.array(
        [hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())})


def _found(answers: pa.Table) -> np.ndarray:
    return np.sort(_unpacked(answers, "found", np.uint64)[0])


def _among(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Whether each value is in an ascending array."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)] == values


def _repeated_short(rows: pa.Table) -> pa.Table:
    """Hashes that more than one block of a shard holds."""
    hashes, source = _unpacked(rows, "hashes", np.uint64)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    twice = np.zeros(len(hashes), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return _answer(rows, hashes[twice], source[twice])


def _later(rows: pa.Table) -> pa.Table:
    """Hashes of windows that a document with a smaller id in another block holds too."""
    hashes, source = _unpacked(rows, "hashes", np.uint64)
    checks, _ = _unpacked(rows, "checks", np.uint32)
    ids, _ = _unpacked(rows, "ids", np.int64)
    order = np.lexsort((ids, checks, hashes))
    same = (hashes[order[1:]] == hashes[order[:-1]]) & (checks[order[1:]] == checks[order[:-1]])
    later = np.zeros(len(hashes), bool)
    later[order[1:][same]] = True
    return _answer(rows, hashes[later], source[later])


def remove_repeated_windows(docs: DataFrame, length: int = 20) -> DataFrame:
    """Cut every word out of ``docs`` that a window of ``length`` words covers whose
    words also start earlier: in a document with a smaller id, or earlier in the same.

    Returns doc_id, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by
    one space. Windows are judged on the input. Texts that are null, empty or shorter
    than a window lose nothing. Rows that share a doc_id count as one document's parts,
    ordered by text; rows without an id come after all others. Further columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    at_once = spark.sparkContext.defaultParallelism
    blocks, shards = max(2 * at_once, total // BLOCK_BYTES), max(at_once, total // SHARD_BYTES)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    dealt = docs.select(block, "doc_id", "text").repartition("block")

    def short_windows(key: tuple, part: pa.Table) -> pa.Table:
        return _packed(key[0].as_py(), np.unique(Windows(part, length).anchors()[0]), shards)

    def full_windows(key: tuple, part: pa.Table, answers: pa.Table) -> pa.Table:
        windows = Windows(part, length)
        chosen, known_by = windows.anchors()
        chosen.sort()
        twice = _found(answers), np.unique(chosen[1:][chosen[1:] == chosen[:-1]])
        open_still = _among(known_by, twice[0]) | _among(known_by, twice[1])
        hashes, first = np.unique(windows.hashes()[open_still], return_index=True)
        # A second hash of the same words: 96 bits keep different windows apart in any corpus.
        check = window_hashes(mix(windows.texts.codes), length)[windows.places][open_still][first]
        return _packed(key[0].as_py(), hashes, shards, checks=check.astype(np.uint32),
                       ids=windows.doc_ids()[open_still][first])

    def cut(key: tuple, part: pa.Table, answers: pa.Table) -> pa.Table:
        windows = Windows(part, length)
        hashes = windows.hashes()
        again = np.ones(len(hashes), bool)
        again[np.unique(hashes, return_index=True)[1]] = False
        repeated = windows.places[again | _among(hashes, _found(answers))]
        change = np.zeros(len(windows.texts.codes) + 1, np.int64)
        np.add.at(change, repeated, 1)
        np.subtract.at(change, repeated + length, 1)
        kept = np.cumsum(change[:-1]) == 0
        first = windows.texts.first
        texts = []
        for text, a, b in zip(windows.docs["text"], first, first[1:]):
            words = (text.as_py() or "").encode().split()
            keep = kept[a:b]
            texts.append(b" ".join(words if keep.all() else [w for w, k in zip(words, keep.tolist()) if k]))
        words = np.diff(first)
        sums = np.concatenate(([0], np.cumsum(kept)))
        return pa.table({"doc_id": windows.docs["doc_id"], "n_words": pa.array(words, pa.int64()),
                         "n_removed": pa.array(words - (sums[first[1:]] - sums[first[:-1]]), pa.int64()),
                         "kept": pa.array(texts, pa.binary()).cast(pa.string())})

    answer = "block long, found binary"
    short = dealt.groupBy("block").applyInArrow(short_windows, "shard long, block long, hashes binary")
    twice = short.groupBy("shard").applyInArrow(_repeated_short, answer)
    full = dealt.groupBy("block").cogroup(twice.groupBy("block")).applyInArrow(
        full_windows, "shard long, block long, hashes binary, checks binary, ids binary")
    later = full.groupBy("shard").applyInArrow(_later, answer)
    return dealt.groupBy("block").cogroup(later.groupBy("block")).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")


def deduplicated_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many of them the corpus holds earlier in a run of
    20 words, and a digest of the words left."""
    return remove_repeated_windows(read_documents(spark, root), 20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
