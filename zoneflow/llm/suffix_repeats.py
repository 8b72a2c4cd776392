"""Passages that stand in more than one document, by a sparse suffix array.

Every window of words is known by one suffix, the one whose first words have the smallest
hash near the window's beginning; it is the same in every copy of the window. These
suffixes of all documents are sorted by their words. Copies of a window then lie within a
run of suffixes with a long common beginning, so only windows that the next suffix
reaches as well are hashed, and compared inside the run. Runs that go on in another
partition send what is still open to a grouping by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.llm.tables import read_documents
from zoneflow.llm.word_hashes import Texts, mix, run_hashes, smallest_in, window_hashes
from zoneflow.session import materialize, ship_package

# Words whose hash selects a suffix.
SELECTING = 4
# The part of a window that its suffix holds at least.
SHORTEST = 3 * SELECTING
# Text whose suffixes are made at once, and suffixes compared at once, which bound the memory of a task.
STEP_BYTES = 2 << 20
STEP_SUFFIXES = 1 << 14
# Bytes that stand for a word in a suffix.
WORD_BYTES = 3
PLACE = np.uint64((1 << 32) - 1)
SUFFIX = "right binary, left binary, doc_id long, at long"
FOUND = "window long, doc_id long, first long, last long, low long, high long"


def kept_suffixes(docs: pa.RecordBatch, least: int) -> pa.Table:
    """The chosen suffixes of some documents, as far as the windows known by them reach, and the
    words before them from where the first of these windows begins; each word as a few bytes of its hash."""
    texts = Texts(docs.column("text"))
    hashes = window_hashes(texts.codes, SELECTING)
    # With the place in its lower half, the smallest value names the first of equal hashes.
    smallest = smallest_in(hashes & ~PLACE | np.arange(len(hashes), dtype=np.uint64), least - SHORTEST + 1)
    windows = np.flatnonzero(texts.within(least))
    places = (smallest[windows] & PLACE).astype(np.int64)
    begin = windows[np.diff(places, prepend=-1) != 0]
    last = np.diff(places, append=-1) != 0
    end, places = windows[last] + least, places[last]
    doc = np.searchsorted(texts.first, places, side="right") - 1
    # Three bytes keep the sort small; one in 16 million pairs of different words passes for equal.
    words = (texts.codes >> np.uint64(64 - 8 * WORD_BYTES)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, -WORD_BYTES:]

    def between(low: np.ndarray, high: np.ndarray) -> pa.Array:
        bounds = np.concatenate(([0], np.cumsum(high - low)))
        at = np.arange(bounds[-1]) + np.repeat(low - bounds[:-1], high - low)
        return pa.Array.from_buffers(pa.binary(), len(low), [
            None, pa.py_buffer((bounds * WORD_BYTES).astype(np.int32)), pa.py_buffer(words[at].tobytes())])

    return pa.table({"right": between(places, end), "left": between(begin, places),
                     "doc_id": docs.column("doc_id").take(pa.array(doc)), "at": pa.array(places - texts.first[doc])})


def word_codes(data: bytes | pa.Buffer) -> np.ndarray:
    parts = np.frombuffer(data, np.uint8).reshape(-1, WORD_BYTES)
    return parts @ (1 << 8 * np.arange(WORD_BYTES, dtype=np.uint64)[::-1]).astype(np.uint64)


def common(a: np.ndarray, a_at: np.ndarray, b: np.ndarray, b_at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many words the runs of ``a`` and of ``b`` that begin at some places have in common, up to ``sizes``."""
    same, going = np.zeros(len(sizes), np.int64), np.arange(len(sizes))
    step = 0
    while len(going):
        going = going[sizes[going] > step]
        going = going[a[a_at[going] + step] == b[b_at[going] + step]]
        step += 1
        same[going] = step
    return same


def shared_windows(suffixes: pa.Table, edges: list[bytes], least: int) -> pa.Table:
    """Stretches of the documents whose windows of ``least`` words another document holds too,
    from all suffixes of a partition that share their beginning.

    ``edges`` are the partition's outermost suffixes. A window that they reach may stand in other
    partitions too. Such windows have their hash in ``window``: one row for each place while only one
    document is known to hold it, else one row without a place. ``low`` and ``high`` are the
    smallest and the largest doc_id that hold the window, or for a stretch one other document, twice.
    """
    size = lambda name: pc.binary_length(suffixes[name]).to_numpy().astype(np.int64) // WORD_BYTES
    before, after, doc = size("left"), size("right"), suffixes["doc_id"].to_numpy()
    codes = word_codes(b"".join(x for pair in zip(suffixes["left"].to_pylist(), suffixes["right"].to_pylist()) for x in pair))
    begin = np.cumsum(before + after) - before - after
    right = begin + before
    near = common(codes, right[:-1], codes, right[1:], np.minimum(after[:-1], after[1:]))
    beyond = np.zeros(len(doc), np.int64)
    for edge in map(word_codes, edges):
        beyond = np.maximum(beyond, common(codes, right, edge, np.zeros(len(doc), np.int64), np.minimum(after, len(edge))))
    reach = np.maximum(beyond, np.maximum(np.append(near, 0), np.append(0, near)))

    # The first windows of a suffix need the least of the words after it.
    count = np.maximum(reach + before - least + 1, 0)
    row = np.repeat(np.arange(len(doc)), count)
    step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    hashes = run_hashes(mix(codes), begin[row] + step, begin[row] + step + least)
    order = np.argsort(hashes, kind="stable")
    new = np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0
    groups, holder = np.flatnonzero(new), doc[row]
    group = np.empty(len(row), np.int64)
    group[order] = np.cumsum(new) - 1
    low, high = (pick.reduceat(holder[order], groups) if len(groups) else holder for pick in (np.minimum, np.maximum))
    shared = low[group] < high[group]
    still_open = step <= (beyond + before - least)[row]
    first = (suffixes["at"].to_numpy() - before)[row] + step

    # Windows of one suffix that follow each other are one stretch.
    hit = np.flatnonzero(shared)
    starts = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(row[hit], prepend=-1) != 0))
    ends = np.append(starts[1:], len(hit))[:len(starts)] - 1
    other = np.where(low[group[hit]] == holder[hit], high[group[hit]], low[group[hit]])
    other = np.minimum.reduceat(other, starts) if len(starts) else other
    alone = np.flatnonzero(still_open & ~shared)
    known = np.unique(group[still_open & shared])
    window = hashes[order[groups]].view(np.int64)
    nulls = lambda n: pa.nulls(n, pa.int64())
    names = [column.split()[0] for column in FOUND.split(", ")]
    return pa.concat_tables(pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names) for columns in (
        (nulls(len(starts)), holder[hit[starts]], first[hit[starts]], first[hit[ends]] + least, other, other),
        (window[group[alone]], holder[alone], first[alone], first[alone] + least, holder[alone], holder[alone]),
        (window[known], *[nulls(len(known))] * 3, low[known], high[known])))


def repeated_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """Passages of ``least`` or more words (white-space separated, unchanged) that another document holds too.

    Returns doc_id, ``first_word``, ``last_word`` (exclusive, counted from 0) and
    ``other_doc``, one document with such a passage. Passages that overlap or touch are
    one row. Passages a document repeats only within itself aren't listed. Null, empty and
    short texts, and rows without a doc_id, have none; rows that share an id are one document.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // STEP_BYTES, prepend=-1))
            for low, high in zip(cuts, [*cuts[1:], len(batch)]):
                yield from kept_suffixes(batch.slice(low, high - low), least).to_batches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := [b for b in batches if len(b)]:
            part = pa.Table.from_batches(parts)
            edges = [part["right"][i].as_py() for i in (0, len(part) - 1)]
            # Suffixes with the same beginning stay together.
            start = pc.binary_slice(part["right"], 0, SHORTEST * WORD_BYTES).combine_chunks()
            turns = np.flatnonzero(pc.not_equal(start[1:], start[:-1]).to_numpy(zero_copy_only=False)) + 1
            cuts = [0, *turns[np.diff(turns // STEP_SUFFIXES, prepend=0) != 0].tolist(), len(part)]
            for low, high in zip(cuts, cuts[1:]):
                yield from shared_windows(part.slice(low, high - low), edges, least).to_batches()

    order = ["right", "doc_id", "at"]
    kept = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(suffixes, SUFFIX)
    # The document and place split suffixes that very many documents share over partitions.
    compared = materialize(kept.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, FOUND), "repeated-passages")
    # A partition sends a window that several of its documents hold once, so no hash has many rows.
    place = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "first", "last"))
    across = (compared.where("window is not null").groupBy("window")
              .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.collect_list(place).alias("places"))
              .where("low < high").select("low", "high", F.inline("places"))
              .select("doc_id", "first", "last", F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("other")))
    found = compared.where("window is null").select("doc_id", "first", "last", F.col("low").alias("other")).union(across)

    along = Window.partitionBy("doc_id").orderBy("first", "last")
    reached = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    return (found.withColumn("apart", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("apart").over(along)).groupBy("doc_id", "passage")
            .agg(F.min("first").alias("first_word"), F.max("last").alias("last_word"), F.min("other").alias("other_doc"))
            .drop("passage"))


def passages_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words and more that several documents share."""
    return repeated_passages(read_documents(spark, root), 50)
