"""Token counts that follow edits without counting whole texts again.

A text is cut into segments of a few hundred characters, only before a single space
between two other characters: no piece that is tokenised separately reaches across
such a place, so the counts of the segments add up to the count of the text. They are the
leaves of a binary tree of sums. An edit touches the segments it lies in and those
whose cut it unmakes; these are encoded again, and the sums above them follow.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from zoneflow.llm.bpe import default_vocabulary, read_rank_file, split_pattern
from zoneflow.llm.secrets import find_secrets
from zoneflow.llm.tables import read_documents
from zoneflow.session import ship_package

NUMBERS = ArrayType(IntegerType())
# Characters after which a segment ends at the next place that allows it.
SEGMENT = 400
CUT = re.compile(r"\S (?=\S)")


@lru_cache(maxsize=2)
def encoding(rank_file: bytes):
    """The vocabulary's encoder, built once per worker process."""
    import base64

    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=split_pattern(r"\s", r"\p{L}", r"\p{N}"), mergeable_ranks=ranks, special_tokens={})


class CountedText:
    """A text, where its segments end, and the tree of their token counts: node i has the
    children 2i and 2i + 1, node 1 is the whole text."""

    def __init__(self, text: str, count, ends: list[int] | None = None, sums: list[int] | None = None):
        self.text, self.count, self.encoded = text, count, 0
        if ends is None:
            ends, at = [], 0
            while found := CUT.search(text, at + SEGMENT):
                at = found.end() - 1
                ends.append(at)
            ends.append(len(text))
            leaves = 1 << (len(ends) - 1).bit_length()
            counts = [count(text[a:b]) for a, b in zip([0, *ends], ends)]
            sums = [0] * leaves + counts + [0] * (leaves - len(ends))
            for i in range(leaves - 1, 0, -1):
                sums[i] = sums[2 * i] + sums[2 * i + 1]
        self.ends, self.sums = ends, sums

    @property
    def tokens(self) -> int:
        return self.sums[1]

    def edit(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace stretches [start, end) of the text, given in order and without overlap."""
        pieces, ends, at, shift = [], [], 0, 0
        starts = [0, *self.ends[:-1]]
        i, leaf, leaves = 0, 0, len(self.sums) // 2
        while leaf < len(starts):
            first, low = leaf, starts[leaf]
            part, done = [], low
            # A cut stands while the characters before and after its space are untouched.
            while i < len(edits) and edits[i][0] <= self.ends[leaf] + 1:
                start, end, new = edits[i]
                part += [self.text[done:start], new]
                done, i = end, i + 1
                while leaf + 1 < len(starts) and self.ends[leaf] <= end:
                    leaf += 1
            if done > low or part:
                part.append(self.text[done:self.ends[leaf]])
                fresh = "".join(part)
                shift += len(fresh) - (self.ends[leaf] - low)
                self.encoded += len(fresh)
                # The first of the segments takes the whole stretch; the others stay as empty ones.
                for k, tokens in enumerate([self.count(fresh), *[0] * (leaf - first)]):
                    self.change(leaves + first + k, tokens)
                pieces.append(fresh)
            else:
                pieces.append(self.text[low:self.ends[leaf]])
            ends += [self.ends[leaf] + shift] * (leaf - first + 1)
            leaf += 1
        self.text, self.ends = "".join(pieces), ends

    def change(self, node: int, tokens: int) -> None:
        """Set a leaf's count and carry the difference up to the root."""
        more = tokens - self.sums[node]
        while node and more:
            self.sums[node] += more
            node //= 2


def count_tokens(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``docs`` with ``segment_ends`` and ``token_sums``, the tree of each text's token counts;
    ``token_sums[1]`` is the count of the text. Null and empty texts have no tokens."""
    ship_package(docs.sparkSession)
    names = ("segment_ends", "token_sums")
    kept = [c for c in docs.columns if c not in names]
    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema.add(names[0], NUMBERS).add(names[1], NUMBERS)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(rank_file).encode_ordinary
        for batch in batches:
            made = [CountedText(t.as_py() or "", lambda part: len(encode(part))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([m.ends for m in made], pa.list_(pa.int32())),
                 pa.array([m.sums for m in made], pa.list_(pa.int32()))], names=schema.names)

    return docs.mapInArrow(rows, schema)


def edit_texts(counted: DataFrame, rank_file: bytes) -> DataFrame:
    """Apply the column ``edits`` to the result of :func:`count_tokens`.

    ``edits`` is an array of (start, end, new): code points [start, end) of the text become
    ``new``, in order and without overlap. The text and its tree are brought up to date, and
    ``chars_encoded`` tells how much text was encoded for it. Rows without edits pass as they are.
    """
    ship_package(counted.sparkSession)
    kept = [c for c in counted.columns if c not in ("text", "segment_ends", "token_sums", "edits", "chars_encoded")]
    schema = (counted.select(*[F.col(f"`{c}`") for c in kept]).schema.add("text", "string").add("segment_ends", NUMBERS)
              .add("token_sums", NUMBERS).add("chars_encoded", "long"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(rank_file).encode_ordinary
        for batch in batches:
            columns = {c: batch.column(c).to_pylist() for c in ("text", "segment_ends", "token_sums")}
            encoded = [0] * len(batch)
            for i, edits in enumerate(batch.column("edits").to_pylist()):
                if edits:
                    text = CountedText(columns["text"][i] or "", lambda part: len(encode(part)),
                                       columns["segment_ends"][i], columns["token_sums"][i])
                    text.edit([(e["start"], e["end"], e["new"]) for e in edits])
                    columns["text"][i], columns["segment_ends"][i], columns["token_sums"][i] = text.text, text.ends, text.sums
                    encoded[i] = text.encoded
            types = (pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *(pa.array(v, t) for v, t in zip(columns.values(), types)),
                 pa.array(encoded, pa.int64())], names=schema.names)

    return counted.mapInArrow(rows, schema)


def masked_token_counts(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document, and how many are left once its credentials are masked."""
    ranks = read_rank_file(vocabulary or default_vocabulary())
    mask = lambda start, end: F.array(F.struct(start.alias("start"), end.alias("end"), F.lit("[secret]").alias("new")))

    def add(done, s):
        last = F.get(done, F.size(done) - 1)
        return F.when(s["start"] < last["end"], F.concat(
            F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), mask(last["start"], F.greatest(last["end"], s["end"])))
        ).otherwise(F.concat(done, mask(s["start"], s["end"])))

    # Where finds overlap, one mask stands for all.
    edits = F.aggregate("secrets", F.expr("cast(array() as array<struct<start:int,end:int,new:string>>)"), add)
    docs = find_secrets(read_documents(spark, root).select("doc_id", "text")).withColumn("edits", edits).drop("secrets")
    counted = count_tokens(docs, ranks).withColumn("n_tokens", F.col("token_sums")[1].cast("long"))
    return edit_texts(counted.withColumn("n_edits", F.size("edits")), ranks).select(
        "doc_id", "n_tokens", F.col("n_edits").cast("long"), F.col("token_sums")[1].cast("long").alias("n_tokens_masked"), "chars_encoded")
