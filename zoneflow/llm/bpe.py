"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

A text is cut by the vocabulary's split pattern; each piece is encoded alone.
Instead of replaying merges, a piece is covered from left to right with the
longest vocabulary entries, found by one Aho-Corasick pass over its bytes
(mapped to Latin-1 characters). Two neighbouring tokens are kept only if merging
their joint bytes gives just these two tokens; that answer is memoised. Where no
neighbour fits, the last token is taken back and shortened. A sequence whose
neighbours all fit is the one the merges produce, and each start position is
given up at most once, so the work grows with the length of the piece.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.tables import read_documents
from zoneflow.session import ship_package


def split_pattern(space: str, letter: str, number: str) -> str:
    """How the vocabulary's texts are cut before merging, given what stands for each class of characters."""
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
            rf"|[{space}]+(?![^{space}])|[{space}]+")


# Answers that one half of a memo holds. With short keys, a full memo takes about 80 MB.
MEMO_ENTRIES = 1 << 18
# Longer pieces are rare and not worth a memo entry.
MEMO_PIECE_CHARS = 40
# Bytes of a piece that one automaton pass covers.
SCAN_BYTES = 1 << 16
# Texts that leave a worker together.
ROWS_AT_ONCE = 256


class Memo(dict):
    """Answers of a function, of which those not asked for lately are forgotten.

    When the newer half is full, it becomes the older half; what is asked for again moves back.
    """

    def __init__(self, answer: Callable, worth: Callable = lambda key: True):
        super().__init__()
        self.answer, self.worth, self.older = answer, worth, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.answer(key)
            if not self.worth(key):
                return value
        if len(self) >= MEMO_ENTRIES:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class BytePairCoder:
    """Encoder and decoder for one vocabulary, given as the content of a rank file
    (one base64 token and its rank a line)."""

    def __init__(self, rank_file: bytes):
        import ahocorasick
        import regex

        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.split_any = regex.compile(split_pattern(r"\p{White_Space}", r"\p{L}", r"\p{N}")).findall
        # The standard module is twice as fast where each class is a short list of characters.
        latin = ["".join(c for c in map(chr, range(256)) if regex.match(kind, c))
                 for kind in (r"\p{White_Space}", r"\p{L}", r"\p{N}")]
        self.split_latin = re.compile(split_pattern(*latin)).findall
        self.never = max(self.ranks.values()) + 1
        self.codes = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        # Single bytes are looked up directly, so the automaton reports only longer matches.
        self.single = {chr(byte): self.ranks.get(bytes([byte]), self.never) for byte in range(256)}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            if len(token) > 1:
                self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.automaton.make_automaton()
        self.spellings = pa.array(map(self.tokens.get, range(self.never)), pa.binary())
        # By rank; the last entry stands for a byte that the vocabulary lacks, which fits nowhere.
        self.sizes = [len(self.tokens.get(rank, b"")) for rank in range(self.never)] + [1]
        self.shorter = [self.next_shorter(self.tokens.get(rank, b"")) for rank in range(self.never)] + [-1]
        self.grown: dict[int, tuple[list, list] | None] = {self.never: None}
        # A pair of tokens is one number, left * len(sizes) + right.
        self.fitting = Memo(lambda pair: self.fits(*divmod(pair, len(self.sizes))))
        self.packed = Memo(lambda piece: b"".join(map(self.codes.__getitem__, self.encode_piece(piece.encode()))),
                           lambda piece: len(piece) <= MEMO_PIECE_CHARS)

    def edges(self, token: int) -> tuple[list, list] | None:
        """How the two ends of a token grow while it is merged: for the first and for
        the last part, each form it takes and the rank of the merge that ends that form.
        None if the merges never produce the token."""
        if token in self.grown:
            return self.grown[token]
        text = self.tokens[token]
        parts = [text[i:i + 1] for i in range(len(text))]
        first, last = [], []
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, self.never), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == self.never:
                break
            if at == 0:
                first.append((parts[0], rank))
            if at == len(parts) - 2:
                last.append((parts[-1], rank))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        known = None if len(parts) > 1 else ([*first, (text, self.never)], [*last, (text, self.never)])
        self.grown[token] = known
        return known

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side (left -1: the token stands first).

        They are torn apart if some last part of the left and some first part of
        the right token merge before either is used up by its own token. Of equal
        merges the leftmost comes first.
        """
        ends, starts = self.edges(left) if left >= 0 else ([], []), self.edges(right)
        return ends is not None and starts is not None and not any(
            rank < until and rank <= lasts
            for a, until in ends[1] for b, lasts in starts[0]
            if (rank := self.ranks.get(a + b, self.never)) < self.never)

    def next_shorter(self, text: bytes) -> int:
        """The longest token that is a proper prefix of this one's bytes, or -1."""
        return next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), -1)

    def longest_matches(self, piece: str) -> list[int]:
        """For each byte of the piece, the longest token that starts there."""
        found = [*map(self.single.__getitem__, piece)]
        # Matches arrive by their end, so the last one written at a start is the longest.
        for begin in range(0, len(piece), SCAN_BYTES):
            # The automaton copies what it is given, so it gets no more than it reads.
            for end, (before, token) in self.automaton.iter(piece[begin:begin + SCAN_BYTES + self.longest]):
                found[begin + end - before] = token
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece, the same as its merges give."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        longest = self.longest_matches(piece.decode("latin-1"))
        size, fitting, sizes, shorter, base = len(piece), self.fitting, self.sizes, self.shorter, len(self.sizes)
        tokens: list[int] = []
        dead = set()  # starts from which the rest can't be covered
        at, left, token = 0, -base, longest[0]
        while True:
            end = at + sizes[token]
            if fitting[left + token] and end not in dead:
                tokens.append(token)
                if end == size:
                    return tokens
                at, left, token = end, token * base, longest[end]
                continue
            token = shorter[token]
            while token < 0:
                dead.add(at)
                last = tokens.pop()
                at -= sizes[last]
                left = tokens[-1] * base if tokens else -base
                token = shorter[last]

    def split(self, text: str) -> list[str]:
        """The pieces of a text that are encoded separately."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.split_any(text)
        return self.split_latin(text)

    def encode(self, text: str) -> bytes:
        """Token ids of a text, packed as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.packed.__getitem__, self.split(text)))

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        spelled = self.spellings.take(pa.array(np.frombuffer(packed, "<u4")))
        if spelled.null_count:
            raise KeyError("an id that the vocabulary doesn't have")
        # The values of a binary array lie end to end in one buffer.
        ends, values = spelled.buffers()[1:]
        return values.slice(0, np.frombuffer(ends, "<i4")[len(spelled)]).to_pybytes() if len(spelled) else b""


@lru_cache(maxsize=2)
def coder(rank_file: bytes) -> BytePairCoder:
    """The vocabulary's coder, built once per worker process."""
    return BytePairCoder(rank_file)


def read_rank_file(path: str) -> bytes:
    """Content of a rank file on the driver's disk; tasks get it with their code."""
    with open(path, "rb") as file:
        return file.read()


def default_vocabulary() -> str:
    """Rank file of the 50k English vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _with_binary(df: DataFrame, rank_file: bytes, source: str, targets: list[str], convert: Callable) -> DataFrame:
    """``df`` with binary columns ``targets`` that ``convert`` makes of the vocabulary's coder and each value of ``source``."""
    ship_package(df.sparkSession)
    if source in targets:
        raise ValueError("a new column can't replace the one it is made of")
    kept = [c for c in df.columns if c not in targets]
    schema = df.select(*[F.col(f"`{c}`") for c in kept]).schema
    for target in targets:
        schema = schema.add(target, "binary")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = coder(rank_file)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.slice(at, ROWS_AT_ONCE)
                made = zip(*[convert(known, v.as_py()) for v in some.column(source)])
                yield pa.RecordBatch.from_arrays([*(some.column(c) for c in kept), *(pa.array(m, pa.binary()) for m in made)],
                                                 names=[*kept, *targets])

    return df.mapInArrow(rows, schema)


def encode_texts(docs: DataFrame, rank_file: bytes, text: str = "text", ids: str = "token_ids",
                 decoded: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text, packed as little-endian
    unsigned 32-bit integers in the binary column ``ids``.

    ``decoded`` names a further column for the bytes that these ids stand for, so that a
    round trip needs one pass only. A null or empty text has no tokens (empty, not
    null). Repeated rows are encoded like any others, and existing columns of these
    names are replaced.
    """
    def convert(known: BytePairCoder, value: str | None) -> tuple[bytes, ...]:
        packed = known.encode(value or "")
        return (packed,) if decoded is None else (packed, known.decode(packed))

    return _with_binary(docs, rank_file, text, [ids] if decoded is None else [ids, decoded], convert)


def decode_ids(encoded: DataFrame, rank_file: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes its packed token ids stand for; null ids give no bytes."""
    return _with_binary(encoded, rank_file, ids, [decoded], lambda known, value: (known.decode(value or b""),))


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them.

    ``vocabulary`` is a rank file; the default is the 50k English one in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    ranks = read_rank_file(vocabulary or default_vocabulary())
    return encode_texts(read_documents(spark, root).select("doc_id", "text"), ranks, decoded="decoded").select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
