"""Language identification with averaged subword embeddings.

Every run of two to four bytes within a word, or reaching into the blank beside it, is
hashed to a bucket with a small vector. The mean of a text's vectors goes through a
linear layer and a softmax. Vectors and layer are learned by stochastic gradient
descent on a bounded sample of labelled texts; a fifth of the sample, unseen in
training, sets the softmax temperature and the score below which an answer is rejected.

For prediction both layers collapse to one number for each bucket and language, so
scoring a text takes a few array operations over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.tables import read_documents
from zoneflow.session import ship_package

BUCKET_BITS = 16
RUNS = (2, 3, 4)
UNKNOWN = "und"
# Bytes whose buckets are held at once.
SPAN = 1 << 20
# Letters A-Z arrive in lower case; every other ASCII character counts as a blank.
LETTERS = np.array([c if c >= 128 or chr(c).isalpha() else 0 for c in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each language and a column for each bucket."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    def scores(self, logits: np.ndarray) -> np.ndarray:
        return softmax(logits / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts in lower case, each after a line end, as one byte array, and where each one begins."""
    lower = pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))
    joined = pc.binary_join_element_wise(pa.scalar("\n", pa.large_string()), lower, pa.scalar("", pa.large_string()))
    bounds = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def buckets(data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Places of the byte runs that count and their buckets, for a stretch of bytes at a time."""
    for low in range(0, len(data), SPAN):
        part = LETTERS[np.append(data[low:low + SPAN + max(RUNS) - 1], np.uint8(32))]
        size = min(SPAN, len(data) - low)
        hashed, inner = part, np.ones(len(part), bool)
        for n in range(2, max(RUNS) + 1):
            hashed = hashed[:-1] * np.uint32(0x01000193) ^ part[n - 1:] * np.uint32(0x9E3779B1)
            if n > 2:
                inner = inner[:-1] & (part[n - 2:-1] != 0)
            else:
                inner = inner[:-1]
            if n in RUNS:
                counts = inner & ((part[:len(inner)] != 0) | (part[n - 1:] != 0))
                at = np.flatnonzero(counts[:size])
                yield low, at, (hashed[at] * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS)


def sample_texts(labelled: DataFrame, per_language: int) -> list:
    """About ``per_language`` texts of each language, chosen by a hash of doc_id, as counts of their buckets."""
    ship_package(labelled.sparkSession)
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))]) if sizes else F.lit(None)
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = [], []
            for i in range(len(batch)):
                total = np.zeros(1 << BUCKET_BITS, np.int64)
                for _, _, bucket in buckets(text_bytes(batch.column("text").slice(i, 1))[0]):
                    total += np.bincount(bucket, minlength=len(total))
                some = np.flatnonzero(total)
                found.append(some.astype(np.uint16).tobytes())
                counts.append((total[some] / max(1, total.sum())).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(found, pa.binary()), pa.array(counts, pa.binary())],
                                             names=["lang", "buckets", "shares"])

    chosen = labelled.where(draw < shares[F.col("lang")]) if sizes else labelled.limit(0)
    return (chosen.select("doc_id", "text", "lang").mapInArrow(rows, "lang string, buckets binary, shares binary")
            .orderBy(F.xxhash64("buckets", "shares"), "lang").collect())


def train(labelled: DataFrame, per_language: int = 600, dimensions: int = 12, epochs: int = 8,
          rate: float = 0.5, accepted_error: float = 0.05, seed: int = 7) -> LanguageModel:
    """Fit a model to the rows of ``labelled`` (doc_id, text, lang) that have text and language.

    ``per_language`` bounds the sample drawn of each language. ``accepted_error`` is
    the share of wrong answers allowed among those the model doesn't reject.
    """
    rows = sample_texts(labelled.where("text is not null and lang is not null"), per_language)
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << BUCKET_BITS), np.float32), np.zeros(0), 1.0, 1.0)
    target = np.array([languages.index(r["lang"]) for r in rows])
    found = [np.frombuffer(r["buckets"], np.uint16).astype(np.int64) for r in rows]
    shares = [np.frombuffer(r["shares"], np.float32) for r in rows]
    chance = np.random.default_rng(seed)
    order = chance.permutation(len(rows))
    held, seen = (order[::5], np.delete(order, np.s_[::5])) if len(rows) >= 50 else (order, order)
    vectors = chance.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    layer = chance.normal(0, 0.1, (dimensions, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, done = epochs * -(-len(seen) // 8), 0
    for _ in range(epochs):
        chance.shuffle(seen)
        for at in range(0, len(seen), 8):
            batch = seen[at:at + 8]
            pace = rate * (1 - done / steps)
            back = np.empty((len(batch), dimensions), np.float32)
            grown, lean = np.zeros_like(layer), np.zeros_like(bias)
            for j, i in enumerate(batch):
                mean = shares[i] @ vectors[found[i]]
                wrong = softmax((mean @ layer + bias)[None])[0].astype(np.float32)
                wrong[target[i]] -= 1
                back[j] = layer @ wrong
                grown += np.outer(mean, wrong)
                lean += wrong
            layer -= pace * grown
            bias -= pace * 0.1 * lean
            for j, i in enumerate(batch):
                # Shares are small; their square root keeps rare and common runs learning alike.
                vectors[found[i]] -= pace * np.sqrt(shares[i])[:, None] * back[j]
            done += 1
    weights = (vectors @ layer).T.copy()
    weights[:, np.setdiff1d(np.arange(1 << BUCKET_BITS), np.concatenate(found))] = 0  # runs never seen say nothing
    logits = np.array([weights[:, found[i]] @ shares[i] + bias for i in held])
    truth = target[held]
    loss = lambda t: -np.log(softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).mean()
    losses = {float(t): loss(t) for t in np.geomspace(0.05, 20, 60)}
    # The mildest temperature that is as good as the best: a perfect sample must not make every answer sure.
    temperature = max(t for t, x in losses.items() if x <= min(losses.values()) + 0.01)
    best = softmax(logits / temperature)
    score, right = best.max(axis=1), best.argmax(axis=1) == truth
    # The lowest score from which upwards few enough answers are wrong. A text that fits no
    # language scores little more than its share of all languages, so less than half again is rejected.
    floor = min(0.5, 1.5 / len(languages))
    down = np.argsort(-score, kind="stable")
    fine = np.flatnonzero(np.cumsum(~right[down]) <= accepted_error * np.arange(1, len(down) + 1))
    least = floor if len(fine) and fine[-1] == len(down) - 1 else float(score[down[fine[-1]]]) if len(fine) else 1.0
    return LanguageModel(languages, weights, bias, temperature, max(floor, least))


def predict(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """The most likely language of each text and its score; ``und`` and 0 without letters."""
    data, bounds = text_bytes(column)
    sums = np.zeros((len(column), len(model.languages)))
    total = np.zeros(len(column))
    for low, at, bucket in buckets(data):
        if not len(at):
            continue
        text = np.searchsorted(bounds, [low, low + at[-1]], side="right") - 1
        cuts = np.searchsorted(at + low, bounds[text[0]:text[1] + 2])
        cuts[0], cuts[-1] = 0, len(at)
        total[text[0]:text[1] + 1] += np.diff(cuts)
        for k, weights in enumerate(model.weights):
            running = np.concatenate(([0.0], np.cumsum(weights[bucket], dtype=np.float64)))
            sums[text[0]:text[1] + 1, k] += np.diff(running[cuts])
    lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if not model.languages:
        return [UNKNOWN] * len(column), np.zeros(len(column))
    scores = model.scores(sums / np.maximum(total, 1)[:, None] + model.bias)
    names = [model.languages[i] if known else UNKNOWN for i, known in zip(scores.argmax(axis=1), lettered)]
    return names, np.where(lettered, scores.max(axis=1), 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score`` from 0 to 1 and whether the model rejects it.

    Texts that are null, empty or without letters are ``und`` with score 0, and rejected.
    Only ``text`` is looked at. Existing columns with the three names are replaced.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema
    schema = schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(shared.value, batch.column("text"))
            low = (scores < shared.value.least_score) | np.array([n == UNKNOWN for n in names], bool)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(names, pa.string()),
                                              pa.array(scores), pa.array(low)], names=schema.names)

    return docs.mapInArrow(rows, schema)


def is_held_out() -> Column:
    """Documents that no model is trained on: a quarter of all, by a checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a model trained on the documents not held out."""
    docs = read_documents(spark, root)
    model = train(docs.where(~is_held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected")
