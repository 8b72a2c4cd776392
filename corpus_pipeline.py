"""Preparation of a document table for training a language model, in five stages.

Each stage takes the documents the one before it kept, written as Parquet, and returns
them with the same columns; the last adds the token ids. Rows that share a doc_id
are one document and stay or go together. Null and empty texts go in the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm import benchmark_leaks, bpe, language, secrets, simhash
from zoneflow.llm.tables import read_documents
from zoneflow.session import materialize


def _apart(docs: DataFrame) -> DataFrame:
    """The text beside one column with all others, so that no name clashes with an operator's."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others"))


def _together(found: DataFrame, columns: list[str]) -> DataFrame:
    return found.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, by a model trained on the labelled ones."""
    found = language.identify_languages(_apart(docs), language.train(docs.select("doc_id", "text", "lang")))
    return _together(found.where("not rejected"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, shingles of four words and up to four bits apart, keep the smallest doc_id."""
    groups = simhash.near_duplicate_groups(docs, width=4, distance=4)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = benchmark_leaks.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mask in place of every credential; ``n_chars`` follows the new text."""
    masked = _together(secrets.mask_secrets(secrets.find_secrets(_apart(docs))), docs.columns)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, packed as unsigned 32-bit integers, and ``n_tokens``. Ids that don't decode to the text are an error."""
    ranks = bpe.read_rank_file(bpe.default_vocabulary())
    coded = bpe.encode_texts(_apart(docs), ranks, decoded="decoded")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    coded = coded.where(F.when(same, True).otherwise(F.raise_error(F.lit("token ids don't decode to their text")).cast("boolean")))
    kept = [F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns if c not in ("token_ids", "n_tokens")]
    return coded.select(*kept, "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_credentials),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of an input folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
