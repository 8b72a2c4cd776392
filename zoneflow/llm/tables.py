"""Input tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents of an input folder: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{root}/documents.parquet")
