"""Streaming readers of the raw delivery tables.

A raw table is read as a file stream with the schema of its batch form, so
new part files dropped into its folder flow into the running queries. Each
micro-batch is conformed with the same column expressions as the batch
ingest, so a streamed row and a batch row of the same delivery agree.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.config import SERVICE_SPECS, SERVICES
from zoneflow.operators.conform import conform, tag_deliveries, union_all
from zoneflow.session import is_local_path, local_os_path
from zoneflow.sources.tables import table_path


def raw_trip_stream(spark: SparkSession, root: str, service: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming rows of one service's raw table.

    A table stored as a single file is streamed from its parent folder with
    a file-name filter; a table stored as a folder streams all its files.
    """
    path = table_path(root, SERVICE_SPECS[service].table)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_local_path(path) and os.path.isfile(local_os_path(path)):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def conformed_trip_stream(spark: SparkSession, root: str, services: Iterable[str] = SERVICES,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Conformed rows of the accepted deliveries, as one stream over all services."""
    parts = []
    for service in services:
        raw = raw_trip_stream(spark, root, service, max_files_per_trigger)
        parts.append(conform(raw, service))
    return union_all(parts)


def rejected_row_stream(spark: SparkSession, root: str, services: Iterable[str] = SERVICES,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of wrongly named files: ``source_table, source_file, row`` (the raw row as JSON)."""
    parts = []
    for service in services:
        raw = raw_trip_stream(spark, root, service, max_files_per_trigger)
        tagged = tag_deliveries(raw, service)
        parts.append(tagged.where(F.col("year").isNull()).select(
            F.lit(SERVICE_SPECS[service].table).alias("source_table"), "source_file",
            F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("row")))
    return union_all(parts)
