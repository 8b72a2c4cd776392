"""Readers of the input tables and of the conformed trip store.

Every input table lives under one root folder as ``<root>/<name>.parquet``
(a file or a folder of part files). Readers are lazy: column pruning and
filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from zoneflow.config import SERVICE_SPECS

TRIP_STORE_SCHEMA = T.StructType([
    T.StructField("pu_id", T.LongType()),
    T.StructField("do_id", T.LongType()),
    T.StructField("pickup_ts", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("service", T.StringType()),
    T.StructField("month", T.IntegerType()),
])


def table_path(root: str, name: str) -> str:
    """Path of input table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


# Inferred schemas of local input tables, keyed by path and the path's
# modification time and size, so a changed table is inferred again.
_SCHEMAS: dict[tuple[str, float, int], T.StructType] = {}


def _local_signature(path: str) -> tuple[str, float, int] | None:
    if "://" in path and not path.startswith("file:"):
        return None
    local = path[len("file:"):] if path.startswith("file:") else path
    local = local[2:] if local.startswith("//") else local
    try:
        info = os.stat(local)
    except OSError:
        return None
    return (local, info.st_mtime, info.st_size)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table.

    The schema of a local table is inferred once per version of its file or
    folder and reused, which saves reading Parquet footers on every job.
    """
    path = table_path(root, name)
    key = _local_signature(path)
    if key is not None and key in _SCHEMAS:
        return spark.read.schema(_SCHEMAS[key]).parquet(path)
    df = spark.read.parquet(path)
    if key is not None:
        _SCHEMAS[key] = df.schema
    return df


def table_rows(spark: SparkSession, root: str, name: str) -> int:
    """Number of rows of an input table.

    Read from the Parquet footers of a local table (no Spark job); otherwise
    counted by Spark, which for an unfiltered Parquet table reads row-group
    metadata only.
    """
    path = table_path(root, name)
    key = _local_signature(path)
    if key is not None:
        import pyarrow.dataset as ds

        try:
            return ds.dataset(key[0], format="parquet").count_rows()
        except (OSError, ValueError):
            pass
    return read_table(spark, root, name).count()


def read_raw_trips(spark: SparkSession, root: str, service: str) -> DataFrame:
    """Raw deliveries of one service, as delivered (all columns, raw types)."""
    return read_table(spark, root, SERVICE_SPECS[service].table)


def read_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The zone dimension: LocationID, Borough, Zone, service_zone."""
    return read_table(spark, root, "zone_lookup")


def read_whole_trips(spark: SparkSession, path: str) -> DataFrame:
    """The trip store with all delivered columns, those that only some of its files have included."""
    return spark.read.option("mergeSchema", "true").option("basePath", path).parquet(path)


def read_trip_store(spark: SparkSession, path: str) -> DataFrame:
    """The conformed trip store written by the ingest job, without the other delivered columns.

    ``year``, ``service`` and ``month`` are partition columns, so filters on
    them prune folders before any file is opened.
    """
    return (spark.read.schema(TRIP_STORE_SCHEMA)
            .option("basePath", path)
            .parquet(path)
            .select("service", "year", "month", "pu_id", "do_id", "pickup_ts", "source_file"))
