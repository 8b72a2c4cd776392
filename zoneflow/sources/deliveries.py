"""Ingest from a folder of monthly delivery files, one Parquet file per service and month.

Monthly files of one service do not agree on types: a zone id may be 32-bit,
64-bit or double, and its name may differ in case (``PUlocationID``). One
read over all files fails on such conflicts, and an imposed schema silently
drops or nulls columns. So:

1. the files are listed with Spark's ``binaryFile`` source (path and length
   only; contents are never read there);
2. each file's footer is probed on the executors (``mapInPandas`` with
   pyarrow), giving its columns and their types, or the reason it
   cannot be used (not Parquet, no id column, not a delivery name);
3. files are grouped by that signature; each group is one Parquet read whose
   columns are conformed with the same expressions as the table ingest, and
   the groups are unioned. All delivered columns are kept.

A month counts once: when several folders hold a file of the same name, the
first usable one by path is taken and the others are reported.

Only the list of paths with their signatures reaches the Spark driver, never
rows. A file whose footer reads but whose pages are damaged fails its group's
write; :func:`run_ingest_files` then retries that group file by file and
reports the failing file as rejected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.config import SERVICE_SPECS, SERVICES
from zoneflow.functions.delivery import delivery_month, delivery_year, file_base_name
from zoneflow.operators.conform import conform, delivered_columns, union_all
from zoneflow.session import ship_package
from zoneflow.sources.sinks import write_trip_store

PROBE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("service", T.StringType()),
    T.StructField("signature", T.StringType()),
    T.StructField("reason", T.StringType()),
])

REJECTED_SCHEMA = "path string, reason string"


def list_trip_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivery files under ``path`` (searched recursively): ``path, file_name, length,
    service, year, month``; service, year and month are null for names that are not
    a plain delivery name of any service. In a folder named like a raw trip table, only
    names of that table's service count."""
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .load(path)
             .select("path", "length"))
    name = file_base_name(F.col("path"))
    folder = F.try_element_at(F.split("path", "/"), F.lit(-2))
    other_table = folder.isin([spec.table for spec in SERVICE_SPECS.values()])
    service = None
    for s in sorted(SERVICES, key=len, reverse=True):
        cond = name.startswith(f"{s}_tripdata_") & ((folder == SERVICE_SPECS[s].table) | ~other_table)
        service = F.when(cond, F.lit(s)) if service is None else service.when(cond, F.lit(s))
    files = files.withColumns({"file_name": name, "service": service})
    year = month = None
    for s in SERVICES:
        y = F.when(F.col("service") == s, delivery_year(F.col("file_name"), s))
        m = F.when(F.col("service") == s, delivery_month(F.col("file_name"), s))
        year = y if year is None else F.coalesce(year, y)
        month = m if month is None else F.coalesce(month, m)
    out = files.withColumns({"year": year, "month": month})
    return out.withColumn("service", F.when(F.col("year").isNotNull(), F.col("service")))


def _probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    for batch in batches:
        rows = []
        for path, service in zip(batch["path"], batch["service"]):
            if service is None or pd.isna(service):
                rows.append((path, None, None, "not a delivery name"))
                continue
            spec = SERVICE_SPECS[service]
            try:
                fs, inner = pafs.FileSystem.from_uri(path)
                with fs.open_input_file(inner) as handle:
                    schema = pq.read_schema(handle)
            except Exception as exc:  # any unreadable footer rejects the file
                rows.append((path, service, None, f"unreadable: {type(exc).__name__}"))
                continue
            lower = {name.lower(): name for name in schema.names}
            wanted = [spec.pu_col, spec.do_col, spec.pickup_col]
            missing = [c for c in wanted if c.lower() not in lower]
            if missing:
                rows.append((path, service, None, "missing " + ", ".join(missing)))
                continue
            rows.append((path, service, "|".join(sorted(f"{field.name}:{field.type}" for field in schema)), None))
        yield pd.DataFrame(rows, columns=["path", "service", "signature", "reason"])


def probe_deliveries(files: DataFrame) -> DataFrame:
    """Footer signature (all columns with their types) or rejection reason per file."""
    ship_package(files.sparkSession)
    return files.select("path", "service").mapInPandas(_probe, PROBE_SCHEMA)


def _read_group(spark: SparkSession, service: str, paths: list[str]) -> DataFrame:
    raw = spark.read.parquet(*paths)
    with_name = raw.withColumn("source_file", F.col("_metadata.file_name"))
    return conform(with_name, service, delivered_columns(raw, service))


def _plan_groups(spark: SparkSession, folder: str):
    probed = probe_deliveries(list_trip_files(spark, folder))
    listing = probed.collect()
    groups: dict[tuple[str, str], list[str]] = defaultdict(list)
    rejected = [(r.path, r.reason) for r in listing if r.signature is None]
    taken: dict[str, str] = {}
    for r in sorted((r for r in listing if r.signature is not None), key=lambda r: r.path):
        first = taken.setdefault(r.path.rsplit("/", 1)[-1], r.path)
        if first == r.path:
            groups[(r.service, r.signature)].append(r.path)
        else:
            rejected.append((r.path, f"same month as {first}"))
    return sorted(groups.items()), rejected


def _empty_trips(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "service string, year int, month int, pu_id long, do_id long, "
                                     "pickup_ts timestamp_ntz, source_file string")


def read_deliveries(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Conformed trips of every usable delivery file under ``folder``, and the rejected files.

    Returns ``(trips, rejected)``; ``rejected`` has ``path, reason``. The trips
    are lazy: one Parquet scan per signature group, unioned.
    """
    groups, rejected = _plan_groups(spark, folder)
    parts = [_read_group(spark, service, paths) for (service, _), paths in groups]
    trips = union_all(parts) if parts else _empty_trips(spark)
    return trips, spark.createDataFrame(rejected, REJECTED_SCHEMA)


def _is_read_error(error: Exception) -> bool:
    """True if Spark failed to read an input file, also where that ended a write."""
    return "FAILED_READ_FILE" in str(error)


def run_ingest_files(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Write every usable delivery file under ``folder`` into the trip store; return rejected files.

    Each signature group is one write; months present in it replace their
    earlier version (dynamic partition overwrite), so rerunning is safe. A
    group with a file that can't be read (a damaged data page the footer probe
    cannot see) is retried file by file, and the failing files are reported.
    Any other error, such as a store that can't be written, is raised.
    """
    groups, rejected = _plan_groups(spark, folder)
    for (service, _), paths in groups:
        try:
            write_trip_store(_read_group(spark, service, paths), store)
        except Exception as failed:
            if not _is_read_error(failed):
                raise
            for path in paths:
                try:
                    write_trip_store(_read_group(spark, service, [path]), store)
                except Exception as exc:  # a damaged file is reported, not fatal
                    if not _is_read_error(exc):
                        raise
                    rejected.append((path, f"unreadable: {type(exc).__name__}"))
    return spark.createDataFrame(rejected, REJECTED_SCHEMA)
