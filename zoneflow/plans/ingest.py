"""Ingest jobs: from raw deliveries to the conformed trip store.

The store is partitioned by ``year``, ``service`` and ``month`` and written
with dynamic partition overwrite, so a run replaces exactly the months it
carries: rerunning one month leaves the others alone, and a run that stops
before its commit leaves every month as it was (never half-written or
doubled). Downstream jobs read it with :func:`zoneflow.sources.tables.read_trip_store`
and prune months by folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.config import SERVICE_SPECS, SERVICES
from zoneflow.functions.delivery import is_delivery
from zoneflow.operators.conform import conform, conformed_trips, delivered_columns, rejected_files, union_all
from zoneflow.operators.dims import broadcast_bounded
from zoneflow.session import materialize, new_work_path
from zoneflow.sources.sinks import write_trip_store
from zoneflow.sources.tables import read_raw_trips, read_trip_store


def run_ingest(spark: SparkSession, root: str, store: str,
               services: Iterable[str] = SERVICES,
               months: Iterable[tuple[int, int]] | None = None) -> DataFrame:
    """Write the conformed trips into the store at ``store``; return the rejected files.

    ``months`` limits the run to some ``(year, month)`` pairs, replacing only
    those months. The rejected files come back as ``table, source_file, rows``.
    """
    services = list(services)
    trips = conformed_trips(spark, root, services, whole=True)
    if months is not None:
        wanted = F.lit(False)
        for year, month in months:
            wanted = wanted | ((F.col("year") == year) & (F.col("month") == month))
        trips = trips.where(wanted)
    write_trip_store(trips, store)
    return rejected_files(spark, root, services)


def latest_deliveries(spark: SparkSession, root: str,
                      services: Iterable[str] = SERVICES) -> DataFrame:
    """Conformed trips where a counted re-delivery of a month replaces earlier deliveries.

    ``<service>_tripdata_<yyyy>-<mm> (<n>).parquet`` re-delivers that month;
    per service and month only the delivery with the highest ``n`` (a plain
    name counting as 0) is kept. The kept files are chosen on a table with
    one row per delivered file (read from the ``source_file`` column alone)
    and written to the shared folder; that small table is then broadcast into
    a semi-join, so the trips themselves are never shuffled.
    """
    raw = {s: read_raw_trips(spark, root, s) for s in services}
    trips = union_all([conform(df, s, delivered_columns(df, s), accept="redelivered") for s, df in raw.items()])
    files = trips.select("service", "year", "month", "delivery_n", "source_file").distinct()
    latest = files.groupBy("service", "year", "month").agg(F.max("delivery_n").alias("delivery_n"))
    kept = materialize(files.join(latest, ["service", "year", "month", "delivery_n"])
                       .select("service", "source_file"), "kept-deliveries")
    return trips.join(broadcast_bounded(kept), ["service", "source_file"], "left_semi").drop("delivery_n")


def run_merge_redelivered(spark: SparkSession, root: str, store: str,
                          services: Iterable[str] = SERVICES) -> None:
    """Upsert every month into the store, each replaced by its latest delivery.

    Rerunning with the same files rewrites the same months with the same rows.
    """
    write_trip_store(latest_deliveries(spark, root, services), store)


def row_digests(df: DataFrame) -> dict[str, Column]:
    """Two 64-bit hashes over all columns, which together differ wherever rows do.

    A hash passes over nulls, so it is also told which columns are null; otherwise a value
    would count the same in whichever of two columns it stands.
    """
    values = [F.col(f"`{name}`") for name in df.columns]
    told = [*values, *[value.isNull() for value in values]]
    return {"_digest_1": F.xxhash64(*told), "_digest_2": F.xxhash64(F.lit(1), *told)}


def without_repeats(spark: SparkSession, root: str,
                    services: Iterable[str] = SERVICES, by_digest: bool = False) -> DataFrame:
    """Conformed trips with exact repeats of raw rows removed (one copy kept).

    Rows are repeats when every raw column, ``source_file`` included, is
    equal (null equals null, NaN equals NaN). Rows of rejected files are
    dropped before the de-duplicating shuffle.

    ``by_digest`` is for callers that read little more than the times of a trip: file
    and times are compared as they are and all else by its digests, so columns that
    nobody reads stay out of the shuffle.
    """
    parts = []
    for service in services:
        raw = read_raw_trips(spark, root, service)
        accepted = raw.where(is_delivery(F.col("source_file"), service))
        if by_digest:
            spec, digests = SERVICE_SPECS[service], row_digests(raw)
            plain = [name for name in raw.columns if name.lower() in {"source_file", spec.pickup_col.lower(), spec.dropoff_col.lower()}]
            kept = accepted.withColumns(digests).dropDuplicates([*plain, *digests])
        else:
            kept = accepted.dropDuplicates()
        parts.append(conform(kept, service, delivered_columns(raw, service)))
    return union_all(parts)


def run_dedup_store(spark: SparkSession, root: str, store: str,
                    services: Iterable[str] = SERVICES) -> None:
    """Overwrite the de-duplicated store, partitioned by year, service and month.

    With only some services, the store's months of all others stay."""
    services = tuple(services)
    write_trip_store(without_repeats(spark, root, services), store, whole=set(services) == set(SERVICES))


def ingest_trip_files(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write every accepted delivery to the trip store and return the store's trips (repeated rows kept).

    Here and in the two jobs below, the store is a new one in the shared folder unless a path is given.
    """
    store = store or new_work_path(spark, "trip-store")
    run_ingest(spark, root, store)
    return read_trip_store(spark, store)


def merge_redelivered_months(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Put the latest delivery of every month into the store and return the store's trips."""
    store = store or new_work_path(spark, "trip-store")
    run_merge_redelivered(spark, root, store)
    return read_trip_store(spark, store)


def dedup_trip_store(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Overwrite the store with one copy of each delivered row and return the store's trips."""
    store = store or new_work_path(spark, "trip-store")
    run_dedup_store(spark, root, store)
    return read_trip_store(spark, store)
