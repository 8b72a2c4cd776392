"""Data-quality jobs over the raw deliveries and the zone lookup.

Per-file reports aggregate first and parse file names afterwards, on one row
per file. Exact-repeat counting groups raw rows by every column once; all
other per-file counts are taken from those groups, weighted by their size,
so the report needs one large shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.config import SERVICE_SPECS, SERVICES
from zoneflow.functions.delivery import delivery_month, delivery_year, is_delivery
from zoneflow.functions.names import clean_name
from zoneflow.operators.conform import conform, dropoff_time, pickup_time, union_all
from zoneflow.plans.common import load_trips
from zoneflow.sources.sinks import write_parquet
from zoneflow.sources.tables import read_raw_trips, read_zone_lookup


def month_start(year: Column, month: Column) -> Column:
    """First instant of a delivered month, wall clock."""
    return F.make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def next_month_start(year: Column, month: Column) -> Column:
    """First instant of the month after a delivered month, wall clock."""
    return F.make_timestamp_ntz(F.when(month == 12, year + 1).otherwise(year),
                                F.when(month == 12, F.lit(1)).otherwise(month + 1),
                                F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def outside_month(ts: Column, year: Column, month: Column) -> Column:
    """True when ``ts`` falls outside the delivered month."""
    return (ts < month_start(year, month)) | (ts >= next_month_start(year, month))


def trip_file_inventory(spark: SparkSession, root: str,
                        services: Iterable[str] = SERVICES) -> DataFrame:
    """One row per delivered file of each raw table: parsed name, rows, pickup range, accepted.

    The four tables are reduced to ``(table, file, pickup)`` and counted in one
    aggregate; names are parsed afterwards, once per file.
    """
    parts = []
    for service in services:
        spec = SERVICE_SPECS[service]
        raw = read_raw_trips(spark, root, service)
        parts.append(raw.select(F.lit(service).alias("service"), "source_file",
                                pickup_time(raw, spec).alias("pickup_ts")))
    per_file = (union_all(parts).groupBy("service", "source_file")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.min("pickup_ts").alias("first_pickup"),
                     F.max("pickup_ts").alias("last_pickup")))
    name, table, year, month = F.col("source_file"), None, None, None
    for service in services:
        is_s = F.col("service") == service
        t = F.when(is_s, F.lit(SERVICE_SPECS[service].table))
        y = F.when(is_s, delivery_year(name, service))
        m = F.when(is_s, delivery_month(name, service))
        table = t if table is None else F.coalesce(table, t)
        year = y if year is None else F.coalesce(year, y)
        month = m if month is None else F.coalesce(month, m)
    return per_file.select(table.alias("source_table"), "source_file", "service",
                           year.alias("year"), month.alias("month"),
                           year.isNotNull().alias("accepted"),
                           "rows", "first_pickup", "last_pickup")


def trip_quality_by_file(spark: SparkSession, root: str,
                         services: Iterable[str] = SERVICES) -> DataFrame:
    """Quality counts per accepted delivery file.

    ``repeats`` counts rows beyond the first in each group of raw rows equal
    in every column (null equals null, NaN equals NaN); the other counts are
    taken from the same groups. Each table is grouped by all its raw columns
    (copies merge map-side); the conformed groups of all tables are then
    summed per file in one aggregate.
    """
    parts = []
    for service in services:
        spec = SERVICE_SPECS[service]
        raw = read_raw_trips(spark, root, service)
        raw = raw.where(is_delivery(F.col("source_file"), service))
        groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(conform(groups, service, carry=[dropoff_time(groups, spec).alias("dropoff_ts"), "_n"]))
    n = F.col("_n")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(0))

    return union_all(parts).groupBy("service", "source_file", "year", "month").agg(
        F.sum(n).alias("rows"),
        weighted(F.col("pu_id").isNull()).alias("null_pu"),
        weighted(F.col("do_id").isNull()).alias("null_do"),
        F.sum(n - 1).alias("repeats"),
        weighted(outside_month(F.col("pickup_ts"), F.col("year"), F.col("month"))).alias("outside_month"),
        weighted(F.col("dropoff_ts") < F.col("pickup_ts")).alias("drop_before_pickup"),
        weighted(F.col("dropoff_ts").isNull()).alias("null_dropoff"))


def late_trip_records(spark: SparkSession, root: str, trips: DataFrame | None = None) -> DataFrame:
    """Conformed trips whose pickup falls outside the month of their delivery file.

    ``direction`` is ``early`` or ``late``; ``hours_off`` counts whole hours
    to the month's start (early) or from the next month's start (late).
    """
    trips = load_trips(spark, root, trips)
    start = month_start(F.col("year"), F.col("month"))
    end = next_month_start(F.col("year"), F.col("month"))
    ts = F.col("pickup_ts")
    early = ts < start
    late = ts >= end
    return (trips.where(early | late)
            .select("service", "source_file", "year", "month", "pu_id", "do_id", "pickup_ts",
                    F.when(early, "early").otherwise("late").alias("direction"),
                    F.when(early, F.timestamp_diff("HOUR", ts, start))
                    .otherwise(F.timestamp_diff("HOUR", end, ts)).cast("long").alias("hours_off")))


def save_late_trip_records(df: DataFrame, path: str) -> None:
    """Quarantined late rows go to their own Parquet table."""
    write_parquet(df, path)


def duplicate_zone_names(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned zone names held by two or more zone ids, with the ids in ascending order."""
    zones = read_zone_lookup(spark, root).select(
        clean_name(F.col("Zone")).alias("zone"), F.col("LocationID").cast("long").alias("id"))
    return (zones.where(F.col("zone").isNotNull())
            .groupBy("zone")
            .agg(F.array_sort(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).cast("int").alias("id_count"))
            .where(F.col("id_count") >= 2))

