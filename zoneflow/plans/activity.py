"""Zone activity jobs: pickups and drop-offs per zone, and service comparisons.

Each job is one scan of the conformed trips with ``year`` and ``service`` as
grouping columns, rather than one sub-plan per year and service.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.config import ALL_SERVICES_YEARS, MISSING_ZONE, RECENT_YEARS, SERVICES
from zoneflow.operators.counts import in_years, service_columns, service_matrix, zone_end_counts
from zoneflow.operators.dims import with_zone_names, zone_count, zone_names
from zoneflow.plans.common import load_trips
from zoneflow.sources.sinks import write_csv_by_year, write_parquet

ACTIVITY_COLUMNS = ("location_id", "pickups", "dropoffs", "year", "service")
MATRIX_COLUMNS = ("year", "location_id", "borough", "zone",
                  "fhv_trips", "fhvhv_trips", "green_trips", "yellow_trips")


def zone_activity(spark: SparkSession, root: str, years: tuple[int, int] = RECENT_YEARS,
                  trips: DataFrame | None = None) -> DataFrame:
    """Pickups and drop-offs per zone, year and service.

    A zone gets a row when it has both a pickup and a drop-off in that year
    and service; trips with a missing zone id count for no zone.
    """
    trips = load_trips(spark, root, trips, years=years).where(in_years(years))
    return zone_end_counts(trips, ["year", "service"]).select(*ACTIVITY_COLUMNS)


def zone_activity_keep_partial(spark: SparkSession, root: str,
                               years: tuple[int, int] = RECENT_YEARS,
                               trips: DataFrame | None = None) -> DataFrame:
    """As :func:`zone_activity`, also keeping zones seen at one end only (zero count)."""
    trips = load_trips(spark, root, trips, years=years).where(in_years(years))
    return zone_end_counts(trips, ["year", "service"], keep_partial=True).select(*ACTIVITY_COLUMNS)


def zone_activity_all_services(spark: SparkSession, root: str,
                               years: tuple[int, int] = ALL_SERVICES_YEARS,
                               trips: DataFrame | None = None) -> DataFrame:
    """Pickups and drop-offs per zone and year, services pooled, missing zones as -1."""
    trips = load_trips(spark, root, trips, years=years).where(in_years(years))
    counts = zone_end_counts(trips, ["year"], null_zone=MISSING_ZONE)
    return counts.select("location_id", "pickups", "dropoffs", "year")


def zone_activity_with_unknown(spark: SparkSession, root: str,
                               services: Sequence[str] = ("fhvhv",),
                               years: tuple[int, int] = RECENT_YEARS,
                               trips: DataFrame | None = None) -> DataFrame:
    """Pickups and drop-offs per zone, year and chosen service, missing zones as -1."""
    trips = (load_trips(spark, root, trips, services=services, years=years)
             .where(in_years(years) & F.col("service").isin(list(services))))
    counts = zone_end_counts(trips, ["year", "service"], null_zone=MISSING_ZONE)
    return counts.select(*ACTIVITY_COLUMNS)


def zone_activity_monthly(spark: SparkSession, root: str,
                          trips: DataFrame | None = None) -> DataFrame:
    """Pickups and drop-offs per zone, delivered month and service, one-sided zones kept."""
    trips = load_trips(spark, root, trips)
    counts = zone_end_counts(trips, ["service", "year", "month"], keep_partial=True)
    return counts.select("location_id", "service", "year", "month", "pickups", "dropoffs")


def zone_net_flow(spark: SparkSession, root: str, trips: DataFrame | None = None) -> DataFrame:
    """Drop-offs minus pickups per zone and year, all services together."""
    trips = load_trips(spark, root, trips)
    counts = zone_end_counts(trips, ["year"], keep_partial=True)
    return counts.select("location_id", "year", "pickups", "dropoffs",
                         (F.col("dropoffs") - F.col("pickups")).alias("net"))


def _matrix(spark: SparkSession, root: str, end: str, years: tuple[int, int],
            trips: DataFrame | None, require_all: bool) -> DataFrame:
    trips = load_trips(spark, root, trips, years=years).where(in_years(years))
    matrix = service_matrix(trips, end, SERVICES, require_all=require_all)
    how = "inner" if require_all else "left"
    names = with_zone_names(matrix, zone_names(spark, root), how, bound=zone_count(spark, root))
    return names.select(*MATRIX_COLUMNS)


def pickup_service_matrix(spark: SparkSession, root: str, years: tuple[int, int] = RECENT_YEARS,
                          trips: DataFrame | None = None) -> DataFrame:
    """Pickups per named zone and year, one column per service, zones served by all four."""
    return _matrix(spark, root, "pu_id", years, trips, require_all=True)


def dropoff_service_matrix(spark: SparkSession, root: str, years: tuple[int, int] = RECENT_YEARS,
                           trips: DataFrame | None = None) -> DataFrame:
    """Drop-offs per named zone and year, one column per service, zones served by all four."""
    return _matrix(spark, root, "do_id", years, trips, require_all=True)


def pickup_service_matrix_full(spark: SparkSession, root: str,
                               years: tuple[int, int] = RECENT_YEARS,
                               trips: DataFrame | None = None) -> DataFrame:
    """Pickups per zone and year, one column per service, zero where a service is absent.

    Zones missing from the lookup keep their row with null names.
    """
    return _matrix(spark, root, "pu_id", years, trips, require_all=False)


def service_share_by_zone(spark: SparkSession, root: str,
                          trips: DataFrame | None = None) -> DataFrame:
    """Each service's share of the pickups in a zone and year.

    One aggregate per zone and year carries every service's count and the
    zone total; unpivoting it afterwards avoids a second shuffle for the total.
    """
    trips = load_trips(spark, root, trips).where(F.col("pu_id").isNotNull())
    wide = (trips.groupBy("year", F.col("pu_id").alias("location_id"))
            .agg(F.count(F.lit(1)).alias("zone_trips"), *service_columns(SERVICES)))
    long = wide.select("year", "location_id", "zone_trips", F.inline(F.array(*[
        F.struct(F.lit(s).alias("service"), F.col(f"{s}_trips").alias("trips")) for s in SERVICES
    ])))
    return (long.where(F.col("trips") > 0)
            .select("year", "location_id", "service", "trips", "zone_trips",
                    (F.col("trips") / F.col("zone_trips")).alias("share")))


def save_zone_activity(df: DataFrame, path: str) -> None:
    """Zone activity is kept as a Parquet result table."""
    write_parquet(df, path)


def save_service_matrix(df: DataFrame, path: str) -> None:
    """Service matrices are kept as one sorted CSV folder per year."""
    write_csv_by_year(df, path, ["location_id"])
