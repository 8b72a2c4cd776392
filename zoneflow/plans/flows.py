"""Flow jobs: origin-destination counts, airport flows and morning commutes.

Filters on zone ids sit directly on the conformed columns, so with the trip
store they reach the Parquet scan as pushed ``IN`` filters. Every job is one
partially aggregated ``groupBy``; only the top-k reports add a window, over
already aggregated pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zoneflow.config import (
    AIRPORT_ZONES, MORNING_END_S, MORNING_START_S, RECENT_YEARS, RESIDENTIAL_ZONES,
)
from zoneflow.functions.timeofday import hour_of_day, in_time_window
from zoneflow.operators.counts import in_years, pair_counts
from zoneflow.operators.dims import with_borough, zone_count, zone_names
from zoneflow.plans.common import load_trips


def _ids(values: Sequence[int]) -> list[int]:
    return [int(v) for v in values]


def flows_to_airports(spark: SparkSession, root: str, hubs: Sequence[int] = AIRPORT_ZONES,
                      years: tuple[int, int] = RECENT_YEARS,
                      trips: DataFrame | None = None) -> DataFrame:
    """Trips ending at each hub by origin zone, year and service (null origin kept)."""
    trips = load_trips(spark, root, trips, years=years).where(F.col("do_id").isin(_ids(hubs)) & in_years(years))
    return pair_counts(trips, ["year", "service", F.col("pu_id").alias("location_id"),
                               F.col("do_id").alias("hub_id")])


def flows_from_airports(spark: SparkSession, root: str, hubs: Sequence[int] = AIRPORT_ZONES,
                        years: tuple[int, int] = RECENT_YEARS,
                        trips: DataFrame | None = None) -> DataFrame:
    """Trips starting at each hub by destination zone, year and service (null destination kept)."""
    trips = load_trips(spark, root, trips, years=years).where(F.col("pu_id").isin(_ids(hubs)) & in_years(years))
    return pair_counts(trips, ["year", "service", F.col("do_id").alias("location_id"),
                               F.col("pu_id").alias("hub_id")])


def _morning_trips(spark: SparkSession, root: str, origins: Sequence[int],
                   years: tuple[int, int], trips: DataFrame | None,
                   window: tuple[int, int]) -> DataFrame:
    trips = load_trips(spark, root, trips, years=years)
    return trips.where(F.col("pu_id").isin(_ids(origins)) & in_years(years)
                       & in_time_window(F.col("pickup_ts"), *window))


def morning_commute_flows(spark: SparkSession, root: str,
                          origins: Sequence[int] = RESIDENTIAL_ZONES,
                          years: tuple[int, int] = RECENT_YEARS,
                          window: tuple[int, int] = (MORNING_START_S, MORNING_END_S),
                          trips: DataFrame | None = None) -> DataFrame:
    """Morning trips from residential zones per destination and year, services summed.

    The window is a wall-clock time of day on every day of the week; the
    year is the delivery's.
    """
    morning = _morning_trips(spark, root, origins, years, trips, window)
    counts = pair_counts(morning, ["year", F.col("pu_id").alias("home_id"), "do_id"])
    return counts.select("do_id", "home_id", "trips", "year")


def commute_flows_by_service(spark: SparkSession, root: str,
                             origins: Sequence[int] = RESIDENTIAL_ZONES,
                             years: tuple[int, int] = RECENT_YEARS,
                             window: tuple[int, int] = (MORNING_START_S, MORNING_END_S),
                             trips: DataFrame | None = None) -> DataFrame:
    """Morning trips from residential zones per destination, year and service."""
    morning = _morning_trips(spark, root, origins, years, trips, window)
    return pair_counts(morning, ["year", "service", F.col("pu_id").alias("home_id"), "do_id"])


def od_pair_counts(spark: SparkSession, root: str, trips: DataFrame | None = None) -> DataFrame:
    """Trips per origin and destination zone, year and service; null ends are values."""
    return pair_counts(load_trips(spark, root, trips), ["year", "service", "pu_id", "do_id"])


def _hub_ends(trips: DataFrame, hubs: Sequence[int], keys: Sequence[str | Column]) -> DataFrame:
    """Per trip touching a hub, one row per hub end: ``(keys, hub_id, other_id, to_hub)``.

    A trip between two hubs gives a row for each; a trip within one hub gives
    a ``to_hub`` and a ``from_hub`` row for it.
    """
    ids = _ids(hubs)
    touching = trips.where(F.col("pu_id").isin(ids) | F.col("do_id").isin(ids))
    ends = touching.select(*keys, F.inline(F.array(
        F.struct(F.col("do_id").alias("hub_id"), F.col("pu_id").alias("other_id"),
                 F.lit(True).alias("to_hub")),
        F.struct(F.col("pu_id").alias("hub_id"), F.col("do_id").alias("other_id"),
                 F.lit(False).alias("to_hub")),
    )))
    return ends.where(F.col("hub_id").isin(ids))


def airport_flows_by_hour(spark: SparkSession, root: str, hubs: Sequence[int] = AIRPORT_ZONES,
                          trips: DataFrame | None = None) -> DataFrame:
    """Trips to and from each hub per year and wall-clock hour of pickup, services together."""
    trips = load_trips(spark, root, trips)
    ends = _hub_ends(trips, hubs, ["year", hour_of_day(F.col("pickup_ts")).alias("hour")])
    return (ends.groupBy("hub_id", "year", "hour")
            .agg(F.count_if(F.col("to_hub")).alias("to_hub"),
                 F.count_if(~F.col("to_hub")).alias("from_hub")))


def airport_flows_total(spark: SparkSession, root: str, hubs: Sequence[int] = AIRPORT_ZONES,
                        years: tuple[int, int] = RECENT_YEARS,
                        trips: DataFrame | None = None) -> DataFrame:
    """Trips between each hub and every zone in both directions, years and services summed."""
    trips = load_trips(spark, root, trips, years=years).where(in_years(years))
    ends = _hub_ends(trips, hubs, [])
    return (ends.groupBy("hub_id", F.col("other_id").alias("location_id"))
            .agg(F.count_if(F.col("to_hub")).alias("to_hub"),
                 F.count_if(~F.col("to_hub")).alias("from_hub")))


def borough_flow_matrix(spark: SparkSession, root: str, trips: DataFrame | None = None) -> DataFrame:
    """Trips between pickup and drop-off borough per year and service.

    Trips are first counted per zone pair (at most zones squared rows per
    year and service), and only those counts are joined to the zone lookup.
    """
    pairs = pair_counts(load_trips(spark, root, trips), ["year", "service", "pu_id", "do_id"])
    zones, n = zone_names(spark, root), zone_count(spark, root)
    named = with_borough(with_borough(pairs, zones, "pu_id", "pu_borough", bound=n),
                         zones, "do_id", "do_borough", bound=n)
    return (named.groupBy("year", "service", "pu_borough", "do_borough")
            .agg(F.sum("trips").alias("trips")))


def top_od_pairs(spark: SparkSession, root: str, k: int = 20,
                 trips: DataFrame | None = None) -> DataFrame:
    """The ``k`` busiest origin-destination pairs per year over all services."""
    trips = load_trips(spark, root, trips).where(F.col("pu_id").isNotNull() & F.col("do_id").isNotNull())
    pairs = pair_counts(trips, ["year", "pu_id", "do_id"])
    order = Window.partitionBy("year").orderBy(F.desc("trips"), "pu_id", "do_id")
    return (pairs.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("year", "rank", "pu_id", "do_id", "trips"))


def commute_top_destinations(spark: SparkSession, root: str, k: int = 5,
                             origins: Sequence[int] = RESIDENTIAL_ZONES,
                             years: tuple[int, int] = RECENT_YEARS,
                             trips: DataFrame | None = None) -> DataFrame:
    """The ``k`` most frequent morning destinations of each residential zone per year."""
    flows = morning_commute_flows(spark, root, origins, years, trips=trips).where(F.col("do_id").isNotNull())
    order = Window.partitionBy("year", "home_id").orderBy(F.desc("trips"), "do_id")
    return (flows.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("year", "home_id", "rank", "do_id", "trips"))


def commute_flows_weekday(spark: SparkSession, root: str,
                          origins: Sequence[int] = RESIDENTIAL_ZONES,
                          years: tuple[int, int] = RECENT_YEARS,
                          window: tuple[int, int] = (MORNING_START_S, MORNING_END_S),
                          trips: DataFrame | None = None) -> DataFrame:
    """Morning trips from residential zones on working days (Monday to Friday of the
    wall-clock pickup date) per destination and year, services summed."""
    morning = _morning_trips(spark, root, origins, years, trips, window)
    weekday = morning.where(F.dayofweek(F.col("pickup_ts")).between(2, 6))
    counts = pair_counts(weekday, ["year", F.col("pu_id").alias("home_id"), "do_id"])
    return counts.select("do_id", "home_id", "trips", "year")


def borough_commute_matrix(spark: SparkSession, root: str,
                           years: tuple[int, int] = RECENT_YEARS,
                           window: tuple[int, int] = (MORNING_START_S, MORNING_END_S),
                           trips: DataFrame | None = None) -> DataFrame:
    """Morning trips (06:00:00 to 09:00:59 wall clock) between pickup and drop-off borough
    per year, all services: a commute view that needs no list of residential zones.

    Trips are counted per zone pair first; only those counts meet the zone lookup.
    """
    trips = load_trips(spark, root, trips, years=years)
    morning = trips.where(in_years(years) & in_time_window(F.col("pickup_ts"), *window))
    pairs = pair_counts(morning, ["year", "pu_id", "do_id"])
    zones, n = zone_names(spark, root), zone_count(spark, root)
    named = with_borough(with_borough(pairs, zones, "pu_id", "pu_borough", bound=n),
                         zones, "do_id", "do_borough", bound=n)
    return (named.groupBy("year", "pu_borough", "do_borough")
            .agg(F.sum("trips").alias("trips")))
