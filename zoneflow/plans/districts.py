"""Mobility of whole districts, beside their statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.config import POPULATION_INDICATOR, RECENT_YEARS
from zoneflow.functions.names import clean_name
from zoneflow.operators.counts import in_years, pair_counts
from zoneflow.operators.dims import broadcast_bounded, zone_count
from zoneflow.plans.common import load_trips
from zoneflow.plans.linkage import clean_district_indicators, zone_district_crosswalk
from zoneflow.session import materialize
from zoneflow.sources.tables import read_zone_lookup

# Statistics that aren't taken every year.
SLOW_INDICATORS = {"life_expectancy": "Life Expectancy", "residential_units": "Residential Units"}


def district_mobility_profile(spark: SparkSession, root: str, years: tuple[int, int] = RECENT_YEARS,
                              trips: DataFrame | None = None) -> DataFrame:
    """Pickups of all zones of a district per year, with its population, life expectancy and housing.

    A zone belongs to the district whose name matches its own best. The population is that of the year;
    the other statistics are the latest ones not after it. Trips are counted by zone before they meet
    the districts, and years without pickups are kept.
    """
    crosswalk = zone_district_crosswalk(spark, root).select("zone", "district")
    bound = zone_count(spark, root)
    zones = read_zone_lookup(spark, root).select(F.col("LocationID").cast("long").alias("location_id"), clean_name(F.col("Zone")).alias("zone"))
    zones = materialize(zones.join(broadcast_bounded(crosswalk, bound=bound), "zone"), "district-zones")
    trips = load_trips(spark, root, trips, years=years).where(in_years(years) & F.col("pu_id").isNotNull())
    counts = pair_counts(trips, [F.col("pu_id").alias("location_id"), "year"], "pickups")
    pickups = (counts.join(broadcast_bounded(zones, bound=bound), "location_id")
               .groupBy("district", "year").agg(F.sum("pickups").alias("pickups")))

    every_year = F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("year")
    rows = zones.groupBy("district").agg(F.count(F.lit(1)).cast("int").alias("zones")).select("district", every_year, "zones")
    values = clean_district_indicators(spark, root).where("data is not null").select(
        F.col("location").alias("district"), "indicator", "time_frame", "data")
    latest = lambda name: F.max(F.when(F.col("indicator") == name, F.struct("time_frame", "data")))["data"]
    known = rows.join(values, "district").where("time_frame <= year").groupBy("district", "year").agg(
        F.max(F.when((F.col("indicator") == POPULATION_INDICATOR) & (F.col("time_frame") == F.col("year")), F.col("data"))).alias("population"),
        *[latest(indicator).alias(name) for name, indicator in SLOW_INDICATORS.items()])
    out = rows.join(pickups, ["district", "year"], "left").join(known, ["district", "year"], "left")
    pickups = F.coalesce("pickups", F.lit(0))
    return out.select("district", "year", "zones", pickups.alias("pickups"), "population", *SLOW_INDICATORS,
                      F.when(F.col("population") > 0, 1000 * pickups / F.col("population")).alias("trips_per_1000"))
