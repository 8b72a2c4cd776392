"""Residents of zones, estimated from the districts they lie in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.config import POPULATION_INDICATOR, RECENT_YEARS
from zoneflow.operators.counts import in_years, pair_counts
from zoneflow.operators.geometry import feature_rings, has_area, moment_sums, ring_moments
from zoneflow.operators.overlap import overlap_areas
from zoneflow.plans.common import load_trips
from zoneflow.plans.geo import zone_shapes
from zoneflow.plans.linkage import clean_district_indicators


def _solid(shapes: DataFrame) -> DataFrame:
    """``feature_id, whole``: the area of every polygon that has any."""
    sums = moment_sums(ring_moments(feature_rings(shapes)), ["feature_id"])
    return sums.where(has_area(sums)).select("feature_id", F.col("area").alias("whole"))


def population_by_overlap(spark: SparkSession, root: str, districts: DataFrame, years: tuple[int, int] = RECENT_YEARS,
                          trips: DataFrame | None = None) -> DataFrame:
    """Residents and pickups of every zone and year, from the area each zone shares with each district.

    ``districts`` are polygons in the feet of the zone polygons, with ``OBJECTID``, ``LocationID``,
    ``geometry`` and the cleaned name ``district``. The residents of a district are the latest known not
    after the year and live evenly spread over its area. Zones outside all districts have none.
    """
    zones = zone_shapes(spark, root)
    every_year = F.explode(F.sequence(F.lit(years[0]), F.lit(years[1]))).alias("year")
    counted = (clean_district_indicators(spark, root)
               .where((F.col("indicator") == POPULATION_INDICATOR) & F.col("data").isNotNull())
               .select(F.col("location").alias("district"), "time_frame", "data"))
    residents = (districts.select(F.col("OBJECTID").alias("other_id"), "district", every_year)
                 .join(counted, "district").where("time_frame <= year")
                 .groupBy("other_id", "year").agg(F.max(F.struct("time_frame", "data"))["data"].alias("residents")))
    density = (residents.join(_solid(districts).withColumnRenamed("feature_id", "other_id"), "other_id")
               .select("other_id", "year", (F.col("residents") / F.col("whole")).alias("density")))

    ids = zones.select(F.col("OBJECTID").alias("feature_id"), F.col("LocationID").cast("long").alias("location_id"))
    population = (overlap_areas(zones, districts).join(_solid(zones), "feature_id", "left_semi")
                  .join(density, "other_id").join(ids, "feature_id")
                  .groupBy("location_id", "year").agg(F.sum(F.col("area") * F.col("density")).alias("population")))
    trips = load_trips(spark, root, trips, years=years).where(in_years(years) & F.col("pu_id").isNotNull())
    pickups = pair_counts(trips, [F.col("pu_id").alias("location_id"), "year"], "pickups")
    out = (ids.select("location_id").distinct().select("location_id", every_year)
           .join(population, ["location_id", "year"], "left").join(pickups, ["location_id", "year"], "left")
           .select("location_id", "year", F.coalesce("population", F.lit(0.0)).alias("population"),
                   F.coalesce("pickups", F.lit(0)).cast("long").alias("pickups")))
    return out.withColumn("trips_per_1000", F.when(F.col("population") >= 1, 1000 * F.col("pickups") / F.col("population")))
