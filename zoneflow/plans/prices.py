"""What trips of different services cost between the same zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.config import UNKNOWN_ZONES
from zoneflow.operators.conform import conform, union_all
from zoneflow.sources.tables import read_raw_trips

PRICE_COLUMNS = {"fhvhv": "base_passenger_fare", "yellow": "fare_amount"}


def priced_trips(spark: SparkSession, root: str) -> DataFrame:
    """``service, year, pu_id, do_id, price`` of accepted trips between known zones that cost something."""
    parts = [conform(read_raw_trips(spark, root, service), service, carry=[F.col(column).cast("double").alias("price")])
             for service, column in PRICE_COLUMNS.items()]
    known = ~F.col("pu_id").isin(*UNKNOWN_ZONES) & ~F.col("do_id").isin(*UNKNOWN_ZONES)
    return union_all(parts).where(known & (F.col("price") > 0) & ~F.isnan("price")).select("service", "year", "pu_id", "do_id", "price")


def forhire_taxi_price_comparison(spark: SparkSession, root: str, prices: DataFrame | None = None) -> DataFrame:
    """Per year, the mean price of yellow taxi trips and what for-hire cars would have asked for the same trips.

    Each pair of zones that both services drive weighs as much as it has yellow trips, so that a service isn't
    dearer merely because its trips are longer. Trips are summed by pair before anything else happens.
    """
    prices = prices if prices is not None else priced_trips(spark, root)
    of = lambda service, value: F.sum(F.when(F.col("service") == service, value))
    pairs = prices.groupBy("year", "pu_id", "do_id").agg(
        of("fhvhv", F.lit(1)).alias("forhire_trips"), of("fhvhv", F.col("price")).alias("forhire_sum"),
        of("yellow", F.lit(1)).alias("yellow_trips"), of("yellow", F.col("price")).alias("yellow_sum"))
    as_forhire = F.col("yellow_trips") * F.col("forhire_sum") / F.col("forhire_trips")
    years = pairs.where("forhire_trips > 0 and yellow_trips > 0").groupBy("year").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("forhire_trips").alias("forhire_trips"), F.sum("yellow_trips").alias("yellow_trips"),
        F.sum("yellow_sum").alias("yellow_sum"), F.sum(as_forhire).alias("forhire_sum"))
    return years.select("year", "pairs", "forhire_trips", "yellow_trips",
                        (F.col("yellow_sum") / F.col("yellow_trips")).alias("yellow_price"),
                        (F.col("forhire_sum") / F.col("yellow_trips")).alias("forhire_price"),
                        (F.col("forhire_sum") / F.col("yellow_sum")).alias("price_ratio"))
