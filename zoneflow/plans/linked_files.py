"""Linking saved results to district statistics where all of them are CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.names import clean_name
from zoneflow.operators.dims import broadcast_bounded
from zoneflow.plans.linkage import (DEFAULT_THRESHOLD, TRIP_COLUMNS, best_matches, clean_indicators, district_names_in, score_names,
                                    zone_names_in)
from zoneflow.sources.csv import read_indicator_folder, read_result_csv, read_zone_csv
from zoneflow.sources.sinks import write_single_csv

COUNTS = ", ".join(f"{column} long" for column in TRIP_COLUMNS)
SERVICE_MATRIX = f"location_id long, borough string, zone string, {COUNTS}, year int"
LINKED = f"year int, location_id long, zone string, district string, match_score int, indicator string, data double, {COUNTS}"


def link_files(spark: SparkSession, zones: str, indicators: str, results: str, out: str, threshold: int = DEFAULT_THRESHOLD,
               years: tuple[int, int] | None = None) -> DataFrame:
    """Give every saved row of a service matrix all statistics of its zone's district in the same year.

    ``zones`` is the zone lookup, ``indicators`` a folder with one file for each statistic and ``results`` a matrix saved
    with one folder a year; years without one are skipped. The links are written to ``out`` as one CSV file with a
    header and returned as read from it. Rows without a matching district or without a statistic of their year have none.
    """
    raw = read_indicator_folder(spark, indicators)
    names = score_names(zone_names_in(read_zone_csv(spark, zones)), broadcast_bounded(district_names_in(raw)))
    statistics = clean_indicators(raw).select(F.col("location").alias("district"), F.col("time_frame").alias("year"), "indicator", "data")
    matrix = read_result_csv(spark, results, years, SERVICE_MATRIX).withColumn("zone", clean_name(F.col("zone")))
    linked = (matrix.join(broadcast_bounded(best_matches(names, threshold)), "zone")
              .join(broadcast_bounded(statistics), ["district", "year"]))
    write_single_csv(linked.select(*[part.split()[0] for part in LINKED.split(", ")]), out, header=True)
    return spark.read.option("header", True).schema(LINKED).csv(out)
