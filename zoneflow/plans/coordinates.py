"""Trips that were delivered with coordinates instead of zone ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zoneflow.functions.geo import ZONE_PROJECTION
from zoneflow.operators.containment import polygon_grid, with_location
from zoneflow.sources.sinks import write_trip_store
from zoneflow.sources.tables import read_trip_store


def ingest_located_trips(spark: SparkSession, trips: DataFrame, shapes: DataFrame, store: str) -> DataFrame:
    """Find the zones of trips with coordinates, write the trips to the store and return its trips.

    ``trips`` has ``service, year, month, pickup_ts, source_file`` and, in degrees, ``pickup_longitude,
    pickup_latitude, dropoff_longitude, dropoff_latitude``; further columns go to the store too.
    A trip end outside every zone has no zone id. ``shapes`` are the zone polygons in feet.
    """
    grid = polygon_grid(shapes, ZONE_PROJECTION)
    for end, zone in (("pickup", "pu_id"), ("dropoff", "do_id")):
        trips = with_location(trips, grid, f"{end}_longitude", f"{end}_latitude", zone)
    write_trip_store(trips, store)
    return read_trip_store(spark, store)
