"""Zone geometry jobs: vertices, reprojection, centroids, areas, densities, neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.geo import ZONE_PROJECTION
from zoneflow.operators.geometry import (
    centroid_columns, feature_rings, has_area, moment_sums, polygon_vertices, reproject_vertices,
    ring_moments,
)
from zoneflow.operators.counts import pair_counts
from zoneflow.operators.dims import broadcast_bounded
from zoneflow.operators.neighbors import nearest_neighbors
from zoneflow.plans.common import load_trips
from zoneflow.sources.sinks import write_single_csv
from zoneflow.sources.tables import read_table, table_rows

SQFT_PER_SQMI = 27878400.0


def zone_shapes(spark: SparkSession, root: str) -> DataFrame:
    """The zone polygon features: OBJECTID, LocationID, zone, borough, geometry."""
    return read_table(spark, root, "zone_shapes")


def zone_polygon_vertices(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored vertex with part, ring and position numbers, in feet."""
    return polygon_vertices(zone_shapes(spark, root))


def reproject_zone_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex converted from projected survey feet to longitude and latitude."""
    vertices = reproject_vertices(polygon_vertices(zone_shapes(spark, root)))
    return vertices.select("feature_id", "part", "ring", "seq", "longitude", "latitude")


def _feature_sums(spark: SparkSession, root: str, projected: bool, by: list[str]) -> DataFrame:
    rings = feature_rings(zone_shapes(spark, root), ZONE_PROJECTION if projected else None)
    return moment_sums(ring_moments(rings), by)


def _centroids(spark: SparkSession, root: str, by: list[str], *kept: str) -> DataFrame:
    """Centroids in degrees of the shapes grouped ``by``; whether they have area is judged in feet."""
    flat = _feature_sums(spark, root, False, by)
    flat = flat.select(*by, has_area(flat).alias("solid"))
    sums = _feature_sums(spark, root, True, by).join(flat, by)
    lon, lat = centroid_columns(sums, F.col("solid"))
    return sums.select(*by, *kept, lon.alias("longitude"), lat.alias("latitude"))


def zone_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Centroid of each polygon feature in the (longitude, latitude) plane after reprojection.

    Shells count positive and holes negative whatever their winding; a
    feature without area gets the mean of its distinct vertices, one without
    any vertex gets nulls.
    """
    return _centroids(spark, root, ["feature_id", "location_id"])


def save_centroids(df: DataFrame, path: str) -> None:
    """Centroids are kept as one CSV file with a header."""
    write_single_csv(df, path, header=True)


def zone_centroids_by_location(spark: SparkSession, root: str) -> DataFrame:
    """One centroid per zone id over all polygon features carrying that id."""
    return _centroids(spark, root, ["location_id"], "features")


def zone_polygon_areas(spark: SparkSession, root: str) -> DataFrame:
    """Planar area of each feature in square feet and square miles, holes removed."""
    sums = _feature_sums(spark, root, False, ["feature_id", "location_id"])
    return sums.select("feature_id", "location_id", F.col("area").alias("area_sqft"),
                       (F.col("area") / SQFT_PER_SQMI).alias("area_sqmi"))


def zone_pickup_density(spark: SparkSession, root: str, trips: DataFrame | None = None) -> DataFrame:
    """Pickups per square mile of zone area per zone and year, all services."""
    areas = (zone_polygon_areas(spark, root).groupBy("location_id")
             .agg(F.sum("area_sqmi").alias("area_sqmi")))
    trips = load_trips(spark, root, trips).where(F.col("pu_id").isNotNull())
    pickups = pair_counts(trips, [F.col("pu_id").alias("location_id"), "year"], "pickups")
    bound = table_rows(spark, root, "zone_shapes")
    joined = pickups.join(broadcast_bounded(areas, bound=bound), "location_id", "inner")
    return joined.select("location_id", "year", "pickups", "area_sqmi",
                         F.when(F.col("area_sqmi") > 0, F.col("pickups") / F.col("area_sqmi")).alias("density"))


def zone_neighbors_by_distance(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other features of each feature by great-circle distance of centroids."""
    centroids = zone_centroids(spark, root)
    return nearest_neighbors(centroids, "feature_id", k)
