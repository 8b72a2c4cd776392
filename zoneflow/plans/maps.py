"""Export of the zones for map tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.config import RECENT_YEARS
from zoneflow.functions.geo import ZONE_PROJECTION
from zoneflow.operators.counts import in_years, zone_end_counts
from zoneflow.operators.dims import broadcast_bounded, zone_count, zone_names
from zoneflow.plans.common import load_trips
from zoneflow.plans.geo import zone_shapes
from zoneflow.session import materialize, new_work_path

PROPERTIES = ("feature_id", "location_id", "zone", "borough", "pickups", "dropoffs", "west", "south", "east", "north")


def oriented_ring(points: Column, is_shell: Column) -> Column:
    """A ring of ``struct(x, y)`` as closed [x, y] positions, counterclockwise for a shell and clockwise for a hole."""
    closed = F.when(points[0] == F.element_at(points, -1), points).otherwise(F.concat(points, F.array(points[0])))
    first = points[0]
    # Coordinates from the first point on keep the products small.
    turns = F.zip_with(closed, F.slice(closed, 2, F.size(closed)), lambda p, q: F.coalesce(
        (p["x"] - first["x"]) * (q["y"] - first["y"]) - (q["x"] - first["x"]) * (p["y"] - first["y"]), F.lit(0.0)))
    twice_area = F.aggregate(turns, F.lit(0.0), lambda total, x: total + x)
    right_way = F.when(is_shell, twice_area >= 0).otherwise(twice_area <= 0)
    return F.transform(F.when(right_way, closed).otherwise(F.reverse(closed)), lambda p: F.array(p["x"], p["y"]))


def zone_map(spark: SparkSession, root: str, years: tuple[int, int] = RECENT_YEARS, trips: DataFrame | None = None) -> DataFrame:
    """The zone features with names, trip counts, bounds in degrees and ``coordinates`` of a GeoJSON MultiPolygon.

    Features of one zone each carry its full counts. Without points, bounds and coordinates are null.
    """
    filled = lambda geometry: F.filter(F.transform(geometry, lambda part: F.filter(part, lambda ring: F.size(ring) > 0)), lambda part: F.size(part) > 0)
    degrees = F.transform(filled(F.col("geometry")), lambda part: F.transform(part, lambda ring: F.transform(ring, ZONE_PROJECTION.inverse_point)))
    shapes = zone_shapes(spark, root).select(F.col("OBJECTID").cast("long").alias("feature_id"), F.col("LocationID").cast("long").alias("location_id"),
                                             degrees.alias("parts"))
    shapes = materialize(shapes, "zone-map-shapes")
    points = F.flatten(F.flatten("parts"))
    bound = lambda pick, axis: pick(F.transform(points, lambda p: p[axis]))
    coordinates = F.transform("parts", lambda part: F.transform(part, lambda ring, i: oriented_ring(ring, i == 0)))
    trips = load_trips(spark, root, trips, years=years).where(in_years(years))
    counts = zone_end_counts(trips, [], keep_partial=True)
    zones = zone_count(spark, root)
    return (shapes.join(broadcast_bounded(zone_names(spark, root), bound=zones), "location_id", "left")
            .join(broadcast_bounded(counts), "location_id", "left")
            .select("feature_id", "location_id", "zone", "borough", F.coalesce("pickups", F.lit(0)).alias("pickups"),
                    F.coalesce("dropoffs", F.lit(0)).alias("dropoffs"), bound(F.array_min, "x").alias("west"), bound(F.array_min, "y").alias("south"),
                    bound(F.array_max, "x").alias("east"), bound(F.array_max, "y").alias("north"),
                    F.when(F.size("parts") > 0, coordinates).alias("coordinates")))


def write_geojson(features: DataFrame, path: str) -> None:
    """Overwrite a folder with one GeoJSON file: a FeatureCollection of rows with ``coordinates`` of a
    MultiPolygon and further columns as properties. For features as few as a map can show."""
    geometry = F.when(F.col("coordinates").isNotNull(), F.struct(F.lit("MultiPolygon").alias("type"), "coordinates"))
    names = [c for c in features.columns if c != "coordinates"]
    text = F.to_json(F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"), F.struct(*names).alias("properties")),
                     {"ignoreNullFields": "false"})
    lines = features.select(F.lit(1).alias("part"), text.alias("value"))
    frame = features.sparkSession.createDataFrame(
        [(0, '{"type": "FeatureCollection", "features": ['), (2, "]}")], "part int, value string")
    # The window puts all lines into one partition, in order; each feature but the first follows a comma.
    order = Window.partitionBy(F.lit(0)).orderBy("part", "value")
    comma = F.when((F.col("part") == 1) & (F.lag("part").over(order) == 1), ",").otherwise("")
    frame.union(lines).select(F.concat(comma, "value").alias("value")).write.mode("overwrite").text(path)


def export_zone_map(spark: SparkSession, root: str, path: str | None = None, trips: DataFrame | None = None) -> DataFrame:
    """Write the zone map as one GeoJSON file under ``path`` (by default in the shared folder) and return its properties."""
    features = materialize(zone_map(spark, root, trips=trips), "zone-map")
    write_geojson(features, path or new_work_path(spark, "zone-map-geojson"))
    return features.select(*PROPERTIES)
