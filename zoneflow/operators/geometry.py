"""Polygon operators over nested coordinate arrays.

A zone feature is ``array<polygon>``, a polygon ``array<ring>`` and a ring
``array<struct<x, y>>``; ring 0 of a polygon is its shell, later rings are
holes. Work happens per ring inside one row with higher-order functions
(``transform``, ``aggregate``), so reprojection, areas and centroid moments
need no shuffle; only combining rings into features is a ``groupBy``.

Rings may run either way round and be open or closed: the shoelace sum over
consecutive points with wrap-around is the same for both, since a closing
point equal to the first adds a zero term. Coordinates are taken relative
to the feature's first point to keep the products small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.geo import ZONE_PROJECTION, LambertConic

# A feature whose area is at most this share of its larger extent squared has none.
ZERO_AREA_TOLERANCE = 1e-9


def polygon_vertices(shapes: DataFrame) -> DataFrame:
    """One row per stored point: ``feature_id, location_id, part, ring, seq, x, y``."""
    parts = shapes.select(F.col("OBJECTID").cast("long").alias("feature_id"),
                          F.col("LocationID").cast("long").alias("location_id"),
                          F.posexplode("geometry").alias("part", "rings"))
    rings = parts.select("feature_id", "location_id", "part",
                         F.posexplode("rings").alias("ring", "points"))
    points = rings.select("feature_id", "location_id", "part", "ring",
                          F.posexplode("points").alias("seq", "pt"))
    return points.select("feature_id", "location_id", "part", "ring", "seq",
                         F.col("pt.x").alias("x"), F.col("pt.y").alias("y"))


def reproject_vertices(vertices: DataFrame, proj: LambertConic = ZONE_PROJECTION) -> DataFrame:
    """Add ``longitude`` and ``latitude`` in degrees to a vertex table with ``x, y``."""
    lon, t, phi = proj.start(F.col("x"), F.col("y"))
    out = vertices.withColumns({"longitude": lon, "_t": t, "_phi": phi})
    for _ in range(5):
        out = out.withColumn("_phi", proj.refine(F.col("_t"), F.col("_phi")))
    return out.withColumn("latitude", F.degrees("_phi")).drop("_t", "_phi")


def feature_rings(shapes: DataFrame, proj: LambertConic | None = None) -> DataFrame:
    """One row per ring: ``feature_id, location_id, part, ring, points, ox, oy``.

    With ``proj`` the points are converted to (longitude, latitude) degrees
    as ``x, y``. ``ox, oy`` is the feature's first point, the local origin.
    A feature without any point keeps one row, its ``points`` empty.
    """
    geometry = F.col("geometry")
    if proj is not None:
        geometry = F.transform(geometry, lambda part: F.transform(
            part, lambda ring: F.transform(ring, proj.inverse_point)))
    features = shapes.select(F.col("OBJECTID").cast("long").alias("feature_id"),
                             F.col("LocationID").cast("long").alias("location_id"),
                             geometry.alias("geometry"))
    first = F.get(F.flatten(F.filter(F.flatten(F.filter("geometry", _present)), _present)), F.lit(0))
    features = features.withColumns({"ox": first["x"], "oy": first["y"]})
    parts = features.select("feature_id", "location_id", "ox", "oy",
                            F.posexplode_outer("geometry").alias("part", "rings"))
    rings = parts.select("feature_id", "location_id", "ox", "oy", "part",
                         F.posexplode_outer("rings").alias("ring", "points"))
    return rings.withColumns({"part": F.coalesce("part", F.lit(0)), "ring": F.coalesce("ring", F.lit(0)),
                              "points": F.coalesce("points", F.array())})


def _present(item: Column) -> Column:
    return item.isNotNull()


def _local(points: Column, ox: Column, oy: Column) -> Column:
    return F.transform(points, lambda p: F.struct((p["x"] - ox).alias("x"), (p["y"] - oy).alias("y")))


def ring_moments(rings: DataFrame) -> DataFrame:
    """Add per-ring moments to :func:`feature_rings` output.

    ``area`` is the ring's enclosed area counted positive for a shell and
    negative for a hole whatever its winding; ``mx, my`` are the matching
    first moments (area times centroid, local coordinates); ``sx, sy, nv``
    sum the ring's distinct vertices (a closing repeat of the first point
    left out); ``minx .. maxy`` bound them.
    """
    local = rings.withColumn("_p", _local(F.col("points"), F.col("ox"), F.col("oy")))
    n = F.size("_p")

    def term(p: Column, i: Column) -> Column:
        q = F.element_at(F.col("_p"), (i + 1) % n + 1)
        c = p["x"] * q["y"] - q["x"] * p["y"]
        return F.struct(c.alias("c"), ((p["x"] + q["x"]) * c).alias("cx"), ((p["y"] + q["y"]) * c).alias("cy"))

    zero = F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))
    sums = F.aggregate(F.transform(F.col("_p"), term), zero, lambda acc, t: F.struct(
        (acc["c"] + t["c"]).alias("c"), (acc["cx"] + t["cx"]).alias("cx"), (acc["cy"] + t["cy"]).alias("cy")))
    closed = (n > 1) & (F.get("_p", F.lit(0)) == F.get("_p", n - 1))
    distinct = F.when(closed, F.slice(F.col("_p"), 1, n - 1)).otherwise(F.col("_p"))
    out = local.withColumns({"_s": sums, "_d": distinct})
    twice = F.col("_s.c")
    orient = F.when(twice < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    role = F.when(F.col("ring") == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    xs = F.transform("_d", lambda p: p["x"])
    ys = F.transform("_d", lambda p: p["y"])

    def total(arr: Column) -> Column:
        return F.aggregate(arr, F.lit(0.0), lambda a, v: a + v)

    return out.select(
        "feature_id", "location_id", "part", "ring", "ox", "oy",
        (role * F.abs(twice) / 2).alias("area"),
        (role * orient * F.col("_s.cx") / 6).alias("mx"),
        (role * orient * F.col("_s.cy") / 6).alias("my"),
        total(xs).alias("sx"), total(ys).alias("sy"), F.size("_d").alias("nv"),
        F.array_min(xs).alias("minx"), F.array_max(xs).alias("maxx"),
        F.array_min(ys).alias("miny"), F.array_max(ys).alias("maxy"))


def moment_sums(moments: DataFrame, by: list[str]) -> DataFrame:
    """Sum ring moments per group; coordinates stay relative to each feature's origin
    and are shifted back before summing across features. ``features`` counts
    the features of the group (each has one shell of its first part)."""
    shifted = moments.select(
        *by, ((F.col("part") == 0) & (F.col("ring") == 0)).alias("_first"), "area",
        (F.col("mx") + F.col("area") * F.col("ox")).alias("mx"),
        (F.col("my") + F.col("area") * F.col("oy")).alias("my"),
        (F.col("sx") + F.col("nv") * F.col("ox")).alias("sx"),
        (F.col("sy") + F.col("nv") * F.col("oy")).alias("sy"),
        "nv",
        (F.col("minx") + F.col("ox")).alias("minx"), (F.col("maxx") + F.col("ox")).alias("maxx"),
        (F.col("miny") + F.col("oy")).alias("miny"), (F.col("maxy") + F.col("oy")).alias("maxy"))
    return shifted.groupBy(*by).agg(
        F.sum("area").alias("area"), F.sum("mx").alias("mx"), F.sum("my").alias("my"),
        F.sum("sx").alias("sx"), F.sum("sy").alias("sy"), F.sum("nv").alias("nv"),
        F.min("minx").alias("minx"), F.max("maxx").alias("maxx"),
        F.min("miny").alias("miny"), F.max("maxy").alias("maxy"),
        F.count_if("_first").cast("int").alias("features"))


def has_area(sums: DataFrame) -> Column:
    """True when a group's area is not negligible against the square of its larger extent.

    Only the stored coordinates tell: points on a line there leave it when reprojected."""
    extent = F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny"))
    return F.col("area") > F.lit(ZERO_AREA_TOLERANCE) * F.pow(extent, F.lit(2))


def centroid_columns(sums: DataFrame, solid: Column | None = None) -> tuple[Column, Column]:
    """Area-weighted centroid where the group is ``solid`` (by default, where its area in these
    coordinates isn't negligible), else the vertex mean, or null without any point."""
    ok = F.coalesce(has_area(sums) if solid is None else solid, F.lit(False))
    points = F.nullif(F.col("nv"), F.lit(0))
    x = F.when(ok, F.col("mx") / F.col("area")).otherwise(F.col("sx") / points)
    y = F.when(ok, F.col("my") / F.col("area")).otherwise(F.col("sy") / points)
    return x, y
