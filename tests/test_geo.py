"""Geometry: reprojection, centroids, areas and nearest neighbours."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from zoneflow.functions.geo import ZONE_PROJECTION
from zoneflow.operators.geometry import (
    centroid_columns, feature_rings, has_area, moment_sums, reproject_vertices, ring_moments,
)
from zoneflow.operators.neighbors import nearest_neighbors
from zoneflow.plans import geo

SHAPES_SCHEMA = "OBJECTID long, LocationID int, geometry array<array<array<struct<x: double, y: double>>>>"


def _ring(points, close=False, reverse=False):
    pts = list(reversed(points)) if reverse else list(points)
    if close:
        pts = pts + [pts[0]]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4)]
HOLE = [(1, 1), (2, 1), (2, 2), (1, 2)]
L_SHAPE = [(0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4)]


def _planar_centroids(spark, features):
    shapes = spark.createDataFrame(features, SHAPES_SCHEMA)
    sums = moment_sums(ring_moments(feature_rings(shapes)), ["feature_id"])
    x, y = centroid_columns(sums)
    rows = sums.select("feature_id", x.alias("x"), y.alias("y"), "area", has_area(sums).alias("ok")).collect()
    return {r.feature_id: r for r in rows}


@pytest.mark.parametrize("close", [False, True])
@pytest.mark.parametrize("reverse", [False, True])
def test_centroids_ignore_winding_and_closing(spark, close, reverse):
    features = [
        (1, 1, [[_ring(SQUARE, close, reverse)]]),
        (2, 2, [[_ring(SQUARE, close, reverse), _ring(HOLE, close, not reverse)]]),
        (3, 3, [[_ring([(0, 0), (2, 0), (2, 2), (0, 2)], close, reverse)],
                [_ring([(4, 0), (5, 0), (5, 1), (4, 1)], close, reverse)]]),
        (4, 4, [[_ring(L_SHAPE, close, reverse)]]),
        (5, 5, [[_ring([(0, 0), (1, 1), (2, 2)], close, reverse)]]),
    ]
    got = _planar_centroids(spark, features)
    expected = {1: (2, 2, 16), 2: (2.033333, 2.033333, 15), 3: (1.7, 0.9, 5),
                4: (1.357143, 1.357143, 7), 5: (1, 1, 0)}
    for fid, (x, y, area) in expected.items():
        assert got[fid].x == pytest.approx(x, abs=1e-6)
        assert got[fid].y == pytest.approx(y, abs=1e-6)
        assert abs(got[fid].area) == pytest.approx(area, abs=1e-9)
    assert not got[5].ok


def test_points_on_a_line_give_their_mean(spark, tmp_out):
    # On a line in feet; reprojected, they enclose a sliver.
    line = [(950_000, 150_000), (1_000_000, 190_000), (1_050_000, 230_000), (975_000, 170_000)]
    shapes = spark.createDataFrame([(1, 7, [[_ring(line)]]), (2, 7, [[_ring(line, close=True)]])], SHAPES_SCHEMA)
    shapes.write.parquet(f"{tmp_out}/zone_shapes.parquet")
    points = reproject_vertices(spark.createDataFrame([(float(x), float(y)) for x, y in line], "x double, y double"))
    lon, lat = points.agg(F.avg("longitude"), F.avg("latitude")).first()
    for row in (*geo.zone_centroids(spark, tmp_out).collect(), *geo.zone_centroids_by_location(spark, tmp_out).collect()):
        assert (row.longitude, row.latitude) == (pytest.approx(lon, abs=1e-9), pytest.approx(lat, abs=1e-9))


@pytest.mark.parametrize("x,y,lon,lat", [
    (984250, 0, -74.0, 40.166666667),
    (984250, 200000, -74.0, 40.715630498),
    (1040000, 175000, -73.799100331, 40.646835709),
    (935000, 190000, -74.177586040, 40.688045816),
])
def test_reprojection_known_points(spark, x, y, lon, lat):
    df = spark.createDataFrame([(float(x), float(y))], "x double, y double")
    row = reproject_vertices(df).first()
    assert row.longitude == pytest.approx(lon, abs=1e-8)
    assert row.latitude == pytest.approx(lat, abs=1e-8)
    pts = spark.createDataFrame([({"x": float(x), "y": float(y)},)], "p struct<x: double, y: double>")
    inner = pts.select(ZONE_PROJECTION.inverse_point(F.col("p")).alias("q")).first().q
    assert inner.x == pytest.approx(lon, abs=1e-8)
    assert inner.y == pytest.approx(lat, abs=1e-8)


def test_area_and_centroid_jobs_cover_every_feature(spark, tiny):
    shapes = geo.zone_shapes(spark, tiny)
    n = shapes.count()
    areas = geo.zone_polygon_areas(spark, tiny)
    cents = geo.zone_centroids(spark, tiny)
    assert areas.count() == n and cents.count() == n
    assert areas.where(F.col("area_sqft") < 0).count() == 0
    bounds = cents.agg(F.min("longitude"), F.max("longitude"), F.min("latitude"), F.max("latitude")).first()
    assert -75 < bounds[0] < bounds[1] < -73 and 40 < bounds[2] < bounds[3] < 41.5
    by_loc = geo.zone_centroids_by_location(spark, tiny)
    assert by_loc.count() == shapes.select("LocationID").distinct().count()
    assert by_loc.agg(F.sum("features")).first()[0] == n


def _brute_knn(points, k):
    ids = np.array([p[0] for p in points])
    lon = np.radians([p[1] for p in points])
    lat = np.radians([p[2] for p in points])
    out = set()
    for i in range(len(points)):
        h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat[i]) * np.cos(lat) * np.sin((lon - lon[i]) / 2) ** 2
        d = 2 * 6371.0088 * np.arcsin(np.minimum(1, np.sqrt(h)))
        ranked = sorted((d[j], ids[j]) for j in range(len(points)) if j != i)[:k]
        out |= {(int(ids[i]), r, int(j)) for r, (_, j) in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("k", [1, 3, 7])
def test_nearest_neighbors_match_brute_force(spark, k):
    rng = np.random.default_rng(7)
    # Clustered made-up points, a repeated position and a far outlier.
    pts = [(i, -74 + rng.normal(0, 0.05), 40.7 + rng.normal(0, 0.05)) for i in range(60)]
    pts += [(100, pts[0][1], pts[0][2]), (101, -60.0, 10.0)]
    df = spark.createDataFrame(pts, "fid long, longitude double, latitude double")
    got = {(r.fid, r.rank, r.neighbor_id) for r in nearest_neighbors(df, "fid", k).collect()}
    assert got == _brute_knn(pts, k)


def test_neighbors_job_returns_k_per_feature(spark, tiny):
    nn = geo.zone_neighbors_by_distance(spark, tiny, k=5)
    n = geo.zone_shapes(spark, tiny).count()
    assert nn.count() == 5 * n
    assert nn.where(F.col("feature_id") == F.col("neighbor_id")).count() == 0
    assert math.isfinite(nn.agg(F.max("distance_km")).first()[0])


def test_nearest_neighbors_with_a_large_group_of_copies(spark):
    rng = np.random.default_rng(11)
    # Made-up points: 40 copies of one position among 30 scattered points.
    pts = [(i, -74 + rng.normal(0, 0.05), 40.7 + rng.normal(0, 0.05)) for i in range(30)]
    pts += [(100 + i, -73.9, 40.75) for i in range(40)]
    df = spark.createDataFrame(pts, "fid long, longitude double, latitude double")
    for k in (3, 5):
        got = {(r.fid, r.rank, r.neighbor_id) for r in nearest_neighbors(df, "fid", k).collect()}
        assert got == _brute_knn(pts, k)


def test_features_without_points_keep_their_row(spark):
    shapes = spark.createDataFrame(
        [(1, 1, []), (2, 2, [[]]), (3, 3, [[[]]]), (4, 4, None), (5, 5, [[], [_ring(SQUARE)]]), (6, 5, [])], SHAPES_SCHEMA)
    for proj in (None, ZONE_PROJECTION):
        moments = ring_moments(feature_rings(shapes, proj))
        sums = moment_sums(moments, ["feature_id"])
        x, y = centroid_columns(sums)
        rows = {r.feature_id: r for r in sums.select("feature_id", "area", x.alias("x"), y.alias("y")).collect()}
        assert sorted(rows) == [1, 2, 3, 4, 5, 6]
        assert all((rows[i].area, rows[i].x, rows[i].y) == (0, None, None) for i in (1, 2, 3, 4, 6))
        assert rows[5].area > 0 and rows[5].x is not None
    assert {r.location_id: r.features for r in moment_sums(moments, ["location_id"]).collect()} == {
        1: 1, 2: 1, 3: 1, 4: 1, 5: 2}
