"""Points in polygons and shared areas, on small shapes made up for the test."""

from __future__ import annotations

import random

import pytest

from zoneflow.operators.containment import polygon_grid, with_location
from zoneflow.operators.overlap import overlap_areas

SCHEMA = "OBJECTID long, LocationID long, geometry array<array<array<struct<x: double, y: double>>>>"


def _box(left, bottom, right, top):
    return [(left, bottom), (right, bottom), (right, top), (left, top)]


# A frame with a closed hole that runs the same way round, two parts that share an id with nothing,
# an overlapping triangle, a line, and a feature without any part.
SHAPES = [(1, 10, [[_box(0., 0., 4., 4.), _box(1., 1., 3., 3.) + [(1., 1.)]]]),
          (2, 20, [[_box(5., 0., 6., 1.)], [_box(5., 2., 6., 3.)[::-1]]]),
          (3, 30, [[[(0., 0.), (4., 0.), (0., 4.)]]]),
          (4, 40, [[[(7., 0.), (8., 1.), (9., 2.)]]]),
          (5, None, [])]


@pytest.fixture(scope="module")
def shapes(spark):
    return spark.createDataFrame(SHAPES, SCHEMA)


def _expected(x, y):
    if x is None or y is None:
        return None
    if 0 < x < 4 and 0 < y < 4 and not (1 < x < 3 and 1 < y < 3):
        return 10
    if 5 < x < 6 and (0 < y < 1 or 2 < y < 3):
        return 20
    return 30 if x > 0 and y > 0 and x + y < 4 else None


def test_every_point_finds_its_polygon(spark, shapes):
    draw = random.Random(3)
    points = [(n, draw.uniform(-1, 10), draw.uniform(-1, 5)) for n in range(500)]
    points += [(500, None, 1.5), (501, 1.5, None), (502, 1.5, 1.5), (502, 1.5, 1.5), (503, 1e9, 0.5)]
    found = with_location(spark.createDataFrame(points, "id long, x double, y double"), polygon_grid(shapes), "x", "y", "zone")
    assert found.columns == ["id", "x", "y", "zone"]
    assert sorted((r.id, r.zone) for r in found.collect()) == sorted((n, _expected(x, y)) for n, x, y in points)


def test_points_without_any_polygon(spark, shapes):
    points = spark.createDataFrame([(1., 1.)], "x double, y double")
    assert with_location(points, polygon_grid(shapes.limit(0)), "x", "y", "zone").first().zone is None


def test_shared_areas(spark, shapes):
    others = spark.createDataFrame([(7, 7, [[_box(2., 2., 6., 6.)]]), (8, 8, [[_box(0., 0., 1., 1.)], [_box(5.5, 0., 7., 2.5)]])], SCHEMA)
    areas = {(r.feature_id, r.other_id): r.area for r in overlap_areas(shapes, others).collect() if r.area > 1e-9}
    assert areas == pytest.approx({(1, 7): 3.0, (1, 8): 1.0, (2, 7): 1.0, (2, 8): 0.75, (3, 8): 1.0})
    own = {r.other_id: r.area for r in overlap_areas(shapes, shapes).where("feature_id = 3").collect()}
    assert own[3] == pytest.approx(8.0) and own[1] == pytest.approx(6.0)
