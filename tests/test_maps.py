"""The GeoJSON export: one valid file with oriented, closed rings."""

from __future__ import annotations

import glob
import json

from zoneflow.plans import maps


def signed_area(ring: list) -> float:
    x0, y0 = ring[0]
    return sum((a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0) for a, b in zip(ring, ring[1:])) / 2


def test_one_file_with_every_feature(spark, tiny, tmp_out):
    rows = {r.feature_id: r for r in maps.export_zone_map(spark, tiny, f"{tmp_out}/map").collect()}
    [file] = glob.glob(f"{tmp_out}/map/part-*")
    with open(file) as f:
        found = json.load(f)
    assert found["type"] == "FeatureCollection" and len(found["features"]) == len(rows) > 200
    holes = 0
    for feature in found["features"]:
        properties = feature["properties"]
        assert properties == rows[properties["feature_id"]].asDict()
        points = [p for part in feature["geometry"]["coordinates"] for ring in part for p in ring]
        assert min(p[0] for p in points) == properties["west"] and max(p[1] for p in points) == properties["north"]
        for part in feature["geometry"]["coordinates"]:
            for i, ring in enumerate(part):
                assert ring[0] == ring[-1]
                assert signed_area(ring) >= 0 if i == 0 else signed_area(ring) <= 0
                holes += i > 0
    assert holes


def test_features_without_points_have_no_geometry(spark, tmp_out):
    rows = spark.createDataFrame([(1, None), (2, [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]])],
                                 "feature_id long, coordinates array<array<array<array<double>>>>")
    maps.write_geojson(rows, f"{tmp_out}/map")
    with open(glob.glob(f"{tmp_out}/map/part-*")[0]) as f:
        assert {x["properties"]["feature_id"]: x["geometry"] and x["geometry"]["type"] for x in json.load(f)["features"]} == {1: None, 2: "MultiPolygon"}
