"""Finding the polygon that holds a point, for any number of points.

The polygons are cut up once into a grid: each cell lists the polygon parts
that reach into it, with the edges needed to judge a point of that cell, or
without any where the whole cell lies inside. A point then meets one row, its
cell, so points are neither repeated nor shuffled while the grid is small
enough to broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.geo import LambertConic
from zoneflow.operators.dims import MAX_BROADCAST_ROWS
from zoneflow.session import materialize

# Cells of the grid for each polygon, on average. More cells leave fewer edges to test.
CELLS_PER_FEATURE = 16


@dataclass(frozen=True)
class PolygonGrid:
    """Cells ``cell_x, cell_y`` of width ``side`` with the polygon parts in each."""

    cells: DataFrame
    side: float


def ring_edges(points: Column) -> Column:
    """Edges ``x1, y1, x2, y2`` of a ring of ``x, y`` points, an open ring closed."""
    following = F.concat(F.slice(points, 2, F.greatest(F.size(points), F.lit(1))), F.slice(points, 1, 1))
    edges = F.zip_with(points, following, lambda p, q: F.struct(
        p["x"].alias("x1"), p["y"].alias("y1"), q["x"].alias("x2"), q["y"].alias("y2")))
    return F.coalesce(edges, F.array())


def _in_ring(edges: Column, x: Column, y: Column) -> Column:
    """Whether a ray from the point to the right crosses an odd number of edges, none of them level."""
    def crossed(e: Column) -> Column:
        return (((e["y1"] <= y) != (e["y2"] <= y))
                & (x < e["x1"] + (y - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])))

    return F.size(F.filter(edges, crossed)) % 2 == 1


def _in_part(rings: Column, x: Column, y: Column) -> Column:
    """Inside the shell, the first ring, and in none of the holes after it."""
    holes = F.slice(rings, 2, F.greatest(F.size(rings), F.lit(1)))
    return _in_ring(F.get(rings, F.lit(0)), x, y) & ~F.exists(holes, lambda hole: _in_ring(hole, x, y))


def polygon_grid(shapes: DataFrame, proj: LambertConic | None = None) -> PolygonGrid:
    """Grid over polygon features with ``OBJECTID``, ``LocationID`` and ``geometry``.

    With ``proj`` the vertices are first converted to degrees.
    """
    convert = proj.inverse_point if proj else (lambda point: point)
    ids = [F.col("OBJECTID").cast("long").alias("feature_id"), F.col("LocationID").cast("long").alias("location_id")]
    points = F.transform("part", lambda ring: F.transform(ring, convert))
    # Written, so that no later step converts the points again.
    parts = materialize(shapes.select(*ids, F.posexplode("geometry").alias("number", "part"))
                        .select("feature_id", "location_id", "number", points.alias("points")), "polygon-points")
    parts = materialize(parts.select("feature_id", "location_id", "number", F.transform("points", ring_edges).alias("rings")),
                        "polygon-edges")

    shell = F.get("rings", F.lit(0))
    xs, ys = F.transform(shell, lambda e: e["x1"]), F.transform(shell, lambda e: e["y1"])
    boxed = parts.where(F.size(shell) > 0).withColumns(
        {"left": F.array_min(xs), "right": F.array_max(xs), "bottom": F.array_min(ys), "top": F.array_max(ys)})
    box = boxed.agg(F.count(F.lit(1)).alias("n"), (F.max("right") - F.min("left")).alias("width"),
                    (F.max("top") - F.min("bottom")).alias("height")).first()
    extent = max(box["width"] or 0.0, box["height"] or 0.0)
    side = extent / math.ceil(math.sqrt(CELLS_PER_FEATURE * box["n"])) if extent > 0 else 1.0

    def steps(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / side), F.floor(F.col(high) / side)))

    cells = boxed.select("*", steps("left", "right").alias("cell_x")).select("*", steps("bottom", "top").alias("cell_y"))
    # A little wider than the cell, so that rounding puts no point outside it.
    slack = side * 1e-9
    left, right = F.col("cell_x") * side - slack, (F.col("cell_x") + 1) * side + slack
    bottom, top = F.col("cell_y") * side - slack, (F.col("cell_y") + 1) * side + slack

    def beside(e: Column) -> Column:
        """In the cell's row, and not wholly to its left."""
        return ((F.greatest(e["y1"], e["y2"]) >= bottom) & (F.least(e["y1"], e["y2"]) <= top)
                & (F.greatest(e["x1"], e["x2"]) >= left))

    near = F.transform("rings", lambda ring: F.filter(ring, beside))
    sloped = F.transform("near", lambda ring: F.filter(ring, lambda e: e["y1"] != e["y2"]))
    cut = F.exists(F.flatten("near"), lambda e: F.least(e["x1"], e["x2"]) <= right)
    cells = (cells.withColumn("near", near).withColumns({"cut": cut, "sloped": sloped})
             .where(F.col("cut") | _in_part(F.col("sloped"), (F.col("cell_x") + 0.5) * side, (F.col("cell_y") + 0.5) * side)))
    part = F.struct("feature_id", "number", "location_id", F.when(F.col("cut"), F.col("sloped")).alias("rings"))
    cells = cells.groupBy("cell_x", "cell_y").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    return PolygonGrid(materialize(cells, "polygon-grid"), side)


def with_location(points: DataFrame, grid: PolygonGrid, x: str, y: str, out: str) -> DataFrame:
    """Add as ``out`` the ``LocationID`` of the polygon that holds the point ``x, y``.

    Of several polygons the one with the lowest ``OBJECTID`` counts; without a
    point or a polygon the value is null. Every row is kept once.
    """
    edges = F.aggregate("parts", F.lit(0), lambda total, part: total + 1 + F.coalesce(F.size(F.flatten(part["rings"])), F.lit(0)))
    size = grid.cells.agg(F.sum(edges)).first()[0] or 0
    cells = grid.cells.select(F.col("cell_x").alias("_cell_x"), F.col("cell_y").alias("_cell_y"), F.col("parts").alias("_parts"))
    cells = F.broadcast(cells) if size <= MAX_BROADCAST_ROWS else cells
    here = (F.floor(F.col(x) / grid.side) == F.col("_cell_x")) & (F.floor(F.col(y) / grid.side) == F.col("_cell_y"))
    holding = F.filter("_parts", lambda part: part["rings"].isNull() | _in_part(part["rings"], F.col(x), F.col(y)))
    return (points.join(cells, here, "left").withColumn(out, F.get(holding, F.lit(0))["location_id"])
            .drop("_cell_x", "_cell_y", "_parts"))
