"""Area that polygons of two layers share, for polygons of any shape.

A polygon is the sum of the strips under its upper edges minus those under its
lower edges, and two strips share what lies under the lower of their edges. So
the common area of two polygons is a signed sum over pairs of edges that
stand above each other, which Spark joins and adds up; no polygon is ever
clipped. Edges are cut at vertical bands, and only edges of one band meet.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.operators.containment import ring_edges
from zoneflow.operators.geometry import feature_rings
from zoneflow.session import materialize

# Bands for each polygon along one side of a square map.
BANDS_PER_SIDE = 4


def _signed_edges(shapes: DataFrame) -> DataFrame:
    """Edges from left to right as ``feature_id, x1, y1, x2, y2``, ``sign`` 1 above the polygon's
    inside and -1 below it, with their ring's ``bottom`` and ``top``. Upright edges cover nothing."""
    rings = feature_rings(shapes).withColumn("edges", ring_edges(F.col("points")))
    twice = F.aggregate("edges", F.lit(0.0), lambda total, e: total + (e["x1"] - F.col("ox")) * (e["y2"] - F.col("oy"))
                        - (e["x2"] - F.col("ox")) * (e["y1"] - F.col("oy")))
    turn = F.when(twice < 0, -1).otherwise(1) * F.when(F.col("ring") == 0, 1).otherwise(-1)
    ys = F.transform("edges", lambda e: e["y1"])
    # Written before the edges become rows, or each row would add up its whole ring again.
    rings = materialize(rings.select("feature_id", turn.alias("turn"), F.array_min(ys).alias("bottom"),
                                     F.array_max(ys).alias("top"), "edges"), "polygon-rings")
    edges = rings.select("feature_id", "turn", "bottom", "top", F.inline("edges")).where("x1 != x2")
    back = F.col("x1") > F.col("x2")
    return edges.select(
        "feature_id", "bottom", "top", (F.col("turn") * F.when(back, 1).otherwise(-1)).alias("sign"),
        F.least("x1", "x2").alias("x1"), F.when(back, F.col("y2")).otherwise(F.col("y1")).alias("y1"),
        F.greatest("x1", "x2").alias("x2"), F.when(back, F.col("y1")).otherwise(F.col("y2")).alias("y2"))


def overlap_areas(shapes: DataFrame, others: DataFrame) -> DataFrame:
    """``feature_id, other_id, area`` of every two polygons of the layers that may share some area.

    Both layers have ``OBJECTID``, ``LocationID`` and ``geometry`` in the same plane; holes and
    several parts count as in :mod:`zoneflow.operators.geometry`. Pairs that only come near each
    other can appear with an area of about zero.
    """
    layers = [_signed_edges(layer) for layer in (shapes, others)]
    box = layers[0].unionByName(layers[1]).agg(F.count_distinct("feature_id").alias("n"),
                                               (F.max("x2") - F.min("x1")).alias("width")).first()
    width = (box["width"] or 1.0) / math.ceil(BANDS_PER_SIDE * math.sqrt(max(box["n"], 1)))
    bands = F.explode(F.sequence(F.floor(F.col("x1") / width), F.floor(F.col("x2") / width))).alias("band")
    a, b = (layer.select("*", bands).alias(name) for layer, name in zip(layers, "ab"))
    left = F.greatest("a.x1", "b.x1", F.col("a.band") * width)
    right = F.least("a.x2", "b.x2", (F.col("a.band") + 1) * width)
    pairs = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bottom") < F.col("b.top"))
                   & (F.col("b.bottom") < F.col("a.top")) & (left < right))

    def height(edge: str, x: str):
        x1, y1, x2, y2 = (F.col(f"{edge}.{name}") for name in ("x1", "y1", "x2", "y2"))
        return y1 + (F.col(x) - x1) * (y2 - y1) / (x2 - x1)

    pairs = pairs.withColumns({"left": left, "right": right})
    pairs = pairs.select(F.col("a.feature_id").alias("feature_id"), F.col("b.feature_id").alias("other_id"),
                         (F.col("a.sign") * F.col("b.sign")).alias("sign"), (F.col("right") - F.col("left")).alias("width"),
                         height("b", "left").alias("b1"), height("b", "right").alias("b2"),
                         (height("a", "left") - height("b", "left")).alias("d1"),
                         (height("a", "right") - height("b", "right")).alias("d2"))
    # Mean of the lower edge: that of b, less the part where a dips below it.
    low, high = F.least("d1", "d2"), F.greatest("d1", "d2")
    dip = F.when(low >= 0, 0.0).when(high <= 0, (low + high) / 2).otherwise(-low * low / (2 * (high - low)))
    covered = F.col("sign") * F.col("width") * ((F.col("b1") + F.col("b2")) / 2 + dip)
    return pairs.groupBy("feature_id", "other_id").agg(F.greatest(F.sum(covered), F.lit(0.0)).alias("area"))
