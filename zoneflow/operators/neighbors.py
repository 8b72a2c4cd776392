"""Exact k-nearest-neighbour search on the sphere without comparing all pairs.

Points become unit vectors, whose chord length orders pairs exactly like the
great-circle distance, and are bucketed into cubic cells of side ``s``. A
query point looks at the cells within ``r`` steps of its own (an equi-join on
the cell key after exploding the offsets) and keeps its ``k`` nearest
candidates. Any point outside that cube is farther than ``r * s`` in chord,
so the result is final once the k-th candidate lies within ``r * s``; other
query points retry with ``r`` doubled, until the cube spans all cells.

Candidates are not all points but, per distinct position, only the ``k + 1``
smallest ids found there: no query ever needs more from one position. So a
large group of points sharing one position (copies) adds at most ``k + 1``
candidates to any query, and pairs are only formed between nearby cells; the
work grows with the local density of distinct positions, not with the square
of the number of points.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zoneflow.functions.geo import great_circle_km, unit_vector
from zoneflow.session import materialize, shared_dir


def _cell(v: str, s: float):
    return F.floor(F.col(v) / F.lit(s)).cast("long")


def nearest_neighbors(points: DataFrame, id_col: str, k: int,
                      lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """The ``k`` nearest other points of every point by great-circle distance.

    Returns ``<id_col>, rank, neighbor_id, distance_km``; ties go to the
    lower neighbour id. Points sharing a position are neighbours at 0 km.
    """
    spark = points.sparkSession
    shared_dir(spark)
    ux, uy, uz = unit_vector(F.col("lon"), F.col("lat"))
    # The points are written once, so whatever computed them (centroids of
    # polygons, say) is not recomputed by every round.
    base = materialize(points.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
                       .select(F.col(id_col).alias("id"), F.col(lon).alias("lon"), F.col(lat).alias("lat"))
                       .withColumns({"ux": ux, "uy": uy, "uz": uz}), "neighbors-points")
    # At most k + 1 ids per exact position; the per-position limit is applied
    # before the shuffle, so a hot position sends k + 1 rows per task.
    by_position = Window.partitionBy("lon", "lat").orderBy("id")
    reps = base.withColumn("_r", F.row_number().over(by_position)).where(F.col("_r") <= k + 1).drop("_r")
    stats = reps.agg(F.count(F.lit(1)).alias("n"),
                     *[F.min(c).alias(f"lo_{c}") for c in ("ux", "uy", "uz")],
                     *[F.max(c).alias(f"hi_{c}") for c in ("ux", "uy", "uz")]).first()
    n = stats["n"]
    if n == 0:
        return spark.createDataFrame([], f"{id_col} long, rank int, neighbor_id long, distance_km double")
    extent = max(stats[f"hi_{c}"] - stats[f"lo_{c}"] for c in ("ux", "uy", "uz"))
    per_axis = max(1, int(round(math.sqrt(n / (2.0 * k)))))
    s = extent / per_axis if extent > 0 else 1.0
    cell_cols = {"cx": _cell("ux", s), "cy": _cell("uy", s), "cz": _cell("uz", s)}
    cells = base.withColumns(cell_cols).checkpoint()
    spans = cells.agg(*[(F.max(c) - F.min(c)).alias(c) for c in ("cx", "cy", "cz")]).first()
    r_all = max(spans["cx"], spans["cy"], spans["cz"], 1)

    targets = reps.withColumns(cell_cols).select(
        F.col("id").alias("neighbor_id"), F.col("lon").alias("nlon"), F.col("lat").alias("nlat"),
        F.col("ux").alias("nux"), F.col("uy").alias("nuy"), F.col("uz").alias("nuz"),
        F.col("cx").alias("tx"), F.col("cy").alias("ty"), F.col("cz").alias("tz"))
    pending = cells
    finished: list[DataFrame] = []
    r = 1
    while True:
        covers_all = r >= r_all
        steps = F.sequence(F.lit(-r), F.lit(r))
        probes = (pending.select("id", "lon", "lat", "ux", "uy", "uz", "cx", "cy", "cz",
                                 F.explode(steps).alias("dx"))
                  .select("*", F.explode(steps).alias("dy"))
                  .select("*", F.explode(steps).alias("dz"))
                  .select("id", "lon", "lat", "ux", "uy", "uz",
                          (F.col("cx") + F.col("dx")).alias("tx"), (F.col("cy") + F.col("dy")).alias("ty"),
                          (F.col("cz") + F.col("dz")).alias("tz")))
        cand = (probes.join(targets, ["tx", "ty", "tz"])
                .where(F.col("neighbor_id") != F.col("id"))
                .select("id", "neighbor_id",
                        great_circle_km(F.col("lon"), F.col("lat"), F.col("nlon"), F.col("nlat")).alias("distance_km"),
                        F.sqrt(F.pow(F.col("ux") - F.col("nux"), 2) + F.pow(F.col("uy") - F.col("nuy"), 2)
                               + F.pow(F.col("uz") - F.col("nuz"), 2)).alias("chord")))
        order = Window.partitionBy("id").orderBy("distance_km", "neighbor_id")
        ranked = (cand.withColumn("rank", F.row_number().over(order))
                  .where(F.col("rank") <= k)
                  .withColumn("_got", F.count(F.lit(1)).over(Window.partitionBy("id")))
                  .withColumn("_far", F.max("chord").over(Window.partitionBy("id")))
                  .checkpoint())
        if covers_all:
            finished.append(ranked)
            break
        done = ranked.where((F.col("_got") == k) & (F.col("_far") <= F.lit(r * s)))
        finished.append(done)
        pending = pending.join(done.select("id").distinct(), "id", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        r *= 2
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out.select(F.col("id").alias(id_col), F.col("rank").cast("int").alias("rank"),
                      "neighbor_id", "distance_km")
