"""Gravity model of trips between zones: how they fall off with distance.

The model is a Poisson regression over all pairs of zones, solved by Newton's method. Each step
is one aggregate over the pairs, which brings ten numbers a year to the Spark driver. The number
of pairs depends on the zones only, not on the trips.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.functions.geo import great_circle_km
from zoneflow.operators.dims import broadcast_bounded
from zoneflow.plans.geo import zone_centroids_by_location
from zoneflow.plans.graph import flow_edges
from zoneflow.session import materialize

TERMS = ("one", "origin", "destination", "distance")
PRODUCTS = tuple(combinations_with_replacement(range(4), 2))
NEWTON_STEPS = 60
# A step this small, by the precision of the coefficients, ends the search.
STEP_ERROR = 1e-9
# Below this share of its size, a direction of the terms counts as missing.
LEAST_SPREAD = 1e-12


def zone_pairs(spark: SparkSession, root: str, trips: DataFrame | None = None) -> DataFrame:
    """``year, trips`` and the terms of every ordered pair of different zones that have trips and a distance."""
    flows = materialize(flow_edges(spark, root, trips), "zone-flows")
    places = broadcast_bounded(zone_centroids_by_location(spark, root).where("longitude is not null"))

    def busy(zone: str, name: str) -> DataFrame:
        total = flows.groupBy("year", F.col(zone).alias("location_id")).agg(F.sum("w").alias("w")).join(places, "location_id")
        return total.select("year", F.col("location_id").alias(zone), F.log("w").alias(name),
                            F.col("longitude").alias(f"{zone}_lon"), F.col("latitude").alias(f"{zone}_lat"))

    km = great_circle_km(F.col("src_lon"), F.col("src_lat"), F.col("dst_lon"), F.col("dst_lat"))
    pairs = busy("src", "origin").join(busy("dst", "destination"), "year").where("src <> dst").withColumn("km", km)
    return pairs.where("km > 0").join(flows, ["year", "src", "dst"], "left").select(
        "year", F.coalesce("w", F.lit(0)).alias("trips"), F.lit(1.0).alias("one"), "origin", "destination",
        F.log("km").alias("distance"))


def _independent(products: np.ndarray) -> bool:
    """Whether a matrix of products of the terms leaves none of them to the others."""
    scale = np.sqrt(np.diag(products))
    return bool(np.all(np.isfinite(products)) and np.all(scale > 0)
                and np.linalg.eigvalsh(products / np.outer(scale, scale))[0] > LEAST_SPREAD)


def _matrix(row, prefix: str) -> np.ndarray:
    out = np.zeros((4, 4))
    for n, (i, j) in enumerate(PRODUCTS):
        out[i, j] = out[j, i] = row[f"{prefix}{n}"]
    return out


def fit_by_year(pairs: DataFrame) -> dict[int, np.ndarray | None]:
    """Coefficients of :data:`TERMS` for each year, or None where no single maximum exists."""
    spark = pairs.sparkSession
    product = lambda weight, name: [F.sum(weight * F.col(TERMS[i]) * F.col(TERMS[j])).alias(f"{name}{n}")
                                    for n, (i, j) in enumerate(PRODUCTS)]
    # A least-squares fit to the logarithms, weighted by trips, is a good start.
    weight = F.col("trips") + 0.5
    start = pairs.groupBy("year").agg(*product(weight, "h"), *[
        F.sum(weight * F.col(t) * F.log(weight)).alias(t) for t in TERMS]).collect()
    fitted: dict[int, np.ndarray | None] = {r.year: None for r in start}
    # By year: the coefficients tried, and the best before them with its likelihood.
    tried = {r.year: np.linalg.solve(_matrix(r, "h"), [r[t] for t in TERMS]) for r in start if _independent(_matrix(r, "h"))}
    best: dict[int, tuple[float, np.ndarray]] = {}
    for _ in range(NEWTON_STEPS):
        if not tried:
            break
        given = spark.createDataFrame([(y, *map(float, b)) for y, b in tried.items()], "year int, b0 double, b1 double, b2 double, b3 double")
        level = sum((F.col(f"b{i}") * F.col(t) for i, t in enumerate(TERMS)), F.lit(0.0))
        expected = pairs.join(F.broadcast(given), "year").withColumn("level", level).withColumn("mu", F.exp("level"))
        sums = expected.groupBy("year").agg(
            F.sum(F.col("trips") * F.col("level") - F.col("mu")).alias("likelihood"), F.sum("mu").alias("mu"), *product(F.col("mu"), "h"),
            *[F.sum((F.col("trips") - F.col("mu")) * F.col(t)).alias(t) for t in TERMS]).collect()
        for r in sums:
            now, known = tried.pop(r.year), best.get(r.year)
            if known and not r.likelihood >= known[0] - 1e-9 * abs(known[0]):
                tried[r.year] = (now + known[1]) / 2  # too far: go back half the way
            elif _independent(products := _matrix(r, "h")):
                step = np.linalg.solve(products, [r[t] for t in TERMS])
                best[r.year] = r.likelihood, now
                # The step's effect on a typical pair, in the logarithm of its trips.
                if step @ products @ step <= STEP_ERROR ** 2 * r.mu:
                    fitted[r.year] = now + step
                else:
                    tried[r.year] = now + step
    return fitted


def trip_gravity_model(spark: SparkSession, root: str, trips: DataFrame | None = None) -> DataFrame:
    """Per year, how the trips between two zones depend on how busy both are and on their distance.

    Expected trips are exp(intercept + origin * ln(trips from the one) + destination * ln(trips to
    the other) + distance * ln(km)), with the coefficients of greatest Poisson likelihood; these are
    null where none is greatest, for example with too few zones. ``pairs`` counts the pairs of different
    zones, those without trips included, and ``trips`` their trips.
    """
    pairs = materialize(zone_pairs(spark, root, trips), "zone-pairs")
    rows = [(year, *(map(float, b) if b is not None else [None] * 4)) for year, b in fit_by_year(pairs).items()]
    found = spark.createDataFrame(rows, "year int, intercept double, origin double, destination double, distance double")
    counted = pairs.groupBy("year").agg(F.count(F.lit(1)).alias("pairs"), F.sum("trips").alias("trips"))
    return counted.join(F.broadcast(found), "year")
