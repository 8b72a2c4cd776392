"""Zones grouped by when trips leave and reach them over the day."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.config import MORNING_END_S, MORNING_START_S
from zoneflow.functions.timeofday import hour_of_day, in_time_window
from zoneflow.operators.counts import trip_ends
from zoneflow.plans.common import load_trips
from zoneflow.session import materialize

HOURS = 24
# How much nearer to another group's mean a profile may be.
NEARER = 1e-10


def zone_profiles(trips: DataFrame) -> DataFrame:
    """``location_id, trip_ends, morning_out`` and ``profile``: the share of pickups in each hour, then of drop-offs."""
    ends = trip_ends(trips, ["pickup_ts"]).select(
        "location_id", "is_pickup", hour_of_day(F.col("pickup_ts")).alias("hour"),
        in_time_window(F.col("pickup_ts"), MORNING_START_S, MORNING_END_S).alias("morning"))
    shares = [F.count_if((F.col("hour") == h) & (F.col("is_pickup") == p)) / F.count(F.lit(1)) for p in (True, False) for h in range(HOURS)]
    return ends.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("trip_ends"),
        (F.count_if(F.col("morning") & F.col("is_pickup")) / F.nullif(F.count_if("morning"), F.lit(0))).alias("morning_out"),
        F.array(*shares).alias("profile"))


def _distances(centres: np.ndarray) -> Column:
    """Distance of a row's profile to each centre."""
    square = lambda centre: F.aggregate(F.zip_with("profile", F.array(*[F.lit(float(x)) for x in centre]), lambda a, b: (a - b) * (a - b)),
                                        F.lit(0.0), lambda total, x: total + x)
    return F.array(*[F.sqrt(square(c)) for c in centres])


def _nearest(distances: str) -> Column:
    """The first of the centres at the least distance."""
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def group_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """``profiles`` with ``zone_group``, from 0: no profile is nearer to another group's mean than to its own.

    The first centres are profiles far from each other. Every further step assigns each profile to the
    nearest centre and takes the groups' means as new centres. Only centres reach the Spark
    driver. With fewer than ``k`` different profiles, each makes a group.
    """
    first = profiles.orderBy(F.desc("trip_ends"), "location_id").first()
    if first is None:
        return profiles.withColumn("zone_group", F.lit(0))
    centres = np.array([first.profile])

    def farthest(centres: np.ndarray):
        away = profiles.withColumn("away", F.array_min(_distances(centres)))
        return away.orderBy(F.desc("away"), "location_id").first()

    while len(centres) < k and (far := farthest(centres)).away > NEARER:
        centres = np.vstack((centres, far.profile))
    while True:
        grouped = profiles.withColumn("distances", _distances(centres)).withColumn("zone_group", _nearest("distances")).drop("distances")
        means = {r.zone_group: r[1:] for r in grouped.groupBy("zone_group").agg(
            *[F.avg(F.col("profile")[i]) for i in range(centres.shape[1])]).collect()}
        if len(means) < len(centres):
            # A group lost its last profile: the one farthest from all centres starts it anew.
            kept = np.array([means[i] for i in sorted(means)])
            centres = np.vstack((kept, farthest(kept).profile))
            continue
        centres = np.array([means[i] for i in range(len(centres))])
        away = grouped.withColumn("distances", _distances(centres))
        if away.where(F.col("distances")[F.col("zone_group")] > F.array_min("distances") + NEARER).isEmpty():
            return grouped


def zone_daily_rhythm_groups(spark: SparkSession, root: str, k: int = 4, trips: DataFrame | None = None) -> DataFrame:
    """Groups of zones with similar hours of departure and arrival, over all years and services.

    ``trip_ends`` counts a zone's pickups and drop-offs; ``morning_out`` is the share of pickups among those
    of the morning, high where people live. Groups are numbered from 0 in no special order.
    """
    profiles = materialize(zone_profiles(load_trips(spark, root, trips)), "zone-profiles")
    return group_profiles(profiles, k).select("location_id", "trip_ends", "morning_out", "zone_group")
