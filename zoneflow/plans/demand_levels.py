"""Months in which a zone's demand moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.plans.common import load_trips
from zoneflow.session import materialize, ship_package

# Totals this close to each other, relatively, count as equal.
SAME = 1e-9


def level_ends(series: np.ndarray) -> list[int]:
    """Split a series into runs of steady level; returns the end (exclusive) of each.

    The squared differences from the runs' means, plus a penalty for each run, are least. The penalty grows with
    the noise between successive values. Of equally good splits the one with the fewest runs wins, then the one
    with the longest last run, then the longest before it.
    """
    n = len(series)
    values = series.astype(float) - series.mean().round()
    penalty = np.log(n) * np.mean(np.diff(values) ** 2) if n > 1 else 0.0
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values ** 2))
    total, runs, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        size = end - np.arange(end)
        spread = np.maximum(squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / size, 0)
        costs = total[:end] + spread + penalty
        equal = np.flatnonzero(costs <= costs.min() * (1 + SAME))
        start[end] = equal[np.argmin(runs[equal])]
        total[end], runs[end] = costs[start[end]], runs[start[end]] + 1
    ends = [n]
    while start[ends[-1]]:
        ends.append(int(start[ends[-1]]))
    return ends[::-1]


def lasting_demand_changes(spark: SparkSession, root: str, trips: DataFrame | None = None) -> DataFrame:
    """Runs of months in which the pickups of a zone and service kept one level, with their sum and mean.

    A series covers every month from the service's first to its last, months without pickups included. Trips are
    counted by month first, so a series is no longer than the calendar, however many trips it stands for.
    """
    ship_package(spark)
    month = (F.col("year") * 12 + F.col("month") - 1).alias("at")
    counts = materialize(load_trips(spark, root, trips).groupBy("service", F.col("pu_id").alias("location_id"), month)
                         .agg(F.count(F.lit(1)).alias("n")), "monthly-pickups")
    spans = counts.groupBy("service").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    known = F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("known")
    series = (counts.where("location_id is not null").groupBy("service", "location_id").agg(known)
              .join(F.broadcast(spans), "service")  # one row a service
              .withColumn("series", F.transform(F.sequence("first", "last"), lambda at: F.coalesce(F.col("known")[at], F.lit(0)))))

    @F.pandas_udf("array<int>")
    def ends(column: pd.Series) -> pd.Series:
        return column.map(lambda s: level_ends(np.asarray(s)))

    day = lambda at: F.make_date(F.floor(at / 12).cast("int"), (at % 12 + 1).cast("int"), F.lit(1))
    runs = series.withColumn("ends", ends("series")).select("service", "location_id", "first", "series", F.posexplode("ends").alias("i", "end"),
                                                            "ends").withColumn("start", F.when(F.col("i") > 0, F.col("ends")[F.col("i") - 1]).otherwise(0))
    size = F.col("end") - F.col("start")
    pickups = F.aggregate(F.slice("series", F.col("start") + 1, size), F.lit(0).cast("long"), lambda total, n: total + n)
    return runs.select("service", "location_id", day(F.col("first") + F.col("start")).alias("from_month"),
                       day(F.col("first") + F.col("end") - 1).alias("to_month"), pickups.alias("pickups"),
                       (pickups / size).alias("monthly_pickups"))
