"""How many trips are under way at once.

Every trip is a step up at its pickup and a step down at its drop-off. Steps are summed by
moment, and the level is then a running sum in three stages: within each hour, over the hours of
a day, and over the days. So no task has to hold more than the moments of one hour, or one
row for each day, whatever the number of trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zoneflow.plans.ingest import without_repeats


def vehicles_in_use(spark: SparkSession, root: str, timed: DataFrame | None = None) -> DataFrame:
    """The most trips of each service under way at the same moment of every day, and when that was first so.

    A trip is under way from its pickup up to, not including, its drop-off; trips without a later drop-off are
    left out, and repeated rows count once. ``trips`` counts a trip on every day that it touches. Trips can be given
    as ``timed``, with the columns ``service, pickup_ts, dropoff_ts``.
    """
    timed = timed if timed is not None else without_repeats(spark, root, by_digest=True)
    step = lambda at, change, start: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"), F.lit(start).alias("started"))
    hour = F.date_trunc("hour", "at").cast("timestamp_ntz")
    moments = (timed.where("dropoff_ts > pickup_ts")
               .select("service", F.inline(F.array(step("pickup_ts", 1, 1), step("dropoff_ts", -1, 0))))
               .groupBy("service", "at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
               # The hour is added after the shuffle, so that it isn't sent along.
               .repartition("service", hour).withColumn("hour", hour))

    # The highest level is kept as its negative, so that the least struct is the first of the highest.
    peak = lambda level, at: F.struct((-level).alias("low"), at.alias("at"))
    midnight = F.to_date("at").cast("timestamp_ntz")
    level = F.sum("change").over(Window.partitionBy("service", "hour").orderBy("at"))
    hours = moments.withColumn("level", level).groupBy("service", "hour").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started"), F.min(peak(F.col("level"), F.col("at"))).alias("peak"),
        F.sum(F.when(F.col("at") == midnight, F.col("change"))).alias("at_midnight"),
        F.sum(F.when(F.col("at") == midnight, F.col("started") - F.col("change"))).alias("ended_at_midnight"))

    date = F.to_date("hour").alias("date")
    before = lambda keys, order: F.coalesce(F.sum("change").over(
        Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = hours.select("*", date).withColumn("before", before(["service", "date"], "hour")).groupBy("service", "date").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started"),
        F.min(peak(F.col("before") - F.col("peak.low"), F.col("peak.at"))).alias("peak"),
        F.coalesce(F.sum("at_midnight"), F.lit(0)).alias("at_midnight"), F.coalesce(F.sum("ended_at_midnight"), F.lit(0)).alias("ended_at_midnight"))

    # A day starts with the trips of the day before. Days without any step lie between two that have some,
    # and hold throughout what the first of these leaves under way.
    start = F.col("date").cast("timestamp_ntz")
    days = days.withColumns({"before": before(["service"], "date"), "next": F.lead("date").over(Window.partitionBy("service").orderBy("date")),
                             "peak": F.least("peak", peak(F.col("at_midnight"), start))})
    days = days.select("service", "date", "next", (F.col("before") + F.col("change")).alias("left"),
                       (F.col("before") - F.col("ended_at_midnight") + F.col("started")).alias("trips"),
                       (F.col("before") - F.col("peak.low")).alias("peak_trips"), F.col("peak.at").alias("peak_ts"))
    last = F.coalesce(F.when(F.col("left") > 0, F.date_sub("next", 1)), F.col("date"))
    quiet = lambda there, name: F.when(F.col("day") > F.col("date"), there).otherwise(F.col(name)).alias(name)
    return (days.where("trips > 0").select("*", F.explode(F.sequence("date", last)).alias("day"))
            .select("service", F.col("day").alias("date"), quiet(F.col("left"), "trips"), quiet(F.col("left"), "peak_trips"),
                    quiet(F.col("day").cast("timestamp_ntz"), "peak_ts")))
