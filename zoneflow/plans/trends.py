"""Trend jobs: yearly and monthly series, rollups, rankings and estimates.

Series are counted with one partially aggregated ``groupBy`` over the trips;
windows (moving means, previous year, ranks) run afterwards over the counts,
whose size depends on zones, services and years, never on the trip volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zoneflow.config import SERIES_BY_SERVICE, UNKNOWN_ZONES
from zoneflow.functions.timeofday import hour_of_day
from zoneflow.operators.conform import conformed_trips
from zoneflow.operators.counts import pair_counts
from zoneflow.operators.dims import with_borough, zone_count, zone_names
from zoneflow.operators.stats import trailing_mean
from zoneflow.plans.common import load_trips


def series_of_service() -> Column:
    """The trend series of a trip: for-hire services pooled, yellow taxis apart, others null."""
    expr = None
    for service, series in SERIES_BY_SERVICE.items():
        cond = F.col("service") == service
        expr = F.when(cond, F.lit(series)) if expr is None else expr.when(cond, F.lit(series))
    return expr


def _series_trips(spark: SparkSession, root: str, trips: DataFrame | None) -> DataFrame:
    services = sorted(SERIES_BY_SERVICE)
    trips = load_trips(spark, root, trips, services=services)
    return trips.where(F.col("service").isin(services)).withColumn("series", series_of_service())


def service_trend(spark: SparkSession, root: str, n: int = 4,
                  trips: DataFrame | None = None) -> DataFrame:
    """Yearly trips of the for-hire and yellow series with an ``n``-row trailing mean."""
    yearly = pair_counts(_series_trips(spark, root, trips), ["series", "year"])
    return (yearly.withColumn("trend", trailing_mean("trips", ["series"], "year", n))
            .select("series", "year", "trips", "trend"))


def yearly_service_totals(spark: SparkSession, root: str,
                          trips: DataFrame | None = None) -> DataFrame:
    """Yearly trips per series plus a grand-total row (year null) per series."""
    series = _series_trips(spark, root, trips)
    return (series.groupingSets([["series", "year"], ["series"]], "series", "year")
            .agg(F.count(F.lit(1)).alias("trips"))
            .select("series", "year", "trips"))


def borough_service_trend(spark: SparkSession, root: str, n: int = 4,
                          trips: DataFrame | None = None) -> DataFrame:
    """Yearly pickups per pickup borough and series with an ``n``-row trailing mean."""
    per_zone = pair_counts(_series_trips(spark, root, trips), ["series", "year", "pu_id"])
    named = with_borough(per_zone, zone_names(spark, root), "pu_id", "borough", bound=zone_count(spark, root))
    yearly = named.groupBy("borough", "series", "year").agg(F.sum("trips").alias("trips"))
    return (yearly.withColumn("trend", trailing_mean("trips", ["borough", "series"], "year", n))
            .select("borough", "series", "year", "trips", "trend"))


def borough_activity_rollup(spark: SparkSession, root: str,
                            trips: DataFrame | None = None) -> DataFrame:
    """Pickups per year, pickup borough and service, with borough and year subtotals.

    ``level`` says which grouping a row belongs to; a null borough in a
    ``service`` or ``borough`` row is the group of unknown pickup zones.
    """
    per_zone = pair_counts(load_trips(spark, root, trips), ["year", "pu_id", "service"])
    named = with_borough(per_zone, zone_names(spark, root), "pu_id", "borough", bound=zone_count(spark, root))
    rolled = (named.rollup("year", "borough", "service")
              .agg(F.sum("trips").alias("pickups"), F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "service")
             .when(F.col("_gid") == 1, "borough")
             .when(F.col("_gid") == 3, "year"))
    return (rolled.withColumn("level", level)
            .where(F.col("level").isNotNull())
            .select("level", "year", "borough", "service", "pickups"))


def hourly_pickup_profile(spark: SparkSession, root: str,
                          trips: DataFrame | None = None) -> DataFrame:
    """Trips per wall-clock pickup hour, service and year, with the hour's share of the year.

    One aggregate per service and year carries all 24 hourly counts and the
    total, so the share needs no second shuffle.
    """
    trips = load_trips(spark, root, trips).withColumn("hour", hour_of_day(F.col("pickup_ts")))
    wide = trips.groupBy("service", "year").agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col("hour") == h).alias(f"_h{h}") for h in range(24)])
    long = wide.select("service", "year", "_total", F.inline(F.array(*[
        F.struct(F.lit(h).alias("hour"), F.col(f"_h{h}").alias("trips")) for h in range(24)])))
    return (long.where(F.col("trips") > 0)
            .select("service", "year", "hour", "trips",
                    (F.col("trips") / F.col("_total")).alias("share")))


def monthly_trip_volume(spark: SparkSession, root: str,
                        trips: DataFrame | None = None) -> DataFrame:
    """Trips per service and delivered month."""
    return pair_counts(load_trips(spark, root, trips), ["service", "year", "month"])


def unknown_zone_share(spark: SparkSession, root: str, trips: DataFrame | None = None) -> DataFrame:
    """Share of trips per service and year whose pickup or drop-off zone is unknown."""
    unknown = list(UNKNOWN_ZONES)

    def is_unknown(col: str) -> Column:
        return F.col(col).isNull() | F.col(col).isin(unknown)

    counts = (load_trips(spark, root, trips).groupBy("service", "year")
              .agg(F.count(F.lit(1)).alias("trips"),
                   F.count_if(is_unknown("pu_id")).alias("unknown_pu"),
                   F.count_if(is_unknown("do_id")).alias("unknown_do")))
    return counts.select("service", "year", "trips", "unknown_pu", "unknown_do",
                         (F.col("unknown_pu") / F.col("trips")).alias("share_pu"),
                         (F.col("unknown_do") / F.col("trips")).alias("share_do"))


def zone_activity_yoy_change(spark: SparkSession, root: str,
                             trips: DataFrame | None = None) -> DataFrame:
    """Pickups per zone, service and year with the change from the calendar year before."""
    trips = load_trips(spark, root, trips).where(F.col("pu_id").isNotNull())
    yearly = pair_counts(trips, [F.col("pu_id").alias("location_id"), "service", "year"], "pickups")
    order = Window.partitionBy("location_id", "service").orderBy("year")
    prev = F.when(F.lag("year").over(order) == F.col("year") - 1, F.lag("pickups").over(order))
    out = yearly.withColumn("prev_pickups", prev)
    return out.select("location_id", "service", "year", "pickups", "prev_pickups",
                      (F.col("pickups") - F.col("prev_pickups")).alias("change"),
                      F.try_divide(F.col("pickups") - F.col("prev_pickups"),
                                   F.col("prev_pickups")).cast("double").alias("pct_change"))


def top_pickup_zones(spark: SparkSession, root: str, k: int = 10,
                     trips: DataFrame | None = None) -> DataFrame:
    """The ``k`` busiest pickup zones per year and service."""
    trips = load_trips(spark, root, trips).where(F.col("pu_id").isNotNull())
    counts = pair_counts(trips, ["year", "service", F.col("pu_id").alias("location_id")], "pickups")
    order = Window.partitionBy("year", "service").orderBy(F.desc("pickups"), "location_id")
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("year", "service", "rank", "location_id", "pickups"))


def approx_distinct_od_pairs(spark: SparkSession, root: str, rsd: float = 0.01,
                             trips: DataFrame | None = None) -> DataFrame:
    """Estimated distinct origin-destination pairs per year and service (HyperLogLog++).

    The sketch is merged map-side, so the shuffle carries one small sketch
    per task and group; ``rsd`` is the relative standard deviation.
    """
    trips = load_trips(spark, root, trips).where(F.col("pu_id").isNotNull() & F.col("do_id").isNotNull())
    return (trips.groupBy("year", "service")
            .agg(F.approx_count_distinct(F.struct("pu_id", "do_id"), rsd).cast("double")
                 .alias("distinct_pairs")))


def trip_durations(spark: SparkSession, root: str) -> DataFrame:
    """Accepted trips with a drop-off time and their duration in seconds (negative kept)."""
    trips = conformed_trips(spark, root, with_dropoff=True).where(F.col("dropoff_ts").isNotNull())
    return trips.withColumn(
        "duration_s", F.timestamp_diff("MICROSECOND", F.col("pickup_ts"), F.col("dropoff_ts")) / 1e6)


def approx_trip_duration_quantiles(spark: SparkSession, root: str, accuracy: int = 10000,
                                   durations: DataFrame | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip duration per service and year.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so
    the result is within ``1 / accuracy`` of the exact rank and always a
    duration that occurs in the data.
    """
    durations = durations if durations is not None else trip_durations(spark, root)
    q = F.percentile_approx(F.col("duration_s").cast("double"), [0.5, 0.9, 0.99], accuracy)
    out = durations.groupBy("service", "year").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return out.select("service", "year", "trips",
                      F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p90_s"),
                      F.col("_q")[2].alias("p99_s"))


def zone_demand_forecast(spark: SparkSession, root: str, history: int = 12,
                         trips: DataFrame | None = None) -> DataFrame:
    """Next month's pickups per zone and service from the delivered monthly series.

    Per zone and service, the last ``history`` months up to the service's
    last delivered month form a series in which months without pickups count
    as zero (from the zone's first month on). A least-squares line through
    it, scaled by the month's seasonal index (the same calendar month a year
    before against the series mean, when a full year is known), gives the
    forecast for the month after the service's last one, floored at zero.

    One scan and three small shuffles: monthly counts, the service's last
    month (a window over monthly counts), and one group per zone and service
    holding at most ``history`` monthly values, from which the series and the
    fit are built with array functions.
    """
    trips = load_trips(spark, root, trips).where(F.col("pu_id").isNotNull())
    month_idx = F.col("year") * 12 + F.col("month") - 1
    monthly = pair_counts(trips.withColumn("m", month_idx),
                          [F.col("pu_id").alias("location_id"), "service", "m"], "pickups")
    found = _next_month(monthly.withColumn("last_m", F.max("m").over(Window.partitionBy("service"))), history)
    target = F.col("last_m") + 1
    return found.select(
        "location_id", "service", F.floor(target / 12).cast("int").alias("year"), (target % 12 + 1).cast("int").alias("month"),
        "history_months", "last_pickups", "trend_per_month", "forecast_pickups")


def _next_month(with_last: DataFrame, history: int) -> DataFrame:
    """The forecast for the month after ``last_m``, per zone, service and ``last_m``, from monthly
    ``pickups`` up to it (month numbers ``m``)."""
    span = max(history, 12)
    recent = F.when(F.col("m") > F.col("last_m") - span, F.struct("m", "pickups"))
    grouped = (with_last.groupBy("location_id", "service", "last_m")
               .agg(F.min("m").alias("first_m"), F.collect_list(recent).alias("_recent")))
    counts = F.map_from_entries(F.col("_recent"))
    start = F.greatest(F.col("first_m"), F.col("last_m") - history + 1)
    series = F.transform(F.sequence(start, F.col("last_m")),
                         lambda t: F.struct(t.cast("double").alias("x"),
                                            F.coalesce(counts[t], F.lit(0)).cast("double").alias("y")))
    zero = F.struct(*[F.lit(0.0).alias(c) for c in ("n", "sx", "sy", "sxx", "sxy")])
    sums = F.aggregate(series, zero, lambda acc, p: F.struct(
        (acc["n"] + 1).alias("n"), (acc["sx"] + p["x"]).alias("sx"), (acc["sy"] + p["y"]).alias("sy"),
        (acc["sxx"] + p["x"] * p["x"]).alias("sxx"), (acc["sxy"] + p["x"] * p["y"]).alias("sxy")))
    fit = grouped.select("location_id", "service", "last_m", counts.alias("_counts"), sums.alias("_s"))
    n, sx, sy = F.col("_s.n"), F.col("_s.sx"), F.col("_s.sy")
    # Centred sums keep the slope exact for month indexes in the tens of thousands.
    sxx_c = F.col("_s.sxx") - sx * sx / n
    sxy_c = F.col("_s.sxy") - sx * sy / n
    slope = F.when(sxx_c > 0, sxy_c / sxx_c)
    mean = sy / n
    target = F.col("last_m") + 1
    level = F.coalesce(mean + slope * (target - sx / n), mean)
    same_month = F.coalesce(F.col("_counts")[F.col("last_m") - 11], F.lit(0)).cast("double")
    season = F.when((n >= 12) & (mean > 0), same_month / mean).otherwise(F.lit(1.0))
    return fit.select(
        "location_id", "service", "last_m", same_month.alias("year_ago_pickups"),
        n.cast("int").alias("history_months"),
        F.coalesce(F.col("_counts")[F.col("last_m")], F.lit(0)).cast("long").alias("last_pickups"),
        slope.alias("trend_per_month"),
        F.greatest(F.lit(0.0), level * season).alias("forecast_pickups"))


def demand_forecast_backtest(spark: SparkSession, root: str, months: int = 12, history: int = 12,
                             trips: DataFrame | None = None) -> DataFrame:
    """How far :func:`zone_demand_forecast` would have missed in each of a service's last ``months`` months.

    Every month is forecast from the months before it only. The mean errors per zone stand beside those of
    simply repeating the month before (``repeat_mae``) and the same month a year earlier
    (``season_mae``). One plan holds all past months: a monthly count goes to each later month that
    is tested, so its size depends on zones and months, not on trips.
    """
    trips = load_trips(spark, root, trips).withColumn("m", F.col("year") * 12 + F.col("month") - 1)
    monthly = pair_counts(trips, [F.col("pu_id").alias("location_id"), "service", "m"], "pickups")
    spans = monthly.groupBy("service").agg(F.min("m").alias("first"), F.max("m").alias("last")).where(F.col("first") < F.col("last"))
    tested = spans.select("service", F.explode(F.sequence(F.greatest(F.col("first") + 1, F.col("last") - months + 1), "last")).alias("target"))
    pickups = monthly.where(F.col("location_id").isNotNull())
    known = pickups.join(tested, "service").where(F.col("m") < F.col("target")).withColumn("last_m", F.col("target") - 1).drop("target")
    real = pickups.select("location_id", "service", (F.col("m") - 1).alias("last_m"), "pickups")
    held = (_next_month(known, history).join(real, ["location_id", "service", "last_m"], "left")
            .withColumn("pickups", F.coalesce("pickups", F.lit(0))).withColumn("target", F.col("last_m") + 1))
    error = lambda guess: F.avg(F.abs(F.col(guess) - F.col("pickups")))
    return held.groupBy("service", F.floor(F.col("target") / 12).cast("int").alias("year"), (F.col("target") % 12 + 1).cast("int").alias("month")).agg(
        F.count(F.lit(1)).cast("int").alias("zones"), F.sum("pickups").alias("pickups"), error("forecast_pickups").alias("forecast_mae"),
        error("last_pickups").alias("repeat_mae"), error("year_ago_pickups").alias("season_mae"))


def zone_trip_duration_by_hour(spark: SparkSession, root: str, accuracy: int = 10000,
                               durations: DataFrame | None = None) -> DataFrame:
    """Trip duration per pickup zone and wall-clock pickup hour, all years and services.

    ``trips`` counts accepted trips with a drop-off time, ``mean_s`` is their
    mean duration and ``p50_s`` an approximate median (within ``1 / accuracy``
    of the exact rank), a congestion profile of each zone over the day.
    """
    durations = durations if durations is not None else trip_durations(spark, root)
    rows = durations.where(F.col("pu_id").isNotNull())
    return (rows.groupBy(F.col("pu_id").alias("location_id"), hour_of_day(F.col("pickup_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(F.col("duration_s").cast("double")).alias("mean_s"),
                 F.percentile_approx(F.col("duration_s").cast("double"), 0.5, accuracy).alias("p50_s")))
