"""Streaming jobs: continuous ingest, running counts and late-row quarantine.

Each job has a ``start_*`` function that starts its queries against given
output and checkpoint folders (for a long-running deployment, pass a
processing-time trigger), and a function of ``(spark, root)`` that runs the
job over everything delivered so far (available-now trigger) into a fresh
folder under the session's shared folder and returns the result as a batch
DataFrame. A restart from the same checkpoint resumes where the job stopped:
file sinks commit each micro-batch once, and running counts keep their state
in the checkpoint's state store.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zoneflow.config import AIRPORT_ZONES, CONFORMED_COLUMNS, SERVICES
from zoneflow.functions.timeofday import hour_start
from zoneflow.operators.conform import union_all
from zoneflow.operators.counts import trip_ends
from zoneflow.plans.quality import month_start, next_month_start
from zoneflow.session import new_work_path
from zoneflow.sources.sinks import STORE_PARTITIONS
from zoneflow.sources.tables import read_trip_store
from zoneflow.streaming.sinks import (
    await_all, read_upsert_log, start_file_sink, start_upsert_log,
)
from zoneflow.streaming.sources import conformed_trip_stream, rejected_row_stream


@dataclass(frozen=True)
class StreamRun:
    """Where one streaming job keeps its output and progress."""

    output: str
    checkpoint: str
    available_now: bool = True
    processing_time: str | None = None
    max_files_per_trigger: int | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamRun":
        base = new_work_path(spark, name)
        return cls(output=f"{base}/output", checkpoint=f"{base}/checkpoint")

    def sink(self, name: str) -> str:
        return f"{self.output}/{name}"

    def progress(self, name: str) -> str:
        return f"{self.checkpoint}/{name}"


# --- ingest ---------------------------------------------------------------

def start_stream_ingest(spark: SparkSession, root: str, run: StreamRun) -> list[StreamingQuery]:
    """Append conformed rows to ``<output>/store`` (partitioned by year, service and month)
    and rows of rejected files to ``<output>/quarantine``."""
    trips = conformed_trip_stream(spark, root, max_files_per_trigger=run.max_files_per_trigger)
    rejected = rejected_row_stream(spark, root, max_files_per_trigger=run.max_files_per_trigger)
    return [
        start_file_sink(trips.select(*CONFORMED_COLUMNS), run.sink("store"), run.progress("store"),
                        STORE_PARTITIONS, run.available_now, run.processing_time),
        start_file_sink(rejected, run.sink("quarantine"), run.progress("quarantine"),
                        (), run.available_now, run.processing_time),
    ]


def stream_ingest_trip_files(spark: SparkSession, root: str, run: StreamRun | None = None) -> DataFrame:
    """Ingest every delivered row as a stream; return the resulting trip store."""
    run = run or StreamRun.fresh(spark, "stream-ingest")
    await_all(start_stream_ingest(spark, root, run))
    return read_trip_store(spark, run.sink("store")).select(*CONFORMED_COLUMNS)


# --- running zone activity ------------------------------------------------

ACTIVITY_KEYS = ["location_id", "year", "service"]
ACTIVITY_COLUMNS = [*ACTIVITY_KEYS, "pickups", "dropoffs"]


def start_stream_zone_activity(spark: SparkSession, root: str, run: StreamRun) -> StreamingQuery:
    """Keep pickups and drop-offs per zone, year and service up to date in an upsert log."""
    trips = conformed_trip_stream(spark, root, max_files_per_trigger=run.max_files_per_trigger)
    counts = (trip_ends(trips, ["year", "service"])
              .groupBy(*ACTIVITY_KEYS)
              .agg(F.count_if(F.col("is_pickup")).alias("pickups"),
                   F.count_if(~F.col("is_pickup")).alias("dropoffs")))
    return start_upsert_log(counts, run.sink("activity"), run.progress("activity"),
                            run.available_now, run.processing_time)


def stream_zone_activity(spark: SparkSession, root: str, run: StreamRun | None = None) -> DataFrame:
    """Running pickups and drop-offs per zone, year and service, after all rows arrived."""
    run = run or StreamRun.fresh(spark, "stream-activity")
    await_all([start_stream_zone_activity(spark, root, run)])
    return read_upsert_log(spark, run.sink("activity"), ACTIVITY_KEYS, ACTIVITY_COLUMNS)


# --- hourly pickups -------------------------------------------------------

HOURLY_KEYS = ["window_start", "location_id", "service"]
HOURLY_COLUMNS = [*HOURLY_KEYS, "trips"]


def start_stream_hourly_zone_pickups(spark: SparkSession, root: str, run: StreamRun) -> StreamingQuery:
    """Count pickups per wall-clock hour, zone and service; late rows are never dropped."""
    trips = conformed_trip_stream(spark, root, max_files_per_trigger=run.max_files_per_trigger)
    counts = (trips.where(F.col("pu_id").isNotNull())
              .groupBy(F.window("pickup_ts", "1 hour").start.alias("window_start"),
                       F.col("pu_id").alias("location_id"), "service")
              .agg(F.count(F.lit(1)).alias("trips")))
    return start_upsert_log(counts, run.sink("hourly"), run.progress("hourly"),
                            run.available_now, run.processing_time)


def stream_hourly_zone_pickups(spark: SparkSession, root: str, run: StreamRun | None = None) -> DataFrame:
    """Pickups per clock hour, zone and service over every streamed row."""
    run = run or StreamRun.fresh(spark, "stream-hourly")
    await_all([start_stream_hourly_zone_pickups(spark, root, run)])
    return read_upsert_log(spark, run.sink("hourly"), HOURLY_KEYS, HOURLY_COLUMNS)


def _event_time(ts: Column) -> Column:
    """A wall-clock time as an instant read in UTC, for watermarks (which need instants)."""
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts))


def start_stream_hourly_pickups_watermarked(spark: SparkSession, root: str, run: StreamRun,
                                            lateness: str = "6 hours") -> list[StreamingQuery]:
    """Hourly pickups per zone and service, each hour final once the watermark passes it.

    Every service has its own query and watermark, so none drops or holds back
    the rows of another, in whatever order they are delivered. The watermark
    trails the service's latest pickup time seen by ``lateness``; rows for an
    hour already finalised are dropped, and finished hours are appended once
    to the service's output.
    """
    return [_start_hourly_final(spark, root, run, service, lateness) for service in SERVICES]


def _start_hourly_final(spark: SparkSession, root: str, run: StreamRun, service: str, lateness: str) -> StreamingQuery:
    trips = conformed_trip_stream(spark, root, [service], run.max_files_per_trigger)
    timed = (trips.where(F.col("pu_id").isNotNull())
             .withColumn("event_ts", _event_time(F.col("pickup_ts")))
             .withColumn("window_start", hour_start(F.col("pickup_ts")))
             .withWatermark("event_ts", lateness))
    counts = (timed.groupBy(F.window("event_ts", "1 hour"), "window_start",
                            F.col("pu_id").alias("location_id"), "service")
              .agg(F.count(F.lit(1)).alias("trips"))
              .select(*HOURLY_COLUMNS))
    return start_file_sink(counts, run.sink(f"hourly_final_{service}"), run.progress(f"hourly_final_{service}"),
                           (), run.available_now, run.processing_time)


def stream_hourly_pickups_watermarked(spark: SparkSession, root: str, run: StreamRun | None = None,
                                      lateness: str = "6 hours") -> DataFrame:
    """Finalised hourly pickups per zone and service with a lateness allowance."""
    run = run or StreamRun.fresh(spark, "stream-hourly-final")
    await_all(start_stream_hourly_pickups_watermarked(spark, root, run, lateness))
    schema = "window_start timestamp_ntz, location_id long, service string, trips long"
    return union_all([spark.read.schema(schema).parquet(run.sink(f"hourly_final_{s}")) for s in SERVICES])


# --- airport flows --------------------------------------------------------

FLOW_KEYS = ["year", "service", "location_id", "hub_id"]
FLOW_COLUMNS = [*FLOW_KEYS, "trips"]


def start_stream_airport_flows(spark: SparkSession, root: str, run: StreamRun,
                               hubs: Sequence[int] = AIRPORT_ZONES) -> StreamingQuery:
    """Keep trips into each hub by origin, year and service up to date."""
    trips = conformed_trip_stream(spark, root, max_files_per_trigger=run.max_files_per_trigger)
    counts = (trips.where(F.col("do_id").isin([int(h) for h in hubs]))
              .groupBy("year", "service", F.col("pu_id").alias("location_id"), F.col("do_id").alias("hub_id"))
              .agg(F.count(F.lit(1)).alias("trips")))
    return start_upsert_log(counts, run.sink("airport"), run.progress("airport"),
                            run.available_now, run.processing_time)


def stream_airport_flows(spark: SparkSession, root: str, run: StreamRun | None = None,
                         hubs: Sequence[int] = AIRPORT_ZONES) -> DataFrame:
    """Running trips into each hub by origin, year and service, after all rows arrived."""
    run = run or StreamRun.fresh(spark, "stream-airport")
    await_all([start_stream_airport_flows(spark, root, run, hubs)])
    return read_upsert_log(spark, run.sink("airport"), FLOW_KEYS, FLOW_COLUMNS)


# --- late-row quarantine --------------------------------------------------

def start_stream_late_trip_quarantine(spark: SparkSession, root: str, run: StreamRun) -> list[StreamingQuery]:
    """In-month trips go on to ``<output>/store``; others to ``<output>/late`` with direction and hours off."""
    trips = conformed_trip_stream(spark, root, max_files_per_trigger=run.max_files_per_trigger)
    start = month_start(F.col("year"), F.col("month"))
    end = next_month_start(F.col("year"), F.col("month"))
    ts = F.col("pickup_ts")
    early, late = ts < start, ts >= end
    in_month = trips.where(~(early | late)).select(*CONFORMED_COLUMNS)
    outside = trips.where(early | late).select(
        "service", "source_file", "year", "month", "pu_id", "do_id", "pickup_ts",
        F.when(early, "early").otherwise("late").alias("direction"),
        F.when(early, F.timestamp_diff("HOUR", ts, start))
        .otherwise(F.timestamp_diff("HOUR", end, ts)).cast("long").alias("hours_off"))
    return [
        start_file_sink(in_month, run.sink("store"), run.progress("store"),
                        STORE_PARTITIONS, run.available_now, run.processing_time),
        start_file_sink(outside, run.sink("late"), run.progress("late"),
                        (), run.available_now, run.processing_time),
    ]


def stream_late_trip_quarantine(spark: SparkSession, root: str, run: StreamRun | None = None) -> DataFrame:
    """Streamed trips outside their delivery month, as quarantined."""
    run = run or StreamRun.fresh(spark, "stream-late")
    await_all(start_stream_late_trip_quarantine(spark, root, run))
    return spark.read.parquet(run.sink("late")).select(
        "service", "source_file", "year", "month", "pu_id", "do_id", "pickup_ts", "direction", "hours_off")
