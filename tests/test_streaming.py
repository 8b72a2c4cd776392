"""Streaming jobs: many micro-batches, restarts and agreement with the batch jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from zoneflow.config import SERVICE_SPECS
from zoneflow.functions.timeofday import hour_start
from zoneflow.plans import activity, flows, ingest, quality
from zoneflow.sources.tables import read_table
from zoneflow.streaming import jobs
from zoneflow.streaming.jobs import StreamRun

TRIP_TABLES = [spec.table for spec in SERVICE_SPECS.values()]
OTHER_TABLES = ["zone_lookup", "district_indicators", "zone_shapes"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _deliver(spark, source_root, target_root, part, parts=3):
    """Append one share of every raw table to folder tables under ``target_root``."""
    for table in TRIP_TABLES:
        raw = read_table(spark, source_root, table)
        share = raw.where(F.pmod(F.xxhash64(*raw.columns), F.lit(parts)) == part)
        share.repartition(2).write.mode("append").parquet(f"{target_root}/{table}.parquet")
    if part == 0:
        for table in OTHER_TABLES:
            read_table(spark, source_root, table).write.mode("overwrite").parquet(f"{target_root}/{table}.parquet")


@pytest.fixture()
def staged(spark, odd, tmp_out):
    root = f"{tmp_out}/tables"
    _deliver(spark, odd, root, 0)
    return root


def _run(tmp_out, name):
    return StreamRun(output=f"{tmp_out}/{name}/out", checkpoint=f"{tmp_out}/{name}/ckpt",
                     max_files_per_trigger=1)


def test_stream_ingest_survives_restart_and_matches_batch(spark, odd, staged, tmp_out):
    run = _run(tmp_out, "ingest")
    jobs.stream_ingest_trip_files(spark, staged, run)
    for part in (1, 2):
        _deliver(spark, odd, staged, part)
        got = jobs.stream_ingest_trip_files(spark, staged, run)
    assert _rows(got) == _rows(ingest.ingest_trip_files(spark, odd))
    quarantine = spark.read.parquet(run.sink("quarantine"))
    expected = quality.trip_file_inventory(spark, odd).where(~F.col("accepted"))
    assert quarantine.count() == expected.agg(F.sum("rows")).first()[0]


def test_stream_counts_survive_restart(spark, odd, staged, tmp_out):
    runs = {name: _run(tmp_out, name) for name in ("activity", "airport", "hourly")}
    for part in (1, 2, None):
        act = jobs.stream_zone_activity(spark, staged, runs["activity"])
        air = jobs.stream_airport_flows(spark, staged, runs["airport"])
        hourly = jobs.stream_hourly_zone_pickups(spark, staged, runs["hourly"])
        if part is not None:
            _deliver(spark, odd, staged, part)
    partial = activity.zone_activity_keep_partial(spark, odd, years=None).select(*jobs.ACTIVITY_COLUMNS)
    assert _rows(act) == _rows(partial)
    assert _rows(air) == _rows(flows.flows_to_airports(spark, odd, years=None))
    trips = ingest.ingest_trip_files(spark, odd).where(F.col("pu_id").isNotNull())
    want = (trips.groupBy(hour_start(F.col("pickup_ts")).alias("window_start"),
                          F.col("pu_id").alias("location_id"), "service").count())
    assert _rows(hourly) == _rows(want)


def test_stream_late_quarantine_splits_rows(spark, odd, staged, tmp_out):
    run = _run(tmp_out, "late")
    _deliver(spark, odd, staged, 1)
    _deliver(spark, odd, staged, 2)
    late = jobs.stream_late_trip_quarantine(spark, staged, run)
    assert _rows(late) == _rows(quality.late_trip_records(spark, odd))
    store = spark.read.parquet(run.sink("store"))
    assert store.count() + late.count() == ingest.ingest_trip_files(spark, odd).count()


def test_watermarked_hours_are_final_per_service(spark, odd, tmp_out):
    # One service is delivered after all others; its hours count in full all the same.
    root, run = f"{tmp_out}/tables", StreamRun(output=f"{tmp_out}/out", checkpoint=f"{tmp_out}/ckpt")
    last = SERVICE_SPECS["green"].table
    for table in TRIP_TABLES:
        rows = read_table(spark, odd, table)
        (rows.limit(0) if table == last else rows).write.parquet(f"{root}/{table}.parquet")
    jobs.stream_hourly_pickups_watermarked(spark, root, run)
    read_table(spark, odd, last).write.mode("append").parquet(f"{root}/{last}.parquet")
    final = jobs.stream_hourly_pickups_watermarked(spark, root, run)
    trips = ingest.ingest_trip_files(spark, odd).where(F.col("pu_id").isNotNull())
    ends = trips.groupBy("service").agg((F.max("pickup_ts") - F.expr("INTERVAL 7 HOURS")).alias("last_start"))
    want = (trips.join(ends, "service").withColumn("window_start", hour_start(F.col("pickup_ts")))
            .where("window_start <= last_start")
            .groupBy("window_start", F.col("pu_id").alias("location_id"), "service").count())
    assert want.select("service").distinct().count() == len(TRIP_TABLES)
    assert _rows(final) == _rows(want)
