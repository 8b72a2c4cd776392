"""Ingest: acceptance of delivery names, id conforming, the trip store and re-deliveries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from zoneflow.functions.delivery import delivery_month, delivery_year, is_delivery, redelivery_parts
from zoneflow.operators.conform import conform, rejected_files
from zoneflow.plans import ingest, quality
from zoneflow.sources.tables import read_trip_store

RAW_FHV = ("dispatching_base_num string, pickup_datetime timestamp_ntz, dropOff_datetime timestamp_ntz, "
           "PUlocationID double, DOlocationID double, source_file string")


def _ts(*args):
    return dt.datetime(*args)


def test_conform_accepts_exact_names_and_cuts_ids(spark):
    rows = [
        ("B1", _ts(2019, 3, 1, 6), None, 132.9, float("nan"), "fhv_tripdata_2019-03.parquet"),
        ("B1", _ts(2019, 3, 1, 6), None, None, -3.7, "fhv_tripdata_2019-03.parquet"),
        ("B1", _ts(2019, 3, 1, 6), None, 1.0, 2.0, "fhvhv_tripdata_2019-03.parquet"),
        ("B1", _ts(2019, 3, 1, 6), None, 1.0, 2.0, "fhv_tripdata_2019-13.parquet"),
        ("B1", _ts(2019, 3, 1, 6), None, 1.0, 2.0, "FHV_tripdata_2019-03.parquet"),
        ("B1", _ts(2019, 3, 1, 6), None, 1.0, 2.0, "fhv_tripdata_2019-03.parquet\n"),
        ("B1", _ts(2018, 12, 30, 6), None, 1e30, 2.0, "fhv_tripdata_2019-01.parquet"),
    ]
    raw = spark.createDataFrame(rows, RAW_FHV)
    got = [tuple(r) for r in conform(raw, "fhv").select("year", "month", "pu_id", "do_id").collect()]
    assert got == [(2019, 3, 132, None), (2019, 3, None, -3), (2019, 1, None, 2)]


def test_store_is_partitioned_and_months_rerun_alone(spark, odd, tmp_out):
    store = f"{tmp_out}/store"
    rejected = ingest.run_ingest(spark, odd, store)
    assert {r.table for r in rejected.collect()} <= {"fhvhv_trips", "yellow_trips"}
    assert rejected.agg(F.sum("rows")).first()[0] == rejected_files(spark, odd).agg(F.sum("rows")).first()[0]
    first = read_trip_store(spark, store)
    expected = ingest.ingest_trip_files(spark, odd)
    assert first.count() == expected.count()
    assert os.path.isdir(f"{store}/year=2019/service=fhvhv/month=3")
    some = first.select("year", "month").distinct().orderBy("year", "month").first()
    before = first.where(~((F.col("year") == some.year) & (F.col("month") == some.month))).count()
    ingest.run_ingest(spark, odd, store, months=[(some.year, some.month)])
    again = read_trip_store(spark, store)
    assert again.count() == expected.count()
    assert again.where(~((F.col("year") == some.year) & (F.col("month") == some.month))).count() == before


def test_redelivered_month_replaces_original(spark, odd):
    merged = ingest.merge_redelivered_months(spark, odd)
    plain = ingest.ingest_trip_files(spark, odd)
    files = {r.source_file for r in merged.select("source_file").distinct().collect()}
    assert "yellow_tripdata_2022-07 (1).parquet" in files
    assert "yellow_tripdata_2022-07.parquet" not in files
    inventory = quality.trip_file_inventory(spark, odd)
    sizes = {r.source_file: r.rows for r in inventory.collect()}
    expected = (plain.count() - sizes["yellow_tripdata_2022-07.parquet"] - sizes["fhvhv_tripdata_2023-03.parquet"]
                + sizes["yellow_tripdata_2022-07 (1).parquet"] + sizes["fhvhv_tripdata_2023-03 (1).parquet"])
    assert merged.count() == expected


def test_dedup_keeps_one_copy_of_each_raw_row(spark, odd):
    dedup = ingest.dedup_trip_store(spark, odd)
    plain = ingest.ingest_trip_files(spark, odd)
    repeats = quality.trip_quality_by_file(spark, odd).agg(F.sum("repeats")).first()[0]
    assert dedup.count() == plain.count() - repeats


def test_repeats_by_digest_are_the_same_rows(spark, tmp_out):
    name, a, b = "fhv_tripdata_2019-03.parquet", _ts(2019, 3, 1, 6), _ts(2019, 3, 1, 7)
    rows = [
        ("B1", a, b, 1.0, None, name), ("B1", a, b, None, 1.0, name), ("B1", a, b, 1.0, 1.0, name),
        ("B1", a, b, 1.0, None, name), (None, a, b, None, None, name), (None, a, b, None, None, name),
        ("", a, b, None, None, name), ("B1", a, b, float("nan"), 0.0, name), ("B1", a, b, float("nan"), -0.0, name),
        ("B1", a, None, 1.0, None, name), ("B1", a, None, 1.0, None, name), ("B1", b, a, 1.0, None, name),
        ("B1", a, b, 1.0, None, "fhv_tripdata_2019-04.parquet"), ("B1", a, b, 1.0, None, "other.parquet"),
    ]
    spark.createDataFrame(rows, RAW_FHV).write.parquet(f"{tmp_out}/fhv_trips.parquet")
    found = [sorted(map(str, ingest.without_repeats(spark, tmp_out, ["fhv"], by_digest=by_digest).select(
        "source_file", "pickup_ts", "dropoff_ts", "pu_id", "do_id", "dispatching_base_num").collect())) for by_digest in (False, True)]
    assert found[0] == found[1] and len(found[0]) == 9


def test_late_rows_and_quality_agree(spark, odd):
    late = quality.late_trip_records(spark, odd)
    outside = quality.trip_quality_by_file(spark, odd).agg(F.sum("outside_month")).first()[0]
    assert late.count() == outside
    assert late.where(F.col("hours_off") < 0).count() == 0


def test_redelivery_and_dedup_stores_rerun_cleanly(spark, odd, tmp_out):
    merged_store, dedup_store = f"{tmp_out}/merged", f"{tmp_out}/dedup"
    ingest.run_merge_redelivered(spark, odd, merged_store)
    first = sorted(map(tuple, read_trip_store(spark, merged_store).collect()), key=repr)
    ingest.run_merge_redelivered(spark, odd, merged_store)
    again = sorted(map(tuple, read_trip_store(spark, merged_store).collect()), key=repr)
    assert first == again
    assert len(first) == ingest.merge_redelivered_months(spark, odd).count()
    ingest.run_dedup_store(spark, odd, dedup_store)
    assert read_trip_store(spark, dedup_store).count() == ingest.dedup_trip_store(spark, odd).count()


def test_delivery_names(spark):
    month = "fhv_tripdata_2020-01"
    names = {f"{month}.parquet": (2020, 1, 0), f"{month} (1).parquet": (2020, 1, 1), f"{month} (12).parquet": (2020, 1, 12)}
    others = [f"{month} (01).parquet", f"{month} (0).parquet", f"{month} ().parquet", f"{month} (1)).parquet",
              f"{month} (1) (1).parquet", f"{month}.parquet\n", f" {month}.parquet", f"x{month}.parquet", month, "", None,
              "fhv_tripdata_2020-13.parquet", "fhv_tripdata_2020-00.parquet", "fhv_tripdata_202x-01.parquet",
              "fhv_tripdata_2020-1.parquet", "fhvhv_tripdata_2020-01.parquet", f"{month} (99999999999999999999).parquet"]
    df = spark.createDataFrame([(n,) for n in [*names, *others]], "name string")
    name = F.col("name")
    year, month, n = redelivery_parts(name, "fhv")
    got = df.select("name", year.alias("y"), month.alias("m"), n.alias("n"), is_delivery(name, "fhv").alias("plain"),
                    delivery_year(name, "fhv").alias("plain_y"), delivery_month(name, "fhv").alias("plain_m")).collect()
    for r in got:
        assert (r.y, r.m, r.n) == names.get(r.name, (None, None, None)), r
        plain = names.get(r.name, (0, 0, 1))[2] == 0
        assert (r.plain, r.plain_y, r.plain_m) == ((True, 2020, 1) if plain else (False, None, None)), r
