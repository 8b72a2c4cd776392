"""Physical plans of the trip jobs: one pruned scan per raw table, pushed filters,
no Python stage on trip rows, and one shuffle for the counting jobs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from zoneflow.plans import activity, fleet, flows, trends


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


TRIP_JOBS = {
    "zone_activity": activity.zone_activity,
    "zone_activity_all_services": activity.zone_activity_all_services,
    "zone_activity_with_unknown": activity.zone_activity_with_unknown,
    "pickup_service_matrix": activity.pickup_service_matrix,
    "dropoff_service_matrix": activity.dropoff_service_matrix,
    "flows_to_airports": flows.flows_to_airports,
    "flows_from_airports": flows.flows_from_airports,
    "morning_commute_flows": flows.morning_commute_flows,
    "hourly_pickup_profile": trends.hourly_pickup_profile,
    "service_share_by_zone": activity.service_share_by_zone,
}


@pytest.mark.parametrize("name", sorted(TRIP_JOBS))
def test_one_pruned_scan_per_table_and_no_python(spark, tiny, name):
    plan = _plan(TRIP_JOBS[name](spark, tiny))
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*/(\w+_trips)\.parquet\]", plan)
    assert sorted(scans) == sorted(set(scans)), "a raw table is scanned more than once"
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "regexp" not in plan.lower() and "rlike" not in plan.lower()
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert len(schema.split(",")) <= 5, schema


@pytest.mark.parametrize("name", ["zone_activity", "flows_to_airports", "morning_commute_flows",
                                  "service_share_by_zone", "hourly_pickup_profile"])
def test_counting_jobs_shuffle_once(spark, tiny, name):
    plan = _plan(TRIP_JOBS[name](spark, tiny))
    exchanges = re.findall(r"\(\d+\) Exchange", plan)
    assert len(exchanges) == 1, plan


def test_fleet_reads_each_table_once_and_sends_times_only(spark, tiny):
    plan = _plan(fleet.vehicles_in_use(spark, tiny))
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*/(\w+_trips)\.parquet\]", plan)
    assert sorted(scans) == ["fhv_trips", "fhvhv_trips", "green_trips", "yellow_trips"]
    sent = re.findall(r"\(\d+\) Exchange\s+Input \[\d+\]: \[([^\]]*)\]", plan)
    assert sent and all(len(columns.split(",")) <= 8 and "fare" not in columns for columns in sent), sent


def test_year_and_zone_filters_reach_the_scan(spark, tiny):
    plan = _plan(flows.flows_to_airports(spark, tiny))
    assert "GreaterThanOrEqual(source_file,yellow_tripdata_2019-)" in plan
    assert "In(DOLocationID, [1,132,138])" in plan


def test_jobs_over_the_store_prune_partitions(spark, tiny, tmp_out):
    from zoneflow.plans import ingest
    from zoneflow.sources.tables import read_trip_store

    store = f"{tmp_out}/store"
    ingest.run_ingest(spark, tiny, store)
    trips = read_trip_store(spark, store)
    job = flows.flows_to_airports(spark, tiny, years=(2020, 2020), trips=trips)
    plan = _plan(job)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert "In(do_id, [1,132,138])" in plan
    direct = flows.flows_to_airports(spark, tiny, years=(2020, 2020))
    assert sorted(map(tuple, job.collect())) == sorted(map(tuple, direct.collect()))
