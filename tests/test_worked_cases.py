"""Hand-worked cases: one service and year of made-up trips through the counting
and flow jobs, and the edges of the morning window."""

from __future__ import annotations

import datetime as dt

import pytest

from zoneflow.plans import activity, flows

SCHEMA = ("service string, year int, month int, pu_id long, do_id long, "
          "pickup_ts timestamp_ntz, source_file string")
PAIRS = [(1, 2), (2, 1), (2, 1), (3, 1), (None, 1), (2, None)]


@pytest.fixture()
def trips(spark):
    rows = [("yellow", 2020, 5, pu, do, dt.datetime(2020, 5, 3, 7), "yellow_tripdata_2020-05.parquet")
            for pu, do in PAIRS]
    return spark.createDataFrame(rows, SCHEMA)


def _triples(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_zone_counts(spark, trips):
    both = activity.zone_activity(spark, "", trips=trips)
    assert _triples(both, "location_id", "pickups", "dropoffs") == [(1, 1, 4), (2, 3, 1)]
    partial = activity.zone_activity_keep_partial(spark, "", trips=trips)
    assert _triples(partial, "location_id", "pickups", "dropoffs") == [(1, 1, 4), (2, 3, 1), (3, 1, 0)]
    for job in (activity.zone_activity_all_services, activity.zone_activity_with_unknown):
        kwargs = {"services": ["yellow"]} if job is activity.zone_activity_with_unknown else {}
        got = job(spark, "", trips=trips, **kwargs)
        assert _triples(got, "location_id", "pickups", "dropoffs") == [(-1, 1, 1), (1, 1, 4), (2, 3, 1)]


def test_matrix_needs_all_services(spark, tiny, trips):
    assert activity.pickup_service_matrix(spark, tiny, trips=trips).count() == 0
    assert activity.dropoff_service_matrix(spark, tiny, trips=trips).count() == 0


def test_hub_flows(spark, trips):
    to_hub = flows.flows_to_airports(spark, "", hubs=[1], trips=trips)
    assert _triples(to_hub, "location_id", "hub_id", "trips") == [(2, 1, 2), (3, 1, 1), (None, 1, 1)]
    from_hub = flows.flows_from_airports(spark, "", hubs=[1], trips=trips)
    assert _triples(from_hub, "location_id", "hub_id", "trips") == [(2, 1, 1)]


@pytest.mark.parametrize("time,kept", [
    ((6, 0, 0), True), ((8, 59, 59), True), ((9, 0, 0), True), ((9, 0, 59), True),
    ((5, 59, 59), False), ((9, 1, 0), False),
])
def test_morning_window_edges(spark, time, kept):
    when = dt.datetime(2019, 12, 31, *time)
    # A 2019 pickup time in a 2020 delivery counts for 2020.
    rows = [("fhv", 2020, 1, 6, 7, when, "fhv_tripdata_2020-01.parquet")]
    got = flows.morning_commute_flows(spark, "", trips=spark.createDataFrame(rows, SCHEMA)).collect()
    assert (len(got) == 1) == kept
    if kept:
        assert (got[0].year, got[0].home_id, got[0].do_id, got[0].trips) == (2020, 6, 7, 1)
