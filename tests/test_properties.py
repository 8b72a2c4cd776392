"""Laws that hold for any trips: generated trip tables (made up by Hypothesis,
with missing zones, hubs and repeated rows) go through the jobs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zoneflow.plans import activity, flows, trends

SCHEMA = ("service string, year int, month int, pu_id long, do_id long, "
          "pickup_ts timestamp_ntz, source_file string")
ZONES = st.one_of(st.none(), st.sampled_from([1, 2, 3, 132, 138, 264]))
ROWS = st.lists(st.tuples(st.sampled_from(["fhv", "fhvhv", "green", "yellow"]),
                          st.integers(2019, 2021), ZONES, ZONES, st.integers(0, 23)),
                min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _trips(spark, rows, parts=3):
    data = [(s, y, 1, pu, do, dt.datetime(y, 1, 1, h), f"{s}_tripdata_{y}-01.parquet")
            for s, y, pu, do, h in rows]
    return spark.createDataFrame(data, SCHEMA).repartition(parts)


@SETTINGS
@given(rows=ROWS)
def test_ends_add_up(spark, rows):
    trips = _trips(spark, rows)
    counts = activity.zone_activity_keep_partial(spark, "", years=None, trips=trips)
    sums = counts.agg(F.sum("pickups"), F.sum("dropoffs")).first()
    assert (sums[0] or 0) == sum(1 for r in rows if r[2] is not None)
    assert (sums[1] or 0) == sum(1 for r in rows if r[3] is not None)
    filled = activity.zone_activity_all_services(spark, "", years=None, trips=trips)
    for row in filled.collect():
        assert row.pickups > 0 and row.dropoffs > 0


@SETTINGS
@given(rows=ROWS)
def test_hub_to_hub_counts_agree(spark, rows):
    trips = _trips(spark, rows)
    to_hubs = flows.flows_to_airports(spark, "", years=(2019, 2021), trips=trips)
    from_hubs = flows.flows_from_airports(spark, "", years=(2019, 2021), trips=trips)
    hubs = [1, 132, 138]
    a = {(r.year, r.service, r.location_id, r.hub_id): r.trips
         for r in to_hubs.where(F.col("location_id").isin(hubs)).collect()}
    b = {(r.year, r.service, r.hub_id, r.location_id): r.trips for r in from_hubs.where(F.col("location_id").isin(hubs)).collect()}
    assert a == b


@SETTINGS
@given(rows=ROWS)
def test_shares_sum_to_one_and_partitioning_does_not_matter(spark, rows):
    one = activity.service_share_by_zone(spark, "", trips=_trips(spark, rows, 1))
    many = activity.service_share_by_zone(spark, "", trips=_trips(spark, rows, 5))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    for total in one.groupBy("year", "location_id").agg(F.sum("share").alias("s")).collect():
        assert abs(total.s - 1.0) < 1e-9
    hours = trends.hourly_pickup_profile(spark, "", trips=_trips(spark, rows, 4))
    assert hours.agg(F.sum("trips")).first()[0] == len(rows)
