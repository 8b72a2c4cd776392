"""Shared-out unknown ends and lasting levels of demand against slow, plain computations; fleets worked by hand."""

from __future__ import annotations

from datetime import date, datetime
from itertools import product

import numpy as np
import pytest

from pyspark.sql import functions as F

from zoneflow.plans import demand_levels, fleet, unknown_ends
from zoneflow.plans.common import load_trips


def shared_out(known, outgoing, incoming, rounds):
    """Divide the unknown ends anew by the last estimate, again and again."""
    x = known.astype(float)
    for _ in range(rounds):
        rows, cols = x.sum(axis=1, keepdims=True), x.sum(axis=0, keepdims=True)
        x = known + x * outgoing[:, None] / np.where(rows > 0, rows, 1) + x * incoming[None] / np.where(cols > 0, cols, 1)
    return x


@pytest.mark.parametrize("seed", range(6))
def test_estimates_equal_repeated_division(seed):
    chance = np.random.default_rng(seed)
    known = chance.poisson(2, (7, 5)) * chance.integers(1, 60, (7, 5)) + np.eye(7, 5, dtype=int)
    known[5:, 0] += 1
    outgoing, incoming = chance.integers(0, 300, 7) * (chance.random(7) < 0.8), chance.integers(0, 90, 5)
    rows, cols = np.nonzero(known)
    trips = known[rows, cols].astype(float)
    shares = unknown_ends.unknown_shares(trips, rows, cols, outgoing, incoming)
    found = trips / (1 - shares[rows] - shares[7 + cols])
    assert found == pytest.approx(shared_out(known, outgoing, incoming, 20000)[rows, cols], rel=1e-6)


@pytest.mark.parametrize("data", ["tiny", "odd", "small"])
def test_estimates_add_up_to_the_trips_with_a_known_pair(spark, request, data):
    root = request.getfixturevalue(data)
    trips = load_trips(spark, root).select("year", "service", "pu_id", "do_id").toPandas()
    trips = trips.where(trips.notna() & (trips != 264))
    found = unknown_ends.estimate_unknown_trip_ends(spark, root).toPandas()
    both = trips.dropna()
    assert len(found) == len(both.drop_duplicates()) and found.trips.sum() == len(both)
    assert (found.estimated_trips >= found.trips - 1e-9).all()
    for (year, service), part in found.groupby(["year", "service"]):
        ours = trips[(trips.year == year) & (trips.service == service)]
        out = ours[ours.do_id.isna() & ours.pu_id.isin(part.pu_id)].pu_id.value_counts()
        into = ours[ours.pu_id.isna() & ours.do_id.isin(part.do_id)].do_id.value_counts()
        assert part.estimated_trips.sum() == pytest.approx(part.trips.sum() + out.sum() + into.sum(), rel=1e-9)
        # The rule itself: each pair has its own trips and its parts of both rows of unknown ends.
        rows, cols = part.groupby("pu_id").estimated_trips.transform("sum"), part.groupby("do_id").estimated_trips.transform("sum")
        rule = part.trips + part.estimated_trips * (part.pu_id.map(out).fillna(0) / rows + part.do_id.map(into).fillna(0) / cols)
        assert part.estimated_trips.to_numpy() == pytest.approx(rule.to_numpy(), rel=1e-7)


def best_split(series):
    """Try every split."""
    n = len(series)
    penalty = 2 * np.log(n) * np.mean(np.diff(series) ** 2) / 2 if n > 1 else 0
    splits = []
    for cuts in product([False, True], repeat=n - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [n]
        runs = [series[a:b] for a, b in zip([0, *ends], ends)]
        splits.append((sum(((r - r.mean()) ** 2).sum() + penalty for r in runs), len(runs), [-len(r) for r in runs[::-1]], ends))
    least = min(s[0] for s in splits)
    return min((s[1:] for s in splits if s[0] <= least * (1 + 1e-9) + 1e-12))[-1]


@pytest.mark.parametrize("seed", range(40))
def test_levels_equal_the_best_of_all_splits(seed):
    chance = np.random.default_rng(seed)
    series = np.repeat(chance.integers(0, 30, 4), chance.integers(1, 4, 4)) + chance.integers(0, seed % 4 + 1, 1)
    series = series + chance.integers(0, seed % 3 + 1, len(series))
    assert demand_levels.level_ends(series) == best_split(series)


@pytest.mark.parametrize("series", [[5], [0, 0, 0], [7, 7], [0, 9], [1, 2, 1, 2, 1, 2], [10 ** 9] * 5])
def test_levels_of_plain_series(series):
    assert demand_levels.level_ends(np.array(series)) == best_split(np.array(series))


def test_levels_cover_every_month_once(spark, small):
    found = demand_levels.lasting_demand_changes(spark, small).toPandas()
    trips = load_trips(spark, small)
    assert found.pickups.sum() == trips.where("pu_id is not null").count()
    spans = {r.service: (r.a, r.b) for r in trips.groupBy("service").agg(
        F.min(F.make_date("year", "month", F.lit(1))).alias("a"), F.max(F.make_date("year", "month", F.lit(1))).alias("b")).collect()}
    for (service, _), runs in found.sort_values("from_month").groupby(["service", "location_id"]):
        assert (runs.from_month.iloc[0], runs.to_month.iloc[-1]) == spans[service]
        number = lambda days: np.array([d.year * 12 + d.month for d in days])
        assert (number(runs.from_month[1:]) == number(runs.to_month[:-1]) + 1).all()


def test_fleet_over_midnight_and_quiet_days(spark):
    at = lambda day, hour, minute=0: datetime(2024, 3, day, hour, minute)
    rows = [("green", at(1, 22), at(2, 1)), ("green", at(1, 23), at(2, 0)), ("green", at(1, 21), at(1, 22)),
            ("green", at(2, 1), at(2, 2)), ("green", at(2, 5), at(6, 5)), ("green", at(6, 5), at(6, 6)),
            ("green", at(8, 3), at(8, 3)), ("green", at(9, 3), at(8, 3)), ("green", at(9, 3), None)]
    trips = spark.createDataFrame(rows, "service string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz")
    found = {r.date: (r.trips, r.peak_trips, r.peak_ts) for r in fleet.vehicles_in_use(spark, "", trips).collect()}
    assert found == {
        date(2024, 3, 1): (3, 2, at(1, 23)), date(2024, 3, 2): (3, 1, at(2, 0)), date(2024, 3, 3): (1, 1, at(3, 0)),
        date(2024, 3, 4): (1, 1, at(4, 0)), date(2024, 3, 5): (1, 1, at(5, 0)), date(2024, 3, 6): (2, 1, at(6, 0))}
