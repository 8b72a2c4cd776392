"""The gravity model and the daily rhythm of zones against direct computations."""

from __future__ import annotations

import numpy as np
import pytest

from pyspark.sql import functions as F

from zoneflow.plans import graph, gravity, rhythm, trends


def test_coefficients_match_a_direct_solve(spark, small):
    pairs = gravity.zone_pairs(spark, small).toPandas()
    found = {r.year: r for r in gravity.trip_gravity_model(spark, small).collect()}
    assert set(found) == set(pairs.year) and len(found) > 3
    for year, part in pairs.groupby("year"):
        x, y = part[list(gravity.TERMS)].to_numpy(), part.trips.to_numpy(float)
        beta = np.array([np.log(y.mean()), 0, 0, 0])
        for _ in range(100):  # short steps, so that the plain method can't overshoot
            mu = np.exp(x @ beta)
            step = np.linalg.solve((x * mu[:, None]).T @ x, x.T @ (y - mu))
            beta += step / max(1, np.abs(x @ step).max())
        row = found[year]
        assert (row.pairs, row.trips) == (len(part), int(y.sum()))
        got = np.array([row.intercept, row.origin, row.destination, row.distance])
        assert got == pytest.approx(beta, abs=1e-6)
        assert np.exp(x @ got).sum() == pytest.approx(y.sum(), rel=1e-9)


def test_coefficients_are_null_without_a_single_maximum(spark):
    chance = np.random.default_rng(2)
    rows = [(2020, int(chance.poisson(3)), 1.0, *map(float, chance.normal(size=3))) for _ in range(60)]
    rows += [(2021, n, one, a, a, d) for _, n, one, a, _, d in rows]  # both ends always alike
    rows += [(2022, n if d > 0 else 0, one, a, b, float(d > 0)) for _, n, one, a, b, d in rows[:60]]  # no trips at one distance
    rows += [(2023, *row[1:]) for row in rows[:3]]
    pairs = spark.createDataFrame(rows, "year int, trips long, one double, origin double, destination double, distance double")
    assert {year: b is not None for year, b in gravity.fit_by_year(pairs).items()} == {2020: True, 2021: False, 2022: False, 2023: False}


@pytest.mark.parametrize("k", [1, 4, 9])
def test_no_zone_is_nearer_to_another_group(spark, small, k):
    profiles = rhythm.zone_profiles(rhythm.load_trips(spark, small)).toPandas().set_index("location_id")
    groups = rhythm.zone_daily_rhythm_groups(spark, small, k).toPandas().set_index("location_id").zone_group
    points = np.array(profiles.profile.loc[groups.index].tolist())
    assert len(groups) == len(profiles) and set(groups) == set(range(k))
    assert points.sum(axis=1) == pytest.approx(1)
    centres = np.array([points[groups == g].mean(axis=0) for g in range(k)])
    away = np.linalg.norm(points[:, None] - centres, axis=2)
    assert (away[np.arange(len(groups)), groups] <= away.min(axis=1) + 1e-9).all()


def test_fewer_profiles_than_groups(spark):
    rows = [(i, 5, [1.0, 0.0] if i % 2 else [0.5, 0.5]) for i in range(7)]
    profiles = spark.createDataFrame(rows, "location_id long, trip_ends long, profile array<double>")
    found = {r.location_id: r.zone_group for r in rhythm.group_profiles(profiles, 4).collect()}
    assert set(found.values()) == {0, 1} and all(found[i] == found[i % 2] for i in found)
    assert rhythm.group_profiles(profiles.limit(0), 4).count() == 0


def test_backtest_equals_forecasts_from_earlier_trips_alone(spark, small):
    trips = trends.load_trips(spark, small).cache()
    found = {(r.service, r.year, r.month): r for r in trends.demand_forecast_backtest(spark, small, months=3, trips=trips).collect()}
    assert len(found) == 12
    for (service, year, month), row in list(found.items())[::5]:
        ours = trips.where(F.col("service") == service)
        at = lambda y, m: {r.pu_id: r["count"] for r in ours.where((F.col("year") == y) & (F.col("month") == m)).groupBy("pu_id").count().collect()}
        known = ours.where(F.col("year") * 12 + F.col("month") < year * 12 + month)
        guesses = trends.zone_demand_forecast(spark, small, trips=known).collect()
        assert {(g.year, g.month) for g in guesses} == {(year, month)}
        real, last_year = at(year, month), at(year - 1, month)
        mean = lambda guess: pytest.approx(np.mean([abs(guess(g) - real.get(g.location_id, 0)) for g in guesses]))
        assert (row.zones, row.pickups) == (len(guesses), sum(real.get(g.location_id, 0) for g in guesses))
        assert row.forecast_mae == mean(lambda g: g.forecast_pickups)
        assert row.repeat_mae == mean(lambda g: g.last_pickups)
        assert row.season_mae == mean(lambda g: last_year.get(g.location_id, 0))


def test_modularity_of_known_splits(spark):
    # Two triangles joined by one trip; one loop; directions differ.
    edges = [(1, 2), (2, 3), (3, 1), (4, 5), (6, 5), (6, 4), (3, 4), (1, 1)]
    flows = spark.createDataFrame([(2020, a, b, 1) for a, b in edges], "year int, src long, dst long, w long")
    split = lambda group: spark.createDataFrame([(2020, i, group(i)) for i in range(1, 7)], "year int, location_id long, community long")
    two = graph.split_quality(flows, split(lambda i: i > 3 and 1 or 0), "modularity").first()
    assert (two.communities, two.inside_share) == (2, 7 / 8)
    assert two.modularity == pytest.approx(7 / 8 - (9 / 16) ** 2 - (7 / 16) ** 2)
    assert graph.split_quality(flows, split(lambda i: 0), "modularity").first().modularity == 0


def test_modularity_of_every_year(spark, tiny):
    found = graph.zone_flow_communities_modularity(spark, tiny).collect()
    assert found and all(-0.5 <= r.borough_modularity <= r.modularity + 0.5 and r.modularity < 1 for r in found)
    assert sum(r.trips for r in found) == graph.flow_edges(spark, tiny).agg(F.sum("w")).first()[0]
