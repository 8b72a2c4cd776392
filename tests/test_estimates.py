"""Approximate reports within their stated error, and the flow-graph jobs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from zoneflow.plans import graph, ingest, trends


def test_distinct_pairs_within_five_percent(spark, small):
    est = {(r.year, r.service): r.distinct_pairs for r in trends.approx_distinct_od_pairs(spark, small).collect()}
    trips = ingest.ingest_trip_files(spark, small).where(F.col("pu_id").isNotNull() & F.col("do_id").isNotNull())
    exact = {(r.year, r.service): r.n for r in
             trips.groupBy("year", "service").agg(F.countDistinct("pu_id", "do_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n


def test_duration_quantiles_within_one_percent_of_rank(spark, small):
    durations = trends.trip_durations(spark, small)
    got = trends.approx_trip_duration_quantiles(spark, small, durations=durations).collect()
    pdf = durations.select("service", "year", "duration_s").toPandas()
    for row in got:
        values = np.sort(pdf[(pdf.service == row.service) & (pdf.year == row.year)].duration_s.to_numpy())
        assert len(values) == row.trips
        for q, v in ((0.5, row.p50_s), (0.9, row.p90_s), (0.99, row.p99_s)):
            assert v in values
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def _exact_pagerank(edges, d=0.85):
    nodes = np.unique(np.concatenate([edges.src, edges.dst]))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, c in zip(edges.src, edges.dst, edges.w):
        w[idx[s], idx[t]] += c
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    rank = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return dict(zip(nodes.tolist(), rank))


def test_pagerank_solves_the_linear_system(spark, odd):
    got = graph.zone_flow_pagerank(spark, odd).toPandas()
    edges = graph.flow_edges(spark, odd).toPandas()
    for year, group in edges.groupby("year"):
        exact = _exact_pagerank(group)
        mine = got[got.year == year].set_index("location_id")["rank"]
        assert set(mine.index) == set(exact)
        for node, value in exact.items():
            assert mine[node] == pytest.approx(value, rel=1e-6)
        assert mine.sum() == pytest.approx(1.0)


def test_pagerank_dangling_nodes(spark):
    # Made-up flows: zone 3 receives trips but starts none; the second year falls into two parts.
    rows = [(2020, 1, 2, 5), (2020, 2, 1, 1), (2020, 2, 3, 4), (2020, 1, 1, 2),
            (2021, 1, 2, 1), (2021, 2, 1, 3), (2021, 7, 8, 9), (2021, 8, 7, 2), (2021, 7, 7, 5)]
    edges = spark.createDataFrame(rows, "year int, src long, dst long, w long")
    got = graph.rank_zones(edges).toPandas()
    for year, group in edges.toPandas().groupby("year"):
        mine = got[got.year == year].set_index("location_id")["rank"]
        assert mine.to_dict() == pytest.approx(_exact_pagerank(group), rel=1e-6)


def test_pagerank_without_edges_and_with_a_bound_out_of_reach(spark):
    edges = spark.createDataFrame([(2020, 1, 2, 5), (2020, 2, 3, 1), (2020, 3, 1, 4)],
                                  "year int, src long, dst long, w long")
    with pytest.raises(ArithmeticError):
        graph.rank_zones(edges, error=-1.0)
    assert graph.rank_zones(edges.where("w < 0")).count() == 0


def test_communities_find_planted_groups(spark):
    # Made-up flows: three groups of five zones with many trips inside and few between.
    rows = [(2020, a, b, 50 if a % 3 == b % 3 else 1) for a in range(15) for b in range(15)] + [(2020, 99, 99, 7)]
    got = graph.communities(spark.createDataFrame(rows, "year int, src long, dst long, w long")).collect()
    assert {r.location_id: (r.community, r.community_size) for r in got} == {
        **{a: (a % 3, 5) for a in range(15)}, 99: (99, 1)}


def test_no_merger_of_communities_raises_modularity(spark, tiny):
    edges = graph.flow_edges(spark, tiny).where("year >= 2023").toPandas()
    found = graph.communities(spark.createDataFrame(edges, "year int, src long, dst long, w long")).toPandas()
    assert len(found) == len(found.drop_duplicates(["year", "location_id"]))
    for year, group in edges.groupby("year"):
        of = found[found.year == year].set_index("location_id").community
        assert set(of.index) == set(group.src) | set(group.dst)
        assert (of.groupby(of).apply(lambda c: c.index.min()) == sorted(of.unique())).all()
        group = group[group.src != group.dst]
        names = sorted(of.unique())
        flow = np.zeros((len(names), len(names)))
        np.add.at(flow, (np.searchsorted(names, of[group.src]), np.searchsorted(names, of[group.dst])), group.w)
        flow += flow.T
        size = flow.sum(axis=1)
        gain = flow * size.sum() - np.outer(size, size)
        assert (gain[~np.eye(len(names), dtype=bool)] <= 0).all()


def test_forecast_one_row_per_zone_and_service(spark, tiny):
    fc = trends.zone_demand_forecast(spark, tiny)
    trips = ingest.ingest_trip_files(spark, tiny).where(F.col("pu_id").isNotNull())
    assert fc.count() == trips.select("pu_id", "service").distinct().count()
    assert fc.where(F.col("forecast_pickups") < 0).count() == 0
    last = {r.service: (r.y, r.m) for r in trips.groupBy("service").agg(
        F.max(F.col("year") * 12 + F.col("month") - 1).alias("t")).select(
        "service", F.floor((F.col("t") + 1) / 12).alias("y"), ((F.col("t") + 1) % 12 + 1).alias("m")).collect()}
    for r in fc.select("service", "year", "month").distinct().collect():
        assert (r.year, r.month) == last[r.service]


def test_duration_by_hour_counts_and_medians(spark, tiny):
    durations = trends.trip_durations(spark, tiny)
    got = trends.zone_trip_duration_by_hour(spark, tiny, durations=durations).toPandas()
    pdf = durations.where(F.col("pu_id").isNotNull()).select(
        "pu_id", F.hour("pickup_ts").alias("hour"), "duration_s").toPandas()
    exact = pdf.groupby(["pu_id", "hour"]).duration_s.agg(["count", "mean"])
    assert len(got) == len(exact)
    for row in got.itertuples():
        n, mean = exact.loc[(row.location_id, row.hour)]
        assert row.trips == n and row.mean_s == pytest.approx(mean)
        values = np.sort(pdf[(pdf.pu_id == row.location_id) & (pdf.hour == row.hour)].duration_s.to_numpy())
        assert row.p50_s in values
        lo, hi = np.searchsorted(values, row.p50_s, "left"), np.searchsorted(values, row.p50_s, "right")
        assert lo - 0.01 * n - 1 <= 0.5 * n <= hi + 0.01 * n + 1
