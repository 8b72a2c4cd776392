"""Statistical operators against hand-worked values and pandas."""

from __future__ import annotations

import pandas as pd
import pytest

from zoneflow.operators.stats import correlation_matrix, describe_column, least_squares, trailing_mean
from pyspark.sql import functions as F


def test_trailing_mean_needs_four_values(spark):
    values = [10, 20, 30, 40, None, 60, 70, 80, 90]
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(values)], "g string, t int, v long")
    got = [r.m for r in df.select("t", trailing_mean("v", ["g"], "t", 4).alias("m")).orderBy("t").collect()]
    assert got == [None, None, None, 25.0, None, None, None, None, 75.0]


def test_describe_matches_interpolated_quartiles(spark):
    df = spark.createDataFrame([(v,) for v in [80, 86, 90, 100]], "s int")
    row = describe_column(df, "s").first()
    assert row["count"] == 4 and row["mean"] == 89
    assert row["std"] == pytest.approx(8.406347, abs=1e-6)
    assert (row["min"], row["p25"], row["p50"], row["p75"], row["max"]) == (80, 84.5, 88, 92.5, 100)
    pdf = pd.Series([80, 86, 90, 100]).describe()
    assert row["std"] == pytest.approx(pdf["std"])


def test_describe_of_nothing(spark):
    row = describe_column(spark.createDataFrame([], "s int"), "s").first()
    assert row["count"] == 0 and row["mean"] is None and row["std"] is None and row["p50"] is None


def test_correlation_drops_incomplete_rows_first(spark):
    rows = [(1, 2, 8, 1, 7), (2, 4, 6, 3, 7), (3, 6, 4, 2, 7), (4, 8, 2, 4, 7), (5, 0, 9, None, 7)]
    df = spark.createDataFrame(rows, "v long, a long, b long, c long, d long")
    r = {(x.col_a, x.col_b): x.r for x in correlation_matrix(df, ["v", "a", "b", "c", "d"]).collect()}
    assert len(r) == 25
    assert r[("v", "a")] == pytest.approx(1.0)
    assert r[("v", "b")] == pytest.approx(-1.0)
    assert r[("v", "c")] == pytest.approx(0.8)
    assert r[("v", "d")] is None and r[("d", "d")] is None
    assert r[("v", "v")] == 1.0


def test_least_squares_line(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0), (4.0, 9.5)], "x double, y double")
    row = df.agg(*least_squares(F.col("x"), F.col("y"))).first()
    pdf = pd.DataFrame({"x": [1, 2, 3, 4], "y": [3, 5, 7, 9.5]})
    slope = pdf.x.cov(pdf.y) / pdf.x.var()
    assert row.n == 4
    assert row.slope == pytest.approx(slope)
    assert row.intercept == pytest.approx(pdf.y.mean() - slope * pdf.x.mean())
    assert row.r2 == pytest.approx(pdf.x.corr(pdf.y) ** 2)
    const = spark.createDataFrame([(1.0, 3.0), (1.0, 5.0)], "x double, y double")
    row = const.agg(*least_squares(F.col("x"), F.col("y"))).first()
    assert row.slope is None and row.intercept is None and row.r2 is None


def test_first_n_by_zone_is_a_stable_preview(spark):
    from zoneflow.operators.counts import first_n_by_zone

    df = spark.createDataFrame([(z % 7, 2019 + z % 3, z) for z in range(40)], "location_id long, year int, n long")
    got = [(r.location_id, r.year) for r in first_n_by_zone(df, 5).collect()]
    assert got == sorted((z % 7, 2019 + z % 3) for z in range(40))[:5]
