"""Statistical operators built from Spark's aggregate and window functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def trailing_mean(value: str, by: Sequence[str], order: str, n: int = 4) -> Column:
    """Mean of ``value`` over this row and the ``n - 1`` rows before it in ``order``.

    Null unless all ``n`` rows exist and hold a value; rows, not calendar
    steps, are counted, so a missing year is not filled in.
    """
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(1 - n, 0)
    return F.when(F.count(value).over(w) == n, F.avg(value).over(w))


def summary_columns(value: str) -> list[Column]:
    """Count, mean, sample standard deviation, min, interpolated quartiles and max of ``value``.

    Quartiles interpolate linearly between sorted values at ``q * (n - 1)``.
    The standard deviation is null for fewer than two values.
    """
    v = F.col(value).cast("double")
    return [
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("std"),
        F.min(v).alias("min"),
        F.percentile(v, 0.25).alias("p25"),
        F.percentile(v, 0.5).alias("p50"),
        F.percentile(v, 0.75).alias("p75"),
        F.max(v).alias("max"),
    ]


def describe_column(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Summary statistics of ``value``, per group of ``by`` or over all rows."""
    if by:
        return df.groupBy(*by).agg(*summary_columns(value))
    return df.agg(*summary_columns(value))


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation; null for fewer than two rows or a constant variable."""
    return F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Correlation of every ordered pair of ``cols`` as ``col_a, col_b, r``.

    Rows with any of ``cols`` null are dropped once for all pairs. All pair
    statistics come from one aggregate; a variable with itself gives 1 when
    it varies.
    """
    complete = df.na.drop(subset=list(cols)).select(*[F.col(c).cast("double").alias(c) for c in cols])
    pairs = [(a, b) for a in cols for b in cols]
    wide = complete.agg(*[pearson(F.col(a), F.col(b)).alias(f"{i}") for i, (a, b) in enumerate(pairs)])

    def r_of(i: int, same: bool) -> Column:
        r = F.col(f"{i}")
        if same:
            return F.when(r.isNotNull(), F.lit(1.0))
        return F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))

    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r_of(i, a == b).alias("r"))
        for i, (a, b) in enumerate(pairs)])))


def ols_slope(x: Column, y: Column) -> Column:
    """Least-squares slope of ``y`` on ``x``; null when ``x`` is constant or missing."""
    return F.try_divide(F.covar_pop(x, y), F.var_pop(x))


def ols_intercept(x: Column, y: Column) -> Column:
    """Least-squares intercept of ``y`` on ``x``; null when ``x`` is constant or missing."""
    return F.avg(y) - ols_slope(x, y) * F.avg(x)


def least_squares(x: Column, y: Column) -> list[Column]:
    """``n, slope, intercept, r2`` of the least-squares line of ``y`` on ``x``.

    ``slope`` and ``intercept`` are null when fewer than two rows remain or
    ``x`` is constant; ``r2`` also when ``y`` is constant. Divisions are
    ``try_divide``, so degenerate groups give null instead of an error.
    """
    n = F.count(F.lit(1))
    ok = (n >= 2) & (F.var_pop(x) > 0)
    r2 = F.try_divide(F.pow(F.covar_pop(x, y), 2), F.var_pop(x) * F.var_pop(y))
    return [n.alias("n"),
            F.when(ok, ols_slope(x, y)).alias("slope"),
            F.when(ok, ols_intercept(x, y)).alias("intercept"),
            F.when(ok & (F.var_pop(y) > 0), F.least(F.lit(1.0), r2)).alias("r2")]
