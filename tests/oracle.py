"""Compare a Spark result with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import glob
import math
import os
from datetime import date, datetime, time

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "ndim") and value.ndim > 0:
        return tuple(_norm(v) for v in value.tolist())
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if type(value) is date:  # DuckDB hands dates over as midnights
        return datetime.combine(value, time())
    return value


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: DataFrame, sql: str, root: str, rel: float = 1e-6) -> None:
    """The Spark result equals the SQL result as a multiset of rows, same columns."""
    expected_pdf = duckdb_result(sql, root)
    actual_pdf = actual.toPandas()
    assert list(actual_pdf.columns) == list(expected_pdf.columns)
    got = sorted(rows_of(actual_pdf), key=_key)
    want = sorted(rows_of(expected_pdf), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
