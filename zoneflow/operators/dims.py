"""Joins to small dimension tables.

A dimension is broadcast only after its row count is checked against a bound;
above the bound the join is left to Spark (sort-merge, or a broadcast chosen
adaptively from measured sizes). Dimensions are joined after aggregation, so
the fact side of the join is already small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.sources.tables import read_zone_lookup, table_rows

# Largest dimension, in rows, that is broadcast to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      bound: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows.

    ``bound`` is a known upper bound on its rows (for example the row count
    of the dimension it is derived from); without one the rows are counted.
    """
    rows = bound if bound is not None else df.limit(max_rows + 1).count()
    if rows <= max_rows:
        return F.broadcast(df)
    return df


def zone_count(spark, root: str) -> int:
    """Rows of the zone lookup: the bound of every per-zone dimension derived from it."""
    return table_rows(spark, root, "zone_lookup")


def zone_names(spark, root: str) -> DataFrame:
    """``location_id, borough, zone`` from the zone lookup, names unchanged."""
    return (read_zone_lookup(spark, root)
            .select(F.col("LocationID").cast("long").alias("location_id"),
                    F.col("Borough").alias("borough"),
                    F.col("Zone").alias("zone")))


def with_zone_names(df: DataFrame, zones: DataFrame, how: str = "inner",
                    bound: int | None = None) -> DataFrame:
    """Add ``borough`` and ``zone`` to rows keyed by ``location_id``."""
    return df.join(broadcast_bounded(zones, bound=bound), "location_id", how)


def with_borough(df: DataFrame, zones: DataFrame, id_col: str, out_col: str,
                 bound: int | None = None) -> DataFrame:
    """Add the borough of zone id ``id_col`` as ``out_col`` (null when unknown)."""
    lookup = broadcast_bounded(zones.select(F.col("location_id").alias(f"_{out_col}_id"),
                                            F.col("borough").alias(out_col)), bound=bound)
    return (df.join(lookup, F.col(id_col) == F.col(f"_{out_col}_id"), "left")
            .drop(f"_{out_col}_id"))
