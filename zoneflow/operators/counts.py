"""Counting operators over conformed trips.

All of them are one ``groupBy`` with partial (map-side) aggregation, so a hot
key such as a busy airport zone costs one row per map task and key before the
shuffle, never a skewed partition. Counting both trip ends uses one scan:
each trip is turned into its two ends with ``inline`` and counted once,
instead of two scans, two aggregates and a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.config import SERVICES


def in_years(years: tuple[int, int] | None) -> Column:
    """Predicate on the delivery year; ``None`` keeps every year."""
    if years is None:
        return F.lit(True)
    lo, hi = years
    return F.col("year").between(lo, hi)


def trip_ends(trips: DataFrame, keys: Sequence[str], null_zone: int | None = None) -> DataFrame:
    """Two rows per trip: ``(keys..., location_id, is_pickup)`` for its pickup and drop-off.

    With ``null_zone`` a missing id stands for that zone; otherwise ends
    without an id are left out.
    """
    pu, do = F.col("pu_id"), F.col("do_id")
    if null_zone is not None:
        pu = F.coalesce(pu, F.lit(null_zone).cast("long"))
        do = F.coalesce(do, F.lit(null_zone).cast("long"))
    ends = trips.select(*keys, F.inline(F.array(
        F.struct(pu.alias("location_id"), F.lit(True).alias("is_pickup")),
        F.struct(do.alias("location_id"), F.lit(False).alias("is_pickup")),
    )))
    return ends.where(F.col("location_id").isNotNull())


def zone_end_counts(trips: DataFrame, keys: Sequence[str], null_zone: int | None = None,
                    keep_partial: bool = False) -> DataFrame:
    """Pickups and drop-offs per ``location_id`` and ``keys``.

    By default a zone needs at least one pickup and one drop-off in its group
    (the inner-join semantics of comparing both ends); ``keep_partial`` keeps
    zones seen at one end with a zero count for the other.
    """
    counts = (trip_ends(trips, keys, null_zone)
              .groupBy("location_id", *keys)
              .agg(F.count_if(F.col("is_pickup")).alias("pickups"),
                   F.count_if(~F.col("is_pickup")).alias("dropoffs")))
    if not keep_partial:
        counts = counts.where((F.col("pickups") > 0) & (F.col("dropoffs") > 0))
    return counts


def service_columns(services: Sequence[str] = SERVICES) -> list[Column]:
    """One count column ``<service>_trips`` per service, for a grouped ``agg``.

    This is a pivot with a fixed value list written as conditional counts,
    so it stays a single hash aggregate.
    """
    return [F.count_if(F.col("service") == s).alias(f"{s}_trips") for s in services]


def service_matrix(trips: DataFrame, end: str, services: Sequence[str] = SERVICES,
                   require_all: bool = True) -> DataFrame:
    """Trips per ``year`` and zone at one trip end, one column per service.

    ``end`` is ``pu_id`` or ``do_id``; null ids never count. With
    ``require_all`` a zone needs trips of every service in that year.
    """
    matrix = (trips.where(F.col(end).isNotNull())
              .groupBy("year", F.col(end).alias("location_id"))
              .agg(*service_columns(services)))
    if require_all:
        cond = F.lit(True)
        for s in services:
            cond = cond & (F.col(f"{s}_trips") > 0)
        matrix = matrix.where(cond)
    return matrix


def pair_counts(trips: DataFrame, keys: Sequence[str | Column], name: str = "trips") -> DataFrame:
    """Trips per group of ``keys`` (null is a value of its own)."""
    return trips.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def first_n_by_zone(df: DataFrame, n: int = 150, keys: Sequence[str] = ("location_id", "year")) -> DataFrame:
    """The first ``n`` rows in order of ``keys`` (a sorted preview of a result).

    Every key is in the sort, so the preview is the same on every run; Spark
    plans it as a top-n per task followed by one merge, never a full sort.
    """
    return df.orderBy(*keys).limit(n)
