"""Shared inputs of the jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from zoneflow.config import SERVICES
from zoneflow.operators.conform import conformed_trips


def load_trips(spark: SparkSession, root: str, trips: DataFrame | None = None,
               services: Iterable[str] = SERVICES,
               years: tuple[int, int] | None = None) -> DataFrame:
    """Conformed trips: ``trips`` when given (for example the trip store), else
    the accepted deliveries of the raw tables under ``root``.

    ``years`` lets the raw scans skip data of other years early; callers
    still filter the conformed ``year`` themselves.
    """
    if trips is not None:
        return trips
    return conformed_trips(spark, root, services=services, years=years)
