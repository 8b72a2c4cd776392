"""Writers of results and of the trip store.

Writes go through Spark's commit protocol: new files appear in the destination
only when the job commits. Months of the trip store are replaced at that moment. A
whole result is cleared before its new files are made, so a stopped job leaves none,
and rerunning it gives the full output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

STORE_PARTITIONS: tuple[str, ...] = ("year", "service", "month")


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet result table."""
    df.write.mode("overwrite").parquet(path)


def write_trip_store(df: DataFrame, path: str, whole: bool = False) -> None:
    """Write conformed trips partitioned by year, service and month.

    Only the months present in ``df`` are replaced (dynamic partition
    overwrite); other months of the store stay as they are, unless ``df`` is
    the ``whole`` store and months missing from it must go. The rebalance
    hint gathers each month into few files while adaptive execution splits
    a month too large for one task and merges small ones.
    """
    (df.hint("rebalance", *STORE_PARTITIONS)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy(*STORE_PARTITIONS)
     .parquet(path))


def write_single_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Overwrite a folder holding one CSV part file (for small results only)."""
    df.repartition(1).write.mode("overwrite").option("header", header).csv(path)


def write_csv_by_year(df: DataFrame, path: str, sort_cols: Sequence[str]) -> None:
    """One CSV folder per ``year`` with a header, rows sorted by ``sort_cols``.

    Each year goes to one task so its single file is sorted as a whole; meant
    for per-zone results, which are small whatever the trip volume.
    """
    (df.repartition("year")
     .sortWithinPartitions("year", *sort_cols)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "static")  # years of an earlier run go
     .option("header", True)
     .partitionBy("year")
     .csv(path))
