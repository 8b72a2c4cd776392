"""Column expressions over delivery file names.

A monthly delivery is named ``<service>_tripdata_<yyyy>-<mm>.parquet``; the
name, not the pickup time, says which month its rows were delivered for. A
re-delivered month carries a counter: ``<service>_tripdata_<yyyy>-<mm> (<n>).parquet``.

Names are read once per trip row, so only plain string functions are used:
they cost a small fraction of a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = "0123456789"
_SUFFIX = ".parquet"


def _month_and_rest(name: Column, service: str) -> tuple[Column, Column, Column]:
    """``yyyy-mm`` of a name, what follows it, and whether both stand where they belong."""
    prefix = f"{service}_tripdata_"
    month_text = F.substring(name, len(prefix) + 1, 7)
    month = F.substring(name, len(prefix) + 6, 2)
    ok = (F.startswith(name, F.lit(prefix))
          & (F.translate(month_text, _DIGITS, "0" * 10) == "0000-00")
          & month.between("01", "12"))
    return month_text, F.substr(name, F.lit(len(prefix) + 8)), ok


def delivery_month_text(name: Column, service: str) -> Column:
    """``yyyy-mm`` of a plain delivery name, null for any other name."""
    month_text, rest, ok = _month_and_rest(name, service)
    return F.when(ok & (rest == _SUFFIX), month_text)


def is_delivery(name: Column, service: str) -> Column:
    """True for plain delivery names of ``service``."""
    return delivery_month_text(name, service).isNotNull()


def delivery_year(name: Column, service: str) -> Column:
    """Year of a plain delivery name, null for any other name."""
    return F.substring(delivery_month_text(name, service), 1, 4).cast("int")


def delivery_month(name: Column, service: str) -> Column:
    """Month of a plain delivery name, null for any other name."""
    return F.substring(delivery_month_text(name, service), 6, 2).cast("int")


def redelivery_parts(name: Column, service: str) -> tuple[Column, Column, Column]:
    """(year, month, n) of a plain (n = 0) or counted delivery name; nulls otherwise.

    The counter must be a positive whole number without leading zeros, so that
    two names never stand for the same delivery.
    """
    month_text, rest, ok = _month_and_rest(name, service)
    counter = F.substring_index(F.substr(rest, F.lit(3)), ")", 1)
    counted = ((rest == F.concat(F.lit(" ("), counter, F.lit(")" + _SUFFIX)))
               & (F.translate(counter, _DIGITS, "") == "") & (F.substring(counter, 1, 1) > "0"))
    n = F.when(rest == _SUFFIX, F.lit(0).cast("long")).when(counted, counter.try_cast("long"))
    ok = ok & n.isNotNull()
    return (
        F.when(ok, F.substring(month_text, 1, 4).cast("int")),
        F.when(ok, F.substring(month_text, 6, 2).cast("int")),
        F.when(ok, n),
    )


def file_base_name(path: Column) -> Column:
    """Last segment of a path or URL."""
    return F.substring_index(path, "/", -1)
