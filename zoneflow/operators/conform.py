"""Conforming raw deliveries into trip rows with one schema.

Each service delivers its own column names and id types (32-bit, 64-bit or
double ids, different pickup-time columns). Conforming maps every accepted
row to ``service, year, month, pu_id, do_id, pickup_ts, source_file``:

* a row is accepted when its ``source_file`` is exactly the service's plain
  delivery name; year and month come from that name, never the timestamp;
* zone ids become 64-bit integers, fractions cut toward zero, null and NaN
  giving null;
* the pickup time stays wall-clock (``timestamp_ntz``), so no session time
  zone can shift it.

All of it is column expressions, so a conformed scan stays one whole-stage
code-generated pipeline per service and the four services are a plain union.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.config import DELIVERED_COLUMNS, SERVICE_SPECS, SERVICES, ServiceSpec
from zoneflow.functions.delivery import delivery_month, delivery_year, redelivery_parts
from zoneflow.sources.tables import read_raw_trips


def resolve_column(df: DataFrame | T.StructType, name: str) -> str:
    """The actual name of column ``name``, matched without regard to case."""
    names = (df if isinstance(df, T.StructType) else df.schema).names
    for col in names:
        if col == name:
            return col
    for col in names:
        if col.lower() == name.lower():
            return col
    raise ValueError(f"column {name!r} not found among {names}")


def zone_id(df: DataFrame | T.StructType, name: str) -> Column:
    """Zone id column as a 64-bit integer whatever its raw type.

    Integers widen; doubles and text are truncated toward zero, with NaN,
    unparsable text and out-of-range values giving null.
    """
    schema = df if isinstance(df, T.StructType) else df.schema
    col_name = resolve_column(schema, name)
    dtype = schema[col_name].dataType
    col = F.col(col_name)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col.cast("long")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return col.try_cast("long")
    return col.try_cast("double").try_cast("long")


def pickup_time(df: DataFrame | T.StructType, spec: ServiceSpec) -> Column:
    """The service's pickup time as wall-clock time."""
    return F.col(resolve_column(df, spec.pickup_col)).cast("timestamp_ntz")


def dropoff_time(df: DataFrame | T.StructType, spec: ServiceSpec) -> Column:
    """The service's raw drop-off time as wall-clock time."""
    return F.col(resolve_column(df, spec.dropoff_col)).cast("timestamp_ntz")


def delivered_columns(df: DataFrame | T.StructType, service: str) -> list[Column]:
    """The drop-off time as ``dropoff_ts`` and every delivered column that isn't conformed.

    Known columns get their name and type in the store. Any other keeps its name, as a
    double if it is a number, so that later deliveries of another width still fit.
    """
    schema, spec = df if isinstance(df, T.StructType) else df.schema, SERVICE_SPECS[service]
    present = {f.name.lower(): f for f in schema}
    dropoff = F.col(present[spec.dropoff_col.lower()].name) if spec.dropoff_col.lower() in present else F.lit(None)
    out = [dropoff.cast("timestamp_ntz").alias("dropoff_ts")]
    for name, kind in DELIVERED_COLUMNS.items():
        found = present.pop(name.lower(), None)
        out.append((F.col(f"`{found.name}`") if found else F.lit(None)).cast(kind).alias(name))
    conformed = {spec.pu_col, spec.do_col, spec.pickup_col, spec.dropoff_col, "source_file", "service", "year", "month"}
    for field in present.values():
        if field.name.lower() not in {c.lower() for c in conformed}:
            column = F.col(f"`{field.name}`")
            out.append(column.cast("double").alias(field.name) if isinstance(field.dataType, T.NumericType) else column)
    return out


def tag_deliveries(raw: DataFrame, service: str) -> DataFrame:
    """Add ``year`` and ``month`` parsed from ``source_file`` (null when rejected)."""
    name = F.col("source_file")
    return raw.withColumns({
        "year": delivery_year(name, service),
        "month": delivery_month(name, service),
    })


def conform(raw: DataFrame, service: str, carry: Sequence[str | Column] = (),
            accept: str = "plain") -> DataFrame:
    """Conformed rows of the accepted deliveries of one service.

    ``accept="plain"`` takes only plain delivery names; ``accept="redelivered"``
    also takes counted re-deliveries and adds their counter as ``delivery_n``.
    ``carry`` lists further raw columns or expressions to keep.
    """
    spec = SERVICE_SPECS[service]
    schema = raw.schema
    name = F.col("source_file")
    if accept == "plain":
        year, month = delivery_year(name, service), delivery_month(name, service)
        extra: list[Column] = []
    elif accept == "redelivered":
        year, month, n = redelivery_parts(name, service)
        extra = [n.alias("delivery_n")]
    else:
        raise ValueError(f"unknown accept mode {accept!r}")
    out = raw.select(
        F.lit(service).alias("service"),
        year.alias("year"),
        month.alias("month"),
        zone_id(schema, spec.pu_col).alias("pu_id"),
        zone_id(schema, spec.do_col).alias("do_id"),
        pickup_time(schema, spec).alias("pickup_ts"),
        name.alias("source_file"),
        *extra,
        *carry,
    )
    return out.where(F.col("year").isNotNull())


def delivery_name_range(service: str, years: tuple[int, int]) -> Column:
    """Range of ``source_file`` values that can name a delivery of ``years``.

    Accepted names start with ``<service>_tripdata_<yyyy>-``, so a year range
    is a range of names. The filter is redundant with the year filter on the
    conformed rows but, being on a stored column, reaches the Parquet scan,
    where row groups whose ``source_file`` statistics lie outside it are
    skipped without being read.
    """
    lo, hi = years
    return ((F.col("source_file") >= F.lit(f"{service}_tripdata_{lo:04d}-"))
            & (F.col("source_file") < F.lit(f"{service}_tripdata_{hi + 1:04d}-")))


def conformed_trips(spark: SparkSession, root: str, services: Iterable[str] = SERVICES,
                    with_dropoff: bool = False, years: tuple[int, int] | None = None,
                    whole: bool = False) -> DataFrame:
    """Conformed trips of all accepted deliveries of ``services`` under ``root``.

    With ``with_dropoff`` the raw drop-off time is kept as ``dropoff_ts``;
    with ``years`` only deliveries of those years are read (see
    :func:`delivery_name_range`), and with ``whole`` all delivered columns
    are kept (see :func:`delivered_columns`).
    """
    parts = []
    for service in services:
        raw = read_raw_trips(spark, root, service)
        if years is not None:
            raw = raw.where(delivery_name_range(service, years))
        carry = [dropoff_time(raw.schema, SERVICE_SPECS[service]).alias("dropoff_ts")] if with_dropoff else []
        carry = delivered_columns(raw, service) if whole else carry
        parts.append(conform(raw, service, carry=carry))
    return union_all(parts)


def rejected_files(spark: SparkSession, root: str, services: Iterable[str] = SERVICES) -> DataFrame:
    """Files whose name is not a plain delivery name of their table's service.

    Columns: ``table, source_file, rows``. Only ``source_file`` is read; the
    rejected rows of all tables are counted in one aggregate.
    """
    parts = []
    for service in services:
        spec = SERVICE_SPECS[service]
        tagged = tag_deliveries(read_raw_trips(spark, root, service).select("source_file"), service)
        parts.append(tagged.where(F.col("year").isNull())
                     .select(F.lit(spec.table).alias("table"), "source_file"))
    return union_all(parts).groupBy("table", "source_file").agg(F.count(F.lit(1)).alias("rows"))


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union by name, keeping repeats; columns that some frames lack are null there."""
    if not parts:
        raise ValueError("nothing to union")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out

