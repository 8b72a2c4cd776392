"""CSV readers: the zone lookup, delivered district statistics and earlier CSV results."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ZONE_LOOKUP_SCHEMA = T.StructType([
    T.StructField("LocationID", T.IntegerType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

INDICATOR_COLUMNS = ("Location", "TimeFrame", "DataFormat", "Data", "Fips")
# Statistics that are delivered with commas between the columns.
COMMA_INDICATORS = ("Total Population",)


def read_zone_csv(spark: SparkSession, path: str, schema: T.StructType | None = ZONE_LOOKUP_SCHEMA) -> DataFrame:
    """Quoted CSV with a header row; types from ``schema``, or inferred when it is None."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_indicator_csv(spark: SparkSession, path: str, indicator: str, sep: str = ";") -> DataFrame:
    """One delivered indicator file as text rows shaped like the district statistics table.

    Every value stays text (decimal commas are parsed later by
    :func:`zoneflow.plans.linkage.clean_indicators`); ``indicator`` names the
    statistic the file holds.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in INDICATOR_COLUMNS])
    rows = spark.read.option("header", True).option("sep", sep).schema(schema).csv(path)
    return rows.select(F.lit(indicator).alias("Indicator"), *INDICATOR_COLUMNS)


def read_indicator_folder(spark: SparkSession, folder: str, comma_files: Collection[str] = COMMA_INDICATORS) -> DataFrame:
    """All indicator files of a folder, each named ``<indicator>.csv``, as one table of district statistics.

    Columns are separated by semicolons, but by commas in the files of ``comma_files``. Files are told apart by
    name before any is opened, so each is read once.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in INDICATOR_COLUMNS])
    # Spark gives file names with URL escapes, in which a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    indicator = F.regexp_replace(name, "[.]csv$", "")
    parts = []
    for sep, wanted in ((",", indicator.isin(*comma_files)), (";", ~indicator.isin(*comma_files))):
        rows = (spark.read.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True)
                .option("pathGlobFilter", "*.csv").schema(schema).csv(folder))
        parts.append(rows.where(wanted).select(indicator.alias("Indicator"), *INDICATOR_COLUMNS))
    return parts[0].unionByName(parts[1])


def read_result_csv(spark: SparkSession, root: str, years: tuple[int, int] | None = None,
                    schema: T.StructType | str | None = None) -> DataFrame:
    """An earlier job's CSV result written as one folder per ``year=<yyyy>``.

    All part files are read; years without a folder simply give no rows.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(root)
    if years is not None:
        df = df.where(F.col("year").between(*years))
    return df


def empty_relation(spark: SparkSession, schema: T.StructType | str) -> DataFrame:
    """A typed table with no rows."""
    return spark.createDataFrame([], schema)
