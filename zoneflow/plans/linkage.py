"""Linking zones to district statistics by name, and statistics over the links.

Zone names and district names come from different sources and rarely agree
exactly, so each distinct cleaned zone name is scored against each distinct
cleaned district name and linked to its best match above a threshold. Scores
do not depend on the year, so names are matched once, not per year.

Both name lists are dimension-sized (hundreds of names, fixed whatever the
trip volume); the district list is broadcast after a row-count check. The
trip side enters only as the per-zone, per-year service matrix.

Fuzzy matching gives false matches and ties by nature: a district named by one
common word can pass the threshold with the word score. Ties go to the
district name first in code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.config import POPULATION_INDICATOR, SERVICES
from zoneflow.functions.names import clean_name, edit_score, word_score
from zoneflow.functions.numbers import parse_decimal, parse_int
from zoneflow.operators.dims import broadcast_bounded, zone_count
from zoneflow.operators.stats import correlation_matrix, describe_column, least_squares, pearson
from zoneflow.plans.activity import pickup_service_matrix
from zoneflow.sources.sinks import write_single_csv
from zoneflow.sources.tables import read_table, read_zone_lookup, table_rows

DEFAULT_THRESHOLD = 80
TRIP_COLUMNS = [f"{s}_trips" for s in SERVICES]


def _blank(col: Column) -> Column:
    return col.isNull() | (F.regexp_replace(col, r"(?U)\s", "") == "")


def clean_district_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Typed, cleaned district statistics, one row per distinct cleaned row.

    Names lose outer white space and case; years and codes become integers;
    values accept a comma or a point as decimal mark and are null when empty
    or not a number. Rows empty in every column but ``Indicator`` are dropped.
    """
    return clean_indicators(read_table(spark, root, "district_indicators"))


def clean_indicators(raw: DataFrame) -> DataFrame:
    """Clean text rows with ``Indicator, Location, TimeFrame, DataFormat, Data, Fips``."""
    empty = (_blank(F.col("Location")) & _blank(F.col("TimeFrame")) & _blank(F.col("DataFormat"))
             & _blank(F.col("Data")) & _blank(F.col("Fips")))
    return (raw.where(~empty)
            .select(F.col("Indicator").alias("indicator"),
                    clean_name(F.col("Location")).alias("location"),
                    parse_int(F.col("TimeFrame")).alias("time_frame"),
                    F.col("DataFormat").alias("data_format"),
                    parse_decimal(F.col("Data")).alias("data"),
                    parse_int(F.col("Fips")).alias("fips"))
            .distinct())


def zone_name_list(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned zone names, without missing, empty and ``n/a`` names."""
    return zone_names_in(read_zone_lookup(spark, root))


def zone_names_in(zones: DataFrame) -> DataFrame:
    """The same for any table with a column ``Zone``."""
    names = zones.select(clean_name(F.col("Zone")).alias("zone"))
    return names.where(F.col("zone").isNotNull() & (F.col("zone") != "") & (F.col("zone") != "n/a")).distinct()


def district_name_list(spark: SparkSession, root: str,
                       indicator: str = POPULATION_INDICATOR) -> DataFrame:
    """Distinct cleaned district names of one indicator's rows."""
    return district_names_in(read_table(spark, root, "district_indicators"), indicator)


def district_names_in(raw: DataFrame, indicator: str = POPULATION_INDICATOR) -> DataFrame:
    """The same for any table of district statistics as delivered."""
    names = raw.where(F.col("Indicator") == indicator).select(clean_name(F.col("Location")).alias("district"))
    return names.where(F.col("district").isNotNull() & (F.col("district") != "")).distinct()


def _scored(spark: SparkSession, root: str, scorer: str) -> DataFrame:
    districts = broadcast_bounded(district_name_list(spark, root), bound=_indicator_rows(spark, root))
    return score_names(zone_name_list(spark, root), districts, scorer)


def score_names(zones: DataFrame, districts: DataFrame, scorer: str = "edit") -> DataFrame:
    """Similarity, 0 to 100, of every ``zone`` and every ``district``, two short lists of names."""
    pairs = zones.crossJoin(districts)
    if scorer == "edit":
        score = edit_score(F.col("zone"), F.col("district"))
    elif scorer == "words":
        score = word_score(F.col("zone"), F.col("district"))
    else:
        raise ValueError(f"unknown scorer {scorer!r}")
    return pairs.select("zone", "district", score.alias("score"))


def zone_district_name_scores(spark: SparkSession, root: str, scorer: str = "edit") -> DataFrame:
    """Similarity, 0 to 100, of every distinct cleaned zone name and district name."""
    return _scored(spark, root, scorer)


def best_matches(scores: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Best-scoring district per zone name (ties to the first name), kept at ``threshold`` or more."""
    best = (scores.groupBy("zone")
            .agg(F.min(F.struct((-F.col("score")).alias("neg"), F.col("district"))).alias("b")))
    return (best.select("zone", F.col("b.district").alias("district"),
                        (-F.col("b.neg")).cast("int").alias("match_score"))
            .where(F.col("match_score") >= threshold))


def zone_district_crosswalk(spark: SparkSession, root: str, threshold: int = DEFAULT_THRESHOLD,
                            scorer: str = "edit") -> DataFrame:
    """Best-matching population district for each cleaned zone name."""
    return best_matches(_scored(spark, root, scorer), threshold)


def weighted_fuzzy_zone_match(spark: SparkSession, root: str,
                              threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Crosswalk of zone names to districts with the weighted word score.

    Tolerates reordered and extra words; expect more (and some false) matches
    than with the edit score.
    """
    return zone_district_crosswalk(spark, root, threshold, scorer="words")


def _indicator_rows(spark: SparkSession, root: str) -> int:
    return table_rows(spark, root, "district_indicators")


def _link(spark: SparkSession, root: str, matrix: DataFrame, crosswalk: DataFrame,
          indicator_rows: DataFrame) -> DataFrame:
    # The crosswalk has at most one row per zone name, the values at most one
    # per delivered indicator row: both bounds come from the source tables.
    keyed = matrix.withColumn("zone", clean_name(F.col("zone")))
    with_district = keyed.join(broadcast_bounded(crosswalk, bound=zone_count(spark, root)), "zone", "inner")
    values = broadcast_bounded(indicator_rows.select(
        F.col("location").alias("district"), F.col("time_frame").alias("year"), "data"),
        bound=_indicator_rows(spark, root))
    return with_district.join(values, ["district", "year"], "inner")


def link_district_indicators(spark: SparkSession, root: str, threshold: int = DEFAULT_THRESHOLD,
                             scorer: str = "edit", matrix: DataFrame | None = None) -> DataFrame:
    """Each pickup-matrix row with the same-year population of its best-matching district.

    Rows without a match, or without a population for their year, are
    dropped. Every zone gets its district's whole population, not a share.
    """
    matrix = matrix if matrix is not None else pickup_service_matrix(spark, root)
    crosswalk = zone_district_crosswalk(spark, root, threshold, scorer)
    population = clean_district_indicators(spark, root).where(F.col("indicator") == POPULATION_INDICATOR)
    linked = _link(spark, root, matrix, crosswalk, population)
    return linked.select("year", "location_id", "borough", "zone", *TRIP_COLUMNS,
                         "district", "data", "match_score")


def save_linked(df: DataFrame, path: str) -> None:
    """Linked rows are kept as one CSV file with a header."""
    write_single_csv(df, path, header=True)


def match_score_summary(spark: SparkSession, root: str, linked: DataFrame | None = None) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the match scores of the linked rows."""
    linked = linked if linked is not None else link_district_indicators(spark, root)
    return describe_column(linked, "match_score")


def _total_trips() -> Column:
    total = F.lit(0).cast("long")
    for c in TRIP_COLUMNS:
        total = total + F.col(c)
    return total


def indicator_trip_correlation(spark: SparkSession, root: str,
                               linked: DataFrame | None = None) -> DataFrame:
    """Pearson correlation of population and each service's pickups, 5 by 5, years pooled."""
    linked = linked if linked is not None else link_district_indicators(spark, root)
    return correlation_matrix(linked.withColumnRenamed("data", "population"),
                              ["population", *TRIP_COLUMNS])


def indicator_trip_correlation_by_type(spark: SparkSession, root: str,
                                       threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Per indicator, correlation of its same-year value with the linked zones' total pickups."""
    matrix = pickup_service_matrix(spark, root)
    crosswalk = zone_district_crosswalk(spark, root, threshold)
    indicators = clean_district_indicators(spark, root)
    keyed = (matrix.withColumn("zone", clean_name(F.col("zone")))
             .join(broadcast_bounded(crosswalk, bound=zone_count(spark, root)), "zone"))
    values = broadcast_bounded(indicators.where(F.col("data").isNotNull()).select(
        "indicator", F.col("location").alias("district"), F.col("time_frame").alias("year"), "data"),
        bound=_indicator_rows(spark, root))
    linked = keyed.join(values, ["district", "year"]).withColumn("total", _total_trips().cast("double"))
    stats = linked.groupBy("indicator").agg(F.count(F.lit(1)).alias("n"),
                                            pearson(F.col("data"), F.col("total")).alias("r"))
    names = indicators.select("indicator").distinct()
    return (names.join(stats, "indicator", "left")
            .select("indicator", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "r"))


def trips_per_capita(spark: SparkSession, root: str, linked: DataFrame | None = None) -> DataFrame:
    """Pickups of all services per thousand residents of the linked district, per linked row."""
    linked = linked if linked is not None else link_district_indicators(spark, root)
    pop = F.col("data")
    return linked.select(
        "year", "location_id", "district", _total_trips().alias("total_trips"),
        pop.alias("population"),
        F.when(pop > 0, F.lit(1000.0) * _total_trips() / pop).alias("trips_per_1000"))


def population_trip_regression(spark: SparkSession, root: str,
                               linked: DataFrame | None = None) -> DataFrame:
    """Least-squares line of a zone's yearly pickups against its district's population."""
    linked = linked if linked is not None else link_district_indicators(spark, root)
    rows = linked.where(F.col("data").isNotNull())
    return rows.agg(*least_squares(F.col("data").cast("double"), _total_trips().cast("double")))


def indicator_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each indicator per year."""
    rows = clean_district_indicators(spark, root).where(F.col("data").isNotNull())
    return describe_column(rows, "data", by=["indicator", "time_frame"])
