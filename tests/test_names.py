"""Name cleaning and similarity scores."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from zoneflow.functions.names import clean_name, edit_score, word_score
from zoneflow.functions.numbers import parse_decimal, parse_int


@pytest.mark.parametrize("left,right,score", [
    ("Maple Grove", "maple grove", 100),
    ("grove/maple", "maple grove", 100),  # another order
    ("maple grave", "maple grove", 90),   # one letter of ten differs
    ("oak hill", "oak", 86),              # 0.75 + 0.25 * (3 + 4 * 0) / 7, rounded
    ("abc", "xyz", 0),
    ("///", "maple grove", 0),
    ("", "", 0),
    (None, "maple grove", 0),
])
def test_word_score(spark, left, right, score):
    df = spark.createDataFrame([(left, right), (right, left)], "a string, b string")
    assert [r.s for r in df.select(word_score(F.col("a"), F.col("b")).alias("s")).collect()] == [score, score]


def test_edit_score_rounds_half_up(spark):
    df = spark.createDataFrame([("abcd", "abcx"), ("kitten", "sitting"), ("a" * 40, "a" * 37 + "bbb"),
                                ("same", "same"), ("ab", "ba")], "a string, b string")
    got = [r.s for r in df.select(edit_score(F.col("a"), F.col("b")).alias("s")).collect()]
    # 1 - 1/4 = 75; 1 - 3/7 = 57.14; 1 - 3/40 = 92.5 rounds up; equal names 100; 1 - 2/2 = 0
    assert got == [75, 57, 93, 100, 0]


def test_clean_name_strips_unicode_space(spark):
    df = spark.createDataFrame([("  Maple\tGrove \t",), (" PARK ",), (None,)], "s string")
    got = [r.c for r in df.select(clean_name(F.col("s")).alias("c")).collect()]
    assert got == ["maple\tgrove", "park", None]


def test_parse_numbers(spark):
    df = spark.createDataFrame([("82,9",), ("84",), (" 1.5 ",), ("-",), ("",), (" ",), ("NaN",), (None,)], "s string")
    got = [r.d for r in df.select(parse_decimal(F.col("s")).alias("d")).collect()]
    assert got == [82.9, 84.0, 1.5, None, None, None, None, None]
    ints = spark.createDataFrame([("2014",), (" 2015\t",), ("20.5",), ("99999999999",)], "s string")
    assert [r.i for r in ints.select(parse_int(F.col("s")).alias("i")).collect()] == [2014, 2015, None, None]
