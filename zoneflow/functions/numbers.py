"""Parsing numbers from delivered text.

District statistics arrive as text: values may use a decimal comma
(``82,9``), and empty cells, blanks or markers such as ``-`` stand for a
missing value. A plain cast would read ``82,9`` as null (double) or as 829
(decimal) without an error, so text is checked and normalised first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zoneflow.functions.names import strip_space

# A decimal number with a point or a comma as decimal mark, optional sign and exponent.
_DECIMAL = r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"


def parse_decimal(text: Column) -> Column:
    """Number from text with a comma or point as decimal mark; null when not a number."""
    t = strip_space(text)
    return F.when(t.rlike(_DECIMAL), F.regexp_replace(t, ",", ".").try_cast("double"))


def parse_int(text: Column) -> Column:
    """Whole number from text; null when not a whole number or out of range."""
    t = strip_space(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))
