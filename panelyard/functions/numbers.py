"""Lenient number and year parsing.

A number is an optional sign, digits with an optional point and fraction
(or a point and fraction), an optional exponent, or ``inf``/``infinity``,
with edge whitespace allowed. Anything else -- ranges such as
``"22.3 [20.1-24.5]"``, commas, ``"NaN"``, ``"1d"``, empty text -- is null.
NaN never survives: it would poison means and maxima.

A year is such a number whose fraction is zero (``"2019.0"`` gives 2019);
``"2019.5"``, ``"2019-Q3"`` and ``"2019-2020"`` give null.

Each parse is a character trim, one regular expression and a cast, so an
optimizer that copies the expression into a pushed-down filter copies
little work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyard.functions.text import strip_edges

NUMBER_CORE = r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))"
# A whole stripped text that is a number: group 1 is the number.
LENIENT_NUMBER_PATTERN = r"^(" + NUMBER_CORE + r")$"
WHOLE_YEAR_PATTERN = r"^[+-]?[0-9]+$"

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def lenient_number(c: Column) -> Column:
    """Parse text as a double; null when it is not a number (NaN included)."""
    return F.regexp_extract(strip_edges(c), LENIENT_NUMBER_PATTERN, 1).try_cast("double")


def _year_from_double(d: Column) -> Column:
    return F.when(d == F.floor(d), d.try_cast("int"))


def lenient_year(c: Column) -> Column:
    """Parse text as a whole-number year; null otherwise."""
    return _year_from_double(lenient_number(c))


def is_whole_year_text(c: Column) -> Column:
    """True when the text is an integer (what ``int()`` accepts for a period)."""
    return strip_edges(c).rlike(WHOLE_YEAR_PATTERN)


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def as_value(df: DataFrame, name: str) -> Column:
    """Column ``name`` as a double value, leniently parsed whatever its type."""
    dt = _dtype(df, name)
    c = F.col(name)
    if isinstance(dt, _NUMERIC):
        d = c.cast("double")
        return F.when(~F.isnan(d), d)
    return lenient_number(c.cast("string"))


def as_year(df: DataFrame, name: str) -> Column:
    """Column ``name`` as an int year, leniently parsed whatever its type."""
    dt = _dtype(df, name)
    c = F.col(name)
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType)):
        return c.cast("int")
    if isinstance(dt, _NUMERIC):
        d = c.cast("double")
        return _year_from_double(F.when(~F.isnan(d), d))
    return lenient_year(c.cast("string"))
