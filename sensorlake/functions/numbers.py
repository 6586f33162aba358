"""Numeric parsing and unit conversion as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.  Text
# such as 'nan', 'inf', '1.5d' or '-' is not a reading, although Spark's cast
# would accept the first three.  Blanks around it are ignored, as by the cast.
_NUMBER = r"^[ \t\r\n]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*$"


def strip_blanks(text: Column) -> Column:
    """Remove blanks, tabs and line breaks at both ends."""
    return F.btrim(text, F.lit(" \t\r\n"))


def to_number(text: Column) -> Column:
    """Text to double: surrounding blanks ignored, anything non-numeric is null."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def nan_to_null(value: Column) -> Column:
    """Treat NaN as missing, so aggregates skip it."""
    return F.nanvl(value, F.lit(None).cast("double"))


def celsius_to_fahrenheit(celsius: Column) -> Column:
    """``c * 9 / 5 + 32``; null stays null."""
    return celsius * 9.0 / 5.0 + 32.0
