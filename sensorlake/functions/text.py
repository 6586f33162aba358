"""Display text for report figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(value: Column, unit: str = "") -> Column:
    """A number as text with two decimals and an optional unit; null stays null.

    Rounding is half-up on the exact binary value, so 2.675 (stored as
    2.67499...) shows 2.67.  Java's DecimalFormat already rounds the exact value
    but resolves exact ties (multiples of 1/8) to even; those are rounded away
    from zero here first.
    """
    magnitude = F.abs(value)
    eighths = magnitude * 8.0
    tie = (eighths == F.floor(eighths)) & (F.pmod(F.floor(eighths), F.lit(2)) == 1)
    rounded = F.when(tie, F.signum(value) * (F.floor(magnitude * 100.0) + 1.0) / 100.0).otherwise(value)
    text = F.call_function("format_number", rounded, F.lit("0.00"))
    return F.when(value.isNotNull(), F.concat(text, F.lit(unit)))


def hour_text(hour: Column) -> Column:
    """Hour of day without padding, then ':00' ('7:00')."""
    return F.when(hour.isNotNull(), F.concat(hour.cast("string"), F.lit(":00")))
