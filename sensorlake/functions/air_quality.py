"""PM2.5 air-quality category, label and colour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.schema import PM25_BANDS

_UNIT = " µg/m³"


def _band_field(pm25: Column, index: int, bands) -> Column:
    expr = F.when(pm25.isNull(), F.lit(None).cast("string"))
    for bound, *fields in bands:
        value = fields[index]
        if bound is None:
            return expr.otherwise(F.lit(value))
        expr = expr.when(pm25 <= bound, F.lit(value))
    return expr


def pm25_category(pm25: Column, bands=PM25_BANDS) -> Column:
    """Category of a (mean) PM2.5 value: the first band whose bound holds."""
    return _band_field(pm25, 0, bands)


def pm25_label(pm25: Column, bands=PM25_BANDS) -> Column:
    """Category followed by its printed range and unit, e.g. 'Good (0–12 µg/m³)'."""
    labelled = [(bound, f"{category} ({printed}{_UNIT})") for bound, category, printed, _ in bands]
    return _band_field(pm25, 0, labelled)


def pm25_color(pm25: Column, bands=PM25_BANDS) -> Column:
    return _band_field(pm25, 2, bands)
