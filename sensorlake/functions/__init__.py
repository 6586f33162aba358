"""Column-level functions: parsing, unit and time-zone conversion, heat index,
air-quality bands and display text.  Each returns a native Spark ``Column``."""

from sensorlake.functions.air_quality import pm25_category, pm25_color, pm25_label
from sensorlake.functions.heat import heat_index
from sensorlake.functions.numbers import celsius_to_fahrenheit, nan_to_null, to_number
from sensorlake.functions.text import hour_text, two_decimals
from sensorlake.functions.times import (
    bucket_start,
    duration_micros,
    instant,
    local_date,
    local_hour,
    local_midnight,
    local_wall_clock,
    localize_site_clock,
    localize_wall_clock,
    parse_instant,
    parse_wall_clock,
    utc_offset_minutes,
    wall_clock_kind,
)

__all__ = [
    "bucket_start", "celsius_to_fahrenheit", "duration_micros", "heat_index", "hour_text", "instant",
    "local_date", "local_hour", "local_midnight", "local_wall_clock", "localize_site_clock", "localize_wall_clock", "nan_to_null",
    "parse_instant", "parse_wall_clock", "pm25_category", "pm25_color", "pm25_label", "to_number",
    "two_decimals", "utc_offset_minutes", "wall_clock_kind",
]
