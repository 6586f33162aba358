"""Heat index in degrees Fahrenheit from temperature (°F) and relative humidity (%)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _full(t: Column, r: Column) -> Column:
    # Regression polynomial of the heat index in T (°F) and R (%).
    return (
        -42.379
        + 2.04901523 * t
        + 10.14333127 * r
        - 0.22475541 * t * r
        - 6.83783e-3 * t * t
        - 5.481717e-2 * r * r
        + 1.22874e-3 * t * t * r
        + 8.5282e-4 * t * r * r
        - 1.99e-6 * t * t * r * r
    )


def _simple(t: Column, r: Column) -> Column:
    return 0.5 * (t + 61.0 + (t - 68.0) * 1.2 + r * 0.094)


def heat_index(temp_f: Column, rh: Column, dry_adjustment: bool = False) -> Column:
    """Per-reading heat index.

    Rules, first match wins: T < 80 or R < 40 gives the simple formula;
    R > 85 and 80 <= T <= 87 adds the humid correction to the polynomial;
    otherwise the polynomial.  With ``dry_adjustment`` the low-humidity
    correction (R < 13 and 80 <= T <= 112) is tested first.  A missing input
    gives null.
    """
    t, r = temp_f, rh
    full = _full(t, r)
    rules = F.when(t.isNull() | r.isNull(), F.lit(None).cast("double"))
    if dry_adjustment:
        rules = rules.when(
            (r < 13) & (t >= 80) & (t <= 112),
            full - ((13.0 - r) / 4.0) * F.sqrt((17.0 - F.abs(t - 95.0)) / 17.0),
        )
    return (
        rules.when((t < 80) | (r < 40), _simple(t, r))
        .when((r > 85) & (t >= 80) & (t <= 87), full + ((r - 85.0) / 10.0) * ((87.0 - t) / 5.0))
        .otherwise(full)
    )
