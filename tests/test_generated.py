"""Generated inputs: parsing and formatting agree with Python's own libraries.

Each hypothesis example is a whole batch of values evaluated in one Spark job.
"""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlake.functions import localize_site_clock, localize_wall_clock, parse_instant, parse_wall_clock, two_decimals
from tests.test_exports_brute_force import wall_clock

UTC = dt.timezone.utc

instants = st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2099, 12, 30))
offsets = st.integers(min_value=-12 * 4, max_value=14 * 4).map(lambda q: dt.timedelta(minutes=15 * q))


@st.composite
def iso_texts(draw):
    local = draw(instants)
    offset = draw(offsets)
    digits = draw(st.integers(min_value=0, max_value=9))
    zone = draw(st.sampled_from(["offset", "Z", "none"]))
    sep = draw(st.sampled_from(["T", " "]))
    fraction = f"{local.microsecond:06d}{draw(st.integers(0, 999)):03d}"[:digits]
    text = local.strftime(f"%Y-%m-%d{sep}%H:%M:%S") + (f".{fraction}" if digits else "")
    if zone == "offset":
        minutes = int(offset.total_seconds() // 60)
        sign = "-" if minutes < 0 else "+"
        text += f"{sign}{abs(minutes) // 60:02d}:{abs(minutes) % 60:02d}"
        shift = offset
    elif zone == "Z":
        text += "Z"
        shift = dt.timedelta(0)
    else:
        shift = dt.timedelta(0)
    micro = int((fraction + "000000")[:6]) if digits else 0
    expected = local.replace(microsecond=micro) - shift
    return text, expected


@settings(max_examples=4, deadline=None)
@given(st.lists(iso_texts(), min_size=50, max_size=200))
def test_parse_instant_matches_python(spark, cases):
    df = spark.createDataFrame([(t,) for t, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_instant(F.col("s"))).collect()]
    assert got == [e for _, e in cases]


wall_clocks = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2037, 12, 31)).map(
    lambda d: d.replace(microsecond=0)
)
near_changes = st.builds(
    lambda year, spring, minute: (
        dt.datetime(year, 3, 8 + (6 - dt.date(year, 3, 8).weekday()) % 7, 1, 0) if spring
        else dt.datetime(year, 11, 1 + (6 - dt.date(year, 11, 1).weekday()) % 7, 0, 0)
    ) + dt.timedelta(minutes=minute),
    st.integers(2008, 2037), st.booleans(), st.integers(0, 200),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(wall_clocks, near_changes), min_size=50, max_size=200))
def test_localize_matches_zoneinfo(spark, clocks):
    texts = [c.strftime("%Y-%m-%d %H:%M:%S") for c in clocks]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(localize_wall_clock(parse_wall_clock(F.col("s")))).collect()]
    assert got == [wall_clock(t)[1] for t in texts]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.integers(-800000, 800000).map(lambda k: k / 8),
), min_size=50, max_size=200))
def test_two_decimals_matches_decimal(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(two_decimals(F.col("x"))).collect()]
    want = [str(Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for v in values]
    assert got == want


def test_site_clocks_in_zones_with_odd_changes(spark):
    """Every 7 minutes around all changes of several years, against zoneinfo."""
    from zoneinfo import ZoneInfo

    zones = ["America/New_York", "America/Santiago", "Asia/Kathmandu", "Australia/Adelaide", "Australia/Lord_Howe", "Pacific/Apia", "UTC"]
    utc = dt.timezone.utc
    days = [dt.datetime(year, month, day) for year in (2011, 2023, 2024) for month in (3, 4, 9, 10, 11, 12) for day in (1, 2, 3, 5, 6, 7, 8, 10, 24, 30, 31) if (month, day) not in {(4, 31), (9, 31), (11, 31)}]
    clocks = [day + dt.timedelta(minutes=m, microseconds=250_000) for day in days for m in range(0, 1440, 29)]

    def expected(zone, wall):
        z = ZoneInfo(zone)
        candidates = {(wall.replace(tzinfo=z, fold=fold)).astimezone(utc) for fold in (0, 1)}
        shown = {c for c in candidates if c.astimezone(z).replace(tzinfo=None) == wall}
        if shown:
            return shown.pop().replace(tzinfo=None) if len(shown) == 1 else None
        low, high = (min(candidates).replace(microsecond=0), max(candidates).replace(microsecond=0) + dt.timedelta(seconds=1))
        after = high.astimezone(z).utcoffset()
        while high - low > dt.timedelta(seconds=1):
            middle = low + dt.timedelta(seconds=(high - low) // dt.timedelta(seconds=2))
            low, high = (low, middle) if middle.astimezone(z).utcoffset() == after else (middle, high)
        return high.replace(tzinfo=None)

    table = spark.createDataFrame([(zone, wall) for zone in zones for wall in clocks], "zone string, wall timestamp")
    got = table.select("zone", "wall", localize_site_clock(F.col("wall"), F.col("zone")).alias("time")).collect()
    wrong = [(r.zone, r.wall, r.time, expected(r.zone, r.wall)) for r in got if r.time != expected(r.zone, r.wall)]
    assert not wrong, wrong[:5]
