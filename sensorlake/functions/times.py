"""Time parsing, time-zone conversion and time buckets.

All functions assume the session time zone is UTC (see
:func:`sensorlake.session.use_utc`); conversions to the report time zone are
explicit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.numbers import strip_blanks
from sensorlake.schema import LOCAL_TZ

# ISO-8601 date-time: date, 'T' or one blank, time, optional fraction, then
# optional 'Z' or a +HH:MM / -HH:MM offset.
_ISO_INSTANT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
# Naive wall clock of the room monitors: date, 'T' or one blank, time.
_WALL_CLOCK = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})$"

# One pattern with optional sections covers both separators, an optional
# fraction of up to six digits and an optional offset or 'Z'.
_PARSE_FORMAT = "yyyy-MM-dd['T'][' ']HH:mm:ss[.SSSSSS][XXX]"
_WALL_FORMAT = "yyyy-MM-dd['T'][' ']HH:mm:ssXXX"

MICROS = {
    "ms": 1_000,
    "s": 1_000_000,
    "m": 60_000_000,
    "h": 3_600_000_000,
    "d": 86_400_000_000,
    "w": 7 * 86_400_000_000,
}


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to an instant; an offset or 'Z' is honoured, none means UTC.

    Surrounding blanks are ignored.  Anything else -- a date without a time,
    an impossible date or time, empty text -- gives null.  Fractions beyond
    microseconds are truncated.  The shape is checked by one regular
    expression, then parsed once (a second parse only for longer fractions).
    """
    s = strip_blanks(text)
    fmt = F.lit(_PARSE_FORMAT)
    micro = F.regexp_replace(s, r"(\.[0-9]{6})[0-9]+", "$1")
    return F.when(s.rlike(_ISO_INSTANT), F.coalesce(F.try_to_timestamp(s, fmt), F.try_to_timestamp(micro, fmt)))


def parse_wall_clock(text: Column) -> Column:
    """Naive 'YYYY-MM-DD HH:MM:SS' text (or with 'T') as a UTC-rendered wall clock.

    The result is a timestamp whose UTC rendering is the wall clock itself;
    :func:`localize_wall_clock` turns it into the instant.
    """
    s = strip_blanks(text)
    return F.when(s.rlike(_WALL_CLOCK), F.try_to_timestamp(F.concat(s, F.lit("+00:00")), F.lit(_WALL_FORMAT)))


def localize_site_clock(wall: Column, tz: Column | str) -> Column:
    """Instant of a UTC-rendered wall clock in any zone, given by name or per row.

    Clocks shown twice give null, skipped ones the instant of the change.  The
    offsets before and after every instant that could show the clock tell the
    candidates; a change's own instant is then searched between them.  Size and
    hour of the changes don't matter.
    """
    shift = lambda instant: F.unix_micros(F.from_utc_timestamp(instant, tz)) - F.unix_micros(instant)
    micros = F.unix_micros(wall)
    # Zones lie between 12 hours behind UTC and 14 ahead.
    before = shift(F.timestamp_micros(micros - F.lit(15 * MICROS["h"])))
    after = shift(F.timestamp_micros(micros + F.lit(13 * MICROS["h"])))
    early, late = F.timestamp_micros(micros - before), F.timestamp_micros(micros - after)
    shown = lambda instant: F.from_utc_timestamp(instant, tz) == wall

    def halve(span: Column, _: Column) -> Column:
        middle = F.floor((span["low"] + span["high"]) / 2)
        changed = shift(F.timestamp_seconds(middle)) == after
        return F.struct(F.when(changed, span["low"]).otherwise(middle).alias("low"), F.when(changed, middle).otherwise(span["high"]).alias("high"))

    span = F.struct((F.floor((micros - after) / 1_000_000) - 1).alias("low"), F.ceil((micros - before) / 1_000_000).alias("high"))
    change = F.aggregate(F.sequence(F.lit(1), F.lit(18)), span, halve)["high"]
    return (
        F.when(before == after, early)
        .when(shown(early) & shown(late), F.lit(None))
        .when(shown(early), early)
        .when(shown(late), late)
        .otherwise(F.timestamp_seconds(change))
    )


def wall_clock_kind(wall: Column, tz: str = LOCAL_TZ) -> Column:
    """'ambiguous', 'gap' or 'unique' for a UTC-rendered wall clock in ``tz``.

    A wall clock is ambiguous when another instant one hour away shows the
    same clock (the repeated autumn hour), and in the gap when the instant
    Spark picks for it does not show it back (the skipped spring hour).  This
    assumes one-hour transitions, as in North American zones; see
    :func:`localize_site_clock` for others.
    """
    u = F.to_utc_timestamp(wall, tz)
    hour = F.expr("INTERVAL 1 HOUR")
    ambiguous = (F.from_utc_timestamp(u + hour, tz) == wall) | (F.from_utc_timestamp(u - hour, tz) == wall)
    gap = F.from_utc_timestamp(u, tz) != wall
    return F.when(wall.isNull(), F.lit(None)).when(ambiguous, "ambiguous").when(gap, "gap").otherwise("unique")


def localize_wall_clock(wall: Column, tz: str = LOCAL_TZ, kind: Column | None = None) -> Column:
    """Instant of a UTC-rendered wall clock read in ``tz``.

    Ambiguous clocks give null; clocks in the skipped hour move to the end of
    the gap, the instant the clocks jump (03:00 local in New York).  ``kind``
    may pass an already computed :func:`wall_clock_kind`.
    """
    u = F.to_utc_timestamp(wall, tz)
    kind = wall_clock_kind(wall, tz) if kind is None else kind
    return F.when(kind == "unique", u).when(kind == "gap", F.date_trunc("hour", u))


def local_wall_clock(instant: Column, tz: str = LOCAL_TZ) -> Column:
    """Wall clock of an instant in ``tz``, as a UTC-rendered timestamp."""
    return F.from_utc_timestamp(instant, tz)


def local_date(instant: Column, tz: str = LOCAL_TZ) -> Column:
    return F.to_date(local_wall_clock(instant, tz))


def local_hour(instant: Column, tz: str = LOCAL_TZ) -> Column:
    return F.hour(local_wall_clock(instant, tz))


def utc_offset_minutes(instant: Column, tz: str = LOCAL_TZ) -> Column:
    """Offset of ``tz`` from UTC at the instant, in minutes (-240 or -300 in New York)."""
    shift = F.unix_micros(local_wall_clock(instant, tz)) - F.unix_micros(instant)
    return (shift / 60_000_000).cast("int")


def local_midnight(day: str | dt.date, tz: str = LOCAL_TZ) -> Column:
    """The instant of 00:00 in ``tz`` on a calendar day, as a constant expression.

    Being foldable, a comparison of a raw time column with it reaches the
    Parquet scan as a pushed filter.
    """
    text = day.isoformat() if isinstance(day, dt.date) else str(day)
    return F.to_utc_timestamp(F.lit(text).cast("date").cast("timestamp"), tz)


def day_start_instant(date: Column, tz: str = LOCAL_TZ) -> Column:
    """The instant of 00:00 in ``tz`` on each row's date."""
    return F.to_utc_timestamp(date.cast("timestamp"), tz)


def instant(value: str | dt.datetime) -> Column:
    """A constant instant from ISO text ('Z' or an offset) or an aware datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            raise ValueError("instants must carry a time zone")
        value = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f+00:00")
    return parse_instant(F.lit(value))


def duration_micros(duration: str | dt.timedelta) -> int:
    """A typed duration ('1ms', '2h', '36d', '1w' or a timedelta) in microseconds."""
    if isinstance(duration, dt.timedelta):
        return (duration.days * 86_400 + duration.seconds) * 1_000_000 + duration.microseconds
    text = duration.strip()
    for unit in sorted(MICROS, key=len, reverse=True):
        if text.endswith(unit):
            count = text[: -len(unit)]
            if count.isdigit():
                return int(count) * MICROS[unit]
    raise ValueError(f"not a duration: {duration!r}")


def bucket_start(instant: Column, width: str | dt.timedelta) -> Column:
    """Start of the epoch-aligned bucket of the given width holding the instant."""
    w = duration_micros(width)
    if w <= 0:
        raise ValueError("bucket width must be positive")
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(w)))
