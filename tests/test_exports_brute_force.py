"""Export jobs against a plain-Python reading of the same files, line by line."""

import datetime as dt
import math
import re
from zoneinfo import ZoneInfo

import duckdb
import pytest

from sensorlake.plans import exports
from tests.compare import assert_same_rows

NY = ZoneInfo("America/New_York")
UTC = dt.timezone.utc
ISO = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?")
WALL = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}")
NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
RENAMES = {
    "awair": {"timestamp(America/New_York)": "time", "score": "aqi", "temp(°F)": "temp_f", "humid": "rh",
              "pm25": "pm_2_5", "pm10": "pm_10"},
    "purpleair": {"time_stamp": "time", "temperature": "temp_f", "humidity": "rh", "pm2.5_alt": "pm_2_5"},
    "mcci": {"tempC": "temp_f", "pm.2.5": "pm_2_5", "pm.10": "pm_10", "pm.1.0": "pm_1_0", "TVOC": "tvoc",
             "tDewC": "t_dew_c", "vBat": "v_bat"},
}
TIME_FIELD = {"mcci": "time", "purpleair": "time_stamp", "awair": "timestamp(America/New_York)"}
VALUES = ["aqi", "pm_1_0", "pm_2_5", "pm_10", "temp_f", "rh", "t_dew_c", "tvoc", "v_bat", "co2", "voc", "pressure",
          "dust_0_3", "dust_0_5", "dust_1_0", "dust_2_5", "dust_5", "dust_10", "boot"]


def iso_instant(text):
    if text is None:
        return None
    s = text.strip(" \t\r\n")
    if not ISO.fullmatch(s):
        return None
    m = re.match(r"(.*?:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$", s)
    frac = (m.group(2) or ".0")[1:7].ljust(6, "0")
    zone = m.group(3) or "+00:00"
    zone = "+00:00" if zone == "Z" else zone
    try:
        value = dt.datetime.fromisoformat(f"{m.group(1).replace('T', ' ')}.{frac}{zone}")
    except ValueError:
        return None
    return value.astimezone(UTC).replace(tzinfo=None)


def wall_clock(text):
    """(kind, instant) of a New York wall clock, kind in None/'ambiguous'/'gap'/'unique'."""
    if text is None:
        return None, None
    s = text.strip(" \t\r\n")
    if not WALL.fullmatch(s):
        return None, None
    try:
        naive = dt.datetime.fromisoformat(s.replace("T", " "))
    except ValueError:
        return None, None
    early, late = naive.replace(tzinfo=NY, fold=0), naive.replace(tzinfo=NY, fold=1)
    if early.utcoffset() != late.utcoffset():
        back = early.astimezone(UTC).astimezone(NY).replace(tzinfo=None)
        if back != naive:
            end = (naive.replace(minute=0, second=0) + dt.timedelta(hours=1)).replace(tzinfo=NY)
            return "gap", end.astimezone(UTC).replace(tzinfo=None)
        return "ambiguous", None
    return "unique", early.astimezone(UTC).replace(tzinfo=None)


def number(text):
    if text is None:
        return None
    s = text.strip(" \t\r\n")
    return float(s) if NUMBER.fullmatch(s) else None


def canonical(folder, name):
    return RENAMES.get(folder, {}).get(name, name.replace(".", "_").lower())


def classify(base):
    con = duckdb.connect()
    files = con.execute(f"SELECT path, folder, header, modified_at FROM '{base}/export_files.parquet'").fetchall()
    lines = con.execute(f"SELECT path, line_no, line FROM '{base}/export_lines.parquet'").fetchall()
    by_path = {p: (folder, header) for p, folder, header, _ in files}
    out = []
    for path, line_no, line in lines:
        if path not in by_path or not path.endswith(".csv"):
            continue
        folder, header = by_path[path]
        names = (header or "").split(",")
        if names and names[-1] == "":
            names = names[:-1]
        fields = line.split(",")

        def get(name, names=names, fields=fields):
            if name not in names:
                return None
            i = names.index(name)
            return fields[i] if i < len(fields) else None

        canon = [canonical(folder, n) for n in names]
        time_text = get(TIME_FIELD[folder])
        if folder == "awair":
            kind, time = wall_clock(time_text)
            parsed = kind is not None
        else:
            kind, time = None, iso_instant(time_text)
            parsed = time is not None
        raw_device = get("device")
        if folder == "mcci" and "device" not in names:
            reason = "no_device_column"
        elif not parsed:
            reason = "bad_time"
        elif kind == "ambiguous":
            reason = "ambiguous_time"
        elif folder == "mcci" and (raw_device is None or raw_device.strip() == ""):
            reason = "empty_device"
        else:
            reason = None
        if folder == "mcci":
            device = raw_device
        elif folder == "purpleair":
            device = "88439"
        else:
            stem = path.rsplit("/", 1)[-1]
            stem = stem[:-4] if stem.endswith(".csv") else stem
            device = re.sub(r"\([0-9]+\)", "", stem).strip(" ")
        values = {}
        for v in VALUES:
            x = number(fields[canon.index(v)]) if v in canon and canon.index(v) < len(fields) else None
            if v == "temp_f" and folder == "mcci" and x is not None:
                x = x * 9 / 5 + 32
            values[v] = x
        out.append(dict(path=path, line_no=line_no, folder=folder, line=line, device=device, time=time,
                        reason=reason, **values))
    return out, files, lines


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_root):
    base = f"{data_root}/{request.param}"
    rows, files, lines = classify(base)
    return base, rows, files, lines


def test_normalize_all_exports(spark, scale):
    base, rows, _, _ = scale
    want = [(r["path"], r["line_no"], r["device"], r["time"], *[r[v] for v in VALUES]) for r in rows if r["reason"] is None]
    got = [tuple(r) for r in exports.normalize_all_exports(spark, base).collect()]
    assert_same_rows(got, want)


def test_quarantine(spark, scale):
    base, rows, _, _ = scale
    want = [(r["path"], r["line_no"], r["folder"], r["reason"], r["line"]) for r in rows if r["reason"] is not None]
    got = [tuple(r) for r in exports.quarantine_bad_export_rows(spark, base).collect()]
    assert_same_rows(got, want)


def test_dedup_first(spark, scale):
    base, rows, _, _ = scale
    firsts = {}
    for r in sorted((r for r in rows if r["reason"] is None), key=lambda r: (r["path"].encode(), r["line_no"])):
        firsts.setdefault((r["device"], r["time"]), r)
    want = [(r["path"], r["line_no"], r["device"], r["time"], *[r[v] for v in VALUES]) for r in firsts.values()]
    got = [tuple(r) for r in exports.dedup_first(spark, base).collect()]
    assert_same_rows(got, want)


def test_export_file_audit(spark, scale):
    base, rows, files, lines = scale
    n_lines = {}
    for path, _, _ in lines:
        n_lines[path] = n_lines.get(path, 0) + 1
    want = []
    for path, folder, header, _ in files:
        names = (header or "").split(",")
        is_csv = path.endswith(".csv")
        readable = is_csv and (folder != "mcci" or "device" in names)
        mine = [r for r in rows if r["path"] == path]

        def count(reason, mine=mine, readable=readable):
            return sum(1 for r in mine if r["reason"] == reason) if readable else 0
        n = n_lines.get(path, 0)
        bad, amb, nodev = count("bad_time"), count("ambiguous_time"), count("empty_device")
        want.append((path, folder, is_csv, readable, n, bad, amb, nodev, n - bad - amb - nodev if readable else 0))
    got = [tuple(r) for r in exports.export_file_audit(spark, base).collect()]
    assert_same_rows(got, want)


def test_awair_ingest(spark, scale, data_root):
    base, rows, _, _ = scale
    firsts = {}
    for r in sorted((r for r in rows if r["reason"] is None and r["folder"] == "awair"),
                    key=lambda r: (r["path"].encode(), r["line_no"])):
        firsts.setdefault((r["device"], r["time"]), r)
    devices = {d for d, _ in firsts}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cols = ["aqi", "pm_1_0", "pm_2_5", "pm_10", "temp_f", "rh", "t_dew_c", "tvoc", "v_bat", "co2", "voc", "pressure"]
    stored = con.execute(f"SELECT device, time, {', '.join(cols)} FROM '{base}/stored_history.parquet'").fetchall()
    want = [r for r in stored if r[0] not in devices]
    want += [(r["device"], r["time"], *[r[c] for c in cols]) for r in firsts.values()]
    got = [tuple(r) for r in exports.ingest_awair_exports(spark, base).collect()]
    assert_same_rows(got, want)
    assert not any(isinstance(v, float) and math.isnan(v) for r in got for v in r)


def _stored(base, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(f"SELECT device, time, {', '.join(columns)} FROM '{base}/stored_history.parquet'").fetchall()
    return [(r[0], r[1].astimezone(UTC).replace(tzinfo=None), *r[2:]) for r in rows]


HISTORY_VALUES = ["aqi", "pm_1_0", "pm_2_5", "pm_10", "temp_f", "rh", "t_dew_c", "tvoc", "v_bat", "co2", "voc", "pressure"]


def test_mcci_ingest(spark, scale):
    base, rows, _, _ = scale
    firsts = {}
    for r in sorted((r for r in rows if r["reason"] is None and r["folder"] == "mcci"),
                    key=lambda r: (r["path"].encode(), r["line_no"])):
        firsts.setdefault((r["device"], r["time"]), r)
    extra = [v for v in VALUES if v not in HISTORY_VALUES]
    stored = [(*r, *[None] * len(extra)) for r in _stored(base, HISTORY_VALUES)]
    keys = {(r[0], r[1]) for r in stored}
    order = HISTORY_VALUES + extra
    want = stored + [(r["device"], r["time"], *[r[v] for v in order]) for k, r in firsts.items() if k not in keys]
    got = [tuple(r) for r in exports.ingest_mcci_exports(spark, base).collect()]
    assert_same_rows(got, want)


def test_purpleair_ingest(spark, scale):
    base, rows, _, _ = scale
    firsts = {}
    for r in sorted((r for r in rows if r["reason"] is None and r["folder"] == "purpleair"),
                    key=lambda r: (r["path"].encode(), r["line_no"])):
        firsts.setdefault((r["device"], r["time"]), r)
    stored = _stored(base, HISTORY_VALUES)
    want = [r for r in stored if not (firsts and r[0] == "88439")]
    want += [(r["device"], r["time"], *[r[v] for v in HISTORY_VALUES]) for r in firsts.values()]
    got = [tuple(r) for r in exports.ingest_purpleair_exports(spark, base).collect()]
    assert_same_rows(got, want)


def _csv_lines(base):
    con = duckdb.connect()
    files = {p: (folder, header) for p, folder, header in
             con.execute(f"SELECT path, folder, header FROM '{base}/export_files.parquet'").fetchall()}
    lines = con.execute(f"SELECT path, line_no, line FROM '{base}/export_lines.parquet'").fetchall()
    for path, line_no, line in lines:
        if path in files and path.endswith(".csv"):
            folder, header = files[path]
            names = (header or "").split(",")
            if names and names[-1] == "":
                names = names[:-1]
            yield path, line_no, line, folder, names


def test_parse_export_times(spark, scale):
    base = scale[0]
    want = []
    for path, line_no, line, folder, names in _csv_lines(base):
        column = {"mcci": "time", "purpleair": "time_stamp"}.get(folder)
        if column is None or column not in names:
            continue
        fields = line.split(",")
        i = names.index(column)
        text = fields[i] if i < len(fields) else None
        want.append((path, line_no, text, iso_instant(text)))
    got = [tuple(r) for r in exports.parse_export_times(spark, base).collect()]
    assert_same_rows(got, want)


def test_localize_awair_times(spark, scale):
    base = scale[0]
    want = []
    for path, line_no, line, folder, _ in _csv_lines(base):
        if folder != "awair":
            continue
        text = line.split(",")[0]
        want.append((path, line_no, text, wall_clock(text)[1]))
    got = [tuple(r) for r in exports.localize_awair_times(spark, base).collect()]
    assert_same_rows(got, want)
