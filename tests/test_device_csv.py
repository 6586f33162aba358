"""Per-device CSV export against Python's zoneinfo, and the written files' line order."""

import csv
import datetime as dt
import glob
import os
import tempfile
from urllib.parse import unquote
from zoneinfo import ZoneInfo

from sensorlake.plans import history_reports
from sensorlake.tables import read_table

NY = ZoneInfo("America/New_York")


def _text(t: dt.datetime) -> str:
    local = t.replace(tzinfo=dt.timezone.utc).astimezone(NY)
    offset = local.utcoffset()
    minutes = int(offset.total_seconds() // 60)
    sign = "-" if minutes < 0 else "+"
    hh, mm = divmod(abs(minutes), 60)
    frac = f".{t.microsecond:06d}" if t.microsecond else ""
    return f"{local.strftime('%Y-%m-%d %H:%M:%S')}{frac}{sign}{hh:02d}:{mm:02d}"


def test_device_csv_rows_and_files(spark, data_root):
    base = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="device-csv-")
    rows = history_reports.export_device_csv(spark, base, output_dir=out).collect()
    stored = read_table(spark, base, "stored_history").collect()
    by_device = {}
    for r in stored:
        by_device.setdefault(r.device, []).append(r)
    want = {}
    for device, rs in by_device.items():
        for i, r in enumerate(sorted(rs, key=lambda r: r.time)):
            want[(device, i + 1)] = (_text(r.time), r.pm_2_5)
    got = {(r.device, r.seq): (r.time_text, r.pm_2_5) for r in rows}
    assert got == want

    for folder in glob.glob(os.path.join(out, "device=*")):
        device = unquote(os.path.basename(folder)[len("device="):])
        lines = []
        for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
            with open(part, encoding="utf-8") as fh:
                reader = csv.reader(fh)
                header = next(reader)
                assert header[0] == "time_text"
                lines += [row[0] for row in reader]
        expected = [want[(device, i + 1)][0] for i in range(len(by_device[device]))]
        assert lines == expected
