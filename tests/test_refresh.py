"""Consolidation losses, the full refresh and the daily table against plain Python."""

import datetime as dt
from collections import defaultdict
from zoneinfo import ZoneInfo

import pytest

from sensorlake.operators.daily_table import read_daily_table, refresh_daily_table
from sensorlake.plans import exports, history_reports, refresh, replies
from sensorlake.schema import READING_VALUES
from sensorlake.session import new_run_dir
from sensorlake.sources.history import read_history
from sensorlake.tables import read_table
from tests.compare import assert_same_rows

OUTDOOR = "88439"


def by_key(df):
    return {(r.device, r.time): r.asDict() for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_consolidation_losses(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    new = by_key(exports.consolidate_device_histories(spark, base))
    files, lines = read_table(spark, base, "export_files"), read_table(spark, base, "export_lines")
    sources = {"stored": by_key(read_table(spark, base, "stored_history")), "mcci": by_key(exports.ingest.mcci_batch(files, lines))}
    want = []
    for source, rows in sources.items():
        for key, row in rows.items():
            for field in READING_VALUES:
                value, kept = row.get(field), new.get(key, {}).get(field)
                if value is not None and (kept is None or abs(value - kept) > 0.001):
                    want.append((source, *key, field, value, kept))
    got = exports.consolidation_losses(spark, base)
    assert want and {source for source, *_ in want} == {"stored", "mcci"}
    assert_same_rows([tuple(r) for r in got.collect()], want)


def test_refresh_takes_replies_behind_exports_and_repeats(spark, data_root):
    base, out = f"{data_root}/sf0.01", new_run_dir(spark, "test")
    got = refresh.refresh_and_report(spark, base, out).collect()
    history = read_history(spark, f"{out}/history")
    new, plain = by_key(history), by_key(exports.consolidate_device_histories(spark, base))
    rebuilt = {d for d, _ in plain} - {r.device for r in exports.ingest_mcci_exports(spark, base).select("device").distinct().collect()}
    first = {}
    for r in replies.convert_saved_responses(spark, base).collect():
        first.setdefault((r.device, r.time), []).append(r)
    assert plain.items() <= new.items()
    added = new.keys() - plain.keys()
    assert added == {k for k in first if k not in plain and k[0] and k[1] and k[0] != OUTDOOR and k[0] not in rebuilt} and added
    for key in added:
        assert any(r.pm_2_5 == new[key]["pm_2_5"] and r.tvoc == new[key]["tvoc"] for r in first[key])
    again = refresh.refresh_and_report(spark, base, new_run_dir(spark, "test"), history=history).collect()
    assert_same_rows([tuple(r) for r in again], [tuple(r) for r in got])
    assert spark.read.parquet(f"{out}/errors").count() == replies.reply_errors(spark, base).count()


def test_daily_table_renews_changed_days_only(spark, data_root):
    base, table = f"{data_root}/sf0.01", new_run_dir(spark, "daily")
    local = lambda time: time.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("America/New_York")).date()
    days = []
    new = exports.consolidate_device_histories(spark, base)
    for df in (read_table(spark, base, "stored_history"), new):
        rows = defaultdict(dict)
        for (device, time), row in by_key(df).items():
            rows[device, local(time)][time] = tuple(row.get(c) for c in READING_VALUES)
        days.append(rows)
    refresh_daily_table(spark, table, read_table(spark, base, "stored_history"), new_run_dir(spark, "daily"))
    found = refresh.refresh_daily_means(spark, base, table).persist()
    want = history_reports.reports.daily_means(new)
    means = ["device", "date", "pm_2_5", "temp_f", "rh", "aqi", "heat_index"]
    assert_same_rows([tuple(r) for r in found.select(*means).collect()], [tuple(r) for r in want.select(*means).collect()])
    flags = {(r.device, r.date): (r.n_rows, r.changed) for r in found.collect()}
    assert flags == {k: (len(v), v != days[0].get(k)) for k, v in days[1].items()}
    assert len(set(flags.values())) > 1

    # The same again changes nothing; a history without one device's rows takes its days away.
    again = refresh.refresh_daily_means(spark, base, table, history=new)
    assert again.count() == found.count() and again.where("changed").count() == 0
    refresh_daily_table(spark, table, new.where("device <> '88439'"), new_run_dir(spark, "daily"))
    assert read_daily_table(spark, table).where("device = '88439'").count() == 0
