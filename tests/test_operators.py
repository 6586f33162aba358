"""Operators on small hand-built tables, checked against brute force where there is no SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import points as pts
from sensorlake.operators import reports
from sensorlake.operators.buckets import BLOCK_BUCKETS, bucket_aggregate, fill_buckets, fill_gaps
from sensorlake.operators.dedup import first_per_key
from sensorlake.sources.history import sequence_numbers
from sensorlake.tables import read_table
from tests.compare import assert_same_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 10, 7, tzinfo=UTC)


def test_fill_rules(spark):
    hour = dt.timedelta(hours=1)
    rows = [("d", T0 + hour, 10.0), ("d", T0 + hour, None), ("d", T0 + 4 * hour, 40.0), ("e", T0 + 2 * hour, None)]
    points = spark.createDataFrame(rows, "device string, time timestamp, pm double")
    end = T0 + 6 * hour

    def values(method):
        df = fill_buckets(points, "pm", T0, end, "1h", method).where(F.col("device") == "d").orderBy("time")
        return [r.value for r in df.collect()]

    assert values("none") == [10.0, 40.0]
    assert values("null") == [None, 10.0, None, None, 40.0, None]
    assert values("constant") == [0.0, 10.0, 0.0, 0.0, 40.0, 0.0]
    assert values("previous") == [None, 10.0, 10.0, 10.0, 40.0, 40.0]
    assert values("linear") == [None, 10.0, 20.0, 30.0, 40.0, None]
    grid_e = fill_buckets(points, "pm", T0, end, "1h", "null").where(F.col("device") == "e").count()
    assert grid_e == 6
    with pytest.raises(ValueError):
        fill_buckets(points, "pm", T0, end, "1h", "sideways")


def test_columns_fill_by_themselves_for_groups_with_null_tags(spark):
    minute = dt.timedelta(minutes=1)
    rows = [(None, T0, 1.0, None), (None, T0 + minute, None, 5.0), (None, T0 + 2 * minute, 3.0, 7.0), ("a", T0 + minute, None, None)]
    points = spark.createDataFrame(rows, "tag string, time timestamp, x double, y double")
    buckets = bucket_aggregate(points, ["x", "mean(y) * 2 as z"], "1m", ["tag"])
    filled = fill_gaps(buckets, ["x", "z"], T0, T0 + 3 * minute, "1m", "linear", keys=["tag"]).orderBy("tag", "time").collect()
    assert [(r.tag, r.x, r.z) for r in filled] == [(None, 1.0, None), (None, 2.0, 10.0), (None, 3.0, 14.0)] + 3 * [("a", None, None)]


def test_gaps_longer_than_a_block(spark):
    seconds = 3 * BLOCK_BUCKETS + 5
    rows = [("d", T0 + dt.timedelta(seconds=7), 7.0), ("d", T0 + dt.timedelta(seconds=seconds - 1), seconds - 1.0)]
    points = spark.createDataFrame(rows, "device string, time timestamp, pm double")
    filled = fill_buckets(points, "pm", T0, T0 + dt.timedelta(seconds=seconds), "1s", "linear")
    second = F.unix_seconds("time") - int(T0.timestamp())
    right = F.when(second < 7, F.col("value").isNull()).otherwise(F.abs(F.col("value") - second) < 1e-6)
    assert filled.agg(F.count("*"), F.countDistinct("time"), F.count_if(right)).first() == (seconds,) * 3


def test_summary_of_invented_history(spark):
    # Invented history: four readings over two local days, the last one out of range.
    rows = [
        ("dev", dt.datetime(2024, 10, 7, 4), 10.0, 70.0, 50.0, 40.0),
        ("dev", dt.datetime(2024, 10, 7, 12), 30.0, 90.0, 60.0, 80.0),
        ("dev", dt.datetime(2024, 10, 8, 4), 50.0, 70.0, 50.0, 120.0),
        ("dev", dt.datetime(2024, 10, 8, 12), 500.0, 70.0, 50.0, 400.0),
        ("88439", dt.datetime(2024, 10, 7, 4), 1.0, 70.0, 50.0, 1.0),
    ]
    history = spark.createDataFrame(rows, "device string, time timestamp, pm_2_5 double, temp_f double, rh double, aqi double")
    [s] = reports.summary_report(history, "2024-10-07", "2024-10-08").collect()
    assert (s.device, s.avg_pm25, s.max_pm25, s.min_pm25, s.peak_hour, s.category) == ("dev", 30.0, 50.0, 10.0, 0, "Moderate")
    rows_in = reports.filter_local_dates(history, "2024-10-07", "2024-10-08").where(F.col("device") == "dev")
    daily = sorted((r.date.isoformat(), r.pm_2_5) for r in reports.daily_means(rows_in).collect())
    assert daily == [("2024-10-07", 20.0), ("2024-10-08", 50.0)]


def test_peak_hour_skips_all_null_hours_and_prefers_earliest(spark):
    rows = [
        ("a", dt.datetime(2024, 7, 1, 4), 5.0), ("a", dt.datetime(2024, 7, 1, 5), 5.0),
        ("a", dt.datetime(2024, 7, 1, 6), None), ("b", dt.datetime(2024, 7, 1, 4), None),
    ]
    history = spark.createDataFrame(rows, "device string, time timestamp, pm_2_5 double").withColumn(
        "temp_f", F.lit(None).cast("double")).withColumn("rh", F.lit(None).cast("double")).withColumn(
        "aqi", F.lit(None).cast("double"))
    got = {r.device: (r.peak_hour, r.peak_mean) for r in reports.peak_hour(history).collect()}
    assert got == {"a": (0, 5.0), "b": (None, None)}


def test_first_per_key_keeps_whole_first_row(spark):
    rows = [("d", 1, "b.csv", 1, 9.0), ("d", 1, "a.csv", 3, None), ("d", 1, "a.csv", 2, 5.0), ("e", 1, "z.csv", 1, 1.0)]
    df = spark.createDataFrame(rows, "device string, time int, path string, line_no int, v double")
    got = sorted(tuple(r) for r in first_per_key(df, ["device", "time"], ["path", "line_no"]).collect())
    assert got == [("d", 1, "a.csv", 2, 5.0), ("e", 1, "z.csv", 1, 1.0)]


def test_sequence_numbers_match_brute_force(spark, data_root):
    history = read_table(spark, f"{data_root}/odd", "stored_history")
    got = {(r.device, r.time): r.seq for r in sequence_numbers(history.select("device", "time")).collect()}
    expected = {}
    for device in {d for d, _ in got}:
        times = sorted(t for d, t in got if d == device)
        expected.update({(device, t): i + 1 for i, t in enumerate(times)})
    assert got == expected


def test_outage_gaps_match_brute_force(spark, data_root):
    points = read_table(spark, f"{data_root}/odd", "env_points")
    got = sorted((r.device, r.gap_start, r.gap_end) for r in pts.outage_gaps(points).collect())
    by_device = {}
    for r in points.select("dev_id", "time").distinct().collect():
        by_device.setdefault(r.dev_id, []).append(r.time)
    expected = []
    for device, times in by_device.items():
        times.sort()
        for a, b in zip(times, times[1:]):
            if b - a > dt.timedelta(hours=1):
                expected.append((device, a, b))
    assert got == sorted(expected)


def test_latest_status_takes_latest_copy(spark):
    t = dt.datetime(2024, 7, 1, 4)
    rows = [
        ("d", t, t, "old", 3.9, 1.0, 5.0),
        ("d", t, t + dt.timedelta(hours=1), "new", None, 2.0, 6.0),
        ("d", t - dt.timedelta(hours=1), t + dt.timedelta(days=3), "late", 4.0, 0.0, 1.0),
    ]
    df = spark.createDataFrame(
        rows, "dev_id string, time timestamp, received_at timestamp, display_name string, v_bat double, boot double, pm_2_5 double"
    )
    [r] = pts.latest_status(df).collect()
    assert (r.n_points, r.last_time, r.display_name, r.v_bat, r.boot, r.pm_2_5) == (3, t, "new", None, 2.0, 6.0)


def test_percentiles_within_rank_error(spark, data_root):
    points = read_table(spark, f"{data_root}/odd", "env_points")
    got = {r.device: (r.n_values, r.p50, r.p95) for r in pts.pm25_percentiles(points).collect()}
    values = {}
    for r in points.where(F.col("pm_2_5").isNotNull()).select("dev_id", "pm_2_5").collect():
        values.setdefault(r.dev_id, []).append(r.pm_2_5)
    for device, vs in values.items():
        n, p50, p95 = got[device]
        assert n == len(vs)
        for q, v in ((0.5, p50), (0.95, p95)):
            assert v in vs
            rank = sum(1 for x in vs if x <= v)
            import math

            assert abs(rank - math.ceil(q * n)) <= 0.01 * n + max(vs.count(v), 1)


def test_daily_active_devices_close_to_exact(spark, data_root):
    points = read_table(spark, f"{data_root}/odd", "env_points")
    got = {r.date: r.active_devices for r in pts.daily_active_devices(points).collect()}
    exact = {
        r.date: r.n
        for r in points.groupBy(F.to_date(F.from_utc_timestamp("time", "America/New_York")).alias("date"))
        .agg(F.countDistinct("dev_id").alias("n")).collect()
    }
    import math

    assert got.keys() == exact.keys()
    assert all(abs(got[d] - exact[d]) <= math.ceil(0.05 * exact[d]) for d in exact)


def test_latest_status_and_point_merge_match_brute_force(spark, data_root):
    from sensorlake.plans import server_points

    base = f"{data_root}/odd"
    points = read_table(spark, base, "env_points").collect()
    by_device = {}
    for p in points:
        by_device.setdefault(p.dev_id, []).append(p)
    got = {r.device: r for r in server_points.device_latest_status(spark, base).collect()}
    assert got.keys() == by_device.keys()
    for device, ps in by_device.items():
        last = max(p.time for p in ps)
        latest = max(p.received_at for p in ps if p.time == last)
        candidates = {(p.display_name, p.v_bat, p.boot, p.pm_2_5) for p in ps if p.time == last and p.received_at == latest}
        r = got[device]
        assert (r.n_points, r.last_time, r.last_received_at) == (len(ps), last, latest)
        assert (r.display_name, r.v_bat, r.boot, r.pm_2_5) in candidates

    merged = server_points.merge_points_into_history(spark, base)
    stored = {(r.device, r.time): r for r in read_table(spark, base, "stored_history").collect()}
    rows = {(r.device, r.time): r for r in merged.collect()}
    assert merged.count() == len(rows)
    firsts = {}
    for p in points:
        key = (p.dev_id, p.time)
        if key not in firsts or p.received_at < firsts[key][0]:
            firsts[key] = (p.received_at, [p])
        elif p.received_at == firsts[key][0]:
            firsts[key][1].append(p)
    assert rows.keys() == stored.keys() | firsts.keys()
    for key, r in rows.items():
        if key in stored:
            assert r.pm_2_5 == stored[key].pm_2_5 and r.temp_f == stored[key].temp_f
        else:
            options = {(p.pm_2_5, None if p.temp_c is None else p.temp_c * 9 / 5 + 32, p.boot) for p in firsts[key][1]}
            assert any(
                r.pm_2_5 == a and r.boot == c and (b is None and r.temp_f is None or b is not None and abs(r.temp_f - b) < 1e-9)
                for a, b, c in options
            )


def test_metric_series_in_one_scan_equals_per_metric_series(spark, data_root):
    from pyspark.sql import functions as F

    from sensorlake.schema import MENU_METRICS

    history = read_table(spark, f"{data_root}/odd", "stored_history")
    one = reports.compare_series_metrics(history, "2024-06-01", "2024-08-31")
    parts = None
    for m in MENU_METRICS:
        part = reports.compare_series(history, m, "2024-06-01", "2024-08-31").withColumn("metric", F.lit(m))
        parts = part if parts is None else parts.unionByName(part)
    cols = ["metric", "role", "device", "time", "value"]
    assert sorted(map(tuple, one.select(*cols).collect()), key=str) == sorted(
        map(tuple, parts.select(*cols).collect()), key=str
    )


def test_filters_reject_missing_bounds_and_compose(spark):
    from sensorlake.operators.filters import filter_local_dates, filter_lookback, filter_predicate, filter_utc_range

    rows = [("d", dt.datetime(2024, 6, 1, 4)), ("d", dt.datetime(2024, 6, 2, 4)), ("e", dt.datetime(2024, 6, 1, 3, 59))]
    df = spark.createDataFrame(rows, "device string, time timestamp")
    with pytest.raises(ValueError):
        filter_local_dates(df, None, "2024-06-01")
    with pytest.raises(ValueError):
        filter_utc_range(df, "2024-06-01T00:00:00Z", None)
    assert filter_local_dates(df, "2024-06-01", "2024-06-01").count() == 1
    assert filter_local_dates(df, "2024-06-02", "2024-06-01").count() == 0
    assert filter_local_dates(df, dt.date(2024, 6, 1), "2024-06-01", include_end_day=True).count() == 1
    assert filter_utc_range(df, "2024-06-02T00:00:00Z", "2024-06-01T00:00:00Z").count() == 0
    both = filter_lookback(filter_predicate(df, "device = 'd'"), "1d", "2024-06-02T04:00:00Z")
    assert [r.time for r in both.collect()] == [dt.datetime(2024, 6, 2, 4)]


def test_history_write_compact_and_device_read(spark, data_root):
    import os
    import re
    import tempfile

    from sensorlake.schema import HISTORY_COLUMNS
    from sensorlake.sources.history import compact_history, load_device, read_history, write_history

    history = read_table(spark, f"{data_root}/odd", "stored_history")
    root = tempfile.mkdtemp(prefix="history-")
    write_history(history, f"{root}/v1")
    for _ in range(2):
        history.limit(0).write.mode("append").partitionBy("device").parquet(f"{root}/v1")
    compacted = compact_history(spark, f"{root}/v1", f"{root}/v2", HISTORY_COLUMNS)
    assert sorted(map(tuple, compacted.collect()), key=str) == sorted(map(tuple, history.collect()), key=str)
    assert os.path.isdir(f"{root}/v2/device=88439")
    one = load_device(read_history(spark, f"{root}/v2", HISTORY_COLUMNS), "88439")
    times = [r.time for r in one.collect()]
    assert times == sorted(times) and len(times) == history.where("device = '88439'").count()
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*coalesce\(device#\d+, \) = 88439", plan)


def test_csv_exports_keep_blanks_and_quotes(spark, tmp_path):
    import datetime as dt

    from sensorlake.sources.flat_csv import read_points_csv, write_points_csv

    names = ["Lobby", "Lobby ", ' "East" wing, 2']
    rows = [(name, dt.datetime(2024, 6, 1), 1.5) for name in names]
    write_points_csv(spark.createDataFrame(rows, "device string, time timestamp, temp_c double"), str(tmp_path / "csv"))
    assert sorted(r.device for r in read_points_csv(spark, str(tmp_path / "csv"), ["temp_c"]).collect()) == sorted(names)


@pytest.mark.parametrize("method", ["null", "constant", "previous", "linear"])
def test_gaps_fill_alike_in_small_blocks(spark, data_root, monkeypatch, method):
    from sensorlake.operators import buckets
    from sensorlake.plans import server_points

    job = getattr(server_points, f"fill_{method}")
    want = sorted(map(repr, job(spark, f"{data_root}/odd").collect()))
    monkeypatch.setattr(buckets, "BLOCK_BUCKETS", 7)
    filled = job(spark, f"{data_root}/odd")
    assert sorted(map(repr, filled.collect())) == want


def test_indoor_readings_meet_the_outdoor_value_of_their_moment(spark, data_root):
    from bisect import bisect_left, bisect_right

    from sensorlake.plans import history_reports

    for scale in ("sf0.01", "odd"):
        rows = read_table(spark, f"{data_root}/{scale}", "stored_history").select("device", "time", "pm_2_5").collect()
        outdoor = sorted((r.time, r.pm_2_5) for r in rows if r.device == "88439" and r.pm_2_5 is not None)
        times = [t for t, _ in outdoor]
        want = []
        for r in rows:
            if not r.device.startswith("88439"):
                i, j = bisect_right(times, r.time) - 1, bisect_left(times, r.time)
                value = gap = None
                if i >= 0 and j < len(times):
                    (a, x), (b, y) = outdoor[i], outdoor[j]
                    gap = (b - a).total_seconds()
                    value = x if a == b else x + (y - x) * ((r.time - a) / (b - a))
                want.append((r.device, r.time, r.pm_2_5, value, gap))
        assert_same_rows([tuple(r) for r in history_reports.indoor_outdoor_readings(spark, f"{data_root}/{scale}").collect()], want)
