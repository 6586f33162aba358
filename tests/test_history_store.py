"""The history on disk: pruned reads, updates in place from export folders, device ids kept as they are."""

import csv
import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.filters import metric_series
from sensorlake.plans import exports, replies, server_points
from sensorlake.schema import FIELDS
from sensorlake.sources.folders import read_export_folders
from sensorlake.sources.history import append_new, create_history, keys_near, list_devices, read_history, write_history
from sensorlake.sources.responses import reply_status
from sensorlake.streaming.exports import create_owned_history, merge_files
from sensorlake.streaming.points import merge_points_batch
from sensorlake.streaming.tables import compact, log_writer, read_table

DAY = dt.datetime(2024, 5, 1, 12)


def _history(spark, rows):
    return spark.createDataFrame(rows, "device string, time timestamp, pm_2_5 double")


def _write_exports(root, files):
    for path, lines in files.items():
        os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
        with open(f"{root}/{path}", "w", encoding="utf-8") as file:
            file.write("\n".join(lines) + "\n")


def test_keys_near_a_batch_prune_the_store(spark):
    path = tempfile.mkdtemp(prefix="history-") + "/store"
    write_history(_history(spark, [(d, DAY + dt.timedelta(days=i), 1.0) for d in "abcde" for i in range(3)]), path)
    batch = _history(spark, [("b", DAY, 2.0), ("d", DAY, 2.0)]).persist()
    keys = keys_near(read_history(spark, path), batch)
    assert sorted((r.device, r.time) for r in keys.collect()) == [("b", DAY), ("d", DAY)]
    plan = keys._jdf.queryExecution().executedPlan().toString()
    filters = [part.split("]")[0] for part in plan.split("PartitionFilters: [")[1:]]
    assert any(">= b" in f and "dynamicpruning" in f for f in filters), plan
    assert "GreaterThanOrEqual(time" in plan


def test_keys_near_a_batch_read_it_once(spark):
    path = tempfile.mkdtemp(prefix="history-") + "/store"
    write_history(_history(spark, [(d, DAY, 1.0) for d in "abc"]), path)
    read = spark.sparkContext.accumulator(0)

    def counted(device):
        read.add(1)
        return device

    batch = _history(spark, [("b", DAY, 2.0), ("c", DAY, 2.0), ("d", DAY, 2.0)]).select(F.udf(counted)("device").alias("device"), "time")
    assert sorted(r.device for r in keys_near(read_history(spark, path), batch).collect()) == ["b", "c"]
    assert read.value == 3


def test_appended_rows_add_few_files_to_each_device(spark):
    path = tempfile.mkdtemp(prefix="history-") + "/store"
    create_history(spark, path)
    rows = [(f"d{i:02}", DAY + dt.timedelta(hours=h), 1.0) for i in range(30) for h in range(20)]
    append_new(spark, _history(spark, rows).repartition(8, "device", "time"), path)
    assert read_history(spark, path).count() == len(rows)
    assert len(glob.glob(f"{path}/device=*/*.parquet")) <= 30 + 8


def test_arriving_points_add_few_files_to_each_device(spark):
    path = tempfile.mkdtemp(prefix="history-") + "/store"
    create_history(spark, path)
    hours = [DAY + dt.timedelta(hours=h) for h in range(20)]
    points = spark.createDataFrame([(f"d{i:02}", t, t) for i in range(30) for t in hours], "dev_id string, time timestamp, received_at timestamp")
    merge_points_batch(spark, points.select("*", *[F.lit(1.0).alias(c) for c in FIELDS]), path)
    assert read_history(spark, path).count() == 600
    assert len(glob.glob(f"{path}/device=*/*.parquet")) <= 30 + 8


def test_arriving_files_add_few_files_to_each_device(spark):
    path = tempfile.mkdtemp(prefix="history-") + "/store"
    create_owned_history(_history(spark, []), path)
    # A made-up export of many devices.
    lines = ["device,time,pm.2.5", *[f"d{i:02},2024-05-01T{h:02}:00:00Z,1" for i in range(30) for h in range(20)]]
    raw = spark.createDataFrame([(line, "file:/x/mcci/a.csv", 0, DAY) for line in lines], "line string, _file string, _block long, modified_at timestamp")
    merge_files(spark, raw.coalesce(1), path)
    assert spark.read.parquet(path).count() == 600
    assert len(glob.glob(f"{path}/owner=*/device=*/*.parquet")) <= 30 + 8


def test_export_folders_update_a_history_in_place(spark):
    # Made-up exports: two vendors' files, one of them named by a download number alone.
    root, path = tempfile.mkdtemp(prefix="exports-"), tempfile.mkdtemp(prefix="history-") + "/store"
    room = ["timestamp(America/New_York),score,pm25", "2024-05-01 08:00:00,80,4.5"]
    _write_exports(root, {
        "mcci/one.csv": ["device,time,pm2.5,tempC", "n1,2024-05-01T12:00:00Z,9,20", "n1,2024-05-01T13:00:00Z,9,20"],
        "purpleair/out.csv": ["time_stamp,temperature,humidity,pressure,pm2.5_alt", "2024-05-01T12:00:00Z,70,40,1000,3"],
        "awair/(1).csv": room, "awair/Lobby.csv": room})
    create_history(spark, path)
    write_history(_history(spark, [("n1", DAY, 1.0), ("Lobby", DAY - dt.timedelta(days=9), 1.0), ("other", DAY, 1.0)]), path)
    others = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/device=other/*")}
    for _ in range(2):
        found = exports.ingest_export_folders(spark, root, path)
        rows = sorted((r.device, r.time) for r in found.collect())
        assert rows == [("", DAY), ("88439", DAY), ("Lobby", DAY), ("n1", DAY), ("n1", DAY + dt.timedelta(hours=1)), ("other", DAY)]
    assert {r.pm_2_5 for r in found.where("device = 'n1' and hour(time) = 12").collect()} == {1.0}
    assert others == {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/device=other/*")}


def test_updated_history_equals_the_batch_consolidation(spark, data_root):
    from tests.test_folders import _write_tree

    root, path = tempfile.mkdtemp(prefix="exports-"), tempfile.mkdtemp(prefix="history-") + "/store"
    _write_tree(f"{data_root}/odd", root)
    got = exports.ingest_export_folders(spark, root, path)
    files, lines = read_export_folders(spark, root)
    want = exports.ingest.consolidate(got.limit(0), files, lines)
    order = lambda df: sorted(map(repr, df.select(*want.columns).collect()))
    assert order(got) == order(want)


def test_extracted_csv_keeps_device_ids_and_field_names(spark):
    points = spark.createDataFrame([(name, DAY, *[1.5] * len(FIELDS)) for name in ("Lobby", "Lobby ", 'the "old" one')],
                                   "dev_id string, time timestamp, " + ", ".join(f"{f} double" for f in FIELDS))
    out = tempfile.mkdtemp(prefix="extract-") + "/csv"
    found = server_points.extract_series(spark, points, output_dir=out)
    assert {r.device for r in found.collect()} == {"Lobby", "Lobby ", 'the "old" one'}
    written = [list(csv.reader(open(f, encoding="utf-8", newline=""))) for f in glob.glob(f"{out}/*.csv")]
    assert all({"pm.2.5", "tempC", "TVOC"} <= set(lines[0]) for lines in written if lines)
    assert any('the "old" one' in row for lines in written for row in lines)


def test_reply_validity(spark):
    # Made-up replies: stray text after a value is no JSON; an empty array is.
    good = '{"results": [{"series": [{"columns": ["time", "aqi"], "values": [["2024-05-01T12:00:00Z", 1]]}]}]}'
    bodies = {"ok": good, "stray": good + " xyz", "two": good + "," + good, "array": "[]", "none": "", "null": None}
    table = spark.createDataFrame(list(bodies.items()), "path string, body string")
    found = {r.path: (r.status, r.error, r.n_points) for r in reply_status(table).collect()}
    bad = ("error", "unreadable", 0)
    assert found == {"ok": ("ok", None, 1), "stray": bad, "two": bad, "array": ("empty", None, 0), "none": bad, "null": bad}


def test_reply_errors_are_the_replies_with_status_error(spark, data_root):
    base = f"{data_root}/sf0.01"
    want = replies.check_query_responses(spark, base).where("status = 'error'").select("path", "error").collect()
    assert want and sorted(replies.reply_errors(spark, base).collect()) == sorted(want)


def test_a_stream_can_go_on_from_a_compacted_log(spark):
    folder = tempfile.mkdtemp(prefix="log-")
    rows = lambda *pairs: spark.createDataFrame(pairs, "device string, n int")
    log_writer(f"{folder}/a")(rows(("x", 1), ("y", 1)), 0)
    log_writer(f"{folder}/a")(rows(("x", 2)), 1)
    state = lambda table: sorted((r.device, r.n) for r in table.collect())
    assert state(compact(spark, f"{folder}/a", ["device"], f"{folder}/b")) == [("x", 2), ("y", 1)]
    assert spark.read.parquet(f"{folder}/b").count() == 2
    for batch in (1, 2):  # the last batch may be repeated
        log_writer(f"{folder}/b")(rows(("x", batch + 1)), batch)
        assert state(read_table(spark, f"{folder}/b", ["device"])) == [("x", batch + 1), ("y", 1)]


def test_devices_are_listed_in_order_and_unknown_metrics_refused(spark):
    history = _history(spark, [(d, DAY, 1.0) for d in ("c", "a", "88439", "b")]).repartition(4)
    assert [r.device for r in list_devices(history).collect()] == ["a", "b", "c"]
    with pytest.raises(ValueError):
        metric_series(history, "no such metric")


def test_not_a_number_counts_as_missing_when_points_enter_the_history(spark):
    from sensorlake.operators.points import points_as_readings

    points = spark.createDataFrame([("a", DAY, DAY)], "dev_id string, time timestamp, received_at timestamp")
    row = points_as_readings(points.select("*", *[F.lit(float("nan")).alias(f) for f in FIELDS])).first()
    assert all(value is None for value in row[3:])


def test_ingest_into_an_existing_history_touches_only_what_changes(spark, data_root):
    base, path = f"{data_root}/sf0.01", tempfile.mkdtemp(prefix="history-") + "/store"
    want = exports.consolidate_device_histories(spark, base)
    steps = (exports.ingest_mcci_exports, exports.ingest_purpleair_exports, exports.ingest_awair_exports)
    files = []
    for step in (*steps, *steps):
        got = step(spark, base, output_dir=path)
        files.append({f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/device=*/*.parquet")})
    order = lambda df: sorted(map(repr, df.select(*got.columns).collect()))
    assert order(got) == order(want)
    assert {i for i in files[0].items() if "device=88439" not in i[0]} <= files[1].items()
    assert files[2:] == [files[2]] * 4
