"""Export ingest and server-reply parsing on small invented files."""

import datetime as dt

from pyspark.sql import functions as F
from sensorlake.schema import HISTORY_COLUMNS
from sensorlake.sources import exports as src
from sensorlake.sources import responses

MOD = dt.datetime(2024, 12, 1)
FILES_SCHEMA = "path string, folder string, header string, modified_at timestamp"
LINES_SCHEMA = "path string, line_no int, line string"


def _tables(spark, files):
    """files: {path: (folder, header, [lines])} -> (files, lines) DataFrames."""
    f_rows = [(p, folder, header, MOD) for p, (folder, header, _) in files.items()]
    l_rows = [(p, i + 2, line) for p, (_, _, lines) in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(f_rows, FILES_SCHEMA), spark.createDataFrame(l_rows, LINES_SCHEMA)


def _empty_history(spark, columns=HISTORY_COLUMNS):
    schema = ", ".join(["device string", "time timestamp"] + [f"{c} double" for c in columns[2:]])
    return spark.createDataFrame([], schema)


# Invented multi-device export files: a narrow file, a reordered one, one without a
# device column, a non-CSV file, and a later file repeating 04:06 with values.
MCCI = {
    "mcci/a.csv": ("mcci", "device,time,aqi,pm.2.5,tempC,rh,", [
        "dev-1,2024-10-07T04:00:00Z,35,8.5,20,45,",
        "dev-1,2024-10-07T04:00:00Z,99,99,25,50,",
        "dev-1,2024-10-07T04:06:00Z,None,None,30,60,",
        "dev-2,not-a-time,10,2,20,40,",
        ",2024-10-07T04:00:00Z,10,2,20,40,",
    ]),
    "mcci/b.csv": ("mcci", "tempC,time,device,pm.2.5", ["err,2024-10-07T05:00:00+00:00,dev-3, 7.5 "]),
    "mcci/c.csv": ("mcci", "time,pm.2.5,", ["2024-10-07T04:00:00Z,3,"]),
    "mcci/notes.txt": ("mcci", "free text", ["more text"]),
    "mcci/z.csv": ("mcci", "device,time,pm.2.5,tempC", ["dev-1,2024-10-07T04:06:00Z,50,10"]),
}


def test_quarantine_and_audit(spark):
    files, lines = _tables(spark, MCCI)
    reasons = {(r.path, r.line_no): r.reason for r in src.rejected_lines(files, lines).collect()}
    assert reasons == {
        ("mcci/a.csv", 5): "bad_time",
        ("mcci/a.csv", 6): "empty_device",
        ("mcci/c.csv", 2): "no_device_column",
    }
    audit = {r.path: (r.is_csv, r.readable, r.n_lines, r.n_bad_time, r.n_no_device, r.n_accepted)
             for r in src.file_audit(files, lines).collect()}
    assert audit["mcci/a.csv"] == (True, True, 5, 1, 1, 3)
    assert audit["mcci/c.csv"] == (True, False, 1, 0, 0, 0)
    assert audit["mcci/notes.txt"] == (False, False, 1, 0, 0, 0)


def test_scan_keeps_each_files_own_order(spark):
    files, lines = _tables(spark, MCCI)
    long = {(r.path, r.column): r.value for r in src.scan_long(files, lines).where(F.col("line_no") == 2).collect()}
    assert long[("mcci/b.csv", "device")] == "dev-3"
    assert long[("mcci/b.csv", "pm.2.5")] == " 7.5 "
    assert long[("mcci/a.csv", "tempC")] == "20"
    assert ("mcci/a.csv", "") not in long


def _replies(spark, bodies):
    return spark.createDataFrame([(f"r{i}.json", b) for i, b in enumerate(bodies)], "path string, body string")


# Invented server replies: two series with different column orders, an empty
# result, a top-level error, a result-level error and a body that is not JSON.
REPLIES = [
    '{"results": [{"series": ['
    '{"name": "m", "tags": {"devID": "dev-1"}, "columns": ["time", "pm.2.5", "tempC"],'
    ' "values": [["2024-10-07T04:00:00Z", 8.5, 20], ["2024-10-07T04:06:00.123Z", null, 21.5]]},'
    '{"name": "m", "tags": {"devID": "dev-2"}, "columns": ["tempC", "time", "pm.2.5"],'
    ' "values": [[30, "2024-10-07T04:00:00Z", 40]]}]}]}',
    '{"results": [{"statement_id": 0}]}',
    '{"error": "error parsing query"}',
    '{"results": [{"statement_id": 0, "error": "database not found"}]}',
    "not json {",
]


def test_reply_flattening(spark):
    flat = responses.flatten_replies(_replies(spark, REPLIES))
    got = sorted((r.device, r.time, r.pm_2_5, r.temp_c) for r in flat.collect())
    assert got == [
        ("dev-1", dt.datetime(2024, 10, 7, 4), 8.5, 20.0),
        ("dev-1", dt.datetime(2024, 10, 7, 4, 6, 0, 123000), None, 21.5),
        ("dev-2", dt.datetime(2024, 10, 7, 4), 40.0, 30.0),
    ]
    fields = responses.reply_fields(_replies(spark, REPLIES[:1]))
    assert fields.count() == 6


def test_reply_status(spark):
    got = {r.path: (r.status, r.error, r.n_series, r.n_points) for r in responses.reply_status(_replies(spark, REPLIES)).collect()}
    assert got == {
        "r0.json": ("ok", None, 2, 3),
        "r1.json": ("empty", None, 0, 0),
        "r2.json": ("error", "error parsing query", 0, 0),
        "r3.json": ("error", "database not found", 0, 0),
        "r4.json": ("error", "unreadable", 0, 0),
    }


def test_each_line_is_split_and_its_time_parsed_once(spark):
    plan = src.accepted_readings(*_tables(spark, MCCI), ["mcci"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(line") == 1
    # One parse for the format, one more for fractions beyond microseconds, one for wall clocks.
    assert plan.count("gettimestamp(") == 3
