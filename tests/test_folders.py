"""Export folders and reply files on disk read back into the file and line tables."""

import os
import tempfile

import duckdb

from sensorlake.sources.folders import VENDOR_FOLDERS, read_export_folders, read_export_lines, read_reply_files


def _write_tree(base, root):
    """Write the export files of a data folder as real files below ``root``."""
    con = duckdb.connect()
    files = con.execute(f"SELECT path, header FROM '{base}/export_files.parquet'").fetchall()
    lines = con.execute(f"SELECT path, line_no, line FROM '{base}/export_lines.parquet' ORDER BY path, line_no").fetchall()
    body = {p: [h] for p, h in files}
    for path, _, line in lines:
        body[path].append(line)
    for path, content in body.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write("\n".join(content) + "\n")
    return files, lines


def test_round_trip_of_export_folders(spark, data_root):
    root = tempfile.mkdtemp(prefix="exports-")
    files, lines = _write_tree(f"{data_root}/odd", root)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got_files, got_lines = read_export_folders(spark, root)
        got_f = sorted((r.path, r.header) for r in got_files.collect())
        got_l = sorted((r.path, r.line_no, r.line) for r in got_lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)

    def visible(path):
        return not path.rsplit("/", 1)[-1].startswith((".", "_"))

    non_empty = {p for p, _, _ in lines} | {p for p, h in files if h is not None}
    assert got_f == sorted((p, h) for p, h in files if p in non_empty and visible(p))
    assert got_l == sorted(x for x in lines if visible(x[0]))


def test_paths_are_decoded_once_per_split(spark):
    root = tempfile.mkdtemp(prefix="exports-")
    for folder in VENDOR_FOLDERS:
        os.makedirs(f"{root}/{folder}")
    plan = read_export_lines(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    lines, splits = plan.split("Window", 1)[0].split("Join")[0], plan
    assert "UrlCodec" in splits and "UrlCodec" not in lines, plan


def test_reply_files(spark):
    folder = tempfile.mkdtemp(prefix="replies-")
    # Made-up replies for the test: one usable body and one error.
    bodies = {"a b+c.json": '{"results": [{"series": []}]}', "err.json": '{"error": "x"}'}
    for name, body in bodies.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(body)
    got = {r.path: r.body for r in read_reply_files(spark, folder).collect()}
    assert got == bodies
