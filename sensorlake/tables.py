"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``env_points`` -- points of the time-series server (one per uplink);
* ``export_files`` / ``export_lines`` -- files found in the vendor export
  folders and their data lines;
* ``stored_history`` -- the consolidated per-device history;
* ``query_responses`` -- saved JSON replies of the time-series server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import use_utc

TABLES = ("env_points", "export_files", "export_lines", "stored_history", "query_responses")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder, with the session pinned to UTC."""
    use_utc(spark)
    return spark.read.parquet(table_path(base_dir, name))


def kept_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a new folder and read it back, so that later steps see these very rows."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
