"""Jobs write below the folder the session names in spark.checkpoint.dir."""

from sensorlake.session import new_run_dir, shared_dir


def test_run_folders_live_below_the_configured_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert shared_dir(spark) == configured
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first.startswith(f"{configured}/sensorlake/job-") and first != second
    assert spark.conf.get("spark.sql.session.timeZone")
