"""sensorlake: air-quality sensor time series on Spark.

Ingests vendor CSV exports and saved time-series server replies, keeps a
deduplicated history per device, resamples readings into time buckets with gap
filling, and computes air-quality reports for a whole fleet of devices at once,
using built-in DataFrame operations only.
"""

__version__ = "0.1.0"
