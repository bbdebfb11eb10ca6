"""Run parameters that a job reads from the Spark session, with their defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

# Instant a load treats as "now": the end of the test-flagging window and the
# creation date given to new wells. Set ``rigsync.as_of`` ('yyyy-MM-dd HH:mm:ss', UTC) per run.
DEFAULT_AS_OF = "2025-01-15 00:00:00"

# Raise it when the loads' rules change: published runs and stream progress of older rules are then left behind.
RULES_VERSION = 3


def as_of(spark: SparkSession) -> dt.datetime:
    """The run's "now" as a UTC instant (never the driver machine's local time)."""
    text = spark.conf.get("rigsync.as_of", DEFAULT_AS_OF)
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
