"""Session settings the library relies on, and the shared folder for durable outputs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Settings every job here assumes: UTC instants, ANSI casts (we use try_* where a
# value may be unreadable) and adaptive execution, which sizes joins at run time
# (a broadcast only below the measured threshold, sort-merge beyond it) and splits
# skewed partitions such as a single well holding a large share of the rows.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library needs on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and published tables.

    It is read from ``spark.checkpoint.dir``; a job that must write durable
    intermediate or published tables fails clearly when the cluster names none.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for durable outputs")
    return value.rstrip("/")


def written(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a frame once to a new folder under the shared folder and read it back.

    Later uses neither compute it again nor hold it in executor memory, and a lost
    executor loses nothing. Unlike a checkpoint, the files tell Spark their real size.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/working/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
