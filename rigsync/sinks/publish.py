"""Publish several tables as one set: readers see all of a run's tables or none.

Parquet has no transactions, so each run writes every table under a fresh attempt
folder and then writes a small completion marker naming that attempt. Readers only
follow markers, so a crash between table writes publishes nothing, and re-running a
run id whose marker exists changes nothing (replays are idempotent). Nothing is
ever overwritten or deleted: a failed attempt's folder is simply never referenced.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsync.sources.tables import missing

MARKER = "_published"
# Tables of a run written at the same time.
WRITERS = 4


class Superseded(RuntimeError):
    """Another load completed the run first, so this one is refused and has changed nothing."""


def _marker_path(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}/{MARKER}"


def published_attempt(spark: SparkSession, root: str, run_id: str) -> str | None:
    """Folder of the completed attempt of ``run_id``, or None when it never completed."""
    try:
        rows = spark.read.json(_marker_path(root, run_id)).select("attempt").collect()
    except AnalysisException as error:
        if not missing(error):
            raise
        return None
    return rows[0]["attempt"] if rows else None


def publish(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    run_id: str,
    partition_by: dict[str, list[str]] | None = None,
) -> str:
    """Write every table of a run, then the marker; returns the published folder."""
    return published_attempt(spark, root, run_id) or _complete(spark, tables, root, run_id, partition_by or {})[1]


def publish_first(spark: SparkSession, tables: dict[str, DataFrame], root: str, run_id: str) -> str:
    """As ``publish``, but refuse (``Superseded``) when another attempt has completed the run."""
    if published_attempt(spark, root, run_id) is None:
        own, completed = _complete(spark, tables, root, run_id, {})
        if own == completed:
            return own
    raise Superseded(f"{run_id} under {root} was published by another load")


def _complete(spark: SparkSession, tables: dict[str, DataFrame], root: str, run_id: str, partition_by: dict[str, list[str]]) -> tuple[str, str]:
    """Write an attempt and try to mark it; its folder and that of the attempt that completed the run."""
    attempt = f"{root.rstrip('/')}/runs/{run_id}/attempt-{uuid.uuid4().hex}"

    @inheritable_thread_target(spark)
    def write(name: str) -> None:
        tables[name].write.mode("errorifexists").partitionBy(*partition_by.get(name, [])).parquet(f"{attempt}/{name}")

    # The tables don't depend on each other, and small ones would leave most of the cluster idle.
    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(write, tables))
    marker = spark.createDataFrame(
        [(run_id, attempt, sorted(tables), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
        "run_id string, attempt string, tables array<string>, published_at timestamp",
    )
    # Written aside and renamed, the marker appears whole or not at all.
    marker.coalesce(1).write.json(f"{attempt}/{MARKER}")
    path = spark._jvm.org.apache.hadoop.fs.Path
    place = path(_marker_path(root, run_id))
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        files.rename(path(f"{attempt}/{MARKER}"), place)
    # Whichever attempt was first stands in the marker.
    return attempt, read_marker(spark, root, run_id)


def read_marker(spark: SparkSession, root: str, run_id: str) -> str:
    """Folder of the completed attempt; fails when the run never completed."""
    attempt = published_attempt(spark, root, run_id)
    if attempt is None:
        raise FileNotFoundError(f"run {run_id} has not been published under {root}")
    return attempt


def read_published(spark: SparkSession, root: str, run_id: str, name: str, schema: str | None = None) -> DataFrame:
    """A table of a completed run; fails when the run never completed.

    A partitioned table that may be empty needs its ``schema``, since it then has no files.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{read_marker(spark, root, run_id)}/{name}")


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Id of the most recently published run under ``root``."""
    try:
        markers = spark.read.json(f"{root.rstrip('/')}/runs/*/{MARKER}")
    except AnalysisException as error:
        if not missing(error):
            raise
        return None
    row = markers.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).select("run_id").first()
    return row["run_id"] if row else None
