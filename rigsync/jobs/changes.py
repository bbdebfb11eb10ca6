"""Jobs that follow up production loads: what they changed, taking uploads back, gaps and misspelt wells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsync.jobs.loads import run_id_for
from rigsync.jobs.production import sync_production
from rigsync.plans import changes, duplicates
from rigsync.plans import production as prod
from rigsync.session import shared_dir, written
from rigsync.sinks import publish
from rigsync.sources.tables import Tables

WITHDRAWN_FROM = "2023-10-01 00:00:00"
WITHDRAWN_UNTIL = "2024-04-01 00:00:00"


def production_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every destination row that each applied production upload wrote, with its values before and after."""
    t = Tables(spark, folder)
    return changes.change_log(prod.stacked_targets(t), prod.load_production(t).extra["writes"])


def withdraw_production_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Take back the production uploads received in a time span and publish the corrected daily tables.

    ``rigsync.withdraw_from`` and ``rigsync.withdraw_until`` (exclusive), both 'yyyy-MM-dd
    HH:mm:ss' in UTC, name the span. The run id follows from the tables and the span, so
    withdrawing the same uploads again changes nothing.
    """
    since = spark.conf.get("rigsync.withdraw_from", WITHDRAWN_FROM)
    until = spark.conf.get("rigsync.withdraw_until", WITHDRAWN_UNTIL)
    instant = lambda text: F.lit(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc))
    run_id = run_id_for(spark, folder, f"withdraw-{since[:10]}-{until[:10]}")
    root = f"{shared_dir(spark)}/published"
    if publish.published_attempt(spark, root, run_id) is None:
        t = Tables(spark, folder)
        load = prod.load_production(t)
        at = F.col("_order.received_at")
        found = written(changes.withdraw(prod.stacked_targets(t), load.extra["writes"], (at >= instant(since)) & (at < instant(until))))
        corrected = written(changes.without_uploads(load, found))
        publish.publish(spark, {**prod.split_tables(corrected), "withdrawn": found}, root, run_id)
    return publish.read_published(spark, root, run_id, "withdrawn")


def production_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """For every well, the stretches of days without any daily report after all uploads."""
    return changes.report_gaps(sync_production(spark, folder))


def well_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Well names that loads skip as unknown, with the master's wells that they may mean."""
    t = Tables(spark, folder)
    rows = prod.resolved_rows(t, prod.production_uploads(t).where("routed"), distinct_rows=True)
    return changes.name_suggestions(rows.where("wellname is not null and not marker and entityid is null"), t.wellheader)


def merge_duplicate_wells(spark: SparkSession, folder: str) -> DataFrame:
    """Move daily rows from ids that loads no longer reach to the id of their well, and publish the tables.

    The rows that gave way to another row of the same day are published beside them.
    """
    run_id = run_id_for(spark, folder, "duplicate-wells")
    root = f"{shared_dir(spark)}/published"
    if publish.published_attempt(spark, root, run_id) is None:
        t = Tables(spark, folder)
        stored = prod.stacked_output({"sumdailyproduction": t.sumdailyproduction, "docwellheadpressures": t.docwellheadpressures})
        stranded = written(duplicates.stranded_ids(t.wellheader))
        moved = written(duplicates.moved_rows(stored, stranded))
        publish.publish(spark, {"daily": duplicates.reunited(stored, stranded, moved), "gave_way": moved.where("not stays").drop("stays")},
                        root, run_id, partition_by={"daily": ["table"]})
    schema = f"{prod.OUTPUT_SCHEMA}, moved_from bigint"
    return publish.read_published(spark, root, run_id, "daily", schema).select(*duplicates.PLACE, "moved_from", *prod.VOLUMES, *prod.PRESSURES)
