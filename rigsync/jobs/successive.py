"""Load wells and production in successive runs, each on the tables that the last one published."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsync.plans import history
from rigsync.plans import production as prod
from rigsync.plans.common import union_all
from rigsync.session import shared_dir, written
from rigsync.settings import as_of
from rigsync.sinks import series
from rigsync.sources.tables import Tables

KINDS = ("production", "header_update", "header_insert")
CARRIED = ("wellheader", *prod.DAILY_TABLES, "id_marks")


def load_uploads(t: Tables, root: str, now: dt.datetime) -> int:
    """Apply the uploads of ``t`` to the latest set under ``root`` (the stored tables before the first); the new set's number."""
    level = t.spark.conf.get("rigsync.audit_level", "INFO")
    return series.load_next(t.spark, root, "wells_and_production", lambda latest: history.wells_and_production(t.with_tables(**latest), now, keyed=bool(latest)), CARRIED, now, level)


def stacked_set(spark: SparkSession, root: str, number: int) -> DataFrame:
    """The well master and daily tables of a set as one frame with a ``table`` column."""
    found = series.read_set(spark, root, number, *CARRIED)
    wells = found["wellheader"].select(F.lit("wellheader").alias("table"), "tenant", "wellname", "id", "entityid")
    daily = prod.stacked_output({name: found[name] for name in prod.DAILY_TABLES})
    return union_all([wells, daily]).select("table", "tenant", "wellname", "id", "entityid", "docdate", *prod.VOLUMES, *prod.PRESSURES)


def successive_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The well master and daily tables after one run per calendar quarter in which uploads arrived.

    Production finds the wells that earlier header files inserted or patched, in whichever run they came.
    """
    t = Tables(spark, folder)
    quarter = F.date_format(F.date_trunc("quarter", "received_at"), "yyyy-MM-dd")
    uploads = t.uploads.where(F.col("load_kind").isin(*KINDS))
    quarters = uploads.select("upload_id", quarter.alias("quarter")).distinct()
    runs = quarters.select("quarter").distinct().orderBy("quarter").collect()
    root, number = f"{shared_dir(spark)}/series/{uuid.uuid4().hex}", 0
    # Sheet rows are sorted into folders once, so that no run reads those of another.
    sheets = {name: written(t.table(name).join(quarters, "upload_id"), ["quarter"]) for name in ("production_rows", "header_rows")}
    for run in runs:
        rows = {name: of_all.where(F.col("quarter") == run["quarter"]).drop("quarter") for name, of_all in sheets.items()}
        number = load_uploads(t.with_tables(uploads=uploads.where(quarter == run["quarter"]), **rows), root, as_of(spark))
    if not runs:
        number = load_uploads(t.with_tables(uploads=uploads), root, as_of(spark))
    return stacked_set(spark, root, number)
