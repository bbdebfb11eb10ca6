"""What each production upload changed in the daily tables, and how to take uploads back.

Every destination row has a chain of versions: the stored row, then what each upload wrote to
it, in arrival order. Whether a file applies never depends on other files, so leaving uploads
out of the chain gives the tables as if they had never arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigsync.functions.text import strip_ws
from rigsync.plans.common import LoadResult
from rigsync.plans.production import KEYS, PRESSURES, VOLUMES

ROW = ("table", *KEYS)
VALUES = (*VOLUMES, *PRESSURES)


def _versions(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Stored rows and writes as versions of their destination row; stored ones have no ``_order`` and so come first."""
    return stored.select(*ROW, *VALUES).unionByName(writes.select(*ROW, *VALUES, "_order"), allowMissingColumns=True)


def change_log(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """One row per upload and destination row that it wrote: whether it was new, and its values before and after.

    ``stored`` has the daily tables before any upload, with a ``table`` column; ``writes`` what
    each upload wrote.
    """
    chain = Window.partitionBy(*ROW).orderBy("_order")
    before = F.lag(F.struct(*VALUES)).over(chain)
    return _versions(stored, writes).withColumn("_before", before).where(F.col("_order").isNotNull()).select(
        *ROW, "_order.upload_id", "_order.row_no", F.when(F.col("_before").isNull(), "inserted").otherwise("replaced").alias("change"),
        *VALUES, *[F.col(f"_before.{c}").alias(f"old_{c}") for c in VALUES])


def withdraw(stored: DataFrame, writes: DataFrame, withdrawn: Column) -> DataFrame:
    """The rows that the withdrawn uploads wrote last, and what stands there without them.

    ``withdrawn`` tells from ``_order`` (received_at, upload_id, row_no) whether an upload is
    taken back. ``change`` is 'restored', with the values of the version that stands again and
    its upload (null for the stored row), or 'removed' where no version is left.
    """
    taken = F.col("_order").isNotNull() & withdrawn
    rank = F.struct(F.col("_order").isNotNull(), "_order")
    last = _versions(stored, writes).groupBy(*ROW).agg(
        F.max_by(taken, rank).alias("_taken"),
        F.max_by(F.struct(F.col("_order.upload_id").alias("upload_id"), *VALUES), F.when(~taken, rank)).alias("_stands"))
    return last.where("_taken").select(*ROW, F.when(F.col("_stands").isNull(), "removed").otherwise("restored").alias("change"), "_stands.*")


def without_uploads(load: LoadResult, changes: DataFrame) -> DataFrame:
    """The daily tables, stacked, with the rows of ``withdraw`` restored or removed."""
    kept = load.extra["stacked"].join(changes.select(F.struct(*ROW).alias("_row")), F.struct(*ROW) == F.col("_row"), "left_anti")
    return kept.unionByName(changes.where("change = 'restored'").select(*kept.columns))


def report_gaps(daily: DataFrame) -> DataFrame:
    """Stretches of days without any report, per well id from its first reported day to the tenant's latest.

    ``daily`` has the daily tables with a ``table`` column. ``open`` stretches reach the
    tenant's latest day: the well has gone silent.
    """
    days = daily.select("tenant", "entityid", "docdate").distinct()
    latest = days.groupBy("tenant").agg(F.max("docdate").alias("latest"))
    following = F.lead("docdate").over(Window.partitionBy("tenant", "entityid").orderBy("docdate"))
    found = days.withColumn("_next", following).join(latest, "tenant")
    return found.select(
        "tenant", "entityid", F.date_add("docdate", 1).alias("first_day"),
        F.coalesce(F.date_sub("_next", 1), F.col("latest")).alias("last_day"), F.col("_next").isNull().alias("open"),
    ).where("first_day <= last_day").select(
        "tenant", "entityid", "first_day", "last_day", (F.datediff("last_day", "first_day") + 1).cast("bigint").alias("days"), "open")


def name_suggestions(skipped: DataFrame, wellheader: DataFrame) -> DataFrame:
    """Master wells whose name differs from a skipped one only in case or outer white space.

    ``skipped`` has tenant and wellname of each sheet row without a well id. Only wells that
    have an id are suggested.
    """
    folded = F.upper(strip_ws("wellname"))
    asked = skipped.groupBy("tenant", "wellname").agg(F.count(F.lit(1)).alias("row_count")).withColumn("_name", folded)
    wells = wellheader.where("entityid is not null").select(
        "tenant", folded.alias("_name"), F.col("wellname").alias("suggestion")).distinct()
    return asked.join(wells, ["tenant", "_name"]).select("tenant", "wellname", "suggestion", "row_count")
