"""Replay every upload of all five kinds in arrival order against all tenant tables.

The loads interact only through the well master: wells inserted by a header file
and entityids patched by an update file are visible to production files that
arrive later. So the names of inserted wells are settled first, then updates, then the
new wells' ids (which stay above patched ones), then production.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigsync.operators.ids import high_water_mark
from rigsync.operators.lookup import row_key
from rigsync.plans import configuration as cfg
from rigsync.plans import headers as hdr
from rigsync.plans import production as prod
from rigsync.plans.common import LoadResult, union_all
from rigsync.session import written
from rigsync.sources.tables import Tables

NAME = ("tenant", "wellname")
MARKS = T.StructType([T.StructField("tenant", T.StringType()), T.StructField("max_id", T.LongType())])
# Every tenant table that some load changes.
TABLES = ("wellheader", *prod.DAILY_TABLES, "dbesp", "dbgl", "installrecordgl", "welltest")


def ids_on_arrival(asks: DataFrame, master: DataFrame, patches: DataFrame) -> DataFrame:
    """The entityid each asked name had when its file arrived; null while the name was unknown.

    ``asks`` holds tenant, wellname, received_at and upload_id; ``master`` well rows with
    ``_since``; ``patches`` rows of applied update files. One ordered pass per name carries
    the last id forward, so its cost is the number of files naming a well, not file pairs.
    """
    def event(df: DataFrame, order: str, row_no, value, appears: bool, asked: bool) -> DataFrame:
        return df.select(
            *NAME, F.col(f"{order}.received_at").alias("_at"), F.col(f"{order}.upload_id").alias("_file"),
            row_no.cast("bigint").alias("_row"), value.cast("bigint").alias("_id"),
            F.lit(appears).alias("_appears"), F.lit(asked).alias("_asked"))

    names = master.groupBy(*NAME).agg(F.max("entityid").alias("entityid"), F.max("_since").alias("_since"))
    events = union_all([
        event(names, "_since", F.lit(0), F.col("entityid"), True, False),
        event(patches.where(F.col("entityid").isNotNull()), "_order", F.col("_order.row_no"), F.col("entityid"), False, False),
        event(asks.withColumn("_order", F.struct("received_at", "upload_id")), "_order", F.lit(0), F.lit(None), False, True),
    ])
    # A stored name has no arrival, and nulls sort first.
    before = Window.partitionBy(*NAME).orderBy("_at", "_file", "_row").rowsBetween(Window.unboundedPreceding, 0)
    return events.select(
        *NAME, F.col("_file").alias("upload_id"), "_asked",
        F.when(F.max("_appears").over(before), F.last("_id", ignorenulls=True).over(before)).alias("entityid"),
    ).where("_asked").drop("_asked")


def history_resolver(t: Tables, master: DataFrame, patches: DataFrame):
    """Resolve each production row to the entityid its name had when its file arrived."""

    def resolve(rows: DataFrame) -> DataFrame:
        files = prod.production_uploads(t).select(
            "upload_id", F.col("tenant_code").alias("tenant"), "received_at").dropDuplicates(["upload_id"])
        asks = t.production_rows.where(F.col("wellname").isNotNull()).select("upload_id", "wellname").distinct().join(files, "upload_id")
        keys = ["upload_id", "wellname"]
        ids = ids_on_arrival(asks, master, patches).select(row_key(keys).alias("_key"), "entityid")
        return rows.join(ids, row_key(keys) == F.col("_key"), "left").drop("_key")

    return resolve


def wells_and_production(t: Tables, as_of: dt.datetime, keyed: bool = False) -> LoadResult:
    """The well master and the daily tables after applying their uploads in arrival order.

    ``id_marks`` holds the largest id that each tenant ever gave out, ids of refused wells and
    ids patched away since included. It is read where stored, so later loads go on from it.
    ``keyed`` is as in ``load_production``.
    """
    stored, updates = t.wellheader, None
    marks = high_water_mark(stored, ["tenant"]).unionByName(t.optional("id_marks", MARKS)).groupBy("tenant").agg(F.max("max_id").alias("max_id"))

    def number(candidates: DataFrame) -> DataFrame:
        # Which wells an update reaches depends on names alone, and its ids raise those of later inserts.
        nonlocal updates
        candidates = written(candidates)
        inserted = candidates.where(F.col("reason").isNull()).select("tenant", F.col("_name").alias(hdr.KEY), F.col("file_order").alias("_since"))
        updates = hdr.load_header_update(t, hdr.with_since(stored.select(*NAME)).unionByName(inserted))
        return hdr.number_candidates(candidates, marks, hdr.patched_ids(updates.extra["patches"]))

    inserts = hdr.load_header_insert(t, as_of.date(), number=number)
    candidates, patches = inserts.extra["candidates"], updates.extra["patches"]
    new = hdr.new_well_rows(candidates, stored, as_of.date(), keep=["file_order"])
    master = hdr.with_since(stored).unionByName(hdr.with_since(new, F.col("file_order")).drop("file_order"))
    production = prod.load_production(t, resolver=history_resolver(t, master, patches), keyed=keyed)
    results = [inserts, updates, production]

    def id_marks() -> DataFrame:
        given = candidates.select("tenant", F.col("new_id").alias("max_id")).unionByName(
            hdr.patched_ids(patches).select("tenant", F.col("taken").alias("max_id")))
        return marks.unionByName(given).groupBy("tenant").agg(F.max("max_id").alias("max_id"))

    return LoadResult(
        name="wells_and_production",
        tables={
            "wellheader": lambda: hdr.apply_patches(master.drop("_since"), patches),
            **{name: (lambda n=name: production.tables[n]) for name in production.tables},
            "id_marks": id_marks,
        },
        files=lambda: union_all([r.files.withColumn("load", F.lit(r.name)) for r in results]),
        issues=lambda: union_all([r.issues for r in results]),
        summary=lambda: union_all([r.summary for r in results]),
        rejects=lambda: inserts.rejects,
        extra={"stacked": lambda: production.extra["stacked"]},
        split=production.split,
    )


def replay(t: Tables, as_of: dt.datetime) -> LoadResult:
    """All tenant tables after applying every upload in arrival order."""
    wells = wells_and_production(t, as_of)
    esp, gas_lift = cfg.load_esp(t, as_of), cfg.load_gas_lift(t, as_of)

    def welltest() -> DataFrame:
        windows = esp.extra["windows"].unionByName(gas_lift.extra["windows"])
        return cfg.flag_interval(
            t.welltest, windows.groupBy("tenant", "well").agg(F.min("_start").alias("_start")), as_of
        )

    return LoadResult(
        name="history",
        tables={
            **{name: (lambda n=name: wells.tables[n]) for name in wells.tables},
            "dbesp": lambda: esp.tables["dbesp"],
            "dbgl": lambda: gas_lift.tables["dbgl"],
            "installrecordgl": lambda: gas_lift.tables["installrecordgl"],
            "welltest": welltest,
        },
        files=lambda: union_all([wells.files, *[r.files.withColumn("load", F.lit(r.name)) for r in (esp, gas_lift)]]),
        issues=lambda: union_all([r.issues for r in (wells, esp, gas_lift)]),
        summary=lambda: union_all([r.summary for r in (wells, esp, gas_lift)]),
        rejects=lambda: wells.rejects,
        extra={"stacked": lambda: wells.extra["stacked"]},
        split=wells.split,
    )
