"""Jobs over well-header uploads: the update and insert loads and each of their steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsync.functions.dates import parse_day
from rigsync.functions.numbers import plain_integer
from rigsync.functions.text import blank_to_null as blank_expr
from rigsync.jobs.published import published_by
from rigsync.operators.ids import high_water_mark
from rigsync.plans import headers as hdr
from rigsync.settings import as_of
from rigsync.sources.tables import Tables


def sync_header_update(spark: SparkSession, folder: str) -> DataFrame:
    """wellheader after patching it from every header-update upload in arrival order."""
    return published_by(spark, "header_update", lambda: hdr.load_header_update(Tables(spark, folder)), "wellheader")["wellheader"]


def sync_header_insert(spark: SparkSession, folder: str) -> DataFrame:
    """wellheader after adding the unseen wells of every header-insert upload in arrival order."""
    return published_by(
        spark, "header_insert", lambda: hdr.load_header_insert(Tables(spark, folder), as_of(spark).date()), "wellheader")["wellheader"]


def _insert_rows(t: Tables, routed_only: bool = False) -> DataFrame:
    ctx = hdr.header_uploads(t, "header_insert")
    if routed_only:
        ctx = ctx.where(F.col("routed"))
    return hdr.keyed_insert_rows(hdr.header_rows(t, ctx))


def _routed_candidates(t: Tables) -> DataFrame:
    fresh = hdr.insert_candidates(t, hdr.header_uploads(t, "header_insert").where(F.col("routed")))
    return hdr.number_candidates(fresh, high_water_mark(t.wellheader, ["tenant"], "id"))


def drop_missing_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Header-insert rows with a usable well name, the name stripped."""
    rows = _insert_rows(Tables(spark, folder))
    return rows.select("upload_id", "row_no", F.col("_name").alias("wellname"))


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Per header-insert file and name: the first row, kept, and how many repeats are dropped."""
    firsts = hdr.first_per_name(_insert_rows(Tables(spark, folder)))
    return firsts.select("upload_id", F.col("_name").alias("wellname"), "row_no", "repeats")


def split_new_existing(spark: SparkSession, folder: str) -> DataFrame:
    """Each routed header-insert file's distinct names, existing in the master or new."""
    t = Tables(spark, folder)
    names = _insert_rows(t, routed_only=True).select("upload_id", "tenant", "_name").distinct()
    stored = t.wellheader.select("tenant", F.col("wellname").alias("_name")).distinct().withColumn("_hit", F.lit(True))
    return names.join(stored, ["tenant", "_name"], "left").select(
        "upload_id", F.col("_name").alias("wellname"),
        F.when(F.col("_hit"), "existing").otherwise("new").alias("status"),
    )


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Creation date and real-time frequency of each new-well row, defaults for blank cells."""
    rows = _insert_rows(Tables(spark, folder))
    day = as_of(spark).date()
    date_cell, freq_cell = hdr.provided("well_creation_date"), hdr.provided("realtime_frequency")
    return rows.select(
        "upload_id", "row_no",
        F.when(date_cell.isNull(), F.lit(day)).otherwise(parse_day("well_creation_date")).alias("well_creation_date"),
        F.when(freq_cell.isNull(), F.lit(hdr.DEFAULTS["realtime_frequency"]))
        .otherwise(plain_integer("realtime_frequency", "int")).cast("int").alias("realtime_frequency"),
    )


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First reason the master would refuse each new-well candidate, or null."""
    t = Tables(spark, folder)
    ctx = hdr.header_uploads(t, "header_insert").where(F.col("routed"))
    firsts = hdr.first_per_name(hdr.keyed_insert_rows(hdr.header_rows(t, ctx)))
    stored = t.wellheader.select("tenant", F.col("wellname").alias("_name")).distinct()
    fresh = firsts.join(stored, ["tenant", "_name"], "left_anti")
    return fresh.select("upload_id", "row_no", F.col("_name").alias("wellname"),
                        hdr.quarantine_reason(t.wellheader).alias("reason"))


def assign_sequential_ids(spark: SparkSession, folder: str) -> DataFrame:
    """New ids per tenant for every candidate, in arrival and sheet order."""
    cands = _routed_candidates(Tables(spark, folder))
    return cands.select("tenant", "upload_id", "row_no", F.col("_name").alias("wellname"), "new_id")


def mirror_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate's new id written to id and entityid, and as text to uwi."""
    cands = _routed_candidates(Tables(spark, folder))
    return cands.select("tenant", "upload_id", "row_no", F.col("new_id").alias("id"),
                        F.col("new_id").cast("string").alias("uwi"), F.col("new_id").alias("entityid"))


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """wellheader plus the candidates the master accepts; stored rows never change."""
    t = Tables(spark, folder)
    return t.wellheader.unionByName(hdr.new_well_rows(_routed_candidates(t), t.wellheader, as_of(spark).date()))


def id_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Each tenant's largest well id."""
    return high_water_mark(Tables(spark, folder).wellheader, ["tenant"], "id")


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Header cells with blanks turned into nulls, everything else exactly as typed."""
    rows = Tables(spark, folder).header_rows
    cols = ("field", "apinum", "depth", "well_creation_date", "realtime_frequency", "status", "lat", "lon")
    return rows.select("upload_id", "row_no", *[blank_expr(c).alias(c) for c in cols])


def _update_patches(t: Tables) -> DataFrame:
    ctx = hdr.header_uploads(t, "header_update").where(F.col("routed"))
    return hdr.patch_frame(hdr.header_rows(t, ctx), t.wellheader)


def patch_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """wellheader after every routed update row's valid filled-in cells, in sheet order."""
    t = Tables(spark, folder)
    return hdr.apply_patches(t.wellheader, _update_patches(t))


def unmatched_patch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Update rows with filled-in cells whose well the master lacks."""
    t = Tables(spark, folder)
    return hdr.unmatched_patches(_update_patches(t), t.wellheader).select("upload_id", "row_no", "wellname")


def _header_ctx(t: Tables) -> DataFrame:
    return hdr.written_upload_context(t).where(F.col("load_kind").isin("header_update", "header_insert"))


def check_ignored_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Header-file columns the master lacks; the load ignores them with a warning."""
    t = Tables(spark, folder)
    return hdr.ignored_columns(_header_ctx(t), t.wellheader).select("upload_id", "column")


def conform_to_target(spark: SparkSession, folder: str) -> DataFrame:
    """Each header-file column matched to the master's column ignoring case, kept or dropped."""
    t = Tables(spark, folder)
    return hdr.conform_columns(_header_ctx(t), t.wellheader)


def check_target_required(spark: SparkSession, folder: str) -> DataFrame:
    """Header-insert files missing mandatory master columns, with the missing names sorted."""
    t = Tables(spark, folder)
    ctx = hdr.header_uploads(t, "header_insert").join(
        t.header_rows.select("upload_id").distinct(), "upload_id", "left_semi"
    )
    missing = F.array_sort(F.array_except(F.array(*[F.lit(c) for c in hdr.INSERT_REQUIRED]), F.col("columns")))
    return ctx.select("upload_id", missing.alias("missing")).where(F.size("missing") > 0)
