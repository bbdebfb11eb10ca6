"""Jobs over production uploads: the full load and each of its steps as a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigsync.functions.dates import parse_day as parse_day_expr
from rigsync.functions.text import is_marker, strip_ws
from rigsync.jobs.published import published_by
from rigsync.operators.dedup import keep_last
from rigsync.operators.merge import upsert_by_keys as upsert_expr
from rigsync.plans import production as prod
from rigsync.sources.tables import Tables


def _rows(spark: SparkSession, folder: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, folder)
    return t, t.production_rows.dropDuplicates(["upload_id", "row_no"])


def _routed_resolved(t: Tables) -> DataFrame:
    ctx = prod.production_uploads(t).where(F.col("routed"))
    return prod.resolved_rows(t, ctx, distinct_rows=True)


def sync_production(spark: SparkSession, folder: str) -> DataFrame:
    """The three daily tables after applying every production upload in arrival order,
    published as one set with issues and summary."""
    return prod.stacked_output(published_by(spark, "production", lambda: prod.load_production(Tables(spark, folder)), *prod.DAILY_TABLES))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Volumes and pressures of every production row read as numbers."""
    _, rows = _rows(spark, folder)
    typed = prod.typed_rows(rows)
    return typed.select("upload_id", "row_no", *prod.NUMERIC)


def parse_day(spark: SparkSession, folder: str) -> DataFrame:
    """The day cell of every production row read with the fixed format list."""
    _, rows = _rows(spark, folder)
    return rows.select("upload_id", "row_no", parse_day_expr("docdate").alias("docdate"))


def normalize_key(spark: SparkSession, folder: str) -> DataFrame:
    """Stripped well name and template-marker flag of every production row."""
    _, rows = _rows(spark, folder)
    return rows.select("upload_id", "row_no", strip_ws("wellname").alias("key"), is_marker("wellname").alias("marker"))


def drop_template_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Production rows without the marker rows, wherever they stand."""
    _, rows = _rows(spark, folder)
    return rows.where(~is_marker("wellname")).select("upload_id", "row_no", "wellname")


def split_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each data row's day and whether it is missing or unreadable (skipped by the load)."""
    _, rows = _rows(spark, folder)
    day = parse_day_expr("docdate")
    return rows.where(~is_marker("wellname")).select("upload_id", "row_no", day.alias("docdate"), day.isNull().alias("bad"))


def route_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Destination volume table of each data row by its exact origin text."""
    _, rows = _rows(spark, folder)
    route = F.when(F.col("origin") == "allocated", "sumdailyproduction").when(F.col("origin") == "test", "docwelltests")
    return rows.where(~is_marker("wellname")).select("upload_id", "row_no", route.alias("route")).where(F.col("route").isNotNull())


def project_pressures(spark: SparkSession, folder: str) -> DataFrame:
    """Wellhead pressures of data rows of any origin; rows with no pressure left out."""
    _, rows = _rows(spark, folder)
    typed = prod.typed_rows(rows).where(~F.col("marker"))
    return typed.where(F.col("tubingpressure").isNotNull() | F.col("casingpressure").isNotNull()).select(
        "upload_id", "row_no", "wellname", "tubingpressure", "casingpressure"
    )


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct exact well names each production file touches."""
    _, rows = _rows(spark, folder)
    return rows.where(F.col("wellname").isNotNull() & ~is_marker("wellname")).select("upload_id", "wellname").distinct()


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, well and day: the row number of the last row, which the load keeps."""
    _, rows = _rows(spark, folder)
    keyed = rows.where(~is_marker("wellname")).select(
        "upload_id", "wellname", parse_day_expr("docdate").alias("docdate"), "row_no"
    ).dropna(subset=["wellname", "docdate"])
    return keep_last(keyed, ["upload_id", "wellname", "docdate"], ["row_no"]).select(
        "upload_id", "wellname", "docdate", "row_no"
    )


def resolve_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Well id of every named data row of routed production files, by exact name."""
    t = Tables(spark, folder)
    rows = _routed_resolved(t)
    return rows.where(F.col("wellname").isNotNull() & ~F.col("marker")).select("upload_id", "row_no", "entityid")


def unmatched_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per routed production file, the distinct dated names with no id (skipped)."""
    t = Tables(spark, folder)
    return prod.unmatched_names(_routed_resolved(t)).select("upload_id", "wellname")


def bounded_label_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per production file with unknown wells: their count and the first 25 sorted names."""
    t = Tables(spark, folder)
    return prod.unknown_well_labels(_routed_resolved(t)).select("upload_id", "total", "labels")


def check_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, loaded rows whose origin is neither allocated nor test, with 25 names."""
    t = Tables(spark, folder)
    return prod.other_origin_labels(_routed_resolved(t)).select("upload_id", "total", "labels")


def table_key_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Well-master rows whose tenant and exact name occur in routed production sheets."""
    t = Tables(spark, folder)
    ctx = prod.production_uploads(t).where(F.col("routed"))
    keys = (
        t.production_rows.where(F.col("wellname").isNotNull())
        .join(ctx.select("upload_id", F.col("tenant_code").alias("tenant")), "upload_id", "inner")
        .select("tenant", "wellname")
        .distinct()
    )
    return t.wellheader.join(keys, ["tenant", "wellname"], "left_semi").select("id", "tenant", "wellname", "entityid")


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Per admitted, routed production file: the stage after which no row remains, or null."""
    t = Tables(spark, folder)
    ctx = prod.production_uploads(t).where(F.col("admitted") & F.col("routed"))
    facts = ctx.select("upload_id").join(prod.file_facts(prod.resolved_rows(t, ctx)), "upload_id", "left")
    stage = (
        F.when(F.coalesce(F.col("n_rows"), F.lit(0)) == 0, "read")
        .when(~F.col("has_data"), "template")
        .when(~F.col("has_dated"), "dates")
        .when(~F.col("has_resolved"), "lookup")
    )
    return facts.select("upload_id", stage.alias("stage"))


def production_row_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every data row of routed production files."""
    t = Tables(spark, folder)
    rows = _routed_resolved(t).where(~F.col("marker"))
    allowed = F.coalesce(F.col("origin").isin(*prod.ROUTES.keys()), F.lit(False))
    last = F.max("row_no").over(Window.partitionBy("upload_id", "entityid", "docdate", "origin"))
    outcome = (
        F.when(F.col("docdate").isNull(), "bad_date")
        .when(F.col("entityid").isNull(), "unknown_well")
        .when(~allowed, "other_origin")
        .when(F.col("row_no") < last, "superseded")
        .otherwise("kept")
    )
    return rows.select("upload_id", "row_no", outcome.alias("outcome"))


def upsert_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """sumdailyproduction after upserting allocated rows of routed files, last row winning."""
    t = Tables(spark, folder)
    rows = prod.resolved_rows(t, prod.production_uploads(t).where(F.col("routed")))
    source = rows.where(F.col("origin") == "allocated").select(
        "tenant", "entityid", "docdate", *prod.VOLUMES, F.struct("received_at", "upload_id", "row_no").alias("_order")
    )
    return upsert_expr(t.sumdailyproduction, source, prod.KEYS, ["_order"])
