"""Jobs over the upload table: admission, routing, headers and file-level checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsync.functions.text import is_marker, strip_ws
from rigsync.plans import configuration as cfg
from rigsync.plans import production as prod
from rigsync.sources import uploads as up
from rigsync.sources.tables import Tables

# Required main-sheet columns per load kind (header kinds after aliasing).
REQUIRED_BY_KIND = {
    "production": prod.REQUIRED,
    "esp": cfg.PUMP_COEFFICIENTS,
    "gl": (),
    "header_update": ("wellname",),
    "header_insert": ("wellname",),
}


def file_admission(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every received file may be loaded, with its first failing check."""
    return up.file_admission(Tables(spark, folder).uploads)


def tenant_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Tenant code of every upload and whether that tenant has a well master."""
    t = Tables(spark, folder)
    return up.tenant_routing(t.uploads, t.wellheader)


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every header of every main sheet: raw, stripped, as loads compare it, as the preview does."""
    t = Tables(spark, folder)
    kind = F.col("load_kind")
    return t.uploads.select(
        "upload_id", "load_kind", F.posexplode("headers").alias("p", "raw")
    ).select(
        "upload_id", (F.col("p") + 1).cast("int").alias("pos"), "raw",
        strip_ws("raw").alias("stripped"),
        F.when(kind.isin(*up.HEADER_KINDS), F.lower(strip_ws("raw"))).otherwise(strip_ws("raw")).alias("load_key"),
        up.preview_keys(F.array("raw"))[0].alias("preview_key"),
    )


def alias_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every header as the load names it after the per-file legacy renames."""
    t = Tables(spark, folder)
    ctx = up.written_upload_context(t)
    return ctx.select(
        "upload_id", F.posexplode(F.arrays_zip(F.col("load_keys").alias("h"), F.col("columns").alias("c"))).alias("p", "z")
    ).select("upload_id", (F.col("p") + 1).cast("int").alias("pos"), F.col("z.h").alias("header"), F.col("z.c").alias("column"))


def _decoded(t: Tables) -> DataFrame:
    ids = [t.table(n).select("upload_id") for n in ("production_rows", "config_rows", "valve_rows", "header_rows")]
    out = ids[0]
    for df in ids[1:]:
        out = out.unionByName(df)
    return out.distinct()


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Required columns each decoded file's main sheet lacks, one row per column."""
    t = Tables(spark, folder)
    ctx = up.written_upload_context(t).join(_decoded(t), "upload_id", "left_semi")
    required = F.create_map(
        *[x for k, cols in REQUIRED_BY_KIND.items() for x in (F.lit(k), F.array(*[F.lit(c) for c in cols]).cast("array<string>"))]
    )
    headers = F.when(F.col("load_kind").isin(*up.HEADER_KINDS), F.col("columns")).otherwise(F.col("load_keys"))
    return ctx.select(
        "upload_id", F.explode(F.array_except(F.coalesce(F.element_at(required, F.col("load_kind")),
                                                         F.array().cast("array<string>")), headers)).alias("column")
    )


def check_template_row(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each decoded production, ESP or gas-lift file starts with the template marker."""
    t = Tables(spark, folder)
    ctx = up.written_upload_context(t)
    rows = t.production_rows.select("upload_id", "row_no", F.col("wellname").alias("_key")).unionByName(
        t.config_rows.select("upload_id", "row_no", F.col("well").alias("_key"))
    )
    first = rows.groupBy("upload_id").agg(F.min_by("_key", F.when(F.col("_key").isNotNull(), F.col("row_no"))).alias("_first"))
    key = F.when(F.col("load_kind") == "production", "wellname").otherwise("well")
    joined = ctx.where(F.col("load_kind").isin("production", "esp", "gl")).join(first, "upload_id", "inner")
    passed = F.coalesce(F.array_contains("load_keys", key) & is_marker("_first"), F.lit(False))
    return joined.select("upload_id", passed.alias("passed"))


def preview_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run list of the wells each decoded file names, in sheet order."""
    t = Tables(spark, folder)
    ctx = up.written_upload_context(t).select("upload_id", "load_kind", "load_keys")
    rows = (
        t.production_rows.select("upload_id", "row_no", F.col("wellname").alias("_k1"), F.lit(None).cast("string").alias("_k2"))
        .unionByName(t.config_rows.select("upload_id", "row_no", F.col("well").alias("_k1"), F.lit(None).cast("string").alias("_k2")))
        .unionByName(t.header_rows.select("upload_id", "row_no", F.col("wellname").alias("_k1"), F.col("well").alias("_k2")))
        .dropDuplicates(["upload_id", "row_no"])
        .join(ctx, "upload_id", "inner")
    )
    is_header = F.col("load_kind").isin(*up.HEADER_KINDS)
    raw = F.when(is_header & ~F.array_contains("load_keys", "wellname"), F.col("_k2")).otherwise(F.col("_k1"))
    keyed = rows.select("upload_id", "load_kind", "row_no", strip_ws(raw).alias("key"))
    decoded = keyed.select("upload_id").distinct()
    usable = keyed.where(F.col("key").isNotNull() & (F.col("key") != "") & ~is_marker("key"))
    # Production lists each well once at its first position; other kinds keep repeats.
    once = usable.where(F.col("load_kind") == "production").groupBy("upload_id", "key").agg(F.min("row_no").alias("row_no"))
    repeats = usable.where(F.col("load_kind") != "production").select("upload_id", "key", "row_no")
    listed = once.unionByName(repeats).groupBy("upload_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("row_no", "key"))), lambda x: x["key"]).alias("wells")
    )
    out = decoded.join(listed, "upload_id", "left").withColumn("wells", F.coalesce("wells", F.array().cast("array<string>")))
    return out.select("upload_id", "wells", F.size("wells").cast("int").alias("n_wells"))
