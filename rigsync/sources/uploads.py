"""Per-upload facts: admission, tenant routing, cleaned headers and arrival order.

One row per received file. Everything a load decides per file, before looking at
its rows, is computed here once and joined to rows by ``upload_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsync.functions.text import drop_ws_and_underscores, strip_ws, tenant_code
from rigsync.session import written

# Largest accepted upload, in bytes (50 MiB).
MAX_UPLOAD_BYTES = 52428800
# Leading bytes of a zip container, which every .xlsx workbook is.
ZIP_SIGNATURE = bytearray(b"PK\x03\x04")

HEADER_KINDS = ("header_update", "header_insert")
CONFIG_KINDS = ("esp", "gl")


def admission_reason() -> Column:
    """First failing admission check of an upload row, or null when it is admitted."""
    name = F.col("file_name")
    signature_ok = F.coalesce(F.substring(F.col("signature"), 1, 4) == F.lit(ZIP_SIGNATURE), F.lit(False))
    return (
        F.when(F.col("size_bytes") > MAX_UPLOAD_BYTES, "too_large")
        .when(name.isNull() | (strip_ws(name) == ""), "no_file")
        .when(~F.lower(name).endswith(".xlsx"), "not_xlsx")
        .when(~signature_ok, "bad_signature")
    )


def file_admission(uploads: DataFrame) -> DataFrame:
    """upload_id, admitted, reason: may the file be loaded at all."""
    return uploads.select(
        "upload_id",
        admission_reason().isNull().alias("admitted"),
        admission_reason().alias("reason"),
    )


def configured_tenants(wellheader: DataFrame) -> DataFrame:
    """Tenant codes that have a well master, one row each."""
    return wellheader.select(F.col("tenant").alias("tenant_code")).where(F.col("tenant_code").isNotNull()).distinct()


def tenant_routing(uploads: DataFrame, wellheader: DataFrame) -> DataFrame:
    """upload_id, tenant_code, routed: the tenant each upload writes to, if configured."""
    tenants = configured_tenants(wellheader).withColumn("routed", F.lit(True))
    coded = uploads.select("upload_id", tenant_code("tenant").alias("tenant_code"))
    return coded.join(tenants, "tenant_code", "left").select(
        "upload_id", "tenant_code", F.coalesce(F.col("routed"), F.lit(False)).alias("routed")
    )


def stripped_headers(headers: Column) -> Column:
    return F.transform(headers, lambda h: strip_ws(h))


def load_keys(headers: Column, kind: Column) -> Column:
    """Headers as a load compares them: stripped, and lower-cased for header loads."""
    stripped = stripped_headers(headers)
    return F.when(kind.isin(*HEADER_KINDS), F.transform(stripped, lambda h: F.lower(h))).otherwise(stripped)


def preview_keys(headers: Column) -> Column:
    return F.transform(headers, lambda h: drop_ws_and_underscores(F.lower(strip_ws(h))))


def aliased_columns(keys: Column, kind: Column) -> Column:
    """Rename legacy headers once per file: well to wellname, INSTALL DATE to running.

    A rename happens only when the file lacks the new name, so when both exist the
    legacy column stays as it is.
    """
    def rename(old: str, new: str) -> Column:
        return F.when(
            F.array_contains(keys, new), keys
        ).otherwise(F.transform(keys, lambda h: F.when(h == old, F.lit(new)).otherwise(h)))

    return (
        F.when(kind.isin(*HEADER_KINDS), rename("well", "wellname"))
        .when(kind.isin(*CONFIG_KINDS), rename("INSTALL DATE", "running"))
        .otherwise(keys)
    )


def upload_context(uploads: DataFrame, wellheader: DataFrame) -> DataFrame:
    """All per-file facts a load needs, one row per upload.

    Adds: admitted, reason, tenant_code, routed, load_keys (cleaned headers),
    columns (after aliasing), file_order (received_at, upload_id) for arrival order.
    """
    routing = tenant_routing(uploads, wellheader)
    kind = F.col("load_kind")
    return (
        uploads.join(routing, "upload_id", "left")
        .withColumn("reason", admission_reason())
        .withColumn("admitted", F.col("reason").isNull())
        .withColumn("load_keys", load_keys(F.col("headers"), kind))
        .withColumn("columns", aliased_columns(F.col("load_keys"), kind))
        .withColumn("file_order", F.struct("received_at", "upload_id"))
    )


def written_upload_context(t) -> DataFrame:
    """Upload facts for a ``Tables``, computed and written once.

    One row per received file: small next to the sheet rows, and read by every
    stage of every load, so writing it keeps plans short and avoids rescans.
    """
    return t.memo("upload_context", lambda: written(upload_context(t.uploads, t.wellheader)))


def has_header(name: str) -> Column:
    """True when the file's cleaned header list holds ``name`` exactly."""
    return F.coalesce(F.array_contains(F.col("load_keys"), name), F.lit(False))


def has_column(name: str) -> Column:
    """True when the file's aliased column list holds ``name`` exactly."""
    return F.coalesce(F.array_contains(F.col("columns"), name), F.lit(False))
