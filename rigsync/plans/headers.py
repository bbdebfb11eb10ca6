"""Well-header loads: patch existing wells, or insert unseen wells with sequential ids.

Header sheets match the well master's columns ignoring case. Cells that are blank
(null or white space) mean "not provided". Typed columns accept plain decimals,
plain integers or the fixed day formats; text is stored exactly as typed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigsync.functions.dates import parse_day
from rigsync.functions.numbers import plain_decimal, plain_integer
from rigsync.functions.text import is_blank, is_marker
from rigsync.operators.dedup import keep_first
from rigsync.operators.ids import assign_sequential_ids, high_water_mark
from rigsync.operators.labels import bounded_labels
from rigsync.operators.lookup import row_key
from rigsync.operators.merge import patch_by_key
from rigsync.operators.rows import usable_key
from rigsync.plans.common import ERROR, WARNING, LoadResult, file_status, issues, reportable, stage_errors, union_all
from rigsync.plans.suite import Rule, blocking_files, mark_blocked, rule_issues, with_rule_issues
from rigsync.session import written
from rigsync.sources.tables import Tables
from rigsync.sources.uploads import written_upload_context, has_column

KEY = "wellname"
# Columns the insert load fills itself: ids are generated and mirrored, tenant comes from routing.
GENERATED = ("id", "uwi", "entityid")
# Defaults for blank cells of new wells (besides the run date for well_creation_date).
DEFAULTS = {"realtime_frequency": 60}
# Columns a new well must provide (NOT NULL without default and not generated).
INSERT_REQUIRED = ("wellname", "apinum")
# Quarantine checks in the order they are tried: (reason, column).
QUARANTINE_CHECKS = (
    ("bad_depth", "depth"),
    ("bad_lat", "lat"),
    ("bad_lon", "lon"),
    ("bad_frequency", "realtime_frequency"),
    ("bad_date", "well_creation_date"),
)


def target_columns(wellheader: DataFrame) -> list[str]:
    """Master columns a sheet may supply: every column but the routed tenant."""
    return [c for c in wellheader.columns if c != "tenant"]


def typed_cell(cell: str | Column, data_type: T.DataType) -> Column:
    """A cell read as the column's type, null when it does not have that type."""
    if isinstance(data_type, T.StringType):
        return F.col(cell) if isinstance(cell, str) else cell
    if isinstance(data_type, T.DoubleType):
        return plain_decimal(cell)
    if isinstance(data_type, T.IntegerType):
        return plain_integer(cell, "int")
    if isinstance(data_type, T.LongType):
        return plain_integer(cell, "bigint")
    if isinstance(data_type, T.DateType):
        return parse_day(cell)
    return (F.col(cell) if isinstance(cell, str) else cell).cast(data_type)


def typed_provided(name: str, data_type: T.DataType) -> Column:
    """The provided cell of a master column typed, null when blank, absent or invalid."""
    return F.when(provided(name).isNotNull(), typed_cell(name, data_type))


def invalid_provided(name: str, data_type: T.DataType) -> Column:
    """True when a provided cell does not have its column's type."""
    return provided(name).isNotNull() & typed_cell(name, data_type).isNull()


def header_uploads(t: Tables, kind: str) -> DataFrame:
    return written_upload_context(t).where(F.col("load_kind") == kind)


def key_cell() -> Column:
    """The sheet's key: the wellname column, or well when the file lacks wellname."""
    return F.when(F.array_contains("load_keys", KEY), F.col("wellname")).otherwise(F.col("well"))


def header_rows(t: Tables, ctx: DataFrame) -> DataFrame:
    """Header rows of the given uploads with file facts and the raw key."""
    return t.header_rows.join(
        ctx.select("upload_id", F.col("tenant_code").alias("tenant"), "routed", "admitted", "received_at",
                   "file_order", "load_keys", "columns"),
        "upload_id",
        "inner",
    ).withColumn("_key", key_cell())


def provided(name: str) -> Column:
    """The cell under a master column when the file has that column and the cell is not blank."""
    return F.when(has_column(name) & ~is_blank(F.col(name)), F.col(name))


def ignored_columns(ctx: DataFrame, wellheader: DataFrame) -> DataFrame:
    """Per header file: distinct aliased headers matching no master column (ignoring case)."""
    known = F.array(*[F.lit(c.lower()) for c in target_columns(wellheader)])
    return ctx.select(
        "upload_id", F.col("tenant_code").alias("tenant"),
        F.explode(F.array_distinct(F.array_compact(F.col("columns")))).alias("column"),
    ).where(~F.array_contains(known, F.lower("column")))


def conform_columns(ctx: DataFrame, wellheader: DataFrame) -> DataFrame:
    """Per header file and distinct aliased header: the master column it maps to, if any."""
    mapping = F.create_map(*[x for c in target_columns(wellheader) for x in (F.lit(c.lower()), F.lit(c))])
    cols = ctx.select("upload_id", F.explode(F.array_distinct(F.array_compact(F.col("columns")))).alias("column"))
    target = F.element_at(mapping, F.lower("column"))
    return cols.select("upload_id", "column", target.alias("target_column"), target.isNotNull().alias("kept"))


# ---------------------------------------------------------------- update


def patch_frame(rows: DataFrame, wellheader: DataFrame) -> DataFrame:
    """Data rows as patches: key, order and each patchable column typed (null = no change)."""
    schema = wellheader.schema
    cols = [c for c in target_columns(wellheader) if c != KEY]
    return rows.where(F.col("_key").isNotNull() & ~is_marker("_key")).select(
        "upload_id", "row_no", "tenant", F.col("_key").alias(KEY),
        F.struct("received_at", "upload_id", "row_no").alias("_order"),
        *[typed_provided(c, schema[c].dataType).alias(c) for c in cols],
        *[invalid_provided(c, schema[c].dataType).alias(f"_bad_{c}") for c in cols],
        F.greatest(*[provided(c).isNotNull().cast("int") for c in cols]).cast("boolean").alias("_any"),
    )


def apply_patches(wellheader: DataFrame, patches: DataFrame) -> DataFrame:
    cols = [c for c in target_columns(wellheader) if c != KEY]
    return patch_by_key(wellheader, patches, ["tenant", KEY], cols, F.col("_order"))


def unmatched_patches(patches: DataFrame, wellheader: DataFrame) -> DataFrame:
    """Attempted patch rows (some non-blank master cell) naming no well of the tenant."""
    names = wellheader.select("tenant", KEY).distinct()
    return patches.where(F.col("_any")).join(names, ["tenant", KEY], "left_anti")


def with_since(wellheader: DataFrame, since: Column | None = None) -> DataFrame:
    """Well-master rows with ``_since``: the (received_at, upload_id) of the file that inserted them, null when stored."""
    never = F.lit(None).cast("struct<received_at:timestamp,upload_id:bigint>")
    return wellheader.withColumn("_since", never if since is None else since)


def mark_known(patches: DataFrame, master: DataFrame) -> DataFrame:
    """Patches with ``_known``: whether the tenant's master held the named well when the file arrived."""
    keys = ["tenant", KEY]
    names = master.dropna(subset=keys).groupBy(*keys).agg(F.max("_since").alias("_since")).select(
        row_key(keys).alias("_name"), "_since", F.lit(True).alias("_found"))
    arrived = F.struct(F.col("_order.received_at"), F.col("_order.upload_id"))
    known = F.col("_found") & (F.col("_since").isNull() | (F.col("_since") < arrived))
    return patches.join(names, row_key(keys) == F.col("_name"), "left").withColumn(
        "_known", F.coalesce(known, F.lit(False))).drop("_name", "_since", "_found")


def update_files(ctx: DataFrame, rows: DataFrame, patches: DataFrame, wellheader: DataFrame,
                 blocked: DataFrame | None = None) -> DataFrame:
    cols = [c for c in target_columns(wellheader) if c != KEY]
    facts = rows.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_rows"))
    bad = patches.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.bool_or(F.greatest(*[F.col(f"_bad_{c}").cast("int") for c in cols]).cast("boolean")).alias("has_bad"),
    )
    f = mark_blocked(ctx.join(facts, "upload_id", "left").join(bad, "upload_id", "left"), blocked)
    other = F.arrays_overlap(F.col("columns"), F.array(*[F.lit(c) for c in cols]))
    return file_status(
        f,
        [
            ("admission", F.col("admitted")),
            ("routing", F.col("routed")),
            ("read", F.coalesce(F.col("n_rows"), F.lit(0)) > 0),
            ("columns", has_column(KEY)),
            ("data", F.coalesce(F.col("data_rows"), F.lit(0)) > 0),
            ("target", F.coalesce(other, F.lit(False))),
            ("rules", ~F.coalesce(F.col("has_bad"), F.lit(False)) & ~F.col("blocked")),
        ],
    )


def _front_errors(load: str, f: DataFrame) -> list[DataFrame]:
    return [stage_errors(f, load, "WELLHEADER", {
        "admission": ("file_admission", "file refused", F.col("reason")),
        "routing": ("tenant_routing", "company is not a configured tenant", None),
        "read": ("check_not_empty", "sheet missing or empty", None),
        "columns": ("check_required_columns", "required column missing", F.lit(KEY)),
        "data": ("check_not_empty", "no row names a well", None),
    })]


def load_header_update(t: Tables, master: DataFrame | None = None, rules: Sequence[Rule] = ()) -> LoadResult:
    """Patch existing wells from every header-update upload, in arrival order.

    ``master`` is the well master to patch when wells join it over time (see ``with_since``);
    a file patches only wells that were there before it. ``rules`` are user checks over the
    sheet's rows as text cells; their errors reject files at stage 'rules'.
    """
    ctx = header_uploads(t, "header_update")
    rows = header_rows(t, ctx)
    wellheader = t.wellheader
    master = with_since(wellheader) if master is None else master
    custom = rule_issues(rows, rules, "header_update", "WELLHEADER")
    patches = written(mark_known(patch_frame(rows, wellheader), master))
    files = written(update_files(ctx, rows, patches, wellheader, blocking_files(custom)))
    applied = patches.join(files.where("applied").select("upload_id"), "upload_id", "left_semi")
    known = applied.where("_known")

    def found() -> DataFrame:
        f = files.withColumn("tenant", F.col("tenant_code"))
        unmatched = applied.where(F.col("_any") & ~F.col("_known"))
        errs = _front_errors("header_update", f) + [
            issues(f.where(F.col("failed_stage") == "target"), "header_update", "target", "conform_to_target", ERROR,
                   "no column of the sheet is a well-master column", sheet="WELLHEADER"),
            issues(f.where((F.col("failed_stage") == "rules") & F.col("has_bad")), "header_update", "rules", "check_types", ERROR,
                   "cells that do not have their column's type", sheet="WELLHEADER"),
        ]
        warns = [
            issues(ignored_columns(ctx, wellheader), "header_update", "target", "check_ignored_columns", WARNING,
                   "columns the well master lacks are ignored", sheet="WELLHEADER", column="column"),
            issues(bounded_labels(unmatched, ["upload_id", "tenant"], F.col(KEY), [F.col("row_no")]),
                   "header_update", "apply", "unmatched_patch_rows", WARNING, "wells not found in the well master",
                   sheet="WELLHEADER", column=F.lit(KEY), total="total", labels="labels"),
        ]
        return with_rule_issues(reportable(union_all(errs + warns), files), custom, files)

    def summary() -> DataFrame:
        updated = known.where("_any").groupBy("upload_id").agg(F.count(F.lit(1)).alias("rows"))
        return files.select("upload_id", F.col("tenant_code").alias("tenant"), "applied", "failed_stage").join(
            updated, "upload_id", "left"
        ).select(
            F.lit("header_update").alias("load"), "upload_id", "tenant", F.lit("wellheader").alias("table"),
            F.when(~F.col("applied"), "rejected").otherwise("applied").alias("status"),
            F.col("failed_stage").alias("reason"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )

    return LoadResult(
        name="header_update",
        tables={"wellheader": lambda: apply_patches(master.drop("_since"), known)},
        files=lambda: files.select("upload_id", F.col("tenant_code").alias("tenant"), "applied", "failed_stage"),
        issues=found,
        summary=summary,
        extra={"patches": known, "rows": patches},
    )


# ---------------------------------------------------------------- insert


def keyed_insert_rows(rows: DataFrame) -> DataFrame:
    """Rows with a usable name (non-blank, no marker), the name stripped."""
    return rows.withColumn("_name", usable_key(F.col("_key"))).where(F.col("_name").isNotNull())


def first_per_name(keyed: DataFrame) -> DataFrame:
    """Per file and stripped name, the first row (kept even if it later fails) and its repeats."""
    return keep_first(
        keyed.select("upload_id", "_name", "row_no", *[c for c in keyed.columns if c not in ("upload_id", "_name", "row_no")]),
        ["upload_id", "_name"],
        ["row_no"],
    )


def quarantine_reason(wellheader: DataFrame) -> Column:
    """First reason the master would refuse a new-well row, or null."""
    schema = wellheader.schema
    reason = F.when(provided("apinum").isNull(), F.lit("apinum_missing"))
    for code, c in QUARANTINE_CHECKS:
        if c in schema.fieldNames():
            bad = invalid_provided(c, schema[c].dataType)
            reason = reason.when(bad, F.lit(code))
    return reason


def insert_candidates(t: Tables, ctx: DataFrame) -> DataFrame:
    """New-well candidates of the given uploads with their quarantine reason.

    Per file the first row per stripped name is the candidate, unless the tenant's
    master already has that exact name or an earlier file inserted it.
    """
    wellheader = t.wellheader
    rows = header_rows(t, ctx)
    firsts = first_per_name(keyed_insert_rows(rows))
    stored = wellheader.select("tenant", F.col(KEY).alias("_name")).distinct()
    fresh = firsts.join(stored, ["tenant", "_name"], "left_anti").withColumn("reason", quarantine_reason(wellheader))
    order = F.struct("received_at", "upload_id", "row_no")
    first_ok = fresh.where(F.col("reason").isNull()).groupBy("tenant", "_name").agg(F.min(order).alias("_first_ok"))
    return fresh.join(first_ok, ["tenant", "_name"], "left").where(
        F.col("_first_ok").isNull() | (order <= F.col("_first_ok"))
    ).drop("_first_ok")


def patched_ids(patches: DataFrame) -> DataFrame:
    """Per tenant and update file, the largest id (``taken``) that a patched well had after it."""
    after = patches.where(F.col("id").isNotNull()).groupBy(
        "tenant", KEY, F.col("_order.received_at").alias("received_at"), "upload_id").agg(F.max_by("id", "row_no").alias("id"))
    return after.groupBy("tenant", "received_at", "upload_id").agg(F.max("id").cast("bigint").alias("taken"))


def number_candidates(candidates: DataFrame, base: DataFrame, patched: DataFrame | None = None) -> DataFrame:
    """Candidates with ``new_id``, numbered per tenant in (received_at, upload_id, row_no) order.

    Numbers go on from the tenant's largest id in ``base`` and from ids that earlier update
    files patched in; refused candidates keep their number, leaving a gap.
    """
    return assign_sequential_ids(candidates, ["tenant"], ["received_at", "upload_id"], "row_no", base, raised=patched)


def new_well_rows(candidates: DataFrame, wellheader: DataFrame, run_day: dt.date, keep: Sequence[str] = ()) -> DataFrame:
    """Inserted master rows for candidates without a reason, typed to the master's columns; ``keep`` adds candidate columns."""
    schema = wellheader.schema
    values = {}
    for c in wellheader.columns:
        dtype = schema[c].dataType
        if c == "tenant":
            values[c] = F.col("tenant")
        elif c == KEY:
            values[c] = F.col("_name")
        elif c in GENERATED:
            values[c] = F.col("new_id").cast(dtype)
        else:
            v = typed_provided(c, dtype)
            if c == "well_creation_date":
                v = F.when(provided(c).isNull(), F.lit(run_day)).otherwise(v)
            elif c in DEFAULTS:
                v = F.when(provided(c).isNull(), F.lit(DEFAULTS[c])).otherwise(v)
            values[c] = v.cast(dtype)
    return candidates.where(F.col("reason").isNull()).select(*[values[c].alias(c) for c in wellheader.columns], *keep)


def insert_files(ctx: DataFrame, rows: DataFrame, blocked: DataFrame | None = None) -> DataFrame:
    facts = rows.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(usable_key(F.col("_key"))).alias("data_rows"),
    )
    f = mark_blocked(ctx.join(facts, "upload_id", "left"), blocked)
    return file_status(
        f,
        [
            ("admission", F.col("admitted")),
            ("routing", F.col("routed")),
            ("read", F.coalesce(F.col("n_rows"), F.lit(0)) > 0),
            ("columns", has_column(KEY)),
            ("data", F.coalesce(F.col("data_rows"), F.lit(0)) > 0),
            ("target", has_column("apinum")),
            ("rules", ~F.col("blocked")),
        ],
    )


def load_header_insert(t: Tables, run_day: dt.date, rules: Sequence[Rule] = (),
                       number: Callable[[DataFrame], DataFrame] | None = None) -> LoadResult:
    """Add unseen wells from every header-insert upload, in arrival order.

    ``rules`` work as in ``load_header_update``. ``number`` gives the candidates their ids;
    without it they go on from the tenant's largest stored id.
    """
    ctx = header_uploads(t, "header_insert")
    rows = header_rows(t, ctx)
    custom = rule_issues(rows, rules, "header_insert", "WELLHEADER")
    files = written(insert_files(ctx, rows, blocking_files(custom)))
    applied_ctx = ctx.join(files.where("applied").select("upload_id"), "upload_id", "left_semi")
    wellheader = t.wellheader
    number = number or (lambda fresh: number_candidates(fresh, high_water_mark(wellheader, ["tenant"], "id")))
    candidates = written(number(insert_candidates(t, applied_ctx)))

    def firsts() -> DataFrame:
        keyed = keyed_insert_rows(rows.join(applied_ctx.select("upload_id"), "upload_id", "left_semi"))
        return first_per_name(keyed)

    def existing() -> DataFrame:
        return firsts().join(candidates.select("upload_id", "_name"), ["upload_id", "_name"], "left_anti")

    def found() -> DataFrame:
        f = files.withColumn("tenant", F.col("tenant_code"))
        missing = F.array_sort(F.array_except(F.array(*[F.lit(c) for c in INSERT_REQUIRED]), F.col("columns")))
        errs = _front_errors("header_insert", f) + [
            issues(f.where(F.col("failed_stage") == "target").withColumn("m", F.array_join(missing, ",")),
                   "header_insert", "target", "check_target_required", ERROR,
                   "mandatory well-master columns missing", sheet="WELLHEADER", column="m"),
        ]
        repeated = firsts().where(F.col("repeats") > 0)
        quarantined = candidates.where(F.col("reason").isNotNull())
        warns = [
            issues(bounded_labels(repeated, ["upload_id", "tenant"], F.col("_name"), [F.col("_name")]),
                   "header_insert", "data", "dedup_keep_first", WARNING,
                   "repeated names: the first row of each is used",
                   sheet="WELLHEADER", column=F.lit(KEY), total="total", labels="labels"),
            issues(bounded_labels(existing(), ["upload_id", "tenant"], F.col("_name"), [F.col("_name")]),
                   "header_insert", "apply", "split_new_existing", WARNING, "wells already in the master were skipped",
                   sheet="WELLHEADER", column=F.lit(KEY), total="total", labels="labels"),
            issues(ignored_columns(ctx, wellheader), "header_insert", "target", "check_ignored_columns", WARNING,
                   "columns the well master lacks are ignored", sheet="WELLHEADER", column="column"),
            issues(bounded_labels(quarantined, ["upload_id", "tenant", "reason"], F.col("_name"), [F.col("row_no")]),
                   "header_insert", "apply", "quarantine_rows", WARNING, "rows the well master refuses",
                   sheet="WELLHEADER", column="reason", total="total", labels="labels"),
        ]
        return with_rule_issues(reportable(union_all(errs + warns), files), custom, files)

    def summary() -> DataFrame:
        counts = candidates.groupBy("upload_id").agg(
            F.count(F.when(F.col("reason").isNull(), 1)).alias("inserted"),
            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("failed"),
        ).join(existing().groupBy("upload_id").agg(F.count(F.lit(1)).alias("existing")), "upload_id", "full")
        return files.select("upload_id", F.col("tenant_code").alias("tenant"), "applied", "failed_stage").join(
            counts, "upload_id", "left"
        ).select(
            F.lit("header_insert").alias("load"), "upload_id", "tenant", F.lit("wellheader").alias("table"),
            F.when(~F.col("applied"), "rejected").otherwise("applied").alias("status"),
            F.col("failed_stage").alias("reason"),
            F.coalesce("inserted", F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
            F.coalesce("existing", F.lit(0)).cast("bigint").alias("existing"),
            F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        )

    return LoadResult(
        name="header_insert",
        tables={"wellheader": lambda: wellheader.unionByName(new_well_rows(candidates, wellheader, run_day))},
        files=lambda: files.select("upload_id", F.col("tenant_code").alias("tenant"), "applied", "failed_stage"),
        issues=found,
        summary=summary,
        rejects=lambda: candidates.where(F.col("reason").isNotNull()).select(
            "upload_id", "row_no", "tenant", F.col("_name").alias(KEY), "reason", "new_id"
        ),
        extra={"candidates": candidates, "rows": rows},
    )
