"""Daily production load: sheet rows to allocated volumes, test volumes and pressures.

Per file: admit, route, read, check the template row, drop marker rows, require
the eight columns, parse days, resolve well names to ids; rows then go by origin
to ``sumdailyproduction`` or ``docwelltests`` and, when they carry a pressure, to
``docwellheadpressures``. Per destination the last row per (tenant, entityid, day)
replaces the stored row. All files are merged in one job in arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigsync.functions.dates import parse_day_stripped
from rigsync.functions.numbers import coerce_numeric_stripped, date_serials
from rigsync.functions.text import TEMPLATE_MARKER, is_marker, strip_ws
from rigsync.operators.dedup import keep_last
from rigsync.operators.labels import bounded_labels
from rigsync.operators.lookup import resolve_ids
from rigsync.operators.merge import upsert_by_keys
from rigsync.plans.common import ERROR, WARNING, LoadResult, file_status, issues, reportable, stage_errors, union_all
from rigsync.plans.suite import Rule, blocking_files, mark_blocked, rule_issues, with_rule_issues
from rigsync.session import written
from rigsync.sources.tables import Tables
from rigsync.sources.uploads import written_upload_context, has_header

LOAD = "production"
SHEET = "PRODUCCION"
NUMERIC = ("oil", "water", "gas", "tubingpressure", "casingpressure")
REQUIRED = ("wellname", "docdate", "oil", "water", "gas", "tubingpressure", "casingpressure", "origin")
VOLUMES = ("oil", "gas", "water")
PRESSURES = ("tubingpressure", "casingpressure")
# Origin text (exact) selecting the volume table a row goes to.
ROUTES = {"allocated": "sumdailyproduction", "test": "docwelltests"}
KEYS = ("tenant", "entityid", "docdate")

VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("tenant", T.StringType()),
        T.StructField("entityid", T.LongType()),
        T.StructField("docdate", T.DateType()),
        T.StructField("oil", T.DoubleType()),
        T.StructField("gas", T.DoubleType()),
        T.StructField("water", T.DoubleType()),
    ]
)
OUTPUT_TYPES = {
    "table": "string",
    "tenant": "string",
    "entityid": "bigint",
    "docdate": "date",
    **{c: "double" for c in (*VOLUMES, *PRESSURES)},
}
OUTPUT_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in OUTPUT_TYPES.items())


def typed_rows(rows: DataFrame) -> DataFrame:
    """Sheet rows with marker flag, parsed day and numbers (date cells as serials)."""
    stripped = rows.select(
        "upload_id",
        "row_no",
        "wellname",
        "origin",
        "date_cells",
        *NUMERIC,
        strip_ws("wellname").alias("_key"),
        strip_ws("docdate").alias("_docdate"),
        *[strip_ws(c).alias(f"_{c}") for c in NUMERIC],
        date_serials(NUMERIC, "date_cells").alias("_serials"),
    )
    return stripped.select(
        "upload_id",
        "row_no",
        "wellname",
        F.coalesce(F.upper("_key") == TEMPLATE_MARKER, F.lit(False)).alias("marker"),
        parse_day_stripped("_docdate").alias("docdate"),
        *coerce_numeric_stripped(NUMERIC, [f"_{c}" for c in NUMERIC], "date_cells", "_serials"),
        "origin",
    )


def production_uploads(t: Tables) -> DataFrame:
    """Per-file facts of production uploads."""
    return written_upload_context(t).where(F.col("load_kind") == LOAD)


def static_resolver(t: Tables):
    """Resolve names against the well master as stored."""

    def resolve(rows: DataFrame) -> DataFrame:
        return resolve_ids(rows, t.wellheader, [("tenant", "tenant"), ("wellname", "wellname")], "entityid", "entityid")

    return resolve


def resolved_rows(
    t: Tables, ctx: DataFrame | None = None, distinct_rows: bool = False, resolver=None
) -> DataFrame:
    """Typed rows of production uploads with routed tenant, arrival time and resolved entityid.

    ``distinct_rows`` removes rows delivered twice; merges do not need it because a
    repeated row is identical to its copy, but counts do.
    """
    ctx = ctx if ctx is not None else production_uploads(t)
    rows = t.production_rows
    if distinct_rows:
        rows = rows.dropDuplicates(["upload_id", "row_no"])
    joined = typed_rows(rows).join(
        ctx.select("upload_id", F.col("tenant_code").alias("tenant"), "received_at"), "upload_id", "inner"
    )
    resolved = (resolver or static_resolver(t))(joined)
    return resolved.withColumn("entityid", F.when(~F.col("marker"), F.col("entityid")))


def file_facts(rows: DataFrame) -> DataFrame:
    """One aggregation pass per file: first keyed row and whether rows survive each stage."""
    data = ~F.col("marker")
    dated = data & F.col("docdate").isNotNull()
    return rows.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("wellname", F.when(F.col("wellname").isNotNull(), F.col("row_no"))).alias("first_key"),
        F.bool_or(data).alias("has_data"),
        F.bool_or(dated).alias("has_dated"),
        F.bool_or(dated & F.col("entityid").isNotNull()).alias("has_resolved"),
    )


def missing_required() -> F.Column:
    return F.array_except(F.array(*[F.lit(c) for c in REQUIRED]), F.col("load_keys"))


def production_files(t: Tables, rows: DataFrame, ctx: DataFrame | None = None,
                     blocked: DataFrame | None = None) -> DataFrame:
    """Per production upload: facts and the first failing stage (null when it applies).

    ``blocked`` lists uploads with an error from user rules (stage 'rules').
    """
    ctx = ctx if ctx is not None else production_uploads(t)
    facts = mark_blocked(ctx.join(file_facts(rows), "upload_id", "left"), blocked)
    template_ok = has_header("wellname") & F.coalesce(is_marker("first_key"), F.lit(False))
    return file_status(
        facts,
        [
            ("admission", F.col("admitted")),
            ("routing", F.col("routed")),
            ("read", F.coalesce(F.col("n_rows"), F.lit(0)) > 0),
            ("template", template_ok),
            ("data", F.col("has_data")),
            ("columns", F.size(missing_required()) == 0),
            ("rules", ~F.col("blocked")),
            ("dates", F.col("has_dated")),
            ("lookup", F.col("has_resolved")),
        ],
    )


def routed_entries(good: DataFrame) -> DataFrame:
    """Each usable row as up to two destination entries, stacked with a ``table`` column.

    A row goes to the volume table its origin selects and, when it carries a
    pressure, to ``docwellheadpressures``. Stacking the destinations lets one keyed
    aggregation and one anti-join serve all three tables in a single pass.
    """
    volume_table = F.when(F.col("origin") == "allocated", ROUTES["allocated"]).when(
        F.col("origin") == "test", ROUTES["test"]
    )
    has_pressure = F.col("tubingpressure").isNotNull() | F.col("casingpressure").isNotNull()
    null = F.lit(None).cast("double")
    entries = F.array(
        F.when(
            volume_table.isNotNull(),
            F.struct(volume_table.alias("table"), *[F.col(c).alias(c) for c in VOLUMES],
                     *[null.alias(c) for c in PRESSURES]),
        ),
        F.when(
            has_pressure,
            F.struct(F.lit("docwellheadpressures").alias("table"), *[null.alias(c) for c in VOLUMES],
                     *[F.col(c).alias(c) for c in PRESSURES]),
        ),
    )
    return good.select(
        "tenant", "entityid", "docdate",
        F.struct("received_at", "upload_id", "row_no").alias("_order"),
        F.explode(F.array_compact(entries)).alias("_e"),
    ).select("_e.table", "tenant", "entityid", "docdate", *[f"_e.{c}" for c in (*VOLUMES, *PRESSURES)], "_order")


def upload_writes(good: DataFrame) -> DataFrame:
    """What each upload writes to each destination row: the last of its sheet rows for it. ``_order`` is the arrival order."""
    entries = routed_entries(good).withColumn("upload_id", F.col("_order.upload_id"))
    return keep_last(entries, ["table", *KEYS, "upload_id"], ["_order"])


def stacked_targets(t: Tables) -> DataFrame:
    """The three stored daily tables as one frame with a ``table`` column."""
    return stacked_output(
        {
            "sumdailyproduction": t.sumdailyproduction,
            "docwelltests": t.optional("docwelltests", VOLUME_SCHEMA),
            "docwellheadpressures": t.docwellheadpressures,
        }
    )


def merge_destinations(stored: DataFrame, good: DataFrame) -> DataFrame:
    """Upsert all destinations at once by (table, tenant, id, day), the last row by arrival winning."""
    return upsert_by_keys(stored, routed_entries(good), ("table", *KEYS), ["_order"])


DAILY_TABLES = (*ROUTES.values(), "docwellheadpressures")


def split_tables(stacked: DataFrame) -> dict[str, DataFrame]:
    """Per-table views of the stacked result, in each table's own columns."""
    out = {}
    for name in DAILY_TABLES:
        part = stacked.where(F.col("table") == name)
        if name == "docwellheadpressures":
            out[name] = part.select("tenant", F.col("entityid").alias("productionptid"), "docdate", *PRESSURES)
        else:
            out[name] = part.select("tenant", "entityid", "docdate", *VOLUMES)
    return out


def usable(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col("marker") & F.col("docdate").isNotNull() & F.col("entityid").isNotNull())


def noteworthy(rows: DataFrame) -> DataFrame:
    """The rows that some warning counts, each once: without a readable day, a known well or an allowed origin.

    They are few next to all rows, so only they are moved to tell repeated ones apart.
    """
    loaded = F.col("docdate").isNotNull() & F.col("entityid").isNotNull() & allowed_origin()
    return rows.where(~F.col("marker") & ~loaded).dropDuplicates(["upload_id", "row_no"])


def production_issues(t: Tables, files: DataFrame, counted: DataFrame) -> DataFrame:
    """Errors per failing stage and warnings for bad days, unknown wells and other origins; ``counted`` has the ``noteworthy`` rows."""
    f = files.select("upload_id", F.col("tenant_code").alias("tenant"), "reason", "failed_stage", "load_keys")
    errors = [
        stage_errors(f, LOAD, SHEET, {
            "admission": ("file_admission", "file refused", F.col("reason")),
            "routing": ("tenant_routing", "company is not a configured tenant", None),
            "read": ("check_not_empty", "sheet missing or empty", None),
            "template": ("check_template_row", "first keyed row is not the template marker", F.lit("wellname")),
            "data": ("check_not_empty", "no data rows after removing template rows", None),
            "dates": ("check_not_empty", "no row has a readable day", F.lit("docdate")),
            "lookup": ("check_not_empty", "no well of the file is in the well master", F.lit("wellname")),
        }),
        issues(
            f.where(F.col("failed_stage") == "columns").select("upload_id", "tenant", F.explode(missing_required()).alias("c")),
            LOAD, "columns", "check_required_columns", ERROR, "required column missing", sheet=SHEET, column="c",
        ),
    ]
    data = counted.where(~F.col("marker"))
    bad_dates = bounded_labels(
        data.where(F.col("docdate").isNull()), ["upload_id", "tenant"], F.coalesce("wellname", F.lit("")), [F.col("row_no")]
    )
    unknown = unknown_well_labels(counted)
    other = other_origin_labels(counted)
    warnings = [
        issues(bad_dates, LOAD, "dates", "split_bad_dates", WARNING, "rows with a missing or unreadable day skipped",
               sheet=SHEET, column=F.lit("docdate"), total="total", labels="labels"),
        issues(unknown, LOAD, "lookup", "unmatched_keys", WARNING, "wells not in the well master skipped",
               sheet=SHEET, column=F.lit("wellname"), total="total", labels="labels"),
        issues(other, LOAD, "origin", "check_allowed_values", WARNING,
               "origin is neither allocated nor test: volumes skipped, pressures kept",
               sheet=SHEET, column=F.lit("origin"), total="total", labels="labels"),
    ]
    return reportable(union_all(errors + warnings), files)


def unmatched_names(rows: DataFrame) -> DataFrame:
    """Distinct names per file that have a readable day but no id."""
    return (
        rows.where(~F.col("marker") & F.col("docdate").isNotNull() & F.col("entityid").isNull() & F.col("wellname").isNotNull())
        .select("upload_id", "tenant", "wellname")
        .distinct()
    )


def unknown_well_labels(rows: DataFrame) -> DataFrame:
    """Per file: number of distinct unknown names and the first 25 in code-point order."""
    return bounded_labels(unmatched_names(rows), ["upload_id", "tenant"], F.col("wellname"), [F.col("wellname")])


def allowed_origin() -> F.Column:
    return F.coalesce(F.col("origin").isin(*ROUTES.keys()), F.lit(False))


def other_origin_rows(rows: DataFrame) -> DataFrame:
    return usable(rows).where(~allowed_origin())


def other_origin_labels(rows: DataFrame) -> DataFrame:
    """Per file: rows still loaded whose origin is neither value, with 25 names by row order."""
    return bounded_labels(other_origin_rows(rows), ["upload_id", "tenant"], F.col("wellname"), [F.col("row_no")])


def production_summary(files: DataFrame, good: DataFrame) -> DataFrame:
    """Per file and destination: rows written after in-file deduplication, or why not."""
    counts = (
        routed_entries(good)
        .select(F.col("_order.upload_id").alias("upload_id"), "table", F.struct("entityid", "docdate").alias("_k"))
        .groupBy("upload_id", "table")
        .agg(F.count_distinct("_k").alias("rows"))
    )
    per_table = files.select(
        "upload_id", F.col("tenant_code").alias("tenant"), "applied", "failed_stage",
        F.explode(F.array(*[F.lit(n) for n in (*ROUTES.values(), "docwellheadpressures")])).alias("table"),
    )
    out = per_table.join(counts, ["upload_id", "table"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    return out.select(
        F.lit(LOAD).alias("load"), "upload_id", "tenant", "table",
        F.when(~F.col("applied"), "rejected").when(F.col("rows") == 0, "skipped").otherwise("applied").alias("status"),
        F.col("failed_stage").alias("reason"),
        F.when(F.col("applied"), F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("rows"),
    )


def load_production(t: Tables, rules: Sequence[Rule] = (), resolver=None, keyed: bool = False) -> LoadResult:
    """Apply every production upload, in arrival order, to the three daily tables.

    ``rules`` are user checks over the typed rows (with upload_id, tenant, row_no,
    wellname, docdate, volumes, pressures, origin, entityid); their errors reject
    files at stage 'rules'. ``resolver`` replaces the name-to-id lookup. ``keyed`` says that the
    stored daily tables come from an earlier load, so that each key stands there once: stored
    rows of days that no sheet row has then stay as they are, and ``extra["stacked"]`` lacks them.
    """
    ctx = production_uploads(t)
    # Typed and resolved once; the verdict, merge, issues and summary all read the result.
    rows = written(resolved_rows(t, ctx, resolver=resolver))
    counted = rows.dropDuplicates(["upload_id", "row_no"])
    custom = rule_issues(counted, rules, LOAD, SHEET)
    files = written(production_files(t, rows, ctx, blocking_files(custom)))
    applied = files.where(F.col("applied")).select("upload_id")
    good = usable(rows.join(applied, "upload_id", "left_semi"))
    stored, split = stacked_targets(t), split_tables
    if keyed:
        # Written, the days are known to be few, and Spark sends them to the stored rows instead of moving those.
        days = written(good.select("docdate").distinct())
        untouched = stored.join(days, "docdate", "left_anti").select(*stored.columns)
        stored = stored.join(days, "docdate", "left_semi").select(*stored.columns)
        split = lambda merged: split_tables(merged.unionByName(untouched))
    stacked = merge_destinations(stored, good)

    def found() -> DataFrame:
        return with_rule_issues(production_issues(t, files, written(noteworthy(rows))), custom, files)

    return LoadResult(
        name=LOAD,
        tables={name: (lambda n=name: split(stacked)[n]) for name in (*ROUTES.values(), "docwellheadpressures")},
        extra={"stacked": stacked, "writes": lambda: upload_writes(good), "facts": files},
        split=split,
        files=lambda: files.select("upload_id", F.col("tenant_code").alias("tenant"), "applied", "failed_stage"),
        issues=found,
        summary=lambda: production_summary(files, good),
    )


def stacked_output(tables: dict[str, DataFrame]) -> DataFrame:
    """The three daily tables as one frame with a ``table`` column."""
    frames = []
    for name, df in tables.items():
        if "productionptid" in df.columns:
            df = df.withColumnRenamed("productionptid", "entityid")
        frames.append(df.withColumn("table", F.lit(name)))
    out = union_all(frames)
    return out.select(*[F.col(c).cast(t) for c, t in OUTPUT_TYPES.items()])
