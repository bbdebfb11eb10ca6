"""Lift-configuration loads: ESP pumps into ``dbesp``; gas lift into ``dbgl`` and valves.

Per file: admit, route, read, check the template row, drop marker rows, run the
sheet's rule suite. Applied files replace, per tenant and well, the stored rows of
every well they name and flag that well's tests taken after installation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigsync.functions.dates import parse_utc
from rigsync.functions.numbers import coerce_numeric, comma_decimal_only, round_to_int
from rigsync.functions.text import is_marker, strip_ws
from rigsync.operators.lookup import row_key
from rigsync.operators.labels import bounded_labels
from rigsync.operators.merge import replace_by_key
from rigsync.plans.common import ERROR, WARNING, LoadResult, file_status, issues, reportable, stage_errors, union_all
from rigsync.plans.suite import Rule, blocking_files, mark_blocked, rule_issues, with_rule_issues
from rigsync.session import written
from rigsync.sources.tables import Tables
from rigsync.sources.uploads import written_upload_context, has_header

# Pump polynomial coefficients every ESP sheet must fill.
PUMP_COEFFICIENTS = ("x5", "x4", "x3", "x2", "x1", "x0", "x51", "x41", "x31", "x21", "x11", "x01")
# Coefficients of the second pump, required on rows that declare one in ``pump2``.
SECOND_PUMP_COEFFICIENTS = (
    "x52x", "x42x", "x32x", "x22x", "x12x", "x02x", "x53x", "x43x", "x33x", "x23x", "x13x", "x03x",
)
# Values every ESP row is stored with: gas separation efficiency and wear factor.
ESP_CONSTANTS = {"gassepef": 90, "wearfactor1": 1}
SHEETS = {"esp": "ESP", "gl": "GAS LIFT"}
VALVE_SHEET = "VALVULAS"
# What the rules of the ESP suite report.
ESP_MESSAGES = {
    "check_timestamp": "time_stamp column absent or empty",
    "check_required_columns": "required column missing",
    "check_non_null": "required values empty or unreadable",
    "check_conditional_required": "second-pump coefficients missing on rows declaring a second pump",
}

DBESP_TEXT = ("pump_model", "pump2")
DBGL_NUMBERS = ("inj_gas_rate", "inj_pressure")
VALVE_NUMBERS = ("depth_md", "port_size", "ptro")


def config_uploads(t: Tables, kind: str) -> DataFrame:
    return written_upload_context(t).where(F.col("load_kind") == kind)


def config_rows(t: Tables, ctx: DataFrame, kind: str) -> DataFrame:
    """Rows of the kind's main sheet joined with their file's facts."""
    return t.config_rows.where(F.col("sheet") == SHEETS[kind]).join(
        ctx.select(
            "upload_id", F.col("tenant").alias("tenant_typed"), F.col("tenant_code").alias("tenant"),
            "routed", "admitted", "received_at", "file_order", "load_keys",
        ),
        "upload_id",
        "inner",
    ).withColumn("marker", is_marker("well"))


def _cell(name: str) -> Column:
    """A sheet column's cell, null when the file's stripped headers lack it exactly."""
    return F.when(has_header(name), F.col(name))


def running_cell() -> Column:
    """Installation start: the running column, else INSTALL DATE when the file lacks running."""
    return F.when(has_header("running"), F.col("running")).when(has_header("INSTALL DATE"), F.col("install_date"))


def _number(name: str) -> Column:
    """A numeric sheet column read by coerce_numeric, null when the file lacks the header."""
    return F.when(has_header(name), coerce_numeric(name, date_cells="date_cells"))


def running_instant() -> Column:
    """Installation start as a UTC instant (running, else INSTALL DATE)."""
    return F.when(has_header("running"), parse_utc("running")).when(
        has_header("INSTALL DATE"), parse_utc("install_date")
    )


def time_stamp_instant() -> Column:
    return F.when(has_header("time_stamp"), parse_utc("time_stamp"))


def esp_values(rows: DataFrame) -> DataFrame:
    """ESP rows typed to dbesp's columns, with the fixed constants stamped."""
    return rows.select(
        "tenant",
        "well",
        time_stamp_instant().alias("time_stamp"),
        running_instant().alias("running"),
        *[_cell(c).alias(c) for c in DBESP_TEXT],
        *[_number(c).alias(c) for c in (*PUMP_COEFFICIENTS, *SECOND_PUMP_COEFFICIENTS)],
        *[F.lit(v).cast("int").alias(k) for k, v in ESP_CONSTANTS.items()],
        F.col("file_order").alias("_batch"),
    )


def gl_values(rows: DataFrame) -> DataFrame:
    """GAS LIFT rows typed to dbgl's columns."""
    return rows.select(
        "tenant",
        "well",
        time_stamp_instant().alias("time_stamp"),
        running_instant().alias("running"),
        *[_number(c).alias(c) for c in DBGL_NUMBERS],
        round_to_int(_number("valve_count")).alias("valve_count"),
        _cell("notes").alias("notes"),
        F.col("file_order").alias("_batch"),
    )


def valve_rows(t: Tables, ctx: DataFrame) -> DataFrame:
    """VALVULAS rows of gas-lift files whose workbook has that sheet, with file facts."""
    return (
        t.valve_rows.join(
            ctx.where(F.array_contains("sheets", VALVE_SHEET)).select(
                "upload_id", F.col("tenant").alias("tenant_typed"), F.col("tenant_code").alias("tenant"),
                "routed", "file_order",
            ),
            "upload_id",
            "inner",
        )
        .withColumn("marker", is_marker("wellname"))
    )


def valve_values(rows: DataFrame) -> DataFrame:
    """Valve data rows typed to installrecordgl, company set to the tenant as typed."""
    return rows.select(
        "tenant",
        "wellname",
        round_to_int(comma_decimal_only("valve_no")).alias("valve_no"),
        *[comma_decimal_only(c).alias(c) for c in VALVE_NUMBERS],
        "valve_type",
        F.col("tenant_typed").alias("company"),
        F.col("file_order").alias("_batch"),
    )


def template_facts(key: str, prefix: str = "") -> list[Column]:
    """Aggregates per file: first non-null key by row order, row count and data-row count."""
    return [
        F.count(F.lit(1)).alias(f"{prefix}n_rows"),
        F.min_by(key, F.when(F.col(key).isNotNull(), F.col("row_no"))).alias(f"{prefix}first_key"),
        F.count(F.when(~F.col("marker"), 1)).alias(f"{prefix}data_rows"),
    ]


def valve_sheet_status(ctx: DataFrame, valves: DataFrame) -> DataFrame:
    """Per gas-lift file: the valve sheet's status, its severity and data-row count."""
    facts = ctx.join(valves.groupBy("upload_id").agg(*template_facts("wellname", "v_")), "upload_id", "left")
    status = (
        F.when(~F.coalesce(F.array_contains("sheets", VALVE_SHEET), F.lit(False)), "missing")
        .when(F.coalesce(F.col("v_n_rows"), F.lit(0)) == 0, "empty")
        .when(~F.coalesce(is_marker("v_first_key"), F.lit(False)), "bad_template")
        .when(F.col("v_data_rows") == 0, "empty")
        .otherwise("ok")
    )
    return facts.withColumn("valve_status", status).withColumn(
        "valve_severity", F.when(status == "missing", WARNING).when(status == "bad_template", ERROR)
    ).withColumn("valve_data_rows", F.coalesce(F.col("v_data_rows"), F.lit(0)).cast("bigint"))


def esp_rule_findings(rows: DataFrame, ctx: DataFrame) -> DataFrame:
    """All ESP suite findings, one row per (upload, rule, column), before stage gating.

    rule is one of check_timestamp, check_required_columns, check_non_null,
    check_conditional_required; ``reason`` refines check_timestamp (absent or null).
    """
    data = rows.where(~F.col("marker"))
    keys = ctx.select("upload_id", F.col("tenant_code").alias("tenant"), "load_keys")
    has_rows = rows.select("upload_id").distinct()
    decoded = keys.join(has_rows, "upload_id", "left_semi")

    ts_absent = decoded.where(~has_header("time_stamp")).select(
        "upload_id", "tenant", F.lit("check_timestamp").alias("rule"), F.lit("time_stamp").alias("column"),
        F.lit("absent").alias("reason"), F.lit(None).cast("bigint").alias("total"),
        F.lit(None).cast("array<string>").alias("labels"),
    )
    ts_null = (
        data.where(has_header("time_stamp") & F.col("time_stamp").isNull())
        .groupBy("upload_id", "tenant").agg(F.count(F.lit(1)).alias("total"))
        .select("upload_id", "tenant", F.lit("check_timestamp").alias("rule"), F.lit("time_stamp").alias("column"),
                F.lit("null").alias("reason"), "total", F.lit(None).cast("array<string>").alias("labels"))
    )
    required = F.array(*[F.lit(c) for c in PUMP_COEFFICIENTS])
    missing = decoded.select(
        "upload_id", "tenant", F.explode(F.array_except(required, F.col("load_keys"))).alias("column")
    ).select("upload_id", "tenant", F.lit("check_required_columns").alias("rule"), "column",
             F.lit(None).cast("string").alias("reason"), F.lit(None).cast("bigint").alias("total"),
             F.lit(None).cast("array<string>").alias("labels"))

    def null_cells(columns, only_flagged: bool) -> DataFrame:
        src = data.where(F.col("pump2").isNotNull()) if only_flagged else data
        nulls = F.array_compact(
            F.array(*[F.when(has_header(c) & _number(c).isNull(), F.lit(c)) for c in columns])
        )
        return src.select("upload_id", "tenant", "row_no", "well", F.explode(nulls).alias("column"))

    unread = bounded_labels(
        null_cells(PUMP_COEFFICIENTS, False), ["upload_id", "tenant", "column"],
        F.coalesce(F.col("well"), F.lit("")), [F.col("row_no")],
    ).select("upload_id", "tenant", F.lit("check_non_null").alias("rule"), "column",
             F.lit(None).cast("string").alias("reason"), "total", "labels")

    flagged = data.where(F.col("pump2").isNotNull()).select("upload_id").distinct()
    pump2_files = keys.join(flagged, "upload_id", "left_semi")
    second = F.array(*[F.lit(c) for c in SECOND_PUMP_COEFFICIENTS])
    second_absent = pump2_files.select(
        "upload_id", "tenant", F.explode(F.array_except(second, F.col("load_keys"))).alias("column")
    ).select("upload_id", "tenant", F.lit("check_conditional_required").alias("rule"), "column",
             F.lit(None).cast("string").alias("reason"), F.lit(None).cast("bigint").alias("total"),
             F.lit(None).cast("array<string>").alias("labels"))
    second_null = bounded_labels(
        null_cells(SECOND_PUMP_COEFFICIENTS, True), ["upload_id", "tenant", "column"],
        F.coalesce(F.col("well"), F.lit("")), [F.col("row_no")],
    ).select("upload_id", "tenant", F.lit("check_conditional_required").alias("rule"), "column",
             F.lit(None).cast("string").alias("reason"), "total", "labels")
    return union_all([ts_absent, ts_null, missing, unread, second_absent, second_null])


def duplicate_keys(rows: DataFrame) -> DataFrame:
    """Per file and stripped, non-null data key seen twice: the row number of its second occurrence."""
    keyed = rows.where(~F.col("marker") & F.col("well").isNotNull()).select(
        "upload_id", "tenant", strip_ws("well").alias("key"), "row_no"
    )
    w = Window.partitionBy("upload_id", "key").orderBy("row_no")
    return keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 2).select(
        "upload_id", "tenant", "key", F.col("row_no").alias("second_row")
    )


def interval_windows(rows: DataFrame, *per: str) -> DataFrame:
    """Per tenant and well (and ``per``), the earliest usable installation start among the given rows.

    Every window ends at the same ``as_of``, so their union is one interval opening
    at the earliest start: an equi-join with no fan-out replaces the range join.
    """
    return (
        rows.where(~F.col("marker") & F.col("well").isNotNull())
        .select(*per, "tenant", "well", running_instant().alias("running"))
        .where(F.col("running").isNotNull())
        .groupBy(*per, "tenant", "well")
        .agg(F.min("running").alias("_start"))
    )


def flag_interval(welltest: DataFrame, windows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Set process to 'x' on tests with start < time_stamp <= as_of for their tenant and well."""
    keys = ["tenant", "well"]
    starts = windows.dropna(subset=keys).select(row_key(keys).alias("_key"), "_start")
    joined = welltest.join(starts, row_key(keys) == F.col("_key"), "left")
    inside = (F.col("time_stamp") > F.col("_start")) & (F.col("time_stamp") <= F.lit(as_of).cast("timestamp"))
    return joined.withColumn(
        "process", F.when(F.coalesce(inside, F.lit(False)), F.lit("x")).otherwise(F.col("process"))
    ).select(*welltest.columns)


def esp_rule_facts() -> list[Column]:
    """Aggregates per ESP file holding everything its rule suite needs."""
    data = ~F.col("marker")
    flagged = data & F.col("pump2").isNotNull()
    aggs = [
        F.count(F.when(data & has_header("time_stamp") & F.col("time_stamp").isNull(), 1)).alias("ts_nulls"),
        F.bool_or(flagged).alias("has_pump2"),
    ]
    aggs += [F.count(F.when(data & has_header(c) & _number(c).isNull(), 1)).alias(f"_n_{c}") for c in PUMP_COEFFICIENTS]
    aggs += [
        F.count(F.when(flagged & has_header(c) & _number(c).isNull(), 1)).alias(f"_n_{c}")
        for c in SECOND_PUMP_COEFFICIENTS
    ]
    return aggs


def esp_rules_pass() -> Column:
    """True when the ESP suite raises no error, from ``esp_rule_facts`` and the file's headers."""
    required = F.array(*[F.lit(c) for c in PUMP_COEFFICIENTS])
    second = F.array(*[F.lit(c) for c in SECOND_PUMP_COEFFICIENTS])
    ok = has_header("time_stamp") & (F.col("ts_nulls") == 0)
    ok = ok & (F.size(F.array_except(required, F.col("load_keys"))) == 0)
    for c in PUMP_COEFFICIENTS:
        ok = ok & (F.col(f"_n_{c}") == 0)
    second_ok = F.size(F.array_except(second, F.col("load_keys"))) == 0
    for c in SECOND_PUMP_COEFFICIENTS:
        second_ok = second_ok & (F.col(f"_n_{c}") == 0)
    return ok & (~F.col("has_pump2") | second_ok)


def _template_ok(prefix: str = "") -> Column:
    return F.coalesce(is_marker(F.col(f"{prefix}first_key")), F.lit(False))


def config_files(ctx: DataFrame, rows: DataFrame, kind: str, valves: DataFrame | None,
                 blocked: DataFrame | None = None) -> DataFrame:
    """Per file of the kind: facts and the first failing stage (null when it applies)."""
    per_file = rows.groupBy("upload_id").agg(*template_facts("well"), *(esp_rule_facts() if kind == "esp" else []))
    facts = mark_blocked(ctx.join(per_file, "upload_id", "left"), blocked)
    checks = [
        ("admission", F.col("admitted")),
        ("routing", F.col("routed")),
        ("read", F.coalesce(F.col("n_rows"), F.lit(0)) > 0),
        ("template", has_header("well") & _template_ok()),
        ("data", F.col("data_rows") > 0),
        ("rules", ~F.col("blocked")),
    ]
    if kind == "esp":
        checks.append(("rules", esp_rules_pass()))
    if valves is not None:
        facts = valve_sheet_status(facts, valves)
        checks.append(("rules", F.col("valve_status") != "bad_template"))
    return file_status(facts, checks)


def _config_issues(load: str, kind: str, files: DataFrame, findings: DataFrame | None,
                   dups: DataFrame) -> DataFrame:
    sheet = SHEETS[kind]
    f = files.select("upload_id", F.col("tenant_code").alias("tenant"), "reason", "failed_stage", *(
        ["valve_status", "valve_data_rows"] if "valve_status" in files.columns else []))
    frames = [
        stage_errors(f, load, sheet, {
            "admission": ("file_admission", "file refused", F.col("reason")),
            "routing": ("tenant_routing", "company is not a configured tenant", None),
            "read": ("check_not_empty", "sheet missing or empty", None),
            "template": ("check_template_row", "first keyed row is not the template marker", F.lit("well")),
            "data": ("check_not_empty", "no data rows after removing template rows", None),
        }),
        issues(bounded_labels(dups, ["upload_id", "tenant"], F.col("key"), [F.col("second_row")]),
               load, "rules", "check_duplicate_keys", WARNING,
               "wells repeated in the sheet; every row is kept", sheet=sheet, column=F.lit("well"),
               total="total", labels="labels"),
    ]
    if findings is not None:
        message = F.create_map(*[F.lit(x) for pair in ESP_MESSAGES.items() for x in pair])
        frames.append(issues(findings, load, "rules", F.col("rule"), ERROR, "", sheet=sheet, column="column", total="total",
                             labels="labels").withColumn("message", F.element_at(message, F.col("rule"))))
    if "valve_status" in f.columns:
        frames.append(issues(f.where(F.col("valve_status") == "missing"), load, "rules", "optional_sheet_scan",
                             WARNING, "valve sheet missing; valves unchanged", sheet=VALVE_SHEET))
        frames.append(issues(f.where(F.col("valve_status") == "bad_template"), load, "rules", "check_template_row",
                             ERROR, "valve sheet's first keyed row is not the template marker", sheet=VALVE_SHEET,
                             column=F.lit("wellname")))
    return reportable(union_all(frames), files)


def tests_flagged(welltest: DataFrame, windows: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per upload, how many stored tests its wells' windows (start, as_of] hold.

    ``windows`` has one row per upload_id, tenant and well with its ``_start``. Tests of
    later days are counted from sums per day, and only those of the starting day are
    compared one by one, so a well with very many tests and files never forms all pairs.
    """
    keys = ["tenant", "well", "_day"]
    starts = windows.withColumn("_day", F.to_date("_start"))
    tests = welltest.where(F.col("time_stamp") <= F.lit(as_of).cast("timestamp")).select(
        "tenant", "well", "time_stamp", F.to_date("time_stamp").alias("_day"))
    daily = tests.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).unionByName(
        starts.select(*keys, F.lit(0).cast("bigint").alias("_n")).distinct()).groupBy(*keys).agg(F.sum("_n").alias("_n"))
    after = Window.partitionBy("tenant", "well").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = starts.join(daily.withColumn("_later", F.sum("_n").over(after)), keys).select("upload_id", F.col("_later").alias("_n"))
    same_day = starts.join(tests, keys).where(F.col("time_stamp") > F.col("_start")).select(
        "upload_id", F.lit(1).cast("bigint").alias("_n"))
    return later.unionByName(same_day).groupBy("upload_id").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("flagged"))


def _summary(load: str, files: DataFrame, sources: dict[str, DataFrame], flagged_rows: DataFrame,
             welltest: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per file and table: rows appended (replacing the named wells); for well tests the
    usable sheet rows and how many stored tests they flag."""
    per = []
    for table, df in sources.items():
        counts = df.groupBy(F.col("_batch.upload_id").alias("upload_id")).agg(F.count(F.lit(1)).alias("rows"))
        per.append(files.select("upload_id", F.col("tenant_code").alias("tenant"), "applied", "failed_stage")
                   .withColumn("table", F.lit(table)).join(counts, "upload_id", "left"))
    windows = flagged_rows.groupBy("upload_id").agg(F.count(F.lit(1)).alias("rows"))
    per.append(files.select("upload_id", F.col("tenant_code").alias("tenant"), "applied", "failed_stage")
               .withColumn("table", F.lit("welltest")).join(windows, "upload_id", "left")
               .join(tests_flagged(welltest, interval_windows(flagged_rows, "upload_id"), as_of), "upload_id", "left")
               .withColumn("flagged", F.coalesce("flagged", F.lit(0))))
    out = union_all(per).withColumn("rows", F.coalesce("rows", F.lit(0)))
    return out.select(
        F.lit(load).alias("load"), "upload_id", "tenant", "table",
        F.when(~F.col("applied"), "rejected").when(F.col("rows") == 0, "skipped").otherwise("applied").alias("status"),
        F.col("failed_stage").alias("reason"),
        F.when(F.col("applied"), F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        "flagged",
    )


def load_esp(t: Tables, as_of: dt.datetime, rules: Sequence[Rule] = ()) -> LoadResult:
    """Apply every ESP upload, in arrival order, to dbesp and flag later well tests.

    ``rules`` are user checks over the sheet's rows as text cells, with upload_id,
    tenant, row_no and ``marker``; their errors reject files at stage 'rules'.
    """
    ctx = config_uploads(t, "esp")
    rows = config_rows(t, ctx, "esp")
    custom = rule_issues(rows, rules, "esp", SHEETS["esp"])
    files = written(config_files(ctx, rows, "esp", None, blocking_files(custom)))
    applied_rows = rows.join(files.where("applied").select("upload_id"), "upload_id", "left_semi")
    data = applied_rows.where(~F.col("marker"))
    source = esp_values(data)
    windows_rows = data.where(F.col("well").isNotNull()).where(running_instant().isNotNull())
    return LoadResult(
        name="esp",
        tables={
            "dbesp": lambda: replace_by_key(t.dbesp, source, "well", "_batch", ["tenant"]).select(*t.dbesp.columns),
            "welltest": lambda: flag_interval(t.welltest, interval_windows(data), as_of),
        },
        files=lambda: files.select("upload_id", F.col("tenant_code").alias("tenant"), "applied", "failed_stage"),
        issues=lambda: with_rule_issues(
            _config_issues("esp", "esp", files, esp_rule_findings(rows, ctx), duplicate_keys(rows)), custom, files),
        summary=lambda: _summary("esp", files, {"dbesp": source}, windows_rows, t.welltest, as_of),
        extra={"windows": lambda: interval_windows(data), "facts": files},
    )


def load_gas_lift(t: Tables, as_of: dt.datetime, rules: Sequence[Rule] = ()) -> LoadResult:
    """Apply every gas-lift upload to dbgl, its valve sheet to installrecordgl, and flag tests.

    ``rules`` work as in the ESP load, over the rows of the main sheet.
    """
    ctx = config_uploads(t, "gl")
    rows = config_rows(t, ctx, "gl")
    valves = valve_rows(t, ctx)
    custom = rule_issues(rows, rules, "gl", SHEETS["gl"])
    files = written(config_files(ctx, rows, "gl", valves, blocking_files(custom)))
    applied = files.where("applied")
    data = rows.join(applied.select("upload_id"), "upload_id", "left_semi").where(~F.col("marker"))
    source = gl_values(data)
    usable_valves = applied.where(F.col("valve_status") == "ok").select("upload_id")
    valve_source = valve_values(
        valves.join(usable_valves, "upload_id", "left_semi").where(~F.col("marker"))
    )
    windows_rows = data.where(F.col("well").isNotNull()).where(running_instant().isNotNull())
    return LoadResult(
        name="gl",
        tables={
            "dbgl": lambda: replace_by_key(t.dbgl, source, "well", "_batch", ["tenant"]).select(*t.dbgl.columns),
            "installrecordgl": lambda: replace_by_key(
                t.installrecordgl, valve_source, "wellname", "_batch", ["tenant"]
            ).select(*t.installrecordgl.columns),
            "welltest": lambda: flag_interval(t.welltest, interval_windows(data), as_of),
        },
        files=lambda: files.select("upload_id", F.col("tenant_code").alias("tenant"), "applied", "failed_stage"),
        issues=lambda: with_rule_issues(_config_issues("gl", "gl", files, None, duplicate_keys(rows)), custom, files),
        summary=lambda: _summary("gl", files, {"dbgl": source, "installrecordgl": valve_source}, windows_rows,
                                 t.welltest, as_of),
        extra={"windows": lambda: interval_windows(data), "facts": files},
    )


GL_OUTPUT_TYPES = {
    "table": "string", "tenant": "string", "well": "string", "time_stamp": "timestamp", "running": "timestamp",
    "inj_gas_rate": "double", "inj_pressure": "double", "valve_count": "int", "notes": "string",
    "valve_no": "int", "depth_md": "double", "port_size": "double", "ptro": "double",
    "valve_type": "string", "company": "string",
}


def gas_lift_output(tables: dict[str, DataFrame]) -> DataFrame:
    """dbgl and installrecordgl stacked with a ``table`` column; ``well`` holds valve wellnames."""
    dbgl = tables["dbgl"].withColumn("table", F.lit("dbgl"))
    valves = tables["installrecordgl"].withColumnRenamed("wellname", "well").withColumn("table", F.lit("installrecordgl"))
    out = dbgl.unionByName(valves, allowMissingColumns=True)
    return out.select(*[F.col(c).cast(t).alias(c) for c, t in GL_OUTPUT_TYPES.items()])
