"""What every load returns, and the issue table shared by all rules."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigsync.session import written

ERROR = "error"
WARNING = "warning"

# Stages of a load in the order they run. A file is judged by the first stage
# that raises an error; warnings of earlier stages are still reported.
STAGES = (
    "admission",
    "routing",
    "read",
    "template",
    "data",
    "columns",
    "rules",
    "dates",
    "lookup",
    "origin",
    "target",
    "apply",
)
STAGE_RANK = {s: i for i, s in enumerate(STAGES)}

ISSUE_SCHEMA = T.StructType(
    [
        T.StructField("load", T.StringType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("tenant", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("column", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("labels", T.ArrayType(T.StringType())),
        T.StructField("message", T.StringType()),
    ]
)


def stage_rank(stage: Column) -> Column:
    expr = None
    for s, i in STAGE_RANK.items():
        expr = F.when(stage == s, i) if expr is None else expr.when(stage == s, i)
    return expr


def issues(
    df: DataFrame,
    load: str,
    stage: str,
    rule: str | Column,
    severity: str,
    message: str,
    sheet: str | None = None,
    column: Column | str | None = None,
    total: Column | str | None = None,
    labels: Column | str | None = None,
) -> DataFrame:
    """Shape rule findings (one row each, with upload_id and tenant) as issue rows."""

    def c(v, t):
        if v is None:
            return F.lit(None).cast(t)
        return (F.col(v) if isinstance(v, str) else v).cast(t)

    return df.select(
        F.lit(load).alias("load"),
        F.col("upload_id").cast("bigint").alias("upload_id"),
        F.col("tenant").cast("string").alias("tenant") if "tenant" in df.columns else F.lit(None).cast("string").alias("tenant"),
        F.lit(sheet).cast("string").alias("sheet"),
        F.lit(stage).alias("stage"),
        F.lit(rule).alias("rule"),
        F.lit(severity).alias("severity"),
        c(column, "string").alias("column"),
        c(total, "bigint").alias("total"),
        c(labels, "array<string>").alias("labels"),
        F.lit(message).alias("message"),
    )


def stage_errors(files: DataFrame, load: str, sheet: str, found: Mapping[str, tuple[str, str, Column | None]]) -> DataFrame:
    """Errors that follow from a file's failing stage alone, in one pass over the files.

    ``found`` gives per stage the rule, its message and what the issue's column holds.
    """
    detail = F.lit(None)
    for stage, (rule, message, column) in found.items():
        detail = F.when(F.col("failed_stage") == stage, F.struct(
            F.lit(rule).alias("rule"), F.lit(message).alias("message"),
            (F.lit(None) if column is None else column).cast("string").alias("column"))).otherwise(detail)
    return files.withColumn("_found", detail).where(F.col("_found").isNotNull()).select(
        F.lit(load).alias("load"), F.col("upload_id").cast("bigint").alias("upload_id"), "tenant",
        F.lit(sheet).alias("sheet"), F.col("failed_stage").alias("stage"), "_found.rule", F.lit(ERROR).alias("severity"),
        "_found.column", F.lit(None).cast("bigint").alias("total"), F.lit(None).cast("array<string>").alias("labels"),
        "_found.message")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def reportable(all_issues: DataFrame, files: DataFrame) -> DataFrame:
    """Keep errors of each file's first failing stage and warnings raised up to it."""
    judged = all_issues.join(files.select("upload_id", "failed_stage"), "upload_id", "left")
    fail_rank = stage_rank(F.col("failed_stage"))
    own_rank = stage_rank(F.col("stage"))
    keep = F.when(F.col("failed_stage").isNull(), F.col("severity") == WARNING).otherwise(
        ((F.col("severity") == ERROR) & (own_rank == fail_rank))
        | ((F.col("severity") == WARNING) & (own_rank <= fail_rank))
    )
    return judged.where(keep).drop("failed_stage")


class LazyFrames(Mapping):
    """A name-to-DataFrame mapping whose frames are built on first access.

    Building a DataFrame costs driver round trips even before anything runs, so a
    load only builds the outputs a caller actually reads.
    """

    def __init__(self, builders: dict[str, Callable[[], DataFrame] | DataFrame]):
        self._builders = dict(builders)
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            b = self._builders[name]
            self._built[name] = b() if callable(b) else b
        return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


class LoadResult:
    """Outputs of one load over many files; each may be given as a zero-argument builder.

    tables: the new contents of every target the load changes.
    files: one row per upload of the load's kind: upload_id, tenant, applied, failed_stage.
    issues: errors and warnings (ISSUE_SCHEMA).
    summary: per upload and target table, what the load did.
    rejects: rows refused with a reason, when the load quarantines rows.
    extra: further named frames (for example the stacked daily tables).
    split: cuts ``extra["stacked"]``, where there is one, into the tables.
    """

    def __init__(self, name: str, tables, files, issues, summary, rejects=None, extra=None, split=None):
        self.name = name
        self.split = split
        self.tables = LazyFrames(tables)
        self.extra = LazyFrames(extra or {})
        self._parts = LazyFrames({"files": files, "issues": issues, "summary": summary,
                                  **({"rejects": rejects} if rejects is not None else {})})

    def reporting(self, more: Callable[[], DataFrame]) -> LoadResult:
        """The same load with further issues."""
        own = self._parts
        self._parts = LazyFrames({**{name: (lambda n=name: own[n]) for name in own}, "issues": lambda: own["issues"].unionByName(more())})
        return self

    def outputs(self) -> dict[str, DataFrame]:
        """Every frame to publish, by name. Tables that share one stacked result are cut from a single computation."""
        cut = self.split(written(self.extra["stacked"])) if "stacked" in self.extra and self.split else {}
        return {name: self.tables[name] for name in self.tables if name not in cut} | cut | dict(self._parts)

    @property
    def files(self) -> DataFrame:
        return self._parts["files"]

    @property
    def issues(self) -> DataFrame:
        return self._parts["issues"]

    @property
    def summary(self) -> DataFrame:
        return self._parts["summary"]

    @property
    def rejects(self) -> DataFrame | None:
        return self._parts["rejects"] if "rejects" in self._parts else None


def file_status(ctx_rows: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    """Per upload, the first stage whose check fails (``failed_stage``) and ``applied``.

    ``checks`` are (stage, passed) columns evaluated on one row per upload. Loads
    cache the result: it is one row per file, and tables, issues and summaries all
    read it, so the row-level aggregation behind it runs once.
    """
    failed = None
    for stage, passed in checks:
        cond = ~F.coalesce(passed, F.lit(False))
        failed = F.when(cond, F.lit(stage)) if failed is None else failed.when(cond, F.lit(stage))
    return ctx_rows.withColumn("failed_stage", failed).withColumn("applied", F.col("failed_stage").isNull())
