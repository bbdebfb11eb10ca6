"""User rules added to a load's suite, and the per-file verdict of all rules.

A rule turns a load's typed rows into findings (upload_id, tenant, total, labels)
under its own code and severity. Errors reject their file; warnings only report.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsync.operators.labels import bounded_labels
from rigsync.plans.common import ERROR, LoadResult, issues, reportable, union_all


@dataclass(frozen=True)
class Rule:
    """A check with its own code and severity.

    Give either ``offending``, a predicate marking offending rows (findings are
    counted per file with up to 25 labels from ``label``), or ``check``, any
    function from the rows to findings with upload_id, tenant, total and labels.
    """

    code: str
    severity: str
    message: str
    offending: Column | None = None
    label: str = "wellname"
    check: Callable[[DataFrame], DataFrame] | None = None
    stage: str = "rules"

    def findings(self, rows: DataFrame) -> DataFrame:
        if self.check is not None:
            return self.check(rows)
        bad = rows.where(F.coalesce(self.offending, F.lit(False)))
        return bounded_labels(bad, ["upload_id", "tenant"], F.coalesce(F.col(self.label).cast("string"), F.lit("")),
                              [F.col("row_no")])


def rule_issues(rows: DataFrame, rules: Sequence[Rule], load: str, sheet: str) -> DataFrame | None:
    """Issue rows of every rule, or None without rules."""
    frames = [
        issues(r.findings(rows), load, r.stage, r.code, r.severity, r.message, sheet=sheet,
               total="total", labels="labels")
        for r in rules
    ]
    return union_all(frames) if frames else None


def with_rule_issues(found: DataFrame, rule_findings: DataFrame | None, files: DataFrame) -> DataFrame:
    """A load's own issues together with what user rules report."""
    return found if rule_findings is None else found.unionByName(reportable(rule_findings, files))


def blocking_files(rule_findings: DataFrame | None) -> DataFrame | None:
    """Uploads with at least one error finding."""
    if rule_findings is None:
        return None
    return rule_findings.where(F.col("severity") == ERROR).select("upload_id").distinct()


def mark_blocked(files: DataFrame, blocked: DataFrame | None) -> DataFrame:
    """Files with ``blocked``: whether a user rule raised an error for them."""
    if blocked is None:
        return files.withColumn("blocked", F.lit(False))
    return files.join(blocked.withColumn("blocked", F.lit(True)), "upload_id", "left").withColumn(
        "blocked", F.coalesce("blocked", F.lit(False)))


def verdicts(results: Sequence[LoadResult]) -> DataFrame:
    """Per load and file: applied or not, the failing stage, and its error and warning codes."""
    files = union_all([r.files.withColumn("load", F.lit(r.name)) for r in results])
    found = union_all([r.issues for r in results]).groupBy("load", "upload_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("severity") == "error", F.col("rule")))).alias("errors"),
        F.array_sort(F.collect_set(F.when(F.col("severity") == "warning", F.col("rule")))).alias("warnings"),
    )
    empty = F.array().cast("array<string>")
    return files.join(found, ["load", "upload_id"], "left").select(
        "load", "upload_id", "tenant", "applied", "failed_stage",
        F.coalesce("errors", empty).alias("errors"), F.coalesce("warnings", empty).alias("warnings"),
    )
