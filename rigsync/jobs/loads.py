"""Jobs spanning the loads: history replay, summaries, verdicts, rules, audit and publishing."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsync.jobs.published import published_by
from rigsync.plans import configuration as cfg
from rigsync.plans import headers as hdr
from rigsync.plans import history
from rigsync.plans import production as prod
from rigsync.plans.common import ERROR, WARNING, LoadResult, union_all
from rigsync.plans.suite import Rule, verdicts
from rigsync.session import shared_dir
from rigsync.settings import RULES_VERSION, as_of
from rigsync.sinks import audit, publish
from rigsync.sinks.load import new_run_id
from rigsync.sources.tables import Tables, content_id


def load_builders(spark: SparkSession, folder: str) -> dict[str, Callable[[], LoadResult]]:
    """The five loads over one folder by name, each applying its own uploads in arrival order."""
    t = Tables(spark, folder)
    now = as_of(spark)
    return {
        "production": lambda: prod.load_production(t),
        "esp": lambda: cfg.load_esp(t, now),
        "gl": lambda: cfg.load_gas_lift(t, now),
        "header_update": lambda: hdr.load_header_update(t),
        "header_insert": lambda: hdr.load_header_insert(t, now.date()),
    }


def all_loads(spark: SparkSession, folder: str) -> list[LoadResult]:
    return [build() for build in load_builders(spark, folder).values()]


def run_id_for(spark: SparkSession, folder: str, name: str) -> str:
    """A run id fixed by the content of the inputs, as_of and the rules, so re-running is a replay."""
    key = f"{name}|{folder}|{content_id(spark, folder)}|{as_of(spark).isoformat()}|{RULES_VERSION}"
    return f"{name}-{hashlib.sha256(key.encode()).hexdigest()[:16]}"


def apply_upload_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every tenant table after replaying all uploads of all kinds in arrival order, published as
    one set and stacked with a ``table`` column; columns that a table lacks are null."""
    found = published_by(spark, "history", lambda: history.replay(Tables(spark, folder), as_of(spark)), *history.TABLES)
    return union_all([df.withColumn("table", F.lit(name)) for name, df in found.items()])


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per load, file and target table: what the load did, or why the file was rejected."""
    return union_all([r.summary for r in all_loads(spark, folder)])


def validate_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Per load and file: whether it applies, the failing stage, and its error and warning rules."""
    return verdicts(all_loads(spark, folder))


# Example user rules for the production sheet: a data row whose three volumes are
# all empty or unreadable carries no production (a warning), negative volumes are
# impossible (a warning), and a day after the run date means a mistyped sheet
# (an error that blocks the file).
def no_volumes_rule() -> Rule:
    return Rule(
        code="no_volumes",
        severity=WARNING,
        message="oil, gas and water all empty or unreadable",
        offending=~F.col("marker") & F.col("oil").isNull() & F.col("gas").isNull() & F.col("water").isNull(),
    )


def negative_volume_rule() -> Rule:
    return Rule(
        code="negative_volume",
        severity=WARNING,
        message="negative oil, gas or water volume",
        offending=(F.col("oil") < 0) | (F.col("gas") < 0) | (F.col("water") < 0),
    )


def future_day_rule(spark: SparkSession) -> Rule:
    return Rule(
        code="future_day",
        severity=ERROR,
        message="production day after the run date",
        offending=F.col("docdate") > F.lit(as_of(spark).date()),
    )


def custom_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Issues raised by user rules added to the production suite."""
    rules = [no_volumes_rule(), negative_volume_rule(), future_day_rule(spark)]
    result = prod.load_production(Tables(spark, folder), rules=rules)
    return result.issues.where(F.col("rule").isin(*[r.code for r in rules]))


def context_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """The production load's history messages with their context serialised to JSON."""
    result = prod.load_production(Tables(spark, folder))
    records = audit.audit_records(result, as_of(spark), run_id_for(spark, folder, "production"))
    return records.select("level", "logger", "message", "context")


def audit_log_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Carry out every load and return what these runs appended to the load history."""
    runs = []
    for name, build in load_builders(spark, folder).items():
        runs.append(new_run_id(name))
        published_by(spark, name, build, run_id=runs[-1])
    return audit.read_history(spark, shared_dir(spark), runs)


def multi_table_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the production load's three tables as one set and read the published set back, stacked."""
    result = prod.load_production(Tables(spark, folder))
    run_id = run_id_for(spark, folder, "production")
    root = f"{shared_dir(spark)}/published"
    if publish.published_attempt(spark, root, run_id) is None:
        publish.publish(spark, result.outputs(), root, run_id)
    return prod.stacked_output({name: publish.read_published(spark, root, run_id, name) for name in prod.DAILY_TABLES})
