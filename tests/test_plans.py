"""Plan checks: built-in expressions only, no Cartesian products, pruned scans."""

import os
import re

from rigsync.jobs.production import upsert_by_keys
from rigsync.plans.configuration import load_esp
from rigsync.plans.headers import load_header_insert
from rigsync.plans.production import load_production, resolved_rows, typed_rows
from rigsync.settings import as_of
from rigsync.sources.tables import Tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_loads_stay_in_the_jvm_without_cartesian_products(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    t, now = Tables(spark, folder), as_of(spark)
    plans = {
        "production": load_production(t).extra["stacked"],
        "typed rows": resolved_rows(t),
        "upsert": upsert_by_keys(spark, folder),
        "esp": load_esp(t, now).tables["dbesp"],
        "header_insert": load_header_insert(t, now.date()).tables["wellheader"],
    }
    for name, df in plans.items():
        text = plan_text(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text, (name, bad)


def test_production_scan_reads_only_needed_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan_text(resolved_rows(Tables(spark, folder)))
    scans = [line for line in text.splitlines() if "production_rows.parquet" in line]
    assert scans and all("comments" not in line for line in scans)


def test_typing_code_is_short_enough_to_be_compiled(spark, data_dir, capsys):
    typed_rows(Tables(spark, f"{data_dir}/sf0.001").production_rows).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
