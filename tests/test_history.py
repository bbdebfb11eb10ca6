"""Loads that meet in the well master, user rules and counts of flagged tests, over small made-up uploads."""

import datetime as dt

from pyspark.sql import functions as F
from test_loads import HEAD, base, frame, prow, upload, wells

from rigsync.plans import configuration as cfg
from rigsync.plans import headers as hdr
from rigsync.plans import history
from rigsync.plans.common import ERROR, WARNING
from rigsync.plans.suite import Rule


def test_inserted_wells_and_patched_ids_reach_later_production_files(spark, data_dir):
    t = base(spark, data_dir)
    production = lambda i, day: upload(i, "Acme", "production", day, HEAD, ["PRODUCCION"])
    uploads = frame(spark, t.uploads, [
        production(1, 1),
        upload(2, "Acme", "header_update", 2, ["wellname", "entityid"], ["WELLHEADER"]),   # NEW is not there yet
        upload(3, "Acme", "header_insert", 3, ["wellname", "apinum"], ["WELLHEADER"]),
        production(4, 4),
        upload(5, "Acme", "header_update", 5, ["wellname", "entityid"], ["WELLHEADER"]),
        production(6, 6),
    ])
    headers = frame(spark, t.header_rows, [
        {"upload_id": 2, "row_no": 1, "wellname": "W1", "entityid": "111"},
        {"upload_id": 2, "row_no": 2, "wellname": "NEW", "entityid": "900"},
        {"upload_id": 3, "row_no": 1, "wellname": "NEW", "apinum": "P1"},
        {"upload_id": 5, "row_no": 1, "wellname": "NEW", "entityid": "901"},
    ])
    rows = [r for u in (1, 4, 6) for r in (
        prow(u, 1, "COPIAFORMATO", None, None), prow(u, 2, "W1", f"2024-02-0{u}", str(u)), prow(u, 3, "NEW", f"2024-02-0{u}", str(u)))]
    none = lambda table: table.limit(0)
    tt = t.with_tables(
        uploads=uploads, header_rows=headers, production_rows=frame(spark, t.production_rows, rows), wellheader=wells(spark, t),
        sumdailyproduction=none(t.sumdailyproduction), docwellheadpressures=none(t.docwellheadpressures))
    result = history.replay(tt, dt.datetime(2025, 1, 15))
    daily = {(r["docdate"].day, r["entityid"]) for r in result.tables["sumdailyproduction"].collect()}
    assert daily == {(1, 11), (4, 111), (4, 8), (6, 111), (6, 901)}
    master = {r["wellname"]: (r["id"], r["entityid"]) for r in result.tables["wellheader"].collect()}
    assert master == {"W1": (1, 111), "W2": (2, 22), "W3 ": (7, 77), "NEW": (8, 901)}
    assert {(r["upload_id"], r["load"]) for r in result.files.where("applied").collect()} == {
        (1, "production"), (2, "header_update"), (3, "header_insert"), (4, "production"), (5, "header_update"), (6, "production")}
    warned = {(r["upload_id"], r["rule"]): r["labels"] for r in result.issues.where("severity = 'warning'").collect()}
    assert warned == {(1, "unmatched_keys"): ["NEW"], (2, "unmatched_patch_rows"): ["NEW"]}


def test_user_rules_report_or_reject_in_configuration_and_header_loads(spark, data_dir):
    t = base(spark, data_dir)
    uploads = frame(spark, t.uploads, [
        upload(1, "Acme", "gl", 1, ["well", "notes"], ["GAS LIFT"]), upload(2, "Acme", "gl", 2, ["well", "notes"], ["GAS LIFT"]),
        upload(3, "Acme", "header_update", 3, ["wellname", "field"], ["WELLHEADER"])])
    row = lambda u, n, well, notes=None: {"upload_id": u, "row_no": n, "sheet": "GAS LIFT", "well": well, "notes": notes, "date_cells": []}
    tt = t.with_tables(
        uploads=uploads, wellheader=wells(spark, t),
        config_rows=frame(spark, t.config_rows, [row(1, 1, "COPIAFORMATO"), row(1, 2, "W1", "draft"), row(2, 1, "COPIAFORMATO"), row(2, 2, "W2", "ok")]),
        header_rows=frame(spark, t.header_rows, [{"upload_id": 3, "row_no": 1, "wellname": "W1", "field": "TEST"}]))
    draft = Rule("draft_notes", ERROR, "drafts are not loaded", offending=F.col("notes") == "draft", label="well")
    loaded = cfg.load_gas_lift(tt, dt.datetime(2025, 1, 15), rules=[draft])
    assert {r["upload_id"]: r["failed_stage"] for r in loaded.files.collect()} == {1: "rules", 2: None}
    assert [(r["upload_id"], r["labels"]) for r in loaded.issues.where("rule = 'draft_notes'").collect()] == [(1, ["W1"])]
    field = Rule("test_field", WARNING, "a field named TEST", offending=F.col("field") == "TEST")
    patched = hdr.load_header_update(tt, rules=[field])
    assert [(r["upload_id"], r["rule"], r["severity"]) for r in patched.issues.collect()] == [(3, "test_field", "warning")]
    assert patched.tables["wellheader"].where("field = 'TEST'").count() == 1


def test_flagged_tests_are_counted_per_file(spark, data_dir):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    tests = frame(spark, base(spark, data_dir).welltest, [
        {"test_id": i, "tenant": "ACME", "well": well, "time_stamp": time} for i, (well, time) in enumerate([
            ("W1", at(1, 5)), ("W1", at(1, 6)), ("W1", at(1, 7)), ("W1", at(3, 0)), ("W1", at(9, 0)), ("W2", at(3, 0)), ("W2", None)])])
    windows = spark.createDataFrame([(1, "ACME", "W1", at(1, 6)), (1, "ACME", "W2", at(2, 0)), (2, "ACME", "W1", at(3, 0)), (3, "ACME", "W9", at(1, 0))],
                                    "upload_id long, tenant string, well string, _start timestamp")
    counts = {r["upload_id"]: r["flagged"] for r in cfg.tests_flagged(tests, windows, at(8, 0)).collect()}
    assert counts == {1: 3, 2: 0, 3: 0}
