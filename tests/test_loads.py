"""Loads over small made-up uploads: one bad file is rejected while its neighbours load."""

import datetime as dt
import os

from pyspark.sql import functions as F

from rigsync.plans import configuration as cfg
from rigsync.plans import headers as hdr
from rigsync.plans import production as prod
from rigsync.sources.tables import Tables

PK = bytearray(b"PK\x03\x04")
HEAD = ["wellname", "docdate", "oil", "water", "gas", "tubingpressure", "casingpressure", "origin"]


def base(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.001"))


def frame(spark, like, rows):
    """A frame with the schema of a stored table; rows give values by column name."""
    schema = like.schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def upload(i, tenant, kind, day, headers, sheets, name="f.xlsx", sig=PK, size=100):
    return {"upload_id": i, "tenant": tenant, "load_kind": kind, "file_name": name, "path": f"/landing/{i}",
            "size_bytes": size, "signature": sig, "received_at": dt.datetime(2024, 1, day),
            "sheets": sheets, "headers": headers, "valve_headers": None}


def wells(spark, t):
    # Made-up well master for the tests.
    return frame(spark, t.wellheader, [
        {"id": 1, "tenant": "ACME", "wellname": "W1", "uwi": "1", "entityid": 11, "apinum": "A1",
         "well_creation_date": dt.date(2020, 1, 1), "realtime_frequency": 60},
        {"id": 2, "tenant": "ACME", "wellname": "W2", "uwi": "2", "entityid": 22, "apinum": "A2",
         "well_creation_date": dt.date(2020, 1, 1), "realtime_frequency": 60},
        {"id": 7, "tenant": "ACME", "wellname": "W3 ", "uwi": "7", "entityid": 77, "apinum": "A7",
         "well_creation_date": dt.date(2020, 1, 1), "realtime_frequency": 60},
    ])


def prow(u, n, well, day, oil, origin="allocated", tp=None, cp=None):
    return {"upload_id": u, "row_no": n, "wellname": well, "docdate": day, "oil": oil, "water": "1", "gas": "2",
            "tubingpressure": tp, "casingpressure": cp, "origin": origin, "date_cells": []}


def test_production_history_in_arrival_order(spark, data_dir):
    t = base(spark, data_dir)
    uploads = frame(spark, t.uploads, [
        upload(1, "Acme", "production", 1, HEAD, ["PRODUCCION"]),
        upload(2, "Acme", "production", 2, HEAD, ["PRODUCCION"]),      # template broken: rejected
        upload(3, "Acme", "production", 3, HEAD, ["PRODUCCION"]),
        upload(4, "Nobody", "production", 4, HEAD, ["PRODUCCION"]),    # unknown tenant
        upload(5, "Acme", "production", 5, HEAD, ["PRODUCCION"], name="f.csv"),
    ])
    rows = frame(spark, t.production_rows, [
        prow(1, 1, "COPIAFORMATO", None, None),
        prow(1, 2, "W1", "2024-01-01", "1,5", tp="10"),
        prow(1, 3, "W1", "2024-01-01", "2,5"),            # later row of the same day wins within the file
        prow(1, 4, "W2", "01/02/2024", "3", origin="test"),
        prow(1, 5, "W9", "2024-01-01", "4"),              # unknown well: skipped
        prow(1, 6, "W2", "fecha", "5"),                   # bad day: skipped
        prow(1, 7, "W2", "2024-01-03", "6", origin="Allocated", tp="7", cp="8"),  # pressure only
        prow(2, 1, "W1", "2024-01-01", "999"),
        prow(3, 1, " copiaformato ", None, None),
        prow(3, 2, "W1", "2024-01-01", "9"),
        prow(3, 2, "W1", "2024-01-01", "9"),              # delivered twice
        prow(3, 3, "W3 ", "2024-01-05", "1e1"),
        prow(4, 1, "COPIAFORMATO", None, None),
        prow(4, 2, "W1", "2024-01-01", "888"),
        prow(5, 1, "COPIAFORMATO", None, None),
        prow(5, 2, "W1", "2024-01-01", "777"),
    ])
    sdp = frame(spark, t.sumdailyproduction, [
        {"tenant": "ACME", "entityid": 11, "docdate": dt.date(2024, 1, 1), "oil": 0.0},
        {"tenant": "ACME", "entityid": 11, "docdate": dt.date(2023, 12, 31), "oil": 5.0},
    ])
    press = frame(spark, t.docwellheadpressures, [
        {"tenant": "ACME", "productionptid": 11, "docdate": dt.date(2024, 1, 1), "tubingpressure": 1.0,
         "casingpressure": 2.0},
    ])
    tt = t.with_tables(uploads=uploads, production_rows=rows, wellheader=wells(spark, t), sumdailyproduction=sdp,
                       docwellheadpressures=press)
    result = prod.load_production(tt)
    got = sorted(tuple(r) for r in result.extra["stacked"].select("table", "entityid", "docdate", "oil",
                                                                    "tubingpressure", "casingpressure").collect())
    d = dt.date
    assert got == [
        ("docwellheadpressures", 11, d(2024, 1, 1), None, 10.0, None),
        ("docwellheadpressures", 22, d(2024, 1, 3), None, 7.0, 8.0),
        ("docwelltests", 22, d(2024, 1, 2), 3.0, None, None),
        ("sumdailyproduction", 11, d(2023, 12, 31), 5.0, None, None),
        ("sumdailyproduction", 11, d(2024, 1, 1), 9.0, None, None),
        ("sumdailyproduction", 77, d(2024, 1, 5), 10.0, None, None),
    ]
    files = {r["upload_id"]: r["failed_stage"] for r in result.files.collect()}
    assert files == {1: None, 2: "template", 3: None, 4: "routing", 5: "admission"}
    warnings = {(r["upload_id"], r["rule"]): (r["total"], r["labels"]) for r in result.issues.collect()
                if r["severity"] == "warning"}
    assert warnings[(1, "unmatched_keys")] == (1, ["W9"])
    assert warnings[(1, "split_bad_dates")] == (1, ["W2"])
    assert warnings[(1, "check_allowed_values")] == (1, ["W2"])
    # Applying the same uploads to the result changes nothing.
    again = prod.load_production(tt.with_tables(
        sumdailyproduction=result.tables["sumdailyproduction"],
        docwelltests=result.tables["docwelltests"],
        docwellheadpressures=result.tables["docwellheadpressures"],
    ))
    assert sorted(map(tuple, again.extra["stacked"].collect())) == sorted(map(tuple, result.extra["stacked"].collect()))


def test_header_insert_ids_quarantine_and_defaults(spark, data_dir):
    t = base(spark, data_dir)
    heads = ["wellname", "apinum", "depth", "realtime_frequency"]
    uploads = frame(spark, t.uploads, [
        upload(1, "Acme", "header_insert", 1, heads, ["WELLHEADER"]),
        upload(2, "Acme", "header_insert", 2, heads, ["WELLHEADER"]),
    ])
    rows = frame(spark, t.header_rows, [
        {"upload_id": 1, "row_no": 1, "wellname": " N1 ", "apinum": "P1", "depth": "100.5"},
        {"upload_id": 1, "row_no": 2, "wellname": "N2", "apinum": "P2", "depth": "1,5"},     # bad depth
        {"upload_id": 1, "row_no": 3, "wellname": "N3", "apinum": "  ", "depth": None},      # no apinum
        {"upload_id": 1, "row_no": 4, "wellname": "N4", "apinum": "P4", "realtime_frequency": "30"},
        {"upload_id": 1, "row_no": 5, "wellname": "N1", "apinum": "P1b"},                    # repeat: dropped
        {"upload_id": 1, "row_no": 6, "wellname": "W1", "apinum": "P9"},                     # exists
        {"upload_id": 1, "row_no": 7, "wellname": "W3", "apinum": "P10"},                    # stored name is 'W3 '
        {"upload_id": 2, "row_no": 1, "wellname": "N2", "apinum": "P2", "depth": "2.5"},     # retried: now valid
        {"upload_id": 2, "row_no": 2, "wellname": "N1", "apinum": "again"},                  # inserted earlier
    ])
    tt = t.with_tables(uploads=uploads, header_rows=rows, wellheader=wells(spark, t))
    result = hdr.load_header_insert(tt, dt.date(2025, 1, 15))
    new = {r["wellname"]: r for r in result.tables["wellheader"].where("id > 7").collect()}
    assert {k: (v["id"], v["entityid"], v["uwi"]) for k, v in new.items()} == {
        "N1": (8, 8, "8"), "N4": (11, 11, "11"), "W3": (12, 12, "12"), "N2": (13, 13, "13")}
    assert new["N1"]["depth"] == 100.5 and new["N1"]["realtime_frequency"] == 60
    assert new["N4"]["realtime_frequency"] == 30 and new["N4"]["well_creation_date"] == dt.date(2025, 1, 15)
    rejects = {r["wellname"]: (r["reason"], r["new_id"]) for r in result.rejects.collect()}
    assert rejects == {"N2": ("bad_depth", 9), "N3": ("apinum_missing", 10)}


def test_esp_replace_and_flag(spark, data_dir):
    t = base(spark, data_dir)
    coeffs = list(cfg.PUMP_COEFFICIENTS)
    heads = ["well", "time_stamp", "running", *coeffs]
    uploads = frame(spark, t.uploads, [upload(1, "Acme", "esp", 1, heads, ["ESP"]),
                                       upload(2, "Acme", "esp", 2, heads, ["ESP"])])
    full = {c: "1,5" for c in coeffs}
    rows = frame(spark, t.config_rows, [
        {"upload_id": 1, "row_no": 1, "sheet": "ESP", "well": "COPIAFORMATO", "date_cells": []},
        {"upload_id": 1, "row_no": 2, "sheet": "ESP", "well": "W1", "time_stamp": "2024-01-01",
         "running": "2024-01-10 00:00:00-03:00", "date_cells": [], **full},
        {"upload_id": 1, "row_no": 3, "sheet": "ESP", "well": "W1", "time_stamp": "2024-01-01", "date_cells": [], **full},
        {"upload_id": 2, "row_no": 1, "sheet": "ESP", "well": "COPIAFORMATO", "date_cells": []},
        {"upload_id": 2, "row_no": 2, "sheet": "ESP", "well": "W2", "time_stamp": "2024-01-01", "date_cells": [],
         **{**full, "x5": None}},                                                   # empty coefficient: rejected
    ])
    dbesp = frame(spark, t.dbesp, [{"tenant": "ACME", "well": "W1", "gassepef": 1, "wearfactor1": 1},
                                   {"tenant": "ACME", "well": "W2", "gassepef": 2, "wearfactor1": 1}])
    tests = frame(spark, t.welltest, [
        {"test_id": 1, "tenant": "ACME", "well": "W1", "time_stamp": dt.datetime(2024, 1, 10, 3, 0)},
        {"test_id": 2, "tenant": "ACME", "well": "W1", "time_stamp": dt.datetime(2024, 1, 10, 3, 1)},
        {"test_id": 3, "tenant": "ACME", "well": "W2", "time_stamp": dt.datetime(2024, 6, 1)},
    ])
    tt = t.with_tables(uploads=uploads, config_rows=rows, dbesp=dbesp, welltest=tests, wellheader=wells(spark, t))
    result = cfg.load_esp(tt, dt.datetime(2025, 1, 15))
    stored = sorted((r["well"], r["gassepef"], r["x5"]) for r in result.tables["dbesp"].collect())
    assert stored == [("W1", 90, 1.5), ("W1", 90, 1.5), ("W2", 2, None)]
    flags = {r["test_id"]: r["process"] for r in result.tables["welltest"].collect()}
    assert flags == {1: None, 2: "x", 3: None}
    assert {r["upload_id"]: r["failed_stage"] for r in result.files.collect()} == {1: None, 2: "rules"}


def test_warnings_look_only_at_rows_they_count(spark):
    rows = spark.createDataFrame(
        [(1, 1, True, None, None, None), (1, 2, False, dt.date(2024, 1, 1), 11, "test"), (1, 3, False, None, 11, "test"), (1, 3, False, None, 11, "test"),
         (1, 4, False, dt.date(2024, 1, 1), None, "test"), (1, 5, False, dt.date(2024, 1, 1), 11, None)],
        "upload_id long, row_no long, marker boolean, docdate date, entityid long, origin string")
    assert sorted(r["row_no"] for r in prod.noteworthy(rows).collect()) == [3, 4, 5]
