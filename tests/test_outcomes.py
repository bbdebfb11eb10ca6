"""What becomes of each sheet row, test equipment and duplicate wells, on uploads made up for the tests."""

import datetime as dt
import os
import random

import pytest
from test_checks import found
from test_loads import base, frame, upload, wells

from rigsync.jobs import changes
from rigsync.plans import configuration as cfg
from rigsync.plans import duplicates
from rigsync.plans.production import stacked_output
from rigsync.sources.tables import Tables


def stored_as(spark, path, tables):
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    t = base(spark, data_dir)
    esp_heads = ["well", "time_stamp", "running", "pump2", *cfg.PUMP_COEFFICIENTS]
    gas = lambda i, tenant, sheets: upload(i, tenant, "gl", i, ["well", "INSTALL DATE"], ["GAS LIFT", *sheets])
    row = lambda u, n, sheet, well, **cells: {"upload_id": u, "row_no": n, "sheet": sheet, "well": well, "date_cells": [], **cells}
    full = {"time_stamp": "2024-01-01", **{c: "1" for c in cfg.PUMP_COEFFICIENTS}}
    valve = lambda u, n, well: {"upload_id": u, "row_no": n, "wellname": well}
    test = lambda i, well, day, hour=0: {"test_id": i, "tenant": "ACME", "well": well, "time_stamp": dt.datetime(2024, 1, day, hour)}
    head = lambda u, n, well, **cells: {"upload_id": u, "row_no": n, "wellname": well, **cells}
    return stored_as(spark, tmp_path_factory.mktemp("outcomes"), {
        "uploads": frame(spark, t.uploads, [
            upload(1, "Acme", "esp", 1, esp_heads, ["ESP"]), upload(2, "Acme", "esp", 2, esp_heads, ["ESP"]),
            upload(3, "Acme", "esp", 3, esp_heads[:-1], ["ESP"]),                       # lacks x01: rejected
            gas(4, "Acme", ["VALVULAS"]), gas(5, "acme", ["VALVULAS"]), gas(6, "Acme", []), gas(7, "Acme", ["VALVULAS"]), gas(8, "Nobody", ["VALVULAS"]),
            upload(11, "Acme", "header_update", 11, ["wellname", "Field", "depth"], ["WELLHEADER"]),
            upload(12, "Acme", "header_update", 12, ["well", "depth"], ["WELLHEADER"]),
            upload(13, "Acme", "header_update", 13, ["wellname", "remarks"], ["WELLHEADER"]),
            upload(21, "Acme", "header_insert", 21, ["wellname", "apinum", "depth"], ["WELLHEADER"]),
            upload(22, "Acme", "header_insert", 22, ["wellname", "apinum"], ["WELLHEADER"]),
            upload(23, "Acme", "header_insert", 23, ["wellname"], ["WELLHEADER"]),       # lacks apinum: rejected
        ]),
        "config_rows": frame(spark, t.config_rows, [
            *[row(u, 1, "ESP", "COPIAFORMATO") for u in (1, 2, 3)], *[row(u, 1, "GAS LIFT", "COPIAFORMATO") for u in (4, 5, 6, 7, 8)],
            row(1, 2, "ESP", "W1", running="2024-01-05", pump_model="old", **full), row(1, 3, "ESP", "W2", running="soon", **full),
            row(1, 4, "ESP", None, running="2024-01-05", **full),
            row(2, 2, "ESP", "W1", running="2024-01-10", pump_model="new", **full), row(2, 3, "ESP", "W1", running="2024-01-10", pump_model="newer", **full),
            row(2, 4, "ESP", "w2", running="2030-01-01", **full), row(3, 2, "ESP", "W1", running="2024-01-06", **full),
            row(4, 2, "GAS LIFT", "W1", install_date="2024-01-08"), row(5, 2, "GAS LIFT", "W2"), row(6, 2, "GAS LIFT", "W2"),
            row(7, 2, "GAS LIFT", "W2"), row(8, 2, "GAS LIFT", "W2", install_date="2024-01-01")]),
        "valve_rows": frame(spark, t.valve_rows, [
            valve(4, 1, "COPIAFORMATO"), valve(4, 2, "W1"), valve(4, 3, "W1"), valve(4, 4, "W9"), valve(4, 5, None),
            valve(5, 1, "COPIAFORMATO"), valve(5, 2, "W1"), valve(5, 3, "w9"), valve(7, 1, " copiaformato"), valve(8, 1, "COPIAFORMATO"), valve(8, 2, "W9")]),
        "welltest": frame(spark, t.welltest, [
            test(1, "W1", 5), test(2, "W1", 5, 1), test(3, "W1", 9), test(4, "W1", 20), test(5, "W2", 20), test(6, "w1", 20),
            {**test(7, "W1", 1), "time_stamp": dt.datetime(2025, 2, 1)}, {**test(8, "W1", 20), "tenant": "OTHER"}]),
        "header_rows": frame(spark, t.header_rows, [
            head(11, 1, "COPIAFORMATO"), head(11, 2, "W1", field="North"), head(11, 3, "W1", field=" "), head(11, 4, "w1", field="N"), head(11, 5, None, field="N"),
            {"upload_id": 12, "row_no": 1, "well": "W1", "depth": "deep"}, {"upload_id": 12, "row_no": 2, "well": "W2", "depth": "7"},
            head(13, 1, "W1"),
            head(21, 1, "N1", apinum="A"), head(21, 2, " N1", apinum="A"), head(21, 3, "W1", apinum="A"), head(21, 4, "N2"), head(21, 5, "N3", apinum="A", depth="deep"),
            head(22, 1, "N1 ", apinum="B"), head(22, 2, "N2", apinum="B"), head(22, 3, " "), head(23, 1, "N4")]),
        "wellheader": wells(spark, t), "dbesp": t.dbesp.limit(0), "dbgl": t.dbgl.limit(0), "installrecordgl": t.installrecordgl.limit(0),
    })


def test_history_of_duplicate_wells_is_reunited(spark, data_dir, tmp_path):
    t = base(spark, data_dir)
    well = lambda i, name, entity, tenant="ACME": {"id": i, "tenant": tenant, "wellname": name, "uwi": str(i), "entityid": entity, "apinum": "A",
                                                   "well_creation_date": dt.date(2020, 1, 1), "realtime_frequency": 60}
    day = lambda n: dt.date(2024, 1, n)
    volume = lambda entity, n, oil, tenant="ACME": {"tenant": tenant, "entityid": entity, "docdate": day(n), "oil": oil}
    folder = stored_as(spark, tmp_path, {
        # 1 and 2 are stranded under A; 5 is stranded under B and C, whose ids are 7 and 6; 3 is A's and also an older id of D.
        "wellheader": frame(spark, t.wellheader, [well(i, n, e) for i, (n, e) in enumerate(
            [("A", 1), ("A", 2), ("A", 3), ("A", None), ("B", 5), ("B", 7), ("C", 5), ("C", 6), ("D", 3), ("D", 8), ("A ", 4)], 1)] + [well(20, "A", 1, "OTHER")]),
        "sumdailyproduction": frame(spark, t.sumdailyproduction, [
            volume(1, 1, 1.0), volume(2, 1, 2.0), volume(1, 2, 1.0), volume(3, 2, None), volume(5, 1, 5.0), volume(3, 5, 3.0),
            volume(4, 1, 4.0), volume(99, 1, 9.0), volume(1, 1, 7.0, "OTHER")]),
        "docwellheadpressures": frame(spark, t.docwellheadpressures, [{"tenant": "ACME", "productionptid": 1, "docdate": day(2), "casingpressure": 1.0}]),
    })
    got = changes.merge_duplicate_wells(spark, folder)
    assert found(got, "table", "tenant", "entityid", "docdate", "moved_from", "oil", "casingpressure") == sorted([
        ("sumdailyproduction", "ACME", 3, day(1), 2, 2.0, None), ("sumdailyproduction", "ACME", 3, day(2), None, None, None),
        ("sumdailyproduction", "ACME", 7, day(1), 5, 5.0, None), ("sumdailyproduction", "ACME", 3, day(5), None, 3.0, None),
        ("sumdailyproduction", "ACME", 4, day(1), None, 4.0, None), ("sumdailyproduction", "ACME", 99, day(1), None, 9.0, None),
        ("sumdailyproduction", "OTHER", 1, day(1), None, 7.0, None), ("docwellheadpressures", "ACME", 3, day(2), 1, None, 1.0)], key=repr)
    tables = Tables(spark, folder)
    daily = got.drop("moved_from")
    assert duplicates.moved_rows(daily, duplicates.stranded_ids(tables.wellheader)).isEmpty()
    before = stacked_output({"sumdailyproduction": tables.sumdailyproduction, "docwellheadpressures": tables.docwellheadpressures})
    gave_way = duplicates.moved_rows(before, duplicates.stranded_ids(tables.wellheader)).where("not stays")
    assert found(gave_way, "moved_from", "docdate") == [(1, day(1)), (1, day(2))]
