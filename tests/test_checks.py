"""What each check and header step reports, over one folder of small uploads made up for the tests."""

import pytest
from test_loads import HEAD, base, frame, prow, upload, wells

from rigsync.jobs import headers, uploads
from rigsync.plans.configuration import PUMP_COEFFICIENTS, SECOND_PUMP_COEFFICIENTS


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    t = base(spark, data_dir)
    coefficients = [*PUMP_COEFFICIENTS, *SECOND_PUMP_COEFFICIENTS]
    esp = lambda i, heads: upload(i, "Acme", "esp", i, heads, ["ESP"])
    gas = lambda i, sheets: upload(i, "Acme", "gl", i, ["well", "INSTALL DATE"], ["GAS LIFT", *sheets])
    row = lambda u, n, sheet, well, **cells: {"upload_id": u, "row_no": n, "sheet": sheet, "well": well, "date_cells": [], **cells}
    full = {c: "1" for c in coefficients}
    tables = {
        "uploads": frame(spark, t.uploads, [
            upload(1, "Acme", "production", 1, [h for h in HEAD if h != "docdate"], ["PRODUCCION"]),
            esp(2, ["well", "time_stamp", "pump2", *coefficients]),
            esp(3, ["well", "pump2", *[c for c in coefficients if c not in ("x3", "x13x")]]),
            gas(4, ["VALVULAS"]), gas(5, []), gas(6, ["VALVULAS"]),
            upload(7, "Acme", "header_update", 7, [" Well ", "FIELD", "Comentario"], ["WELLHEADER"]),
            upload(8, "Acme", "header_insert", 8, ["wellname", "well", "Depth"], ["WELLHEADER"]),
        ]),
        "production_rows": frame(spark, t.production_rows, [
            prow(1, 1, "COPIAFORMATO", None, None), prow(1, 2, " P2", None, "1"), prow(1, 3, "P1", None, "1"), prow(1, 4, "P2 ", None, "1")]),
        "config_rows": frame(spark, t.config_rows, [
            row(2, 1, "ESP", "COPIAFORMATO"),
            row(2, 2, "ESP", "W1", time_stamp="2024-01-01", pump2="twin", **{**full, "x02x": None}),
            row(2, 3, "ESP", "W2", **{**full, "x12x": None}),                    # one pump only: nothing more is required
            row(2, 4, "ESP", " W1", time_stamp="2024-01-02", **full), row(2, 5, "ESP", "W1", time_stamp="2024-01-03", **full),
            row(3, 1, "ESP", "COPIAFORMATO"), row(3, 2, "ESP", "W1", pump2="twin", **full),
            *[row(u, 1, "GAS LIFT", "COPIAFORMATO") for u in (4, 5, 6)], row(4, 2, "GAS LIFT", "w1"), row(4, 3, "GAS LIFT", "W1")]),
        "valve_rows": frame(spark, t.valve_rows, [
            {"upload_id": 4, "row_no": 1, "wellname": "COPIAFORMATO"}, {"upload_id": 4, "row_no": 2, "wellname": "W1"},
            {"upload_id": 4, "row_no": 3, "wellname": "W1"}, {"upload_id": 6, "row_no": 1, "wellname": "W1"}]),
        "header_rows": frame(spark, t.header_rows, [
            {"upload_id": 7, "row_no": 1, "well": "W1", "field": "North"}, {"upload_id": 8, "row_no": 1, "wellname": "N1", "well": "other"}]),
        "wellheader": wells(spark, t),
    }
    path = str(tmp_path_factory.mktemp("tables"))
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


def found(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_missing_columns(spark, folder):
    assert found(uploads.check_required_columns(spark, folder)) == [(1, "docdate"), (3, "x3")]
    assert [tuple(r)[0] for r in headers.check_target_required(spark, folder).collect()] == [8]
    assert found(headers.check_ignored_columns(spark, folder)) == [(7, "comentario"), (8, "well")]


def test_headers_are_cleaned_renamed_and_matched(spark, folder):
    cleaned = found(uploads.normalize_headers(spark, folder).where("upload_id in (4, 7)"), "upload_id", "raw", "load_key", "preview_key")
    assert cleaned == [(4, "INSTALL DATE", "INSTALL DATE", "installdate"), (4, "well", "well", "well"),
                       (7, " Well ", "well", "well"), (7, "Comentario", "comentario", "comentario"), (7, "FIELD", "field", "field")]
    renamed = found(uploads.alias_columns(spark, folder).where("header != column"), "upload_id", "header", "column")
    assert renamed == [(4, "INSTALL DATE", "running"), (5, "INSTALL DATE", "running"), (6, "INSTALL DATE", "running"), (7, "well", "wellname")]
    matched = found(headers.conform_to_target(spark, folder).where("upload_id = 8"), "column", "target_column", "kept")
    assert matched == [("depth", "depth", True), ("well", None, False), ("wellname", "wellname", True)]


def test_preview_lists_production_wells_once_and_others_as_typed(spark, folder):
    listed = {r["upload_id"]: r["wells"] for r in uploads.preview_keys(spark, folder).collect()}
    assert listed == {1: ["P2", "P1"], 2: ["W1", "W2", "W1", "W1"], 3: ["W1"], 4: ["w1", "W1"], 5: [], 6: [], 7: ["W1"], 8: ["N1"]}
