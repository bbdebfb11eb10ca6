"""Loads that each start from the tables of the last one, over small uploads made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from test_loads import HEAD, base, frame, prow, upload, wells
from test_publishing import result_of

from rigsync.jobs.successive import load_uploads, stacked_set
from rigsync.operators.ids import assign_sequential_ids
from rigsync.plans import production as prod
from rigsync.settings import as_of
from rigsync.sinks import series
from rigsync.sinks.publish import Superseded


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    t = base(spark, data_dir)
    insert = lambda i: upload(i, "Acme", "header_insert", i, ["wellname", "apinum"], ["WELLHEADER"])
    update = lambda i: upload(i, "Acme", "header_update", i, ["wellname", "id", "entityid"], ["WELLHEADER"])
    production = lambda i: upload(i, "Acme", "production", i, HEAD, ["PRODUCCION"])
    head = lambda u, n, well, **cells: {"upload_id": u, "row_no": n, "wellname": well, **cells}
    headers = [
        head(1, 1, "A", apinum="P1"), head(1, 2, "B"),                                 # B lacks its number: refused, 9 stays unused
        head(2, 1, "W1", id="20", entityid="111"), head(2, 2, "A", entityid="808"),
        head(4, 1, "C", apinum="P3"),
        head(5, 1, "C", id="30"), head(5, 2, "W1", id="3"), head(5, 3, "D", id="99"),  # D is not there yet
        head(6, 1, "C", id="5"),
        head(7, 1, "D", apinum="P4"), head(7, 2, "B", apinum="P2"),
    ]
    rows = [row for u, names in ((3, ("W1", "A", "C")), (8, ("W1", "A", "C", "D"))) for row in (
        prow(u, 1, "COPIAFORMATO", None, None), *[prow(u, n, well, f"2024-02-0{u}", str(u)) for n, well in enumerate(names, 2)])]
    none = lambda table: table.limit(0)
    return t.with_tables(
        uploads=frame(spark, t.uploads, [insert(1), update(2), production(3), insert(4), update(5), update(6), insert(7), production(8)]),
        header_rows=frame(spark, t.header_rows, headers), production_rows=frame(spark, t.production_rows, rows), wellheader=wells(spark, t),
        sumdailyproduction=none(t.sumdailyproduction), docwellheadpressures=none(t.docwellheadpressures))


@pytest.mark.parametrize("last_of_runs", [(8,), (3, 6, 8), (1, 4, 8)])
def test_dividing_uploads_into_runs_changes_no_row(spark, tables, tmp_path, last_of_runs):
    first = 1
    for last in last_of_runs:
        number = load_uploads(tables.with_tables(uploads=tables.uploads.where(F.col("upload_id").between(first, last))), str(tmp_path), as_of(spark))
        first = last + 1
    assert number == len(last_of_runs)
    found = stacked_set(spark, str(tmp_path), number).collect()
    assert {r["wellname"]: (r["id"], r["entityid"]) for r in found if r["table"] == "wellheader"} == {
        "W1": (3, 111), "W2": (2, 22), "W3 ": (7, 77), "A": (8, 808), "C": (5, 21), "D": (31, 31), "B": (32, 32)}
    assert sorted((r["docdate"].day, r["entityid"], r["oil"]) for r in found if r["table"] == "sumdailyproduction") == [
        (3, 111, 3.0), (3, 808, 3.0), (8, 21, 8.0), (8, 31, 8.0), (8, 111, 8.0), (8, 808, 8.0)]
    warned = spark.read.parquet(f"{tmp_path}/published/runs/*/*/issues").where("rule = 'unmatched_keys'").collect()
    assert [(r["upload_id"], r["labels"]) for r in warned] == [(3, ["C"])]


def test_a_load_is_refused_when_another_published_meanwhile(spark, tmp_path):
    root, now = str(tmp_path), as_of(spark)
    rows_after = lambda latest, more: latest["first"].count() + more if latest else more

    def load(more, meanwhile=lambda: None):
        def build(latest):
            result = result_of(spark, spark.range(rows_after(latest, more)))
            meanwhile()
            return result
        return series.load_next(spark, root, "demo", build, ("first",), now)

    assert load(1) == 1
    with pytest.raises(Superseded):
        load(5, meanwhile=lambda: load(2))
    assert series.latest_number(spark, root) == 2
    assert series.read_set(spark, root, 2, "second")["second"].count() == 5
    assert load(5) == 3
    errors = spark.read.parquet(f"{root}/load_history").where("level = 'ERROR'").collect()
    assert len(errors) == 1 and "Superseded" in errors[0]["exc_info"]


def test_ids_stay_above_numbers_taken_between_batches(spark):
    rows = spark.createDataFrame([("T", 1, 1), ("T", 1, 2), ("T", 3, 1), ("T", 5, 9), ("T", 7, 1), ("U", 3, 1)], "tenant string, batch long, row_no long")
    taken = spark.createDataFrame([("T", 2, 6), ("T", 4, 40), ("T", 6, 41), ("V", 1, 3)], "tenant string, batch long, taken long")
    base_ids = spark.createDataFrame([("T", 10), ("U", None)], "tenant string, max_id long")
    found = assign_sequential_ids(rows, ["tenant"], ["batch"], "row_no", base_ids, raised=taken).collect()
    assert {(r["tenant"], r["batch"], r["row_no"]): r["new_id"] for r in found} == {
        ("T", 1, 1): 11, ("T", 1, 2): 12, ("T", 3, 1): 13, ("T", 5, 9): 41, ("T", 7, 1): 42, ("U", 3, 1): 1}


def test_stored_days_without_new_rows_are_not_merged_again(spark, tables):
    stored = [{"tenant": "ACME", "entityid": 11, "docdate": dt.date(2024, 2, day), "oil": 0.5} for day in (3, 4)]
    t = tables.with_tables(uploads=tables.uploads.where("upload_id = 3"), sumdailyproduction=frame(spark, tables.sumdailyproduction, stored))
    load = prod.load_production(t, keyed=True)
    assert {r["docdate"].day for r in load.extra["stacked"].collect()} == {3}
    for found in (load.tables, load.outputs()):
        assert sorted((r["docdate"].day, r["entityid"], r["oil"]) for r in found["sumdailyproduction"].collect()) == [(3, 11, 3.0), (4, 11, 0.5)]
