import datetime as dt

from pyspark.sql import functions as F

from rigsync.operators.dedup import keep_first, keep_last
from rigsync.operators.ids import assign_sequential_ids, high_water_mark
from rigsync.operators.labels import bounded_labels
from rigsync.operators.lookup import resolve_ids
from rigsync.operators.merge import patch_by_key, replace_by_key, upsert_by_keys
from rigsync.plans.configuration import flag_interval


def rows(df, order=None):
    return sorted(tuple(r) for r in df.select(*(order or df.columns)).collect())


def test_replace_stays_within_a_tenant_and_may_shrink_a_well(spark):
    target = spark.createDataFrame([("NORTE", "P-7", 0.5), ("NORTE", "P-7", 0.7), ("NORTE", "P-7", 0.9), ("SUR", "P-7", 0.4), ("NORTE", "p-7", 0.1)],
                                   "tenant string, well string, port double")
    source = spark.createDataFrame([("NORTE", "P-7", 1.2, 4)], "tenant string, well string, port double, file int")
    out = replace_by_key(target, source, "well", "file")
    assert rows(out, ["tenant", "well", "port"]) == [("NORTE", "P-7", 1.2), ("NORTE", "p-7", 0.1), ("SUR", "P-7", 0.4)]


def test_replace_keeps_repeats_and_accumulates_null_keys(spark):
    target = spark.createDataFrame([("T", "W1", 1)], "tenant string, well string, v int")
    source = spark.createDataFrame(
        [("T", "W1", 10, 1), ("T", "W1", 11, 1), ("T", None, 12, 1), ("T", "W1", 20, 2), ("T", None, 21, 2)],
        "tenant string, well string, v int, b int",
    )
    out = replace_by_key(target, source, "well", "b")
    # The latest batch naming W1 wins with its row; both null-key rows stay.
    assert rows(out, ["v"]) == [(12,), (20,), (21,)]
    two_rows = source.where("b = 1")
    assert rows(replace_by_key(target, two_rows, "well", "b"), ["v"]) == [(10,), (11,), (12,)]


def test_upsert_clears_cells_that_the_last_row_leaves_empty(spark):
    schema = "pad string, shift int, flow double, note string"
    target = spark.createDataFrame([("N", 1, 3.5, "checked"), ("N", 2, 4.5, "checked"), ("S", 1, 8.0, None)], schema)
    source = spark.createDataFrame([("N", 1, 3.9, None, 12), ("N", 1, 3.7, "draft", 11), ("S", 3, None, "new", 10)], f"{schema}, seen int")
    out = upsert_by_keys(target, source, ["pad", "shift"], ["seen"])
    assert {(r["pad"], r["shift"]): (r["flow"], r["note"]) for r in out.collect()} == {
        ("N", 1): (3.9, None), ("N", 2): (4.5, "checked"), ("S", 1): (8.0, None), ("S", 3): (None, "new")}


def test_flag_interval_window_edges(spark):
    as_of = dt.datetime(2026, 1, 31)
    tests = spark.createDataFrame(
        [
            (1, "T", "W1", as_of - dt.timedelta(days=1), None),
            (2, "T", "W1", as_of - dt.timedelta(days=30), "a"),
            (3, "T", "W2", as_of - dt.timedelta(days=1), None),
            (4, "T", "W1", as_of - dt.timedelta(days=10), None),
            (5, "T", "W1", as_of, None),
            (6, "T", "W1", as_of + dt.timedelta(seconds=1), None),
        ],
        "test_id long, tenant string, well string, time_stamp timestamp, process string",
    )
    windows = spark.createDataFrame([("T", "W1", as_of - dt.timedelta(days=10))], "tenant string, well string, _start timestamp")
    got = dict(rows(flag_interval(tests, windows, as_of), ["test_id", "process"]))
    # Start exclusive, end inclusive; other wells and later tests untouched.
    assert got == {1: "x", 2: "a", 3: None, 4: None, 5: "x", 6: None}


def test_patch_takes_last_non_blank_per_column(spark):
    target = spark.createDataFrame([("T", "W1", "f0", 1.0), ("T", "W1", "f0", 1.0), ("T", "W9", "g", 2.0)],
                                   "tenant string, wellname string, field string, depth double")
    patches = spark.createDataFrame([("T", "W1", "a", 10.0, 1), ("T", "W1", None, 20.0, 2), ("T", "W8", "z", None, 3)],
                                    "tenant string, wellname string, field string, depth double, o int")
    out = patch_by_key(target, patches, ["tenant", "wellname"], ["field", "depth"], F.col("o"))
    assert rows(out, ["wellname", "field", "depth"]) == [("W1", "a", 20.0), ("W1", "a", 20.0), ("W9", "g", 2.0)]


def test_sequential_ids_leave_gaps_and_ignore_partitioning(spark):
    base = high_water_mark(spark.createDataFrame([("T", 5), ("T", 3), ("U", 9)], "tenant string, id long"), ["tenant"])
    cands = spark.createDataFrame(
        [("T", 1, 10, 2), ("T", 1, 10, 1), ("T", 2, 20, 1), ("U", 3, 30, 7), ("T", 1, 10, 70000)],
        "tenant string, upload_id long, received_at long, row_no long",
    )
    want = [("T", 1, 1, 6), ("T", 1, 2, 7), ("T", 1, 70000, 8), ("T", 2, 1, 9), ("U", 3, 7, 10)]
    for parts in (1, 3, 7):
        out = assign_sequential_ids(cands.repartition(parts), ["tenant"], ["received_at", "upload_id"], "row_no", base)
        assert rows(out, ["tenant", "upload_id", "row_no", "new_id"]) == want


def test_keep_last_and_first(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("a", 2, None), ("b", 5, "z")], "k string, o int, v string")
    assert rows(keep_last(df, ["k"], ["o"]), ["k", "v"]) == [("a", "y"), ("b", "z")]
    assert rows(keep_first(df, ["k"], ["o"]), ["k", "v", "repeats"]) == [("a", "x", 2), ("b", "z", 0)]


def test_bounded_labels_totals_and_first_25(spark):
    df = spark.createDataFrame([(1, f"W{i:02d}", i) for i in range(30)], "upload_id long, name string, r int")
    out = bounded_labels(df, ["upload_id"], F.col("name"), [F.col("r")]).collect()[0]
    assert out["total"] == 30 and out["labels"] == [f"W{i:02d}" for i in range(25)]


def test_resolve_ids_keeps_every_row_and_respects_tenant_and_case(spark):
    master = spark.createDataFrame([("NORTE", "Loma", 40), ("NORTE", "Loma", 35), ("SUR", "Loma", 90), ("SUR", "Cerro", None)],
                                   "tenant string, name string, number long")
    asked = spark.createDataFrame([(1, "NORTE", "Loma"), (2, "NORTE", "Loma"), (3, "SUR", "Loma"), (4, "NORTE", "loma"), (5, "SUR", "Cerro"), (6, "SUR", None)],
                                  "n int, tenant string, well string")
    out = resolve_ids(asked, master, [("tenant", "tenant"), ("well", "name")], "number", "found")
    assert rows(out, ["n", "found"]) == [(1, 40), (2, 40), (3, 90), (4, None), (5, None), (6, None)]
