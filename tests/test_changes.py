"""Change log, withdrawal, gaps and name suggestions on uploads made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rigsync.plans import changes

DAY = dt.date(2024, 1, 1)
ROWS = "table string, tenant string, entityid long, docdate date, oil double, gas double, water double, tubingpressure double, casingpressure double"
WRITES = f"{ROWS}, upload_id long, _order struct<received_at:timestamp,upload_id:long,row_no:long>"


def row(well, oil, table="sumdailyproduction", day=0):
    return table, "ACME", well, DAY + dt.timedelta(day), oil, None, None, None, None


def write(upload, received, well, oil, n=1, **k):
    return *row(well, oil, **k), upload, (dt.datetime(2024, 2, received), upload, n)


def test_changes_chain_from_the_stored_row_through_every_upload(spark):
    stored = spark.createDataFrame([row(1, 5.0), row(2, None), row(9, 1.0)], ROWS)
    writes = spark.createDataFrame([write(7, 3, 1, 6.0), write(4, 5, 1, 6.0, n=8), write(8, 1, 1, None), write(8, 1, 2, 2.0), write(8, 1, 3, 3.0)], WRITES)
    got = {(r["entityid"], r["upload_id"]): (r["row_no"], r["change"], r["old_oil"], r["oil"]) for r in changes.change_log(stored, writes).collect()}
    assert got == {(1, 8): (1, "replaced", 5.0, None), (1, 7): (1, "replaced", None, 6.0), (1, 4): (8, "replaced", 6.0, 6.0),
                   (2, 8): (1, "replaced", None, 2.0), (3, 8): (1, "inserted", None, 3.0)}


def test_withdrawing_equals_never_having_arrived(spark):
    dice = random.Random(2)
    stored = {("ACME", w): None if w % 3 else float(w) for w in range(0, 12, 2)}
    events = [(dice.randint(1, 20), u, w, dice.choice([None, float(u)])) for u in range(1, 9) for w in dice.sample(range(14), 5)]
    when = {u: dice.randint(1, 20) for u in range(1, 9)}
    events = sorted((when[u], u, w, v) for _, u, w, v in events)
    gone = {u for u in when if 6 <= when[u] < 14}

    def after(skip):
        rows, last = dict(stored), {}
        for _, u, w, v in events:
            if u not in skip:
                rows["ACME", w], last["ACME", w] = v, u
        return rows, last

    want, _ = after(gone)
    now, writers = after(set())
    got = changes.withdraw(spark.createDataFrame([row(w, v) for (_, w), v in stored.items()], ROWS),
                           spark.createDataFrame([write(u, at, w, v) for at, u, w, v in events], WRITES),
                           F.dayofmonth("_order.received_at").between(6, 13)).collect()
    assert {("ACME", r["entityid"]) for r in got} == {k for k, u in writers.items() if u in gone}
    assert {r["change"] for r in got} == {"restored", "removed"}
    for r in got:
        if r["change"] == "removed":
            del now["ACME", r["entityid"]]
        else:
            now["ACME", r["entityid"]] = r["oil"]
            assert r["upload_id"] == after(gone)[1].get(("ACME", r["entityid"]))
    assert now == want


def test_gaps_reach_the_tenants_latest_day(spark):
    daily = spark.createDataFrame([row(1, 1.0, day=d) for d in (0, 1, 4)] + [row(1, 1.0, "docwelltests", 2), row(2, 1.0, day=9), row(3, None, day=0)], ROWS)
    got = sorted((r["entityid"], r["first_day"].day, r["last_day"].day, r["days"], r["open"]) for r in changes.report_gaps(daily).collect())
    assert got == [(1, 4, 4, 1, False), (1, 6, 10, 5, True), (3, 2, 10, 9, True)]


def test_names_are_suggested_by_case_and_outer_space(spark):
    skipped = spark.createDataFrame([("A", n) for n in ["w-1", "w-1", " W-1", "W 1", "straße", "none", "idle"]] + [("B", "w-1")], "tenant string, wellname string")
    wells = spark.createDataFrame([("A", "W-1", 1), ("A", "W-1 ", 2), ("A", "W-1", 3), ("A", "STRASSE", 4), ("A", "IDLE", None), ("C", "w-1", 5)],
                                  "tenant string, wellname string, entityid long")
    got = {tuple(r) for r in changes.name_suggestions(skipped, wells).collect()}
    assert got == {("A", n, s, c) for n, c in (("w-1", 2), (" W-1", 1)) for s in ("W-1", "W-1 ")} | {("A", "straße", "STRASSE", 1)}
