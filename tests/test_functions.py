import datetime as dt

import pytest
from pyspark.sql import functions as F

from rigsync.functions import (
    blank_to_null,
    coerce_numeric,
    date_to_serial,
    is_marker,
    parse_day,
    parse_utc,
    plain_decimal,
    plain_integer,
    strip_ws,
    tenant_code,
)


def one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    by_name = [r[0] for r in df.select(fn("v")).collect()]
    by_column = [r[0] for r in df.select(fn(F.col("v"))).collect()]
    assert by_name == by_column, "name and Column forms must agree"
    return by_name


def test_comma_and_dot_decimals(spark):
    got = one_column(spark, ["1,5", "2.0", "3", "abc", None, "", "N/A", "-"], coerce_numeric)
    assert got == [1.5, 2.0, 3.0, None, None, None, None, None]


def test_every_comma_is_a_decimal_point(spark):
    got = one_column(spark, ["1,234", "1,234.5", "1e3", "1d", "nan", "inf", "1_000", " 4,5 ", "-.5", "1.2E-2"],
                     coerce_numeric)
    assert got == [1.234, None, 1000.0, None, None, None, None, 4.5, -0.5, 0.012]


def test_date_cell_serial(spark):
    got = one_column(spark, ["1899-12-31 00:00:00", "1900-01-03 00:00:00", "2024-01-01 12:00:00", "2024-13-01 00:00:00",
                             "45332"], date_to_serial)
    assert got[:2] == [1.0, 4.0]
    assert got[2] == pytest.approx(45292.5)
    assert got[3] is None and got[4] is None


def test_numeric_uses_date_cells_marker(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00", ["oil"]), ("2024-01-01 00:00:00", [])],
                               "oil string, date_cells array<string>")
    got = [r[0] for r in df.select(coerce_numeric("oil", date_cells="date_cells")).collect()]
    assert got == [45292.0, None]
    flagged = F.coalesce(F.array_contains("date_cells", F.lit("oil")), F.lit(False))
    got = [r[0] for r in df.select(coerce_numeric(F.col("oil"), flagged)).collect()]
    assert got == [45292.0, None]


def test_parse_day_fixed_formats(spark):
    values = ["2026-01-02", "03/04/2026", "46023", "2026-02-30", " 2024-05-06 ", "2024-05-06 10:11:12",
              "2024-05-06T10:11:12", "2024-05-06 25:00:00", "6.5.2024", "3/4/2026", "fecha", None, ""]
    got = one_column(spark, values, parse_day)
    assert got == [dt.date(2026, 1, 2), dt.date(2026, 3, 4), None, None, dt.date(2024, 5, 6), dt.date(2024, 5, 6),
                   dt.date(2024, 5, 6), None, None, dt.date(2026, 3, 4), None, None, None]


def test_parse_utc_offsets_and_naive(spark):
    values = ["2024-03-05 08:00:00-03:00", "2024-03-05", "2024-03-05T08:00", "03/05/2024 08:00:00",
              "2024-03-05 08:00:00.5Z", "pendiente", "2024-02-30", None]
    got = one_column(spark, values, parse_utc)
    utc = dt.timezone.utc
    want = [dt.datetime(2024, 3, 5, 11, 0), dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 5, 8, 0),
            dt.datetime(2024, 3, 5, 8, 0), dt.datetime(2024, 3, 5, 8, 0, 0, 500000), None, None, None]
    norm = [g.replace(tzinfo=None) if g is not None and g.tzinfo is None else (g.astimezone(utc).replace(tzinfo=None) if g else None)
            for g in got]
    assert norm == want


def test_strip_marker_blank(spark):
    values = ["  W1\t", " W2　", " copiaformato ", "COPIA FORMATO", "   ", None, "a b"]
    assert one_column(spark, values, strip_ws) == ["W1", "W2", "copiaformato", "COPIA FORMATO", "", None, "a b"]
    assert one_column(spark, values, is_marker) == [False, False, True, False, False, False, False]
    assert one_column(spark, [" x ", "   ", "", None, "0", "false"], blank_to_null) == [" x ", None, None, None, "0", "false"]


def test_plain_numbers_for_header_cells(spark):
    assert one_column(spark, ["12.5", "1,5", " 7 ", "s/d", "1e2"], plain_decimal) == [12.5, None, 7.0, None, 100.0]
    assert one_column(spark, ["60", " 30 ", "cada hora", "6.0", "99999999999"], plain_integer) == [60, 30, None, None, None]


def test_tenant_code_full_case_mapping(spark):
    got = one_column(spark, ["Ñandú Recursos", "  Salar  Gas", None, "cobre_hills"], tenant_code)
    assert got == ["ÑANDÚ_RECURSOS", "__SALAR__GAS", None, "COBRE_HILLS"]


def test_strip_matches_python_strip_on_generated_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from rigsync.functions.text import WS_CHARS

    alphabet = st.sampled_from(list(WS_CHARS) + list("aZ9_ ñ᠎​"))

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.text(alphabet=alphabet, max_size=8), min_size=1, max_size=40))
    def check(values):
        got = one_column(spark, values, strip_ws)
        assert got == [v.strip() for v in values]

    check()


def test_decimal_guard_agrees_with_the_pattern(spark):
    import re

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from rigsync.functions.numbers import PLAIN_DECIMAL

    alphabet = st.sampled_from(list("0123456789.eE+-,dxn_ "))

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.text(alphabet=alphabet, max_size=7), min_size=1, max_size=60))
    def check(values):
        got = one_column(spark, values, plain_decimal)
        want = [float(v.strip()) if re.fullmatch(PLAIN_DECIMAL.strip("^$"), v.strip()) else None for v in values]
        assert got == want

    check()
