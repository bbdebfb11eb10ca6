"""Numeric readers for sheet cells kept as raw text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigsync.functions.sql import ident, lit
from rigsync.functions.text import col_, strip_sql, strip_ws

# A plain decimal: optional sign, digits with an optional fraction or a dot and
# digits, optional exponent. Anything else (thousand separators, 'N/A', 'nan',
# 'inf', '1_000', '1d') is unreadable.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# Date-time text of a date-typed workbook cell.
DATE_CELL = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}(\.[0-9]+)?)$"
# Day zero of spreadsheet serial numbers.
SERIAL_EPOCH = "1899-12-30"


# A valid date-time cell: calendar shape and in-range clock fields.
_DATE_CELL_STRICT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?$"


# Characters a plain decimal or integer may contain. On text made only of these, the
# cast accepts exactly PLAIN_DECIMAL (or PLAIN_INTEGER), so a character check plus
# try_cast gives the same answer as the pattern at a fraction of the cost; words such
# as 'nan' or 'inf', suffixes such as '1d', '1_000' and hex forms never reach the cast.
DECIMAL_CHARS = "0-9.eE+-"
INTEGER_CHARS = "0-9+-"


def _guarded_cast(s: str, chars: str, type_name: str) -> str:
    return f"CASE WHEN {s} RLIKE {lit(f'^[{chars}]+\\z')} THEN try_cast({s} AS {type_name}) END"


def comma_decimal_sql(x: str, stripped: bool = False) -> str:
    return _guarded_cast(f"replace({x if stripped else strip_sql(x)}, ',', '.')", DECIMAL_CHARS, "DOUBLE")


def plain_decimal_sql(x: str) -> str:
    return _guarded_cast(strip_sql(x), DECIMAL_CHARS, "DOUBLE")


def plain_integer_sql(x: str, type_name: str = "int") -> str:
    return _guarded_cast(strip_sql(x), INTEGER_CHARS, type_name)


def date_to_serial_sql(x: str) -> str:
    day = f"try_to_date(substr({x}, 1, 10), 'yyyy-MM-dd')"
    clock = (
        f"(cast(substr({x}, 12, 2) AS INT) * 3600 + cast(substr({x}, 15, 2) AS INT) * 60"
        f" + cast(substr({x}, 18) AS DOUBLE)) / 86400.0"
    )
    return (
        f"CASE WHEN {x} RLIKE {lit(_DATE_CELL_STRICT)} AND {day} IS NOT NULL"
        f" THEN datediff({day}, DATE'{SERIAL_EPOCH}') + {clock} END"
    )


def plain_decimal(c: str | Column) -> Column:
    """The stripped cell as DOUBLE when it is a plain dot decimal, else null."""
    if isinstance(c, str):
        return F.expr(plain_decimal_sql(ident(c)))
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def comma_decimal(c: str | Column) -> Column:
    """Stripped cell with every comma read as a decimal point: '1,5' is 1.5, '1,234.5' null."""
    if isinstance(c, str):
        return F.expr(comma_decimal_sql(ident(c)))
    s = F.translate(strip_ws(c), ",", ".")
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def plain_integer(c: str | Column, type_name: str = "int") -> Column:
    """The stripped cell as an integer of the given type when it is a plain integer in range."""
    if isinstance(c, str):
        return F.expr(plain_integer_sql(ident(c), type_name))
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_INTEGER), s.try_cast(type_name))


def date_to_serial(c: str | Column) -> Column:
    """Spreadsheet serial of a date-time cell: days since 1899-12-30, fraction kept."""
    if isinstance(c, str):
        return F.expr(date_to_serial_sql(ident(c)))
    c = col_(c)
    day = F.try_to_date(F.regexp_extract(c, DATE_CELL, 1), "yyyy-MM-dd")
    hours = F.regexp_extract(c, DATE_CELL, 2).try_cast("int")
    minutes = F.regexp_extract(c, DATE_CELL, 3).try_cast("int")
    seconds = F.regexp_extract(c, DATE_CELL, 4).try_cast("double")
    valid = c.rlike(DATE_CELL) & (hours < 24) & (minutes < 60) & (seconds < 60)
    fraction = (hours * 3600 + minutes * 60 + seconds) / F.lit(86400.0)
    return F.when(valid & day.isNotNull(), F.datediff(day, F.lit(SERIAL_EPOCH).cast("date")) + fraction)


def date_serials(columns: Sequence[str], date_cells: str) -> Column:
    """Spreadsheet serials of the given cells as an array, null for rows without date cells."""
    cells = ", ".join(ident(c) for c in columns)
    return F.expr(f"CASE WHEN size({ident(date_cells)}) > 0 THEN transform(array({cells}), x -> {date_to_serial_sql('x')}) END")


def coerce_numeric_stripped(columns: Sequence[str], stripped: Sequence[str], date_cells: str, serials: str) -> list[Column]:
    """coerce_numeric of each column when ``stripped`` names it without edge white space and ``serials`` its ``date_serials``.

    Preparing both in an earlier projection keeps the generated code short. The JVM never
    compiles methods beyond 8,000 bytes of code and interprets them row by row.
    """
    return [F.expr(
        f"CASE WHEN coalesce(array_contains({ident(date_cells)}, {lit(raw)}), false)"
        f" THEN {ident(serials)}[{i}] ELSE {comma_decimal_sql(ident(cell), stripped=True)} END"
    ).alias(raw) for i, (raw, cell) in enumerate(zip(columns, stripped, strict=True))]


def coerce_numeric(c: str | Column, is_date_cell: Column | None = None, date_cells: str | None = None) -> Column:
    """Read a numeric sheet column: date cells give their serial, text takes comma decimals.

    ``is_date_cell`` flags date-typed cells; alternatively ``date_cells`` names the
    row's array of date-typed column names, which with a column name is evaluated in
    one SQL expression.
    """
    if isinstance(c, str) and date_cells is not None:
        x = ident(c)
        return F.expr(
            f"CASE WHEN coalesce(array_contains({ident(date_cells)}, {lit(c)}), false) THEN {date_to_serial_sql(x)}"
            f" ELSE {comma_decimal_sql(x)} END"
        )
    if date_cells is not None:
        raise ValueError("date_cells needs the column given by name")
    value = comma_decimal(c)
    if is_date_cell is None:
        return value
    return F.when(is_date_cell, date_to_serial(c)).otherwise(value)


def comma_decimal_only(c: str) -> Column:
    """Comma-decimal reading of a column that never holds date cells."""
    return comma_decimal(c)


def round_to_int(c: Column) -> Column:
    """Round half away from zero and cast to INT; null when out of range."""
    return F.round(c, 0).try_cast("int")
