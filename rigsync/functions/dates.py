"""Date and instant readers with fixed format lists (never guessed from other rows)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigsync.functions.sql import ident, lit
from rigsync.functions.text import strip_sql, strip_ws

# Day cells: ISO day, ISO day with a time after a space or 'T', or month-first
# day with one- or two-digit month and day.
_ISO_DAY = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?$"
_US_DAY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

# Instants: ISO or month-first day, optional time (HH:mm or HH:mm:ss with an optional
# fraction) after a space or 'T', optional 'Z' or +HH:MM / -HH:MM offset. No offset means UTC.
_INSTANT = (
    r"^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}))"
    r"(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


# Canonical text every accepted instant is rewritten to before parsing.
INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_ISO_DAY_STRICT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"


def parse_day_sql(x: str, stripped: bool = False) -> str:
    s = x if stripped else strip_sql(x)
    us = lit(_US_DAY)

    def g(i: int) -> str:
        return f"regexp_extract({s}, {us}, {i})"

    return (
        f"CASE WHEN {s} RLIKE {lit(_ISO_DAY_STRICT)} THEN try_to_date(substr({s}, 1, 10), 'yyyy-MM-dd')"
        f" WHEN {s} RLIKE {us} THEN try_to_date(concat({g(3)}, '-', lpad({g(1)}, 2, '0'), '-',"
        f" lpad({g(2)}, 2, '0')), 'yyyy-MM-dd') END"
    )


def parse_utc_sql(x: str) -> str:
    s = strip_sql(x)
    p = lit(_INSTANT)

    def g(i: int) -> str:
        return f"regexp_extract({s}, {p}, {i})"

    iso = f"({g(1)} <> '')"

    def pick(a: str, b: str) -> str:
        return f"CASE WHEN {iso} THEN {a} ELSE {b} END"

    def clock(i: int) -> str:
        return f"CASE WHEN {g(i)} = '' THEN '00' ELSE {g(i)} END"

    text = (
        f"concat({pick(g(1), g(6))}, '-', lpad({pick(g(2), g(4))}, 2, '0'), '-', lpad({pick(g(3), g(5))}, 2, '0'),"
        f" 'T', {clock(7)}, ':', {clock(8)}, ':', {clock(9)}, '.', substr(rpad({g(10)}, 6, '0'), 1, 6),"
        f" CASE WHEN {g(11)} IN ('', 'Z') THEN '+00:00' ELSE {g(11)} END)"
    )
    return f"CASE WHEN {s} RLIKE {p} THEN try_to_timestamp({text}, {lit(INSTANT_FORMAT)}) END"


def _grp(s: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(s, pattern, i)


def _ymd_date(y: Column, m: Column, d: Column) -> Column:
    text = F.format_string("%s-%s-%s", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_day_stripped(c: str) -> Column:
    """parse_day of a column that already holds the cell without edge white space."""
    return F.expr(parse_day_sql(ident(c), stripped=True))


def parse_day(c: str | Column) -> Column:
    """Calendar day of a cell, or null when it matches no accepted format or is impossible."""
    if isinstance(c, str):
        return F.expr(parse_day_sql(ident(c)))
    s = strip_ws(c)
    iso_time_ok = F.when(
        _grp(s, _ISO_DAY, 4) == "", F.lit(True)
    ).otherwise(
        (_grp(s, _ISO_DAY, 4).cast("int") < 24)
        & (_grp(s, _ISO_DAY, 5).cast("int") < 60)
        & (_grp(s, _ISO_DAY, 6).cast("int") < 60)
    )
    iso = F.when(
        s.rlike(_ISO_DAY) & iso_time_ok,
        _ymd_date(_grp(s, _ISO_DAY, 1), _grp(s, _ISO_DAY, 2), _grp(s, _ISO_DAY, 3)),
    )
    us = F.when(
        s.rlike(_US_DAY),
        _ymd_date(_grp(s, _US_DAY, 3), _grp(s, _US_DAY, 1), _grp(s, _US_DAY, 2)),
    )
    return F.coalesce(iso, us)


def parse_utc(c: str | Column) -> Column:
    """UTC instant of a cell; values without an offset are UTC, offsets are converted."""
    if isinstance(c, str):
        return F.expr(parse_utc_sql(ident(c)))
    s = strip_ws(c)

    def g(i: int) -> Column:
        return _grp(s, _INSTANT, i)

    iso = g(1) != ""
    year = F.when(iso, g(1)).otherwise(g(6))
    month = F.when(iso, g(2)).otherwise(g(4))
    day = F.when(iso, g(3)).otherwise(g(5))
    hour = F.when(g(7) == "", "00").otherwise(g(7))
    minute = F.when(g(8) == "", "00").otherwise(g(8))
    second = F.when(g(9) == "", "00").otherwise(g(9))
    fraction = F.substring(F.rpad(g(10), 6, "0"), 1, 6)
    offset = F.when(g(11).isin("", "Z"), "+00:00").otherwise(g(11))
    text = F.format_string(
        "%s-%s-%sT%s:%s:%s.%s%s",
        year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"), hour, minute, second, fraction, offset,
    )
    return F.when(s.rlike(_INSTANT), F.try_to_timestamp(text, F.lit(INSTANT_FORMAT)))
