"""Text cleaning shared by every load: white-space stripping, blanks, the template marker."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigsync.functions.sql import ident, lit

# Characters counted as white space when stripping keys and headers: every Unicode
# white-space character (tab to carriage return, space, next line, no-break space,
# ogham space, en quad to hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space) plus the separators U+001C to U+001F.
WS_CLASS = (
    r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
_EDGE_WS = f"^[{WS_CLASS}]+|[{WS_CLASS}]+$"
# The same characters as a plain set, for trimming without a regular expression.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_ANY_WS_OR_UNDERSCORE = f"[{WS_CLASS}_]+"

# The text users type in the first data row of a template to prove they kept it.
TEMPLATE_MARKER = "COPIAFORMATO"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_sql(x: str) -> str:
    """SQL text stripping white space of every kind from both ends of ``x``."""
    return f"trim(BOTH {lit(WS_CHARS)} FROM {x})"


def marker_sql(x: str) -> str:
    return f"coalesce(upper({strip_sql(x)}) = {lit(TEMPLATE_MARKER)}, false)"


def blank_sql(x: str) -> str:
    return f"({x} IS NULL OR {strip_sql(x)} = '')"


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of every kind; case and inner text stay."""
    if isinstance(c, str):
        return F.expr(strip_sql(ident(c)))
    return F.btrim(c, F.lit(WS_CHARS))


def drop_ws_and_underscores(c: str | Column) -> Column:
    """Remove every white-space character and underscore (the preview's header key)."""
    return F.regexp_replace(col_(c), _ANY_WS_OR_UNDERSCORE, "")


def is_blank(c: str | Column) -> Column:
    """True for null, empty or white-space-only cells ("not provided")."""
    if isinstance(c, str):
        return F.expr(blank_sql(ident(c)))
    return c.isNull() | (strip_ws(c) == F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    """Null for blank cells, otherwise the cell exactly as typed (untrimmed)."""
    c = col_(c)
    return F.when(~is_blank(c), c)


def is_marker(c: str | Column) -> Column:
    """True when the stripped, upper-cased key is the template marker; false for null."""
    if isinstance(c, str):
        return F.expr(marker_sql(ident(c)))
    return F.coalesce(F.upper(strip_ws(c)) == F.lit(TEMPLATE_MARKER), F.lit(False))


def tenant_code(c: str | Column) -> Column:
    """Company as typed to tenant code: full Unicode upper case, spaces to underscores.

    No trimming, so doubled or padded spaces give distinct codes.
    """
    return F.translate(F.upper(col_(c)), " ", "_")
