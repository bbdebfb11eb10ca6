"""Column expressions: every cleaning step is a built-in Spark expression, no UDF."""

from rigsync.functions.dates import parse_day, parse_utc
from rigsync.functions.numbers import (
    coerce_numeric,
    comma_decimal,
    date_to_serial,
    plain_decimal,
    plain_integer,
    round_to_int,
)
from rigsync.functions.text import (
    TEMPLATE_MARKER,
    blank_to_null,
    drop_ws_and_underscores,
    is_blank,
    is_marker,
    strip_ws,
    tenant_code,
)

__all__ = [
    "TEMPLATE_MARKER",
    "blank_to_null",
    "coerce_numeric",
    "comma_decimal",
    "drop_ws_and_underscores",
    "is_blank",
    "is_marker",
    "parse_day",
    "plain_decimal",
    "plain_integer",
    "round_to_int",
    "strip_ws",
    "tenant_code",
]
