"""Row filters and projections used by every load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsync.functions.text import is_blank, is_marker, strip_ws


def drop_template_rows(df: DataFrame, key: str) -> DataFrame:
    """Remove marker rows wherever they stand. Null and blank keys stay."""
    return df.where(~is_marker(key))


def drop_missing_keys(df: DataFrame, keys: Sequence[str], blank_counts: bool = False) -> DataFrame:
    """Remove rows with a null key part; with ``blank_counts`` white-space-only keys go too."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & (~is_blank(k) if blank_counts else F.col(k).isNotNull())
    return df.where(cond)


def usable_key(key: Column) -> Column:
    """Stripped key when it is non-blank and no marker, else null (insert-load key cleaning)."""
    stripped = strip_ws(key)
    return F.when(stripped.isNotNull() & (stripped != "") & ~is_marker(stripped), stripped)


def stamp_constants(df: DataFrame, values: Mapping[str, object], types: Mapping[str, str] | None = None) -> DataFrame:
    """Overwrite columns with fixed values, whatever the sheet held."""
    types = types or {}
    cols = {}
    for name, value in values.items():
        c = value if isinstance(value, Column) else F.lit(value)
        cols[name] = c.cast(types[name]) if name in types else c
    return df.withColumns(cols)


def route_by_value(df: DataFrame, column: str, routes: Mapping[str, str], route_col: str = "route") -> DataFrame:
    """Tag each row with the destination its exact value selects; other rows are dropped."""
    expr = None
    for value, dest in routes.items():
        expr = (F.when(F.col(column) == value, dest) if expr is None else expr.when(F.col(column) == value, dest))
    return df.withColumn(route_col, expr).where(F.col(route_col).isNotNull())


def drop_all_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove rows where every listed column is null."""
    return df.dropna(how="all", subset=list(columns))
