"""Helpers to write a cell function once as Spark SQL text.

A whole expression then reaches the JVM in one call; building it operator by
operator from Python costs a round trip per operator, which dominates the time
to construct wide cleaning plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_expr(text: str) -> Column:
    return F.expr(text)
