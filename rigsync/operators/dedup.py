"""Order-aware deduplication written as aggregations.

``max_by``/``min_by`` over a struct are partially aggregated before the shuffle, so a
key holding a large share of the rows is combined on every map task instead of
being sorted in one task as a window would be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(order: Sequence[str] | Column) -> Column:
    return order if isinstance(order, Column) else F.struct(*[F.col(c) for c in order])


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str] | Column) -> DataFrame:
    """One row per key: the one last by ``order``, whatever its values. Silent."""
    values = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), _order(order)).alias("_w"))
        .select(*keys, "_w.*")
    )


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] | Column) -> DataFrame:
    """One row per key: the first by ``order``, plus ``repeats``, the other rows of the key."""
    values = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*values), _order(order)).alias("_w"), (F.count(F.lit(1)) - 1).alias("repeats"))
        .select(*keys, "_w.*", "repeats")
    )
