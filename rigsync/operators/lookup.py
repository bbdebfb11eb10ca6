"""Lookups of names in a dimension: ids, unmatched names, new versus existing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(columns: Sequence[str]) -> Column:
    """Several key columns as one struct.

    A join on it shuffles both sides anew, even one that was just grouped by the same
    columns, and only then can adaptive execution split a key that holds very many rows.
    Null parts compare as equal inside a struct, so one side must hold none.
    """
    return F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(columns)])


def id_dimension(dim: DataFrame, keys: Sequence[str], id_col: str, out: str | None = None) -> DataFrame:
    """One row per key with its largest non-null id; a key stored twice never multiplies rows."""
    return (
        dim.where(F.col(id_col).isNotNull())
        .groupBy(*keys)
        .agg(F.max(id_col).alias(out or id_col))
    )


def resolve_ids(rows: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]], id_col: str, out: str) -> DataFrame:
    """Left-join each row to the largest non-null id of its exact key; null when none.

    ``on`` pairs row columns with dimension columns. Names compare as text, exactly.
    """
    dim_keys = [d for _, d in on]
    ids = id_dimension(dim.dropna(subset=dim_keys), dim_keys, id_col, out).select(row_key(dim_keys).alias("_key"), out)
    return rows.join(ids, row_key([r for r, _ in on]) == F.col("_key"), "left").drop("_key")


def split_new_existing(rows: DataFrame, table: DataFrame, on: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """(new, existing): rows whose exact key the table lacks, and rows it has."""
    keys = table.select(*[F.col(t).alias(f"_k{i}") for i, (_, t) in enumerate(on)]).distinct()
    cond = [rows[r] == keys[f"_k{i}"] for i, (r, _) in enumerate(on)]
    return rows.join(keys, cond, "left_anti"), rows.join(keys, cond, "left_semi")
