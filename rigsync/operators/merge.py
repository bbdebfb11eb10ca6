"""Keyed merges of many batches into a target table, as pure DataFrame functions.

Each function returns the new target and equals applying the batches one after
another in their order. Rows carry their batch order in a column so that the
whole history is merged in one distributed job rather than a loop over files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsync.operators.dedup import keep_last
from rigsync.operators.lookup import row_key


def replace_by_key(
    target: DataFrame,
    source: DataFrame,
    key: str,
    batch_order: str,
    scope: Sequence[str] = ("tenant",),
    target_key: str | None = None,
) -> DataFrame:
    """Delete every target row whose key a batch names, then append all of that batch's rows.

    Over many batches: per scope and non-null key, the rows of the latest batch naming
    it remain (repeats included), otherwise the stored rows. Null-key source rows are
    appended by every batch and never deleted, exactly as repeated loads would do.
    ``source`` must hold the target's columns plus ``batch_order``.
    """
    target_key = target_key or key
    scope = list(scope)
    latest = (
        source.where(F.col(key).isNotNull())
        .groupBy(*scope, F.col(key).alias(target_key))
        .agg(F.max(batch_order).alias("_latest"))
    )
    stored = target.withColumn(batch_order, F.lit(None).cast(source.schema[batch_order].dataType))
    incoming = source.withColumnRenamed(key, target_key) if key != target_key else source
    both = stored.unionByName(incoming, allowMissingColumns=True)
    # A stored row survives when no batch names its key; an incoming row when its
    # batch is the latest naming its key. Null keys never match, so they all stay.
    keys = [*scope, target_key]
    latest = latest.dropna(subset=keys).select(row_key(keys).alias("_key"), "_latest")
    kept = both.join(latest, row_key(keys) == F.col("_key"), "left").where(
        F.col("_latest").isNull() | (F.col(batch_order) == F.col("_latest"))
    )
    return kept.drop("_latest", "_key", batch_order)


def upsert_by_keys(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Per composite key the last source row replaces or inserts the whole target row.

    Rows with a null key part are dropped first; columns the source lacks become
    null. The key is the target's primary key (one stored row per key). Target and
    source rows meet in a single keyed aggregation: a source row always outranks
    the stored one and later source rows outrank earlier ones, so one shuffle does
    the deduplication, the delete and the insert. Re-applying a source changes nothing.
    """
    keys, order = list(keys), list(order)
    columns = target.columns
    rank = F.struct(F.lit(1).alias("_src"), *[F.col(c) for c in order]).alias("_rank")
    src = source.dropna(subset=keys).select(
        *[(F.col(c) if c in source.columns else F.lit(None)).cast(target.schema[c].dataType).alias(c) for c in columns],
        rank,
    )
    stored_rank = F.struct(F.lit(0).alias("_src"), *[F.lit(None).cast(source.schema[c].dataType).alias(c) for c in order])
    stored = target.select(*columns, stored_rank.alias("_rank"))
    return keep_last(stored.unionByName(src), keys, ["_rank"]).select(*columns)


def patch_by_key(
    target: DataFrame,
    patches: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order: Column,
) -> DataFrame:
    """Overwrite, on every matching target row, each column with its last non-null patch value.

    ``patches`` holds the keys and, per column, the typed value or null where the
    cell was blank, invalid or absent. Null never overwrites and nothing is inserted.
    """
    keys = list(keys)
    last = patches.groupBy(*keys).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"_p_{c}") for c in columns]
    )
    joined = target.join(last, keys, "left")
    return joined.select(
        *[
            (F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) if c in columns else F.col(c))
            for c in target.columns
        ]
    )


def append_rows(target: DataFrame, rows: DataFrame, types: Mapping[str, str] | None = None) -> DataFrame:
    """Append rows conformed to the target's columns; nothing is deleted or deduplicated."""
    types = types or {f.name: f.dataType.simpleString() for f in target.schema.fields}
    conformed = rows.select(
        *[(F.col(c).cast(types[c]) if c in rows.columns else F.lit(None).cast(types[c])).alias(c) for c in target.columns]
    )
    return target.unionByName(conformed)
