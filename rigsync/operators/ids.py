"""Sequential ids for new rows, numbered per group from the group's largest id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows numbered together in one window partition; bounds the work of one task.
ID_BLOCK_ROWS = 65536


def high_water_mark(table: DataFrame, group: Sequence[str], id_col: str = "id") -> DataFrame:
    """Per group, the largest id (0 when a group has no id)."""
    return table.groupBy(*group).agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("max_id"))


def assign_sequential_ids(
    rows: DataFrame,
    group: Sequence[str],
    batch_order: Sequence[str],
    row_col: str,
    base: DataFrame,
    out: str = "new_id",
    raised: DataFrame | None = None,
) -> DataFrame:
    """Number rows per group as base + 1, 2, 3 ... in (batch_order, row_col) order.

    Each number is one more than the largest so far. ``raised`` names numbers that were taken
    otherwise between the batches (``group``, ``batch_order`` and ``taken``): rows of later
    batches stay above them.

    A global row_number would run in a single task. Rows are instead cut into blocks
    of at most ID_BLOCK_ROWS consecutive rows of one batch; the block sizes form a
    small table whose running sum gives each block its offset, and rows are numbered
    inside their block. ``base`` holds ``group`` and ``max_id``.
    """
    group, batch_order = list(group), list(batch_order)
    blocked = rows.withColumn("_block", F.floor(F.col(row_col) / ID_BLOCK_ROWS))
    block_key = [*group, *batch_order, "_block"]
    sizes = blocked.groupBy(*block_key).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group).orderBy(*batch_order, "_block").rowsBetween(Window.unboundedPreceding, -1)
    if raised is not None:
        # They take their place after all blocks of their batch, and hold no rows themselves.
        sizes = sizes.unionByName(raised.withColumn("_block", F.lit(2**62)).withColumn("_n", F.lit(0)), allowMissingColumns=True)
    else:
        sizes = sizes.withColumn("taken", F.lit(None).cast("bigint"))
    # A number taken after k rows lifts the base of all later rows to at least that number minus k.
    offsets = (
        sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)))
        .withColumn("_lifted", F.max(F.col("taken") - F.col("_offset")).over(running))
        .drop("_n", "taken")
    )
    inside = Window.partitionBy(*block_key).orderBy(row_col)
    return (
        blocked.join(offsets, block_key, "inner")
        .join(base, group, "left")
        .withColumn(
            out,
            F.greatest(F.coalesce(F.col("max_id"), F.lit(0)), F.col("_lifted")) + F.col("_offset") + F.row_number().over(inside),
        )
        .drop("_block", "_offset", "_lifted", "max_id")
    )
