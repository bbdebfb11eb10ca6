"""Bounded label lists for issue messages: a total plus at most N labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Labels listed per issue; the rest are only counted.
LABEL_LIMIT = 25


def bounded_labels(
    df: DataFrame,
    group: Sequence[str],
    label: Column,
    order: Sequence[Column],
    limit: int = LABEL_LIMIT,
    total: Column | None = None,
) -> DataFrame:
    """Per group: ``total`` (rows, or the given aggregate) and the first ``limit`` labels by ``order``.

    The rank filter lets Spark keep only the top rows per group on each map task
    before the shuffle, so a huge group never travels whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.select(*group, label.alias("_label"), F.row_number().over(w).alias("_rn"))
    top = (
        ranked.where(F.col("_rn") <= limit)
        .groupBy(*group)
        .agg(F.array_sort(F.collect_list(F.struct("_rn", "_label"))).alias("_top"))
        .select(*group, F.transform("_top", lambda x: x["_label"]).alias("labels"))
    )
    counts = df.groupBy(*group).agg((total if total is not None else F.count(F.lit(1))).alias("total"))
    return counts.join(top, list(group), "left")
