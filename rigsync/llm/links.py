"""Connected components of a table of links between ids."""

from __future__ import annotations

import gc
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """node and component: each linked id with the smallest id it can reach.

    ``links`` has two id columns, in any order and with repeats; rows with a null and links
    of an id to itself are ignored. Ids that are the smallest of their component, and ids
    without links, have no row.

    Each step points every neighbour of an id at the smallest id around it (first those
    above it, then those below), which turns each component into a star in a number of
    steps that grows with the logarithm of its width. Minima are combined before each
    shuffle and steps are cut with checkpoints, so neither a very connected id nor a lost
    executor hurts. ``keep`` writes the edges of a step and reads them back, instead of a
    checkpoint.
    """
    a, b = links.columns
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct())
    edges, settled = _settle(edges, keep)
    while not settled:
        both = _both_ways(edges)
        least = both.groupBy("node").agg(F.min("component").alias("least")).select(F.struct("node").alias("of"), F.least("node", "least").alias("least"))
        above = (both.join(least, F.struct("node") == F.col("of")).where("component > node")
                 .select(F.col("component").alias("node"), F.col("least").alias("component")).distinct())
        least = above.groupBy("node").agg(F.min("component").alias("least")).select(F.struct("node").alias("of"), "least")
        joined = above.join(least, F.struct("node") == F.col("of"))
        below = joined.select("node", F.col("least").alias("component")).unionByName(
            joined.where("component > least").select(F.col("component").alias("node"), F.col("least").alias("component"))).distinct()
        edges, settled = _settle(below, keep)
        both = least = above = joined = below = None  # or the step's shuffles stay on disk during the next
        release(edges)
    return edges


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))


def _settle(edges: DataFrame, keep: Callable[[DataFrame], DataFrame] | None) -> tuple[DataFrame, bool]:
    """The edges written to the shared folder, and whether they are stars: an id next to a smaller one has no other neighbour."""
    edges = (keep or checkpointed)(edges)
    around = _both_ways(edges).groupBy("node").agg(F.count("*").alias("n"), F.min("component").alias("least"))
    return edges, around.where("n > 1 AND least < node").agg(F.count("*")).first()[0] == 0


def checkpointed(edges: DataFrame, parts: int | None = None) -> DataFrame:
    """The edges written to the shared folder, in at most ``parts`` files.

    Each file takes a task of its own, so small tables should have few.
    """
    edges = (edges.coalesce(parts) if parts else edges).checkpoint()
    # A checkpoint keeps the estimated size, which each join squares; without it, planning stays short.
    spark = edges.sparkSession
    return DataFrame(spark._jsparkSession.createDataFrame(edges._jdf.toJavaRDD(), edges._jdf.schema()), spark)


def release(df: DataFrame) -> None:
    """Let Spark delete the shuffles and checkpoints of steps that are done.

    It does so when the driver collects its garbage, which a driver with much memory may not
    do before the disks are full.
    """
    gc.collect()
    df.sparkSession._jvm.System.gc()
