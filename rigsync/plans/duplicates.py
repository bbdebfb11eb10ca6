"""Reunite the daily history of wells that the well master holds twice.

Loads write under one id per well name. Rows written earlier under another id of the same
well are stranded: no load reaches them any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsync.operators.lookup import id_dimension, row_key

PLACE = ("table", "tenant", "entityid", "docdate")


def stranded_ids(wellheader: DataFrame) -> DataFrame:
    """tenant, moved_from and live_id: each id that no load writes to, with the id its well is loaded under."""
    live = id_dimension(wellheader, ["tenant", "wellname"], "entityid", "live_id")
    held = wellheader.where("entityid is not null").select("tenant", "wellname", F.col("entityid").alias("moved_from")).distinct()
    in_use = live.select("tenant", F.col("live_id").alias("moved_from")).distinct()
    return (held.join(live, ["tenant", "wellname"]).join(in_use, ["tenant", "moved_from"], "left_anti")
            .groupBy("tenant", "moved_from").agg(F.max("live_id").alias("live_id")))


def moved_rows(daily: DataFrame, stranded: DataFrame) -> DataFrame:
    """The rows under stranded ids at their new place, with ``stays``: false where they give way to another row.

    ``daily`` has the daily tables with a ``table`` column. A row already at the place wins,
    then the row from the largest stranded id.
    """
    ids = stranded.select(row_key(["tenant", "moved_from"]).alias("_id"), "moved_from", "live_id")
    moved = daily.join(ids, row_key(["tenant", "entityid"]) == F.col("_id")).drop("_id", "entityid").withColumnRenamed("live_id", "entityid")
    best = moved.groupBy(*PLACE).agg(F.max("moved_from").alias("_best"))
    # Of the large tables only rows at a place that something moves to are shuffled on.
    taken = daily.select(row_key(PLACE).alias("_place")).join(best.select(row_key(PLACE).alias("_place")), "_place", "left_semi").distinct()
    return (moved.join(best, list(PLACE)).join(taken.withColumn("_taken", F.lit(True)), row_key(PLACE) == F.col("_place"), "left")
            .withColumn("stays", F.col("_taken").isNull() & (F.col("moved_from") == F.col("_best"))).drop("_best", "_place", "_taken"))


def reunited(daily: DataFrame, stranded: DataFrame, moved: DataFrame) -> DataFrame:
    """The daily tables with the moved rows that stay; ``moved_from`` is null for all others."""
    ids = stranded.select(row_key(["tenant", "moved_from"]).alias("_id"))
    others = daily.join(ids, row_key(["tenant", "entityid"]) == F.col("_id"), "left_anti")
    return others.unionByName(moved.where("stays").drop("stays"), allowMissingColumns=True)
