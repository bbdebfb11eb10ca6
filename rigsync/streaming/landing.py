"""Watch a landing folder of upload records and apply each arriving file with its load.

Every micro-batch of newly landed upload records is staged once; then all five
loads are replayed over the uploads landed so far, in arrival order, and every
tenant table is published as one set under the batch id. Sheet rows of uploads
that have not landed yet are ignored, because every load joins rows to uploads.
A restart resumes from the checkpoint; a replayed batch id changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rigsync.plans import history
from rigsync.sinks.publish import publish
from rigsync.sources.tables import Tables
from rigsync.streaming.staging import batch_published, file_stream, latest_published, stage_batch, staged_rows


def apply_landed(spark: SparkSession, tables: Tables, root: str, schema, as_of: dt.datetime,
                 batch: DataFrame, batch_id: int) -> None:
    if batch_published(spark, root, batch_id):
        return
    stage_batch(spark, batch, root, batch_id)
    landed = staged_rows(spark, root, schema).dropDuplicates(["upload_id"])
    result = history.replay(tables.with_tables(uploads=landed), as_of)
    publish(spark, result.outputs(), f"{root}/published", f"batch-{batch_id:012d}")


def run_landing_ingest(spark: SparkSession, landing: str, tables: Tables, root: str, as_of: dt.datetime) -> DataFrame:
    """Apply every upload record in the landing folder; returns the latest per-file summary."""
    schema = tables.uploads.schema
    stream = file_stream(spark, landing, "uploads", schema)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: apply_landed(spark, tables, root, schema, as_of, df, bid))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    summary = latest_published(spark, root, "summary")
    if summary is None:
        return history.replay(tables.with_tables(uploads=staged_rows(spark, root, schema)), as_of).summary
    return summary
