"""Carrying out a load, and publishing that survives crashes, on small data made up for the tests."""

import pytest
from pyspark.sql import functions as F

from rigsync.operators.lookup import resolve_ids
from rigsync.plans.common import LoadResult
from rigsync.sinks import publish
from rigsync.sources.tables import Tables, content_id

ISSUES = ("upload_id long, tenant string, sheet string, stage string, rule string, severity string, column string, "
          "total long, labels array<string>, message string")
SUMMARY = "upload_id long, tenant string, table string, status string, reason string, rows long"


def result_of(spark, second):
    issues = spark.createDataFrame([(1, "NORTE", "ESP", "data", "check", "warning", "well", 2, ["A", "B"], "seen twice")], ISSUES)
    summary = spark.createDataFrame([(1, "NORTE", "first", "applied", None, 3)], SUMMARY)
    return LoadResult("demo", tables={"first": spark.range(3), "second": second}, files=spark.range(1), issues=issues, summary=summary)


def test_a_crash_while_marking_does_not_block_the_next_attempt(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    with monkeypatch.context() as m:
        m.setattr(publish, "_marker_path", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish.publish(spark, {"t": spark.range(2)}, root, "run")
    publish.publish(spark, {"t": spark.range(4)}, root, "run")
    assert publish.read_published(spark, root, "run", "t").count() == 4
    publish.publish(spark, {"t": spark.range(9)}, root, "run")
    assert publish.read_published(spark, root, "run", "t").count() == 4


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    schema = spark.range(1).schema
    assert Tables(spark, str(tmp_path)).optional("nothing", schema).count() == 0
    (tmp_path / "half.parquet").mkdir()
    (tmp_path / "half.parquet" / "part-0.parquet").write_bytes(b"PAR1 made up, cut off")
    with pytest.raises(Exception, match="(?i)parquet|footer|schema"):
        Tables(spark, str(tmp_path)).optional("half", schema).count()


def test_the_content_of_a_folder_has_its_own_id(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/a.parquet")
    first = content_id(spark, str(tmp_path))
    assert first == content_id(spark, str(tmp_path))
    spark.range(4000).write.mode("overwrite").parquet(f"{tmp_path}/a.parquet")
    assert content_id(spark, str(tmp_path)) != first


def test_a_well_with_very_many_rows_is_split(spark):
    changed = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 2 == 0, "HOT").otherwise(F.col("id").cast("string")).alias("well"), F.lit("T").alias("tenant"), "id")
        wells = spark.range(0, 20_000).select(F.col("id").cast("string").alias("name"), F.lit("T").alias("tenant"), "id").union(
            spark.createDataFrame([("HOT", "T", 7), (None, "T", 8)], "name string, tenant string, id long"))
        found = resolve_ids(rows, wells, [("tenant", "tenant"), ("well", "name")], "id", "entity")
        assert len(found.where("entity = 7").collect()) == 30_001 and found.count() == 60_000
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
