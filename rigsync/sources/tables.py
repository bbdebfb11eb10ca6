"""Access to the input and tenant tables stored as Parquet under one folder."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

INPUT_TABLES = ("uploads", "production_rows", "config_rows", "valve_rows", "header_rows")
TENANT_TABLES = (
    "wellheader",
    "welltest",
    "sumdailyproduction",
    "docwellheadpressures",
    "dbesp",
    "dbgl",
    "installrecordgl",
)


class Tables:
    """Lazy handles on ``<folder>/<name>.parquet``.

    Attribute access returns a fresh DataFrame over the file, so column pruning and
    filter pushdown apply to each use separately. ``overrides`` lets a caller swap in
    any DataFrame (a stream micro-batch, a catalog table, a JDBC read) under a name.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.overrides = dict(overrides or {})
        self._memo: dict[str, DataFrame] = {}

    def memo(self, name: str, build) -> DataFrame:
        """Build a derived frame once per ``Tables`` and reuse the same plan everywhere."""
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def optional(self, name: str, schema: StructType) -> DataFrame:
        """The named table, or an empty one with ``schema`` when none is stored yet."""
        if name in self.overrides:
            return self.overrides[name]
        try:
            return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        except AnalysisException as error:
            if not missing(error):
                raise
            return self.spark.createDataFrame([], schema)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self.overrides)
        merged.update(frames)
        return Tables(self.spark, self.folder, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)



def missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is stored there; any other failure must not pass for that."""
    return error.getCondition() == "PATH_NOT_FOUND"


def content_id(spark: SparkSession, folder: str) -> str:
    """Changes whenever a table under ``folder`` is rewritten: sizes and times of the stored files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*.parquet*")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for status in files.globStatus(path) or []:
        size = files.getContentSummary(status.getPath()).getLength() if status.isDirectory() else status.getLen()
        found.append(f"{status.getPath().getName()}|{size}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]
