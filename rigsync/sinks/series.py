"""A series of published table sets, in which each load starts from the set before it.

Sets are numbered. A load reads the latest set when it begins and may publish only the next
number. Where another load took that number meanwhile, it is refused with ``Superseded``: its
tables would lack the other load's changes. Run it again, and it starts from the new set.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rigsync.plans.common import LoadResult
from rigsync.sinks import publish
from rigsync.sinks.load import carry_out


def _set_id(number: int) -> str:
    return f"set-{number:09d}"


def latest_number(spark: SparkSession, root: str) -> int:
    """Number of the latest complete set under ``root``, 0 before the first."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/published/runs/set-*/{publish.MARKER}")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return max((int(status.getPath().getParent().getName().removeprefix("set-")) for status in found), default=0)


def read_set(spark: SparkSession, root: str, number: int, *tables: str) -> dict[str, DataFrame]:
    """The named tables of a set; none for number 0, which stands for the state before any load."""
    if number == 0:
        return {}
    folder = publish.read_marker(spark, f"{root}/published", _set_id(number))
    return {table: spark.read.parquet(f"{folder}/{table}") for table in tables}


def load_next(spark: SparkSession, root: str, name: str, build: Callable[[dict[str, DataFrame]], LoadResult], tables: tuple[str, ...],
              now: dt.datetime, level: str = "INFO") -> int:
    """Carry out a load on the latest set and publish the next one; its number.

    ``build`` gets the named ``tables`` of the latest set, or nothing before the first.
    """
    number = latest_number(spark, root)
    carry_out(spark, name, lambda: build(read_set(spark, root, number, *tables)), root, now, level,
              put=lambda outputs: publish.publish_first(spark, outputs, f"{root}/published", _set_id(number + 1)))
    return number + 1
