"""Table sets that readers see change all at once.

Each run writes its tables to a folder of its own. Only when all are complete is the folder named in a small
log, in one atomically added file. Readers follow the newest entry, so they see the tables of one run or of the
one before, never a mixture, and a run that fails at any table changes nothing for them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "published"
LOG_SCHEMA = "number long, version string"


class Version:
    """The tables of one run, invisible to readers of ``root`` until ``publish``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root, self.name = spark, root, uuid.uuid4().hex
        self.tables: dict[str, DataFrame] = {}

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of this run and return it as stored."""
        path = _table_path(self.root, self.name, name)
        df.write.parquet(path)
        self.tables[name] = self.spark.read.schema(df.schema).parquet(path)
        return self.tables[name]

    def publish(self) -> None:
        """Let readers see this run's tables instead of those before."""
        number, _ = _newest(self.spark, self.root) or (0, None)
        entry = self.spark.createDataFrame([(number + 1, self.name)], LOG_SCHEMA).coalesce(1)
        entry.write.mode("append").parquet(os.path.join(self.root, LOG))


def _table_path(root: str, version: str, name: str) -> str:
    return os.path.join(root, "versions", version, name)


def _newest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(root, LOG))
    except AnalysisException:
        return None
    newest = log.agg(F.max(F.struct("number", "version")).alias("entry")).first().entry
    return newest and tuple(newest)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the newest published run; raises ``LookupError`` when none was published."""
    newest = _newest(spark, root)
    if newest is None:
        raise LookupError(f"nothing published in {root}")
    return spark.read.parquet(_table_path(root, newest[1], name))
