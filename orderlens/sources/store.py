"""Stored tables: whole-table replacement, keyed merges, CSV export and JDBC.

Stored tables are Parquet folders. Tables that take merges are divided by a hash
of their key, so that a merge touches only the parts its keys belong to.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.session import checkpoint_dir, materialize
from orderlens.sources.tables import bind_schema


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's stored tables inside the cluster's shared checkpoint folder.

    Without a configured folder, a single-machine session (``local`` master)
    gets a fresh temporary folder; a cluster session raises, since a
    machine-local folder is not visible to its executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if not base:
        if spark.sparkContext.master.startswith("local"):
            return tempfile.mkdtemp(prefix=f"orderlens-{name}-")
        raise RuntimeError("no shared folder: set spark.checkpoint.dir or pass an output folder")
    return os.path.join(base, "orderlens", f"{name}-{uuid.uuid4().hex[:12]}")


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` whole, schema included."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


BUCKET = "bucket_of_"
ROWS_PER_BUCKET, FEWEST_BUCKETS = 1_000_000, 64


def merge_by_key(spark: SparkSession, path: str, updates: DataFrame, key: str | list[str],
                 delete_missing: bool = False, buckets: int | None = None) -> DataFrame:
    """Merge ``updates`` into the stored table at ``path`` and return the stored result.

    Rows of ``updates`` replace stored rows with the same key, new keys are
    inserted and, with ``delete_missing``, stored keys absent from ``updates``
    are removed. ``updates`` is reduced to one row per key first (rows sharing
    a key are expected to be copies). Merging the same updates again changes
    nothing.

    The table is kept in folders by a hash of the key, and a merge reads and rewrites
    only the folders that its keys fall in. Their number is fixed by the first merge: ``buckets``, or one for
    each million rows, at least 64. The old files of a folder stay until all new ones are written. With
    ``delete_missing`` the table holds nothing but the updates afterwards, so it is replaced whole.
    """
    keys = [key] if isinstance(key, str) else list(key)
    fresh = materialize(updates.dropDuplicates(keys))
    current = read_stored(spark, path)
    mark = next((c for c in current.columns if c.startswith(BUCKET)), None) if current is not None else None
    if current is not None and mark is None:
        raise ValueError(f"the table at {path} was not written by a merge")
    if mark is None:
        mark = f"{BUCKET}{buckets or max(FEWEST_BUCKETS, fresh.count() // ROWS_PER_BUCKET)}"
    placed = fresh.withColumn(mark, F.pmod(F.xxhash64(*keys), F.lit(int(mark.removeprefix(BUCKET)))).cast("int"))
    merged = placed
    if current is not None and not delete_missing:
        touched = [row[0] for row in placed.select(mark).distinct().collect()]
        kept = current.where(F.col(mark).isin(touched)).join(fresh.select(*keys), keys, "left_anti")
        merged = kept.unionByName(placed).select(*current.columns)
    (merged.repartition(mark).write.mode("overwrite").partitionBy(mark)
     .option("partitionOverwriteMode", "static" if delete_missing else "dynamic").parquet(path))
    return spark.read.schema(merged.schema).parquet(path).drop(mark)


# Text comes back as it was: quotes are doubled, blanks stay, and null differs from empty text.
CSV_FORM = {"header": True, "escape": '"', "nullValue": "\\N", "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a small result as a folder with one CSV file; dates as ``yyyy-MM-dd``, nulls as ``\\N``."""
    df.coalesce(1).write.mode("overwrite").options(**CSV_FORM, dateFormat="yyyy-MM-dd").csv(path)


def read_csv_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV result folder back, binding columns by name to ``schema``."""
    raw = spark.read.options(**CSV_FORM, multiLine=True).csv(path)
    return bind_schema(raw, schema, strict_types=True)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace a relational database table whole (schema included) with ``df``."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a relational database table."""
    return spark.read.jdbc(url, table, properties=properties or {})


def row_counts(named: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """``name_col, row_count``: one aggregation per DataFrame, combined by ``unionByName``."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_col), "row_count")
             for n, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
