"""Data-quality checks on raw tables. Each returns a DataFrame of findings, empty when clean.

Checks over rows are single aggregations per table (partial aggregation on
every executor, one small shuffle); the type check only reads schemas.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.lookup import has_at_most
from orderlens.session import materialize
from orderlens.sources import schemas

TYPE_FINDINGS_SCHEMA = "table_name string, column_name string, actual_data_type string, expected_data_type string"
REPORT_SCHEMA = ("check string, table_name string, column_name string, actual_type string, "
                 "expected_type string, finding_count bigint")


def _union(parts: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_types(spark: SparkSession, tables: Mapping[str, DataFrame],
                contract: Mapping[str, T.StructType] = schemas.RAW_CONTRACT) -> DataFrame:
    """Columns whose loaded type differs from the contract.

    Tables or columns absent from either side give no finding. Only schemas
    are read, so the result is built from metadata, not from rows.
    """
    rows = []
    for table, expected in contract.items():
        if table not in tables:
            continue
        actual = {f.name: f.dataType for f in tables[table].schema.fields}
        for f in expected.fields:
            if f.name in actual and actual[f.name] != f.dataType:
                rows.append((table, f.name, actual[f.name].simpleString(), f.dataType.simpleString()))
    return spark.createDataFrame(rows, TYPE_FINDINGS_SCHEMA)


def _hashable(df: DataFrame, name: str):
    """A column value normalized the way grouping compares it (one NaN, one zero)."""
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return F.when(F.isnan(c), F.lit(float("nan"))).when(c == 0, F.lit(0.0)).otherwise(c)
    return c


def _hash_candidates(df: DataFrame, max_broadcast: int) -> tuple[DataFrame, DataFrame]:
    """``df`` with a row hash ``_h``, and the hashes that occur more than once.

    The candidate hashes are few; they are stored once (so the size check and
    the join read the same set) and broadcast when their number is within
    ``max_broadcast``.
    """
    hashed = df.withColumn("_h", F.xxhash64(*[_hashable(df, c) for c in df.columns]))
    candidates = materialize(hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                             .where(F.col("_n") > 1).select("_h"))
    if has_at_most(candidates, max_broadcast):
        candidates = F.broadcast(candidates)
    return hashed, candidates


def repeated_rows(df: DataFrame, max_broadcast_candidates: int = 1_000_000) -> DataFrame:
    """The rows of ``df`` that have at least one exact copy, with a 64-bit row hash ``_h``.

    Exact repeats are rare, so rows are first counted by a hash of the whole
    row (8 bytes per row cross the network instead of the row); only rows whose
    hash occurs more than once are candidates. Candidates are then compared
    exactly by the caller, so hash collisions never change a result.
    """
    hashed, candidates = _hash_candidates(df, max_broadcast_candidates)
    return hashed.join(candidates, "_h", "left_semi")


def without_repeats(df: DataFrame, max_broadcast_candidates: int = 1_000_000) -> DataFrame:
    """``df`` with one copy of each distinct row (nulls equal nulls).

    Rows whose hash occurs once are kept as they are, without a shuffle; only
    the few hash candidates are deduplicated by their full contents.
    """
    hashed, candidates = _hash_candidates(df, max_broadcast_candidates)
    unique = hashed.join(candidates, "_h", "left_anti").drop("_h")
    repeated = hashed.join(candidates, "_h", "left_semi").drop("_h").distinct()
    return unique.unionByName(repeated)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row ``duplicate_rows``: members of all fully repeated groups (a pair counts 2).

    Nulls compare equal, as grouping treats them. Only hash candidates
    (``repeated_rows``) are grouped by their full contents.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    rows = repeated_rows(df)
    groups = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum(F.when(F.col("_n") > 1, F.col("_n"))).alias("duplicate_rows"))


def check_duplicates(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, duplicate_rows`` for every table with at least one repeated row."""
    parts = [duplicate_rows(df).select(F.lit(name).alias("table_name"), "duplicate_rows")
             for name, df in tables.items()]
    out = _union(parts, spark, "table_name string, duplicate_rows bigint")
    return out.where(F.col("duplicate_rows") > 0)


def _missing_expr(df: DataFrame, name: str):
    c = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return F.count_if(c.isNull() | F.isnan(c))
    return F.count_if(c.isNull())


def missing_counts(df: DataFrame) -> DataFrame:
    """``column_name, missing_count`` for every column: nulls, plus NaN in floating-point columns."""
    wide = df.agg(*[_missing_expr(df, c).alias(c) for c in df.columns])
    return wide.unpivot([], [F.col(f"`{c}`") for c in df.columns], "column_name", "missing_count")


def check_missing(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, missing_count`` for columns with at least one missing value."""
    parts = [missing_counts(df).select(F.lit(name).alias("table_name"), "column_name", "missing_count")
             for name, df in tables.items() if df.columns]
    out = _union(parts, spark, "table_name string, column_name string, missing_count bigint")
    return out.where(F.col("missing_count") > 0)


SANITY_RULES = {
    # check label -> column that must not be negative
    "Negative Price": "price",
    "Negative Freight Value": "freight_value",
}


def check_sanity(items: DataFrame, table: str = schemas.ORDER_ITEMS, rules: Mapping[str, str] = SANITY_RULES) -> DataFrame:
    """``check, table, count`` of order lines below zero per rule; zero and null pass."""
    wide = items.agg(*[F.count_if(F.col(col) < 0).alias(label) for label, col in rules.items()])
    long = wide.unpivot([], [F.col(f"`{label}`") for label in rules], "check", "count")
    return long.select("check", F.lit(table).alias("table"), F.col("count").cast("bigint")).where(F.col("count") > 0)


def validation_report(spark: SparkSession, tables: Mapping[str, DataFrame], lookup_table: str = schemas.CATEGORY,
                      contract: Mapping[str, T.StructType] = schemas.RAW_CONTRACT) -> DataFrame:
    """All findings of the type, duplicate, missing and sanity checks in one result.

    ``tables`` should already carry translated categories. The lookup table is
    consumed by translation and gets no findings.
    """
    checked = {k: v for k, v in tables.items() if k != lookup_table}
    null_s = F.lit(None).cast("string")
    types = check_types(spark, checked, contract).select(
        F.lit("type").alias("check"), "table_name", "column_name",
        F.col("actual_data_type").alias("actual_type"), F.col("expected_data_type").alias("expected_type"),
        F.lit(None).cast("bigint").alias("finding_count"))
    dups = check_duplicates(spark, checked).select(
        F.lit("duplicate").alias("check"), "table_name", null_s.alias("column_name"),
        null_s.alias("actual_type"), null_s.alias("expected_type"),
        F.col("duplicate_rows").alias("finding_count"))
    missing = check_missing(spark, checked).select(
        F.lit("missing").alias("check"), "table_name", "column_name",
        null_s.alias("actual_type"), null_s.alias("expected_type"),
        F.col("missing_count").alias("finding_count"))
    parts = [types, dups, missing]
    if schemas.ORDER_ITEMS in checked:
        parts.append(check_sanity(checked[schemas.ORDER_ITEMS]).select(
            "check", F.col("table").alias("table_name"), null_s.alias("column_name"),
            null_s.alias("actual_type"), null_s.alias("expected_type"), F.col("count").alias("finding_count")))
    return _union(parts, spark, REPORT_SCHEMA)


def orphan_count(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                 skip_null: bool = False) -> DataFrame:
    """One row ``orphan_rows``: child rows whose key finds no parent row (exact match).

    Child rows are counted per key first, so a key that many rows share crosses
    the network as a few partial counts.
    """
    c = child.select(F.col(child_key).alias("_k"))
    if skip_null:
        c = c.where(F.col("_k").isNotNull())
    counts = c.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_key).alias("_k")).distinct()
    return counts.join(keys, "_k", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_rows"))
