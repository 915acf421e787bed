"""Reading the shop tables: one Parquet (or CSV) file or folder per table.

Functions take the folder that holds the tables; nothing here names a
particular data location.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources import schemas


class MissingColumnError(ValueError):
    """A declared column is absent from a loaded table."""


class MissingInputError(FileNotFoundError):
    """A table's file is absent or unreadable."""


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(base_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet",
               schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read one table by name from ``base_dir``; raises ``MissingInputError`` when unreadable.

    With ``schema`` the declared columns are read by name and no schema is
    inferred from the files; without it the stored schema is used as found.
    """
    path = table_path(base_dir, name, fmt)
    try:
        if fmt == "csv":
            return read_csv(spark, path, schema, multi_line)
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)
    except Exception as exc:  # an absent path surfaces as an analysis error
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(path) from exc
        raise


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read CSV with a header; doubled quotes escape quotes, quoted line breaks stay; a BOM and CRLF endings are handled.

    One task reads each file, because any line break may be inside quotes. For large files whose
    values hold no line breaks, pass ``multi_line=False``: several tasks then share a file.

    Without ``schema`` every column is text. With it, columns are bound by name
    (never by position) and cast to the declared types.
    """
    df = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
          .option("mode", "PERMISSIVE").csv(path))
    df = df.toDF(*[c.lstrip("\ufeff") for c in df.columns])
    return bind_schema(df, schema) if schema is not None else df


def bind_schema(df: DataFrame, schema: T.StructType, strict_types: bool = False) -> DataFrame:
    """Bind ``df`` to a declared schema by column name.

    Declared columns come first, in declared order and cast to the declared
    types (``try_cast`` unless ``strict_types``); columns the schema does not
    name pass through after them. An absent declared column raises
    ``MissingColumnError``.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"declared columns absent: {missing}")
    declared = {f.name for f in schema.fields}
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType) if strict_types else c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    cols += [F.col(f"`{c}`") for c in df.columns if c not in declared]
    return df.select(*cols)


def read_shop_tables(spark: SparkSession, base_dir: str, names=schemas.RAW_TABLES,
                     fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read the raw shop tables from ``base_dir`` as stored."""
    return {n: read_table(spark, base_dir, n, fmt) for n in names}


def read_raw_with_schema(spark: SparkSession, base_dir: str, names=schemas.RAW_TABLES,
                         fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read each raw table bound by name to its declared stored schema (times as text)."""
    return {n: bind_schema(read_table(spark, base_dir, n, fmt), schemas.RAW_STORED[n]) for n in names}


def load_table_set(spark: SparkSession, mapping: Mapping[str, str], on_missing: str = "skip",
                   fmt: str = "parquet", multi_line: bool = True) -> dict[str, DataFrame]:
    """Load a mapping of table name -> file path.

    ``on_missing="skip"`` leaves absent or unreadable files out of the result,
    as a validation run does; ``"error"`` raises ``MissingInputError``, as a
    load job must.
    """
    if on_missing not in ("skip", "error"):
        raise ValueError("on_missing must be 'skip' or 'error'")
    out: dict[str, DataFrame] = {}
    for name, path in mapping.items():
        try:
            if fmt == "csv":
                df = read_csv(spark, path, multi_line=multi_line)
            else:
                df = spark.read.format(fmt).load(path)
        except Exception as exc:
            if on_missing == "error":
                raise MissingInputError(path) from exc
            continue
        out[name] = df
    return out


def table_set_summary(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per loaded table: ``table_name, row_count, column_count``.

    Row counts are computed by Spark as one aggregation per table, combined
    with ``unionByName``; no rows are brought to the driver.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).cast("int").alias("column_count"))
             for name, df in tables.items()]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint, column_count int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
