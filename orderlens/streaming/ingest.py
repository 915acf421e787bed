"""Exactly-once ingest of arriving raw files into cleaned, stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators.cleaning import clean_order_items, clean_orders
from orderlens.sources import schemas
from orderlens.sources.store import row_counts

CLEANERS = {schemas.ORDERS: ("orders", clean_orders), schemas.ORDER_ITEMS: ("order_items", clean_order_items)}


def raw_stream(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files arriving in ``source_dir`` with the table's declared stored schema."""
    reader = spark.readStream.schema(schemas.RAW_STORED[table]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def start_ingest(spark: SparkSession, source_dir: str, table: str, out_dir: str, checkpoint_root: str,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Clean the rows of one arriving table and append them to ``out_dir/<clean name>``.

    The file sink commits each micro-batch atomically and the checkpoint records
    which source files were processed, so a restart neither loses nor repeats rows.
    """
    name, clean = CLEANERS[table]
    writer = (clean(raw_stream(spark, source_dir, table)).writeStream.format("parquet")
              .option("checkpointLocation", os.path.join(checkpoint_root, name)).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(os.path.join(out_dir, name))


def ingest_orders_and_lines(spark: SparkSession, orders_dir: str, items_dir: str, out_dir: str,
                            checkpoint_root: str) -> DataFrame:
    """Process every file that has arrived (then stop) and return ``table_name, row_count`` stored."""
    queries = [start_ingest(spark, orders_dir, schemas.ORDERS, out_dir, checkpoint_root),
               start_ingest(spark, items_dir, schemas.ORDER_ITEMS, out_dir, checkpoint_root)]
    for q in queries:
        q.awaitTermination()
    return row_counts({name: spark.read.parquet(os.path.join(out_dir, name)) for name in ("orders", "order_items")})
