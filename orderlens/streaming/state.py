"""Running per-key state for arriving orders, lines and customer rows.

Two streaming aggregations keep compact state in Spark's state store:

* per ``order_id``: the order's attributes, how many copies of the order row
  arrived, how many line rows and their summed value (orders and lines are one
  unioned stream, so lines may arrive before or long after their order);
* per ``customer_id``: the person and state, and how many copies arrived.

Each micro-batch's changed keys are appended to a log table partitioned by
batch id; a replayed batch overwrites its own partition, so the log is exact
after any restart. Readers take the latest row per key; ``compact`` writes
the current state as a snapshot so readers skip the log before it. Daily revenue, buyer
metrics and cohort counts are then plain aggregations over order-level state,
which is far smaller than the line-level input.

State is kept for every key (no watermark): lines carry no event time, and a
line may arrive any time after its order, so no key can be safely evicted.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.expressions import MONEY, line_value, month_start, parse_timestamp
from orderlens.plans.cohorts import active_counts_of
from orderlens.sources import schemas
from orderlens.streaming.ingest import raw_stream

PERSON = "customer_unique_id"
ORDER_STATE = "order_state"
CUSTOMER_STATE = "customer_state_log"


def order_events(orders: DataFrame, items: DataFrame | None) -> DataFrame:
    """Orders and (where wanted) lines as one stream of per-order events."""
    null_s = F.lit(None).cast("string")
    o = orders.select("order_id", "customer_id", "order_status",
                      parse_timestamp("order_purchase_timestamp").alias("ts"),
                      F.lit(1).cast("long").alias("order_rows"), F.lit(0).cast("long").alias("line_rows"),
                      F.lit(None).cast(MONEY).alias("line_value"))
    if items is None:
        return o
    i = items.select("order_id", null_s.alias("customer_id"), null_s.alias("order_status"),
                     F.lit(None).cast("timestamp_ntz").alias("ts"),
                     F.lit(0).cast("long").alias("order_rows"), F.lit(1).cast("long").alias("line_rows"),
                     line_value("price", "freight_value").alias("line_value"))
    return o.unionByName(i)


def order_state(events: DataFrame) -> DataFrame:
    """Per-order running aggregate (copies of an order row are identical, so ``max`` keeps its values)."""
    return events.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"), F.max("order_status").alias("order_status"),
        F.max("ts").alias("ts"), F.sum("order_rows").alias("order_rows"),
        F.sum("line_rows").alias("line_rows"), F.sum("line_value").alias("line_value"))


def customer_state(customers: DataFrame) -> DataFrame:
    """Per-customer-row running aggregate: person, state and number of copies."""
    return customers.groupBy("customer_id").agg(
        F.max(PERSON).alias(PERSON), F.max("customer_state").alias("customer_state"),
        F.count(F.lit(1)).alias("customer_rows"))


STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# Keeps state on disk, so that it may outgrow an executor's memory.
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _log_writer(log_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(log_dir))
    return write


def _start(state: DataFrame, state_dir: str, name: str, available_now: bool) -> StreamingQuery:
    writer = (state.writeStream.outputMode("update").foreachBatch(_log_writer(os.path.join(state_dir, name)))
              .option("checkpointLocation", os.path.join(state_dir, "_checkpoints", name)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    conf = state.sparkSession.conf
    before = conf.get(STORE_SETTING)
    conf.set(STORE_SETTING, DISK_STORE)
    try:
        return writer.start()
    finally:
        conf.set(STORE_SETTING, before)


def start_state_streams(spark: SparkSession, orders_dir: str, items_dir: str | None, customers_dir: str | None,
                        state_dir: str, available_now: bool = True) -> list[StreamingQuery]:
    """Start the per-order (and, with ``customers_dir``, per-customer) state streams; lines are optional."""
    items = raw_stream(spark, items_dir, schemas.ORDER_ITEMS) if items_dir else None
    events = order_events(raw_stream(spark, orders_dir, schemas.ORDERS), items)
    queries = [_start(order_state(events), state_dir, ORDER_STATE, available_now)]
    if customers_dir:
        queries.append(_start(customer_state(raw_stream(spark, customers_dir, schemas.CUSTOMERS)),
                              state_dir, CUSTOMER_STATE, available_now))
    return queries


def run_available(spark: SparkSession, orders_dir: str, items_dir: str | None, customers_dir: str | None, state_dir: str) -> None:
    """Process every file that has arrived so far, then stop (a restart continues from the checkpoint)."""
    for q in start_state_streams(spark, orders_dir, items_dir, customers_dir, state_dir):
        q.awaitTermination()


def _snapshots(state_dir: str, name: str) -> str:
    return os.path.join(state_dir, f"{name}_snapshots")


def _latest_snapshot(spark: SparkSession, state_dir: str, name: str) -> int | None:
    try:
        return spark.read.parquet(_snapshots(state_dir, name)).agg(F.max("upto")).first()[0]
    except AnalysisException:
        return None


def current(spark: SparkSession, state_dir: str, name: str, key: str) -> DataFrame:
    """The latest row of every key: the newest snapshot plus the log batches written after it."""
    log = spark.read.parquet(os.path.join(state_dir, name))
    cols = [c for c in log.columns if c not in (key, "batch_id")]
    upto = _latest_snapshot(spark, state_dir, name)
    if upto is not None:
        snap = (spark.read.parquet(_snapshots(state_dir, name)).where(F.col("upto") == upto)
                .select(key, *cols, F.col("upto").cast(log.schema["batch_id"].dataType).alias("batch_id")))
        log = snap.unionByName(log.where(F.col("batch_id") > upto))
    latest = log.groupBy(key).agg(F.max_by(F.struct(*cols), "batch_id").alias("_s"))
    return latest.select(key, "_s.*")


def compact(spark: SparkSession, state_dir: str, name: str, key: str) -> int | None:
    """Write the current state as a snapshot covering every batch logged so far.

    Readers then take the snapshot and only newer log batches, so reading stays
    proportional to the number of keys, not to the length of the log. Older
    log partitions are left in place (they are no longer read). Returns the
    last batch id the snapshot covers.
    """
    upto = spark.read.parquet(os.path.join(state_dir, name)).agg(F.max("batch_id")).first()[0]
    if upto is None or upto == _latest_snapshot(spark, state_dir, name):
        return upto
    state = current(spark, state_dir, name, key).withColumn("upto", F.lit(upto))
    (state.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("upto").parquet(_snapshots(state_dir, name)))
    return upto


def compact_all(spark: SparkSession, state_dir: str) -> None:
    """Compact the order state and, when present, the customer state."""
    compact(spark, state_dir, ORDER_STATE, "order_id")
    try:
        compact(spark, state_dir, CUSTOMER_STATE, "customer_id")
    except AnalysisException:
        pass  # no customer stream was started


def current_orders(spark: SparkSession, state_dir: str) -> DataFrame:
    return current(spark, state_dir, ORDER_STATE, "order_id")


def current_customers(spark: SparkSession, state_dir: str) -> DataFrame:
    return current(spark, state_dir, CUSTOMER_STATE, "customer_id")


def daily_revenue(orders: DataFrame) -> DataFrame:
    """``purchase_date, orders, revenue`` of delivered orders with lines, from order state."""
    d = orders.where((F.col("order_status") == "delivered") & (F.col("order_rows") > 0) &
                     (F.col("line_rows") > 0) & F.col("ts").isNotNull())
    return d.groupBy(F.to_date("ts").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("line_value") * F.col("order_rows")).cast(MONEY).alias("revenue"))


def rfm_metrics(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Buyer recency, frequency and spend from order and customer state (as the batch metrics)."""
    present = orders.where(F.col("order_rows") > 0)
    anchor = present.agg(F.date_add(F.to_date(F.max("ts")), 1).alias("_anchor"))
    delivered = (present.where((F.col("order_status") == "delivered") & (F.col("line_rows") > 0))
                 .join(customers.where(F.col("customer_rows") > 0), "customer_id"))
    per = delivered.groupBy(PERSON).agg(
        F.max("ts").alias("_last"), F.count_distinct("order_id").alias("frequency"),
        F.sum(F.col("line_value") * F.col("order_rows") * F.col("customer_rows")).alias("_m"))
    return per.crossJoin(F.broadcast(anchor)).select(
        PERSON, F.datediff("_anchor", F.to_date("_last")).cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint"), F.col("_m").cast(MONEY).alias("monetary"))


def cohort_active_counts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Active persons per cohort and month index from order and customer state."""
    activity = (orders.where((F.col("order_rows") > 0) & F.col("ts").isNotNull())
                .join(customers.where(F.col("customer_rows") > 0), "customer_id")
                .select(PERSON, month_start("ts").alias("month")))
    return active_counts_of(activity)


def welcome_series_audience(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_unique_id, order_id, order_purchase_timestamp``: people with a first order and no second yet.

    Read from order and customer state, so a second order takes its buyer off the list whenever it arrives.
    """
    placed = (orders.where((F.col("order_rows") > 0) & F.col("ts").isNotNull())
              .join(customers.where(F.col("customer_rows") > 0), "customer_id"))
    return (placed.groupBy(PERSON).agg(F.min("order_id").alias("order_id"), F.max("order_id").alias("other"),
                                       F.min("ts").alias("order_purchase_timestamp"))
            .where("order_id = other").drop("other"))
