"""Feed lateness: orders that arrive after orders purchased later than them.

Arrival order is the order in which rows are stored: by file name, then by row. For
each order, the latest purchase time among all orders stored before it is found without
a global window: a running maximum inside each block of rows, plus the maximum of all
earlier blocks from a table with one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import parse_timestamp

SECONDS_PER_DAY = 86_400.0
BLOCK_ROWS = 1_000_000


def arrival_lateness(orders: DataFrame) -> DataFrame:
    """``order_id, ts, file, row, lateness_days``: how far each order's purchase lies behind the feed.

    ``orders`` must be read from files. ``lateness_days`` is the latest purchase time among orders
    stored earlier minus this order's purchase time, in days (0 when nothing earlier is later;
    null without a valid purchase time).
    """
    seq = orders.select("order_id", parse_timestamp("order_purchase_timestamp").alias("ts"),
                        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    seq = seq.withColumn("_block", F.floor(F.col("row") / BLOCK_ROWS))
    before = (Window.unboundedPreceding, -1)
    before_row = F.max("ts").over(Window.partitionBy("file", "_block").orderBy("row").rowsBetween(*before))
    blocks = seq.groupBy("file", "_block").agg(F.max("ts").alias("_latest"))
    earlier = blocks.select("file", "_block", F.max("_latest").over(Window.orderBy("file", "_block").rowsBetween(*before))
                            .alias("_before_block"))
    rows = seq.withColumn("_before_row", before_row).join(earlier, ["file", "_block"])
    lag_s = F.timestamp_diff("SECOND", F.col("ts"), F.greatest("_before_block", "_before_row"))
    return rows.select("order_id", "ts", "file", "row",
                       F.when(F.col("ts").isNotNull(),
                              F.greatest(F.coalesce(lag_s, F.lit(0)), F.lit(0)) / SECONDS_PER_DAY)
                       .alias("lateness_days"))


def late_order_detection(orders: DataFrame, threshold_days: float = 1.0) -> DataFrame:
    """Per purchase date: orders, orders arriving more than ``threshold_days`` late, max and mean lateness."""
    late = arrival_lateness(orders).where(F.col("ts").isNotNull())
    is_late = F.col("lateness_days") > threshold_days
    return late.groupBy(F.to_date("ts").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(is_late).alias("late_orders"),
        F.max("lateness_days").alias("max_lateness_days"),
        F.avg(F.when(is_late, F.col("lateness_days"))).alias("mean_late_lateness_days"))
