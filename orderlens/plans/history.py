"""Segments as they stood in the past: monthly snapshots and migration between two dates.

Snapshots share one materialized table of each person's totals after every
month with a delivered order. It is repeated for the dates only while it is read, so
what is shuffled and stored grows with the orders, not with persons times dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import MONEY, exact_percent, month_start
from orderlens.plans import sql_fragments as sq
from orderlens.operators.tiles import exact_tiles_of_counts
from orderlens.plans.rfm import PERSON, rfm_segmentation, score_orders, segment_label
from orderlens.plans.shop import Shop
from orderlens.session import materialize


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of months from ``first`` to ``last`` inclusive."""
    out, d = [], dt.date(first.year, first.month, 1)
    while d <= last:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def delivered_purchases(shop: Shop) -> DataFrame:
    """``customer_unique_id, order_id, ts, _value``: delivered orders with a valid time, a line and a customer row."""
    orders = shop.delivered_orders().where(F.col("ts").isNotNull())
    per_order = shop.valued_lines().groupBy("order_id").agg(F.sum("line_value").alias("_value"))
    return (orders.join(per_order, "order_id").join(shop.customer_keys().select("customer_id", PERSON), "customer_id")
            .select(PERSON, "order_id", "ts", "_value"))


def monthly_activity(purchases: DataFrame) -> DataFrame:
    """Per (person, month): latest purchase, orders and spend."""
    return purchases.groupBy(PERSON, month_start("ts").alias("month")).agg(
        F.max("ts").alias("_last"), F.count_distinct("order_id").alias("_orders"), F.sum("_value").alias("_value"))


def states_after_months(activity: DataFrame) -> DataFrame:
    """Each person's totals after every active month, and their next active month (null: none)."""
    w = Window.partitionBy(PERSON).orderBy("month")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return activity.select(
        PERSON, "month",
        F.max("_last").over(running).alias("_last"),
        F.sum("_orders").over(running).alias("frequency"),
        F.sum("_value").over(running).cast(MONEY).alias("monetary"),
        F.lead("month").over(w).alias("_next"))


def segments_as_of_each(states: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Buyers with metrics and ``rfm_segment`` as of every month start from ``first`` to ``last``.

    A state is repeated for the dates it is current for: after its month, up to the person's next
    active month. There is one row per (``as_of``, person with an earlier order), with all other columns of ``states``.
    """
    start = F.greatest(F.add_months("month", 1), F.lit(first))
    stop = F.least(F.coalesce("_next", F.lit(last)), F.lit(last))
    # Equal values are ordered by person.
    placed = materialize(states.withColumns({"_start": start, "_stop": stop}).where("_start <= _stop").drop("_next")
                         .repartitionByRange(PERSON).sortWithinPartitions(PERSON, "month").withColumn("_at", F.monotonically_increasing_id()))
    dated = placed.withColumn("as_of", F.explode(F.sequence("_start", "_stop", F.expr("INTERVAL 1 MONTH")))).withColumn(
        "recency_days", F.datediff("as_of", F.to_date("_last")).cast("int"))
    scored = exact_tiles_of_counts(dated, "as_of", "_at", score_orders()[:2])
    return scored.withColumn("rfm_segment", segment_label()).drop("month", "_last", "_start", "_stop", "_at")


def monthly_segment_snapshots(shop: Shop, first: dt.date = dt.date(2021, 2, 1),
                              last: dt.date = dt.date(2023, 7, 1)) -> DataFrame:
    """Segment sizes and spend as they stood at the start of every month from ``first`` to ``last``.

    Only orders purchased before each date take part; recency is measured from
    that date. Equal to running ``rfm_segmentation(as_of=...)`` per date, but
    computed as one plan: metrics for all dates at once, then exact tiles
    within each date.
    """
    seg = segments_as_of_each(states_after_months(monthly_activity(delivered_purchases(shop))), first, last)
    return seg.groupBy("as_of", "rfm_segment").agg(
        F.count(F.lit(1)).alias("persons"), F.sum("monetary").cast(MONEY).alias("monetary"))


def segment_return_rates(shop: Shop, first: dt.date = dt.date(2021, 2, 1), last: dt.date = dt.date(2023, 4, 1),
                         days: int = 90) -> DataFrame:
    """How many people of each segment bought again by themselves within ``days`` days, at every month start.

    ``as_of, rfm_segment, persons, returned_persons, return_rate, return_revenue``: segments as they stood on each date, then
    delivered orders from that date on. This is what a campaign's success must be measured against. Lines without
    an amount count as 0.
    """
    purchases = materialize(delivered_purchases(shop))
    per_day = purchases.groupBy(PERSON, F.to_date("ts").alias("day")).agg(F.sum(F.coalesce("_value", F.lit(0))).alias("_value"))
    # A purchase is a return for each month start at most days - 1 days before it.
    start = F.greatest(F.lit(first), F.add_months(F.trunc(F.date_sub("day", days), "month"), 1))
    stop = F.least(F.lit(last), F.trunc("day", "month"))
    returns = (per_day.where(start <= stop).select(PERSON, "_value", F.explode(F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))).alias("date"))
               .groupBy(PERSON, "date").agg(F.sum("_value").alias("_value")))
    # One row per person, with at most one entry for each date.
    by_date = returns.groupBy(PERSON).agg(F.map_from_entries(F.collect_list(F.struct("date", "_value"))).alias("_returns"))
    states = states_after_months(monthly_activity(purchases)).join(by_date, PERSON, "left")
    rated = segments_as_of_each(states, first, last).withColumn("_value", F.try_element_at("_returns", "as_of"))
    return rated.groupBy("as_of", "rfm_segment").agg(
        F.count("*").alias("persons"), F.count("_value").alias("returned_persons"),
        F.coalesce(F.sum("_value"), F.lit(0)).cast(MONEY).alias("return_revenue")).select(
        "as_of", "rfm_segment", "persons", "returned_persons", exact_percent("returned_persons", "persons").alias("return_rate"), "return_revenue")


def segment_migration(shop: Shop, as_of: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """Buyers moving from their segment at ``as_of`` (or ``new``) to their current one (or ``gone``)."""
    before = rfm_segmentation(shop, as_of=as_of).select(PERSON, F.col("rfm_segment").alias("_from"))
    now = rfm_segmentation(shop).select(PERSON, F.col("rfm_segment").alias("_to"))
    moved = before.join(now, PERSON, "full_outer")
    return moved.groupBy(F.coalesce("_from", F.lit("new")).alias("from_segment"),
                         F.coalesce("_to", F.lit("gone")).alias("to_segment")).agg(
        F.count(F.lit(1)).alias("persons"))


_SEGMENTS_AS_OF_EACH_SQL = f"""
WITH dates AS (SELECT CAST(d AS DATE) AS as_of
               FROM range(DATE '2021-02-01', DATE '2023-07-02', INTERVAL 1 MONTH) t(d)),
o AS (SELECT order_id, customer_id, order_status, {sq.ts('order_purchase_timestamp')} AS ts FROM shop_orders),
m AS (
  SELECT d.as_of, c.customer_unique_id,
         CAST(date_diff('day', max(CAST(o.ts AS DATE)), d.as_of) AS INTEGER) AS recency_days,
         count(DISTINCT o.order_id) AS frequency, CAST(sum({sq.value('i')}) AS DECIMAL(18,2)) AS monetary
  FROM dates d JOIN o ON o.ts < CAST(d.as_of AS TIMESTAMP)
  JOIN order_items i ON o.order_id = i.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' GROUP BY 1, 2),
s AS (SELECT *,
  ntile(4) OVER (PARTITION BY as_of ORDER BY recency_days ASC NULLS LAST, customer_unique_id) AS r,
  ntile(4) OVER (PARTITION BY as_of ORDER BY frequency ASC NULLS LAST, customer_unique_id) AS f
  FROM m),
placed AS (SELECT *, CASE WHEN r >= 3 AND f >= 3 THEN 'Champions' WHEN r >= 3 THEN 'Potential Loyalists'
                          WHEN f >= 3 THEN 'At Risk' WHEN r = 2 THEN 'Needs Attention' ELSE 'Hibernating' END AS rfm_segment FROM s)
"""

MONTHLY_SEGMENT_SNAPSHOTS_SQL = _SEGMENTS_AS_OF_EACH_SQL + """
SELECT as_of, rfm_segment, CAST(count(*) AS BIGINT) AS persons, CAST(sum(monetary) AS DECIMAL(18,2)) AS monetary
FROM placed GROUP BY 1, 2"""

SEGMENT_RETURN_RATES_SQL = _SEGMENTS_AS_OF_EACH_SQL + f""",
returns AS (
  SELECT d.as_of, c.customer_unique_id, sum(coalesce({sq.value('i')}, 0)) AS amount
  FROM dates d JOIN o ON o.ts >= CAST(d.as_of AS TIMESTAMP) AND o.ts < CAST(d.as_of + 90 AS TIMESTAMP)
  JOIN order_items i ON o.order_id = i.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE o.order_status = 'delivered' GROUP BY 1, 2)
SELECT as_of, rfm_segment, count(*) AS persons, count(amount) AS returned_persons,
       {sq.percent('count(amount)', 'count(*)')} AS return_rate, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS return_revenue
FROM placed LEFT JOIN returns USING (as_of, customer_unique_id) WHERE as_of <= DATE '2023-04-01' GROUP BY 1, 2"""
