"""Recency, frequency and spend (RFM) per buyer, quartile scores and segments.

Plan shape (per buyer, a "person" = ``customer_unique_id``):

1. Delivered lines are summed per ``order_id`` first (partial aggregation on
   every executor; the shuffle that follows is keyed by order, so the join
   with orders reuses it).
2. Orders join their line sums by ``order_id`` and their customer rows by
   ``customer_id``; one aggregation per person gives the latest purchase,
   distinct orders and spend. Hot persons with many orders are absorbed by
   map-side partial aggregation.
3. The analysis date is a one-row aggregate over all orders, broadcast.
4. Scores are exact quartile tiles from positions in one distributed sort
   (``orderlens.operators.tiles``), never from a single-partition window.

Every exact repeat of an order, line or customer row counts once per copy,
as the rows are stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import MONEY
from orderlens.operators.tiles import TileOrder, exact_tiles
from orderlens.plans.shop import Shop

PERSON = "customer_unique_id"

# Segment labels, first matching rule wins: (label, rule on r_score and f_score).
SEGMENT_RULES = [
    ("Champions", lambda r, f: (r >= 3) & (f >= 3)),
    ("Potential Loyalists", lambda r, f: r >= 3),
    ("At Risk", lambda r, f: f >= 3),
    ("Needs Attention", lambda r, f: r == 2),
]
DEFAULT_SEGMENT = "Hibernating"
SEGMENT_COLUMNS = ["customer_unique_id", "recency_days", "frequency", "monetary",
                   "r_score", "f_score", "m_score", "rfm_segment"]


def _as_date(value) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def rfm_metrics(shop: Shop, as_of=None, status: str = "delivered") -> DataFrame:
    """``customer_unique_id, recency_days, frequency, monetary`` for every buyer.

    A buyer has at least one order of ``status`` with a line and a customer row.
    Without ``as_of`` the anchor is the day after the latest valid purchase of
    any status and every order takes part; with ``as_of`` only orders with a
    valid purchase time before it take part and the anchor is ``as_of``.
    """
    as_of = _as_date(as_of)
    orders = shop.delivered_orders(status)
    if as_of is not None:
        orders = orders.where(F.col("ts") < F.lit(f"{as_of.isoformat()} 00:00:00").cast("timestamp_ntz"))
        anchor = shop.spark.range(1).select(F.lit(as_of).alias("_anchor"))
    else:
        anchor = shop.analysis_date().select(F.col("analysis_date").alias("_anchor"))
    per_order = shop.valued_lines().groupBy("order_id").agg(F.sum("line_value").alias("_value"))
    joined = (orders.join(per_order, "order_id")
              .join(shop.customer_keys().select("customer_id", PERSON), "customer_id"))
    per_person = joined.groupBy(PERSON).agg(
        F.max("ts").alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("_value").alias("_monetary"))
    return per_person.crossJoin(F.broadcast(anchor)).select(
        PERSON,
        F.datediff(F.col("_anchor"), F.to_date("_last")).cast("int").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("_monetary").cast(MONEY).alias("monetary"))


def score_orders(recent_is_high: bool = False) -> list[TileOrder]:
    """The three tilings. By default recency ascends, so the most recent buyers score 1."""
    return [TileOrder("r_score", "recency_days", descending=recent_is_high),
            TileOrder("f_score", "frequency"),
            TileOrder("m_score", "monetary")]


def add_scores(metrics: DataFrame, recent_is_high: bool = False, k: int = 4) -> DataFrame:
    """Exact quartile scores 1..k over all buyers (ties by ``customer_unique_id``)."""
    return exact_tiles(metrics, PERSON, score_orders(recent_is_high), k=k)


def segment_label(r: Column | str = "r_score", f: Column | str = "f_score", rules=None,
                  default: str = DEFAULT_SEGMENT) -> Column:
    """The label of the first rule that matches ``(r_score, f_score)``."""
    r = F.col(r) if isinstance(r, str) else r
    f = F.col(f) if isinstance(f, str) else f
    rules = rules or SEGMENT_RULES
    expr = None
    for label, rule in rules:
        expr = F.when(rule(r, f), label) if expr is None else expr.when(rule(r, f), label)
    return expr.otherwise(default)


def rfm_scores(shop: Shop, recent_is_high: bool = False) -> DataFrame:
    """``customer_unique_id, r_score, f_score, m_score``."""
    return add_scores(rfm_metrics(shop), recent_is_high=recent_is_high).select(PERSON, "r_score", "f_score", "m_score")


def rfm_segmentation(shop: Shop, as_of=None, recent_is_high: bool = False, rules=None) -> DataFrame:
    """Scores and a segment label for every buyer (see ``rfm_metrics`` for ``as_of``)."""
    scored = add_scores(rfm_metrics(shop, as_of=as_of), recent_is_high=recent_is_high)
    return scored.select(*SEGMENT_COLUMNS[:-1], segment_label(rules=rules).alias("rfm_segment"))


def rfm_cell_counts(segments: DataFrame) -> DataFrame:
    """Buyers and their spend in each (r_score, f_score, m_score) cell that has buyers."""
    return segments.groupBy("r_score", "f_score", "m_score").agg(
        F.count(F.lit(1)).alias("persons"), F.sum("monetary").cast(MONEY).alias("total_monetary"))


def campaign_audience(segments: DataFrame, segment: str = "At Risk") -> DataFrame:
    """The buyers of one segment, all columns unchanged."""
    return segments.where(F.col("rfm_segment") == segment)


def campaign_holdout_split(audience: DataFrame, control_share: float = 0.10, salt: str = "holdout") -> DataFrame:
    """``customer_unique_id, arm``: a stable ``control``/``treatment`` split by a hash of the person.

    The arm depends only on the person id and ``salt``, so reruns agree and no
    other column (such as spend) influences it.
    """
    bucket = F.pmod(F.xxhash64(F.lit(salt), F.col(PERSON)), F.lit(1_000_000))
    arm = F.when(bucket < int(round(control_share * 1_000_000)), "control").otherwise("treatment")
    return audience.select(PERSON, arm.alias("arm"))


def approx_monetary_quartiles(metrics: DataFrame, quantiles=(0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """``quantile, monetary``: approximate cut points of buyer spend (rank error about 1/accuracy).

    A single streaming-sketch aggregation (``percentile_approx``); the values are
    spends present in the data.
    """
    q = metrics.where(F.col("monetary").isNotNull()).agg(
        F.percentile_approx("monetary", list(quantiles), accuracy).alias("_q"))
    return q.select(F.posexplode("_q").alias("_i", "monetary")).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in quantiles]), F.col("_i") + 1).alias("quantile"),
        F.col("monetary").cast(MONEY).alias("monetary"))


# --- reference SQL (DuckDB) for tests --------------------------------------

_TS = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
       "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")
_VALUE = "CAST(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2)) AS DECIMAL(18,2))"

RFM_METRICS_SQL = f"""
WITH o AS (SELECT order_id, customer_id, order_status, {_TS.format(c='order_purchase_timestamp')} AS ts FROM shop_orders),
anchor AS (SELECT CAST(max(CAST(ts AS DATE)) + INTERVAL 1 DAY AS DATE) AS d FROM o)
SELECT c.customer_unique_id,
       CAST(date_diff('day', max(CAST(o.ts AS DATE)), (SELECT d FROM anchor)) AS INTEGER) AS recency_days,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS frequency,
       CAST(sum({_VALUE}) AS DECIMAL(18,2)) AS monetary
FROM o JOIN order_items i ON o.order_id = i.order_id
JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'
GROUP BY c.customer_unique_id
"""


def _segmentation_sql(metrics_sql: str, recency_order: str) -> str:
    return f"""
WITH m AS ({metrics_sql}),
s AS (
  SELECT *,
    CAST(ntile(4) OVER (ORDER BY recency_days {recency_order}, customer_unique_id) AS INTEGER) AS r_score,
    CAST(ntile(4) OVER (ORDER BY frequency ASC NULLS LAST, customer_unique_id) AS INTEGER) AS f_score,
    CAST(ntile(4) OVER (ORDER BY monetary ASC NULLS LAST, customer_unique_id) AS INTEGER) AS m_score
  FROM m)
SELECT customer_unique_id, recency_days, frequency, monetary, r_score, f_score, m_score,
  CASE WHEN r_score >= 3 AND f_score >= 3 THEN 'Champions'
       WHEN r_score >= 3 THEN 'Potential Loyalists'
       WHEN f_score >= 3 THEN 'At Risk'
       WHEN r_score = 2 THEN 'Needs Attention'
       ELSE 'Hibernating' END AS rfm_segment
FROM s
"""


RFM_SEGMENTATION_SQL = _segmentation_sql(RFM_METRICS_SQL, "ASC NULLS LAST")
RFM_SEGMENTATION_RECENT_HIGH_SQL = _segmentation_sql(RFM_METRICS_SQL, "DESC NULLS FIRST")
RFM_SCORES_SQL = f"SELECT customer_unique_id, r_score, f_score, m_score FROM ({RFM_SEGMENTATION_SQL})"

RFM_METRICS_AS_OF_2023_SQL = f"""
WITH o AS (SELECT order_id, customer_id, order_status, {_TS.format(c='order_purchase_timestamp')} AS ts FROM shop_orders)
SELECT c.customer_unique_id,
       CAST(date_diff('day', max(CAST(o.ts AS DATE)), DATE '2023-01-01') AS INTEGER) AS recency_days,
       CAST(count(DISTINCT o.order_id) AS BIGINT) AS frequency,
       CAST(sum({_VALUE}) AS DECIMAL(18,2)) AS monetary
FROM o JOIN order_items i ON o.order_id = i.order_id
JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered' AND o.ts < TIMESTAMP '2023-01-01 00:00:00'
GROUP BY c.customer_unique_id
"""
RFM_SEGMENTATION_AS_OF_2023_SQL = _segmentation_sql(RFM_METRICS_AS_OF_2023_SQL, "ASC NULLS LAST")

RFM_CELL_COUNTS_SQL = f"""
SELECT r_score, f_score, m_score, CAST(count(*) AS BIGINT) AS persons,
       CAST(sum(monetary) AS DECIMAL(18,2)) AS total_monetary
FROM ({RFM_SEGMENTATION_SQL}) GROUP BY r_score, f_score, m_score
"""

CAMPAIGN_AUDIENCE_SQL = f"SELECT * FROM ({RFM_SEGMENTATION_SQL}) WHERE rfm_segment = 'At Risk'"
