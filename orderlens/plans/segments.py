"""What each segment is worth, what it buys and where it lives.

All functions take the per-buyer segment table (``rfm_segmentation``) so that
one segment assignment feeds every report. Segment reports aggregate first and
rank afterwards: windows only ever run over (segment x category) or (segment x
state) totals, never over order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import MONEY, exact_percent, rounded_cents_ratio
from orderlens.operators.ranking import top_k_per_group, with_shares
from orderlens.operators.skew import join_splitting_hot_keys
from orderlens.plans import sql_fragments as sq
from orderlens.plans.cohorts import CUSTOMER_COHORT_SQL
from orderlens.plans.rfm import PERSON, RFM_SEGMENTATION_AS_OF_2023_SQL, RFM_SEGMENTATION_SQL
from orderlens.plans.shop import Shop
from orderlens.session import materialize

SEGMENT = "rfm_segment"


def clv_by_segment(segments: DataFrame) -> DataFrame:
    """Size, share of buyers, mean historical spend, revenue and share of revenue per segment.

    Sorted by revenue, highest first. Totals over all segments come from a
    window over the (at most a handful of) segment rows.
    """
    per = segments.groupBy(SEGMENT).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count("monetary").alias("_valued"),
        F.sum("monetary").alias("_revenue"))
    everything = Window.partitionBy()
    return per.select(
        SEGMENT,
        F.col("total_customers").cast("bigint").alias("total_customers"),
        exact_percent(F.col("total_customers"), F.sum("total_customers").over(everything)).alias("pct_customers"),
        rounded_cents_ratio(F.col("_revenue"), F.col("_valued")).alias("avg_clv_per_customer"),
        F.col("_revenue").cast(MONEY).alias("total_revenue"),
        exact_percent(F.col("_revenue"), F.sum("_revenue").over(everything)).alias("pct_revenue"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), SEGMENT)


def segment_lines(shop: Shop, segments: DataFrame) -> DataFrame:
    """Delivered order lines of segmented buyers with their segment.

    Lines reach the buyer through their order's customer row; every stored copy
    of an order, line or customer row counts. Orders get their segment at order
    level first, so line rows are shuffled only by ``order_id``.
    """
    segment_orders = join_splitting_hot_keys(shop.order_customers(delivered_only=True),
                                             segments.select(PERSON, SEGMENT), PERSON, keys=shop.hot_persons)
    return shop.order_lines(orders=segment_orders)


def segment_category_kpis(shop: Shop, segments: DataFrame) -> DataFrame:
    """Distinct delivered orders and revenue per (segment, English product category)."""
    lines = shop.with_category(segment_lines(shop, segments))
    return lines.groupBy(SEGMENT, "product_category_name").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("line_value").cast(MONEY).alias("total_revenue"))


def product_affinity(shop: Shop, segments: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories with the most delivered revenue per segment, with revenue and order shares.

    Shares use every category of the segment, before the cut. An order in two
    categories counts in both order totals.
    """
    kpis = segment_category_kpis(shop, segments)
    shared = with_shares(kpis, [SEGMENT], {"pct_of_segment_revenue": "total_revenue",
                                           "pct_of_segment_orders": "total_orders"})
    top = top_k_per_group(shared, [SEGMENT], [F.col("total_revenue").desc_nulls_first(),
                                              F.col("product_category_name").asc()], k, "revenue_rank")
    return top.select(SEGMENT, "product_category_name", "total_revenue", "pct_of_segment_revenue",
                      "total_orders", "pct_of_segment_orders", F.col("revenue_rank").cast("int"))


def segment_state_kpis(shop: Shop, segments: DataFrame) -> DataFrame:
    """Buyers per (segment, state) and their lifetime spend added once per customer row.

    A buyer with several customer rows adds their whole spend once per row, and
    counts in every state their rows name (the established report semantics;
    ``segment_state_kpis_by_order`` credits each order to its own state instead).
    """
    rows = join_splitting_hot_keys(shop.customers.select(PERSON, F.col("customer_state").alias("state")),
                                   segments.select(PERSON, SEGMENT, "monetary"), PERSON, keys=shop.hot_persons)
    return rows.groupBy(SEGMENT, "state").agg(
        F.count_distinct(PERSON).alias("total_customers"),
        F.sum("monetary").cast(MONEY).alias("total_revenue"))


def segment_state_kpis_by_order(shop: Shop, segments: DataFrame) -> DataFrame:
    """Buyers and delivered revenue per (segment, state of each order's own customer row)."""
    lines = segment_lines(shop, segments).withColumnRenamed("customer_state", "state")
    return lines.groupBy(SEGMENT, "state").agg(
        F.count_distinct(PERSON).alias("total_customers"),
        F.sum("line_value").cast(MONEY).alias("total_revenue"))


def _geo_top(kpis: DataFrame, k: int) -> DataFrame:
    shared = with_shares(kpis, [SEGMENT], {"pct_of_segment_customers": "total_customers",
                                           "pct_of_segment_revenue": "total_revenue"})
    top = top_k_per_group(shared, [SEGMENT], [F.col("total_customers").desc(),
                                              F.col("state").asc_nulls_last()], k, "geo_rank")
    return top.select(SEGMENT, "state", F.col("total_customers").cast("bigint"), "pct_of_segment_customers",
                      "total_revenue", "pct_of_segment_revenue", F.col("geo_rank").cast("int"))


def geographic_patterns(shop: Shop, segments: DataFrame, k: int = 5, revenue: str = "lifetime_per_row") -> DataFrame:
    """The ``k`` states with the most buyers per segment, with buyer and revenue shares.

    ``revenue="lifetime_per_row"`` adds each buyer's lifetime spend once per
    customer row (so repeat buyers weigh more); ``"by_order"`` credits each
    delivered order to the state of its own customer row.
    """
    if revenue == "by_order":
        return _geo_top(segment_state_kpis_by_order(shop, segments), k)
    if revenue != "lifetime_per_row":
        raise ValueError("revenue must be 'lifetime_per_row' or 'by_order'")
    return _geo_top(segment_state_kpis(shop, segments), k)


def segment_basket_stats(shop: Shop, segments: DataFrame) -> DataFrame:
    """Delivered orders, lines, mean order value and mean lines per order, per segment."""
    lines = segment_lines(shop, segments)
    per = lines.groupBy(SEGMENT).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_value").alias("_value"))
    return per.select(
        SEGMENT, F.col("orders").cast("bigint"), F.col("lines").cast("bigint"),
        rounded_cents_ratio(F.col("_value"), F.col("orders")).alias("avg_order_value"),
        (F.col("lines") / F.col("orders")).cast("double").alias("avg_lines_per_order"))


def segment_by_cohort(segments: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Buyers per (acquisition cohort month, segment)."""
    return segments.select(PERSON, SEGMENT).join(cohorts, PERSON).groupBy("cohort_month", SEGMENT).agg(
        F.count(F.lit(1)).alias("persons"))


def top_sellers_per_segment(shop: Shop, segments: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the most delivered revenue from each segment's buyers.

    ``revenue`` sums delivered line values, ``orders`` counts distinct orders,
    ``share_of_segment_revenue`` is the seller's exact share of the segment's
    delivered revenue. Ranked by revenue (null first), ties by seller id.
    """
    per = segment_lines(shop, segments).groupBy(SEGMENT, "seller_id").agg(
        F.sum("line_value").cast(MONEY).alias("revenue"), F.count_distinct("order_id").alias("orders"))
    per = materialize(per)
    total = per.groupBy(SEGMENT).agg(F.sum("revenue").alias("_total"))
    top = top_k_per_group(per, [SEGMENT], [F.col("revenue").desc_nulls_first(), F.col("seller_id").asc()],
                          k, "seller_rank").join(total, SEGMENT)
    return top.select(SEGMENT, "seller_id", "revenue", F.col("orders").cast("bigint"),
                      exact_percent("revenue", "_total").alias("share_of_segment_revenue"),
                      F.col("seller_rank").cast("int"))


# --- reference SQL (DuckDB) for tests ---------------------------------------

_SEG = f"segments AS ({RFM_SEGMENTATION_SQL})"
_DELIVERED_LINES = f"""
dl AS (SELECT c.customer_unique_id, c.customer_state, o.order_id, i.product_id, {sq.value('i')} AS v
       FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
       JOIN shop_customers c ON o.customer_id = c.customer_id
       WHERE o.order_status = 'delivered')"""
_CATEGORY = """
pc AS (SELECT p.product_id, coalesce(t.product_category_name_english, 'unknown') AS product_category_name
       FROM products p LEFT JOIN product_category t ON p.product_category_name = t.product_category_name)"""

CLV_BY_SEGMENT_SQL = f"""
WITH {_SEG},
g AS (SELECT rfm_segment, count(*) AS n, count(monetary) AS nv, sum(monetary) AS rev FROM segments GROUP BY rfm_segment),
t AS (SELECT sum(n) AS n_all, sum(rev) AS rev_all FROM g)
SELECT rfm_segment, CAST(n AS BIGINT) AS total_customers,
  {sq.percent('n', 'n_all')} AS pct_customers,
  {sq.cents_ratio('rev', 'nv')} AS avg_clv_per_customer,
  CAST(rev AS DECIMAL(18,2)) AS total_revenue,
  {sq.percent('rev', 'rev_all')} AS pct_revenue
FROM g, t
"""

SEGMENT_CATEGORY_KPIS_SQL = f"""
WITH {_SEG}, {_DELIVERED_LINES}, {_CATEGORY}
SELECT s.rfm_segment, pc.product_category_name, CAST(count(DISTINCT dl.order_id) AS BIGINT) AS total_orders,
       CAST(sum(dl.v) AS DECIMAL(18,2)) AS total_revenue
FROM dl JOIN segments s ON dl.customer_unique_id = s.customer_unique_id
JOIN pc ON dl.product_id = pc.product_id
GROUP BY s.rfm_segment, pc.product_category_name
"""

PRODUCT_AFFINITY_SQL = f"""
WITH k AS ({SEGMENT_CATEGORY_KPIS_SQL}),
r AS (SELECT *,
  {sq.percent('total_revenue', 'sum(total_revenue) OVER (PARTITION BY rfm_segment)')} AS pct_of_segment_revenue,
  {sq.percent('total_orders', 'sum(total_orders) OVER (PARTITION BY rfm_segment)')} AS pct_of_segment_orders,
  CAST(row_number() OVER (PARTITION BY rfm_segment ORDER BY total_revenue DESC NULLS FIRST, product_category_name) AS INTEGER) AS revenue_rank
  FROM k)
SELECT rfm_segment, product_category_name, total_revenue, pct_of_segment_revenue, total_orders,
       pct_of_segment_orders, revenue_rank FROM r WHERE revenue_rank <= 5
"""

SEGMENT_STATE_KPIS_SQL = f"""
WITH {_SEG}
SELECT s.rfm_segment, c.customer_state AS state, CAST(count(DISTINCT s.customer_unique_id) AS BIGINT) AS total_customers,
       CAST(sum(s.monetary) AS DECIMAL(18,2)) AS total_revenue
FROM segments s JOIN shop_customers c ON s.customer_unique_id = c.customer_unique_id
GROUP BY s.rfm_segment, c.customer_state
"""

SEGMENT_STATE_KPIS_BY_ORDER_SQL = f"""
WITH {_SEG}, {_DELIVERED_LINES}
SELECT s.rfm_segment, dl.customer_state AS state, CAST(count(DISTINCT dl.customer_unique_id) AS BIGINT) AS total_customers,
       CAST(sum(dl.v) AS DECIMAL(18,2)) AS total_revenue
FROM dl JOIN segments s ON dl.customer_unique_id = s.customer_unique_id
GROUP BY s.rfm_segment, dl.customer_state
"""


def _geo_sql(kpis_sql: str) -> str:
    return f"""
WITH k AS ({kpis_sql}),
r AS (SELECT *,
  {sq.percent('total_customers', 'sum(total_customers) OVER (PARTITION BY rfm_segment)')} AS pct_of_segment_customers,
  {sq.percent('total_revenue', 'sum(total_revenue) OVER (PARTITION BY rfm_segment)')} AS pct_of_segment_revenue,
  CAST(row_number() OVER (PARTITION BY rfm_segment ORDER BY total_customers DESC, state ASC NULLS LAST) AS INTEGER) AS geo_rank
  FROM k)
SELECT rfm_segment, state, total_customers, pct_of_segment_customers, total_revenue, pct_of_segment_revenue, geo_rank
FROM r WHERE geo_rank <= 5
"""


GEOGRAPHIC_PATTERNS_SQL = _geo_sql(SEGMENT_STATE_KPIS_SQL)
GEOGRAPHIC_PATTERNS_BY_ORDER_SQL = _geo_sql(SEGMENT_STATE_KPIS_BY_ORDER_SQL)

SEGMENT_BASKET_STATS_SQL = f"""
WITH {_SEG}, {_DELIVERED_LINES},
g AS (SELECT s.rfm_segment, count(DISTINCT dl.order_id) AS orders, count(*) AS lines, sum(dl.v) AS val
      FROM dl JOIN segments s ON dl.customer_unique_id = s.customer_unique_id GROUP BY s.rfm_segment)
SELECT rfm_segment, CAST(orders AS BIGINT) AS orders, CAST(lines AS BIGINT) AS lines,
       {sq.cents_ratio('val', 'orders')} AS avg_order_value,
       CAST(lines AS DOUBLE) / orders AS avg_lines_per_order
FROM g
"""

SEGMENT_BY_COHORT_SQL = f"""
WITH {_SEG}, coh AS ({CUSTOMER_COHORT_SQL})
SELECT coh.cohort_month, s.rfm_segment, CAST(count(*) AS BIGINT) AS persons
FROM segments s JOIN coh ON s.customer_unique_id = coh.customer_unique_id GROUP BY 1, 2"""

SEGMENT_MIGRATION_SQL = f"""
WITH b AS ({RFM_SEGMENTATION_AS_OF_2023_SQL}), a AS ({RFM_SEGMENTATION_SQL})
SELECT coalesce(b.rfm_segment, 'new') AS from_segment, coalesce(a.rfm_segment, 'gone') AS to_segment,
       CAST(count(*) AS BIGINT) AS persons
FROM b FULL OUTER JOIN a ON b.customer_unique_id = a.customer_unique_id GROUP BY 1, 2"""

TOP_SELLERS_PER_SEGMENT_SQL = f"""
WITH {_SEG},
sl AS (SELECT c.customer_unique_id, o.order_id, i.seller_id, {sq.value('i')} AS v
       FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
       JOIN shop_customers c ON o.customer_id = c.customer_id WHERE o.order_status = 'delivered'),
per AS (SELECT s.rfm_segment, sl.seller_id, CAST(sum(sl.v) AS DECIMAL(18,2)) AS revenue,
               CAST(count(DISTINCT sl.order_id) AS BIGINT) AS orders
        FROM sl JOIN segments s ON sl.customer_unique_id = s.customer_unique_id GROUP BY 1, 2),
r AS (SELECT *, {sq.percent('revenue', 'sum(revenue) OVER (PARTITION BY rfm_segment)')} AS share_of_segment_revenue,
      CAST(row_number() OVER (PARTITION BY rfm_segment ORDER BY revenue DESC NULLS FIRST, seller_id) AS INTEGER) AS seller_rank
      FROM per)
SELECT rfm_segment, seller_id, revenue, orders, share_of_segment_revenue, seller_rank FROM r WHERE seller_rank <= 10"""
