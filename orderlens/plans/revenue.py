"""Revenue over time, by category and by state, and state-level customer facts.

Delivered lines are joined to the small dimensions (categories, customer rows)
and aggregated with partial aggregation; ranking windows run over the
aggregated (state, category) or (state, person) totals. For top-k per state
Spark inserts a per-partition group limit before the shuffle, so the state
that holds most customers contributes at most k rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import MONEY, exact_percent, line_value, money, month_start, parse_timestamp
from orderlens.operators.ranking import top_k_per_group, with_shares
from orderlens.plans import sql_fragments as sq
from orderlens.plans.shop import DELIVERED, Shop

PERSON = "customer_unique_id"


def monthly_revenue(shop: Shop) -> DataFrame:
    """Per purchase month: distinct delivered orders, distinct buyers and revenue.

    Lines are summed per order and buyer first, then per buyer, then per month, so
    distinct counts need no copies of the lines.
    """
    lines = shop.order_lines(delivered_only=True).where(F.col("ts").isNotNull())
    month = month_start("ts").alias("month")
    orders = lines.groupBy(month, "order_id", PERSON).agg(F.sum("line_value").alias("revenue"))
    # An order sent twice can name two buyers; it counts once, for the first of them.
    first = F.row_number().over(Window.partitionBy("month", "order_id").orderBy(PERSON)) == 1
    buyers = (orders.withColumn("_first", first).groupBy("month", PERSON)
              .agg(F.count_if("_first").alias("orders"), F.sum("revenue").alias("revenue")))
    return buyers.groupBy("month").agg(F.sum("orders").alias("orders"), F.count(PERSON).alias("buyers"),
                                       F.sum("revenue").cast(MONEY).alias("revenue"))


# Reasons why a line is missing in the report, in the order they are looked for.
LOSSES = ("no order", "not delivered", "no customer", "missing amount")


def revenue_reconciliation(shop: Shop) -> DataFrame:
    """``step, lines, amount``: the way from all order lines to the revenue of the buyer metrics, in seven steps.

    A line is one (order, line number), however often its row repeats; a missing price or freight counts as 0. Each
    lost line is listed under the first reason that applies, as a negative amount. ``counted again`` is what repeated
    rows add, and the first six steps add up to ``report``.
    """
    customers = shop.customers.groupBy("customer_id").agg(F.count("*").alias("customer_rows"))
    orders = (shop.orders.groupBy("order_id", "customer_id", "order_status").agg(F.count("*").alias("order_rows"))
              .join(customers, "customer_id", "left"))
    part = [F.coalesce(money(c), F.lit(0)) for c in ("price", "freight_value")]
    lines = shop.items.groupBy("order_id", "order_item_id").agg(
        F.count("*").alias("line_rows"), F.max(part[0] + part[1]).alias("amount"), F.max(line_value()).isNull().alias("incomplete"))
    found = lines.join(orders, "order_id", "left").select(
        "amount", (F.col("line_rows") * F.col("order_rows") * F.col("customer_rows")).alias("times"),
        F.when(F.col("order_rows").isNull(), LOSSES[0])
        .when(~F.col("order_status").eqNullSafe(DELIVERED), LOSSES[1])
        .when(F.col("customer_rows").isNull(), LOSSES[2])
        .when(F.col("incomplete"), LOSSES[3]).alias("loss"))
    # Lines without an amount are in the metrics' joins but add nothing to them, so they are no part of the report.
    kept = F.col("loss").isNull()
    steps = {"all lines": (F.lit(True), F.lit(1)), **{loss: (F.col("loss") == loss, F.lit(-1)) for loss in LOSSES},
             "counted again": (kept, F.col("times") - 1), "report": (kept, F.col("times"))}
    sums = found.agg(*(F.struct(F.lit(step).alias("step"), F.coalesce(F.sum(F.when(of, n)), F.lit(0)).cast("long").alias("lines"),
                                F.coalesce(F.sum(F.when(of, n * F.col("amount"))), F.lit(0)).cast(MONEY).alias("amount")).alias(step)
                       for step, (of, n) in steps.items()))
    return sums.select(F.inline(F.array(*(F.col(f"`{step}`") for step in steps))))


def seller_concentration(shop: Shop, top_percent: int = 1) -> DataFrame:
    """Per purchase month: how much delivered revenue the ``top_percent`` % of sellers with most revenue hold.

    Their number is rounded up. Sellers are first counted per month and revenue, so
    ranking runs over different amounts, not over sellers. Lines without a seller count
    in ``revenue`` only.
    """
    lines = (shop.delivered_orders().where(F.col("ts").isNotNull())
             .select("order_id", month_start("ts").alias("month")).join(shop.valued_lines(), "order_id"))
    value = F.coalesce("line_value", F.lit(0)).cast(MONEY)
    per_seller = lines.groupBy("month", "seller_id").agg(F.sum(value).alias("amount"))
    months = per_seller.groupBy("month").agg(F.count("seller_id").alias("sellers"), F.sum("amount").alias("revenue"))
    top = F.ceil(F.col("sellers") * top_percent / 100)
    amounts = per_seller.where("seller_id IS NOT NULL").groupBy("month", "amount").agg(F.count("*").alias("n"))
    above = F.coalesce(F.sum("n").over(Window.partitionBy("month").orderBy(F.desc("amount"))
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    held = (amounts.withColumn("_above", above).join(months.select("month", top.alias("_top")), "month")
            .where("_above < _top").groupBy("month")
            .agg(F.sum(F.col("amount") * F.least("n", F.col("_top") - F.col("_above"))).alias("top_revenue")))
    share = F.when(F.col("revenue") > 0, exact_percent("top_revenue", "revenue", MONEY))
    return months.join(held, "month", "left").withColumn("top_revenue", F.coalesce("top_revenue", F.lit(0)).cast(MONEY)).select(
        "month", "sellers", top.cast("bigint").alias("top_sellers"), F.col("revenue").cast(MONEY).alias("revenue"),
        "top_revenue", share.alias("top_share"))


def delivered_category_lines(shop: Shop) -> DataFrame:
    """Delivered lines (no customer join) with their English product category."""
    return shop.with_category(shop.delivered_orders().join(shop.valued_lines(), "order_id"))


def category_monthly_revenue(shop: Shop) -> DataFrame:
    """Per (purchase month, category): distinct delivered orders and revenue."""
    lines = delivered_category_lines(shop).where(F.col("ts").isNotNull())
    return lines.groupBy(month_start("ts").alias("month"), "product_category_name").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("line_value").cast(MONEY).alias("revenue"))


def category_pair_counts(shop: Shop) -> DataFrame:
    """Delivered orders holding products of both categories, per unordered category pair.

    Each order is reduced to its sorted set of categories (bounded by the size
    of the category lookup, not by the order's line count). Orders are then
    counted per distinct basket composition, and pairs are expanded once per
    composition, not once per order, before the final sum.
    """
    baskets = (delivered_category_lines(shop).select("order_id", "product_category_name").distinct()
               .groupBy("order_id").agg(F.array_sort(F.collect_list("product_category_name")).alias("cats")))
    shapes = (baskets.where(F.size("cats") >= 2)
              .groupBy("cats").agg(F.count(F.lit(1)).alias("_orders")))
    pairs = F.flatten(F.transform(
        "cats", lambda a, i: F.transform(F.slice("cats", i + 2, F.size("cats")),
                                         lambda b: F.struct(a.alias("category_a"), b.alias("category_b")))))
    exploded = shapes.select(F.explode(pairs).alias("p"), "_orders")
    return exploded.groupBy(F.col("p.category_a").alias("category_a"), F.col("p.category_b").alias("category_b")).agg(
        F.sum("_orders").cast("bigint").alias("orders"))


def category_share_by_state(shop: Shop, k: int = 5) -> DataFrame:
    """The ``k`` categories with the most delivered revenue per state, with their share of the state."""
    lines = shop.with_category(shop.order_lines(delivered_only=True))
    per = lines.groupBy(F.col("customer_state").alias("state"), "product_category_name").agg(
        F.sum("line_value").cast(MONEY).alias("revenue"))
    shared = with_shares(per, ["state"], {"pct_of_state_revenue": "revenue"})
    top = top_k_per_group(shared, ["state"], [F.col("revenue").desc_nulls_first(),
                                              F.col("product_category_name").asc()], k, "state_rank")
    return top.select("state", "product_category_name", "revenue", "pct_of_state_revenue",
                      F.col("state_rank").cast("int"))


def top_customers_per_state(shop: Shop, k: int = 10) -> DataFrame:
    """The ``k`` buyers with the highest delivered spend in each state (state of the order's customer row)."""
    per = shop.order_lines(delivered_only=True).groupBy(F.col("customer_state").alias("state"), PERSON).agg(
        F.sum("line_value").cast(MONEY).alias("spend"))
    top = top_k_per_group(per, ["state"], [F.col("spend").desc_nulls_last(), F.col(PERSON).asc()], k, "state_rank")
    return top.select("state", PERSON, "spend", F.col("state_rank").cast("int"))


def multi_state_persons(shop: Shop) -> DataFrame:
    """Persons whose customer rows name at least two distinct states (exact text)."""
    per = shop.customers.groupBy(PERSON).agg(
        F.count_distinct("customer_state").alias("state_count"),
        F.count(F.lit(1)).alias("customer_rows"))
    return per.where(F.col("state_count") >= 2).select(
        PERSON, F.col("state_count").cast("bigint"), F.col("customer_rows").cast("bigint"))


def approx_persons_per_state(shop: Shop, rsd: float = 0.01) -> DataFrame:
    """``state, persons_estimate``: distinct persons per state by a HyperLogLog++ sketch."""
    return shop.customers.groupBy(F.col("customer_state").alias("state")).agg(
        F.approx_count_distinct(PERSON, rsd).cast("double").alias("persons_estimate"))


# --- reference SQL (DuckDB) for tests ---------------------------------------

_CATEGORY = """pc AS (SELECT p.product_id, coalesce(t.product_category_name_english, 'unknown') AS product_category_name
       FROM products p LEFT JOIN product_category t ON p.product_category_name = t.product_category_name)"""
_O = f"(SELECT *, {sq.ts('order_purchase_timestamp')} AS ts FROM shop_orders)"

MONTHLY_REVENUE_SQL = f"""
SELECT {sq.month('o.ts')} AS month, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT c.customer_unique_id) AS BIGINT) AS buyers, CAST(sum({sq.value('i')}) AS DECIMAL(18,2)) AS revenue
FROM {_O} o JOIN order_items i ON o.order_id = i.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered' AND o.ts IS NOT NULL GROUP BY 1"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""WITH {_CATEGORY}
SELECT {sq.month('o.ts')} AS month, pc.product_category_name, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(sum({sq.value('i')}) AS DECIMAL(18,2)) AS revenue
FROM {_O} o JOIN order_items i ON o.order_id = i.order_id JOIN pc ON i.product_id = pc.product_id
WHERE o.order_status = 'delivered' AND o.ts IS NOT NULL GROUP BY 1, 2"""

CATEGORY_PAIR_COUNTS_SQL = f"""WITH {_CATEGORY},
oc AS (SELECT DISTINCT o.order_id, pc.product_category_name AS cat
       FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id JOIN pc ON i.product_id = pc.product_id
       WHERE o.order_status = 'delivered')
SELECT a.cat AS category_a, b.cat AS category_b, CAST(count(DISTINCT a.order_id) AS BIGINT) AS orders
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.cat < b.cat GROUP BY 1, 2"""

CATEGORY_SHARE_BY_STATE_SQL = f"""WITH {_CATEGORY},
per AS (SELECT c.customer_state AS state, pc.product_category_name, CAST(sum({sq.value('i')}) AS DECIMAL(18,2)) AS revenue
        FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
        JOIN shop_customers c ON o.customer_id = c.customer_id JOIN pc ON i.product_id = pc.product_id
        WHERE o.order_status = 'delivered' GROUP BY 1, 2),
r AS (SELECT *, {sq.percent('revenue', 'sum(revenue) OVER (PARTITION BY state)')} AS pct_of_state_revenue,
      CAST(row_number() OVER (PARTITION BY state ORDER BY revenue DESC NULLS FIRST, product_category_name) AS INTEGER) AS state_rank
      FROM per)
SELECT state, product_category_name, revenue, pct_of_state_revenue, state_rank FROM r WHERE state_rank <= 5"""

TOP_CUSTOMERS_PER_STATE_SQL = f"""
WITH per AS (SELECT c.customer_state AS state, c.customer_unique_id, CAST(sum({sq.value('i')}) AS DECIMAL(18,2)) AS spend
        FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id
        JOIN shop_customers c ON o.customer_id = c.customer_id
        WHERE o.order_status = 'delivered' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY spend DESC NULLS LAST, customer_unique_id) AS INTEGER) AS state_rank FROM per)
SELECT state, customer_unique_id, spend, state_rank FROM r WHERE state_rank <= 10"""

MULTI_STATE_PERSONS_SQL = """
SELECT customer_unique_id, CAST(count(DISTINCT customer_state) AS BIGINT) AS state_count,
       CAST(count(*) AS BIGINT) AS customer_rows
FROM shop_customers GROUP BY customer_unique_id HAVING count(DISTINCT customer_state) >= 2"""


def daily_revenue(shop: Shop) -> DataFrame:
    """Per purchase date: distinct delivered orders with lines and their revenue."""
    lines = shop.delivered_orders().where(F.col("ts").isNotNull()).join(shop.valued_lines(), "order_id")
    return lines.groupBy(F.to_date("ts").alias("purchase_date")).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("line_value").cast(MONEY).alias("revenue"))


DAILY_REVENUE_SQL = f"""
SELECT CAST(o.ts AS DATE) AS purchase_date, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
       CAST(sum({sq.value('i')}) AS DECIMAL(18,2)) AS revenue
FROM {_O} o JOIN order_items i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered' AND o.ts IS NOT NULL GROUP BY 1"""


def delivery_performance(shop: Shop) -> DataFrame:
    """Per purchase month: delivered orders, how many arrived after the promised date, and delays.

    An order counts when it is delivered with valid purchase, received and
    promised times. ``late_orders`` arrived on a later calendar day than
    promised; ``late_share`` is their exact percentage; ``mean_late_days`` is
    the mean delay in days over late orders; ``mean_days_to_deliver`` the mean
    days from purchase to receipt. Order copies count once (distinct order ids).
    """
    o = shop.orders.select(
        "order_id", "order_status",
        parse_timestamp("order_purchase_timestamp").alias("ts"),
        parse_timestamp("order_delivered_customer_date").alias("received"),
        parse_timestamp("order_estimated_delivery_date").alias("promised"))
    d = (o.where((F.col("order_status") == "delivered") & F.col("ts").isNotNull() &
                 F.col("received").isNotNull() & F.col("promised").isNotNull())
         .dropDuplicates(["order_id"]))
    delay = F.datediff(F.to_date("received"), F.to_date("promised"))
    per = d.groupBy(month_start("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(delay > 0).alias("late_orders"),
        F.avg(F.when(delay > 0, delay)).alias("mean_late_days"),
        F.avg(F.datediff(F.to_date("received"), F.to_date("ts"))).alias("mean_days_to_deliver"))
    return per.select("month", F.col("delivered_orders").cast("bigint"), F.col("late_orders").cast("bigint"),
                      exact_percent(F.col("late_orders"), F.col("delivered_orders")).alias("late_share"),
                      F.col("mean_late_days").cast("double"), F.col("mean_days_to_deliver").cast("double"))


DELIVERY_PERFORMANCE_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, order_status, {sq.ts('order_purchase_timestamp')} AS ts,
             {sq.ts('order_delivered_customer_date')} AS received, {sq.ts('order_estimated_delivery_date')} AS promised
           FROM shop_orders),
d AS (SELECT *, date_diff('day', CAST(promised AS DATE), CAST(received AS DATE)) AS delay FROM o
      WHERE order_status = 'delivered' AND ts IS NOT NULL AND received IS NOT NULL AND promised IS NOT NULL),
g AS (SELECT {sq.month('ts')} AS month, count(*) AS n, count(*) FILTER (WHERE delay > 0) AS late,
             avg(delay) FILTER (WHERE delay > 0) AS mean_late,
             avg(date_diff('day', CAST(ts AS DATE), CAST(received AS DATE))) AS mean_deliver
      FROM d GROUP BY 1)
SELECT month, CAST(n AS BIGINT) AS delivered_orders, CAST(late AS BIGINT) AS late_orders,
       {sq.percent('late', 'n')} AS late_share, CAST(mean_late AS DOUBLE) AS mean_late_days,
       CAST(mean_deliver AS DOUBLE) AS mean_days_to_deliver
FROM g"""


SELLER_CONCENTRATION_SQL = f"""
WITH l AS (SELECT {sq.month('o.ts')} AS month, i.seller_id, coalesce({sq.value('i')}, 0) AS v
           FROM {_O} o JOIN order_items i ON o.order_id = i.order_id
           WHERE o.order_status = 'delivered' AND o.ts IS NOT NULL),
m AS (SELECT month, count(DISTINCT seller_id) AS sellers, sum(v) AS revenue FROM l GROUP BY 1),
s AS (SELECT month, v, row_number() OVER (PARTITION BY month ORDER BY v DESC) AS place
      FROM (SELECT month, seller_id, sum(v) AS v FROM l WHERE seller_id IS NOT NULL GROUP BY 1, 2)),
t AS (SELECT m.month, coalesce(sum(s.v), 0) AS top FROM m LEFT JOIN s
      ON s.month = m.month AND s.place <= (m.sellers + 99) // 100 GROUP BY 1)
SELECT m.month, m.sellers, CAST((m.sellers + 99) // 100 AS BIGINT) AS top_sellers, CAST(m.revenue AS DECIMAL(18,2)) AS revenue,
       CAST(t.top AS DECIMAL(18,2)) AS top_revenue,
       CASE WHEN m.revenue > 0 THEN {sq.percent('t.top', 'm.revenue')} END AS top_share
FROM m JOIN t ON m.month = t.month"""

REVENUE_RECONCILIATION_SQL = f"""
WITH lines AS (
    SELECT order_id, order_item_id, count(*) AS copies,
           any_value(coalesce(CAST(price AS DECIMAL(18,2)), 0) + coalesce(CAST(freight_value AS DECIMAL(18,2)), 0)) AS amount,
           bool_or(price IS NULL OR freight_value IS NULL) AS incomplete
    FROM order_items GROUP BY order_id, order_item_id),
judged AS (
    SELECT l.*, CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id) THEN 'no order'
                     WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id AND o.order_status = 'delivered') THEN 'not delivered'
                     WHEN NOT EXISTS (SELECT 1 FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
                                      WHERE o.order_id = l.order_id) THEN 'no customer'
                     WHEN incomplete THEN 'missing amount' ELSE 'kept' END AS fate
    FROM lines l),
report AS (
    SELECT count(*) AS lines, coalesce(sum({sq.value()}), 0) AS amount
    FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
    WHERE o.order_status = 'delivered' AND i.price IS NOT NULL AND i.freight_value IS NOT NULL),
steps AS (
    SELECT 'all lines' AS step, count(*) AS lines, coalesce(sum(amount), 0) AS amount FROM judged
    UNION ALL SELECT s.step, -count(fate), -coalesce(sum(amount), 0)
    FROM (VALUES ('no order'), ('not delivered'), ('no customer'), ('missing amount')) s(step) LEFT JOIN judged ON fate = s.step GROUP BY s.step
    UNION ALL SELECT 'counted again', (SELECT lines FROM report) - count(*), (SELECT amount FROM report) - coalesce(sum(amount), 0)
    FROM judged WHERE fate = 'kept'
    UNION ALL SELECT 'report', lines, amount FROM report)
SELECT step, CAST(lines AS BIGINT) AS lines, CAST(amount AS DECIMAL(18,2)) AS amount FROM steps
"""
