"""Acquisition cohorts and monthly retention.

A person's cohort is the calendar month of their first order of any status
with a valid purchase time and a customer row. Activity is reduced to distinct
(person, month) pairs first (partial aggregation before the shuffle); the
cohort month then comes from a ``min`` window partitioned by person, over at
most one row per month of that person, so a very active person never makes a
large window partition. Everything after that works on (cohort, month index)
totals, which are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import MONEY, exact_percent, month_index, month_start, rounded_cents_ratio
from orderlens.plans import sql_fragments as sq
from orderlens.plans.shop import Shop
from orderlens.session import materialize

PERSON = "customer_unique_id"


def person_months_of(activity: DataFrame) -> DataFrame:
    """Distinct (person, month) pairs of an activity table with each person's cohort and month index."""
    pm = activity.select(PERSON, "month").distinct()
    first = F.min("month").over(Window.partitionBy(PERSON))
    return pm.withColumn("cohort_month", first).withColumn("cohort_index", month_index("month", "cohort_month"))


def active_counts_of(activity: DataFrame) -> DataFrame:
    """``cohort_month, cohort_index, active_customers`` from an activity table (person, month)."""
    return person_months_of(activity).groupBy("cohort_month", "cohort_index").agg(
        F.count(F.lit(1)).alias("active_customers"))


def person_months(shop: Shop) -> DataFrame:
    """``customer_unique_id, month, cohort_month, cohort_index``: distinct active months per person."""
    return person_months_of(shop.activity())


def customer_cohort(shop: Shop) -> DataFrame:
    """``customer_unique_id, cohort_month``: the month of each person's first order."""
    return shop.activity().groupBy(PERSON).agg(F.min("month").alias("cohort_month"))


def cohort_size(shop: Shop) -> DataFrame:
    """``cohort_month, total_customers``: persons whose first order falls in each month."""
    return customer_cohort(shop).groupBy("cohort_month").agg(F.count(F.lit(1)).alias("total_customers"))


def cohort_active_counts(shop: Shop) -> DataFrame:
    """``cohort_month, cohort_index, active_customers``: persons of a cohort active at each month index."""
    return active_counts_of(shop.activity())


def cohort_retention(shop: Shop) -> DataFrame:
    """Long-form retention: cohort size, active persons and rate per month since the first order.

    Months without activity have no row; index 0 is always 100.00. The cohort
    size is the index-0 count, taken by a window over the small count table.
    """
    counts = cohort_active_counts(shop)
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.withColumn("total_customers", size).select(
        "cohort_month", F.col("total_customers").cast("bigint"), "cohort_index",
        F.col("active_customers").cast("bigint"),
        exact_percent(F.col("active_customers"), F.col("total_customers")).alias("retention_rate"))


def cohort_matrix(retention: DataFrame, months: int = 12) -> DataFrame:
    """Wide retention for months 1..``months``: ``cohort, new_customers, "Month 1" ...``.

    Inactive months show 0.00 (also months not yet observable); activity after
    the last month shown is ignored. Pivot values are given explicitly, so no
    extra job is run to discover them.
    """
    wide = (retention.where(F.col("cohort_index").between(1, months))
            .groupBy("cohort_month").pivot("cohort_index", list(range(1, months + 1)))
            .agg(F.first("retention_rate")))
    sizes = retention.where(F.col("cohort_index") == 0).select("cohort_month", "total_customers")
    out = sizes.join(wide, "cohort_month", "left")
    return out.select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
        F.col("total_customers").alias("new_customers"),
        *[F.coalesce(F.col(str(m)), F.lit(0).cast("decimal(5,2)")).alias(f"Month {m}")
          for m in range(1, months + 1)],
    ).orderBy("cohort")


def retention_heatmap(retention: DataFrame) -> DataFrame:
    """Cohort-by-month table: one column per observed month index, gaps left null.

    Row label is the cohort as ``yyyy-MM``. The set of observed indexes is a
    small distinct aggregate (at most the number of months in the data).
    """
    indexes = sorted(r[0] for r in retention.select("cohort_index").distinct().collect())
    wide = (retention.groupBy(F.date_format("cohort_month", "yyyy-MM").alias("cohort"))
            .pivot("cohort_index", indexes).agg(F.avg(F.col("retention_rate").cast("double"))))
    return wide.select("cohort", *[F.col(str(i)).alias(f"month_{i}") for i in indexes]).orderBy("cohort")


def cohort_revenue_curve(shop: Shop) -> DataFrame:
    """Delivered revenue per (cohort, month index) and cumulative revenue per cohort member.

    Delivered orders are placed in their buyer's cohort; the cumulative figure
    is a running sum over the cohort's indexes divided by the cohort size,
    rounded half away from zero to cents.
    """
    first = F.min("month").over(Window.partitionBy(PERSON))
    orders = materialize(shop.activity().select(PERSON, "order_id", "order_status", "month", first.alias("cohort_month")))
    sizes = orders.groupBy("cohort_month", PERSON).agg(F.lit(1)).groupBy("cohort_month").agg(F.count(F.lit(1)).alias("_size"))
    delivered = (orders.where(F.col("order_status") == "delivered")
                 .withColumn("cohort_index", month_index("month", "cohort_month"))
                 .join(shop.valued_lines().select("order_id", "line_value"), "order_id"))
    per = delivered.groupBy("cohort_month", "cohort_index").agg(F.sum("line_value").alias("revenue"))
    running = F.sum("revenue").over(Window.partitionBy("cohort_month").orderBy("cohort_index")
                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per.join(sizes, "cohort_month").select(
        "cohort_month", "cohort_index", F.col("revenue").cast(MONEY).alias("revenue"),
        rounded_cents_ratio(running, F.col("_size")).alias("cumulative_revenue_per_customer"))


def category_cohort_retention(shop: Shop) -> DataFrame:
    """Buyers by the categories of their first order, and how many ordered again in the next month.

    A buyer counts once in each category of the order. Buyers whose first order falls in
    the last month of the data are left out: their next month is not over.
    """
    latest = shop.analysis_date().select(month_start(F.date_sub("analysis_date", 1)).alias("_last"))
    orders = shop.activity().groupBy(PERSON, "order_id").agg(F.min("ts").alias("ts"), F.collect_set("month").alias("months"))
    persons = orders.groupBy(PERSON).agg(F.min(F.struct("ts", "order_id")).alias("first"),
                                         F.array_distinct(F.flatten(F.collect_set("months"))).alias("months"))
    month = month_start("first.ts")
    returned = F.array_contains("months", F.add_months(month, 1))
    started = persons.crossJoin(F.broadcast(latest)).where(month < F.col("_last")).select(
        PERSON, F.col("first.order_id").alias("order_id"), returned.alias("returned"))
    bought = shop.with_category(started.join(shop.items.select("order_id", "product_id"), "order_id"))
    once = bought.select(PERSON, "returned", "product_category_name").distinct()
    per = once.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("persons"), F.count_if("returned").alias("retained_persons"))
    return per.withColumn("retention_rate", exact_percent("retained_persons", "persons"))


def repeat_purchase_rate_by_cohort(shop: Shop) -> DataFrame:
    """Per cohort: persons, persons with at least two distinct orders, and their share."""
    per_person = shop.activity().groupBy(PERSON).agg(
        F.min("month").alias("cohort_month"), F.count_distinct("order_id").alias("_orders"))
    per = per_person.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("_orders") >= 2).alias("repeat_customers"))
    return per.select("cohort_month", F.col("total_customers").cast("bigint"),
                      F.col("repeat_customers").cast("bigint"),
                      exact_percent(F.col("repeat_customers"), F.col("total_customers")).alias("repeat_rate"))


def new_vs_returning_monthly(shop: Shop) -> DataFrame:
    """Per calendar month: first-time persons, returning persons and distinct orders."""
    people = person_months(shop).groupBy("month").agg(
        F.count_if(F.col("cohort_index") == 0).alias("new_customers"),
        F.count_if(F.col("cohort_index") > 0).alias("returning_customers"))
    orders = shop.activity().groupBy("month").agg(F.count_distinct("order_id").alias("orders"))
    return people.join(orders, "month").select(
        "month", F.col("new_customers").cast("bigint"), F.col("returning_customers").cast("bigint"),
        F.col("orders").cast("bigint"))


def approx_cohort_sizes(shop: Shop, rsd: float = 0.005) -> DataFrame:
    """``cohort_month, persons_estimate``: persons per cohort by a HyperLogLog++ sketch."""
    return customer_cohort(shop).groupBy("cohort_month").agg(
        F.approx_count_distinct(PERSON, rsd).cast("double").alias("persons_estimate"))


# --- reference SQL (DuckDB) for tests ---------------------------------------

_ACTIVITY = f"""
act AS (SELECT c.customer_unique_id, o.order_id, o.order_status, ts, {sq.month('ts')} AS month
        FROM (SELECT *, {sq.ts('order_purchase_timestamp')} AS ts FROM shop_orders) o
        JOIN shop_customers c ON o.customer_id = c.customer_id WHERE ts IS NOT NULL),
coh AS (SELECT customer_unique_id, min(month) AS cohort_month FROM act GROUP BY customer_unique_id)"""

CUSTOMER_COHORT_SQL = f"WITH {_ACTIVITY} SELECT customer_unique_id, cohort_month FROM coh"

COHORT_SIZE_SQL = f"""WITH {_ACTIVITY}
SELECT cohort_month, CAST(count(*) AS BIGINT) AS total_customers FROM coh GROUP BY cohort_month"""

COHORT_ACTIVE_COUNTS_SQL = f"""WITH {_ACTIVITY}
SELECT coh.cohort_month,
       CAST((year(a.month) - year(coh.cohort_month)) * 12 + month(a.month) - month(coh.cohort_month) AS INTEGER) AS cohort_index,
       CAST(count(DISTINCT a.customer_unique_id) AS BIGINT) AS active_customers
FROM act a JOIN coh ON a.customer_unique_id = coh.customer_unique_id
GROUP BY 1, 2"""

COHORT_RETENTION_SQL = f"""
WITH ac AS ({COHORT_ACTIVE_COUNTS_SQL}),
sz AS (SELECT cohort_month, active_customers AS total_customers FROM ac WHERE cohort_index = 0)
SELECT ac.cohort_month, sz.total_customers, ac.cohort_index, ac.active_customers,
       {sq.percent('ac.active_customers', 'sz.total_customers')} AS retention_rate
FROM ac JOIN sz ON ac.cohort_month = sz.cohort_month"""

COHORT_REVENUE_CURVE_SQL = f"""WITH {_ACTIVITY},
sz AS (SELECT cohort_month, count(*) AS n FROM coh GROUP BY cohort_month),
per AS (
  SELECT coh.cohort_month,
         CAST((year(a.month) - year(coh.cohort_month)) * 12 + month(a.month) - month(coh.cohort_month) AS INTEGER) AS cohort_index,
         sum({sq.value('i')}) AS revenue
  FROM act a JOIN order_items i ON a.order_id = i.order_id
  JOIN coh ON a.customer_unique_id = coh.customer_unique_id
  WHERE a.order_status = 'delivered' GROUP BY 1, 2)
SELECT per.cohort_month, per.cohort_index, CAST(per.revenue AS DECIMAL(18,2)) AS revenue,
       {sq.cents_ratio('sum(per.revenue) OVER (PARTITION BY per.cohort_month ORDER BY per.cohort_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 'sz.n')} AS cumulative_revenue_per_customer
FROM per JOIN sz ON per.cohort_month = sz.cohort_month"""

REPEAT_PURCHASE_RATE_BY_COHORT_SQL = f"""WITH {_ACTIVITY},
pp AS (SELECT customer_unique_id, min(month) AS cohort_month, count(DISTINCT order_id) AS n FROM act GROUP BY 1),
g AS (SELECT cohort_month, count(*) AS total, count(*) FILTER (WHERE n >= 2) AS rep FROM pp GROUP BY 1)
SELECT cohort_month, CAST(total AS BIGINT) AS total_customers, CAST(rep AS BIGINT) AS repeat_customers,
       {sq.percent('rep', 'total')} AS repeat_rate FROM g"""

NEW_VS_RETURNING_MONTHLY_SQL = f"""WITH {_ACTIVITY}
SELECT a.month,
  CAST(count(DISTINCT CASE WHEN coh.cohort_month = a.month THEN a.customer_unique_id END) AS BIGINT) AS new_customers,
  CAST(count(DISTINCT CASE WHEN coh.cohort_month < a.month THEN a.customer_unique_id END) AS BIGINT) AS returning_customers,
  CAST(count(DISTINCT a.order_id) AS BIGINT) AS orders
FROM act a JOIN coh ON a.customer_unique_id = coh.customer_unique_id GROUP BY a.month"""

COHORT_MATRIX_SQL = f"""WITH r AS ({COHORT_RETENTION_SQL})
SELECT strftime(cohort_month, '%Y-%m') AS cohort, max(total_customers) AS new_customers,
""" + ",\n".join(
    f"  coalesce(max(retention_rate) FILTER (WHERE cohort_index = {m}), CAST(0 AS DECIMAL(5,2))) AS \"Month {m}\""
    for m in range(1, 13)) + "\nFROM r GROUP BY cohort_month"


CATEGORY_COHORT_RETENTION_SQL = f"""
WITH o AS (SELECT order_id, customer_id, {sq.ts('order_purchase_timestamp')} AS ts FROM shop_orders),
a AS (SELECT c.customer_unique_id AS p, o.order_id, o.ts, {sq.month('o.ts')} AS month
      FROM o JOIN shop_customers c ON o.customer_id = c.customer_id WHERE o.ts IS NOT NULL),
f AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY p ORDER BY ts, order_id) = 1),
r AS (SELECT f.p, f.order_id, EXISTS (SELECT 1 FROM a WHERE a.p = f.p AND a.month = f.month + INTERVAL 1 MONTH) AS retained
      FROM f WHERE f.month < (SELECT max({sq.month('ts')}) FROM o)),
k AS (SELECT DISTINCT r.p, r.retained, coalesce(t.product_category_name_english, 'unknown') AS category
      FROM r JOIN order_items i ON r.order_id = i.order_id JOIN products d ON i.product_id = d.product_id
      LEFT JOIN product_category t ON d.product_category_name = t.product_category_name)
SELECT category AS product_category_name, count(*) AS persons, count(*) FILTER (retained) AS retained_persons,
       {sq.percent('count(*) FILTER (retained)', 'count(*)')} AS retention_rate
FROM k GROUP BY 1"""
