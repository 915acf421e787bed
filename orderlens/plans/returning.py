"""When and whether people order again after their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import exact_percent, parse_timestamp
from orderlens.operators.ranking import top_k_per_group
from orderlens.plans import sql_fragments as sq
from orderlens.plans.rfm import PERSON
from orderlens.plans.shop import Shop
from orderlens.session import materialize


def _latest_date(shop: Shop) -> DataFrame:
    """One row ``latest``: the date of the latest valid purchase over all orders."""
    return F.broadcast(shop.analysis_date().select(F.date_sub("analysis_date", 1).alias("latest")))


def second_order_timing(shop: Shop) -> DataFrame:
    """``days, waiting, returned, returned_share``: how long after their first order people order again.

    People who have not ordered again yet still wait: they count as waiting up to the latest purchase in the data
    and no longer, so recent buyers do not lower the share (a Kaplan-Meier estimate). One row for each number of
    days after which someone returned.
    """
    orders = shop.activity().groupBy(PERSON, "order_id").agg(F.min("ts").alias("ts"))
    first_two = top_k_per_group(orders, [PERSON], ["ts", "order_id"], 2).groupBy(PERSON).agg(
        F.to_date(F.min("ts")).alias("first"), F.when(F.count("*") == 2, F.to_date(F.max("ts"))).alias("second"))
    waits = first_two.crossJoin(_latest_date(shop)).select(
        F.datediff(F.coalesce("second", "latest"), "first").alias("days"), F.col("second").isNotNull().cast("long").alias("back"))
    # At most one row for each day of the time span from here on.
    by_days = waits.groupBy("days").agg(F.count("*").alias("ended"), F.sum("back").alias("returned"))
    waiting = by_days.withColumn("waiting", F.sum("ended").over(Window.orderBy(F.desc("days"))))
    still = F.product(1 - F.col("returned") / F.col("waiting")).over(Window.orderBy("days"))
    return waiting.withColumn("returned_share", 1 - still).where("returned > 0").select("days", "waiting", "returned", "returned_share")


def repeat_rate_by_delay(shop: Shop, within_days: int = 90) -> DataFrame:
    """``days_late, persons, returned_persons, return_rate``: who orders again, by how late the first order came.

    Counts people whose first order has a valid received and promised time and was received at least
    ``within_days`` before the latest purchase. They returned if they purchased another order after the received time
    and within that many days of the received date. Days are negative for orders that came early.
    """
    times = shop.orders.select("order_id", parse_timestamp("order_delivered_customer_date").alias("received"),
                               parse_timestamp("order_estimated_delivery_date").alias("promised"), "customer_id",
                               parse_timestamp("order_purchase_timestamp").alias("ts")).where("ts IS NOT NULL")
    orders = times.join(shop.customer_keys().select("customer_id", PERSON), "customer_id").select(
        PERSON, F.struct("ts", "order_id", "received", "promised").alias("placed"))
    started = orders.withColumn("first", F.min("placed").over(Window.partitionBy(PERSON)))
    received = F.to_date("first.received")
    again = ((F.col("placed.order_id") != F.col("first.order_id")) & (F.col("placed.ts") > F.col("first.received"))
             & (F.to_date("placed.ts") <= F.date_add(received, within_days)))
    observed = (started.where("first.received IS NOT NULL AND first.promised IS NOT NULL").crossJoin(_latest_date(shop))
                .where(received <= F.date_sub("latest", within_days)))
    persons = observed.groupBy(PERSON).agg(
        F.first(F.datediff(received, F.to_date("first.promised"))).alias("days_late"), F.max(again.cast("long")).alias("again"))
    return persons.groupBy("days_late").agg(F.count("*").alias("persons"), F.sum("again").alias("returned_persons")).withColumn(
        "return_rate", exact_percent("returned_persons", "persons"))


def second_order_categories(shop: Shop) -> DataFrame:
    """``first_category, second_category, persons, share, usual_share``: what people buy next, by what they bought first.

    ``share`` is the percentage of people with the first category who then bought the second; ``usual_share`` is that of
    all people, so a pair with a higher share belongs together. People count if both orders hold a product that the
    shop lists. People with the same categories are counted together before pairs are formed.
    """
    orders = shop.activity().groupBy(PERSON, "order_id").agg(F.min("ts").alias("ts"))
    first_two = top_k_per_group(orders, [PERSON], ["ts", "order_id"], 2).select(PERSON, "order_id", "rank")
    bought = first_two.join(shop.items.select("order_id", "product_id").distinct(), "order_id")
    per_person = shop.with_category(bought).groupBy(PERSON).agg(*(
        F.array_sort(F.collect_set(F.when(F.col("rank") == rank, F.col("product_category_name")))).alias(name)
        for rank, name in ((1, "first"), (2, "second"))))
    habits = materialize(per_person.where("size(first) > 0 AND size(second) > 0").groupBy("first", "second").agg(F.count("*").alias("persons")))
    everyone = habits.agg(F.sum("persons").alias("everyone"))

    def people(of: DataFrame, *by: str, name: str) -> DataFrame:
        return of.groupBy(*by).agg(F.sum("persons").alias(name))

    firsts = habits.select(F.explode("first").alias("first_category"), "second", "persons")
    seconds = habits.select(F.explode("second").alias("second_category"), "persons")
    pairs = people(firsts.select("first_category", F.explode("second").alias("second_category"), "persons"),
                   "first_category", "second_category", name="persons")
    return (pairs.join(people(firsts, "first_category", name="before"), "first_category")
            .join(people(seconds, "second_category", name="usual"), "second_category").crossJoin(F.broadcast(everyone))
            .select("first_category", "second_category", "persons", exact_percent("persons", "before").alias("share"),
                    exact_percent("usual", "everyone").alias("usual_share")))


_ORDERS_SQL = f"""
WITH parsed AS (
    SELECT DISTINCT order_id, customer_id, {sq.ts("order_purchase_timestamp")} AS ts,
           {sq.ts("order_delivered_customer_date")} AS received, {sq.ts("order_estimated_delivery_date")} AS promised
    FROM shop_orders),
latest AS (SELECT CAST(max(ts) AS DATE) AS latest FROM parsed),
placed AS (
    SELECT c.customer_unique_id AS person, o.*, row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY ts, order_id) AS place
    FROM parsed o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shop_customers) c ON o.customer_id = c.customer_id
    WHERE ts IS NOT NULL),
"""

SECOND_ORDER_TIMING_SQL = _ORDERS_SQL + """
waits AS (
    SELECT datediff('day', CAST(a.ts AS DATE), coalesce(CAST(b.ts AS DATE), latest)) AS days, CAST(b.ts IS NOT NULL AS INT) AS back
    FROM placed a LEFT JOIN placed b ON a.person = b.person AND b.place = 2 CROSS JOIN latest WHERE a.place = 1),
rows AS (
    SELECT d.days, (SELECT count(*) FROM waits w WHERE w.days >= d.days) AS waiting, d.returned
    FROM (SELECT days, sum(back) AS returned FROM waits GROUP BY days HAVING sum(back) > 0) d)
SELECT CAST(days AS INT) AS days, waiting, CAST(returned AS BIGINT) AS returned,
       1 - (SELECT product(1 - e.returned / e.waiting) FROM rows e WHERE e.days <= r.days) AS returned_share
FROM rows r
"""

REPEAT_RATE_BY_DELAY_SQL = _ORDERS_SQL + f"""
firsts AS (
    SELECT f.person, datediff('day', CAST(promised AS DATE), CAST(received AS DATE)) AS days_late,
           EXISTS (SELECT 1 FROM placed n WHERE n.person = f.person AND n.order_id <> f.order_id AND n.ts > f.received
                   AND CAST(n.ts AS DATE) <= CAST(f.received AS DATE) + 90) AS again
    FROM placed f CROSS JOIN latest
    WHERE f.place = 1 AND received IS NOT NULL AND promised IS NOT NULL AND CAST(received AS DATE) <= latest - 90)
SELECT CAST(days_late AS INT) AS days_late, count(*) AS persons, count(*) FILTER (WHERE again) AS returned_persons,
       {sq.percent("count(*) FILTER (WHERE again)", "count(*)")} AS return_rate
FROM firsts GROUP BY days_late
"""

SECOND_ORDER_CATEGORIES_SQL = _ORDERS_SQL + f"""
bought AS (
    SELECT DISTINCT person, place, coalesce(g.product_category_name_english, 'unknown') AS category
    FROM placed o JOIN order_items i ON o.order_id = i.order_id JOIN products p ON i.product_id = p.product_id
    LEFT JOIN product_category g ON p.product_category_name = g.product_category_name WHERE place <= 2),
counted AS (SELECT * FROM bought WHERE person IN (SELECT person FROM bought GROUP BY person HAVING count(DISTINCT place) = 2)),
firsts AS (SELECT category, count(*) AS n FROM counted WHERE place = 1 GROUP BY category),
seconds AS (SELECT category, count(*) AS n FROM counted WHERE place = 2 GROUP BY category),
pairs AS (
    SELECT a.category AS first_category, b.category AS second_category, count(*) AS persons
    FROM counted a JOIN counted b ON a.person = b.person WHERE a.place = 1 AND b.place = 2 GROUP BY 1, 2)
SELECT first_category, second_category, persons, {sq.percent("persons", "f.n")} AS share,
       {sq.percent("s.n", "(SELECT count(DISTINCT person) FROM counted)")} AS usual_share
FROM pairs JOIN firsts f ON f.category = first_category JOIN seconds s ON s.category = second_category
"""
