"""What marketing works from: a profile of every person, and the lists of a campaign.

Both are stored for other tools to read, and readers (``sources.publish.read_published``) see one
finished run, never a half-written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans import sql_fragments as sq
from orderlens.plans.offers import category_spend, favourite_category, win_back_offers
from orderlens.plans.rfm import PERSON, RFM_SEGMENTATION_SQL, campaign_audience, campaign_holdout_split
from orderlens.plans.shop import Shop
from orderlens.session import materialize
from orderlens.sources.publish import Version, read_published


def customer_profile(shop: Shop, segments: DataFrame) -> DataFrame:
    """One row for each person: segment, spend, number and times of orders, home state and favourite category.

    Orders of every status count, if their time is valid. Home is the state of the latest order. The favourite category
    is the one a person spent most on. What a person lacks is null; people without orders have 0.
    """
    placed = shop.order_customers().where(F.col("ts").isNotNull()).groupBy(PERSON).agg(
        F.count_distinct("order_id").alias("orders"), F.min("ts").alias("first_order_at"), F.max("ts").alias("last_order_at"),
        F.max_by("customer_state", F.struct("ts", "order_id")).alias("home_state"))
    favourite = favourite_category(category_spend(shop)).select(PERSON, F.col("product_category_name").alias("favourite_category"))
    return (shop.customers.select(PERSON).distinct().join(segments.select(PERSON, "rfm_segment", "monetary"), PERSON, "left")
            .join(placed, PERSON, "left").join(favourite, PERSON, "left")
            .select(PERSON, "rfm_segment", "monetary", F.coalesce("orders", F.lit(0)).alias("orders"),
                    "first_order_at", "last_order_at", "home_state", "favourite_category"))


def store_customer_profile(shop: Shop, segments: DataFrame, out_dir: str) -> DataFrame:
    """Replace the stored ``customer_profile`` in ``out_dir`` and return it as stored."""
    run = Version(shop.spark, out_dir)
    run.store("customer_profile", customer_profile(shop, segments))
    run.publish()
    return read_published(shop.spark, out_dir, "customer_profile")


def win_back_campaign_run(shop: Shop, segments: DataFrame, out_dir: str, segment: str = "At Risk") -> DataFrame:
    """``customer_unique_id, arm, product_category_name, product_ids``: who gets which offers, and who is held back.

    A tenth of the segment is held back to measure the effect; whether a person is depends on their id alone. Replaces
    the stored tables ``mailing_list`` and ``control_list`` in ``out_dir`` together, and returns the rows of both.
    People for whom there is no offer have an empty list.
    """
    segments = materialize(segments)
    offer = F.struct("offer_rank", "product_id")
    offers = win_back_offers(shop, segments, segment).groupBy(PERSON).agg(
        F.first("product_category_name").alias("product_category_name"), F.array_sort(F.collect_list(offer))["product_id"].alias("product_ids"))
    people = materialize(campaign_holdout_split(campaign_audience(segments, segment)).join(offers, PERSON, "left").select(
        PERSON, "arm", "product_category_name", F.coalesce("product_ids", F.array().cast("array<string>")).alias("product_ids")))
    run = Version(shop.spark, out_dir)
    mailed = run.store("mailing_list", people.where("arm = 'treatment'"))
    held_back = run.store("control_list", people.where("arm = 'control'"))
    run.publish()
    return mailed.unionByName(held_back)


CUSTOMER_PROFILE_SQL = f"""
WITH segments AS ({RFM_SEGMENTATION_SQL}),
placed AS (
    SELECT DISTINCT c.customer_unique_id AS person, o.order_id, {sq.ts("o.order_purchase_timestamp")} AS ts, c.customer_state AS state
    FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id),
latest AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY ts DESC, order_id DESC) AS place FROM placed WHERE ts IS NOT NULL),
orders AS (
    SELECT person, count(DISTINCT order_id) AS orders, min(ts) AS first_order_at, max(ts) AS last_order_at,
           max(state) FILTER (WHERE place = 1) AS home_state
    FROM latest GROUP BY person),
spent AS (
    SELECT c.customer_unique_id AS person, g.product_category_name_english AS category, sum(coalesce({sq.value()}, 0)) AS spent
    FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id JOIN order_items i ON o.order_id = i.order_id
    JOIN products p ON i.product_id = p.product_id JOIN product_category g ON p.product_category_name = g.product_category_name
    WHERE o.order_status = 'delivered' GROUP BY 1, 2),
favourite AS (SELECT person, category, row_number() OVER (PARTITION BY person ORDER BY spent DESC, category) AS place FROM spent)
SELECT p.person AS customer_unique_id, s.rfm_segment, s.monetary, coalesce(o.orders, 0) AS orders, o.first_order_at, o.last_order_at,
       o.home_state, f.category AS favourite_category
FROM (SELECT DISTINCT customer_unique_id AS person FROM shop_customers) p LEFT JOIN segments s ON s.customer_unique_id = p.person
LEFT JOIN orders o ON o.person = p.person LEFT JOIN favourite f ON f.person = p.person AND f.place = 1
"""
