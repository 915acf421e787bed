"""Which products to offer to which person.

Both reports look at what people have bought: distinct (person, product) pairs of delivered orders.
People with the same purchases get the same offers, so offers are worked out once for each distinct
set of products, and popular products cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.cleaning import translate_categories
from orderlens.operators.ranking import top_k_per_group
from orderlens.operators.skew import join_splitting_hot_keys
from orderlens.plans.rfm import PERSON, RFM_SEGMENTATION_SQL
from orderlens.plans.shop import Shop
from orderlens.session import materialize

# Products of one set that are paired with each other in one row's work.
BLOCK = 64
# Partners of one product, most frequent first, that are looked at together.
FIRST_LOOK = 10


def purchases(shop: Shop) -> DataFrame:
    """``customer_unique_id, product_id, line_value``: every delivered line with a customer row, copies included."""
    return shop.order_lines(delivered_only=True).select(PERSON, "product_id", "line_value")


def bought_together(sets: DataFrame) -> DataFrame:
    """``product_id, other, persons``: how many people bought both products, from ``products, persons``.

    Large sets are paired in blocks that spread over the tasks. Both orders of a pair are listed.
    """
    blocks = F.expr(f"transform(sequence(0, (size(products) - 1) div {BLOCK}), i -> slice(products, i * {BLOCK} + 1, {BLOCK}))")
    several = sets.where("size(products) > 1").select("persons", blocks.alias("blocks"))
    paired = (several.select("persons", "blocks", F.explode("blocks").alias("here"))
              .select("persons", "here", F.explode("blocks").alias("there")).repartition("here", "there"))
    pairs = (paired.select("persons", "there", F.explode("here").alias("product_id"))
             .select("persons", "product_id", F.explode("there").alias("other")).where("product_id != other"))
    return pairs.groupBy("product_id", "other").agg(F.sum("persons").alias("persons"))


def numbered_products(shop: Shop) -> DataFrame:
    """``product_id, number``: whole numbers in the order of the product ids, which take less room than the ids."""
    return materialize(shop.items.select("product_id").distinct().repartitionByRange("product_id").sortWithinPartitions("product_id")
                       .withColumn("number", F.monotonically_increasing_id()))


def with_leader(owned: DataFrame, pairs: DataFrame) -> DataFrame:
    """``owned`` (``set, size, product_id``) with ``leader``: the product of the set that has the most partners.

    Products that nobody bought together with another one are left out.
    """
    listed = pairs.groupBy("product_id").agg(F.count("*").alias("partners"))
    most = Window.partitionBy("set").orderBy(F.desc("partners"), "product_id")
    return owned.join(listed, "product_id").withColumn("leader", F.first("product_id").over(most)).drop("partners")


def beside_others(owned: DataFrame, pairs: DataFrame) -> DataFrame:
    """``set, leader, other, score``: the score of all partners of a set's products, its leader's part not included.

    The longest list of partners is never read here, so a very popular product costs nothing.
    """
    parts = owned.where("product_id != leader").join(pairs, "product_id")
    return parts.groupBy("set", "leader", "other").agg(F.sum("persons").alias("score"))


def beside_leaders(owned: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """``set, other, score``: the leader's most frequent partners, at least ``k`` of which the set lacks."""
    leaders = owned.where("product_id = leader").select("set", "leader", (F.col("size") + k - 1).alias("wanted"))
    longest = leaders.agg(F.max("wanted")).first()[0] or k
    ranked = top_k_per_group(pairs, ["product_id"], [F.desc("persons"), "other"], longest)
    looks = ranked.groupBy(F.col("product_id").alias("leader"), F.expr(f"(rank - 1) div {FIRST_LOOK}").alias("look")).agg(
        F.collect_list(F.struct("rank", "other", F.col("persons").alias("score"))).alias("partners"))
    asked = leaders.withColumn("look", F.explode(F.expr(f"sequence(0L, (wanted - 1) div {FIRST_LOOK})")))
    return (asked.join(looks, ["leader", "look"]).select("set", "wanted", F.inline("partners")).where("rank <= wanted")
            .select("set", "other", "score"))


def cross_sell_offers(shop: Shop, k: int = 3) -> DataFrame:
    """``customer_unique_id, offer_rank, product_id, score``: the ``k`` best products that each buyer lacks.

    The score of a product adds up, over the buyer's own products, how many people bought both. Counts are exact
    and no product or person is left out. Of the buyer's products, the one with the most partners leads. Partners of the
    others are all scored. A product that was only bought beside the leader scores what it has there, so the
    first few of the leader's partners are enough.
    """
    numbers = numbered_products(shop)
    bought = join_splitting_hot_keys(purchases(shop).select(PERSON, "product_id"), numbers, "product_id", keys=shop.hot_products)
    people = materialize(bought.groupBy(PERSON).agg(F.array_sort(F.collect_set("number")).alias("products"))
                         .withColumn("set_id", F.md5(F.to_json("products"))))
    sets = materialize(people.groupBy("set_id").agg(F.first("products").alias("products"), F.count("*").alias("persons"))
                       .withColumn("set", F.monotonically_increasing_id()))
    pairs = materialize(bought_together(sets))
    have = sets.select("set", F.size("products").alias("size"), F.explode("products").alias("product_id"))
    owned = materialize(with_leader(have, pairs))

    led = pairs.select(F.col("product_id").alias("leader"), "other", "persons")
    scored = beside_others(owned, pairs).join(led, ["leader", "other"], "left").select(
        "set", "other", (F.col("score") + F.coalesce("persons", F.lit(0))).alias("score"))
    # Where a product is in both, the full score is the higher one.
    candidates = (scored.unionByName(beside_leaders(owned, pairs, k)).groupBy("set", "other").agg(F.max("score").alias("score"))
                  .join(have.select("set", F.col("product_id").alias("other")), ["set", "other"], "left_anti"))
    best = materialize(top_k_per_group(candidates, ["set"], [F.desc("score"), "other"], k))
    named = join_splitting_hot_keys(best.withColumnRenamed("other", "number"), numbers, "number")
    offers = named.join(sets.select("set", "set_id"), "set").select("set_id", F.col("rank").cast("int").alias("offer_rank"), "product_id", "score")
    return join_splitting_hot_keys(people.select(PERSON, "set_id"), offers, "set_id").select(PERSON, "offer_rank", "product_id", "score")


def category_spend(shop: Shop) -> DataFrame:
    """``customer_unique_id, product_category_name, product_id, spent``: what each person spent on each product.

    Products without an English category do not count; a line without a value counts as 0.
    """
    categories = translate_categories(shop.products.select("product_id", "product_category_name"), shop.categories)
    lines = join_splitting_hot_keys(purchases(shop), categories.where("product_category_name IS NOT NULL"), "product_id", keys=shop.hot_products)
    return lines.groupBy(PERSON, "product_category_name", "product_id").agg(F.coalesce(F.sum("line_value"), F.lit(0)).alias("spent"))


def favourite_category(spent: DataFrame) -> DataFrame:
    """``customer_unique_id, product_category_name, owned``: the category each person spent most on, and their products in it."""
    per_category = spent.groupBy(PERSON, "product_category_name").agg(F.sum("spent").alias("spent"), F.count("*").alias("owned"))
    return top_k_per_group(per_category, [PERSON], [F.desc("spent"), "product_category_name"], 1).select(PERSON, "product_category_name", "owned")


def win_back_offers(shop: Shop, segments: DataFrame, segment: str = "At Risk", k: int = 3) -> DataFrame:
    """``customer_unique_id, offer_rank, product_id, product_category_name, buyers``: products to feature in a win-back mail.

    Each person of the segment is offered the most bought products, which they lack, of the category they spent
    most on. Products without an English category do not count; a line without a value counts as 0. Each
    category keeps one ranked list, and a person reads only as far as their own products can push the offers down.
    """
    category = "product_category_name"
    spent = materialize(category_spend(shop))
    listed = spent.groupBy(category, "product_id").agg(F.count("*").alias("buyers"))

    audience = segments.where(F.col("rfm_segment") == segment).select(PERSON)
    theirs = spent.join(audience, PERSON)
    favourite = materialize(favourite_category(theirs))
    longest = (favourite.agg(F.max("owned")).first()[0] or 0) + k
    ranked = top_k_per_group(listed, [category], [F.desc("buyers"), "product_id"], longest, "place")
    offers = (favourite.withColumn("place", F.explode(F.sequence(F.lit(1), F.col("owned").cast("int") + k)))
              .join(ranked, [category, "place"]).join(theirs.select(PERSON, "product_id"), [PERSON, "product_id"], "left_anti"))
    order = Window.partitionBy(PERSON).orderBy("place")
    return (offers.withColumn("offer_rank", F.row_number().over(order)).where(F.col("offer_rank") <= k)
            .select(PERSON, "offer_rank", "product_id", category, "buyers"))


CROSS_SELL_OFFERS_SQL = """
WITH bought AS (
    SELECT DISTINCT c.customer_unique_id AS person, i.product_id
    FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id JOIN order_items i ON o.order_id = i.order_id
    WHERE o.order_status = 'delivered'),
scored AS (
    SELECT mine.person, wanted.product_id, count(*) AS score
    FROM bought mine JOIN bought theirs ON mine.product_id = theirs.product_id AND mine.person <> theirs.person
    JOIN bought wanted ON wanted.person = theirs.person
    WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.person = mine.person AND b.product_id = wanted.product_id)
    GROUP BY mine.person, wanted.product_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY person ORDER BY score DESC, product_id) AS offer_rank FROM scored)
SELECT person AS customer_unique_id, CAST(offer_rank AS INT) AS offer_rank, product_id, score FROM ranked WHERE offer_rank <= 3
"""

WIN_BACK_OFFERS_SQL = f"""
WITH segments AS ({RFM_SEGMENTATION_SQL}),
spent AS (
    SELECT c.customer_unique_id AS person, g.product_category_name_english AS category, i.product_id,
           sum(coalesce(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2)), 0)) AS spent
    FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id JOIN order_items i ON o.order_id = i.order_id
    JOIN products p ON i.product_id = p.product_id JOIN product_category g ON p.product_category_name = g.product_category_name
    WHERE o.order_status = 'delivered' GROUP BY 1, 2, 3),
listed AS (SELECT category, product_id, count(*) AS buyers FROM spent GROUP BY category, product_id),
per_category AS (
    SELECT person, category, row_number() OVER (PARTITION BY person ORDER BY sum(spent) DESC, category) AS place
    FROM spent WHERE person IN (SELECT customer_unique_id FROM segments WHERE rfm_segment = 'At Risk') GROUP BY person, category),
ranked AS (
    SELECT f.person, l.category, l.product_id, l.buyers,
           row_number() OVER (PARTITION BY f.person ORDER BY l.buyers DESC, l.product_id) AS offer_rank
    FROM per_category f JOIN listed l ON f.category = l.category
    LEFT JOIN spent s ON s.person = f.person AND s.product_id = l.product_id
    WHERE f.place = 1 AND s.person IS NULL)
SELECT person AS customer_unique_id, CAST(offer_rank AS INT) AS offer_rank, product_id, category AS product_category_name, buyers
FROM ranked WHERE offer_rank <= 3
"""
