"""Offers and return analyses against plain Python on made-up shops."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from orderlens.plans import offers, returning
from orderlens.plans.shop import Shop

ORDERS = ("order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
          "order_delivered_customer_date string, order_estimated_delivery_date string")
CUSTOMERS = "customer_id string, customer_unique_id string, customer_state string"
ITEMS = "order_id string, order_item_id long, product_id string, seller_id string, price double, freight_value double"


def shop_of(spark, orders, items, products=()):
    """A shop from ``(order, person, status, purchased, received, promised)`` and ``(order, product, price)`` rows."""
    return Shop(
        orders=spark.createDataFrame([(o, "c" + o, *rest) for o, _, *rest in orders], ORDERS),
        customers=spark.createDataFrame([("c" + o, person, "SP") for o, person, *_ in orders], CUSTOMERS),
        items=spark.createDataFrame([(o, i, p, "s", price, 0.0) for i, (o, p, price) in enumerate(items)], ITEMS),
        products=spark.createDataFrame(list(products), "product_id string, product_category_name string"),
        categories=spark.createDataFrame([("a", "alpha"), ("b", "beta"), ("c", "gamma")],
                                         "product_category_name string, product_category_name_english string"))


def made_up_purchases(seed):
    """One very popular product, a few heavy buyers, repeated purchases, and orders that were not delivered."""
    rng = random.Random(seed)
    orders, items = [], []
    for person in range(90):
        bought = [f"p{int(rng.paretovariate(0.7)) % 40:02d}" for _ in range(rng.choice([1, 1, 1, 2, 3, 25]))]
        for product in bought + ["p00"] * (person % 3 == 0):
            order = f"o{len(orders)}"
            orders.append((order, f"u{person:02d}", rng.choice(["delivered"] * 9 + ["canceled"]), "2022-01-01 10:00:00", None, None))
            items += [(order, product, float(rng.choice([0, 5, 5, 20])))] * rng.choice([1, 1, 2])
    return orders, items


def owned_products(orders, items):
    person = {o: who for o, who, status, *_ in orders if status == "delivered"}
    owned = defaultdict(set)
    for order, product, _ in items:
        if order in person:
            owned[person[order]].add(product)
    return owned


@pytest.mark.parametrize("block, first_look", [(64, 10), (2, 1), (3, 4)])
def test_cross_sell_offers_equal_a_count_over_all_people(spark, monkeypatch, block, first_look):
    monkeypatch.setattr(offers, "BLOCK", block)
    monkeypatch.setattr(offers, "FIRST_LOOK", first_look)
    orders, items = made_up_purchases(block)
    owned = owned_products(orders, items)
    want = set()
    for person, mine in owned.items():
        score = Counter()
        for other, theirs in owned.items():
            if other != person:
                for product in theirs - mine:
                    score[product] += len(mine & theirs)
        best = sorted((-n, p) for p, n in score.items() if n)[:3]
        want |= {(person, rank, p, -n) for rank, (n, p) in enumerate(best, start=1)}
    got = [tuple(r) for r in offers.cross_sell_offers(shop_of(spark, orders, items)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_long_lists_of_partners_are_not_scored(spark):
    # Invented sets: product 0 beside each of 300 others, and one buyer of products 0 to 40.
    sets = spark.createDataFrame([(i, [0, i], 2) for i in range(1, 301)] + [(0, list(range(41)), 1)], "set long, products array<long>, persons long")
    pairs = offers.bought_together(sets)
    owned = offers.with_leader(sets.selectExpr("set", "size(products) AS size", "explode(products) AS product_id"), pairs)
    assert {r.leader for r in owned.collect()} == {0}
    # Products 1 to 40 have 40 partners each, the others one; product 0 has 300.
    assert offers.beside_others(owned, pairs).count() == 40 * 40 + 260 + 41
    # Sets of two ask for four partners of product 0, the large one for 43.
    assert offers.beside_leaders(owned, pairs, 3).count() == 300 * 4 + 43


def test_win_back_offers_come_from_the_favourite_category(spark):
    orders, items = made_up_purchases(9)
    category = {f"p{i:02d}": [None, "a", "b", "c", "unlisted"][i % 5] for i in range(40)} | {"p00": "a"}
    english = {"a": "alpha", "b": "beta", "c": "gamma"}
    segments = [(f"u{i:02d}", "At Risk" if i % 2 else "Champions") for i in range(90)]
    owned, buyers = owned_products(orders, items), Counter()
    for products in owned.values():
        buyers.update(products)
    person = {o: who for o, who, status, *_ in orders if status == "delivered"}
    want = set()
    for who, segment in segments:
        spent = Counter()
        for order, product, price in items:
            if person.get(order) == who and category[product] in english:
                spent[english[category[product]]] += price
        if segment != "At Risk" or not spent:
            continue
        favourite = min(spent, key=lambda c: (-spent[c], c))
        listed = sorted((-n, p) for p, n in buyers.items() if english.get(category[p]) == favourite and p not in owned[who])
        want |= {(who, rank, p, favourite, -n) for rank, (n, p) in enumerate(listed[:3], start=1)}
    shop = shop_of(spark, orders, items, category.items())
    got = offers.win_back_offers(shop, spark.createDataFrame(segments, "customer_unique_id string, rfm_segment string"))
    assert {tuple(r) for r in got.collect()} == want and want


def test_people_who_have_not_returned_yet_still_wait(spark):
    def order(name, person, day):
        return name, person, "canceled", f"2022-01-{day:02d} 23:00:00", None, None
    orders = [order("1", "a", 1), order("2", "a", 3), order("3", "a", 9), order("4", "b", 1), order("5", "b", 5),
              order("6", "c", 8), order("7", "d", 1), order("8", "e", 2), order("9", "e", 2), order("0", "f", 11)]
    got = [tuple(r) for r in returning.second_order_timing(shop_of(spark, orders, [])).orderBy("days").collect()]
    # Waits: a 2, b 4 and e 0 days finished; c 3, d 10 and f 0 days until the latest purchase.
    assert [row[:3] for row in got] == [(0, 6, 1), (2, 4, 1), (4, 2, 1)]
    assert [row[3] for row in got] == pytest.approx([1 - 5 / 6, 1 - 5 / 6 * 3 / 4, 1 - 5 / 6 * 3 / 4 / 2])


def test_repeat_rate_counts_orders_after_receipt_only(spark):
    start = datetime(2022, 1, 1, 12)

    def day(n, hours=0):
        return None if n is None else str(start + timedelta(days=n, hours=hours))

    def first(person, received, promised=10):
        return f"{person}-1", person, "delivered", day(0), day(received), day(promised)

    def later(person, n, hours=0):
        return f"{person}-2", person, "created", day(n, hours), None, None
    orders = [first("a", 8), later("a", 98), first("b", 8), later("b", 99), first("c", 8), later("c", 7),
              first("d", 13), later("d", 13, 1), first("e", 13, None), first("f", None), first("g", 150), later("z", 200)]
    got = {tuple(r) for r in returning.repeat_rate_by_delay(shop_of(spark, orders, [])).collect()}
    assert {(late, n, back, float(rate)) for late, n, back, rate in got} == {(-2, 3, 1, 33.33), (3, 1, 1, 100.0)}


def test_empty_shops_give_no_rows(spark):
    shop = shop_of(spark, [], [])
    segments = spark.createDataFrame([], "customer_unique_id string, rfm_segment string")
    for result in (offers.cross_sell_offers(shop), offers.win_back_offers(shop, segments),
                   returning.second_order_timing(shop), returning.repeat_rate_by_delay(shop)):
        assert result.collect() == []
