"""Profiles, campaign lists and the way of the money, on hand-worked made-up shops."""

from decimal import Decimal

from orderlens.functions.expressions import exact_percent
from orderlens.plans import history, marketing, returning, revenue
from orderlens.sources.publish import read_published
from test_offers_and_returns import made_up_purchases, shop_of

SEGMENTS = "customer_unique_id string, rfm_segment string, monetary decimal(18,2)"


def test_every_cent_is_accounted_for(spark):
    shop = shop_of(spark, [("1", "a", "delivered", "2022-01-01 10:00:00", None, None), ("2", "b", "canceled", None, None, None),
                           ("3", "c", None, None, None, None), ("4", "d", "delivered", None, None, None)],
                   [("1", "p", 10.0), ("1", "p", None), ("2", "p", 5.0), ("3", "p", 3.0), ("4", "p", 2.0), ("lost", "p", 1.25)])
    shop.customers = shop.customers.where("customer_unique_id != 'd'")
    shop.orders = shop.orders.unionByName(shop.orders.where("order_id = '1'"))
    shop.items = shop.items.unionByName(shop.items.where("price = 10"))
    got = [(r.step, r.lines, r.amount) for r in revenue.revenue_reconciliation(shop).collect()]
    assert got == [(step, n, Decimal(amount)) for step, n, amount in [
        ("all lines", 6, "21.25"), ("no order", -1, "-1.25"), ("not delivered", -2, "-8"), ("no customer", -1, "-2"),
        ("missing amount", -1, "0"), ("counted again", 3, "30"), ("report", 4, "40")]]


def test_second_orders_are_compared_with_what_all_people_buy(spark):
    def two(person, first, second):
        return ([(f"{person}1", person, "canceled", "2022-01-01 10:00:00", None, None), (f"{person}2", person, "created", "2022-01-02 10:00:00", None, None)],
                [(f"{person}1", p, 1.0) for p in first] + [(f"{person}2", p, 1.0) for p in second])
    made = [two("u", ["pa", "pa"], ["pb"]), two("v", ["pa", "pb"], ["pa"]), two("w", ["pb"], ["px"]), two("x", ["pa"], ["gone"])]
    shop = shop_of(spark, sum((o for o, _ in made), []), sum((i for _, i in made), []), [("pa", "a"), ("pb", "b"), ("px", None)])
    got = {(a, b, n, float(share), float(usual)) for a, b, n, share, usual in returning.second_order_categories(shop).collect()}
    assert got == {("alpha", "beta", 1, 50.0, 33.33), ("alpha", "alpha", 1, 50.0, 33.33), ("beta", "alpha", 1, 50.0, 33.33),
                   ("beta", "unknown", 1, 50.0, 33.33)}


def test_returns_count_from_the_date_on_for_ninety_days(spark):
    days = {"a": "2021-02-01 00:00:00", "b": "2021-05-01 23:59:59", "c": "2021-05-02 00:00:00", "d": "2021-01-31 23:59:59"}
    orders = [(p + "0", p, "delivered", "2021-01-15 10:00:00", None, None) for p in days]
    orders += [(p + "1", p, "delivered", day, None, None) for p, day in days.items()]
    shop = shop_of(spark, orders, [(o[0], "p", 2.5) for o in orders])
    rows = [r for r in history.segment_return_rates(shop).collect() if str(r.as_of) == "2021-02-01"]
    assert sum(r.persons for r in rows) == 4
    # 90 days from 1 February end before 2 May: a and b returned, c came too late and d before.
    assert sum(r.returned_persons for r in rows) == 2 and sum(r.return_revenue for r in rows) == 5


def test_segments_of_past_dates_move_no_row_for_each_person_and_date(spark):
    orders, items = made_up_purchases(5)
    plan = history.segment_return_rates(shop_of(spark, orders, items))._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line or "rangepartitioning" in line]
    assert shuffles and not any("customer_unique_id" in line for line in shuffles) and "SortMergeJoin" not in plan


def test_campaign_lists_hold_everybody_once(spark, scratch):
    orders, items = made_up_purchases(3)
    shop = shop_of(spark, orders, items, [(f"p{i:02d}", "abc"[i % 3]) for i in range(40)])
    segments = spark.createDataFrame([(f"u{i:02d}", "At Risk" if i % 3 else "Champions", None) for i in range(90)] + [("new", "At Risk", None)], SEGMENTS)
    got = {r.customer_unique_id: r for r in marketing.win_back_campaign_run(shop, segments, scratch).collect()}
    assert set(got) == {f"u{i:02d}" for i in range(90) if i % 3} | {"new"} and got["new"].product_ids == []
    offers = {}
    for r in sorted(marketing.win_back_offers(shop, segments).collect(), key=lambda r: r.offer_rank):
        offers.setdefault(r.customer_unique_id, []).append(r.product_id)
    assert {who: r.product_ids for who, r in got.items() if r.product_ids} == offers
    for name, arm in (("mailing_list", "treatment"), ("control_list", "control")):
        assert {r.customer_unique_id for r in read_published(spark, scratch, name).collect()} == {w for w, r in got.items() if r.arm == arm}


def test_profiles_of_people_with_and_without_orders(spark, scratch):
    shop = shop_of(spark, [("1", "a", "canceled", "2022-01-01 10:00:00", None, None), ("2", "a", "delivered", "2022-01-03 10:00:00", None, None),
                           ("3", "b", "delivered", "not a time", None, None)], [("2", "pb", 4.0), ("2", "pa", 4.0)], [("pa", "a"), ("pb", "b")])
    segments = spark.createDataFrame([("a", "Champions", Decimal(8))], SEGMENTS)
    for _ in range(2):
        marketing.store_customer_profile(shop, segments, scratch)
    rows = {r[0]: [v if v is None else str(v) for v in r[1:]] for r in read_published(spark, scratch, "customer_profile").collect()}
    assert rows == {"a": ["Champions", "8.00", "2", "2022-01-01 10:00:00", "2022-01-03 10:00:00", "SP", "alpha"],
                    "b": [None, None, "0", None, None, None, None]}


def test_a_share_that_its_type_cannot_hold_is_null(spark):
    # Refunds can bring a total near zero.
    shares = spark.createDataFrame([(2000, 1), (1, 3)], "part long, whole long").select(exact_percent("part", "whole"))
    assert [r[0] for r in shares.collect()] == [None, Decimal("33.33")]
