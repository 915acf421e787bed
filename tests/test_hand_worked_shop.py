"""The analyses on a twelve-order shop whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from orderlens import jobs
from shop_fixture import write_shop


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    return write_shop(spark, str(tmp_path_factory.mktemp("shop")))


def test_rfm_segmentation(spark, shop_dir):
    got = {r[0]: tuple(r[1:]) for r in jobs.rfm_segmentation(spark, shop_dir).collect()}
    assert got == {
        "u1": (2, 1, D("10.00"), 1, 1, 1, "Hibernating"),
        "u2": (50, 1, D("20.00"), 3, 1, 1, "Potential Loyalists"),
        "u3": (40, 1, D("30.00"), 2, 2, 2, "Needs Attention"),
        "u4": (86, 1, D("40.00"), 4, 2, 2, "Potential Loyalists"),
        "u5": (76, 1, D("50.00"), 4, 3, 3, "Champions"),
        "u6": (31, 1, D("60.00"), 2, 3, 3, "At Risk"),
        "u7": (71, 2, D("70.00"), 3, 4, 4, "Champions"),
        "u8": (12, 2, D("80.00"), 1, 4, 4, "At Risk"),
    }
    assert jobs.analysis_date(spark, shop_dir).first()[0] == dt.date(2018, 4, 1)


def test_clv_by_segment_sorted_by_revenue(spark, shop_dir):
    got = [tuple(r) for r in jobs.clv_by_segment(spark, shop_dir).collect()]
    assert got == [
        ("At Risk", 2, D("25.00"), D("70.00"), D("140.00"), D("38.89")),
        ("Champions", 2, D("25.00"), D("60.00"), D("120.00"), D("33.33")),
        ("Potential Loyalists", 2, D("25.00"), D("30.00"), D("60.00"), D("16.67")),
        ("Needs Attention", 1, D("12.50"), D("30.00"), D("30.00"), D("8.33")),
        ("Hibernating", 1, D("12.50"), D("10.00"), D("10.00"), D("2.78")),
    ]


def test_product_affinity_counts_an_order_in_each_of_its_categories(spark, shop_dir):
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.product_affinity(spark, shop_dir).collect()}
    assert got[("Champions", "alpha")] == (D("100.00"), D("83.33"), 3, D("75.00"), 1)
    assert got[("Champions", "beta")] == (D("20.00"), D("16.67"), 1, D("25.00"), 2)
    # a missing and an untranslated category both become 'unknown'
    assert got[("Needs Attention", "unknown")][0] == D("30.00")
    assert got[("At Risk", "unknown")][0] == D("60.00")


def test_geographic_patterns_weighs_lifetime_spend_per_customer_row(spark, shop_dir):
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.geographic_patterns(spark, shop_dir).collect()}
    assert got[("Champions", "SP")] == (2, D("100.00"), D("190.00"), D("100.00"), 1)
    assert got[("At Risk", "RJ")] == (2, D("66.67"), D("140.00"), D("63.64"), 1)
    assert got[("At Risk", "SP")] == (1, D("33.33"), D("80.00"), D("36.36"), 2)
    # MG and RJ tie on one buyer; the state name breaks the tie
    assert got[("Potential Loyalists", "MG")][-1] == 1 and got[("Potential Loyalists", "RJ")][-1] == 2


def test_geographic_patterns_by_order_credits_each_order_to_its_own_state(spark, shop_dir):
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.geographic_patterns_by_order(spark, shop_dir).collect()}
    assert got[("Champions", "SP")][2] == D("120.00")
    assert got[("At Risk", "RJ")][2] + got[("At Risk", "SP")][2] == D("140.00")


def test_cohort_retention_long_and_wide(spark, shop_dir):
    got = sorted(tuple(r) for r in jobs.cohort_retention(spark, shop_dir).collect())
    assert got == [
        (dt.date(2018, 1, 1), 4, 0, 4, D("100.00")),
        (dt.date(2018, 1, 1), 4, 2, 1, D("25.00")),
        (dt.date(2018, 2, 1), 3, 0, 3, D("100.00")),
        (dt.date(2018, 2, 1), 3, 1, 1, D("33.33")),
        (dt.date(2018, 3, 1), 2, 0, 2, D("100.00")),
    ]
    wide = {r["cohort"]: r for r in jobs.cohort_matrix(spark, shop_dir).collect()}
    assert [wide[c]["new_customers"] for c in ("2018-01", "2018-02", "2018-03")] == [4, 3, 2]
    assert wide["2018-01"]["Month 2"] == D("25.00") and wide["2018-02"]["Month 1"] == D("33.33")
    assert wide["2018-01"]["Month 1"] == D("0.00") and wide["2018-03"]["Month 12"] == D("0.00")
    heat = {r["cohort"]: r.asDict() for r in jobs.retention_heatmap(spark, shop_dir).collect()}
    assert heat["2018-01"]["month_1"] is None and heat["2018-01"]["month_2"] == 25.0


def test_win_back_has_no_rows_without_the_segment(spark, shop_dir):
    from orderlens.plans.scenarios import win_back_roi
    clv = jobs.clv_by_segment(spark, shop_dir)
    assert win_back_roi(clv, segment="No Such Segment").count() == 0
    assert win_back_roi(clv).count() == 7
