"""Campaign models reproduce the published figures from their published inputs."""

from decimal import Decimal as D

import pytest

from orderlens.plans.scenarios import welcome_series_display, welcome_series_value, win_back_roi


@pytest.fixture
def clv(spark):
    """Segment value rows carrying the published model inputs."""
    return spark.createDataFrame(
        [("At Risk", 23711, D("265.26")), ("Potential Loyalists", 1000, D("64.74"))],
        "rfm_segment string, total_customers bigint, avg_clv_per_customer decimal(18,2)")


def test_win_back_known_answers(spark, clv):
    got = {round(r["success_rate"], 2): r for r in win_back_roi(clv).collect()}
    assert got[0.01]["campaign_cost"] == pytest.approx(11855.50)
    assert got[0.01]["retained_customers"] == 237
    assert got[0.01]["gross_profit"] == pytest.approx(15723.95, abs=0.01)
    assert got[0.01]["net_profit"] == pytest.approx(3868.45, abs=0.01)
    assert got[0.01]["roi_pct"] == pytest.approx(32.63, abs=0.01)
    assert got[0.05]["retained_customers"] == 1185
    assert got[0.10]["retained_customers"] == 2371
    assert got[0.10]["net_profit"] == pytest.approx(145384.00, abs=0.01)
    assert got[0.10]["roi_pct"] == pytest.approx(1226.30, abs=0.01)


def test_win_back_with_free_outreach_has_zero_roi(spark, clv):
    rows = win_back_roi(clv, outreach_cost=0.0).collect()
    assert all(r["roi_pct"] == 0.0 for r in rows)


def test_welcome_series_known_answers_in_both_units(spark, clv):
    inputs = spark.createDataFrame([(3843.84, 5.22)], "avg_new_customers double, base_retention_rate double")
    frac = {round(r["uplift"], 2): r for r in welcome_series_value(inputs, clv, base_as="fraction").collect()}
    pct = {round(r["uplift"], 2): r for r in welcome_series_value(inputs, clv, base_as="percent").collect()}
    assert frac[0.10]["annual_net_value"] == pytest.approx(1318019.53, abs=0.01)
    assert frac[0.20]["annual_net_value"] == pytest.approx(2636039.05, abs=0.01)
    assert pct[0.10]["annual_net_value"] == pytest.approx(13180.20, abs=0.01)
    assert pct[0.20]["annual_net_value"] == pytest.approx(26360.39, abs=0.01)
    with pytest.raises(ValueError):
        welcome_series_value(inputs, clv, base_as="ratio")


def test_welcome_series_display_labels(spark, clv):
    inputs = spark.createDataFrame([(3843.84, 5.22)], "avg_new_customers double, base_retention_rate double")
    rows = {r["uplift_label"]: r for r in welcome_series_display(welcome_series_value(inputs, clv, "fraction")).collect()}
    assert set(rows) == {"5%", "8%", "10%", "15%", "20%", "25%", "30%"}
    assert rows["10%"]["new_retention_rate_label"] == "5.74%"
    assert rows["10%"]["net_value_per_month_label"] == "109,834.96"
