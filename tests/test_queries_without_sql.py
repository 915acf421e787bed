"""Queries whose result SQL cannot state exactly, checked against brute-force answers."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from orderlens import jobs
from orderlens.sources.tables import MissingColumnError, bind_schema
from orderlens.sources import schemas


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def test_persons_per_state_estimates_are_within_five_percent(spark, base):
    est = {r[0]: r[1] for r in jobs.approx_persons_per_state(spark, base).collect()}
    exact = {r[0]: r[1] for r in spark.read.parquet(os.path.join(base, "shop_customers.parquet"))
             .groupBy("customer_state").agg(F.count_distinct("customer_unique_id")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_cohort_size_estimates_are_within_two_percent(spark, base):
    est = {r[0]: r[1] for r in jobs.approx_cohort_sizes(spark, base).collect()}
    exact = {r[0]: r[1] for r in jobs.cohort_size(spark, base).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[c] - exact[c]) <= 0.02 * exact[c] for c in exact)


def test_spend_quartiles_are_within_the_rank_bound(spark, base):
    values = sorted(r[0] for r in jobs.rfm_metrics(spark, base).where("monetary IS NOT NULL").select("monetary").collect())
    n = len(values)
    for r in jobs.approx_monetary_quartiles(spark, base).collect():
        lo = sum(v < r["monetary"] for v in values)
        hi = sum(v <= r["monetary"] for v in values)
        target = r["quantile"] * n
        assert r["monetary"] in values
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_holdout_split_is_about_ten_percent_stable_and_complete(spark, base):
    split = jobs.campaign_holdout_split(spark, base)
    rows = {r[0]: r[1] for r in split.collect()}
    audience = {r[0] for r in jobs.campaign_audience(spark, base).select("customer_unique_id").collect()}
    assert set(rows) == audience and split.count() == len(audience)
    n = len(rows)
    control = sum(a == "control" for a in rows.values())
    assert abs(control - 0.1 * n) <= 0.01 * n + 10
    again = {r[0]: r[1] for r in jobs.campaign_holdout_split(spark, base).collect()}
    assert again == rows


def test_heatmap_cells_equal_the_long_retention(spark, base):
    long = {(r[0].strftime("%Y-%m"), r[2]): float(r[4]) for r in jobs.cohort_retention(spark, base).collect()}
    wide = jobs.retention_heatmap(spark, base)
    indexes = {k[1] for k in long}
    assert set(wide.columns) == {"cohort"} | {f"month_{i}" for i in indexes}
    for row in wide.collect():
        for i in indexes:
            assert row[f"month_{i}"] == long.get((row["cohort"], i))


def test_report_run_uses_one_assignment(spark, base, tmp_path):
    out = str(tmp_path / "reports")
    clv = {r[0]: tuple(r[1:]) for r in jobs.segment_report_run(spark, base, out).collect()}
    seg = spark.read.parquet(os.path.join(out, "rfm_segmentation"))
    per = {r[0]: (r[1], r[2]) for r in seg.groupBy("rfm_segment").agg(F.count(F.lit(1)), F.sum("monetary")).collect()}
    assert {k: (v[0], v[3]) for k, v in clv.items()} == per
    assert {r[0] for r in spark.read.parquet(os.path.join(out, "product_affinity")).select("rfm_segment").distinct().collect()} <= set(per)


def test_standard_names_and_declared_reads(spark, base):
    names = jobs.standardize_columns(spark, base).collect()
    assert all(r["standard_name"] == r["source_name"] for r in names)
    counts = {r[0]: (r[1], r[2]) for r in jobs.read_raw_with_schema(spark, base).collect()}
    for t in schemas.RAW_TABLES:
        df = spark.read.parquet(os.path.join(base, f"{t}.parquet"))
        assert counts[t] == (df.count(), len(df.columns))
    with pytest.raises(MissingColumnError):
        bind_schema(spark.read.parquet(os.path.join(base, "shop_orders.parquet")).drop("order_status"),
                    schemas.RAW_STORED[schemas.ORDERS])


def test_feed_lateness_covers_every_valid_order(spark, base):
    got = jobs.late_order_detection(spark, base)
    valid = jobs.clean_orders(spark, base).where("order_purchase_timestamp IS NOT NULL").count()
    assert got.agg(F.sum("orders")).first()[0] == valid
    assert got.where("late_orders > orders OR max_lateness_days < 0").count() == 0


def test_welcome_display_matches_values(spark, base):
    values = {round(r["uplift"], 2): r for r in jobs.welcome_series_value(spark, base).collect()}
    shown = {r["uplift_label"]: r for r in jobs.welcome_series_display(spark, base).collect()}
    assert len(shown) == len(values)
    for u, v in values.items():
        row = shown[f"{round(u * 100)}%"]
        assert row["extra_customers_per_month"] == v["extra_customers_per_month"]
        assert row["annual_net_value"] == v["annual_net_value"]
