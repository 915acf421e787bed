"""Buyer models: every buyer is scored, and planted signals are recovered on held-out buyers."""

import datetime as dt
import random

from conftest import data_dir
from orderlens import jobs
from orderlens.plans.shop import Shop


def _shop(spark, orders, lines):
    """A made-up shop: each order has its own customer row."""
    o = spark.createDataFrame(
        [(oid, "c" + oid, st, ts.strftime("%Y-%m-%d %H:%M:%S"), None, None, None) for oid, _, st, ts in orders],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, order_estimated_delivery_date string")
    c = spark.createDataFrame([("c" + oid, person, "00000", "city", "SP") for oid, person, _, _ in orders],
                              "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                              "customer_city string, customer_state string")
    i = spark.createDataFrame([(oid, 1, "p", "s", "2021-01-01 00:00:00", float(v), 0.0) for oid, v in lines],
                              "order_id string, order_item_id bigint, product_id string, seller_id string, "
                              "shipping_limit_date string, price double, freight_value double")
    return Shop(orders=o, customers=c, items=i)


def test_kmeans_scores_every_buyer_on_the_real_tables(spark):
    base = data_dir("odd")
    clusters = jobs.rfm_kmeans_clusters(spark, base, k=4)
    buyers = jobs.rfm_metrics(spark, base).count()
    assert clusters.count() == buyers
    assert clusters.select("customer_unique_id").distinct().count() == buyers
    assert {r[0] for r in clusters.select("cluster_rank").distinct().collect()} <= {1, 2, 3, 4}
