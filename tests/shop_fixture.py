"""A hand-worked twelve-order shop (made-up rows for the tests), written as raw Parquet tables."""

import os

ORDERS = [
    # order, person, state, status, purchased, lines (product, price, freight)
    ("o01", "u1", "SP", "delivered", "2018-03-30 10:00:00", [("p1", 9, 1)]),
    ("o02", "u2", "RJ", "delivered", "2018-02-10 00:00:00", [("p2", 18, 2)]),
    ("o03", "u3", "SP", "delivered", "2018-02-20 00:00:00", [("p3", 27, 3)]),
    ("o04", "u4", "MG", "delivered", "2018-01-05 00:00:00", [("p1", 36, 4)]),
    ("o05", "u5", "SP", "delivered", "2018-01-15 00:00:00", [("p1", 27, 3), ("p2", 18, 2)]),
    ("o06", "u6", "RJ", "delivered", "2018-03-01 00:00:00", [("p4", 54, 6)]),
    ("o07", "u7", "SP", "delivered", "2018-01-10 00:00:00", [("p1", 27, 3)]),
    ("o08", "u7", "SP", "delivered", "2018-01-20 00:00:00", [("p1", 36, 4)]),
    ("o09", "u8", "SP", "delivered", "2018-01-31 23:59:59", [("p2", 27, 3)]),
    ("o10", "u8", "RJ", "delivered", "2018-03-20 00:00:00", [("p2", 45, 5)]),
    ("o11", "u9", "MG", "canceled", "2018-03-31 00:00:00", [("p1", 900, 99)]),
    ("o12", "u1", "SP", "canceled", "2018-02-01 00:00:00", []),
]


def write_shop(spark, folder):
    orders, customers, items = [], [], []
    for oid, person, state, status, ts, lines in ORDERS:
        cid = "c" + oid
        orders.append((oid, cid, status, ts, None, None, ts[:10] + " 00:00:00"))
        customers.append((cid, person, "01037", "city", state))
        for n, (pid, price, freight) in enumerate(lines, start=1):
            items.append((oid, n, pid, "s1", ts, float(price), float(freight)))
    products = [(p, c, 10.0, 100.0, 1.0, 500.0, 10.0, 10.0, 10.0)
                for p, c in [("p1", "a_src"), ("p2", "b_src"), ("p3", None), ("p4", "not_in_lookup")]]
    lookup = [("a_src", "alpha"), ("b_src", "beta")]
    tables = {
        "shop_orders": (orders, "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
                                "order_delivered_carrier_date string, order_delivered_customer_date string, "
                                "order_estimated_delivery_date string"),
        "shop_customers": (customers, "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                                      "customer_city string, customer_state string"),
        "order_items": (items, "order_id string, order_item_id bigint, product_id string, seller_id string, "
                               "shipping_limit_date string, price double, freight_value double"),
        "products": (products, "product_id string, product_category_name string, product_name_lenght double, "
                               "product_description_lenght double, product_photos_qty double, product_weight_g double, "
                               "product_length_cm double, product_height_cm double, product_width_cm double"),
        "product_category": (lookup, "product_category_name string, product_category_name_english string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
