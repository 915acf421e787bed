"""Declared schemas of the shop tables.

Three views of the same five tables:

* ``RAW_STORED``: how the load job receives them (all times are text).
* ``RAW_CONTRACT``: the types the raw tables are expected to have; the type
  check compares loaded tables with it, so the text times are its findings.
* ``CLEAN``: the four cleaned tables the analyses read.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)

# Table names as the raw files are named.
ORDERS = "shop_orders"
CUSTOMERS = "shop_customers"
ORDER_ITEMS = "order_items"
PRODUCTS = "products"
CATEGORY = "product_category"
RAW_TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS, PRODUCTS, CATEGORY)

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PRODUCT_MEASURES_RAW = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
PRODUCT_MEASURES = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _raw(time_type: T.DataType) -> dict[str, T.StructType]:
    return {
        CUSTOMERS: _struct(
            ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
            ("customer_city", S), ("customer_state", S)),
        ORDERS: _struct(("order_id", S), ("customer_id", S), ("order_status", S),
                        *[(c, time_type) for c in ORDER_TIME_COLUMNS]),
        ORDER_ITEMS: _struct(("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
                             ("shipping_limit_date", time_type), ("price", D), ("freight_value", D)),
        PRODUCTS: _struct(("product_id", S), ("product_category_name", S),
                          *[(c, D) for c in PRODUCT_MEASURES_RAW]),
        CATEGORY: _struct(("product_category_name", S), ("product_category_name_english", S)),
    }


RAW_STORED: dict[str, T.StructType] = _raw(S)

# The contract has no entry for the category lookup: the type check skips it.
RAW_CONTRACT: dict[str, T.StructType] = {k: v for k, v in _raw(TS).items() if k != CATEGORY}

CLEAN: dict[str, T.StructType] = {
    "customers": RAW_STORED[CUSTOMERS],
    "orders": _raw(TS)[ORDERS],
    "order_items": _struct(("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
                           ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "products": _struct(("product_id", S), ("product_category_name", S), *[(c, D) for c in PRODUCT_MEASURES]),
}
