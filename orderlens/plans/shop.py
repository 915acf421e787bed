"""The shop's tables and the base relations every analysis starts from.

``Shop`` holds the five raw tables as DataFrames. Its methods are the shared,
lazily planned relations (parsed orders, valued lines, the order-line join,
the analysis date); they project only the columns the analyses read, so the
Parquet scans prune columns and push the status filter down.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.expressions import line_value, month_start, parse_timestamp
from orderlens.operators.cleaning import product_categories
from orderlens.operators.skew import hot_keys, join_splitting_hot_keys
from orderlens.sources import schemas
from orderlens.sources.tables import bind_schema, read_table

DELIVERED = "delivered"


@dataclass
class Shop:
    """The raw shop tables, as stored."""

    orders: DataFrame
    customers: DataFrame
    items: DataFrame
    products: DataFrame | None = None
    categories: DataFrame | None = None
    _hot_products: list | None = field(default=None, repr=False)
    _hot_persons: list | None = field(default=None, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str, fmt: str = "parquet", with_products: bool = True) -> "Shop":
        """Read the tables from ``base_dir`` (one ``<table>.<fmt>`` per table) by their declared schemas.

        Columns are bound by name; an absent one raises ``MissingColumnError``.
        """
        def read(name):
            return bind_schema(read_table(spark, base_dir, name, fmt), schemas.RAW_STORED[name])
        return cls(
            orders=read(schemas.ORDERS),
            customers=read(schemas.CUSTOMERS),
            items=read(schemas.ORDER_ITEMS),
            products=read(schemas.PRODUCTS) if with_products else None,
            categories=read(schemas.CATEGORY) if with_products else None,
        )

    @property
    def spark(self) -> SparkSession:
        return self.orders.sparkSession

    # --- base relations -------------------------------------------------
    def parsed_orders(self) -> DataFrame:
        """``order_id, customer_id, order_status, ts``: every order row, purchase time parsed strictly."""
        return self.orders.select("order_id", "customer_id", "order_status",
                                  parse_timestamp("order_purchase_timestamp").alias("ts"))

    def delivered_orders(self, status: str = DELIVERED) -> DataFrame:
        return self.parsed_orders().where(F.col("order_status") == status)

    def valued_lines(self) -> DataFrame:
        """``order_id, order_item_id, product_id, seller_id, line_value``: every line row with its exact value."""
        return self.items.select("order_id", "order_item_id", "product_id", "seller_id",
                                 line_value("price", "freight_value").alias("line_value"))

    def customer_keys(self) -> DataFrame:
        """``customer_id, customer_unique_id, customer_state``: every customer row."""
        return self.customers.select("customer_id", "customer_unique_id", "customer_state")

    def product_category(self) -> DataFrame:
        """``product_id, product_category_name``: English category per product row, ``unknown`` if none."""
        return product_categories(self.products, self.categories)

    def hot_products(self) -> list:
        """Products holding a large share of order lines, sampled once from the lines table."""
        if self._hot_products is None:
            self._hot_products = hot_keys(self.items, "product_id")
        return self._hot_products

    def hot_persons(self) -> list:
        """Persons owning a large share of customer rows (one row per order), sampled once."""
        if self._hot_persons is None:
            self._hot_persons = hot_keys(self.customers, "customer_unique_id")
        return self._hot_persons

    def with_category(self, lines: DataFrame) -> DataFrame:
        """Lines joined to their product's English category (inner, every product row copy counts).

        The join spreads the lines of hot products (a single product can hold a
        tenth of all lines) over several tasks.
        """
        return join_splitting_hot_keys(lines, self.product_category(), "product_id", keys=self.hot_products)

    def order_customers(self, delivered_only: bool = False) -> DataFrame:
        """Order rows joined to their customer rows: who placed each order, at order level."""
        orders = self.delivered_orders() if delivered_only else self.parsed_orders()
        return orders.join(self.customer_keys(), "customer_id")

    def order_lines(self, delivered_only: bool = False, orders: DataFrame | None = None) -> DataFrame:
        """One row per matched (order row, line row, customer row); orders without either give none.

        Orders are resolved to their customer rows first, at order level, so
        the line rows (the largest table) are shuffled once, by ``order_id``.
        ``orders`` may pass an already resolved (and possibly extended) order table.
        """
        resolved = orders if orders is not None else self.order_customers(delivered_only)
        return resolved.join(self.valued_lines(), "order_id")

    def analysis_date(self) -> DataFrame:
        """One row ``analysis_date``: the day after the latest valid purchase over all orders."""
        return self.parsed_orders().agg(F.date_add(F.to_date(F.max("ts")), 1).alias("analysis_date"))

    def activity(self) -> DataFrame:
        """``customer_unique_id, order_id, ts, month``: orders of every status with a valid time and a customer row."""
        return (self.parsed_orders().where(F.col("ts").isNotNull())
                .join(self.customer_keys(), "customer_id")
                .select("customer_unique_id", "order_id", "order_status", "ts",
                        month_start("ts").alias("month")))


def order_lines(shop: Shop) -> DataFrame:
    """The order-line join in its published column order."""
    return shop.order_lines().select(
        "customer_unique_id", "order_id", "order_status",
        F.col("ts").alias("order_purchase_timestamp"), "order_item_id", "product_id", "line_value")


ORDER_LINES_SQL = """
SELECT c.customer_unique_id, o.order_id, o.order_status,
       CASE WHEN regexp_full_match(o.order_purchase_timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
            THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
       i.order_item_id, i.product_id,
       CAST(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS line_value
FROM shop_orders o
JOIN order_items i ON o.order_id = i.order_id
JOIN shop_customers c ON o.customer_id = c.customer_id
"""

ANALYSIS_DATE_SQL = """
SELECT CAST(max(CAST(CASE WHEN regexp_full_match(order_purchase_timestamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
            THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS DATE)) + INTERVAL 1 DAY AS DATE) AS analysis_date
FROM shop_orders
"""
