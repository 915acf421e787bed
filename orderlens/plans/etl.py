"""Load jobs: clean and store the shop tables, remove repeats, quarantine bad rows, merge updates.

Each job reads its inputs completely (so a missing input fails before anything
is written), writes whole tables and reports what it stored by reading the
stored tables back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.expressions import money, parse_timestamp
from orderlens.operators.cleaning import (clean_customers, clean_order_items, clean_orders, clean_products,
                                          translate_categories)
from orderlens.operators.quality import (check_duplicates, check_missing, check_sanity, check_types,
                                         orphan_count, validation_report, without_repeats)
from orderlens.plans import sql_fragments as sq
from orderlens.sources import schemas
from orderlens.sources.store import merge_by_key, overwrite_table, row_counts, work_dir
from orderlens.sources.tables import read_raw_with_schema, read_shop_tables, table_path

def clean_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four cleaned tables from the five raw ones; no row is dropped."""
    return {
        "customers": clean_customers(raw[schemas.CUSTOMERS]),
        "orders": clean_orders(raw[schemas.ORDERS]),
        "order_items": clean_order_items(raw[schemas.ORDER_ITEMS]),
        "products": clean_products(raw[schemas.PRODUCTS], raw[schemas.CATEGORY]),
    }


def etl_clean_load(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Read the five raw tables by declared schemas, clean them and replace the four stored tables.

    Returns ``table_name, row_count`` read back from the stored tables. All four are
    written whole to a new folder first, so an input that is missing, unreadable in
    any part or without a declared column raises while the stored tables are as before.
    Rerunning replaces the tables with identical contents.
    """
    raw = read_raw_with_schema(spark, raw_dir, fmt=fmt)
    cleaned = clean_tables(raw)
    ready = work_dir(spark, "clean_load")
    for name, df in cleaned.items():
        overwrite_table(df, os.path.join(ready, name))
    for name, df in cleaned.items():
        overwrite_table(spark.read.schema(df.schema).parquet(os.path.join(ready, name)), os.path.join(out_dir, name))
    return row_counts({name: spark.read.parquet(os.path.join(out_dir, name)) for name in cleaned})


def register_clean_views(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> list[str]:
    """Register the cleaned tables as temporary views ``customers, orders, order_items, products``."""
    cleaned = clean_tables(read_raw_with_schema(spark, raw_dir, fmt=fmt))
    for name, df in cleaned.items():
        df.createOrReplaceTempView(name)
    return list(cleaned)


# A sample analyst query over the cleaned views: delivered revenue and buyers per
# state and month, with a nested common table expression and a derived table.
STATE_MONTH_REVENUE_SQL = """
WITH delivered AS (
    WITH lines AS (
        SELECT o.order_id, o.customer_id, date_trunc('MONTH', o.order_purchase_timestamp) AS month,
               i.price + i.freight_value AS value
        FROM orders o JOIN order_items i ON o.order_id = i.order_id
        WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL)
    SELECT l.*, c.customer_unique_id, c.customer_state FROM lines l JOIN customers c ON l.customer_id = c.customer_id)
SELECT t.customer_state AS state, CAST(t.month AS DATE) AS month, t.buyers, t.revenue
FROM (SELECT customer_state, month, count(DISTINCT customer_unique_id) AS buyers, sum(value) AS revenue
      FROM delivered GROUP BY customer_state, month) AS t
"""


def sql_over_views(spark: SparkSession, raw_dir: str, sql: str = STATE_MONTH_REVENUE_SQL) -> DataFrame:
    """Run analyst SQL (nested CTEs, derived tables, ``SELECT *``) over the cleaned tables by name."""
    register_clean_views(spark, raw_dir)
    return spark.sql(sql)


def drop_repeated_rows(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Write each raw table without exact repeats; report ``table_name, rows_in, rows_out``.

    Tables are written as ``<out_dir>/<table>.parquet``, so the output is itself a table folder.
    Rows differing in any value (case, blanks) stay distinct; nulls equal nulls.
    Running it on its own output changes nothing.
    """
    raw = read_shop_tables(spark, raw_dir)
    for name, df in raw.items():
        overwrite_table(without_repeats(df), table_path(out_dir, name))
    parts = []
    for name, df in raw.items():
        rows_in = df.agg(F.count(F.lit(1)).alias("rows_in"))
        rows_out = spark.read.parquet(table_path(out_dir, name)).agg(F.count(F.lit(1)).alias("rows_out"))
        parts.append(rows_in.crossJoin(rows_out).select(F.lit(name).alias("table_name"), "rows_in", "rows_out"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_rejects(orders: DataFrame) -> DataFrame:
    """Raw orders with a ``reason`` column: null when usable, else why the row is quarantined."""
    reasons = F.concat_ws("; ",
                          F.when(parse_timestamp("order_purchase_timestamp").isNull(), F.lit("invalid purchase time")),
                          F.when(F.col("order_status").isNull(), F.lit("missing status")))
    return orders.withColumn("reason", F.when(reasons != "", reasons))


def line_rejects(items: DataFrame) -> DataFrame:
    """Raw order lines with a ``reason`` column: null when usable."""
    price, freight = money("price"), money("freight_value")
    reasons = F.concat_ws("; ",
                          F.when(price.isNull(), F.lit("missing price")),
                          F.when(price < 0, F.lit("negative price")),
                          F.when(freight.isNull(), F.lit("missing freight")),
                          F.when(freight < 0, F.lit("negative freight")),
                          F.when(parse_timestamp("shipping_limit_date").isNull(), F.lit("invalid shipping deadline")))
    return items.withColumn("reason", F.when(reasons != "", reasons))


def quarantine_bad_rows(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Split orders and lines into kept and quarantined rows (with reasons) and store both sides.

    Returns ``table_name, kept_rows, quarantined_rows`` read back from storage.
    """
    raw = read_shop_tables(spark, raw_dir, names=(schemas.ORDERS, schemas.ORDER_ITEMS))
    tagged = {schemas.ORDERS: order_rejects(raw[schemas.ORDERS]),
              schemas.ORDER_ITEMS: line_rejects(raw[schemas.ORDER_ITEMS])}
    parts = []
    for name, df in tagged.items():
        # both sides come from one write, partitioned by the outcome
        out = os.path.join(out_dir, name)
        overwrite_table(df.withColumn("quarantined", F.col("reason").isNotNull()), out, ["quarantined"])
        stored = spark.read.parquet(out)
        parts.append(stored.agg(F.count_if(~F.col("quarantined")).alias("kept_rows"),
                                F.count_if(F.col("quarantined")).alias("quarantined_rows"))
                     .select(F.lit(name).alias("table_name"), "kept_rows", "quarantined_rows"))
    return parts[0].unionByName(parts[1])


def orders_upsert(spark: SparkSession, raw_dir: str, table_dir: str) -> DataFrame:
    """Merge the cleaned raw orders into the stored orders table keyed by ``order_id``."""
    orders = clean_orders(read_shop_tables(spark, raw_dir, names=(schemas.ORDERS,))[schemas.ORDERS])
    return merge_by_key(spark, table_dir, orders, "order_id")


def validation_tables(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The raw tables as a validation run sees them: products already carry English categories."""
    return with_english_categories(read_shop_tables(spark, raw_dir))


def with_english_categories(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The raw tables, products with their category's English name."""
    return raw | {schemas.PRODUCTS: translate_categories(raw[schemas.PRODUCTS], raw[schemas.CATEGORY])}


def run_validation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type, duplicate, missing-value and sanity findings of the raw tables after translation."""
    return validation_report(spark, validation_tables(spark, raw_dir))


def run_check_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    return check_types(spark, read_shop_tables(spark, raw_dir))


def run_check_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return check_duplicates(spark, read_shop_tables(spark, raw_dir))


def run_check_missing(spark: SparkSession, raw_dir: str) -> DataFrame:
    return check_missing(spark, read_shop_tables(spark, raw_dir))


def run_check_sanity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return check_sanity(read_shop_tables(spark, raw_dir, names=(schemas.ORDER_ITEMS,))[schemas.ORDER_ITEMS])


def referential_integrity_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows whose references find no partner, per relation (exactly four rows)."""
    t = read_shop_tables(spark, raw_dir)
    checks = {
        "order_items.order_id": orphan_count(t[schemas.ORDER_ITEMS], t[schemas.ORDERS], "order_id", "order_id"),
        "shop_orders.customer_id": orphan_count(t[schemas.ORDERS], t[schemas.CUSTOMERS], "customer_id", "customer_id"),
        "order_items.product_id": orphan_count(t[schemas.ORDER_ITEMS], t[schemas.PRODUCTS], "product_id", "product_id"),
        "products.product_category_name": orphan_count(t[schemas.PRODUCTS], t[schemas.CATEGORY],
                                                       "product_category_name", "product_category_name",
                                                       skip_null=True),
    }
    parts = [df.select(F.lit(name).alias("relation"), F.col("orphan_rows").cast("bigint")) for name, df in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- reference SQL (DuckDB) for tests ---------------------------------------

CHECK_SANITY_SQL = """
SELECT * FROM (
  SELECT 'Negative Price' AS "check", 'order_items' AS "table", CAST(count(*) FILTER (WHERE price < 0) AS BIGINT) AS "count" FROM order_items
  UNION ALL
  SELECT 'Negative Freight Value', 'order_items', CAST(count(*) FILTER (WHERE freight_value < 0) AS BIGINT) FROM order_items)
WHERE "count" > 0"""

REFERENTIAL_INTEGRITY_REPORT_SQL = """
SELECT 'order_items.order_id' AS relation, CAST(count(*) AS BIGINT) AS orphan_rows FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'shop_orders.customer_id', CAST(count(*) AS BIGINT) FROM shop_orders o
  WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'order_items.product_id', CAST(count(*) AS BIGINT) FROM order_items i
  WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
UNION ALL
SELECT 'products.product_category_name', CAST(count(*) AS BIGINT) FROM products p
  WHERE p.product_category_name IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM product_category t WHERE t.product_category_name = p.product_category_name)"""

CLEAN_CUSTOMERS_SQL = """SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM shop_customers"""

CLEAN_ORDERS_SQL = f"""SELECT order_id, customer_id, order_status,
  {sq.ts('order_purchase_timestamp')} AS order_purchase_timestamp,
  {sq.ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
  {sq.ts('order_delivered_customer_date')} AS order_delivered_customer_date,
  {sq.ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM shop_orders"""

CLEAN_ORDER_ITEMS_SQL = f"""SELECT order_id, order_item_id, product_id, seller_id,
  {sq.ts('shipping_limit_date')} AS shipping_limit_date,
  CAST(price AS DECIMAL(18,2)) AS price, CAST(freight_value AS DECIMAL(18,2)) AS freight_value
FROM order_items"""

_PRODUCT_MEASURES = ("product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm")

CLEAN_PRODUCTS_SQL = f"""SELECT p.product_id, coalesce(t.product_category_name_english, 'unknown') AS product_category_name,
  p.product_name_lenght AS product_name_length, p.product_description_lenght AS product_description_length,
  {_PRODUCT_MEASURES}
FROM products p LEFT JOIN product_category t ON p.product_category_name = t.product_category_name"""

TRANSLATE_CATEGORIES_SQL = f"""SELECT p.product_id, t.product_category_name_english AS product_category_name,
  p.product_name_lenght, p.product_description_lenght, {_PRODUCT_MEASURES}
FROM products p LEFT JOIN product_category t ON p.product_category_name = t.product_category_name"""

ORDERS_UPSERT_SQL = f"SELECT DISTINCT * FROM ({CLEAN_ORDERS_SQL})"

_RAW = ("shop_customers", "shop_orders", "order_items", "products", "product_category")

def _duplicates_sql(products_source: str = "products") -> str:
    return " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, CAST(sum(_n) AS BIGINT) AS duplicate_rows FROM "
        f"(SELECT *, count(*) AS _n FROM {products_source if t == 'products' else t} GROUP BY ALL "
        f"HAVING count(*) > 1) HAVING sum(_n) > 0" for t in _RAW)


CHECK_DUPLICATES_SQL = _duplicates_sql()

DROP_REPEATED_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM {t}) AS rows_in, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {t})) AS rows_out" for t in _RAW)

ETL_CLEAN_LOAD_SQL = """
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM shop_customers
UNION ALL SELECT 'orders', CAST(count(*) AS BIGINT) FROM shop_orders
UNION ALL SELECT 'order_items', CAST(count(*) AS BIGINT) FROM order_items
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM products"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT 'shop_orders' AS table_name,
  CAST(count(*) FILTER (WHERE {sq.ts('order_purchase_timestamp')} IS NOT NULL AND order_status IS NOT NULL) AS BIGINT) AS kept_rows,
  CAST(count(*) FILTER (WHERE {sq.ts('order_purchase_timestamp')} IS NULL OR order_status IS NULL) AS BIGINT) AS quarantined_rows
FROM shop_orders
UNION ALL
SELECT 'order_items',
  CAST(count(*) FILTER (WHERE price >= 0 AND freight_value >= 0 AND {sq.ts('shipping_limit_date')} IS NOT NULL) AS BIGINT),
  CAST(count(*) FILTER (WHERE price IS NULL OR price < 0 OR freight_value IS NULL OR freight_value < 0
                        OR {sq.ts('shipping_limit_date')} IS NULL) AS BIGINT)
FROM order_items"""

_DUCK_TYPES = ("CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' "
               "WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' "
               "ELSE lower(data_type) END")
_EXPECTED_TYPES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS expected"
    for t, st in schemas.RAW_CONTRACT.items() for f in st.fields)

CHECK_TYPES_SQL = f"""
WITH e AS ({_EXPECTED_TYPES}),
a AS (SELECT table_name, column_name, {_DUCK_TYPES} AS actual FROM information_schema.columns)
SELECT e.table_name, e.column_name, a.actual AS actual_data_type, e.expected AS expected_data_type
FROM e JOIN a ON e.table_name = a.table_name AND e.column_name = a.column_name
WHERE a.actual <> e.expected"""


def _missing_sql(products_sql: str = "products") -> str:
    parts = []
    for t, st in schemas.RAW_STORED.items():
        source = products_sql if t == schemas.PRODUCTS else t
        for f in st.fields:
            cond = f"{f.name} IS NULL" + (f" OR isnan({f.name})" if f.dataType.simpleString() == "double" else "")
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
                         f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS missing_count FROM {source}")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE missing_count > 0"


CHECK_MISSING_SQL = _missing_sql()

_TRANSLATED_PRODUCTS = ("(SELECT p.product_id, t.product_category_name_english AS product_category_name, "
                        "p.product_name_lenght, p.product_description_lenght, p.product_photos_qty, p.product_weight_g, "
                        "p.product_length_cm, p.product_height_cm, p.product_width_cm FROM products p "
                        "LEFT JOIN product_category t ON p.product_category_name = t.product_category_name)")

VALIDATION_REPORT_SQL = f"""
WITH tp AS {_TRANSLATED_PRODUCTS},
types AS ({CHECK_TYPES_SQL}),
dups AS ({_duplicates_sql("tp")}),
missing AS ({_missing_sql("tp")}),
sanity AS ({CHECK_SANITY_SQL})
SELECT 'type' AS "check", table_name, column_name, actual_data_type AS actual_type, expected_data_type AS expected_type,
       CAST(NULL AS BIGINT) AS finding_count FROM types
UNION ALL SELECT 'duplicate', table_name, NULL, NULL, NULL, duplicate_rows FROM dups WHERE table_name <> 'product_category'
UNION ALL SELECT 'missing', table_name, column_name, NULL, NULL, missing_count FROM missing WHERE table_name <> 'product_category'
UNION ALL SELECT "check", "table", NULL, NULL, NULL, "count" FROM sanity"""

READ_RAW_WITH_SCHEMA_SQL = f"""
SELECT c.table_name, CAST(n.row_count AS BIGINT) AS row_count, CAST(count(*) AS INTEGER) AS column_count
FROM information_schema.columns c JOIN (
  {" UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in _RAW)}) n
  ON c.table_name = n.table_name
GROUP BY c.table_name, n.row_count"""

STANDARDIZE_COLUMNS_SQL = f"""
SELECT table_name, CAST(ordinal_position AS INTEGER) AS position, column_name AS source_name,
       replace(lower(column_name), ' ', '_') AS standard_name
FROM information_schema.columns WHERE table_name IN ({", ".join(f"'{t}'" for t in _RAW)})"""

# The sample analyst query over the cleaned tables, stated on the raw tables.
STATE_MONTH_REVENUE_REFERENCE_SQL = f"""
WITH o AS (SELECT order_id, customer_id, order_status, {sq.ts('order_purchase_timestamp')} AS ts FROM shop_orders),
d AS (SELECT c.customer_state, c.customer_unique_id, CAST(date_trunc('month', o.ts) AS DATE) AS month, {sq.value('i')} AS v
      FROM o JOIN order_items i ON o.order_id = i.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
      WHERE o.order_status = 'delivered' AND o.ts IS NOT NULL)
SELECT customer_state AS state, month, count(DISTINCT customer_unique_id) AS buyers, sum(v) AS revenue
FROM d GROUP BY 1, 2"""
