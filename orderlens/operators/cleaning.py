"""Cleaning of the raw shop tables.

Each function is a narrow projection (plus, for products, one join with the
small category lookup), so cleaning never shuffles the large tables and keeps
every input row, exact repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.expressions import money, parse_timestamp
from orderlens.sources import schemas

TIME_NAME_MARKERS = ("timestamp", "date", "_at")


def standard_name(name: str) -> str:
    """Lower case, each blank replaced by one underscore; nothing else changes."""
    return name.lower().replace(" ", "_")


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its standard form (idempotent)."""
    return df.toDF(*[standard_name(c) for c in df.columns])


def time_columns(columns, markers=TIME_NAME_MARKERS) -> list[str]:
    """Columns whose name contains one of ``markers``: the ones cleaning parses as times."""
    return [c for c in columns if any(m in c for m in markers)]


def clean_customers(customers: DataFrame) -> DataFrame:
    """Standard names; the zip prefix stays text, so leading zeros and nulls survive."""
    df = standardize_columns(customers)
    cols = [c.name for c in schemas.CLEAN["customers"].fields]
    return df.select(*[F.col(c).cast("string").alias(c) for c in cols])


def clean_orders(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Standard names; every time column parsed strictly, bad text becoming null.

    Time columns are found by name (``timestamp``, ``date`` or ``_at``) unless
    ``columns`` lists them explicitly. No row is dropped.
    """
    df = standardize_columns(orders)
    parse = set(columns if columns is not None else time_columns(df.columns))
    return df.select(*[parse_timestamp(c).alias(c) if c in parse else F.col(c) for c in df.columns])


def clean_order_items(items: DataFrame) -> DataFrame:
    """Standard names; shipping deadline parsed strictly; price and freight held as exact cents."""
    df = standardize_columns(items)
    return df.select(
        F.col("order_id").cast("string").alias("order_id"),
        F.col("order_item_id").cast("bigint").alias("order_item_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("seller_id").cast("string").alias("seller_id"),
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        money("price").alias("price"),
        money("freight_value").alias("freight_value"),
    )


def translate_categories(products: DataFrame, lookup: DataFrame, default: str | None = None,
                         category_col: str = "product_category_name",
                         english_col: str = "product_category_name_english") -> DataFrame:
    """Swap each product's category for its English name from ``lookup``.

    A left join on exact equality; a null category or one absent from the
    lookup gives ``default`` (null when not given). Columns keep their names
    and order. The lookup must hold each source name once, so no row multiplies.
    """
    small = lookup.select(F.col(category_col).alias("_src"), F.col(english_col).alias("_en"))
    joined = products.join(small, F.col(category_col) == F.col("_src"), "left")
    english = F.col("_en") if default is None else F.coalesce(F.col("_en"), F.lit(default))
    return joined.select(*[english.alias(c) if c == category_col else F.col(c) for c in products.columns])


def clean_products(products: DataFrame, lookup: DataFrame, unknown: str = "unknown") -> DataFrame:
    """English categories (``unknown`` when missing or untranslated), corrected spellings, fixed order."""
    p = standardize_columns(products)
    lk = standardize_columns(lookup)
    translated = translate_categories(p, lk, default=unknown)
    renamed = translated.withColumnsRenamed({
        "product_name_lenght": "product_name_length",
        "product_description_lenght": "product_description_length",
    })
    return renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                            for f in schemas.CLEAN["products"].fields])


def product_categories(products: DataFrame, lookup: DataFrame, unknown: str = "unknown") -> DataFrame:
    """``product_id, product_category_name``: the English category of every product row.

    A narrow projection of ``clean_products`` used by the category reports.
    """
    p = products.select("product_id", "product_category_name")
    return translate_categories(p, lookup, default=unknown)
