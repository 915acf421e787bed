"""Cleaning keeps every row and value it should; checks find exactly the planted faults."""

import os

from conftest import data_dir
from orderlens import jobs
from orderlens.operators.cleaning import (clean_customers, clean_order_items, clean_orders, clean_products,
                                          standard_name, standardize_columns, translate_categories)
from orderlens.operators.quality import check_duplicates, check_missing, check_sanity, check_types
from orderlens.sources import schemas


def test_standard_names_lower_case_and_underscores_only(spark):
    assert standard_name("Customer ID") == "customer_id"
    assert standard_name("  Zip  Code") == "__zip__code"
    assert standard_name("camelCase") == "camelcase"
    df = spark.createDataFrame([(1, 2)], "`Customer ID` int, `Order Date` int")
    once = standardize_columns(df)
    assert once.columns == ["customer_id", "order_date"]
    assert standardize_columns(once).columns == once.columns


def test_clean_customers_keeps_zip_text_and_nulls(spark):
    # made-up customer rows
    df = spark.createDataFrame([("c1", "u1", "01037", "São Paulo ", "sp"), ("c2", "u2", None, None, "SP"),
                                ("c2", "u2", None, None, "SP")], schemas.RAW_STORED[schemas.CUSTOMERS])
    got = [tuple(r) for r in clean_customers(df).collect()]
    assert got == [("c1", "u1", "01037", "São Paulo ", "sp"), ("c2", "u2", None, None, "SP"), ("c2", "u2", None, None, "SP")]


def test_clean_orders_nulls_bad_times_and_keeps_rows(spark):
    # made-up orders with deliberately broken times
    bad = ["", "n/a", "2022-02-30 10:15:00", "2022-03-01", None, "0000-00-00 00:00:00"]
    rows = [(f"o{i}", "c", " Delivered", t, t, t, t) for i, t in enumerate(bad)]
    df = spark.createDataFrame(rows, schemas.RAW_STORED[schemas.ORDERS])
    out = clean_orders(df)
    assert out.schema == schemas.CLEAN["orders"]
    got = out.collect()
    assert len(got) == len(bad)
    assert all(r[c] is None for r in got for c in schemas.ORDER_TIME_COLUMNS)
    assert {r["order_status"] for r in got} == {" Delivered"}


def test_clean_order_items_exact_cents(spark):
    # made-up order lines
    df = spark.createDataFrame([("o", 1, "p", "s", "2022-01-01 00:00:00", 19.99, -0.5), ("o", 1, "p", "s", "junk", None, 0.0)],
                               schemas.RAW_STORED[schemas.ORDER_ITEMS])
    out = clean_order_items(df)
    assert out.schema == schemas.CLEAN["order_items"]
    r = out.collect()
    assert str(r[0]["price"]) == "19.99" and str(r[0]["freight_value"]) == "-0.50"
    assert r[1]["shipping_limit_date"] is None and r[1]["price"] is None


def test_translation_with_and_without_default(spark):
    # made-up products and lookup
    products = spark.createDataFrame(
        [("p1", "a_src", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0), ("p2", None, None, None, None, None, None, None, None),
         ("p3", "A_SRC", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0)], schemas.RAW_STORED[schemas.PRODUCTS])
    lookup = spark.createDataFrame([("a_src", "alpha")], schemas.RAW_STORED[schemas.CATEGORY])
    raw = {r[0]: r[1] for r in translate_categories(products, lookup).collect()}
    assert raw == {"p1": "alpha", "p2": None, "p3": None}
    clean = clean_products(products, lookup)
    assert clean.columns == [f.name for f in schemas.CLEAN["products"].fields]
    assert {r[0]: r[1] for r in clean.collect()} == {"p1": "alpha", "p2": "unknown", "p3": "unknown"}


def test_clean_tables_keep_every_row(spark):
    base = data_dir("odd")
    for job, table in [(jobs.clean_customers, schemas.CUSTOMERS), (jobs.clean_orders, schemas.ORDERS),
                       (jobs.clean_order_items, schemas.ORDER_ITEMS), (jobs.clean_products, schemas.PRODUCTS)]:
        assert job(spark, base).count() == spark.read.parquet(os.path.join(base, f"{table}.parquet")).count()


def test_duplicates_count_every_member_and_nulls_compare_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x"), (3, "y"), (3, "y")], "a int, b string")
    got = {r[0]: r[1] for r in check_duplicates(spark, {"t": df, "clean": df.distinct()}).collect()}
    assert got == {"t": 5}


def test_missing_counts_nulls_and_nan_only_in_float_columns(spark):
    df = spark.createDataFrame([(None, "", 1.0), (float("nan"), "n/a", None), (2.0, None, 3.0)], "x double, s string, y double")
    got = {(r[0], r[1]): r[2] for r in check_missing(spark, {"t": df}).collect()}
    assert got == {("t", "x"): 2, ("t", "s"): 1, ("t", "y"): 1}


def test_sanity_counts_only_negative_amounts(spark):
    df = spark.createDataFrame([(-1.0, 0.0), (0.0, None), (None, -2.0), (5.0, -0.01)], "price double, freight_value double")
    got = {r[0]: (r[1], r[2]) for r in check_sanity(df).collect()}
    assert got == {"Negative Price": ("order_items", 1), "Negative Freight Value": ("order_items", 2)}
    clean = spark.createDataFrame([(0.0, 0.0)], "price double, freight_value double")
    assert check_sanity(clean).count() == 0


def test_type_check_finds_text_times_and_skips_absent_columns(spark):
    t = {n: spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{n}.parquet")) for n in schemas.RAW_TABLES}
    got = sorted(tuple(r) for r in check_types(spark, t).collect())
    assert got == sorted([("shop_orders", c, "string", "timestamp_ntz") for c in schemas.ORDER_TIME_COLUMNS] +
                         [("order_items", "shipping_limit_date", "string", "timestamp_ntz")])
    t[schemas.ORDERS] = t[schemas.ORDERS].drop("order_purchase_timestamp")
    del t[schemas.ORDER_ITEMS]
    assert check_types(spark, t).count() == 3


def test_validation_report_combines_all_findings(spark):
    rep = jobs.validation_report(spark, data_dir("odd"))
    checks = {r[0] for r in rep.collect()}
    assert {"type", "duplicate", "missing"} <= checks
    assert rep.where("table_name = 'product_category'").count() == 0
    assert rep.columns == ["check", "table_name", "column_name", "actual_type", "expected_type", "finding_count"]


def test_duplicates_treat_nan_and_signed_zero_as_grouping_does(spark):
    df = spark.createDataFrame([(float("nan"), 0.0), (float("nan"), -0.0), (1.0, None), (1.0, None), (2.0, 1.0)],
                               "x double, y double")
    want = df.groupBy("x", "y").count().where("count > 1").agg({"count": "sum"}).first()[0]
    got = check_duplicates(spark, {"t": df}).first()
    assert got["duplicate_rows"] == want == 4


def test_hashed_duplicates_equal_plain_grouping(spark):
    from orderlens.operators.quality import duplicate_rows, without_repeats
    df = spark.read.parquet(os.path.join(data_dir("odd"), "order_items.parquet"))
    assert duplicate_rows(df).first()[0] == df.groupBy(*df.columns).count().where("count > 1").agg({"count": "sum"}).first()[0]
    assert sorted(without_repeats(df).collect()) == sorted(df.distinct().collect())
