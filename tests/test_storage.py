"""Stored tables: whole replacement, keyed merges, CSV round trips and failing loads."""

import os

import pytest

from conftest import data_dir
from orderlens import jobs
from orderlens.sources.store import merge_by_key, read_csv_result, write_csv
from orderlens.sources.tables import MissingColumnError, MissingInputError, bind_schema, load_table_set, read_csv
from pyspark.sql import types as T


def test_merge_replaces_inserts_and_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "t")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    merge_by_key(spark, path, first, "k")
    upd = spark.createDataFrame([("b", 20), ("c", 3), ("c", 3)], "k string, v int")
    once = sorted(tuple(r) for r in merge_by_key(spark, path, upd, "k").collect())
    assert once == [("a", 1), ("b", 20), ("c", 3)]
    twice = sorted(tuple(r) for r in merge_by_key(spark, path, upd, "k").collect())
    assert twice == once
    full = sorted(tuple(r) for r in merge_by_key(spark, path, upd, "k", delete_missing=True).collect())
    assert full == [("b", 20), ("c", 3)]


def test_etl_load_counts_rows_and_reruns_identically(spark, scratch):
    base = data_dir("odd")
    out = os.path.join(scratch, "clean")
    first = {r[0]: r[1] for r in jobs.etl_clean_load(spark, base, out).collect()}
    raw = {"customers": "shop_customers", "orders": "shop_orders", "order_items": "order_items", "products": "products"}
    for name, table in raw.items():
        assert first[name] == spark.read.parquet(os.path.join(base, f"{table}.parquet")).count()
    snapshot = sorted(spark.read.parquet(os.path.join(out, "orders")).collect())
    second = {r[0]: r[1] for r in jobs.etl_clean_load(spark, base, out).collect()}
    assert second == first
    assert sorted(spark.read.parquet(os.path.join(out, "orders")).collect()) == snapshot


def test_etl_load_fails_before_writing_when_an_input_is_missing(spark, scratch):
    raw = os.path.join(scratch, "raw")
    for t in ["shop_orders", "shop_customers", "order_items", "products"]:  # no category lookup
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{t}.parquet")).write.parquet(os.path.join(raw, f"{t}.parquet"))
    out = os.path.join(scratch, "clean")
    with pytest.raises(MissingInputError):
        jobs.etl_clean_load(spark, raw, out)
    assert not os.path.exists(out)


def test_table_set_skips_or_fails_on_absent_files(spark, scratch):
    mapping = {"orders": os.path.join(data_dir("sf0.001"), "shop_orders.parquet"),
               "nothing": os.path.join(scratch, "absent.parquet")}
    assert set(load_table_set(spark, mapping, on_missing="skip")) == {"orders"}
    with pytest.raises(MissingInputError):
        load_table_set(spark, mapping, on_missing="error")


def test_csv_read_binds_by_name_and_strips_bom(spark, scratch):
    path = os.path.join(scratch, "lookup.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        # made-up lookup rows with a byte-order mark, CRLF endings, reordered columns and doubled quotes
        f.write("\ufeffEnglish Name,Category\r\n\"say \"\"hi\"\"\",cat_a\r\nplain,cat_b\r\n")
    df = read_csv(spark, path)
    assert df.columns == ["English Name", "Category"]
    schema = T.StructType([T.StructField("Category", T.StringType()), T.StructField("English Name", T.StringType())])
    got = sorted(tuple(r) for r in bind_schema(df, schema).collect())
    assert got == [("cat_a", 'say "hi"'), ("cat_b", "plain")]
    with pytest.raises(MissingColumnError):
        bind_schema(df, T.StructType([T.StructField("absent", T.StringType())]))


def test_result_csv_export_round_trips_every_row(spark, scratch):
    base = data_dir("sf0.001")
    got = {r[0]: r[1] for r in jobs.result_csv_export(spark, base, os.path.join(scratch, "csv")).collect()}
    assert got["clv_by_segment"] == jobs.clv_by_segment(spark, base).count()
    assert got["cohort_retention"] == jobs.cohort_retention(spark, base).count()
    back = spark.read.option("header", True).csv(os.path.join(scratch, "csv", "clv_by_segment"))
    assert all(len(r["total_revenue"].split(".")[1]) == 2 for r in back.collect())


def test_drop_repeated_rows_is_idempotent(spark, scratch):
    out = os.path.join(scratch, "distinct")
    first = {r[0]: (r[1], r[2]) for r in jobs.drop_repeated_rows(spark, data_dir("odd"), out).collect()}
    assert any(a > b for a, b in first.values())
    again = {r[0]: (r[1], r[2]) for r in jobs.drop_repeated_rows(spark, out, os.path.join(scratch, "again")).collect()}
    assert all(a == b for a, b in again.values())


def test_quarantine_splits_every_row_once(spark, scratch):
    base = data_dir("odd")
    got = {r[0]: (r[1], r[2]) for r in jobs.quarantine_bad_rows(spark, base, os.path.join(scratch, "q")).collect()}
    for table, (kept, bad) in got.items():
        assert kept + bad == spark.read.parquet(os.path.join(base, f"{table}.parquet")).count()
        assert bad > 0


def test_etl_reads_raw_csv_files(spark, scratch):
    base = data_dir("sf0.001")
    raw = os.path.join(scratch, "raw_csv")
    for t in ["shop_orders", "shop_customers", "order_items", "products", "product_category"]:
        (spark.read.parquet(os.path.join(base, f"{t}.parquet")).write.option("header", True)
         .csv(os.path.join(raw, f"{t}.csv")))
    from orderlens.plans.etl import etl_clean_load
    got = {r[0]: r[1] for r in etl_clean_load(spark, raw, os.path.join(scratch, "out"), fmt="csv").collect()}
    want = {r[0]: r[1] for r in jobs.etl_clean_load(spark, base, os.path.join(scratch, "out2")).collect()}
    assert got == want
    a = sorted(spark.read.parquet(os.path.join(scratch, "out", "order_items")).collect())
    b = sorted(spark.read.parquet(os.path.join(scratch, "out2", "order_items")).collect())
    assert a == b


def test_merge_without_a_checkpoint_folder_stages_the_result(spark, scratch, monkeypatch):
    import orderlens.sources.store as store
    monkeypatch.setattr(store, "checkpoint_dir", lambda session: None)
    path = os.path.join(scratch, "t")
    store.merge_by_key(spark, path, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), "k")
    got = store.merge_by_key(spark, path, spark.createDataFrame([("b", 5)], "k string, v int"), "k")
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1), ("b", 5)]


def test_etl_load_keeps_all_tables_when_one_input_file_is_damaged(spark, scratch):
    base, raw, out = data_dir("sf0.001"), os.path.join(scratch, "raw"), os.path.join(scratch, "clean")
    for t in ["shop_orders", "shop_customers", "order_items", "products", "product_category"]:
        spark.read.parquet(os.path.join(base, f"{t}.parquet")).repartition(3).write.parquet(os.path.join(raw, f"{t}.parquet"))
    jobs.etl_clean_load(spark, raw, out)
    names = ["customers", "orders", "order_items", "products"]
    before = {n: sorted(os.listdir(os.path.join(out, n))) for n in names}
    folder = os.path.join(raw, "order_items.parquet")
    damaged = os.path.join(folder, max(f for f in os.listdir(folder) if f.startswith("part-")))
    with open(damaged, "r+b") as f:  # deliberately corrupted for the test
        f.seek(4)
        f.write(b"x" * 2000)
    with pytest.raises(Exception):
        jobs.etl_clean_load(spark, raw, out)
    assert {n: sorted(os.listdir(os.path.join(out, n))) for n in names} == before


def test_a_missing_column_raises(spark, scratch):
    base = data_dir("sf0.001")
    for t in ["shop_orders", "shop_customers", "order_items", "products", "product_category"]:
        df = spark.read.parquet(os.path.join(base, f"{t}.parquet"))
        df.withColumnRenamed("price", "cost").write.parquet(os.path.join(scratch, f"{t}.parquet"))
    with pytest.raises(MissingColumnError):
        jobs.monthly_revenue(spark, scratch)


def test_csv_keeps_text_as_it_is(spark, scratch):
    # made-up values that CSV readers tend to change
    values = ['say "hi"', " blank ", "two\nlines", "", None, "a,b", "\\", "'"]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v string").repartition(4)
    write_csv(df, f"{scratch}/csv")
    assert sum(f.endswith(".csv") for f in os.listdir(f"{scratch}/csv")) == 1
    assert dict(map(tuple, read_csv_result(spark, f"{scratch}/csv", df.schema).collect())) == dict(enumerate(values))


def test_upserts_merge_into_the_stored_table(spark, scratch):
    base, changed = data_dir("sf0.001"), os.path.join(scratch, "changed")
    first = jobs.orders_upsert(spark, base, os.path.join(scratch, "orders")).count()
    for t in ["shop_orders", "shop_customers", "order_items", "products", "product_category"]:
        df = spark.read.parquet(os.path.join(base, f"{t}.parquet"))
        if t == "shop_orders":
            df = df.limit(5).selectExpr("* EXCEPT (order_status)", "'returned' AS order_status").select(*df.columns)
        df.write.parquet(os.path.join(changed, f"{t}.parquet"))
    jobs.orders_upsert(spark, changed, os.path.join(scratch, "orders"))
    stored = spark.read.parquet(os.path.join(scratch, "orders"))
    assert stored.count() == first and 1 <= stored.where("order_status = 'returned'").count() <= 5


def files_of(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_a_merge_of_one_row_rewrites_one_bucket(spark, scratch):
    path = os.path.join(scratch, "t")
    merge_by_key(spark, path, spark.range(200).selectExpr("id AS k", "0 AS v"), "k", buckets=8)
    before = files_of(path)
    merged = merge_by_key(spark, path, spark.createDataFrame([(7, 1)], "k long, v int"), "k")
    gone, new = before - files_of(path), files_of(path) - before
    assert {os.path.dirname(f) for f in gone} == {os.path.dirname(f) for f in new}
    assert len({os.path.dirname(f) for f in gone}) == 1 and len(before) == 8
    assert {tuple(r) for r in merged.collect()} == {(k, int(k == 7)) for k in range(200)}


def test_merges_of_nothing(spark, scratch):
    path, empty = os.path.join(scratch, "t"), spark.createDataFrame([], "k long, v int")
    assert merge_by_key(spark, path, empty, "k").collect() == []
    assert merge_by_key(spark, path, spark.createDataFrame([(1, 2)], empty.schema), "k").count() == 1
    assert merge_by_key(spark, path, empty, "k").count() == 1
    assert merge_by_key(spark, path, empty, "k", delete_missing=True).count() == 0


def test_several_tasks_read_a_csv_file_without_quoted_line_breaks(spark, scratch):
    path = os.path.join(scratch, "long.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\ufeffk,v\r\n" + "".join(f'{i},"a ""b"""\r\n' for i in range(20000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        whole, shared = read_csv(spark, path), read_csv(spark, path, multi_line=False)
        assert whole.rdd.getNumPartitions() == 1 < shared.rdd.getNumPartitions()
        assert shared.columns == ["k", "v"] and sorted(shared.collect()) == sorted(whole.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
