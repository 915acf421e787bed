"""Streaming ingest and running state give the batch answers whatever the arrival order, across restarts."""

import os

import pytest

from conftest import data_dir
from orderlens import jobs
from orderlens.sources import schemas
from orderlens.streaming import ingest, state
from util import rows_of


def _release(spark, df, folder):
    df.write.mode("append").parquet(folder)


@pytest.fixture
def waves(spark):
    base = data_dir("odd")
    return {t: spark.read.parquet(os.path.join(base, f"{t}.parquet")).randomSplit([1.0, 1.0, 1.0], seed=3)
            for t in (schemas.ORDERS, schemas.ORDER_ITEMS, schemas.CUSTOMERS)}


def test_ingest_keeps_every_row_once_across_restarts(spark, scratch, waves):
    src = {t: os.path.join(scratch, "in", t) for t in waves}
    out, ckpt = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")
    _release(spark, waves[schemas.ORDERS][0], src[schemas.ORDERS])
    _release(spark, waves[schemas.ORDER_ITEMS][0], src[schemas.ORDER_ITEMS])
    ingest.ingest_orders_and_lines(spark, src[schemas.ORDERS], src[schemas.ORDER_ITEMS], out, ckpt)
    # a restart with nothing new changes nothing
    first = {r[0]: r[1] for r in ingest.ingest_orders_and_lines(spark, src[schemas.ORDERS], src[schemas.ORDER_ITEMS], out, ckpt).collect()}
    assert first == {"orders": waves[schemas.ORDERS][0].count(), "order_items": waves[schemas.ORDER_ITEMS][0].count()}
    for i in (1, 2):
        _release(spark, waves[schemas.ORDERS][i], src[schemas.ORDERS])
        _release(spark, waves[schemas.ORDER_ITEMS][i], src[schemas.ORDER_ITEMS])
    final = {r[0]: r[1] for r in ingest.ingest_orders_and_lines(spark, src[schemas.ORDERS], src[schemas.ORDER_ITEMS], out, ckpt).collect()}
    base = data_dir("odd")
    assert final["orders"] == spark.read.parquet(os.path.join(base, "shop_orders.parquet")).count()
    assert sorted(spark.read.parquet(os.path.join(out, "orders")).collect()) == sorted(jobs.clean_orders(spark, base).collect())


def test_running_state_matches_batch_with_lines_arriving_before_orders(spark, scratch, waves):
    src = {t: os.path.join(scratch, "in", t) for t in waves}
    st = os.path.join(scratch, "state")
    # lines of all waves arrive first, orders and customers afterwards in two restarts
    for i in range(3):
        _release(spark, waves[schemas.ORDER_ITEMS][i], src[schemas.ORDER_ITEMS])
    _release(spark, waves[schemas.ORDERS][0], src[schemas.ORDERS])
    _release(spark, waves[schemas.CUSTOMERS][0], src[schemas.CUSTOMERS])
    state.run_available(spark, src[schemas.ORDERS], src[schemas.ORDER_ITEMS], src[schemas.CUSTOMERS], st)
    state.compact_all(spark, st)  # a snapshot between runs must not change what readers see
    for i in (1, 2):
        _release(spark, waves[schemas.ORDERS][i], src[schemas.ORDERS])
        _release(spark, waves[schemas.CUSTOMERS][i], src[schemas.CUSTOMERS])
    state.run_available(spark, src[schemas.ORDERS], src[schemas.ORDER_ITEMS], src[schemas.CUSTOMERS], st)
    orders, customers = state.current_orders(spark, st), state.current_customers(spark, st)
    base = data_dir("odd")
    assert rows_of(state.daily_revenue(orders)) == rows_of(jobs.daily_revenue(spark, base))
    assert rows_of(state.rfm_metrics(orders, customers)) == rows_of(jobs.rfm_metrics(spark, base))
    assert rows_of(state.cohort_active_counts(orders, customers)) == rows_of(jobs.cohort_active_counts(spark, base))


def test_a_second_order_takes_a_person_off_the_welcome_list(spark, scratch):
    """Made-up orders that arrive in two runs: b returns, c's order precedes their customer row, a's rows repeat."""
    src = {t: os.path.join(scratch, "in", t) for t in (schemas.ORDERS, schemas.CUSTOMERS)}
    st = os.path.join(scratch, "state")

    def arrive(table, rows):
        declared = schemas.RAW_STORED[table]
        full = [tuple(row.get(f.name) for f in declared.fields) for row in rows]
        _release(spark, spark.createDataFrame(full, declared), src[table])

    def order(name, time="2022-01-01 10:00:00"):
        return {"order_id": name, "customer_id": "c" + name, "order_status": "created", "order_purchase_timestamp": time}

    def customer(name, person):
        return {"customer_id": "c" + name, "customer_unique_id": person}

    def audience():
        state.run_available(spark, src[schemas.ORDERS], None, src[schemas.CUSTOMERS], st)
        found = state.welcome_series_audience(state.current_orders(spark, st), state.current_customers(spark, st))
        return {(r.customer_unique_id, r.order_id) for r in found.collect()}

    arrive(schemas.ORDERS, [order("1"), order("1"), order("2"), order("3"), order("4", "pending")])
    arrive(schemas.CUSTOMERS, [customer("1", "a"), customer("2", "b"), customer("4", "d")])
    assert audience() == {("a", "1"), ("b", "2")}
    arrive(schemas.ORDERS, [order("1"), order("5", "2021-01-01 10:00:00")])
    arrive(schemas.CUSTOMERS, [customer("5", "b"), customer("3", "c"), customer("1", "a")])
    assert audience() == {("a", "1"), ("c", "3")}
