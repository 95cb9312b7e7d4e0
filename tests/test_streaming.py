"""Streaming jobs: final results equal the batch answers, across a stop and resume."""

import uuid

import pytest
from pyspark.sql import functions as F

from orderlens.operators import is_open, latest_orders
from orderlens.plans.geography import monthly_orders_by_state
from orderlens.sources import read_table, shared_dir
from orderlens.sources.order_store import read_order_table
from orderlens.streaming.jobs import (
    overdue,
    run_daily_payments,
    run_late_delivery_alerts,
    run_monthly_orders_by_state,
    run_order_state_upsert,
)

PARTS = 4


@pytest.fixture
def root(spark):
    return shared_dir(spark, "tests", "streaming", uuid.uuid4().hex)


def _land(df, landing, parts):
    """Deal rows to files by a hash of their values and land them in the given order."""
    dealt = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(PARTS)))
    for i in parts:
        dealt.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(landing)


def _same(a, b):
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


def _two_runs(df, landing, run):
    _land(df, landing, [3, 2])
    run()
    _land(df, landing, [1, 0])
    run()


def test_monthly_orders_stream_equals_batch(spark, sf001, root):
    orders = read_table(spark, sf001, "shop_orders").orderBy(F.col("order_purchase_timestamp").desc())
    customers = read_table(spark, sf001, "customers")
    landing, result, ckpt = f"{root}/landing", f"{root}/result", f"{root}/ckpt"
    _two_runs(orders, landing, lambda: run_monthly_orders_by_state(spark, landing, customers, result, ckpt, files_per_batch=1))
    assert _same(spark.read.parquet(result), monthly_orders_by_state(customers, orders))


def test_daily_payments_stream_equals_batch(spark, sf001, root):
    orders = read_table(spark, sf001, "shop_orders")
    payments = read_table(spark, sf001, "payments")
    landing, result, ckpt = f"{root}/landing", f"{root}/result", f"{root}/ckpt"
    _two_runs(payments, landing, lambda: run_daily_payments(spark, landing, orders, result, ckpt, files_per_batch=1))
    brute = (
        payments.join(orders.select("order_id", "order_purchase_timestamp"), "order_id")
        .groupBy(F.to_date("order_purchase_timestamp").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum(F.col("payment_value").cast("decimal(18,2)")).cast("decimal(18,2)").alias("value"),
        )
    )
    assert _same(spark.read.parquet(result), brute)


def test_order_state_stream_equals_latest(spark, sf001, root):
    orders = read_table(spark, sf001, "shop_orders")
    landing, table, ckpt = f"{root}/landing", f"{root}/orders", f"{root}/ckpt"
    _two_runs(orders, landing, lambda: run_order_state_upsert(spark, landing, table, ckpt, files_per_batch=1))
    assert _same(read_order_table(spark, table), latest_orders(orders))
    # A rerun with nothing new changes nothing.
    run_order_state_upsert(spark, landing, table, ckpt)
    assert _same(read_order_table(spark, table), latest_orders(orders))


def test_late_delivery_alerts_at_final_clock(spark, sf001, root):
    orders = read_table(spark, sf001, "shop_orders")
    paths = {k: f"{root}/{k}" for k in ("landing", "state", "clock", "alerts", "ckpt")}

    def run():
        run_late_delivery_alerts(
            spark, paths["landing"], paths["state"], paths["clock"], paths["alerts"], paths["ckpt"], files_per_batch=1
        )

    _two_runs(orders, paths["landing"], run)
    clock = orders.agg(F.max("order_purchase_timestamp")).first()[0]
    expected = overdue(latest_orders(orders).where(is_open()), F.lit(clock))
    assert _same(spark.read.parquet(paths["alerts"]), expected)
