"""Tie-breaks and band edges of the shared rules, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from orderlens.operators import latest_orders
from orderlens.plans.delivery import undelivered_backlog_aging
from orderlens.schemas import conform, schema


def _orders(spark, rows):
    cols = schema("shop_orders").fieldNames()
    return conform(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)), "shop_orders")


def test_latest_orders_tie_breaks(spark):
    # Made-up snapshots with equal progress, so the row comparison decides.
    base = ["2017-01-01 10:00:00", "2017-01-01 11:00:00", None, None, "2017-01-20 00:00:00"]
    rows = [
        ("o1", None, "processing", *base),
        ("o1", "c1", "approved", *base),  # non-null customer beats null
        ("o2", "c2", "approved", *base),
        ("o2", "c2", "invoiced", *base),  # greater status wins
        ("o3", "c3", "shipped", "2017-01-01 10:00:00", "2017-01-01 11:00:00", "2017-01-03 00:00:00", None, None),
        ("o3", "c3", "shipped", "2017-01-01 10:00:00", "2017-01-01 11:00:00", "2017-01-02 00:00:00", None, None),
    ]
    got = {r["order_id"]: r for r in latest_orders(_orders(spark, rows)).collect()}
    assert got["o1"]["customer_id"] == "c1"
    assert got["o2"]["order_status"] == "invoiced"
    assert got["o3"]["order_delivered_carrier_date"] == dt.datetime(2017, 1, 3)


def test_backlog_bands(spark):
    clock = "2018-03-01 00:00:00"
    # Made-up open orders whose promised dates sit on the band edges.
    rows = [
        ("a", "c", "shipped", clock, None, None, None, "2018-03-02 00:00:00"),  # not due
        ("b", "c", "shipped", clock, None, None, None, "2018-03-01 00:00:00"),  # 0 days
        ("c", "c", "shipped", clock, None, None, None, "2018-02-22 00:00:00"),  # 7
        ("d", "c", "shipped", clock, None, None, None, "2018-02-21 00:00:00"),  # 8
        ("e", "c", "shipped", clock, None, None, None, "2017-12-01 00:00:00"),  # 90
        ("f", "c", "shipped", clock, None, None, None, "2017-11-30 00:00:00"),  # 91
        ("n", "c", "shipped", clock, None, None, None, None),  # no promised date
        ("g", "c", "canceled", clock, None, None, None, "2017-01-01 00:00:00"),  # not open
        ("h", "c", "delivered", clock, None, None, "2018-02-01 00:00:00", "2017-01-01 00:00:00"),  # delivered
    ]
    got = {r["age_band"]: r["orders"] for r in undelivered_backlog_aging(_orders(spark, rows)).collect()}
    assert got == {"not_due": 1, "0-7": 2, "8-30": 1, "31-90": 1, "91+": 1}
