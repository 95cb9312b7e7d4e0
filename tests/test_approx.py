"""Sketch-based answers stay within their error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions import days_between
from orderlens.operators import latest_orders
from orderlens.sources import read_table


def test_distinct_people_within_five_percent(spark, sf001):
    got = {r[0]: r[1] for r in jobs.approx_customers_by_state(spark, sf001).collect()}
    exact = {
        r[0]: r[1]
        for r in read_table(spark, sf001, "customers")
        .groupBy("customer_state")
        .agg(F.count_distinct("customer_unique_id"))
        .collect()
    }
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())


def test_quantile_ranks_within_one_percent(spark, sf001):
    got = {r["customer_state"]: r for r in jobs.approx_delivery_quantiles(spark, sf001).collect()}
    cur = latest_orders(read_table(spark, sf001, "shop_orders")).where(
        F.col("order_delivered_customer_date").isNotNull()
    )
    days = cur.join(read_table(spark, sf001, "customers").select("customer_id", "customer_state"), "customer_id")
    by_state = {}
    for r in days.select(
        "customer_state", days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("d")
    ).collect():
        by_state.setdefault(r[0], []).append(r[1])
    assert got.keys() == by_state.keys()
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[state]["orders"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")):
            v = got[state][col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (state, q)


def test_top_sellers_within_bounds(spark, sf001):
    got = dict(jobs.approx_top_sellers(spark, sf001).collect())
    exact = {
        r[0]: r[1]
        for r in read_table(spark, sf001, "order_items").where(F.col("seller_id").isNotNull()).groupBy("seller_id").count().collect()
    }
    n = sum(exact.values())
    assert len(got) == min(20, len(exact))
    assert all(abs(c - exact[s]) <= 0.001 * n for s, c in got.items())
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    assert all(s in got for s, c in exact.items() if c > twentieth + 0.002 * n)
