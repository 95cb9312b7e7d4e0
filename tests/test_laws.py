"""Invariants that tie the analyses together, on the real and the odd-rows data."""

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.sources import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ds(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("dataset not present")
    return path


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_time_counts_sum_to_rows(spark, ds):
    orders = read_table(spark, ds, "shop_orders")
    with_id = orders.where(F.col("order_id").isNotNull()).count()
    with_time = orders.where(F.col("order_purchase_timestamp").isNotNull()).count()
    with_both = orders.where(F.col("order_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull()).count()
    assert _sum(jobs.orders_by_year(spark, ds), "total_orders") == with_id
    assert _sum(jobs.orders_by_month(spark, ds), "total_orders") == with_id
    assert sum(jobs.orders_by_daypart(spark, ds).first()) == with_time
    assert _sum(jobs.weekday_hour_heatmap(spark, ds), "orders") == with_both
    assert jobs.order_time_range(spark, ds).first()["total_orders"] == orders.count()


def test_shares_sum_to_one(spark, ds):
    for df, col in [
        (jobs.state_order_share(spark, ds), "share"),
        (jobs.basket_size_distribution(spark, ds), "share"),
        (jobs.repeat_customers(spark, ds), "share"),
        (jobs.payment_type_mix(spark, ds), "value_share"),
    ]:
        assert _sum(df, col) == pytest.approx(1.0, rel=1e-9)
    funnel = jobs.order_status_funnel(spark, ds).groupBy("year", "month").agg(F.sum("share").alias("s"))
    assert all(r["s"] == pytest.approx(1.0, rel=1e-9) for r in funnel.collect())


def test_daily_moving_average_covers_every_day(spark, ds):
    daily = jobs.daily_orders_moving_average(spark, ds)
    span = daily.agg(F.datediff(F.max("day"), F.min("day")).alias("d")).first()["d"]
    assert daily.count() == span + 1
    first = daily.orderBy("day").first()
    assert first["avg_7d"] == pytest.approx(float(first["orders"]))


def test_monthly_growth_grid_is_complete(spark, ds):
    g = jobs.monthly_growth_by_state(spark, ds)
    per_state = g.groupBy("customer_state").count().select("count").distinct().count()
    assert per_state == 1
    assert g.where(F.col("prev_orders").isNull()).count() == g.select("customer_state").distinct().count()


def test_current_orders_are_one_per_id(spark, ds):
    cur = jobs.orders_latest_state(spark, ds)
    assert cur.count() == cur.select("order_id").distinct().count()


def test_reconciliation_classes_are_exhaustive(spark, ds):
    rec = jobs.payment_reconciliation(spark, ds)
    classes = {r[0] for r in rec.select("status").distinct().collect()}
    assert classes <= {"neither", "no_items", "no_payment", "match", "overpaid", "underpaid"}
    ids = read_table(spark, ds, "shop_orders").where(F.col("order_id").isNotNull()).select("order_id").distinct()
    assert rec.count() == ids.count()


def test_orphan_report_keeps_empty_children(spark, sf001):
    from orderlens.plans.quality import FOREIGN_KEYS, orphan_key_report
    from orderlens.schemas import TABLE_NAMES

    tables = {t: read_table(spark, sf001, t) for t in TABLE_NAMES}
    tables["payments"] = tables["payments"].limit(0)
    rows = {(r["child"], r["parent"]): r for r in orphan_key_report(tables).collect()}
    assert len(rows) == len(FOREIGN_KEYS)
    empty = rows[("payments.order_id", "shop_orders.order_id")]
    assert (empty["child_rows"], empty["null_keys"], empty["orphan_rows"]) == (0, 0, 0)


def test_count_below_matches_brute_force(spark):
    from orderlens.operators.prefix import count_below

    # Made-up values with heavy ties, a null and a long tail.
    values = [1] * 50 + [2] * 7 + [None] * 3 + list(range(3, 300)) + [5] * 20
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: r["below"] for r in count_below(df, "v", "below", buckets=8).collect()}
    non_null = [v for v in values if v is not None]
    for i, v in enumerate(values):
        expected = None if v is None else sum(1 for x in non_null if x < v)
        assert got[i] == expected, (i, v)
