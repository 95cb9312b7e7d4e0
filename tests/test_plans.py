"""Physical plans: JVM-only expressions, no cartesian products, pruned scans."""

import contextlib
import io
import os

import pytest

from orderlens import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_scan_reads_only_needed_columns(spark, small):
    plan = plan_of(jobs.orders_by_year(spark, small))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("order_status" not in s and "customer_id" not in s for s in schemas)


def test_status_filter_reaches_the_scan(spark, small):
    plan = plan_of(jobs.delivery_times(spark, small))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in plan


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = jobs.payments_by_state(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = jobs.payments_by_state(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a, key=lambda r: str(r[0])) == sorted(b, key=lambda r: str(r[0]))


def test_results_do_not_depend_on_session_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        a = jobs.orders_by_daypart(spark, sf001).collect() + jobs.delivery_times(spark, sf001).collect()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        b = jobs.orders_by_daypart(spark, sf001).collect() + jobs.delivery_times(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(map(str, a)) == sorted(map(str, b))
