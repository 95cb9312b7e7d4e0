"""Demand forecast and delivery zones."""

import datetime as dt

from pyspark.sql import functions as F

from orderlens import jobs


def test_forecast_follows_the_history(spark, sf001):
    fc = jobs.monthly_demand_forecast(spark, sf001)
    rows = fc.where(F.col("customer_state") == "SP").orderBy("step").collect()
    assert [r["step"] for r in rows] == [1, 2, 3]
    assert all(r["forecast_orders"] > 0 for r in rows)
    assert all(r["backtest_mape"] is not None and r["backtest_mape"] >= 0 for r in rows)


def test_zones_partition_the_zips(spark, sf001):
    zones = jobs.delivery_zone_clusters(spark, sf001)
    assert zones.count() == zones.select("zip_code_prefix").distinct().count()
    totals = zones.groupBy("zone").agg(F.sum("orders").alias("s"), F.first("zone_orders").alias("z")).collect()
    assert all(r["s"] == r["z"] for r in totals)
