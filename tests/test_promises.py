"""Delivery promises: which orders get one, how good they are, and reuse of the saved model."""

import uuid

from pyspark.sql import functions as F

from orderlens.operators import latest_orders
from orderlens.plans.models import load_model, promised_date_model, saved_metrics
from orderlens.sources import read_table, shared_dir


def test_promised_date_model(spark, sf001):
    names = ("shop_orders", "order_items", "customers", "sellers", "products", "geolocation")
    tables = [read_table(spark, sf001, n) for n in names]
    model_dir = shared_dir(spark, "tests", uuid.uuid4().hex, "promises")
    promises = dict(promised_date_model(*tables, model_dir).collect())
    newer = latest_orders(tables[0]).where(F.col("order_purchase_timestamp") >= F.lit("2018-06-01").cast("timestamp_ntz"))
    assert promises.keys() == {r.order_id for r in newer.collect()}
    assert min(promises.values()) > 0
    metrics = {r.metric: r.value for r in saved_metrics(spark, model_dir).collect()}
    assert 0.86 <= metrics["kept_share"] <= 0.97
    assert metrics["cost_ratio"] <= 0.97
    assert type(load_model(model_dir).stages[-1]).__name__ == "SQLTransformer"
