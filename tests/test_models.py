"""The risk models score the right rows, beat their quality floors and save what they learned."""

import uuid

from pyspark.sql import functions as F

from orderlens.operators import latest_orders
from orderlens.plans.models import late_delivery_model, load_model, low_review_model, saved_metrics
from orderlens.sources import read_table, shared_dir

CUT = "2018-06-01"


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def _tables(spark, d):
    names = ("shop_orders", "order_items", "customers", "sellers", "products", "geolocation", "order_reviews")
    return {n: read_table(spark, d, n) for n in names}


def test_late_delivery_model(spark, sf001):
    t = _tables(spark, sf001)
    model_dir = shared_dir(spark, "tests", uuid.uuid4().hex, "late")
    scores = dict(
        late_delivery_model(
            t["shop_orders"], t["order_items"], t["customers"], t["sellers"], t["products"], t["geolocation"], model_dir
        ).collect()
    )
    cur = latest_orders(t["shop_orders"]).where(
        (F.col("order_status") == "delivered")
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
        & (F.col("order_purchase_timestamp") >= F.lit(CUT).cast("timestamp_ntz"))
    )
    labels = {
        r[0]: int(r[1])
        for r in cur.select(
            "order_id", F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
        ).collect()
    }
    assert scores.keys() == labels.keys()
    assert all(0.0 <= p <= 1.0 for p in scores.values())
    assert _auc([(scores[k], y) for k, y in labels.items()]) >= 0.62
    assert saved_metrics(spark, model_dir).first()["value"] >= 0.62
    assert load_model(model_dir) is not None


def test_low_review_model(spark, sf001):
    t = _tables(spark, sf001)
    model_dir = shared_dir(spark, "tests", uuid.uuid4().hex, "low")
    out = low_review_model(
        t["order_reviews"],
        t["shop_orders"],
        t["order_items"],
        t["customers"],
        t["sellers"],
        t["products"],
        t["geolocation"],
        model_dir,
    ).collect()
    scores = {(r[0], r[1]): r[2] for r in out}
    units = (
        t["order_reviews"]
        .where(F.col("review_score").isNotNull())
        .select("review_id", "order_id", "review_score")
        .distinct()
        .join(latest_orders(t["shop_orders"]).select("order_id", "order_purchase_timestamp"), "order_id")
        .where(F.col("order_purchase_timestamp") >= F.lit(CUT).cast("timestamp_ntz"))
    )
    labels = {(r[0], r[1]): int(r[2] <= 2) for r in units.select("review_id", "order_id", "review_score").collect()}
    assert scores.keys() == labels.keys()
    assert all(0.0 <= p <= 1.0 for p in scores.values())
    assert _auc([(scores[k], y) for k, y in labels.items()]) >= 0.60
