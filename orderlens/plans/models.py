"""Learned scores: late-delivery risk at purchase time, poor-review risk, and delivery promises.

All are pyspark.ml pipelines trained on orders purchased before a cutoff
and applied to orders from the cutoff on, so training never sees the
period it is evaluated on.  Features are built with joins and aggregates per
order (never per item pair), then assembled into one vector per row.
"""

from __future__ import annotations

import logging
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import days_between, haversine_km
from orderlens.operators import latest_orders
from orderlens.plans.places import zip_centroids

TS = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
CUTOFF = "2018-06-01"
KEPT_SHARE = 0.9  # of delivery promises

log = logging.getLogger(__name__)

# Facts known when the order is placed.
PURCHASE_FEATURES = [
    "promised_days",
    "purchase_month",
    "purchase_dow",
    "purchase_hour",
    "n_items",
    "n_sellers",
    "price_total",
    "freight_total",
    "freight_ratio",
    "weight_total",
    "mean_km",
    "max_km",
    "cust_lat",
    "cust_lng",
    "same_state",
    "state_idx",
    "seller_state_idx",
]

# Facts known once the order has been delivered (for the review model).
DELIVERY_FEATURES = ["delivery_days", "days_late", "is_late", "delivered", "approval_hours", "status_idx"]


def purchase_features(
    current: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """One row per current order with the facts known at purchase time."""
    cent = zip_centroids(geolocation).select("zip_code_prefix", "lat", "lng")
    weights = products.groupBy("product_id").agg(F.min("product_weight_g").alias("w"))
    cust = (
        customers.groupBy("customer_id")
        .agg(F.min("customer_state").alias("customer_state"), F.min("customer_zip_code_prefix").alias("cz"))
        .join(cent.withColumnRenamed("zip_code_prefix", "cz"), "cz", "left")
        .select("customer_id", "customer_state", "cz", F.col("lat").alias("cust_lat"), F.col("lng").alias("cust_lng"))
    )
    sell = (
        sellers.groupBy("seller_id")
        .agg(F.min("seller_state").alias("seller_state"), F.min("seller_zip_code_prefix").alias("sz"))
        .join(cent.withColumnRenamed("zip_code_prefix", "sz"), "sz", "left")
        .select("seller_id", "seller_state", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    )
    orders = current.select("order_id", "customer_id", TS, ESTIMATED).join(cust, "customer_id", "left")
    lines = (
        order_items.select("order_id", "seller_id", "product_id", "price", "freight_value")
        .join(weights, "product_id", "left")
        .join(sell, "seller_id", "left")
        .join(orders.select("order_id", "cust_lat", "cust_lng", "customer_state"), "order_id")
    )
    km = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("cust_lat"), F.col("cust_lng"))
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("seller_id").alias("n_sellers"),
        F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"),
        F.sum("w").alias("weight_total"),
        F.avg(km).alias("mean_km"),
        F.max(km).alias("max_km"),
        F.max((F.col("seller_state") == F.col("customer_state")).cast("double")).alias("same_state"),
        F.min("seller_state").alias("seller_state"),
    )
    return orders.join(per_order, "order_id", "left").select(
        "order_id",
        TS,
        "customer_state",
        "seller_state",
        days_between(ESTIMATED, TS).alias("promised_days"),
        F.month(TS).cast("double").alias("purchase_month"),
        F.dayofweek(TS).cast("double").alias("purchase_dow"),
        F.hour(TS).cast("double").alias("purchase_hour"),
        F.col("n_items").cast("double"),
        F.col("n_sellers").cast("double"),
        "price_total",
        "freight_total",
        F.try_divide(F.col("freight_total"), F.col("price_total")).alias("freight_ratio"),
        "weight_total",
        "mean_km",
        "max_km",
        "cust_lat",
        "cust_lng",
        "same_state",
    )


def _pipeline(
    categoricals: list[tuple[str, str]], numeric: list[str], label: str, seed: int, max_iter: int
) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=o, handleInvalid="keep") for c, o in categoricals]
    assembler = VectorAssembler(inputCols=numeric, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol=label, featuresCol="features", maxIter=max_iter, maxDepth=5, stepSize=0.1, seed=seed)
    return Pipeline(stages=[*indexers, assembler, gbt])


def _fill(df: DataFrame, cols: list[str]) -> DataFrame:
    # Trees split on the sentinel; a missing fact becomes its own branch.
    return df.fillna(-1.0, subset=[c for c in cols if c in df.columns])


def auc(scored: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve of `score` against a 0/1 `label`."""
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return ev.evaluate(scored.select(F.col(score).cast("double"), F.col(label).cast("double")))


def _save(model: PipelineModel, metrics: DataFrame, model_dir: str) -> None:
    model.write().overwrite().save(os.path.join(model_dir, "model"))
    metrics.write.mode("overwrite").parquet(os.path.join(model_dir, "metrics"))
    for row in metrics.collect():
        log.info("%s %s = %.4f (cutoff %s)", model_dir, row["metric"], row["value"], row["cutoff"])


def saved_metrics(spark, model_dir: str) -> DataFrame:
    """The metrics stored next to a saved model, of held-out orders."""
    return spark.read.parquet(os.path.join(model_dir, "metrics"))


def load_model(model_dir: str) -> PipelineModel:
    """The saved pipeline, ready to score new feature rows."""
    return PipelineModel.load(os.path.join(model_dir, "model"))


def late_delivery_model(
    orders: DataFrame,
    order_items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    geolocation: DataFrame,
    model_dir: str,
    cutoff: str = CUTOFF,
    max_iter: int = 40,
) -> DataFrame:
    """Train on delivered orders before `cutoff`; score those from it on.

    Label: delivered strictly after the estimated date.  Only facts known at
    purchase are used.  The fitted pipeline and a metrics table (held-out
    area under the ROC curve) are saved under `model_dir`.
    """
    cur = (
        latest_orders(orders)
        .where((F.col("order_status") == "delivered") & F.col(DELIVERED).isNotNull() & F.col(ESTIMATED).isNotNull())
        .checkpoint()
    )
    cut = F.lit(cutoff).cast("timestamp_ntz")
    labels = cur.select("order_id", (F.col(DELIVERED) > F.col(ESTIMATED)).cast("double").alias("late"))
    feats = purchase_features(cur, order_items, products, customers, sellers, geolocation).join(labels, "order_id")
    numeric = [c for c in PURCHASE_FEATURES if c not in ("state_idx", "seller_state_idx")]
    # Indexers, the booster and scoring each read the features: build them once.
    feats = _fill(feats, numeric).checkpoint(eager=True)
    train = feats.where(F.col(TS) < cut)
    test = feats.where(F.col(TS) >= cut)
    pipe = _pipeline(
        [("customer_state", "state_idx"), ("seller_state", "seller_state_idx")],
        numeric + ["state_idx", "seller_state_idx"],
        "late",
        seed=11,
        max_iter=max_iter,
    )
    model = pipe.fit(train)
    scored = model.transform(test).select(
        "order_id", vector_to_array("probability")[1].alias("p_late"), "late"
    ).checkpoint(eager=True)
    metrics = scored.sparkSession.createDataFrame(
        [("heldout_auc", auc(scored, "p_late", "late"), cutoff)], "metric string, value double, cutoff string"
    )
    _save(model, metrics, model_dir)
    return scored.select("order_id", "p_late")


def low_review_model(
    order_reviews: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    geolocation: DataFrame,
    model_dir: str,
    cutoff: str = CUTOFF,
    max_iter: int = 40,
) -> DataFrame:
    """Score reviews for the risk of a poor score (1 or 2).

    Units are distinct (review, order, score) rows joined to current orders.
    Features are order, delivery, item and customer facts, never the score
    or review text.  Trained before `cutoff`, applied from it on.
    """
    cur = latest_orders(orders).checkpoint()
    units = (
        order_reviews.where(F.col("review_score").isNotNull())
        .select("review_id", "order_id", "review_score")
        .distinct()
        .join(cur.select("order_id"), "order_id")
        .select("review_id", "order_id", (F.col("review_score") <= 2).cast("double").alias("low"))
    )
    base = purchase_features(cur, order_items, products, customers, sellers, geolocation)
    delivery = cur.select(
        "order_id",
        "order_status",
        days_between(DELIVERED, TS).alias("delivery_days"),
        days_between(DELIVERED, ESTIMATED).alias("days_late"),
        (F.col(DELIVERED) > F.col(ESTIMATED)).cast("double").alias("is_late"),
        F.col(DELIVERED).isNotNull().cast("double").alias("delivered"),
        (days_between("order_approved_at", TS) * 24).alias("approval_hours"),
    )
    cut = F.lit(cutoff).cast("timestamp_ntz")
    feats = units.join(base, "order_id").join(delivery, "order_id")
    numeric = [
        c for c in PURCHASE_FEATURES + DELIVERY_FEATURES if c not in ("state_idx", "seller_state_idx", "status_idx")
    ]
    # Indexers, the booster and scoring each read the features: build them once.
    feats = _fill(feats, numeric).checkpoint(eager=True)
    train = feats.where(F.col(TS) < cut)
    test = feats.where(F.col(TS) >= cut)
    pipe = _pipeline(
        [("customer_state", "state_idx"), ("seller_state", "seller_state_idx"), ("order_status", "status_idx")],
        numeric + ["state_idx", "seller_state_idx", "status_idx"],
        "low",
        seed=13,
        max_iter=max_iter,
    )
    model = pipe.fit(train)
    scored = model.transform(test).select(
        "review_id", "order_id", vector_to_array("probability")[1].alias("p_low"), "low"
    ).checkpoint(eager=True)
    metrics = scored.sparkSession.createDataFrame(
        [("heldout_auc", auc(scored, "p_low", "low"), cutoff)], "metric string, value double, cutoff string"
    )
    _save(model, metrics, model_dir)
    return scored.select("review_id", "order_id", "p_low")


def _promise_quality(scored: DataFrame, cutoff: str) -> DataFrame:
    """How many delivered orders kept the promise, and its mean cost beside that of the date they were given."""

    def cost(promise: str) -> Column:
        late = F.col("days") - F.col(promise)
        return F.avg(F.when(late > 0, late * KEPT_SHARE).otherwise(late * (KEPT_SHARE - 1)))

    known = scored.where("days IS NOT NULL AND given_days IS NOT NULL AND order_status = 'delivered'")
    sums = known.agg(
        F.avg((F.col("days") <= F.col("promised_days")).cast("double")).alias("kept_share"),
        F.try_divide(cost("promised_days"), cost("given_days")).alias("cost_ratio"),
    )
    return sums.unpivot([], ["kept_share", "cost_ratio"], "metric", "value").withColumn("cutoff", F.lit(cutoff))


def promised_date_model(
    orders: DataFrame,
    order_items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    geolocation: DataFrame,
    model_dir: str,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Promise each order from `cutoff` on a number of days that about nine in ten orders keep.

    A linear model learns the logarithm of delivery days from the distance to
    the sellers, the customer's state and the month.  Nine tenths of past
    orders arrive within `margin` times the expected days; that margin is the
    last stage of the saved pipeline, so a loaded model gives promises
    directly.  The metrics are the share of newer delivered orders that kept
    the promise, and the promise's cost divided by that of the date they were
    given, where a day late costs nine times a day early.
    """
    cur = latest_orders(orders).checkpoint()
    times = cur.select(
        "order_id", "order_status", days_between(DELIVERED, TS).alias("days"), days_between(ESTIMATED, TS).alias("given_days")
    )
    known = purchase_features(cur, order_items, products, customers, sellers, geolocation)
    feats = (
        known.select("order_id", TS, "customer_state", "purchase_month", F.sqrt("mean_km").alias("root_km"))
        .withColumn("no_distance", F.col("root_km").isNull().cast("double"))
        .fillna(0.0, subset=["root_km"])
        .join(times, "order_id")
        .checkpoint()
    )
    cut = F.lit(cutoff).cast("timestamp_ntz")
    past = feats.where((F.col(TS) < cut) & (F.col("order_status") == "delivered") & (F.col("days") > 0))

    index = StringIndexer(inputCol="customer_state", outputCol="state", handleInvalid="keep")
    flags = OneHotEncoder(inputCols=["state", "purchase_month"], outputCols=["in_state", "in_month"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["root_km", "no_distance", "in_state", "in_month"], outputCol="features")
    line = LinearRegression(labelCol="log_days", regParam=0.01)
    fitted = Pipeline(stages=[index, flags, assembler, line]).fit(past.withColumn("log_days", F.log("days")))
    over = F.col("days") / F.exp("prediction")
    margin = fitted.transform(past).agg(F.percentile_approx(over, KEPT_SHARE, 10_000)).first()[0]
    promise = SQLTransformer(statement=f"SELECT *, exp(prediction) * {margin!r}D AS promised_days FROM __THIS__")
    model = PipelineModel([*fitted.stages, promise])
    scored = model.transform(feats.where(F.col(TS) >= cut))
    scored = scored.select("order_id", "promised_days", "order_status", "days", "given_days").checkpoint()
    _save(model, _promise_quality(scored, cutoff), model_dir)
    return scored.select("order_id", "promised_days")
