"""Seller performance: scorecard, carrier hand-off delays, interstate flows.

Item rows are skewed: one house seller holds a large share of them.  Every
per-seller result is therefore reduced with map-side partial aggregation
before its shuffle, and per-order facts are joined on order_id (not on
seller), so the hot seller never concentrates a join in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import hours_between, money_sum, whole_days
from orderlens.operators import latest_orders
from orderlens.operators.latest import CURRENT_ORDERS_CTE

TS = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
CARRIER = "order_delivered_carrier_date"


def seller_scorecard(
    order_items: DataFrame, orders: DataFrame, order_reviews: DataFrame, sellers: DataFrame
) -> DataFrame:
    """One row per seller: volume, revenue, freight, delivery, lateness, reviews.

    Items are read once: they are reduced to one partial row per
    (seller, order), per-order facts (current delivery, review sums) are
    joined onto those on order_id, and a single aggregate per seller
    finishes every measure.  The hot house seller is split across tasks by
    the partial aggregation, and the joins are keyed on order_id.
    """
    per_pair = (
        order_items.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("_items"),
            F.sum(F.col("price").cast("decimal(18,2)")).alias("_rev"),
            F.sum(F.col("freight_value").cast("decimal(18,2)")).alias("_fr"),
        )
    )
    cur = latest_orders(orders).select(
        "order_id",
        F.when(F.col(DELIVERED).isNotNull(), whole_days(DELIVERED, TS)).alias("days"),
        F.when(F.col(DELIVERED).isNotNull() & F.col(ESTIMATED).isNotNull(), F.col(DELIVERED) > F.col(ESTIMATED))
        .alias("late"),
    )
    review_sums = (
        order_reviews.select("review_id", "order_id", "review_score")
        .distinct()
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("rs"), F.count("review_score").alias("rn"))
    )
    facts = per_pair.join(cur, "order_id", "left").join(review_sums, "order_id", "left")
    agg = facts.groupBy("seller_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("_items").cast("long").alias("items"),
        F.sum("_rev").cast("decimal(18,2)").alias("revenue"),
        F.sum("_fr").cast("decimal(18,2)").alias("freight"),
        F.avg("days").alias("avg_delivery_days"),
        F.avg(F.col("late").cast("double")).alias("late_share"),
        F.try_divide(F.sum("rs").cast("double"), F.sum("rn")).cast("double").alias("avg_review_score"),
    )
    states = (
        sellers.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.min("seller_state").alias("seller_state"))
    )
    return agg.join(states, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        "orders",
        "items",
        "revenue",
        "freight",
        "avg_delivery_days",
        "late_share",
        "avg_review_score",
    )


SELLER_SCORECARD_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, i AS (SELECT * FROM order_items WHERE seller_id IS NOT NULL),
v AS (
  SELECT seller_id, count(DISTINCT order_id) AS orders, count(*) AS items,
         CAST(sum(CAST(price AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
         CAST(sum(CAST(freight_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS freight
  FROM i GROUP BY 1
), pr AS (SELECT DISTINCT seller_id, order_id FROM i WHERE order_id IS NOT NULL),
d AS (
  SELECT pr.seller_id,
         avg(CASE WHEN o.order_delivered_customer_date IS NOT NULL THEN
             trunc((epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400000000.0) END) AS avg_delivery_days,
         avg(CASE WHEN o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL THEN
             CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1.0 ELSE 0.0 END END) AS late_share
  FROM pr JOIN current_orders o ON pr.order_id = o.order_id GROUP BY 1
), r AS (
  SELECT pr.seller_id, avg(u.review_score) AS avg_review_score
  FROM pr JOIN (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews) u ON pr.order_id = u.order_id
  GROUP BY 1
), st AS (SELECT seller_id, min(seller_state) AS seller_state FROM sellers GROUP BY 1)
SELECT v.seller_id, st.seller_state, v.orders, v.items, v.revenue, v.freight,
       d.avg_delivery_days, d.late_share, r.avg_review_score
FROM v LEFT JOIN st USING (seller_id) LEFT JOIN d USING (seller_id) LEFT JOIN r USING (seller_id)
"""


def seller_handoff_delays(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """How often and how late each seller hands items to the carrier past its deadline.

    One pass over the items: each row is left-joined to its current order's
    carrier date and counts as a unit when both dates are present, so sellers
    with no units still appear with 0.
    """
    cur = latest_orders(orders).where(F.col(CARRIER).isNotNull()).select("order_id", CARRIER)
    rows = (
        order_items.where(F.col("seller_id").isNotNull())
        .select("seller_id", "order_id", "shipping_limit_date")
        .join(cur, "order_id", "left")
    )
    unit = F.col("shipping_limit_date").isNotNull() & F.col(CARRIER).isNotNull()
    late = unit & (F.col(CARRIER) > F.col("shipping_limit_date"))
    agg = rows.groupBy("seller_id").agg(
        F.count_if(unit).alias("items"),
        F.count_if(late).alias("late_handoffs"),
        F.avg(F.when(late, hours_between(CARRIER, "shipping_limit_date"))).alias("avg_hours_late"),
    )
    return agg.select(
        "seller_id",
        "items",
        "late_handoffs",
        F.when(F.col("items") > 0, F.col("late_handoffs") / F.col("items")).cast("double").alias("late_share"),
        "avg_hours_late",
    )


SELLER_HANDOFF_DELAYS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, s AS (SELECT DISTINCT seller_id FROM order_items WHERE seller_id IS NOT NULL),
u AS (
  SELECT i.seller_id, i.shipping_limit_date AS lim, o.order_delivered_carrier_date AS car
  FROM order_items i JOIN current_orders o ON i.order_id = o.order_id
  WHERE i.seller_id IS NOT NULL AND i.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
), a AS (
  SELECT seller_id, count(*) AS items, count(*) FILTER (WHERE car > lim) AS late_handoffs,
         avg(CASE WHEN car > lim THEN (epoch_us(car) - epoch_us(lim)) / 3600000000.0 END) AS avg_hours_late
  FROM u GROUP BY 1
)
SELECT s.seller_id, coalesce(a.items, 0) AS items, coalesce(a.late_handoffs, 0) AS late_handoffs,
       CASE WHEN coalesce(a.items, 0) > 0 THEN CAST(a.late_handoffs AS DOUBLE) / a.items END AS late_share,
       a.avg_hours_late
FROM s LEFT JOIN a USING (seller_id)
"""


def interstate_flows(
    order_items: DataFrame, sellers: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Item flows between seller state and customer state: volume and mean freight."""
    cur = latest_orders(orders).select("order_id", "customer_id")
    j = (
        order_items.select("order_id", "seller_id", "freight_value")
        .join(sellers.select("seller_id", "seller_state"), "seller_id")
        .join(cur, "order_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
    )
    return j.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.avg("freight_value").alias("avg_freight"),
    )


INTERSTATE_FLOWS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT s.seller_state, c.customer_state, count(*) AS items, count(DISTINCT i.order_id) AS orders,
       avg(i.freight_value) AS avg_freight
FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id
JOIN current_orders o ON i.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2
"""


def seller_monthly_review_trend(order_items: DataFrame, orders: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Review scores per seller and purchase month, to spot sellers slipping.

    Units are distinct (review_id, order_id, review_score) rows with a score,
    attributed to every seller with an item in the order, dated by the
    current order's purchase month.  Per (seller_id, year, month): reviews,
    avg_score and low_share (score 1 or 2).  Sellers are attached through
    distinct (seller, order) pairs, so a large basket counts a review once
    per seller.
    """
    pairs = (
        order_items.where(F.col("seller_id").isNotNull() & F.col("order_id").isNotNull())
        .select("seller_id", "order_id")
        .distinct()
    )
    cur = latest_orders(orders).where(F.col(TS).isNotNull()).select("order_id", TS)
    units = (
        order_reviews.where(F.col("review_score").isNotNull())
        .select("review_id", "order_id", "review_score")
        .distinct()
    )
    j = units.join(cur, "order_id").join(pairs, "order_id")
    return j.groupBy("seller_id", F.year(TS).alias("year"), F.month(TS).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        F.avg((F.col("review_score") <= 2).cast("double")).alias("low_share"),
    )


SELLER_MONTHLY_REVIEW_TREND_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
pr AS (SELECT DISTINCT seller_id, order_id FROM order_items WHERE seller_id IS NOT NULL AND order_id IS NOT NULL),
u AS (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews WHERE review_score IS NOT NULL)
SELECT pr.seller_id, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month,
       count(*) AS reviews, avg(u.review_score) AS avg_score,
       avg(CASE WHEN u.review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM u JOIN current_orders o ON u.order_id = o.order_id JOIN pr ON u.order_id = pr.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""
