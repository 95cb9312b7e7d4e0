"""The wide order table, and what free-shipping offers would cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import MONEY, money_sum, whole_days
from orderlens.operators import drop_exact_repeats, latest_orders
from orderlens.operators.latest import CURRENT_ORDERS_CTE

TS = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"

# Smallest basket values to try, in whole units of money.
THRESHOLDS = tuple(range(50, 501, 50))


def _total(column: str, name: str):
    """Exact sum of a money column in which nulls add nothing."""
    return F.coalesce(money_sum(column), F.lit(0).cast(MONEY)).alias(name)


def _people(customers: DataFrame) -> DataFrame:
    """The smallest person id and state of each customer_id."""
    return customers.groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("customer_unique_id"), F.min("customer_state").alias("customer_state")
    )


def _baskets(order_items: DataFrame) -> DataFrame:
    """Items, sellers and exact totals of each order; exact repeated rows count once."""
    return (
        drop_exact_repeats(order_items)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("seller_id").alias("sellers"),
            _total("price", "items_value"),
            _total("freight_value", "freight"),
        )
    )


def order_facts(
    orders: DataFrame, customers: DataFrame, order_items: DataFrame, payments: DataFrame, order_reviews: DataFrame
) -> DataFrame:
    """One row per current order with its customer, items, payments, delivery and mean review score.

    Exact repeated rows count once.  Each table is reduced to one row per
    order (or customer) before the joins, so their rows never multiply.
    Orders without items or payments have counts and sums of zero.
    """
    paid = drop_exact_repeats(payments).groupBy("order_id").agg(_total("payment_value", "paid"))
    scores = drop_exact_repeats(order_reviews).groupBy("order_id").agg(F.avg("review_score").alias("review_score"))
    none = F.lit(0).cast("long")
    free = F.lit(0).cast(MONEY)
    return (
        latest_orders(orders)
        .join(_people(customers), "customer_id", "left")
        .join(_baskets(order_items), "order_id", "left")
        .join(paid, "order_id", "left")
        .join(scores, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            TS,
            "customer_unique_id",
            "customer_state",
            F.coalesce("items", none).alias("items"),
            F.coalesce("sellers", none).alias("sellers"),
            F.coalesce("items_value", free).alias("items_value"),
            F.coalesce("freight", free).alias("freight"),
            F.coalesce("paid", free).alias("paid"),
            whole_days(DELIVERED, TS).alias("delivery_days"),
            whole_days(DELIVERED, ESTIMATED).alias("days_vs_estimate"),
            "review_score",
        )
    )


_PEOPLE_SQL = """
people AS (
  SELECT customer_id, min(customer_unique_id) AS customer_unique_id, min(customer_state) AS customer_state
  FROM customers GROUP BY 1)"""

_BASKETS_SQL = """
baskets AS (
  SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers,
         coalesce(sum(CAST(price AS DECIMAL(18,2))), 0) AS items_value,
         coalesce(sum(CAST(freight_value AS DECIMAL(18,2))), 0) AS freight
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1)"""

_DAYS = "CAST(trunc((epoch_us(order_delivered_customer_date) - epoch_us({})) / 86400000000.0) AS INTEGER)"

ORDER_FACTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {_PEOPLE_SQL}, {_BASKETS_SQL},
paid AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid
         FROM (SELECT DISTINCT * FROM payments) GROUP BY 1),
scores AS (SELECT order_id, avg(review_score) AS review_score FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1)
SELECT o.order_id, order_status, order_purchase_timestamp, customer_unique_id, customer_state,
       coalesce(items, 0) AS items, coalesce(sellers, 0) AS sellers, coalesce(items_value, 0) AS items_value,
       coalesce(freight, 0) AS freight, coalesce(paid, 0) AS paid,
       {_DAYS.format("order_purchase_timestamp")} AS delivery_days,
       {_DAYS.format("order_estimated_delivery_date")} AS days_vs_estimate, review_score
FROM current_orders o LEFT JOIN people USING (customer_id) LEFT JOIN baskets b ON b.order_id = o.order_id
LEFT JOIN paid p ON p.order_id = o.order_id LEFT JOIN scores s ON s.order_id = o.order_id
"""


def free_shipping_thresholds(
    orders: DataFrame, customers: DataFrame, order_items: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Per customer state and basket value: orders that would ship free from it on, and their freight.

    Orders with items count, whatever their status.  All thresholds are
    counted in one aggregate per state, so no order is copied per threshold.
    """
    baskets = _baskets(order_items).select("order_id", "items_value", "freight")
    people = _people(customers).select("customer_id", "customer_state")
    free = [F.col("items_value") >= t for t in thresholds]
    counts = [
        F.struct(
            F.lit(t).alias("threshold"),
            F.count_if(ships_free).alias("free_orders"),
            F.coalesce(F.sum(F.when(ships_free, F.col("freight"))), F.lit(0)).cast(MONEY).alias("freight_waived"),
        )
        for t, ships_free in zip(thresholds, free)
    ]
    return (
        latest_orders(orders)
        .select("order_id", "customer_id")
        .join(baskets, "order_id")
        .join(people, "customer_id", "left")
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"), F.array(*counts).alias("counts"))
        .select("customer_state", "orders", F.inline("counts"))
        .select("customer_state", "threshold", "orders", "free_orders", "freight_waived")
    )


FREE_SHIPPING_THRESHOLDS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {_PEOPLE_SQL}, {_BASKETS_SQL}
SELECT customer_state, CAST(threshold AS INTEGER) AS threshold, count(*) AS orders,
       count(*) FILTER (items_value >= threshold) AS free_orders,
       CAST(coalesce(sum(freight) FILTER (items_value >= threshold), 0) AS DECIMAL(18,2)) AS freight_waived
FROM current_orders o JOIN baskets b ON b.order_id = o.order_id LEFT JOIN people USING (customer_id),
     range(50, 501, 50) t(threshold)
GROUP BY 1, 2
"""
