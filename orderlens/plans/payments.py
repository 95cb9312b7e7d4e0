"""Payment behaviour: types over time, installments, type mix, approval lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import half_up_mean, hours_between, money, money_sum
from orderlens.operators import latest_orders
from orderlens.operators.latest import CURRENT_ORDERS_CTE

TS = "order_purchase_timestamp"


def monthly_orders_by_payment_type(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct orders per purchase year, month and payment type.

    Payments are reduced to distinct (order_id, payment_type) pairs first, so
    the join gives an order row at most one row per type, however often its
    payments repeat.  Order rows go straight into the join, where a distinct
    step would move them twice; the distinct count drops their repeats.
    """
    o = orders.select("order_id", F.year(TS).alias("year"), F.month(TS).alias("month"))
    p = payments.select("order_id", "payment_type").where(F.col("order_id").isNotNull()).distinct()
    return o.join(p, "order_id").groupBy("year", "month", "payment_type").agg(F.count_distinct("order_id").alias("total"))


MONTHLY_ORDERS_BY_PAYMENT_TYPE_SQL = """
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month,
       p.payment_type, count(DISTINCT o.order_id) AS total
FROM shop_orders o JOIN payments p ON o.order_id = p.order_id
GROUP BY 1, 2, 3
"""


def orders_by_installments(payments: DataFrame, min_installments: int = 2) -> DataFrame:
    """Distinct orders per installment count, for counts of at least the minimum."""
    return (
        payments.where(F.col("payment_installments") >= min_installments)
        .groupBy("payment_installments")
        .agg(F.count_distinct("order_id").alias("total_orders"))
    )


ORDERS_BY_INSTALLMENTS_SQL = """
SELECT payment_installments, count(DISTINCT order_id) AS total_orders
FROM payments WHERE payment_installments >= 2 GROUP BY 1
"""


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Orders and value share per payment type.

    value_share divides the exact sum of the type by the exact sum over all
    rows (a scalar subquery over the small per-type result).
    """
    per_type = (
        payments.groupBy("payment_type")
        .agg(F.count_distinct("order_id").alias("orders"), F.sum(money("payment_value")).alias("_v"))
        .checkpoint(eager=True)
    )
    total = per_type.agg(F.sum("_v")).scalar()
    share = F.when(total != 0, F.col("_v").cast("double") / total.cast("double"))
    return per_type.select(
        "payment_type", "orders", F.col("_v").cast("decimal(18,2)").alias("value"), share.alias("value_share")
    )


PAYMENT_TYPE_MIX_SQL = """
WITH t AS (
  SELECT payment_type, count(DISTINCT order_id) AS orders, sum(CAST(payment_value AS DECIMAL(18,2))) AS v
  FROM payments GROUP BY 1
)
SELECT payment_type, orders, CAST(v AS DECIMAL(18,2)) AS value,
       CAST(v AS DOUBLE) / nullif(CAST(sum(v) OVER () AS DOUBLE), 0) AS value_share
FROM t
"""


def order_value_by_installments(payments: DataFrame) -> DataFrame:
    """Mean and total order value by the installment count chosen.

    Per order: value is the exact sum of its payments and installments the
    largest non-null count among its rows.  Two aggregates, both with map-side
    partial steps.
    """
    per_order = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(money_sum("payment_value").alias("v"), F.max("payment_installments").alias("payment_installments"))
    )
    agg = per_order.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("v").alias("_s"), F.count("v").alias("_n")
    )
    return agg.select(
        "payment_installments",
        "orders",
        F.col("_s").cast("decimal(18,2)").alias("total_value"),
        half_up_mean(F.col("_s"), F.col("_n")).alias("avg_order_value"),
    )


ORDER_VALUE_BY_INSTALLMENTS_SQL = """
WITH o AS (
  SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS v, max(payment_installments) AS payment_installments
  FROM payments WHERE order_id IS NOT NULL GROUP BY 1
), a AS (
  SELECT payment_installments, count(*) AS orders, sum(v) AS s, count(v) AS n FROM o GROUP BY 1
)
SELECT payment_installments, orders, CAST(s AS DECIMAL(18,2)) AS total_value,
       CAST(CASE WHEN n > 0 THEN sign(CAST(s * 100 AS HUGEINT)) * ((2 * abs(CAST(s * 100 AS HUGEINT)) + n) // (2 * n)) / 100.0 END AS DECIMAL(18,2)) AS avg_order_value
FROM a
"""


def approval_lag_by_payment_type(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Hours from purchase to payment approval, by payment type.

    Units are distinct (order_id, payment_type) pairs of current orders with
    both times, so an order paid two ways counts under both.
    """
    cur = (
        latest_orders(orders)
        .where(F.col(TS).isNotNull() & F.col("order_approved_at").isNotNull())
        .select("order_id", hours_between("order_approved_at", TS).alias("lag"))
    )
    types = payments.select("order_id", "payment_type").where(F.col("order_id").isNotNull()).distinct()
    units = cur.join(types, "order_id")
    return units.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("lag").alias("avg_lag_hours"),
        F.max("lag").alias("max_lag_hours"),
    )


APPROVAL_LAG_BY_PAYMENT_TYPE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, u AS (
  SELECT DISTINCT o.order_id, p.payment_type,
         (epoch_us(o.order_approved_at) - epoch_us(o.order_purchase_timestamp)) / 3600000000.0 AS lag
  FROM current_orders o JOIN payments p ON o.order_id = p.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_approved_at IS NOT NULL
)
SELECT payment_type, count(*) AS orders, avg(lag) AS avg_lag_hours, max(lag) AS max_lag_hours
FROM u GROUP BY 1
"""


def installment_interest_by_type(payments: DataFrame, order_items: DataFrame) -> DataFrame:
    """What installment plans add on top of the item and freight cost.

    Per order present in both payments and items: paid is the exact sum of
    payment_value, cost the exact sum of price plus freight_value (null parts
    adding nothing), premium = paid - cost.  Only orders whose non-null
    payment types are all one type are attributed, since split payments mix
    vouchers with cards; the installment count is the order's largest.  Per
    (payment_type, payment_installments): orders, paid_total, cost_total,
    premium_total, avg_premium (half-up, exact) and premium_rate =
    premium_total / cost_total as a double.  Both sides are reduced to one
    row per order before they meet.
    """
    paid = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            money_sum("payment_value").alias("paid"),
            F.max("payment_installments").alias("payment_installments"),
            F.min("payment_type").alias("payment_type"),
            F.max("payment_type").alias("_last_type"),
        )
        .where(F.col("payment_type") == F.col("_last_type"))
    )
    cost = (
        order_items.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum(F.coalesce(money("price"), F.lit(0)) + F.coalesce(money("freight_value"), F.lit(0)))
            .cast("decimal(18,2)")
            .alias("cost")
        )
    )
    j = paid.join(cost, "order_id").withColumn("premium", (F.col("paid") - F.col("cost")).cast("decimal(18,2)"))
    agg = j.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("paid").cast("decimal(18,2)").alias("paid_total"),
        F.sum("cost").cast("decimal(18,2)").alias("cost_total"),
        F.sum("premium").alias("_p"),
        F.count("premium").alias("_n"),
    )
    return agg.select(
        "payment_type",
        "payment_installments",
        "orders",
        "paid_total",
        "cost_total",
        F.col("_p").cast("decimal(18,2)").alias("premium_total"),
        half_up_mean(F.col("_p"), F.col("_n")).alias("avg_premium"),
        F.when(F.col("cost_total") != 0, F.col("_p").cast("double") / F.col("cost_total").cast("double")).alias("premium_rate"),
    )


INSTALLMENT_INTEREST_BY_TYPE_SQL = """
WITH p AS (
  SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid, max(payment_installments) AS payment_installments,
         min(payment_type) AS payment_type, max(payment_type) AS last_type
  FROM payments WHERE order_id IS NOT NULL GROUP BY 1
), c AS (
  SELECT order_id, CAST(sum(coalesce(CAST(price AS DECIMAL(18,2)), 0) + coalesce(CAST(freight_value AS DECIMAL(18,2)), 0)) AS DECIMAL(18,2)) AS cost
  FROM order_items WHERE order_id IS NOT NULL GROUP BY 1
), j AS (
  SELECT p.payment_type, p.payment_installments, p.paid, c.cost, CAST(p.paid - c.cost AS DECIMAL(18,2)) AS premium
  FROM p JOIN c USING (order_id) WHERE p.payment_type = p.last_type
), a AS (
  SELECT payment_type, payment_installments, count(*) AS orders,
         CAST(sum(paid) AS DECIMAL(18,2)) AS paid_total, CAST(sum(cost) AS DECIMAL(18,2)) AS cost_total,
         sum(premium) AS p, count(premium) AS n
  FROM j GROUP BY 1, 2
)
SELECT payment_type, payment_installments, orders, paid_total, cost_total, CAST(p AS DECIMAL(18,2)) AS premium_total,
       CAST(CASE WHEN n > 0 THEN sign(CAST(p * 100 AS HUGEINT)) * ((2 * abs(CAST(p * 100 AS HUGEINT)) + n) // (2 * n)) / 100.0 END AS DECIMAL(18,2)) AS avg_premium,
       CASE WHEN cost_total <> 0 THEN CAST(p AS DOUBLE) / CAST(cost_total AS DOUBLE) END AS premium_rate
FROM a
"""
