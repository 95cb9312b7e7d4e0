"""Orders on their way: how many at each hour, and how long they stay undelivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import whole_days
from orderlens.operators import latest_orders
from orderlens.operators.latest import CURRENT_ORDERS_CTE

TS = "order_purchase_timestamp"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
CLOSED = ("delivered", "canceled", "unavailable")


def _closed() -> Column:
    """Whether the status says that nothing more will arrive. False without a status."""
    return F.coalesce(F.col("order_status").isin(*CLOSED), F.lit(False))


def next_full_hour(c: Column) -> Column:
    """The first full hour at or after a wall-clock time."""
    past = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), F.extract(F.lit("SECOND"), c))
    zero, hour = F.expr("INTERVAL '0' HOUR"), F.expr("INTERVAL '1' HOUR")
    return c - past + F.when(past > zero, hour).otherwise(zero)


def orders_in_transit(orders: DataFrame) -> DataFrame:
    """Orders with the carrier at every full hour, from the first hand-over to the last known event.

    Each order adds one at the first full hour after its hand-over and takes
    one away at the first after its delivery; the running sum is the number
    under way.  Orders are reduced to one row per hour before anything is
    sorted, and the sum runs within days that start from the total of
    earlier days.
    """
    sent = latest_orders(orders).where(
        F.col(CARRIER).isNotNull()
        & F.when(F.col(DELIVERED).isNull(), ~_closed()).otherwise(F.col(DELIVERED) > F.col(CARRIER))
    )
    moves = F.array(
        F.struct(next_full_hour(F.col(CARRIER)).alias("hour"), F.lit(1).alias("change")),
        F.struct(next_full_hour(F.col(DELIVERED)).alias("hour"), F.lit(-1).alias("change")),
    )
    changes = (
        sent.select(F.inline(moves)).where(F.col("hour").isNotNull()).groupBy("hour").agg(F.sum("change").alias("change")).checkpoint()
    )
    span = changes.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    hours = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL '1' HOUR"))).alias("hour"))
    filled = hours.join(changes, "hour", "left").select("hour", F.to_date("hour").alias("day"), F.coalesce("change", F.lit(0)).alias("change"))
    # One row per day of the calendar, so this window stays small.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = filled.groupBy("day").agg(F.sum("change").alias("change"))
    carried = days.select("day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    running = filled.withColumn("running", F.sum("change").over(within)).join(carried, "day")
    return running.select("hour", (F.col("carried") + F.col("running")).alias("orders"))


ORDERS_IN_TRANSIT_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, sent AS (
  SELECT order_delivered_carrier_date AS s, order_delivered_customer_date AS e
  FROM current_orders
  WHERE order_delivered_carrier_date IS NOT NULL
    AND CASE WHEN order_delivered_customer_date IS NULL
             THEN coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
             ELSE order_delivered_customer_date > order_delivered_carrier_date END
), hours AS (
  SELECT unnest(generate_series(date_trunc('hour', min(s)), max(greatest(s, e)) + INTERVAL 59 MINUTE + INTERVAL 59 SECOND, INTERVAL 1 HOUR)) AS hour
  FROM sent
)
SELECT hour, (SELECT count(*) FROM sent WHERE s <= hour AND (e IS NULL OR e > hour)) AS orders
FROM hours WHERE hour >= (SELECT min(s) FROM sent)
"""


def delivery_survival(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state, the share of orders still undelivered after each day.

    A Kaplan-Meier estimate: an order still open counts as undelivered for as
    long as it has been watched, and then leaves the orders at risk without
    counting as delivered.  Orders are reduced to one row per state and
    duration first, so the windows hold one row per day.
    """
    states = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    current = latest_orders(orders).select("customer_id", "order_status", TS, DELIVERED)
    as_of = current.agg(F.max(F.greatest(TS, DELIVERED))).scalar()
    arrived = F.col(DELIVERED).isNotNull()
    watched = current.where(F.col(TS).isNotNull() & F.when(arrived, F.col(DELIVERED) >= F.col(TS)).otherwise(~_closed()))
    lasted = watched.select(
        "customer_id", arrived.cast("int").alias("arrived"), whole_days(F.coalesce(F.col(DELIVERED), as_of), F.col(TS)).alias("day")
    )
    ends = (
        lasted.join(states, "customer_id", "left")
        .groupBy("customer_state", "day")
        .agg(F.count(F.lit(1)).alias("ended"), F.sum("arrived").alias("delivered"))
        .checkpoint()
    )
    days = ends.groupBy("customer_state").agg(F.max("day").alias("last"))
    every = days.select("customer_state", F.explode(F.sequence(F.lit(0), "last")).alias("day"))
    same = every["customer_state"].eqNullSafe(ends["customer_state"]) & (every["day"] == ends["day"])
    filled = every.join(ends, same, "left").select(
        every["customer_state"], every["day"], *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ended", "delivered")]
    )
    state = Window.partitionBy("customer_state")
    at_risk = F.sum("ended").over(state.orderBy(F.desc("day")))
    counted = filled.withColumn("at_risk", at_risk)
    share = F.product(1 - F.col("delivered") / F.col("at_risk")).over(state.orderBy("day"))
    return counted.select("customer_state", "day", "at_risk", "delivered", share.alias("undelivered_share"))


DELIVERY_SURVIVAL_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, people AS (
  SELECT customer_id, min(customer_state) AS customer_state FROM customers GROUP BY 1
), lasted AS (
  SELECT p.customer_state, order_delivered_customer_date IS NOT NULL AS arrived,
         (epoch_us(coalesce(order_delivered_customer_date,
                            (SELECT max(greatest(order_purchase_timestamp, order_delivered_customer_date)) FROM current_orders)))
          - epoch_us(order_purchase_timestamp)) // 86400000000 AS d
  FROM current_orders o LEFT JOIN people p ON p.customer_id = o.customer_id
  WHERE order_purchase_timestamp IS NOT NULL
    AND CASE WHEN order_delivered_customer_date IS NULL
             THEN coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
             ELSE order_delivered_customer_date >= order_purchase_timestamp END
), days AS (
  SELECT customer_state, unnest(range(max(d) + 1)) AS day FROM lasted GROUP BY 1
), counted AS (
  SELECT days.customer_state, day, count(*) FILTER (d >= day) AS at_risk, count(*) FILTER (d = day AND arrived) AS delivered
  FROM days JOIN lasted ON lasted.customer_state IS NOT DISTINCT FROM days.customer_state GROUP BY 1, 2
)
SELECT customer_state, CAST(day AS INTEGER) AS day, at_risk, delivered,
       product(1 - delivered / at_risk) OVER (PARTITION BY customer_state ORDER BY day) AS undelivered_share
FROM counted
"""
