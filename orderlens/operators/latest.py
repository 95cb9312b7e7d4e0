"""Reduce the raw order feed to one current row per order id.

The feed carries exact repeats and earlier snapshots of the same order (for
example a "shipped" row with no delivery date before the final "delivered"
row).  The current row of an order is the one that is furthest along:

1. most non-null milestones among approval, carrier hand-off and delivery;
2. then the greatest latest milestone time (purchase time when none is set);
3. then the greatest row, comparing the declared columns in order, nulls lowest.

The rule is a total order on rows, so the result does not depend on row order
and applying it to its own output changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.schemas import schema

MILESTONES = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
ORDER_COLUMNS = tuple(f.name for f in schema("shop_orders").fields)


def progress_key(prefix: str = "") -> list[Column]:
    """Ranking columns of the current-row rule, most significant first."""
    ms = [F.col(prefix + m) for m in MILESTONES]
    filled = sum((m.isNotNull().cast("int") for m in ms), F.lit(0))
    latest = F.coalesce(F.greatest(*ms), F.col(prefix + "order_purchase_timestamp"))
    return [filled.alias("_filled"), latest.alias("_latest")]


def ranked_struct(prefix: str = "") -> Column:
    """A struct whose natural ordering is the current-row rule.

    Struct comparison in Spark goes field by field with nulls lowest, exactly
    the tie-break the rule asks for, so `max` of it picks the current row.
    """
    return F.struct(*progress_key(prefix), *[F.col(prefix + c).alias(c) for c in ORDER_COLUMNS])


def latest_orders(orders: DataFrame) -> DataFrame:
    """One current row per non-null order_id, declared columns copied unchanged.

    Each task keeps one partial winner per order before the shuffle on
    order_id, so repeated snapshots never travel and a hot order id cannot
    overload a task.  Spark plans both steps as sort aggregates, since the
    rows hold text.
    """
    best = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(ranked_struct()).alias("_best"))
    )
    return best.select(*[F.col("_best." + c).alias(c) for c in ORDER_COLUMNS])


def is_open() -> Column:
    """Whether an order is on its way: not delivered, canceled or unavailable. False without a status."""
    waiting = F.col("order_delivered_customer_date").isNull() & ~F.col("order_status").isin("canceled", "unavailable")
    return F.coalesce(waiting, F.lit(False))


# The current-row rule in plain SQL, as a CTE named current_orders over the
# shop_orders view.
CURRENT_ORDERS_CTE = """
current_orders AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
         order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY (CAST(order_approved_at IS NOT NULL AS INTEGER)
                + CAST(order_delivered_carrier_date IS NOT NULL AS INTEGER)
                + CAST(order_delivered_customer_date IS NOT NULL AS INTEGER)) DESC,
               coalesce(greatest(order_approved_at, order_delivered_carrier_date,
                                 order_delivered_customer_date), order_purchase_timestamp) DESC NULLS LAST,
               customer_id DESC NULLS LAST, order_status DESC NULLS LAST,
               order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST,
               order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST,
               order_estimated_delivery_date DESC NULLS LAST) AS rn
    FROM shop_orders WHERE order_id IS NOT NULL
  ) ranked WHERE rn = 1
)"""

LATEST_ORDERS_SQL = "WITH " + CURRENT_ORDERS_CTE + "\nSELECT * FROM current_orders"
