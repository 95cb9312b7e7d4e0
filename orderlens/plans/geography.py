"""Regional demand: orders and customers per state, shares and monthly growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import month_start

TS = "order_purchase_timestamp"


def customer_orders(
    customers: DataFrame, orders: DataFrame, *order_cols: str, placed: DataFrame | None = None
) -> DataFrame:
    """Inner join of customers and orders on customer_id: every matching pair.

    Orders is written first so the customers side is the one Spark may
    broadcast when its runtime size allows; otherwise both sides shuffle on
    customer_id.  Only the state is taken from customers.  A caller with several
    analyses of the same tables joins them once and passes that as `placed`.
    """
    if placed is not None:
        return placed.select(*order_cols, "customer_state")
    o = orders.select("customer_id", *order_cols)
    c = customers.select("customer_id", "customer_state")
    return o.join(c, "customer_id")


def monthly_orders_by_state(
    customers: DataFrame, orders: DataFrame, placed: DataFrame | None = None
) -> DataFrame:
    """Orders per customer state, purchase month and year (not chronological).

    Counts joined rows with a non-null order_id; months with no orders have no
    row.  Sorted by state, month, then year, all ascending with nulls last.
    """
    j = customer_orders(customers, orders, "order_id", TS, placed=placed)
    return (
        j.groupBy("customer_state", F.month(TS).alias("month"), F.year(TS).alias("year"))
        .agg(F.count("order_id").alias("no_of_orders"))
        .orderBy(
            F.col("customer_state").asc_nulls_last(),
            F.col("month").asc_nulls_last(),
            F.col("year").asc_nulls_last(),
        )
    )


MONTHLY_ORDERS_BY_STATE_SQL = """
SELECT c.customer_state,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month,
       CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       count(o.order_id) AS no_of_orders
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2, 3 ORDER BY 1 NULLS LAST, 2 NULLS LAST, 3 NULLS LAST
"""


def customers_by_state(customers: DataFrame) -> DataFrame:
    """Customer records (non-null customer_id) per state, largest first."""
    return (
        customers.groupBy("customer_state")
        .agg(F.count("customer_id").alias("total_customers"))
        .orderBy(F.col("total_customers").desc(), F.col("customer_state").asc_nulls_last())
    )


CUSTOMERS_BY_STATE_SQL = """
SELECT customer_state, count(customer_id) AS total_customers
FROM customers GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""


def state_order_share(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Joined order rows per state and each state's share of all of them."""
    per_state = (
        customer_orders(customers, orders, "order_id")
        .groupBy("customer_state")
        .agg(F.count("order_id").alias("orders"))
        .checkpoint(eager=True)
    )
    total = per_state.agg(F.sum("orders")).scalar()
    return per_state.select(
        "customer_state", "orders", F.try_divide(F.col("orders"), total).cast("double").alias("share")
    )


STATE_ORDER_SHARE_SQL = """
WITH s AS (
  SELECT c.customer_state, count(o.order_id) AS orders
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id GROUP BY 1
)
SELECT customer_state, orders, CAST(orders AS DOUBLE) / nullif(sum(orders) OVER (), 0) AS share FROM s
"""


def monthly_growth_by_state(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Month-over-month change in orders per state, empty months included.

    Each state gets every month from the first to the last purchase month
    overall.  The grid is built per state with `sequence` over the global
    bounds (a scalar subquery), so no cross join is planned; the aggregated
    state-month table is small and bounded by states times calendar months.
    """
    j = customer_orders(customers, orders, "order_id", TS).where(
        F.col("customer_state").isNotNull() & F.col(TS).isNotNull()
    )
    # Read four times below (bounds, states, grid join): materialise the small
    # aggregate once so the order-customer join runs once.
    monthly = (
        j.groupBy("customer_state", month_start(TS).alias("month_start"))
        .agg(F.count("order_id").alias("orders"))
        .checkpoint(eager=True)
    )
    lo = monthly.agg(F.min("month_start")).scalar()
    hi = monthly.agg(F.max("month_start")).scalar()
    grid = (
        monthly.select("customer_state")
        .distinct()
        .select("customer_state", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    )
    full = grid.join(monthly, ["customer_state", "month_start"], "left").select(
        "customer_state", "month_start", F.coalesce("orders", F.lit(0)).cast("long").alias("orders")
    )
    w = Window.partitionBy("customer_state").orderBy("month_start")
    prev = F.lag("orders").over(w)
    return full.select(
        "customer_state",
        "month_start",
        "orders",
        prev.alias("prev_orders"),
    ).select(
        "*",
        F.try_divide((F.col("orders") - F.col("prev_orders")) * 100, F.col("prev_orders"))
        .cast("double")
        .alias("growth_pct"),
    )


MONTHLY_GROWTH_BY_STATE_SQL = """
WITH j AS (
  SELECT c.customer_state, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month_start, o.order_id
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_state IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
), m AS (
  SELECT customer_state, month_start, count(order_id) AS orders FROM j GROUP BY 1, 2
), months AS (
  SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM m
), grid AS (
  SELECT s.customer_state, months.month_start FROM (SELECT DISTINCT customer_state FROM m) s, months
), f AS (
  SELECT g.customer_state, g.month_start, coalesce(m.orders, 0) AS orders
  FROM grid g LEFT JOIN m USING (customer_state, month_start)
), l AS (
  SELECT *, lag(orders) OVER (PARTITION BY customer_state ORDER BY month_start) AS prev_orders FROM f
)
SELECT customer_state, month_start, orders, prev_orders,
       CASE WHEN prev_orders IS NULL OR prev_orders = 0 THEN NULL
            ELSE (orders - prev_orders) * 100.0 / prev_orders END AS growth_pct
FROM l
"""
