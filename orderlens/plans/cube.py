"""Sales by state, category and month with every subtotal."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import MONEY, money, month_start
from orderlens.operators import latest_orders
from orderlens.operators.latest import CURRENT_ORDERS_CTE
from orderlens.plans.products import product_categories

TS = "order_purchase_timestamp"


def sales_cube(order_items: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Items, distinct orders and revenue for all eight groupings by state, category and month.

    grouping_id adds 4, 2 and 1 for a total over states, categories and
    months.  The items are grouped once; only the resulting cells are
    summed up eight ways.  An order lies in one state and month but may hold
    several categories, so each cell also counts the orders of which it is
    the first category: their sum counts no order twice.
    """
    states = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    current = latest_orders(orders).select("order_id", "customer_id", month_start(TS).alias("month"))
    placed = current.join(states, "customer_id", "left").select("order_id", "customer_state", "month")
    sums = [F.sum("items").alias("items"), F.sum("revenue").alias("revenue")]
    baskets = (
        order_items.select("order_id", "product_id", F.coalesce(money("price"), F.lit(0).cast(MONEY)).alias("revenue"))
        .join(product_categories(products), "product_id", "left")
        .groupBy("order_id", "product_category")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("revenue").alias("revenue"))
    )
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("product_category")) == 1
    cells = (
        baskets.withColumn("first", first.cast("int"))
        .join(placed, "order_id")
        .groupBy("customer_state", "product_category", "month")
        .agg(*sums, F.count(F.lit(1)).alias("with_category"), F.sum("first").alias("first"))
    )
    over_categories = F.grouping("product_category") == 1
    return (
        cells.cube("customer_state", "product_category", "month")
        .agg(
            F.grouping_id().cast("int").alias("grouping_id"),
            F.sum("items").alias("items"),
            F.when(over_categories, F.sum("first")).otherwise(F.sum("with_category")).alias("orders"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
        )
        .where(F.col("items").isNotNull())  # without sales there is no grand total either
    )


SALES_CUBE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, people AS (
  SELECT customer_id, min(customer_state) AS customer_state FROM customers GROUP BY 1
), categories AS (
  SELECT product_id, min(product_category) AS product_category FROM products GROUP BY 1
), sold AS (
  SELECT customer_state, product_category, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
         i.order_id, coalesce(CAST(price AS DECIMAL(18,2)), 0) AS price
  FROM order_items i JOIN current_orders o ON o.order_id = i.order_id
  LEFT JOIN people p ON p.customer_id = o.customer_id
  LEFT JOIN categories c ON c.product_id = i.product_id
)
SELECT customer_state, product_category, month, CAST(GROUPING(customer_state, product_category, month) AS INTEGER) AS grouping_id,
       count(*) AS items, count(DISTINCT order_id) AS orders, CAST(sum(price) AS DECIMAL(18,2)) AS revenue
FROM sold GROUP BY CUBE (customer_state, product_category, month)
"""
