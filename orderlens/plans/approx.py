"""One-pass approximate answers for dashboards over very large tables.

Each uses a mergeable sketch built into Spark: partial sketches are built
per task and merged after the shuffle, so memory per group stays fixed no
matter how many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import days_between
from orderlens.operators import latest_orders

TS = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"

# HyperLogLog++ relative standard deviation: 1%, so a 5% error is five sigma.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / ACCURACY (0.01% of n).
QUANTILE_ACCURACY = 10_000
# Items the frequent-items sketch tracks per partial aggregate.
TOP_K_TRACKED = 10_000


def approx_customers_by_state(customers: DataFrame) -> DataFrame:
    """Estimated distinct people (customer_unique_id) per customer state (HLL++)."""
    return customers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).cast("double").alias("approx_persons")
    )


def approx_delivery_quantiles(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile delivery days per state."""
    cur = latest_orders(orders).where(F.col(DELIVERED).isNotNull()).select(
        "customer_id", days_between(DELIVERED, TS).alias("days")
    )
    j = cur.join(customers.select("customer_id", "customer_state"), "customer_id")
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = j.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return agg.select(
        "customer_state",
        "orders",
        F.col("q")[0].alias("p50_days"),
        F.col("q")[1].alias("p90_days"),
        F.col("q")[2].alias("p99_days"),
    )


def approx_top_sellers(order_items: DataFrame, k: int = 20) -> DataFrame:
    """The k sellers with the most item lines, from a frequent-items sketch.

    approx_top_k keeps a bounded sketch per task and merges them, one pass
    over the items with no shuffle of rows.
    """
    sketch = order_items.where(F.col("seller_id").isNotNull()).agg(
        F.expr(f"approx_top_k(seller_id, {int(k)}, {TOP_K_TRACKED})").alias("top")
    )
    return sketch.select(F.inline("top")).select(
        F.col("item").alias("seller_id"), F.col("count").cast("long").alias("approx_items")
    )
