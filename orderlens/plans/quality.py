"""Data-quality checks: orphan keys, backwards timestamps, status funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators import latest_orders
from orderlens.operators.latest import CURRENT_ORDERS_CTE

TS = "order_purchase_timestamp"

# Every foreign key between the eight tables: (child table, child column,
# parent table, parent column).
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def orphan_counts(children: list[tuple[str, DataFrame, str]], parent: DataFrame, pkey: str, pname: str) -> DataFrame:
    """Child rows, null keys and orphan rows for every child of one parent key.

    Each child is pre-aggregated to (child, key, rows) with map-side partial
    counts, so a hot key (a house seller, a big city) becomes one row per
    task before the shuffle.  The children of one parent are stacked and
    left-joined once to the parent's distinct keys, marked, so each child
    and the parent are read once and a single aggregate gives all counts.
    """
    keyed = None
    for cname, child, ckey in children:
        part = child.groupBy(F.col(ckey).alias("k")).agg(F.count(F.lit(1)).alias("n")).withColumn(
            "child", F.lit(cname)
        )
        keyed = part if keyed is None else keyed.unionByName(part)
    parents = (
        parent.select(F.col(pkey).alias("k")).where(F.col("k").isNotNull()).distinct().withColumn("_found", F.lit(True))
    )
    marked = keyed.join(parents, "k", "left")
    orphan = F.col("k").isNotNull() & F.col("_found").isNull()
    # One zero row per child keeps a child with no rows in the report.
    seeds = parent.sparkSession.createDataFrame(
        [(cname, None, 0, None) for cname, _, _ in children], "child string, k string, n long, _found boolean"
    )
    return (
        marked.select("child", F.col("k").cast("string").alias("k"), "n", "_found")
        .unionByName(seeds)
        .groupBy("child")
        .agg(
            F.lit(pname).alias("parent"),
            F.sum("n").cast("long").alias("child_rows"),
            F.sum(F.when(F.col("k").isNull(), F.col("n")).otherwise(0)).cast("long").alias("null_keys"),
            F.sum(F.when(orphan, F.col("n")).otherwise(0)).cast("long").alias("orphan_rows"),
        )
    )


def orphan_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """For every foreign key, rows whose non-null key finds no parent row."""
    by_parent: dict[tuple[str, str], list[tuple[str, DataFrame, str]]] = {}
    for c, ck, p, pk in FOREIGN_KEYS:
        by_parent.setdefault((p, pk), []).append((f"{c}.{ck}", tables[c], ck))
    parts = [
        orphan_counts(children, tables[p], pk, f"{p}.{pk}") for (p, pk), children in by_parent.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("child", "parent", "child_rows", "null_keys", "orphan_rows")


ORPHAN_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{ck}' AS child, '{p}.{pk}' AS parent, count(*) AS child_rows,
       count(*) FILTER (WHERE {ck} IS NULL) AS null_keys,
       count(*) FILTER (WHERE {ck} IS NOT NULL AND {ck} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)) AS orphan_rows
FROM {c}"""
    for c, ck, p, pk in FOREIGN_KEYS
)


def timestamp_sequence_check(orders: DataFrame) -> DataFrame:
    """Order rows whose milestone timestamps run backwards, one flag per rule.

    Each rule compares two non-null values and is false when either is null.
    Rows breaking no rule are left out.
    """
    def before(a: str, b):
        bcol = F.col(b) if isinstance(b, str) else b
        return F.coalesce(F.col(a) < bcol, F.lit(False))

    flags = {
        "approved_before_purchase": before("order_approved_at", TS),
        "carrier_before_approved": before("order_delivered_carrier_date", "order_approved_at"),
        "delivered_before_carrier": before("order_delivered_customer_date", "order_delivered_carrier_date"),
        "delivered_before_purchase": before("order_delivered_customer_date", TS),
        "estimate_before_purchase": before(
            "order_estimated_delivery_date", F.to_date(TS).cast("timestamp_ntz")
        ),
    }
    out = orders.select("order_id", "order_status", *[v.alias(k) for k, v in flags.items()])
    any_broken = F.lit(False)
    for k in flags:
        any_broken = any_broken | F.col(k)
    return out.where(any_broken)


TIMESTAMP_SEQUENCE_CHECK_SQL = """
WITH f AS (
  SELECT order_id, order_status,
         coalesce(order_approved_at < order_purchase_timestamp, false) AS approved_before_purchase,
         coalesce(order_delivered_carrier_date < order_approved_at, false) AS carrier_before_approved,
         coalesce(order_delivered_customer_date < order_delivered_carrier_date, false) AS delivered_before_carrier,
         coalesce(order_delivered_customer_date < order_purchase_timestamp, false) AS delivered_before_purchase,
         coalesce(order_estimated_delivery_date < CAST(CAST(order_purchase_timestamp AS DATE) AS TIMESTAMP), false) AS estimate_before_purchase
  FROM shop_orders
)
SELECT * FROM f WHERE approved_before_purchase OR carrier_before_approved OR delivered_before_carrier
   OR delivered_before_purchase OR estimate_before_purchase
"""


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Current orders per purchase month and status, with the status's share.

    The share window is partitioned by (year, month) over the aggregated
    result, a few rows per month.
    """
    counts = (
        latest_orders(orders)
        .groupBy(F.year(TS).alias("year"), F.month(TS).alias("month"), "order_status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    month_total = F.sum("orders").over(Window.partitionBy("year", "month"))
    return counts.select("*", (F.col("orders") / month_total).cast("double").alias("share"))


ORDER_STATUS_FUNNEL_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, c AS (
  SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
         order_status, count(*) AS orders
  FROM current_orders GROUP BY 1, 2, 3
)
SELECT *, CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY year, month) AS share FROM c
"""
