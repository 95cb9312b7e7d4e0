"""First look at the data: table profile, purchase time range, customer coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.schemas import DECLARED


def column_profile(df: DataFrame, table: str = "customers") -> DataFrame:
    """One row per declared column of `table`, in declared order.

    Reports the declared SQL type, nullability ('YES': nothing is declared
    NOT NULL), the length limit (none, so null), and from the data the row
    count and the null count.  All counts come from a single aggregate pass;
    the per-column counts are reshaped to rows afterwards, on one row.
    """
    cols = DECLARED[table]
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(name).isNull()).alias(f"_null_{i}") for i, (name, _) in enumerate(cols)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal_position"),
                F.lit(name).alias("column_name"),
                F.lit(sql_type).alias("data_type"),
                F.lit("YES").alias("is_nullable"),
                F.lit(None).cast("int").alias("character_maximum_length"),
                F.col("_rows").alias("row_count"),
                F.col(f"_null_{i}").alias("null_count"),
            )
            for i, (name, sql_type) in enumerate(cols)
        ]
    )
    return counts.select(F.inline(rows))


def _profile_sql(table: str) -> str:
    parts = [
        f"SELECT {i + 1} AS ordinal_position, '{name}' AS column_name, '{t}' AS data_type, "
        f"'YES' AS is_nullable, CAST(NULL AS INTEGER) AS character_maximum_length, "
        f"count(*) AS row_count, count(*) - count({name}) AS null_count FROM {table}"
        for i, (name, t) in enumerate(DECLARED[table])
    ]
    return "\nUNION ALL\n".join(parts)


# The customers profile in plain SQL.
COLUMN_PROFILE_SQL = _profile_sql("customers")


def order_time_range(orders: DataFrame) -> DataFrame:
    """Earliest and latest purchase time, and the count of all order rows."""
    return orders.agg(
        F.min("order_purchase_timestamp").alias("first_order_ts"),
        F.max("order_purchase_timestamp").alias("last_order_ts"),
        F.count(F.lit(1)).alias("total_orders"),
    )


ORDER_TIME_RANGE_SQL = """
SELECT min(order_purchase_timestamp) AS first_order_ts,
       max(order_purchase_timestamp) AS last_order_ts,
       count(*) AS total_orders
FROM shop_orders
"""


def customer_coverage(
    customers: DataFrame,
    orders: DataFrame,
    start: str | None = None,
    end: str | None = None,
    placed: DataFrame | None = None,
) -> DataFrame:
    """Distinct cities and states among customers with at least one order.

    An optional half-open window [start, end) on the purchase time restricts
    which orders count; a null time is outside any window.  The semi join
    keeps each customers row at most once, and both counts are distinct, so
    repeated rows change nothing.  `placed` is the join of both tables with
    the customer's city and state, if it is at hand.
    """
    o = orders.select("customer_id", "order_purchase_timestamp") if placed is None else placed
    if start is not None:
        o = o.where(F.col("order_purchase_timestamp") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        o = o.where(F.col("order_purchase_timestamp") < F.lit(end).cast("timestamp_ntz"))
    buyers = o if placed is not None else customers.select("customer_id", "customer_city", "customer_state").join(
        o.select("customer_id"), "customer_id", "left_semi"
    )
    return buyers.agg(
        F.count_distinct("customer_city").alias("distinct_cities"),
        F.count_distinct("customer_state").alias("distinct_states"),
    )


CUSTOMER_COVERAGE_SQL = """
SELECT count(DISTINCT c.customer_city) AS distinct_cities,
       count(DISTINCT c.customer_state) AS distinct_states
FROM customers c
WHERE c.customer_id IN (SELECT customer_id FROM shop_orders)
"""
