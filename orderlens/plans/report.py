"""Batch jobs that store their results: the analysis report and the dedupe run."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import drop_exact_repeats
from orderlens.operators.counts import count_rows
from orderlens.plans import delivery, exploration, geography, money, payments, trends
from orderlens.schemas import TABLE_NAMES
from orderlens.sources import read_table, table_path
from orderlens.sources.tables import write_tables_concurrently

# The seventeen core analyses with default parameters, in reading order,
# each from the tables it needs.  What several of them need is joined once:
# `placed` and `freight` (see with_shared_joins).
CORE_ANALYSES: dict[str, Callable[[dict[str, DataFrame]], DataFrame]] = {
    "column_profile": lambda t: exploration.column_profile(t["customers"], "customers"),
    "order_time_range": lambda t: exploration.order_time_range(t["shop_orders"]),
    "customer_coverage": lambda t: exploration.customer_coverage(
        t["customers"], t["shop_orders"], placed=t["placed"]
    ),
    "orders_by_year": lambda t: trends.orders_by_year(t["shop_orders"]),
    "orders_by_month": lambda t: trends.orders_by_month(t["shop_orders"]),
    "orders_by_daypart": lambda t: trends.orders_by_daypart(t["shop_orders"]),
    "monthly_orders_by_state": lambda t: geography.monthly_orders_by_state(
        t["customers"], t["shop_orders"], placed=t["placed"]
    ),
    "customers_by_state": lambda t: geography.customers_by_state(t["customers"]),
    "payment_growth": lambda t: money.payment_growth(t["shop_orders"], t["payments"]),
    "payments_by_state": lambda t: money.payments_by_state(
        t["customers"], t["shop_orders"], t["payments"], placed=t["placed"]
    ),
    "freight_by_state": lambda t: money.freight_by_state(
        t["customers"], t["shop_orders"], t["order_items"], totals=t["freight"]
    ),
    "delivery_times": lambda t: delivery.delivery_times(t["shop_orders"]),
    "freight_extremes": lambda t: delivery.freight_extremes(
        t["customers"], t["shop_orders"], t["order_items"], totals=t["freight"]
    ),
    "delivery_time_extremes": lambda t: delivery.delivery_time_extremes(
        t["customers"], t["shop_orders"], placed=t["placed"]
    ),
    "promised_days_vs_overall": lambda t: delivery.promised_days_vs_overall(
        t["customers"], t["shop_orders"], placed=t["placed"]
    ),
    "monthly_orders_by_payment_type": lambda t: payments.monthly_orders_by_payment_type(
        t["shop_orders"], t["payments"]
    ),
    "orders_by_installments": lambda t: payments.orders_by_installments(t["payments"]),
}


def with_shared_joins(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Add what several analyses start from, so that each join moves its tables once.

    `placed` holds every matching pair of order and customer, `freight` the
    freight totals per customer state.
    """
    customers, orders, items = tables["customers"], tables["shop_orders"], tables["order_items"]
    placed = (
        orders.select("customer_id", "order_id", delivery.TS, delivery.DELIVERED, delivery.ESTIMATED)
        .join(customers.select("customer_id", "customer_city", "customer_state"), "customer_id")
        .drop("customer_id")
        .checkpoint()
    )
    freight = money.state_totals(customers, orders, items, "freight_value", placed).checkpoint()
    return tables | {"placed": placed, "freight": freight}


def analysis_report(spark: SparkSession, dataset_dir: str, out_dir: str) -> DataFrame:
    """Run the core analyses and store each result as its own table.

    Each result replaces any earlier copy at `<out_dir>/<analysis>` with its
    own column names and types.  Returns one row per analysis with the row
    count of the stored table (counted from Parquet metadata where possible).
    """
    tables = {t: read_table(spark, dataset_dir, t) for t in ("customers", "shop_orders", "order_items", "payments")}
    tables = with_shared_joins(tables)
    plans = {name: build(tables) for name, build in CORE_ANALYSES.items()}
    write_tables_concurrently({name: (df, os.path.join(out_dir, name)) for name, df in plans.items()})
    counts = [
        spark.read.parquet(os.path.join(out_dir, name))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("analysis"), "rows")
        for name in plans
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def dedupe_tables(spark: SparkSession, dataset_dir: str, out_dir: str) -> DataFrame:
    """Write each table without exact repeats and report rows in, out and dropped.

    Rows equal in every column collapse to one (nulls equal nulls, text byte
    for byte); rows sharing an id but differing anywhere are all kept.  The
    counts are taken from the input and from the stored output, so running
    the job on its own output drops nothing.
    """
    # The output folder is itself a dataset folder, so the job can rerun on it.
    write_tables_concurrently(
        {t: (drop_exact_repeats(read_table(spark, dataset_dir, t)), table_path(out_dir, t)) for t in TABLE_NAMES}
    )
    parts = []
    for t in TABLE_NAMES:
        parts += [(t, "rows_in", read_table(spark, dataset_dir, t)), (t, "rows_out", read_table(spark, out_dir, t))]
    return count_rows(parts).withColumn("dropped", F.col("rows_in") - F.col("rows_out"))


def _report_sql() -> str:
    parts = {
        "column_profile": exploration.COLUMN_PROFILE_SQL,
        "order_time_range": exploration.ORDER_TIME_RANGE_SQL,
        "customer_coverage": exploration.CUSTOMER_COVERAGE_SQL,
        "orders_by_year": trends.ORDERS_BY_YEAR_SQL,
        "orders_by_month": trends.ORDERS_BY_MONTH_SQL,
        "orders_by_daypart": trends.ORDERS_BY_DAYPART_SQL,
        "monthly_orders_by_state": geography.MONTHLY_ORDERS_BY_STATE_SQL,
        "customers_by_state": geography.CUSTOMERS_BY_STATE_SQL,
        "payment_growth": money.PAYMENT_GROWTH_SQL,
        "payments_by_state": money.PAYMENTS_BY_STATE_SQL,
        "freight_by_state": money.FREIGHT_BY_STATE_SQL,
        "delivery_times": delivery.DELIVERY_TIMES_SQL,
        "freight_extremes": delivery.FREIGHT_EXTREMES_SQL,
        "delivery_time_extremes": delivery.DELIVERY_TIME_EXTREMES_SQL,
        "promised_days_vs_overall": delivery.PROMISED_DAYS_VS_OVERALL_SQL,
        "monthly_orders_by_payment_type": payments.MONTHLY_ORDERS_BY_PAYMENT_TYPE_SQL,
        "orders_by_installments": payments.ORDERS_BY_INSTALLMENTS_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS analysis, count(*) AS rows FROM ({sql}) AS r_{i}"
        for i, (name, sql) in enumerate(parts.items())
    )


# Row counts of the seventeen stored analysis results.
ANALYSIS_REPORT_SQL = _report_sql()

# Rows in, distinct rows out and rows dropped per table.
DEDUPE_EXACT_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_in, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_out, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS dropped"
    for t in TABLE_NAMES
)
