"""Order volume over time: years, months, dayparts, weekday-hour, daily trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TS = "order_purchase_timestamp"

# Hours of the day in each daypart, bounds inclusive on the whole hour.
DAYPARTS = (("dawn", 0, 6), ("mornings", 7, 12), ("afternoon", 13, 18), ("night", 19, 23))


def orders_by_year(orders: DataFrame) -> DataFrame:
    """Rows with a non-null order_id per purchase year, ascending, null year last."""
    return (
        orders.groupBy(F.year(TS).alias("year"))
        .agg(F.count("order_id").alias("total_orders"))
        .orderBy(F.col("year").asc_nulls_last())
    )


ORDERS_BY_YEAR_SQL = """
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, count(order_id) AS total_orders
FROM shop_orders GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def orders_by_month(orders: DataFrame) -> DataFrame:
    """Rows with a non-null order_id per calendar month, years pooled."""
    return (
        orders.groupBy(F.month(TS).alias("month"))
        .agg(F.count("order_id").alias("total_orders"))
        .orderBy(F.col("month").asc_nulls_last())
    )


ORDERS_BY_MONTH_SQL = """
SELECT CAST(month(order_purchase_timestamp) AS INTEGER) AS month, count(order_id) AS total_orders
FROM shop_orders GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def orders_by_daypart(orders: DataFrame, bands=DAYPARTS) -> DataFrame:
    """One row of counts of order rows per daypart; a null time counts nowhere."""
    hour = F.hour(TS)
    return orders.agg(*[F.count_if(hour.between(lo, hi)).alias(name) for name, lo, hi in bands])


ORDERS_BY_DAYPART_SQL = """
SELECT count(*) FILTER (WHERE hour(order_purchase_timestamp) BETWEEN 0 AND 6) AS dawn,
       count(*) FILTER (WHERE hour(order_purchase_timestamp) BETWEEN 7 AND 12) AS mornings,
       count(*) FILTER (WHERE hour(order_purchase_timestamp) BETWEEN 13 AND 18) AS afternoon,
       count(*) FILTER (WHERE hour(order_purchase_timestamp) BETWEEN 19 AND 23) AS night
FROM shop_orders
"""


def weekday_hour_heatmap(orders: DataFrame) -> DataFrame:
    """Rows with a non-null id per (weekday 1=Monday..7=Sunday, hour)."""
    return (
        orders.where(F.col(TS).isNotNull())
        .groupBy((F.weekday(TS) + 1).alias("weekday"), F.hour(TS).alias("hour"))
        .agg(F.count("order_id").alias("orders"))
    )


WEEKDAY_HOUR_HEATMAP_SQL = """
SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour,
       count(order_id) AS orders
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def daily_orders_moving_average(orders: DataFrame, window_days: int = 7) -> DataFrame:
    """Orders per purchase day with a trailing mean over `window_days` days.

    Every day from the first to the last purchase day is present, empty days
    with 0.  The trailing mean uses only days inside the range, so the first
    day averages itself.  Instead of one global window, each day's count is
    fanned out to the `window_days` days it contributes to and re-aggregated,
    which stays distributed; the day spine is bounded by the calendar span.
    """
    # One row per day, read three times below: materialise it once so the
    # order table is scanned once.
    daily = (
        orders.where(F.col(TS).isNotNull())
        .groupBy(F.to_date(TS).alias("day"))
        .agg(F.count("order_id").alias("orders"))
        .checkpoint(eager=True)
    )
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    full = spine.join(daily, "day", "left").select(
        "day", F.coalesce("orders", F.lit(0)).cast("long").alias("orders")
    )
    fanned = full.select(
        F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("k"), "orders", "day"
    ).select(F.date_add("day", F.col("k")).alias("day"), "orders")
    trailing = fanned.groupBy("day").agg(F.sum("orders").alias("s"), F.count(F.lit(1)).alias("n"))
    # The inner join drops fanned-out days past the last purchase day.
    return full.join(trailing, "day").select(
        "day", "orders", (F.col("s") / F.col("n")).cast("double").alias("avg_7d")
    )


DAILY_ORDERS_MOVING_AVERAGE_SQL = """
WITH daily AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS day, count(order_id) AS orders
  FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
), spine AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily
), full_days AS (
  SELECT s.day, coalesce(d.orders, 0) AS orders FROM spine s LEFT JOIN daily d USING (day)
)
SELECT day, orders,
       avg(orders) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM full_days
"""
