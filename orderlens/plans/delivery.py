"""Freight and delivery performance: days, extremes, lateness, backlog, distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import band, half_up_mean, haversine_km, whole_days
from orderlens.operators import extremes, is_open, latest_orders, top_k
from orderlens.plans.geography import customer_orders
from orderlens.plans.money import state_totals
from orderlens.operators.latest import CURRENT_ORDERS_CTE
from orderlens.plans.places import ZIP_CENTROIDS_SQL, zip_centroids

TS = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"

# SQL form of whole days between two timestamps, truncated toward zero.
_WD = "CAST(trunc((epoch_us({a}) - epoch_us({b})) / 86400000000.0) AS INTEGER)"


def delivery_times(orders: DataFrame, status: str = "delivered") -> DataFrame:
    """Whole days purchase-to-delivery and delivery-vs-estimate per order row.

    Rows with the given status (exact, case-sensitive match, pushed down to
    the scan), repeats included; a missing date gives null and the row stays.
    """
    return orders.where(F.col("order_status") == status).select(
        "order_id",
        whole_days(DELIVERED, TS).alias("delivery_days"),
        whole_days(DELIVERED, ESTIMATED).alias("days_vs_estimate"),
    )


DELIVERY_TIMES_SQL = f"""
SELECT order_id,
       {_WD.format(a="order_delivered_customer_date", b="order_purchase_timestamp")} AS delivery_days,
       {_WD.format(a="order_delivered_customer_date", b="order_estimated_delivery_date")} AS days_vs_estimate
FROM shop_orders WHERE order_status = 'delivered'
"""


def freight_extremes(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame, k: int = 5, totals: DataFrame | None = None
) -> DataFrame:
    """The k states with the lowest and the k with the highest mean item freight.

    The mean is unrounded, over item rows of the fan-out join; an exact
    decimal sum divided by the count, so it does not depend on row order.
    Sorted by type ('high' first) then mean.  `totals` are the state_totals of
    freight_value, if they are at hand.
    """
    if totals is None:
        totals = state_totals(customers, orders, order_items, "freight_value")
    # One row per state, ranked from both ends: materialise it once.
    means = totals.select(
        "customer_state", F.try_divide(F.col("total").cast("double"), F.col("n")).cast("double").alias("avg_freight")
    ).checkpoint(eager=True)
    return extremes(means, "avg_freight", "customer_state", k, "high", "low").orderBy(
        F.col("type").asc(), F.col("avg_freight").asc_nulls_last(), F.col("customer_state").asc_nulls_last()
    )


FREIGHT_EXTREMES_SQL = """
WITH m AS (
  SELECT c.customer_state,
         CAST(sum(CAST(i.freight_value AS DECIMAL(18,2))) AS DOUBLE) / nullif(count(i.freight_value), 0) AS avg_freight
  FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
  JOIN order_items i ON o.order_id = i.order_id GROUP BY 1
), hi AS (
  SELECT *, 'high' AS type FROM m ORDER BY avg_freight DESC NULLS FIRST, customer_state NULLS LAST LIMIT 5
), lo AS (
  SELECT *, 'low' AS type FROM m ORDER BY avg_freight ASC NULLS LAST, customer_state NULLS LAST LIMIT 5
)
SELECT * FROM (SELECT * FROM hi UNION ALL SELECT * FROM lo) ORDER BY type, avg_freight NULLS LAST
"""


def delivery_time_extremes(
    customers: DataFrame, orders: DataFrame, k: int = 5, placed: DataFrame | None = None
) -> DataFrame:
    """The k slowest ('High') and k fastest ('Low') states by mean delivery days.

    Days are truncated per order before averaging; rows with no delivery date
    are left out of the mean, which is null when none remain and then ranks
    highest.  Ranked on the exact mean, shown rounded half up to 2 places.
    """
    j = customer_orders(customers, orders, TS, DELIVERED, placed=placed).select(
        "customer_state", whole_days(DELIVERED, TS).alias("d")
    )
    agg = j.groupBy("customer_state").agg(F.sum("d").alias("_s"), F.count("d").alias("_n"))
    means = agg.select(
        "customer_state",
        F.try_divide(F.col("_s").cast("double"), F.col("_n")).alias("_exact"),
        half_up_mean(F.col("_s"), F.col("_n")).alias("avg_delivery_time"),
    ).checkpoint(eager=True)
    return extremes(means, "_exact", "customer_state", k, "High", "Low").drop("_exact")


DELIVERY_TIME_EXTREMES_SQL = f"""
WITH d AS (
  SELECT c.customer_state,
         {_WD.format(a="o.order_delivered_customer_date", b="o.order_purchase_timestamp")} AS d
  FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
), m AS (
  SELECT customer_state, sum(d) AS s, count(d) AS n, CAST(sum(d) AS DOUBLE) / nullif(count(d), 0) AS e FROM d GROUP BY 1
), r AS (
  SELECT customer_state, e,
         CAST(CASE WHEN n > 0 THEN sign(s * 100) * ((2 * abs(s * 100) + n) // (2 * n)) / 100.0 END AS DECIMAL(18,2)) AS avg_delivery_time
  FROM m
), hi AS (
  SELECT customer_state, avg_delivery_time, 'High' AS type FROM r ORDER BY e DESC NULLS FIRST, customer_state NULLS LAST LIMIT 5
), lo AS (
  SELECT customer_state, avg_delivery_time, 'Low' AS type FROM r ORDER BY e ASC NULLS LAST, customer_state NULLS LAST LIMIT 5
)
SELECT * FROM hi UNION ALL SELECT * FROM lo
"""


def promised_days_vs_overall(
    customers: DataFrame, orders: DataFrame, k: int = 5, placed: DataFrame | None = None
) -> DataFrame:
    """States whose mean promised lead time most exceeds the overall mean.

    Promised days are whole days purchase-to-estimate.  The state mean and the
    mean over all order rows (including those without a customer) are each
    rounded half up to 2 places before subtracting.  The overall mean is a
    scalar subquery, computed once.  The k largest, null first, ties by state.
    """
    promised = whole_days(ESTIMATED, TS)
    overall = orders.agg(
        half_up_mean(F.sum(promised), F.count(promised)).alias("m")
    ).scalar()
    per_state = (
        customer_orders(customers, orders, TS, ESTIMATED, placed=placed)
        .select("customer_state", promised.alias("d"))
        .groupBy("customer_state")
        .agg(half_up_mean(F.sum("d"), F.count("d")).alias("m"))
    )
    diff = (F.col("m") - overall).cast("decimal(18,2)").alias("avg_days_earlier")
    return top_k(
        per_state.select("customer_state", diff),
        k,
        F.col("avg_days_earlier").desc_nulls_first(),
        F.col("customer_state").asc_nulls_last(),
    )


PROMISED_DAYS_VS_OVERALL_SQL = f"""
WITH all_d AS (
  SELECT {_WD.format(a="order_estimated_delivery_date", b="order_purchase_timestamp")} AS d FROM shop_orders
), ov AS (
  SELECT CAST(CASE WHEN count(d) > 0 THEN sign(sum(d) * 100) * ((2 * abs(sum(d) * 100) + count(d)) // (2 * count(d))) / 100.0 END AS DECIMAL(18,2)) AS m
  FROM all_d
), st AS (
  SELECT c.customer_state, {_WD.format(a="o.order_estimated_delivery_date", b="o.order_purchase_timestamp")} AS d
  FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
), sm AS (
  SELECT customer_state,
         CAST(CASE WHEN count(d) > 0 THEN sign(sum(d) * 100) * ((2 * abs(sum(d) * 100) + count(d)) // (2 * count(d))) / 100.0 END AS DECIMAL(18,2)) AS m
  FROM st GROUP BY 1
)
SELECT customer_state, CAST(sm.m - ov.m AS DECIMAL(18,2)) AS avg_days_earlier
FROM sm, ov ORDER BY avg_days_earlier DESC NULLS FIRST, customer_state NULLS LAST LIMIT 5
"""


def early_delivery_states(customers: DataFrame, orders: DataFrame, k: int = 5) -> DataFrame:
    """The k states where deliveries arrive furthest ahead of the promised date.

    Over joined rows with both a delivery and an estimated date: mean promised
    whole days minus mean actual whole days, unrounded.
    """
    j = customer_orders(customers, orders, TS, DELIVERED, ESTIMATED).where(
        F.col(DELIVERED).isNotNull() & F.col(ESTIMATED).isNotNull()
    )
    means = j.groupBy("customer_state").agg(
        F.avg(whole_days(ESTIMATED, TS)).alias("avg_promised"),
        F.avg(whole_days(DELIVERED, TS)).alias("avg_actual"),
    )
    out = means.select(
        "customer_state",
        "avg_promised",
        "avg_actual",
        (F.col("avg_promised") - F.col("avg_actual")).alias("days_early"),
    )
    return top_k(out, k, F.col("days_early").desc_nulls_last(), F.col("customer_state").asc_nulls_last())


EARLY_DELIVERY_STATES_SQL = f"""
WITH j AS (
  SELECT c.customer_state,
         {_WD.format(a="o.order_estimated_delivery_date", b="o.order_purchase_timestamp")} AS p,
         {_WD.format(a="o.order_delivered_customer_date", b="o.order_purchase_timestamp")} AS a
  FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
  WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
), m AS (
  SELECT customer_state, avg(p) AS avg_promised, avg(a) AS avg_actual FROM j GROUP BY 1
)
SELECT customer_state, avg_promised, avg_actual, avg_promised - avg_actual AS days_early
FROM m ORDER BY days_early DESC NULLS LAST, customer_state NULLS LAST LIMIT 5
"""


def late_delivery_rate_by_state(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of delivered joined rows that arrived after the estimated time."""
    j = customer_orders(customers, orders, "order_status", DELIVERED, ESTIMATED).where(
        (F.col("order_status") == "delivered") & F.col(DELIVERED).isNotNull() & F.col(ESTIMATED).isNotNull()
    )
    agg = j.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_if(F.col(DELIVERED) > F.col(ESTIMATED)).alias("late")
    )
    return agg.select("*", (F.col("late") / F.col("delivered")).cast("double").alias("late_rate"))


LATE_DELIVERY_RATE_BY_STATE_SQL = """
SELECT c.customer_state, count(*) AS delivered,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late,
       CAST(count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS DOUBLE) / count(*) AS late_rate
FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
  AND o.order_estimated_delivery_date IS NOT NULL
GROUP BY 1
"""

# Age bands of open orders: whole days past the promised date.
BACKLOG_BANDS = [(0, "0-7"), (8, "8-30"), (31, "31-90"), (91, "91+")]


def undelivered_backlog_aging(orders: DataFrame, as_of: str | None = None) -> DataFrame:
    """Open current orders grouped by how far past their promised date they are.

    Open: no delivery date, not canceled or unavailable, purchased at or
    before as_of (default: the greatest purchase time, a scalar subquery).
    Orders without a promised date have no age and are left out.
    """
    clock = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else orders.agg(F.max(TS)).scalar()
    # The clock is referenced once, as a column, so it is computed once.
    cur = latest_orders(orders).where(is_open()).select(TS, ESTIMATED, clock.alias("_clock"))
    open_orders = cur.where((F.col(TS) <= F.col("_clock")) & F.col(ESTIMATED).isNotNull()).select(whole_days(F.col("_clock"), ESTIMATED).alias("age"))
    age = F.col("age")
    label = F.when(age < 0, F.lit("not_due")).otherwise(band(age, BACKLOG_BANDS))
    return open_orders.groupBy(label.alias("age_band")).agg(F.count(F.lit(1)).alias("orders"))


def _backlog_sql() -> str:
    age = _WD.format(a="(SELECT max(order_purchase_timestamp) FROM shop_orders)", b="order_estimated_delivery_date")
    return f"""
WITH {CURRENT_ORDERS_CTE}, o AS (
  SELECT {age} AS age FROM current_orders
  WHERE order_delivered_customer_date IS NULL AND order_estimated_delivery_date IS NOT NULL
    AND order_status NOT IN ('canceled', 'unavailable')
    AND order_purchase_timestamp <= (SELECT max(order_purchase_timestamp) FROM shop_orders)
)
SELECT CASE WHEN age < 0 THEN 'not_due' WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30'
            WHEN age <= 90 THEN '31-90' WHEN age >= 91 THEN '91+' END AS age_band,
       count(*) AS orders
FROM o GROUP BY 1
"""


UNDELIVERED_BACKLOG_AGING_SQL = _backlog_sql()

# Distance bands between seller and customer, lower bound inclusive, in km.
DISTANCE_BANDS = [(0, "0-100"), (100, "100-500"), (500, "500-1000"), (1000, "1000-2000"), (2000, "2000+")]


def order_distance_vs_delivery(
    orders: DataFrame,
    order_items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    geolocation: DataFrame,
) -> DataFrame:
    """Delivery time and lateness by great-circle distance band.

    Units are distinct (order, seller, seller zip, customer zip) of delivered
    current orders where both zips have a centroid.  Centroids are one row
    per zip prefix (bounded by the postcode space), joined twice.
    """
    cur = latest_orders(orders).where(
        (F.col("order_status") == "delivered") & F.col(DELIVERED).isNotNull()
    ).select("order_id", "customer_id", TS, DELIVERED, ESTIMATED)
    # One row per zip prefix, joined twice (seller and customer side).
    cent = zip_centroids(geolocation).checkpoint(eager=True)
    units = (
        order_items.select("order_id", "seller_id")
        .join(cur, "order_id")
        .join(customers.select("customer_id", F.col("customer_zip_code_prefix").alias("cz")), "customer_id")
        .join(sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("sz")), "seller_id")
        .select("order_id", "seller_id", "sz", "cz", TS, DELIVERED, ESTIMATED)
        .distinct()
    )
    cc = cent.select(F.col("zip_code_prefix").alias("cz"), F.col("lat").alias("clat"), F.col("lng").alias("clng"))
    sc = cent.select(F.col("zip_code_prefix").alias("sz"), F.col("lat").alias("slat"), F.col("lng").alias("slng"))
    j = units.join(cc, "cz").join(sc, "sz")
    km = haversine_km(F.col("slat"), F.col("slng"), F.col("clat"), F.col("clng"))
    return j.groupBy(band(km, DISTANCE_BANDS).alias("distance_band")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(whole_days(DELIVERED, TS)).alias("avg_delivery_days"),
        F.avg((F.col(DELIVERED) > F.col(ESTIMATED)).cast("double")).alias("late_rate"),
    )


def _distance_sql() -> str:
    return f"""
WITH {CURRENT_ORDERS_CTE}, cent AS ({ZIP_CENTROIDS_SQL}), u AS (
  SELECT DISTINCT i.order_id, i.seller_id, s.seller_zip_code_prefix AS sz, c.customer_zip_code_prefix AS cz,
         o.order_purchase_timestamp AS p, o.order_delivered_customer_date AS d, o.order_estimated_delivery_date AS e
  FROM order_items i JOIN current_orders o ON i.order_id = o.order_id
  JOIN customers c ON o.customer_id = c.customer_id JOIN sellers s ON i.seller_id = s.seller_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), k AS (
  SELECT u.*, 2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(cc.lat) - radians(sc.lat)) / 2), 2)
           + cos(radians(sc.lat)) * cos(radians(cc.lat)) * pow(sin((radians(cc.lng) - radians(sc.lng)) / 2), 2)))) AS km
  FROM u JOIN cent cc ON u.cz = cc.zip_code_prefix JOIN cent sc ON u.sz = sc.zip_code_prefix
)
SELECT CASE WHEN km >= 2000 THEN '2000+' WHEN km >= 1000 THEN '1000-2000' WHEN km >= 500 THEN '500-1000'
            WHEN km >= 100 THEN '100-500' WHEN km >= 0 THEN '0-100' END AS distance_band,
       count(*) AS pairs,
       avg({_WD.format(a="d", b="p")}) AS avg_delivery_days,
       avg(CASE WHEN d > e THEN 1.0 WHEN d <= e THEN 0.0 END) AS late_rate
FROM k GROUP BY 1
"""


ORDER_DISTANCE_VS_DELIVERY_SQL = _distance_sql()
