"""People behind the per-order customer records: repeats, value, RFM, cohorts.

A person is a non-null customer_unique_id.  Their orders are the distinct
current orders whose customer_id matches one of their customers rows and
that have a purchase time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import MONEY, money_sum, month_start, whole_days
from orderlens.operators import latest_orders
from orderlens.operators.latest import CURRENT_ORDERS_CTE
from orderlens.operators.prefix import below_counts

TS = "order_purchase_timestamp"
PERSON = "customer_unique_id"


def person_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (person, order_id, purchase time) of current orders."""
    cur = latest_orders(orders).where(F.col(TS).isNotNull()).select("order_id", "customer_id", TS)
    people = customers.where(F.col(PERSON).isNotNull()).select("customer_id", PERSON).distinct()
    return cur.join(people, "customer_id").select(PERSON, "order_id", TS).distinct()


_PERSON_ORDERS_SQL = f"""
{CURRENT_ORDERS_CTE}, po AS (
  SELECT DISTINCT c.customer_unique_id, o.order_id, o.order_purchase_timestamp
  FROM current_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
)"""


def repeat_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """How many people have 1, 2, ... orders, and their share of all buyers."""
    per_person = person_orders(customers, orders).groupBy(PERSON).agg(F.count(F.lit(1)).alias("n"))
    dist = (
        per_person.groupBy(F.col("n").alias("orders_per_person"))
        .agg(F.count(F.lit(1)).alias("persons"))
        .checkpoint(eager=True)
    )
    total = dist.agg(F.sum("persons")).scalar()
    return dist.select("orders_per_person", "persons", (F.col("persons") / total).cast("double").alias("share"))


REPEAT_CUSTOMERS_SQL = f"""
WITH {_PERSON_ORDERS_SQL}, pp AS (
  SELECT customer_unique_id, count(*) AS n FROM po GROUP BY 1
), d AS (
  SELECT n AS orders_per_person, count(*) AS persons FROM pp GROUP BY 1
)
SELECT orders_per_person, persons, CAST(persons AS DOUBLE) / sum(persons) OVER () AS share FROM d
"""


def customer_value_summary(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per person: orders, first and last purchase, and total paid (exact).

    Payments are reduced to one exact total per order before the join, so a
    person's many orders never meet their many payment rows row by row.
    """
    po = person_orders(customers, orders)
    paid = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(money_sum("payment_value").alias("paid"))
    )
    j = po.join(paid, "order_id", "left")
    return j.groupBy(PERSON).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min(TS).alias("first_purchase"),
        F.max(TS).alias("last_purchase"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("total_paid"),
    )


CUSTOMER_VALUE_SUMMARY_SQL = f"""
WITH {_PERSON_ORDERS_SQL}, p AS (
  SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM payments GROUP BY 1
)
SELECT customer_unique_id, count(*) AS orders, min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase,
       CAST(coalesce(sum(p.paid), 0) AS DECIMAL(18,2)) AS total_paid
FROM po LEFT JOIN p USING (order_id) GROUP BY 1
"""


def rfm_segments(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Recency, frequency and money scores 1-5 for every person.

    For each measure, with N people and w those strictly worse, the score is
    1 + floor(5 w / N): ties score alike and the best reach 5.  w comes from a
    distributed prefix count (orderlens.operators.prefix), never from a
    single-task global window.
    """
    summary = customer_value_summary(customers, orders, payments)
    as_of = latest_orders(orders).agg(F.max(TS)).scalar()
    # Every measure reads the per-person summary: compute it once and cut the
    # lineage into the shared checkpoint folder.
    base = summary.select(
        PERSON,
        whole_days(as_of, F.col("last_purchase")).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("total_paid").alias("monetary"),
    ).checkpoint(eager=True)
    n = base.agg(F.count(F.lit(1))).scalar()
    # Larger recency is worse: count those with a strictly larger value.
    base = base.withColumn("_neg_rec", -F.col("recency_days"))
    # Each measure's counts come straight from the materialised base, then
    # all three are joined back to it.
    scored = (
        base.join(below_counts(base, "_neg_rec", "_w_r"), "_neg_rec", "left")
        .join(below_counts(base, "frequency", "_w_f"), "frequency", "left")
        .join(below_counts(base, "monetary", "_w_m"), "monetary", "left")
    )

    def score(w: str):
        return (F.lit(1) + F.floor(F.col(w) * 5 / n)).cast("int")

    return scored.select(
        PERSON,
        "recency_days",
        "frequency",
        "monetary",
        score("_w_r").alias("r_score"),
        score("_w_f").alias("f_score"),
        score("_w_m").alias("m_score"),
    )


RFM_SEGMENTS_SQL = f"""
WITH {_PERSON_ORDERS_SQL}, p AS (
  SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM payments GROUP BY 1
), s AS (
  SELECT customer_unique_id, count(*) AS frequency, max(order_purchase_timestamp) AS last_purchase,
         CAST(coalesce(sum(p.paid), 0) AS DECIMAL(18,2)) AS monetary
  FROM po LEFT JOIN p USING (order_id) GROUP BY 1
), a AS (
  SELECT *, CAST(trunc((epoch_us((SELECT max(order_purchase_timestamp) FROM current_orders)) - epoch_us(last_purchase)) / 86400000000.0) AS INTEGER) AS recency_days
  FROM s
), n AS (SELECT count(*) AS n FROM a)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(1 + floor(5.0 * (SELECT count(*) FROM a b WHERE b.recency_days > a.recency_days) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5.0 * (SELECT count(*) FROM a b WHERE b.frequency < a.frequency) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5.0 * (SELECT count(*) FROM a b WHERE b.monetary < a.monetary) / n) AS INTEGER) AS m_score
FROM a, n
"""


def customer_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly cohorts of first-time buyers and the share active in later months.

    A person's cohort is the month of their first purchase; months_after is
    whole calendar months from it.  Only (cohort, month) pairs with activity
    have a row.  The cohort month comes from a window per person over their
    distinct active months (at most the calendar's months), so the
    person-month table is shuffled once and never self-joined; every person
    is active in their cohort month, so a cohort's size is its activity at
    months_after 0.
    """
    active_months = person_orders(customers, orders).select(PERSON, month_start(TS).alias("m")).distinct()
    cohort = F.min("m").over(Window.partitionBy(PERSON))
    activity = (
        active_months.select(cohort.alias("cohort_month"), "m")
        .select("cohort_month", F.months_between("m", "cohort_month").cast("int").alias("months_after"))
        .groupBy("cohort_month", "months_after")
        .agg(F.count(F.lit(1)).alias("active"))
        .checkpoint(eager=True)
    )
    sizes = activity.where(F.col("months_after") == 0).select("cohort_month", F.col("active").alias("cohort_size"))
    return activity.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_after",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {_PERSON_ORDERS_SQL}, am AS (
  SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m FROM po
), f AS (
  SELECT customer_unique_id, min(m) AS cohort_month FROM am GROUP BY 1
), sz AS (
  SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1
), act AS (
  SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, am.m) AS INTEGER) AS months_after, count(*) AS active
  FROM am JOIN f USING (customer_unique_id) GROUP BY 1, 2
)
SELECT act.cohort_month, months_after, cohort_size, active, CAST(active AS DOUBLE) / cohort_size AS retention
FROM act JOIN sz USING (cohort_month)
"""
