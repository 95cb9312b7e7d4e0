"""Reports on orders that wait for something, kept by streams of order rows and payment messages.

Each micro-batch is reduced to one summary per order and appended to a log:
a plain folder of Parquet files.  Summaries can be merged in any order, and
the reports merge them when they are read.  So rows may come late, twice or
before the order that they belong to, a batch costs no more than its own
rows, and every reader sees the state after the last whole batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import whole_days
from orderlens.operators.latest import CURRENT_ORDERS_CTE, ranked_struct
from orderlens.schemas import schema
from orderlens.streaming.jobs import FILES_PER_BATCH, TS, _feed, _run

APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"


def summaries(rows: DataFrame) -> DataFrame:
    """One row per order: its furthest snapshot, its first payment and the latest time seen.

    Takes order rows and payment messages in one table.  Rows without an
    order_id only move the clock.
    """
    snapshot = F.when(F.col("is_order") & F.col("order_id").isNotNull(), ranked_struct())
    return rows.groupBy("order_id").agg(
        F.max(snapshot).alias("current"),
        F.min(F.when(F.col("outcome") == "paid", F.col("notice_time"))).alias("paid_at"),
        F.max(F.greatest(TS, "notice_time")).alias("clock"),
    )


def merged(log: DataFrame) -> DataFrame:
    """The summaries of all batches as one row per order."""
    return log.groupBy("order_id").agg(F.max("current").alias("current"), F.min("paid_at").alias("paid_at"))


def progress_rows(orders: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """Order rows and payment messages, if any, in one table for `summaries`."""
    rows = orders.withColumns(
        {"is_order": F.lit(True), "notice_time": F.lit(None).cast("timestamp_ntz"), "outcome": F.lit(None).cast("string")}
    )
    if notices is None:
        return rows
    return rows.unionByName(notices.withColumn("is_order", F.lit(False)), allowMissingColumns=True)


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All summaries of a log that has at least one batch or an empty folder."""
    layout = summaries(progress_rows(spark.createDataFrame([], schema("shop_orders")))).schema
    return spark.read.schema(layout).option("recursiveFileLookup", True).parquet(log_dir)


def run_order_progress(
    spark: SparkSession,
    orders_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    notices_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Append the summaries of newly arrived order rows, and payment messages if given, to the log.

    A batch that a stop cut short is written again in its own folder, so
    nothing counts twice or is lost.
    """
    notices = _feed(spark, "payment_notices", notices_dir, files_per_batch) if notices_dir else None
    rows = progress_rows(_feed(spark, "shop_orders", orders_dir, files_per_batch), notices)

    def sink(batch: DataFrame, batch_id: int) -> None:
        summaries(batch).write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")

    _run(rows, sink, checkpoint_dir, "append")


def _clock(log: DataFrame):
    return log.agg(F.max("clock")).scalar()


def unpaid_orders(log: DataFrame, hours: int = 24) -> DataFrame:
    """Orders that were not paid within `hours` of the purchase, once the clock has passed that deadline.

    The clock is the latest purchase or payment message seen.  paid_at is
    the first payment if it came too late.  An order leaves the report when
    a payment in time turns up late.
    """
    deadline = F.col(f"current.{TS}") + F.make_dt_interval(F.lit(0), F.lit(hours))
    late = F.col("paid_at").isNull() | (F.col("paid_at") > deadline)
    return merged(log).where((deadline < _clock(log)) & late).select("order_id", f"current.{TS}", "paid_at")


def stalled_orders(log: DataFrame, days: int = 7) -> DataFrame:
    """Open orders without progress for at least `days` days, and the stage where they are stuck.

    The clock is the latest purchase seen, so `log` must come from order rows
    alone.  An order leaves the report when it moves on.
    """
    state = merged(log).select("current.*")
    closed = F.coalesce(F.col("order_status").isin("delivered", "canceled", "unavailable"), F.lit(False))
    last = F.greatest(TS, APPROVED, CARRIER)
    stage = F.when(F.col(CARRIER).isNotNull(), "carrier").when(F.col(APPROVED).isNotNull(), "approved").otherwise("purchased")
    waiting = state.where(F.col(DELIVERED).isNull() & ~closed).select("order_id", stage.alias("stage"), last.alias("last_progress"), _clock(log).alias("clock"))
    overdue = F.col("last_progress") + F.make_dt_interval(F.lit(days)) <= F.col("clock")
    return waiting.where(overdue).select("order_id", "stage", "last_progress", whole_days("clock", "last_progress").alias("days_stalled"))


UNPAID_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, clock AS (
  SELECT greatest((SELECT max(order_purchase_timestamp) FROM shop_orders), (SELECT max(notice_time) FROM payment_notices)) AS now
), paid AS (
  SELECT order_id, min(notice_time) AS paid_at FROM payment_notices WHERE outcome = 'paid' GROUP BY 1
)
SELECT o.order_id, order_purchase_timestamp, paid_at
FROM current_orders o LEFT JOIN paid ON paid.order_id = o.order_id, clock
WHERE order_purchase_timestamp + INTERVAL 24 HOUR < now
  AND (paid_at IS NULL OR paid_at > order_purchase_timestamp + INTERVAL 24 HOUR)
"""

STALLED_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, waiting AS (
  SELECT order_id, order_delivered_carrier_date AS sent, order_approved_at AS approved,
         greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date) AS last_progress,
         (SELECT max(order_purchase_timestamp) FROM shop_orders) AS now
  FROM current_orders
  WHERE order_delivered_customer_date IS NULL AND coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable')
)
SELECT order_id, CASE WHEN sent IS NOT NULL THEN 'carrier' WHEN approved IS NOT NULL THEN 'approved' ELSE 'purchased' END AS stage,
       last_progress, CAST((epoch_us(now) - epoch_us(last_progress)) // 86400000000 AS INTEGER) AS days_stalled
FROM waiting WHERE last_progress + INTERVAL 7 DAY <= now
"""
