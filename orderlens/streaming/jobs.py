"""Streaming jobs over append-only Parquet feeds of order and payment rows.

Each job reads its feed with Structured Streaming, keeps its result table up
to date after every micro-batch through foreachBatch, and records progress
in a checkpoint folder, so a stopped job resumes without losing or double
counting rows.  Runs use the available-now trigger: process everything that
has arrived, then stop; schedule them as often as freshness requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import MONEY, money, whole_days
from orderlens.schemas import schema
from orderlens.sources.folders import names_in
from orderlens.sources.order_store import has_order_table, merge_orders, read_open_orders, write_order_table

TS = "order_purchase_timestamp"
FILES_PER_BATCH = 1000


def _feed(spark: SparkSession, table: str, source_dir: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema(table)).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def _run(stream: DataFrame, sink, checkpoint_dir: str, mode: str) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _overwrite(path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return sink


def monthly_orders_by_state_stream(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Streaming orders per (customer_state, month, year), as in the batch job.

    A stream-static inner join on customer_id, then a running count.  There
    is no watermark on purpose: rows arriving late, however far behind, count
    in their own purchase month.  The state holds one counter per state and
    month, which the calendar bounds.
    """
    c = customers.select("customer_id", "customer_state")
    return (
        orders.select("order_id", "customer_id", TS)
        .join(c, "customer_id")
        .groupBy("customer_state", F.month(TS).alias("month"), F.year(TS).alias("year"))
        .agg(F.count("order_id").alias("no_of_orders"))
    )


def run_monthly_orders_by_state(
    spark: SparkSession,
    source_dir: str,
    customers: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Process newly arrived order files and rewrite the result table."""
    stream = monthly_orders_by_state_stream(_feed(spark, "shop_orders", source_dir, files_per_batch), customers)
    _run(stream, _overwrite(result_dir), checkpoint_dir, "complete")


def order_days(orders: DataFrame) -> DataFrame:
    """How many rows (copies) each order_id has per purchase day."""
    return (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id", F.to_date(TS).alias("day"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def daily_payments_stream(payments: DataFrame, days: DataFrame) -> DataFrame:
    """Streaming payment rows and exact value per purchase day of their order.

    Each payment row joins every order row with its order_id.  `days` is the
    result of order_days, so a payment row counts `copies` times without the
    order rows being repeated in the join.
    """
    j = payments.select("order_id", "payment_value").join(days, "order_id")
    return j.groupBy("day").agg(
        F.sum("copies").cast("long").alias("payments"),
        F.sum(money("payment_value") * F.col("copies")).cast(MONEY).alias("value"),
    )


def run_daily_payments(
    spark: SparkSession,
    source_dir: str,
    orders: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Process newly arrived payment files and rewrite the result table.

    The orders are reduced once per run, not once per micro-batch.
    """
    days = order_days(orders).checkpoint()
    stream = daily_payments_stream(_feed(spark, "payments", source_dir, files_per_batch), days)
    _run(stream, _overwrite(result_dir), checkpoint_dir, "complete")


def _ensure_order_table(spark: SparkSession, table_dir: str) -> None:
    if not has_order_table(spark, table_dir):
        write_order_table(spark.createDataFrame([], schema("shop_orders")), table_dir)


def run_order_state_upsert(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Upsert each micro-batch of order snapshots into the one-row-per-order table.

    The merge keeps, per order id, the row the current-row rule picks among
    the stored row and the batch rows, so the final table does not depend on
    arrival order or batch sizes, and a replayed batch changes nothing.
    """
    _ensure_order_table(spark, table_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_orders(spark, table_dir, batch)

    _run(_feed(spark, "shop_orders", source_dir, files_per_batch), sink, checkpoint_dir, "append")


def overdue(open_orders: DataFrame, clock) -> DataFrame:
    """Open orders whose promised date is strictly before `clock`."""
    return open_orders.where(F.col("order_estimated_delivery_date") < clock).select(
        "order_id",
        "order_status",
        "order_estimated_delivery_date",
        whole_days(clock, F.col("order_estimated_delivery_date")).alias("days_overdue"),
    )


def _advance_clock(batch: DataFrame, batch_id: int, clock_dir: str) -> Column:
    """The greatest purchase time up to this batch, stored for the next one.

    Batches take turns between two folders, so a stop during a write leaves
    the time of the batch before.
    """
    spark = batch.sparkSession
    seen = batch.agg(F.max(TS).alias("clock"))
    for turn in names_in(spark, clock_dir):
        if "_SUCCESS" in names_in(spark, f"{clock_dir}/{turn}"):
            seen = seen.unionByName(spark.read.parquet(f"{clock_dir}/{turn}"))
    clock = F.lit(seen.agg(F.max("clock")).first()[0]).cast("timestamp_ntz")
    spark.range(1).select(clock.alias("clock")).write.mode("overwrite").parquet(f"{clock_dir}/turn{batch_id % 2}")
    return clock


def run_late_delivery_alerts(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    clock_dir: str,
    alerts_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Keep an alert table of open orders past their promised date.

    The clock is the greatest purchase time seen so far.  Each micro-batch is
    merged into the order table, the clock advances, and the alerts are
    written again from the table's open orders: orders that the clock has
    passed are added, and orders since delivered or canceled drop out.
    Closed orders are read only in buckets that the batch touches.
    """
    _ensure_order_table(spark, state_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_orders(spark, state_dir, batch)
        clock = _advance_clock(batch, batch_id, clock_dir)
        overdue(read_open_orders(spark, state_dir), clock).write.mode("overwrite").parquet(alerts_dir)

    _run(_feed(spark, "shop_orders", source_dir, files_per_batch), sink, checkpoint_dir, "append")
