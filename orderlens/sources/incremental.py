"""Exactly-once loading of order CSV files as they arrive in a landing folder.

A run loads the files that its ledger has not recorded, in three steps:

1. Their rows are written to a hidden staging folder inside the table.
2. One ledger file records all of them with their row counts.  This commits.
3. The staged files are moved into the table, one rename each.

A run stopped before its ledger file leaves nothing visible, and the next run
loads those files again.  A run stopped later is finished by the next run,
which moves the files that are still staged.  So after any run that ends, the
table's folder holds exactly the rows of all recorded files.  Run one load at
a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.schemas import schema
from orderlens.sources.csv_files import csv_reader
from orderlens.sources.folders import move, names_in, remove_own

STAGING = "_staging"
LEDGER_SCHEMA = "source_file string, rows long, load_run string"


def _ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    if names_in(spark, ledger_dir):
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    return spark.createDataFrame([], LEDGER_SCHEMA)


def _publish(spark: SparkSession, table_dir: str, run: str) -> None:
    """Move a run's staged files into the table."""
    staged = os.path.join(table_dir, STAGING, run)
    for folder in names_in(spark, staged):
        if folder.startswith("source_file="):
            for name in names_in(spark, os.path.join(staged, folder)):
                # Spark gives the files of several folders the same name.
                target = f"{folder.removeprefix('source_file=')}-{name}"
                move(spark, os.path.join(staged, folder, name), os.path.join(table_dir, target))


def _finish_stopped_runs(spark: SparkSession, table_dir: str, ledger: DataFrame) -> None:
    staged = names_in(spark, os.path.join(table_dir, STAGING))
    if staged:
        for row in ledger.where(F.col("load_run").isin(staged)).select("load_run").distinct().collect():
            _publish(spark, table_dir, row.load_run)


def load_new_order_files(spark: SparkSession, landing_dir: str, table_dir: str, ledger_dir: str) -> int:
    """Load every CSV file in `landing_dir` not loaded before; return how many.

    Rows are stored under `table_dir` with the declared columns of orders.  A
    value that fails its type fails the whole run before anything is recorded.
    """
    ledger = _ledger(spark, ledger_dir)
    _finish_stopped_runs(spark, table_dir, ledger)
    landed = [(name,) for name in names_in(spark, landing_dir) if name.endswith(".csv")]
    new = spark.createDataFrame(landed, "source_file string").join(ledger, "source_file", "left_anti")
    todo = sorted(row.source_file for row in new.collect())
    if not todo:
        return 0
    run = uuid.uuid4().hex
    staged = os.path.join(table_dir, STAGING, run)
    rows = csv_reader(spark, "shop_orders").csv([os.path.join(landing_dir, name) for name in todo])
    declared = schema("shop_orders")
    (
        rows.select(*declared.fieldNames(), F.col("_metadata.file_name").alias("source_file"))
        .write.partitionBy("source_file")
        .parquet(staged)
    )
    stored = StructType([*declared.fields, StructField("source_file", StringType())])
    counts = spark.read.schema(stored).parquet(staged).groupBy("source_file").agg(F.count("*").alias("rows"))
    (
        spark.createDataFrame([(name,) for name in todo], "source_file string")
        .join(counts, "source_file", "left")
        .select("source_file", F.coalesce("rows", F.lit(0)).alias("rows"), F.lit(run).alias("load_run"))
        .coalesce(1)
        .write.mode("append")
        .parquet(ledger_dir)
    )
    _publish(spark, table_dir, run)
    remove_own(spark, staged)
    return len(todo)


def load_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """One row per loaded file: source_file and the data rows loaded from it."""
    return _ledger(spark, ledger_dir).select("source_file", "rows")
