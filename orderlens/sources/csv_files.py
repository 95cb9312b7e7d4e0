"""Typed loading of the raw CSV exports.

The exports are comma-separated with a header row, double-quote quoting with
doubled inner quotes, and fields that may span lines.  Every file is read with
its declared schema (never inferred) in FAILFAST mode, so a value that fails its
type fails the whole load instead of becoming null.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schemas import TABLE_NAMES, conform, schema
from orderlens.sources.folders import remove_own
from orderlens.sources.tables import table_path, write_dataset

# Timestamp layout of the exports: wall-clock time with no zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def csv_reader(spark: SparkSession, table: str):
    """A DataFrameReader configured for the export dialect of `table`.

    Any text may hold line breaks, so one task reads a whole file.  Split
    large exports into several files to load them in parallel.
    """
    return (
        spark.read.schema(schema(table))
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", "")
    )


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load one table from CSV with its declared schema; fail on malformed values."""
    return conform(csv_reader(spark, table).csv(path), table)


def ingest_tables(
    spark: SparkSession, csv_dir: str, out_dir: str, tables: tuple[str, ...] = TABLE_NAMES
) -> DataFrame:
    """Load `<csv_dir>/<table>.csv` for each table into typed Parquet tables.

    `out_dir` becomes a dataset folder (`<table>.parquet` per table) that every
    job in orderlens.jobs can read.

    All files are first parsed into a staging folder made for this run; only
    when every table has loaded without a malformed value are the stored
    tables replaced, so a failed load leaves the earlier tables untouched.
    Each stored table replaces its earlier copy, so a rerun leaves identical
    tables.  Returns one row per table: table_name and row_count, the data
    rows loaded (read back from the stored table).
    """
    staging = os.path.join(out_dir, f"_staging-{uuid.uuid4().hex}")
    try:
        write_dataset({t: read_csv(spark, os.path.join(csv_dir, f"{t}.csv"), t) for t in tables}, staging)
        write_dataset({t: spark.read.parquet(table_path(staging, t)) for t in tables}, out_dir)
    finally:
        remove_own(spark, staging)
    counts = [
        spark.read.parquet(table_path(out_dir, t)).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(t).alias("table_name"), "row_count")
        for t in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
