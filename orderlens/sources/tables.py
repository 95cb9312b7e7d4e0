"""Reading and writing the stored tables of a dataset directory.

A dataset directory holds one Parquet table per declared table, named
`<table>.parquet`.  Reads always apply the declared schema, so a file with
extra columns is pruned and column types never depend on inference.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from orderlens.schemas import TABLE_NAMES, conform


def table_path(dataset_dir: str, table: str) -> str:
    return os.path.join(dataset_dir, f"{table}.parquet")


def read_table(spark: SparkSession, dataset_dir: str, table: str) -> DataFrame:
    """Scan a stored table by name, with exactly its declared columns and types.

    Only columns a query later uses are read: Spark prunes the projection down
    to the Parquet scan, and filters are pushed into it.
    """
    return conform(spark.read.parquet(table_path(dataset_dir, table)), table)


def read_tables(spark: SparkSession, dataset_dir: str, *tables: str) -> dict[str, DataFrame]:
    names = tables or TABLE_NAMES
    return {t: read_table(spark, dataset_dir, t) for t in names}


def write_table(df: DataFrame, path: str) -> None:
    """Write a table as Parquet, replacing an earlier copy at the same path.

    Overwrite, never append: a rerun leaves the same rows, not duplicates.
    """
    df.write.mode("overwrite").parquet(path)


def write_tables_concurrently(writes: dict[str, tuple[DataFrame, str]], workers: int = 4) -> None:
    """Write independent results at the same time, each replacing its path.

    The writes share no stages, so submitting them from a few threads lets
    the scheduler fill idle executors with one job while another finishes.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for f in [pool.submit(write_table, df, path) for df, path in writes.values()]:
            f.result()


def write_dataset(tables: dict[str, DataFrame], dataset_dir: str) -> None:
    """Store each table as `<dataset_dir>/<table>.parquet` in its declared schema.

    Every table replaces its earlier copy, so rebuilding a dataset twice
    leaves the same data; the tables are written concurrently.
    """
    write_tables_concurrently({t: (conform(df, t), table_path(dataset_dir, t)) for t, df in tables.items()})


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    Jobs that must store tables or cut lineage write under
    `spark.checkpoint.dir`, which a cluster points at shared storage that
    survives the loss of any executor.  Raises if the session has none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that store tables"
        )
    return os.path.join(root, "orderlens", *parts)
