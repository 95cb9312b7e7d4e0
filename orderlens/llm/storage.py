"""Cutting lineage into the session's shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, which all executors share.

    A session without the setting gets a new local folder, which only suits
    a single machine.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def stored(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, also after an executor is lost.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
