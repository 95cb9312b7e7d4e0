"""Listing, moving and removing files on any store that Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in `folder`, sorted; none if it does not exist."""
    fs, path = _at(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file; fails if the target exists."""
    fs, path = _at(spark, source)
    new = _at(spark, target)[1]
    if fs.exists(new) or not fs.rename(path, new):
        raise OSError(f"cannot move {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder. Only for folders that the same run created."""
    fs, hadoop_path = _at(spark, path)
    fs.delete(hadoop_path, True)
