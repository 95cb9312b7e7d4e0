"""A stored one-row-per-order table that batches are merged into.

Orders lie in buckets by a hash of order_id.  A merge writes new copies of
the buckets that its batch touches, so its cost follows the batch and not the
table.  Each write is a version: a folder of its own that counts once Spark
has put its _SUCCESS file there, which is the last step of a write.  Readers
take each bucket from the newest version that holds it, and a merge that
stops midway leaves the table as it was.

Nothing here deletes a version, so running readers are safe.  Remove folders
that `replaced_buckets` lists when no reader needs them any more.

Inside a bucket, open orders are stored apart from closed ones, so jobs that
watch open orders read only those.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from orderlens.operators import ORDER_COLUMNS, is_open, merge_latest
from orderlens.schemas import schema
from orderlens.sources.folders import names_in

BUCKET = "order_bucket"
OPEN = "is_open"


def bucket_of(order_id: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(order_id), F.lit(buckets)).cast("int")


def _parts(version: str) -> list[str]:
    """Number, kind (`all` or `part` of the table) and bucket count of a version, from its folder's name."""
    return version.split("=")[1].split("-")[:3]


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Complete versions from the newest back to the last one that replaced the whole table."""
    found = []
    for name in reversed(names_in(spark, table_dir)):
        if "_SUCCESS" in names_in(spark, os.path.join(table_dir, name)):
            found.append(name)
            if _parts(name)[1] == "all":
                break
    return found


def _folders(spark: SparkSession, table_dir: str) -> tuple[dict[int, str], list[str]]:
    """The folder of each bucket, and the folders that newer ones replace."""
    current, replaced = {}, []
    for version in _versions(spark, table_dir):
        for name in names_in(spark, os.path.join(table_dir, version)):
            if name.startswith(f"{BUCKET}="):
                folder = os.path.join(table_dir, version, name)
                if current.setdefault(int(name.split("=")[1]), folder) != folder:
                    replaced.append(folder)
    return current, replaced


def _write_version(orders: DataFrame, table_dir: str, kind: str, buckets: int, split: int) -> None:
    names = names_in(orders.sparkSession, table_dir)
    number = int(_parts(names[-1])[0]) + 1 if names else 0
    (
        orders.select(*ORDER_COLUMNS, bucket_of("order_id", buckets).alias(BUCKET), is_open().alias(OPEN))
        .repartition(BUCKET, F.pmod(F.xxhash64("order_id", F.lit(1)), F.lit(split)))
        .write.partitionBy(BUCKET, OPEN)
        .parquet(os.path.join(table_dir, f"version={number:010d}-{kind}-{buckets}-{uuid.uuid4().hex}"))
    )


def write_order_table(orders: DataFrame, table_dir: str, buckets: int = 16, split: int = 64) -> None:
    """Store `orders` (one row per order) as the whole table.

    The number of buckets stays with the table until it is written whole
    again.  Each bucket is written by up to `split` tasks.
    """
    _write_version(orders.where("order_id IS NOT NULL"), table_dir, "all", buckets, split)


def has_order_table(spark: SparkSession, table_dir: str) -> bool:
    return bool(_versions(spark, table_dir))


def _read(spark: SparkSession, table_dir: str, buckets: list[int] | None = None) -> DataFrame:
    """Rows of the given buckets, or of all, with the column is_open."""
    folders = [f for b, f in _folders(spark, table_dir)[0].items() if buckets is None or b in buckets]
    stored = StructType([*schema("shop_orders").fields, StructField(OPEN, BooleanType())])
    if not folders:
        return spark.createDataFrame([], stored)
    return spark.read.schema(stored).option("basePath", table_dir).parquet(*folders)


def read_order_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored table with its declared columns only."""
    return _read(spark, table_dir).select(*ORDER_COLUMNS)


def read_open_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """Orders not yet delivered, canceled or unavailable; files of other orders are not read."""
    return _read(spark, table_dir).where(OPEN).select(*ORDER_COLUMNS)


def replaced_buckets(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders whose rows newer versions have replaced."""
    return _folders(spark, table_dir)[1]


def merge_orders(spark: SparkSession, table_dir: str, batch: DataFrame, split: int = 64) -> None:
    """Merge order rows into the stored table by order_id.

    Per order id the table keeps the row that the current-row rule picks
    among the stored row and the batch rows: new ids are inserted and
    advanced rows replace stored ones.  Merging the same batch twice changes
    nothing.  Run one merge at a time.
    """
    buckets = int(_parts(_versions(spark, table_dir)[0])[2])
    batch = batch.select(*ORDER_COLUMNS).where("order_id IS NOT NULL")
    # At most `buckets` numbers; the merge reads only these buckets.
    touched = [r[0] for r in batch.select(bucket_of("order_id", buckets)).distinct().collect()]
    if touched:
        _write_version(merge_latest(_read(spark, table_dir, touched), batch), table_dir, "part", buckets, split)
