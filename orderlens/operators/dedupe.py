"""Exact-repeat removal and the merge of order snapshots into a current table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderlens.operators.latest import ORDER_COLUMNS, latest_orders


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column to one; nulls equal nulls.

    Text compares byte for byte.  Planned as a hash aggregate on all columns
    with a map-side partial step, so repeats are dropped before the shuffle.
    """
    return df.dropDuplicates()


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of order rows into a one-row-per-order table.

    For each order id in either input the result keeps the row the current-row
    rule would keep among the stored row and the batch rows: new ids are
    inserted and rows that have advanced replace the stored ones.  Merging the
    same batch again changes nothing, since the rule is idempotent.
    """
    cols = list(ORDER_COLUMNS)
    return latest_orders(current.select(*cols).unionByName(batch.select(*cols)))
