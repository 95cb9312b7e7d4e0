"""Top-k and bottom-k selection over small aggregated results.

Both branches sort the same aggregate; Spark plans each as
TakeOrderedAndProject (a per-task heap of k rows merged once), so no full sort
of the input happens and the aggregate's exchange is reused by the second
branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first k rows of `df` under `order` (ties must be broken by the caller)."""
    return df.orderBy(*order).limit(k)


def extremes(
    df: DataFrame,
    value: str,
    key: str,
    k: int,
    high_tag: str,
    low_tag: str,
    tag_col: str = "type",
) -> DataFrame:
    """Tag the k highest and k lowest rows of `df` by `value`.

    A null value ranks highest (first among the high rows, last among the
    low rows); ties go by `key` ascending.  A row can be on both lists.
    """
    high = top_k(df, k, F.col(value).desc_nulls_first(), F.col(key).asc_nulls_last())
    low = top_k(df, k, F.col(value).asc_nulls_last(), F.col(key).asc_nulls_last())
    return high.withColumn(tag_col, F.lit(high_tag)).unionByName(
        low.withColumn(tag_col, F.lit(low_tag))
    )
