"""Distributed counts of rows with a strictly smaller value.

Ranking a whole table with one un-partitioned window sends every row to a
single task.  Here the values are first reduced to a histogram (one row per
distinct value, with map-side partial counts), the histogram is cut into
buckets at approximate quantiles, and the prefix count is assembled from a
tiny per-bucket total plus a window inside each bucket.  No task ever holds
more than one bucket of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_below(df: DataFrame, value: str, out: str, buckets: int = 64) -> DataFrame:
    """Add `out`: the number of rows of `df` whose `value` is strictly smaller.

    Null values get a null count and are not counted for others.
    """
    return df.join(below_counts(df, value, out, buckets), value, "left")


def below_counts(df: DataFrame, value: str, out: str, buckets: int = 64) -> DataFrame:
    """One row per distinct non-null `value` of `df`: (value, rows of df strictly below it)."""
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    probs = [i / buckets for i in range(1, buckets)]
    # The cut points are a fixed-size list (buckets - 1 values), not data.
    cuts = hist.agg(F.percentile_approx(value, probs, 10_000).alias("b")).first()["b"] or []
    v = F.col(value)
    bucket = sum(((v > F.lit(c)).cast("int") for c in sorted(set(cuts))), F.lit(0))
    bucketed = hist.select(value, "_c", bucket.alias("_b"))
    per_bucket = bucketed.groupBy("_b").agg(F.sum("_c").alias("_bc"))
    # At most `buckets` rows: a window over all of them is one tiny task.
    offsets = per_bucket.select(
        "_b",
        F.coalesce(
            F.sum("_bc").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    inside = F.coalesce(
        F.sum("_c").over(Window.partitionBy("_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    return bucketed.select(value, "_b", inside.alias("_in")).join(offsets, "_b").select(
        value, (F.col("_off") + F.col("_in")).cast("long").alias(out)
    )
