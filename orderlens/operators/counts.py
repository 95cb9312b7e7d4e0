"""Row counts of several tables side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(parts: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """One row per table_name with a column for each measure, from (table_name, measure, rows).

    Every part is counted on its own; only the counts meet.
    """
    counted = [df.agg(F.count("*").alias("n")).select(F.lit(t).alias("table_name"), F.lit(m).alias("m"), "n") for t, m, df in parts]
    measures = dict.fromkeys(m for _, m, _ in parts)
    sums = [F.sum(F.when(F.col("m") == m, F.col("n"))).alias(m) for m in measures]
    return reduce(DataFrame.unionByName, counted).groupBy("table_name").agg(*sums)
