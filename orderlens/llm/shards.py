"""Training shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and spread evenly over
the unit interval: row r of n gets the fraction (r - u) / n, where u is a
seeded offset of the source.  Sorted by fraction, the sources interleave in
proportion, so any run of rows matches the mixture, and equal cuts make the
shards.

Ranks are counted without gathering a source in one task.  Rows are cut into
buckets of their sort key; ranks inside a bucket need only the bucket's rows,
and the counts of earlier buckets are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096


def _ranked(rows: DataFrame, within: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """Add each row's place (from 1) in `order` among the rows with equal `within`, and their number.

    bucket must not decrease along `order` and takes at most BUCKETS values.
    """
    rows = rows.withColumn("bucket", bucket)
    keys = [*within, "bucket"]
    before = Window.partitionBy(*within).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("size"))
        .select(
            *(F.col(k).alias(f"of_{k}") for k in keys),
            F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"),
            F.sum("size").over(Window.partitionBy(*within)).alias(f"{name}_total"),
        )
    )
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"of_{k}"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) + F.col("earlier")
    return rows.join(counts, same).withColumn(name, place).drop("bucket", "earlier", *(f"of_{k}" for k in keys))


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """docs with each row's shard (from 0) and slot in it (gapless from 0).

    Shard sizes differ by one row at most, and each shard holds every source
    in its share of the whole, give or take a row or two.  The result
    depends on doc_id, source and seed alone.

    docs needs doc_id and source.  Its other columns pass through whatever
    their names, except shard and slot, which are overwritten.  They move
    between executors, so leave the text out and join it by doc_id.  A null
    source is a source of its own.  Repeated rows each get a slot, and an
    empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select("doc_id", "source", F.struct(*(F.col(f"`{c}`") for c in kept)).alias("kept"))
    rows = rows.withColumn("order", F.xxhash64(F.lit(seed), "doc_id"))
    place = F.shiftrightunsigned(F.col("order").bitwiseXOR(F.lit(-(1 << 63))), 52)
    rows = _ranked(rows, ["source"], place, ["order", "doc_id"], "rank")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), F.lit(1 << 20)) / (1 << 20)
    rows = rows.withColumn("fraction", (F.col("rank") - offset) / F.col("rank_total"))
    place = F.least(F.floor(F.col("fraction") * BUCKETS), F.lit(BUCKETS - 1))
    rows = _ranked(rows.withColumn("all", F.lit(0)), ["all"], place, ["fraction", "source", "rank"], "place")
    number, total = F.col("place") - 1, F.col("place_total")
    shard = F.expr(f"(place - 1) * {shards} div place_total")
    first = F.expr(f"(shard * place_total + {shards - 1}) div {shards}")
    return (
        rows.withColumn("shard", shard.cast("int"))
        .withColumn("slot", number - first)
        .select("kept.*", "shard", "slot")
    )
