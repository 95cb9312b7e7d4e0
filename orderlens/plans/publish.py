"""One consistent set of tables from the raw ones, with every broken row set aside."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import drop_exact_repeats, latest_orders
from orderlens.operators.counts import count_rows
from orderlens.operators.latest import CURRENT_ORDERS_CTE
from orderlens.sources import read_table, table_path
from orderlens.sources.tables import write_tables_concurrently

# What names a row of each table; points on the map have no key.
KEYS = {
    "customers": ["customer_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "geolocation": [],
    "shop_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id", "order_id"],
}
# The table that each reference must be found in.
PARENTS = {key[0]: table for table, key in KEYS.items() if len(key) == 1}
# Lists of keys up to this length are sent whole to every task.
BROADCAST_ROWS = 500_000


def merge_repeats(df: DataFrame, table: str) -> DataFrame:
    """Exact repeats become one row, and snapshots of an order its current row."""
    if table != "shop_orders":
        return drop_exact_repeats(df)
    return latest_orders(df).unionByName(drop_exact_repeats(df.where("order_id IS NULL")))


def small_side(df: DataFrame) -> DataFrame:
    """Store `df`, and have joins broadcast it if it is small.

    Its size is known only once it is computed; a join planned before that
    would move the large table too.
    """
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def merge_shared(raw: DataFrame, table: str) -> DataFrame:
    """merge_repeats(raw), with `_repeated` set on rows whose key another row left has too.

    A row alone with its key has no repeat, so only rows that share a key or
    lack one are compared as a whole.  Keys are counted with an aggregate and
    looked up with joins, so rows that share a key are never gathered in one
    task.
    """
    key = KEYS[table]
    if not key:
        return merge_repeats(raw, table).withColumn("_repeated", F.lit(None).cast("boolean"))

    def more_than_one(rows: DataFrame, flag: str) -> DataFrame:
        counts = rows.dropna(subset=key).groupBy(*key).count()
        return small_side(counts.where("count > 1").select(*key, F.lit(True).alias(flag)))

    marked = raw.join(more_than_one(raw, "_shared"), key, "left").select(*raw.columns, "_shared")
    compare = F.col("_shared").isNotNull() | reduce(Column.__or__, [F.col(k).isNull() for k in key])
    merged = merge_repeats(marked.where(compare).drop("_shared"), table).checkpoint()
    merged = merged.join(more_than_one(merged, "_repeated"), key, "left").select(*raw.columns, "_repeated")
    return marked.where(~compare).select(*raw.columns, F.lit(None).cast("boolean").alias("_repeated")).unionByName(merged)


def judge(raw: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The merged rows of a table with `reason`, the rules that a row breaks, or null for a sound row.

    parents holds the kept rows of the tables that this one refers to.  Only
    key columns meet there; the rows themselves are joined with the keys that
    were not found.
    """
    key = KEYS[table]
    rows = merge_shared(raw, table)
    reasons = [F.when(F.col(k).isNull(), f"null {k}") for k in key]
    reasons.append(F.when(F.col("_repeated"), f"repeated {', '.join(key)}"))
    for column, parent in PARENTS.items():
        if column in raw.columns and parent != table:
            used = raw.select(column).dropna().distinct()
            unknown = small_side(used.join(parents[parent].select(column), column, "left_anti"))
            rows = rows.join(unknown.withColumn(f"_unknown_{column}", F.lit(True)), column, "left")
            reasons.append(F.when(F.col(f"_unknown_{column}"), f"unknown {column}"))
    return rows.select(*raw.columns, F.nullif(F.concat_ws("; ", *reasons), F.lit("")).alias("reason"))


def publish_clean_tables(spark: SparkSession, dataset_dir: str, out_dir: str) -> DataFrame:
    """Store the rows that keep all rules, and the others with their reasons; report the counts.

    `<out_dir>/tables` is a dataset folder with unique keys and references
    that all resolve; `<out_dir>/quarantine` holds the other rows whole.
    Every table is judged before the first one is written, and a rerun
    replaces earlier output.  Running the job on the published tables merges
    and quarantines nothing.
    """
    counts, kept, writes = [], {}, {}
    for table in KEYS:  # parents come before the tables that refer to them
        raw = read_table(spark, dataset_dir, table)
        judged = judge(raw, table, kept).checkpoint()
        broken = judged.where("reason IS NOT NULL")
        kept[table] = judged.where("reason IS NULL").drop("reason")
        counts += [(table, "rows_in", raw), (table, "quarantined", broken), (table, "kept", kept[table])]
        writes[table] = (kept[table], table_path(os.path.join(out_dir, "tables"), table))
        writes[f"broken {table}"] = (broken, table_path(os.path.join(out_dir, "quarantine"), table))
    report = count_rows(counts).select(
        "table_name", "rows_in", (F.col("rows_in") - F.col("quarantined") - F.col("kept")).alias("merged"), "quarantined", "kept"
    )
    report = report.checkpoint()  # the raw tables may be replaced by a later run
    write_tables_concurrently(writes)
    return report


def _clean_sql() -> str:
    """SQL views of every table's merged and kept rows, and their counts."""
    ctes, counts = [], []
    for table in KEYS:
        key = KEYS[table]
        distinct = f"SELECT DISTINCT * FROM {table}"
        if table == "shop_orders":
            distinct = f"SELECT * FROM current_orders UNION ALL ({distinct} WHERE order_id IS NULL)"
        rules = [f"{k} IS NOT NULL" for k in key]
        if key:
            rules.append(f"count(*) OVER (PARTITION BY {', '.join(key)}) = 1")
        children = {"shop_orders": ["customer_id"], "order_items": ["order_id", "product_id", "seller_id"]}
        for column in children.get(table, ["order_id"] if table in ("payments", "order_reviews") else []):
            rules.append(f"({column} IS NULL OR {column} IN (SELECT {column} FROM kept_{PARENTS[column]}))")
        ctes.append(f"merged_{table} AS ({distinct})")
        ctes.append(f"kept_{table} AS (SELECT * FROM merged_{table}{' QUALIFY ' * bool(rules)}{' AND '.join(rules)})")
        total, merged, kept = (f"(SELECT count(*) FROM {p}{table})" for p in ("", "merged_", "kept_"))
        counts.append(f"SELECT '{table}' AS table_name, {total} AS rows_in, {total} - {merged} AS merged, {merged} - {kept} AS quarantined, {kept} AS kept")
    return ", ".join(ctes) + "\n" + "\nUNION ALL\n".join(counts)


PUBLISH_CLEAN_TABLES_SQL = f"WITH {CURRENT_ORDERS_CTE}, {_clean_sql()}"
