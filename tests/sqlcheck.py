"""DuckDB over the same Parquet tables, and an order-insensitive comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "shop_orders",
    "order_items",
    "payments",
    "order_reviews",
    "customers",
    "products",
    "sellers",
    "geolocation",
    "payment_notices",
    "address_changes",
)


def duck(dataset_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(dataset_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(dataset_dir: str, sql: str) -> list[tuple]:
    con = duck(dataset_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else x)) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, float) else (False, "f", round(x, 6)) for x in r))


def same_value(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-9, ordered=False):
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = normalise(a), normalise(e)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            assert same_value(x, y, rel, abs_tol), f"row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
