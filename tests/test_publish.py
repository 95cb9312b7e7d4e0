"""Clean tables: what is kept, what is set aside and why, and which rows are compared as a whole."""

import pytest

from orderlens.plans import publish
from orderlens.schemas import TABLE_NAMES, conform, schema
from orderlens.sources.tables import write_dataset

# Made-up rows; columns not given are null.
ROWS = {
    "customers": [("c1", "u1"), ("c2", "u2"), ("c2", "u2"), ("c3", "u3"), ("c3", "other"), (None, "u4"), (None, "u4")],
    "products": [("p1",)],
    "sellers": [("s1",)],
    "geolocation": [("1000",), ("1000",)],
    "shop_orders": [
        ("o1", "c1", "created", "2017-01-01 10:00:00", None),
        ("o1", "c1", "approved", "2017-01-01 10:00:00", "2017-01-01 11:00:00"),
        ("o2", "c3", "created"),
        ("o3", None, "created"),
        (None, "c1", "created"),
    ],
    "order_items": [("o1", "1", "p1", "s1"), ("o1", "2", "lost", "gone"), ("o2", "1", "p1", None), (None, "1", "p1", "s1")],
    "payments": [("o1", "1", "voucher"), ("o1", "1", "boleto"), ("o1", "1", "boleto"), ("o3", "1", "boleto")],
    "order_reviews": [("r1", "o1", "5"), ("r1", "o3", "5"), ("r2", "o9", "5")],
}


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_only_rows_that_share_a_key_are_compared_whole(spark, tmp_path, monkeypatch, broadcast_rows):
    tables = {}
    for name in TABLE_NAMES:
        columns = schema(name).fieldNames()
        rows = [(*row, *[None] * (len(columns) - len(row))) for row in ROWS[name]]
        tables[name] = conform(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)), name)
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    write_dataset(tables, data)

    compared = {}
    merge = publish.merge_repeats

    def recorded(df, table):
        compared[table] = df.count()
        return merge(df, table)

    monkeypatch.setattr(publish, "merge_repeats", recorded)
    monkeypatch.setattr(publish, "BROADCAST_ROWS", broadcast_rows)
    counts = {r["table_name"]: tuple(r)[1:] for r in publish.publish_clean_tables(spark, data, out).collect()}
    assert counts == {
        "customers": (7, 2, 3, 2),
        "products": (1, 0, 0, 1),
        "sellers": (1, 0, 0, 1),
        "geolocation": (2, 1, 0, 1),
        "shop_orders": (5, 1, 2, 2),
        "order_items": (4, 0, 3, 1),
        "payments": (4, 1, 2, 1),
        "order_reviews": (3, 0, 1, 2),
    }
    reasons = {
        name: sorted(r["reason"] for r in spark.read.parquet(f"{out}/quarantine/{name}.parquet").collect())
        for name in ("customers", "shop_orders", "order_items", "payments", "order_reviews")
    }
    assert reasons == {
        "customers": ["null customer_id", "repeated customer_id", "repeated customer_id"],
        "shop_orders": ["null order_id", "unknown customer_id"],
        "order_items": ["null order_id", "unknown order_id", "unknown product_id; unknown seller_id"],
        "payments": ["repeated order_id, payment_sequential"] * 2,
        "order_reviews": ["unknown order_id"],
    }
    kept = {r["order_id"]: r["order_status"] for r in spark.read.parquet(f"{out}/tables/shop_orders.parquet").collect()}
    assert kept == {"o1": "approved", "o3": "created"}
    assert compared == {
        "customers": 6, "products": 0, "sellers": 0, "geolocation": 2,
        "shop_orders": 3, "order_items": 1, "payments": 3, "order_reviews": 0,
    }
