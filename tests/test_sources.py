"""CSV ingestion, the order store, incremental loads and the laws they keep."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from orderlens.operators import is_open, latest_orders
from orderlens.plans.report import dedupe_tables
from orderlens.schemas import TABLE_NAMES, schema
from orderlens.sources import ingest_tables, read_csv, read_table, shared_dir, table_path
from orderlens.sources import incremental
from orderlens.sources.incremental import load_ledger, load_new_order_files
from orderlens.sources.order_store import merge_orders, read_open_orders, read_order_table, replaced_buckets, write_order_table


@pytest.fixture
def scratch(spark):
    return shared_dir(spark, "tests", uuid.uuid4().hex)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _same(a, b):
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


def test_csv_dialect_cases(spark, scratch):
    # Made-up export rows: a zip with a leading zero, empty fields quoted and
    # unquoted, and a review title with a comma, doubled quotes and a line break.
    _write(
        f"{scratch}/customers.csv",
        "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n"
        'c1,u1,01046,"",SP\n'
        "c2,,,sao paulo,\n",
    )
    _write(
        f"{scratch}/order_reviews.csv",
        "review_id,order_id,review_score,review_comment_title,review_creation_date,review_answer_timestamp\n"
        'r1,o1,5,"ok, ""great""\nsecond line",2017-10-15 00:00:00,2017-10-16 10:00:00\n',
    )
    c = read_csv(spark, f"{scratch}/customers.csv", "customers").orderBy("customer_id").collect()
    assert c[0]["customer_zip_code_prefix"] == 1046
    assert c[0]["customer_city"] is None
    assert c[1]["customer_unique_id"] is None and c[1]["customer_state"] is None
    r = read_csv(spark, f"{scratch}/order_reviews.csv", "order_reviews").collect()
    assert len(r) == 1
    assert r[0]["review_comment_title"] == 'ok, "great"\nsecond line'


def test_timestamps_keep_wall_clock_in_any_zone(spark, scratch):
    _write(
        f"{scratch}/shop_orders.csv",
        "order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,"
        "order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date\n"
        "o1,c1,delivered,2017-10-15 00:30:00,,,,\n",
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        row = read_csv(spark, f"{scratch}/shop_orders.csv", "shop_orders").select(
            "order_purchase_timestamp", F.hour("order_purchase_timestamp").alias("h")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row[0] == dt.datetime(2017, 10, 15, 0, 30) and row[1] == 0


def test_malformed_value_fails_the_load(spark, scratch):
    _write(f"{scratch}/payments.csv", "order_id,payment_sequential,payment_type,payment_installments,payment_value\no1,abc,boleto,1,2.5\n")
    with pytest.raises(Exception):
        read_csv(spark, f"{scratch}/payments.csv", "payments").collect()


def test_header_only_gives_empty_typed_table(spark, scratch):
    _write(f"{scratch}/sellers.csv", "seller_id,seller_zip_code_prefix,seller_city,seller_state\n")
    df = read_csv(spark, f"{scratch}/sellers.csv", "sellers")
    assert df.count() == 0 and df.schema == schema("sellers")


def test_ingest_round_trip_and_rerun(spark, sf001, scratch):
    csv_dir, out = f"{scratch}/csv", f"{scratch}/tables"
    for t in TABLE_NAMES:
        # The export is built here from the stored tables, as the shop would write it.
        (
            spark.read.parquet(table_path(sf001, t))
            .write.option("header", True)
            .option("escape", '"')
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{csv_dir}/{t}.csv")
        )
    first = {r[0]: r[1] for r in ingest_tables(spark, csv_dir, out).collect()}
    for t in TABLE_NAMES:
        assert first[t] == spark.read.parquet(table_path(sf001, t)).count()
        assert read_table(spark, out, t).schema == schema(t)
    for t in TABLE_NAMES:
        assert _same(read_table(spark, out, t), read_table(spark, sf001, t)), t
    again = {r[0]: r[1] for r in ingest_tables(spark, csv_dir, out).collect()}
    assert again == first


def test_latest_orders_laws(spark, sf001):
    orders = read_table(spark, sf001, "shop_orders")
    once = latest_orders(orders)
    assert once.count() == orders.where(F.col("order_id").isNotNull()).select("order_id").distinct().count()
    shuffled = orders.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    assert _same(latest_orders(shuffled), once)
    assert _same(latest_orders(once), once)


def test_latest_orders_prefers_the_row_furthest_along(spark):
    rows = [
        ("o1", "c1", "shipped", "2017-01-01 10:00:00", "2017-01-01 11:00:00", "2017-01-02 00:00:00", None, "2017-01-20 00:00:00"),
        ("o1", "c1", "delivered", "2017-01-01 10:00:00", "2017-01-01 11:00:00", "2017-01-02 00:00:00", "2017-01-09 00:00:00", "2017-01-20 00:00:00"),
        ("o1", "c1", "delivered", "2017-01-01 10:00:00", "2017-01-01 11:00:00", "2017-01-02 00:00:00", "2017-01-09 00:00:00", "2017-01-20 00:00:00"),
        ("o2", "c2", "created", "2017-01-03 10:00:00", None, None, None, None),
        (None, "c3", "created", "2017-01-03 10:00:00", None, None, None, None),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in schema("shop_orders").fieldNames()))
    from orderlens.schemas import conform

    got = {r["order_id"]: r["order_status"] for r in latest_orders(conform(df, "shop_orders")).collect()}
    assert got == {"o1": "delivered", "o2": "created"}


def test_merge_orders_is_idempotent_and_matches_latest(spark, sf001, scratch):
    orders = read_table(spark, sf001, "shop_orders")
    delivered = F.col("order_delivered_customer_date").isNotNull()
    table = f"{scratch}/orders"
    write_order_table(latest_orders(orders.where(~delivered)), table)
    merge_orders(spark, table, orders.where(delivered))
    first = read_order_table(spark, table)
    assert _same(first, latest_orders(orders))
    merge_orders(spark, table, orders.where(delivered))
    assert _same(read_order_table(spark, table), latest_orders(orders))


@pytest.mark.parametrize("written", [False, True])
def test_stopped_merge_leaves_the_table_readable_and_can_be_repeated(spark, sf001, scratch, monkeypatch, written):
    orders = read_table(spark, sf001, "shop_orders")
    delivered = F.col("order_delivered_customer_date").isNotNull()
    table = f"{scratch}/orders"
    write_order_table(latest_orders(orders.where(~delivered)), table, buckets=5)
    before = read_order_table(spark, table)
    if written:
        # Everything is written but for the file that completes the version.
        spark._jsc.hadoopConfiguration().set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        try:
            merge_orders(spark, table, orders.where(delivered))
        finally:
            spark._jsc.hadoopConfiguration().unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    else:
        broken = orders.where(delivered).withColumn("order_status", F.raise_error(F.lit("stopped")).cast("string"))
        with pytest.raises(Exception, match="stopped"):
            merge_orders(spark, table, broken)
    assert _same(read_order_table(spark, table), before)
    merge_orders(spark, table, orders.where(delivered))
    assert _same(read_order_table(spark, table), latest_orders(orders))
    assert _same(read_open_orders(spark, table), latest_orders(orders).where(is_open()))
    assert len(replaced_buckets(spark, table)) == 5


def test_whole_write_replaces_buckets_that_it_leaves_empty(spark, sf001, scratch):
    orders = latest_orders(read_table(spark, sf001, "shop_orders"))
    write_order_table(orders, f"{scratch}/orders", buckets=7)
    write_order_table(orders.limit(1), f"{scratch}/orders", buckets=3)
    assert read_order_table(spark, f"{scratch}/orders").count() == 1


def _land_orders(landing, name, orders):
    rows = "".join(",".join("" if v is None else str(v) for v in r) + "\n" for r in orders.collect())
    _write(f"{landing}/{name}", ",".join(orders.columns) + "\n" + rows)


@pytest.mark.parametrize("step", ["_publish", "ledger"])
def test_incremental_load_is_exact_after_a_stop(spark, sf001, scratch, monkeypatch, step):
    landing, table, ledger = f"{scratch}/landing", f"{scratch}/orders", f"{scratch}/ledger"
    orders = spark.read.parquet(table_path(sf001, "shop_orders"))
    early = F.coalesce(F.month("order_purchase_timestamp") <= 6, F.lit(False))
    _land_orders(landing, "orders_a.csv", orders.where(early))
    assert load_new_order_files(spark, landing, table, ledger) == 1
    october = F.coalesce(F.month("order_purchase_timestamp") >= 10, F.lit(False))
    _land_orders(landing, "orders_b.csv", orders.where(~early & ~october))
    _land_orders(landing, "orders_c.csv", orders.where(october))
    _land_orders(landing, "orders_none.csv", orders.limit(0))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        if step == "_publish":  # after the ledger, before the rows are in place
            stopped.setattr(incremental, "_publish", stop)
        else:  # after the rows are staged, before the ledger
            stopped.setattr(incremental.F, "coalesce", stop)
        with pytest.raises(KeyboardInterrupt):
            load_new_order_files(spark, landing, table, ledger)
    assert load_new_order_files(spark, landing, table, ledger) == (0 if step == "_publish" else 3)
    assert load_new_order_files(spark, landing, table, ledger) == 0
    stored = spark.read.parquet(table)
    assert stored.schema == schema("shop_orders")
    assert _same(stored, orders)
    counts = dict(map(tuple, load_ledger(spark, ledger).collect()))
    assert counts == {
        "orders_a.csv": orders.where(early).count(),
        "orders_b.csv": orders.where(~early & ~october).count(),
        "orders_c.csv": orders.where(october).count(),
        "orders_none.csv": 0,
    }


def test_dedupe_law(spark, sf001, scratch):
    first = {r[0]: r for r in dedupe_tables(spark, sf001, f"{scratch}/once").collect()}
    for t in TABLE_NAMES:
        assert first[t][3] == first[t][1] - first[t][2]
    second = {r[0]: r for r in dedupe_tables(spark, f"{scratch}/once", f"{scratch}/twice").collect()}
    assert all(second[t][3] == 0 for t in TABLE_NAMES)


def test_conform_drops_adds_and_casts(spark):
    df = spark.createDataFrame(
        [("o1", "2017-10-15 00:30:00", "extra")], "order_id string, order_purchase_timestamp string, junk string"
    )
    from orderlens.schemas import conform

    out = conform(df, "shop_orders")
    assert out.schema == schema("shop_orders")
    row = out.first()
    assert row["order_purchase_timestamp"] == dt.datetime(2017, 10, 15, 0, 30)
    assert row["customer_id"] is None


def test_conform_fails_on_a_value_that_cannot_be_cast(spark):
    from orderlens.schemas import conform

    df = spark.createDataFrame([("o1", "not a time")], "order_id string, order_purchase_timestamp string")
    with pytest.raises(Exception):
        conform(df, "shop_orders").collect()


def test_conform_is_identity_on_typed_tables(spark, sf001):
    from orderlens.schemas import conform

    src = spark.read.parquet(table_path(sf001, "payments"))
    assert _same(conform(src, "payments"), src)


def test_write_dataset_replaces_earlier_copies(spark, sf001, scratch):
    from orderlens.sources import write_dataset

    tables = {t: read_table(spark, sf001, t) for t in ("sellers", "products")}
    write_dataset(tables, scratch)
    write_dataset(tables, scratch)
    for t, df in tables.items():
        assert _same(read_table(spark, scratch, t), df)


def test_failed_ingest_leaves_stored_tables_untouched(spark, sf001, scratch):
    csv_dir, out = f"{scratch}/csv", f"{scratch}/tables"
    for t in TABLE_NAMES:
        spark.read.parquet(table_path(sf001, t)).limit(20).write.option("header", True).option(
            "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss"
        ).csv(f"{csv_dir}/{t}.csv")
    ingest_tables(spark, csv_dir, out)
    before = read_table(spark, out, "customers").count()
    # A made-up malformed export: text in the integer zip column.
    _write(
        f"{scratch}/bad/customers.csv",
        "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\nc1,u1,abc,x,SP\n",
    )
    for t in TABLE_NAMES:
        if t != "customers":
            spark.read.csv(f"{csv_dir}/{t}.csv", header=True).limit(1).write.option("header", True).csv(
                f"{scratch}/bad/{t}.csv"
            )
    with pytest.raises(Exception):
        ingest_tables(spark, f"{scratch}/bad", out)
    assert read_table(spark, out, "customers").count() == before
    assert read_table(spark, out, "payments").count() == 20
