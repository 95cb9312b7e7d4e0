"""Hand-derived answers on a tiny edge-case dataset built here.

The rows are made up for the test: one person with two customer records, a
city name in two states, a state with no orders, daypart and month
boundaries, a delivery one second short of five days, a canceled order with
a delivery date, an order with no customer, a split payment, means that sit
exactly on half a cent, a NULL freight and a tie.
"""

import datetime as dt
from decimal import Decimal

import pytest

from orderlens.plans import delivery, exploration, geography, payments, trends
from orderlens.schemas import conform


def _df(spark, table, header, rows):
    cols = header.split(",")
    data = [tuple(None if v == "" else v for v in r.split(",")) for r in rows]
    return conform(spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols)), table)


@pytest.fixture(scope="module")
def t(spark):
    customers = _df(
        spark,
        "customers",
        "customer_id,customer_unique_id,customer_city,customer_state",
        ["c1,u1,alpha,AA", "c2,u1,beta,AA", "c3,u3,alpha,BB", "c4,u4,gamma,CC", "c5,u5,delta,DD"],
    )
    orders = _df(
        spark,
        "shop_orders",
        "order_id,customer_id,order_status,order_purchase_timestamp,order_delivered_customer_date,order_estimated_delivery_date",
        [
            "o1,c1,delivered,2017-01-10 06:59:59,2017-01-15 06:59:58,2017-01-20 00:00:00",
            "o2,c2,delivered,2017-08-31 23:00:00,2017-09-10 18:00:00,2017-09-11 00:00:00",
            "o3,c3,delivered,2018-01-05 07:00:00,2018-01-30 12:00:00,2018-01-25 00:00:00",
            "o4,c3,canceled,2017-09-01 12:59:59,2017-09-03 13:00:00,2017-09-10 00:00:00",
            "o5,c4,delivered,2018-08-15 13:00:00,,2018-09-15 00:00:00",
            "o6,c9,shipped,2016-12-31 19:00:00,,2017-02-01 00:00:00",
        ],
    )
    pays = _df(
        spark,
        "payments",
        "order_id,payment_sequential,payment_type,payment_installments,payment_value",
        [
            "o1,1,credit_card,3,60.00",
            "o1,2,voucher,1,20.00",
            "o1,3,voucher,1,20.00",
            "o2,1,credit_card,3,100.02",
            "o3,1,boleto,1,250.00",
            "o4,1,credit_card,2,40.00",
            "o5,1,credit_card,0,50.03",
        ],
    )
    items = _df(
        spark,
        "order_items",
        "order_id,order_item_id,freight_value",
        ["o1,1,1.00", "o1,2,1.01", "o2,1,", "o3,1,30.00", "o4,1,10.00", "o5,1,20.00"],
    )
    return {"customers": customers, "orders": orders, "payments": pays, "items": items}


def rows(df):
    return [tuple(r) for r in df.collect()]


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_column_profile(t):
    got = rows(exploration.column_profile(t["customers"], "customers"))
    assert [r[2] for r in got] == ["text", "text", "integer", "text", "text"]
    assert all(r[3] == "YES" and r[4] is None and r[5] == 5 for r in got)
    assert [r[6] for r in got] == [0, 0, 5, 0, 0]
    assert [r[0] for r in got] == [1, 2, 3, 4, 5]


def test_order_time_range(t):
    assert rows(exploration.order_time_range(t["orders"])) == [
        (ts("2016-12-31 19:00:00"), ts("2018-08-15 13:00:00"), 6)
    ]


def test_order_time_range_empty(t):
    assert rows(exploration.order_time_range(t["orders"].limit(0))) == [(None, None, 0)]


def test_customer_coverage(t):
    assert rows(exploration.customer_coverage(t["customers"], t["orders"])) == [(3, 3)]
    windowed = exploration.customer_coverage(t["customers"], t["orders"], "2018-01-01", "2019-01-01")
    assert rows(windowed) == [(2, 2)]


def test_orders_by_year_and_month(t):
    assert rows(trends.orders_by_year(t["orders"])) == [(2016, 1), (2017, 3), (2018, 2)]
    assert rows(trends.orders_by_month(t["orders"])) == [(1, 2), (8, 2), (9, 1), (12, 1)]


def test_orders_by_daypart(t):
    assert rows(trends.orders_by_daypart(t["orders"])) == [(1, 2, 1, 2)]


def test_monthly_orders_by_state(t):
    assert rows(geography.monthly_orders_by_state(t["customers"], t["orders"])) == [
        ("AA", 1, 2017, 1),
        ("AA", 8, 2017, 1),
        ("BB", 1, 2018, 1),
        ("BB", 9, 2017, 1),
        ("CC", 8, 2018, 1),
    ]


def test_customers_by_state(t):
    assert rows(geography.customers_by_state(t["customers"])) == [("AA", 2), ("BB", 1), ("CC", 1), ("DD", 1)]


def test_delivery_times(t):
    assert sorted(rows(delivery.delivery_times(t["orders"])), key=lambda r: r[0]) == [
        ("o1", 4, -4),
        ("o2", 9, 0),
        ("o3", 25, 5),
        ("o5", None, None),
    ]


def test_freight_extremes(t):
    got = rows(delivery.freight_extremes(t["customers"], t["orders"], t["items"], k=1))
    assert got == [("BB", 20.0, "high"), ("AA", pytest.approx(1.005), "low")]
    assert len(rows(delivery.freight_extremes(t["customers"], t["orders"], t["items"], k=5))) == 6


def test_delivery_time_extremes(t):
    got = rows(delivery.delivery_time_extremes(t["customers"], t["orders"], k=2))
    assert sorted(got, key=lambda r: (r[2], r[0])) == [
        ("BB", Decimal("13.50"), "High"),
        ("CC", None, "High"),
        ("AA", Decimal("6.50"), "Low"),
        ("BB", Decimal("13.50"), "Low"),
    ]


def test_promised_days_vs_overall(t):
    assert rows(delivery.promised_days_vs_overall(t["customers"], t["orders"])) == [
        ("CC", Decimal("12.17")),
        ("BB", Decimal("-4.33")),
        ("AA", Decimal("-8.33")),
    ]


def test_monthly_orders_by_payment_type(t):
    got = sorted(rows(payments.monthly_orders_by_payment_type(t["orders"], t["payments"])))
    assert got == [
        (2017, 1, "credit_card", 1),
        (2017, 1, "voucher", 1),
        (2017, 8, "credit_card", 1),
        (2017, 9, "credit_card", 1),
        (2018, 1, "boleto", 1),
        (2018, 8, "credit_card", 1),
    ]


def test_orders_by_installments(t):
    assert sorted(rows(payments.orders_by_installments(t["payments"]))) == [(2, 1), (3, 2)]
