"""Results worked out by hand on a few made-up rows."""

import datetime as dt

import pytest

from orderlens.plans import affinity, cube, nearby, ratings, spelling, transit
from orderlens.schemas import conform, schema
from orderlens.streaming import progress


def at(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture
def table(spark):
    """Builds a declared table from rows given as dicts; columns left out are null."""

    def build(name, *rows):
        names = schema(name).fieldNames()
        text = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], ", ".join(f"{c} string" for c in names))
        return conform(text, name)

    return build


def order(order_id, bought=None, sent=None, delivered=None, status="shipped", customer="c1", approved=None):
    return {
        "order_id": order_id, "customer_id": customer, "order_status": status, "order_purchase_timestamp": bought,
        "order_approved_at": approved, "order_delivered_carrier_date": sent, "order_delivered_customer_date": delivered,
    }


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_rating_counts_only_reviews_answered_before_the_purchase(table):
    items = [{"order_id": o, "order_item_id": "1", "seller_id": s} for o, s in (("o1", "s"), ("o2", "s"), ("o3", "s"), ("o1", "t"), ("o1", None))]
    orders = [order("o1", "2018-01-01 10:00:00"), order("o2", "2018-01-02 10:00:00"), order("o3", "2018-01-05 10:00:00"), order("o4")]
    reviews = [
        {"review_id": "a", "order_id": "o1", "review_score": "5", "review_answer_timestamp": "2018-01-02 10:00:00"},
        {"review_id": "a", "order_id": "o1", "review_score": "5", "review_answer_timestamp": "2018-01-02 10:00:00"},
        {"review_id": "b", "order_id": "o2", "review_score": "2", "review_answer_timestamp": "2018-01-05 09:00:00"},
        {"review_id": "c", "order_id": "o2", "review_score": None, "review_answer_timestamp": "2018-01-03 09:00:00"},
        {"review_id": "d", "order_id": "o2", "review_score": "1", "review_answer_timestamp": None},
    ]
    found = ratings.seller_rating_at_purchase(table("order_items", *items), table("shop_orders", *orders), table("order_reviews", *reviews))
    # The answer at o2's very moment is too late for o2; o3 sees the scores 5 and 2.
    assert rows(found) == [("o1", 1, "s", 0, None), ("o1", 1, "t", 0, None), ("o2", 1, "s", 0, None), ("o3", 1, "s", 2, 3.5)]


def test_orders_in_transit_each_hour(table):
    orders = [
        order("full", sent="2018-01-01 22:00:00", delivered="2018-01-02 00:00:00"),  # at 22 and 23, not at 0
        order("part", sent="2018-01-01 23:15:00", delivered="2018-01-02 01:30:00"),  # at 0 and 1
        order("between", sent="2018-01-01 22:10:00", delivered="2018-01-01 22:50:00"),  # at no full hour
        order("open", sent="2018-01-02 03:00:01", status=None),  # from 4 on
        order("lost", sent="2018-01-01 05:00:00", status="canceled"),
        order("back", sent="2018-01-01 05:00:00", delivered="2018-01-01 05:00:00"),
    ]
    counts = [n for _, n in rows(transit.orders_in_transit(table("shop_orders", *orders)))]
    assert counts == [1, 1, 1, 1, 0, 0, 1]  # 22 to 4 o'clock
    assert rows(transit.orders_in_transit(table("shop_orders"))) == []


def test_open_orders_count_as_undelivered_while_watched(table):
    orders = [
        order("a", "2018-01-01 00:00:00", delivered="2018-01-02 12:00:00", status="delivered"),  # day 1
        order("b", "2018-01-01 00:00:00", delivered="2018-01-04 00:00:00", status="delivered"),  # day 3
        order("c", "2018-01-02 00:00:00"),  # open, watched for 2 days
        order("d", "2018-01-01 00:00:00", status="canceled"),
        order("e", "2018-01-03 00:00:00", delivered="2018-01-02 00:00:00"),
    ]
    found = transit.delivery_survival(table("shop_orders", *orders), table("customers", {"customer_id": "c1", "customer_state": "SP"}))
    assert rows(found) == [("SP", 0, 3, 0, 1.0), ("SP", 1, 3, 1, 1 - 1 / 3), ("SP", 2, 2, 0, 1 - 1 / 3), ("SP", 3, 1, 1, 0.0)]


def test_cube_counts_an_order_once_in_totals_over_categories(table):
    products = table("products", {"product_id": "p", "product_category": "toys"}, {"product_id": "q", "product_category": "art"})
    items = table("order_items", *[{"order_id": "o1", "product_id": p, "price": v} for p, v in (("p", "1.10"), ("q", "2.20"), ("q", None), ("x", "3"))])
    orders = table("shop_orders", order("o1", "2018-01-09 00:00:00"))
    found = {(r[1], r[3]): r[4:6] + (float(r[6]),) for r in rows(cube.sales_cube(items, orders, table("customers"), products))}
    for grouping in (0, 1, 4, 5):  # with the category
        assert found["toys", grouping] == (1, 1, 1.1) and found["art", grouping] == (2, 1, 2.2) and found[None, grouping] == (1, 1, 3.0)
    for grouping in (2, 3, 6, 7):
        assert found[None, grouping] == (4, 1, 6.3)
    assert rows(cube.sales_cube(table("order_items"), orders, table("customers"), products)) == []


def test_far_sellers_are_found_and_a_seller_counts_once(table):
    points = {1: (-23.5, -46.6), 2: (-23.6, -46.6), 3: (-3.1, -60.0), 4: (-30.0, -51.2), 5: (-24.5, -46.6)}
    geolocation = table("geolocation", *[
        {"geolocation_zip_code_prefix": str(z), "geolocation_lat": str(a), "geolocation_lng": str(b)} for z, (a, b) in points.items()
    ])
    sellers = table("sellers", *[{"seller_id": s, "seller_zip_code_prefix": z} for s, z in (("near", "2"), ("near", "5"), ("far", "3"), ("mid", "4"), ("nowhere", "9"))])
    items = table("order_items", *[{"seller_id": s, "product_id": "p"} for s in ("near", "far", "mid", "nowhere")])
    found = rows(nearby.nearest_sellers(
        table("customers", {"customer_zip_code_prefix": "1"}), sellers, items, table("products", {"product_id": "p", "product_category": "toys"}), geolocation
    ))
    assert [r[:4] for r in found] == [(1, "toys", 1, "near"), (1, "toys", 2, "mid"), (1, "toys", 3, "far")]
    assert abs(found[0][4] - 11.12) < 0.01  # a tenth of a degree of latitude


def test_typos(table):
    known = table("geolocation", *[{"geolocation_city": c, "geolocation_state": s} for c, s in (("São Paulo", "SP"), ("Santos", "sp "), ("Recife", "PE"))])
    typed = table("customers", *[{"customer_city": c, "customer_state": "SP"} for c in ("sao pualo", "SAO  PAULO", "Snatos ", "santo", "recife", "sant", None)])
    changes = table("address_changes", {"new_city": "Santo", "new_state": "sp"})
    sellers = table("sellers", {"seller_city": "santo / sp", "seller_state": "SP"})
    assert rows(spelling.misspelt_cities(typed, sellers, changes, known)) == [
        ("SP", "sant", "santos", 2, 1),
        ("SP", "santo", "santos", 1, 3),
        ("SP", "sao pualo", "sao paulo", 2, 1),
        ("SP", "snatos", "santos", 2, 1),
    ]


def purchases(spark, *histories):
    made = [(f"p{i}", at(f"2018-01-{day:02d}"), c) for i, visits in enumerate(histories) for day, names in enumerate(visits, 1) for c in names]
    return spark.createDataFrame(made, "customer_unique_id string, order_purchase_timestamp timestamp_ntz, product_category string")


def test_sequences_need_later_purchases(spark):
    three = [["a"], ["b", "c"], ["a"]]
    found = affinity.category_purchase_sequences(purchases(spark, three, three, three, [["a", "b"]], [["b"], ["a"]]))
    assert {tuple(r[0]): (r[1], round(r[2], 6)) for r in found.collect()} == {
        ("a", "a"): (3, 0.6),  # five persons bought a
        ("a", "b"): (3, 0.6),
        ("a", "c"): (3, 0.6),
        ("b", "a"): (4, 0.8),
        ("c", "a"): (3, 1.0),
        ("a", "b", "a"): (3, 1.0),
        ("a", "c", "a"): (3, 1.0),
    }
    assert affinity.category_purchase_sequences(purchases(spark, [["a"], ["b"]])).count() == 0


def test_shared_buyers_in_small_sketches(spark):
    sketches = affinity.buyer_sketches(purchases(spark, [["a"], ["b"]], [["a", "b"]], [["c"]]))
    assert rows(affinity.shared_buyers(sketches)) == [("a", "b", 2.0), ("a", "c", 0.0), ("b", "c", 0.0)]


def notice(order_id, time, outcome="paid"):
    return {"order_id": order_id, "notice_time": time, "outcome": outcome}


def test_a_late_message_withdraws_an_unpaid_order(table):
    orders = table("shop_orders", *[order(o, "2018-01-01 00:00:00") for o in ("paid", "late", "never")], order("edge", "2018-01-03 00:00:00"))
    first = table("payment_notices", notice("late", "2018-01-02 00:00:01"), notice("never", "2018-01-01 01:00:00", "declined"), notice("x", "2018-01-04 00:00:00"))
    log = progress.summaries(progress.progress_rows(orders, first))
    start = at("2018-01-01")
    assert rows(progress.unpaid_orders(log)) == [("late", start, at("2018-01-02 00:00:01")), ("never", start, None), ("paid", start, None)]
    then = progress.summaries(progress.progress_rows(table("shop_orders"), table("payment_notices", notice("paid", "2018-01-02 00:00:00"))))
    assert [r[0] for r in rows(progress.unpaid_orders(then.unionByName(log)))] == ["late", "never"]


def test_stalled_orders_leave_when_they_move_on(table):
    def summary(*made):
        return progress.summaries(progress.progress_rows(table("shop_orders", *made)))

    log = summary(
        order("a", "2018-01-01 00:00:00", status=None),
        order("b", "2018-01-01 00:00:00", approved="2018-01-02 00:00:00", status="approved"),
        order("c", "2018-01-01 00:00:00", approved="2018-01-02 00:00:01", status="approved"),
        order("clock", "2018-01-09 00:00:00"),
    )
    stuck = [("a", "purchased", at("2018-01-01"), 8), ("b", "approved", at("2018-01-02"), 7)]
    assert rows(progress.stalled_orders(log)) == stuck
    moved = summary(order("a", "2018-01-01 00:00:00", sent="2018-01-08 00:00:00"))
    assert rows(progress.stalled_orders(moved.unionByName(log))) == stuck[1:]
