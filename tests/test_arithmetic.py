"""Means and shares at the edge of a rounding step, and null money."""

from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.functions import half_up_mean
from orderlens.plans.payments import payment_type_mix


def test_mean_is_exact_at_any_row_count(spark):
    cases = [
        ("123454999.45", 1_000_000, "123.45"),
        ("123455123.45", 1_000_001, "123.45"),
        ("1234549999.99", 10_000_000, "123.45"),
        ("1234550000.00", 10_000_000, "123.46"),
        ("-1234550000.00", 10_000_000, "-123.46"),
        ("0.01", 3, "0.00"),
    ]
    frame = spark.createDataFrame([(Decimal(s), n, e) for s, n, e in cases], "s decimal(38,2), n long, e string")
    rows = frame.select(half_up_mean(F.col("s"), F.col("n")).alias("m"), "e", "s", "n").collect()
    for r in rows:
        exact = (abs(r.s) * 200 + r.n) // (2 * r.n) / 100 * (1 if r.s >= 0 else -1)
        assert r.m == round(exact, 2) == Decimal(r.e)


def test_tiny_shares_are_kept(spark):
    payments = spark.createDataFrame(
        [("a", "card", 3_000_000_000.0), ("b", "voucher", 0.01)], "order_id string, payment_type string, payment_value double"
    )
    shares = {r.payment_type: r.value_share for r in payment_type_mix(payments).collect()}
    assert abs(shares["voucher"] / (0.01 / 3_000_000_000.01) - 1) < 1e-9
