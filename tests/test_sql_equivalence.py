"""Each analysis against its plain-SQL statement, run by DuckDB on the same files."""

import pytest

from orderlens import jobs
from orderlens.plans import (
    affinity,
    cube,
)
from tests.sqlcheck import run_sql

# Sorted results whose row order is part of the answer.
ORDERED = {
    "orders_by_year",
    "orders_by_month",
    "monthly_orders_by_state",
    "customers_by_state",
    "freight_extremes",
    "promised_days_vs_overall",
    "early_delivery_states",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_buyers_are_close_to_the_exact_number(spark, data_root, folder):
    exact = {(a, b): (shared, either) for a, b, shared, either in run_sql(f"{data_root}/{folder}", affinity.SHARED_BUYERS_SQL)}
    found = {(r[0], r[1]): r[2] for r in jobs.shared_buyers_between_categories(spark, f"{data_root}/{folder}").collect()}
    assert set(found) == set(exact) and exact
    for pair, (shared, either) in exact.items():
        assert abs(found[pair] - shared) <= max(3, (shared * either / 50) ** 0.5)
