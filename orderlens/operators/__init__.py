"""Reusable relational operators built from DataFrame primitives."""

from orderlens.operators.dedupe import drop_exact_repeats, merge_latest
from orderlens.operators.latest import ORDER_COLUMNS, is_open, latest_orders, ranked_struct
from orderlens.operators.ranking import extremes, top_k

__all__ = [
    "ORDER_COLUMNS",
    "drop_exact_repeats",
    "extremes",
    "is_open",
    "latest_orders",
    "merge_latest",
    "ranked_struct",
    "top_k",
]
