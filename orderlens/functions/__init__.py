"""Shared column expressions: whole days, exact money, name folding, distance."""

from orderlens.functions.expressions import (
    MONEY,
    band,
    clean_state,
    days_between,
    elapsed_seconds,
    half_up_mean,
    haversine_km,
    hours_between,
    money,
    money_sum,
    month_start,
    normalize_name,
    strip_accents,
    whole_days,
)

__all__ = [
    "MONEY",
    "band",
    "clean_state",
    "days_between",
    "elapsed_seconds",
    "half_up_mean",
    "haversine_km",
    "hours_between",
    "money",
    "money_sum",
    "month_start",
    "normalize_name",
    "strip_accents",
    "whole_days",
]
