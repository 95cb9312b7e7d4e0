"""Runnable jobs: each reads the stored tables of a dataset directory.

Every function takes (spark, dataset_dir), where dataset_dir holds one
Parquet table per declared table (`<table>.parquet`), and returns a
DataFrame.  Most are lazy; jobs that train models, store tables or cut
lineage run part of their work at once.  What they store lies under the
session's shared checkpoint location (see orderlens.sources.shared_dir).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import latest_orders as _latest_orders
from orderlens.plans import (
    affinity,
    approx,
    cube,
    customers as cust,
    delivery,
    exploration,
    facts,
    geography,
    models,
    money,
    nearby,
    payments as pay,
    places,
    planning,
    products as prod,
    publish,
    quality,
    ratings,
    report,
    reviews,
    sellers as sell,
    spelling,
    transit,
    trends,
)
from orderlens.schemas import TABLE_NAMES, conform
from orderlens.sources import read_table, shared_dir, table_path, write_table


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _tag(d: str) -> str:
    """A folder name for outputs derived from dataset folder `d`."""
    base = os.path.basename(os.path.normpath(d)) or "dataset"
    return f"{base}-{hashlib.sha1(os.path.abspath(d).encode()).hexdigest()[:8]}"


# Jobs that store tables


def analysis_report(spark: SparkSession, d: str) -> DataFrame:
    """Store each of the seventeen core analyses as a table; report their row counts."""
    return report.analysis_report(spark, d, shared_dir(spark, "analysis_report", _tag(d)))


def dedupe_exact_rows(spark: SparkSession, d: str) -> DataFrame:
    """Store every table without exact repeats; report rows in, out and dropped."""
    return report.dedupe_tables(spark, d, shared_dir(spark, "dedupe_exact_rows", _tag(d)))


def publish_clean_tables(spark: SparkSession, d: str) -> DataFrame:
    """Store one consistent set of tables and a quarantine of broken rows; report rows merged, quarantined and kept."""
    return publish.publish_clean_tables(spark, d, shared_dir(spark, "publish_clean_tables", _tag(d)))


def order_facts(spark: SparkSession, d: str) -> DataFrame:
    """Store and return the wide table of one row per order."""
    facts_of = facts.order_facts(
        _t(spark, d, "shop_orders"),
        _t(spark, d, "customers"),
        _t(spark, d, "order_items"),
        _t(spark, d, "payments"),
        _t(spark, d, "order_reviews"),
    )
    write_table(facts_of, path := shared_dir(spark, "order_facts", _tag(d)))
    return spark.read.parquet(path)


# Exploration


def column_profile(spark: SparkSession, d: str) -> DataFrame:
    return exploration.column_profile(_t(spark, d, "customers"), "customers")


def order_time_range(spark: SparkSession, d: str) -> DataFrame:
    return exploration.order_time_range(_t(spark, d, "shop_orders"))


def customer_coverage(spark: SparkSession, d: str) -> DataFrame:
    return exploration.customer_coverage(_t(spark, d, "customers"), _t(spark, d, "shop_orders"))


# Trends


def orders_by_year(spark: SparkSession, d: str) -> DataFrame:
    return trends.orders_by_year(_t(spark, d, "shop_orders"))


def orders_by_month(spark: SparkSession, d: str) -> DataFrame:
    return trends.orders_by_month(_t(spark, d, "shop_orders"))


def orders_by_daypart(spark: SparkSession, d: str) -> DataFrame:
    return trends.orders_by_daypart(_t(spark, d, "shop_orders"))


def weekday_hour_heatmap(spark: SparkSession, d: str) -> DataFrame:
    return trends.weekday_hour_heatmap(_t(spark, d, "shop_orders"))


def daily_orders_moving_average(spark: SparkSession, d: str) -> DataFrame:
    return trends.daily_orders_moving_average(_t(spark, d, "shop_orders"))


# Geography and places


def monthly_orders_by_state(spark: SparkSession, d: str) -> DataFrame:
    return geography.monthly_orders_by_state(_t(spark, d, "customers"), _t(spark, d, "shop_orders"))


def customers_by_state(spark: SparkSession, d: str) -> DataFrame:
    return geography.customers_by_state(_t(spark, d, "customers"))


def state_order_share(spark: SparkSession, d: str) -> DataFrame:
    return geography.state_order_share(_t(spark, d, "customers"), _t(spark, d, "shop_orders"))


def monthly_growth_by_state(spark: SparkSession, d: str) -> DataFrame:
    return geography.monthly_growth_by_state(_t(spark, d, "customers"), _t(spark, d, "shop_orders"))


def zip_centroids(spark: SparkSession, d: str) -> DataFrame:
    return places.zip_centroids(_t(spark, d, "geolocation"))


def canonical_city_per_zip(spark: SparkSession, d: str) -> DataFrame:
    return places.canonical_city_per_zip(_t(spark, d, "geolocation"))


def seller_city_normalization(spark: SparkSession, d: str) -> DataFrame:
    return places.seller_city_normalization(_t(spark, d, "sellers"), _t(spark, d, "geolocation"))


def customer_city_normalization(spark: SparkSession, d: str) -> DataFrame:
    return places.customer_city_normalization(_t(spark, d, "customers"), _t(spark, d, "geolocation"))


# Money


def payment_growth(spark: SparkSession, d: str) -> DataFrame:
    return money.payment_growth(_t(spark, d, "shop_orders"), _t(spark, d, "payments"))


def payments_by_state(spark: SparkSession, d: str) -> DataFrame:
    return money.payments_by_state(
        _t(spark, d, "customers"), _t(spark, d, "shop_orders"), _t(spark, d, "payments")
    )


def freight_by_state(spark: SparkSession, d: str) -> DataFrame:
    return money.freight_by_state(
        _t(spark, d, "customers"), _t(spark, d, "shop_orders"), _t(spark, d, "order_items")
    )


def freight_price_ratio_by_state(spark: SparkSession, d: str) -> DataFrame:
    return money.freight_price_ratio_by_state(
        _t(spark, d, "customers"), _t(spark, d, "shop_orders"), _t(spark, d, "order_items")
    )


def order_value_by_state(spark: SparkSession, d: str) -> DataFrame:
    return money.order_value_by_state(
        _t(spark, d, "customers"),
        _t(spark, d, "shop_orders"),
        _t(spark, d, "payments"),
        _t(spark, d, "order_items"),
    )


def state_month_kpis(spark: SparkSession, d: str) -> DataFrame:
    return money.state_month_kpis(
        _t(spark, d, "customers"),
        _t(spark, d, "shop_orders"),
        _t(spark, d, "payments"),
        _t(spark, d, "order_items"),
    )


def payment_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    return money.payment_reconciliation(
        _t(spark, d, "shop_orders"), _t(spark, d, "order_items"), _t(spark, d, "payments")
    )


# Delivery


def delivery_times(spark: SparkSession, d: str) -> DataFrame:
    return delivery.delivery_times(_t(spark, d, "shop_orders"))


def freight_extremes(spark: SparkSession, d: str) -> DataFrame:
    return delivery.freight_extremes(
        _t(spark, d, "customers"), _t(spark, d, "shop_orders"), _t(spark, d, "order_items")
    )


def delivery_time_extremes(spark: SparkSession, d: str) -> DataFrame:
    return delivery.delivery_time_extremes(_t(spark, d, "customers"), _t(spark, d, "shop_orders"))


def promised_days_vs_overall(spark: SparkSession, d: str) -> DataFrame:
    return delivery.promised_days_vs_overall(_t(spark, d, "customers"), _t(spark, d, "shop_orders"))


def early_delivery_states(spark: SparkSession, d: str) -> DataFrame:
    return delivery.early_delivery_states(_t(spark, d, "customers"), _t(spark, d, "shop_orders"))


def late_delivery_rate_by_state(spark: SparkSession, d: str) -> DataFrame:
    return delivery.late_delivery_rate_by_state(_t(spark, d, "customers"), _t(spark, d, "shop_orders"))


def undelivered_backlog_aging(spark: SparkSession, d: str) -> DataFrame:
    return delivery.undelivered_backlog_aging(_t(spark, d, "shop_orders"))


def order_distance_vs_delivery(spark: SparkSession, d: str) -> DataFrame:
    return delivery.order_distance_vs_delivery(
        _t(spark, d, "shop_orders"),
        _t(spark, d, "order_items"),
        _t(spark, d, "customers"),
        _t(spark, d, "sellers"),
        _t(spark, d, "geolocation"),
    )


# Payments


def monthly_orders_by_payment_type(spark: SparkSession, d: str) -> DataFrame:
    return pay.monthly_orders_by_payment_type(_t(spark, d, "shop_orders"), _t(spark, d, "payments"))


def orders_by_installments(spark: SparkSession, d: str) -> DataFrame:
    return pay.orders_by_installments(_t(spark, d, "payments"))


def payment_type_mix(spark: SparkSession, d: str) -> DataFrame:
    return pay.payment_type_mix(_t(spark, d, "payments"))


def order_value_by_installments(spark: SparkSession, d: str) -> DataFrame:
    return pay.order_value_by_installments(_t(spark, d, "payments"))


def installment_interest_by_type(spark: SparkSession, d: str) -> DataFrame:
    return pay.installment_interest_by_type(_t(spark, d, "payments"), _t(spark, d, "order_items"))


def approval_lag_by_payment_type(spark: SparkSession, d: str) -> DataFrame:
    return pay.approval_lag_by_payment_type(_t(spark, d, "shop_orders"), _t(spark, d, "payments"))


# People


def repeat_customers(spark: SparkSession, d: str) -> DataFrame:
    return cust.repeat_customers(_t(spark, d, "customers"), _t(spark, d, "shop_orders"))


def customer_value_summary(spark: SparkSession, d: str) -> DataFrame:
    return cust.customer_value_summary(
        _t(spark, d, "customers"), _t(spark, d, "shop_orders"), _t(spark, d, "payments")
    )


def rfm_segments(spark: SparkSession, d: str) -> DataFrame:
    return cust.rfm_segments(_t(spark, d, "customers"), _t(spark, d, "shop_orders"), _t(spark, d, "payments"))


def customer_cohort_retention(spark: SparkSession, d: str) -> DataFrame:
    return cust.customer_cohort_retention(_t(spark, d, "customers"), _t(spark, d, "shop_orders"))


# Products


def category_monthly_sales(spark: SparkSession, d: str) -> DataFrame:
    return prod.category_monthly_sales(
        _t(spark, d, "order_items"), _t(spark, d, "products"), _t(spark, d, "shop_orders")
    )


def top_categories_by_state(spark: SparkSession, d: str) -> DataFrame:
    return prod.top_categories_by_state(
        _t(spark, d, "customers"),
        _t(spark, d, "shop_orders"),
        _t(spark, d, "order_items"),
        _t(spark, d, "products"),
    )


def freight_vs_weight(spark: SparkSession, d: str) -> DataFrame:
    return prod.freight_vs_weight(_t(spark, d, "order_items"), _t(spark, d, "products"))


def basket_size_distribution(spark: SparkSession, d: str) -> DataFrame:
    return prod.basket_size_distribution(_t(spark, d, "order_items"))


def category_review_scores(spark: SparkSession, d: str) -> DataFrame:
    return prod.category_review_scores(
        _t(spark, d, "order_reviews"), _t(spark, d, "order_items"), _t(spark, d, "products")
    )


# Reviews


def review_date_parse(spark: SparkSession, d: str) -> DataFrame:
    """Typed review dates; rows that fail to parse are also stored, raw, in a
    quarantine table under the shared checkpoint location."""
    raw = _t(spark, d, "order_reviews")
    write_table(reviews.review_date_quarantine(raw), shared_dir(spark, "review_date_quarantine", _tag(d)))
    return reviews.review_date_parse(raw)


def review_score_vs_delivery(spark: SparkSession, d: str) -> DataFrame:
    return reviews.review_score_vs_delivery(
        _t(spark, d, "order_reviews"), _t(spark, d, "shop_orders"), _t(spark, d, "customers")
    )


def review_score_by_lateness(spark: SparkSession, d: str) -> DataFrame:
    return reviews.review_score_by_lateness(_t(spark, d, "order_reviews"), _t(spark, d, "shop_orders"))


# Sellers


def seller_scorecard(spark: SparkSession, d: str) -> DataFrame:
    return sell.seller_scorecard(
        _t(spark, d, "order_items"),
        _t(spark, d, "shop_orders"),
        _t(spark, d, "order_reviews"),
        _t(spark, d, "sellers"),
    )


def seller_handoff_delays(spark: SparkSession, d: str) -> DataFrame:
    return sell.seller_handoff_delays(_t(spark, d, "order_items"), _t(spark, d, "shop_orders"))


def seller_monthly_review_trend(spark: SparkSession, d: str) -> DataFrame:
    return sell.seller_monthly_review_trend(
        _t(spark, d, "order_items"), _t(spark, d, "shop_orders"), _t(spark, d, "order_reviews")
    )


def category_delivery_performance(spark: SparkSession, d: str) -> DataFrame:
    return prod.category_delivery_performance(
        _t(spark, d, "order_items"), _t(spark, d, "products"), _t(spark, d, "shop_orders")
    )


def interstate_flows(spark: SparkSession, d: str) -> DataFrame:
    return sell.interstate_flows(
        _t(spark, d, "order_items"), _t(spark, d, "sellers"), _t(spark, d, "shop_orders"), _t(spark, d, "customers")
    )


def category_state_delivery_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return prod.category_state_delivery_quantiles(
        _t(spark, d, "order_items"), _t(spark, d, "products"), _t(spark, d, "shop_orders"), _t(spark, d, "customers")
    )


def products_bought_together(spark: SparkSession, d: str) -> DataFrame:
    return prod.products_bought_together(_t(spark, d, "order_items"))


def free_shipping_thresholds(spark: SparkSession, d: str) -> DataFrame:
    return facts.free_shipping_thresholds(_t(spark, d, "shop_orders"), _t(spark, d, "customers"), _t(spark, d, "order_items"))


def review_title_terms(spark: SparkSession, d: str) -> DataFrame:
    return reviews.review_title_terms(_t(spark, d, "order_reviews"))


# Quality


def orphan_key_report(spark: SparkSession, d: str) -> DataFrame:
    return quality.orphan_key_report({t: _t(spark, d, t) for t in TABLE_NAMES})


def timestamp_sequence_check(spark: SparkSession, d: str) -> DataFrame:
    return quality.timestamp_sequence_check(_t(spark, d, "shop_orders"))


def order_status_funnel(spark: SparkSession, d: str) -> DataFrame:
    return quality.order_status_funnel(_t(spark, d, "shop_orders"))


def orders_latest_state(spark: SparkSession, d: str) -> DataFrame:
    """One current row per order id from the raw feed of repeats and snapshots."""
    return _latest_orders(_t(spark, d, "shop_orders"))


def conform_table_schema(spark: SparkSession, d: str) -> DataFrame:
    """The stored orders given exactly their declared columns, order and types."""
    return conform(spark.read.parquet(table_path(d, "shop_orders")), "shop_orders")


# Approximate


def approx_customers_by_state(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_customers_by_state(_t(spark, d, "customers"))


def approx_delivery_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_delivery_quantiles(_t(spark, d, "customers"), _t(spark, d, "shop_orders"))


def approx_top_sellers(spark: SparkSession, d: str) -> DataFrame:
    return approx.approx_top_sellers(_t(spark, d, "order_items"))


# Learned scores and planning


def late_delivery_model(spark: SparkSession, d: str) -> DataFrame:
    """Late-delivery risk for orders from 2018-06-01; the model and its
    held-out AUC are stored under the shared checkpoint location."""
    return models.late_delivery_model(
        _t(spark, d, "shop_orders"),
        _t(spark, d, "order_items"),
        _t(spark, d, "customers"),
        _t(spark, d, "sellers"),
        _t(spark, d, "products"),
        _t(spark, d, "geolocation"),
        shared_dir(spark, "late_delivery_model", _tag(d)),
    )


def low_review_model(spark: SparkSession, d: str) -> DataFrame:
    return models.low_review_model(
        _t(spark, d, "order_reviews"),
        _t(spark, d, "shop_orders"),
        _t(spark, d, "order_items"),
        _t(spark, d, "customers"),
        _t(spark, d, "sellers"),
        _t(spark, d, "products"),
        _t(spark, d, "geolocation"),
        shared_dir(spark, "low_review_model", _tag(d)),
    )


def promised_date_model(spark: SparkSession, d: str) -> DataFrame:
    """Promised delivery days for orders from 2018-06-01; the model and its quality are stored."""
    return models.promised_date_model(
        _t(spark, d, "shop_orders"),
        _t(spark, d, "order_items"),
        _t(spark, d, "customers"),
        _t(spark, d, "sellers"),
        _t(spark, d, "products"),
        _t(spark, d, "geolocation"),
        shared_dir(spark, "promised_date_model", _tag(d)),
    )


def monthly_demand_forecast(spark: SparkSession, d: str) -> DataFrame:
    return planning.monthly_demand_forecast(_t(spark, d, "customers"), _t(spark, d, "shop_orders"))


def delivery_zone_clusters(spark: SparkSession, d: str) -> DataFrame:
    return planning.delivery_zone_clusters(_t(spark, d, "geolocation"), _t(spark, d, "customers"), _t(spark, d, "shop_orders"))


# Looking back at each moment


def seller_rating_at_purchase(spark: SparkSession, d: str) -> DataFrame:
    return ratings.seller_rating_at_purchase(
        _t(spark, d, "order_items"), _t(spark, d, "shop_orders"), _t(spark, d, "order_reviews")
    )


def orders_in_transit(spark: SparkSession, d: str) -> DataFrame:
    return transit.orders_in_transit(_t(spark, d, "shop_orders"))


def delivery_survival(spark: SparkSession, d: str) -> DataFrame:
    return transit.delivery_survival(_t(spark, d, "shop_orders"), _t(spark, d, "customers"))


def sales_cube(spark: SparkSession, d: str) -> DataFrame:
    return cube.sales_cube(
        _t(spark, d, "order_items"), _t(spark, d, "shop_orders"), _t(spark, d, "customers"), _t(spark, d, "products")
    )


# Places near each other, and names near each other


def nearest_sellers(spark: SparkSession, d: str) -> DataFrame:
    return nearby.nearest_sellers(*[_t(spark, d, t) for t in ("customers", "sellers", "order_items", "products", "geolocation")])


def misspelt_cities(spark: SparkSession, d: str) -> DataFrame:
    return spelling.misspelt_cities(*[_t(spark, d, t) for t in ("customers", "sellers", "address_changes", "geolocation")])


# What people buy together and one after another


def _category_purchases(spark: SparkSession, d: str) -> DataFrame:
    return affinity.category_purchases(*[_t(spark, d, t) for t in ("customers", "shop_orders", "order_items", "products")])


def shared_buyers_between_categories(spark: SparkSession, d: str) -> DataFrame:
    """Store one summary of buyers per category, and estimate from these how many buyers each two share."""
    path = shared_dir(spark, "category_buyers", _tag(d))
    write_table(affinity.buyer_sketches(_category_purchases(spark, d)), path)
    return affinity.shared_buyers(spark.read.parquet(path))


def category_purchase_sequences(spark: SparkSession, d: str) -> DataFrame:
    return affinity.category_purchase_sequences(_category_purchases(spark, d))
