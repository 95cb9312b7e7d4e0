"""Declared schemas of the eight marketplace tables and a conformer.

Every table is declared up front; nothing is inferred.  No column is declared
NOT NULL and no key is enforced, so every field is nullable and no analysis
may assume a key is unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Declared column lists, in declared order, as (name, SQL type of the source
# database).  The SQL type names are what column_profile reports.
DECLARED: dict[str, list[tuple[str, str]]] = {
    "customers": [
        ("customer_id", "text"),
        ("customer_unique_id", "text"),
        ("customer_zip_code_prefix", "integer"),
        ("customer_city", "text"),
        ("customer_state", "text"),
    ],
    "shop_orders": [
        ("order_id", "text"),
        ("customer_id", "text"),
        ("order_status", "text"),
        ("order_purchase_timestamp", "timestamp without time zone"),
        ("order_approved_at", "timestamp without time zone"),
        ("order_delivered_carrier_date", "timestamp without time zone"),
        ("order_delivered_customer_date", "timestamp without time zone"),
        ("order_estimated_delivery_date", "timestamp without time zone"),
    ],
    "order_items": [
        ("order_id", "text"),
        ("order_item_id", "integer"),
        ("product_id", "text"),
        ("seller_id", "text"),
        ("shipping_limit_date", "timestamp without time zone"),
        ("price", "double precision"),
        ("freight_value", "double precision"),
    ],
    "payments": [
        ("order_id", "text"),
        ("payment_sequential", "integer"),
        ("payment_type", "text"),
        ("payment_installments", "integer"),
        ("payment_value", "double precision"),
    ],
    "products": [
        ("product_id", "text"),
        ("product_category", "text"),
        ("product_name_length", "double precision"),
        ("product_description_length", "double precision"),
        ("product_photos_qty", "double precision"),
        ("product_weight_g", "double precision"),
        ("product_length_cm", "double precision"),
        ("product_height_cm", "double precision"),
        ("product_width_cm", "double precision"),
    ],
    "sellers": [
        ("seller_id", "text"),
        ("seller_zip_code_prefix", "integer"),
        ("seller_city", "text"),
        ("seller_state", "text"),
    ],
    "order_reviews": [
        ("review_id", "text"),
        ("order_id", "text"),
        ("review_score", "integer"),
        ("review_comment_title", "text"),
        ("review_creation_date", "text"),
        ("review_answer_timestamp", "text"),
    ],
    "geolocation": [
        ("geolocation_zip_code_prefix", "integer"),
        ("geolocation_lat", "double precision"),
        ("geolocation_lng", "double precision"),
        ("geolocation_city", "text"),
        ("geolocation_state", "text"),
    ],
}

TABLE_NAMES: tuple[str, ...] = tuple(DECLARED)

# Feeds that arrive beside the eight tables.
FEEDS: dict[str, list[tuple[str, str]]] = {
    "payment_notices": [
        ("order_id", "text"),
        ("notice_time", "timestamp without time zone"),
        ("outcome", "text"),
    ],
    "address_changes": [
        ("customer_unique_id", "text"),
        ("changed_at", "timestamp without time zone"),
        ("new_zip_code_prefix", "integer"),
        ("new_city", "text"),
        ("new_state", "text"),
    ],
}

_SPARK_TYPES: dict[str, DataType] = {
    "text": StringType(),
    "integer": IntegerType(),
    "double precision": DoubleType(),
    "timestamp without time zone": TimestampNTZType(),
}


def schema(table: str) -> StructType:
    """The Spark schema of a declared table or feed; every field nullable."""
    try:
        cols = (DECLARED | FEEDS)[table]
    except KeyError:
        raise ValueError(f"unknown table {table!r}; expected one of {(*TABLE_NAMES, *FEEDS)}") from None
    return StructType([StructField(name, _SPARK_TYPES[t], True) for name, t in cols])


def strict_cast(c: Column, name: str, target: DataType) -> Column:
    """Cast `c` to `target`, failing the job on a value that cannot be converted.

    Written with try_cast plus raise_error so that a malformed value fails
    whatever the session's ANSI setting.  Text becomes a timestamp as a
    wall-clock value with no zone, so the session zone never shifts it.
    """
    t = target.simpleString()
    converted = c.try_cast(target)
    return F.when(
        c.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot cast {name} to {t}: "), c.cast("string"))),
    ).otherwise(converted)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Give `df` exactly the declared columns of `table`: names, order and types.

    Columns not declared are dropped, declared columns missing from the input
    become all-null, and values are cast to the declared type.  A value that
    cannot be cast fails the job instead of silently becoming null.
    On input already in declared types this is a pure projection.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    target = schema(table)
    cols = []
    for field in target.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(strict_cast(F.col(field.name), field.name, field.dataType).alias(field.name))
    return df.select(*cols)
