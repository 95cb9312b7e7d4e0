"""Typed city names that are a typo or two away from a known one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import clean_state, normalize_name, strip_accents
from orderlens.plans.places import STATE_SUFFIX


def _without_one(names: Column) -> Column:
    """All names in an array, and each of them with any one letter left out."""
    shorter = F.transform(
        names,
        lambda name: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(name), F.lit(1))),
            lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name))),
        ),
    )
    return F.array_distinct(F.concat(names, F.flatten(shorter)))


def _clean(rows: DataFrame, city: Column, state: str) -> DataFrame:
    named = rows.select(clean_state(state).alias("state"), normalize_name(city).alias("city"))
    return named.where((F.col("state") != "") & (F.col("city") != ""))


def misspelt_cities(customers: DataFrame, sellers: DataFrame, address_changes: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Each typed city unknown in its state, with every known city at most two typos away.

    A typo is a letter inserted, left out or replaced.  Names that near have
    a text in common once up to two letters are left out of each, so a join
    on those texts finds all pairs; the exact distance is then checked.
    Names are reduced to distinct ones before any of this.
    """
    bare = F.regexp_replace(strip_accents("seller_city"), STATE_SUFFIX, "")
    typed = (
        _clean(customers, F.col("customer_city"), "customer_state")
        .unionByName(_clean(address_changes, F.col("new_city"), "new_state"))
        .unionByName(_clean(sellers, bare, "seller_state"))
        .groupBy("state", "city")
        .agg(F.count(F.lit(1)).alias("uses"))
    )
    known = _clean(geolocation, F.col("geolocation_city"), "geolocation_state").distinct().checkpoint()
    unknown = typed.join(known, ["state", "city"], "left_anti")

    def texts(names: DataFrame) -> DataFrame:
        return names.withColumn("text", F.explode(_without_one(_without_one(F.array("city")))))

    near = texts(unknown).join(texts(known).withColumnRenamed("city", "known_city"), ["state", "text"]).drop("text").distinct()
    return near.withColumn("typos", F.levenshtein("city", "known_city")).where(F.col("typos") <= 2).select(
        "state", "city", "known_city", "typos", "uses"
    )


_NAME = "trim(regexp_replace(lower(strip_accents({0})), '\\s+', ' ', 'g'))"
_SUFFIX = "regexp_replace(strip_accents(seller_city), '\\s*[/,-]\\s*[A-Za-z]{2}\\s*$', '')"

MISSPELT_CITIES_SQL = f"""
WITH typed AS (
  SELECT upper(trim(customer_state)) AS state, {_NAME.format("customer_city")} AS city FROM customers
  UNION ALL SELECT upper(trim(new_state)), {_NAME.format("new_city")} FROM address_changes
  UNION ALL SELECT upper(trim(seller_state)), {_NAME.format(_SUFFIX)} FROM sellers
), known AS (
  SELECT DISTINCT upper(trim(geolocation_state)) AS state, {_NAME.format("geolocation_city")} AS known_city FROM geolocation
  WHERE trim(geolocation_city) <> ''
), counted AS (
  SELECT state, city, count(*) AS uses FROM typed WHERE state <> '' AND city <> ''
    AND (state, city) NOT IN (SELECT (state, known_city) FROM known WHERE state IS NOT NULL) GROUP BY ALL
)
SELECT state, city, known_city, CAST(levenshtein(city, known_city) AS INTEGER) AS typos, uses
FROM counted JOIN known USING (state) WHERE levenshtein(city, known_city) <= 2
"""
