"""The closest sellers of each category, found on a grid of growing cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import haversine_km
from orderlens.plans.places import ZIP_CENTROIDS_SQL, zip_centroids
from orderlens.plans.products import product_categories

# Cell sizes in degrees. The last one is wider than the area of valid points, so every seller is a neighbour.
CELLS = (0.25, 2.5, 62.5)


def offers(sellers: DataFrame, order_items: DataFrame, products: DataFrame, centroids: DataFrame) -> DataFrame:
    """Distinct (product_category, seller_id, lat, lng) of sellers with a place and what they sold."""
    at = centroids.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix"), "lat", "lng")
    placed = sellers.where(F.col("seller_id").isNotNull()).join(at, "seller_zip_code_prefix").select("seller_id", "lat", "lng").distinct()
    sold = order_items.select("seller_id", "product_id").distinct().join(product_categories(products), "product_id")
    categories = sold.where(F.col("product_category").isNotNull()).select("seller_id", "product_category").distinct()
    return categories.join(placed, "seller_id")


def _cell(degrees: Column, size: float) -> Column:
    return F.floor(degrees / size)


def _around(degrees: Column, size: float) -> Column:
    return F.sequence(_cell(degrees, size) - 1, _cell(degrees, size) + 1)


def _ranked(zips: DataFrame, sold: DataFrame, size: float, k: int, places: int) -> DataFrame:
    """The k nearest sellers in the nine cells around each (zip, category).

    A seller has at most `places` places, so the k * places nearest places
    hold the k nearest sellers.  Spark keeps just these before it shuffles.
    """
    near = zips.withColumn("y", F.explode(_around(F.col("lat"), size))).withColumn("x", F.explode(_around(F.col("lng"), size)))
    placed = sold.select(
        "product_category", "seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"),
        _cell(F.col("lat"), size).alias("y"), _cell(F.col("lng"), size).alias("x"),
    )
    km = haversine_km(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng")).alias("distance_km")
    pairs = near.join(placed, ["product_category", "y", "x"]).select("zip_code_prefix", "product_category", "lat", "seller_id", km)
    order = Window.partitionBy("zip_code_prefix", "product_category").orderBy("distance_km", "seller_id")
    few = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k * places)
    merged = few.groupBy("zip_code_prefix", "product_category", "lat", "seller_id").agg(F.min("distance_km").alias("distance_km"))
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_sellers(
    customers: DataFrame, sellers: DataFrame, order_items: DataFrame, products: DataFrame, geolocation: DataFrame, k: int = 3
) -> DataFrame:
    """For each customer zip prefix and category, the k sellers nearest to it.

    Sellers are looked up in the grid cell of a zip and the eight around it.
    All points outside these nine lie farther off than one cell is wide, so
    k sellers within that distance are final.  Zips and categories without
    them go on with larger cells; most are settled with the smallest.
    """
    centroids = zip_centroids(geolocation).select("zip_code_prefix", "lat", "lng").checkpoint()
    sold = offers(sellers, order_items, products, centroids).checkpoint()
    zips = customers.select(F.col("customer_zip_code_prefix").alias("zip_code_prefix")).distinct().join(centroids, "zip_code_prefix")
    # The catalogue has a few dozen categories, and each is a row of the result for every zip.
    names = sold.agg(F.collect_set("product_category").alias("names"))
    open_zips = zips.join(names).withColumn("product_category", F.explode("names")).drop("names")
    places = sold.groupBy("product_category", "seller_id").count().agg(F.max("count")).first()[0] or 1
    settled = []
    for size in CELLS:
        ranked = _ranked(open_zips, sold, size, k, places).checkpoint()
        if size == CELLS[-1]:
            settled.append(ranked)
            break
        # The distance to a meridian one cell away, less a little for rounding.
        reach = 6371.0 * 0.999 * F.asin(F.cos(F.radians("lat")) * F.sin(F.radians(F.lit(size))))
        done = ranked.where((F.col("rank") == k) & (F.col("distance_km") < reach)).select("zip_code_prefix", "product_category")
        settled.append(ranked.join(done, ["zip_code_prefix", "product_category"], "left_semi"))
        open_zips = open_zips.join(done, ["zip_code_prefix", "product_category"], "left_anti").checkpoint()
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    return result.select("zip_code_prefix", "product_category", "rank", "seller_id", "distance_km")


NEAREST_SELLERS_SQL = f"""
WITH places AS ({ZIP_CENTROIDS_SQL}), categories AS (
  SELECT product_id, min(product_category) AS product_category FROM products GROUP BY 1
), sold AS (
  SELECT DISTINCT product_category, s.seller_id, lat, lng
  FROM order_items i JOIN categories c ON c.product_id = i.product_id JOIN sellers s ON s.seller_id = i.seller_id
  JOIN places ON zip_code_prefix = seller_zip_code_prefix
  WHERE product_category IS NOT NULL
), zips AS (
  SELECT DISTINCT zip_code_prefix, lat, lng FROM customers JOIN places ON zip_code_prefix = customer_zip_code_prefix
), pairs AS (
  SELECT zip_code_prefix, product_category, seller_id,
         min(2 * 6371 * asin(least(1, sqrt(pow(sin(radians(s.lat - z.lat) / 2), 2)
             + cos(radians(z.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lng - z.lng) / 2), 2))))) AS distance_km
  FROM zips z CROSS JOIN sold s GROUP BY ALL
)
SELECT zip_code_prefix, product_category,
       CAST(row_number() OVER (PARTITION BY zip_code_prefix, product_category ORDER BY round(distance_km, 9), seller_id) AS INTEGER) AS rank,
       seller_id, distance_km
FROM pairs QUALIFY rank <= 3
"""
