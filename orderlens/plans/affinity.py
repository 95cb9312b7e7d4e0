"""Which product categories the same people buy, and in what order."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.customers import PERSON, TS, _PERSON_ORDERS_SQL, person_orders
from orderlens.plans.products import product_categories

LONGEST = 2**31 - 1


def category_purchases(customers: DataFrame, orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct (person, purchase time, category); items without a category don't count."""
    named = product_categories(products).where(F.col("product_category").isNotNull())
    bought = order_items.select("order_id", "product_id").distinct().join(named, "product_id").select("order_id", "product_category")
    return person_orders(customers, orders).join(bought, "order_id").select(PERSON, TS, "product_category").distinct()


def buyer_sketches(purchases: DataFrame, log_entries: int = 14) -> DataFrame:
    """One small summary of the buyers of each category.

    A theta sketch keeps at most 2 ** log_entries hashed persons, however
    many there are.  Sketches of new orders can be merged into stored ones.
    """
    return purchases.groupBy("product_category").agg(F.theta_sketch_agg(PERSON, log_entries).alias("buyers"))


def shared_buyers(sketches: DataFrame) -> DataFrame:
    """The estimated number of persons who buy both of every two categories.

    Reads only the summaries: a row per category, so the join of them stays
    as small as the result.  With S persons buying both and E buying either,
    the standard error is about the root of S * E / 2 ** log_entries, and
    none while the sketches hold everybody.
    """
    a = sketches.select(F.col("product_category").alias("category_a"), F.col("buyers").alias("a"))
    b = sketches.select(F.col("product_category").alias("category_b"), F.col("buyers").alias("b"))
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double")
    return a.join(b, F.col("category_a") < F.col("category_b")).select("category_a", "category_b", both.alias("shared_buyers"))


# Exact numbers of shared buyers.
SHARED_BUYERS_SQL = f"""
WITH {_PERSON_ORDERS_SQL}, categories AS (
  SELECT product_id, min(product_category) AS c FROM products GROUP BY 1
), bought AS (
  SELECT DISTINCT customer_unique_id AS person, c
  FROM po JOIN order_items i ON i.order_id = po.order_id JOIN categories k ON k.product_id = i.product_id WHERE c IS NOT NULL
), named AS (
  SELECT c, list(person) AS persons FROM bought GROUP BY 1
)
SELECT a.c AS category_a, b.c AS category_b, len(list_intersect(a.persons, b.persons)) AS shared,
       len(a.persons) + len(b.persons) - shared AS either
FROM named a JOIN named b ON a.c < b.c
"""


def category_purchase_sequences(purchases: DataFrame, min_people: int = 3) -> DataFrame:
    """Sequences of two or more categories that at least `min_people` persons bought in that order.

    Spark's PrefixSpan grows the common sequences one category at a time
    over all persons, so no sequence is too long to be found.  next_share
    is the share of those who followed the sequence up to its last category
    and then bought that one as well.
    """
    baskets = purchases.groupBy(PERSON, TS).agg(F.sort_array(F.collect_set("product_category")).alias("basket"))
    persons = baskets.groupBy(PERSON).agg(F.sort_array(F.collect_list(F.struct(TS, "basket"))).alias("visits"))
    histories = persons.select(F.col("visits.basket").alias("sequence")).checkpoint()
    n = histories.count()
    # PrefixSpan takes a share and rounds the number up; half a person less gives min_people whatever the rounding.
    miner = PrefixSpan(minSupport=(min_people - 0.5) / max(n, min_people), maxPatternLength=LONGEST)
    found = miner.findFrequentSequentialPatterns(histories)
    # With fewer persons than min_people, the share alone would let rarer sequences pass.
    single = found.where((F.col("freq") >= min_people) & F.forall("sequence", lambda basket: F.size(basket) == 1))
    followed = single.select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("people")).checkpoint()
    before = followed.select(F.col("sequence").alias("start"), F.col("people").alias("started"))
    start = F.slice("sequence", 1, F.size("sequence") - 1)
    longer = followed.where(F.size("sequence") >= 2).withColumn("start", start).join(before, "start")
    return longer.select("sequence", "people", (F.col("people") / F.col("started")).alias("next_share"))


CATEGORY_PURCHASE_SEQUENCES_SQL = f"""
WITH RECURSIVE {_PERSON_ORDERS_SQL}, categories AS (
  SELECT product_id, min(product_category) AS c FROM products GROUP BY 1
), bought AS (
  SELECT DISTINCT customer_unique_id AS person, order_purchase_timestamp AS t, c
  FROM po JOIN order_items i ON i.order_id = po.order_id JOIN categories k ON k.product_id = i.product_id WHERE c IS NOT NULL
), followed AS (
  SELECT person, [c] AS sequence, min(t) AS t FROM bought GROUP BY 1, 2
  UNION ALL
  SELECT f.person, list_append(f.sequence, b.c), min(b.t) FROM followed f JOIN bought b ON b.person = f.person AND b.t > f.t GROUP BY 1, 2
), counted AS (
  SELECT sequence, count(DISTINCT person) AS people FROM followed GROUP BY 1
)
SELECT a.sequence, a.people, a.people / b.people AS next_share
FROM counted a JOIN counted b ON b.sequence = a.sequence[:-2] WHERE len(a.sequence) >= 2 AND a.people >= 3
"""
