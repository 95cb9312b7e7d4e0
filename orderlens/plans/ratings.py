"""What was known about a seller at the moment of each purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators import latest_orders
from orderlens.operators.latest import CURRENT_ORDERS_CTE
from orderlens.plans.reviews import REVIEW_DATE_PARSE_SQL, parse_review_date

TS = "order_purchase_timestamp"


def seller_reviews(order_reviews: DataFrame, order_items: DataFrame) -> DataFrame:
    """Number (n) and sum (total) of the scores that each seller got at each answer time.

    A review counts once for every seller of its order, however often its
    row is repeated.
    """
    answered = parse_review_date(F.col("review_answer_timestamp")).alias("at")
    scored = order_reviews.select("review_id", "order_id", "review_score", answered).distinct()
    sold = order_items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    whole = scored.where(F.col("review_score").isNotNull() & F.col("at").isNotNull())
    distinct = whole.join(sold, "order_id").select("seller_id", "review_id", "order_id", "review_score", "at")
    return distinct.groupBy("seller_id", "at").agg(F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("total"))


def seller_rating_at_purchase(order_items: DataFrame, orders: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Each item with its seller's number of reviews and mean score before the purchase.

    An as-of join without a range join: items and reviews are put in one
    table, and a running sum in order of time carries the reviews to the
    items after them.  The sum runs within a seller's day, and what earlier
    days add comes from a table of one row per seller and day, so the busiest
    seller is spread over as many tasks as there are days.
    """
    bought = latest_orders(orders).where(F.col(TS).isNotNull()).select("order_id", F.col(TS).alias("at"))
    items = order_items.where(F.col("seller_id").isNotNull()).select("order_id", "order_item_id", "seller_id")
    none = F.lit(0).cast("long")
    asked = items.join(bought, "order_id").withColumns({"n": none, "total": none, "is_review": F.lit(False)})
    told = seller_reviews(order_reviews, order_items).withColumn("is_review", F.lit(True))
    both = asked.unionByName(told, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    before = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("seller_id", "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    carried = days.select(
        "seller_id", "day", *[F.coalesce(F.sum(c).over(before), none).alias(f"earlier_{c}") for c in ("n", "total")]
    )
    # At one moment items come first, so a review of that moment does not count for them.
    within = Window.partitionBy("seller_id", "day").orderBy("at", "is_review").rowsBetween(Window.unboundedPreceding, 0)
    running = both.withColumns({f"day_{c}": F.sum(c).over(within) for c in ("n", "total")}).where(~F.col("is_review"))
    reviews = F.col("earlier_n") + F.col("day_n")
    score = F.col("earlier_total") + F.col("day_total")
    return running.join(carried, ["seller_id", "day"]).select(
        "order_id",
        "order_item_id",
        "seller_id",
        reviews.alias("reviews"),
        F.when(reviews > 0, score / reviews).alias("rating"),
    )


SELLER_RATING_AT_PURCHASE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, parsed AS ({REVIEW_DATE_PARSE_SQL}), r AS (
  SELECT DISTINCT i.seller_id, p.review_id, p.order_id, p.review_score, p.review_answered
  FROM parsed p JOIN order_items i ON i.order_id = p.order_id
  WHERE p.review_score IS NOT NULL AND p.review_answered IS NOT NULL
)
SELECT i.order_id, i.order_item_id, i.seller_id,
       (SELECT count(*) FROM r WHERE r.seller_id = i.seller_id AND r.review_answered < o.order_purchase_timestamp) AS reviews,
       (SELECT avg(review_score) FROM r WHERE r.seller_id = i.seller_id AND r.review_answered < o.order_purchase_timestamp) AS rating
FROM order_items i JOIN current_orders o ON o.order_id = i.order_id
WHERE i.seller_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
"""
