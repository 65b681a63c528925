"""Product recommendations based on brand loyalty and popularity.

A product's score is the customer's probability of choosing its brand (estimated from their purchases and smoothed
towards the global distribution) times the product's share of that brand's buyers. The score increases with popularity
within a brand, and also across all brands the customer has never bought. The best new products are therefore near the
top of a few popularity rankings: one per purchased brand, plus a global one. Scanning only the top of each ranking
gives the exact top N over the whole catalogue, at a cost linear in the number of purchases.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.operators.dedup import dedup_keep_first, top_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.ordering import with_row_number
from tillhouse.operators.sizes import materialize_for_size_stats
from tillhouse.plans.star import delivered
from tillhouse.schemas import ROW_NO
from tillhouse.sources.scratch import materialize

# Weight of the global prior, as an equivalent number of the customer's own purchases.
PRIOR_PURCHASES = 3.0

# Several purchases from one brand are a stronger signal than the same number across different brands.
LOYALTY_EXPONENT = 1.5

# Long rank ranges are split into chunks of this size so they can be distributed across tasks.
STRIDE = 10_000

# Each product is ranked within its brand and globally (null ``shelf``). Cleaned brands are never null.
_EXPLODE_BRAND_AND_GLOBAL = "explode(array(brand, NULL)) AS shelf"


def _get_purchases(orders: DataFrame, products: DataFrame, cut_off: date) -> DataFrame:
    brands = dedup_keep_first(products, ["product_id"], [ROW_NO]).select(
        "product_id", "brand"
    )
    prior_orders = delivered(orders).filter(
        F.col("order_date") < timestamp_ntz_literal(cut_off)
    )
    pairs = prior_orders.select("customer_id", "product_id").dropna().distinct()
    return lookup(pairs, brands, ["product_id"], spread_by="customer_id", how="inner")


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank products by descending buyer count per brand and globally. ``place`` is a row number across all rankings."""
    popularity = purchases.groupBy("product_id", "brand").agg(
        F.count("*").alias("buyers")
    )
    exploded = popularity.selectExpr("product_id", "buyers", _EXPLODE_BRAND_AND_GLOBAL)
    return with_row_number(exploded, ["shelf", F.desc("buyers"), "product_id"], "place")


def _candidate_rank_ranges(
    purchases: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return the rank range to scan per customer and ranking, sized as their purchases in it plus ``count``."""
    ranking_stats = rankings.groupBy("shelf").agg(
        F.min("place").alias("front"),
        F.max("place").alias("back"),
        F.sum("buyers").alias("traffic"),
    )
    purchase_counts = (
        purchases.selectExpr("customer_id", _EXPLODE_BRAND_AND_GLOBAL)
        .groupBy("customer_id", "shelf")
        .count()
    )
    loyalty = F.expr(f"IF(shelf IS NULL, 0, pow(count, {LOYALTY_EXPONENT}) / traffic)")
    return lookup(
        purchase_counts,
        materialize_for_size_stats(ranking_stats),
        ["shelf"],
        spread_by="customer_id",
        null_matches_null=True,
    ).select(
        "customer_id",
        (loyalty + PRIOR_PURCHASES / max(purchases.count(), 1)).alias("affinity"),
        "front",
        F.expr(f"least(back, front + count + {count - 1}) AS back"),
    )


def _generate_candidates(purchases: DataFrame, count: int) -> DataFrame:
    rankings = _rank_by_popularity(purchases)
    candidate_ranks = (
        _candidate_rank_ranges(purchases, rankings, count)
        .withColumn("front", F.expr(f"explode(sequence(front, back, {STRIDE}))"))
        .repartition("customer_id", "front")
        .withColumn(
            "place",
            F.expr(f"explode(sequence(front, least(back, front + {STRIDE - 1})))"),
        )
    )
    candidates = lookup(
        candidate_ranks,
        rankings.drop("shelf"),
        ["place"],
        spread_by="customer_id",
        how="inner",
    )
    return candidates.selectExpr(
        "customer_id", "product_id", "affinity * buyers AS score"
    )


def recommend_products(
    orders: DataFrame, products: DataFrame, cut_off: date, count: int = 5
) -> DataFrame:
    """For each customer with delivered orders before ``cut_off``, recommend the top products bought only by others.

    ``position`` is 1-based. A customer gets fewer than ``count`` only if there are no more eligible products.
    """
    purchases = materialize(_get_purchases(orders, products, cut_off))
    scored = (
        _generate_candidates(purchases, count)
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    unpurchased = scored.join(purchases, ["customer_id", "product_id"], "left_anti")
    top_products = top_per_key(
        unpurchased, ["customer_id"], [F.desc("score"), "product_id"], count, "position"
    )
    return top_products.select("customer_id", "position", "product_id")
