"""Product recommendations from customer category affinity and product popularity within a category.

The probability that a customer's next product is p is modelled as

    P(category of p | customer) * P(p | category of p),

where the first factor is the customer's category distribution, smoothed towards the global one for
customers with few purchases. A single purchase in a category is mostly noise, so the customer's
distribution counts only the additional ones (absolute discounting).

The top k under this model is computed exactly, without scoring customers against the whole
catalog. Within a category all customers share the same popularity ranking, and categories with no
customer affinity all follow the overall ranking. So the top k products are among the first k
unpurchased products of the overall ranking and of each preferred category's ranking.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillworks.operators.joins import join_group_aggregates, lookup_join
from tillworks.operators.multisets import append, repeat_rows
from tillworks.operators.top_k import get_top_k_per_group
from tillworks.operators.windows import SplitWindow, descending
from tillworks.scratch import materialize_to_parquet

# Smoothing strength: the number of pseudo-purchases from the global distribution added to each customer.
PRIOR_PURCHASES = 10.0

# All rankings share one global index (`slot`). A ranking's ID (`shelf`) is its first index.
_OVERALL_RANKING_ID = 1
# Purchases among the top positions of a ranking are tracked in a single bigint bitmask.
_BITMASK_SIZE = 64


def recommend_products(
    customers: DataFrame,
    catalog: DataFrame,
    purchases: DataFrame,
    k: int,
    prior_purchases: float = PRIOR_PURCHASES,
) -> DataFrame:
    """Return each customer's top `k` unpurchased catalog products, among those with at least one buyer.

    `catalog` maps `product_id` to `category_id`. `purchases` has one row per `customer_id` and
    `product_id`, and is read several times. A `customer_id` found only in `customers` gets the most
    popular products overall. Returns those three columns, a 1-based `suggestion_no`, and `score`.
    """
    rankings = materialize_to_parquet(
        _rank_products_by_popularity(catalog, purchases), "shelves"
    )
    preferences = materialize_to_parquet(
        _build_customer_preferences(customers, purchases, rankings), "tastes"
    )

    fits_bitmask = bit_count("front") + k <= _BITMASK_SIZE
    candidates = append(
        _get_candidates_from_bitmask(preferences.filter(fits_bitmask), rankings, k),
        _get_candidates_beyond_bitmask(
            materialize_to_parquet(preferences.filter(~fits_bitmask), "wide-tastes"),
            rankings,
            purchases,
            k,
        ),
    )
    weight = col("liking") * col("shelf_share") + prior_purchases * col("overall_share")
    candidates = candidates.select(
        "customer_id", "product_id", "category_id", weight.alias("weight")
    )

    # A product appears in two rankings, so the top 2 * `k` candidates contain the top `k` distinct products.
    order_by = [desc("weight"), "product_id"]
    shortlist = get_top_k_per_group(candidates, ["customer_id"], order_by, 2 * k)
    shortlist = shortlist.groupBy("customer_id", "product_id", "category_id").agg(
        F.max("weight").alias("weight")
    )
    recommendations = get_top_k_per_group(
        shortlist, ["customer_id"], order_by, k, "suggestion_no"
    )

    totals = preferences.groupBy("customer_id").agg(
        (F.sum("liking") + prior_purchases).alias("total")
    )
    score = col("weight") / col("total")
    return recommendations.join(totals.hint("merge"), "customer_id").select(
        "customer_id",
        "suggestion_no",
        "product_id",
        "category_id",
        score.alias("score"),
    )


def _rank_products_by_popularity(catalog: DataFrame, purchases: DataFrame) -> DataFrame:
    """Rank products by descending buyer count, giving each a `slot` in the overall and its category ranking."""
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    products = materialize_to_parquet(
        buyer_counts.join(catalog, "product_id"), "buyers"
    )

    ranking_keys = ["by_category", "shelf_category"]
    entries = products.withColumn("by_category", explode(lit([False, True])))
    entries = entries.withColumn(
        "shelf_category", when(col("by_category"), col("category_id"))
    )
    window = SplitWindow(
        entries, [], [*ranking_keys, *descending("buyers")], ["product_id"]
    )
    rankings = materialize_to_parquet(window.numbered(entries, "slot"), "slots")

    totals = rankings.groupBy(ranking_keys).agg(
        F.min("slot").alias("shelf"), F.sum("buyers").alias("shelf_buyers")
    )
    buyers = col("buyers")
    return join_group_aggregates(rankings, totals, ranking_keys).select(
        "shelf",
        "slot",
        "product_id",
        "category_id",
        (buyers / col("shelf_buyers")).alias("shelf_share"),
        (buyers / products.agg(F.sum("buyers")).scalar()).alias("overall_share"),
    )


def _build_customer_preferences(
    customers: DataFrame, purchases: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Return a row per customer for the overall ranking and for each preferred category's ranking.

    Includes the purchase count (`owned`), a bitmask of purchased top positions (`front`) and the affinity (`liking`).
    """
    ranked_purchases = lookup_join(
        purchases, rankings.select("product_id", "shelf", "slot"), "product_id", "inner"
    )
    all_customers = customers.select(
        "customer_id", lit(_OVERALL_RANKING_ID).alias("shelf")
    )

    is_overall = col("shelf") == _OVERALL_RANKING_ID
    position = (col("slot") - col("shelf")).try_cast("int")
    bit = when(
        position < _BITMASK_SIZE,
        call_function("shiftleft", lit(1).cast("bigint"), position),
    )
    return (
        append(ranked_purchases, all_customers, fill_missing=True)
        .groupBy("customer_id", "shelf")
        .agg(count("slot").alias("owned"), zeroifnull(bit_or(bit)).alias("front"))
        .withColumn("liking", when(is_overall, 0).otherwise(col("owned") - 1))
        .filter(is_overall | (col("liking") > 0))
    )


def _get_candidates_from_bitmask(
    preferences: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Find unpurchased products from the bitmask, avoiding a join with purchases for nearly all customers."""
    positions = preferences.withColumn(
        "place", explode(sequence(lit(0), bit_count("front") + k - 1))
    )
    top_ranked = materialize_to_parquet(
        rankings.filter(col("slot") - col("shelf") < _BITMASK_SIZE), "shelf-fronts"
    )
    return _lookup_products_by_rank(
        positions.filter(bit_get("front", "place") == 0), top_ranked
    )


def _get_candidates_beyond_bitmask(
    preferences: DataFrame, rankings: DataFrame, purchases: DataFrame, k: int
) -> DataFrame:
    """Find unpurchased products by anti join. With n purchases in a ranking, its top n + `k` are enough."""
    positions = repeat_rows(preferences, col("owned") + k).withColumnRenamed(
        "copy_no", "place"
    )
    purchased = lookup_join(
        purchases,
        preferences.select("customer_id").distinct(),
        "customer_id",
        "left_semi",
    )
    return _lookup_products_by_rank(positions, rankings).join(
        purchased, ["customer_id", "product_id"], "left_anti"
    )


def _lookup_products_by_rank(positions: DataFrame, rankings: DataFrame) -> DataFrame:
    """Look up the product at each 0-based position (`place`) of a ranking, dropping out-of-range positions."""
    lookups = positions.select(
        "customer_id", "liking", "place", (col("shelf") + col("place")).alias("slot")
    )
    matched = lookup_join(lookups, rankings, "slot", "inner")
    return matched.filter(col("slot") - col("shelf") == col("place"))
