"""Item-to-item recommender (Deshpande and Karypis 2004). `purchases` holds distinct (user_id, product_id) pairs.

For each product, the model stores its nearest neighbours and the fraction of its buyers who also bought each one.
Scoring is a single join with the purchases, whereas matrix factorization would have to score every user-product pair.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    try_divide,
)

from cartlake.plans.affinity import find_top_k_targets
from cartlake.plans.ranking import top_k_per_group
from cartlake.plans.sequences import add_row_number
from cartlake.plans.shapes import explode_range, union_all

_PURCHASE_KEY = ["user_id", "product_id"]


def rank_best_sellers(purchases: DataFrame) -> DataFrame:
    """Rank products by number of buyers. Returns product_id, buyers and sales_rank."""
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    return add_row_number(buyer_counts, [desc("buyers"), "product_id"], "sales_rank")


def compute_item_neighbours(
    purchases: DataFrame, best_sellers: DataFrame, num_neighbours: int
) -> DataFrame:
    """Find each product's nearest neighbours by co-purchase count.

    Returns product_id, neighbour_id and affinity, the probability that a buyer of the product also buys the neighbour.
    """
    sources, targets = (
        purchases.selectExpr(
            "user_id AS via", f"product_id AS {side}", f"1 AS {side}_weight"
        )
        for side in ("source", "target")
    )
    top_neighbours = find_top_k_targets(
        sources, targets, num_neighbours
    ).withColumnRenamed("source", "product_id")
    return top_neighbours.join(best_sellers, "product_id").selectExpr(
        "product_id", "target AS neighbour_id", "strength / buyers AS affinity"
    )


def recommend(
    purchases: DataFrame, neighbours: DataFrame, best_sellers: DataFrame, k: int
) -> DataFrame:
    """Return each user's top k unpurchased products as user_id, place, product_id and score.

    The score is the sum of the affinities from the user's purchases. Users with fewer than k recommendations are
    backfilled with best sellers, which score 0.
    """
    candidates = purchases.join(neighbours, "product_id").selectExpr(
        "user_id", "neighbour_id AS product_id", "affinity"
    )
    scored = (
        union_all([candidates, _get_best_seller_candidates(purchases, best_sellers, k)])
        .groupBy(*_PURCHASE_KEY)
        # Sum as decimal so the result is order-independent and ties break deterministically.
        .agg(
            F.sum(col("affinity").cast("decimal(8,7)")).alias("score"),
            F.min("sales_rank").alias("sales_rank"),
        )
        .join(purchases, _PURCHASE_KEY, "left_anti")
    )
    top_k = top_k_per_group(
        scored,
        ["user_id"],
        [desc("score"), asc_nulls_last("sales_rank"), "product_id"],
        k,
    )
    return top_k.selectExpr(
        "user_id", "place", "product_id", "double(coalesce(score, 0)) AS score"
    )


def recommend_best_sellers(
    purchases: DataFrame, best_sellers: DataFrame, k: int
) -> DataFrame:
    """Return the popularity baseline: each user's top k unpurchased products by number of buyers."""
    candidates = _get_best_seller_candidates(purchases, best_sellers, k).join(
        purchases, _PURCHASE_KEY, "left_anti"
    )
    return top_k_per_group(candidates, ["user_id"], ["sales_rank"], k)


def compute_hit_rates(
    recs_by_method: Mapping[str, DataFrame], test_purchases: DataFrame
) -> DataFrame:
    """Compute each method's hit rate: the fraction of users in `test_purchases` who bought a recommended product."""
    all_recs = union_all(
        df.select(*_PURCHASE_KEY, lit(method).alias("method"))
        for method, df in recs_by_method.items()
    )
    user_hits = (
        test_purchases.join(all_recs, _PURCHASE_KEY, "left")
        .groupBy("user_id")
        .agg(collect_set("method").alias("hit_by"))
    )
    hit_aggs = [
        struct(
            lit(method).alias("method"),
            count_if(array_contains("hit_by", method)).alias("hits"),
        )
        for method in recs_by_method
    ]
    hit_counts = user_hits.select(
        inline(array(*hit_aggs)), count("*").alias("test_users")
    )
    return hit_counts.withColumn("hit_rate", try_divide("hits", "test_users"))


def _get_best_seller_candidates(
    purchases: DataFrame, best_sellers: DataFrame, k: int
) -> DataFrame:
    """Return each user's top (purchase count + k) best sellers, enough to leave k after excluding their purchases."""
    candidate_counts = purchases.groupBy("user_id").agg(
        (count("*") + k).alias("needed")
    )
    return (
        explode_range(candidate_counts, "needed", "sales_rank")
        .join(best_sellers, "sales_rank")
        .select(*_PURCHASE_KEY, "sales_rank")
    )
