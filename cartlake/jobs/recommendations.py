"""Product recommendation jobs. Results are exact, regardless of how many purchases or views a single user has."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from cartlake.jobs.graph import BOUGHT_TOGETHER_EDGES_TABLE, co_purchase_edges
from cartlake.operators import graph, recommendations
from cartlake.plans.lineage import keeping_only_result
from cartlake.plans.ranking import top_k_per_group
from cartlake.sources.shop import Shop


def bought_with_by_category(
    spark: SparkSession,
    data_dir: str,
    *,
    name_contains: str = "Headphone",
    k: int = 3,
    strict: bool = False
) -> DataFrame:
    """For each category, find the top k co-purchases among buyers of its products matching `name_contains`.

    A category with no match falls back to all its products and sets `used_fallback`; with `strict`, it is omitted.
    """
    shop = Shop(spark, data_dir)
    category_groups_df = shop.categories.selectExpr(
        "category_id", "category_id AS shelf"
    )
    lines_df = graph.get_user_order_lines(shop.orders, shop.order_items)
    counts_df = recommendations.count_co_purchases(
        lines_df, shop.users, shop.products, category_groups_df, name_contains, strict
    )
    top_k_df = top_k_per_group(
        counts_df, ["shelf"], [desc("co_purchase_count"), "product_id"], k
    )
    result_df = top_k_df.selectExpr(
        "shelf AS category_id",
        "place",
        "used_fallback",
        "product_id",
        "co_purchase_count",
    )
    return recommendations.with_product_name(result_df, shop.products)


def bought_with_headphones_precomputed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    name_contains: str = "Headphone",
    k: int = 3
) -> DataFrame:
    """Return the top k precomputed co-purchase edges whose source product matches `name_contains`.

    The edges are built first if they do not exist in `output_dir`.
    """
    shop = Shop(spark, data_dir, output_dir)
    if BOUGHT_TOGETHER_EDGES_TABLE in shop.output:
        edges_df = shop.output.read(BOUGHT_TOGETHER_EDGES_TABLE)
    else:
        edges_df = co_purchase_edges(
            spark, data_dir, output_dir=shop.output.folder.location
        )
    return recommendations.get_top_co_purchase_edges(
        edges_df, shop.products, name_contains, k
    )


@keeping_only_result
def buyers_also_bought(
    spark: SparkSession, data_dir: str, *, k: int = 3, product_id: int | None = None
) -> DataFrame:
    """For each product, find the top k other products by number of shared buyers, across all their orders."""
    shop = Shop(spark, data_dir)
    return recommendations.recommend_also_bought(
        _get_purchase_edges(shop), shop.products, k, product_id
    )


@keeping_only_result
def viewed_also_bought(
    spark: SparkSession, data_dir: str, *, k: int = 5, product_id: int | None = None
) -> DataFrame:
    """For each product, find the top k others its viewers bought. Repeat views add weight; repeat purchases do not."""
    shop = Shop(spark, data_dir)
    view_edges_df = graph.build_view_edges(shop.users, shop.products, shop.events)
    return recommendations.recommend_viewed_also_bought(
        view_edges_df, _get_purchase_edges(shop), shop.products, k, product_id
    )


@keeping_only_result
def viewed_also_viewed(
    spark: SparkSession, data_dir: str, *, k: int = 10, product_id: int | None = None
) -> DataFrame:
    """For each product, find the top k co-viewed products, regardless of viewing order."""
    shop = Shop(spark, data_dir)
    view_edges_df = graph.build_view_edges(shop.users, shop.products, shop.events)
    return recommendations.recommend_viewed_also_viewed(
        view_edges_df, shop.products, k, product_id
    )


@keeping_only_result
def frequent_bundles(
    spark: SparkSession, data_dir: str, *, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Find all frequent itemsets of two to `max_size` products that appear in at least `min_orders` orders."""
    return recommendations.frequent_bundles(
        Shop(spark, data_dir).order_items, min_orders, max_size
    )


@keeping_only_result
def co_purchase_clusters(
    spark: SparkSession, data_dir: str, *, min_orders: int = 3
) -> DataFrame:
    """Cluster products into connected components, linking products that are ordered together."""
    return recommendations.co_purchase_clusters(
        Shop(spark, data_dir).order_items, min_orders
    )


@keeping_only_result
def approx_similar_products(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.3, min_viewers: int = 5
) -> DataFrame:
    """Find product pairs with similar sets of viewers, without an all-pairs comparison."""
    return recommendations.find_similar_audiences(
        Shop(spark, data_dir).events, threshold, min_viewers
    )


def _get_purchase_edges(shop: Shop) -> DataFrame:
    return graph.build_purchase_edges(
        shop.users, shop.products, shop.orders, shop.order_items
    )
