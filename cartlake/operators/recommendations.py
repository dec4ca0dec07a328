"""Graph-based product recommendations. `purchases` and `views` have one row per user and product."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    size,
    when,
)

from cartlake.functions.values import is_in_ids
from cartlake.operators.events import filter_page_views
from cartlake.operators.graph import build_baskets, get_user_order_lines
from cartlake.plans.affinity import find_top_k_targets
from cartlake.plans.itemsets import find_frequent_itemsets
from cartlake.plans.lineage import materialize
from cartlake.plans.ranking import top_k
from cartlake.plans.shapes import collect_keys_if_few, skew_join_aggregate
from cartlake.plans.similarity import find_similar_sets
from cartlake.plans.traversal import connected_components


def count_co_purchases(
    lines: DataFrame,
    users: DataFrame,
    products: DataFrame,
    category_groups: DataFrame,
    name_contains: str,
    strict: bool,
) -> DataFrame:
    """Count target -> buyer -> other product paths: shelf, used_fallback, product_id, co_purchase_count.

    `category_groups` maps each `category_id` to a group, `shelf`. A group's targets are its products whose name
    contains `name_contains`. If none match, all its products are used as a fallback, unless `strict` is set.

    Paths are never enumerated: each distinct purchase is weighted by the number of other targets its buyer bought.
    The name-match and fallback counts are computed in one pass, and one is selected on the small aggregated result.
    """
    name_matches = col("product_name").contains(name_contains).alias("is_named")
    flagged_products = products.select("product_id", "category_id", name_matches)
    distinct_lines = lines.join(users, "user_id", "left_semi").distinct()
    purchases = distinct_lines.join(flagged_products, "product_id").join(
        category_groups, "category_id", "left"
    )
    target_counts = purchases.groupBy("user_id", "shelf").agg(
        F.count("shelf").alias("on_shelf"), count_if("is_named").alias("named")
    )
    path_counts = (
        purchases.withColumnRenamed("shelf", "own_shelf")
        .join(
            target_counts.filter("named > 0" if strict else "on_shelf > 0"), "user_id"
        )
        .groupBy("shelf", "product_id")
        .agg(
            expr("sum(on_shelf - int(own_shelf <=> shelf)) AS from_any"),
            expr("sum(named - int(own_shelf <=> shelf AND is_named)) AS from_named"),
        )
    )
    match_flags = (
        flagged_products.join(category_groups, "category_id")
        .groupBy("shelf")
        .agg(bool_or("is_named").alias("has_match"))
    )
    return (
        skew_join_aggregate(path_counts, match_flags, ["shelf"])
        .selectExpr(
            "shelf",
            "NOT has_match AS used_fallback",
            "product_id",
            "IF(has_match, from_named, from_any) AS co_purchase_count",
        )
        .filter("co_purchase_count > 0")
    )


def build_target_predicate(
    products: DataFrame,
    categories: DataFrame,
    category: str,
    name_contains: str,
    strict: bool,
) -> Column:
    """Build a `product_id` predicate for the products in `category` whose name contains `name_contains`.

    If none match, it falls back to the whole category, unless `strict` is set. A small target set is inlined
    so the filter can be pushed down to the order lines scan. A larger one is joined through a subquery.
    """
    category_products = products.join(
        categories.filter(col("category_name") == category), "category_id", "left_semi"
    )
    targets = category_products.filter(col("product_name").contains(name_contains))
    ids = collect_keys_if_few(targets, "product_id")
    if ids == [] and not strict:
        targets = category_products
        ids = collect_keys_if_few(category_products, "product_id")
    return (
        col("product_id").isin(targets.select("product_id"))
        if ids is None
        else is_in_ids("product_id", ids)
    )


def count_target_co_purchases(
    orders: DataFrame, order_items: DataFrame, users: DataFrame, is_target: Column
) -> DataFrame:
    """Compute `count_co_purchases` for a single set of targets: product_id, co_purchase_count.

    The targets' buyers are found first, so only their orders are joined to the order lines.
    """
    buyers = get_user_order_lines(orders, order_items.filter(is_target)).groupBy(
        "user_id"
    )
    buyers = buyers.agg(count_distinct("product_id").alias("targets")).join(
        users, "user_id", "left_semi"
    )
    buyer_orders = skew_join_aggregate(
        orders.select("order_id", "user_id"), buyers, ["user_id"]
    )
    purchases = (
        order_items.join(buyer_orders, "order_id")
        .select("user_id", "product_id", "targets")
        .distinct()
    )
    path_counts = purchases.groupBy("product_id").agg(
        F.sum("targets").alias("paths"), F.count("*").alias("buyers")
    )
    # Subtract self-pairs: each target was paired with itself once per buyer.
    count = col("paths") - when(is_target, col("buyers")).otherwise(0)
    return path_counts.select("product_id", count.alias("co_purchase_count")).filter(
        "co_purchase_count > 0"
    )


def with_product_name(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the current `product_name` right after `product_id`."""
    columns = df.columns
    columns.insert(columns.index("product_id") + 1, "product_name")
    return df.join(products.select("product_id", "product_name"), "product_id").select(
        *columns
    )


def get_top_co_purchase_edges(
    edges: DataFrame, products: DataFrame, name_contains: str, k: int
) -> DataFrame:
    """Return the top k co-purchase edges, by count, from products whose name contains `name_contains`."""
    sources = products.filter(col("product_name").contains(name_contains))
    outgoing = edges.join(sources, "product_id", "left_semi").selectExpr(
        "product_id AS source_product_id",
        "other_product_id AS product_id",
        "co_purchase_count",
    )
    return top_k(
        with_product_name(outgoing, products),
        [desc("co_purchase_count"), "product_id", "source_product_id"],
        k,
    )


def recommend_also_bought(
    purchases: DataFrame, products: DataFrame, k: int, product_id: int | None = None
) -> DataFrame:
    """For each product, or only `product_id`, return the top k other products by number of shared buyers."""
    purchase_edges = materialize(
        purchases.selectExpr("user_id", "product_id", "1 AS weight")
    )
    return _get_top_related_products(
        purchase_edges,
        purchase_edges,
        products,
        k,
        product_id,
        "bought_product_id",
        "buyer_count",
    )


def recommend_viewed_also_bought(
    views: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    k: int,
    product_id: int | None = None,
) -> DataFrame:
    """For each product, or only `product_id`, return the top k other products by how often their buyers viewed it."""
    purchase_edges = materialize(
        purchases.selectExpr("user_id", "product_id", "1 AS weight")
    )
    view_edges = materialize(views.select("user_id", "product_id", "view_count"))
    return _get_top_related_products(
        view_edges,
        purchase_edges,
        products,
        k,
        product_id,
        "viewed_product_id",
        "strength",
    )


def recommend_viewed_also_viewed(
    views: DataFrame, products: DataFrame, k: int, product_id: int | None = None
) -> DataFrame:
    """For each product, or only `product_id`, return the top k other products by number of same-user view pairs."""
    view_edges = materialize(views.select("user_id", "product_id", "view_count"))
    return _get_top_related_products(
        view_edges,
        view_edges,
        products,
        k,
        product_id,
        "viewed_product_id",
        "view_pairs",
    )


def frequent_bundles(
    order_items: DataFrame, min_orders: int, max_size: int
) -> DataFrame:
    """Find all itemsets of 2 to `max_size` products that appear in at least `min_orders` orders."""
    return find_frequent_itemsets(
        build_baskets(order_items), min_orders, max_size
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("bundle"),
        size("items").alias("bundle_size"),
        col("support").alias("order_count"),
    )


def co_purchase_clusters(order_items: DataFrame, min_orders: int) -> DataFrame:
    """Find connected components of products, linking pairs that appear together in at least `min_orders` orders."""
    edges = find_frequent_itemsets(
        build_baskets(order_items), min_orders, 2
    ).selectExpr("items[0] AS node", "items[1] AS other")
    return connected_components(edges).toDF("product_id", "cluster_id", "cluster_size")


def find_similar_audiences(
    events: DataFrame, threshold: Decimal | float, min_viewers: int
) -> DataFrame:
    """Find product pairs whose viewer sets have a Jaccard similarity of at least `threshold`."""
    audiences = filter_page_views(events, "product_id", "user_id").selectExpr(
        "product_id AS set_id", "user_id AS member"
    )
    pairs = find_similar_sets(audiences.distinct(), threshold, min_viewers)
    return pairs.toDF("product_id", "other_product_id", "shared_viewers", "similarity")


def _get_top_related_products(
    source_edges: DataFrame,
    target_edges: DataFrame,
    products: DataFrame,
    k: int,
    product_id: int | None,
    source_col: str,
    score_col: str,
) -> DataFrame:
    if product_id is not None:
        source_edges = source_edges.filter(col("product_id") == product_id)
        target_edges = target_edges.join(source_edges, "user_id", "left_semi")
    sources = source_edges.toDF("via", "source", "source_weight")
    targets = target_edges.toDF("via", "target", "target_weight")
    top_targets = find_top_k_targets(sources, targets, k).select(
        "source", "place", "target", "strength"
    )
    return with_product_name(
        top_targets.toDF(source_col, "place", "product_id", score_col), products
    )
