"""Sales metrics, purchase funnels and view attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from cartlake.functions.money import TOTAL_AMOUNT_TYPE, rounded_ratio, total_or_zero
from cartlake.functions.times import month_label, elapsed_seconds
from cartlake.functions.values import or_zero, all_not_null
from cartlake.operators.catalog import with_category_name
from cartlake.operators.events import (
    filter_by_event_types,
    deduplicate_events,
    filter_page_views,
    count_product_views,
)
from cartlake.plans.lineage import materialize
from cartlake.plans.sequences import add_last_preceding_values, add_prefix_sum
from cartlake.plans.shapes import skew_join_aggregate, union_all
from cartlake.plans.traversal import find_ancestors

_USER_PRODUCT_KEY = ["user_id", "product_id"]


def filter_sales_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that count as sales: those whose status is neither null nor 'cancelled'."""
    return orders.filter("status != 'cancelled'")


def get_sales_lines(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return the lines of orders that count as sales, with the order's `user_id` and `order_date`."""
    return order_items.join(
        filter_sales_orders(orders).select("order_id", "user_id", "order_date"),
        "order_id",
    )


def aggregate_product_sales(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return (product_id, units_sold, revenue), using the price snapshots on the order lines."""
    lines = get_sales_lines(orders, order_items)
    return lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), F.sum("subtotal").alias("revenue")
    )


def product_scorecard(
    products: DataFrame,
    events: DataFrame,
    cart_items: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    return_items: DataFrame,
) -> DataFrame:
    """Compute each product's view, cart, sales and return metrics, and its revenue rank within its category."""
    enriched = products
    for metrics in (
        count_product_views(events),
        cart_items.groupBy("product_id").agg(
            count_distinct("cart_id").alias("cart_count")
        ),
        aggregate_product_sales(orders, order_items),
        return_items.groupBy("product_id").agg(
            F.sum("quantity").alias("units_returned")
        ),
    ):
        enriched = enriched.join(metrics, "product_id", "left")
    scorecard = enriched.select(
        "product_id",
        "category_id",
        "stock_quantity",
        *map(or_zero, ("view_count", "cart_count", "units_sold")),
        total_or_zero("revenue").alias("revenue"),
        or_zero("units_returned"),
    )
    return_pct = rounded_ratio(100 * col("units_returned"), col("units_sold"), 2).cast(
        "decimal(18,2)"
    )
    # Wrap the category in a struct to make the join key null-safe, so uncategorized products are ranked as one group.
    scorecard = materialize(
        scorecard.withColumns(
            {"return_pct": return_pct, "shelf": struct("category_id")}
        )
    )
    rank_offsets = add_prefix_sum(
        scorecard.groupBy("shelf", "revenue").count(),
        ["shelf"],
        [desc("revenue")],
        "count",
        "ahead",
    )
    ranked = scorecard.join(
        rank_offsets.selectExpr("shelf", "revenue", "int(ahead + 1) AS revenue_rank"),
        ["shelf", "revenue"],
    )
    return ranked.select(*scorecard.drop("shelf").columns, "revenue_rank")


def monthly_category_revenue(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    return_items: DataFrame,
) -> DataFrame:
    """Aggregate sales by month and category. Refunds count in the month of the sale, regardless of when they were paid."""
    refunds = return_items.groupBy("order_item_id").agg(
        F.sum("refund_amount").alias("refund")
    )
    product_categories = with_category_name(products, categories).select(
        "product_id", "category_name"
    )
    return (
        get_sales_lines(orders.filter(all_not_null("order_date")), order_items)
        .join(product_categories, "product_id", "left")
        .join(refunds, "order_item_id", "left")
        .groupBy(
            month_label("order_date").alias("order_month"),
            coalesce("category_name", lit("unknown")).alias("category"),
        )
        .agg(
            count_distinct("order_id").alias("order_count"),
            count_distinct("user_id").alias("buyer_count"),
            F.sum("quantity").alias("units"),
            total_or_zero(F.sum("subtotal")).alias("gross_revenue"),
            total_or_zero(F.sum("refund")).alias("refunds"),
        )
        .withColumn(
            "net_revenue",
            (col("gross_revenue") - col("refunds")).cast(TOTAL_AMOUNT_TYPE),
        )
    )


def roll_up_categories(
    categories: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
) -> DataFrame:
    """Return each category's subtree totals, with its root and depth (both null in or below a cycle)."""
    edges = categories.selectExpr("category_id AS node", "parent_category_id AS parent")
    ancestors = find_ancestors(edges)
    root_nodes = edges.join(
        edges.selectExpr("node AS parent"), "parent", "left_anti"
    ).selectExpr("node AS ancestor")
    category_roots = ancestors.join(root_nodes, "ancestor").selectExpr(
        "node AS category_id", "ancestor AS root_category_id", "steps AS depth"
    )
    direct_totals = (
        products.join(
            aggregate_product_sales(orders, order_items), "product_id", "left"
        )
        .groupBy(col("category_id").alias("node"))
        .agg(
            count("*").alias("product_count"),
            F.sum("stock_quantity").alias("stock_units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    subtree_totals = (
        skew_join_aggregate(ancestors, direct_totals, ["node"], "left")
        .groupBy(col("ancestor").alias("category_id"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("product_count", "stock_units", "revenue")
            )
        )
    )
    return subtree_totals.join(category_roots, "category_id", "left").select(
        "category_id",
        "root_category_id",
        "depth",
        or_zero("product_count"),
        or_zero("stock_units"),
        total_or_zero("revenue").alias("revenue"),
    )


def compute_purchase_funnel(
    events: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Count the (user, product) pairs per category that were viewed, then added to a cart, then purchased."""
    viewed = (
        filter_page_views(events, *_USER_PRODUCT_KEY, "event_time")
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(F.min("event_time").alias("viewed_at"))
    )
    cart_adds = filter_by_event_types(
        events, ["add_to_cart"], *_USER_PRODUCT_KEY, "event_time"
    )
    carted = (
        skew_join_aggregate(cart_adds, viewed, _USER_PRODUCT_KEY)
        .filter("event_time >= viewed_at")
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(F.min("event_time").alias("carted_at"))
    )
    purchased = (
        get_sales_lines(orders, order_items)
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(F.max("order_date").alias("last_bought_at"))
    )
    return (
        viewed.join(carted, _USER_PRODUCT_KEY, "left")
        .join(purchased, _USER_PRODUCT_KEY, "left")
        .join(with_category_name(products, categories), "product_id")
        .groupBy("category_id", "category_name")
        .agg(
            count("*").alias("viewed_pairs"),
            count("carted_at").alias("carted_pairs"),
            count_if(col("last_bought_at") >= col("carted_at")).alias(
                "purchased_pairs"
            ),
        )
    )


def attribute_sales_to_views(
    orders: DataFrame, order_items: DataFrame, events: DataFrame, lookback: timedelta
) -> DataFrame:
    """Attribute each sales line to the buyer's last view of the product within `lookback` before the order, if any."""
    lines = get_sales_lines(orders, order_items).filter(
        all_not_null(*_USER_PRODUCT_KEY, "order_date")
    )
    views = deduplicate_events(
        filter_page_views(events, *_USER_PRODUCT_KEY, "event_time"),
        *_USER_PRODUCT_KEY,
        "event_time",
        "device_type",
    )
    timeline = union_all(
        [
            lines.selectExpr(*_USER_PRODUCT_KEY, "order_date AS time", "order_item_id"),
            views.selectExpr(
                *_USER_PRODUCT_KEY,
                "event_time AS time",
                "struct(event_id, event_time, device_type) AS view",
            ),
        ]
    )
    # Nulls sort first, so a view with the same timestamp as an order precedes the order's lines.
    matched = add_last_preceding_values(
        timeline,
        _USER_PRODUCT_KEY,
        ["time", "order_item_id", "view.event_id"],
        {"seen": "view"},
    )
    attributed_view = when(
        col("seen.event_time") >= col("time") - lookback, col("seen")
    )
    return matched.filter("order_item_id IS NOT NULL").select(
        "order_item_id",
        *_USER_PRODUCT_KEY,
        attributed_view["event_id"].alias("view_event_id"),
        attributed_view["event_time"].alias("viewed_at"),
        attributed_view["device_type"].alias("view_device"),
        elapsed_seconds(attributed_view["event_time"], "time").alias(
            "seconds_to_purchase"
        ),
    )
