"""Sales analytics jobs that combine order, cart, return and clickstream data."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.times import timestamp_literal
from cartlake.model.business import AS_OF
from cartlake.operators import carts, customers, sales
from cartlake.plans.lineage import keeping_only_result
from cartlake.sources.shop import Shop, restore_stored_ids


def top_carts(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """List the top k carts by value at current prices."""
    shop = Shop(spark, data_dir)
    return carts.get_top_carts_by_value(shop.carts, shop.cart_items, shop.products, k)


def abandoned_cart_followup(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    days: int = 30,
    recovery_days: int = 7
) -> DataFrame:
    """For each recently abandoned cart, report what was recovered by orders within `recovery_days` and what was lost."""
    shop = Shop(spark, data_dir)
    since = timestamp_literal(as_of - timedelta(days=days))
    recovery_window = timedelta(days=recovery_days)
    return carts.analyze_abandoned_carts(
        shop.carts,
        shop.cart_items,
        shop.products,
        shop.orders,
        shop.order_items,
        since,
        recovery_window,
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, refunds, abandoned carts, devices and browsing activity into one row per customer."""
    shop = Shop(spark, data_dir)
    return customers.build_customer_profiles(
        shop.users,
        shop.orders,
        shop.return_items,
        shop.carts,
        shop.sessions,
        shop.events,
    )


@keeping_only_result
def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each product's views, carts, sales, returns and stock, and rank it by revenue within its category."""
    shop = Shop(spark, data_dir)
    return sales.product_scorecard(
        shop.products,
        shop.events,
        shop.cart_items,
        shop.orders,
        shop.order_items,
        shop.return_items,
    )


def view_cart_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel per category: products viewed, then added to the viewer's cart, then ordered."""
    shop = Shop(spark, data_dir)
    return sales.compute_purchase_funnel(
        shop.events, shop.orders, shop.order_items, shop.products, shop.categories
    )


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers, revenue and refunds by month and category, using the prices charged at order time."""
    shop = Shop(spark, data_dir)
    return sales.monthly_category_revenue(
        shop.orders, shop.order_items, shop.products, shop.categories, shop.return_items
    )


@keeping_only_result
def purchase_view_attribution(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Attribute each sales line to the buyer's last view of the product in the prior `days`, with device and lag."""
    shop = Shop(spark, data_dir)
    attributed_df = sales.attribute_sales_to_views(
        shop.orders, shop.order_items, shop.events, timedelta(days=days)
    )
    return restore_stored_ids(attributed_df, "view_event_id")


@keeping_only_result
def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the category hierarchy and roll up product counts, stock and revenue over each category's subtree."""
    shop = Shop(spark, data_dir)
    return sales.roll_up_categories(
        shop.categories, shop.products, shop.orders, shop.order_items
    )
