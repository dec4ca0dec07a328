"""The thirteen standard reports. Customer reports cover all customers unless filtered to one."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from cartlake.functions.times import timestamp_literal, months_before
from cartlake.model.business import AS_OF, LOW_STOCK_THRESHOLD
from cartlake.operators import carts, catalog, customers, events, recommendations
from cartlake.plans.ranking import top_k
from cartlake.plans.shapes import prefilter_by_keys
from cartlake.sources.shop import Shop


def fashion_products_with_attributes(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = "fashion",
    attributes: Sequence[str] = catalog.LISTED_ATTRIBUTES,
) -> DataFrame:
    """List a category's products with their catalog attributes, one row per variant.

    A product with no variants, or whose document is missing or in another category, gets one row with `variant_no` 0.
    """
    shop = Shop(spark, data_dir)
    return catalog.get_products_with_attributes(
        shop.products, shop.categories, shop.catalog, category, attributes
    )


def recent_views_per_user(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    months: int = 6,
    days: int | None = None,
    k: int = 5,
    user_id: int | None = None,
) -> DataFrame:
    """List the last k distinct products that each user viewed in the past calendar `months`, or `days` if given."""
    since = (
        months_before(as_of, months)
        if days is None
        else timestamp_literal(as_of - timedelta(days=days))
    )
    return events.get_recent_views(
        events.filter_by_user(Shop(spark, data_dir).events_between(since), user_id), k
    )


def low_stock_products(
    spark: SparkSession, data_dir: str, *, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """List the products with stock below the reorder threshold, lowest stock first."""
    shop = Shop(spark, data_dir)
    return catalog.find_low_stock_products(shop.products, shop.categories, threshold)


def blue_or_large_fashion(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = "fashion",
    colors: Sequence[str] = catalog.BLUE_COLORS,
    sizes: Sequence[str] = catalog.LARGE_SIZES,
) -> DataFrame:
    """List a category's products available in any of the given colours or sizes, using exact string matching."""
    shop = Shop(spark, data_dir)
    return catalog.search_products_by_variant(
        shop.products, shop.categories, shop.catalog, category, colors, sizes
    )


def product_popularity(
    spark: SparkSession, data_dir: str, *, product_id: int | None = None
) -> DataFrame:
    """Count page views and exact unique viewers per product, or for `product_id` only, most viewed first."""
    events_df = Shop(spark, data_dir).events
    return events.compute_popularity(
        events_df
        if product_id is None
        else events_df.filter(col("product_id") == product_id)
    )


def searches_by_time_of_day(
    spark: SparkSession, data_dir: str, *, user_id: int | None = None
) -> DataFrame:
    """Count each user's search terms by time of day (morning, afternoon, evening, night), most frequent first."""
    return events.searches_by_time_of_day(
        events.filter_by_user(Shop(spark, data_dir).events, user_id)
    )


def cart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every non-empty cart with its device, line count and value at current prices, newest first."""
    shop = Shop(spark, data_dir)
    return carts.summarize_carts(shop.carts, shop.cart_items, shop.products)


def order_history(
    spark: SparkSession, data_dir: str, *, username: str | None = None
) -> DataFrame:
    """List each customer's orders of any status with their lines, payments and shipping, newest first.

    The grain is one row per line and payment, so unpaid orders are excluded and multiple payments repeat the lines.
    """
    shop = Shop(spark, data_dir)
    users_df, orders_df = _filter_by_username(shop, username, shop.orders)
    lines_df = (
        shop.order_items
        if username is None
        else prefilter_by_keys(shop.order_items, orders_df, "order_id")
    )
    paid_orders_df = shop.with_entries(
        orders_df, "payments", "payment_method", "payment_status"
    )
    return customers.order_history(users_df, paid_orders_df, lines_df)


def return_history(
    spark: SparkSession, data_dir: str, *, username: str | None = None
) -> DataFrame:
    """List each customer's returned items with refund, fee and status, newest first."""
    shop = Shop(spark, data_dir)
    return customers.return_history(
        *_filter_by_username(shop, username, shop.return_items), shop.products
    )


def days_between_purchases(
    spark: SparkSession, data_dir: str, *, username: str | None = None
) -> DataFrame:
    """Compute each customer's average days between purchases, or null if they have fewer than two purchases."""
    shop = Shop(spark, data_dir)
    return customers.compute_purchase_intervals(
        *_filter_by_username(shop, username, shop.orders)
    )


def cart_abandonment_rate(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Compute the percentage of carts from the last `days` days that did not convert to an order."""
    return carts.compute_abandonment_rate(
        Shop(spark, data_dir).carts, timestamp_literal(as_of - timedelta(days=days))
    )


def bought_with_headphones(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = "electronics",
    name_contains: str = "Headphone",
    k: int = 3,
    strict: bool = False,
) -> DataFrame:
    """Find the top k co-purchases among buyers of the category's products matching `name_contains`.

    Falls back to the whole category if no product name matches; with `strict`, returns no rows instead.
    """
    shop = Shop(spark, data_dir)
    is_target = recommendations.build_target_predicate(
        shop.products, shop.categories, category, name_contains, strict
    )
    counts_df = recommendations.count_target_co_purchases(
        shop.orders, shop.order_items, shop.users, is_target
    )
    return top_k(
        recommendations.with_product_name(counts_df, shop.products),
        [desc("co_purchase_count"), "product_id"],
        k,
    )


def customer_recency(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each customer's order count and days since their last order, most recent first and non-buyers last."""
    shop = Shop(spark, data_dir)
    return customers.compute_recency(shop.users, shop.orders, timestamp_literal(as_of))


def _filter_by_username(
    shop: Shop, username: str | None, df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the matching users, and `df` with their ids pushed down to its scan. No filter if `username` is None."""
    users_df = customers.filter_by_username(shop.users, username)
    return users_df, (
        df if username is None else prefilter_by_keys(df, users_df, "user_id")
    )
