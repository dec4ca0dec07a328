"""Customer order and return history, purchase metrics and profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    struct,
    when,
)

from cartlake.functions.money import rounded_ratio, total_or_zero
from cartlake.functions.values import equals_ignoring_case, or_zero
from cartlake.operators.events import deduplicate_events, filter_page_views
from cartlake.operators.sales import filter_sales_orders


def filter_by_username(users: DataFrame, username: str | None) -> DataFrame:
    """Filter users by case-insensitive username, or return all users if `username` is None."""
    return (
        users
        if username is None
        else users.filter(equals_ignoring_case("username", username))
    )


def order_history(
    users: DataFrame, order_payments: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Return one row per order line and payment, with values as stored and each user's latest order first.

    `order_payments` has one row per order and payment, with that payment's `entry_no`, method and status.
    """
    return (
        order_payments.join(users.select("user_id", "username"), "user_id")
        .join(order_items, "order_id")
        .selectExpr(
            "order_item_id",
            "entry_no AS payment_no",
            "user_id",
            "username",
            "order_id",
            "order_date",
            "status AS order_status",
            "product_name",
            "quantity",
            "unit_price",
            "subtotal",
            "payment_method",
            "payment_status",
            "shipping_option",
            "total_amount",
            "tax_amount",
            "shipping_fee",
            "expected_delivery_date",
        )
        .orderBy("user_id", desc("order_date"), "order_item_id", "payment_no")
    )


def return_history(
    users: DataFrame, return_items: DataFrame, products: DataFrame
) -> DataFrame:
    """List the returned lines that match a product, with its current name and each user's latest return first."""
    return (
        return_items.join(users.select("user_id", "username"), "user_id")
        .join(products, "product_id")
        .select(
            "return_item_id",
            "user_id",
            "username",
            "return_id",
            "return_date",
            "return_status",
            "product_id",
            "product_name",
            "quantity",
            "refund_amount",
            "restocking_fee",
            "refund_status",
            "reason",
        )
        .orderBy("user_id", desc("return_date"), "return_item_id")
    )


def compute_purchase_intervals(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute each user's mean number of calendar days between consecutive purchases.

    The intervals sum to the span between the first and last purchase, so the orders do not need to be sorted.
    """
    purchase_spans = (
        filter_sales_orders(orders)
        .filter("order_date IS NOT NULL")
        .groupBy("user_id")
        .agg(
            (count("*") - 1).alias("gap_count"),
            datediff(F.max("order_date"), F.min("order_date")).alias("days"),
        )
    )
    avg_interval_days = rounded_ratio(col("days"), col("gap_count"), 1).cast(
        "decimal(12,1)"
    )
    return users.join(purchase_spans, "user_id", "left").select(
        "user_id",
        "username",
        or_zero("gap_count"),
        avg_interval_days.alias("avg_days_between_purchases"),
    )


def compute_purchase_totals(orders: DataFrame) -> DataFrame:
    """Aggregate the orders that count as sales into (user_id, total_orders, total_spent, last_order_date)."""
    return (
        filter_sales_orders(orders)
        .groupBy("user_id")
        .agg(
            count("*").alias("total_orders"),
            F.sum("total_amount").alias("total_spent"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def compute_recency(users: DataFrame, orders: DataFrame, now: Column) -> DataFrame:
    """Compute each user's purchase count and calendar days since their last purchase; most recent first, non-buyers last."""
    recency_days = datediff(now, "last_order_date").alias("days_since_last_purchase")
    return (
        users.join(compute_purchase_totals(orders), "user_id", "left")
        .select("user_id", "username", or_zero("total_orders"), recency_days)
        .orderBy(asc_nulls_last("days_since_last_purchase"), "user_id")
    )


def build_customer_profiles(
    users: DataFrame,
    orders: DataFrame,
    return_items: DataFrame,
    carts: DataFrame,
    sessions: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Build one profile row per user. Each source is pre-aggregated by `user_id`, so the joins need no further shuffles."""
    most_viewed = F.min(
        when(col("category").isNotNull(), struct(-col("count"), "category"))
    )
    browsing_metrics = (
        deduplicate_events(
            filter_page_views(events, "user_id"), "user_id", "payload.category"
        )
        .groupBy("user_id", "category")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("page_views"),
            most_viewed["category"].alias("top_category"),
        )
    )
    profiles = users.select("user_id")
    for user_metrics in (
        compute_purchase_totals(orders),
        return_items.groupBy("user_id").agg(
            F.sum("refund_amount").alias("total_refunded")
        ),
        carts.filter("NOT converted_to_order")
        .groupBy("user_id")
        .agg(count("*").alias("abandoned_carts")),
        sessions.groupBy("user_id").agg(
            count_distinct("device_type").alias("device_count")
        ),
        browsing_metrics,
    ):
        profiles = profiles.join(user_metrics, "user_id", "left")
    return profiles.select(
        "user_id",
        or_zero("total_orders"),
        total_or_zero("total_spent").alias("total_spent"),
        "last_order_date",
        total_or_zero("total_refunded").alias("total_refunded"),
        *map(or_zero, ("abandoned_carts", "device_count", "page_views")),
        "top_category",
    )
