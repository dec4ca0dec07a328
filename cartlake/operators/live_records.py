"""Records cached for each user until their latest session expires.

`sessions` has one row per user: user_id, session_start, last_active_at, expires_at, last_device and `views`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, posexplode

from cartlake.functions.money import total_or_zero
from cartlake.functions.values import cache_key, or_zero
from cartlake.model.business import RECENT_VIEWS_KEY_PREFIX, SESSION_KEY_PREFIX
from cartlake.operators.carts import compute_line_quantity
from cartlake.plans.shapes import skew_join_aggregate


def filter_unexpired_sessions(sessions: DataFrame, now: Column) -> DataFrame:
    """Return the sessions that expire at or after `now`."""
    return sessions.filter(col("expires_at") >= now)


def build_recent_view_lists(sessions: DataFrame) -> DataFrame:
    """Explode each session's views into ranked rows: user_id, view_rank, product_id, last_viewed, cache_key."""
    exploded = sessions.select("user_id", posexplode("views").alias("index", "view"))
    key = cache_key(RECENT_VIEWS_KEY_PREFIX, "user_id").alias("cache_key")
    return exploded.select(
        "user_id", (col("index") + 1).alias("view_rank"), "view.*", key
    )


def cart_items(
    sessions: DataFrame, line_histories: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each session's cart items at current prices, assuming the cart starts empty.

    `line_histories` is the output of `carts.aggregate_line_histories`.
    """
    user_lines = skew_join_aggregate(
        line_histories, sessions.select("user_id", "session_start"), ["user_id"]
    )
    # Events in the same hour are always less than the session TTL apart, so an hourly bucket never spans sessions.
    quantity = compute_line_quantity(
        F.filter("hours", lambda hour: hour["updated_at"] >= col("session_start"))
    )
    cart_lines = user_lines.filter("updated_at >= session_start").select(
        "user_id", "product_id", quantity.alias("quantity")
    )
    priced_lines = cart_lines.filter("quantity > 0").join(products, "product_id")
    return priced_lines.select(
        *cart_lines.columns,
        "base_price",
        cache_key(SESSION_KEY_PREFIX, "user_id").alias("cache_key")
    )


def records(sessions: DataFrame, items: DataFrame) -> DataFrame:
    """Build the record needed to restore each session on another device. `items` is the output of `cart_items`."""
    cart_totals = items.groupBy("user_id").agg(
        F.sum("quantity").alias("cart_units"),
        F.sum(expr("quantity * base_price")).alias("cart_total"),
    )
    return sessions.join(cart_totals, "user_id", "left").select(
        "user_id",
        "last_active_at",
        col("last_device").alias("device_type"),
        or_zero("cart_units"),
        total_or_zero("cart_total").alias("cart_total"),
        array_join(col("views.product_id").cast("array<string>"), ",").alias(
            "recently_viewed"
        ),
        cache_key(SESSION_KEY_PREFIX, "user_id").alias("cache_key"),
    )
