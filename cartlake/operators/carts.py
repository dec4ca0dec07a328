"""Shopping cart valuation at current prices, abandonment analysis and cart restoration."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from cartlake.functions.money import TOTAL_AMOUNT_TYPE, rounded_ratio, total_or_zero
from cartlake.functions.times import tumbling_window_index
from cartlake.functions.values import all_not_null
from cartlake.operators.events import filter_by_event_types
from cartlake.operators.sales import get_sales_lines
from cartlake.plans.ranking import top_k
from cartlake.plans.shapes import skew_join_aggregate


def price_cart_lines(cart_items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each cart line's `amount` at the current price, dropping lines with no matching product."""
    lines = cart_items.join(products, "product_id")
    return lines.selectExpr(
        "cart_id", "product_id", "quantity", "quantity * base_price AS amount"
    )


def compute_cart_values(
    carts: DataFrame, cart_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Count and total each cart's lines that match a product. Carts with no such lines are excluded."""
    totals = (
        price_cart_lines(cart_items, products)
        .groupBy("cart_id")
        .agg(
            count("*").alias("item_count"),
            F.sum("amount").cast(TOTAL_AMOUNT_TYPE).alias("total_amount"),
        )
    )
    return carts.join(totals, "cart_id").select(
        "cart_id",
        "user_id",
        "device_type",
        "item_count",
        "total_amount",
        "created_at",
        "is_active",
    )


def summarize_carts(
    carts: DataFrame, cart_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the result of `compute_cart_values`, sorted by creation time descending."""
    return compute_cart_values(carts, cart_items, products).orderBy(
        desc_nulls_last("created_at"), "cart_id"
    )


def get_top_carts_by_value(
    carts: DataFrame, cart_items: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Return the top k carts by total amount."""
    return top_k(
        compute_cart_values(carts, cart_items, products).drop("created_at"),
        [desc("total_amount"), "cart_id"],
        k,
    )


def compute_abandonment_rate(carts: DataFrame, start_time: Column) -> DataFrame:
    """Return one row with the percentage of carts created since `start_time` that are flagged as not converted."""
    abandoned_count = F.sum(when(~col("converted_to_order"), 1).otherwise(0)).alias(
        "abandoned"
    )
    counts = carts.filter(col("created_at") >= start_time).agg(
        count("*").alias("total_carts"), abandoned_count
    )
    abandonment_pct = rounded_ratio(100 * col("abandoned"), col("total_carts"), 2).cast(
        "decimal(5,2)"
    )
    return counts.select(
        abandonment_pct.alias("cart_abandonment_pct"), "total_carts", "abandoned"
    )


def analyze_abandoned_carts(
    carts: DataFrame,
    cart_items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    start_time: Column,
    recovery_window: timedelta,
) -> DataFrame:
    """Compute the recovered line count and lost value of each abandoned cart, excluding guest carts.

    A line is recovered if the user bought its product within `recovery_window` of the cart's creation. Time is
    bucketed into tumbling windows of that length, so a cart's recovery window overlaps at most two buckets. Checking
    the last purchase in its own bucket and the first in the next avoids joining each cart to every purchase.
    """
    period = tumbling_window_index("order_date", recovery_window)
    current_period_row = struct(
        period.alias("period"), col("order_date").alias("last"), lit(None).alias("next")
    )
    previous_period_row = struct(
        (period - 1).alias("period"),
        lit(None).alias("last"),
        col("order_date").alias("next"),
    )
    purchases = (
        get_sales_lines(orders, order_items)
        .filter(
            all_not_null("user_id", "product_id") & (col("order_date") >= start_time)
        )
        .select(
            "user_id",
            "product_id",
            inline(array(current_period_row, previous_period_row)),
        )
        .groupBy("user_id", "product_id", "period")
        .agg(F.max("last").alias("last"), F.min("next").alias("next"))
    )
    created_at = col("created_at")
    abandoned_carts = carts.filter(
        all_not_null("user_id")
        & ~col("converted_to_order")
        & (created_at >= start_time)
    )
    abandoned_carts = abandoned_carts.withColumn(
        "period", tumbling_window_index(created_at, recovery_window)
    )
    lines = price_cart_lines(cart_items, products).join(abandoned_carts, "cart_id")
    is_recovered = coalesce(
        (col("last") >= created_at) | (col("next") <= created_at + recovery_window),
        lit(False),
    )
    return (
        skew_join_aggregate(
            lines, purchases, ["user_id", "product_id", "period"], "left"
        )
        .groupBy("cart_id", "user_id")
        .agg(
            count("*").alias("line_count"),
            total_or_zero(F.sum("amount")).alias("cart_value"),
            count_if(is_recovered).alias("recovered_lines"),
            total_or_zero(F.sum(when(~is_recovered, col("amount")))).alias(
                "lost_value"
            ),
        )
    )


def aggregate_line_histories(events: DataFrame) -> DataFrame:
    """Aggregate add and remove events into (user_id, product_id, hours, updated_at), in batch or streaming update mode.

    Late events can arrive in any order, so events are retained in one set per hour, which also deduplicates retries.
    Each hour maps a quantity q to `greatest(q + net, from_zero)`, so a cart line needs only those two values per entry
    in `hours`. In streaming, an hour is re-emitted whenever it gains events, and the version with the most steps is used.
    """
    line_keys = ["user_id", "product_id"]
    quantity_change = struct(
        "event_time",
        "event_id",
        expr("IF(event_type = 'add_to_cart', 1, -1) AS change"),
    )
    hourly_changes = (
        filter_by_event_types(
            events, ["add_to_cart", "remove_from_cart"], *line_keys, "event_time"
        )
        .groupBy(
            *line_keys,
            tumbling_window_index("event_time", timedelta(hours=1)).alias("hour"),
        )
        .agg(
            sort_array(collect_set(quantity_change))["change"].alias("changes"),
            F.max("event_time").alias("updated_at"),
        )
    )
    hourly_summary = struct(
        "hour",
        size("changes").alias("steps"),
        expr("aggregate(changes, 0L, (held, change) -> held + change) AS net"),
        expr(
            "aggregate(changes, 0L, (held, change) -> greatest(held + change, 0)) AS from_zero"
        ),
        "updated_at",
    )
    lines = hourly_changes.groupBy(*line_keys).agg(
        sort_array(collect_set(hourly_summary)).alias("versions")
    )
    latest_versions_sql = "filter(versions, (version, index) -> version.hour IS DISTINCT FROM get(versions, index + 1).hour)"
    return lines.selectExpr(
        *line_keys,
        f"{latest_versions_sql} AS hours",
        "element_at(versions, -1).updated_at AS updated_at",
    )


def compute_line_quantity(hourly_summaries: Column) -> Column:
    """Reduce a cart line's hourly summaries to a quantity, starting from 0. Removals never take it below 0."""
    initial_quantity = lit(0).cast("bigint")
    return aggregate(
        hourly_summaries,
        initial_quantity,
        lambda acc, hour: greatest(acc + hour["net"], hour["from_zero"]),
    )


def get_latest_active_carts(carts: DataFrame) -> DataFrame:
    """Return each user's latest active `cart_id`. A null `created_at` counts as oldest, and the highest ID breaks ties."""
    latest_cart_id = F.max(struct("created_at", "cart_id"))["cart_id"]
    return (
        carts.filter("is_active")
        .groupBy("user_id")
        .agg(latest_cart_id.alias("cart_id"))
    )


def get_persisted_cart_lines(
    users: DataFrame, carts: DataFrame, cart_items: DataFrame, login_time: Column
) -> DataFrame:
    """Return the `cart_id` and quantity per product of each user's latest active cart created before `login_time`."""
    latest_carts = get_latest_active_carts(carts.filter(col("created_at") < login_time))
    lines = cart_items.join(latest_carts.join(users, "user_id", "left_semi"), "cart_id")
    return lines.groupBy("user_id", "product_id", "cart_id").agg(
        F.sum("quantity").alias("quantity")
    )


def build_restored_carts(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join lines that have a positive quantity to product names and prices, and add each user's `cart_total`."""
    priced_lines = (
        lines.filter("quantity > 0")
        .join(products, "product_id")
        .select(
            "user_id",
            "product_id",
            "restore_source",
            "cart_id",
            "product_name",
            "quantity",
            col("base_price").alias("unit_price"),
            expr("quantity * base_price").cast(TOTAL_AMOUNT_TYPE).alias("line_total"),
        )
    )
    return skew_join_aggregate(
        priced_lines,
        priced_lines.groupBy("user_id").agg(F.sum("line_total").alias("cart_total")),
        ["user_id"],
    )
