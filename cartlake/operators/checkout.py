"""Pricing rules for orders, payments and refunds."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from cartlake.functions.money import TOTAL_AMOUNT_TYPE, sales_tax, shipping_fee
from cartlake.model.fields import MONEY
from cartlake.plans.lineage import materialize
from cartlake.plans.shapes import skew_join_aggregate

AMOUNT_COLUMNS = ["subtotal", "tax_amount", "shipping_fee", "total_amount"]


@dataclass(frozen=True)
class CheckoutResult:
    """The output of processing a batch of order requests. Every DataFrame is keyed by `request_id`."""

    decisions: DataFrame
    headers: DataFrame
    lines: DataFrame
    payments: DataFrame


def get_latest_shipping_addresses(users: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each user with their newest `shipping_address_id`, which is the greatest; null without one."""
    addresses_by_user = addresses.filter("address_type = 'shipping'").groupBy("user_id")
    latest_addresses = addresses_by_user.agg(
        F.max("address_id").alias("shipping_address_id")
    )
    return users.select("user_id").join(latest_addresses, "user_id", "left")


def explode_request_lines(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode requests into one row per line, numbered from 1, keeping `user_id` and `extra_columns`."""
    lines = requests.selectExpr(
        "request_id", "user_id", *extra_columns, "posexplode(lines) AS (index, line)"
    )
    return lines.selectExpr(
        "request_id",
        "user_id",
        *extra_columns,
        "index + 1 AS line_no",
        "line.product_id",
        "line.quantity"
    )


def snapshot_order_lines(lines: DataFrame) -> DataFrame:
    """Build order lines from request lines that are already joined to their product's name and price."""
    order_lines = lines.selectExpr(
        "request_id",
        "line_no",
        "product_id",
        "product_name",
        "base_price unit_price",
        "quantity",
    )
    return order_lines.withColumn("subtotal", col("unit_price") * col("quantity"))


def compute_order_amounts(
    subtotal: Column, shipping_option: Column
) -> dict[str, Column]:
    """Return an expression for each of `AMOUNT_COLUMNS`, given an order's subtotal and shipping option."""
    tax = sales_tax(subtotal)
    fee = shipping_fee(shipping_option)
    return dict(
        zip(
            AMOUNT_COLUMNS,
            (
                subtotal.cast(TOTAL_AMOUNT_TYPE),
                tax.cast(TOTAL_AMOUNT_TYPE),
                fee.cast(MONEY),
                (subtotal + tax + fee).cast(TOTAL_AMOUNT_TYPE),
            ),
        )
    )


def check_out(
    requests: DataFrame, customers: DataFrame, products: DataFrame
) -> CheckoutResult:
    """Process order requests with `settle_orders` at current product prices."""
    return settle_orders(
        requests,
        customers,
        snapshot_order_lines(
            explode_request_lines(requests).join(products, "product_id")
        ),
    )


def settle_orders(
    requests: DataFrame, customers: DataFrame, lines: DataFrame
) -> CheckoutResult:
    """Validate and price order requests, given the `lines` that matched a product.

    `customers` is the output of `get_latest_shipping_addresses`. A request is either placed in full or rejected;
    it is rejected if it has no lines, or if its user or any of its products is unknown.
    """
    line_totals = lines.groupBy("request_id").agg(
        count("*").alias("known_lines"), F.sum("subtotal").alias("goods")
    )
    customers = customers.withColumn("is_customer", lit(True))
    outcome = (
        when(col("is_customer").isNull(), "unknown_user")
        .when(col("line_count") == 0, "no_lines")
        .when(col("line_count") == col("known_lines"), "placed")
        .otherwise("unknown_product")
    )
    order_columns = compute_order_amounts(col("goods"), col("shipping_option"))
    order_columns["shipping_address_id"] = col("shipping_address_id")
    is_placed = col("outcome") == "placed"
    decisions = materialize(
        skew_join_aggregate(
            requests.withColumn("line_count", size("lines")).drop("lines"),
            customers,
            ["user_id"],
            "left",
        )
        .join(line_totals, "request_id", "left")
        .withColumn("outcome", outcome)
        .withColumns(
            {name: when(is_placed, value) for name, value in order_columns.items()}
        )
    )
    placed_orders = decisions.filter(is_placed)
    return CheckoutResult(
        decisions=decisions.select("request_id", "user_id", "outcome", *order_columns),
        headers=placed_orders.select(
            "request_id",
            "user_id",
            "order_date",
            "status",
            "shipping_option",
            *order_columns,
            "record_no"
        ),
        lines=lines.join(placed_orders, "request_id", "left_semi").withColumn(
            "subtotal", col("subtotal").cast(TOTAL_AMOUNT_TYPE)
        ),
        payments=build_payments(placed_orders),
    )


def build_payments(placed_orders: DataFrame) -> DataFrame:
    """Build one payment per order from its total and date. The billing address defaults to the shipping address."""
    return placed_orders.select(
        "request_id",
        "payment_method",
        when(col("status") == "cancelled", "declined")
        .otherwise("approved")
        .alias("payment_status"),
        col("total_amount").alias("amount"),
        col("order_date").alias("transaction_date"),
        when(col("payment_method").contains("card"), col("card_last_four")).alias(
            "card_last_four"
        ),
        coalesce("billing_address_id", "shipping_address_id").alias(
            "billing_address_id"
        ),
    )


def reprice_orders(
    orders: DataFrame, order_items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Recompute the amounts of stored orders from their line snapshots, and add the current shipping address."""
    priced_orders = _with_line_totals(
        orders.select("order_id", "user_id", "shipping_option"), order_items
    )
    priced_orders = priced_orders.withColumns(
        compute_order_amounts(col("goods"), col("shipping_option"))
    )
    orders_with_address = skew_join_aggregate(
        priced_orders, customers, ["user_id"], "left"
    )
    return orders_with_address.select(
        "order_id", "user_id", *AMOUNT_COLUMNS, "shipping_address_id"
    )


def audit_amounts(
    orders: DataFrame, order_items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Validate each order's tax, shipping fee, total and approved payments, returning one row per failed check.

    A check is skipped if its expected amount cannot be computed.
    """

    def build_check(name: str, expected: Column, actual: Column) -> Column:
        amounts = expected.cast(TOTAL_AMOUNT_TYPE).alias("expected"), actual.cast(
            TOTAL_AMOUNT_TYPE
        ).alias("actual")
        return struct(lit(name).alias("check_name"), *amounts)

    subtotal, tax, fee, total = map(
        col, ("goods", "tax_amount", "shipping_fee", "total_amount")
    )
    payment_totals = (
        payments.filter("payment_status = 'approved'")
        .groupBy("order_id")
        .agg(F.sum("amount").alias("paid"))
    )
    checks = array(
        build_check("tax", sales_tax(subtotal), tax),
        build_check("shipping", shipping_fee(col("shipping_option")), fee),
        build_check("total", subtotal + tax + fee, total),
        build_check(
            "payment",
            when(col("status") == "cancelled", 0).otherwise(total),
            coalesce("paid", lit(0)),
        ),
    )
    check_results = (
        _with_line_totals(orders, order_items)
        .join(payment_totals, "order_id", "left")
        .select("order_id", inline(checks))
    )
    return check_results.filter(
        "expected IS NOT NULL AND expected IS DISTINCT FROM actual"
    )


def process_return_requests(
    requests: DataFrame,
    order_items: DataFrame,
    orders: DataFrame,
    returned_items: DataFrame,
) -> DataFrame:
    """Validate return requests and compute refunds. `returned_items` holds the `order_item_id` of previous returns.

    A line of a delivered order is refunded in full, minus the restocking fee, and only for the first request.
    """
    first_requests = requests.groupBy("order_item_id").agg(
        F.min("record_no").alias("first_record_no")
    )
    previous_returns = (
        returned_items.select("order_item_id")
        .distinct()
        .withColumn("was_returned", lit(True))
    )
    requested_lines = (
        first_requests.join(order_items, "order_item_id")
        .join(previous_returns, "order_item_id", "left")
        .join(orders.select("order_id", "user_id", "status"), "order_id", "left")
    )
    outcome = (
        when(col("order_id").isNull(), "unknown_line")
        .when(~col("status").eqNullSafe("delivered"), "not_delivered")
        .when(expr("was_returned OR record_no > first_record_no"), "already_returned")
        .otherwise("refund")
    )
    restocking_fee = F.round(col("subtotal") * col("fee_rate"), 2).cast(MONEY)
    refund_values = {
        **{
            name: col(name)
            for name in ("order_id", "user_id", "reason", "product_id", "quantity")
        },
        "restocking_fee": restocking_fee,
        "refund_amount": (col("subtotal") - restocking_fee).cast(MONEY),
    }
    decisions = skew_join_aggregate(
        requests, requested_lines, ["order_item_id"], "left"
    ).withColumn("outcome", outcome)
    refund_columns = (
        when(col("outcome") == "refund", value).alias(name)
        for name, value in refund_values.items()
    )
    return decisions.select("request_id", "order_item_id", "outcome", *refund_columns)


def _with_line_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    line_totals = order_items.groupBy("order_id").agg(F.sum("subtotal").alias("goods"))
    return orders.join(line_totals, "order_id", "left").withColumn(
        "goods", coalesce("goods", lit(0))
    )
