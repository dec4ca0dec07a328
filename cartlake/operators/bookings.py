"""Convert placed orders and refunds into new rows for the shop's tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, greatest, struct, when

from cartlake.functions.values import map_lookup
from cartlake.model.business import DAYS_TO_DELIVER, DAYS_TO_SHIP
from cartlake.model.feeds import PAYMENTS
from cartlake.model.fields import MONEY
from cartlake.model.tables import TABLES, get_column_names
from cartlake.operators.maintenance import get_max_id, with_defaults, with_next_ids
from cartlake.plans.sequences import add_row_number


def with_booking_outcome(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add an `outcome` column to placed orders: 'booked', or 'amount_too_large' if an amount overflows `MONEY`."""
    max_subtotals = lines.groupBy("request_id").agg(
        F.max(F.abs("subtotal")).alias("largest_line")
    )
    is_in_range = (
        greatest(F.abs("total_amount"), "largest_line").try_cast(MONEY).isNotNull()
    )
    outcome = when(is_in_range, "booked").otherwise("amount_too_large")
    return headers.join(max_subtotals, "request_id").select(
        *headers.columns, outcome.alias("outcome")
    )


def build_order_rows(
    headers: DataFrame, payments: DataFrame, existing_payments: DataFrame, now: Column
) -> DataFrame:
    """Build `shop_orders` rows with a nested payment and expected dates. `headers` must already have an `order_id`."""
    orders = headers.join(payments, "request_id")
    orders = orders.withColumns(
        {
            name: col(name).cast(MONEY)
            for name in ("total_amount", "tax_amount", "amount")
        }
    )
    payment = struct(*(name for name in PAYMENTS.columns if name != "order_id"))
    derived_columns = {
        "payments": array(payment),
        "expected_shipping_date": date_add(
            "order_date", map_lookup(DAYS_TO_SHIP, col("shipping_option"))
        ),
        "expected_delivery_date": date_add(
            "order_date", map_lookup(DAYS_TO_DELIVER, col("shipping_option"))
        ),
    }
    with_ids = with_next_ids(orders, existing_payments, "payment_id", ["order_id"])
    return with_defaults(
        with_ids.withColumns(derived_columns), TABLES["shop_orders"], now
    )


def build_order_item_rows(
    headers: DataFrame, lines: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Build `order_items` rows for the lines of the given headers, assigning IDs after the current maximum."""
    order_lines = lines.join(headers.select("request_id", "order_id"), "request_id")
    with_ids = with_next_ids(
        order_lines, order_items, "order_item_id", ["order_id", "line_no"]
    )
    return with_ids.withColumn("subtotal", col("subtotal").cast(MONEY)).select(
        *get_column_names("order_items")
    )


def build_return_item_rows(
    refunds: DataFrame, return_items: DataFrame, now: Column
) -> DataFrame:
    """Build `return_items` rows, one newly initiated return per refunded line, with IDs after the current maximum."""
    id_columns = {
        key: col("number") + get_max_id(return_items, key)
        for key in ("return_item_id", "return_id")
    }
    return with_defaults(
        add_row_number(refunds, ["request_id"], "number").withColumns(id_columns),
        TABLES["return_items"],
        now,
    )
