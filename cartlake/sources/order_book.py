"""Book placed orders into a shop's tables and deduct their units from the shared stock.

Several jobs process the same order requests. They share the tables defined here, which makes booking idempotent: only
the first job to process a request assigns its order ID and decrements the stock in `products`. The stock ledger records
the units deducted per request and product; corrections are appended as new entries.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from cartlake.model.fields import INT
from cartlake.operators import bookings, inventory
from cartlake.operators.checkout import CheckoutResult
from cartlake.operators.maintenance import with_next_ids
from cartlake.plans.lineage import materialize, materialize_counting
from cartlake.plans.shapes import union_all, filter_by_keys
from cartlake.sources.shop import Shop, shop_table_name
from cartlake.sources.store import Append, Change, Table, Upsert

REGISTERED_ORDERS = "orders/registered"
BOOKED_ORDERS = "orders/booked"
UNBOOKED_ORDERS = "quarantine/unbooked_orders"
RESERVATIONS = "stock/reservations"
STOCK_LEDGER = "stock/ledger"
INVENTORY_CACHE = "cache/inventory"

REGISTERED_COLUMNS = (
    "request_id",
    "user_id",
    "order_date",
    "status",
    "shipping_option",
)

_LEDGER_KEYS = ["request_id", "record_no", "product_id"]
_EMPTY_LEDGER = Table(
    "request_id long, record_no long, product_id long, units long", []
)


def add_booking_outcome(shop: Shop, checkout_result: CheckoutResult) -> DataFrame:
    """Return order headers with an `outcome`: 'booked', 'amount_too_large' or, if a reservation failed, 'out_of_stock'."""
    decided_df = bookings.with_booking_outcome(
        checkout_result.headers, checkout_result.lines
    )
    if RESERVATIONS in shop.output:
        rejections_df = (
            shop.output.read(RESERVATIONS)
            .filter("is_short")
            .selectExpr("request_id", "outcome AS refusal")
        )
        decided_df = decided_df.join(rejections_df.distinct(), "request_id", "left")
        decided_df = decided_df.withColumn(
            "outcome", coalesce("refusal", "outcome")
        ).drop("refusal")
    return materialize(decided_df)


def build_booking_changes(
    shop: Shop,
    checkout_result: CheckoutResult,
    decided_df: DataFrame,
    now: Column,
    used_ids: Callable[[str], DataFrame],
) -> dict[str, Change]:
    """Build the changes that store the booked orders in `decided_df` with their line items and payments.

    New IDs continue after each table's `used_ids`. Previously registered requests keep their order IDs, and rows
    previously written for any request in `checkout_result.decisions` are replaced or deleted.
    """
    store = shop.output
    booked_df = decided_df.filter("outcome = 'booked'")
    rejected_df = decided_df.filter("outcome != 'booked'")
    registered_df = store.read_or_empty(
        REGISTERED_ORDERS, booked_df.selectExpr("0L AS order_id", *REGISTERED_COLUMNS)
    )
    existing_df, existing_count = materialize_counting(
        booked_df.join(registered_df.select("request_id", "order_id"), "request_id")
    )
    order_ids_df = union_all(
        df.select("order_id") for df in (used_ids("shop_orders"), registered_df)
    )
    unregistered_df = booked_df.join(existing_df, "request_id", "left_anti")
    new_orders_df = materialize(
        with_next_ids(
            unregistered_df, order_ids_df, "order_id", ["record_no", "request_id"]
        )
    )
    headers_df = new_orders_df.unionByName(existing_df)
    outcomes_df = union_all([headers_df, rejected_df]).select(
        "request_id", "outcome", "order_id"
    )
    previous_outcomes_df = store.matching(
        BOOKED_ORDERS, checkout_result.decisions, ["request_id"], like=outcomes_df
    )
    has_previous = not previous_outcomes_df.isEmpty()

    def upsert_or_append(
        df: DataFrame, key: str, needs_upsert: bool, base: Table | None = None
    ) -> Change:
        return (
            Upsert(df, [key], previous_outcomes_df.select(key).dropna(), base)
            if needs_upsert
            else Append(df, base)
        )

    orders_df = bookings.build_order_rows(
        headers_df, checkout_result.payments, shop.payments, now
    )
    order_items_df = bookings.build_order_item_rows(
        headers_df, checkout_result.lines, used_ids("order_items")
    )
    unbooked_df = rejected_df.withColumnRenamed("outcome", "reason").join(
        checkout_result.payments, "request_id"
    )
    return {
        REGISTERED_ORDERS: Append(new_orders_df.select(*registered_df.columns)),
        BOOKED_ORDERS: upsert_or_append(outcomes_df, "request_id", has_previous),
        UNBOOKED_ORDERS: upsert_or_append(unbooked_df, "request_id", has_previous),
        shop_table_name("shop_orders"): upsert_or_append(
            orders_df,
            "order_id",
            has_previous or existing_count > 0,
            shop.files("shop_orders"),
        ),
        shop_table_name("order_items"): upsert_or_append(
            order_items_df, "order_id", has_previous, shop.files("order_items")
        ),
    }


def read_stock_ledger(shop: Shop) -> DataFrame:
    """Read the stock ledger (request_id, record_no, product_id, units), or an empty one if it does not exist."""
    return shop.output.tables.get(STOCK_LEDGER, _EMPTY_LEDGER).read(shop.spark)


def compute_stock_movements(
    shop: Shop, requests_df: DataFrame, target_units_df: DataFrame
) -> DataFrame:
    """Compute the ledger entries that bring the net units deducted for these requests to `target_units_df`."""
    reversals_df = filter_by_keys(
        read_stock_ledger(shop), requests_df, ["request_id"]
    ).withColumn("units", -col("units"))
    movements_df = (
        target_units_df.select(*reversals_df.columns)
        .union(reversals_df)
        .groupBy(*_LEDGER_KEYS)
        .agg(F.sum("units").alias("units"))
    )
    return materialize(movements_df.filter("units != 0"))


def apply_stock_movements(
    shop: Shop, movements_df: DataFrame, now: Column
) -> DataFrame:
    """Return the products affected by the new ledger entries, with their stock decremented."""
    return inventory.decrement_stock(
        filter_by_keys(shop.products, movements_df, ["product_id"]), movements_df, now
    )


def build_stock_changes(
    shop: Shop,
    movements_df: DataFrame,
    products_df: DataFrame,
    gone: DataFrame | None = None,
) -> dict[str, Change]:
    """Build the changes that append the new ledger entries and upsert the updated products.

    If any `stock_quantity` overflows an int, the column is widened to bigint.
    """
    stock_as_int = col("stock_quantity").try_cast(INT)
    products_df, overflow_count = materialize_counting(
        products_df, col("stock_quantity").isNotNull() & stock_as_int.isNull()
    )
    products_df = (
        products_df
        if overflow_count
        else products_df.withColumn("stock_quantity", stock_as_int)
    )
    products_upsert = Upsert(
        products_df, ["product_id"], gone, base=shop.files("products")
    )
    return {
        STOCK_LEDGER: Append(movements_df.select(*_LEDGER_KEYS, "units")),
        shop_table_name("products"): products_upsert,
    }
