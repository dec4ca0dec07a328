"""Jobs that process order and return requests into orders, payments and refunds.

Processing is idempotent per `output_dir`. A rerun skips the requests already stored there, so nothing is
placed, paid or refunded twice, and later price changes do not affect existing orders.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.functions.times import timestamp_literal
from cartlake.model.business import AS_OF, INVENTORY_TTL
from cartlake.model.feeds import ORDER_REQUESTS, RETURN_REQUESTS, Feed
from cartlake.model.tables import TABLES
from cartlake.operators import bookings, caches, checkout, inventory, maintenance
from cartlake.operators.records import ValidatedBatch, exclude_already_quarantined
from cartlake.plans.lineage import keeping_only_result, leaving_no_scratch, materialize
from cartlake.plans.ranking import exact_sample
from cartlake.sources import order_book
from cartlake.sources.order_book import (
    BOOKED_ORDERS,
    INVENTORY_CACHE,
    REGISTERED_COLUMNS,
    REGISTERED_ORDERS,
    RESERVATIONS,
)
from cartlake.sources.shop import Shop, shop_table_name
from cartlake.sources.store import Append, Change, Store, Upsert

ORDER_DECISIONS_TABLE = "orders/decisions"
ORDER_HEADERS_TABLE = "orders/headers"
ORDER_LINES_TABLE = "orders/lines"
ORDER_PAYMENTS_TABLE = "orders/payments"
RETURN_DECISIONS_TABLE = "returns/decisions"
RETURNED_LINES_TABLE = "returns/lines"


@leaving_no_scratch
def place_orders(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Price order requests with tax and shipping, and write their headers, lines and payments atomically.

    Returns the outcome of every request: 'unknown_user', 'no_lines', 'unknown_product' or 'placed'.
    """
    return _place(Shop(spark, data_dir, output_dir)).read(ORDER_DECISIONS_TABLE)


@leaving_no_scratch
def snapshot_order_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Place any new order requests and return the stored lines with their product name and price at order time."""
    return _place(Shop(spark, data_dir, output_dir)).read(ORDER_LINES_TABLE)


@leaving_no_scratch
def derive_payments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Place any new order requests and return the stored payments, one per placed order."""
    return _place(Shop(spark, data_dir, output_dir)).read(ORDER_PAYMENTS_TABLE)


@leaving_no_scratch
def register_new_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Append new order requests to the orders table, with sequential ids and defaults for missing fields.

    Ids are assigned in arrival order. Returns the order id of every request registered so far.
    """
    shop = Shop(spark, data_dir, output_dir)
    requests_df, changes = _get_pending_requests(
        shop, ORDER_REQUESTS, REGISTERED_ORDERS
    )
    requests_df = requests_df.select(*REGISTERED_COLUMNS, "record_no")
    with_ids_df = maintenance.with_next_ids(
        requests_df, shop.orders, "order_id", ["record_no"]
    )
    orders_df = maintenance.with_defaults(
        with_ids_df, TABLES["shop_orders"], timestamp_literal(as_of)
    )
    changes[REGISTERED_ORDERS] = Append(
        with_ids_df.select("order_id", *REGISTERED_COLUMNS)
    )
    changes[shop_table_name("shop_orders")] = Append(
        orders_df, base=shop.files("shop_orders")
    )
    shop.output.commit(changes)
    return shop.output.read(REGISTERED_ORDERS)


@leaving_no_scratch
def compute_refunds(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Process return requests and store each newly returned line with its restocking fee and refund.

    Returns the outcome of every request: 'unknown_line', 'not_delivered', 'already_returned' or 'refund'.
    """
    return _process_refunds(Shop(spark, data_dir, output_dir)).read(
        RETURN_DECISIONS_TABLE
    )


@leaving_no_scratch
def book_placed_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Place any new order requests and write them to the shop tables that the reports read.

    A single commit adds each order with its payment and lines. It also decrements stock and refreshes the cached
    inventory counters, unless the order is cancelled or another job has already done so. Ids are assigned in arrival
    order, except for previously registered orders.

    Returns every placed order with its outcome: 'booked' (with an `order_id`), 'out_of_stock' if `reserve_stock`
    rejected it, or 'amount_too_large' if it would overflow the amount columns of the shop tables. Orders that are not
    booked are quarantined with their payments for manual reconciliation.
    """
    shop = Shop(spark, data_dir, output_dir)
    store = _place(shop)
    now = timestamp_literal(as_of)
    headers_df = store.read(ORDER_HEADERS_TABLE)
    lines_df = store.read(ORDER_LINES_TABLE)
    pending_df = materialize(
        headers_df.join(
            store.read_or_empty(BOOKED_ORDERS, headers_df), "request_id", "left_anti"
        )
    )
    checkout_result = checkout.CheckoutResult(
        pending_df, pending_df, lines_df, store.read(ORDER_PAYMENTS_TABLE)
    )
    outcomes_df = order_book.add_booking_outcome(shop, checkout_result)
    movements_df = order_book.compute_stock_movements(
        shop,
        outcomes_df,
        inventory.compute_sold_units(
            outcomes_df.filter("outcome = 'booked'"), lines_df
        ),
    )
    products_df = order_book.apply_stock_movements(shop, movements_df, now)
    counters_df = caches.build_counter_records(
        products_df, col("stock_quantity"), now + INVENTORY_TTL
    )
    store.commit(
        order_book.build_booking_changes(
            shop, checkout_result, outcomes_df, now, used_ids=shop.table
        )
        | order_book.build_stock_changes(shop, movements_df, products_df)
        | {INVENTORY_CACHE: Upsert(counters_df, ["product_id"])}
    )
    return headers_df.select("request_id", "user_id", "total_amount").join(
        store.read(BOOKED_ORDERS), "request_id"
    )


@leaving_no_scratch
def reserve_stock(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Reserve stock for new orders in arrival order to prevent overselling. Each order is all-or-nothing.

    Outcomes and stock updates are committed atomically. Booking a 'reserved' order later does not decrement stock
    again, and an 'out_of_stock' order is never retried. Cancelled orders, and orders whose stock another job has
    already deducted, are skipped. Returns one row per processed request and product, with the stock before and after.
    """
    shop = Shop(spark, data_dir, output_dir)
    store = _place(shop)
    pending_df = headers_df = store.read(ORDER_HEADERS_TABLE)
    for processed_df in (
        store.read_or_empty(RESERVATIONS, headers_df),
        order_book.read_stock_ledger(shop),
    ):
        pending_df = pending_df.join(
            processed_df.select("request_id"), "request_id", "left_anti"
        )
    requested_units_df = inventory.compute_sold_units(
        pending_df, store.read(ORDER_LINES_TABLE)
    )
    reservations_df = materialize(
        inventory.reservations(requested_units_df, shop.products)
    )
    movements_df = reservations_df.filter("outcome = 'reserved'")
    products_df = order_book.apply_stock_movements(
        shop, movements_df, timestamp_literal(as_of)
    )
    store.commit(
        {RESERVATIONS: Append(reservations_df)}
        | order_book.build_stock_changes(shop, movements_df, products_df)
    )
    return store.read(RESERVATIONS).drop("record_no")


@keeping_only_result
def book_refunds(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Process any new return requests and append each refunded line to `return_items` as a separate return.

    Returns the rows added by this run.
    """
    shop = Shop(spark, data_dir, output_dir)
    booked_ids_df = shop.return_items.select("order_item_id").distinct()
    new_refunds_df = (
        _process_refunds(shop)
        .read(RETURNED_LINES_TABLE)
        .join(booked_ids_df, "order_item_id", "left_anti")
    )
    new_return_items_df = bookings.build_return_item_rows(
        new_refunds_df, shop.return_items, timestamp_literal(as_of)
    )
    shop.output.commit(
        {
            shop_table_name("return_items"): Append(
                new_return_items_df, base=shop.files("return_items")
            )
        }
    )
    return new_return_items_df


def reprice_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every stored order's amounts from the pricing rules and look up its current shipping address."""
    shop = Shop(spark, data_dir)
    return checkout.reprice_orders(
        shop.orders, shop.order_items, _get_shipping_addresses(shop)
    )


def audit_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose tax, shipping fee, total or payments do not match their lines and the pricing rules."""
    shop = Shop(spark, data_dir)
    return checkout.audit_amounts(shop.orders, shop.order_items, shop.payments)


@keeping_only_result
def sample_delivered_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    status: str = "delivered",
    fraction: float = 0.08,
    seed: int = 42,
) -> DataFrame:
    """Sample exactly `fraction` of the orders with `status`, rounded down. Depends only on the seed and order ids."""
    orders_df = Shop(spark, data_dir).orders.filter(col("status") == status)
    return exact_sample(
        orders_df.select("order_id", "user_id", "order_date", "total_amount"),
        "order_id",
        fraction,
        seed,
    )


def _get_pending_requests(
    shop: Shop, feed: Feed, decisions: str
) -> tuple[DataFrame, dict[str, Change]]:
    """Return the valid requests not yet in the `decisions` table, and the change that quarantines rejected ones."""
    batch = ValidatedBatch(shop.records([feed]), [feed])
    requests_df = batch.accepted(feed)
    if decisions in shop.output:
        requests_df = requests_df.join(
            shop.output.read(decisions), "request_id", "left_anti"
        )
    quarantine_table = f"quarantine/{feed.name}"
    rejected_df = batch.rejected()
    return requests_df, {
        quarantine_table: Append(
            exclude_already_quarantined(
                shop.output.read_or_empty(quarantine_table, rejected_df), rejected_df
            )
        )
    }


def _get_shipping_addresses(shop: Shop) -> DataFrame:
    return checkout.get_latest_shipping_addresses(shop.users, shop.addresses)


def _place(shop: Shop) -> Store:
    requests_df, changes = _get_pending_requests(
        shop, ORDER_REQUESTS, ORDER_DECISIONS_TABLE
    )
    checkout_result = checkout.check_out(
        materialize(requests_df), _get_shipping_addresses(shop), shop.products
    )
    changes[ORDER_DECISIONS_TABLE] = Append(checkout_result.decisions)
    changes[ORDER_HEADERS_TABLE] = Append(checkout_result.headers)
    changes[ORDER_LINES_TABLE] = Append(checkout_result.lines)
    changes[ORDER_PAYMENTS_TABLE] = Append(checkout_result.payments)
    shop.output.commit(changes)
    return shop.output


def _process_refunds(shop: Shop) -> Store:
    requests_df, changes = _get_pending_requests(
        shop, RETURN_REQUESTS, RETURN_DECISIONS_TABLE
    )
    returned_ids_df = shop.return_items.select("order_item_id")
    returned_ids_df = returned_ids_df.union(
        shop.output.read_or_empty(RETURNED_LINES_TABLE, returned_ids_df).select(
            "order_item_id"
        )
    )
    outcomes_df = materialize(
        checkout.process_return_requests(
            requests_df, shop.order_items, shop.orders, returned_ids_df
        )
    )
    changes[RETURN_DECISIONS_TABLE] = Append(
        outcomes_df.drop("order_id", "user_id", "reason")
    )
    changes[RETURNED_LINES_TABLE] = Append(
        outcomes_df.filter("outcome = 'refund'").drop("outcome")
    )
    shop.output.commit(changes)
    return shop.output
