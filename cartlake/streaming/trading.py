"""Apply a day's product changes, orders and returns to the shop's tables in a single stream."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cartlake.functions.money import total_or_zero
from cartlake.functions.times import timestamp_literal
from cartlake.functions.values import or_zero
from cartlake.model.business import AS_OF, LOW_STOCK_THRESHOLD
from cartlake.model.feeds import ORDER_REQUESTS, PRODUCT_CHANGES, RETURN_REQUESTS
from cartlake.operators import bookings, catalog, checkout, inventory, trading
from cartlake.operators.maintenance import get_latest_changes
from cartlake.plans.lineage import materialize
from cartlake.plans.shapes import union_all, filter_by_keys
from cartlake.session import run_concurrently
from cartlake.sources import order_book
from cartlake.sources.shop import Shop, shop_table_name
from cartlake.sources.store import Append, Change, Upsert
from cartlake.streaming.messages import ScreenedBatch, screen_batch
from cartlake.streaming.runner import AVAILABLE_NOW, Pacing, commit_batches

TRADING_DAY = "trading_day"
ORDER_OUTCOMES = f"{TRADING_DAY}/order_decisions"
RETURN_OUTCOMES = f"{TRADING_DAY}/return_decisions"

_ORIGINAL_PRODUCTS = f"state/{TRADING_DAY}/original_products"
_REFUNDS = f"state/{TRADING_DAY}/refunds"
_FEEDS = (PRODUCT_CHANGES, ORDER_REQUESTS, RETURN_REQUESTS)

_PRODUCT_KEY = ["product_id"]
_ORDER_LINE_KEY = ["order_item_id"]


def stream_trading_day(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Apply product changes, orders and returns to the shop's tables, so that all reports share the same stock levels.

    Messages are applied in sequence-number order. Orders use point-in-time product prices, and sales decrement stock,
    even below 0. Returns apply only to orders not created by an order request and do not affect stock. Each micro-batch
    is one commit. An order is repriced only by a late-arriving product change with a lower sequence number.

    Returns each product's end-of-day state, with the day's sales and refunds and a low-stock flag.
    """
    shop = Shop(spark, data_dir, output_dir)
    now = timestamp_literal(as_of)
    store = shop.output

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        product_updates, orders, returns = run_concurrently(
            spark, lambda feed: screen_batch(store, TRADING_DAY, batch, feed), _FEEDS
        )
        steps = lambda: _build_trading_changes(
            shop, product_updates, orders, now
        ), lambda: _build_refund_changes(shop, returns, now)
        trading_changes, refund_changes = run_concurrently(
            spark, lambda step: step(), steps
        )
        return (
            product_updates.changes
            | orders.changes
            | returns.changes
            | trading_changes
            | refund_changes
        )

    commit_batches(
        store,
        pacing,
        TRADING_DAY,
        shop.messages(_FEEDS, pacing.files_per_batch),
        build_changes,
    )
    return _build_closing_report(shop)


def _build_trading_changes(
    shop: Shop, product_updates: ScreenedBatch, orders: ScreenedBatch, now: Column
) -> dict[str, Change]:
    """Build the order, order line and product table changes for a batch's product updates and order requests."""
    batch_updates = product_updates.accepted.union(product_updates.displaced)
    requests = materialize(
        orders.standing(
            trading.find_requests_after_changes(orders.earlier, batch_updates)
        )
    )
    request_lines = checkout.explode_request_lines(
        requests.unionByName(orders.displaced)
    )
    affected_ids = materialize(
        union_all(
            rows.select(*_PRODUCT_KEY) for rows in (batch_updates, request_lines)
        ).distinct()
    )
    previous_updates = materialize(
        filter_by_keys(product_updates.earlier, affected_ids, _PRODUCT_KEY)
    )
    effective_updates = product_updates.standing(previous_updates)
    latest_before, latest_after = (
        materialize(get_latest_changes(rows, "product_id"))
        for rows in (previous_updates, effective_updates)
    )
    current_products = materialize(
        filter_by_keys(shop.products, affected_ids, _PRODUCT_KEY)
    )
    unchanged_products = current_products.join(latest_before, "product_id", "left_anti")
    originals = unchanged_products.unionByName(
        shop.output.matching(
            _ORIGINAL_PRODUCTS, latest_before, _PRODUCT_KEY, like=current_products
        )
    )

    buyer_tables = (
        filter_by_keys(rows, requests, ["user_id"])
        for rows in (shop.users, shop.addresses)
    )
    priced_lines = materialize(
        trading.price_lines_as_of(requests, effective_updates, originals)
    )
    settlement = checkout.settle_orders(
        requests, checkout.get_latest_shipping_addresses(*buyer_tables), priced_lines
    )
    decisions = order_book.add_booking_outcome(shop, settlement)
    movements = order_book.compute_stock_movements(
        shop,
        requests,
        inventory.compute_sold_units(
            decisions.filter("outcome = 'booked'"), priced_lines
        ),
    )

    # Overwritten products are rebuilt from their latest update. All others continue from their stored stock.
    reset_ids = materialize(
        trading.find_changed_product_ids(latest_before, latest_after)
    )
    previous_sales = filter_by_keys(
        order_book.read_stock_ledger(shop), reset_ids, _PRODUCT_KEY
    )
    rebuilt_products = trading.apply_product_changes(
        *(
            rows.join(reset_ids, "product_id", "left_semi")
            for rows in (originals, latest_after)
        )
    )
    stock_only_products = current_products.join(
        reset_ids, "product_id", "left_anti"
    ).join(movements, "product_id", "left_semi")
    products = trading.apply_sales_to_stock(
        rebuilt_products.unionByName(stock_only_products),
        latest_after,
        previous_sales.unionByName(movements),
        now,
    )
    new_originals = inventory.restore_stock(
        unchanged_products.join(reset_ids, "product_id", "left_semi"), previous_sales
    )
    return (
        order_book.build_booking_changes(
            shop, settlement, decisions, now, shop.named_ids
        )
        | order_book.build_stock_changes(shop, movements, products, gone=reset_ids)
        | {
            _ORIGINAL_PRODUCTS: Upsert(new_originals, _PRODUCT_KEY),
            ORDER_OUTCOMES: Upsert(settlement.decisions, ["request_id"]),
        }
    )


def _build_refund_changes(
    shop: Shop, returns: ScreenedBatch, now: Column
) -> dict[str, Change]:
    """Build the return item changes for a batch, re-evaluating all requests for the affected order lines together."""
    store = shop.output
    affected_ids = materialize(
        returns.accepted.union(returns.displaced).select(*_ORDER_LINE_KEY).distinct()
    )
    requests = materialize(
        returns.standing(filter_by_keys(returns.earlier, affected_ids, _ORDER_LINE_KEY))
    )
    recorded_refunds = store.matching(
        _REFUNDS,
        affected_ids,
        _ORDER_LINE_KEY,
        requests.selectExpr(*_ORDER_LINE_KEY, "record_no", "0L AS return_item_id"),
    )
    booked_order_ids = store.read_or_empty(
        order_book.BOOKED_ORDERS, shop.orders
    ).select("order_id")
    lines = materialize(
        filter_by_keys(shop.order_items, affected_ids, _ORDER_LINE_KEY).join(
            booked_order_ids, "order_id", "left_anti"
        )
    )
    prior_returns = filter_by_keys(
        shop.return_items, affected_ids, _ORDER_LINE_KEY
    ).join(recorded_refunds, "return_item_id", "left_anti")
    decisions = checkout.process_return_requests(
        requests, lines, filter_by_keys(shop.orders, lines, ["order_id"]), prior_returns
    )
    decisions = materialize(
        decisions.join(requests.select("request_id", "record_no"), "request_id")
    )

    approved = decisions.filter("outcome = 'refund'")
    new_items = materialize(
        bookings.build_return_item_rows(
            approved.join(recorded_refunds, "record_no", "left_anti"),
            shop.return_items,
            now,
        )
    )
    new_refunds = (
        new_items.select("return_item_id", *_ORDER_LINE_KEY)
        .join(approved, _ORDER_LINE_KEY)
        .select(*recorded_refunds.columns)
    )
    revoked = recorded_refunds.join(approved, "record_no", "left_anti")
    keys = ["return_item_id"]
    base_files = shop.files("return_items")
    if revoked.isEmpty():
        changes = {
            shop_table_name("return_items"): Append(new_items, base_files),
            _REFUNDS: Append(new_refunds),
        }
    else:
        changes = {
            shop_table_name("return_items"): Upsert(
                new_items, keys, revoked, base_files
            )
        }
        changes[_REFUNDS] = Upsert(new_refunds, keys, revoked)
    return changes | {
        RETURN_OUTCOMES: Upsert(
            decisions.select("request_id", *_ORDER_LINE_KEY, "outcome"), ["request_id"]
        )
    }


def _build_closing_report(shop: Shop) -> DataFrame:
    booked_orders = shop.orders.join(
        shop.output.read(order_book.BOOKED_ORDERS), "order_id", "left_semi"
    )
    sales_by_product = shop.order_items.join(
        inventory.filter_stock_consuming_orders(booked_orders), "order_id", "left_semi"
    ).groupBy("product_id")
    refunds_by_product = shop.return_items.join(
        shop.output.read(_REFUNDS), "return_item_id", "left_semi"
    ).groupBy("product_id")
    report = shop.products
    for metrics in (
        sales_by_product.agg(
            F.sum("quantity").alias("units_sold"), F.sum("subtotal").alias("revenue")
        ),
        refunds_by_product.agg(F.sum("refund_amount").alias("refunded")),
        catalog.find_low_stock_products(
            shop.products, shop.categories, LOW_STOCK_THRESHOLD
        ).selectExpr("product_id", "true AS is_listed"),
    ):
        report = report.join(metrics, "product_id", "left")
    return report.select(
        "product_id",
        "product_name",
        "base_price",
        col("stock_quantity").cast("bigint"),
        or_zero("units_sold"),
        *(total_or_zero(name).alias(name) for name in ("revenue", "refunded")),
        col("is_listed").isNotNull().alias("is_low_stock"),
    )
