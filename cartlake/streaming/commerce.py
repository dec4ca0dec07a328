"""Streaming jobs that apply orders, returns and product changes to stock, the co-purchase graph and the catalog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from cartlake.functions.times import timestamp_literal
from cartlake.functions.values import cache_key
from cartlake.jobs.graph import BOUGHT_TOGETHER_EDGES_TABLE, co_purchase_edges
from cartlake.model.business import AS_OF, PRODUCT_KEY_PREFIX
from cartlake.model.feeds import INVENTORY_COUNTERS, ORDER_REQUESTS, PRODUCT_CHANGES
from cartlake.operators import (
    caches,
    catalog,
    checkout,
    graph,
    inventory,
    maintenance,
    records,
)
from cartlake.plans.lineage import materialize
from cartlake.plans.shapes import union_all, filter_by_keys
from cartlake.sources import assortment, order_book
from cartlake.sources.shop import Shop, shop_table_name
from cartlake.sources.store import Append, Change, Replace, Upsert
from cartlake.streaming.messages import screen_batch, quarantine_table_name
from cartlake.streaming.runner import (
    AVAILABLE_NOW,
    Pacing,
    commit_batches,
    stage_stream,
)

STOCK = "live/stock"
STOCK_SYNC = "stock_sync"
STOCK_CHANGES = "live/stock_changes"
PRODUCT_SYNC = "product_sync"
SYNCED_CATALOG = shop_table_name("product_catalog")

_STOCK_MOVEMENTS = "state/stock/moved"

_PRODUCT_KEY = ["product_id"]
_STOCK_EFFECT_KEYS = ["product_id", "record_no"]
_EDGE_KEYS = ["product_id", "other_product_id"]


def stream_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain live stock per product from incoming order and return lines. Negative stock means oversold.

    Stock movements are stored separately from the opening stock, which each run reads from the current products table.
    """
    shop = Shop(spark, data_dir, output_dir)
    store = shop.output

    def aggregate_batch(lines_df: DataFrame) -> DataFrame:
        return inventory.aggregate_valid_movements(
            lines_df, filter_by_keys(shop.orders, lines_df, ["order_id"])
        )

    def build_changes(movements_df: DataFrame) -> dict[str, Change]:
        stock_df = inventory.compute_live_stock(
            filter_by_keys(shop.products, movements_df, _PRODUCT_KEY), movements_df
        )
        return {
            _STOCK_MOVEMENTS: Upsert(movements_df, _PRODUCT_KEY),
            STOCK: Upsert(stock_df, _PRODUCT_KEY),
        }

    movements_template_df = inventory.aggregate_movements(
        inventory.build_stock_movements(shop.order_items, shop.return_items)
    )
    current_stock_df = inventory.compute_live_stock(
        shop.products, store.read_or_empty(_STOCK_MOVEMENTS, movements_template_df)
    )
    store.commit({STOCK: store.bringing_in_line(STOCK, current_stock_df, _PRODUCT_KEY)})
    input_streams = (
        shop.stream(name, pacing.files_per_batch)
        for name in ("order_items", "return_items")
    )
    staged = stage_stream(
        store,
        STOCK,
        inventory.build_stock_movements(*input_streams),
        aggregate_batch,
        "product_id",
    )
    commit_batches(
        store,
        pacing,
        STOCK,
        inventory.aggregate_movements(staged.rows),
        build_changes,
        "update",
        fed_by=staged,
    )
    return store.read(STOCK)


def stream_order_stock_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Apply incoming orders to product stock and the live counters, reloading a counter when its TTL expires.

    Stock and counters are updated in one commit, and units already deducted by a booking or reservation are not
    deducted again. Records are applied in `record_no` order, so a late record recomputes its products' history from
    that point on. Returns the effect of each order on each of its products.
    """
    shop = Shop(spark, data_dir, output_dir)
    store = shop.output

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        orders = screen_batch(store, STOCK_SYNC, batch_df, ORDER_REQUESTS)
        validated_df = records.validate_records(batch_df, [INVENTORY_COUNTERS])
        readings_df = records.extract_valid_rows(
            validated_df, INVENTORY_COUNTERS, keep=["record_no", "received_at"]
        )
        added_df = materialize(
            union_all([_compute_sold_units(shop, orders.accepted), readings_df])
        )
        movements_df = order_book.compute_stock_movements(
            shop, orders.accepted, added_df.filter("request_id IS NOT NULL")
        )
        retracted_df = orders.displaced.selectExpr(
            "explode(lines.product_id) AS product_id", "record_no"
        )
        return (
            orders.changes
            | {
                quarantine_table_name(STOCK_SYNC, INVENTORY_COUNTERS): Append(
                    records.filter_invalid_records(validated_df)
                )
            }
            | order_book.build_stock_changes(
                shop,
                movements_df,
                order_book.apply_stock_movements(
                    shop, movements_df, timestamp_literal(as_of)
                ),
            )
            | _build_stock_counter_changes(shop, added_df, retracted_df)
        )

    messages_df = shop.messages(
        [ORDER_REQUESTS, INVENTORY_COUNTERS], pacing.files_per_batch
    )
    commit_batches(store, pacing, STOCK_SYNC, messages_df, build_changes)
    order_effects_df = store.read(STOCK_CHANGES).filter("request_id IS NOT NULL")
    return order_effects_df.select(
        "request_id",
        "product_id",
        "units",
        "stock_after",
        "action",
        "counter_after",
        "expires_at",
    )


def stream_co_purchase_edges(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Add product pairs from incoming order requests to the stored co-purchase edges.

    Edges are initialized from the stored order lines. `added_count` is the part of each count added by the stream.
    """
    shop = Shop(spark, data_dir, output_dir)
    store = shop.output
    if BOUGHT_TOGETHER_EDGES_TABLE not in store:
        co_purchase_edges(spark, data_dir, output_dir=store.folder.location)
        store.refresh()

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        orders = screen_batch(store, "co_purchase", batch_df, ORDER_REQUESTS)
        signed_df = orders.accepted.selectExpr("*", "1 AS sign").union(
            orders.displaced.selectExpr("*", "-1")
        )
        baskets_df = signed_df.selectExpr(
            "record_no AS basket",
            "explode(array_distinct(lines.product_id)) AS item",
            "sign",
        )
        delta_df = graph.co_purchase_edges(baskets_df, weight=col("sign"))
        delta_df = materialize(
            delta_df.withColumn("added_count", col("co_purchase_count"))
        )
        edges_df = graph.sum_edge_counts(
            store.with_stored(BOUGHT_TOGETHER_EDGES_TABLE, delta_df, _EDGE_KEYS)
        )
        decremented_df = delta_df.filter("co_purchase_count < 0")
        return orders.changes | {
            BOUGHT_TOGETHER_EDGES_TABLE: Upsert(
                edges_df, _EDGE_KEYS, cleared=decremented_df
            )
        }

    commit_batches(
        store,
        pacing,
        BOUGHT_TOGETHER_EDGES_TABLE,
        shop.messages([ORDER_REQUESTS], pacing.files_per_batch),
        build_changes,
    )
    return store.read(BOUGHT_TOGETHER_EDGES_TABLE)


def stream_product_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Apply each product's latest change to its catalog document and invalidate its cache entry.

    Returns the catalog, with each document's `outcome` set to 'synced', 'created' or 'untouched'.
    """
    shop = Shop(spark, data_dir, output_dir)
    store = shop.output
    if (
        SYNCED_CATALOG not in store
        or "outcome" not in store.read(SYNCED_CATALOG).columns
    ):
        store.commit(
            {
                SYNCED_CATALOG: Replace(
                    catalog.init_sync_columns(shop.catalog), sort_by=_PRODUCT_KEY
                )
            }
        )

    def build_changes(batch_df: DataFrame) -> dict[str, Change]:
        screened = screen_batch(store, PRODUCT_SYNC, batch_df, PRODUCT_CHANGES)
        affected_ids_df = materialize(
            screened.accepted.union(screened.displaced).select("product_id").distinct()
        )
        product_changes_df = screened.standing(
            filter_by_keys(screened.earlier, affected_ids_df, _PRODUCT_KEY)
        )
        latest_df = maintenance.get_latest_changes(
            product_changes_df.select("product_id", "change_id", "category_id"),
            "product_id",
        )
        documents_df = store.tables[SYNCED_CATALOG].matching(
            affected_ids_df, _PRODUCT_KEY
        )
        documents_df = materialize(
            catalog.sync_documents(documents_df, latest_df, shop.categories)
        )
        catalog_changes = {
            SYNCED_CATALOG: Upsert(documents_df, _PRODUCT_KEY, cleared=affected_ids_df)
        }
        return (
            screened.changes
            | catalog_changes
            | assortment.build_cache_and_index_changes(
                store, affected_ids_df, documents_df
            )
        )

    commit_batches(
        store,
        pacing,
        SYNCED_CATALOG,
        shop.messages([PRODUCT_CHANGES], pacing.files_per_batch),
        build_changes,
    )
    invalidated_key = when(
        col("last_change_id").isNotNull(), cache_key(PRODUCT_KEY_PREFIX, "product_id")
    )
    return store.read(SYNCED_CATALOG).select(
        "product_id",
        "category",
        "attributes",
        "last_change_id",
        invalidated_key.alias("invalidated_key"),
        "outcome",
    )


def catalog_search_index(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Index the catalog by category, colour and size, and keep the index in sync with product changes.

    The index is built once. After that, each commit that syncs product documents also replaces their postings.
    Returns all postings: field_path, field_value, product_id and the number of occurrences in the document.
    """
    shop = Shop(spark, data_dir, output_dir)
    assortment.get_or_build_search_index(shop)
    stream_product_sync(
        spark, data_dir, output_dir=shop.output.folder.location, pacing=pacing
    )
    shop.output.refresh()
    return assortment.get_or_build_search_index(shop)


def _compute_sold_units(shop: Shop, requests_df: DataFrame) -> DataFrame:
    """Return the units per product for each bookable, non-cancelled request, with its `received_at` timestamp."""
    buyers_df = filter_by_keys(shop.users, requests_df, ["user_id"])
    products_df = filter_by_keys(
        shop.products, checkout.explode_request_lines(requests_df), _PRODUCT_KEY
    )
    checkout_result = checkout.check_out(
        requests_df,
        checkout.get_latest_shipping_addresses(buyers_df, shop.addresses.limit(0)),
        products_df,
    )
    sold_df = inventory.compute_sold_units(
        order_book.add_booking_outcome(shop, checkout_result).filter(
            "outcome = 'booked'"
        ),
        checkout_result.lines,
    )
    return sold_df.join(requests_df.select("request_id", "received_at"), "request_id")


def _build_stock_counter_changes(
    shop: Shop, added: DataFrame, retracted_df: DataFrame
) -> dict[str, Change]:
    """Build the stock history and counter upserts for products with added or retracted records."""
    replay_from_df = (
        added.select(*_STOCK_EFFECT_KEYS)
        .union(retracted_df)
        .groupBy("product_id")
        .agg(F.min("record_no").alias("from_no"))
    )
    replay_from_df = materialize(replay_from_df)
    history_template_df = added.selectExpr(
        "*", "0L AS counter_after", "received_at AS expires_at"
    )
    stored_df = shop.output.matching(
        STOCK_CHANGES, replay_from_df, _PRODUCT_KEY, like=history_template_df
    ).join(retracted_df, _STOCK_EFFECT_KEYS, "left_anti")
    products_df, sales_df = (
        filter_by_keys(df, replay_from_df, _PRODUCT_KEY)
        for df in (shop.products, order_book.read_stock_ledger(shop))
    )
    history_df = materialize(
        inventory.resume_counter_history(
            added,
            stored_df,
            replay_from_df,
            inventory.restore_stock(products_df, sales_df),
        )
    )
    latest_df = (
        history_df.groupBy("product_id")
        .agg(max_by(struct("*"), "record_no").alias("last"))
        .select("last.*")
    )
    counters_df = caches.build_counter_records(
        latest_df, col("counter_after"), col("expires_at")
    )
    return {
        STOCK_CHANGES: Upsert(
            history_df.filter("is_settled IS NULL").drop("is_settled"),
            _STOCK_EFFECT_KEYS,
            cleared=retracted_df,
        ),
        order_book.INVENTORY_CACHE: Upsert(
            counters_df, _PRODUCT_KEY, cleared=replay_from_df
        ),
    }
