"""Table maintenance jobs: upserts, deletes, data layout and reconciliation. Table changes are committed atomically."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from cartlake.functions.times import timestamp_literal, months_before
from cartlake.functions.values import is_in_ids
from cartlake.model.business import AS_OF
from cartlake.model.feeds import INVENTORY_COUNTERS, PRODUCT_CHANGES
from cartlake.model.tables import (
    ADDRESSES,
    IMAGES_TABLE,
    NESTED_TABLE_PARENTS,
    PRODUCT_VALUE_COLUMNS,
)
from cartlake.operators import caches, events, inventory, maintenance, records
from cartlake.plans.lineage import keeping_only_result, leaving_no_scratch, materialize
from cartlake.plans.shapes import union_all
from cartlake.sources import assortment, event_log
from cartlake.sources.shop import Shop, shop_table_name
from cartlake.sources.store import Append, Change, Replace


@leaving_no_scratch
def upsert_products(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest change for each product into the product table. `updated_at` changes only if a value does.

    Returns the updated table, with each row marked 'inserted', 'updated', 'unchanged' or 'untouched'.
    """
    shop = Shop(spark, data_dir, output_dir)
    batch = records.ValidatedBatch(shop.records([PRODUCT_CHANGES]), [PRODUCT_CHANGES])
    changes = maintenance.get_latest_changes(
        batch.accepted(PRODUCT_CHANGES), "product_id"
    )
    merged = maintenance.upsert_rows(
        shop.products, changes, "product_id", PRODUCT_VALUE_COLUMNS
    )
    quarantine_table = f"quarantine/{PRODUCT_CHANGES.name}"
    rejected = batch.rejected()
    rejected = records.exclude_already_quarantined(
        shop.output.read_or_empty(quarantine_table, rejected), rejected
    )
    shop.output.commit(
        {
            shop_table_name("products"): Replace(merged),
            quarantine_table: Append(rejected),
        }
    )
    return shop.output.read(shop_table_name("products"))


@keeping_only_result
def delete_dormant_users(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    months: int = 6,
) -> DataFrame:
    """Delete accounts with no activity in the last `months` months, cascading to their addresses and sessions.

    An account is 'blocked' and left intact if a cart, order or return references it or any of its sessions or
    addresses. Restore links to deleted sessions are cleared. Returns one row per dormant account.
    """
    shop = Shop(spark, data_dir, output_dir)
    tables = shop.tables(
        [
            "shop_users",
            "user_sessions",
            "carts",
            "shop_orders",
            "return_items",
            *NESTED_TABLE_PARENTS,
        ]
    )
    recent_sessions = tables["user_sessions"].filter(
        col("last_active_at") >= months_before(as_of, months)
    )
    dormant_users = tables["shop_users"].join(
        recent_sessions.select("user_id").distinct(), "user_id", "left_anti"
    )
    dormant_users = materialize(dormant_users.select("user_id", ADDRESSES))
    deletion = maintenance.delete_rows(tables, "shop_users", dormant_users)
    updated_tables = {
        name: df for name, df in deletion.tables.items() if name != ADDRESSES
    }
    if shop.has(ADDRESSES):
        stored_addresses = shop.files(ADDRESSES).read(shop.spark)
        updated_tables[ADDRESSES] = stored_addresses.join(
            updated_tables["shop_users"], "user_id", "left_semi"
        )
    addresses = shop.with_entries(dormant_users, ADDRESSES, "address_id")
    shop.output.commit(_build_table_overwrites(updated_tables))
    return _summarize_user_deletions(
        dormant_users, deletion, tables["return_items"], addresses
    )


@keeping_only_result
def purge_carts_and_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = 30,
) -> DataFrame:
    """Delete old abandoned carts and their items, then old expired or revoked sessions that no cart still references.

    Returns every affected row, marked 'deleted', 'blocked', or 'unlinked' from a deleted session.
    """
    shop = Shop(spark, data_dir, output_dir)
    tables = shop.tables(["carts", "cart_items", "user_sessions"])
    cutoff = timestamp_literal(as_of - timedelta(days=days))
    abandoned_carts = tables["carts"].filter(
        ~col("converted_to_order") & (col("created_at") < cutoff)
    )
    cart_deletion = maintenance.delete_rows(tables, "carts", abandoned_carts)
    stale_sessions = tables["user_sessions"].filter(
        col("status").isin("expired", "revoked") & (col("expires_at") < cutoff)
    )
    session_deletion = maintenance.delete_rows(
        tables | cart_deletion.tables, "user_sessions", stale_sessions
    )
    shop.output.commit(
        _build_table_overwrites(cart_deletion.tables | session_deletion.tables)
    )
    effects = {
        "deleted": cart_deletion.deleted | session_deletion.deleted,
        "blocked": {
            "user_sessions": session_deletion.blockers.selectExpr(
                "root AS key"
            ).distinct()
        },
        "unlinked": session_deletion.unlinked,
    }
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name", "string(key) AS row_key", f"'{effect}' AS effect"
        )
        for effect, affected_tables in effects.items()
        for name, df in affected_tables.items()
    )


@keeping_only_result
def retire_unviewed_products(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = 30,
    product_ids: Sequence[int] = (),
) -> DataFrame:
    """Delete products not viewed in the last `days` days, or `product_ids` if given, with their documents and images.

    A product referenced by a cart, order or return line is 'blocked'. A 'deleted' product is also removed from the
    search index and the cache. Images in the optional `product_images` table that match no product are reported as
    'orphan_images'.
    """
    shop = Shop(spark, data_dir, output_dir)
    if product_ids:
        candidates = shop.products.filter(is_in_ids("product_id", product_ids))
    else:
        candidates = events.find_unviewed_products(
            shop.products,
            shop.events_between(timestamp_literal(as_of - timedelta(days=days))),
        )
    return assortment.delete_unreferenced_products(
        shop, candidates, shop.table_or_empty(IMAGES_TABLE)
    )


def bucket_order_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket orders and order items by `order_id` so that later joins between them avoid a shuffle.

    Orders written later use the same buckets. `buckets` defaults to the number of shuffle partitions.
    Returns the line and unit counts of each non-empty order, read back from the bucketed tables.
    """
    shop = Shop(spark, data_dir, output_dir)
    sort_cols_by_table = {
        "shop_orders": ["user_id", "order_id"],
        "order_items": ["order_id", "order_item_id"],
    }
    shop.output.commit(
        {
            shop_table_name(name): Replace(
                shop.table(name),
                sort_by=sort_cols,
                bucket_by="order_id",
                buckets=buckets,
            )
            for name, sort_cols in sort_cols_by_table.items()
        }
    )
    lines_by_order = shop.orders.join(shop.order_items, "order_id").groupBy(
        "order_id", "user_id"
    )
    return lines_by_order.agg(
        count("*").alias("line_count"), F.sum("quantity").alias("units")
    )


def cluster_event_log(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Partition the event log by month and Z-order it, so that reads for one user or product skip most of the data.

    Returns the row, user and product counts per month, read back from the rewritten log.
    """
    shop = Shop(spark, data_dir, output_dir)
    shop.output.commit(
        {event_log.EVENT_LOG: event_log.build_zordered_replace(shop.stored_events())}
    )
    return (
        shop.stored_events()
        .groupBy("event_month")
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("user_id").alias("user_count"),
            count_distinct("product_id").alias("product_count"),
        )
    )


@keeping_only_result
def expire_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = 365,
) -> DataFrame:
    """Delete events past the retention period and return the expired and retained row counts per month.

    Events with a null timestamp are retained. The log is written partitioned by month; if it is already partitioned,
    only the partition containing the cutoff is rewritten.
    """
    shop = Shop(spark, data_dir, output_dir)
    expired_counts = event_log.expire(
        shop, timestamp_literal(as_of - timedelta(days=days))
    )
    stored_events = shop.stored_events()
    retained_counts = stored_events.groupBy("event_month").agg(
        count("*").alias("kept_rows"), F.min("event_time").alias("oldest_kept")
    )
    return expired_counts.join(retained_counts, "event_month", "full").fillna(0)


@keeping_only_result
def reconcile_inventory(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Find missing, orphaned or mismatched live stock counters, using the product table as the source of truth.

    Writes a corrected record for each missing or mismatched counter, and the orphaned ('stray') keys to be removed.
    """
    shop = Shop(spark, data_dir, output_dir)
    validated = records.validate_records(
        shop.records([INVENTORY_COUNTERS]), [INVENTORY_COUNTERS]
    )
    discrepancies = materialize(
        inventory.find_counter_discrepancies(
            shop.products, records.extract_valid_rows(validated, INVENTORY_COUNTERS)
        )
    )
    corrections = caches.build_inventory_records(
        discrepancies.filter("problem != 'stray'")
    )
    orphaned_keys = caches.build_inventory_records(
        discrepancies.filter("problem = 'stray'")
    ).select("cache_key")
    shop.output.commit(
        {
            "cache/inventory_corrections": Replace(corrections),
            "cache/inventory_strays": Replace(orphaned_keys),
        }
    )
    return discrepancies


def _build_table_overwrites(tables: dict[str, DataFrame]) -> dict[str, Change]:
    return {shop_table_name(name): Replace(df) for name, df in tables.items()}


def _summarize_user_deletions(
    dormant_users: DataFrame,
    deletion: maintenance.DeletionResult,
    return_items: DataFrame,
    addresses: DataFrame,
) -> DataFrame:
    user_id = col("root").alias("user_id")
    blocker_counts = deletion.blockers.groupBy(user_id).agg(
        count_if(col("table_name") == "carts").alias("blocking_carts"),
        count_if(col("table_name") == "shop_orders").alias("blocking_orders"),
        lit("blocked").alias("outcome"),
    )
    return_counts = return_items.groupBy("user_id").agg(
        count_distinct("return_id").alias("blocking_returns")
    )
    session_counts = (
        deletion.deleted["user_sessions"]
        .groupBy(user_id)
        .agg(count("*").alias("deleted_sessions"))
    )
    joined = dormant_users.select("user_id")
    for counts in (
        blocker_counts,
        return_counts,
        session_counts,
        addresses.groupBy("user_id").agg(count("*").alias("addresses")),
    ):
        joined = joined.join(counts, "user_id", "left")
    return joined.fillna(0).selectExpr(
        "user_id",
        "coalesce(outcome, 'deleted') AS outcome",
        "blocking_carts",
        "blocking_orders",
        "blocking_returns",
        "IF(outcome IS NULL, addresses, 0L) AS deleted_addresses",
        "deleted_sessions",
    )
