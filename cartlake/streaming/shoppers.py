"""Streaming jobs that maintain each shopper's sessions, cart and recently viewed products.

Spark's state store holds the aggregated events, and each micro-batch writes only the rows it changed. Tables under
`state/` depend only on the events. Tables under `live/` also depend on the current time and prices, so every run
reconciles them first, and timers evict expired rows while the stream is running.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count, expr, greatest, lit, struct

from cartlake.functions.times import timestamp_literal
from cartlake.functions.values import or_zero, all_not_null
from cartlake.model.business import AS_OF, RECENT_VIEWS_TTL, SESSION_TTL
from cartlake.model.fields import INT
from cartlake.model.tables import TABLES
from cartlake.operators import carts, events, live_records, maintenance
from cartlake.plans.lineage import materialize, scratch_space
from cartlake.plans.shapes import union_all, filter_by_keys
from cartlake.sources.shop import Shop, shop_table_name
from cartlake.sources.store import Append, Change, Upsert
from cartlake.streaming import activity
from cartlake.streaming.messages import deduplicate_events
from cartlake.streaming.runner import (
    AVAILABLE_NOW,
    Pacing,
    commit_batches,
    trigger_timers_on_restart,
)

SESSIONS = "live/sessions"
CARTS = "live/carts"
RECENT_VIEWS = "live/recent_views"
SESSION_RECORDS = "live/session_records"
SESSION_CART_ITEMS = "live/session_cart_items"
WRITE_THROUGH_STREAM = "cart_write_through"

_VIEW_SESSIONS = "state/recent_views/sessions"
_RECORD_SESSIONS = "state/session_records/sessions"
_RECORD_LINES = "state/session_records/lines"
_OPENED_CARTS = f"state/{WRITE_THROUGH_STREAM}/carts"
_WRITTEN_LINES = f"state/{WRITE_THROUGH_STREAM}/lines"

_USER_KEY = ["user_id"]
_USER_LINE_KEYS = ["user_id", "product_id"]
_CART_LINE_KEYS = ["cart_id", "product_id"]


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each user's events across devices, with a 24-hour inactivity timeout."""
    shop = Shop(spark, data_dir, output_dir)

    def build_changes(sessions: DataFrame) -> dict[str, Change]:
        updated = sessions.filter("event_count > 0")
        deleted = sessions.filter("event_count = 0")
        return {
            SESSIONS: Upsert(updated, ["user_id", "session_start"], cleared=deleted)
        }

    user_events = _read_user_events(shop, pacing)
    # Select columns explicitly: Spark cannot prune them through Python UDFs and would shuffle them all.
    distinct_events = deduplicate_events(
        user_events.select("event_id", "event_time", "user_id", "device_type")
    )
    updates = activity.track_changed_sessions(distinct_events, SESSION_TTL)
    commit_batches(
        shop.output,
        pacing,
        SESSIONS,
        updates,
        build_changes,
        settings=activity.SETTINGS,
    )
    return shop.output.read(SESSIONS)


def stream_cart_state(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each user's cart by applying add and remove events in event-time order."""
    shop = Shop(spark, data_dir, output_dir)

    def build_changes(lines: DataFrame) -> dict[str, Change]:
        return {
            CARTS: Upsert(
                lines.filter("quantity > 0"),
                _USER_LINE_KEYS,
                cleared=lines.filter("quantity = 0"),
            )
        }

    commit_batches(
        shop.output,
        pacing,
        CARTS,
        _track_changed_cart_lines(shop, pacing),
        build_changes,
        "update",
    )
    return shop.output.read(CARTS)


def stream_cart_write_through(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Write live cart changes through to the `carts` and `cart_items` tables that the cart reports read.

    Changes for known users and products apply to the user's latest active cart, which is created if none exists. The
    cart's lines for the product are replaced by a single line with the live quantity, or deleted if it is 0. Both
    tables are updated atomically.

    Returns the cart summary of the stored tables, with the number of `live_lines` per cart. `cart_key` is the cart id,
    or 'new:' followed by the user id if the stream created the cart.
    """
    shop = Shop(spark, data_dir, output_dir)
    store = shop.output

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        changed_lines = batch
        for dimension, key in ((shop.users, "user_id"), (shop.products, "product_id")):
            changed_lines = changed_lines.join(
                filter_by_keys(dimension.select(key), batch, [key]), key, "left_semi"
            )
        changed_lines = materialize(changed_lines)
        timestamp_aggs = F.min("updated_at").alias("created_at"), F.max(
            "updated_at"
        ).alias("changed_at")
        users = changed_lines.groupBy("user_id").agg(
            *timestamp_aggs, F.max("quantity").alias("most")
        )
        active_carts = materialize(
            filter_by_keys(shop.carts, changed_lines, _USER_KEY).filter("is_active")
        )
        users = materialize(
            users.join(carts.get_latest_active_carts(active_carts), "user_id", "left")
        )

        users_without_cart = users.filter("cart_id IS NULL AND most > 0").drop(
            "cart_id"
        )
        new_carts = maintenance.with_next_ids(
            users_without_cart, shop.named_ids("carts"), "cart_id", _USER_KEY
        )
        new_carts = materialize(new_carts.withColumn("is_active", lit(True)))
        updated_carts = active_carts.join(
            users.select("cart_id", "changed_at"), "cart_id"
        )
        updated_carts = updated_carts.withColumn(
            "updated_at", greatest("updated_at", "changed_at")
        ).drop("changed_at")
        target_carts = updated_carts.unionByName(
            maintenance.with_defaults(new_carts, TABLES["carts"], col("changed_at"))
        )

        assigned_lines = materialize(
            changed_lines.join(target_carts.select("user_id", "cart_id"), "user_id")
        )
        nonzero_lines = assigned_lines.filter("quantity > 0").withColumn(
            "quantity", col("quantity").cast(INT)
        )
        lines = maintenance.with_next_ids(
            nonzero_lines, shop.named_ids("cart_items"), "cart_item_id", _CART_LINE_KEYS
        )
        lines = maintenance.with_defaults(
            lines, TABLES["cart_items"], col("updated_at")
        )
        deleted_lines = assigned_lines.filter("quantity = 0")
        return {
            shop_table_name("carts"): Upsert(
                target_carts, ["cart_id"], base=shop.files("carts")
            ),
            shop_table_name("cart_items"): Upsert(
                lines,
                _CART_LINE_KEYS,
                cleared=deleted_lines,
                base=shop.files("cart_items"),
            ),
            _OPENED_CARTS: Append(new_carts.select("cart_id")),
            _WRITTEN_LINES: Upsert(
                nonzero_lines.select(*_CART_LINE_KEYS),
                _CART_LINE_KEYS,
                cleared=deleted_lines,
            ),
        }

    commit_batches(
        store,
        pacing,
        WRITE_THROUGH_STREAM,
        _track_changed_cart_lines(shop, pacing),
        build_changes,
        "update",
    )
    live_line_counts = (
        store.read(_WRITTEN_LINES)
        .groupBy("cart_id")
        .agg(count("*").alias("live_lines"))
    )
    summary = carts.compute_cart_values(
        shop.carts, shop.cart_items, shop.products
    ).join(live_line_counts, "cart_id", "left")
    summary = summary.join(
        store.read(_OPENED_CARTS).withColumn("is_new", lit(True)), "cart_id", "left"
    )
    cart_key = expr("IF(is_new, concat('new:', user_id), string(cart_id)) AS cart_key")
    return summary.select(
        cart_key, "user_id", "item_count", "total_amount", or_zero("live_lines")
    )


def stream_recent_views(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
    as_of: datetime = AS_OF,
    k: int = 5,
) -> DataFrame:
    """Maintain each user's `k` most recently viewed products. The list expires after seven days without a view."""
    shop = Shop(spark, data_dir, output_dir)
    store, clock = shop.output, pacing.clock(as_of)

    def build_view_lists(sessions: DataFrame) -> DataFrame:
        return live_records.build_recent_view_lists(
            live_records.filter_unexpired_sessions(sessions, clock.now())
        )

    def build_changes(sessions: DataFrame) -> dict[str, Change]:
        return {
            _VIEW_SESSIONS: Upsert(sessions, _USER_KEY),
            RECENT_VIEWS: _build_user_upsert(build_view_lists(sessions), sessions),
        }

    if RECENT_VIEWS in store:
        store.commit(
            {
                RECENT_VIEWS: store.bringing_in_line(
                    RECENT_VIEWS,
                    build_view_lists(store.read(_VIEW_SESSIONS)),
                    _USER_KEY,
                )
            }
        )
    views = events.filter_page_views(_read_user_events(shop, pacing), "product_id")
    lowest_id_first = bitwise_not("product_id")
    updates = activity.track_latest_sessions(
        views, RECENT_VIEWS_TTL, k, lowest_id_first, clock.reader()
    ).drop("last_device")
    updates = trigger_timers_on_restart(store, pacing, RECENT_VIEWS, updates)
    commit_batches(
        store, pacing, RECENT_VIEWS, updates, build_changes, settings=activity.SETTINGS
    )
    return store.read(RECENT_VIEWS).drop("cache_key")


def stream_live_session_records(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
    as_of: datetime = AS_OF,
    recent_products: int = 3,
) -> DataFrame:
    """Maintain the records used to restore a session on another device. They expire after more than 24 idle hours.

    Cart items are stored in a second table under the same key, so a cart never has to fit in a single row. Each run
    reprices all carts at current product prices.
    """
    shop = Shop(spark, data_dir, output_dir)
    store, clock = shop.output, pacing.clock(as_of)

    def build_live_tables(
        active_sessions: DataFrame, line_histories: DataFrame
    ) -> dict[str, DataFrame]:
        items = materialize(
            live_records.cart_items(active_sessions, line_histories, shop.products)
        )
        return {
            SESSION_CART_ITEMS: items,
            SESSION_RECORDS: live_records.records(active_sessions, items),
        }

    def build_changes(batch: DataFrame) -> dict[str, Change]:
        sessions, lines = (
            batch.filter(f"{struct_name} IS NOT NULL").select(f"{struct_name}.*")
            for struct_name in ("session", "line")
        )
        active_sessions = live_records.filter_unexpired_sessions(sessions, clock.now())
        unchanged_lines = store.matching(
            _RECORD_LINES, active_sessions, _USER_KEY, like=lines
        ).join(lines, _USER_LINE_KEYS, "left_anti")
        live_tables = build_live_tables(
            active_sessions, lines.unionByName(unchanged_lines)
        )
        changes = {
            name: _build_user_upsert(rows, sessions)
            for name, rows in live_tables.items()
        }
        return changes | {
            _RECORD_SESSIONS: Upsert(sessions, _USER_KEY),
            _RECORD_LINES: Upsert(lines, _USER_LINE_KEYS),
        }

    if SESSION_RECORDS in store:
        with scratch_space(spark):
            refreshed = build_live_tables(
                live_records.filter_unexpired_sessions(
                    store.read(_RECORD_SESSIONS), clock.now()
                ),
                store.read(_RECORD_LINES),
            )
            store.commit(
                {
                    name: store.bringing_in_line(name, rows, _USER_KEY)
                    for name, rows in refreshed.items()
                }
            )
    user_events = _read_user_events(shop, pacing)
    tiebreaker = col("event_id")
    streams = {
        "session": activity.track_latest_sessions(
            user_events, SESSION_TTL, recent_products, tiebreaker, clock.reader()
        ),
        "line": carts.aggregate_line_histories(user_events),
    }
    updates = union_all(
        rows.select(struct("*").alias(struct_name))
        for struct_name, rows in streams.items()
    )
    updates = trigger_timers_on_restart(store, pacing, SESSION_RECORDS, updates)
    commit_batches(
        store,
        pacing,
        SESSION_RECORDS,
        updates,
        build_changes,
        "update",
        settings=activity.SETTINGS,
    )
    return store.read(SESSION_RECORDS).drop("cache_key")


def restore_cart_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    login_at: datetime = AS_OF,
    without_cache: bool = False,
) -> DataFrame:
    """Restore each returning shopper's cart from their live session record, falling back to the cart tables.

    Pending events are applied to the records first. A live record takes precedence even if its cart is empty. If there
    are neither records nor events, or `without_cache` is set, all carts are read from the tables.
    """
    shop = Shop(spark, data_dir, output_dir)
    store = shop.output
    login_time = timestamp_literal(login_at)
    users = shop.users.select("user_id")
    lines_by_source = {}
    if not without_cache and shop.receives("user_events"):
        stream_live_session_records(
            spark, data_dir, output_dir=store.folder.location, as_of=login_at
        )
        store.refresh()
    if not without_cache and SESSION_RECORDS in store:
        active_sessions = store.read(SESSION_RECORDS).filter(
            col("last_active_at") >= login_time - SESSION_TTL
        )
        lines_by_source["cache"] = store.read(SESSION_CART_ITEMS).join(
            users.join(active_sessions, "user_id"), "user_id", "left_semi"
        )
        users = users.join(active_sessions, "user_id", "left_anti")
    lines_by_source["durable"] = carts.get_persisted_cart_lines(
        users, shop.carts, shop.cart_items, login_time
    )
    lines = union_all(
        rows.withColumn("restore_source", lit(source))
        for source, rows in lines_by_source.items()
    )
    return carts.build_restored_carts(lines.drop("base_price"), shop.products)


def _read_user_events(shop: Shop, pacing: Pacing) -> DataFrame:
    valid_events = shop.stream("user_events", pacing.files_per_batch).filter(
        all_not_null("user_id", "event_time")
    )
    return valid_events.drop("session_id", "payload")


def _build_user_upsert(rows: DataFrame, users: DataFrame) -> Upsert:
    """Build an upsert that replaces all rows of `users` with `rows`, deleting those of users absent from `rows`."""
    return Upsert(
        rows,
        _USER_KEY,
        cleared=users.join(rows.select("user_id").distinct(), "user_id", "left_anti"),
    )


def _track_changed_cart_lines(shop: Shop, pacing: Pacing) -> DataFrame:
    """Stream (user_id, product_id, quantity, updated_at) for the cart lines affected by each micro-batch."""
    quantity = carts.compute_line_quantity(col("hours")).alias("quantity")
    return carts.aggregate_line_histories(_read_user_events(shop, pacing)).select(
        *_USER_LINE_KEYS, quantity, "updated_at"
    )
