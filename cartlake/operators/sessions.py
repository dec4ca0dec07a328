"""Login session expiry and cross-device session restoration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, desc, expr, when

from cartlake.functions.values import all_not_null
from cartlake.model.business import SESSION_TTL
from cartlake.plans.ranking import top_k
from cartlake.plans.sequences import add_last_preceding_values
from cartlake.plans.shapes import union_all
from cartlake.plans.traversal import find_roots


def cross_device_users(sessions: DataFrame, min_devices: int, k: int) -> DataFrame:
    """Return the top k users by restored session count, among those with at least `min_devices` device types."""
    user_stats = sessions.groupBy("user_id").agg(
        count("*").alias("session_count"),
        count_distinct("device_type").alias("device_count"),
        count("restored_from_session_id").alias("restored_links"),
    )
    cross_device_users = user_stats.filter(col("device_count") >= min_devices)
    return top_k(
        cross_device_users,
        [desc("restored_links"), desc("session_count"), "user_id"],
        k,
    )


def apply_session_ttl(sessions: DataFrame, events: DataFrame, now: Column) -> DataFrame:
    """Refresh each active session's TTL from its latest event as of `now`, expire timed-out sessions, and add `outcome`.

    When a session expires, `ended_at` is set to its expiry time unless it is already set.
    """
    join_keys = ["session_id", "user_id"]
    activity = (
        events.filter(col("event_time") <= now)
        .groupBy(*join_keys)
        .agg(F.max("event_time").alias("activity"))
    )
    is_active = col("status") == "active"
    last_event_time = col("activity")
    should_refresh = is_active & coalesce(
        last_event_time > col("last_active_at"), last_event_time.isNotNull()
    )
    expires_at = when(should_refresh, last_event_time + SESSION_TTL).otherwise(
        col("expires_at")
    )
    should_expire = is_active & (expires_at <= now)
    updates = {
        "last_active_at": when(should_refresh, last_event_time).otherwise(
            col("last_active_at")
        ),
        "expires_at": expires_at,
        "status": when(should_expire, "expired").otherwise(col("status")),
        "ended_at": coalesce("ended_at", when(should_expire, expires_at)),
        "outcome": when(should_expire, "expired")
        .when(should_refresh, "refreshed")
        .otherwise("unchanged"),
    }
    return (
        sessions.join(activity, join_keys, "left")
        .withColumns(updates)
        .select(*sessions.columns, "outcome")
    )


def restore_on_login(sessions: DataFrame, carts: DataFrame) -> DataFrame:
    """Match each timestamped login to the user's previous session and the latest active cart created before the login.

    The previous session is restored from the cache if it is neither expired nor revoked, otherwise from durable storage.
    """
    logins = sessions.filter(all_not_null("created_at")).selectExpr(
        "user_id",
        "created_at",
        "struct(session_id, device_type, status, expires_at) AS login",
    )
    active_carts = carts.filter(
        col("is_active") & all_not_null("user_id", "created_at")
    )
    timeline = union_all(
        [logins, active_carts.select("user_id", "created_at", "cart_id")]
    )
    # Nulls sort first, so a login comes before a cart created at the same time.
    order_by = ["created_at", "cart_id", "login.session_id"]
    matched = add_last_preceding_values(
        timeline,
        ["user_id"],
        order_by,
        {"previous": "login", "open_cart_id": "cart_id"},
    )
    restore_source = (
        when(col("previous").isNull(), "none")
        .when(
            expr("previous.expires_at > created_at AND previous.status != 'revoked'"),
            "cache",
        )
        .otherwise("durable")
    )
    return matched.filter(all_not_null("login")).select(
        "login.session_id",
        "user_id",
        "login.device_type",
        col("previous.session_id").alias("previous_session_id"),
        restore_source.alias("restore_source"),
        expr(
            "coalesce(login.device_type != previous.device_type, false) AS device_changed"
        ),
        col("open_cart_id").alias("cart_id"),
    )


def resolve_restore_chains(sessions: DataFrame) -> DataFrame:
    """Find the root of each session's restore chain, and classify the chain as complete, broken or cyclic."""
    edges = sessions.selectExpr(
        "session_id AS node", "restored_from_session_id AS parent"
    )
    return find_roots(edges).toDF(
        "session_id", "root_session_id", "depth", "chain_state"
    )
