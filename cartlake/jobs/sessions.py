"""Jobs for managing the session cache and restoring sessions across devices."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.functions.times import timestamp_literal
from cartlake.functions.values import is_in_ids
from cartlake.model.business import AS_OF, SESSION_KEY_PREFIX
from cartlake.operators import caches, sessions
from cartlake.plans.lineage import keeping_only_result, leaving_no_scratch, materialize
from cartlake.sources.session_cache import (
    SESSION_CACHE,
    SESSION_CACHE_SIZE,
    build_session_cache_changes,
)
from cartlake.sources.shop import Shop, shop_table_name
from cartlake.sources.store import Replace

log = logging.getLogger(__name__)


@leaving_no_scratch
def warm_session_cache(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite the session cache with a key, JSON value and TTL for each user with an active session."""
    shop = Shop(spark, data_dir, output_dir)
    shop.require(["user_sessions"])
    cache = _warm_session_cache(shop, as_of)
    log.info("Loaded %d session records.", cache.count())
    return cache


@leaving_no_scratch
def session_cache_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    user_ids: Sequence[int] = (),
) -> DataFrame:
    """Fetch and decode user records from the session cache, warming it first if it does not exist.

    Looks up all users by default. If `user_ids` is given, only the buckets containing their keys are read.
    """
    shop = Shop(spark, data_dir, output_dir)
    users = shop.users
    cache = (
        shop.output.read(SESSION_CACHE)
        if SESSION_CACHE in shop.output
        else _warm_session_cache(shop, as_of)
    )
    if user_ids:
        users = users.filter(is_in_ids("user_id", user_ids))
        cache = cache.filter(
            col("cache_key").isin(
                [f"{SESSION_KEY_PREFIX}{user_id}" for user_id in user_ids]
            )
        )
    return caches.look_up_sessions(
        users, cache, shop.output.read(SESSION_CACHE_SIZE).scalar()
    )


@leaving_no_scratch
def expire_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Apply the sliding 24-hour TTL to the session table and rebuild the cache from the sessions still active.

    The table and cache are updated in a single commit. Returns every session with an outcome of 'expired',
    'refreshed' or 'unchanged'.
    """
    shop = Shop(spark, data_dir, output_dir)
    table_name = shop_table_name("user_sessions")
    updated = materialize(
        sessions.apply_session_ttl(shop.sessions, shop.events, timestamp_literal(as_of))
    )
    shop.output.commit(
        {table_name: Replace(updated)}
        | build_session_cache_changes(updated, timestamp_literal(as_of))
    )
    return shop.output.read(table_name).select(
        "session_id", "user_id", "status", "last_active_at", "expires_at", "outcome"
    )


def cross_device_users(
    spark: SparkSession, data_dir: str, *, min_devices: int = 2, k: int = 5
) -> DataFrame:
    """Return the top k multi-device users by number of restored sessions, to verify cross-device restore."""
    return sessions.cross_device_users(Shop(spark, data_dir).sessions, min_devices, k)


@keeping_only_result
def restore_session_on_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each login, return the previous session and open cart to restore, along with the session's source."""
    shop = Shop(spark, data_dir)
    return sessions.restore_on_login(shop.sessions, shop.carts)


@keeping_only_result
def session_restore_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each session to its original login by following its restore links."""
    return sessions.resolve_restore_chains(Shop(spark, data_dir).sessions)


def _warm_session_cache(shop: Shop, as_of: datetime) -> DataFrame:
    shop.output.commit(
        build_session_cache_changes(shop.sessions, timestamp_literal(as_of))
    )
    return shop.output.read(SESSION_CACHE)
