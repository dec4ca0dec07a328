"""Build key-value cache records (cache_key, cache_value and a TTL) and perform read-through lookups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    from_json,
    lag,
    least,
    lit,
    struct,
    to_json,
    when,
)

from cartlake.functions.documents import parse_json_object
from cartlake.functions.times import (
    TIME_FORMAT,
    duration_seconds,
    tumbling_window_index,
    elapsed_seconds,
)
from cartlake.functions.values import cache_key
from cartlake.model import business
from cartlake.operators.events import count_product_views
from cartlake.plans.lifetimes import find_cache_loads
from cartlake.plans.lineage import materialize
from cartlake.plans.ranking import first_per_group
from cartlake.plans.sequences import add_last_preceding_values
from cartlake.plans.shapes import skew_join_aggregate

_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": TIME_FORMAT}
_PRODUCT_TIME_KEY = ["product_id", "event_time"]

# Fields of a cached session, in serialization order.
_SESSION_FIELDS = (
    "session_id",
    "user_id",
    "device_type",
    "last_active_at",
    "expires_at",
    "restored_from_session_id",
    "status",
)


def to_json_record(*columns: Column | str) -> Column:
    """Serialize columns as compact JSON, with explicit nulls and timestamps truncated to seconds."""
    return to_json(struct(*columns), _JSON_OPTIONS)


def build_session_records(sessions: DataFrame, now: Column) -> DataFrame:
    """Build a cache record for each user's latest active session. A session past its expiry gets a full new TTL."""
    newest_first = [desc_nulls_last("created_at"), desc("session_id")]
    remaining_seconds = elapsed_seconds(now, "expires_at")
    return first_per_group(
        sessions.filter("status = 'active'"), ["user_id"], newest_first
    ).select(
        cache_key(business.SESSION_KEY_PREFIX, "user_id").alias("cache_key"),
        to_json_record(*_SESSION_FIELDS).alias("cache_value"),
        when(remaining_seconds > 0, remaining_seconds)
        .otherwise(duration_seconds(business.SESSION_TTL))
        .alias("ttl_seconds"),
    )


def look_up_sessions(
    users: DataFrame, cache: DataFrame, cache_size: Column
) -> DataFrame:
    """Fetch and deserialize each user's cached session. `cache_size` is the total number of keys in the cache."""
    lookup_keys = users.select(
        "user_id", cache_key(business.SESSION_KEY_PREFIX, "user_id").alias("cache_key")
    )
    session_schema = "session_id string, device_type string, expires_at timestamp, restored_from_session_id string"
    joined = lookup_keys.join(cache, "cache_key", "left")
    return joined.withColumn(
        "session", from_json("cache_value", session_schema, _JSON_OPTIONS)
    ).select(
        "user_id",
        "cache_key",
        col("cache_value").isNotNull().alias("is_cached"),
        "session.*",
        cache_size.alias("cached_keys"),
    )


def get_most_viewed_products(
    events: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` products by `view_count`."""
    return (
        products.join(count_product_views(events), "product_id")
        .orderBy(desc("view_count"), "product_id")
        .limit(k)
    )


def build_product_records(
    loaded_products: DataFrame, catalog: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build a cache record per product row, with core data, attributes and variants as JSON. Requires `loaded_at`."""
    return loaded_products.join(catalog, "product_id", "left").select(
        cache_key(business.PRODUCT_KEY_PREFIX, "product_id").alias("cache_key"),
        "product_id",
        *extra_columns,
        _build_product_json().alias("cache_value"),
        duration_seconds(business.PRODUCT_TTL).alias("ttl_seconds"),
        "loaded_at",
        (col("loaded_at") + business.PRODUCT_TTL).alias("expires_at"),
    )


def look_up_products(
    products: DataFrame, catalog: DataFrame, cache: DataFrame, now: Column
) -> DataFrame:
    """Return each product's JSON value from a cache record valid at `now` ('hit'), or else from the tables ('miss')."""
    joined = products.join(
        cache.select("product_id", "cache_value", "loaded_at"), "product_id", "left"
    )
    is_hit = (col("loaded_at") <= now) & (now < _get_expiry_time(col("loaded_at")))
    return joined.join(catalog, "product_id", "left").select(
        "product_id",
        when(is_hit, "hit").otherwise("miss").alias("outcome"),
        when(is_hit, col("cache_value"))
        .otherwise(_build_product_json())
        .alias("product_value"),
    )


def find_cache_misses(reads: DataFrame, products: DataFrame) -> DataFrame:
    """Return the reads that load a product into an initially empty cache.

    `reads` must contain distinct (event_id, product_id, event_time) rows. The first read after a full TTL of inactivity
    is a guaranteed miss. Finding those needs only one row per TTL-sized tumbling window, so only the bursts of reads
    between them have to be simulated.
    """
    ttl = business.PRODUCT_TTL
    event_time = col("event_time")
    deduped_reads = reads.groupBy("product_id", "event_time").agg(
        F.min("event_id").alias("event_id")
    )
    deduped_reads = materialize(
        deduped_reads.join(products.select("product_id", "updated_at"), "product_id")
    )
    buckets = deduped_reads.groupBy(
        "product_id", tumbling_window_index(event_time, ttl)
    )
    buckets = buckets.agg(
        F.min(event_time).alias("event_time"), F.max(event_time).alias("last")
    )
    prev_read_time = lag("last").over(
        Window.partitionBy("product_id").orderBy(event_time)
    )
    first_reads = buckets.select(
        *_PRODUCT_TIME_KEY,
        coalesce(event_time >= prev_read_time + ttl, lit(True)).alias("is_sure"),
    )
    accesses = deduped_reads.join(first_reads, _PRODUCT_TIME_KEY, "left").select(
        "product_id", event_time, event_time, _get_expiry_time(event_time), "is_sure"
    )
    loads = find_cache_loads(accesses.toDF("key", "turn", "time", "dead_at", "is_sure"))
    return deduped_reads.join(loads.toDF(*_PRODUCT_TIME_KEY), _PRODUCT_TIME_KEY).select(
        *reads.columns
    )


def resolve_cache_reads(
    reads: DataFrame, misses: DataFrame, products: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each read's outcome, with the load time and selected fields of the cache record that serves it."""
    flagged_reads = reads.join(
        misses.selectExpr("event_id", "event_time AS own_load"), "event_id", "left"
    )
    with_load_times = add_last_preceding_values(
        flagged_reads,
        ["product_id"],
        ["event_time", "event_id"],
        {"earlier_load": "own_load"},
    )
    product_details = products.join(catalog, "product_id", "left").selectExpr(
        "product_id",
        "product_name",
        "base_price",
        "array_size(variants) AS variant_count",
    )
    return skew_join_aggregate(
        with_load_times, product_details, ["product_id"], "left"
    ).selectExpr(
        "event_id",
        "product_id",
        "CASE WHEN own_load IS NOT NULL THEN 'miss' WHEN earlier_load IS NULL THEN 'not_found' ELSE 'hit' END outcome",
        "coalesce(own_load, earlier_load) AS loaded_at",
        *product_details.columns[1:],
    )


def build_counter_records(
    products: DataFrame, counter: Column, expires_at: Column
) -> DataFrame:
    """Build cache records for live inventory counters with the given value and expiry time."""
    columns = (
        cache_key(business.INVENTORY_KEY_PREFIX, "product_id"),
        "product_id",
        counter.cast("string"),
        expires_at,
    )
    return products.select(*columns).toDF(
        "cache_key", "product_id", "cache_value", "expires_at"
    )


def build_inventory_records(products: DataFrame) -> DataFrame:
    """Build inventory counter cache records from each product's `stock_quantity`."""
    return products.select(
        cache_key(business.INVENTORY_KEY_PREFIX, "product_id").alias("cache_key"),
        col("stock_quantity").cast("string").alias("cache_value"),
        duration_seconds(business.INVENTORY_TTL).alias("ttl_seconds"),
    )


def _build_product_json() -> Column:
    attributes = parse_json_object(col("attributes")).alias("attributes")
    return to_json_record(
        "product_id",
        "product_name",
        "base_price",
        "stock_quantity",
        attributes,
        "variants",
    )


def _get_expiry_time(loaded_at: Column) -> Column:
    """Return when a cached product expires: at the end of its TTL, or earlier if it is updated after loading."""
    invalidated_at = when(col("updated_at") > loaded_at, col("updated_at"))
    return least(loaded_at + business.PRODUCT_TTL, invalidated_at)
