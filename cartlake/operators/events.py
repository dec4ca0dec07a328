"""Clickstream event transformations. Retries produce duplicate rows with the same `event_id`, which are counted once."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    lower,
    nullif,
    struct,
    to_date,
    trim,
    when,
    window,
)

from cartlake.functions.times import month_label, time_of_day
from cartlake.functions.values import all_not_null
from cartlake.model.feeds import EVENT_PAYLOAD
from cartlake.operators.catalog import with_category_name
from cartlake.plans.lineage import materialize
from cartlake.plans.ranking import top_k_per_group
from cartlake.plans.sequences import add_lead_columns
from cartlake.plans.shapes import skew_join_aggregate

_PAYLOAD_COLUMNS = [field.name for field in EVENT_PAYLOAD]

# Maps each type-specific payload field to the event type it applies to.
_EVENT_TYPE_BY_FIELD = {
    "time_spent_seconds": "page_view",
    "search_term": "search",
    "results_count": "search",
    "element": "click",
}


def filter_page_views(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return the page views with no nulls in `required_columns`."""
    return filter_by_event_types(events, ["page_view"], *required_columns)


def filter_by_event_types(
    events: DataFrame, event_types: Sequence[str], *required_columns: str
) -> DataFrame:
    """Return the events that exactly match one of `event_types` and have no nulls in `required_columns`."""
    matches_type = col("event_type").isin(*event_types)
    return events.filter(
        matches_type & all_not_null(*required_columns)
        if required_columns
        else matches_type
    )


def filter_by_user(events: DataFrame, user_id: int | None) -> DataFrame:
    """Filter events by user, or return all events if `user_id` is None."""
    return events if user_id is None else events.filter(col("user_id") == user_id)


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `event_id` and `columns`, and drop duplicates. Each task deduplicates map-side before the shuffle."""
    return events.select("event_id", *columns).distinct()


def normalize_search_term() -> Column:
    """Return the search term lowercased and trimmed, or null if the result is empty."""
    return nullif(trim(lower("payload.search_term")), lit("")).alias("search_term")


def with_event_month(events: DataFrame) -> DataFrame:
    """Add `event_month`, the partition column for stored events."""
    return events.withColumn("event_month", month_label("event_time"))


def from_documents(documents: DataFrame) -> DataFrame:
    """Convert typed behaviour documents to events. Documents have no key, so `record_no` is used as `event_id`."""
    return documents.select(
        col("record_no").alias("event_id"),
        "user_id",
        "event_type",
        col("timestamp").alias("event_time"),
        "session_id",
        "device_type",
        "data.product_id",
        struct(*(f"data.{name}" for name in _PAYLOAD_COLUMNS)).alias("payload"),
    )


def to_documents(events: DataFrame) -> DataFrame:
    """Convert each distinct event to a behaviour document."""
    envelope_columns = (
        "user_id",
        "event_type",
        "event_time",
        "session_id",
        "device_type",
    )
    distinct_events = deduplicate_events(
        events, *envelope_columns, "product_id", "payload.*"
    )
    documents = distinct_events.select(
        *envelope_columns, struct("product_id", *_PAYLOAD_COLUMNS).alias("data")
    )
    return documents.withColumnRenamed("event_time", "timestamp")


def get_recent_views(events: DataFrame, k: int) -> DataFrame:
    """Return each user's k most recently viewed products, with the category reported by the latest view."""
    latest_views = (
        filter_page_views(events, "user_id", "product_id")
        .groupBy("user_id", "product_id")
        .agg(F.max(struct("event_time", "event_id", "payload.category")).alias("view"))
        .selectExpr(
            "user_id", "product_id", "view.event_time AS last_viewed", "view.category"
        )
    )
    ranked_views = top_k_per_group(
        latest_views, ["user_id"], [desc("last_viewed"), "product_id"], k, "view_rank"
    )
    return ranked_views.select(
        "user_id", "view_rank", "product_id", "last_viewed", "category"
    )


def count_views(views: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `view_count` per key from already deduplicated views, in batch or streaming."""
    return views.groupBy(*keys).agg(count("*").alias("view_count"))


def count_product_views(events: DataFrame) -> DataFrame:
    """Count distinct page views per product, returning (product_id, view_count)."""
    return count_views(
        deduplicate_events(filter_page_views(events, "product_id"), "product_id"),
        "product_id",
    )


def find_unviewed_products(products: DataFrame, events: DataFrame) -> DataFrame:
    """Return the products with no page views in `events`."""
    return products.join(
        filter_page_views(events, "product_id").select("product_id").distinct(),
        "product_id",
        "left_anti",
    )


def compute_popularity(events: DataFrame) -> DataFrame:
    """Count views and exact unique viewers per product, most viewed first. Guests count towards views but not viewers."""
    return (
        filter_page_views(events, "product_id")
        .groupBy("product_id")
        .agg(
            count_distinct("event_id").alias("view_count"),
            count_distinct("user_id").alias("unique_viewer_count"),
        )
        .orderBy(desc("view_count"), "product_id")
    )


def count_daily_views(events: DataFrame) -> DataFrame:
    """Count distinct page views per day and product, returning (view_date, product_id, view_count)."""
    views = deduplicate_events(
        filter_page_views(events, "product_id", "event_time"),
        "event_time",
        "product_id",
    )
    return count_views(views, to_date("event_time").alias("view_date"), "product_id")


def diff_daily_views(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Diff two `count_daily_views` results, returning changed rows with both counts (0 if missing) and the `outcome`."""
    join_keys = ["view_date", "product_id"]
    joined = previous.selectExpr(*join_keys, "view_count AS previous_count").join(
        current[[*join_keys, "view_count"]], join_keys, "full"
    )
    outcome_sql = "CASE WHEN previous_count = 0 THEN 'inserted' WHEN view_count = 0 THEN 'deleted' ELSE 'updated' END"
    return (
        joined.fillna(0)
        .filter("previous_count != view_count")
        .withColumn("outcome", expr(outcome_sql))
    )


def count_views_by_window(views: DataFrame, window_duration: timedelta) -> DataFrame:
    """Count already deduplicated views per product and tumbling event-time window, in batch or streaming."""
    counts = count_views(
        views,
        window("event_time", f"{int(window_duration.total_seconds())} seconds"),
        "product_id",
    )
    return counts.selectExpr(
        "window.start AS window_start",
        "product_id",
        "window.end AS window_end",
        "view_count",
    )


def searches_by_time_of_day(events: DataFrame) -> DataFrame:
    """Compute the search count and latest search time per user, exact search term and time of day."""
    return (
        _get_distinct_searches(events, "event_time")
        .groupBy(
            "user_id", "search_term", time_of_day("event_time").alias("time_of_day")
        )
        .agg(count("*").alias("frequency"), F.max("event_time").alias("last_searched"))
        .orderBy("user_id", desc("frequency"), "search_term", "time_of_day")
    )


def search_term_frequency(events: DataFrame) -> DataFrame:
    """Count searches per user and exact term, and rank each user's terms by frequency. Ties share a rank.

    Ranks are computed from a frequency histogram, which has fewer than sqrt(2n) rows for a user with n searches.
    """
    term_counts = materialize(
        _get_distinct_searches(events)
        .groupBy("user_id", "search_term")
        .agg(count("*").alias("frequency"))
    )
    higher_ranked_count = F.sum("count").over(
        Window.partitionBy("user_id").orderBy(desc("frequency"))
    ) - col("count")
    frequency_ranks = (
        term_counts.groupBy("user_id", "frequency")
        .count()
        .withColumn("term_rank", (higher_ranked_count + 1).cast("int"))
    )
    ranked_terms = skew_join_aggregate(
        term_counts, frequency_ranks, ["user_id", "frequency"]
    )
    return ranked_terms.select("user_id", "search_term", "frequency", "term_rank")


def search_click_through(events: DataFrame) -> DataFrame:
    """Count searches per term: total, zero-result, and those followed by a click before the session's next search."""
    session_events = deduplicate_events(
        filter_by_event_types(events, ["search", "click"], "session_id", "event_time"),
        "session_id",
        "event_time",
        expr("event_type = 'click' AS is_click"),
        expr("payload.results_count = 0 AS found_nothing"),
        normalize_search_term(),
    )
    return (
        add_lead_columns(
            session_events,
            ["session_id"],
            ["event_time", "event_id"],
            "is_click",
            ["clicked"],
        )
        .filter("NOT is_click AND search_term IS NOT NULL")
        .groupBy("search_term")
        .agg(
            count("*").alias("searches"),
            count_if("found_nothing").alias("zero_result_searches"),
            count_if("clicked").alias("clicked_searches"),
        )
    )


def normalize_payload(events: DataFrame) -> DataFrame:
    """Flatten the payload fields that apply to each event's type, dropping client-reported values that `enrich` derives."""
    payload = col("payload")
    event_type = col("event_type")
    payload_columns = (
        when(event_type == expected_type, payload[name]).alias(name)
        for name, expected_type in _EVENT_TYPE_BY_FIELD.items()
    )
    return events.select(
        "event_id",
        "user_id",
        "event_type",
        "event_time",
        "product_id",
        "session_id",
        *payload_columns,
    )


def enrich(
    normalized_events: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    sessions: DataFrame,
) -> DataFrame:
    """Add category, device type and page URL to a batch or stream of normalized events, preserving the row count."""
    product_categories = with_category_name(products, categories).selectExpr(
        "product_id", "category_name AS category"
    )
    page_url = concat(
        lit("/products/"), "category", lit("/"), col("product_id").cast("string")
    )
    return (
        normalized_events.join(product_categories, "product_id", "left")
        .join(sessions.select("session_id", "device_type"), "session_id", "left")
        .select(
            "event_id",
            "user_id",
            "event_type",
            "event_time",
            "product_id",
            "category",
            "device_type",
            when(col("event_type") == "page_view", page_url).alias("page_url"),
            *_EVENT_TYPE_BY_FIELD,
        )
    )


def _get_distinct_searches(events: DataFrame, *extra_columns: str) -> DataFrame:
    required_columns = ("user_id", "payload.search_term")
    return deduplicate_events(
        filter_by_event_types(events, ["search"], *required_columns),
        *required_columns,
        *extra_columns,
    )
