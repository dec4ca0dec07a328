"""Clickstream analytics jobs for page views and searches."""

import json
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from cartlake.functions.times import in_month_range, timestamp_literal, month_label
from cartlake.operators import browsing, catalog, events, sketches
from cartlake.plans.lineage import keeping_only_result, leaving_no_scratch, materialize
from cartlake.sources import event_log
from cartlake.sources.shop import Shop, restore_stored_ids
from cartlake.sources.store import Replace, ReplacePartitions

DAILY_VIEWS_TABLE = "views/daily"


@keeping_only_result
def search_term_frequency(
    spark: SparkSession, data_dir: str, *, user_id: int | None = None
) -> DataFrame:
    """Count and rank each user's search terms."""
    return events.search_term_frequency(
        events.filter_by_user(Shop(spark, data_dir).events, user_id)
    )


@keeping_only_result
def search_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-result and click-through metrics for each search term."""
    return events.search_click_through(Shop(spark, data_dir).events)


@leaving_no_scratch
def daily_page_views(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Build or refresh the table of page views per day and product, and return the full table.

    With `first_day` or `last_day`, an existing table is refreshed only from the events in that inclusive date range,
    and totals for other days are unchanged. Only the affected month partitions are overwritten.
    """
    shop = Shop(spark, data_dir, output_dir)
    if DAILY_VIEWS_TABLE not in shop.output or not (first_day or last_day):
        change = _build_daily_views_overwrite(shop.events)
    else:
        start_time = first_day and timestamp_literal(
            datetime.combine(first_day, time.min)
        )
        end_time = last_day and timestamp_literal(
            datetime.combine(last_day + timedelta(days=1), time.min)
        )
        refreshed_df = materialize(
            _aggregate_daily_views(shop.events_between(start_time, end_time))
        )
        existing_df = shop.output.read(DAILY_VIEWS_TABLE).filter(
            in_month_range("view_month", start_time, end_time)
        )
        is_stale = col("view_date").between(first_day or date.min, last_day or date.max)
        [affected_months] = (
            refreshed_df.unionByName(existing_df.filter(is_stale))
            .agg(collect_set("view_month"))
            .first()
        )
        unchanged_df = existing_df.filter(
            col("view_month").isin(affected_months) & ~is_stale
        )
        change = ReplacePartitions(
            refreshed_df.unionByName(unchanged_df), affected_months
        )
    return shop.output.save(DAILY_VIEWS_TABLE, change).drop("view_month")


@keeping_only_result
def refresh_view_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh page views per day and product, detecting changes in the event log automatically.

    The log is first partitioned by month if needed. The processed version of each month is committed with the totals,
    so only months with appended or expired events are recomputed. Returns the totals that were 'inserted', 'updated'
    or 'deleted', with their old and new counts.
    """
    shop = Shop(spark, data_dir, output_dir)
    store = shop.output
    event_log.ensure_partitioned_by_month(shop)
    current_versions = event_log.get_month_versions(shop)
    processed_versions = json.loads(store.notes.get(DAILY_VIEWS_TABLE, "{}"))
    stale_months = {
        month
        for month in current_versions
        if current_versions[month] != processed_versions.get(month)
    }
    if DAILY_VIEWS_TABLE in store:
        stale_months |= (
            store.tables[DAILY_VIEWS_TABLE].partitions(shop.spark).keys()
            - current_versions.keys()
        )
        change = ReplacePartitions(
            _aggregate_daily_views(shop.events_of_months(stale_months)),
            sorted(stale_months),
        )
    else:
        change = _build_daily_views_overwrite(shop.events)
    is_stale = col("view_month").isin(sorted(stale_months))
    previous_df = store.read_or_empty(DAILY_VIEWS_TABLE, change.rows).filter(is_stale)
    if stale_months or DAILY_VIEWS_TABLE not in store:
        store.commit(
            {DAILY_VIEWS_TABLE: change},
            {DAILY_VIEWS_TABLE: json.dumps(current_versions)},
        )
    return events.diff_daily_views(
        previous_df, store.read(DAILY_VIEWS_TABLE).filter(is_stale)
    )


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events and enrich them with product category, session device and page URL."""
    shop = Shop(spark, data_dir)
    normalized_df = events.normalize_payload(shop.events).distinct()
    return restore_stored_ids(
        events.enrich(normalized_df, shop.products, shop.categories, shop.sessions)
    )


@keeping_only_result
def browsing_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    hops: int = 2,
    start_product_id: int | None = None,
) -> DataFrame:
    """Count the navigation paths that users take between product pages."""
    return browsing.count_view_paths(
        Shop(spark, data_dir).events, hops, start_product_id
    )


@keeping_only_result
def frequent_browsing_sequences(
    spark: SparkSession, data_dir: str, *, min_users: int = 10, max_length: int = 4
) -> DataFrame:
    """Mine frequent sequential patterns of product page views, allowing gaps between the views."""
    return browsing.find_frequent_sequences(
        Shop(spark, data_dir).events, min_users, max_length
    )


@keeping_only_result
def browsing_graph_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each product page in the browsing graph. The scores sum to 1."""
    return browsing.compute_pagerank(Shop(spark, data_dir).events, iterations, damping)


@keeping_only_result
def browsing_hops_from_headphones(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str = "electronics",
    name_contains: str = "Headphone",
    min_users: int = 2,
) -> DataFrame:
    """Compute hop distances over frequent page transitions, starting from products matching the category and name."""
    shop = Shop(spark, data_dir)
    is_source = (col("category_name") == category) & col("product_name").contains(
        name_contains
    )
    source_products_df = catalog.with_category_name(
        shop.products, shop.categories
    ).filter(is_source)
    return browsing.compute_hop_distances(shop.events, source_products_df, min_users)


def approx_unique_viewers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write monthly viewer sketches per product, and use them to estimate monthly and all-time unique viewers."""
    shop = Shop(spark, data_dir, output_dir)
    sketches_df = shop.output.save(
        "views/viewer_sketches",
        Replace(sketches.build_monthly_viewer_sketches(shop.events)),
    )
    return sketches.estimate_unique_viewers(sketches_df)


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of product page dwell time, per category and device."""
    return sketches.estimate_dwell_quantiles(Shop(spark, data_dir).events)


def approx_frequent_searches(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent search terms (heavy hitters) without counting the long tail."""
    return sketches.find_frequent_searches(Shop(spark, data_dir).events, min_share)


def _aggregate_daily_views(events_df: DataFrame) -> DataFrame:
    return events.count_daily_views(events_df).withColumn(
        "view_month", month_label("view_date")
    )


def _build_daily_views_overwrite(events_df: DataFrame) -> Replace:
    return Replace(
        _aggregate_daily_views(events_df), ["view_month"], ["view_date", "product_id"]
    )
