"""Approximate aggregations using bounded-size sketches, which are built map-side before the shuffle."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from cartlake.functions.times import month_label
from cartlake.operators.events import (
    normalize_search_term,
    filter_by_event_types,
    deduplicate_events,
    filter_page_views,
)

# 2^14 HyperLogLog registers: 16 KB at most, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Counters tracked per reportable term. This keeps the count error below 5% of the reporting threshold.
_COUNTERS_PER_TERM = 64


def build_monthly_viewer_sketches(events: DataFrame) -> DataFrame:
    """Build HLL sketches as (product_id, view_period, viewers). Inserts are idempotent, so no deduplication is needed."""
    return (
        filter_page_views(events, "product_id", "user_id", "event_time")
        .groupBy("product_id", month_label("event_time").alias("view_period"))
        .agg(hll_sketch_agg("user_id", _REGISTER_BITS).alias("viewers"))
    )


def estimate_unique_viewers(sketches: DataFrame) -> DataFrame:
    """Estimate unique viewers per product and month, and for the period 'all' by merging the monthly sketches."""
    overall = sketches.groupBy("product_id").agg(
        hll_union_agg("viewers").alias("viewers")
    )
    period_sketches = sketches.unionByName(
        overall.withColumn("view_period", lit("all"))
    )
    return period_sketches.select(
        "product_id",
        "view_period",
        hll_sketch_estimate("viewers").alias("viewers_estimate"),
    )


def estimate_dwell_quantiles(events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 page dwell time by payload category and device type."""
    views = deduplicate_events(
        filter_page_views(events).filter("payload.time_spent_seconds >= 0"),
        coalesce("payload.category", lit("unknown")).alias("category"),
        coalesce("device_type", lit("unknown")).alias("device_type"),
        "payload.time_spent_seconds",
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "time_spent_seconds",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    estimates = (
        quantiles[index].alias(f"p{percentile}_seconds")
        for index, percentile in enumerate(percentiles)
    )
    return views.groupBy("category", "device_type").agg(
        count("*").alias("view_count"), *estimates
    )


def find_frequent_searches(events: DataFrame, min_share: float) -> DataFrame:
    """Find heavy hitters: every term with at least `min_share` of all searches, and none below 80% of that share."""
    share_threshold = 0.9 * min_share
    max_terms = ceil(1 / (0.8 * min_share))
    searches = deduplicate_events(
        filter_by_event_types(events, ["search"]), normalize_search_term()
    ).filter("search_term IS NOT NULL")
    top_terms = expr(
        f"approx_top_k(search_term, {max_terms}, {max_terms * _COUNTERS_PER_TERM})"
    )
    return (
        searches.agg(top_terms.alias("terms"), count("*").alias("searches"))
        .select("searches", inline("terms").alias("search_term", "searches_estimate"))
        .filter(col("searches_estimate") >= col("searches") * share_threshold)
        .drop("searches")
    )
