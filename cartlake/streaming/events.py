"""Streaming jobs that ingest, deduplicate, enrich and aggregate user events."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from cartlake.functions.times import day_label, timestamp_literal
from cartlake.functions.values import cache_key
from cartlake.jobs import reports
from cartlake.jobs.report_run import REPORTS
from cartlake.model.business import AS_OF, PAGE_VIEWS_KEY_PREFIX
from cartlake.model.feeds import EVENT_DOCUMENTS
from cartlake.operators import events, records
from cartlake.plans.lineage import leaving_no_scratch, materialize
from cartlake.plans.shapes import union_all
from cartlake.sources import event_log
from cartlake.sources.shop import Shop
from cartlake.sources.store import Append, Change, Replace, Upsert
from cartlake.streaming.messages import quarantine_table_name, deduplicate_events
from cartlake.streaming.runner import AVAILABLE_NOW, Pacing, commit_batches

INGEST_STREAM = "event_ingest"
DISTINCT_EVENTS = "live/distinct_events"
ENRICHED_EVENTS = "live/enriched_events"
VIEW_COUNTERS = "live/view_counters"
VIEW_WINDOWS = "live/view_windows"

Transform = Callable[[DataFrame], DataFrame]

# Maps each behaviour report to the expressions that project it onto a common schema.
_BEHAVIOUR_REPORTS = {
    reports.recent_views_per_user: (
        "2 AS report_no",
        "user_id AS subject_id",
        "string(product_id) AS item",
        "bigint(view_rank) AS figure",
        "last_viewed AS last_time",
        "category",
    ),
    reports.product_popularity: (
        "5 AS report_no",
        "product_id AS subject_id",
        "'' AS item",
        "view_count AS figure",
        "unique_viewer_count",
    ),
    reports.searches_by_time_of_day: (
        "6 AS report_no",
        "user_id AS subject_id",
        "concat(time_of_day, ':', search_term) AS item",
        "frequency AS figure",
        "last_searched AS last_time",
    ),
}


def stream_event_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Append raw behaviour documents to the month-partitioned event log and quarantine invalid ones.

    Reports and retention treat them like any other event. Returns daily statistics for the streamed events in the log.
    """
    shop = Shop(spark, data_dir, output_dir)
    _ingest_events(shop, pacing)
    return (
        shop.stored_events()
        .filter("is_streamed")
        .groupBy(day_label("event_time").alias("event_date"))
        .agg(
            count("*").alias("event_count"),
            count_if(col("event_type") == "page_view").alias("page_views"),
            count_distinct("user_id").alias("user_count"),
            F.max("event_id").alias("last_record_no"),
        )
    )


@leaving_no_scratch
def stream_events_to_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
    as_of: datetime = AS_OF,
    days: int = 365,
) -> DataFrame:
    """Ingest new documents into the event log, apply retention, and write the three behaviour reports.

    Returns the union of the reports: recent views (2), product popularity (5) and searches by time of day (6).
    """
    if pacing.interval_seconds:
        raise ValueError(
            "Reports follow once the stream has caught up. Use stream_event_ingest to keep going."
        )
    shop = Shop(spark, data_dir, output_dir)
    store = shop.output
    _ingest_events(shop, pacing)
    event_log.expire(shop, timestamp_literal(as_of - timedelta(days=days)))
    selected_reports = [
        report for report in REPORTS if report.job in _BEHAVIOUR_REPORTS
    ]
    store.commit(
        {
            report.stored_as: Replace(
                report.run(shop.spark, store.folder.location, as_of)
            )
            for report in selected_reports
        }
    )
    return union_all(
        store.read(report.stored_as).selectExpr(*_BEHAVIOUR_REPORTS[report.job])
        for report in selected_reports
    )


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate events and store them with their payload. Returns the stored events without the payload."""
    shop = Shop(spark, data_dir, output_dir)
    event_stream = shop.stream("user_events", pacing.files_per_batch)
    return _store_deduplicated(
        shop, pacing, DISTINCT_EVENTS, event_stream, lambda batch: batch
    ).drop("payload")


def stream_enriched_events(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate incoming events, enrich them with category, device and page URL, and store them."""
    shop = Shop(spark, data_dir, output_dir)
    event_stream = events.normalize_payload(
        shop.stream("user_events", pacing.files_per_batch)
    )

    # Join per micro-batch, because adaptive execution cannot handle a skewed product key in a streaming join.
    def enrich(batch: DataFrame) -> DataFrame:
        return events.enrich(batch, shop.products, shop.categories, shop.sessions)

    return _store_deduplicated(shop, pacing, ENRICHED_EVENTS, event_stream, enrich)


def stream_view_counters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a non-expiring page-view counter per product."""
    shop = Shop(spark, data_dir, output_dir)
    counts = events.count_views(
        _read_distinct_views(shop, pacing, "product_id"), "product_id"
    )
    counters = counts.select(
        "product_id",
        cache_key(PAGE_VIEWS_KEY_PREFIX, "product_id").alias("counter_key"),
        "view_count",
    )
    return _upsert_aggregates(shop, pacing, VIEW_COUNTERS, counters, ["product_id"])


def stream_view_flush(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pacing: Pacing = AVAILABLE_NOW,
    minutes: int = 5,
) -> DataFrame:
    """Store page-view counts per product in tumbling event-time windows. A late view updates its original window."""
    shop = Shop(spark, data_dir, output_dir)
    views = _read_distinct_views(shop, pacing, "product_id", "event_time")
    windowed_counts = events.count_views_by_window(views, timedelta(minutes=minutes))
    return _upsert_aggregates(
        shop, pacing, VIEW_WINDOWS, windowed_counts, ["window_start", "product_id"]
    )


def _ingest_events(shop: Shop, pacing: Pacing) -> None:
    def build_changes(batch: DataFrame) -> dict[str, Change]:
        validated = materialize(records.validate_records(batch, [EVENT_DOCUMENTS]))
        parsed_events = events.from_documents(
            records.extract_valid_rows(validated, EVENT_DOCUMENTS)
        )
        log_change = event_log.build_append_change(
            shop, parsed_events.withColumn("is_streamed", lit(True))
        )
        quarantine_change = Append(records.filter_invalid_records(validated))
        return {
            event_log.EVENT_LOG: log_change,
            quarantine_table_name(INGEST_STREAM, EVENT_DOCUMENTS): quarantine_change,
        }

    message_stream = shop.messages([EVENT_DOCUMENTS], pacing.files_per_batch)
    event_log.ensure_partitioned_by_month(shop)
    commit_batches(shop.output, pacing, INGEST_STREAM, message_stream, build_changes)


def _store_deduplicated(
    shop: Shop,
    pacing: Pacing,
    table: str,
    event_stream: DataFrame,
    transform: Transform,
) -> DataFrame:
    commit_batches(
        shop.output,
        pacing,
        table,
        deduplicate_events(event_stream),
        lambda batch: {table: Append(transform(batch))},
    )
    return shop.output.read(table)


def _read_distinct_views(shop: Shop, pacing: Pacing, *columns: str) -> DataFrame:
    views = events.filter_page_views(
        shop.stream("user_events", pacing.files_per_batch), *columns
    )
    return deduplicate_events(views.select("event_id", *columns))


def _upsert_aggregates(
    shop: Shop, pacing: Pacing, table: str, aggregates: DataFrame, keys: list[str]
) -> DataFrame:
    """Run a streaming aggregation in update mode and upsert the rows changed by each micro-batch."""
    commit_batches(
        shop.output,
        pacing,
        table,
        aggregates,
        lambda batch: {table: Upsert(batch, keys)},
        "update",
    )
    return shop.output.read(table)
