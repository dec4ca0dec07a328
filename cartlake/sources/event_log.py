"""Maintain a shop's event log, partitioned by month to support streaming appends and retention."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from cartlake.operators.events import with_event_month
from cartlake.plans.lineage import materialize
from cartlake.plans.shapes import union_all
from cartlake.sources.shop import Shop, shop_table_name
from cartlake.sources.store import Append, Replace, ReplacePartitions

EVENT_LOG = shop_table_name("user_events")


def ensure_partitioned_by_month(shop: Shop) -> None:
    """Partition the event log by month if it exists and is not already partitioned."""
    if shop.has("user_events") and not shop.files("user_events").partition_by:
        shop.output.commit({EVENT_LOG: build_monthly_replace(shop.events)})


def build_monthly_replace(events_df: DataFrame) -> Replace:
    """Build the change that overwrites the log. Events arrive roughly in time order, so no shuffle is needed."""
    return Replace(with_event_month(events_df), partition_by=["event_month"])


def build_zordered_replace(events_df: DataFrame) -> Replace:
    """Like `build_monthly_replace`, but Z-order each month so that user, product or day filters skip most data."""
    z_order_columns = ["user_id", "product_id", "event_time"]
    return Replace(
        with_event_month(events_df),
        partition_by=["event_month"],
        z_order_by=z_order_columns,
        sort_by=["event_id"],
    )


def build_append_change(shop: Shop, events_df: DataFrame) -> Append | Replace:
    """Build the change that appends to the partitioned log. Events with record numbers as IDs must set `is_streamed`."""
    if not shop.has("user_events"):
        return build_monthly_replace(events_df)
    return Append(
        union_all([shop.stored_events().limit(0), with_event_month(events_df)]),
        base=shop.files("user_events"),
    )


def get_month_versions(shop: Shop) -> dict[str, str]:
    """Return a hash per month partition that changes whenever its events change, without reading any events.

    Committed directories are immutable, so a partition's directory paths identify its contents.
    """
    paths_by_month = shop.files("user_events").partitions(shop.spark)
    return {
        month: sha256("\n".join(sorted(paths)).encode()).hexdigest()
        for month, paths in paths_by_month.items()
    }


def expire(shop: Shop, cutoff: Column) -> DataFrame:
    """Delete events before the cutoff and return the `expired_rows` count per `event_month`.

    If the log is partitioned by month, later partitions are not read and only the cutoff month is rewritten.
    """
    log_table = shop.files("user_events")
    event_time = col("event_time")
    expired_counts = with_event_month(shop.events_between(until=cutoff)).groupBy(
        "event_month"
    )
    expired_counts = materialize(expired_counts.agg(count("*").alias("expired_rows")))
    if log_table.partition_by:
        affected_months = [row.event_month for row in expired_counts.collect()]
        retained_df = shop.stored_events(since=cutoff).filter(
            col("event_month").isin(affected_months)
        )
        change = ReplacePartitions(retained_df, affected_months, base=log_table)
    else:
        change = build_monthly_replace(
            shop.events.filter((event_time >= cutoff) | event_time.isNull())
        )
    shop.output.commit({EVENT_LOG: change})
    shop.output.free_replaced()
    return expired_counts
