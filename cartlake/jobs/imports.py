"""Ingestion jobs. `data_dir` contains either `inbound_records` or the source files, named after their feeds.

Each import overwrites its tables and its quarantine table in one atomic commit, so a failure at any stage leaves
the previous outputs unchanged and reruns are idempotent. Rows with orphaned foreign keys are still loaded.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count_if, size, substring_index

from cartlake.functions.documents import get_json_field_strict
from cartlake.functions.times import timestamp_literal, month_label
from cartlake.model import feeds
from cartlake.model.business import AS_OF
from cartlake.model.feeds import Feed
from cartlake.model.fields import to_ddl
from cartlake.model.tables import TABLES
from cartlake.operators import events, graph, quality, relational
from cartlake.operators.records import ValidatedBatch
from cartlake.plans.lineage import leaving_no_scratch
from cartlake.sources import assortment
from cartlake.sources.session_cache import SESSION_CACHE, build_session_cache_changes
from cartlake.sources.shop import Shop, shop_table_name
from cartlake.sources.store import Alias, Change, Replace, Store

# Maps each count column to the validation status (`verdict`) it counts.
_STATUS_COUNT_COLUMNS = {
    "headers": "header",
    "malformed": "malformed",
    "invalid": "invalid",
    "repeated": "repeated",
}
# This sort order enables data skipping when scanning for one customer's orders and order lines.
_SORT_COLUMNS = {
    feeds.ORDERS.name: ["user_id", "order_id"],
    feeds.ORDER_ITEMS.name: ["order_id", "order_item_id"],
}


class ImportBatch:
    """A set of input feeds, validated and staged for commit."""

    def __init__(self, shop: Shop, name: str, *selected_feeds: Feed):
        self.store: Store = shop.output
        self.screening = ValidatedBatch(shop.records(selected_feeds), selected_feeds)
        self.quarantine = f"quarantine/{name}"
        self.changes = {
            self.stored_as(feed): self._laid_out(feed) for feed in selected_feeds
        }

    @staticmethod
    def stored_as(feed: Feed) -> str:
        return f"{'table' if feed.is_csv else 'collection'}/{feed.table_name}"

    def rows(self, feed: Feed) -> DataFrame:
        """Return the rows staged for a feed."""
        return self.changes[self.stored_as(feed)].rows

    def commit(self, extra_changes: Mapping[str, Change | Alias] | None = None) -> None:
        self.store.commit(
            {
                **self.changes,
                **(extra_changes or {}),
                self.quarantine: Replace(self.screening.rejected()),
            }
        )

    def _laid_out(self, feed: Feed) -> Replace:
        valid_df = self.screening.accepted(feed)
        if feed is feeds.PRODUCTS:
            return Replace(valid_df, ["category_id"], ["product_id"])
        if feed is feeds.CARTS:
            with_month_df = valid_df.withColumn(
                "created_month", month_label("created_at")
            )
            return Replace(with_month_df, ["created_month"], ["created_at", "cart_id"])
        if feed is feeds.EVENT_DOCUMENTS:
            with_month_df = events.with_event_month(events.from_documents(valid_df))
            return Replace(
                with_month_df, ["event_month"], ["user_id", "event_time", "event_id"]
            )
        return Replace(valid_df, sort_by=_SORT_COLUMNS.get(feed.name, ()))


@leaving_no_scratch
def setup_and_import(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Ingest all feeds into twelve tables, two collections, the purchase graph and the session cache.

    Afterwards any batch job can use `output_dir` as its input. Returns the row count read back from each output.
    """
    batch = ImportBatch(
        Shop(spark, data_dir, output_dir),
        "delivery",
        *feeds.CSV_FEEDS,
        *feeds.DOCUMENT_FEEDS,
    )
    purchase_graph = graph.purchase_graph(
        *map(
            batch.rows,
            (
                feeds.USERS,
                feeds.PRODUCTS,
                feeds.CATEGORIES,
                feeds.ORDERS,
                feeds.ORDER_ITEMS,
            ),
        )
    )
    batch.changes |= {
        f"graph/{label}": Replace(df) for label, df in purchase_graph.items()
    }
    batch.commit(
        _build_shop_table_changes(batch)
        | build_session_cache_changes(
            batch.rows(feeds.SESSIONS), timestamp_literal(as_of)
        )
    )
    return quality.count_table_rows(
        {name: batch.store.read(name) for name in (*batch.changes, SESSION_CACHE)}
    ).selectExpr(
        "split_part(table_name, '/', 1) AS store",
        "split_part(table_name, '/', 2) AS output_name",
        "row_count",
    )


@leaving_no_scratch
def import_shop(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest all feeds into the shop tables, without building the purchase graph or the session cache.

    Addresses and payments whose user or order was not loaded are quarantined. Returns each shop table's row count.
    """
    shop = Shop(spark, data_dir, output_dir)
    batch = ImportBatch(shop, "delivery", *feeds.CSV_FEEDS, *feeds.DOCUMENT_FEEDS)
    batch.commit(_build_shop_table_changes(batch))
    return quality.count_table_rows(
        shop.tables([*relational.RELATIONAL_TABLES, "product_catalog", "user_events"])
    )


@leaving_no_scratch
def import_csv_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the twelve CSV feeds into typed tables and return each feed's record counts by validation status."""
    batch = ImportBatch(
        Shop(spark, data_dir, output_dir), "csv_tables", *feeds.CSV_FEEDS
    )
    batch.commit()
    loaded_counts_df = quality.count_table_rows(
        {
            feed.table_name: batch.store.read(batch.stored_as(feed))
            for feed in feeds.CSV_FEEDS
        }
    )
    rejected_counts_df = (
        batch.store.read(batch.quarantine)
        .groupBy(substring_index("feed", ".", 1).alias("table_name"))
        .agg(
            *(
                count_if(col("verdict") == status).alias(name)
                for name, status in _STATUS_COUNT_COLUMNS.items()
            )
        )
    )
    count_columns = [*_STATUS_COUNT_COLUMNS, "loaded"]
    summary_df = (
        loaded_counts_df.withColumnRenamed("row_count", "loaded")
        .join(rejected_counts_df, "table_name", "left")
        .fillna(0)
    )
    return summary_df.select(
        "table_name", sum(map(col, count_columns)).alias("records"), *count_columns
    )


@leaving_no_scratch
def import_products_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the products CSV into a table partitioned by category. String values are preserved verbatim."""
    return _import_feed(Shop(spark, data_dir, output_dir), feeds.PRODUCTS)


@leaving_no_scratch
def import_carts_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the carts CSV into a table partitioned by month, casting flags to boolean and empty fields to null."""
    return _import_feed(Shop(spark, data_dir, output_dir), feeds.CARTS).drop(
        "created_month"
    )


@leaving_no_scratch
def import_catalog_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate and store catalog documents, preserving the types and nesting of their semi-structured fields.

    Returns a summary per document: a string, a boolean and a nested attribute, plus attribute, variant and tag counts.
    """
    attributes = col("attributes")
    return _import_feed(
        Shop(spark, data_dir, output_dir), feeds.CATALOG_DOCUMENTS
    ).select(
        "product_id",
        "record_no",
        "category",
        size(attributes.cast("map<string, variant>")).alias("attribute_count"),
        get_json_field_strict(attributes, "material", "string").alias("material"),
        get_json_field_strict(attributes, "noise_cancellation", "boolean").alias(
            "noise_cancellation"
        ),
        get_json_field_strict(attributes, "dimensions.height", "string").alias(
            "height"
        ),
        array_size("variants").alias("variant_count"),
        array_size("tags").alias("tag_count"),
    )


@leaving_no_scratch
def import_event_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load clickstream documents as typed events, partitioned by month and sorted by user and event time."""
    return _import_feed(
        Shop(spark, data_dir, output_dir), feeds.EVENT_DOCUMENTS
    ).select(
        "event_id",
        "user_id",
        "event_type",
        "event_time",
        "event_month",
        "session_id",
        "device_type",
        "product_id",
        "payload.*",
    )


def _build_shop_table_changes(batch: ImportBatch) -> dict[str, Change | Alias]:
    """Build the changes that also publish a full import as shop tables. Tables with matching schemas share files."""
    source_dfs = {
        feed.table_name: batch.rows(feed).select(*feed.columns)
        for feed in feeds.CSV_FEEDS
    }
    table_changes = {
        name: Alias(f"table/{source}", to_ddl(TABLES[name]))
        for source, name in relational.DIRECT_TABLE_MAPPING.items()
    }
    table_changes["user_events"] = Alias(batch.stored_as(feeds.EVENT_DOCUMENTS))
    table_changes["product_catalog"] = Replace(
        relational.catalog_from_documents(batch.rows(feeds.CATALOG_DOCUMENTS))
    )
    return_items_df = relational.join_return_headers(
        source_dfs["return_items"], source_dfs["returns"]
    )
    table_changes["return_items"] = Replace(
        return_items_df, sort_by=["user_id", "return_item_id"]
    )
    extra_changes = {}
    if assortment.SEARCH_INDEX in batch.store:
        extra_changes[assortment.SEARCH_INDEX] = assortment.build_index_change(
            table_changes["product_catalog"].rows
        )
    for child_table, parent_table, join_key in (
        ("addresses", "users", "user_id"),
        ("payments", "orders", "order_id"),
    ):
        table_changes[child_table] = Replace(
            relational.number_child_rows(
                source_dfs[child_table], source_dfs[parent_table], join_key
            )
        )
        extra_changes[f"quarantine/unowned_{child_table}"] = Replace(
            source_dfs[child_table].join(
                source_dfs[parent_table], join_key, "left_anti"
            )
        )
    return {
        shop_table_name(name): change for name, change in table_changes.items()
    } | extra_changes


def _import_feed(shop: Shop, feed: Feed) -> DataFrame:
    batch = ImportBatch(shop, feed.table_name, feed)
    batch.commit()
    return batch.store.read(batch.stored_as(feed))
