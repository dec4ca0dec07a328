"""Data quality checks for input feeds and stored tables. Each check returns no rows when the data is valid."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.model import feeds
from cartlake.model.tables import NESTED_TABLE_PARENTS
from cartlake.operators import quality, records
from cartlake.operators.relational import RELATIONAL_TABLES
from cartlake.sources.shop import Shop


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, usernames, emails and category names among the valid input records."""
    keyed_feeds = [*feeds.CSV_FEEDS, feeds.CATALOG_DOCUMENTS]
    return records.find_repeated_keys(
        records.validate_records(
            Shop(spark, data_dir).records(keyed_feeds), keyed_feeds
        )
    )


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the CSV feeds that violates a 'required', 'type', 'length' or 'allowed' rule."""
    return quality.find_field_violations(
        Shop(spark, data_dir).records(feeds.CSV_FEEDS), feeds.CSV_FEEDS
    )


def check_catalog_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every input catalog document that is malformed, is missing a field or has a field of the wrong type."""
    feed = feeds.CATALOG_DOCUMENTS
    return quality.find_document_violations(Shop(spark, data_dir).records([feed]), feed)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the stored tables, since imports do not enforce referential integrity."""
    return quality.find_orphaned_keys(
        Shop(spark, data_dir).tables([*RELATIONAL_TABLES, *NESTED_TABLE_PARENTS])
    )


def check_stored_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values in the stored tables that are missing, too long or not allowed."""
    return quality.find_value_violations(
        Shop(spark, data_dir).tables([*RELATIONAL_TABLES, *NESTED_TABLE_PARENTS])
    )


def check_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys, usernames, emails and category names in the stored tables."""
    return quality.find_duplicate_keys(
        Shop(spark, data_dir).tables([*RELATIONAL_TABLES, "product_catalog"])
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each shop table, for reconciliation against the source after a load."""
    return quality.count_table_rows(
        Shop(spark, data_dir).tables(
            [*RELATIONAL_TABLES, "product_catalog", "user_events"]
        )
    )
