"""Jobs that export shop data in the input feed formats. Each export is profiled by reading its files back.

Every run writes new folders and logs their paths. `cartlake tables OUTPUT_DIR` lists the current ones.
Each folder includes its own control totals, which an import uses to verify that a copy is complete.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from cartlake.model import feeds
from cartlake.model.feeds import Feed
from cartlake.model.fields import BOOLEAN, TEXT
from cartlake.model.tables import NESTED_TABLE_PARENTS
from cartlake.operators import events, relational
from cartlake.plans.shapes import union_all
from cartlake.sources.control import ReplaceWithControlTotals
from cartlake.sources.shop import Shop

log = logging.getLogger(__name__)


def export_csv_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the relational data as twelve CSV datasets, and count the rows, nulls and characters in each."""
    shop = Shop(spark, data_dir, output_dir)
    flattened_tables = relational.flatten(
        shop.tables([*relational.RELATIONAL_TABLES, *NESTED_TABLE_PARENTS])
    )
    formatted_dfs = {
        feed: _format_boolean_columns(flattened_tables[feed.table_name], feed)
        for feed in feeds.CSV_FEEDS
    }
    return union_all(
        _profile_table(df, feed)
        for feed, df in _export_feeds(shop, formatted_dfs, "csv").items()
    )


def export_json_documents(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog and deduplicated events as nested JSON Lines, and count the non-null values in each field."""
    shop = Shop(spark, data_dir, output_dir)
    document_dfs = {
        feeds.CATALOG_DOCUMENTS: relational.catalog_to_documents(shop.catalog),
        feeds.EVENT_DOCUMENTS: events.to_documents(shop.events),
    }
    return union_all(
        _profile_collection(df, feed)
        for feed, df in _export_feeds(shop, document_dfs, "json").items()
    )


def _export_feeds(
    shop: Shop, data: dict[Feed, DataFrame], file_format: str
) -> dict[Feed, DataFrame]:
    shop.output.commit(
        {
            f"export/{feed.name}": ReplaceWithControlTotals(df, file_format)
            for feed, df in data.items()
        }
    )
    for feed in data:
        log.info(
            "Exported %s to %s.",
            feed.name,
            *shop.output.tables[f"export/{feed.name}"].folders,
        )
    return {feed: shop.output.read(f"export/{feed.name}") for feed in data}


def _format_boolean_columns(df: DataFrame, feed: Feed) -> DataFrame:
    boolean_columns = [field.name for field in feed.fields if field.kind == BOOLEAN]
    return df.withColumns(
        {
            name: when(col(name), "True").when(~col(name), "False")
            for name in boolean_columns
        }
    )


def _profile_table(df: DataFrame, feed: Feed) -> DataFrame:
    null_count_expr = " + ".join(f"count_if({name} IS NULL)" for name in feed.columns)
    length_exprs = [
        f"coalesce(sum(length({field.name})), 0)"
        for field in feed.fields
        if field.kind == TEXT
    ]
    return df.selectExpr(
        f"'{feed.table_name}' AS table_name",
        "count(*) AS row_count",
        f"{null_count_expr} AS null_fields",
        f"{' + '.join(length_exprs) or '0L'} AS text_chars",
    )


def _profile_collection(df: DataFrame, feed: Feed) -> DataFrame:
    paths = [field.name for field in feed.fields if not field.members]
    paths += [
        f"{field.name}.{subfield.name}"
        for field in feed.fields
        for subfield in field.members
    ]
    non_null_counts = array(
        *(
            struct(lit(path).alias("field_path"), count(path).alias("filled"))
            for path in paths
        )
    )
    counts_df = df.select(count("*").alias("documents"), inline(non_null_counts))
    return counts_df.select(
        lit(feed.table_name).alias("collection"), "field_path", "documents", "filled"
    )
