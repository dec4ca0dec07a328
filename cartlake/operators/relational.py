"""Conversions between the shop's nested tables and the flat tables and documents used for file exchange."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, transform

from cartlake.functions.documents import get_json_field_strict, parse_json_object
from cartlake.model import feeds
from cartlake.model.tables import VARIANTS, get_column_names
from cartlake.plans.sequences import add_prefix_sum

# Flat table name -> shop table name, for tables whose columns match apart from any nested array column.
DIRECT_TABLE_MAPPING = {
    "users": "shop_users",
    "categories": "categories",
    "products": "products",
    "sessions": "user_sessions",
    "carts": "carts",
    "cart_items": "cart_items",
    "order_items": "order_items",
    "orders": "shop_orders",
}
RELATIONAL_TABLES = (*DIRECT_TABLE_MAPPING.values(), "return_items")


def flatten(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the twelve flat tables, each projected to its feed's columns, without validating or filtering rows."""
    returns = tables["return_items"].withColumnRenamed("return_status", "status")
    flat_tables = {
        **tables,
        "returns": returns.select(*feeds.RETURNS.columns).distinct(),
    }
    flat_tables |= {
        flat_name: tables[shop_name]
        for flat_name, shop_name in DIRECT_TABLE_MAPPING.items()
    }
    return {
        feed.table_name: flat_tables[feed.table_name].select(*feed.columns)
        for feed in feeds.CSV_FEEDS
    }


def number_child_rows(
    children: DataFrame, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Drop orphaned child rows (addresses or payments) and add `entry_no`, the row number by id within each parent."""
    matched = children.join(parents, parent_key, "left_semi").withColumn("one", lit(1))
    numbered = add_prefix_sum(
        matched, [parent_key], children.columns[:1], "one", "earlier"
    )
    return numbered.selectExpr(*children.columns, "int(earlier + 1) AS entry_no")


def join_return_headers(return_items: DataFrame, returns: DataFrame) -> DataFrame:
    """Left join flat return lines to their return headers. Header columns are null if the header is missing."""
    headers = returns.withColumnRenamed("status", "return_status")
    return return_items.join(headers, "return_id", "left").select(
        *get_column_names("return_items")
    )


def catalog_to_documents(catalog: DataFrame) -> DataFrame:
    """Parse the catalog's `attributes` into a nested object, or null if the string is not a JSON object."""
    return catalog.withColumn("attributes", parse_json_object(col("attributes")))


def catalog_from_documents(documents: DataFrame) -> DataFrame:
    """Convert semi-structured catalog documents to the catalog table schema."""

    def parse_variant(variant: Column) -> Column:
        fields = (
            get_json_field_strict(variant, field.name, field.kind).alias(field.name)
            for field in VARIANTS.members
        )
        return struct(*fields)

    return documents.select(
        "product_id",
        "category",
        to_json("attributes").alias("attributes"),
        transform("variants", parse_variant).alias("variants"),
        col("tags").cast("array<string>"),
    )
