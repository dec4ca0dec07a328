"""Apply interleaved product changes and sales in `record_no` order.

A change overwrites its product, including stock, unless a change with a higher `change_id` arrived earlier. A product's
state at any point is therefore its latest change (the highest `change_id` so far), minus the units sold since.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, lit, struct

from cartlake.model.tables import PRODUCT_VALUE_COLUMNS
from cartlake.operators import checkout, inventory
from cartlake.operators.maintenance import upsert_rows
from cartlake.plans.sequences import add_prefix_min
from cartlake.plans.shapes import skew_join_aggregate, union_all


def price_lines_as_of(
    requests: DataFrame, changes: DataFrame, base_products: DataFrame
) -> DataFrame:
    """Return the request lines with a snapshot of each product's name and price as of the request's `record_no`.

    `base_products` holds the products before any change. Lines whose product did not exist yet are dropped.
    """

    def build_version_struct(sort_key: Column) -> Column:
        return struct(sort_key.alias("age"), "product_name", "base_price")

    versions = changes.select(
        "product_id",
        "record_no",
        build_version_struct(bitwise_not("change_id")).alias("offer"),
    )
    timeline = union_all(
        [checkout.explode_request_lines(requests, "record_no"), versions]
    )
    lines = add_prefix_min(
        timeline, ["product_id"], ["record_no", "line_no"], "offer", "newest"
    ).filter("offer IS NULL")
    base_versions = base_products.select(
        "product_id", build_version_struct(lit(0).cast("bigint")).alias("original")
    )
    priced = skew_join_aggregate(
        lines, base_versions, ["product_id"], "left"
    ).selectExpr("*", "coalesce(newest, original) terms")
    return checkout.snapshot_order_lines(
        priced.filter("terms IS NOT NULL").select("*", "terms.*")
    )


def find_requests_after_changes(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the requests that follow a change to any of their products, in `record_no` order."""
    first_changes = changes.groupBy("product_id").agg(
        F.min("record_no").alias("first_no")
    )
    candidates = requests.filter(
        col("record_no") > lit(changes.agg(F.min("record_no")).first()[0])
    )
    lines = skew_join_aggregate(
        checkout.explode_request_lines(candidates, "record_no"),
        first_changes,
        ["product_id"],
    )
    return candidates.join(
        lines.filter("record_no > first_no"), "request_id", "left_semi"
    )


def find_changed_product_ids(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each `product_id` whose latest change differs between `before` and `after`, or exists in only one of them."""
    combined = union_all(
        changes.select("product_id", "record_no") for changes in (before, after)
    )
    return (
        combined.groupBy(*combined.columns)
        .count()
        .filter("count = 1")
        .select("product_id")
        .distinct()
    )


def apply_product_changes(base_products: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` (at most one per product) into the products, without applying any sales."""
    return upsert_rows(
        base_products, changes, "product_id", PRODUCT_VALUE_COLUMNS
    ).drop("outcome")


def apply_sales_to_stock(
    products: DataFrame, latest_changes: DataFrame, sales: DataFrame, now: Column
) -> DataFrame:
    """Decrement stock by `sales`, skipping those superseded by the product's latest change, which overwrites stock."""
    joined = skew_join_aggregate(
        sales,
        latest_changes.selectExpr("product_id", "record_no AS changed_no"),
        ["product_id"],
        "left",
    )
    return inventory.decrement_stock(
        products, joined.filter("changed_no IS NULL OR record_no > changed_no"), now
    )
