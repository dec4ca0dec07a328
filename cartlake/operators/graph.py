"""The shop as a property graph: one DataFrame per node label and edge type. Every edge references existing nodes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cartlake.functions.values import all_not_null
from cartlake.model.fields import MONEY
from cartlake.operators.catalog import with_category_name
from cartlake.operators.events import (
    count_views,
    filter_by_event_types,
    deduplicate_events,
    filter_page_views,
)
from cartlake.plans.lineage import materialize
from cartlake.plans.pairs import tiled_join
from cartlake.plans.shapes import union_all

Graph = dict[str, DataFrame]

NODE_KEYS = {
    "User": "user_id",
    "Product": "product_id",
    "Category": "category",
    "Order": "order_id",
}
EDGE_ENDPOINTS = {
    "BELONGS_TO": ("Product", "Category"),
    "PURCHASED": ("User", "Product"),
}


class DuplicateNode(ValueError):
    """Raised when two nodes with the same label share a key."""


def filter_valid_edges(
    edges: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the edges whose user and product both exist."""
    valid_edges = edges.join(users, "user_id", "left_semi").join(
        products, "product_id", "left_semi"
    )
    return valid_edges.select(*edges.columns)


def aggregate_purchase_edges(
    lines: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate order lines into one edge per existing user and product: user_id, product_id, line_count."""
    return filter_valid_edges(
        lines.groupBy("user_id", "product_id").agg(count("*").alias("line_count")),
        users,
        products,
    )


def get_user_order_lines(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return the user_id and product_id of each order line, regardless of order status."""
    return order_items.join(orders, "order_id").select("user_id", "product_id")


def build_purchase_edges(
    users: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Build user-to-product purchase edges from orders of any status."""
    return aggregate_purchase_edges(
        get_user_order_lines(orders, order_items), users, products
    )


def build_view_edges(
    users: DataFrame, products: DataFrame, events: DataFrame
) -> DataFrame:
    """Build user-to-product view edges: user_id, product_id, view_count."""
    keys = ("user_id", "product_id")
    return filter_valid_edges(
        count_views(deduplicate_events(filter_page_views(events, *keys), *keys), *keys),
        users,
        products,
    )


def purchase_graph(
    users: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
) -> Graph:
    """Build a graph of User, Product and Category nodes with BELONGS_TO and PURCHASED edges.

    `origin` distinguishes purchases from stored orders from those merged in later.
    """
    return {
        "User": users.selectExpr("user_id", "first_name AS name"),
        "Product": products.selectExpr(
            "product_id", "product_name AS name", "base_price AS price"
        ),
        "Category": categories.selectExpr(
            "category_name AS category", "category_name AS name"
        ).distinct(),
        "BELONGS_TO": with_category_name(products, categories).selectExpr(
            "product_id", "category_name AS category"
        ),
        "PURCHASED": build_purchase_edges(
            users, products, orders, order_items
        ).withColumn("origin", lit("stored")),
    }


def build_event_edges(
    events: DataFrame, users: DataFrame, products: DataFrame
) -> Graph:
    """Build VIEWED, ADDED_TO_CART and SEARCHED edges from users to products, one per distinct event."""

    def build_edges(event_type: str, *properties: Column) -> DataFrame:
        filtered = filter_by_event_types(events, [event_type], "user_id", "product_id")
        return filter_valid_edges(
            deduplicate_events(
                filtered, "user_id", "product_id", "event_time", *properties
            ),
            users,
            products,
        )

    return {
        "VIEWED": build_edges("page_view", col("device_type").alias("device")),
        "ADDED_TO_CART": build_edges("add_to_cart"),
        "SEARCHED": build_edges("search", col("payload.search_term").alias("term")),
    }


def order_graph(
    users: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame
) -> Graph:
    """Build Order nodes, with one PLACED edge per order, and one CONTAINS and one PURCHASED edge per line."""
    valid_orders = orders.join(users, "user_id", "left_semi")
    valid_lines = order_items.join(products, "product_id", "left_semi")

    def build_edges(
        df: DataFrame,
        edge_id_col: str,
        source_col: str,
        target_col: str,
        *properties: str,
    ) -> DataFrame:
        id_exprs = (
            f"{edge_id_col} AS edge_id",
            f"{source_col} AS source_id",
            f"{target_col} AS target_id",
        )
        return df.selectExpr(*id_exprs, "order_id", "order_date", *properties)

    return {
        "Order": orders.select("order_id", "order_date", "status", "total_amount"),
        "PLACED": build_edges(valid_orders, "order_id", "user_id", "order_id"),
        "CONTAINS": build_edges(
            valid_lines.join(orders, "order_id"),
            "order_item_id",
            "order_id",
            "product_id",
            "quantity",
        ),
        "PURCHASED": build_edges(
            valid_lines.join(valid_orders, "order_id"),
            "order_item_id",
            "user_id",
            "product_id",
            "quantity",
        ),
    }


def find_new_rows(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming nodes or edges that a merge must insert. `incoming` must already be deduplicated."""
    return incoming.join(existing, list(keys), "left_anti")


def require_unique_nodes(graph: Graph) -> None:
    """Raise `DuplicateNode` if any node label has a duplicate key."""
    nodes = flatten_graph(
        {label: df for label, df in graph.items() if label in NODE_KEYS}
    )
    if (
        duplicate := nodes.groupBy("label", "source_key")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise DuplicateNode(
            f"There are {duplicate['count']} {duplicate.label} nodes with the key {duplicate.source_key}."
        )


def flatten_graph(graph: Graph) -> DataFrame:
    """Flatten a purchase graph into one table with string keys. Nodes have an empty `target_key`."""

    def to_flat_schema(label: str, df: DataFrame) -> DataFrame:
        source_label, target_label = EDGE_ENDPOINTS.get(label, (label, None))
        return df.select(
            lit(label),
            col(NODE_KEYS[source_label]).cast("string"),
            col(NODE_KEYS[target_label]).cast("string") if target_label else lit(""),
            *(
                col(name) if name in df.columns else lit(None).cast(sql_type)
                for name, sql_type in (
                    ("name", "string"),
                    ("price", MONEY),
                    ("line_count", "bigint"),
                )
            ),
        ).toDF("label", "source_key", "target_key", "node_name", "price", "line_count")

    return union_all(to_flat_schema(label, df) for label, df in graph.items())


def union_edges(graph: Graph) -> DataFrame:
    """Union the edges of all types into one table, with `edge_type` as the first column."""
    edges = {label: df for label, df in graph.items() if label not in NODE_KEYS}
    return union_all(
        df.select(lit(label).alias("edge_type"), "*") for label, df in edges.items()
    )


def build_baskets(order_items: DataFrame) -> DataFrame:
    """Return the distinct products of each order as (basket, item) rows."""
    return (
        order_items.filter(all_not_null("product_id"))
        .selectExpr("order_id AS basket", "product_id AS item")
        .distinct()
    )


def co_purchase_edges(baskets: DataFrame, weight: Column | None = None) -> DataFrame:
    """Build co-purchase edges in both directions, counting the baskets with both products or summing their `weight`.

    Every pair within a basket contributes to the result, so none can be pruned. Each pair is counted in one
    direction and then mirrored, and the pairs of a large basket are distributed across tasks.
    """
    baskets = materialize(baskets)
    other_items = baskets.selectExpr("basket", "item AS other")
    pairs = tiled_join(baskets, other_items, ["basket"]).filter("item < other")
    pair_counts = pairs.groupBy("item", "other").agg(
        (count("*") if weight is None else F.sum(weight)).alias("baskets")
    )
    both_directions = (
        "inline(array(struct(item, other), struct(other AS item, item AS other)))"
    )
    return pair_counts.selectExpr(both_directions, "baskets").toDF(
        "product_id", "other_product_id", "co_purchase_count"
    )


def sum_edge_counts(edges: DataFrame) -> DataFrame:
    """Sum the co-purchase edge counts per product pair, keeping pairs with a positive `co_purchase_count`."""
    sums = (F.sum(name).alias(name) for name in ("co_purchase_count", "added_count"))
    return (
        edges.groupBy("product_id", "other_product_id")
        .agg(*sums)
        .filter("co_purchase_count > 0")
    )
