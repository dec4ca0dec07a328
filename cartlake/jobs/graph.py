"""Jobs that build the graph, stored as one table per node label and edge type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartlake.model.feeds import ORDER_REQUESTS
from cartlake.operators import checkout, graph
from cartlake.operators.records import ValidatedBatch
from cartlake.plans.lineage import leaving_no_scratch
from cartlake.sources.shop import Shop, restore_stored_ids
from cartlake.sources.store import Append, Replace, Store

PURCHASED_EDGES_TABLE = "graph/PURCHASED"
BOUGHT_TOGETHER_EDGES_TABLE = "graph/FREQUENTLY_BOUGHT_WITH"


def build_purchase_graph(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return user, product and category nodes, along with their membership and purchase edges.

    Nothing is written if there are duplicate node keys.
    """
    shop = Shop(spark, data_dir, output_dir)
    purchase_graph = _build_purchase_graph(shop, shop.users, shop.products)
    graph.require_unique_nodes(purchase_graph)
    return graph.flatten_graph(_save_graph(shop.output, "graph", purchase_graph))


def graph_subgraph(
    spark: SparkSession,
    data_dir: str,
    *,
    user_condition: str = "created_at >= TIMESTAMP '2025-01-01 00:00:00Z'",
    product_condition: str = "stock_quantity > 0",
) -> DataFrame:
    """Return the purchase subgraph for the users and products that match the given SQL predicates."""
    shop = Shop(spark, data_dir)
    subgraph = _build_purchase_graph(
        shop, shop.users.filter(user_condition), shop.products.filter(product_condition)
    )
    return graph.flatten_graph(subgraph).drop("node_name", "price")


def graph_event_edges(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return timestamped user-to-product edges for view, add-to-cart and search events."""
    shop = Shop(spark, data_dir, output_dir)
    edges_df = graph.union_edges(
        _save_graph(
            shop.output,
            "graph",
            graph.build_event_edges(shop.events, shop.users, shop.products),
        )
    )
    result_df = edges_df.select(
        "event_id", "edge_type", "user_id", "product_id", "event_time", "device", "term"
    )
    return restore_stored_ids(result_df)


def graph_order_edges(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write order nodes, their user and product edges, and a purchase edge per order line; return the edges."""
    shop = Shop(spark, data_dir, output_dir)
    order_graph = graph.order_graph(
        shop.users, shop.products, shop.orders, shop.order_items
    )
    return graph.union_edges(_save_graph(shop.output, "order_graph", order_graph))


@leaving_no_scratch
def graph_merge_purchases(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Insert purchase edges from new order requests, skipping user-product pairs that already have an edge.

    If the edge table does not exist, it is first built from the stored orders. After that, only new edges are appended.
    """
    shop = Shop(spark, data_dir, output_dir)
    store = shop.output
    if PURCHASED_EDGES_TABLE not in store:
        store.commit(
            {
                PURCHASED_EDGES_TABLE: Replace(
                    _build_purchase_graph(shop, shop.users, shop.products)["PURCHASED"]
                )
            }
        )
    requests_df = ValidatedBatch(
        shop.records([ORDER_REQUESTS]), [ORDER_REQUESTS]
    ).accepted(ORDER_REQUESTS)
    incoming_edges_df = graph.aggregate_purchase_edges(
        checkout.explode_request_lines(requests_df), shop.users, shop.products
    )
    new_edges_df = graph.find_new_rows(
        store.read(PURCHASED_EDGES_TABLE), incoming_edges_df, ["user_id", "product_id"]
    )
    return store.save(
        PURCHASED_EDGES_TABLE, Append(new_edges_df.withColumn("origin", lit("added")))
    )


@leaving_no_scratch
def co_purchase_edges(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the frequently-bought-with edges, counting the orders that contain each ordered pair of products.

    The stored table also has an `added_count` column, which tracks the contribution of streamed orders. Overwriting
    the edges resets it, so commit the streamed orders to the order tables first.
    """
    shop = Shop(spark, data_dir, output_dir)
    edges_df = graph.co_purchase_edges(graph.build_baskets(shop.order_items))
    return shop.output.save(
        BOUGHT_TOGETHER_EDGES_TABLE,
        Replace(edges_df.selectExpr("*", "0L AS added_count")),
    ).drop("added_count")


def _build_purchase_graph(
    shop: Shop, users: DataFrame, products: DataFrame
) -> graph.Graph:
    return graph.purchase_graph(
        users, products, shop.categories, shop.orders, shop.order_items
    )


def _save_graph(store: Store, name: str, parts: graph.Graph) -> graph.Graph:
    store.commit({f"{name}/{label}": Replace(df) for label, df in parts.items()})
    return {label: store.read(f"{name}/{label}") for label in parts}
