"""Clickstream analysis of transitions between product pages, across sessions and with no time limit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, count, count_distinct, size

from cartlake.functions.values import all_not_null
from cartlake.operators.events import deduplicate_events, filter_page_views
from cartlake.plans.sequences import add_lead_columns, add_row_number
from cartlake.plans.subsequences import find_frequent_subsequences
from cartlake.plans.traversal import find_nearest_origins, page_rank

_ORDINALS = dict(enumerate(("first", "second", "third", "fourth", "fifth", "sixth"), 1))


def count_view_paths(
    events: DataFrame, hops: int, start_product_id: int | None = None
) -> DataFrame:
    """Count occurrences and distinct users for each path of `hops + 1` consecutive views."""
    if hops < 1:
        raise ValueError(f"A path has at least one hop, not {hops}.")
    path_columns = [
        f"{_ORDINALS.get(step, f'stop_{step}')}_product_id"
        for step in range(1, hops + 2)
    ]
    paths = (
        _get_views_with_next_products(events, path_columns[1:])
        .withColumnRenamed("product_id", path_columns[0])
        .filter(all_not_null(path_columns[-1]))
    )
    if start_product_id is not None:
        paths = paths.filter(col(path_columns[0]) == start_product_id)
    return paths.groupBy(*path_columns).agg(
        count("*").alias("path_count"), count_distinct("user_id").alias("user_count")
    )


def find_frequent_sequences(
    events: DataFrame, min_users: int, max_length: int
) -> DataFrame:
    """Find sequences of 2 to `max_length` products viewed in order by at least `min_users` users, allowing gaps."""
    numbered_views = add_row_number(
        _get_distinct_views(events), ["event_time", "event_id"], "position"
    )
    sequence_items = numbered_views.selectExpr(
        "user_id AS owner", "position", "product_id AS item"
    )
    return find_frequent_subsequences(sequence_items, min_users, max_length).select(
        array_join(col("items").cast("array<string>"), ",").alias("view_sequence"),
        size("items").alias("sequence_length"),
        col("support").alias("user_count"),
    )


def compute_pagerank(events: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank (product_id, score) for all viewed products over the transition graph, excluding self-loops."""
    views = _get_views_with_next_products(events, ["target"]).withColumnRenamed(
        "product_id", "source"
    )
    edges = (
        views.filter("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    nodes = views.selectExpr("source AS node").distinct()
    return page_rank(nodes, edges, iterations, damping).toDF("product_id", "score")


def compute_hop_distances(
    events: DataFrame, sources: DataFrame, min_users: int
) -> DataFrame:
    """Compute each product's hop count from the nearest source, using transitions made by at least `min_users` users."""
    frequent_edges = (
        _get_views_with_next_products(events, ["target"])
        .filter("product_id != target")
        .groupBy(col("product_id").alias("source"), "target")
        .agg(count_distinct("user_id").alias("users"))
        .filter(col("users") >= min_users)
    )
    distances = find_nearest_origins(
        frequent_edges, sources.selectExpr("product_id AS node")
    )
    return distances.toDF("product_id", "hops", "nearest_source_id")


def _get_distinct_views(events: DataFrame) -> DataFrame:
    columns = ("user_id", "product_id", "event_time")
    return deduplicate_events(filter_page_views(events, *columns), *columns)


def _get_views_with_next_products(
    events: DataFrame, lead_columns: list[str]
) -> DataFrame:
    return add_lead_columns(
        _get_distinct_views(events),
        ["user_id"],
        ["event_time", "event_id"],
        "product_id",
        lead_columns,
    )
