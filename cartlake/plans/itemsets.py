"""Exact level-wise mining of frequent itemsets up to a maximum size.

MLlib's FP-growth cannot limit itemset size, so a few large overlapping baskets make its output exponential.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, collect_list, count, count_if

from cartlake.plans.lineage import materialize
from cartlake.plans.pairs import HUB_PAIR_THRESHOLD, find_hub_keys, tiled_join
from cartlake.plans.shapes import skew_join_aggregate, union_all


def find_frequent_itemsets(
    baskets: DataFrame,
    min_support: int,
    max_size: int,
    hub_pairs: int = HUB_PAIR_THRESHOLD,
) -> DataFrame:
    """Find itemsets of 2 to `max_size` items in at least `min_support` baskets. Returns items (ascending) and support.

    `baskets` holds distinct (basket, item) rows. Within a basket, two frequent itemsets that differ only in their
    last item are joined into a candidate one item larger, so infrequent items and itemsets are never extended.

    The largest baskets are treated as hubs. Each itemset tracks the hubs that contain it, and these are added to its
    support. A hub therefore only needs to generate candidates from itemsets that are frequent in hubs alone.
    """
    if min_support < 1 or max_size < 2:
        raise ValueError(
            "Item sets need a support of at least 1 and a size of at least 2."
        )
    occurrences = _filter_frequent_items(materialize(baskets), min_support, hub_pairs)
    should_extend = ~col("in_hub") | (F.size("hubs") >= min_support)
    support = (count_if(~col("in_hub")) + F.max(F.size("hubs"))).alias("support")
    levels = []
    for size in range(2, max_size + 1):
        item_cols = [f"item_{n}" for n in range(1, size + 1)]
        candidates = _extend_itemsets(
            materialize(occurrences.filter(should_extend)), item_cols
        )
        frequent = (
            candidates.groupBy(*item_cols)
            .agg(support)
            .filter(col("support") >= min_support)
        )
        if size < max_size:
            frequent = materialize(frequent)
            occurrences = candidates.join(frequent, item_cols, "left_semi")
        levels.append(frequent.select(array(*item_cols).alias("items"), "support"))
    return union_all(levels)


def _filter_frequent_items(
    baskets: DataFrame, min_support: int, hub_pairs: int
) -> DataFrame:
    """Return (basket, in_hub, item_1, hubs) for every occurrence of a frequent item."""
    pair_counts = baskets.groupBy("basket").agg((count("*") ** 2).alias("pairs"))
    with_hub_ids = baskets.join(
        broadcast(materialize(find_hub_keys(pair_counts, "basket", hub_pairs))),
        "basket",
        "left",
    )
    frequent = (
        with_hub_ids.groupBy("item")
        .agg(count("*").alias("support"), collect_list("hub").alias("hubs"))
        .filter(col("support") >= min_support)
    )
    occurrences = skew_join_aggregate(with_hub_ids, frequent, ["item"])
    return occurrences.selectExpr(
        "basket", "hub IS NOT NULL AS in_hub", "item AS item_1", "hubs"
    )


def _extend_itemsets(occurrences: DataFrame, item_cols: list[str]) -> DataFrame:
    *prefix_cols, last_col, new_col = item_cols
    siblings = occurrences.selectExpr(
        "basket", *prefix_cols, f"{last_col} AS {new_col}", "hubs AS sibling_hubs"
    )
    joined = tiled_join(occurrences, siblings, ["basket", *prefix_cols]).filter(
        col(last_col) < col(new_col)
    )
    shared_hubs = (
        "IF(size(hubs) = 0, hubs, array_intersect(hubs, sibling_hubs)) AS hubs"
    )
    return joined.selectExpr("basket", "in_hub", *item_cols, shared_hubs)
