"""Exact level-wise mining of frequent subsequences with gaps, by prefix projection (PrefixSpan, Pei et al. 2001).

Unlike MLlib's PrefixSpan, this never collects an owner's events into one row. The projected database has one row per
owner and frequent sequence they support: the `prefix`, the final `item`, the `first` position at which the owner
completes the sequence and the owner's `last` position of that item. Two such rows with the same prefix form a
sequence one item longer if the `first` of one precedes the `last` of the other.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, asc_nulls_last, broadcast, col, desc

from cartlake.plans.lineage import materialize, materialize_counting
from cartlake.plans.pairs import HUB_PAIR_THRESHOLD, find_hub_keys, tiled_join
from cartlake.plans.sequences import add_prefix_min
from cartlake.plans.shapes import broadcast_if_small, union_all

_PROJECTION_KEYS = ["owner", "prefix"]
_EXTENSION_KEYS = ["prefix", "item", "next_item"]


def find_frequent_subsequences(
    events: DataFrame,
    min_support: int,
    max_length: int,
    pair_threshold: int = HUB_PAIR_THRESHOLD,
) -> DataFrame:
    """Return (items, support) for the sequences of 2 to `max_length` items supported by at least `min_support` owners.

    `events` holds (owner, position, item) rows with unique positions per owner, and should be cheap to read.
    """
    if min_support < 1 or max_length < 2:
        raise ValueError(
            "Sequences need a support of at least 1 and a length of at least 2."
        )
    item_spans = events.groupBy("owner", "item").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    item_spans = materialize(item_spans.withColumn("prefix", array_repeat("item", 0)))
    frequent_items = (
        item_spans.groupBy("item").count().filter(col("count") >= min_support)
    )
    projected = item_spans.join(
        broadcast_if_small(*materialize_counting(frequent_items)), "item", "left_semi"
    )
    levels = []
    for length in range(2, max_length + 1):
        extensions = _find_candidate_extensions(
            materialize(projected), min_support, pair_threshold
        )
        support_counts = (
            extensions.groupBy(*_EXTENSION_KEYS)
            .count()
            .filter(col("count") >= min_support)
        )
        frequent, count = materialize_counting(support_counts)
        levels.append(
            frequent.selectExpr(
                "concat(prefix, array(item, next_item)) AS items", "count AS support"
            )
        )
        if length == max_length or not count:
            break
        projected = _project_sequences(
            extensions.join(
                broadcast_if_small(frequent, count), _EXTENSION_KEYS, "left_semi"
            ),
            events,
        )
    return union_all(levels)


def _find_candidate_extensions(
    projected: DataFrame, min_support: int, pair_threshold: int
) -> DataFrame:
    """Return one row per owner and potentially frequent one-item extension that the owner supports.

    The owners with the most pairs are treated as hubs, and there are too few of them to reach `min_support` alone.
    Their rows therefore skip the self-join and are only looked up for candidates with enough support from other owners.
    """
    pair_counts = (
        projected.groupBy(*_PROJECTION_KEYS)
        .count()
        .groupBy("owner")
        .agg(F.sum(F.pow("count", 2)).alias("pairs"))
    )
    hubs, hub_count = materialize_counting(
        find_hub_keys(pair_counts, "owner", pair_threshold).filter(
            col("hub") < min_support
        )
    )

    def build_join_sides(how: str) -> tuple[DataFrame, DataFrame]:
        df = projected.join(broadcast(hubs), "owner", how)
        return df.select(*_PROJECTION_KEYS, "item", "first"), df.selectExpr(
            *_PROJECTION_KEYS, "item AS next_item", "last"
        )

    non_hub_extensions = tiled_join(
        *build_join_sides("left_anti"), _PROJECTION_KEYS
    ).filter("first < last")
    if not hub_count:
        return non_hub_extensions
    candidates = (
        non_hub_extensions.groupBy(*_EXTENSION_KEYS)
        .count()
        .filter(col("count") >= min_support - hub_count)
        .drop("count")
    )
    hub_items, hub_next_items = build_join_sides("left_semi")
    hub_extensions = (
        materialize(candidates)
        .join(hub_items, ["prefix", "item"])
        .join(hub_next_items, [*_PROJECTION_KEYS, "next_item"])
    )
    return non_hub_extensions.unionByName(hub_extensions.filter("first < last"))


def _project_sequences(extensions: DataFrame, events: DataFrame) -> DataFrame:
    """Build the next projected database by as-of joining each extension to the owner's next event with its item."""
    extended = extensions.selectExpr(
        "owner",
        "array_append(prefix, item) AS prefix",
        "next_item AS item",
        "first AS position",
        "last",
    )
    timeline = union_all(
        [materialize(extended), events.withColumn("step", col("position"))]
    )
    reverse_order = [desc("position"), asc_nulls_last("prefix")]
    with_next_position = add_prefix_min(
        timeline, ["owner", "item"], reverse_order, "step", "first"
    )
    return with_next_position.filter("step IS NULL").select(
        *_PROJECTION_KEYS, "item", "first", "last"
    )
