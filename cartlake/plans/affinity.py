"""Exact top-k over weighted two-hop paths, without generating every pair for highly active users.

Inputs are `sources(via, source, source_weight)` and `targets(via, target, target_weight)`, with one row per
pair and positive weights. The strength between a source and a different target is the dot product of their
weights over the `via` values they share.

Hubs are the most skewed `via` values. Their pairs are found with the threshold algorithm (Fagin et al. 2001): targets are
scanned in rounds, highest weights first, and a source is pruned once no remaining target can displace its k-th best.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    size,
    sqrt,
    struct,
    transform_values,
    try_element_at,
    when,
)

from cartlake.functions.values import typed_literal
from cartlake.plans import shapes
from cartlake.plans.lineage import materialize, materialize_counting
from cartlake.plans.pairs import (
    HUB_PAIR_THRESHOLD,
    find_hub_keys,
    count_rows_per_side,
    tiled_join,
)
from cartlake.plans.ranking import top_k_per_group
from cartlake.plans.sequences import add_row_number
from cartlake.plans.shapes import union_all
from cartlake.session import get_shuffle_partitions

# Scan depth per top-k slot in the first round, and the factor by which the depth grows in each later round.
_INITIAL_DEPTH = 4
_DEPTH_GROWTH_FACTOR = 4
# Upper bounds are doubles, so they are inflated by a margin well above any floating-point rounding error.
_ROUNDING_MARGIN = 1 + 1e-12


def find_top_k_targets(
    sources: DataFrame, targets: DataFrame, k: int, hub_pairs: int = HUB_PAIR_THRESHOLD
) -> DataFrame:
    """Return each source's top k targets as (source, target, strength, place), by strength descending, then target."""
    pair_counts = count_rows_per_side(sources, targets, ["via"]).selectExpr(
        "via", "double(left_rows) * right_rows AS pairs"
    )
    hubs, hub_count = materialize_counting(find_hub_keys(pair_counts, "via", hub_pairs))
    if not hub_count:
        return _top_k_per_source(_add_up(tiled_join(sources, targets, ["via"])), k)
    hubs, sides = broadcast(hubs), {"source": sources, "target": targets}
    hub_weights = {
        end: materialize(_collect_hub_weights(df.join(hubs, "via"), end))
        for end, df in sides.items()
    }
    non_hub_pairs = _add_up(
        tiled_join(
            *(df.join(hubs, "via", "left_anti") for df in sides.values()), ["via"]
        )
    )
    initial_top_k = materialize(
        _top_k_per_source(_add_hub_strength(non_hub_pairs, hub_weights), k)
    )
    candidates = hub_weights["target"].join(
        _select_hub_candidates(targets.join(hubs, "via"), k), "target", "left_semi"
    )
    return _merge_top_k(
        _search_hub_targets(
            initial_top_k, hub_weights["source"], candidates, k, hub_count
        ),
        k,
    )


def _search_hub_targets(
    top_pairs: DataFrame, sources: DataFrame, targets: DataFrame, k: int, hub_count: int
) -> list[DataFrame]:
    """Run the threshold algorithm, returning the initial `top_pairs` and each round's top k for the sources still active.

    Targets are scanned in two sort orders at once: by L2 norm (`length`) to tighten the bound, and by id to break ties at it.
    """
    targets, target_count = materialize_counting(targets)
    initial_depth = _INITIAL_DEPTH * (k + 1)
    broadcast_limit = max(shapes.BROADCAST_ROWS // hub_count, 2)
    if target_count <= min(initial_depth, broadcast_limit):
        return [top_pairs, _top_k_via_hubs(sources, targets, "target", k)]
    ranked_by_norm = add_row_number(targets, [desc("length"), "target"], "by_length")
    ranked = materialize(
        add_row_number(ranked_by_norm, ["target"], "by_id").withColumn(
            "rank", least("by_length", "by_id")
        )
    )
    results, depth = [top_pairs], 0
    while (
        can_improve := _build_threshold_predicate(
            ranked.filter(col("rank") > depth), hub_count
        )
    ) is not None:
        kth_best = top_pairs.filter(col("place") == k).selectExpr(
            "source", "strength AS to_beat", "target AS holder"
        )
        active_sources = (
            sources.join(kth_best, "source", "left")
            .filter(can_improve)
            .select(*sources.columns)
        )
        sources, source_count = materialize_counting(active_sources)
        if not source_count:
            break
        # One side of each round's join must be small enough to broadcast. Two targets can share a rank.
        broadcast_side = "source" if source_count <= broadcast_limit else "target"
        next_depth = max(depth * _DEPTH_GROWTH_FACTOR, initial_depth)
        next_depth = (
            next_depth
            if broadcast_side == "source"
            else min(next_depth, depth + broadcast_limit // 2)
        )
        new_pairs = _top_k_via_hubs(
            sources,
            ranked.filter(col("rank").between(depth + 1, next_depth)),
            broadcast_side,
            k,
        )
        top_pairs = materialize(
            _merge_top_k([top_pairs.join(sources, "source", "left_semi"), new_pairs], k)
        )
        depth = next_depth
        results.append(top_pairs)
    return results


def _build_threshold_predicate(
    remaining_targets: DataFrame, hub_count: int
) -> Column | None:
    """Build a predicate for whether a remaining target could displace a source's k-th best, or None if no targets remain.

    The k-th best target is `holder`, with strength `to_beat`. The upper bound on strength is the tightest of three,
    derived from the maximum weight per hub and from the maximum L2 and L1 norms of a target's weights (Hoelder's
    inequality). Collects one row per hub to the driver.
    """
    entries = remaining_targets.select(
        "*", explode("target_hubs").alias("hub", "weight")
    )
    hub_stats = (
        entries.groupBy("hub")
        .agg(*map(F.max, ("weight", "length", "total")), F.min("target"))
        .collect()
    )
    if not hub_stats:
        return None
    hubs, weights, l2_norms, l1_norms, min_targets = zip(*hub_stats)
    max_weight_by_hub = dict(zip(hubs, weights))
    max_weights = typed_literal(
        [max_weight_by_hub.get(hub, 0) for hub in range(hub_count + 1)], "array<double>"
    )
    weight_bound = _sum_map_values(
        transform_values("source_hubs", lambda hub, weight: weight * max_weights[hub]),
        "double",
    )
    upper_bound = floor(
        _ROUNDING_MARGIN
        * least(
            weight_bound, col("length") * max(l2_norms), col("greatest") * max(l1_norms)
        )
    )
    can_win_tie = (upper_bound == col("to_beat")) & (col("holder") > min(min_targets))
    return (upper_bound > coalesce("to_beat", lit(0))) | can_win_tie


def _top_k_via_hubs(
    sources: DataFrame, targets: DataFrame, broadcast_side: str, k: int
) -> DataFrame:
    """Return each source's top k of the given targets, counting only the hub contribution to strength.

    `broadcast_side` names the smaller side. Broadcasting it lets each pair be summed in the task that
    generates it, without a shuffle.
    """

    def explode_hub_weights(df: DataFrame, end: str) -> DataFrame:
        df = (
            df
            if end == broadcast_side
            else df.repartition(get_shuffle_partitions(df.sparkSession), end)
        )
        entries = df.select(end, explode(f"{end}_hubs").alias("hub", f"{end}_weight"))
        return broadcast(entries) if end == broadcast_side else entries

    return _top_k_per_source(
        _add_up(
            explode_hub_weights(sources, "source").join(
                explode_hub_weights(targets, "target"), "hub"
            )
        ),
        k,
    )


def _add_up(paths: DataFrame) -> DataFrame:
    strength = F.sum(col("source_weight").cast("bigint") * col("target_weight"))
    return (
        paths.filter("source != target")
        .groupBy("source", "target")
        .agg(strength.alias("strength"))
    )


def _top_k_per_source(strengths: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(strengths, ["source"], [desc("strength"), "target"], k)


def _merge_top_k(partial_results: list[DataFrame], k: int) -> DataFrame:
    """Merge top-k results. A pair can appear with both its full and its hub-only strength, so keep the maximum."""
    return _top_k_per_source(
        union_all(partial_results)
        .groupBy("source", "target")
        .agg(F.max("strength").alias("strength")),
        k,
    )


def _collect_hub_weights(df: DataFrame, end: str) -> DataFrame:
    weight = col(f"{end}_weight").cast("bigint")
    return df.groupBy(end).agg(
        map_from_entries(collect_list(struct("hub", weight))).alias(f"{end}_hubs"),
        sqrt(F.sum(F.pow(weight, 2))).alias("length"),
        F.sum(weight).cast("double").alias("total"),
        F.max(weight).alias("greatest"),
    )


def _add_hub_strength(
    pairs: DataFrame, hub_weights: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the hub contribution to pairs that share a non-hub `via`. The common single-hub case avoids higher-order functions."""
    for end, df in hub_weights.items():
        pairs = pairs.join(df.select(end, f"{end}_hubs"), end, "left")
    source_hubs = col("source_hubs")
    target_hubs = col("target_hubs")
    single_hub_strength = map_values(source_hubs)[0] * try_element_at(
        target_hubs, map_keys(source_hubs)[0]
    )
    multi_hub_strength = _sum_map_values(
        map_zip_with(
            source_hubs, target_hubs, lambda hub, a, b: coalesce(a * b, lit(0))
        ),
        "bigint",
    )
    hub_strength = coalesce(
        when(size(source_hubs) == 1, single_hub_strength).otherwise(multi_hub_strength),
        lit(0),
    )
    return pairs.select(
        "source", "target", (col("strength") + hub_strength).alias("strength")
    )


def _sum_map_values(entries: Column, sql_type: str) -> Column:
    return aggregate(map_values(entries), lit(0).cast(sql_type), lambda acc, x: acc + x)


def _select_hub_candidates(hub_targets: DataFrame, k: int) -> DataFrame:
    """Prune the targets to those that can reach a top k through hubs alone.

    Consider a pair that shares only hubs, and the smallest of those hubs. For that source, targets with identical
    weights in all larger hubs differ only by their weight in this hub, or gain extra strength elsewhere. So only
    the top k of them can qualify, plus one in case the source itself is among them.
    """
    larger_hubs_window = (
        Window.partitionBy("target")
        .orderBy("hub")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    profiled = hub_targets.withColumn(
        "profile", collect_list(struct("hub", "target_weight")).over(larger_hubs_window)
    )
    return top_k_per_group(
        profiled, ["hub", "profile"], [desc("target_weight"), "target"], k + 1
    ).select("target")
