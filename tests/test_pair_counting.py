"""Test the pruned pair-counting algorithms against brute-force enumeration."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from cartlake.plans import affinity, shapes, similarity
from cartlake.plans.affinity import find_top_k_targets
from cartlake.plans.itemsets import find_frequent_itemsets
from cartlake.plans.lineage import materialize
from cartlake.plans.pairs import tiled_join
from cartlake.plans.similarity import find_similar_sets
from cartlake.plans.subsequences import find_frequent_subsequences
from tests.support.tables import collect_multiset, collect_tuples


def make_memberships(
    seed: int, num_groups: int, num_items: int, giants: int
) -> list[tuple[int, int]]:
    """Generate skewed (group, item) rows.

    The first `giants` groups contain most items. The rest contain a few items with nearby IDs.
    """
    rng = Random(seed)
    rows = {
        (group, item)
        for group in range(giants)
        for item in range(num_items)
        if rng.random() < 0.8
    }
    for group in range(giants, num_groups):
        base_item = rng.randrange(0, num_items, 6)
        rows |= {
            (group, base_item + rng.randrange(7)) for _ in range(rng.randint(1, 7))
        }
    return sorted(rows)


def test_tiled_join_matches_inner_join_and_splits_hot_key(spark):
    left_df = spark.range(300).selectExpr(
        "IF(id < 200, 0, id % 30 + 1) AS key", "id AS a"
    )
    right_df = spark.range(150).selectExpr(
        "IF(id < 100, 0, id % 40 + 1) AS key", "id AS b"
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=20)
    assert collect_multiset(joined_df) == collect_multiset(
        left_df.join(right_df, "key")
    )
    assert (
        max(
            count
            for _, count in collect_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 200 * 100 / 3
    )


@pytest.mark.parametrize(
    ("hub_pairs", "max_weight"),
    [(10**9, 3), (200, 1), (200, 3), (2000, 2), (0, 2)],
    ids=[
        "no hubs",
        "hubs with ties",
        "weighted hubs",
        "more giants than hubs",
        "only hubs",
    ],
)
def test_top_k_matches_brute_force_for_any_hub_threshold(spark, hub_pairs, max_weight):
    rng = Random(max_weight)
    sources, targets = (
        [
            (via, item, rng.randint(1, max_weight))
            for via, item in make_memberships(seed, 30, 90, giants=3)
        ]
        for seed in (1, 2)
    )
    strengths = defaultdict(Counter)
    for source_via, source, source_weight in sources:
        for target_via, target, target_weight in targets:
            if source_via == target_via and source != target:
                strengths[source][target] += source_weight * target_weight
    expected = [
        (source, target, strength, rank)
        for source, row in strengths.items()
        for rank, (target, strength) in enumerate(
            sorted(row.items(), key=lambda pair: (-pair[1], pair[0]))[:3], 1
        )
    ]
    result_df = find_top_k_targets(
        spark.createDataFrame(sources, "via long, source long, source_weight long"),
        spark.createDataFrame(targets, "via long, target long, target_weight long"),
        3,
        hub_pairs,
    )
    assert sorted(collect_tuples(result_df)) == sorted(expected)


def test_top_k_avoids_pair_explosion_for_users_with_every_product(spark):
    """These three users produce 30 billion pairs, so full enumeration would not finish."""
    sources_df = spark.range(300_000).selectExpr(
        "id % 3 AS via", "id div 3 AS source", "1 AS source_weight"
    )
    result_df = find_top_k_targets(
        sources_df, sources_df.toDF("via", "target", "target_weight"), 2
    )
    assert collect_multiset(result_df.groupBy("target", "strength").count()) == Counter(
        [(0, 3, 99_999), (1, 3, 99_999), (2, 3, 2)]
    )


def check_top_pairs_with_heavy_users(
    spark, monkeypatch, weights: np.ndarray
) -> list[DataFrame]:
    """Verify the top 3 targets for a user-product weight matrix and return the paths enumerated in each round."""
    paths_by_round = []
    original_add_up = affinity._add_up
    monkeypatch.setattr(
        affinity,
        "_add_up",
        lambda paths_df: paths_by_round.append(paths_df) or original_add_up(paths_df),
    )
    rows = [
        (user, product, int(weights[user, product]))
        for user, product in np.argwhere(weights).tolist()
    ]
    sources_df = materialize(
        spark.createDataFrame(rows, "via long, source long, source_weight long")
    )
    result_df = find_top_k_targets(
        sources_df, sources_df.toDF("via", "target", "target_weight"), 3, hub_pairs=100
    )
    strengths = weights.T @ weights * (1 - np.eye(weights.shape[1], dtype=int))
    assert set(collect_tuples(result_df)) == {
        (source, target, row[target], rank)
        for source, row in enumerate(strengths)
        for rank, target in enumerate(np.argsort(-row, kind="stable")[:3], 1)
        if row[target]
    }
    return paths_by_round


@pytest.mark.parametrize(
    "broadcast_rows", [500_000, 8000], ids=["few sources", "too many to broadcast"]
)
def test_top_k_does_not_shuffle_pairs_of_many_distinct_heavy_users(
    spark, monkeypatch, plan_of, broadcast_rows
):
    monkeypatch.setattr(shapes, "BROADCAST_ROWS", broadcast_rows)
    view_matrix = np.random.default_rng(1).integers(2, size=(40, 300))
    original_add_up = affinity._add_up
    non_hub_paths_df, *hub_rounds = check_top_pairs_with_heavy_users(
        spark, monkeypatch, view_matrix
    )
    assert non_hub_paths_df.isEmpty() and len(hub_rounds) > 2
    assert not any(
        re.search(
            r"hashpartitioning\(source#\w+, target", plan_of(original_add_up(paths_df))
        )
        for paths_df in hub_rounds
    )


@pytest.mark.parametrize(
    ("most", "share"), [(1, 0.5), (10**6, 0.05)], ids=["purchases", "views"]
)
def test_top_k_bounds_prune_most_pairs_of_many_distinct_heavy_users(
    spark, monkeypatch, most, share
):
    rng = np.random.default_rng(2)
    popularity = rng.permutation(60 / np.arange(1, 2001) ** 0.7)
    weights = np.minimum(
        rng.poisson(popularity * rng.gamma(2, 0.5, size=(40, 2000))), most
    )
    path_count = sum(
        paths_df.count()
        for paths_df in check_top_pairs_with_heavy_users(spark, monkeypatch, weights)
    )
    assert path_count < share * ((weights > 0).sum(axis=1) ** 2).sum()


@pytest.mark.parametrize(
    ("min_support", "giants", "max_size", "hub_pairs"),
    [(4, 2, 4, 10**9), (4, 2, 4, 50), (4, 6, 4, 15), (1, 1, 2, 50)],
    ids=[
        "no hubs",
        "too few hubs to suffice",
        "frequent through hubs alone",
        "every pair",
    ],
)
def test_frequent_itemsets_match_brute_force(
    spark, min_support, giants, max_size, hub_pairs
):
    rows = make_memberships(3, 60, 18, giants)
    support_counts = Counter(
        items
        for basket in {basket for basket, _ in rows}
        for size in range(2, max_size + 1)
        for items in combinations(
            [item for row_basket, item in rows if row_basket == basket], size
        )
    )
    result_df = find_frequent_itemsets(
        spark.createDataFrame(rows, "basket long, item long"),
        min_support,
        max_size,
        hub_pairs,
    )
    expected = sorted(
        (list(items), count)
        for items, count in support_counts.items()
        if count >= min_support
    )
    assert sorted(collect_tuples(result_df)) == expected
    assert max(len(items) for items, _ in expected) == max_size


def test_large_baskets_add_support_without_pair_explosion(spark):
    """Each half of the products fills four large baskets, and each product shares one more basket with its neighbour."""
    large_baskets_df = spark.range(4 * 50_000).selectExpr(
        "id % 4 + 4 * (id div 100000) AS basket", "id div 4 AS item"
    )
    two_item_baskets_df = spark.range(50_000).selectExpr(
        "10 + id div 2 AS basket", "id AS item"
    )
    result_df = find_frequent_itemsets(
        large_baskets_df.union(two_item_baskets_df), 5, 2
    )
    assert collect_tuples(result_df.groupBy("support").count()) == [(5, 25_000)]


@pytest.mark.parametrize(("threshold", "min_size"), [(0.3, 5), (0.5, 1), (1, 2)])
def test_prefix_filtering_has_no_false_negatives(spark, threshold, min_size):
    rows = [(item, group) for group, item in make_memberships(5, 70, 60, giants=2)]
    sets = {
        key: {member for set_id, member in rows if set_id == key}
        for key, _ in sorted(rows)
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations([key for key in sets if len(sets[key]) >= min_size], 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        >= Fraction(str(threshold))
    ]
    result_df = find_similar_sets(
        spark.createDataFrame(rows, "set_id long, member long"), threshold, min_size
    )
    assert sorted(collect_tuples(result_df)) == expected != []


@pytest.mark.parametrize(
    ("size", "universe"), [(20, 400), (300, 4000)], ids=["small sets", "large sets"]
)
def test_random_overlaps_are_pruned_before_verification(
    spark, monkeypatch, size, universe
):
    rng = Random(size)
    candidate_dfs = []
    original_count_shared = similarity._count_shared
    sets = [rng.sample(range(universe), size) for _ in range(100)]
    # Two equal-sized sets reach a Jaccard similarity of 0.3 when they share 6/13 of their members.
    # Add sets that alternately just meet and just miss that threshold.
    for i in range(20):
        overlap = -(-6 * size // 13) - i % 2
        unshared_members = rng.sample(
            sorted({*range(universe)} - {*sets[i]}), size - overlap
        )
        sets.append(sets[i][:overlap] + unshared_members)
    overlaps = (
        (a, b, len({*sets[a]} & {*sets[b]}))
        for a, b in combinations(range(len(sets)), 2)
    )
    expected = [
        (a, b, overlap) for a, b, overlap in overlaps if 13 * overlap >= 6 * size
    ]
    rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    monkeypatch.setattr(
        similarity,
        "_count_shared",
        lambda *args: candidate_dfs.append(args[0]) or original_count_shared(*args),
    )
    result_df = find_similar_sets(
        spark.createDataFrame(rows, "set_id long, member long"), 0.3
    )
    assert (
        sorted(collect_tuples(result_df.drop("similarity"))) == expected
        and len(expected) == 10
    )
    assert candidate_dfs[0].count() < 100


def test_members_common_to_all_sets_generate_no_candidates(spark):
    members_df = spark.range(5 * 60_000).selectExpr(
        "id div 5 AS set_id", "IF(id % 5 < 2, -1 - id % 5, id) AS member"
    )
    assert find_similar_sets(members_df, 0.3, 5).isEmpty()


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(
    ("min_support", "max_length", "hub_pairs"),
    [(4, 4, 10**9), (3, 4, 5), (1, 2, 0)],
    ids=["no hubs", "more giants than hubs", "every pair"],
)
def test_frequent_subsequences_match_brute_force(
    spark, min_support, max_length, hub_pairs
):
    rng = Random(4)
    sequences = [
        rng.choices(range(8), range(8, 0, -1), k=rng.randint(1, 7) + 20 * (n < 3))
        for n in range(30)
    ]
    lengths = range(2, max_length + 1)
    support_counts = Counter(
        items
        for sequence in sequences
        for size in lengths
        for items in set(combinations(sequence, size))
    )
    rows = [
        (owner, *step)
        for owner, sequence in enumerate(sequences)
        for step in enumerate(sequence)
    ]
    steps_df = materialize(
        spark.createDataFrame(rows, "owner long, position long, item long")
    )
    expected = sorted(
        (list(items), count)
        for items, count in support_counts.items()
        if count >= min_support
    )
    assert (
        sorted(
            collect_tuples(
                find_frequent_subsequences(steps_df, min_support, max_length, hub_pairs)
            )
        )
        == expected
    )
    assert any(len(set(items)) < len(items) == max_length for items, _ in expected)


def test_bot_sequence_adds_support_without_pair_explosion(spark):
    """A bot views all products in order, and each disjoint pair of adjacent products is viewed by two other users."""
    bot_views_df = spark.range(200_000).selectExpr(
        "-1L AS owner", "id AS position", "id AS item"
    )
    user_views_df = spark.range(400_000).selectExpr("id div 2", "id", "id % 200000")
    result_df = find_frequent_subsequences(bot_views_df.union(user_views_df), 3, 3)
    assert collect_tuples(result_df.groupBy(F.size("items"), "support").count()) == [
        (2, 3, 100_000)
    ]
