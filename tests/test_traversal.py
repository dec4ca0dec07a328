from collections import Counter
from random import Random

import pytest

from cartlake.jobs.behaviour import browsing_graph_rank
from cartlake.plans.traversal import (
    connected_components,
    find_ancestors,
    find_roots,
    find_nearest_origins,
    page_rank,
)
from cartlake.registry import get_reference_sql
from tests.support.tables import query_duckdb, collect_tuples


def reference_page_rank(
    nodes: set[int], weights: dict[tuple[int, int], int], iterations: int
) -> dict[int, float]:
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes, sum(scores[node] for node in nodes - out_weights.keys()) / len(nodes)
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores


def test_find_roots_resolves_long_chains_and_flags_cycles(spark):
    chain = [(n, n - 1 if n else None) for n in range(1100)]
    invalid_edges = [
        (2000, 9999),
        (2001, 2000),
        (3000, 3000),
        (4000, 4001),
        (4001, 4002),
        (4002, 4000),
        (4003, 4002),
    ]
    roots_df = find_roots(
        spark.createDataFrame(chain + invalid_edges, "node long, parent long")
    )
    assert sorted(collect_tuples(roots_df)) == [
        *((n, 0, n, "complete") for n in range(1100)),
        (2000, 2000, 0, "broken"),
        (2001, 2000, 1, "broken"),
        *((n, None, None, "cycle") for n in (3000, 4000, 4001, 4002, 4003)),
    ]


def test_find_ancestors_returns_no_duplicates_on_long_cycle(spark):
    edges_df = spark.createDataFrame(
        [(n, (n + 1) % 19) for n in range(19)], "node long, parent long"
    )
    assert sorted(collect_tuples(find_ancestors(edges_df))) == [
        (a, b, (b - a) % 19) for a in range(19) for b in range(19)
    ]


def test_connected_components_of_long_path_star_and_pair(spark):
    path = Random(1).sample(range(100, 400), 300)
    edges = [
        *zip(path, path[1:]),
        *((700, leaf) for leaf in range(600, 650)),
        (-5, 2**63 - 1),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    expected = [(n, 100, 300) for n in path] + [
        (n, 600, 51) for n in [700, *range(600, 650)]
    ]
    assert sorted(collect_tuples(components_df)) == sorted(
        [*expected, (-5, -5, 2), (2**63 - 1, -5, 2)]
    )


def test_find_nearest_origins_breaks_ties_by_lowest_id(spark):
    edges = [
        (1, 5),
        (5, 6),
        (2, 6),
        (3, 6),
        (6, 1),
        (99, 1),
        *((n, n + 1) for n in range(6, 17)),
    ]
    origins_df = spark.createDataFrame([(1,), (2,), (3,)], "node long")
    nearest_df = find_nearest_origins(
        spark.createDataFrame(edges, "source long, target long"), origins_df
    )
    assert sorted(collect_tuples(nearest_df)) == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (5, 1, 1),
        *((n, n - 5, 2) for n in range(6, 18)),
    ]


def test_page_rank_handles_dangling_nodes_and_split_high_degree_nodes(spark):
    rng = Random(2)
    weights = Counter(
        (rng.choice([0, rng.randrange(12)]), rng.randrange(20)) for _ in range(90)
    )
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source long, target long, weight long",
    )
    scores_df = page_rank(
        spark.range(23).toDF("node"), edges_df, 7, 0.85, edges_per_part=3
    )
    assert dict(collect_tuples(scores_df)) == pytest.approx(
        reference_page_rank(set(range(23)), weights, 7), rel=1e-12
    )


def test_browsing_rank_matches_page_rank_of_page_transitions(spark, awkward_dir):
    views = collect_tuples(
        query_duckdb(
            awkward_dir,
            f"SELECT product_id, next_id FROM ({get_reference_sql('_view_sequences')})",
        )
    )
    transitions = Counter(
        (source, target) for source, target in views if target not in (source, None)
    )
    scores = dict(collect_tuples(browsing_graph_rank(spark, awkward_dir)))
    assert scores == pytest.approx(
        reference_page_rank({source for source, _ in views}, transitions, 20), rel=1e-12
    )
    assert sum(scores.values()) == pytest.approx(1)
