"""Graph algorithms implemented as iterative joins. Each pass is materialized to shared storage to truncate lineage."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, lit, min_by, when, xxhash64

from cartlake.plans.lineage import materialize, materialize_counting
from cartlake.plans.shapes import skew_join_aggregate, union_all

_JUMPS_PER_PASS = 3
_LEVELS_PER_MERGE = 8
_RANK_STEPS_PER_PASS = 5
EDGES_PER_PART = 100_000


def find_roots(edges: DataFrame) -> DataFrame:
    """Follow (node, parent) edges, one per node, to each node's root. Returns (node, root, depth, state).

    `state` is 'complete' if the root has no parent and 'broken' if its parent is not a known node. It is 'cycle',
    with a null root and depth, if the path never terminates. Each pass uses pointer jumping to quadruple the length
    of the unresolved paths. Depths are contiguous, so once a pass resolves no path, only cycles remain.
    """
    is_unresolved = col("state").isNull()
    known_nodes = edges.selectExpr("node AS parent", "true AS has_parent")
    initial_paths = edges.join(known_nodes, "parent", "left").selectExpr(
        "node",
        "IF(has_parent, parent, node) AS root",
        "IF(has_parent, 1L, 0L) AS depth",
        "CASE WHEN parent IS NULL THEN 'complete' WHEN has_parent IS NULL THEN 'broken' END AS state",
    )
    paths, unresolved_count = materialize_counting(initial_paths, is_unresolved)
    resolved_paths, previous_count = [], None
    while unresolved_count not in (0, previous_count):
        jump_table = union_all([*resolved_paths, paths]).toDF(
            "root", "further", "extra", "state"
        )
        resolved_paths.append(paths.filter(~is_unresolved))
        paths = paths.filter(is_unresolved)
        for _ in range(_JUMPS_PER_PASS):
            joined = paths.drop("state").join(jump_table, "root")
            paths = joined.selectExpr(
                "node", "further AS root", "depth + extra AS depth", "state"
            )
        previous_count = unresolved_count
        paths, unresolved_count = materialize_counting(paths, is_unresolved)
    return union_all([*resolved_paths, paths]).select(
        "node",
        when(~is_unresolved, col("root")).alias("root"),
        when(~is_unresolved, col("depth")).cast("int").alias("depth"),
        coalesce("state", lit("cycle")).alias("state"),
    )


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Compute the reflexive transitive closure of (node, parent) edges. Returns (node, ancestor, steps).

    Each pair appears once, with its shortest distance, so cycles are safe. Each pass doubles the maximum path length.
    """
    valid_edges = edges.join(
        edges.selectExpr("node AS parent"), "parent", "left_semi"
    ).filter("node != parent")
    self_pairs = edges.selectExpr("node", "node AS ancestor", "0 AS steps")
    closure = self_pairs.union(valid_edges.selectExpr("node", "parent", "1"))
    max_steps = 1
    while True:
        frontier = closure.filter(col("steps") == max_steps).selectExpr(
            "node", "ancestor AS via"
        )
        extended_paths = frontier.join(closure.toDF("via", "ancestor", "steps"), "via")
        all_paths = closure.union(
            extended_paths.select("node", "ancestor", col("steps") + max_steps)
        )
        max_steps *= 2
        shortest_paths = all_paths.groupBy("node", "ancestor").agg(
            F.min("steps").alias("steps")
        )
        closure, frontier_size = materialize_counting(
            shortest_paths, col("steps") == max_steps
        )
        if not frontier_size:
            return closure


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected (node, other) edges between bigint nodes.

    Returns (node, component, size), where `component` is the lowest node ID in the component.

    Uses randomised contraction (after Bögeholz et al. 2020): every node merges into a nearby one with a low hash.
    The graph is expected to shrink by a constant fraction in each pass, regardless of its topology.
    """
    leaders_by_pass = []
    edges, edge_count = materialize_counting(edges.select("node", "other"))
    while edge_count or not leaders_by_pass:
        leaders = _assign_leaders(edges, seed=len(leaders_by_pass))
        leaders_by_pass.append(leaders)
        labelled_edges = skew_join_aggregate(
            skew_join_aggregate(edges, leaders, ["node"]),
            leaders.toDF("other", "peer"),
            ["other"],
        )
        cross_edges = labelled_edges.filter("leader != peer")
        contracted = cross_edges.selectExpr(
            "least(leader, peer) AS node", "greatest(leader, peer) AS other"
        )
        edges, edge_count = materialize_counting(contracted.distinct())
    labels = leaders_by_pass.pop()
    for leaders in reversed(leaders_by_pass):
        joined = skew_join_aggregate(
            leaders, labels.toDF("leader", "last"), ["leader"], "left"
        )
        labels = joined.selectExpr("node", "coalesce(last, leader) AS leader")
    labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join_aggregate(labels, components, ["leader"]).select(
        "node", "component", "size"
    )


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search along (source, target) edges from distinct `origins(node)`.

    Returns (node, hops, origin), where `origin` is the nearest origin, with ties broken by lowest ID. Each pass joins
    the edges only to the frontier found in the previous pass.
    """
    edges = materialize(edges.selectExpr("source AS node", "target"))
    frontier, frontier_size = materialize_counting(
        origins.selectExpr("node", "0 AS hops", "node AS origin")
    )
    levels = [frontier]
    for hops in count(1):
        if not frontier_size:
            return union_all(levels)
        if len(levels) > _LEVELS_PER_MERGE:
            levels = [materialize(union_all(levels))]
        neighbours = (
            edges.join(frontier, "node")
            .groupBy("target")
            .agg(F.min("origin").alias("origin"))
        )
        neighbours = neighbours.select(
            col("target").alias("node"), lit(hops).alias("hops"), "origin"
        )
        frontier, frontier_size = materialize_counting(
            neighbours.join(union_all(levels), "node", "left_anti")
        )
        levels.append(frontier)


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_part: int = EDGES_PER_PART,
) -> DataFrame:
    """Compute weighted PageRank for distinct `nodes(node)` over distinct (source, target, weight) edges.

    Returns (node, score). A dangling node (one without outgoing edges) distributes its score across all nodes. A
    virtual node with a null ID holds the total score of the dangling nodes, so an iteration is one join and one sum,
    with no global aggregate to wait for. To limit skew, a node's edges are salted into parts of about
    `edges_per_part`, and its score is replicated to each part.
    """
    nodes, node_count = materialize_counting(nodes)
    transitions = materialize(
        _compute_transition_weights(
            nodes, materialize(edges), max(node_count, 1), edges_per_part
        )
    )
    is_virtual_source = col("source").isNull()
    target_cols = [col("target").alias("node"), col("target_parts").alias("parts")]
    contribution = col("share") * (
        damping * col("score") + when(is_virtual_source, 1 - damping).otherwise(0.0)
    )
    scores = (
        transitions.filter(is_virtual_source)
        .groupBy(*target_cols)
        .agg(F.sum("share").alias("score"))
    )
    for iteration in range(iterations):
        if iteration and iteration % _RANK_STEPS_PER_PASS == 0:
            scores = materialize(scores)
        replicated_scores = scores.selectExpr(
            "node AS sender", "explode(sequence(0, parts - 1)) AS sent_part", "score"
        )
        scored_edges = transitions.join(
            replicated_scores, expr("source <=> sender AND part = sent_part")
        )
        scores = scored_edges.groupBy(*target_cols).agg(
            F.sum(contribution).alias("score")
        )
    return scores.filter("node IS NOT NULL").select("node", "score")


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a `leader`: its lowest-hash neighbour or that node's own, whichever has the lower hash.

    The second hop contracts a whole star in one pass. The hash is one-to-one on a bigint, so there are no ties
    and the leaders are deterministic under recomputation.
    """

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    symmetric_edges = edges.union(edges.select("other", "node"))
    min_neighbours = symmetric_edges.groupBy("node").agg(
        min_by("other", hash_node("other")).alias("near")
    )
    leader = when(hash_node("near") < hash_node("further"), col("near")).otherwise(
        col("further")
    )
    return skew_join_aggregate(
        min_neighbours, min_neighbours.toDF("near", "further"), ["near"]
    ).select("node", leader.alias("leader"))


def _compute_transition_weights(
    nodes: DataFrame, edges: DataFrame, node_count: int, edges_per_part: int
) -> DataFrame:
    """Compute the fraction of each source's score that each target gets: (source, part, target, target_parts, share)."""
    source_stats = edges.groupBy("source").agg(
        F.sum("weight").alias("total"),
        ceil(F.count("*") / edges_per_part).cast("int").alias("parts"),
    )
    virtual_node = lit(None)
    virtual_parts = lit(node_count // edges_per_part + 1)
    weights = skew_join_aggregate(edges, source_stats, ["source"])
    weights = weights.selectExpr("source", "parts", "target", "weight / total AS share")
    weights = weights.union(
        nodes.select(virtual_node, virtual_parts, "node", lit(1 / node_count))
    )
    weights = skew_join_aggregate(
        weights,
        source_stats.selectExpr("source AS target", "parts AS target_parts"),
        ["target"],
        "left",
    )
    # Any score sent to a dangling node is also added to the virtual node. The virtual node always has a self-loop,
    # even with weight 0, because it must stay in the scores to distribute the teleport probability.
    virtual_in_edges = (
        weights.filter("target_parts IS NULL OR source IS NULL")
        .groupBy("source", "parts")
        .agg(expr("sum(IF(target_parts IS NULL, share, 0)) AS share"))
    )
    transitions = union_all(
        [
            weights.fillna({"target_parts": 1}),
            virtual_in_edges.withColumn("target_parts", virtual_parts),
        ]
    )
    return transitions.selectExpr(
        "source",
        "int(pmod(xxhash64(target), parts)) AS part",
        "target",
        "target_parts",
        "share",
    )
