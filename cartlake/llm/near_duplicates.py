"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

Identical texts are collapsed into one node. Nodes whose signatures match in a band share a bucket, and two nodes in a
bucket are linked if their exact probability Jaccard meets the threshold. Each connected component is a duplicate class.

Buckets are neither capped nor expanded into all their pairs:

1. Nodes are pruned from large buckets if too much of their text is unique, for example if they only share boilerplate.
2. Every member is verified against its bucket's leader, which resolves a group of near duplicates in linear time.
3. Unmatched members are compared with all other members, in bounded-size tiles that each emit only a spanning forest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from cartlake.llm.batches import iter_chunks
from cartlake.llm.columns import pack_rows, text_or_empty, unpack_rows
from cartlake.llm.joins import prefiltered_anti_join, prefiltered_inner_join
from cartlake.llm.minhash import (
    ROUNDING_TOLERANCE,
    probability_jaccard,
    build_shingles,
    compute_signatures,
    find_spanning_edges,
)
from cartlake.plans.lineage import (
    keeping_only_result,
    materialize,
    materialize_counting,
)
from cartlake.plans.ranking import first_per_group
from cartlake.plans.shapes import broadcast_if_small, skew_join_aggregate
from cartlake.plans.traversal import connected_components
from cartlake.session import get_shuffle_partitions

_CHARS_PER_TEXT = 4096
_EDGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_size) ** bands. With the defaults, this
    false negative rate is 1 in 20,000 at the threshold and below 1 in 10^9 for s >= 0.9. `block_texts` affects only
    the execution plan: a tile holds two blocks of about that many texts each, or fewer if the texts are long.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    block_texts: int = 256

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size, self.block_texts) < 1
        ):
            raise ValueError(
                f"The threshold must lie in (0, 1] and all sizes be positive: {self}."
            )


def minhash_signature(
    text: Column | str, matching: MinHashConfig = MinHashConfig()
) -> Column:
    """Compute the ProbMinHash signature of the full text. The fraction of matching registers estimates `similarity`."""
    size = matching.shingle_words
    num_registers = matching.bands * matching.band_size

    @arrow_udf("array<long>")
    def probminhash(texts: pa.Array) -> pa.Array:
        signatures = np.concatenate(
            [
                compute_signatures(list(build_shingles(chunk, size)), num_registers)
                for chunk in iter_chunks(texts)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(signatures) + 1) * num_registers, signatures.ravel()
        )

    return probminhash(text_or_empty(text))


def similarity(
    text: Column | str, other: Column | str, matching: MinHashConfig = MinHashConfig()
) -> Column:
    """Compute the exact probability Jaccard of two texts' weighted shingles. Equals plain Jaccard if no shingle repeats."""
    size = matching.shingle_words

    @arrow_udf("double")
    def exact_similarity(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                probability_jaccard,
                build_shingles(texts, size),
                build_shingles(other_texts, size),
            ),
            pa.float64(),
        )

    return exact_similarity(text_or_empty(text), text_or_empty(other))


@keeping_only_result
def find_classes(
    docs: DataFrame,
    matching: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign each document to a duplicate class. Returns doc_id, class_id, class_size, kept, text_digest, n_rows.

    `class_id` is the lowest id in the class, and only that document is marked `kept`. Rows with the same id and text
    are collapsed into one document and counted in `n_rows`. Null ids sort last, and ties on id are broken by text
    digest. Matching ignores case and whitespace, so null, empty and blank texts all fall into one class. Long texts
    are not truncated, and the threshold is inclusive. Other columns are ignored, and empty input produces no rows.
    """
    texts = docs.select(
        _document_key(id_col, text_col).alias("document"),
        text_or_empty(text_col).alias("text"),
    )
    signatures = texts.withColumn("registers", minhash_signature("text", matching))
    band_size = matching.band_size
    band_hashes = (
        xxhash64(lit(band), F.slice("registers", band * band_size + 1, band_size))
        for band in range(matching.bands)
    )
    signatures = materialize(
        signatures.select("document", array(*band_hashes).alias("buckets"))
    )

    digest = col("document.digest").alias("digest")
    nodes = signatures.groupBy(digest).agg(
        F.min("document").alias("document"), first("buckets").alias("buckets")
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    members = _find_candidate_buckets(nodes)
    components = connected_components(
        _links(members, _get_candidate_nodes(texts, nodes, members), matching)
    )

    labels = nodes.join(components, "node", "left").selectExpr(
        "digest", "coalesce(component, node) AS label"
    )
    documents = (
        signatures.groupBy("document")
        .agg(count("*").alias("n_rows"))
        .select("*", digest)
    )
    labelled = materialize(documents.join(labels, "digest"))
    classes = labelled.groupBy("label").agg(
        F.min("document").alias("first"), count("*").alias("class_size")
    )
    return skew_join_aggregate(labelled, classes, ["label"]).selectExpr(
        "document.id AS doc_id",
        "first.id AS class_id",
        "class_size",
        "document = first AS kept",
        "digest AS text_digest",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    matching: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one row per class from `find_classes`, preserving all columns.

    Ties between rows with the same id and text are broken by their JSON representation. Input columns may have any name.
    """
    classes = find_classes(docs, matching, id_col, text_col)
    rows = pack_rows(docs, document=_document_key(id_col, text_col))

    def select_keys(condition: str) -> DataFrame:
        return classes.filter(condition).select(
            _build_key_struct(col("doc_id"), col("text_digest")).alias("document")
        )

    deduplicated = prefiltered_anti_join(
        rows, select_keys("NOT kept OR n_rows > 1"), "document"
    )
    if not (duplicate_keys := select_keys("kept AND n_rows > 1")).isEmpty():
        duplicate_rows = prefiltered_inner_join(rows, duplicate_keys, "document")
        deduplicated = deduplicated.union(
            first_per_group(duplicate_rows, ["document"], [to_json("row")])
        )
    return unpack_rows(deduplicated)


def _document_key(id_col: str, text_col: str) -> Column:
    return _build_key_struct(col(id_col), unhex(md5(text_or_empty(text_col))))


def _build_key_struct(doc_id: Column, digest: Column) -> Column:
    """Build a composite key that identifies and orders documents, even when ids are null or duplicated."""
    return struct(
        doc_id.isNull().alias("lacks_id"), doc_id.alias("id"), digest.alias("digest")
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each bucket with more than one node: bucket, node, size."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    return materialize(
        entries.join(broadcast_if_small(*materialize_counting(bucket_sizes)), "bucket")
    )


def _get_candidate_nodes(
    texts: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the nodes that share a bucket with another node: node, text, company (the node's total bucket size)."""
    total_bucket_sizes = members.groupBy("node").agg(F.sum("size").alias("company"))
    candidates = prefiltered_inner_join(
        texts,
        nodes.select("node", "document").join(total_bucket_sizes, "node"),
        "document",
    )
    return materialize(
        candidates.select("node", "text", "company").dropDuplicates(["node"])
    )


def _links(
    members: DataFrame, candidates: DataFrame, matching: MinHashConfig
) -> DataFrame:
    """Return edges (node, other) with the same connected components as the full set of similar pairs in all buckets."""
    node_stats = candidates.select("node", "company", length("text").alias("chars"))
    members = _prune_large_buckets(members, candidates, matching).join(
        node_stats, "node"
    )
    # The leader is the member with the largest total bucket size, as it is the most likely source of the other variants.
    leaders = members.groupBy("bucket").agg(
        F.max(struct("company", "node")).alias("lead")
    )
    members = materialize(
        skew_join_aggregate(members, leaders, ["bucket"]).withColumn(
            "leader", col("lead.node")
        )
    )

    followers = members.filter("node != leader")
    pairs = (
        followers.select("node", "leader", "lead")
        .distinct()
        .join(candidates.select("node", "text"), "node")
    )
    pairs = pairs.join(
        candidates.selectExpr("node AS leader", "text AS leader_text"), "leader"
    )
    is_similar = (
        similarity("text", "leader_text", matching)
        >= matching.threshold - ROUNDING_TOLERANCE
    )
    leader_edges = materialize(
        pairs.filter(is_similar).select("node", "leader", "lead")
    )

    # A node's anchor is the highest-ranked leader it matches. Nodes with the same anchor are already connected.
    anchors = leader_edges.groupBy("node").agg(F.max("lead")["node"].alias("anchor"))
    anchored = followers.filter("size > 2").join(anchors, "node", "left")
    anchored = skew_join_aggregate(
        anchored, anchors.toDF("leader", "leader_anchor"), ["leader"], "left"
    ).selectExpr(
        "bucket",
        "node",
        "chars",
        "coalesce(anchor, node) AS anchor",
        "coalesce(anchor, node) != coalesce(leader_anchor, leader) AS is_stray",
    )
    tiles = _tiles(materialize(anchored), matching.block_texts).join(
        candidates.select("node", "text"), "node"
    )
    tiles = tiles.repartition(
        get_shuffle_partitions(members.sparkSession), "tile"
    ).sortWithinPartitions("tile")
    find_tile_edges = partial(
        _find_edges_by_tile, size=matching.shingle_words, threshold=matching.threshold
    )
    follower_edges = tiles.select("tile", "anchor", "text").mapInArrow(
        find_tile_edges, "node long, other long"
    )
    return follower_edges.union(leader_edges.select("node", "leader"))


def _prune_large_buckets(
    members: DataFrame, candidates: DataFrame, matching: MinHashConfig
) -> DataFrame:
    """Remove nodes from large buckets if they cannot meet the threshold with any other node in those buckets.

    Similarity is bounded by the weight of the shingles a text shares with any other text, so no edges are lost.
    """
    is_large_bucket = col("size") > matching.block_texts
    large_buckets = members.filter(is_large_bucket)
    if large_buckets.isEmpty():
        return members
    texts = candidates.join(large_buckets, "node", "left_semi").select("node", "text")
    explode_shingles = partial(_explode_shingles, size=matching.shingle_words)
    shingles = texts.mapInArrow(
        explode_shingles, "node long, shingle long, weight double"
    ).groupBy("shingle")
    shingles = shingles.agg(
        count("*").alias("holders"),
        F.min("node").alias("node"),
        F.min("weight").alias("weight"),
    )
    unique_weights = (
        shingles.filter("holders = 1")
        .groupBy("node")
        .agg(F.sum("weight").alias("weight"))
    )
    prunable_nodes = unique_weights.filter(
        col("weight") > 1 - matching.threshold + 2 * ROUNDING_TOLERANCE
    )
    return materialize(
        members.filter(~is_large_bucket).unionByName(
            large_buckets.join(prunable_nodes, "node", "left_anti")
        )
    )


def _tiles(followers: DataFrame, block_texts: int) -> DataFrame:
    """Hash-partition each bucket into blocks, unmatched nodes first, and pair each unmatched block with every other block."""
    is_unmatched = col("is_stray")
    block_fraction = least(
        greatest(col("chars") / _CHARS_PER_TEXT, lit(1)) / block_texts, lit(1)
    )
    block_counts = followers.groupBy("bucket").agg(
        ceil(F.sum(when(is_unmatched, block_fraction).otherwise(0))).alias(
            "stray_blocks"
        ),
        greatest(ceil(F.sum(when(~is_unmatched, block_fraction))), lit(1)).alias(
            "settled_blocks"
        ),
        count("*").alias("followers"),
    )
    unmatched_blocks = col("stray_blocks")
    matched_blocks = col("settled_blocks")
    node_hash = xxhash64("node")
    assignments = skew_join_aggregate(
        followers, block_counts.filter("stray_blocks > 0 AND followers > 1"), ["bucket"]
    ).select(
        "*",
        when(is_unmatched, pmod(node_hash, unmatched_blocks))
        .otherwise(unmatched_blocks + pmod(node_hash, matched_blocks))
        .alias("block"),
        explode(
            sequence(
                lit(0),
                when(is_unmatched, unmatched_blocks + matched_blocks).otherwise(
                    unmatched_blocks
                )
                - 1,
            )
        ).alias("partner"),
    )
    tile_id = xxhash64(
        "bucket", least("block", "partner"), greatest("block", "partner")
    )
    return assignments.filter("block != partner").select(
        tile_id.alias("tile"), "node", "anchor"
    )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, weights = zip(*build_shingles(batch["text"], size))
        nodes = batch["node"].to_numpy().repeat(list(map(len, hashes)))
        shingles = np.concatenate(hashes).view(np.int64)
        yield pa.record_batch(
            {"node": nodes, "shingle": shingles, "weight": np.concatenate(weights)}
        )


def _find_edges_by_tile(
    batches: Iterator[pa.RecordBatch], size: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield edges between anchors from (tile, anchor, text) rows sorted by tile. Holds one tile in memory at a time."""

    def iter_edges() -> Iterator[tuple[int, int]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, tile_rows in groupby(rows, itemgetter(0)):
            _, anchors, texts = zip(*tile_rows)
            if len(set(anchors)) > 1:
                yield from find_spanning_edges(
                    list(build_shingles(pa.array(texts), size)), anchors, threshold
                )

    for edge_batch in batched(iter_edges(), _EDGES_PER_BATCH):
        yield pa.record_batch(list(zip(*edge_batch)), ["node", "other"])
