"""A Merkle manifest of a table, implemented as a persistent tree with path copying (Driscoll et al. 1989).

Every row is a leaf. Each group's leaves hash up to a subroot, and the subroots hash up to a single root. An inner node
is the concatenation of its children's hex digests, and is identified by the SHA-256 of that string. The tree is stored
in aligned blocks, one row per subtree of a few levels, and each block includes its own path to the root.

The tree is immutable. Editing a leaf creates a new version that copies the leaf's ancestors and shares all other
nodes. Texts are hashed map-side, so only digests are shuffled, and a task holds only a subset of a group's blocks
rather than the whole group.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    flatten,
    floor,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from cartlake.llm.columns import bind_once
from cartlake.plans.lineage import materialize, materialize_counting
from cartlake.plans.sequences import add_row_number, add_prefix_sum
from cartlake.plans.shapes import skew_join_aggregate, union_all

DIGEST_CHARS = 64

_PROOF_PATH_TYPE = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class MerkleLayout:
    """Tree configuration: the hashed columns, the grouping and sort keys, the fanout and the levels per block."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_col: str = "doc_id"
    group_col: str = "source"
    fanout: int = 16
    block_levels: int = 2

    def __post_init__(self) -> None:
        if not self.columns or self.fanout < 2 or self.block_levels < 1:
            raise ValueError(
                f"A manifest needs a column, a fanout of 2 or more and a level per block: {self}."
            )

    @property
    def block_width(self) -> int:
        return self.fanout**self.block_levels


@dataclass(frozen=True)
class Manifest:
    """A table's Merkle tree: its `leaves`, their parent `blocks`, and all inner `nodes` as (digest, children)."""

    layout: MerkleLayout
    leaves: DataFrame
    blocks: DataFrame
    nodes: DataFrame

    @property
    def subroots(self) -> DataFrame:
        """One row per group, with its `subroot` and the tree's `root`."""
        return self.blocks.filter("position = 0").select(
            col("group.value").alias(self.layout.group_col), "roots.*"
        )


def build_manifest(df: DataFrame, layout: MerkleLayout = MerkleLayout()) -> Manifest:
    """Build the Merkle manifest of a table and materialize it in shared cluster storage.

    Leaves are sorted by id within each group, and groups are sorted in byte order, nulls first. Ties on id are broken
    by digest, and each duplicate row gets its own leaf. Null and empty strings hash differently, and long texts are
    not truncated. Other columns are ignored, and an empty table has no leaves and no root.
    """
    hashed = df.select(
        struct(col(layout.group_col).alias("value")).alias("group"),
        col(layout.id_col).alias("id"),
        leaf_digest(layout.columns).alias("digest"),
        monotonically_increasing_id().alias("copy"),
    )
    with_unit_count = materialize(hashed).withColumn("one", lit(1))
    leaves = add_prefix_sum(
        with_unit_count, ["group"], ["id", "digest", "copy"], "one", "position"
    )
    leaves = materialize(leaves.drop("copy", "one"))
    *lower_tiers, group_roots = _build_tiers(leaves, layout)

    ranked = add_row_number(
        group_roots.withColumnRenamed("group", "owner").drop("position"),
        ["owner"],
        "position",
    )
    subroots = ranked.withColumns({"group": lit(0), "position": col("position") - 1})
    *upper_tiers, root_tier = _build_tiers(subroots, layout)

    root_tier = root_tier.withColumns(
        {
            "path": array().cast(_PROOF_PATH_TYPE),
            "roots": struct(col("digest").alias("root")),
        }
    )
    subroot_paths = _propagate_paths(
        root_tier, [subroots, *upper_tiers], layout
    ).selectExpr(
        "owner AS group",
        "0L AS position",
        "levels",
        "path",
        "struct(digest AS subroot, roots.root) AS roots",
    )
    blocks = _propagate_paths(subroot_paths, lower_tiers, layout).select(
        *subroot_paths.columns
    )
    levels = union_all(
        tier.select("levels")
        for tier in (*lower_tiers, group_roots, *upper_tiers, root_tier)
    )
    return Manifest(
        layout,
        leaves,
        materialize(blocks),
        _build_node_table(levels, flatten("levels")),
    )


def build_inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return each leaf's id, leaf, subroot, root and `proof`: the sibling digests (before, after) per level, bottom-up."""
    return _select_leaf_columns(
        _join_block_paths(manifest.leaves, manifest.blocks, manifest.layout),
        manifest.layout,
    )


def apply_leaf_edits(
    manifest: Manifest, edits: DataFrame, new_value_cols: Mapping[str, str]
) -> DataFrame:
    """Create a new tree version for each edited row, in which only that leaf has changed.

    `edits` contains the rows with their original values, and `new_value_cols` maps each edited column to the column
    holding its new value. Returns the output of `build_inclusion_proofs` plus `new_leaf`, the `copied` ancestors
    (bottom-up), the `version_root`, and `verified`, which is true if that root equals the manifest's. For an unchanged
    leaf, nothing is copied and the root is recomputed from its proof.

    An edit applies to every duplicate of its row, and a leaf with several distinct edits gets one output row per edit.
    Edits are deduplicated, and edits to rows not in the manifest have no effect. Other columns are ignored.
    """
    layout = manifest.layout
    edited_digest = leaf_digest(
        [new_value_cols.get(name, name) for name in layout.columns]
    )
    changes = edits.select(
        leaf_digest(layout.columns).alias("digest"), edited_digest.alias("new_leaf")
    ).distinct()
    leaves = skew_join_aggregate(manifest.leaves, changes, ["digest"], "left")
    with_paths = _join_block_paths(
        leaves.withColumn("new_leaf", coalesce("new_leaf", "digest")),
        manifest.blocks,
        layout,
    )

    def init_version(digest: Column) -> Column:
        return struct(
            digest.alias("top"), array().cast("array<string>").alias("copied")
        )

    copied_in_block = _copy_ancestors(init_version(col("new_leaf")), col("block_path"))
    edited_version = when(
        col("new_leaf") != col("digest"),
        _copy_ancestors(copied_in_block, col("upper_path")),
    )
    versions = with_paths.withColumn(
        "version",
        edited_version.otherwise(
            init_version(compute_root_from_proof(col("digest"), col("path")))
        ),
    )
    result_cols = {
        "copied": col("version.copied"),
        "version_root": col("version.top"),
        "verified": col("version.top") == col("roots.root"),
    }
    return _select_leaf_columns(
        versions.withColumns(result_cols), layout, "new_leaf", *result_cols
    )


def get_copied_nodes(versions: DataFrame) -> DataFrame:
    """Return the nodes added by `apply_leaf_edits`. With the manifest's nodes, they form the full tree of every version."""
    return _build_node_table(versions, col("copied"))


def leaf_digest(columns: Sequence[str]) -> Column:
    """Hash a row's values, encoding each as '-' if null and as '<byte length>:<text>' otherwise."""
    texts = (col(name).cast("string") for name in columns)
    encoded = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return _sha256(concat(*encoded))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda digest, siblings: _sha256(_concat_with_siblings(digest, siblings)),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, in order."""
    return _sha256(
        array_join(
            transform(
                proof, lambda siblings: concat(siblings["before"], siblings["after"])
            ),
            "",
        )
    )


def _build_tiers(nodes: DataFrame, layout: MerkleLayout) -> list[DataFrame]:
    """Hash (group, position, digest) nodes into successive tiers of blocks until each group has a single block."""
    tiers, needs_next_tier = [], True
    while needs_next_tier:
        nodes, needs_next_tier = materialize_counting(
            _hash_blocks(nodes, layout), col("position") > 0
        )
        tiers.append(nodes)
    return tiers


def _hash_blocks(nodes: DataFrame, layout: MerkleLayout) -> DataFrame:
    """Hash nodes into blocks, returning group, position, digest and `levels` (the block's inner nodes, bottom-up)."""
    ordered_digests = sort_array(collect_list(struct("position", "digest")))["digest"]
    blocks = nodes.groupBy("group", _block_number(layout)).agg(
        ordered_digests.alias("digests")
    )

    def add_level(block: Column, _: Column) -> Column:
        def hash_and_append(level: Column) -> Column:
            levels = array_append(block["levels"], level)
            return struct(
                transform(level, _sha256).alias("digests"), levels.alias("levels")
            )

        digests = block["digests"]
        starts = sequence(lit(1), size(digests), lit(layout.fanout))
        parents = transform(
            starts, lambda start: array_join(F.slice(digests, start, layout.fanout), "")
        )
        # If the first block reduces to a single node before its top level, it already covers the whole group.
        is_complete = (col("block") == 0) & (size(digests) == 1)
        return when(is_complete, block).otherwise(bind_once(parents, hash_and_append))

    initial_state = struct(
        "digests", array().cast("array<array<string>>").alias("levels")
    )
    hashed = aggregate(
        array_repeat(lit(0), layout.block_levels), initial_state, add_level
    )
    blocks = blocks.select(
        "group", col("block").alias("position"), inline(array(hashed))
    )
    return blocks.selectExpr("group", "position", "digests[0] AS digest", "levels")


def _propagate_paths(
    parent_tier: DataFrame, tiers: Sequence[DataFrame], layout: MerkleLayout
) -> DataFrame:
    """Propagate `path` and `roots` from `parent_tier` down through `tiers`, and return the lowest tier."""
    for tier in reversed(tiers):
        parent_tier = _join_block_paths(tier, parent_tier, layout)
    return parent_tier


def _join_block_paths(
    nodes: DataFrame, blocks: DataFrame, layout: MerkleLayout
) -> DataFrame:
    """Join nodes to their parent blocks, adding `block_path`, the block's `upper_path` and `roots`, and the full `path`."""
    subtree_sizes = lit([layout.fanout**level for level in range(layout.block_levels)])

    def get_siblings(parents: Column, level: Column) -> Column:
        node_index = floor(
            col("position") % layout.block_width / subtree_sizes[level]
        ).cast("int")
        parent = parents[(node_index / layout.fanout).cast("int")]
        offset = node_index % layout.fanout * DIGEST_CHARS
        before = left(parent, offset)
        after = substr(parent, offset + DIGEST_CHARS + 1)
        return struct(before.alias("before"), after.alias("after"))

    parent_blocks = blocks.selectExpr(
        "group",
        "position AS block",
        "levels AS block_levels",
        "path AS upper_path",
        "roots",
    )
    joined = nodes.select("*", _block_number(layout)).join(
        parent_blocks, ["group", "block"]
    )
    block_path = transform("block_levels", get_siblings).alias("block_path")
    joined = joined.select(*nodes.columns, block_path, "upper_path", "roots")
    return joined.withColumn("path", concat("block_path", "upper_path"))


def _copy_ancestors(version: Column, path: Column) -> Column:
    """Fold a (top, copied) version up a path. Each copied node references its new child and the unchanged siblings."""

    def copy_node(acc: Column, siblings: Column) -> Column:
        node = _concat_with_siblings(acc["top"], siblings)
        return struct(
            _sha256(node).alias("top"),
            array_append(acc["copied"], node).alias("copied"),
        )

    return aggregate(path, version, copy_node)


def _select_leaf_columns(
    leaves: DataFrame, layout: MerkleLayout, *extra_cols: str
) -> DataFrame:
    base_cols = (
        col("id").alias(layout.id_col),
        col("digest").alias("leaf"),
        "roots.*",
        col("path").alias("proof"),
    )
    return leaves.select(*base_cols, *extra_cols)


def _build_node_table(df: DataFrame, nodes: Column) -> DataFrame:
    return df.select(explode(nodes).alias("children")).select(
        _sha256(col("children")).alias("digest"), "children"
    )


def _block_number(layout: MerkleLayout) -> Column:
    return expr(f"position DIV {layout.block_width} AS block")


def _concat_with_siblings(digest: Column, siblings: Column) -> Column:
    return concat(siblings["before"], digest, siblings["after"])


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
