"""Tests for the Merkle manifest and its versions against full trees built in pure Python. All rows are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from cartlake.llm import manifest
from tests.llm.plain_manifest import (
    DOCUMENT_SCHEMA,
    digest,
    leaf_of,
    build_reference_manifest,
)
from tests.llm.texts import EDGE_CASE_TEXTS, table
from tests.support.tables import collect_multiset, collect_dicts, collect_tuples

# Cover single leaves, exactly full sibling groups and blocks, one leaf more than each, and a skewed source.
SOURCE_SIZES = {
    None: 4,
    "": 1,
    "a": 3,
    "b": 9,
    "c": 10,
    "é": 27,
    "🎁": 28,
    "～": 2,
    "hot": 244,
    "y": 81,
    "z": 1,
}
ROWS = [
    (
        7 - 3 * i,
        source,
        "xx" if i % 4 else None,
        i,
        EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
    )
    for source, size in SOURCE_SIZES.items()
    for i in range(size)
]


def collect_proofs(proofs) -> Counter:
    return Counter(
        (
            row["doc_id"],
            row["leaf"],
            row["subroot"],
            row["root"],
            *(tuple(step.values()) for step in row["proof"]),
        )
        for row in collect_dicts(proofs)
    )


def expected_proofs(rows: list[tuple], fanout: int = 16) -> Counter:
    return Counter(
        (row[0], *digests, *proof)
        for row, *digests, proof in build_reference_manifest(rows, fanout)
    )


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(("fanout", "block_levels"), [(16, 2), (3, 1), (2, 3)])
def test_roots_and_proofs_are_independent_of_block_size(spark, fanout, block_levels):
    tree = manifest.build_manifest(
        table(spark, ROWS, DOCUMENT_SCHEMA),
        manifest.MerkleLayout(fanout=fanout, block_levels=block_levels),
    )
    reference = build_reference_manifest(ROWS, fanout)
    proofs = manifest.build_inclusion_proofs(tree)
    assert collect_proofs(proofs) == expected_proofs(ROWS, fanout)
    assert set(collect_tuples(tree.subroots)) == {
        (row[1], subroot, root) for row, _, subroot, root, _ in reference
    }
    recomputed_df = proofs.select(
        manifest.compute_root_from_proof(col("leaf"), col("proof")),
        manifest.proof_digest(col("proof")),
    )
    assert collect_multiset(recomputed_df) == Counter(
        (root, digest(*map("".join, proof))) for *_, root, proof in reference
    )


def test_leaf_edit_copies_only_ancestors_and_matches_full_rebuild(spark):
    docs = table(spark, ROWS, DOCUMENT_SCHEMA)
    tree = manifest.build_manifest(docs, manifest.MerkleLayout(fanout=3))
    edits = docs.filter("n_chars % 9 = 0").withColumn("edited", lit("new"))
    versions = manifest.apply_leaf_edits(tree, edits, {"text": "edited"})
    old_nodes = dict(collect_tuples(tree.nodes))
    new_nodes = dict(collect_tuples(manifest.get_copied_nodes(versions)))

    def traverse_preorder(node: str) -> list[str]:
        children = old_nodes.get(node) or new_nodes.get(node) or ""
        offsets = range(0, len(children), manifest.DIGEST_CHARS)
        return [
            node,
            *(
                descendant
                for offset in offsets
                for descendant in traverse_preorder(
                    children[offset : offset + manifest.DIGEST_CHARS]
                )
            ),
        ]

    versions_by_leaf = {version["leaf"]: version for version in collect_dicts(versions)}
    assert len(versions_by_leaf) == len(ROWS)
    for row in ROWS:
        version = versions_by_leaf[leaf_of(row)]
        if row[3] % 9:
            assert (
                version["verified"]
                and version["version_root"] == version["root"]
                and not version["copied"]
            )
            continue
        rebuilt = build_reference_manifest(
            [(*row[:4], "new") if other is row else other for other in ROWS], 3
        )
        reachable_nodes = traverse_preorder(version["version_root"])
        assert not version["verified"] and version["version_root"] == rebuilt[0][3]
        assert [
            node for node in reachable_nodes if node not in old_nodes | new_nodes
        ] == [entry[1] for entry in rebuilt]
        assert (
            sum(node in new_nodes for node in reachable_nodes)
            == len(version["copied"])
            == len(version["proof"])
        )


def test_handles_nulls_ties_duplicates_long_texts_and_column_conflicts(spark):
    duplicate_row = (1, "a", "xx", 1, "same")
    long_row = (2, "a", None, None, "long 🎁" * 300_000)
    rows = [
        *[duplicate_row] * 20,
        (1, "a", "xx", 1, "tie"),
        long_row,
        (None,) * 5,
        (None, None, None, None, ""),
    ]
    conflicting_columns = {
        name: lit(0)
        for name in ("group", "id", "digest", "position", "leaf", "root", "copy", "one")
    }
    docs = table(spark, rows, DOCUMENT_SCHEMA).withColumns(conflicting_columns)
    tree = manifest.build_manifest(docs)
    assert collect_proofs(manifest.build_inclusion_proofs(tree)) == expected_proofs(
        rows
    )

    edit_rows = [(*duplicate_row, "other")] * 2 + [
        (*long_row, None),
        (*long_row, "x"),
        (None,) * 6,
        (9, "a", "xx", 1, "unknown", "x"),
    ]
    versions = manifest.apply_leaf_edits(
        tree,
        table(spark, edit_rows, f"{DOCUMENT_SCHEMA}, new_leaf string"),
        {"text": "new_leaf"},
    )
    assert collect_multiset(versions.select("doc_id", "verified")) == {
        (1, False): 20,
        (1, True): 1,
        (2, False): 2,
        (None, True): 2,
    }


@pytest.mark.parametrize("rows", [[], ROWS[:1]], ids=["no rows", "one row"])
def test_handles_empty_and_single_row_input(spark, rows):
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    versions = manifest.apply_leaf_edits(manifest.build_manifest(docs), docs, {})
    assert collect_proofs(versions) == Counter(
        (row[0], *[leaf_of(row)] * 3) for row in rows
    )
    assert all(version["verified"] for version in collect_dicts(versions))
