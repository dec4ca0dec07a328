"""Pure-Python reference implementation of the Merkle manifest, built level by level."""

from collections import defaultdict
from hashlib import sha256

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each input node's proof path: its left and right siblings at every level."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for path, position in zip(paths, positions):
            start = position - position % fanout
            path.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fanout]),
                )
            )
        nodes = [
            digest(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], paths


def build_reference_manifest(rows: list[tuple], fanout: int = 16) -> list[tuple]:
    """Return (row, leaf hash, subroot, root, inclusion proof) for each `DOCUMENT_SCHEMA` row."""
    rows_by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        rows_by_source[row[1]].append(row)
    sorted_groups = [
        rows_by_source[source]
        for source in sorted(
            rows_by_source,
            key=lambda source: (source is not None, (source or "").encode()),
        )
    ]
    subtrees = [
        build_merkle_tree([*map(leaf_of, group)], fanout) for group in sorted_groups
    ]
    root, subroot_paths = (
        build_merkle_tree([subroot for subroot, _ in subtrees], fanout)
        if rows
        else (None, [])
    )
    return [
        (row, leaf_of(row), subroot, root, path + subroot_path)
        for group, (subroot, paths), subroot_path in zip(
            sorted_groups, subtrees, subroot_paths
        )
        for row, path in zip(group, paths)
    ]
