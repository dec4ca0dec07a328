"""Tests for sketch-based set differences against exact Python set differences."""

from random import Random

import pytest
from pyspark.sql.functions import lit, nullif, size
from xxhash import xxh64_digest

from cartlake.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
)
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, table
from tests.support.tables import collect_tuples

PAIR_SCHEMA = "doc_id long, old string, new string"


def plain_digests(text: str | None) -> set[int]:
    distinct_lines = {
        line.strip(" \t\x0b\x0c\r") for line in (text or "").split("\n")
    } - {""}
    return {
        int.from_bytes(xxh64_digest(line.encode(), seed=42), signed=True)
        for line in distinct_lines
    }


def lines(*numbers: int) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_compare_versions_decodes_differences_of_any_size(spark):
    rng = Random(2)
    pairs = [
        (lines(*range(20_000)), lines(*range(3, 20_002))),
        (lines(*range(3000)), lines(*range(2000, 6000))),
    ]
    pairs += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    pairs += [
        tuple(lines(*rng.choices(range(n, 2 * n), k=n)) for _ in "ab")
        for n in range(1, 120)
    ]
    actual = collect_by_id(
        compare_versions(
            table(spark, [(n, *pair) for n, pair in enumerate(pairs)], PAIR_SCHEMA),
            "old",
            "new",
        )
    )
    for doc_id, pair in enumerate(pairs):
        old, new = map(plain_digests, pair)
        row = actual[doc_id]
        assert (row["decoded"], row["removed"], row["added"]) == (
            True,
            sorted(old - new),
            sorted(new - old),
        )
        assert row["likeness"] == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row["old_fingerprint"] == row["new_fingerprint"]) == (old == new)
        assert len(row["old_fingerprint"].split()) <= 3 * DEFAULT_WIDTH
    assert actual[0]["width"] == DEFAULT_WIDTH < actual[1]["width"]


def test_stored_fingerprints_decode_small_differences_and_flag_large_ones(spark):
    rows = [
        (0, lines(*range(500)), lines(*range(1, 500), 777)),
        (1, lines(*range(500)), None),
        (2, None, ""),
    ]
    fingerprints_df = table(spark, rows, PAIR_SCHEMA).select(
        "doc_id", fingerprint("old").alias("a"), fingerprint("new").alias("b")
    )
    diff_df = compare_fingerprints(
        fingerprints_df.withColumn("a", nullif("a", lit(""))), "a", "b"
    )
    assert collect_tuples(
        diff_df.orderBy("doc_id").select("decoded", "removed", "added", "likeness")
    ) == [
        (True, [*plain_digests(lines(0))], [*plain_digests(lines(777))], 499 / 501),
        (False, None, None, None),
        (True, [], [], 1.0),
    ]


def test_handles_duplicates_column_conflicts_and_empty_input(spark):
    pairs_df = table(
        spark,
        [("a\nb", "b", "stale", 5)] * 2,
        "new string, old string, likeness string, outcome int",
    )
    diff_df = compare_versions(pairs_df, "new", "old", width=1)
    assert (
        collect_tuples(diff_df.select("old", "outcome", size("removed"), "likeness"))
        == [("b", 5, 1, 0.5)] * 2
    )
    assert compare_versions(pairs_df.limit(0), "old", "new").isEmpty()
    with pytest.raises(ValueError, match="width"):
        fingerprint("old", width=0)
