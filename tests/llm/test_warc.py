"""Test replica audits on small WARC archives. All records and corruption are synthetic."""

import gzip
import hashlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random

import pytest

from cartlake.llm import warc
from tests.llm.texts import table
from tests.support.tables import collect_multiset, collect_dicts, collect_tuples

RECORD_SCHEMA = "replica string, archive string, offset long, length long, record_id string, target_uri string, digest binary"


def record(number: int, payload: bytes | None = None) -> bytes:
    payload = Random(number).randbytes(number * 7 % 300) if payload is None else payload
    headers = f"WARC-Record-ID: <urn:test:{number}>\r\nWARC-Target-URI: https://example.com/{number}"
    return (
        f"WARC/1.1\r\n{headers}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def write_replicas(base_dir: Path, **replicas: dict[str, bytes]) -> dict[str, str]:
    for replica, archives in replicas.items():
        (base_dir / f"{replica} copy").mkdir()
        for name, content in archives.items():
            (base_dir / f"{replica} copy" / name).parent.mkdir(exist_ok=True)
            (base_dir / f"{replica} copy" / name).write_bytes(content)
    return {replica: str(base_dir / f"{replica} copy") for replica in replicas}


@pytest.mark.parametrize("split_bytes", ["128m", "4k"])
def test_read_records_returns_correct_offsets_and_digests(
    spark, tmp_path, set_conf, split_bytes
):
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    records = [
        *map(record, range(60)),
        record(60, b"long " * 20_000),
        record(61, b"\r\n\r\nWARC-Record-ID: inner"),
    ]
    archives = {
        "2026/a+b c.warc": b"".join(records),
        "z.warc.gz": b"".join(map(gzip.compress, records)),
    }
    records_df = warc.read_records(
        spark, write_replicas(tmp_path, only=archives | {"empty.warc": b""})
    )
    file_sizes_df = records_df.filter("offset = -1").select("archive", "length")
    assert dict(collect_tuples(file_sizes_df)) == {
        name: len(content) for name, content in archives.items()
    } | {"empty.warc": 0}
    compressed_sizes_df = (
        records_df.filter("offset < -1").groupBy("archive").sum("length")
    )
    assert collect_tuples(compressed_sizes_df) == [
        ("z.warc.gz", len(archives["z.warc.gz"]))
    ]
    assert collect_multiset(records_df.filter("offset >= 0")) == Counter(
        (
            "only",
            name,
            offset,
            len(raw_record),
            f"<urn:test:{n}>",
            f"https://example.com/{n}",
            hashlib.sha256(raw_record).digest(),
        )
        for name in archives
        for n, (raw_record, offset) in enumerate(
            zip(records, accumulate(map(len, records), initial=0))
        )
    )


def test_audit_locates_each_corruption_type(spark, tmp_path):
    a, b, c = records = [record(number) for number in (10, 11, 12)]
    offset_b, offset_c = len(a), len(a + b)
    cases = {
        "intact": (a + b + c, []),
        "bit flipped": (
            a + b[:-9] + bytes([b[-9] ^ 1]) + b[-8:] + c,
            [("altered", offset_b)],
        ),
        "id damaged": (a + b.replace(b"urn", b"URN") + c, [("altered", offset_b)]),
        "start damaged": (
            a + b"X" + b[1:] + c,
            [("altered", 0), ("missing", offset_b)],
        ),
        "cut off": (a + b[:-20], [("altered", offset_b), ("missing", offset_c)]),
        "record lost": (a + c, [("missing", offset_b), ("moved", offset_c)]),
        "swapped": (b + a + c, [("moved", 0)]),
        "repeated": (a + b + c + a, [("unexpected", len(a + b + c))]),
        "junk first": (b"?" + a + b + c, [("unexpected", 0), ("moved", 0)]),
        "emptied": (
            b"",
            [("missing", 0), ("missing", offset_b), ("missing", offset_c)],
        ),
    }
    compressed = b"".join(map(gzip.compress, records))
    originals = dict.fromkeys(cases, a + b + c) | {"lost": a, "broken.gz": compressed}
    copies = {name: content for name, (content, _) in cases.items()} | {
        "stray": a,
        "broken.gz": compressed[:-30],
    }
    forest = warc.build_forest(
        warc.read_records(spark, write_replicas(tmp_path, good=originals, bad=copies)),
        64,
        2,
    )
    expected = [
        (name, *finding)
        for name, (_, findings) in cases.items()
        for finding in findings
    ]
    expected += [
        ("lost", "missing", 0),
        ("stray", "unexpected", 0),
        ("broken.gz", "missing", offset_c),
    ]
    assert collect_multiset(
        warc.audit_replica(forest, "good", "bad").select("archive", "status", "offset")
    ) == Counter(expected)
    assert collect_tuples(
        forest.roots.groupBy("archive", "root")
        .count()
        .filter("count = 2")
        .select("archive")
    ) == [("intact",)]


def run_audit(
    spark, base_dir: Path, archive_pairs: dict[str, tuple[bytes, bytes]]
) -> list[dict]:
    good, bad = (
        {
            name: pair[side]
            for name, pair in archive_pairs.items()
            if pair[side] is not None
        }
        for side in (0, 1)
    )
    forest = warc.build_forest(
        warc.read_records(spark, write_replicas(base_dir, good=good, bad=bad)), 512, 4
    )
    return collect_dicts(warc.build_audit_report(forest, "good", "bad"))


def test_audit_reports_any_byte_difference(spark, tmp_path):
    rng = Random(6)
    uncompressed = b"".join(map(record, range(5)))
    compressed = gzip.compress(uncompressed, mtime=0)
    archive_pairs = {
        "same.gz": (compressed, compressed),
        "equally broken.gz": (compressed[:-40], compressed[:-40]),
        "_empty": (b"", b""),
        "cut differently.gz": (compressed[:-2], compressed[:-3]),
        "no gzip.gz": (b"one thing", b"one other"),
        "another time.gz": (compressed, gzip.compress(uncompressed, mtime=1)),
        "ends in a mark": (uncompressed, uncompressed + b"WARC/1."),
        "lost and empty": (b"", None),
        "_hidden": (uncompressed, uncompressed[::-1]),
        ".kept/apart": (uncompressed, uncompressed),
    }
    for number in range(30):
        name, content = (
            (f"{number}.gz", compressed)
            if number % 2
            else (f"{number}.warc", uncompressed)
        )
        position = rng.choice([rng.randrange(len(content)), number // 2])
        replacement = rng.randbytes(rng.randint(0, 2))
        archive_pairs[name] = (
            content,
            content[:position] + replacement + content[position + 1 :],
        )
    report = run_audit(spark, tmp_path, archive_pairs)
    assert all(
        (row["status"] == "intact") == (row["good_root"] == row["bad_root"])
        for row in report
    )
    statuses = {row["archive"]: row["status"] for row in report}
    assert [statuses[name] for name in archive_pairs][:10] == ["intact"] * 3 + [
        "stored_differently"
    ] * 5 + ["unreadable"] * 2
    assert [*statuses.values()].count(
        "intact"
    ) == 3 and statuses.keys() == archive_pairs.keys()


def test_random_corruption_report_matches_record_by_record_comparison(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "8k")
    rng = Random(7)
    expected = []
    corrupted_archive = b""
    records = [
        record(n, b"about WARC/1.1 files " * (rng.randint(1, 2) if n % 99 else 900))
        for n in range(400)
    ]
    for number, (original, offset) in enumerate(
        zip(records, accumulate(map(len, records), initial=0))
    ):
        [replicated] = rng.choices(
            [original, b"", original[:-9] + b"?" + original[-8:], original[:-7]],
            [100, 1, 2, 1],
        )
        status = (
            "missing"
            if not replicated
            else (
                "altered"
                if replicated != original
                else "moved" if offset != len(corrupted_archive) else None
            )
        )
        if status == "moved" and expected[-1][0] == "moved":
            expected[-1][2] += len(original)
        elif status:
            expected.append([status, offset, len(original), f"<urn:test:{number}>"])
        corrupted_archive += replicated
    report = sorted(
        run_audit(spark, tmp_path, {"x": (b"".join(records), corrupted_archive)}),
        key=lambda row: row["offset"],
    )
    assert [
        [row[name] for name in ("status", "offset", "length", "record_id")]
        for row in report
    ] == expected
    assert {status for status, *_ in expected} == {
        "missing",
        "altered",
        "moved",
    } and len(expected) < 50


def test_audit_traverses_only_mismatched_subtrees(spark):
    rows = [
        (replica, "x", 10 * n, 10, None, None, b"same")
        for replica in "abc"
        for n in range(4096)
    ]
    rows[-1000] = (*rows[-1000][:-1], b"other")
    forest = warc.build_forest(
        table(spark, rows, RECORD_SCHEMA), leaf_bytes=40, fanout=4, height=4
    )
    assert [level.count() for level in forest.levels] == [
        3 * 1024,
        3 * 256,
        3 * 64,
        3 * 16,
        3,
    ]
    # Drop leaves under parents whose hashes match. An audit that compared every leaf would report these too.
    corrupted_leaves_df = forest.levels[0].filter("replica != 'b' OR node > 700")
    forest = warc.MerkleForest(
        forest.records, [corrupted_leaves_df, *forest.levels[1:]]
    )
    assert collect_tuples(warc.find_mismatched_leaves(forest, ["a", "b", "c"])) == [
        ("x", 774)
    ]
    assert collect_tuples(
        warc.audit_replica(forest, "a", "c").select("status", "offset")
    ) == [("altered", 30_960)]
    assert warc.audit_replica(forest, "a", "b").isEmpty()


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    rows = [("a", "x", 0, None, None, None, None)] * 2 + [
        ("b", "x", 0, None, None, None, None)
    ]
    rows += [
        ("a", "x", 9, 1, None, None, b"1"),
        ("b", "x", 9, 1, None, None, None),
        ("a", None, None, 1, "", "", b""),
    ]
    records_df = table(spark, rows, RECORD_SCHEMA).selectExpr(
        "*", "7 AS node", "8 AS parent", "9 AS status"
    )
    assert collect_tuples(
        warc.audit_replica(warc.build_forest(records_df, height=1), "a", "b")
    ) == [("x", "altered", 9, 1, None, None)]


def test_empty_replicas_have_no_findings(spark, tmp_path):
    forest = warc.build_forest(
        warc.read_records(spark, write_replicas(tmp_path, good={}, bad={}))
    )
    assert (
        forest.roots.isEmpty() and warc.audit_replica(forest, "good", "bad").isEmpty()
    )
