"""Test control totals against a pure-Python reference and deliberately corrupted files. All data is synthetic."""

import json
import shutil
from pathlib import Path
from random import Random
from zlib import crc32

import pytest

from cartlake.jobs import exports, imports
from cartlake.model import feeds
from cartlake.sources import control
from cartlake.sources.control import ControlTotalsMismatchError
from cartlake.sources.delivery import read_delivery
from cartlake.sources.filesystem import Folder
from cartlake.sources.store import Store
from tests.support.tables import collect_dicts, collect_tuples

PRODUCTS_CSV = "".join(
    f'{number},1,Ünï {number},"two\nlines",1,1,,\r\n' for number in range(1, 21)
).encode()


def reference_control_totals(file_name: str, content: bytes) -> dict:
    lines = content.removesuffix(b"\n").split(b"\n") if content else []
    return {
        "file": file_name,
        "lines": len(lines),
        "bytes": sum(map(len, lines)),
        "checksum": sum(map(crc32, lines)),
    }


def write_files(directory: Path, files: dict[str, bytes]) -> str:
    directory.mkdir()
    for name, content in files.items():
        (directory / name).write_bytes(content)
    return str(directory)


def test_control_totals_match_reference_across_input_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "256")
    files = {
        "a b+c%.csv": PRODUCTS_CSV,
        "open": b"no\n\nlast feed",
        "blank": b"\n",
        "noise": Random(1).randbytes(2000),
    }
    actual = collect_dicts(
        control.compute_control_totals(
            spark, write_files(tmp_path / "feed", files | {"empty": b""})
        )
    )
    assert {row["file"]: row for row in actual} == {
        name: reference_control_totals(name, files[name]) for name in files
    }


def test_classifies_each_mismatch_type_and_ignores_intact_files(spark, tmp_path):
    sent_files = dict.fromkeys(
        [
            "whole",
            "lost",
            "emptied",
            "at a record",
            "in a record",
            "flipped",
            "doubled",
        ],
        PRODUCTS_CSV,
    )
    received_files = {
        "whole": PRODUCTS_CSV,
        "emptied": b"",
        "at a record": PRODUCTS_CSV[: PRODUCTS_CSV.index(b"20,1,")],
        "in a record": PRODUCTS_CSV[:-5],
        "flipped": PRODUCTS_CSV.replace(b"17,1,", b"17,3,"),
        "doubled": PRODUCTS_CSV * 2,
        "stale": PRODUCTS_CSV,
    }
    expected_df = control.compute_control_totals(
        spark, write_files(tmp_path / "sent", sent_files)
    )
    actual_df = control.compute_control_totals(
        spark, write_files(tmp_path / "arrived", received_files)
    )
    assert dict(
        collect_tuples(control.find_mismatched_files(expected_df, actual_df))
    ) == {
        **dict.fromkeys(["lost", "emptied"], "missing"),
        **dict.fromkeys(["at a record", "in a record"], "cut off"),
        **dict.fromkeys(["flipped", "doubled"], "altered"),
        "stale": "unexpected",
    }


def test_file_truncated_at_record_boundary_leaves_table_unchanged(
    spark, tmp_path, output_dir
):
    (tmp_path / "products.csv").write_bytes(PRODUCTS_CSV)
    (tmp_path / "products.csv.control").write_text(
        json.dumps(reference_control_totals("products.csv", PRODUCTS_CSV))
    )
    imports.import_products_csv(spark, tmp_path, output_dir=output_dir)
    (tmp_path / "products.csv").write_bytes(PRODUCTS_CSV[: PRODUCTS_CSV.index(b"3,1,")])
    with pytest.raises(ControlTotalsMismatchError, match="products.csv is cut off"):
        imports.import_products_csv(spark, tmp_path, output_dir=output_dir)
    assert Store(spark, output_dir).read("table/products").count() == 20


def test_copied_export_includes_control_totals(
    spark, awkward_dir, output_dir, tmp_path
):
    feed = feeds.CATALOG_DOCUMENTS
    exports.export_json_documents(spark, awkward_dir, output_dir=output_dir)
    (export_uri,) = Store(spark, output_dir).tables[f"export/{feed.name}"].folders
    copy_dir = shutil.copytree(Path.from_uri(export_uri), tmp_path / feed.name)
    control.validate_control_totals(spark, Folder(spark, tmp_path), feed.name)
    largest_file = max(copy_dir.glob("*.json"), key=lambda part: part.stat().st_size)
    largest_file.write_bytes(
        b"".join(largest_file.read_bytes().splitlines(keepends=True)[:-1])
    )
    with pytest.raises(
        ControlTotalsMismatchError, match=f"{largest_file.name} is cut off"
    ):
        read_delivery(spark, str(tmp_path), [feed])
