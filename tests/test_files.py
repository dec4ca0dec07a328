"""Test file ingestion and export round trips. All malformed lines are synthetic."""

import csv
import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from cartlake.jobs import exports, imports
from cartlake.model import feeds, fields
from cartlake.sources import delivery
from cartlake.sources.delivery import read_delivery
from cartlake.sources.store import Store
from tests.support.plain_records import judge_all
from tests.support.tables import collect_multiset, read_rows, collect_tuples

CSV_RECORDS = [
    "category_id,category_name,parent_category_id,description\r",
    '1,plain,,"one, line"\r',
    '2,broken,,"over\r\nthree ""quoted""\nlines"\r',
    '3,5" stray,,quote',
    '4,"two\nfields",,"with\n\nbreaks"',
    '5,never,,"closed',
    "6,innocent,,",
    '7,next,,"real\nrecord"',
    '8,both,,"\n"',
    '9,ways,,"a,\n,"',
    "10,Ünï 🎁,,back\\slash",
]
DOCUMENTS = [
    {
        "product_id": 1,
        "category": 'a, "b" ]}',
        "attributes": {"x": [1, {"y": "\\"}], "z": 1.0},
        "tags": [",", '\\"'],
    },
    7,
    {"product_id": 2, "category": "[{", "attributes": {}},
    [],
    {
        "product_id": 3,
        "category": "é",
        "attributes": {"deep": [[[], []]]},
        "variants": [{}],
    },
]


@pytest.fixture
def tiny_splits(set_conf, many_slices, monkeypatch):
    monkeypatch.setattr(delivery, "_PIECES_PER_TASK", 3)
    set_conf("spark.sql.files.maxPartitionBytes", "64")


def read_raw_texts(spark, input_dir: Path, feed) -> list[str]:
    return [
        row.raw_text
        for row in read_delivery(spark, str(input_dir), [feed])
        .orderBy("record_no")
        .collect()
    ]


def list_exported_files(spark, output_dir: str, feed) -> list[Path]:
    return sorted(
        map(
            Path.from_uri,
            Store(spark, output_dir).read(f"export/{feed.name}").inputFiles(),
        )
    )


@pytest.mark.usefixtures("tiny_splits")
def test_reads_csv_records_across_splits_and_isolates_unbalanced_quotes(
    spark, tmp_path
):
    (tmp_path / "categories.csv").write_text(
        "\n".join(CSV_RECORDS) + "\n", "utf-8", newline=""
    )
    assert read_raw_texts(spark, tmp_path, feeds.CATEGORIES) == CSV_RECORDS


@pytest.mark.usefixtures("tiny_splits")
def test_reads_json_array_elements_across_splits_and_files(spark, tmp_path):
    feed_dir = tmp_path / "product_catalog.json"
    feed_dir.mkdir()
    (feed_dir / "a.json").write_text(json.dumps(DOCUMENTS))
    (feed_dir / "b.json").write_text(" [ ]\n")
    (feed_dir / "c d.json").write_text(
        json.dumps(DOCUMENTS, indent=2, ensure_ascii=False) + "\n", "utf-8"
    )
    assert [
        json.loads(text)
        for text in read_raw_texts(spark, tmp_path, feeds.CATALOG_DOCUMENTS)
    ] == DOCUMENTS * 2


@pytest.mark.parametrize(
    "content",
    [json.dumps(DOCUMENTS), "\n".join(map(json.dumps, DOCUMENTS))],
    ids=["array", "lines"],
)
def test_imports_documents_from_json_array_or_json_lines(spark, tmp_path, content):
    (tmp_path / "product_catalog.json").write_text(content)
    imported_df = imports.import_catalog_documents(spark, tmp_path).select(
        "product_id", "record_no", "attribute_count"
    )
    assert sorted(collect_tuples(imported_df)) == [(1, 1, 2), (2, 3, 0), (3, 5, 1)]


@pytest.mark.usefixtures("tiny_splits")
def test_detects_json_format_from_whole_file_structure(spark, tmp_path):
    lines = [json.dumps(document) for document in DOCUMENTS]
    jsonl_files = [
        ["[1,2]", *lines],
        ["[1,2]", *lines, "[3]"],
        ["[1,2", *lines],
        ["[]", "[]"],
        ["[1] 2"],
        lines,
    ]
    (feed_dir := tmp_path / "product_catalog.json").mkdir()
    (feed_dir / "array.json").write_text(
        f"\ufeff{' ' * 5000}{json.dumps(DOCUMENTS)}", "utf-8"
    )
    for index, content in enumerate(jsonl_files):
        (feed_dir / f"lines-{index}.json").write_text("\n".join(content) + "\n")
    actual = [
        text.strip()
        for text in read_raw_texts(spark, tmp_path, feeds.CATALOG_DOCUMENTS)
    ]
    assert actual == [line for content in [lines, *jsonl_files] for line in content]


@pytest.mark.parametrize("indent", [None, 2])
def test_truncated_json_array_raises_and_preserves_stored_collection(
    spark, tmp_path, output_dir, indent
):
    content = json.dumps(DOCUMENTS, indent=indent)
    file = tmp_path / "product_catalog.json"
    file.write_text(content)
    imports.import_catalog_documents(spark, tmp_path, output_dir=output_dir)
    file.write_text(content[:-20])
    with pytest.raises(ValueError, match="cut off in .*product_catalog.json"):
        imports.import_catalog_documents(spark, tmp_path, output_dir=output_dir)
    assert Store(spark, output_dir).read("collection/product_catalog").count() == 3


def test_preserves_valid_lines_between_two_unbalanced_quotes(spark, tmp_path):
    valid_lines = [f"{n},1,n{n},,1,1,," for n in (2, 3, 4, 5, 6, 8)]
    (tmp_path / "products.csv").write_text(
        "\n".join(
            ['1,1,n1,"cut off', *valid_lines[:5], '7,1,TV 55",,1,1,,', valid_lines[5]]
        )
    )
    imported_df = imports.import_products_csv(spark, tmp_path).select(
        "product_id", "record_no"
    )
    assert sorted(collect_tuples(imported_df)) == [(n, n) for n in (2, 3, 4, 5, 6, 8)]


def test_reassembles_record_with_over_a_million_fragments(spark, tmp_path):
    csv_record = '1,a,,"' + "\n" * 1_000_100 + '"'
    json_record = '{"tags":[' + "0," * 1_000_100 + "0]}"
    (tmp_path / "categories.csv").write_text(csv_record)
    (tmp_path / "product_catalog.json").write_text(f"[{json_record},{{}}]")
    records_df = read_delivery(
        spark, str(tmp_path), [feeds.CATEGORIES, feeds.CATALOG_DOCUMENTS]
    )
    assert sorted(collect_tuples(records_df.select("record_no", "raw_text"))) == [
        (1, csv_record),
        (2, json_record),
        (3, "{}"),
    ]


def test_import_from_files_matches_import_from_table(spark, sample_dir, tmp_path):
    records = {
        record["record_no"]: record
        for record in read_rows(sample_dir, "inbound_records")
    }
    validation_results = judge_all(list(records.values()))
    for feed in (*feeds.CSV_FEEDS, feeds.CATALOG_DOCUMENTS):
        lines = [
            records[result.record_no]["raw_text"] or ""
            for result in validation_results
            if result.feed is feed
        ]
        (tmp_path / feed.name).write_text("\n".join(lines), "utf-8", newline="")
    # A JSON array cannot hold malformed records, so write those to a separate JSON Lines file.
    events = {"array": [], "lines": []}
    for result in validation_results:
        if result.feed is feeds.EVENT_DOCUMENTS:
            events["lines" if result.verdict == "malformed" else "array"].append(
                records[result.record_no]["raw_text"] or ""
            )
    (feed_dir := tmp_path / feeds.EVENT_DOCUMENTS.name).mkdir()
    (feed_dir / "array").write_text(f"[{','.join(events['array'])}]", "utf-8")
    (feed_dir / "lines").write_text("\n".join(events["lines"]), "utf-8")
    assert collect_multiset(
        imports.setup_and_import(spark, tmp_path)
    ) == collect_multiset(imports.setup_and_import(spark, sample_dir))


def test_reports_missing_files_before_loading(spark, tmp_path):
    (tmp_path / "users.csv").touch()
    with pytest.raises(FileNotFoundError, match="addresses.csv, categories.csv"):
        imports.import_csv_tables(spark, tmp_path)


def read_flattened_rows(shop_dir: Path) -> dict[str, list[dict]]:
    users, orders, return_items = (
        read_rows(shop_dir, name)
        for name in ("shop_users", "shop_orders", "return_items")
    )
    items_with_status = [row | {"status": row["return_status"]} for row in return_items]
    return_headers = {
        tuple(row[name] for name in feeds.RETURNS.columns) for row in items_with_status
    }
    return {
        **{
            name: read_rows(shop_dir, name)
            for name in ("categories", "products", "carts", "cart_items", "order_items")
        },
        "users": users,
        "addresses": [
            user | address
            for user in users
            for address in user["addresses"] or []
            if address
        ],
        "sessions": read_rows(shop_dir, "user_sessions"),
        "orders": orders,
        "payments": [
            order | payment
            for order in orders
            for payment in order["payments"] or []
            if payment
        ],
        "returns": [
            dict(zip(feeds.RETURNS.columns, header)) for header in return_headers
        ],
        "return_items": return_items,
    }


def format_csv_value(value) -> str:
    return (
        ""
        if value is None
        else f"{value:%Y-%m-%d %H:%M:%S}" if isinstance(value, datetime) else str(value)
    )


@pytest.mark.parametrize("shop", ["awkward_dir", "sample_dir"])
def test_csv_exports_are_lossless(request, spark, shop, output_dir):
    shop_dir = request.getfixturevalue(shop)
    metrics = {
        row[0]: row[1:]
        for row in collect_tuples(
            exports.export_csv_tables(spark, shop_dir, output_dir=output_dir)
        )
    }
    flat_tables = read_flattened_rows(shop_dir)
    for feed in feeds.CSV_FEEDS:
        expected = [
            tuple(format_csv_value(row[name]) for name in feed.columns)
            for row in flat_tables[feed.table_name]
        ]
        actual = Counter()
        for file in list_exported_files(spark, output_dir, feed):
            with file.open(encoding="utf-8", newline="") as csv_file:
                header, *records = csv.reader(csv_file, strict=True)
            assert header == feed.columns
            actual.update(map(tuple, records))
        assert actual == Counter(expected)
        text_indices = [
            index
            for index, field in enumerate(feed.fields)
            if field.kind == fields.TEXT
        ]
        char_count = sum(len(row[index]) for row in expected for index in text_indices)
        assert metrics[feed.table_name] == (
            len(expected),
            sum(row.count("") for row in expected),
            char_count,
        )


def test_exported_csv_can_be_reimported(spark, awkward_dir, output_dir, tmp_path):
    exports.export_csv_tables(spark, awkward_dir, output_dir=output_dir)
    content = b"".join(
        file.read_bytes()
        for file in list_exported_files(spark, output_dir, feeds.PRODUCTS)
    )
    (tmp_path / "products.csv").write_bytes(content)
    columns = feeds.PRODUCTS.columns[:6]
    source_rows = read_rows(awkward_dir, "products")
    assert collect_multiset(
        imports.import_products_csv(spark, tmp_path).select(*columns)
    ) == Counter(
        tuple(None if row[name] == "" else row[name] for name in columns)
        for row in source_rows
    )


def test_export_replaces_previous_export_and_logs_output_paths(
    spark, awkward_dir, empty_dir, output_dir, caplog
):
    exports.export_json_documents(spark, awkward_dir, output_dir=output_dir)
    previous_dirs = [
        folder
        for table in Store(spark, output_dir).tables.values()
        for folder in table.folders
    ]
    with caplog.at_level("INFO", "cartlake"):
        metrics_df = exports.export_json_documents(
            spark, empty_dir, output_dir=output_dir
        )
    store = Store(spark, output_dir)
    assert set(collect_tuples(metrics_df.select("documents"))) == {
        (0,)
    } and store.unused_folders() == sorted(previous_dirs)
    assert all(table.folders[0] in caplog.text for table in store.tables.values())


def drop_nulls(value):
    if isinstance(value, dict):
        return {
            name: drop_nulls(item) for name, item in value.items() if item is not None
        }
    return [drop_nulls(item) for item in value] if isinstance(value, list) else value


def to_catalog_document(row: dict) -> dict:
    try:
        attributes = json.loads(row["attributes"] or "")
    except ValueError:
        attributes = None
    document = drop_nulls(row | {"attributes": None})
    return (
        document | {"attributes": attributes}
        if isinstance(attributes, dict)
        else document
    )


def to_event_document(row: dict) -> dict:
    timestamp = row["event_time"] and f"{row['event_time']:%Y-%m-%dT%H:%M:%S.%fZ}"
    data = {"product_id": row["product_id"], **(row["payload"] or {})}
    field_values = row | {"timestamp": timestamp, "data": data}
    return drop_nulls(
        {name: field_values[name] for name in feeds.EVENT_DOCUMENTS.columns}
    )


def test_json_exports_are_lossless(spark, awkward_dir, output_dir):
    def read_exported(feed) -> list[dict]:
        files = list_exported_files(spark, output_dir, feed)
        return [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]

    metrics = collect_tuples(
        exports.export_json_documents(spark, awkward_dir, output_dir=output_dir)
    )
    catalog = [
        to_catalog_document(row) for row in read_rows(awkward_dir, "product_catalog")
    ]
    events = list(
        {
            row["event_id"]: to_event_document(row)
            for row in read_rows(awkward_dir, "user_events")
        }.values()
    )
    assert {d["product_id"]: d for d in read_exported(feeds.CATALOG_DOCUMENTS)} == {
        d["product_id"]: d for d in catalog
    }
    assert Counter(map(json.dumps, read_exported(feeds.EVENT_DOCUMENTS))) == Counter(
        map(json.dumps, events)
    )
    assert len(metrics) == 17
    for collection, path, document_count, non_null_count in metrics:
        expected, (parent, _, name) = (
            catalog if collection == "product_catalog" else events
        ), path.rpartition(".")
        assert (document_count, non_null_count) == (
            len(expected),
            sum(name in (d[parent] if parent else d) for d in expected),
        )
