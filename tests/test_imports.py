"""Test imports and data quality checks against a pure-Python reference validator. All corrupt records are synthetic."""

import json
from collections import Counter, defaultdict
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from cartlake.jobs import imports, quality, reports
from cartlake.jobs.orders import reprice_orders
from cartlake.jobs.report_run import REPORTS, run_all_reports, setup_then_reports
from cartlake.jobs.upkeep import delete_dormant_users
from cartlake.model import feeds
from cartlake.operators import relational
from cartlake.operators.records import ValidatedBatch, validate_records
from cartlake.registry import get_reference_sql
from cartlake.sources.shop import Shop
from cartlake.sources.store import Replace, Store
from tests.support.plain_records import FEEDS, accepted, judge_all
from tests.support.tables import (
    parse_utc,
    collect_multiset,
    collect_dicts,
    query_duckdb,
    make_raw_records,
    read_rows,
    collect_tuples,
    write_shop,
)

CSV_FIELDS = [
    *(
        "",
        '""',
        " ",
        "0",
        "-0",
        "007",
        "+1",
        "1.",
        "1.5",
        "1.505",
        "1e3",
        "٣",
        '"1\n"',
        "2147483648",
        "9" * 19,
    ),
    *(
        "99999999.99",
        "100000000",
        "TRUE",
        "yes",
        " mobile",
        "Mobile",
        '"a ""b"", c"',
        'a"b',
        '"a"b',
        '"open',
        "a\rb",
    ),
    *(
        "2025-02-29 00:00:00",
        "2024-02-29 23:59:59",
        "2025-01-01 24:00:00",
        "2025-01-01T00:00:00",
        "2025-1-1",
    ),
    *(
        "0000-01-01",
        "1582-10-10",
        "🎁" * 4,
        "🎁" * 5,
        "x" * 256,
        "back\\slash",
        '"' + 'long, ""text"" ' * 3000 + '"',
    ),
]
JSON_VALUES = [
    *(
        None,
        True,
        "",
        "7",
        7,
        7.0,
        0,
        -1,
        0.15,
        1.255,
        2**31,
        2**63,
        10**8,
        [],
        [None],
        [{}],
        {},
        {"product_id": "1"},
    ),
    *(
        "2026-02-30T00:00:00",
        "2026-02-28 10:00:00",
        "2026-02-28T23:00:00.123456-05:30",
        "2026-02-28T10:00:00.1234567",
    ),
    *(
        "12345",
        "cancelled",
        float("nan"),
        [{"product_id": 1, "quantity": 0}],
        {"results_count": 2**31},
    ),
]


def corrupt_record(record: dict, rng: Random) -> str | None:
    text = record["raw_text"] or ""
    feed = FEEDS[record["feed"]]
    if rng.random() < 0.1:
        suffixed_texts = (text + "\r", text + "\n", text + ",")
        return rng.choice(
            [None, "", *suffixed_texts, " " + text, text + text, text + "]", text[:-2]]
        )
    if feed.is_csv:
        parts = text.split(",")
        index = rng.randrange(len(parts))
        parts[index] = rng.choice(
            [*CSV_FIELDS, parts[index].upper(), f'"{parts[index]}"', f"0{parts[index]}"]
        )
        return ",".join(parts)
    try:
        return json.dumps(
            {**json.loads(text), rng.choice(feed.columns): rng.choice(JSON_VALUES)}
        )
    except (TypeError, ValueError):
        return text


@pytest.fixture(scope="module")
def delivery(sample_dir, tmp_path_factory) -> Path:
    """Write the sample records and a corrupted copy of each, with record numbers in random order."""
    rng = Random(11)
    originals = read_rows(sample_dir, "inbound_records")
    records = originals + [
        record | {"raw_text": corrupt_record(record, rng)} for record in originals
    ]
    record_nos = rng.sample(range(-(10**6), 10**12), len(records))
    renumbered = [
        record | {"record_no": record_no}
        for record, record_no in zip(records, record_nos)
    ]
    return write_shop(tmp_path_factory.mktemp("delivery"), inbound_records=renumbered)


@pytest.fixture(scope="module")
def judged(delivery):
    return judge_all(read_rows(delivery, "inbound_records"))


def list_partition_folders(spark, output_dir: str, table: str) -> set[str]:
    return {
        Path(file).parent.name
        for file in Store(spark, output_dir).read(table).inputFiles()
    }


def test_validation_matches_reference_for_all_feeds(spark, delivery, judged):
    all_feeds = list(FEEDS.values())
    rejected = collect_dicts(
        ValidatedBatch(Shop(spark, delivery).records(all_feeds), all_feeds).rejected()
    )
    assert {row["record_no"]: row["verdict"] for row in rejected} == {
        record.record_no: record.verdict for record in judged if record.verdict
    }
    assert all(row["reason"] for row in rejected)


def test_csv_import_reconciles_record_counts_and_is_idempotent(
    spark, delivery, judged, output_dir
):
    verdict_counts = Counter((record.feed, record.verdict) for record in judged)
    counts_by_table = {
        feed.table_name: [
            verdict_counts[feed, verdict]
            for verdict in ("header", "malformed", "invalid", "repeated", None)
        ]
        for feed in feeds.CSV_FEEDS
    }
    expected = Counter((name, sum(row), *row) for name, row in counts_by_table.items())
    for _ in range(2):
        assert (
            collect_multiset(
                imports.import_csv_tables(spark, delivery, output_dir=output_dir)
            )
            == expected
        )
    assert all(all(row) for row in counts_by_table.values())


@pytest.mark.parametrize(
    ("job", "feed", "folder"),
    [
        (imports.import_products_csv, feeds.PRODUCTS, "category_id=1"),
        (imports.import_carts_csv, feeds.CARTS, "created_month=2026-02"),
    ],
    ids=["products", "carts"],
)
def test_imported_rows_are_typed_and_partitioned(
    spark, delivery, judged, output_dir, job, feed, folder
):
    expected = Counter(
        (*record.values.values(), record.record_no) for record in accepted(judged, feed)
    )
    assert collect_multiset(job(spark, delivery, output_dir=output_dir)) == expected
    assert folder in list_partition_folders(
        spark, output_dir, f"table/{feed.table_name}"
    )


def test_product_import_loads_valid_rows_and_quarantines_rejects(
    spark, tmp_path, output_dir
):
    raw_texts = [
        "product_id,category_id,product_name,description,base_price,stock_quantity,created_at,updated_at\r",
        "7,,Lamp,,1.999,1,,",
        '7,,"a ""x"", b"," two\nlines \\",14.3,-2,2026-01-31 23:59:59,\r',
        "007,1,Again,,1,1,,",
        '8,1,5" nail,,1,1,,',
    ]
    shop_dir = write_shop(
        tmp_path, inbound_records=make_raw_records("products.csv", raw_texts)
    )
    assert collect_tuples(
        imports.import_products_csv(spark, shop_dir, output_dir=output_dir)
    ) == [
        (
            7,
            None,
            'a "x", b',
            " two\nlines \\",
            Decimal("14.30"),
            -2,
            parse_utc("2026-01-31T23:59:59"),
            None,
            3,
        )
    ]
    quarantine_df = (
        Store(spark, output_dir).read("quarantine/products").orderBy("record_no")
    )
    assert collect_tuples(quarantine_df.select("raw_text", "verdict", "reason")) == [
        (raw_texts[0], "header", "header"),
        (raw_texts[1], "invalid", "base_price: type"),
        (raw_texts[3], "repeated", "product_id: repeated"),
        (raw_texts[4], "malformed", "broken quoting"),
    ]


def test_catalog_import_preserves_semi_structured_fields(
    spark, delivery, judged, output_dir
):
    def get_typed_field(parent, name: str, expected_type: type):
        return (
            parent[name]
            if isinstance(parent, dict) and isinstance(parent.get(name), expected_type)
            else None
        )

    documents = {
        record.record_no: record.values
        for record in accepted(judged, feeds.CATALOG_DOCUMENTS)
    }
    assert collect_multiset(
        imports.import_catalog_documents(spark, delivery, output_dir=output_dir)
    ) == Counter(
        (
            document["product_id"],
            record_no,
            document["category"],
            len(document["attributes"]),
            get_typed_field(document["attributes"], "material", str),
            get_typed_field(document["attributes"], "noise_cancellation", bool),
            get_typed_field(document["attributes"].get("dimensions"), "height", str),
            *(
                None if document[name] is None else len(document[name])
                for name in ("variants", "tags")
            ),
        )
        for record_no, document in documents.items()
    )
    stored_df = Store(spark, output_dir).read("collection/product_catalog")
    for record_no, text in collect_tuples(
        stored_df.selectExpr("record_no", "to_json(struct(attributes, variants, tags))")
    ):
        stored_fields = json.loads(text, parse_float=Decimal)
        assert all(
            stored_fields.get(name) == documents[record_no][name]
            for name in ("attributes", "variants", "tags")
        )


def test_event_documents_are_typed_and_partitioned_by_month(
    spark, delivery, judged, output_dir
):
    data_fields = ["product_id", *(field.name for field in feeds.EVENT_PAYLOAD)]
    expected = Counter(
        (
            record.record_no,
            *(record.values[name] for name in ("user_id", "event_type", "timestamp")),
            (
                f"{record.values['timestamp']:%Y-%m}"
                if record.values["timestamp"]
                else "none"
            ),
            *(record.values[name] for name in ("session_id", "device_type")),
            *((record.values["data"] or {}).get(name) for name in data_fields),
        )
        for record in accepted(judged, feeds.EVENT_DOCUMENTS)
    )
    assert (
        collect_multiset(
            imports.import_event_documents(spark, delivery, output_dir=output_dir)
        )
        == expected
    )
    expected_partitions = {f"event_month={row[4]}" for row in expected}
    assert (
        list_partition_folders(spark, output_dir, "collection/user_events")
        == expected_partitions
    )


def test_setup_derives_graph_and_cache_from_imported_rows(spark, delivery, judged):
    def get_rows_by_id(feed) -> dict:
        return {
            record.values[feed.columns[0]]: record.values
            for record in accepted(judged, feed)
        }

    users, products, categories, orders = map(
        get_rows_by_id, (feeds.USERS, feeds.PRODUCTS, feeds.CATEGORIES, feeds.ORDERS)
    )
    order_items = get_rows_by_id(feeds.ORDER_ITEMS).values()
    purchases = {
        (orders[item["order_id"]]["user_id"], item["product_id"])
        for item in order_items
        if item["order_id"] in orders
    }
    assert set(collect_tuples(imports.setup_and_import(spark, delivery))) == {
        *(
            ("table", feed.table_name, len(accepted(judged, feed)))
            for feed in feeds.CSV_FEEDS
        ),
        *(
            ("collection", feed.table_name, len(accepted(judged, feed)))
            for feed in feeds.DOCUMENT_FEEDS
        ),
        ("graph", "User", len(users)),
        ("graph", "Product", len(products)),
        ("graph", "Category", len(categories)),
        (
            "graph",
            "BELONGS_TO",
            sum(product["category_id"] in categories for product in products.values()),
        ),
        (
            "graph",
            "PURCHASED",
            sum(user in users and product in products for user, product in purchases),
        ),
        (
            "cache",
            "sessions",
            len(
                {
                    s["user_id"]
                    for s in get_rows_by_id(feeds.SESSIONS).values()
                    if s["status"] == "active"
                }
            ),
        ),
    }


def test_setup_commits_nothing_when_last_stage_fails(
    spark, sample_dir, output_dir, monkeypatch
):
    original_write = Replace.write

    def fail_on_cache_write(change, folder, current=None):
        if "/cache.sessions/" in folder:
            raise OSError("disk full")
        return original_write(change, folder, current)

    monkeypatch.setattr(Replace, "write", fail_on_cache_write)
    with pytest.raises(OSError, match="disk full"):
        setup_then_reports(spark, sample_dir, output_dir=output_dir)
    assert Store(spark, output_dir).tables == {}


def test_reports_run_on_imported_shop(spark, delivery, judged, output_dir):
    row_counts = dict(
        collect_tuples(imports.import_shop(spark, delivery, output_dir=output_dir))
    )
    assert row_counts["user_events"] == len(accepted(judged, feeds.EVENT_DOCUMENTS))
    assert row_counts == dict(
        collect_tuples(quality.table_row_counts(spark, output_dir))
    )
    for name in row_counts:
        assert (
            Shop(spark, output_dir).table(name).dtypes
            == Shop(spark, delivery).table(name).dtypes
        )
    user_ids = {record.values["user_id"] for record in accepted(judged, feeds.USERS)}
    order_ids = {
        record.values["order_id"]
        for record in accepted(judged, feeds.ORDERS)
        if record.values["user_id"] in user_ids
    }
    payment_counts, item_counts = (
        Counter(record.values["order_id"] for record in accepted(judged, feed))
        for feed in (feeds.PAYMENTS, feeds.ORDER_ITEMS)
    )
    assert (
        reports.order_history(spark, output_dir).count()
        == sum(payment_counts[key] * item_counts[key] for key in order_ids)
        > 0
    )


def test_jobs_read_any_number_of_child_rows_per_parent(spark, tmp_path, output_dir):
    # These user accounts are synthetic.
    texts_by_feed = {
        "users.csv": [f"{n},user{n},user{n}@example.com,made-up,,,,," for n in (1, 2)],
        "addresses.csv": [
            *(f"{n},1,shipping,,,,,," for n in range(20_000)),
            "-1,2,billing,,,,,,",
        ],
        "orders.csv": ["5,1,,,,,,,,,"],
        "order_items.csv": ["1,5,,,,1,"],
        "payments.csv": ["9,5,paypal,,1,,,", "8,5,credit_card,,1,,,"],
    }
    records = [
        row
        for n, feed in enumerate(texts_by_feed)
        for row in make_raw_records(feed, texts_by_feed[feed], n * 10**6)
    ]
    imports.import_shop(
        spark,
        write_shop(tmp_path / "delivery", inbound_records=records),
        output_dir=output_dir,
    )
    assert (
        collect_tuples(Shop(spark, output_dir).users.select("addresses"))
        == [(None,)] * 2
    )
    assert collect_tuples(
        reprice_orders(spark, output_dir).select("shipping_address_id")
    ) == [(19_999,)]
    history_df = reports.order_history(spark, output_dir, username="USER1")
    assert collect_tuples(history_df.select("payment_no", "payment_method")) == [
        (1, "credit_card"),
        (2, "paypal"),
    ]
    outcomes_df = delete_dormant_users(spark, output_dir, output_dir=output_dir).select(
        "outcome", "deleted_addresses"
    )
    assert sorted(collect_tuples(outcomes_df)) == [("blocked", 0), ("deleted", 1)]
    assert Shop(spark, output_dir).addresses.count() == 20_000


def reference_shop_tables(validation_results) -> dict[str, list[dict]]:
    def get_valid_rows(feed) -> list[dict]:
        return [record.values for record in accepted(validation_results, feed)]

    def nest_children(parent_feed, child_feed, join_key: str) -> list[dict]:
        children = sorted(
            get_valid_rows(child_feed), key=lambda child: child[child_feed.columns[0]]
        )
        return [
            row
            | {
                child_feed.table_name: [
                    c for c in children if c[join_key] == row[join_key]
                ]
            }
            for row in get_valid_rows(parent_feed)
        ]

    def get_string_fields(variant) -> dict:
        return (
            {key: value for key, value in variant.items() if type(value) is str}
            if type(variant) is dict
            else {}
        )

    return_headers = {
        row["return_id"]: row | {"return_status": row["status"]}
        for row in get_valid_rows(feeds.RETURNS)
    }
    return {
        **{
            name: get_valid_rows(FEEDS[f"{flat_name}.csv"])
            for flat_name, name in relational.DIRECT_TABLE_MAPPING.items()
        },
        "shop_users": nest_children(feeds.USERS, feeds.ADDRESSES, "user_id"),
        "shop_orders": nest_children(feeds.ORDERS, feeds.PAYMENTS, "order_id"),
        "return_items": [
            row | return_headers.get(row["return_id"], {})
            for row in get_valid_rows(feeds.RETURN_ITEMS)
        ],
        "product_catalog": [
            {
                **row,
                "attributes": "{}",
                "tags": None,
                "variants": list(map(get_string_fields, row["variants"] or [])),
            }
            for row in get_valid_rows(feeds.CATALOG_DOCUMENTS)
        ],
        "user_events": [
            {
                **record.values,
                **data,
                "event_id": record.record_no,
                "event_time": record.values["timestamp"],
                "payload": data,
            }
            for record in accepted(validation_results, feeds.EVENT_DOCUMENTS)
            for data in [record.values["data"] or {}]
        ],
    }


def test_reports_after_setup_cover_exactly_the_accepted_records(
    spark, delivery, judged, tmp_path, output_dir
):
    expected = []
    reference_dir = write_shop(tmp_path / "plain", **reference_shop_tables(judged))
    for report in REPORTS:
        totals = query_duckdb(
            reference_dir,
            f"SELECT count(*), coalesce(sum({report.control}), 0) FROM ({get_reference_sql(report.name)})",
        )
        expected.append((report.number, report.name, *collect_tuples(totals)[0]))
    assert (
        collect_tuples(setup_then_reports(spark, delivery, output_dir=output_dir))
        == expected
    )
    assert collect_tuples(run_all_reports(spark, output_dir, only=["8"])) == [
        expected[7][:3]
    ]


def test_amounts_are_validated_from_raw_json_literals(spark, tmp_path):
    expected_verdicts = {
        "1.500": "invalid",
        "1.5e0": "invalid",
        "1.50": None,
        "2": None,
        '1.500, "base_price": -0.5': None,
    }
    other_fields = '"changed_at": "2026-01-01T00:00:00", "product_id": 1, "stock_quantity": 1, "weight": [1.250]'
    raw_texts = [
        f'{{"change_id": {n}, "product_name": "\\"base_price\\": 1.500", {other_fields}, "base\\u005fprice": {price}}}'
        for n, price in enumerate(expected_verdicts)
    ]
    shop = Shop(
        spark,
        write_shop(
            tmp_path, inbound_records=make_raw_records("product_changes", raw_texts)
        ),
    )
    validated_df = validate_records(
        shop.records([feeds.PRODUCT_CHANGES]), [feeds.PRODUCT_CHANGES]
    ).orderBy("record_no")
    assert [row["verdict"] for row in collect_dicts(validated_df)] == list(
        expected_verdicts.values()
    )


def test_unique_key_check_reports_duplicates(spark, delivery, judged):
    record_nos_by_key = defaultdict(list)
    for record in judged:
        for key in (
            record.keys
            if record.verdict in (None, "repeated")
            and record.feed not in feeds.MESSAGE_FEEDS
            else []
        ):
            record_nos_by_key[key].append(record.record_no)
    expected = Counter(
        (*key, len(record_nos), min(record_nos), max(record_nos))
        for key, record_nos in record_nos_by_key.items()
        if len(record_nos) > 1
    )
    assert collect_multiset(quality.check_unique_keys(spark, delivery)) == expected


def test_column_rule_check_reports_first_violation_per_field(spark, delivery, judged):
    expected = Counter(
        (record.record_no, column, record.feed.name, rule, text)
        for record in judged
        for column, rule, text in record.breaches
    )
    assert collect_multiset(quality.check_column_rules(spark, delivery)) == expected
    assert {row[3] for row in expected} == {"required", "type", "length", "allowed"}
