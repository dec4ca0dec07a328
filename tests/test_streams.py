"""Tests for streaming jobs with incremental and out-of-order input, restarts and crash recovery."""

import json
import os
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from inspect import signature
from pathlib import Path
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException

from cartlake.jobs import reports, upkeep
from cartlake.jobs.catalog import hot_product_cache
from cartlake.model import feeds
from cartlake.operators.events import enrich, normalize_payload
from cartlake.registry import JOBS, get_reference_sql
from cartlake.sources.assortment import INVALIDATED_KEYS, PRODUCT_CACHE
from cartlake.sources.order_book import INVENTORY_CACHE
from cartlake.sources.shop import Shop
from cartlake.sources.store import Store
from cartlake.streaming import commerce, events, shoppers
from cartlake.streaming.runner import Pacing
from tests.support.awkward import make_edge_case_tables
from tests.support.plain_records import accepted, judge_all
from tests.support.tables import (
    assert_matches_reference_sql,
    parse_utc,
    collect_multiset,
    add_table_file,
    make_event,
    make_raw_records,
    read_rows,
    collect_tuples,
    write_rows,
    write_shop,
)

STREAMED_TABLES = ("user_events", "inbound_records", "order_items", "return_items")
STREAMS = [name for name, job in JOBS.items() if "pacing" in signature(job).parameters]
STREAMS_WITH_REFERENCE_SQL = [
    name for name in reversed(STREAMS) if get_reference_sql(name)
]


def run_with_restart(spark, job_name: str, base_dir: Path):
    """Run a stream on a third of the shuffled rows, then restart it with the rest in two micro-batches."""
    tables = make_edge_case_tables()
    streamed_tables = (
        STREAMED_TABLES if job_name == "stream_inventory" else STREAMED_TABLES[:2]
    )
    shop = write_shop(
        base_dir / "shop",
        **(tables | {table: tables[table][0::3] for table in streamed_tables}),
    )
    options = {
        "output_dir": str(base_dir / "output"),
        "pacing": Pacing(files_per_batch=1),
    }
    JOBS[job_name](spark, shop, **options)
    for part in (1, 2):
        for table in streamed_tables:
            add_table_file(shop, table, tables[table][part::3])
    return JOBS[job_name](spark, shop, **options).toArrow()


def test_results_are_independent_of_batching_arrival_order_and_restarts(
    spark, awkward_dir, tmp_path
):
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(
            lambda name: run_with_restart(spark, name, tmp_path / name),
            STREAMS_WITH_REFERENCE_SQL,
        )
    for name, result in zip(STREAMS_WITH_REFERENCE_SQL, results):
        assert_matches_reference_sql(result, name, awkward_dir)


@pytest.mark.parametrize(
    ("name", "committed"),
    [
        ("stream_inventory", True),
        ("stream_user_sessions", True),
        ("stream_view_counters", False),
    ],
    ids=[
        "stock after its commit",
        "sessions after their commit",
        "counters before their commit",
    ],
)
def test_crash_during_batch_preserves_exactly_once_results(
    spark, tmp_path, output_dir, monkeypatch, name, committed
):
    tables = make_edge_case_tables()
    shop = write_shop(tmp_path / "shop", **tables)
    original_commit = Store.commit

    def failing_commit(store, changes, notes=None):
        if committed or not notes:
            original_commit(store, changes, notes)
        if notes:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Store, "commit", failing_commit)
        JOBS[name](spark, shop, output_dir=output_dir)
    add_table_file(shop, "user_events", tables["user_events"])
    assert_matches_reference_sql(
        JOBS[name](spark, shop, output_dir=output_dir), name, shop
    )


def test_ingest_stores_each_valid_document_once_and_quarantines_the_rest(
    spark, sample_dir, tmp_path, output_dir
):
    records = read_rows(sample_dir, "inbound_records")
    shop = write_shop(tmp_path / "shop", inbound_records=records[1::2])
    events.stream_event_ingest(spark, shop, output_dir=output_dir)
    add_table_file(shop, "inbound_records", records[::2])
    validated_records = [
        record for record in judge_all(records) if record.feed is feeds.EVENT_DOCUMENTS
    ]
    records_by_day = defaultdict(list)
    for record in accepted(validated_records, feeds.EVENT_DOCUMENTS):
        records_by_day[
            (
                f"{record.values['timestamp']:%Y-%m-%d}"
                if record.values["timestamp"]
                else "none"
            )
        ].append(record)
    assert collect_multiset(
        events.stream_event_ingest(spark, shop, output_dir=output_dir)
    ) == Counter(
        (
            day,
            len(day_records),
            sum(record.values["event_type"] == "page_view" for record in day_records),
            len({record.values["user_id"] for record in day_records} - {None}),
            max(record.record_no for record in day_records),
        )
        for day, day_records in records_by_day.items()
    )
    assert any(
        "/event_month=2026-02/" in file
        for file in Shop(spark, output_dir).events.inputFiles()
    )
    quarantine_df = Store(spark, output_dir).read(
        "quarantine/event_ingest/user_events.json"
    )
    rejections_df = quarantine_df.select("record_no", "verdict")
    assert collect_multiset(rejections_df) == Counter(
        (record.record_no, record.verdict)
        for record in validated_records
        if record.verdict
    )


def test_enrichment_supports_streaming_dataframes(spark, awkward_dir, output_dir):
    shop = Shop(spark, awkward_dir, output_dir)
    deduplicated_df = normalize_payload(
        shop.stream("user_events", files_per_batch=1)
    ).distinct()
    enriched_df = enrich(deduplicated_df, shop.products, shop.categories, shop.sessions)
    writer = enriched_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{output_dir}/rows", "parquet", checkpointLocation=f"{output_dir}/progress"
    ).awaitTermination()
    assert_matches_reference_sql(
        spark.read.parquet(f"{output_dir}/rows"), "enrich_events", awkward_dir
    )


def test_late_event_merges_two_sessions(spark, tmp_path, output_dir):
    initial_events = [
        make_event(1, "2026-02-01", device_type="tablet"),
        make_event(3, "2026-02-03"),
    ]
    shop = write_shop(tmp_path / "shop", user_events=initial_events)
    assert (
        shoppers.stream_user_sessions(spark, shop, output_dir=output_dir).count() == 2
    )
    add_table_file(
        shop, "user_events", [make_event(2, "2026-02-02", device_type="laptop")]
    )
    assert collect_tuples(
        shoppers.stream_user_sessions(spark, shop, output_dir=output_dir)
    ) == [
        (
            1,
            parse_utc("2026-02-01"),
            parse_utc("2026-02-03"),
            parse_utc("2026-02-04"),
            3,
            2,
            "laptop",
        )
    ]


def test_new_file_with_old_modification_time_is_not_skipped(
    spark, tmp_path, output_dir
):
    shop = write_shop(tmp_path / "shop", user_events=[make_event(1, "2026-02-01")])
    events.stream_view_counters(spark, shop, output_dir=output_dir)
    add_table_file(shop, "user_events", [make_event(2, "2026-02-01")])
    os.utime(shop / "user_events.parquet" / "part-1.parquet", (0, 0))
    assert collect_tuples(
        events.stream_view_counters(spark, shop, output_dir=output_dir)
    ) == [(1, "page_views:1", 2)]


def test_zero_quantity_cart_line_is_removed_and_restored_by_late_add(
    spark, tmp_path, output_dir
):
    def append_and_get_quantities(*new_events: dict) -> list[tuple]:
        add_table_file(shop, "user_events", list(new_events))
        return collect_tuples(
            shoppers.stream_cart_state(spark, shop, output_dir=output_dir).select(
                "quantity"
            )
        )

    shop = write_shop(tmp_path / "shop")
    assert append_and_get_quantities(
        make_event(1, "2026-02-01", "remove_from_cart"),
        make_event(3, "2026-02-03", "add_to_cart"),
    ) == [(1,)]
    assert (
        append_and_get_quantities(make_event(4, "2026-02-04", "remove_from_cart")) == []
    )
    assert append_and_get_quantities(make_event(2, "2026-02-02", "add_to_cart")) == [
        (1,)
    ]


@pytest.mark.parametrize(
    ("job", "table", "key", "expired_at"),
    [
        (
            shoppers.stream_recent_views,
            shoppers.RECENT_VIEWS,
            "recent_views:1",
            "2026-03-07T00:00:01",
        ),
        (
            shoppers.stream_live_session_records,
            shoppers.SESSION_RECORDS,
            "session:user:1",
            "2026-03-01T00:00:01",
        ),
    ],
    ids=["recent views", "session records"],
)
def test_idle_records_expire_without_new_events(
    spark, tmp_path, output_dir, job, table, key, expired_at
):
    shop = write_shop(tmp_path / "shop", user_events=[make_event(1, "2026-02-28")])
    job(spark, shop, output_dir=output_dir)
    assert collect_tuples(Store(spark, output_dir).read(table).select("cache_key")) == [
        (key,)
    ]
    assert job(
        spark, shop, output_dir=output_dir, as_of=parse_utc(expired_at)
    ).isEmpty()


def test_late_original_request_retracts_co_purchase_edges_from_its_retry(
    spark, tmp_path, output_dir
):
    def make_request_json(*product_ids: int) -> str:
        lines = [
            {"product_id": product_id, "quantity": 1} for product_id in product_ids
        ]
        order = dict(
            request_id=1,
            user_id=1,
            shipping_option="standard",
            payment_method="paypal",
            lines=lines,
        )
        return json.dumps(order)

    shop = write_shop(
        tmp_path / "shop",
        inbound_records=make_raw_records(
            "order_requests", [make_request_json(1, 2)], first_no=9
        ),
    )
    commerce.stream_co_purchase_edges(spark, shop, output_dir=output_dir)
    add_table_file(
        shop,
        "inbound_records",
        make_raw_records("order_requests", [make_request_json(1, 3, 3)]),
    )
    edges_df = commerce.stream_co_purchase_edges(spark, shop, output_dir=output_dir)
    assert sorted(collect_tuples(edges_df)) == [(1, 3, 1, 1), (3, 1, 1, 1)]


def test_product_sync_preserves_arrays_invalidates_cache_and_quarantines_rejects(
    spark, awkward_dir, output_dir
):
    cached_keys = {
        record.cache_key
        for record in hot_product_cache(
            spark, awkward_dir, output_dir=output_dir
        ).collect()
    }
    synced_df = commerce.stream_product_sync(spark, awkward_dir, output_dir=output_dir)
    invalidated_keys = {
        key for (key,) in collect_tuples(synced_df.select("invalidated_key").dropna())
    }
    store = Store(spark, output_dir)
    assert {
        key for (key,) in collect_tuples(store.read(INVALIDATED_KEYS))
    } == invalidated_keys
    assert (
        {
            key
            for (key,) in collect_tuples(store.read(PRODUCT_CACHE).select("cache_key"))
        }
        == cached_keys - invalidated_keys
        != cached_keys
    )
    catalog_rows = collect_tuples(
        store.read(commerce.SYNCED_CATALOG).select("product_id", "variants", "tags")
    )
    for source_row in read_rows(awkward_dir, "product_catalog"):
        assert (
            source_row["product_id"],
            source_row["variants"],
            source_row["tags"],
        ) in catalog_rows
    validated_records = judge_all(read_rows(awkward_dir, "inbound_records"))
    assert collect_multiset(
        store.read("quarantine/product_sync/product_changes").select(
            "record_no", "verdict"
        )
    ) == Counter(
        (record.record_no, record.verdict)
        for record in validated_records
        if record.verdict and record.feed is feeds.PRODUCT_CHANGES
    )


def test_dedup_keeps_late_events_and_drops_late_duplicates(spark, tmp_path, output_dir):
    old_event = make_event(3, "2020-01-01")
    null_time_event = make_event(9, "2026-01-01", event_time=None)
    shop = write_shop(
        tmp_path / "shop",
        user_events=[make_event(1, "2026-02-28"), old_event, null_time_event],
    )
    events.stream_event_dedup(spark, shop, output_dir=output_dir)
    add_table_file(
        shop,
        "user_events",
        [
            old_event,
            null_time_event,
            make_event(2, "1969-12-31"),
            make_event(2, "1969-12-31"),
        ],
    )
    stored_df = events.stream_event_dedup(spark, shop, output_dir=output_dir)
    assert sorted(collect_tuples(stored_df.select("event_id"))) == [
        (1,),
        (2,),
        (3,),
        (9,),
    ]


def test_stream_deletes_folders_compacted_during_its_own_run(
    spark, tmp_path, output_dir
):
    shop = write_shop(tmp_path / "shop", user_events=[make_event(1, "2026-02-01")])
    for event_id in range(2, 11):
        add_table_file(shop, "user_events", [make_event(event_id, "2026-02-01")])
    counters_df = events.stream_view_counters(
        spark, shop, output_dir=output_dir, pacing=Pacing(files_per_batch=1)
    )
    assert (
        collect_tuples(counters_df) == [(1, "page_views:1", 10)]
        and Store(spark, output_dir).unused_folders() == []
    )
    assert len(list(Path(output_dir).glob("data/*/*"))) < 10


def test_inventory_stream_uses_current_products_after_restart(
    spark, tmp_path, output_dir
):
    def run_with_stock(**quantities: int) -> list[tuple]:
        products = [
            {"product_id": int(name[1:]), "stock_quantity": units}
            for name, units in quantities.items()
        ]
        write_rows(shop / "products.parquet" / "part-0.parquet", "products", products)
        return sorted(
            collect_tuples(
                commerce.stream_inventory(spark, shop, output_dir=output_dir)
            )
        )

    order_items = [
        {"order_item_id": n, "order_id": 1, "product_id": n, "quantity": 2}
        for n in (1, 3)
    ]
    shop = write_shop(
        tmp_path / "shop",
        shop_orders=[{"order_id": 1, "status": "shipped"}],
        order_items=order_items,
    )
    assert run_with_stock(p1=5, p2=7) == [(1, 5, 2, 0, 3), (2, 7, 0, 0, 7)]
    assert run_with_stock(p1=50, p3=1) == [(1, 50, 2, 0, 48), (3, 1, 2, 0, -1)]


def test_stock_counters_decrement_within_ttl_and_reload_on_expiry_despite_late_records(
    spark, tmp_path, output_dir
):
    def make_record(record_no: int, time: str, feed: str, **payload) -> dict:
        received_at = parse_utc(f"2026-03-01T08:{time}")
        return {
            "record_no": record_no,
            "feed": feed,
            "received_at": received_at,
            "raw_text": json.dumps(payload),
        }

    def make_order(
        record_no: int, time: str, request_id: int, units: int, **overrides
    ) -> dict:
        order_fields = {
            "user_id": 1,
            "shipping_option": "standard",
            "payment_method": "paypal",
            **overrides,
        }
        lines = [{"product_id": 1, "quantity": 1}] * units
        return make_record(
            record_no,
            time,
            "order_requests",
            request_id=request_id,
            lines=lines,
            **order_fields,
        )

    early_records = [
        make_order(2, "04:59", 20, 2),
        make_order(3, "05:00", 30, 1),
        make_order(4, "01:00", 40, 1),
        make_order(8, "11:00", 10, 9),
    ]
    late_records = [
        make_order(1, "00:00", 10, 1),
        make_record(5, "07:00", "inventory_counters", product_id=1, counter=50),
    ]
    late_records += [
        make_order(6, "08:00", 60, 5, status="cancelled"),
        make_order(7, "11:59", 70, 3, status=None),
    ]
    product = {"product_id": 1, "base_price": Decimal(1), "stock_quantity": 6}
    shop = write_shop(
        tmp_path / "shop",
        shop_users=[{"user_id": 1}],
        products=[product],
        inbound_records=early_records,
    )
    commerce.stream_order_stock_sync(spark, shop, output_dir=output_dir)
    add_table_file(shop, "inbound_records", late_records)
    assert sorted(
        collect_tuples(
            commerce.stream_order_stock_sync(spark, shop, output_dir=output_dir)
        )
    ) == [
        (10, 1, 1, 5, "reloaded", 5, parse_utc("2026-03-01T08:05")),
        (20, 1, 2, 3, "decremented", 3, parse_utc("2026-03-01T08:05")),
        (30, 1, 1, 2, "reloaded", 2, parse_utc("2026-03-01T08:10")),
        (40, 1, 1, 1, "decremented", 1, parse_utc("2026-03-01T08:10")),
        (70, 1, 3, -2, "decremented", 47, parse_utc("2026-03-01T08:12")),
    ]
    store = Store(spark, output_dir)
    assert collect_tuples(store.read(INVENTORY_CACHE)) == [
        ("inventory:1", 1, "47", parse_utc("2026-03-01T08:12"))
    ]
    assert collect_tuples(
        Shop(spark, shop, output_dir).products.select("product_id", "stock_quantity")
    ) == [(1, -2)]


def test_streamed_events_appear_in_reports_and_expire(spark, tmp_path, output_dir):
    def make_event_json(day: str, event_type: str = "page_view", **data) -> str:
        return json.dumps(
            {
                "user_id": 1,
                "event_type": event_type,
                "timestamp": f"{day}T00:00:00",
                "data": data,
            }
        )

    # The first record's record_no collides with a stored event_id, and its timestamp ties with
    # that of the stored event whose ID is the maximum bigint.
    stored_events = [
        make_event(event_id, "2026-02-01", payload={"category": "stored"})
        for event_id in (1, 2**63 - 1)
    ]
    raw_texts = [
        make_event_json("2026-02-01", product_id=1, category="streamed"),
        make_event_json("2025-02-28", product_id=2),
        "{",
    ]
    raw_texts.append(make_event_json("2025-03-01", "search", search_term="lamp"))
    inbound_records = make_raw_records("user_events.json", raw_texts)
    shop = write_shop(
        tmp_path / "shop",
        user_events=[*stored_events, make_event(5, "2025-01-01")],
        inbound_records=inbound_records,
    )
    for _ in range(2):
        assert sorted(
            collect_tuples(
                events.stream_events_to_reports(spark, shop, output_dir=output_dir)
            )
        ) == [
            (2, 1, "1", 1, parse_utc("2026-02-01"), "streamed", None),
            (5, 1, "", 3, None, None, 1),
            (6, 1, "night:lamp", 1, parse_utc("2025-03-01"), None, None),
        ]
    assert not list(Path(output_dir).glob("data/*/*/event_month=2025-0[12]"))
    assert len(read_rows(shop, "user_events")) == 3
    upkeep.expire_events(spark, output_dir, output_dir=output_dir, days=1)
    assert reports.product_popularity(spark, output_dir).isEmpty()


def test_event_ids_remain_bigint_after_streaming_ingest(spark, tmp_path):
    view = {
        "user_id": 1,
        "event_type": "page_view",
        "timestamp": "2026-02-02T00:00:00",
        "data": {"product_id": 1},
    }
    shop = write_shop(
        tmp_path,
        shop_users=[{"user_id": 1}],
        products=[{"product_id": 1}],
        shop_orders=[
            {
                "order_id": 1,
                "user_id": 1,
                "status": "shipped",
                "order_date": parse_utc("2026-02-03"),
            }
        ],
        order_items=[{"order_item_id": 1, "order_id": 1, "product_id": 1}],
        user_events=[make_event(2**63 - 1, "2026-02-01")],
        inbound_records=make_raw_records(
            "user_events.json", [json.dumps(view)], first_no=7
        ),
    )
    events.stream_event_ingest(spark, shop, output_dir=shop)
    for name in ("enrich_events", "graph_event_edges", "product_cache_reads"):
        ids_df = JOBS[name](spark, shop).select("event_id")
        assert ids_df.dtypes == [("event_id", "bigint")] and sorted(
            collect_tuples(ids_df)
        ) == [(7,), (2**63 - 1,)]
    ids_df = JOBS["purchase_view_attribution"](spark, shop).select("view_event_id")
    assert ids_df.dtypes == [("view_event_id", "bigint")] and collect_tuples(
        ids_df
    ) == [(7,)]


def test_cart_restore_prefers_cache_even_when_empty_unless_expired(
    spark, tmp_path, output_dir
):
    def restore_cart(shop_dir: Path, **options) -> list[tuple]:
        cart_lines_df = shoppers.restore_cart_lines(
            spark, shop_dir, output_dir=output_dir, **options
        )
        return sorted(
            collect_tuples(
                cart_lines_df.select(
                    "user_id", "restore_source", "cart_id", "quantity", "cart_total"
                )
            )
        )

    shop = write_shop(
        tmp_path / "shop",
        shop_users=[{"user_id": 1}, {"user_id": 2}],
        products=[{"product_id": 1, "base_price": Decimal("2.50")}],
        user_events=[
            *(make_event(n, "2026-02-28", "add_to_cart") for n in (1, 1, 2)),
            make_event(3, "2026-02-28", user_id=2),
        ],
        carts=[
            {
                "cart_id": n,
                "user_id": n // 10,
                "is_active": True,
                "created_at": parse_utc("2026-01-01"),
            }
            for n in (20, 21)
        ],
        cart_items=[
            {"cart_id": n, "product_id": 1, "quantity": 2} for n in (20, 21, 21)
        ],
    )
    durable_rows = [(2, "durable", 21, 4, 10)]
    assert restore_cart(shop) == [(1, "cache", None, 2, 5)]
    assert (
        restore_cart(shop, without_cache=True)
        == restore_cart(shop, login_at=parse_utc("2026-03-01T00:00:01"))
        == durable_rows
    )


def test_long_running_stream_picks_up_new_files(spark, tmp_path, output_dir):
    def wait_for(expected_views: int) -> None:
        deadline = monotonic() + 120
        while not stream_future.done() and monotonic() < deadline:
            store = Store(spark, output_dir)
            counters = (
                collect_tuples(store.read(events.VIEW_COUNTERS))
                if events.VIEW_COUNTERS in store
                else []
            )
            if counters == [(1, "page_views:1", expected_views)]:
                return
            sleep(0.2)
        pytest.fail(f"The counter never reached {expected_views}.")

    shop = write_shop(tmp_path / "shop", user_events=[make_event(1, "2026-02-28")])
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            events.stream_view_counters,
            spark,
            shop,
            output_dir=output_dir,
            pacing=Pacing(1),
        )
        try:
            wait_for(1)
            write_rows(
                tmp_path / "arriving.parquet",
                "user_events",
                [make_event(1, "2026-02-28"), make_event(2, "2026-02-28")],
            )
            (shop / "user_events.parquet" / "part-1.parquet").hardlink_to(
                tmp_path / "arriving.parquet"
            )
            wait_for(2)
        finally:
            for query in spark.streams.active:
                query.stop()
