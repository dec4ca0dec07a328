"""Tests for the tables that jobs write to the store and for the effect of reruns on them."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from cartlake.jobs import (
    behaviour,
    catalog,
    graph,
    quality,
    recommendations,
    sessions,
    upkeep,
)
from cartlake.operators.graph import DuplicateNode
from cartlake.sources.shop import Shop
from cartlake.sources.store import Replace, Store
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import (
    assert_matches_reference_sql,
    parse_utc,
    collect_multiset,
    collect_dicts,
    read_rows,
    collect_tuples,
    write_shop,
)


def parse_json_object(text: str | None) -> dict | None:
    try:
        parsed = json.loads(text or "", parse_float=Decimal)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def test_product_upsert_is_idempotent(spark, sample_dir, output_dir):
    first_df = upkeep.upsert_products(spark, sample_dir, output_dir=output_dir)
    second_df = upkeep.upsert_products(spark, sample_dir, output_dir=output_dir)
    stored_df = Shop(spark, sample_dir, output_dir).products
    assert (
        collect_multiset(first_df.drop("outcome"))
        == collect_multiset(second_df.drop("outcome"))
        == collect_multiset(stored_df)
    )
    assert set(collect_tuples(second_df.select("outcome"))) == {
        ("unchanged",),
        ("untouched",),
    }


@pytest.mark.parametrize(
    "job", [upkeep.delete_dormant_users, upkeep.purge_carts_and_sessions]
)
def test_in_place_delete_creates_no_orphans_and_is_idempotent(spark, tmp_path, job):
    def find_orphans() -> set[tuple]:
        return {
            row[:3] for row in collect_tuples(quality.check_foreign_keys(spark, shop))
        }

    def count_rows() -> int:
        return sum(
            count for _, count in collect_tuples(quality.table_row_counts(spark, shop))
        )

    def run_delete() -> list[dict]:
        return [
            row
            for row in collect_dicts(job(spark, shop, output_dir=shop))
            if "deleted" in row.values()
        ]

    shop = write_shop(tmp_path, **make_edge_case_tables())
    orphans_before = find_orphans()
    row_count_before = count_rows()
    deleted_rows = run_delete()
    assert (
        row_count_before - count_rows()
        == sum(1 + row.get("deleted_sessions", 0) for row in deleted_rows)
        > 0
    )
    assert find_orphans() <= orphans_before
    assert run_delete() == []


def test_advancing_retention_cutoff_does_not_rewrite_later_partitions(
    spark, awkward_dir, output_dir
):
    def expire_and_verify(cutoff: str) -> int:
        months_df = upkeep.expire_events(
            spark, awkward_dir, output_dir=output_dir, as_of=parse_utc(cutoff), days=0
        )
        retained = collect_dicts(Shop(spark, awkward_dir, output_dir).events)
        expected = [
            row
            for row in source_events
            if row["event_time"] is None or row["event_time"] >= parse_utc(cutoff)
        ]
        assert Counter(map(repr, retained)) == Counter(map(repr, expected))
        return sum(month["expired_rows"] for month in collect_dicts(months_df))

    def list_partition_files(month: str) -> set[str]:
        return {
            file
            for file in Shop(spark, awkward_dir, output_dir).events.inputFiles()
            if f"month={month}/" in file
        }

    source_events = read_rows(awkward_dir, "user_events")
    assert expire_and_verify("2025-03-01") > 0
    march_files = list_partition_files("2026-03")
    assert (
        expire_and_verify("2026-02-08") > 0
        and expire_and_verify("2026-02-22") > 0
        and expire_and_verify("2026-02-22") == 0
    )
    assert (
        march_files
        and list_partition_files("2026-03") == march_files
        and not list_partition_files("2025-09")
    )
    unused_folders = Store(spark, output_dir).unused_folders()
    assert any(folder.endswith("event_month=2025-09") for folder in unused_folders)
    active_files = map(
        Path.from_uri, Shop(spark, awkward_dir, output_dir).events.inputFiles()
    )
    assert not any(
        file.is_relative_to(Path.from_uri(folder))
        for file in active_files
        for folder in unused_folders
    )


def test_reconciliation_corrects_mismatched_counters_and_lists_orphans(
    spark, awkward_dir, output_dir
):
    discrepancies = collect_tuples(
        upkeep.reconcile_inventory(spark, awkward_dir, output_dir=output_dir)
    )
    store = Store(spark, output_dir)
    assert collect_multiset(store.read("cache/inventory_corrections")) == Counter(
        (f"inventory:{product_id}", str(stock), 300)
        for product_id, problem, stock, *_ in discrepancies
        if problem != "stray"
    )
    orphan_keys = Counter(
        (f"inventory:{product_id}",)
        for product_id, problem, *_ in discrepancies
        if problem == "stray"
    )
    assert (
        orphan_keys
        and collect_multiset(store.read("cache/inventory_strays")) == orphan_keys
    )


def test_refresh_overwrites_only_requested_date_range(spark, tmp_path, output_dir):
    def refresh_daily_views(views: list[tuple[str, int]], **date_range) -> list[tuple]:
        rows = [
            {
                "event_id": n,
                "event_type": "page_view",
                "event_time": parse_utc(f"2026-02-{time}"),
                "product_id": product_id,
            }
            for n, (time, product_id) in enumerate(views)
        ]
        shop = write_shop(tmp_path / f"shop{len(views)}", user_events=rows)
        stored_df = behaviour.daily_page_views(
            spark, shop, output_dir=output_dir, **date_range
        )
        return sorted(
            (view_date.day, product_id, count)
            for view_date, product_id, count in collect_tuples(stored_df)
        )

    refresh_daily_views([("01", 1), ("02", 1), ("03", 1), ("04", 1)])
    updated_views = [
        ("01T23:59:59", 2),
        ("02", 2),
        ("02T12:00", 2),
        ("04", 2),
        ("04", 2),
    ]
    for _ in range(2):
        refreshed = refresh_daily_views(
            updated_views, first_day=date(2026, 2, 2), last_day=date(2026, 2, 3)
        )
        assert refreshed == [(1, 1, 1), (2, 2, 2), (4, 1, 1)]
    assert (
        refresh_daily_views(updated_views, first_day=date(2026, 1, 1))
        == refresh_daily_views(updated_views)
        == [(1, 2, 1), (2, 2, 2), (4, 2, 2)]
    )


def test_session_cache_is_fully_overwritten_unless_input_is_missing(
    spark, awkward_dir, tmp_path, output_dir
):
    initial_cache = collect_multiset(
        sessions.warm_session_cache(spark, awkward_dir, output_dir=output_dir)
    )
    with pytest.raises(FileNotFoundError, match="user_sessions"):
        sessions.warm_session_cache(spark, tmp_path / "nowhere", output_dir=output_dir)
    assert (
        collect_multiset(Store(spark, output_dir).read(sessions.SESSION_CACHE))
        == initial_cache
    )

    session_row = {
        "session_id": "s",
        "user_id": 2,
        "status": "active",
        "expires_at": parse_utc("2026-03-01T01:00:00.9"),
    }
    shop = write_shop(tmp_path / "shop", user_sessions=[session_row])
    expected_value = (
        '{"session_id":"s","user_id":2,"device_type":null,"last_active_at":null,'
        '"expires_at":"2026-03-01 01:00:00","restored_from_session_id":null,"status":"active"}'
    )
    assert collect_tuples(
        sessions.warm_session_cache(spark, shop, output_dir=output_dir)
    ) == [("session:user:2", expected_value, 3600)]
    hits_df = sessions.session_cache_lookup(
        spark, awkward_dir, output_dir=output_dir
    ).filter("is_cached")
    assert collect_tuples(hits_df.select("user_id", "session_id", "cached_keys")) == [
        (2, "s", 1)
    ]


def test_hot_product_cache_includes_catalog_data(spark, awkward_dir):
    products = {row["product_id"]: row for row in read_rows(awkward_dir, "products")}
    documents = {
        row["product_id"]: row for row in read_rows(awkward_dir, "product_catalog")
    }
    views = {
        row["event_id"]: row
        for row in read_rows(awkward_dir, "user_events")
        if row["event_type"] == "page_view"
    }
    view_counts = Counter(
        row["product_id"] for row in views.values() if row["product_id"] in products
    )
    records = collect_tuples(catalog.hot_product_cache(spark, awkward_dir, k=20))
    assert {row[1:3] for row in records} == set(
        sorted(view_counts.items(), key=lambda pair: (-pair[1], pair[0]))[:20]
    )
    for key, product_id, _, value, ttl in records:
        document = documents.get(product_id, {})
        assert (key, ttl) == (f"product:{product_id}", 600)
        assert json.loads(value, parse_float=Decimal) == {
            "product_id": product_id,
            **{
                name: products[product_id][name]
                for name in ("product_name", "base_price", "stock_quantity")
            },
            "attributes": parse_json_object(document.get("attributes")),
            "variants": document.get("variants"),
        }


def test_catalog_documents_preserve_attribute_types(spark, awkward_dir, output_dir):
    catalog.build_catalog_documents(spark, awkward_dir, output_dir=output_dir)
    source_attributes = {
        row["product_id"]: parse_json_object(row["attributes"])
        for row in read_rows(awkward_dir, "product_catalog")
    }
    stored_df = (
        Store(spark, output_dir)
        .read("collection/built_catalog")
        .selectExpr("product_id", "to_json(attributes)")
    )
    assert all(
        parse_json_object(text) == (source_attributes.get(product_id) or {})
        for product_id, text in collect_tuples(stored_df)
    )


def test_graph_build_and_merge_are_idempotent(spark, awkward_dir, output_dir):
    for job in (graph.build_purchase_graph,) * 2 + (graph.graph_merge_purchases,) * 2:
        assert_matches_reference_sql(
            job(spark, awkward_dir, output_dir=output_dir), job.__name__, awkward_dir
        )
    labels = ("User", "Product", "Category", "BELONGS_TO", "PURCHASED")
    assert set(Store(spark, output_dir).tables) == {
        f"graph/{label}" for label in labels
    }


def test_graph_with_duplicate_node_is_not_written(spark, tmp_path, output_dir):
    shop = write_shop(tmp_path / "shop", shop_users=[{"user_id": 1}] * 2)
    with pytest.raises(DuplicateNode, match="2 User nodes"):
        graph.build_purchase_graph(spark, shop, output_dir=output_dir)
    assert Store(spark, output_dir).tables == {}


def test_precomputed_recommendations_read_stored_edges(spark, sample_dir, output_dir):
    edges_df = spark.sql(
        "VALUES (101L, 102L, 7777L) AS t(product_id, other_product_id, co_purchase_count)"
    )
    Store(spark, output_dir).commit(
        {graph.BOUGHT_TOGETHER_EDGES_TABLE: Replace(edges_df)}
    )
    top_products_df = recommendations.bought_with_headphones_precomputed(
        spark, sample_dir, output_dir=output_dir
    )
    assert collect_tuples(top_products_df.drop("product_name")) == [(1, 101, 102, 7777)]


def test_quality_checks_report_constraint_violations_in_stored_tables(spark, tmp_path):
    # The accounts are synthetic test data.
    account = {
        "user_id": 1,
        "username": "Ann",
        "email": "ann@example.com",
        "password_hash": "made-up",
    }
    addresses = [
        {"address_id": 1, "address_type": "moon"},
        {"address_id": 2, "address_type": "mars"},
    ]
    shop = write_shop(
        tmp_path,
        shop_users=[
            account | {"addresses": addresses},
            account | dict(user_id=2, username="aNN", email="x" * 101),
        ],
        cart_items=[
            {"cart_item_id": 7, "cart_id": 1, "product_id": 1, "quantity": n}
            for n in (0, None)
        ],
    )
    assert sorted(collect_tuples(quality.check_stored_values(spark, shop))) == [
        ("cart_items", "7", "quantity", "allowed"),
        ("cart_items", "7", "quantity", "required"),
        ("shop_users", "1", "addresses.address_type", "allowed"),
        ("shop_users", "2", "email", "length"),
    ]
    assert sorted(collect_tuples(quality.check_stored_keys(spark, shop))) == [
        ("cart_items", "cart_item_id", "7", 2),
        ("shop_users", "username", "ann", 2),
    ]
