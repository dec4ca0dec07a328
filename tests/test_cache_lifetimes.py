"""Tests for the read-through product cache and sliding session expiration."""

import json
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from cartlake.jobs import catalog, sessions
from cartlake.sources.shop import Shop
from cartlake.sources.store import Store
from tests.support.tables import (
    parse_utc,
    collect_multiset,
    collect_dicts,
    read_rows,
    collect_tuples,
    write_rows,
    write_shop,
)

START = parse_utc("2026-02-01")
LIFETIME = timedelta(minutes=10)


def view(event_id: int, offset_seconds: float, product_id: int = 1) -> dict:
    event_time = START + timedelta(seconds=offset_seconds)
    return {
        "event_id": event_id,
        "event_type": "page_view",
        "event_time": event_time,
        "product_id": product_id,
    }


def make_product(product_id: int, update_offset_seconds: int | None = None) -> dict:
    updated_at = (
        None
        if update_offset_seconds is None
        else START + timedelta(seconds=update_offset_seconds)
    )
    return {
        "product_id": product_id,
        "product_name": "Lamp",
        "base_price": Decimal(5),
        "updated_at": updated_at,
    }


def reference_cache_reads(data_dir: Path) -> Counter:
    products = {row["product_id"]: row for row in read_rows(data_dir, "products")}
    variants = {
        row["product_id"]: row["variants"]
        for row in read_rows(data_dir, "product_catalog")
    }
    views = [
        row
        for row in read_rows(data_dir, "user_events")
        if row["event_type"] == "page_view"
    ]
    reads = {(row["event_time"], row["event_id"], row["product_id"]) for row in views}
    load_times = {}
    results = Counter()
    for event_time, event_id, key in sorted(read for read in reads if None not in read):
        if key not in products:
            results[event_id, key, "not_found", None, None, None, None] += 1
            continue
        row, updated_at, loaded_at = (
            products[key],
            products[key]["updated_at"],
            load_times.get(key),
        )
        is_hit = (
            loaded_at
            and event_time < loaded_at + LIFETIME
            and not (updated_at and loaded_at < updated_at <= event_time)
        )
        load_times[key], outcome = (
            (loaded_at, "hit") if is_hit else (event_time, "miss")
        )
        variant_count = None if variants.get(key) is None else len(variants[key])
        results[
            event_id,
            key,
            outcome,
            load_times[key],
            row["product_name"],
            row["base_price"],
            variant_count,
        ] += 1
    return results


@pytest.fixture
def busy_dir(tmp_path) -> Path:
    """Write a dataset with a hot key: a product that is never idle for the ten-minute TTL.

    Each of its hundreds of cache loads therefore depends on the previous one.
    """
    rng = Random(3)
    views = [
        view(event_id, 20 * rng.randrange(9000), rng.choice([1] * 20 + [2, 3]))
        for event_id in range(6000)
    ]
    return write_shop(
        tmp_path / "busy",
        user_events=views + views[:99],
        products=[make_product(1, 90_010), make_product(2)],
    )


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("shop", ["awkward_dir", "sample_dir", "busy_dir"])
def test_cache_reads_match_sequential_reference(request, spark, shop):
    data_dir = request.getfixturevalue(shop)
    assert collect_multiset(
        catalog.product_cache_reads(spark, data_dir)
    ) == reference_cache_reads(data_dir)


def test_cache_entries_expire_on_ttl_or_update_and_do_not_require_catalog(
    spark, tmp_path, output_dir
):
    def get_hit_ids(offset_seconds: int) -> list[int]:
        now = START + timedelta(seconds=offset_seconds)
        rows = collect_dicts(
            catalog.product_cache_lookup(
                spark, tmp_path, output_dir=output_dir, as_of=now
            )
        )
        assert [json.loads(row["product_value"])["variants"] for row in rows] == [
            None
        ] * 3
        return sorted(row["product_id"] for row in rows if row["outcome"] == "hit")

    views = [
        view(1, -600),
        view(2, -0.5),
        view(3, 0),
        view(4, 0),
        view(5, 0, product_id=2),
    ]
    write_rows(tmp_path / "user_events.parquet", "user_events", views)
    write_rows(
        tmp_path / "products.parquet",
        "products",
        [make_product(1, 0), make_product(2, 60), make_product(3)],
    )
    reads_df = catalog.product_cache_reads(
        spark, tmp_path, output_dir=output_dir
    ).orderBy("event_id")
    assert [row["outcome"] for row in collect_dicts(reads_df)] == [
        "miss",
        "hit",
        "miss",
        "hit",
        "miss",
    ]
    cache_df = (
        Store(spark, output_dir)
        .read(catalog.PRODUCT_CACHE)
        .select("cache_key", "expires_at")
    )
    assert sorted(collect_tuples(cache_df)) == [
        ("product:1", START + LIFETIME),
        ("product:2", START + LIFETIME),
    ]
    assert [get_hit_ids(offset_seconds) for offset_seconds in (59, 60, 599, 600)] == [
        [1, 2],
        [1],
        [1],
        [],
    ]


def test_expire_sessions_applies_sliding_ttl_and_is_idempotent(
    spark, tmp_path, output_dir
):
    def make_session(
        session_id: str, user_id: int, expires_at: str, status: str = "active"
    ) -> dict:
        return {
            "session_id": session_id,
            "user_id": user_id,
            "status": status,
            "expires_at": parse_utc(expires_at),
        }

    def make_session_event(session_id: str, user_id: int, event_time: str) -> dict:
        return {
            "event_id": user_id,
            "session_id": session_id,
            "user_id": user_id,
            "event_time": parse_utc(event_time),
        }

    session_rows = [
        make_session("a", 1, "2026-01-01"),
        make_session("b", 2, "2027-01-01"),
        make_session("c", 3, "2026-03-02"),
    ]
    event_rows = [
        make_session_event("a", 1, "2026-02-28T00:00:01"),
        make_session_event("b", 2, "2026-02-28"),
        make_session_event("d", 4, "2026-03-01"),
    ]
    event_rows += [
        make_session_event("c", 3, "2026-03-01T00:00:01"),
        make_session_event("c", 9, "2026-02-01"),
    ]
    data_dir = write_shop(
        tmp_path,
        user_sessions=[*session_rows, make_session("d", 4, "2026-01-01", "revoked")],
        user_events=event_rows,
    )
    first_run = sorted(
        collect_tuples(sessions.expire_sessions(spark, data_dir, output_dir=output_dir))
    )
    assert first_run == [
        (
            "a",
            1,
            "active",
            parse_utc("2026-02-28T00:00:01"),
            parse_utc("2026-03-01T00:00:01"),
            "refreshed",
        ),
        (
            "b",
            2,
            "expired",
            parse_utc("2026-02-28"),
            parse_utc("2026-03-01"),
            "expired",
        ),
        ("c", 3, "active", None, parse_utc("2026-03-02"), "unchanged"),
        ("d", 4, "revoked", None, parse_utc("2026-01-01"), "unchanged"),
    ]
    assert collect_tuples(
        Shop(spark, output_dir).sessions.select("user_id", "ended_at").dropna()
    ) == [(2, parse_utc("2026-03-01"))]
    cache_keys_df = (
        Store(spark, output_dir).read(sessions.SESSION_CACHE).select("cache_key")
    )
    assert sorted(collect_tuples(cache_keys_df)) == [
        ("session:user:1",),
        ("session:user:3",),
    ]
    second_run = sorted(
        collect_tuples(sessions.expire_sessions(spark, data_dir, output_dir=output_dir))
    )
    assert second_run == [(*row[:-1], "unchanged") for row in first_run]
