"""Tests for data skipping through bucketing, Z-ordering, the catalog index and incremental aggregates."""

import json
import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from cartlake.functions.times import timestamp_literal
from cartlake.jobs import behaviour, catalog, reports, sessions, upkeep
from cartlake.model.feeds import ORDER_REQUESTS
from cartlake.model.tables import IMAGES_TABLE
from cartlake.operators.catalog_index import build_inverted_index
from cartlake.plans.shapes import filter_by_keys
from cartlake.sources import assortment, event_log
from cartlake.sources.shop import Shop, shop_table_name
from cartlake.sources.store import Append, Store, Upsert
from cartlake.streaming import commerce, events
from cartlake.streaming.messages import screen_batch
from tests.support.tables import (
    assert_matches_reference_sql,
    parse_utc,
    collect_multiset,
    add_table_file,
    make_event,
    make_raw_records,
    collect_tuples,
    write_rows,
    write_shop,
)

ORDER_TABLES = ("shop_orders", "order_items")


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the file scan's `numOutputRows` metric: the rows passed on to the filter."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_bucketed_order_join_avoids_shuffle_before_and_after_append(
    spark, sample_dir, output_dir, plan_of
):
    upkeep.bucket_order_tables(spark, sample_dir, output_dir=output_dir, buckets=5)
    shop = Shop(spark, sample_dir, output_dir)
    source_shop = Shop(spark, sample_dir)
    rekeyed_dfs = {
        name: df.withColumn("order_id", -col("order_id"))
        for name, df in source_shop.tables(ORDER_TABLES).items()
    }
    for copies in (1, 2):
        joined_df = shop.orders.hint("merge").join(shop.order_items, "order_id")
        assert "Exchange" not in plan_of(joined_df)
        assert (
            joined_df.count()
            == copies
            * source_shop.orders.join(source_shop.order_items, "order_id").count()
        )
        shop.output.commit(
            {
                shop_table_name(name): Append(df)
                for name, df in rekeyed_dfs.items()
                if copies == 1
            }
        )


@pytest.mark.parametrize(
    ("job", "key", "cached_as"),
    [
        (sessions.session_cache_lookup, "user_id", "cache_key"),
        (catalog.product_cache_lookup, "product_id", "product_id"),
    ],
    ids=["sessions", "products"],
)
def test_cache_lookup_prunes_buckets_by_key(
    spark, sample_dir, output_dir, job, key, cached_as
):
    expected_df = job(spark, sample_dir, output_dir=output_dir).filter(
        f"{key} IN (101, 102)"
    )
    expected = collect_multiset(expected_df)
    bucket_suffixes = [
        f"_{bucket:05}."
        for (bucket,) in collect_tuples(expected_df[[pmod(F.hash(cached_as), 8)]])
    ]
    files = Path(output_dir).glob("data/cache.*s/*/*.parquet")
    other_bucket_files = [
        file
        for file in files
        if not any(suffix in file.name for suffix in bucket_suffixes)
    ]
    for file in other_bucket_files:
        # Deliberately corrupt the other buckets so the lookup fails if it reads them.
        file.write_text("this is not Parquet")
    assert len(other_bucket_files) >= 6 and len(expected) == 2
    assert (
        collect_multiset(
            job(spark, sample_dir, output_dir=output_dir, **{f"{key}s": [101, 102]})
        )
        == expected
    )


def test_clustered_event_log_skips_most_rows_for_user_and_product_filters(
    spark, tmp_path, set_conf
):
    rng, num_events = Random(5), 60_000
    timestamps = (
        f"2026-02-{rng.randint(1, 28):02}T{rng.randrange(24):02}:00"
        for _ in range(num_events)
    )
    event_rows = [
        make_event(n, t, product_id=rng.randrange(99) ** 3, user_id=rng.randrange(99))
        for n, t in enumerate(timestamps)
    ]
    data_dir = write_shop(tmp_path, user_events=event_rows)
    conditions = [
        condition
        for n in (5, 40, 80)
        for condition in (f"user_id = {n}", f"product_id = {n**3}")
    ]
    assert {
        count_scanned_rows(Shop(spark, data_dir).events.filter(condition))
        for condition in conditions
    } == {num_events}
    expected = collect_tuples(
        reports.product_popularity(spark, data_dir, product_id=125)
    )
    set_conf("spark.sql.files.maxRecordsPerFile", "200")
    upkeep.cluster_event_log(spark, data_dir, output_dir=data_dir)
    assert (
        max(
            count_scanned_rows(Shop(spark, data_dir).events.filter(condition))
            for condition in conditions
        )
        < num_events / 3
    )
    assert (
        collect_tuples(reports.product_popularity(spark, data_dir, product_id=125))
        == expected
        != []
    )


def test_indexed_search_pushes_down_filters_and_matches_catalog_search(
    spark, sample_dir, plan_of
):
    result_df = catalog.indexed_variant_search(spark, sample_dir)
    plan = plan_of(result_df)
    assert "product_catalog" not in plan and re.search(
        r"PartitionFilters: \[[^]]*field_path", plan
    )
    assert all(
        pushed_filter in plan
        for pushed_filter in (
            "In(field_value, [aqua-blue,blue])",
            "EqualTo(field_value,fashion)",
        )
    )
    assert collect_multiset(result_df.select("product_id")) == collect_multiset(
        catalog.catalog_variant_search(spark, sample_dir)[["product_id"]]
    )


def test_index_applies_product_updates_and_deletes_incrementally(spark, tmp_path):
    def search_product_ids(category: str) -> list[int]:
        return sorted(
            key
            for key, *_ in collect_tuples(
                catalog.indexed_variant_search(
                    spark, data_dir, **job_kwargs, category=category
                )
            )
        )

    category_change = dict(
        change_id=1,
        changed_at="2026-03-01T07:00:00",
        product_id=2,
        category_id=7,
        product_name="x",
    )
    changes = make_raw_records(
        "product_changes",
        [json.dumps(category_change | {"base_price": 1, "stock_quantity": 1})] * 2,
    )
    data_dir = write_shop(
        tmp_path,
        categories=[{"category_id": 7, "category_name": "toys"}],
        products=[{"product_id": n} for n in (1, 2, 3)],
        product_catalog=[
            {"product_id": n, "category": "fashion", "variants": [{"color": "blue"}]}
            for n in (1, 2, 3)
        ],
        cart_items=[{"cart_item_id": 1, "product_id": 1}],
    )
    job_kwargs = {"output_dir": str(data_dir)}
    commerce.catalog_search_index(spark, data_dir, **job_kwargs)
    for record in changes:
        add_table_file(data_dir, "inbound_records", [record])
        assert_matches_reference_sql(
            commerce.catalog_search_index(spark, data_dir, **job_kwargs),
            "catalog_search_index",
            data_dir,
        )
        [update_uri] = Store(spark, data_dir).tables[assortment.SEARCH_INDEX].updates
        assert set(
            pq.read_table(Path.from_uri(update_uri))["product_id"].to_pylist()
        ) == {2}
    assert (search_product_ids("fashion"), search_product_ids("toys")) == ([1, 3], [2])

    images = [
        {"image_id": image_id, "product_id": key}
        for image_id, key in enumerate((1, 3, 3, 9))
    ]
    write_rows(data_dir / f"{IMAGES_TABLE}.parquet", IMAGES_TABLE, images)
    unchanged = [
        (1, "blocked", 1, 0, 0, 0, 1, True),
        (9, "orphan_images", 0, 0, 0, 0, 1, False),
    ]
    for deleted in ([(3, "deleted", 0, 0, 0, 2, 0, False)], []):
        result_df = upkeep.retire_unviewed_products(
            spark, data_dir, **job_kwargs, product_ids=[1, 3]
        )
        assert sorted(collect_tuples(result_df)) == sorted(unchanged + deleted)
    store = Store(spark, data_dir)
    assert search_product_ids("fashion") == [1]
    assert collect_multiset(store.read(assortment.SEARCH_INDEX)) == collect_multiset(
        build_inverted_index(Shop(spark, data_dir).catalog)
    )
    assert sorted(collect_tuples(store.read(assortment.INVALIDATED_KEYS))) == [
        ("product:2",),
        ("product:3",),
    ]


def test_view_totals_refresh_reads_only_appended_and_expired_partitions(
    spark, tmp_path
):
    def refresh_totals() -> list[tuple]:
        changes_df = behaviour.refresh_view_totals(spark, data_dir, output_dir=data_dir)
        return sorted(
            collect_tuples(
                changes_df.selectExpr(
                    "string(view_date)", "previous_count", "view_count", "outcome"
                )
            )
        )

    days = ["2025-01-10", "2025-03-10", "2025-03-25", "2025-06-10", "2026-02-10"]
    data_dir = write_shop(
        tmp_path,
        user_events=[make_event(event_id, day) for event_id, day in enumerate(days)],
    )
    assert refresh_totals() == [(day, 0, 1, "inserted") for day in days]
    june_totals_files = set(
        data_dir.glob("data/views.daily/*/view_month=2025-06/*.parquet")
    )
    # Deliberately corrupt the June partition so any job that reads it fails.
    [june_events_file] = data_dir.glob(
        "data/shop.user_events/*/event_month=2025-06/*.parquet"
    )
    original_bytes = june_events_file.read_bytes()
    june_events_file.write_text("this is not Parquet")

    page_view = {"event_type": "page_view", "data": {"product_id": 1}}
    late_events = [
        json.dumps(page_view | {"timestamp": f"{day}T10:00:00"})
        for day in ("2025-11-01", "2026-02-10")
    ]
    add_table_file(
        data_dir,
        "inbound_records",
        make_raw_records("user_events.json", late_events, first_no=3),
    )
    events.stream_event_ingest(spark, data_dir, output_dir=data_dir)
    event_log.expire(
        Shop(spark, data_dir, data_dir), timestamp_literal(parse_utc("2025-03-20"))
    )
    expired = [(day, 1, 0, "deleted") for day in days[:2]]
    assert refresh_totals() == [
        *expired,
        ("2025-11-01", 0, 1, "inserted"),
        ("2026-02-10", 1, 2, "updated"),
    ]
    version = Store(spark, data_dir).version
    assert refresh_totals() == [] and Store(spark, data_dir).version == version

    june_events_file.write_bytes(original_bytes)
    totals_df = (
        Store(spark, data_dir).read(behaviour.DAILY_VIEWS_TABLE).drop("view_month")
    )
    assert june_totals_files < set(map(Path.from_uri, totals_df.inputFiles()))
    assert collect_multiset(totals_df) == collect_multiset(
        behaviour.daily_page_views(spark, data_dir)
    )


def test_new_id_lookup_scans_no_rows_after_compaction_and_upsert(spark, output_dir):
    def make_hashed_ids(batch_id: int, num_rows: int = 3000) -> DataFrame:
        return spark.range(num_rows, numPartitions=1).select(
            xxhash64(lit(batch_id), "id").alias("request_id")
        )

    def lookup(table_name: str, ids_df: DataFrame) -> DataFrame:
        return (
            Store(spark, output_dir).tables[table_name].matching(ids_df, ["request_id"])
        )

    store = Store(spark, output_dir)
    new_ids_df = make_hashed_ids(-1, 200)
    for batch_id in range(10):
        store.commit(
            {
                "plain": Append(make_hashed_ids(batch_id)),
                "probed": Append(make_hashed_ids(batch_id), probed_by="request_id"),
            }
        )
    assert len(store.tables["probed"].folders) < 10
    assert (
        count_scanned_rows(lookup("plain", new_ids_df)) == 30_000
        and count_scanned_rows(lookup("probed", new_ids_df)) == 0
    )
    retried_ids_df = make_hashed_ids(0, 20).union(make_hashed_ids(9, 20))
    assert collect_multiset(
        lookup("probed", new_ids_df.union(retried_ids_df))
    ) == collect_multiset(retried_ids_df)

    store.commit(
        {
            "probed": Upsert(
                make_hashed_ids(10), ["request_id"], cleared=make_hashed_ids(0, 20)
            )
        }
    )
    table = store.tables["probed"]
    assert (
        count_scanned_rows(
            filter_by_keys(
                table.read_updates(spark, table.updates), new_ids_df, ["request_id"]
            )
        )
        == 0
    )
    assert table.updates and collect_multiset(
        lookup("probed", retried_ids_df)
    ) == collect_multiset(make_hashed_ids(9, 20))


def test_stream_deduplication_state_is_not_scanned_for_new_messages(
    spark, sample_dir, output_dir
):
    store = Store(spark, output_dir)
    records_df = Shop(spark, sample_dir).records([ORDER_REQUESTS])
    store.commit(
        screen_batch(
            store, "orders", records_df.filter("record_no % 2 = 0"), ORDER_REQUESTS
        ).changes
    )
    second_batch = screen_batch(
        store, "orders", records_df.filter("record_no % 2 = 1"), ORDER_REQUESTS
    )
    new_messages_df = second_batch.accepted.join(
        second_batch.displaced, "request_id", "left_anti"
    )
    assert new_messages_df.count() > 20 and second_batch.earlier.count() > 20
    assert (
        count_scanned_rows(
            store.tables["state/orders/order_requests"].matching(
                new_messages_df, ["request_id"]
            )
        )
        == 0
    )
