"""What streams keep in Spark's state store: the cost of a batch, timers, hot keys and resuming at another time."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod
from pyspark.sql.streaming import StreamingQuery

from cartlake.jobs import reports
from cartlake.sources.shop import Shop
from cartlake.sources.store import Store, Table
from cartlake.streaming import activity, commerce, events, runner, shoppers
from cartlake.streaming.runner import Pacing
from tests.support.tables import (
    assert_matches_reference_sql,
    parse_utc,
    add_table_file,
    make_event,
    collect_tuples,
    write_rows,
    write_shop,
)

KEYED_STREAMS = [
    events.stream_view_counters,
    events.stream_view_flush,
    commerce.stream_inventory,
    shoppers.stream_user_sessions,
    shoppers.stream_cart_state,
    shoppers.stream_cart_write_through,
    shoppers.stream_recent_views,
    shoppers.stream_live_session_records,
]


def product(product_id: int, price: str = "1.00") -> dict:
    return {"product_id": product_id, "base_price": Decimal(price), "stock_quantity": 9}


@contextmanager
def running(
    spark, job, shop: Path, output_dir: str, **options
) -> Iterator[Callable[[str, list[tuple]], None]]:
    """Keep a stream going, and give a function that waits until the first columns of a table hold some rows."""

    def wait_for(table: str, expected: list[tuple]) -> None:
        deadline = monotonic() + 60
        found = None
        version = 0
        while found != expected and not stream.done() and monotonic() < deadline:
            sleep(0.1)
            if (store := Store(spark, output_dir)).version > version and table in store:
                version = store.version
                found = sorted(
                    row[: len(expected[0])] for row in collect_tuples(store.read(table))
                )
        assert found == expected, stream.done() and stream.exception()

    with ThreadPoolExecutor(1) as pool:
        stream = pool.submit(
            job, spark, shop, output_dir=output_dir, pacing=Pacing(1), **options
        )
        try:
            yield wait_for
        finally:
            for query in spark.streams.active:
                query.stop()


@pytest.fixture
def shuffled_columns(monkeypatch) -> dict[str, list[str]]:
    """By its keys, the columns of each shuffle in the last batch of the streams that a test runs."""
    found, stop = {}, StreamingQuery.stop

    def visit(step) -> None:
        if step.nodeName() == "Exchange":
            keys = re.findall(r"(\w+)#", step.outputPartitioning().toString())
            found[", ".join(keys)] = sorted(step.schema().fieldNames())
        for index in range(step.children().size()):
            visit(step.children().apply(index))

    def record_and_stop(query: StreamingQuery) -> None:
        visit(query._jsq.streamingQuery().lastExecution().executedPlan())
        stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", record_and_stop)
    return found


def test_a_batch_with_few_keys_in_every_partition_writes_few_rows(spark, tmp_path):
    def arrivals(keys: range, first_id: int, time: str) -> dict[str, list[dict]]:
        kinds = list(enumerate(("add_to_cart", "page_view")))
        actions = [
            make_event(first_id + 2 * key + n, time, kind, key, user_id=key)
            for key in keys
            for n, kind in kinds
        ]
        lines = [
            {
                "order_item_id": first_id + key,
                "order_id": 1,
                "product_id": key,
                "quantity": 1,
            }
            for key in keys
        ]
        return {"user_events": actions, "order_items": lines}

    def rows_written(job) -> tuple[int, int]:
        output = tmp_path / job.__name__ / "output"
        counts = []
        shop = write_shop(
            output.with_name("shop"),
            **known,
            **arrivals(everybody, 0, "2026-02-28T10:00"),
        )
        for late in ({}, arrivals(few, 10**6, "2026-02-28T10:01")):
            for table, rows in late.items():
                add_table_file(shop, table, rows)
            result = job(spark, shop, output_dir=str(output))
            counts.append(
                sum(
                    pq.read_metadata(file).num_rows
                    for file in output.glob("data/**/*.parquet")
                )
            )
        assert_matches_reference_sql(result, job.__name__, shop)
        assert list(output.glob("_streams/**/state/**/*.changelog"))
        return counts[0], counts[1] - counts[0]

    everybody, few = range(5000), range(0, 5000, 100)
    assert (
        spark.range(0, 5000, 100).select(pmod(F.hash("id"), 8)).distinct().count() == 8
    )
    known = {
        "shop_users": [{"user_id": key} for key in everybody],
        "products": [*map(product, everybody)],
        "shop_orders": [{"order_id": 1, "status": "shipped"}],
    }
    with ThreadPoolExecutor(4) as pool:
        for job, (at_first, then) in zip(
            KEYED_STREAMS, pool.map(rows_written, KEYED_STREAMS)
        ):
            assert 0 < then <= at_first / 100, job.__name__


@pytest.mark.parametrize(
    ("job", "table", "idle_since"),
    [
        (shoppers.stream_recent_views, shoppers.RECENT_VIEWS, "2026-02-22T00:00:10"),
        (
            shoppers.stream_live_session_records,
            shoppers.SESSION_RECORDS,
            "2026-02-28T00:00:10",
        ),
    ],
    ids=["recent views", "session records"],
)
def test_a_timer_expires_an_idle_record_while_nothing_arrives(
    spark, tmp_path, output_dir, job, table, idle_since
):
    active = [
        make_event(user, "2026-02-28T12:00", user_id=user) for user in range(2, 40)
    ]
    shop = write_shop(
        tmp_path / "shop", user_events=[make_event(1, idle_since), *active]
    )
    assert job(spark, shop, output_dir=output_dir).count() == 39
    with running(spark, job, shop, output_dir) as wait_for:
        wait_for(table, [(user,) for user in range(2, 40)])
    [removal] = Store(spark, output_dir).tables[table].updates
    assert collect_tuples(spark.read.parquet(removal).select("user_id", "_action")) == [
        (1, "remove")
    ]


def test_a_batch_of_views_reads_no_stored_table(
    spark, tmp_path, output_dir, monkeypatch
):
    shop = write_shop(tmp_path / "shop", user_events=[make_event(1, "2026-02-28")])
    opened = []
    read = Table.read
    add_table_file(shop, "user_events", [make_event(2, "2026-02-27", product_id=2)])
    monkeypatch.setattr(
        Table,
        "read",
        lambda table, session: opened.append(table) or read(table, session),
    )
    lists = shoppers.stream_recent_views(
        spark, shop, output_dir=output_dir, pacing=Pacing(files_per_batch=1)
    )
    assert (
        sorted(collect_tuples(lists.select("view_rank", "product_id")))
        == [(1, 1), (2, 2)]
        and len(opened) == 1
    )


def test_a_hot_user_reaches_their_state_in_a_few_rows_per_task(spark):
    robot = spark.range(400_000, numPartitions=4).selectExpr(
        "1L AS user_id",
        "'page_view' AS event_type",
        "id AS product_id",
        "timestamp_seconds(id % 172800) AS event_time",
        "IF(id % 2 = 0, 'tablet', NULL) AS device_type",
    )
    reduced = activity._preaggregate_events(
        robot, col("product_id"), gap=86_400_000_000, k=5
    )
    totals = reduced.groupBy("is_view").agg(count("*"), F.sum("event_count"))
    assert sorted(collect_tuples(totals)) == [
        (False, 4 * 2 * 2, 400_000),
        (True, 4 * 5, 4 * 5),
    ]


@pytest.mark.parametrize(
    "job",
    [
        shoppers.stream_recent_views,
        shoppers.stream_live_session_records,
        shoppers.stream_user_sessions,
    ],
)
def test_keyed_state_runs_in_small_arrow_batches_whatever_the_session_has(
    spark, tmp_path, monkeypatch, set_conf, job
):
    def stop_with_batch_size(batch, **_) -> None:
        raise RuntimeError(f"batches of {batch.sparkSession.conf.get(setting)} rows")

    set_conf(setting := "spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    monkeypatch.setattr(runner, "materialize", stop_with_batch_size)
    with pytest.raises(StreamingQueryException, match="batches of 500 rows"):
        job(
            spark,
            write_shop(tmp_path / "shop", user_events=[make_event(1, "2026-02-28")]),
        )
    assert spark.conf.get(setting) == "10000"


def test_a_task_passes_on_a_large_summary_and_loses_no_event(spark):
    crowd = spark.range(200_000, numPartitions=1).selectExpr(
        "IF(id % 2 = 0, -1, id) AS user_id",
        "'page_view' AS event_type",
        "1L AS product_id",
        "timestamp_millis(id) AS event_time",
        "string(NULL) AS device_type",
    )
    pieces = activity._preaggregate_events(
        crowd, col("product_id"), gap=86_400_000_000, k=3
    ).filter("NOT is_view")
    [(in_all, most_at_once)] = collect_tuples(
        pieces.agg(F.sum("event_count"), F.max("event_count"))
    )
    assert in_all == 200_000 and most_at_once <= 20_000


def test_sessions_shuffle_neither_event_types_nor_products(
    spark, tmp_path, shuffled_columns
):
    shoppers.stream_user_sessions(
        spark, write_shop(tmp_path / "shop", user_events=[make_event(1, "2026-02-28")])
    )
    assert shuffled_columns == {
        "event_id": ["device_type", "event_id", "event_time", "user_id"],
        "user_id": [
            "device_type",
            "event_count",
            "first_at",
            "last_at",
            "tie",
            "user_id",
        ],
    }


def test_sessions_skip_guests_undated_events_and_any_repeated_id(
    spark, tmp_path, output_dir
):
    def sessions(*arriving: dict) -> list[tuple]:
        add_table_file(shop, "user_events", list(arriving))
        return collect_tuples(
            shoppers.stream_user_sessions(spark, shop, output_dir=output_dir).drop(
                "expires_at"
            )
        )

    shop = write_shop(tmp_path / "shop")
    day = "2026-02-01"
    assert (
        sessions(make_event(1, day, user_id=None), make_event(2, day, event_time=None))
        == []
    )
    tied = [
        make_event(1, day, device_type="tablet"),
        make_event(2, day, None, None, device_type=""),
        make_event(3, day),
    ]
    assert sessions(*tied, *tied) == [(1, parse_utc(day), parse_utc(day), 3, 2, "")]
    altered = make_event(1, "2026-02-02", device_type="laptop"), make_event(
        2, day, user_id=2
    )
    assert sessions(*altered) == [(1, parse_utc(day), parse_utc(day), 3, 2, "")]


@pytest.mark.parametrize(
    "job", [shoppers.restore_cart_lines, shoppers.stream_live_session_records]
)
def test_records_hand_keyed_state_one_column_beside_the_user(
    spark, tmp_path, shuffled_columns, job
):
    job(spark, write_shop(tmp_path / "shop", user_events=[make_event(1, "2026-02-28")]))
    assert shuffled_columns["user_id"] == ["entry", "user_id"]


def test_odd_devices_and_extreme_ids_reach_the_records_unchanged(spark, tmp_path):
    # These device names are made up for the test.
    devices = [
        None,
        "",
        "null",
        "17",
        '"a", [b]\\',
        "\x00\n\u2028",
        "téléphone 📱",
        "x" * 100_000,
    ]
    users = dict(enumerate(devices, 2**62))
    day = "2026-02-28"
    most = 2**63 - 1
    actions = [
        make_event(user, day, product_id=most, user_id=user, device_type=device)
        for user, device in users.items()
    ]
    actions += [
        make_event(-user, day, product_id=-most - 1, user_id=user) for user in users
    ]
    actions += [
        make_event(1, day, product_id=None),
        make_event(2, day, None),
        make_event(3, day, user_id=None),
    ]
    records = shoppers.stream_live_session_records(
        spark, write_shop(tmp_path / "shop", user_events=actions * 2)
    )
    assert sorted(
        collect_tuples(records.select("user_id", "device_type", "recently_viewed"))
    ) == [
        (1, None, ""),
        *((user, device, f"{most},{-most - 1}") for user, device in users.items()),
    ]


def test_resumed_records_follow_the_prices_and_any_login_time(
    spark, tmp_path, output_dir
):
    def restored(login: str) -> list[tuple]:
        lines = shoppers.restore_cart_lines(
            spark, shop, output_dir=output_dir, login_at=parse_utc(login)
        )
        records = Store(spark, output_dir).read(shoppers.SESSION_RECORDS)
        return collect_tuples(
            lines.select("restore_source", "cart_total")
        ) + collect_tuples(records.select("cart_total"))

    adds = [make_event(n, "2026-02-28T12:00", "add_to_cart") for n in (1, 2)]
    shop = write_shop(
        tmp_path / "shop",
        shop_users=[{"user_id": 1}],
        products=[product(1)],
        user_events=adds,
    )
    assert restored("2026-03-01") == [("cache", 2), (2,)]
    write_rows(
        shop / "products.parquet" / "part-0.parquet", "products", [product(1, "3.50")]
    )
    assert restored("2026-03-01") == [("cache", 7), (7,)]
    assert restored("2026-03-04") == []
    assert restored("2026-03-01") == [("cache", 7), (7,)]


def test_an_expired_list_comes_back_with_an_earlier_time_or_a_late_view(
    spark, tmp_path, output_dir
):
    def listed(as_of: str) -> list[tuple]:
        lists = shoppers.stream_recent_views(
            spark, shop, output_dir=output_dir, as_of=parse_utc(as_of)
        )
        return collect_tuples(lists.orderBy("view_rank").select("product_id"))

    shop = write_shop(
        tmp_path / "shop",
        user_events=[
            make_event(1, "2026-02-15"),
            make_event(2, "2026-02-28", product_id=2**62),
        ],
    )
    assert listed("2026-04-01") == []
    assert listed("2026-03-01") == [(2**62,)]
    add_table_file(
        shop,
        "user_events",
        [
            make_event(3, "2026-02-21", product_id=2**62 + 1),
            make_event(4, "0001-01-02", product_id=9),
        ],
    )
    assert listed("2026-03-01") == [(2**62,), (2**62 + 1,), (1,)]


def test_running_stock_sees_an_order_that_arrives_after_the_start(
    spark, tmp_path, output_dir
):
    shop = write_shop(tmp_path / "shop", products=[product(1)])
    with running(spark, commerce.stream_inventory, shop, output_dir) as wait_for:
        wait_for(commerce.STOCK, [(1, 9, 0)])
        add_table_file(shop, "shop_orders", [{"order_id": 5, "status": "pending"}])
        add_table_file(
            shop,
            "order_items",
            [{"order_item_id": 1, "order_id": 5, "product_id": 1, "quantity": 4}],
        )
        wait_for(commerce.STOCK, [(1, 9, 4)])


def test_live_carts_reach_the_cart_report_under_ids_that_nothing_names(spark, tmp_path):
    def line(cart_item_id: int, cart_id: int, product_id: int) -> dict:
        return {
            "cart_item_id": cart_item_id,
            "cart_id": cart_id,
            "product_id": product_id,
            "quantity": 5,
        }

    def summary(*arriving: dict) -> list[tuple]:
        add_table_file(shop, "user_events", list(arriving))
        return sorted(
            collect_tuples(
                shoppers.stream_cart_write_through(spark, shop, output_dir=str(shop))
            )
        )

    shop = write_shop(
        tmp_path,
        shop_users=[{"user_id": 1}, {"user_id": 2}],
        products=[product(1), product(2, "10.00")],
        carts=[{"cart_id": 3, "user_id": 1, "is_active": True}],
        cart_items=[line(1, 3, 1), line(2, 3, 1), line(3, 3, 2), line(9, 4, 2)],
    )
    adds = [
        make_event(user, "2026-02-01", "add_to_cart", user_id=user)
        for user in (1, 2, 77)
    ]
    assert summary(*adds) == [("3", 1, 2, 51, 1), ("new:2", 2, 1, 1, 1)]
    later = make_event(4, "2026-02-02", "remove_from_cart"), make_event(
        5, "2026-02-02", "add_to_cart", 2, user_id=2
    )
    assert summary(*later) == [("3", 1, 1, 50, 0), ("new:2", 2, 2, 11, 2)]
    assert sorted(
        collect_tuples(
            reports.cart_summary(spark, shop).select("cart_id", "total_amount")
        )
    ) == [(3, 50), (5, 11)]
    assert sorted(
        collect_tuples(Shop(spark, shop).cart_items.select("cart_item_id"))
    ) == [(3,), (9,), (11,), (12,)]
