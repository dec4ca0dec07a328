"""The one stock that reserving, booking, syncing and the trading day share."""

import json
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from cartlake.jobs import orders, reports
from cartlake.plans import allocation
from cartlake.plans.lineage import materialize
from cartlake.sources.shop import Shop
from cartlake.sources.store import Store
from cartlake.streaming import commerce, trading
from tests.support.tables import (
    assert_matches_reference_sql,
    add_table_file,
    make_raw_records,
    collect_tuples,
    write_shop,
)

CLAIM_SCHEMA = "turn long, item long, units long, stock long"


def make_message(feed: str, record_no: int, **members) -> dict:
    return make_raw_records(feed, [json.dumps(members)], record_no)[0]


def make_order_request(
    record_no: int, request_id: int, *lines: tuple[int, int]
) -> dict:
    listed = [
        {"product_id": product_id, "quantity": quantity}
        for product_id, quantity in lines
    ]
    terms = {"user_id": 1, "shipping_option": "standard", "payment_method": "paypal"}
    return make_message(
        "order_requests", record_no, request_id=request_id, lines=listed, **terms
    )


def make_product_change(
    record_no: int, change_id: int, product_id: int, name: str, price: int, stock: int
) -> dict:
    values = dict(
        product_id=product_id,
        category_id=1,
        product_name=name,
        base_price=price,
        stock_quantity=stock,
    )
    return make_message(
        "product_changes",
        record_no,
        change_id=change_id,
        changed_at="2026-03-01T07:00:00",
        **values,
    )


def write_small_shop(
    folder: Path, messages: list[dict], price: str = "2.00", **tables: list[dict]
) -> Path:
    common = {
        "category_id": 1,
        "product_name": "old",
        "base_price": Decimal(price),
        "stock_quantity": 6,
    }
    return write_shop(
        folder,
        shop_users=[{"user_id": 1}],
        categories=[{"category_id": 1}],
        products=[{"product_id": 1, **common}, {"product_id": 2, **common}],
        inbound_records=messages,
        **tables,
    )


def allocate_sequentially(claims: list[tuple]) -> list[tuple]:
    stocks = {item: stock for _, item, _, stock in claims}
    decided = []
    for turn in sorted({claim[0] for claim in claims}):
        request = [claim for claim in claims if claim[0] == turn]
        is_granted = all(units <= stocks[item] for _, item, units, _ in request)
        for claim in request:
            decided.append((*claim, is_granted, stocks[claim[1]]))
            stocks[claim[1]] -= claim[2] * is_granted
    return sorted(decided)


@pytest.mark.parametrize(
    "replayed_claims", [0, 25], ids=["bounds alone", "with a short replay"]
)
def test_rounds_decide_as_a_replay_of_the_whole_queue_does(spark, replayed_claims):
    dice = Random(3)
    stocks = [60, -2, 0, *(dice.randint(1, 30) for _ in range(17))]
    claims = [
        (3 * turn - 50, item, dice.randint(1, 4), stocks[item])
        for turn in range(120)
        for item in {
            dice.choice([0, dice.randrange(20), dice.randrange(20)])
            for _ in range(dice.randint(1, 3))
        }
    ]
    decided = allocation.allocate_in_order(
        materialize(spark.createDataFrame(claims, CLAIM_SCHEMA)), replayed_claims
    )
    assert sorted(collect_tuples(decided)) == allocate_sequentially(claims)


def test_a_chain_of_requests_that_each_hinge_on_the_last_takes_few_rounds(
    spark, monkeypatch
):
    rounds, by_bounds = [], allocation._by_bounds
    monkeypatch.setattr(
        allocation,
        "_by_bounds",
        lambda undecided: rounds.append(1) or by_bounds(undecided),
    )
    claims = [(turn, item, 1, 1) for turn in range(3000) for item in (turn, turn + 1)]
    decided = allocation.allocate_in_order(
        materialize(spark.createDataFrame(claims, CLAIM_SCHEMA)), replayed_claims=3001
    )
    assert (
        sorted(collect_tuples(decided)) == allocate_sequentially(claims)
        and len(rounds) == 3
    )


def test_reserved_stock_is_taken_once_and_a_refused_order_is_not_booked(
    spark, tmp_path
):
    shop = write_small_shop(
        tmp_path,
        [
            make_order_request(1, 10, (1, 2), (1, 2)),
            make_order_request(2, 20, (1, 3), (2, 1)),
        ],
    )
    orders.reserve_stock(spark, shop, output_dir=shop)
    add_table_file(shop, "inbound_records", [make_order_request(3, 30, (1, 2), (2, 6))])
    assert sorted(
        collect_tuples(orders.reserve_stock(spark, shop, output_dir=shop))
    ) == [
        (10, 1, 4, 6, False, "reserved", 2),
        (20, 1, 3, 2, True, "out_of_stock", 2),
        (20, 2, 1, 6, False, "out_of_stock", 6),
        (30, 1, 2, 2, False, "reserved", 0),
        (30, 2, 6, 6, False, "reserved", 0),
    ]
    booked = orders.book_placed_orders(spark, shop, output_dir=shop).select(
        "request_id", "outcome"
    )
    assert sorted(collect_tuples(booked)) == [
        (10, "booked"),
        (20, "out_of_stock"),
        (30, "booked"),
    ]
    assert collect_tuples(
        reports.low_stock_products(spark, shop).select("product_id", "stock_quantity")
    ) == [(1, 0), (2, 0)]


def test_any_two_jobs_lower_the_stock_once_and_the_report_shows_it(spark, tmp_path):
    def low_stock_after(jobs: tuple) -> list[list[tuple]]:
        shop = write_small_shop(
            tmp_path / "-".join(job.__name__ for job in jobs),
            [make_order_request(1, 10, (1, 3))],
        )
        seen = []
        for job in jobs:
            assert_matches_reference_sql(
                job(spark, shop, output_dir=str(shop)), job.__name__, shop
            )
            seen.append(
                collect_tuples(
                    reports.low_stock_products(spark, shop).select(
                        "product_id", "stock_quantity"
                    )
                )
            )
        assert Shop(spark, shop).order_items.count() == 1
        return seen

    book = orders.book_placed_orders
    sync = commerce.stream_order_stock_sync
    day = trading.stream_trading_day
    with ThreadPoolExecutor(4) as pool:
        for seen in pool.map(
            low_stock_after, [(book, sync), (sync, book), (book, day), (day, book)]
        ):
            assert seen == [[(1, 3)], [(1, 3)]]


def test_a_stock_beyond_an_int_widens_its_column(spark, tmp_path):
    shop = write_small_shop(
        tmp_path,
        [make_order_request(1, 10, (1, 2**31 - 1), (1, 2**31 - 1))],
        price="0.00",
    )
    orders.book_placed_orders(spark, shop, output_dir=shop)
    assert sorted(
        collect_tuples(Shop(spark, shop).products.select("stock_quantity"))
    ) == [(8 - 2**32,), (6,)]


def test_a_trading_day_prices_each_order_at_its_moment_and_mends_what_a_late_message_changes(
    spark, tmp_path
):
    def ordered() -> list[tuple]:
        return sorted(
            collect_tuples(
                reports.order_history(spark, shop).select(
                    "order_id", "product_name", "subtotal"
                )
            )
        )

    def refunds() -> list[tuple]:
        return collect_tuples(
            reports.return_history(spark, shop).select("product_id", "refund_amount")
        )

    morning = [
        make_order_request(10, 1, (1, 2)),
        make_product_change(20, 7, 1, "new", 3, 50),
        make_order_request(30, 2, (1, 1)),
    ]
    morning += [
        make_product_change(40, 6, 1, "stale", 9, 9),
        make_order_request(50, 3, (1, 1), (3, 1)),
        make_product_change(60, 8, 3, "novel", 5, 4),
    ]
    morning += [
        make_message(
            "return_requests", 70 + n, request_id=n, order_item_id=n, fee_rate=0.1
        )
        for n in (1, 2)
    ]
    delivered = {
        "order_item_id": 1,
        "order_id": 4,
        "product_id": 2,
        "quantity": 1,
        "subtotal": Decimal(10),
    }
    earlier = {
        "shop_orders": [{"order_id": 4, "user_id": 1, "status": "delivered"}],
        "order_items": [delivered],
    }
    shop = write_small_shop(
        tmp_path, morning + make_raw_records("product_changes", ["{"], 80), **earlier
    )
    assert sorted(
        collect_tuples(trading.stream_trading_day(spark, shop, output_dir=str(shop)))
    ) == [
        (1, "new", 3, 49, 3, 7, 0, False),
        (2, "old", 2, 6, 0, 0, 9, False),
        (3, "novel", 5, 4, 0, 0, 0, True),
    ]
    assert ordered() == [(5, "old", 4), (6, "new", 3)] and refunds() == [(2, 9)]
    assert collect_tuples(
        Store(spark, shop)
        .read("quarantine/trading_day/product_changes")
        .select("record_no")
    ) == [(80,)]

    # The originals of a change and of a return arrive after their retries, which differ from them.
    late = [
        make_product_change(5, 7, 3, "early", 4, 1),
        make_message("return_requests", 6, request_id=1, order_item_id=1, fee_rate=0),
    ]
    add_table_file(shop, "inbound_records", [*late, make_order_request(90, 4, (3, 2))])
    assert_matches_reference_sql(
        trading.stream_trading_day(spark, shop, output_dir=str(shop)),
        "stream_trading_day",
        shop,
    )
    assert ordered() == [
        (5, "old", 4),
        (6, "old", 2),
        (7, "early", 4),
        (7, "stale", 9),
        (8, "novel", 10),
    ]
    assert refunds() == [(2, 10)]
    assert collect_tuples(
        reports.low_stock_products(spark, shop).select("product_id", "stock_quantity")
    ) == [(3, 2)]
