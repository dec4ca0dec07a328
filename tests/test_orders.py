import json
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from math import sqrt
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from cartlake.functions.money import rounded_ratio
from cartlake.jobs import orders, reports
from cartlake.plans.ranking import exact_sample
from cartlake.sources.order_book import INVENTORY_CACHE, UNBOOKED_ORDERS
from cartlake.sources.shop import Shop
from cartlake.sources.store import Replace, Store
from tests.support.tables import (
    assert_matches_reference_sql,
    parse_utc,
    collect_multiset,
    query_duckdb,
    make_raw_records,
    collect_tuples,
    write_shop,
)


def write_shop_with_requests(shop_dir: Path, price: str, num_requests: int) -> Path:
    lines = [{"product_id": 1, "quantity": 2}, {"product_id": 2, "quantity": 1}]
    raw_texts = [
        json.dumps(
            dict(
                request_id=n,
                user_id=1,
                shipping_option="standard",
                payment_method="paypal",
                lines=lines,
            )
        )
        for n in range(num_requests)
    ]
    return write_shop(
        shop_dir,
        shop_users=[{"user_id": 1}],
        products=[
            {"product_id": 1, "base_price": Decimal(price), "stock_quantity": 5},
            {"product_id": 2, "base_price": Decimal("49.99"), "stock_quantity": 5},
        ],
        shop_orders=[{"order_id": 40}],
        inbound_records=make_raw_records("order_requests", [*raw_texts, "{"]),
    )


def test_placed_orders_keep_original_prices_after_price_change(
    spark, tmp_path, output_dir
):
    expected_order = (
        0,
        1,
        "placed",
        Decimal("209.97"),
        Decimal("16.80"),
        Decimal("5.99"),
        Decimal("232.76"),
        None,
    )
    assert collect_tuples(
        orders.place_orders(
            spark,
            write_shop_with_requests(tmp_path / "a", "79.99", 1),
            output_dir=output_dir,
        )
    ) == [expected_order]
    lines_df = orders.snapshot_order_lines(
        spark,
        write_shop_with_requests(tmp_path / "b", "1.00", 2),
        output_dir=output_dir,
    )
    prices_df = lines_df.filter("product_id = 1").select("request_id", "unit_price")
    assert sorted(collect_tuples(prices_df)) == [
        (0, Decimal("79.99")),
        (1, Decimal("1.00")),
    ]
    store = Store(spark, output_dir)
    totals = collect_multiset(
        store.read(orders.ORDER_HEADERS_TABLE).select("request_id", "total_amount")
    )
    assert totals == collect_multiset(
        store.read(orders.ORDER_PAYMENTS_TABLE).select("request_id", "amount")
    )
    assert totals == Counter([(0, Decimal("232.76")), (1, Decimal("62.14"))])
    assert (
        collect_tuples(
            store.read("quarantine/order_requests").select("raw_text", "verdict")
        )
        == [("{", "malformed")] * 2
    )


def test_registered_orders_are_inserted_once_with_defaults(spark, tmp_path, output_dir):
    orders.register_new_orders(
        spark, write_shop_with_requests(tmp_path / "a", "1", 2), output_dir=output_dir
    )
    shop_dir = write_shop_with_requests(tmp_path / "b", "1", 3)
    registered_df = orders.register_new_orders(spark, shop_dir, output_dir=output_dir)
    assert sorted(collect_tuples(registered_df.select("order_id", "request_id"))) == [
        (41, 0),
        (42, 1),
        (43, 2),
    ]
    orders_df = Shop(spark, shop_dir, output_dir).orders.select(
        "order_id", "status", "order_date", "tax_amount"
    )
    inserted_rows = [
        (order_id, "pending", parse_utc("2026-03-01T08:00"), 0)
        for order_id in (41, 42, 43)
    ]
    assert sorted(collect_tuples(orders_df)) == [(40, None, None, None), *inserted_rows]


def test_booked_orders_appear_in_reports_once_and_decrement_stock(spark, tmp_path):
    shop_dir = write_shop_with_requests(tmp_path, "79.99", 1)
    orders.register_new_orders(spark, shop_dir, output_dir=shop_dir)
    for num_requests in (2, 3, 3):
        booked_df = orders.book_placed_orders(
            spark,
            write_shop_with_requests(shop_dir, "79.99", num_requests),
            output_dir=shop_dir,
        )
    assert sorted(collect_tuples(booked_df.select("request_id", "order_id"))) == [
        (0, 41),
        (1, 42),
        (2, 43),
    ]
    history_df = reports.order_history(spark, shop_dir).select(
        "order_item_id", "order_id", "payment_status", "total_amount"
    )
    assert collect_tuples(history_df) == [
        (n + 1, 41 + n // 2, "approved", Decimal("232.76")) for n in range(6)
    ]
    payment_ids_df = Shop(spark, shop_dir).orders.select(
        "order_id", "payments.payment_id"
    )
    assert sorted(collect_tuples(payment_ids_df)) == [
        (40, None),
        (41, [1]),
        (42, [2]),
        (43, [3]),
    ]
    assert sorted(
        collect_tuples(
            Shop(spark, shop_dir).products.select("product_id", "stock_quantity")
        )
    ) == [(1, -1), (2, 2)]


def test_booking_sets_dates_and_inventory_cache_or_rejects_with_reason(
    spark, tmp_path, output_dir
):
    orders.book_placed_orders(
        spark,
        write_shop_with_requests(tmp_path / "a", "99000000.00", 1),
        output_dir=output_dir,
    )
    shop_dir = write_shop_with_requests(tmp_path / "b", "1.00", 2)
    Store(spark, output_dir).commit(
        {"shop/products": Replace(Shop(spark, shop_dir).products)}
    )
    outcomes_df = orders.book_placed_orders(
        spark, shop_dir, output_dir=output_dir
    ).select("request_id", "outcome", "order_id")
    assert sorted(collect_tuples(outcomes_df)) == [
        (0, "amount_too_large", None),
        (1, "booked", 41),
    ]
    store = Store(spark, output_dir)
    assert collect_tuples(
        store.read(UNBOOKED_ORDERS).select("request_id", "reason")
    ) == [(0, "amount_too_large")]
    inventory_df = store.read(INVENTORY_CACHE).select("cache_key", "cache_value")
    assert sorted(collect_tuples(inventory_df)) == [
        ("inventory:1", "3"),
        ("inventory:2", "4"),
    ]
    dates_df = (
        Shop(spark, shop_dir, output_dir)
        .orders.select("expected_shipping_date", "expected_delivery_date")
        .dropna()
    )
    assert collect_tuples(dates_df) == [(date(2026, 3, 4), date(2026, 3, 11))]


def test_quarantine_accumulates_rejects_across_batches_without_duplicates(
    spark, tmp_path, output_dir
):
    for batch_name, raw_texts in (("a", ["{", None]), ("b", ["["]), ("a", ["{", None])):
        shop_dir = write_shop(
            tmp_path / batch_name,
            inbound_records=make_raw_records("return_requests", raw_texts),
        )
        orders.compute_refunds(spark, shop_dir, output_dir=output_dir)
    quarantine_df = (
        Store(spark, output_dir)
        .read("quarantine/return_requests")
        .select("record_no", "raw_text")
    )
    assert collect_multiset(quarantine_df) == Counter([(1, "{"), (2, None), (1, "[")])


def test_book_refunds_is_idempotent(spark, sample_dir, output_dir):
    inserted_rows = collect_multiset(
        orders.book_refunds(spark, sample_dir, output_dir=output_dir)
    )
    assert orders.book_refunds(spark, sample_dir, output_dir=output_dir).isEmpty()
    assert (
        collect_multiset(Shop(spark, sample_dir, output_dir).return_items)
        == collect_multiset(Shop(spark, sample_dir).return_items) + inserted_rows
    )


def test_order_line_is_refunded_once_across_batches(spark, tmp_path, output_dir):
    def run_refunds(*request_ids: int) -> list[tuple]:
        raw_texts = [
            json.dumps({"request_id": n, "order_item_id": 5, "fee_rate": 0.15})
            for n in request_ids
        ]
        shop_dir = write_shop(
            tmp_path / f"shop{len(raw_texts)}",
            shop_orders=[{"order_id": 1, "status": "delivered"}],
            order_items=[
                dict(
                    order_item_id=5,
                    order_id=1,
                    product_id=9,
                    quantity=2,
                    subtotal=Decimal("10.30"),
                )
            ],
            inbound_records=make_raw_records("return_requests", raw_texts),
        )
        return sorted(
            collect_tuples(
                orders.compute_refunds(spark, shop_dir, output_dir=output_dir)
            )
        )

    expected_refund = (1, 5, "refund", 9, 2, Decimal("1.55"), Decimal("8.75"))
    assert run_refunds(1) == [expected_refund]
    assert run_refunds(2, 1) == [
        expected_refund,
        (2, 5, "already_returned", None, None, None, None),
    ]
    assert Store(spark, output_dir).read(orders.RETURNED_LINES_TABLE).count() == 1


@pytest.mark.usefixtures("many_slices")
def test_order_ids_are_independent_of_partitioning(spark, sample_dir):
    assert_matches_reference_sql(
        orders.register_new_orders(spark, sample_dir), "register_new_orders", sample_dir
    )


def test_ratios_round_half_up_without_double_rounding(spark):
    pairs = [
        (201, 200),
        (-201, 200),
        (1, 3),
        (2, -3),
        (0, 7),
        (10**12 * 1005 - 1, 10**15),
        (5, 1000),
    ]
    ratio = rounded_ratio(col("a"), col("b"), 2)
    assert collect_tuples(
        spark.createDataFrame([*pairs, (1, 0)], "a long, b long").select(ratio)
    ) == [
        *(
            ((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP),)
            for a, b in pairs
        ),
        (None,),
    ]


def test_sample_has_exact_size_and_uniform_distribution(spark, sample_dir):
    sql = "SELECT order_id, user_id, order_date, total_amount FROM shop_orders WHERE status = 'delivered' ORDER BY 1"
    delivered = collect_tuples(query_duckdb(sample_dir, sql))
    sampled = collect_tuples(orders.sample_delivered_orders(spark, sample_dir))
    assert (
        len(sampled) == len(set(sampled) & set(delivered)) == len(delivered) * 8 // 100
    )
    quartile_counts = Counter(
        4 * delivered.index(row) // len(delivered) for row in sampled
    )
    assert all(
        abs(quartile_counts[n] - len(sampled) / 4) <= 3 * sqrt(len(sampled) / 4)
        for n in range(4)
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(200_001)
    sampled = collect_multiset(exact_sample(df, "id", 0.29, 42))
    assert len(sampled) == 58_000
    assert (
        sampled
        == collect_multiset(exact_sample(df.repartition(5), "id", 0.29, 42))
        != collect_multiset(exact_sample(df, "id", 0.29, 43))
    )
    assert [exact_sample(spark.range(n), "id", 0.08, 42).count() for n in (12, 13)] == [
        0,
        1,
    ]
