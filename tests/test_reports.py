"""Example-based tests for the reports, their options, and the report runner."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from cartlake.jobs import behaviour, graph, recommendations, reports
from cartlake.jobs.report_run import ReportsFailed, run_all_reports
from cartlake.plans import shapes
from cartlake.registry import get_reference_sql
from cartlake.sources.store import Store
from tests.support.tables import (
    assert_matches_reference_sql,
    parse_utc,
    collect_multiset,
    query_duckdb,
    collect_tuples,
    write_shop,
)


@pytest.fixture(scope="module")
def little_shop(tmp_path_factory) -> Path:
    """Write a synthetic dataset with three users, two headphone products and three other products."""
    product_names = {
        101: "Wireless Headphones",
        102: "Studio Headphones",
        103: "Speaker",
        201: "Dress",
        301: "Vase",
    }
    purchases = [
        (1, 101),
        (1, 102),
        (1, 201),
        (2, 101),
        (2, 201),
        (2, 301),
        (3, 103),
        (3, 301),
        (3, 301),
    ]
    views = [(1, 101), (1, 101), (1, 301), (3, 101), (3, 201)]
    order_dates = ["01T23:59", "02T00:01", "02T12:00", "06T00:00"]
    return write_shop(
        tmp_path_factory.mktemp("little"),
        shop_users=[{"user_id": n, "username": f"shopper{n}"} for n in (1, 2, 3)],
        categories=[
            {"category_id": 1, "category_name": "electronics"},
            {"category_id": 2, "category_name": "fashion"},
        ],
        products=[
            {"product_id": n, "category_id": n // 100, "product_name": name}
            for n, name in product_names.items()
        ],
        shop_orders=[
            *(
                {
                    "order_id": n,
                    "user_id": n,
                    "status": "cancelled",
                    "order_date": parse_utc("2026-01-04"),
                }
                for n in (1, 2, 3)
            ),
            *(
                {
                    "order_id": n,
                    "user_id": 1,
                    "status": "shipped",
                    "order_date": parse_utc(f"2026-01-{date}"),
                }
                for n, date in enumerate(order_dates, 10)
            ),
        ],
        order_items=[
            {"order_item_id": n, "order_id": order_id, "product_id": product_id}
            for n, (order_id, product_id) in enumerate(purchases)
        ],
        user_events=[
            {
                "event_id": n,
                "event_type": "page_view",
                "user_id": user_id,
                "product_id": product_id,
            }
            for n, (user_id, product_id) in enumerate(views)
        ],
        carts=[
            {
                "cart_id": n,
                "created_at": parse_utc("2026-01-30"),
                "converted_to_order": is_converted,
            }
            for n, is_converted in enumerate([True, False, None])
        ],
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [(201, 3), (101, 1), (102, 1)]),
        ({"strict": True}, [(201, 3), (101, 1), (102, 1)]),
        ({"name_contains": "headphone"}, [(201, 3), (301, 2), (101, 1)]),
        ({"name_contains": "headphone", "strict": True}, []),
    ],
    ids=["by name", "strict by name", "whole category", "strict without a match"],
)
def test_co_purchases_count_once_per_target_product(
    spark, little_shop, monkeypatch, options, expected
):
    columns = ["product_id", "co_purchase_count"]
    assert (
        collect_tuples(
            reports.bought_with_headphones(spark, little_shop, **options).select(
                *columns
            )
        )
        == expected
    )
    by_category_df = recommendations.bought_with_by_category(
        spark, little_shop, **options
    )
    assert (
        collect_tuples(
            by_category_df.filter("category_id = 1").orderBy("place").select(*columns)
        )
        == expected
    )
    monkeypatch.setattr(shapes, "_PUSHED_KEYS", 0)
    assert (
        collect_tuples(
            reports.bought_with_headphones(spark, little_shop, **options).select(
                *columns
            )
        )
        == expected
    )


def test_repeated_views_add_weight_but_repeated_purchases_do_not(spark, little_shop):
    also_bought_df = recommendations.viewed_also_bought(
        spark, little_shop, product_id=101
    ).orderBy("place")
    also_viewed_df = recommendations.viewed_also_viewed(
        spark, little_shop, product_id=101
    ).orderBy("place")
    assert collect_tuples(also_bought_df.select("product_id", "strength")) == [
        (102, 2),
        (201, 2),
        (103, 1),
        (301, 1),
    ]
    assert collect_tuples(also_viewed_df.select("product_id", "view_pairs")) == [
        (301, 2),
        (201, 1),
    ]


def test_subgraph_keeps_only_edges_between_selected_nodes(spark, little_shop):
    subgraph_df = graph.graph_subgraph(
        spark,
        little_shop,
        user_condition="user_id = 3",
        product_condition="product_id > 200",
    )
    assert sorted(collect_tuples(subgraph_df.filter("label != 'Category'"))) == [
        ("BELONGS_TO", "201", "fashion", None),
        ("PURCHASED", "3", "301", 2),
        ("Product", "201", "", None),
        ("Product", "301", "", None),
        ("User", "3", "", None),
    ]


def test_browsing_paths_support_single_hop_and_start_product(spark, awkward_dir):
    sql = f"""SELECT product_id, next_id, count(*) AS paths, count(DISTINCT user_id) AS users
              FROM ({get_reference_sql("_view_sequences")}) WHERE product_id = 2 AND next_id IS NOT NULL GROUP BY ALL"""
    assert collect_multiset(
        behaviour.browsing_paths(spark, awkward_dir, hops=1, start_product_id=2)
    ) == collect_multiset(query_duckdb(awkward_dir, sql))


def test_browsing_paths_support_any_number_of_hops(spark, tmp_path):
    view_event = {
        "user_id": 1,
        "event_type": "page_view",
        "event_time": parse_utc("2026-01-01"),
    }
    shop_dir = write_shop(
        tmp_path,
        user_events=[view_event | {"event_id": n, "product_id": n} for n in range(8)],
    )
    paths_df = behaviour.browsing_paths(spark, shop_dir, hops=7)
    assert paths_df.columns[5:8] == [
        "sixth_product_id",
        "stop_7_product_id",
        "stop_8_product_id",
    ]
    assert collect_tuples(paths_df) == [(*range(8), 1, 1)]


def test_days_between_purchases_uses_calendar_days(spark, little_shop):
    gaps_df = reports.days_between_purchases(spark, little_shop, username="SHOPPER1")
    assert collect_tuples(gaps_df) == [(1, "shopper1", 3, Decimal("1.7"))]


def test_cart_with_null_conversion_flag_counts_only_in_total(spark, little_shop):
    assert collect_tuples(reports.cart_abandonment_rate(spark, little_shop)) == [
        (Decimal("33.33"), 3, 1)
    ]
    assert collect_tuples(
        reports.cart_abandonment_rate(spark, little_shop, days=29)
    ) == [(None, 0, None)]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (reports.recent_views_per_user, {"user_id": 2}),
        (reports.searches_by_time_of_day, {"user_id": 2}),
        (behaviour.search_term_frequency, {"user_id": 2}),
        (reports.order_history, {"username": "sHOPPER1"}),
        (reports.return_history, {"username": "sHOPPER1"}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_single_user_report_matches_filtered_full_report(
    spark, awkward_dir, job, options
):
    expected = collect_multiset(
        job(spark, awkward_dir).filter(col("user_id") == options.get("user_id", 1))
    )
    assert expected and collect_multiset(job(spark, awkward_dir, **options)) == expected


def test_results_are_independent_of_session_time_zone(spark, awkward_dir, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_matches_reference_sql(
        reports.searches_by_time_of_day(spark, awkward_dir),
        "searches_by_time_of_day",
        awkward_dir,
    )
    assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Kathmandu"


def test_selected_reports_are_saved_previewed_and_overwritten(
    spark, awkward_dir, output_dir, capsys
):
    options = {"output_dir": output_dir, "only": ["3", "cart_abandonment_rate"]}
    run_all_reports(spark, awkward_dir, as_of=parse_utc("2030-01-01"), **options)
    assert collect_tuples(
        Store(spark, output_dir).read("report/cart_abandonment_rate")
    ) == [(None, 0, None)]
    assert [
        row[0] for row in collect_tuples(run_all_reports(spark, awkward_dir, **options))
    ] == [3, 11]
    for name in ("low_stock_products", "cart_abandonment_rate"):
        assert_matches_reference_sql(
            Store(spark, output_dir).read(f"report/{name}"), name, awkward_dir
        )
    stdout = capsys.readouterr().out
    assert (
        stdout.index("stock_quantity")
        < stdout.index("restored_links")
        < stdout.index("cached_users")
    )
    header, *preview = stdout.split("\n\n")[0].splitlines()[1:]
    stored_ids = {
        str(product_id)
        for product_id, *_ in collect_tuples(
            Store(spark, output_dir).read("report/low_stock_products")
        )
    }
    assert (
        header.split()[0] == "product_id"
        and len({line.split()[0] for line in preview} & stored_ids) == 3
    )


def test_runner_fails_fast_on_missing_input(spark, tmp_path, output_dir):
    with pytest.raises(FileNotFoundError, match="cart_items, carts"):
        run_all_reports(spark, tmp_path, output_dir=output_dir)
    assert not Path(output_dir).exists()


def test_failed_report_is_shown_as_failed_not_empty(
    spark, tmp_path, output_dir, capsys
):
    shop_dir = write_shop(tmp_path / "shop")
    # Deliberately corrupt the carts table so that its report fails.
    (shop_dir / "carts.parquet" / "part-0.parquet").write_text("this is not Parquet")
    with pytest.raises(ReportsFailed, match="cart_abandonment_rate"):
        run_all_reports(spark, shop_dir, output_dir=output_dir, only=["3", "11"])
    assert "Report 11, cart_abandonment_rate: FAILED" in capsys.readouterr().out
    assert [name for name in Store(spark, output_dir).tables if "report" in name] == [
        "report/low_stock_products"
    ]
