"""Test jobs against hand-computed results on small datasets that cover each rule's boundary cases."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support.tables import parse_utc, make_raw_records, collect_tuples, write_shop

D = Decimal


def rows(columns: str, *values: tuple) -> list[dict]:
    """Build row dicts from tuples. Timestamps omit the year (2026) and amounts are passed as strings."""

    def parse_value(column: str, value):
        if value is not None and column.endswith(("_at", "_time", "_date")):
            return parse_utc(f"2026-{value}")
        return (
            D(value)
            if value is not None
            and column.endswith(("price", "total", "amount", "fee"))
            else value
        )

    return [
        {
            column: parse_value(column, value)
            for column, value in zip(columns.split(), row)
        }
        for row in values
    ]


@pytest.fixture(scope="module")
def quiet_shop(tmp_path_factory) -> Path:
    payments = [
        {"payment_method": "paypal", "payment_status": "approved", "amount": D(n)}
        for n in ("20.00", "12.99")
    ]
    return write_shop(
        tmp_path_factory.mktemp("worked"),
        shop_users=rows(
            "user_id username addresses",
            (1, "ann"),
            (2, "bo"),
            (3, "cy", [{"address_id": 7}]),
            (4, "di"),
        ),
        categories=rows(
            "category_id category_name parent_category_id",
            (1, "home"),
            (2, "fashion", 1),
        ),
        products=rows(
            "product_id category_id product_name base_price stock_quantity",
            (1, 1, "Lamp", "10.00", 5),
            (2, 1, "Vase", "2.50", 4),
            (3, 2, "Coat", "80.00", -1),
            (4, None, "Odd", "1.00", 0),
        ),
        product_catalog=rows(
            "product_id category attributes variants",
            (1, "Home", '{"watts": 40}'),
            (
                3,
                "fashion",
                '{"material": "wool"}',
                [{"color": "Blue", "size": "L"}, {"color": "blue ", "size": "M"}],
            ),
            (9, "home", "[]"),
        ),
        shop_orders=rows(
            "order_id user_id order_date status total_amount tax_amount shipping_fee shipping_option payments"
            " shipping_address_id",
            (1, 1, "02-08", "shipped", "32.99", "2.00", "5.99", "standard", payments),
            (2, 1, "02-20", "cancelled", "86.40", "6.40", "0.00", "overnight", None, 7),
            (3, 2, "01-31T23:59:59", "delivered"),
            (4, 2, "02-09", None),
        ),
        order_items=rows(
            "order_item_id order_id product_id quantity subtotal",
            (1, 1, 1, 2, "20.00"),
            (2, 1, 99, 1, "5.00"),
            (3, 2, 3, 1, "80.00"),
            (4, 3, 1, 1, None),
            (5, 4, 2, 1, None),
        ),
        return_items=rows(
            "return_item_id return_id order_item_id product_id user_id quantity refund_amount",
            (1, 1, 1, 1, 1, 1, "9.00"),
            (2, 2, 1, 1, 1, 1, "0.50"),
        ),
        carts=rows(
            "cart_id user_id created_at is_active converted_to_order",
            (1, 1, "02-01", True, False),
            (2, 1, "01-31T23:59:59", True, False),
            (3, 1, "02-03", True, None),
            (4, None, "02-03", True, False),
        ),
        cart_items=rows(
            "cart_id product_id quantity",
            (1, 1, 1),
            (1, 1, 2),
            (1, 2, 2),
            (1, 99, 1),
            (2, 1, 1),
        ),
        user_sessions=rows(
            "session_id user_id device_type status created_at expires_at restored_from_session_id last_active_at",
            ("a", 1, "tablet", "active", "02-01", "02-03", None, "02-01"),
            ("b", 1, "mobile", "revoked", "02-02", "02-09", "a"),
            ("c", 1, None, "active", "02-03", "02-04", "b"),
            ("d", 1, "mobile", "active", "02-04", "02-05", "lost"),
            ("e", 4, "laptop", "expired", None, "02-05", "e"),
        ),
        user_events=rows(
            "event_id user_id event_type event_time product_id session_id device_type payload",
            *[(1, 1, "page_view", "02-01", 1, "a", "tablet", {"category": "home"})] * 2,
            (2, 1, "add_to_cart", "02-01", 1),
            (3, 1, "page_view", "02-02", 3, "a", "tablet", {"category": "Shoes"}),
            (4, 1, "add_to_cart", "02-03", 3),
            (5, 2, "add_to_cart", "01-01", 1),
            (6, 2, "page_view", "01-24T23:59:58", 1),
            (7, None, "page_view", None, 1),
            (
                8,
                1,
                "search",
                "02-05T06:00",
                None,
                "a",
                None,
                {"search_term": " Lamp", "results_count": 0},
            ),
            (9, 1, "search", "02-05T06:00", None, "a", None, {"search_term": "lamp"}),
            (10, 1, "click", "02-05T06:01", 1, "a"),
            (11, 1, "search", "02-05T22:00", None, "a", None, {"search_term": "lamp"}),
        ),
    )


# Maps each job name to the columns to compare, followed by the expected rows.
QUIET_SHOP_EXPECTED = {
    "customer_profile": (
        "*",
        (1, 1, D("32.99"), parse_utc("2026-02-08"), D("9.50"), 2, 2, 2, "Shoes"),
        (2, 1, 0, parse_utc("2026-01-31T23:59:59"), 0, 0, 0, 1, None),
        (3, 0, 0, None, 0, 0, 0, 0, None),
        (4, 0, 0, None, 0, 0, 1, 0, None),
    ),
    "product_scorecard": (
        "*",
        (1, 1, 5, 3, 2, 3, 20, 2, D("66.67"), 1),
        (2, 1, 4, 0, 1, 0, 0, 0, None, 2),
        (3, 2, -1, 1, 0, 0, 0, 0, None, 1),
        (4, None, 0, 0, 0, 0, 0, 0, None, 1),
    ),
    "monthly_category_revenue": (
        "*",
        ("2026-01", "home", 1, 1, 1, 0, 0, 0),
        ("2026-02", "home", 1, 1, 2, 20, D("9.50"), D("10.50")),
        ("2026-02", "unknown", 1, 1, 1, 5, 0, 5),
    ),
    "view_cart_purchase_funnel": ("*", (1, "home", 2, 1, 1), (2, "fashion", 1, 1, 0)),
    "abandoned_cart_followup": ("*", (1, 1, 3, 35, 2, 5), (2, 1, 1, 10, 0, 10)),
    "restore_session_on_login": (
        "session_id previous_session_id restore_source device_changed cart_id",
        ("a", None, "none", False, 2),
        ("b", "a", "cache", True, 1),
        ("c", "b", "durable", False, 1),
        ("d", "c", "durable", False, 3),
    ),
    "session_restore_chains": (
        "*",
        ("a", "a", 0, "complete"),
        ("b", "a", 1, "complete"),
        ("c", "a", 2, "complete"),
        ("d", "d", 0, "broken"),
        ("e", None, None, "cycle"),
    ),
    "cross_device_users": (
        "user_id session_count device_count restored_links",
        (1, 4, 2, 3),
    ),
    "purchase_view_attribution": (
        "order_item_id view_event_id view_device seconds_to_purchase",
        (1, 1, "tablet", 7 * 86_400),
        (2, None, None, None),
        (4, None, None, None),
    ),
    "search_click_through": ("*", ("lamp", 3, 1, 1)),
    "search_term_frequency": ("*", (1, "lamp", 2, 1), (1, " Lamp", 1, 2)),
    "searches_by_time_of_day": (
        "search_term time_of_day frequency",
        (" Lamp", "morning", 1),
        ("lamp", "morning", 1),
        ("lamp", "night", 1),
    ),
    "product_popularity": ("*", (1, 3, 2), (3, 1, 1)),
    "recent_views_per_user": (
        "user_id view_rank product_id",
        (1, 1, 3),
        (1, 2, 1),
        (2, 1, 1),
    ),
    "audit_order_amounts": (
        "*",
        (2, "shipping", D("24.99"), 0),
        (3, "tax", 0, None),
        (4, "tax", 0, None),
    ),
    "order_history": ("order_item_id payment_no", (1, 1), (1, 2), (2, 1), (2, 2)),
    "customer_recency": (
        "user_id total_orders days_since_last_purchase",
        (1, 1, 21),
        (2, 1, 29),
        (3, 0, None),
        (4, 0, None),
    ),
    "cart_summary": ("cart_id item_count total_amount", (1, 3, 35), (2, 1, 10)),
    "top_carts": ("place cart_id", (1, 1), (2, 2)),
    "low_stock_products": ("product_id stock_quantity", (3, -1), (2, 4)),
    "blue_or_large_fashion": ("product_id matching_variants", (3, 1)),
    "fashion_products_with_attributes": (
        "product_id variant_no attr_material",
        (3, 1, "wool"),
        (3, 2, "wool"),
    ),
    "catalog_consistency": (
        "product_id problem",
        (1, "category_differs"),
        (2, "no_document"),
        (4, "no_document"),
        (9, "no_product"),
    ),
    "catalog_attribute_drift": (
        "attribute_name value_type",
        ("watts", "number"),
        ("material", "string"),
    ),
    "co_purchase_edges": ("*", (1, 99, 1), (99, 1, 1)),
    "category_products": ("product_id product_name", (3, "Coat")),
    "catalog_attributes": (
        "variant_no attr_material variant_color",
        (1, "wool", "Blue"),
        (2, "wool", "blue "),
    ),
    "catalog_variant_search": ("product_id", (3,)),
    "catalog_match_counts": (
        "*",
        ("Home", 1, 0, 0, 0),
        ("home", 1, 0, 0, 0),
        ("fashion", 1, 0, 1, 1),
    ),
    "build_catalog_documents": (
        "product_id sku",
        (1, None),
        (2, None),
        (3, "FA-3-L-Blu"),
        (3, "FA-3-M-blu"),
    ),
    "category_tree_rollup": ("*", (1, 1, 0, 3, 8, 20), (2, 1, 1, 1, -1, 0)),
    "build_purchase_graph": (
        "label source_key target_key",
        *((label, key, "") for label in ("User", "Product") for key in "1234"),
        *(("Category", name, "") for name in ("home", "fashion")),
        *(
            ("BELONGS_TO", *endpoints)
            for endpoints in (("1", "home"), ("2", "home"), ("3", "fashion"))
        ),
        *(("PURCHASED", *endpoints) for endpoints in ("11", "13", "21", "22")),
    ),
    "graph_event_edges": (
        "event_id edge_type",
        *((event_id, "VIEWED") for event_id in (1, 3, 6)),
        *((event_id, "ADDED_TO_CART") for event_id in (2, 4, 5)),
    ),
    "graph_order_edges": (
        "edge_type edge_id",
        *(("PLACED", order_id) for order_id in (1, 2, 3, 4)),
        *(
            (edge_type, order_item_id)
            for edge_type in ("CONTAINS", "PURCHASED")
            for order_item_id in (1, 3, 4, 5)
        ),
    ),
    "buyers_also_bought": (
        "bought_product_id place product_id",
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (3, 1, 1),
    ),
    "daily_page_views": (
        "*",
        (date(2026, 1, 24), 1, 1),
        (date(2026, 2, 1), 1, 1),
        (date(2026, 2, 2), 3, 1),
    ),
    "enrich_events": (
        "event_id device_type page_url",
        (1, "tablet", "/products/home/1"),
        (3, "tablet", "/products/fashion/3"),
        *((event_id, None, "/products/home/1") for event_id in (6, 7)),
        *((event_id, None, None) for event_id in (2, 4, 5)),
        *((event_id, "tablet", None) for event_id in (8, 9, 10, 11)),
    ),
    "expire_events": (
        "event_month expired_rows kept_rows",
        ("2026-01", 0, 2),
        ("2026-02", 0, 9),
        ("none", 0, 1),
    ),
    "reprice_orders": (
        "order_id total_amount",
        (1, D("32.99")),
        (2, D("111.39")),
        (3, None),
        (4, None),
    ),
    "stream_view_flush": (
        "window_start product_id view_count",
        (parse_utc("2026-01-24T23:55"), 1, 1),
        (parse_utc("2026-02-01"), 1, 1),
        (parse_utc("2026-02-02"), 3, 1),
    ),
    "stream_user_sessions": (
        "user_id session_start event_count",
        (1, parse_utc("2026-02-01"), 4),
        (1, parse_utc("2026-02-05T06:00"), 4),
        (2, parse_utc("2026-01-01"), 1),
        (2, parse_utc("2026-01-24T23:59:58"), 1),
    ),
    "check_foreign_keys": (
        "*",
        ("cart_items", "product_id", "99", 1),
        ("order_items", "product_id", "99", 1),
        ("user_sessions", "restored_from_session_id", "lost", 1),
    ),
    "delete_dormant_users": (
        "*",
        (2, "blocked", 0, 2, 0, 0, 0),
        (3, "blocked", 0, 1, 0, 0, 0),
        (4, "deleted", 0, 0, 0, 0, 1),
    ),
}
QUIET_SHOP_EXPECTED["stream_enriched_events"] = QUIET_SHOP_EXPECTED["enrich_events"]


def make_order_request(request_id: int, quantities: dict[int, int], **overrides) -> str:
    lines = [
        {"product_id": product_id, "quantity": quantity}
        for product_id, quantity in quantities.items()
    ]
    # The card digits are synthetic test data.
    defaults = {
        "user_id": 1,
        "shipping_option": "standard",
        "payment_method": "credit_card",
        "card_last_four": "0042",
    }
    return json.dumps(
        {"request_id": request_id, "lines": lines, **defaults, **overrides}
    )


@pytest.fixture(scope="module")
def busy_shop(tmp_path_factory) -> Path:
    baskets = [
        (2, 10, 11, 3, 3),
        *[(2, 10, 11, 3)] * 3,
        (11, 10, 2, None),
        *[(3, 4), (7, 8)] * 3,
        (4, 7),
        (4, 7, 7),
    ]
    visits = [(3, 10, 4), (3, 10, 4), (2, 10), (2, 10), (4, 7, 4, 7)]
    views = [
        (user, "page_view", "02-01", product)
        for user, visit in enumerate(visits)
        for product in visit
    ]
    requests = [
        make_order_request(1, {2: 2, 3: 1}),
        make_order_request(1, {2: 9}),
        make_order_request(
            2,
            {2: 1},
            status="cancelled",
            payment_method="paypal",
            order_date=None,
            billing_address_id=99,
        ),
        make_order_request(3, {2: 1, 99: 1}),
    ]
    # Synthetic catalog documents that are deliberately invalid.
    documents = ["[1]", '{"product_id": 1.0, "category": null, "tags": "[]"}', None]
    documents.append('{"product_id": 1, "category": "", "attributes": {}}')
    addresses = rows(
        "address_id address_type", (8, "shipping"), (7, "shipping"), (9, "billing")
    )
    return write_shop(
        tmp_path_factory.mktemp("busy"),
        shop_users=rows("user_id addresses", (1, addresses)),
        categories=rows("category_id category_name", (1, "electronics")),
        products=rows(
            "product_id category_id product_name base_price",
            (2, 1, "Headphones", "10.00"),
            (3, 1, "Headphone pad", "0.32"),
            (4, 1, "headphones", "5.00"),
        ),
        order_items=rows(
            "order_id product_id",
            *((n, item) for n, basket in enumerate(baskets) for item in basket),
        ),
        user_events=rows(
            "event_id user_id event_type event_time product_id",
            *((n, *view) for n, view in enumerate(views)),
        ),
        carts=rows(
            "cart_id session_id created_at converted_to_order",
            (1, "a", "01-29T23:59:59", False),
            (2, "b", "01-30", False),
            (3, None, "01-01", None),
        ),
        cart_items=rows("cart_item_id cart_id", (1, 1), (2, 2), (3, 99)),
        user_sessions=rows(
            "session_id status expires_at restored_from_session_id",
            ("a", "expired", "01-01"),
            ("b", "revoked", "01-01", "a"),
            ("c", "expired", "01-30", "lost"),
            ("d", "active", "01-01", "b"),
        ),
        inbound_records=make_raw_records("order_requests", requests)
        + make_raw_records("product_catalog.json", documents, 11),
    )


BUSY_SHOP_EXPECTED = {
    "frequent_bundles": (
        "*",
        ("2,10", 2, 5),
        ("2,11", 2, 5),
        ("10,11", 2, 5),
        ("2,10,11", 3, 5),
    ),
    "co_purchase_clusters": (
        "*",
        *((product_id, 2, 5) for product_id in (2, 3, 4, 10, 11)),
        (7, 7, 2),
        (8, 7, 2),
    ),
    "browsing_hops_from_headphones": ("*", (2, 0, 2), (3, 0, 3), (10, 1, 2), (4, 2, 2)),
    "purge_carts_and_sessions": (
        "*",
        ("carts", "1", "deleted"),
        ("cart_items", "1", "deleted"),
        ("user_sessions", "a", "deleted"),
        ("user_sessions", "b", "blocked"),
        ("user_sessions", "b", "unlinked"),
    ),
    "derive_payments": (
        "*",
        (
            1,
            "credit_card",
            "approved",
            D("27.94"),
            parse_utc("2026-03-01T08:00"),
            "0042",
            8,
        ),
        (2, "paypal", "declined", D("16.79"), None, None, 99),
    ),
    "check_catalog_documents": (
        "*",
        *((record_no, "", "malformed") for record_no in (11, 13)),
        *((12, name, "wrong_type") for name in ("product_id", "category", "tags")),
        (12, "attributes", "missing"),
    ),
}
EXPECTED_BY_SHOP = {"quiet_shop": QUIET_SHOP_EXPECTED, "busy_shop": BUSY_SHOP_EXPECTED}


@pytest.mark.parametrize(
    ("shop", "name"),
    [(shop, name) for shop, cases in EXPECTED_BY_SHOP.items() for name in cases],
)
def test_job_output_matches_expected_rows(results, shop, name):
    columns, *expected = EXPECTED_BY_SHOP[shop][name]
    result = results[shop, name].result()
    actual = collect_tuples(
        result if columns == "*" else result.select(columns.split())
    )
    assert len(actual) == len(expected) and set(actual) == set(expected)
