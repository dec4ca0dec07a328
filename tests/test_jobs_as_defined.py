"""Test each job against its reference SQL, where defined, and run every job on empty input tables."""

import pytest

from cartlake.registry import JOBS, get_reference_sql
from tests.support.tables import (
    assert_matches_reference_sql,
    query_duckdb,
    collect_tuples,
)

CASES = [
    (shop, name)
    for shop in ("awkward_dir", "sample_dir", "empty_dir")
    for name in JOBS
    if get_reference_sql(name) or shop == "empty_dir"
]
SORTED_JOBS = {
    "low_stock_products",
    "product_popularity",
    "searches_by_time_of_day",
    "cart_summary",
    "order_history",
    "return_history",
    "bought_with_headphones",
    "customer_recency",
}


@pytest.mark.parametrize(("shop", "name"), CASES)
def test_job_matches_reference_sql(request, results, shop, name):
    result = results[shop, name].result()
    shop_dir = request.getfixturevalue(shop)
    if get_reference_sql(name):
        assert_matches_reference_sql(result, name, shop_dir)
    elif name == "setup_then_reports":
        assert collect_tuples(result) == [
            (*row, 0)
            for row in sorted(
                collect_tuples(
                    query_duckdb(shop_dir, get_reference_sql("run_all_reports"))
                )
            )
        ]
    else:
        assert all(
            value == 0
            for row in collect_tuples(result)
            for value in row
            if not isinstance(value, str)
        )
    if name in SORTED_JOBS:
        assert collect_tuples(result) == collect_tuples(
            query_duckdb(shop_dir, get_reference_sql(name))
        )
    assert len(result) > 0 or shop == "empty_dir"
