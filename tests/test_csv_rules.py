"""Exhaustively test CSV validation on small inputs against the pure-Python reference. All data is synthetic."""

from itertools import product

from cartlake.model import feeds
from cartlake.operators.records import ValidatedBatch
from cartlake.sources.shop import Shop
from tests.support.plain_records import accepted, judge_all
from tests.support.tables import make_raw_records, collect_tuples, write_shop


def assert_matches_reference_parser(spark, data_dir, feed, texts):
    records = make_raw_records(
        feed.name, [f"{key},{text}" for key, text in enumerate(texts)]
    )
    batch = ValidatedBatch(
        Shop(spark, write_shop(data_dir, inbound_records=records)).records([feed]),
        [feed],
    )
    reference_results = judge_all(records)
    expected_rejected = {
        result.record_no: result.verdict
        for result in reference_results
        if result.verdict
    }
    expected_accepted = [
        (*result.values.values(), result.record_no)
        for result in accepted(reference_results, feed)
    ]
    assert (
        expected_rejected
        and dict(collect_tuples(batch.rejected().select("record_no", "verdict")))
        == expected_rejected
    )
    assert (
        expected_accepted
        and sorted(collect_tuples(batch.accepted(feed))) == expected_accepted
    )


def test_all_short_combinations_of_quotes_commas_and_line_breaks(spark, tmp_path):
    combinations = [
        "".join(chars)
        for length in range(7)
        for chars in product('",\r\na', repeat=length)
    ]
    texts = [f"name {n},,{value}" for n, value in enumerate(combinations)] + [
        f"{value},," for value in combinations
    ]
    assert_matches_reference_parser(spark, tmp_path, feeds.CATEGORIES, texts)


def test_calendar_dates_and_time_boundary_values(spark, tmp_path):
    dates = [
        f"{year}-{month:02}-{day:02}"
        for year in (1900, 2000, 2025)
        for month in range(14)
        for day in range(33)
    ]
    times = ["00:00:00", "23:59:59", "24:00:00", "12:60:00", "12:00:60"]
    assert_matches_reference_parser(
        spark,
        tmp_path,
        feeds.CART_ITEMS,
        [f"1,1,1,{d} {t}" for d in dates for t in times],
    )


def test_numeric_type_boundary_values(spark, tmp_path):
    numbers = [
        sign * (limit + offset)
        for limit in (0, 10**8, 2**31, 2**63)
        for offset in (-1, 0, 1)
        for sign in (1, -1)
    ]
    templates = ["{},,,,1,", "1,,,{},1,", "1,,,{}.99,1,", "1,,,,{},"]
    assert_matches_reference_parser(
        spark,
        tmp_path,
        feeds.ORDER_ITEMS,
        [t.format(n) for t in templates for n in numbers],
    )
