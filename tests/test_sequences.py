"""Test sliced window functions against Spark's built-in ones, using a hot key that spans several slices."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    desc,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from cartlake.plans.sequences import (
    add_last_preceding_values,
    add_lead_columns,
    add_row_number,
    add_prefix_sum,
)
from tests.support.tables import collect_multiset

pytestmark = pytest.mark.usefixtures("many_slices")

ORDER_COLUMNS = ["time", "id"]


@pytest.fixture(
    scope="module", params=[9, 400], ids=["slices of one row", "long slices"]
)
def rows(request, spark):
    rng = Random(request.param)
    data = [
        (
            rng.choice([1, 1, 1, 1, None, rng.randint(2, 30)]),
            rng.randint(0, 2),
            n,
            n if n % 67 in (2, 5) else None,
        )
        for n in range(request.param)
    ]
    return spark.createDataFrame(data, "key int, time int, id int, value int")


def group_window():
    return Window.partitionBy("key").orderBy(*ORDER_COLUMNS)


def earlier():
    return group_window().rowsBetween(Window.unboundedPreceding, -1)


def test_row_numbers_are_consecutive(rows):
    sort_columns = [desc("time"), "id"]
    assert collect_multiset(
        add_row_number(rows, sort_columns, "n")
    ) == collect_multiset(
        rows.select("*", row_number().over(Window.orderBy(*sort_columns)))
    )


def test_lead_crosses_slice_boundaries(rows):
    expected_df = rows.select(
        "*", *(lead("id", n).over(group_window()).alias(f"n{n}") for n in (1, 2, 3))
    )
    assert collect_multiset(
        add_lead_columns(rows, ["key"], ORDER_COLUMNS, "id", ["n1", "n2", "n3"])
    ) == collect_multiset(expected_df)


def test_prefix_sum_accumulates_across_slices(rows):
    expected_df = rows.select("*", coalesce(F.sum("value").over(earlier()), lit(0)))
    assert collect_multiset(
        add_prefix_sum(rows, ["key"], ORDER_COLUMNS, "value", "total")
    ) == collect_multiset(expected_df)


def test_last_preceding_value_forward_fills_across_all_null_slices(rows):
    expected_df = rows.select("*", last("value", ignorenulls=True).over(earlier()))
    assert collect_multiset(
        add_last_preceding_values(rows, ["key"], ORDER_COLUMNS, {"latest": "value"})
    ) == collect_multiset(expected_df)


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    df = spark.range(8000).selectExpr("1 AS key", "0 AS time", "id")
    lead_df = add_lead_columns(df, ["key"], ORDER_COLUMNS, "id", ["next"])
    partition_counts = (
        lead_df.groupBy(spark_partition_id()).agg(count("next").alias("rows")).collect()
    )
    assert max(partition.rows for partition in partition_counts) < 1500
