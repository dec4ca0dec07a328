"""Skew-resistant window functions for groups of any size.

A regular window sends a whole group to one task. Here the rows are range-partitioned by the group and sort keys
into partitions of roughly equal size (identified by `_slice`), so a skewed group spans many of them. Each
partition is windowed independently, and only a few rows per partition carry state across partition boundaries.

`order_by` must be unique within a group. Each function runs the sort eagerly, because every later step has to
see the same partitioning.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    coalesce,
    explode,
    get,
    last,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    transform,
    when,
)

from cartlake.functions.values import typed_literal
from cartlake.plans.lineage import materialize_counting

Order = Sequence[Column | str]
Aggregate = Callable[[str], Column]

# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
_INDEX_BITS = 33


def add_row_number(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a global row number, starting at 1 and without gaps."""
    partitioned_df, _ = _range_partition(df, order_by)
    return partitioned_df.select(
        *df.columns,
        (_global_row_index(_partition_offsets(partitioned_df)) + 1).alias(output_col),
    )


def add_lead_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value_col: str,
    output_cols: Sequence[str],
) -> DataFrame:
    """Add `lead(value_col, 1)` within each group as `output_cols[0]`, `lead(value_col, 2)` as `output_cols[1]`, etc.

    The few rows that follow each partition are replicated into it, so that the lookahead can cross the boundary.
    """
    partitioned_df, num_partitions = _range_partition(df, [*group_by, *order_by])
    offsets = _partition_offsets(partitioned_df)

    def get_target_partition(offset: Column, next_partition: Column) -> Column:
        return when(
            (_global_row_index(offsets) - offset).between(0, len(output_cols) - 1),
            next_partition - 1,
        )

    leading_rows = partitioned_df.filter(_index_in_partition() < len(output_cols))
    overlap_rows = leading_rows.withColumn(
        "_host", explode(array_compact(transform(offsets, get_target_partition)))
    )
    padded_df = (
        partitioned_df.withColumn("_host", F.col("_slice"))
        .unionByName(overlap_rows)
        .repartitionById(num_partitions, "_host")
    )
    window = Window.partitionBy("_host", *group_by).orderBy("_position")
    lead_df = padded_df.withColumns(
        {name: lead(value_col, n).over(window) for n, name in enumerate(output_cols, 1)}
    )
    return lead_df.filter("_host = _slice").select(*df.columns, *output_cols)


def add_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value_col` over the group's preceding rows, or 0 for the first row."""
    return add_prefix_sums(df, group_by, order_by, {output_col: value_col})


def add_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value_cols: Mapping[str, str],
) -> DataFrame:
    """Apply `add_prefix_sum` to each `output name: input column` entry of `value_cols`, using a single sort."""
    scanned_df = _scan(
        df,
        group_by,
        order_by,
        list(value_cols.values()),
        per_slice=F.sum,
        running=F.sum,
    )
    prefix_sums = (
        (
            coalesce(f"_within_{col}", lit(0)) + coalesce(f"_carried_{col}", lit(0))
        ).alias(name)
        for name, col in value_cols.items()
    )
    return scanned_df.select(*df.columns, *prefix_sums)


def add_prefix_min(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the minimum of `value_col` over the group's preceding rows, or null if none has a value."""
    scanned_df = _scan(
        df, group_by, order_by, [value_col], per_slice=F.min, running=F.min
    )
    return scanned_df.select(
        *df.columns,
        least(f"_within_{value_col}", f"_carried_{value_col}").alias(output_col),
    )


def add_last_preceding_values(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value_cols: Mapping[str, str],
) -> DataFrame:
    """Add the last non-null value in the group's preceding rows for each `output name: input column` of `value_cols`.

    Applied to the union of two tables, this is an as-of join.
    """
    scanned_df = _scan(
        df,
        group_by,
        order_by,
        list(value_cols.values()),
        per_slice=lambda col: max_by(
            col, when(F.col(col).isNotNull(), F.col("_position"))
        ),
        running=lambda col: last(col, ignorenulls=True),
    )
    last_values = [
        coalesce(f"_within_{col}", f"_carried_{col}").alias(name)
        for name, col in value_cols.items()
    ]
    return scanned_df.select(*df.columns, *last_values)


def _range_partition(df: DataFrame, order_by: Order) -> tuple[DataFrame, int]:
    """Range-partition and sort the rows, adding the partition ID as `_slice` and an ascending `_position`.

    Returns the materialized DataFrame and its number of non-empty partitions (at least 1).
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_slice": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    partitioned_df, num_partitions = materialize_counting(
        sorted_df.withColumns(position_cols), _index_in_partition() == 0
    )
    return partitioned_df, max(num_partitions, 1)


def _index_in_partition() -> Column:
    return F.col("_position").bitwiseAND(2**_INDEX_BITS - 1)


def _partition_offsets(partitioned_df: DataFrame) -> Column:
    """Return an array of each partition's starting row offset. It has at most one entry per shuffle partition."""
    row_counts = dict(partitioned_df.groupBy("_slice").count().collect())
    preceding_counts = (
        row_counts.get(partition_id, 0)
        for partition_id in range(max(row_counts, default=0))
    )
    return typed_literal(list(accumulate(preceding_counts, initial=0)), "array<bigint>")


def _global_row_index(offsets: Column) -> Column:
    return get(offsets, F.col("_slice")) + _index_in_partition()


def _scan(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value_cols: list[str],
    per_slice: Aggregate,
    running: Aggregate,
) -> DataFrame:
    """Run an exclusive prefix scan of each value column within its group.

    `_within_<column>` aggregates the preceding rows in the same partition, and `_carried_<column>` aggregates the
    preceding partitions. Only the first group in a partition can continue from an earlier one, so the broadcast
    carry-over table has at most two rows per partition, regardless of data size.
    """
    partitioned_df, num_partitions = _range_partition(df, [*group_by, *order_by])
    # Wrapping the group columns in a struct makes the joins null-safe.
    group_key = struct(*group_by).alias("_group")
    boundary_groups = partitioned_df.filter(_index_in_partition() == 0).select(
        group_key
    )
    partial_aggregates = (
        partitioned_df.select("*", group_key)
        .join(broadcast(boundary_groups), "_group", "left_semi")
        .groupBy("_group", "_slice")
        .agg(*(per_slice(col).alias(col) for col in value_cols))
    )
    preceding_partitions = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_df = partial_aggregates.select(
        "_group",
        "_slice",
        *(
            running(col).over(preceding_partitions).alias(f"_carried_{col}")
            for col in value_cols
        ),
    )
    local_window = Window.partitionBy("_slice", *group_by).orderBy("_position")
    preceding_rows = local_window.rowsBetween(Window.unboundedPreceding, -1)
    local_scan_df = partitioned_df.repartitionById(num_partitions, "_slice").select(
        "*",
        group_key,
        *(
            running(col).over(preceding_rows).alias(f"_within_{col}")
            for col in value_cols
        ),
    )
    return local_scan_df.join(broadcast(carry_over_df), ["_group", "_slice"], "left")
