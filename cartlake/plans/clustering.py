"""Z-order clustering: a single sort key that tends to colocate rows with similar values across several columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    getbit,
    lit,
    percentile_approx,
    unix_micros,
    when,
)

from cartlake.functions.values import typed_literal

_RANK_BITS = 10


def with_z_value(df: DataFrame, columns: Sequence[str], output_col: str) -> DataFrame:
    """Add a Z-value that interleaves the bits of each row's rank in the given integer or timestamp columns.

    Ranks are quantile buckets, estimated eagerly in a single pass, so each bit splits the rows in half even when
    the values are skewed. Nulls sort first.
    """
    num_bits = min(_RANK_BITS, 62 // len(columns))
    dtypes = dict(df.dtypes)
    values = [
        (
            unix_micros(column)
            if dtypes[column] == "timestamp"
            else col(column).cast("bigint")
        )
        for column in columns
    ]
    probabilities = typed_literal(
        [rank / 2**num_bits for rank in range(2**num_bits)], "array<double>"
    )
    quantiles = df.agg(
        *(percentile_approx(value, probabilities) for value in values)
    ).first()
    boundaries = [
        typed_literal(column_quantiles or [], "array<bigint>")
        for column_quantiles in quantiles
    ]
    rank_cols = [f"_rank_{index}" for index in range(len(columns))]
    ranked = df.withColumns(dict.fromkeys(rank_cols, lit(0)))
    z_value = lit(0).cast("bigint")
    # Binary search each column's quantile boundaries, using one projection per bit.
    for bit in reversed(range(num_bits)):
        bit_flags = (
            get(bounds, col(rank_col) + 2**bit) <= value
            for rank_col, bounds, value in zip(rank_cols, boundaries, values)
        )
        increments = (when(is_set, 2**bit).otherwise(0) for is_set in bit_flags)
        ranked = ranked.withColumns(
            {
                rank_col: col(rank_col) + increment
                for rank_col, increment in zip(rank_cols, increments)
            }
        )
        for rank_col in rank_cols:
            z_value = z_value * 2 + getbit(rank_col, lit(bit))
    return ranked.withColumn(output_col, z_value).drop(*rank_cols)
