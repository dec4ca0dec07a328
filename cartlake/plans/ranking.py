"""Top-k selection and exact-size sampling."""

from bisect import bisect_right
from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from cartlake.plans.sequences import add_row_number

_SAMPLE_BUCKET_BITS = 8


def top_k(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top k rows, ranked from 1. Each task emits only its local top k."""
    indexed_row = struct(monotonically_increasing_id(), struct("*").alias("row")).alias(
        "entry"
    )
    top_df = df.orderBy(*order_by).limit(k).select(indexed_row)
    ranked_df = top_df.select(
        posexplode(sort_array(collect_list("entry"))).alias("index", "entry")
    )
    return ranked_df.select((col("index") + 1).alias(rank_col), "entry.row.*")


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top k rows of each group, ranked from 1.

    Spark also applies the limit before the shuffle (for k up to its `windowGroupLimitThreshold`, 1000), so a
    skewed group shuffles at most k rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= k)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, group_by, order_by, 1, "_place").drop("_place")


def exact_sample(
    df: DataFrame, key: str, fraction: Decimal | float, seed: int
) -> DataFrame:
    """Sample exactly `fraction` of the rows, rounded down, taking those whose unique key has the lowest seeded hash.

    A histogram of the hash's leading bits (256 rows at most) identifies the bucket in which the sample size is
    reached. Lower buckets are selected with a filter, so only that boundary bucket has to be ranked.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, not {fraction}.")
    key_hash = xxhash64(lit(seed), key)
    bucket = shiftrightunsigned(key_hash, 64 - _SAMPLE_BUCKET_BITS)
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    offsets = list(
        accumulate(
            (
                bucket_counts.get(bucket_id, 0)
                for bucket_id in range(2**_SAMPLE_BUCKET_BITS)
            ),
            initial=0,
        )
    )
    sample_size = int(offsets[-1] * Decimal(str(fraction)))
    boundary = bisect_right(offsets, sample_size) - 1
    ranked_df = add_row_number(df.filter(bucket == boundary), [key_hash, key], "_place")
    return df.filter(bucket < boundary).union(
        ranked_df.filter(col("_place") <= sample_size - offsets[boundary]).drop(
            "_place"
        )
    )
