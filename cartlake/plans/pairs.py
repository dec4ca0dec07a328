"""Hub key detection and skew-resistant many-to-many joins for pair generation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

from cartlake.plans.lineage import materialize_counting
from cartlake.plans.ranking import top_k
from cartlake.plans.shapes import skew_join_aggregate
from cartlake.session import get_shuffle_partitions

HUB_PAIR_THRESHOLD = 65_536
MAX_HUBS = 1024
TILE_ROWS = 512
_TILES_PER_TASK = 16


def find_hub_keys(pair_counts: DataFrame, key: str, pair_threshold: int) -> DataFrame:
    """Return up to `MAX_HUBS` keys with too many `pairs` to enumerate, ranked in `hub` by descending pair count.

    Callers attach a list of hubs to each item, so every additional hub makes rows wider. The n-th hub therefore needs
    more than n * `pair_threshold` pairs. This only selects between two exact algorithms and never changes a result.
    """
    top_keys = top_k(
        pair_counts.filter(col("pairs") > pair_threshold),
        [desc("pairs"), key],
        MAX_HUBS,
        "hub",
    )
    return top_keys.filter(col("pairs") / col("hub") > pair_threshold).select(
        key, "hub"
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a many-to-many join on `join_keys`, splitting large key groups across tasks.

    The cost of a group is quadratic in its row count, which adaptive query execution (AQE) cannot detect from its
    size in bytes. A group with more than `tile_rows` rows is therefore split into a grid of tiles: each left row is
    replicated across one grid row and each right row across one grid column, so every pair is produced exactly once.
    The grid is capped once it has enough tiles to keep every task busy. Both sides are scanned twice and should be
    cheap to read.

    Callers prune their input first wherever the result allows it; see `affinity`, `itemsets` and `similarity`.
    """
    # AQE never coalesces an explicit partition count, however small the partitions are.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    row_counts = count_rows_per_side(left, right, join_keys)
    grids, large_group_count = materialize_counting(
        _compute_tile_grids(
            row_counts, join_keys, tile_rows, _TILES_PER_TASK * num_partitions
        )
    )
    if not large_group_count:
        return left.repartition(num_partitions, *join_keys).join(
            right.repartition(num_partitions, *join_keys), list(join_keys)
        )
    tile_keys = [*join_keys, "_row", "_column"]

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        hashable_cols = [name for name, sql_type in df.dtypes if "map<" not in sql_type]
        tiled_df = skew_join_aggregate(df, grids, join_keys, "left").select(
            *df.columns,
            pmod(xxhash64(*hashable_cols), coalesce(f"{hashed_axis}s", lit(1))).alias(
                hashed_axis
            ),
            expr(
                f"explode(sequence(0, coalesce({replicated_axis}s, 1) - 1)) AS {replicated_axis}"
            ),
        )
        return tiled_df.repartition(num_partitions, *tile_keys)

    return (
        assign_tiles(left, "_row", "_column")
        .join(assign_tiles(right, "_column", "_row"), tile_keys)
        .drop("_row", "_column")
    )


def count_rows_per_side(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Count the rows on each side of the join per key, as `left_rows` and `right_rows`."""
    tagged_df = left.selectExpr(*join_keys, "true AS is_left").union(
        right.selectExpr(*join_keys, "false")
    )
    is_left = col("is_left")
    return tagged_df.groupBy(*join_keys).agg(
        count_if(is_left).alias("left_rows"), count_if(~is_left).alias("right_rows")
    )


def _compute_tile_grids(
    row_counts: DataFrame, join_keys: Sequence[str], tile_rows: int, max_tiles: int
) -> DataFrame:
    """Compute the grid dimensions (`_rows`, `_columns`) of each large group, enlarging tiles to limit their count."""
    tile_size = greatest(
        lit(tile_rows), sqrt(col("left_rows") / max_tiles * col("right_rows"))
    )
    large_groups = row_counts.filter(
        greatest("left_rows", "right_rows") > tile_rows
    ).filter("least(left_rows, right_rows) > 0")
    return large_groups.select(
        *join_keys,
        ceil(col("left_rows") / tile_size).alias("_rows"),
        ceil(col("right_rows") / tile_size).alias("_columns"),
    )
