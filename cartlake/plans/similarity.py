"""A Jaccard similarity join by prefix filtering (Bayardo et al. 2007; Xiao et al. 2008).

When each set's members are ordered by ascending frequency, two similar sets must share a member in their
prefixes. Only the prefixes are used to generate candidates, so members that appear in nearly every set produce
no pairs. Unlike MinHash, the filter has no false negatives. Candidates are then verified against the full sets.

Verification shuffles every member of a candidate's smaller set, so two more lossless filters run first. Small sets
are pruned by a bitmap filter within the join task (Sandes et al. 2020). Large sets, which saturate their bitmaps,
use an extended prefix and must share several members within it (Wang et al. 2012).
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    struct,
)

from cartlake.plans.lineage import materialize
from cartlake.plans.pairs import tiled_join
from cartlake.plans.sequences import add_prefix_sum
from cartlake.plans.shapes import skew_join_aggregate

_BITMAP_WORDS = 4
# Prefixes are extended by one member for every `_EXTENSION` members of required overlap above `_SMALL_OVERLAP`.
_SMALL_OVERLAP, _EXTENSION = 16, 3


def find_similar_sets(
    members: DataFrame, threshold: Decimal | float, min_size: int = 1
) -> DataFrame:
    """Find the pairs of sets whose Jaccard similarity is at least `threshold`.

    `members` holds distinct (set_id, member) rows. Sets with fewer than `min_size` members are excluded.
    Returns (set_id, other_set_id, shared, similarity), with set_id < other_set_id.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    threshold = Decimal(str(threshold))
    ranked = materialize(_rank_members_by_frequency(materialize(members), min_size))
    overlap_counts = _count_shared(
        _find_candidate_pairs(ranked, threshold, min_size), ranked
    )
    union_size = col("small_size") + col("large_size") - col("shared")
    return overlap_counts.filter(col("shared") >= union_size * lit(threshold)).select(
        least("small", "large").alias("set_id"),
        greatest("small", "large").alias("other_set_id"),
        "shared",
        (col("shared") / union_size).alias("similarity"),
    )


def _rank_members_by_frequency(members: DataFrame, min_size: int) -> DataFrame:
    """Add each set's `size` and `bitmap`, and `remaining`: its member count from this one on, by ascending frequency."""
    bit_index = f"pmod(xxhash64(member), {64 * _BITMAP_WORDS})"
    words = (
        f"bit_or(IF({bit_index} div 64 = {n}, shiftleft(1L, int({bit_index} % 64)), 0))"
        for n in range(_BITMAP_WORDS)
    )
    bitmap = struct(
        *(expr(word).alias(f"word_{index}") for index, word in enumerate(words))
    )
    set_stats = members.groupBy("set_id").agg(
        count("*").alias("size"), bitmap.alias("bitmap")
    )
    frequencies = members.groupBy("member").agg(count("*").alias("popularity"))
    with_frequency = skew_join_aggregate(members, frequencies, ["member"]).withColumn(
        "one", lit(1)
    )
    ranked = add_prefix_sum(
        with_frequency, ["set_id"], ["popularity", "member"], "one", "rarer"
    )
    with_set_stats = skew_join_aggregate(
        ranked, set_stats.filter(col("size") >= min_size), ["set_id"]
    )
    return with_set_stats.selectExpr(
        "set_id", "member", "size", "size - rarer AS remaining", "bitmap"
    )


def _find_candidate_pairs(
    ranked: DataFrame, threshold: Decimal, min_size: int
) -> DataFrame:
    """Return the pairs that can still reach the threshold after prefix and bitmap filtering."""

    def required_overlap(size: Column, other_size: Column) -> Column:
        # Slightly below the exact ratio, so that floating-point error never rounds the overlap up by one.
        return ceil(
            (size + other_size) * (float(threshold / (1 + threshold)) * (1 - 1e-12))
        )

    def prefix_extension(overlap: Column) -> Column:
        return floor(greatest(overlap - _SMALL_OVERLAP, lit(0)) / _EXTENSION)

    def is_in_prefix(remaining: Column, overlap: Column) -> Column:
        return remaining >= overlap - prefix_extension(overlap)

    def select_prefixes(side: str, min_other_size: Column) -> DataFrame:
        prefixes = ranked.filter(
            is_in_prefix(
                col("remaining"), required_overlap(col("size"), min_other_size)
            )
        )
        return prefixes.toDF(
            side, "member", f"{side}_size", f"{side}_remaining", f"{side}_bitmap"
        )

    small_prefixes = select_prefixes("small", col("size"))
    large_prefixes = select_prefixes(
        "large", greatest(ceil(col("size") * lit(threshold)), lit(min_size))
    )
    overlap = required_overlap(col("small_size"), col("large_size"))
    # The Hamming distance between the bitmaps is a lower bound on the size of the sets' symmetric difference.
    hamming_distance = sum(
        expr(f"bit_count(small_bitmap.word_{n} ^ large_bitmap.word_{n})")
        for n in range(_BITMAP_WORDS)
    )
    return (
        tiled_join(small_prefixes, large_prefixes, ["member"])
        .filter(
            "small_size < large_size OR (small_size = large_size AND small < large)"
        )
        .filter(is_in_prefix(least("small_remaining", "large_remaining"), overlap))
        .filter(col("small_size") + col("large_size") - hamming_distance >= 2 * overlap)
        .groupBy("small", "large", "small_size", "large_size")
        .count()
        .filter(col("count") > prefix_extension(overlap))
        .drop("count")
    )


def _count_shared(candidates: DataFrame, ranked: DataFrame) -> DataFrame:
    """Count each pair's shared members with a semi join, so that no set is ever collected into a single row."""
    return (
        candidates.join(ranked.selectExpr("set_id AS small", "member"), "small")
        .join(
            ranked.selectExpr("set_id AS large", "member"),
            ["large", "member"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(count("*").alias("shared"))
    )
