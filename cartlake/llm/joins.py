"""Inner and anti joins that select or drop a subset of documents without shuffling the whole corpus."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from cartlake.plans import shapes
from cartlake.plans.lineage import materialize_counting

# Bloom filter size in 64-bit words. The false positive rate reaches 10% at about 12 million keys.
_FILTER_WORDS = 1 << 20
# Above this many keys per word, the false positive rate would exceed 50%.
_KEYS_PER_WORD = 32
# Offsets into a key's hash from which its three bit positions are read. The low bits select the word.
_BIT_SHIFTS = (40, 48, 56)


def prefiltered_inner_join(
    docs_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Inner join documents to a narrow DataFrame containing a subset of their join keys.

    `keys_df` is counted and broadcast if small. Otherwise, a fixed-size Bloom filter is broadcast so that few
    non-matching documents are shuffled. If the keys would saturate the filter, a regular join is used. All three
    strategies return the same result.
    """
    keys_df, num_keys = materialize_counting(keys_df)
    if num_keys <= shapes.BROADCAST_ROWS:
        return docs_df.join(broadcast(keys_df), key)
    if num_keys > _FILTER_WORDS * _KEYS_PER_WORD:
        return docs_df.join(keys_df, key)
    return docs_df.join(*_build_bloom_filter(keys_df, key), "left_semi").join(
        keys_df, key
    )


def prefiltered_anti_join(
    docs_df: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Return the documents with no match in `keys_df`, using the same strategies as `prefiltered_inner_join`.

    Both inputs may be scanned twice. Documents ruled out by the Bloom filter are not shuffled.
    """
    num_keys = keys_df.count()
    if not shapes.BROADCAST_ROWS < num_keys <= _FILTER_WORDS * _KEYS_PER_WORD:
        return docs_df.join(
            shapes.broadcast_if_small(keys_df, num_keys), key, "left_anti"
        )
    bloom_df, might_contain = _build_bloom_filter(keys_df, key)
    false_positives_df = docs_df.join(bloom_df, might_contain, "left_semi").join(
        keys_df, key, "left_anti"
    )
    return false_positives_df.unionByName(
        docs_df.join(bloom_df, might_contain, "left_anti")
    )


def _build_bloom_filter(keys_df: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """Return the filter's non-zero words with a broadcast hint, and a join condition that tests possible membership."""
    key_hash = xxhash64(col(key).cast("string"))
    bit_positions = (
        pmod(shiftright(key_hash, shift), 64).cast("int") for shift in _BIT_SHIFTS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    word_index = pmod(key_hash, _FILTER_WORDS)
    bloom_df = (
        keys_df.groupBy(word_index).agg(bit_or(mask)).toDF(f"{key}_word", f"{key}_bits")
    )
    return broadcast(bloom_df), (bloom_df[0] == word_index) & (
        bloom_df[1].bitwiseAND(mask) == mask
    )
