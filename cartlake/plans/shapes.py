"""Unions, joins and projections whose physical shape matters."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from cartlake.functions.values import is_in_ids
from cartlake.session import get_shuffle_partitions

# Some tens of megabytes of narrow rows.
BROADCAST_ROWS = 500_000
_PUSHED_KEYS = 1000
_SEQUENCE_CHUNK_SIZE = 1024


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """All rows of the frames, matched by column name. A column that a frame lacks is null there."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def skew_join_aggregate(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows that may have a hot key to a summary that was aggregated by the same keys.

    Adaptive execution splits a hot partition only if both sides of the join come straight from a shuffle,
    and it would not shuffle a summary that is already grouped by the keys. Passing the keys through
    `greatest(key, key)` changes no value but hides that grouping. A small summary is still broadcast.
    """
    regrouped = summary.withColumns({key: greatest(key, key) for key in keys})
    return rows.join(regrouped, list(keys), how)


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Mark narrow rows for a broadcast join if their measured `count` is small. More are joined by a shuffle."""
    return broadcast(rows) if count <= BROADCAST_ROWS else rows


def collect_keys_if_few(rows: DataFrame, key: str) -> list | None:
    """The rows' keys if they are few enough for a filter to list, and else None."""
    keys = [row[key] for row in rows.select(key).take(_PUSHED_KEYS + 1)]
    return keys if len(keys) <= _PUSHED_KEYS else None


def prefilter_by_keys(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Prepare a join with `wanted`: if that has few keys, filter by them, so that a scan can skip the other rows."""
    keys = collect_keys_if_few(wanted, key)
    return rows if keys is None else rows.filter(col(key).isin(keys))


def filter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """The rows with the keys of any of `wanted`, which is read now and should be cheap to read.

    The first key is an id. Its values, or their range if they are many, are pushed into the scan of the rows.
    """
    ids = collect_keys_if_few(wanted.select(keys[0]).dropna().distinct(), keys[0])
    if ids is None:
        near = rows.filter(
            col(keys[0]).between(*wanted.agg(F.min(keys[0]), F.max(keys[0])).first())
        )
    else:
        near = rows.filter(is_in_ids(keys[0], ids))
        if len(keys) == 1:
            return near
    return skew_join_aggregate(
        near, wanted.select(*keys).distinct(), keys, "left_semi"
    ).select(*rows.columns)


def with_expensive_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """`withColumn` for a value such as a parsed document, which must be computed only once per row.

    The optimizer copies an ordinary column's expression into every filter that uses it, but never the
    output of a generator.
    """
    return rows.withColumn(name, explode(array(value)))


def explode_range(rows: DataFrame, limit: str, name: str) -> DataFrame:
    """Repeat each row with the numbers from 1 to its `limit`, sharing a long count among many tasks."""
    starts = explode(sequence(lit(1), col(limit), lit(_SEQUENCE_CHUNK_SIZE)))
    runs = rows.filter(col(limit) >= 1).withColumn(name, starts)
    spread = runs.repartition(get_shuffle_partitions(rows.sparkSession), *runs.columns)
    last = least(col(name) + (_SEQUENCE_CHUNK_SIZE - 1), col(limit))
    return spread.withColumn(name, explode(sequence(name, last)))
