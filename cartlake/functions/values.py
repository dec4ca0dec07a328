"""General-purpose column expressions."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    expr,
    from_json,
    lit,
    lower,
    try_element_at,
)


def or_zero(name: str) -> Column:
    """Replace nulls in the named column with 0."""
    return coalesce(name, lit(0)).alias(name)


def all_not_null(*names: str) -> Column:
    """Return true if none of the named columns is null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def typed_literal(value: list | dict, sql_type: str) -> Column:
    """Encode a large or nested value as a single literal. `lit` would build one expression per element."""
    return from_json(lit(json.dumps(value)), sql_type)


def is_in_ids(name: str, ids: Sequence[int]) -> Column:
    """Return true if the named column's value is in `ids`. `isin` would make one JVM call per ID."""
    return (
        expr(f"{name} IN ({', '.join(f'{id_value:d}' for id_value in ids)})")
        if ids
        else lit(False)
    )


def map_lookup(mapping: Mapping, key: Column) -> Column:
    """Look up the key in a constant mapping, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(item) for entry in mapping.items() for item in entry)), key
    )


def equals_ignoring_case(name: str, text: str) -> Column:
    """Compare the named column to `text` case-insensitively."""
    return lower(name) == lower(lit(text))


def cache_key(prefix: str, name: str) -> Column:
    """Build a cache key from the prefix and the ID in the named column."""
    return concat(lit(prefix), col(name).cast("string"))
