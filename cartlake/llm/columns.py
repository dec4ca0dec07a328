"""Column expressions and projections shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize the text into an ordered array of regex matches."""
    return regexp_extract_all(text, lit(pattern), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def find_indexes(
    items: Column, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based indexes where `predicate(item, index)` is true."""
    return array_compact(
        transform(items, lambda item, index: when(predicate(item, index), index))
    )


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so their names cannot collide with the intermediate `columns`."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unpack_rows(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by `pack_rows` and append `result_cols`, replacing input columns of the same name."""
    input_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing input columns of the same name."""
    packed_df = pack_rows(df, result=struct_col).select("row", "result.*")
    return unpack_rows(packed_df, *packed_df.columns[1:])
