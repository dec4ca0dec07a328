"""Strict splitting of CSV records. Spark's own reader repairs broken quoting, where we must report it."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers prevent backtracking, so matching stays linear and long fields cannot overflow the stack.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",\r\n]*+)'


def strip_carriage_return(text: Column) -> Column:
    """Remove a single trailing carriage return, if present."""
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def is_well_quoted(record: Column) -> Column:
    """Return true if every quote and line break is inside a properly quoted field."""
    return record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_fields(record: Column) -> Column:
    """Split a properly quoted record into an array of unquoted fields. Empty fields become null."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return transform(
        when(record.contains('"'), fields).otherwise(split(record, ",")), _unquote_field
    )


def opens_quoted_field(line: Column) -> Column:
    """Return true if the line is a valid start of a record and ends inside a quoted field."""
    return line.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z')


def closes_quoted_field(line: Column) -> Column:
    """Return true if the line is a valid end of a record, assuming it starts inside a quoted field."""
    return line.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z')


def count_separators(line: Column) -> Column:
    """Count the commas outside quotes. An unterminated quote extends to the end of the line."""
    return regexp_count(regexp_replace(line, '"[^"]*+"?', ""), lit(","))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
