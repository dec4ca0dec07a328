"""Validate and cast values according to their field's rules.

Each check returns the first rule a value violates ('required', 'type', 'length' or 'allowed'), or null if it is valid.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_min,
    coalesce,
    concat,
    get,
    is_variant_null,
    length,
    lit,
    lower,
    schema_of_variant,
    struct,
    transform,
    when,
)

from cartlake.functions.documents import get_json_field, parse_numbers_as_strings
from cartlake.functions.values import typed_literal
from cartlake.model.feeds import Feed
from cartlake.model.fields import (
    ARRAY,
    ARRIVAL_TIME,
    DATE,
    BOOLEAN,
    ID,
    INT,
    MONEY,
    OBJECT,
    TEXT,
    TIMESTAMP,
    Field,
)

# These patterns only check the format. A cast catches invalid dates and numeric overflow.
_INTEGER_PATTERN = r"\A-?\d+\z"
_MONEY_PATTERN = r"\A-?\d+(\.\d\d?)?\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_CSV_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_JSON_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?\z"
)
_CSV_TYPE_PATTERNS = {
    ID: _INTEGER_PATTERN,
    TIMESTAMP: _CSV_TIMESTAMP_PATTERN,
    MONEY: _MONEY_PATTERN,
    INT: _INTEGER_PATTERN,
    DATE: _DATE_PATTERN,
}

# Patterns that prove validity without a cast: numbers too short to overflow, and dates that exist in every year.
_FAST_PATH_DATE_PATTERN = r"[12]\d{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_FAST_PATH_PATTERNS = {
    ID: r"-?\d{1,18}",
    INT: r"-?\d{1,9}",
    MONEY: r"-?\d{1,8}(?:\.\d\d?)?",
    DATE: _FAST_PATH_DATE_PATTERN,
    TIMESTAMP: _FAST_PATH_DATE_PATTERN + r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def passes_fast_validation(
    feeds: Sequence[Feed], feed_name: Column, record: Column
) -> Column:
    """Accept most valid CSV records and no invalid ones. One regex match is far cheaper than per-field checks."""
    is_valid = when(record.isNull(), False)
    for feed in feeds:
        pattern = rf"\A(?!{','.join(feed.columns)}){','.join(map(_build_fast_path_pattern, feed.fields))}\r?\z"
        is_valid = is_valid.when(feed_name == feed.name, record.rlike(pattern))
    return is_valid


def get_csv_rules(feeds: Sequence[Feed], feed_name: Column) -> Column:
    """Return the feed's rules, one struct per column. Encoding rules as data lets one expression check every feed."""

    def build_rule(field: Field) -> dict:
        attributes = {
            name: getattr(field, name)
            for name in ("name", "kind", "required", "max_length", "positive")
        }
        return attributes | {"allowed": field.allowed or None}

    rule_schema = "name string, kind string, required boolean, max_length int, positive boolean, allowed array<string>"
    return _lookup_by_feed(
        {feed.name: list(map(build_rule, feed.fields)) for feed in feeds},
        rule_schema,
        feed_name,
    )


def extract_csv_unique_keys(
    feeds: Sequence[Feed], feed_name: Column, raw_values: Column
) -> Column:
    """Extract a record's unique keys as (column_name, key_value) structs, normalized for comparison."""

    def build_key(key_spec: Column) -> Column:
        text = get(raw_values, key_spec["index"])
        normalized = when(key_spec["kind"] == ID, text.try_cast(ID).cast(TEXT)).when(
            key_spec["any_case"], lower(text)
        )
        return struct(
            key_spec["name"].alias("column_name"),
            normalized.otherwise(text).alias("key_value"),
        )

    key_specs = {
        feed.name: [
            {
                "index": index,
                "name": field.name,
                "kind": field.kind,
                "any_case": field.unique,
            }
            for index, field in enumerate(feed.fields)
            if field.unique or (feed.keyed and index == 0)
        ]
        for feed in feeds
    }
    return transform(
        _lookup_by_feed(
            key_specs,
            "index int, name string, kind string, any_case boolean",
            feed_name,
        ),
        build_key,
    )


def find_csv_violation(text: Column, rule: Column) -> Column:
    """Validate a CSV field against a rule from `get_csv_rules`. Empty fields must be passed as null."""
    has_valid_type = when(rule["kind"].isin(TEXT, BOOLEAN), True)
    for data_type, pattern in _CSV_TYPE_PATTERNS.items():
        has_valid_type = has_valid_type.when(
            rule["kind"] == data_type,
            text.rlike(pattern) & text.try_cast(data_type).isNotNull(),
        )
    return (
        when(text.isNull(), when(rule["required"], "required"))
        .when(~has_valid_type, "type")
        .when(length(text) > rule["max_length"], "length")
        .when(~array_contains(rule["allowed"], text), "allowed")
        .when(rule["positive"], when(text.try_cast(ID) <= 0, "allowed"))
    )


def parse_csv_value(text: Column, field: Field) -> Column:
    """Cast a valid CSV field to its type. Booleans are true for 'true' (case-insensitive) and false for other text."""
    return lower(text) == "true" if field.kind == BOOLEAN else text.try_cast(field.kind)


def find_value_violation(value: Column, field: Field) -> Column:
    """Validate a value that already has the field's type."""
    violation = when(value.isNull(), "required" if field.required else None)
    if field.max_length:
        violation = violation.when(length(value) > field.max_length, "length")
    if field.allowed:
        violation = violation.when(~value.isin(*field.allowed), "allowed")
    if field.positive:
        violation = violation.when(value <= 0, "allowed")
    return violation


def find_json_field_violation(
    document: Column, field: Field, strict_nulls: bool = False, inside: str = ""
) -> Column:
    """Validate one field of a parsed document. Nested violations are reported as '<nested field>: <rule>'."""
    path = inside + field.name
    if field.members and field.kind == OBJECT:
        value_violation = find_first_json_violation(
            document, field.members, inside=f"{path}."
        )
    elif field.members:
        elements = get_json_field(document, path, "array<variant>")
        value_violation = array_min(
            transform(
                elements,
                lambda element: find_first_json_violation(element, field.members),
            )
        )
    elif field.max_length or field.allowed or field.positive:
        value_violation = find_value_violation(
            get_json_field(document, path, field.kind), field
        )
    else:
        value_violation = None
    value = get_json_field(document, path)
    is_missing = (
        value.isNull() if strict_nulls else value.isNull() | is_variant_null(value)
    )
    has_valid_type = _has_expected_type(document, path, field.kind)
    return (
        when(has_valid_type, value_violation)
        .when(is_missing, "required" if field.required else None)
        .otherwise("type")
    )


def find_first_json_violation(
    document: Column,
    fields: Sequence[Field],
    strict_nulls: bool = False,
    inside: str = "",
) -> Column:
    """Return '<field>: <rule>' for the first field that violates a rule, or null for a valid document."""
    violations = {
        field.name: find_json_field_violation(document, field, strict_nulls, inside)
        for field in fields
    }
    return coalesce(
        *(concat(lit(f"{name}: "), violation) for name, violation in violations.items())
    )


def find_amount_format_violation(text: Column, fields: Sequence[Field]) -> Column:
    """Return '<field>: type' for the first amount not formatted with at most two decimals (e.g. 1.500), or null."""
    document = parse_numbers_as_strings(text)
    amount_fields = [field.name for field in fields if field.kind == MONEY]
    violations = (
        when(
            ~get_json_field(document, name, TEXT).rlike(_MONEY_PATTERN), f"{name}: type"
        )
        for name in amount_fields
    )
    return coalesce(*violations, lit(None))


def parse_json_value(document: Column, field: Field, arrival_time: Column) -> Column:
    """Cast a valid JSON field to its type. A missing field gets its default, but an explicit null stays null."""
    value = get_json_field(document, field.name, field.sql_type)
    if field.default is None or field.required:
        return value
    return when(
        get_json_field(document, field.name).isNull(),
        default_value(field, arrival_time),
    ).otherwise(value)


def default_value(field: Field, arrival_time: Column) -> Column:
    """Return the field's default value, cast to its SQL type."""
    return (arrival_time if field.default is ARRIVAL_TIME else lit(field.default)).cast(
        field.sql_type
    )


def _build_fast_path_pattern(field: Field) -> str:
    if field.allowed:
        pattern = "|".join(map(re.escape, field.allowed))
    elif field.positive:
        pattern = r"[1-9]\d{0,8}"
    else:
        quantifier = f"{{1,{field.max_length or ''}}}+"
        pattern = _FAST_PATH_PATTERNS.get(
            field.kind, rf'[^",\r\n]{quantifier}|"(?:[^"]|""){quantifier}"'
        )
    return f"(?:{pattern})" if field.required else f"(?:{pattern})?"


def _lookup_by_feed(
    structs_by_feed: dict[str, list[dict]], struct_schema: str, feed_name: Column
) -> Column:
    return typed_literal(
        structs_by_feed, f"map<string, array<struct<{struct_schema}>>>"
    )[feed_name]


def _has_expected_type(document: Column, path: str, expected_type: str) -> Column:
    if expected_type in (OBJECT, ARRAY):
        return get_json_field(
            document, path, "struct<>" if expected_type == OBJECT else "array<variant>"
        ).isNotNull()
    actual_type = schema_of_variant(get_json_field(document, path))
    if expected_type in (TEXT, BOOLEAN, ID):
        return actual_type == expected_type.upper()
    value = get_json_field(document, path, expected_type)
    if expected_type == INT:
        return (actual_type == "BIGINT") & value.isNotNull()
    if expected_type in (TIMESTAMP, DATE):
        pattern = (
            _JSON_TIMESTAMP_PATTERN if expected_type == TIMESTAMP else _DATE_PATTERN
        )
        return (
            (actual_type == "STRING")
            & get_json_field(document, path, TEXT).rlike(pattern)
            & value.isNotNull()
        )
    return actual_type.rlike("^(BIGINT|DECIMAL|DOUBLE)") & (
        value == get_json_field(document, path, "decimal(38,28)")
    )
