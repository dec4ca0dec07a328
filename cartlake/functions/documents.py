"""Strict JSON parsing using Spark's variant type, which preserves each value's JSON type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from cartlake.functions.values import map_lookup

# Maps Spark variant type names to JSON type names.
_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}


def parse_json_object(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON object.

    Spark stops parsing after the first value and would accept `{} junk`. To detect trailing content, the text is
    wrapped in an array whose second element must be a checksum of that text.
    """
    checksum = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    parsed = array(when(text.rlike(r"\A\s*\{"), try_parse_json(wrapped)))
    verified = F.filter(
        parsed, lambda elements: try_variant_get(elements, "$[1]", "bigint") == checksum
    )
    return try_variant_get(get(verified, 0), "$[0]", "variant")


def parse_numbers_as_strings(text: Column) -> Column:
    """Parse valid JSON as a variant, keeping numbers as strings. Numeric parsing would drop trailing zeros."""
    next_number_pattern = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-])*+)(-?\d[\d.eE+-]*+)'
    return try_parse_json(regexp_replace(text, next_number_pattern, '$1"$2"'))


def get_json_field(document: Column, path: str, sql_type: str = "variant") -> Column:
    """Return the value at a dotted path cast to `sql_type`, or null if it is missing or the cast fails."""
    return try_variant_get(document, f"$.{path}", sql_type)


def get_json_field_strict(document: Column, path: str, sql_type: str) -> Column:
    """Return the 'string', 'boolean' or 'bigint' at a dotted path, or null if its type is not `sql_type`."""
    type_matches = schema_of_variant(get_json_field(document, path)) == sql_type.upper()
    return when(type_matches, get_json_field(document, path, sql_type))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'object', 'array' or 'null'."""
    return map_lookup(
        _JSON_TYPES, regexp_extract(schema_of_variant(value), "^[A-Z]+", 0)
    )
