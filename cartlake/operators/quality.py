"""Data quality checks that list violations of the constraints file storage cannot enforce."""

from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, lower, struct, when

from cartlake.functions.rules import find_json_field_violation, find_value_violation
from cartlake.model.feeds import Feed
from cartlake.model.fields import Field
from cartlake.model.tables import (
    FOREIGN_KEYS,
    NESTED_TABLE_PARENTS,
    TABLES,
    ForeignKey,
    get_primary_key,
)
from cartlake.operators.records import parse_csv_records, parse_documents
from cartlake.plans.shapes import union_all

Tables = Mapping[str, DataFrame]


def find_field_violations(records: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row for each field of a well-formed CSV record that violates a rule."""
    violations = (
        parse_csv_records(records, feeds)
        .filter("NOT is_plain")
        .select("record_no", "feed", inline("breaches"))
    )
    return violations.select(
        "record_no", "column_name", "feed", "broken_rule", "field_text"
    )


def find_document_violations(records: DataFrame, feed: Feed) -> DataFrame:
    """Find top-level JSON fields that are 'missing' or have the 'wrong_type', and 'malformed' records."""
    document = col("document")
    checks = [
        _build_column_struct(
            field.name, find_json_field_violation(document, field, feed.strict_nulls)
        )
        for field in feed.fields
    ]
    results = when(
        document.isNull(), array(_build_column_struct("", lit("malformed")))
    ).otherwise(array(*checks))
    exploded = parse_documents(records, feed).select(
        "record_no", inline(results).alias("field_name", "problem")
    )
    return exploded.filter("problem IS NOT NULL").replace(
        {"required": "missing", "type": "wrong_type"}, subset="problem"
    )


def find_value_violations(tables: Tables) -> DataFrame:
    """Find stored values, including array elements, that violate a rule: table_name, row_key, column_name, broken_rule."""

    def check_fields(
        name: str, df: DataFrame, fields: Sequence[Field], prefix: str = ""
    ) -> DataFrame:
        checks = (
            _build_column_struct(
                prefix + field.name, find_value_violation(col(field.name), field)
            )
            for field in _get_constrained_fields(fields)
        )
        results = df.select(
            lit(name), col(get_primary_key(name)).cast("string"), inline(array(*checks))
        )
        return results.toDF(
            "table_name", "row_key", "column_name", "broken_rule"
        ).filter("broken_rule IS NOT NULL")

    def check_table(name: str, df: DataFrame) -> DataFrame:
        if name not in NESTED_TABLE_PARENTS:
            return check_fields(name, df, TABLES[name])
        [nested_fields] = [
            field.members
            for field in TABLES[NESTED_TABLE_PARENTS[name]]
            if field.name == name
        ]
        return check_fields(
            NESTED_TABLE_PARENTS[name], df, nested_fields, f"{name}."
        ).distinct()

    return union_all(check_table(name, df) for name, df in tables.items())


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Find duplicate primary keys and case-insensitive unique values: table_name, column_name, key_value, occurrences."""

    def extract_keys(name: str, df: DataFrame) -> DataFrame:
        unique_keys = [
            _build_column_struct(field.name, lower(field.name))
            for field in TABLES[name]
            if field.unique
        ]
        all_keys = array(
            _build_column_struct(
                get_primary_key(name), col(get_primary_key(name)).cast("string")
            ),
            *unique_keys,
        )
        return df.select(
            lit(name).alias("table_name"),
            inline(all_keys).alias("column_name", "key_value"),
        )

    return (
        union_all(extract_keys(name, df) for name, df in tables.items())
        .groupBy("table_name", "column_name", "key_value")
        .agg(count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def find_orphaned_keys(tables: Tables) -> DataFrame:
    """Find non-null foreign key values that have no parent row, with the number of rows referencing each.

    All foreign keys share one aggregation and one join. Aggregating first reduces a hot key to a single row,
    which avoids skew in the join.
    """
    references = union_all(
        tables[nested_table or name].select(
            lit(name).alias("table_name"),
            inline(array(*map(_build_reference_struct, fks))),
        )
        for (name, nested_table), fks in groupby(
            FOREIGN_KEYS, attrgetter("table", "within")
        )
    )
    parent_keys = union_all(
        _get_parent_keys(tables, parent).select(
            lit(parent).alias("parent"), col("key").cast("string").alias("value")
        )
        for parent in sorted({fk.parent for fk in FOREIGN_KEYS})
    )
    return (
        references.filter("value IS NOT NULL")
        .groupBy("table_name", "column_name", "parent", "value")
        .agg(count("*").alias("orphan_rows"))
        .join(parent_keys, ["parent", "value"], "left_anti")
        .selectExpr(
            "table_name", "column_name", "value AS missing_value", "orphan_rows"
        )
    )


def count_table_rows(tables: Tables) -> DataFrame:
    """Return table_name and row_count for each table, including empty ones."""
    return union_all(
        df.select(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def _build_column_struct(column_name: str, value: Column) -> Column:
    return struct(lit(column_name).alias("column_name"), value.alias("value"))


def _get_constrained_fields(fields: Sequence[Field]) -> list[Field]:
    return [
        field
        for field in fields
        if field.required or field.max_length or field.allowed or field.positive
    ]


def _build_reference_struct(key: ForeignKey) -> Column:
    return _build_column_struct(key.column, col(key.column).cast("string")).withField(
        "parent", lit(key.parent)
    )


def _get_parent_keys(tables: Tables, parent: str) -> DataFrame:
    keys = tables[parent].select(col(get_primary_key(parent)).alias("key"))
    return keys.distinct() if parent in NESTED_TABLE_PARENTS else keys
