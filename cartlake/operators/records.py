"""Validate raw records and parse them into typed rows.

Raw records have the columns (record_no, feed, received_at, raw_text). A rejected record gets one of these verdicts:

- 'header': a CSV header row;
- 'malformed': null text, invalid quoting, the wrong number of fields, or anything but a single JSON object;
- 'invalid': a value violates one of its field's rules;
- 'repeated': valid, but duplicates the key or a unique value of an earlier valid record in the same feed.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    lit,
    size,
    struct,
    try_parse_json,
    when,
    zip_with,
)

from cartlake.functions import rules
from cartlake.functions.csv_text import (
    is_well_quoted,
    split_fields,
    strip_carriage_return,
)
from cartlake.functions.documents import get_json_field, parse_json_object
from cartlake.model.feeds import Feed
from cartlake.plans.lineage import materialize
from cartlake.plans.shapes import skew_join_aggregate, union_all, with_expensive_column

RAW_COLUMNS = ["record_no", "feed", "received_at", "raw_text"]
QUARANTINE_COLUMNS = [*RAW_COLUMNS, "verdict", "reason"]


def parse_csv_records(records: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Parse the records of CSV feeds in one pass, adding `is_plain`, `fields`, `flaw` and `breaches`.

    `is_plain` marks records that pass fast-path validation. For the rest, `flaw` gives the reason the record
    is not a data row. If it is one, `breaches` lists the fields that violate a rule.
    """
    line = strip_carriage_return(col("raw_text"))
    passes_fast_path = col("is_plain")
    column_rules = rules.get_csv_rules(feeds, col("feed"))
    parse_error = (
        when(passes_fast_path, None)
        .when(col("raw_text").isNull(), "no text")
        .when(col("fields").isNull(), "broken quoting")
        .when(size("fields") != size(column_rules), "wrong number of fields")
        .when(line == array_join(column_rules["name"], ","), "header")
    )

    def check_field(text: Column, rule: Column) -> Column:
        violation = rules.find_csv_violation(text, rule)
        return struct(
            rule["name"].alias("column_name"),
            violation.alias("broken_rule"),
            text.alias("field_text"),
        )

    violations = F.filter(
        zip_with("fields", column_rules, check_field),
        lambda result: result["broken_rule"].isNotNull(),
    )
    parsed = _filter_by_feeds(records, feeds)
    for name, value in (
        ("is_plain", rules.passes_fast_validation(feeds, col("feed"), col("raw_text"))),
        ("fields", when(passes_fast_path | is_well_quoted(line), split_fields(line))),
        ("flaw", parse_error),
        ("breaches", when(~passes_fast_path & col("flaw").isNull(), violations)),
    ):
        parsed = with_expensive_column(parsed, name, value)
    return parsed


def parse_documents(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse the records of a JSON feed, adding `document`, which is null unless the text is a single JSON object."""
    return with_expensive_column(
        _filter_by_feeds(records, [feed]),
        "document",
        parse_json_object(col("raw_text")),
    )


def validate_records(records: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Validate each record of a batch or stream independently. Records from other feeds are ignored.

    Adds `verdict` (null if valid), `reason`, and the `keys` (column_name, key_value) that must be unique.
    """
    validated_dfs = [_validate_json(records, feed) for feed in feeds if not feed.is_csv]
    if csv_feeds := [feed for feed in feeds if feed.is_csv]:
        validated_dfs.append(_validate_csv(records, csv_feeds))
    return union_all(validated_dfs)


def extract_valid_rows(
    validated: DataFrame, feed: Feed, keep: Sequence[str] = ("record_no",)
) -> DataFrame:
    """Return the valid records of one feed as typed columns, followed by the raw columns in `keep`."""
    valid_records = _filter_by_feeds(validated, [feed]).filter("verdict IS NULL")
    if feed.is_csv:
        valid_records = with_expensive_column(
            valid_records,
            "fields",
            split_fields(strip_carriage_return(col("raw_text"))),
        )
        values = [
            rules.parse_csv_value(get("fields", index), field)
            for index, field in enumerate(feed.fields)
        ]
    else:
        valid_records = with_expensive_column(
            valid_records, "document", try_parse_json("raw_text")
        )
        values = [
            rules.parse_json_value(col("document"), field, col("received_at"))
            for field in feed.fields
        ]
    return valid_records.select(*values, *keep).toDF(*feed.columns, *keep)


def filter_invalid_records(validated: DataFrame) -> DataFrame:
    """Return the records that failed record-level validation, with their verdict and reason."""
    return validated.filter("verdict IS NOT NULL").select(*QUARANTINE_COLUMNS)


def exclude_already_quarantined(
    quarantine: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return the rejected records that are not yet quarantined.

    All raw columns are compared because another delivery may reuse a `record_no` for a different record.
    """
    record = struct(*RAW_COLUMNS).alias("record")
    return (
        rejected.select("*", record)
        .join(quarantine.select(record), "record", "left_anti")
        .drop("record")
    )


def find_repeated_keys(validated: DataFrame) -> DataFrame:
    """Find duplicate keys and unique values among each feed's valid records, with their first and last `record_no`."""
    return (
        _explode_keys(validated)
        .groupBy("feed", "column_name", "key_value")
        .agg(
            count("*").alias("occurrences"),
            F.min("record_no").alias("first_record_no"),
            F.max("record_no").alias("last_record_no"),
        )
        .filter("occurrences > 1")
    )


class ValidatedBatch:
    """A batch of raw records, validated once and split into accepted rows and rejected records."""

    def __init__(self, records: DataFrame, feeds: Sequence[Feed]):
        self.feeds = feeds
        self.judged = materialize(
            validate_records(records, feeds),
            partition_by=["feed"] if len(feeds) > 1 else [],
        )

    def accepted(self, feed: Feed) -> DataFrame:
        """Return the typed rows to load from one feed, with their `record_no`."""
        deduplicated = (
            self.judged.join(self._repeats, "record_no", "left_anti")
            if feed.keyed
            else self.judged
        )
        return extract_valid_rows(deduplicated, feed)

    def rejected(self) -> DataFrame:
        """Return all rejected records, including headers, with their raw text, verdict and reason."""
        if not any(feed.keyed for feed in self.feeds):
            return filter_invalid_records(self.judged)
        duplicates = self.judged.select(*RAW_COLUMNS).join(self._repeats, "record_no")
        return filter_invalid_records(self.judged).unionByName(
            duplicates.withColumn("verdict", lit("repeated"))
        )

    @cached_property
    def _repeats(self) -> DataFrame:
        duplicate_keys = skew_join_aggregate(
            _explode_keys(self.judged),
            find_repeated_keys(self.judged),
            ["feed", "column_name", "key_value"],
        )
        reason = concat(F.min("column_name"), lit(": repeated")).alias("reason")
        return materialize(
            duplicate_keys.filter("record_no > first_record_no")
            .groupBy("record_no")
            .agg(reason)
        )


def _filter_by_feeds(records: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    return records.filter(col("feed").isin([feed.name for feed in feeds]))


def _explode_keys(validated: DataFrame) -> DataFrame:
    return validated.filter("verdict IS NULL").select(
        "record_no", "feed", inline("keys")
    )


def _validate_csv(records: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    verdict = (
        when(col("flaw") == "header", "header")
        .when(col("flaw").isNotNull(), "malformed")
        .when(size("breaches") > 0, "invalid")
    )
    first_violation = get("breaches", 0)
    reason = coalesce(
        "flaw",
        concat(
            first_violation["column_name"], lit(": "), first_violation["broken_rule"]
        ),
    )
    keys = rules.extract_csv_unique_keys(feeds, col("feed"), col("fields"))
    validated = parse_csv_records(records, feeds).select(
        *RAW_COLUMNS, verdict, reason, keys
    )
    return validated.toDF(*QUARANTINE_COLUMNS, "keys")


def _validate_json(records: DataFrame, feed: Feed) -> DataFrame:
    document = col("document")
    key_name = feed.columns[0]
    violation = rules.find_first_json_violation(
        document, feed.fields, feed.strict_nulls
    )
    violation = coalesce(
        violation, rules.find_amount_format_violation(col("raw_text"), feed.fields)
    )
    reason = when(document.isNull(), "not one JSON object").otherwise(violation)
    verdict = when(document.isNull(), "malformed").when(
        col("reason").isNotNull(), "invalid"
    )
    key = struct(
        lit(key_name).alias("column_name"),
        get_json_field(document, key_name, "string").alias("key_value"),
    )
    keys = when(lit(feed.keyed), array(key))
    validated = with_expensive_column(parse_documents(records, feed), "reason", reason)
    return validated.select(*RAW_COLUMNS, verdict, "reason", keys).toDF(
        *QUARANTINE_COLUMNS, "keys"
    )
