"""Sequential, pure-Python reference implementation of the record validation rules."""

import json
import re
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from decimal import Decimal

from cartlake.model import feeds, fields
from cartlake.model.feeds import Feed
from cartlake.model.fields import Field

FEEDS = {
    feed.name: feed
    for feed in (*feeds.CSV_FEEDS, *feeds.DOCUMENT_FEEDS, *feeds.MESSAGE_FEEDS)
}
_INTEGER_LIMITS = {fields.ID: 2**63, fields.INT: 2**31}
_JSON_TYPES = {
    fields.TEXT: str,
    fields.TIMESTAMP: str,
    fields.ID: int,
    fields.INT: int,
    fields.OBJECT: dict,
    fields.ARRAY: list,
}


@dataclass
class ValidatedRecord:
    record_no: int
    feed: Feed
    verdict: str | None = None
    values: dict = field(default_factory=dict)
    breaches: list[tuple] = field(default_factory=list)

    @property
    def keys(self) -> list[tuple[str, str, str]]:
        unique_keys = [
            (spec.name, self.values[spec.name].lower())
            for spec in self.feed.fields
            if spec.unique
        ]
        primary_keys = [
            (name, str(self.values[name]))
            for name in self.feed.columns[:1]
            if self.feed.keyed
        ]
        return [(self.feed.name, *key) for key in primary_keys + unique_keys]


class _FieldValidationError(Exception):
    pass


def judge_all(records: list[dict]) -> list[ValidatedRecord]:
    """Validate records and flag duplicates in `record_no` order. Accepted records have a `verdict` of None."""
    results, seen_keys = [], set()
    for record in sorted(records, key=lambda record: record["record_no"]):
        result = ValidatedRecord(record["record_no"], FEEDS[record["feed"]])
        result.verdict = (
            _validate_csv_record if result.feed.is_csv else _validate_json_record
        )(record["raw_text"], result)
        if result.verdict is None:
            result.verdict = "repeated" if seen_keys.intersection(result.keys) else None
            seen_keys.update(result.keys)
        results.append(result)
    return results


def accepted(judged: list[ValidatedRecord], feed: Feed) -> list[ValidatedRecord]:
    return [
        record for record in judged if record.feed is feed and record.verdict is None
    ]


def _validate_csv_record(text: str | None, judged: ValidatedRecord) -> str | None:
    if text is not None and text.removesuffix("\r") == ",".join(judged.feed.columns):
        return "header"
    raw_values = None if text is None else _split_csv_line(text.removesuffix("\r"))
    if raw_values is None or len(raw_values) != len(judged.feed.fields):
        return "malformed"
    for spec, value in zip(judged.feed.fields, raw_values):
        try:
            judged.values[spec.name] = _check_constraints(
                spec, _parse_text_field(spec, value) if value else None
            )
        except _FieldValidationError as error:
            judged.breaches.append((spec.name, str(error), value or None))
    return "invalid" if judged.breaches else None


def _split_csv_line(line: str) -> list[str] | None:
    values, state = [""], "start"
    for character in line:
        if state == "quoted":
            state, values[-1] = (
                ("closed", values[-1])
                if character == '"'
                else ("quoted", values[-1] + character)
            )
        elif character == ",":
            state, values = "start", [*values, ""]
        elif character == '"' and state != "bare":
            state, values[-1] = "quoted", values[-1] + (
                '"' if state == "closed" else ""
            )
        elif character in '"\r\n' or state == "closed":
            return None
        else:
            state, values[-1] = "bare", values[-1] + character
    return None if state == "quoted" else values


def _parse_text_field(spec: Field, text: str):
    digit_mask = re.sub("[0-9]", "9", text)
    if spec.kind == fields.TEXT:
        return text
    if spec.kind == fields.BOOLEAN:
        return text.lower() == "true"
    if spec.kind in _INTEGER_LIMITS and re.fullmatch("-?9+", digit_mask):
        return int(text)
    if spec.kind == fields.MONEY and re.fullmatch(r"-?9+(\.99?)?", digit_mask):
        return Decimal(text)
    if (spec.kind, digit_mask) in (
        (fields.TIMESTAMP, "9999-99-99 99:99:99"),
        (fields.DATE, "9999-99-99"),
    ):
        return (
            _parse_timestamp(text)
            if spec.kind == fields.TIMESTAMP
            else _parse_timestamp(text).date()
        )
    raise _FieldValidationError("type")


def _parse_timestamp(text: str) -> datetime:
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError as error:
        raise _FieldValidationError("type") from error
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _check_constraints(
    spec: Field, value: str | int | Decimal | date | list | dict | None
):
    if value is None:
        if spec.required:
            raise _FieldValidationError("required")
        return None
    if (
        spec.kind in _INTEGER_LIMITS
        and not -_INTEGER_LIMITS[spec.kind] <= value < _INTEGER_LIMITS[spec.kind]
    ):
        raise _FieldValidationError("type")
    if spec.kind == fields.MONEY and (
        abs(value) >= 10**8 or Decimal(value).as_tuple().exponent < -2
    ):
        raise _FieldValidationError("type")
    if spec.max_length and len(value) > spec.max_length:
        raise _FieldValidationError("length")
    if (spec.allowed and value not in spec.allowed) or (spec.positive and value <= 0):
        raise _FieldValidationError("allowed")
    return value


def _validate_json_record(text: str | None, judged: ValidatedRecord) -> str | None:
    try:
        document = json.loads(text or "", parse_float=Decimal, parse_constant=int)
    except ValueError:
        return "malformed"
    if not isinstance(document, dict):
        return "malformed"
    if judged.feed.strict_nulls and any(
        document.get(name, "") is None for name in judged.feed.columns
    ):
        return "invalid"
    try:
        judged.values = _parse_json_members(judged.feed.fields, document)
    except _FieldValidationError:
        return "invalid"
    return None


def _parse_json_members(specs: tuple[Field, ...], document) -> dict:
    if not isinstance(document, dict):
        raise _FieldValidationError("type")
    return {
        spec.name: _check_constraints(
            spec, _parse_json_field(spec, document.get(spec.name))
        )
        for spec in specs
    }


def _parse_json_field(spec: Field, value):
    if value is None:
        return None
    if type(value) not in (
        [_JSON_TYPES[spec.kind]] if spec.kind in _JSON_TYPES else [int, Decimal]
    ):
        raise _FieldValidationError("type")
    if spec.kind == fields.TIMESTAMP:
        if not re.fullmatch(
            r"9999-99-99T99:99:99(\.9{1,6})?(Z|[+-]99:99)?", re.sub("[0-9]", "9", value)
        ):
            raise _FieldValidationError("type")
        return _parse_timestamp(value)
    if spec.members and spec.kind == fields.ARRAY:
        return [_parse_json_members(spec.members, element) for element in value]
    return _parse_json_members(spec.members, value) if spec.members else value
