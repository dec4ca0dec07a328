"""Supported table file formats and their reader and writer options."""

from dataclasses import dataclass, field

from cartlake.functions.times import TIME_FORMAT


@dataclass(frozen=True)
class FileFormat:
    """Writer and reader options that let data round-trip unchanged."""

    write: dict[str, str] = field(default_factory=dict)
    read: dict[str, str] = field(default_factory=dict)


# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIME_FORMAT,
}
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

FORMATS = {
    "parquet": FileFormat(),
    "csv": FileFormat(
        {**_CSV_OPTIONS, "emptyValue": ""},
        {**_CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"},
    ),
    "json": FileFormat(_JSON_OPTIONS, {**_JSON_OPTIONS, "mode": "FAILFAST"}),
}


def bloom_filter_options(column: str | None) -> dict[str, str]:
    """Return Parquet options for a Bloom filter on the column, so that lookups can skip non-matching row groups.

    A lookup probes up to a thousand values, so the false positive rate must be low. Each filter is sized adaptively
    to fit its row group.
    """
    if column is None:
        return {}
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": "1e-7",
        f"parquet.bloom.filter.candidates.number#{column}": "12",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(4 << 20),
        # Cap row groups at the approximate capacity of the largest filter.
        "parquet.block.row.count.limit": "500000",
    }
