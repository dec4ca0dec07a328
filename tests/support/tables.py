"""Helpers for writing small test datasets and comparing results against reference SQL."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cartlake.model import fields
from cartlake.model.fields import Field
from cartlake.model.tables import TABLES, get_fields
from cartlake.registry import get_reference_sql

_ARROW_TYPES = {
    fields.ID: pa.int64(),
    fields.INT: pa.int32(),
    fields.MONEY: pa.decimal128(10, 2),
    fields.TEXT: pa.string(),
    fields.BOOLEAN: pa.bool_(),
    fields.TIMESTAMP: pa.timestamp("us", "UTC"),
    fields.DATE: pa.date32(),
    "array<string>": pa.list_(pa.string()),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the table's schema. Omitted columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        [(field.name, _arrow_type(field)) for field in get_fields(table)]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_shop(data_dir: Path, **tables: list[dict]) -> Path:
    """Write each shop table as a directory with one Parquet file. Tables not provided are written empty."""
    for table in TABLES:
        write_rows(
            data_dir / f"{table}.parquet" / "part-0.parquet",
            table,
            tables.get(table, []),
        )
    return data_dir


def add_table_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Atomically add a file to a table's directory, so a running stream never reads a partial file."""
    table_dir = data_dir / f"{table}.parquet"
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    write_rows(staging_path := data_dir / "drafts" / table / path.name, table, rows)
    path.hardlink_to(staging_path)


def make_event(
    event_id: int,
    time: str,
    event_type: str = "page_view",
    product_id: int = 1,
    **overrides,
) -> dict:
    """Build a `user_events` row. `user_id` defaults to 1."""
    row = dict(
        event_id=event_id,
        user_id=1,
        event_type=event_type,
        event_time=parse_utc(time),
        product_id=product_id,
    )
    return row | overrides


def read_rows(data_dir: Path, table: str) -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def make_raw_records(
    feed: str, raw_texts: list[str | None], first_no: int = 1
) -> list[dict]:
    """Build `inbound_records` rows, numbered consecutively from `first_no`."""
    return [
        {
            "record_no": record_no,
            "feed": feed,
            "received_at": parse_utc("2026-03-01T08:00"),
            "raw_text": text,
        }
        for record_no, text in enumerate(raw_texts, first_no)
    ]


def query_duckdb(data_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the shop tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = data_dir / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_dicts(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, in order. Uses Arrow so timestamps keep their time zone regardless of the local one."""
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(data)]


def collect_multiset(data: DataFrame | pa.Table) -> Counter:
    return Counter(collect_tuples(data))


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, job_name: str, data_dir: Path
) -> None:
    """Assert that the result has the same columns, types and rows as the job's reference SQL, ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = query_duckdb(data_dir, get_reference_sql(job_name))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert collect_multiset(actual) == collect_multiset(
        expected
    ), f"extra: {collect_multiset(actual) - collect_multiset(expected)}, lost: {collect_multiset(expected) - collect_multiset(actual)}"


def _arrow_type(field: Field) -> pa.DataType:
    if not field.members:
        return _ARROW_TYPES[field.kind]
    struct_type = pa.struct(
        [(member.name, _arrow_type(member)) for member in field.members]
    )
    return pa.list_(struct_type) if field.kind == fields.ARRAY else struct_type
