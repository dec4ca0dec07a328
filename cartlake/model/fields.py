"""Field definitions and their validation constraints."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

ID = "bigint"
INT = "int"
MONEY = "decimal(10,2)"
RATE = "decimal(3,2)"
TEXT = "string"
BOOLEAN = "boolean"
TIMESTAMP = "timestamp"
DATE = "date"
OBJECT = "object"
ARRAY = "array"

# Sentinel for fields that default to the row's arrival time.
ARRIVAL_TIME = object()


@dataclass(frozen=True)
class Field:
    """A table column or document field, with its type and constraints.

    The `unique` constraint on text is case-insensitive. An object or array with `members` has a fixed schema;
    one without is schemaless.
    """

    name: str
    kind: str
    max_length: int | None = None
    required: bool = False
    allowed: tuple = ()
    positive: bool = False
    unique: bool = False
    default: object = None
    members: tuple[Field, ...] = ()

    @property
    def sql_type(self) -> str:
        """The field's Spark SQL type."""
        if self.kind not in (OBJECT, ARRAY):
            return self.kind
        element_type = f"struct<{to_ddl(self.members)}>" if self.members else "variant"
        return element_type if self.kind == OBJECT else f"array<{element_type}>"


def to_ddl(fields: Iterable[Field]) -> str:
    """Format the fields as a Spark DDL schema string."""
    return ", ".join(f"`{field.name}` {field.sql_type}" for field in fields)


def exclude_fields(fields: Iterable[Field], *names: str) -> tuple[Field, ...]:
    """Return all fields except those listed in `names`."""
    return tuple(field for field in fields if field.name not in names)
