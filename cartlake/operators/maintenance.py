"""Inserts, updates and deletes, implemented as DataFrame transformations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, struct, when

from cartlake.functions.rules import default_value
from cartlake.model.fields import Field
from cartlake.model.tables import FOREIGN_KEYS, ForeignKey, OnDelete, get_primary_key
from cartlake.plans.lineage import materialize
from cartlake.plans.ranking import first_per_group
from cartlake.plans.sequences import add_row_number
from cartlake.plans.shapes import skew_join_aggregate, union_all


def with_defaults(df: DataFrame, fields: Sequence[Field], now: Column) -> DataFrame:
    """Select exactly the given fields, filling missing columns with their defaults. Existing nulls are preserved."""
    return df.select(
        *(
            (
                field.name
                if field.name in df.columns
                else default_value(field, now).alias(field.name)
            )
            for field in fields
        )
    )


def with_next_ids(
    df: DataFrame, existing: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids to new rows in the given order, starting after the maximum `key` in `existing`."""
    return add_row_number(df, order_by, key).withColumn(
        key, col(key) + get_max_id(existing, key)
    )


def get_max_id(existing: DataFrame, key: str) -> Column:
    """Return the maximum `key`, or 0 if there is none, as a scalar subquery."""
    return existing.select(coalesce(F.max(key), lit(0))).scalar()


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the change with the highest `change_id` for each key, regardless of arrival order."""
    return first_per_group(changes, [key], [desc("change_id")])


def upsert_rows(
    current: DataFrame, changes: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Apply at most one change per key to rows of (key, values, created_at, updated_at), and add the `outcome`.

    `updated_at` moves to the change's `changed_at` only if a value differs, so applying a change twice is harmless.
    """
    target = current.select(
        key, struct(*value_columns).alias("old"), "created_at", "updated_at"
    )
    source = changes.select(key, struct(*value_columns).alias("new"), "changed_at")
    outcome = (
        when(col("new").isNull(), "untouched")
        .when(col("old").isNull(), "inserted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    merged = target.join(source, key, "full").withColumns(
        {"outcome": outcome, "merged": coalesce("new", "old")}
    )
    return merged.selectExpr(
        key,
        "merged.*",
        "IF(outcome = 'inserted', changed_at, created_at) AS created_at",
        "IF(outcome IN ('inserted', 'updated'), changed_at, updated_at) AS updated_at",
        "outcome",
    )


@dataclass(frozen=True)
class DeletionResult:
    """The result of deleting rows from one table. `root` is the primary key of a row requested for deletion.

    `blockers` lists the rows that prevent a root's deletion: root, table_name, row_key. The other fields are keyed
    by table: `deleted` holds (root, key) of the deleted rows, `unlinked` the `key` of remaining rows whose foreign
    key was set to null, and `tables` the new contents of every affected table.
    """

    blockers: DataFrame
    deleted: dict[str, DataFrame]
    unlinked: dict[str, DataFrame]
    tables: dict[str, DataFrame]


def delete_rows(
    tables: Mapping[str, DataFrame],
    table: str,
    to_delete: DataFrame,
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DeletionResult:
    """Delete the `to_delete` rows from a table, applying the ON DELETE rules of the foreign keys.

    A row is deleted together with all rows it cascades to. If a blocking foreign key references any of them,
    all are kept. `tables` must contain every table reachable through the rules.
    """
    candidates, blockers = _traverse_foreign_keys(
        tables, table, to_delete, foreign_keys
    )
    blocked_roots = blockers.select("root").distinct()
    deleted = {
        name: skew_join_aggregate(df, blocked_roots, ["root"], "left_anti")
        for name, df in candidates.items()
    }
    remaining = {
        name: tables[name].join(
            df.selectExpr(f"key AS {get_primary_key(name)}"),
            get_primary_key(name),
            "left_anti",
        )
        for name, df in deleted.items()
    }
    unlinked = {}
    for fk in foreign_keys:
        if fk.parent in deleted and fk.on_delete is OnDelete.UNLINK:
            children = remaining.get(fk.table, tables[fk.table])
            deleted_parents = deleted[fk.parent].selectExpr(
                f"key AS {fk.column}", "true AS is_gone"
            )
            flagged = children.join(deleted_parents, fk.column, "left")
            unlinked[fk.table] = flagged.filter("is_gone").selectExpr(
                f"{get_primary_key(fk.table)} AS key"
            )
            nullified = flagged.withColumn(
                fk.column, when(col("is_gone").isNull(), col(fk.column))
            )
            remaining[fk.table] = nullified.select(*children.columns)
    return DeletionResult(blockers, deleted, unlinked, remaining)


def _traverse_foreign_keys(
    tables: Mapping[str, DataFrame],
    table: str,
    to_delete: DataFrame,
    foreign_keys: Sequence[ForeignKey],
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the (root, key) rows that a delete would cascade to, keyed by table, and the rows that block it."""
    candidates = {
        table: to_delete.selectExpr(
            f"{get_primary_key(table)} AS root", f"{get_primary_key(table)} AS key"
        )
    }
    blocker_dfs = []
    for fk in foreign_keys:
        if fk.parent not in candidates or fk.on_delete is OnDelete.UNLINK:
            continue
        references = tables[fk.within or fk.table].selectExpr(
            f"{get_primary_key(fk.table)} AS child", f"{fk.column} AS key"
        )
        children = references.join(candidates[fk.parent], "key")
        if fk.on_delete is OnDelete.CASCADE:
            candidates[fk.table] = materialize(
                children.selectExpr("root", "child AS key")
            )
        else:
            blocker_dfs.append(
                children.selectExpr(
                    "root", f"'{fk.table}' AS table_name", "string(child) AS row_key"
                )
            )
    if not blocker_dfs:
        return candidates, candidates[table].selectExpr(
            "root", "'' AS table_name", "'' AS row_key"
        ).limit(0)
    return candidates, materialize(union_all(blocker_dfs).distinct())
