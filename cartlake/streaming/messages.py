"""Deduplication of events and messages across micro-batches and restarts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from cartlake.model.feeds import Feed
from cartlake.operators import records
from cartlake.plans.lineage import materialize, materialize_counting
from cartlake.sources.store import Append, Change, Store, Upsert


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate a stream by `event_id`. The state store retains every id, so arbitrarily late retries are dropped.

    Each Arrow batch is deduplicated locally first, because Spark would shuffle all duplicates of an event to one task.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(
                    batch["event_id"].to_numpy(zero_copy_only=False), return_index=True
                )[1]
            )

    return events.mapInArrow(deduplicate_arrow_batches, events.schema).dropDuplicates(
        ["event_id"]
    )


def quarantine_table_name(stream: str, feed: Feed) -> str:
    """Return the name of the table that holds a stream's rejected records for a feed."""
    return f"quarantine/{stream}/{feed.name}"


@dataclass(frozen=True)
class ScreenedBatch:
    """The result of validating and deduplicating a micro-batch.

    Attributes:
        accepted: Messages accepted in this batch.
        earlier: All messages accepted in previous batches.
        displaced: Previously accepted messages superseded by this batch.
        displaces_any: Whether `displaced` has any rows.
        changes: Quarantine and ledger changes to commit.
    """

    accepted: DataFrame
    earlier: DataFrame
    displaced: DataFrame
    displaces_any: bool
    changes: dict[str, Change]

    def carried_into(
        self, new_rows: DataFrame, deleted_rows: DataFrame, keys: Sequence[str]
    ) -> Change:
        """Build the change for a derived table: an upsert with deletes if any message was displaced, else an append."""
        return (
            Upsert(new_rows, keys, cleared=deleted_rows)
            if self.displaces_any
            else Append(new_rows)
        )

    def standing(self, previous_messages: DataFrame) -> DataFrame:
        """Return the newly accepted messages plus the `previous_messages` that were not displaced."""
        retained = (
            previous_messages.join(self.displaced, "record_no", "left_anti")
            if self.displaces_any
            else previous_messages
        )
        return self.accepted.unionByName(retained)


def screen_batch(
    store: Store, stream: str, batch: DataFrame, feed: Feed
) -> ScreenedBatch:
    """Accept the valid record with the lowest `record_no` per key and quarantine the rest.

    That record may arrive after one of its retries was accepted. The retry is then displaced, and the caller must
    roll back its effects.
    """
    key = feed.columns[0]
    ledger_table = f"state/{stream}/{feed.name}"
    validated = materialize(records.validate_records(batch, [feed]))
    valid_rows = materialize(
        records.extract_valid_rows(validated, feed, keep=records.RAW_COLUMNS)
    )
    candidates = valid_rows.withColumn("is_new", lit(True))
    if ledger_table in store:
        candidates = candidates.unionByName(
            store.tables[ledger_table]
            .matching(valid_rows, [key])
            .withColumn("is_new", lit(False))
        )
    first_records = (
        candidates.groupBy(key)
        .agg(F.min("record_no").alias("record_no"))
        .selectExpr("record_no", "true AS is_first")
    )
    is_displaced = expr("is_first IS NULL AND NOT is_new")
    candidates, displaced_count = materialize_counting(
        candidates.join(first_records, "record_no", "left"), is_displaced
    )
    accepted = candidates.filter("is_first AND is_new").select(*valid_rows.columns)
    displaced = candidates.filter(is_displaced).select(*valid_rows.columns)
    duplicates = candidates.filter("is_first IS NULL").selectExpr(
        *records.RAW_COLUMNS, "'repeated' AS verdict", f"'{key}: repeated' AS reason"
    )
    quarantine = {
        quarantine_table_name(stream, feed): Append(
            records.filter_invalid_records(validated).unionByName(duplicates)
        )
    }
    screened = ScreenedBatch(
        accepted,
        store.read_or_empty(ledger_table, valid_rows),
        displaced,
        displaced_count > 0,
        quarantine,
    )
    # Most keys are new, and the ledger's Bloom filters confirm this without scanning any existing rows.
    ledger_change = (
        Upsert(accepted, [key], cleared=displaced)
        if displaced_count
        else Append(accepted, probed_by=key)
    )
    screened.changes[ledger_table] = ledger_change
    return screened
