"""Run streaming queries that write to a store with exactly-once semantics.

Streaming state lives in Spark's RocksDB state store. No watermark is set, because events must be processed however
late they arrive. Each micro-batch emits only changed rows, which are written in a single commit.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from time import time
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter

from cartlake.functions.times import epoch_micros
from cartlake.plans.lineage import materialize, scratch_space
from cartlake.plans.shapes import union_all
from cartlake.session import with_settings
from cartlake.sources.store import Change, Store

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Checkpoint only each batch's state changes instead of a full snapshot.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
}

# How long a running stream retains replaced directories so that in-flight readers can finish.
_GRACE_PERIOD = timedelta(hours=1)


@dataclass(frozen=True)
class Clock:
    """Logical clock for record expiry. It starts at `as_of` and advances with wall-clock time if `is_running`."""

    as_of: datetime
    is_running: bool
    started_ms: int = field(default_factory=lambda: int(time() * 1000))

    def reader(self) -> Callable[[int], int]:
        """Return a function that tasks can use to convert wall-clock milliseconds to this clock's microseconds."""
        origin_micros = epoch_micros(self.as_of)
        started_ms = self.started_ms
        rate = 1000 * self.is_running
        return lambda wall_clock_ms: origin_micros + (wall_clock_ms - started_ms) * rate

    def now(self) -> Column:
        return timestamp_micros(lit(self.reader()(int(time() * 1000))))


@dataclass(frozen=True)
class Pacing:
    """Trigger settings: process the available data and stop, or poll for new files every `interval_seconds`."""

    interval_seconds: int | None = None
    files_per_batch: int = 1000

    def clock(self, as_of: datetime) -> Clock:
        """Return a clock that starts at `as_of` and advances only if the stream is long-running."""
        return Clock(as_of, is_running=bool(self.interval_seconds))


AVAILABLE_NOW = Pacing()


@dataclass(frozen=True)
class StagedStream:
    """A `writer` that appends to a staging journal, and the stream of `rows` read back from it."""

    writer: DataStreamWriter
    rows: DataFrame


def stage_stream(
    store: Store,
    name: str,
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    key: str,
) -> StagedStream:
    """Apply a batch transform, which must return one row per `key`, before the stateful part of a stream.

    A stream-static join sees the table as of query start and cannot split a skewed key. A join in `transform` sees the
    current table and can handle skew. A batch replayed after a restart is journaled twice but deduplicated on read.
    """
    journal_path = store.folder.path(f"_streams/{name}.journal")

    def write_batch(batch: DataFrame, batch_id: int, mode: str = "append") -> None:
        with scratch_space(store.spark):
            entries = transform(materialize(batch, spark=store.spark)).withColumn(
                "_batch", lit(batch_id).cast("long")
            )
            entries.write.parquet(f"{journal_path}/rows", mode)

    write_batch(_empty_batch(store, stream), -1, "ignore")
    journal_reader = store.spark.readStream.schema(
        store.spark.read.parquet(f"{journal_path}/rows").schema
    )
    rows = (
        journal_reader.parquet(f"{journal_path}/rows")
        .dropDuplicates(["_batch", key])
        .drop("_batch")
    )
    return StagedStream(
        stream.writeStream.foreachBatch(write_batch).option(
            "checkpointLocation", f"{journal_path}/progress"
        ),
        rows,
    )


def trigger_timers_on_restart(
    store: Store, pacing: Pacing, name: str, stream: DataFrame
) -> DataFrame:
    """Force a micro-batch when a long-running stream starts, without changing the stream's rows.

    After a restart, Spark does not fire timers until a file arrives, so each such start writes an empty marker file.
    """
    marker_dir = f"_streams/{name}.starts"
    if pacing.interval_seconds or not store.folder.exists(marker_dir):
        store.folder.create_text(f"{marker_dir}/{uuid4().hex}.txt", "")
    markers = store.spark.readStream.text(
        store.folder.path(marker_dir), pathGlobFilter="*.txt"
    )
    return union_all([stream, markers.filter("false").drop("value")])


def commit_batches(
    store: Store,
    pacing: Pacing,
    name: str,
    stream: DataFrame,
    build_changes: Callable[[DataFrame], Mapping[str, Change]],
    output_mode: str = "append",
    fed_by: StagedStream | None = None,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Run a stream and commit the changes built from each micro-batch of new rows (changed rows in 'update' mode).

    The batch id is committed with the changes, which makes replays after a restart idempotent. If no data has ever
    arrived, an empty batch still creates the tables. `settings` apply to this stream only.
    """
    spark = store.spark
    progress_key = f"stream/{name}"
    checkpoint_dir = f"_streams/{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_space(spark):
            # Materialize replayed batches too, because computing a batch is what advances Spark's state.
            rows = materialize(batch, spark=spark)
            store.refresh()
            if (
                progress_key not in store.notes
                or batch_id > store.notes[progress_key]
                and not rows.isEmpty()
            ):
                store.commit(build_changes(rows), {progress_key: batch_id})
        store.free_replaced(_GRACE_PERIOD.total_seconds())

    if progress_key in store.notes and not store.folder.exists(checkpoint_dir):
        raise FileNotFoundError(
            f"The stream {name} has stored results, but its checkpoint is gone."
        )
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writers = [
        *([fed_by.writer] if fed_by else []),
        writer.option("checkpointLocation", store.folder.path(checkpoint_dir)),
    ]
    for writer_group in (
        [writers]
        if pacing.interval_seconds
        else ([stream_writer] for stream_writer in writers)
    ):
        _run_streams(store, pacing, writer_group, settings or {})
    if progress_key not in store.notes:
        commit_batch(_empty_batch(store, stream), -1)
    store.free_replaced()


def _run_streams(
    store: Store,
    pacing: Pacing,
    writers: Sequence[DataStreamWriter],
    settings: Mapping[str, str],
) -> None:
    """Run streaming queries concurrently until one terminates, propagating its exception if it failed."""
    interval_seconds = pacing.interval_seconds
    trigger = (
        {"processingTime": f"{interval_seconds} seconds"}
        if interval_seconds
        else {"availableNow": True}
    )
    required_settings = {
        **settings,
        # Spark rejects chained aggregations because a watermark could drop rows or an updated row could count twice.
        # No stream here has a watermark, and the only chained aggregation keeps just the latest version of each row.
        "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
        # Timers fire in no-data micro-batches, but those would keep an availableNow query from ever terminating.
        "spark.sql.streaming.noDataMicroBatches.enabled": str(
            bool(interval_seconds)
        ).lower(),
    }
    with ExitStack() as stack:
        queries = []
        with with_settings(store.spark, required_settings, preferred=STATE_SETTINGS):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
                stack.callback(queries[-1].stop)
        while not any(query.awaitTermination(1) for query in queries):
            continue


def _empty_batch(store: Store, stream: DataFrame) -> DataFrame:
    return store.spark.createDataFrame([], stream.schema).limit(0)
