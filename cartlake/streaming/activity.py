"""Stateful tracking of each user's sessions and latest product views, with a timer for the latest session's expiry.

A session is a sequence of events with no gap longer than the session timeout. It is stored as one fragment per
device. Fragments and latest views can be merged in any order with the same result. Each task can therefore
pre-aggregate its events before the shuffle, a hot user key contributes only a few rows per task, and a late event can
extend a session or merge two. A user's state is bounded by the time range covered rather than by the event count.
Times are in microseconds inside tasks.
"""

import json
import sys
from collections.abc import Callable, Iterable, Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark config for streams using this state. A Python worker buffers two pandas DataFrames per user until they fill
# an Arrow batch.
SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}

SessionFragment = tuple[int, int, int, int, str | None]
ProductView = tuple[int, int, int]

_FRAGMENT_SCHEMA = (
    "first_at long, last_at long, tie long, event_count long, device_type string"
)
_FRAGMENT_COLUMNS = ["first_at", "last_at", "tie", "event_count", "device_type"]
_FRAGMENTS_STATE_SCHEMA = f"pieces array<struct<{_FRAGMENT_SCHEMA}>>"
_VIEWS_STATE_SCHEMA = "views array<struct<viewed_at long, tie long, product_id long>>"
_PREAGGREGATED_SCHEMA = (
    f"user_id long, {_FRAGMENT_SCHEMA}, is_view boolean, product_id long"
)
_SESSION_SCHEMA = "session_start long, last_active_at long, event_count long, device_count long, last_device string"
_ROWS_PER_CHUNK = 20_000


def track_changed_sessions(
    events_df: DataFrame, session_timeout: timedelta
) -> DataFrame:
    """Emit the sessions changed by each micro-batch. Events must be deduplicated and have a user and a timestamp.

    Returns user_id, session_start, last_active_at, expires_at, event_count, device_count and last_device. When a
    session's start time changes, a tombstone with an `event_count` of 0 is emitted for the old start time.
    """
    gap = session_timeout // timedelta(microseconds=1)

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        [stored_fragments] = state.get if state.exists else [[]]
        sessions = _sessionize([*stored_fragments, *_decode_entries(pdfs)[0]], gap)
        state.update(([fragment for session in sessions for fragment in session],))
        before, after = (
            {summary[0]: summary for summary in map(_summarize_session, snapshot)}
            for snapshot in (_sessionize(stored_fragments, gap), sessions)
        )
        changed = [
            summary for start, summary in after.items() if before.get(start) != summary
        ]
        tombstones = [
            (start, start, 0, 0, None) for start in before.keys() - after.keys()
        ]
        yield pd.DataFrame({"user_id": key, "sessions": [changed + tombstones]})

    # Events partitioned by event ID produce many fragments, so encoding them as JSON would increase the shuffle size.
    grouped = (
        _preaggregate_events(events_df, col("event_id"), gap, k=0)
        .drop("is_view", "product_id")
        .groupBy("user_id")
    )
    output_schema = f"user_id long, sessions array<struct<{_SESSION_SCHEMA}>>"
    users_df = grouped.applyInPandasWithState(
        update_state,
        output_schema,
        _FRAGMENTS_STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return _add_session_timestamps(
        users_df.select("user_id", inline("sessions")), session_timeout
    )


def track_latest_sessions(
    events_df: DataFrame,
    session_timeout: timedelta,
    k: int,
    tiebreaker: Column,
    read_clock: Callable[[int], int],
) -> DataFrame:
    """Emit the latest session of each user in a micro-batch.

    Events must have a user and a timestamp. Duplicates from retries do not affect the result.

    Returns user_id, session_start, last_active_at, expires_at, last_device and `views`: the session's k latest distinct
    products as (product_id, last_viewed), newest first. For equal timestamps, the event with the greater `tiebreaker`
    is newer. When the session expires according to `read_clock`, a timer emits the user again.
    """
    gap = session_timeout // timedelta(microseconds=1)

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_fragments, stored_views = state.get if state.exists else ([], [])
        fragments, views = ([], []) if state.hasTimedOut else _decode_entries(pdfs)
        # Retain earlier sessions and their views, because a late event can bridge the gap between two sessions.
        sessions, views = _sessionize(
            [*stored_fragments, *fragments], gap
        ), _get_latest_views([*stored_views, *views], k)
        state.update(
            ([fragment for session in sessions for fragment in session], views)
        )
        start, last_active_at, *_ = summary = _summarize_session(sessions[-1])
        if (
            remaining_micros := last_active_at
            + gap
            - read_clock(state.getCurrentProcessingTimeMs())
        ) >= 0:
            state.setTimeoutDuration(remaining_micros // 1000 + 1)
        if remaining_micros < 0 or not state.hasTimedOut:
            session_views = [view for view in views if view[0] >= start]
            yield pd.DataFrame(
                {"user_id": key, "session": [summary], "views": [session_views]}
            )

    grouped = _encode_entries(
        _preaggregate_events(events_df, tiebreaker, gap, k)
    ).groupBy("user_id")
    output_schema = (
        f"user_id long, session struct<{_SESSION_SCHEMA}>, {_VIEWS_STATE_SCHEMA}"
    )
    state_schema = f"{_FRAGMENTS_STATE_SCHEMA}, {_VIEWS_STATE_SCHEMA}"
    users_df = grouped.applyInPandasWithState(
        update_state,
        output_schema,
        state_schema,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    views_col = expr(
        "transform(views, view -> struct(view.product_id, timestamp_micros(view.viewed_at) AS last_viewed))"
    )
    sessions_df = users_df.select(
        "user_id", "session.*", views_col.alias("views")
    ).drop("event_count", "device_count")
    return _add_session_timestamps(sessions_df, session_timeout)


def _preaggregate_events(
    events_df: DataFrame, tiebreaker: Column, gap: int, k: int
) -> DataFrame:
    """Reduce events per task and user to one fragment per device and `gap`-sized window, plus k latest distinct views.

    Spark does not allow an aggregation before a stateful operator, so this acts as a map-side partial aggregation.
    Numeric columns are never null, as pandas would convert them to floats and lose precision. Each task aggregates in
    chunks and flushes its buffer once it is large, so memory use is independent of input size. When k is 0, the
    event_type and product_id columns are not required.
    """

    def aggregate_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
        newest_first = pdf.sort_values(["last_at", "tie"], ascending=False)
        views = newest_first[newest_first["is_view"]]
        fragments = newest_first[~newest_first["is_view"]]
        grouped = fragments.groupby(
            ["user_id", fragments["last_at"] // gap, "device_type"], dropna=False
        )
        first_at = grouped["first_at"].transform("min")
        event_count = grouped["event_count"].transform("sum")
        latest_views = (
            views.drop_duplicates(["user_id", "product_id"]).groupby("user_id").head(k)
        )
        return pd.concat(
            [
                fragments.assign(first_at=first_at, event_count=event_count)[
                    grouped.cumcount() == 0
                ],
                latest_views,
            ]
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for table in _coalesce_batches(batches):
            chunk = table.to_pandas(use_threads=False)
            buffer = [
                aggregate_chunk(
                    pd.concat(
                        [*buffer, chunk.assign(is_view=False), chunk[chunk["is_view"]]],
                        ignore_index=True,
                    )
                )
            ]
            if len(buffer[0]) >= _ROWS_PER_CHUNK:
                yield pa.RecordBatch.from_pandas(buffer.pop(), table.schema, nthreads=1)
        if buffer:
            yield pa.RecordBatch.from_pandas(buffer.pop(), table.schema, nthreads=1)

    viewed_product_id = (
        expr("IF(event_type = 'page_view', product_id, NULL)") if k else lit(None)
    )
    return events_df.select(
        col("user_id").cast("long"),
        unix_micros("event_time").alias("first_at"),
        unix_micros("event_time").alias("last_at"),
        tiebreaker.cast("long").alias("tie"),
        expr("1L AS event_count"),
        "device_type",
        viewed_product_id.isNotNull().alias("is_view"),
        zeroifnull(viewed_product_id.cast("long")).alias("product_id"),
    ).mapInArrow(aggregate_partition, _PREAGGREGATED_SCHEMA)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + batch.num_rows) >= _ROWS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _encode_entries(preaggregated_df: DataFrame) -> DataFrame:
    """Encode rows as user_id and a JSON array `entry`: numbers for a `ProductView`, strings for a `SessionFragment`.

    The stateful operator converts every column to pandas separately for each user, which costs far more than merging
    that user's sessions.
    """
    fragment = array(*(col(name).cast("string") for name in _FRAGMENT_COLUMNS))
    view = array("last_at", "tie", "product_id")
    entry = when(col("is_view"), to_json(view)).otherwise(to_json(fragment))
    return preaggregated_df.select("user_id", entry.alias("entry"))


def _decode_entries(
    pdfs: Iterable[pd.DataFrame],
) -> tuple[list[SessionFragment], list[ProductView]]:
    """Decode a user's fragments and views from rows of user_id and either an `entry` or the fragment columns."""
    fragments, views = [], []
    for pdf in pdfs:
        if "entry" in pdf:
            for entry in map(json.loads, pdf.to_numpy(object)[:, 1]):
                if len(entry) == len(_FRAGMENT_COLUMNS):
                    *numeric_fields, device_type = entry
                    fragments.append((*map(int, numeric_fields), device_type))
                else:
                    views.append(tuple(entry))
        else:
            fragments.extend(
                tuple(fragment) for _, *fragment in pdf.to_numpy(object, na_value=None)
            )
    return fragments, views


def _sessionize(
    fragments: Iterable[SessionFragment], gap: int
) -> list[list[SessionFragment]]:
    """Merge fragments into chronologically ordered sessions, each with one fragment per device."""
    sessions, session_end = [], None
    for first_at, last_at, tiebreaker, event_count, device in sorted(
        fragments, key=lambda fragment: fragment[0]
    ):
        if session_end is None or first_at > session_end + gap:
            sessions.append({})
            session_end = last_at
        session_end = max(session_end, last_at)
        started_at, *latest_event, previous_count, _ = sessions[-1].get(
            device, (first_at, last_at, tiebreaker, 0, device)
        )
        sessions[-1][device] = (
            started_at,
            *max(latest_event, [last_at, tiebreaker]),
            previous_count + event_count,
            device,
        )
    return [list(session.values()) for session in sessions]


def _summarize_session(spell: list[SessionFragment]) -> tuple:
    start_times, end_times, _, event_counts, _ = zip(*spell)
    devices = [
        device
        for *_, device in sorted(spell, key=lambda fragment: fragment[1:3])
        if device is not None
    ]
    return (
        min(start_times),
        max(end_times),
        sum(event_counts),
        len(devices),
        devices[-1] if devices else None,
    )


def _get_latest_views(views: Iterable[ProductView], k: int) -> list[ProductView]:
    by_product = {
        product_id: (viewed_at, tiebreaker, product_id)
        for viewed_at, tiebreaker, product_id in sorted(map(tuple, views))
    }
    return sorted(by_product.values(), reverse=True)[:k]


def _add_session_timestamps(
    sessions_df: DataFrame, session_timeout: timedelta
) -> DataFrame:
    start, last_active = (
        timestamp_micros(name) for name in ("session_start", "last_active_at")
    )
    timestamp_cols = (
        start.alias("session_start"),
        last_active.alias("last_active_at"),
        (last_active + session_timeout).alias("expires_at"),
    )
    return sessions_df.select("user_id", *timestamp_cols, *sessions_df.columns[3:])
