"""Track the status and duration of agent tasks from a stream of status events.

A late terminal event (completed or failed) can only move a task's end time forward, so only a few events need to be
retained: the latest event, the latest terminal event, its matching start, and any later starts. These form the task's
keyed state, which a micro-batch reads only if it has events for that task. The same rule prunes events before the
shuffle, reducing a hot key to a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyforge.catalog import job
from tallyforge.functions.columns import recode
from tallyforge.functions.dates import seconds_between
from tallyforge.operators.schema import build_ddl
from tallyforge.streaming.runner import (
    AVAILABLE_NOW,
    KeyedTable,
    Trigger,
    await_queries,
    replay_table,
    start_foreach_batch,
)
from tallyforge.workspace import resolve_output_dir

REQUEST_SCHEMA = (
    "request_id long, ts timestamp_ntz, task_id long, command string, app string"
)
TASK_SCHEMA = "task_id long, status string, started_at timestamp_ntz, ended_at timestamp_ntz, seconds double"

# Maps each command to its resulting status. The query encodes a command as its index in this mapping.
STATUSES = {
    "start": "started_running",
    "running": "running",
    "completed": "completed",
    "failed": "failed",
}
START, FIRST_ENDING = 0, 2
# An event is four integers, which also form its sort key. The timestamp is in microseconds.
STATUS_EVENT_COLUMNS = ["task_id", "ts", "request_id", "command"]
MILESTONE_COLUMNS = ["task_id", "command", "started", "ended", "closed"]


def _prune_status_events(events: np.ndarray) -> np.ndarray:
    """Sort and deduplicate events, keeping those that can still affect each task's result as new or late data arrives."""
    events = np.unique(events, axis=0)
    _, group_starts, group_sizes = np.unique(
        events[:, 0], return_index=True, return_counts=True
    )
    indices = np.arange(len(events))
    is_start = events[:, 3] == START

    def last_index_per_task(condition: np.ndarray | bool) -> np.ndarray:
        return np.repeat(
            np.maximum.reduceat(np.where(condition, indices, -1), group_starts),
            group_sizes,
        )

    last_end = last_index_per_task(events[:, 3] >= FIRST_ENDING)
    matched_start = last_index_per_task(is_start & (indices < last_end))
    return events[
        (indices == last_index_per_task(True))
        | (indices == last_end)
        | is_start & (indices >= matched_start)
    ]


def _prune_event_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        events = np.column_stack([column.cast(pa.int64()) for column in batch.columns])
        yield pa.record_batch(
            list(_prune_status_events(events).T), STATUS_EVENT_COLUMNS
        )


def _update_task_state(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a task's new events into its state and emit its latest command and milestone timestamps."""
    events = np.array(state.get[0] if state.exists else [], np.int64).reshape(
        -1, len(STATUS_EVENT_COLUMNS)
    )
    for frame in frames:
        events = _prune_status_events(
            np.vstack([events, frame[STATUS_EVENT_COLUMNS].to_numpy()])
        )
    state.update((events.ravel().tolist(),))
    start_ts = end_ts = matched_start_ts = None
    for _, ts, _, command in events.tolist():
        if command == START:
            start_ts = ts
        elif command >= FIRST_ENDING:
            end_ts, matched_start_ts = ts, start_ts
    yield pd.DataFrame(
        [(*key, command, start_ts, end_ts, matched_start_ts)],
        columns=MILESTONE_COLUMNS,
        dtype=object,
    )


def _micros_to_timestamp(micros_col: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * {micros_col}")


def task_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the task status table, keyed by task ID."""
    return KeyedTable(spark, f"{root}/tasks", TASK_SCHEMA, ["task_id"])


def start_task_status(
    requests: DataFrame, root: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Start a query that updates ``task_table`` for the tasks with events in each micro-batch."""
    encoded = requests.withColumn(
        "command",
        recode("command", {name: index for index, name in enumerate(STATUSES)}),
    )
    events = (
        encoded.where(F.col("app") == "tasks")
        .select(*STATUS_EVENT_COLUMNS)
        .dropna()
        .mapInArrow(_prune_event_batches, build_ddl(long=STATUS_EVENT_COLUMNS))
    )
    milestones = events.groupBy("task_id").applyInPandasWithState(
        _update_task_state,
        build_ddl(long=MILESTONE_COLUMNS),
        "reports array<long>",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    statuses = milestones.select(
        "task_id",
        recode("command", dict(enumerate(STATUSES.values()))).alias("status"),
        _micros_to_timestamp("started").alias("started_at"),
        _micros_to_timestamp("ended").alias("ended_at"),
        seconds_between(
            _micros_to_timestamp("closed"), _micros_to_timestamp("ended")
        ).alias("seconds"),
    )
    table = task_table(requests.sparkSession, root)
    return [
        start_foreach_batch(
            statuses, table.update, f"{root}/checkpoints/tasks", trigger
        )
    ]


@job
def stream_task_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all status events and return each task's status and duration."""
    root = resolve_output_dir(spark, "stream_task_status", output_dir)
    await_queries(
        start_task_status(
            replay_table(spark, data_dir, "assistant_requests", REQUEST_SCHEMA, root),
            root,
        )
    )
    return task_table(spark, root).read()
