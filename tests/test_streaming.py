"""Tests for streaming query restarts with late and duplicate rows. All test data is synthetic."""

import datetime
import uuid

import pyarrow.parquet as pq
import pytest

from tallyforge.sources.tables import create_small_dataframe
from tallyforge.streaming import conversations, devices, spending, tasks
from tallyforge.streaming.runner import KeyedTable, await_queries, read_parquet_stream
from tests.support import assert_same_rows


def make_timestamp(day, month=1):
    return datetime.datetime(2024, month, day)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes an input file, restarts the queries and waits for them to process it."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_batch(start_queries, schema, rows):
        pq.write_table(
            create_small_dataframe(session, rows, schema).toArrow(),
            input_dir / f"{uuid.uuid4().hex}.parquet",
        )
        queries = start_queries(
            read_parquet_stream(session, str(input_dir), schema), str(tmp_path)
        )
        await_queries(queries)
        return queries

    return run_batch


def test_spend_includes_late_payments_and_drops_duplicates(spark, deliver, folder):
    batch1 = [
        (1, 7, make_timestamp(5), 600.0),
        (2, 7, make_timestamp(1, 6), 10.0),
        (3, None, make_timestamp(5), 1.0),
        (4, 7, make_timestamp(5), float("nan")),
    ]
    batch2 = [
        (1, 7, make_timestamp(5), 600.0),
        (5, 7, make_timestamp(2), 400.01),
        (6, 7, make_timestamp(9, 6), -10.0),
    ]
    for rows in (batch1, batch2):
        deliver(spending.start_spend_alerts, spending.PAYMENT_SCHEMA, rows)
    expected = [(7, "2024-01", 2, 1000.01, True), (7, "2024-06", 2, 0.0, False)]
    assert_same_rows(
        spending.monthly_totals_table(spark, folder).read().collect(), expected
    )


def test_batch_is_applied_exactly_once_despite_crash_after_write(
    spark, deliver, folder, monkeypatch
):
    original_update = KeyedTable.update

    def update_then_crash(table, df, batch_id):
        original_update(table, df, batch_id)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patcher, pytest.raises(Exception, match="power cut"):
        patcher.setattr(KeyedTable, "update", update_then_crash)
        deliver(
            spending.start_spend_alerts,
            spending.PAYMENT_SCHEMA,
            [(1, 7, make_timestamp(5), 1.0)],
        )
    deliver(
        spending.start_spend_alerts,
        spending.PAYMENT_SCHEMA,
        [(1, 7, make_timestamp(5), 1.0), (2, 7, make_timestamp(6), 2.0)],
    )
    assert spending.monthly_totals_table(spark, folder).read().collect() == [
        (7, "2024-01", 2, 3.0, False)
    ]


def test_late_command_does_not_overwrite_newer_state(spark, deliver, folder):
    batch1 = [
        (5, make_timestamp(5), 1, "home", "Fan HIGH, lights off"),
        (6, make_timestamp(6), 1, "home", "robot on"),
    ]
    batch2 = [
        (2, make_timestamp(2), 1, "home", "fan and heater off; robot stop"),
        (7, make_timestamp(7), 1, "home", None),
    ]
    batch2.append((8, make_timestamp(8), 1, "search", "fan off"))
    for rows in (batch1, batch2):
        deliver(devices.start_device_state, devices.COMMAND_SCHEMA, rows)
    assert sorted(devices.device_table(spark, folder).read().collect()) == [
        (1, "fan", True, "high", make_timestamp(5)),
        (1, "heater", False, None, make_timestamp(2)),
        (1, "lights", False, None, make_timestamp(5)),
        (1, "robot", False, None, make_timestamp(2)),
    ]


def test_late_end_event_is_paired_with_its_start_event(spark, deliver, folder):
    batch1 = [
        (1, make_timestamp(1), 9, "start"),
        (3, make_timestamp(3), 9, "start"),
        (8, make_timestamp(8), 9, "start"),
        (9, make_timestamp(9), 4, "failed"),
    ]
    batch2 = [
        (5, make_timestamp(5), 9, "completed"),
        (3, make_timestamp(3), 9, "start"),
        (10, make_timestamp(10), 9, "Start"),
    ]
    for rows in (batch1, batch2):
        deliver(
            tasks.start_task_status,
            tasks.REQUEST_SCHEMA,
            [(*row, "tasks") for row in rows],
        )
    expected = [
        (9, "started_running", make_timestamp(8), make_timestamp(5), 2 * 86_400.0),
        (4, "failed", None, make_timestamp(9), None),
    ]
    assert_same_rows(tasks.task_table(spark, folder).read().collect(), expected)


def test_task_state_prunes_obsolete_events(spark, deliver, folder):
    history = [
        (day, make_timestamp(day), 9, "start" if day % 2 else "completed")
        for day in range(1, 21)
    ]
    for rows in (
        history,
        [(22, make_timestamp(22), 9, "start"), (27, make_timestamp(27), 9, "start")],
        [(25, make_timestamp(25), 9, "failed")],
    ):
        deliver(
            tasks.start_task_status,
            tasks.REQUEST_SCHEMA,
            [(*row, "tasks") for row in rows],
        )
    assert tasks.task_table(spark, folder).read().collect() == [
        (9, "started_running", make_timestamp(27), make_timestamp(25), 3 * 86_400.0)
    ]
    (state,) = (
        spark.read.format("statestore").load(f"{folder}/checkpoints/tasks").collect()
    )
    assert state.value.groupState.reports[
        tasks.STATUS_EVENT_COLUMNS.index("request_id") :: len(
            tasks.STATUS_EVENT_COLUMNS
        )
    ] == [22, 25, 27]


def test_batch_accesses_state_only_for_its_own_keys(deliver):
    for num_tasks in (500, 2):
        events = [
            (num_tasks + task_id, make_timestamp(1), task_id, "start", "tasks")
            for task_id in range(num_tasks)
        ]
        (query,) = deliver(tasks.start_task_status, tasks.REQUEST_SCHEMA, events)
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated) == (
        500,
        2,
    ) and state.customMetrics["rocksdbGetCount"] < 10


def test_state_store_defaults_to_rocksdb(deliver, tmp_path):
    deliver(
        spending.start_spend_alerts,
        spending.PAYMENT_SCHEMA,
        [(1, 7, make_timestamp(5), 600.0)],
    )
    assert "RocksDB" in (tmp_path / "checkpoints/totals/offsets/0").read_text()


def test_last_message_is_selected_by_event_time(spark, deliver, folder):
    batch1 = [
        (2, 1, "support", make_timestamp(4), "thanks a lot"),
        (3, 1, "email", make_timestamp(9), "other"),
    ]
    batch2 = [
        (4, 1, "support", make_timestamp(1), "hello"),
        (5, 1, "support", None, ""),
    ]
    for rows in (batch1, batch2):
        deliver(conversations.start_user_history, conversations.MESSAGE_SCHEMA, rows)
    assert conversations.user_table(spark, folder).read().collect() == [
        (1, 3, 4, make_timestamp(1), 2, "thanks a lot")
    ]
    history_df = spark.read.parquet(f"{folder}/history").select("message_id", "words")
    assert sorted(history_df.collect()) == [(2, 3), (4, 1), (5, 0)]


def test_keyed_table_reads_only_files_since_last_compaction(wide_spark, table, folder):
    keyed_table = KeyedTable(
        wide_spark, folder, "key int, value int", ["key"], rewrite_every=2
    )
    for batch_id, rows in enumerate([[(1, 0), (2, 0)], [(2, 1)], [(3, 2)], [(3, 3)]]):
        keyed_table.update(table("key int, value int", rows), batch_id)
    assert sorted(keyed_table.read().collect()) == [(1, 0), (2, 1), (3, 3)]
    assert (
        len({path.rsplit("/", 1)[0] for path in keyed_table.read().inputFiles()}) == 2
    )
