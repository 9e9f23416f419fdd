"""Tests for streaming queries with bounded state, restarted between input batches. All data is synthetic."""

import datetime
import random

import pytest

from tallyforge.sources.store import AppendTable
from tallyforge.sources.tables import create_small_dataframe
from tallyforge.streaming import daily_close, reply_context
from tallyforge.streaming.runner import KeyedTable, await_queries, read_table_stream
from tests.support import assert_same_rows


@pytest.fixture
def session(spark):
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.shuffle.partitions", "2")
    test_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    test_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return test_session


def write_and_stream_rows(session, base_dir, schema, rows):
    """Append rows to the source table and return it as a streaming DataFrame."""
    source_table = AppendTable(session, f"{base_dir}/inbox", schema)
    source_table.append(create_small_dataframe(session, rows, schema).coalesce(2))
    return read_table_stream(source_table)


def crash_after_update(monkeypatch, action):
    original_update = KeyedTable.update

    def update_then_crash(table, df, batch_id):
        original_update(table, df, batch_id)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(KeyedTable, "update", update_then_crash)
        action()


def read_state_store(session, checkpoint_dir, operator_id=0):
    return (
        session.read.format("statestore")
        .option("operatorId", operator_id)
        .load(checkpoint_dir)
    )


def test_days_are_finalized_per_fetch_and_evicted_from_state(
    session, folder, monkeypatch
):
    def ingest(*rows):
        payments = [
            (row_id, 7, fetch_id, datetime.datetime(*ts), amount)
            for row_id, fetch_id, ts, amount in rows
        ]
        ledger.catch_up(
            write_and_stream_rows(session, folder, daily_close.PAYMENT_SCHEMA, payments)
        )

    def count_state_rows():
        return [
            read_state_store(session, f"{folder}/checkpoints/totals", operator).count()
            for operator in (0, 1)
        ]

    ledger = daily_close.Ledger(session, folder, grace_days=2)
    first = (1, 1, (2024, 1, 30, 0, 0), 1.0)
    pre_epoch = (2, 1, (1960, 5, 5), 5.0)
    crash_after_update(
        monkeypatch,
        lambda: ingest(first, first, pre_epoch, (3, 1, (2024, 2, 1, 23, 59, 59), 2.0)),
    )
    ingest(first, (4, 2, (2024, 1, 30, 23, 59), 4.0), (5, 2, (2024, 1, 31), 8.0))
    assert count_state_rows() == [3, 4]

    # Fetch 3 finalizes 30 January, but its own rows are on time. Fetch 4, in the same batch, is late for that day only.
    late = (8, 4, (2024, 1, 30), 64.0)
    ingest(
        (6, 3, (2024, 2, 2), 16.0),
        (7, 3, (2024, 1, 30), 32.0),
        late,
        late,
        (9, 4, (2024, 1, 31), -0.5),
    )
    assert count_state_rows() == [3, 4]
    ingest(first, late, (10, 1, (2023, 12, 24), 128.0), (11, 5, (2024, 3, 1), 256.0))
    assert count_state_rows() == [1, 1]

    assert [
        (str(row.day), *row[2:]) for row in sorted(ledger.statement().collect())
    ] == [
        ("1960-05-05", 1, 5.0, 0, 0.0, 5.0, True),
        ("2023-12-24", 0, 0.0, 1, 128.0, 0.0, True),
        ("2024-01-30", 3, 37.0, 1, 64.0, 44.5, True),
        ("2024-01-31", 2, 7.5, 0, 0.0, 44.5, True),
        ("2024-02-01", 1, 2.0, 0, 0.0, 18.0, True),
        ("2024-02-02", 1, 16.0, 0, 0.0, 18.0, True),
        ("2024-03-01", 1, 256.0, 0, 0.0, 256.0, False),
    ]
    assert sorted(row.payment_id for row in ledger.late.read().collect()) == [8, 10]


def test_reply_contexts_match_batch_results_with_bounded_state(
    session, folder, monkeypatch
):
    rng, max_history = random.Random(0), 2
    bodies = ["", " ", "same", "same", "two\nlines", "no\xa0break here"]
    messages = [
        (
            msg_id,
            rng.choice([1, 1, 1, 2, 3, msg_id]),
            rng.choice(["support"] * 4 + ["post"]),
            rng.choice(bodies),
        )
        for msg_id in range(90)
    ]

    def ingest(rows):
        stream_df = write_and_stream_rows(
            session, folder, reply_context.MESSAGE_SCHEMA, rng.sample(rows, len(rows))
        )
        await_queries(reply_context.start_reply_context(stream_df, folder, max_history))

    ingest(messages[:3])
    crash_after_update(monkeypatch, lambda: ingest(messages[3:80]))
    ingest(messages[80:])

    expected, history_by_user = [], {}
    for msg_id, user_id, _, body in (
        message for message in messages if message[2] == "support"
    ):
        history = history_by_user.setdefault(user_id, [])
        context = "\n".join(text for _, _, text in history[-max_history:])
        previous_id = history[-1][1] if history else None
        expected.append(
            (
                msg_id,
                user_id,
                len(history) + 1,
                context,
                len(context.split()),
                previous_id,
                body,
            )
        )
        history.append((len(history) + 1, msg_id, body))
    assert_same_rows(
        reply_context.context_table(session, folder).read().collect(), expected
    )
    stored_history = dict(reply_context.history_table(session, folder).read().collect())
    assert stored_history == {
        user_id: history[-max_history:] for user_id, history in history_by_user.items()
    }
    state = (
        read_state_store(session, f"{folder}/checkpoints/contexts")
        .select("value.groupState.bodies")
        .collect()
    )
    assert (
        len(state) == len(history_by_user)
        and max(len(row.bodies) for row in state) == max_history
    )
