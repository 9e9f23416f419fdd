"""Track each support user's recent message history and attach it as context to every incoming message.

The history is keyed state, so a micro-batch only updates the users it contains. A batch may be skewed toward one
user, so the stateful operator receives only the last few messages per user from each task and emits the previous
history. Contexts within the batch are then built by operators that distribute a long conversation across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyforge.catalog import job
from tallyforge.functions.text import words
from tallyforge.operators.ordering import running_totals
from tallyforge.sources.store import AppendTable
from tallyforge.sources.tables import read_table
from tallyforge.streaming.runner import (
    AVAILABLE_NOW,
    KeyedTable,
    Trigger,
    await_queries,
    replay_in_order,
    start_foreach_batch,
)
from tallyforge.workspace import materialize, resolve_output_dir

MAX_CONTEXT_MESSAGES = 3
MESSAGE_SCHEMA = "message_id long, user_id long, channel string, body string"
CONTEXT_SCHEMA = "message_id long, user_id long, turn long, context string, context_words long, previous_id long, body string"
HISTORY_SCHEMA = (
    "user_id long, messages array<struct<turn: long, message_id: long, body: string>>"
)

STATE_SCHEMA = "turns long, message_ids array<long>, bodies array<string>"
# ``stands_for`` is a row weight: 1 plus the number of the user's messages dropped immediately before this one.
LATEST_MESSAGES_SCHEMA = "message_id long, user_id long, body string, stands_for long"
REMEMBERED = "remembered"
ARRIVED = "arrived"
KEPT = "kept"


def context_table(spark: SparkSession, root: str) -> AppendTable:
    """Return the table of messages with their context."""
    return AppendTable(spark, f"{root}/contexts", CONTEXT_SCHEMA)


def history_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of each user's most recent messages, ordered oldest first."""
    return KeyedTable(spark, f"{root}/memories", HISTORY_SCHEMA, ["user_id"])


def start_reply_context(
    messages_df: DataFrame,
    root: str,
    keep: int = MAX_CONTEXT_MESSAGES,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append each micro-batch's support messages to ``context_table`` in ID order and update ``history_table``."""
    if keep < 1:
        raise ValueError("A memory must keep at least one message")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_df = materialize(batch_df)
        context_table(spark, root).append(
            _add_context(batch_df.where(F.col("role") != KEPT), keep), batch_id
        )
        sorted_messages = F.sort_array(
            F.collect_list(F.struct("turn", "message_id", "body"))
        ).alias("messages")
        history_table(spark, root).update(
            batch_df.where(F.col("role") == KEPT)
            .groupBy("user_id")
            .agg(sorted_messages),
            batch_id,
        )

    incoming_df = messages_df.where(F.col("channel") == "support").select(
        "message_id", "user_id", "body"
    )
    history_df = (
        incoming_df.mapInPandas(
            partial(_get_latest_messages_per_user, keep), LATEST_MESSAGES_SCHEMA
        )
        .groupBy("user_id")
        .applyInPandasWithState(
            lambda key, frames, state: _update_history_state(keep, key, frames, state),
            f"{LATEST_MESSAGES_SCHEMA}, turn long, role string",
            STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    incoming_df = incoming_df.withColumns(
        {"stands_for": F.lit(1), "role": F.lit(ARRIVED)}
    )
    combined_df = history_df.unionByName(incoming_df, allowMissingColumns=True)
    return [
        start_foreach_batch(
            combined_df, write_batch, f"{root}/checkpoints/contexts", trigger
        )
    ]


def _get_latest_messages_per_user(
    keep: int, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        pdf = pdf.sort_values("message_id")
        num_preceding, num_following = (
            pdf.groupby("user_id").cumcount(ascending) for ascending in (True, False)
        )
        yield pdf.assign(stands_for=1 + num_preceding * (num_following == keep - 1))[
            num_following < keep
        ]


def _update_history_state(
    keep: int, key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one user's state and emit both the previous (``REMEMBERED``) and updated (``KEPT``) history."""
    turn_count, message_ids, bodies = state.get if state.exists else (0, [], [])
    old_history = list(zip(message_ids, bodies))
    latest_messages = []
    incoming_count = 0
    for pdf in frames:
        latest_messages = sorted(
            [*latest_messages, *zip(pdf["message_id"].tolist(), pdf["body"])]
        )[-keep:]
        incoming_count += int(pdf["stands_for"].sum())
    new_history = [*old_history, *latest_messages][-keep:]
    state.update((turn_count + incoming_count, *map(list, zip(*new_history))))

    def to_rows(history: list[tuple], last_turn: int, role: str) -> Iterator[tuple]:
        first_turn = last_turn - len(history) + 1
        for turn, (message_id, body) in enumerate(history, first_turn):
            yield message_id, key[0], body, (
                turn if turn == first_turn else 1
            ), turn, role

    columns = ["message_id", "user_id", "body", "stands_for", "turn", "role"]
    yield pd.DataFrame(
        [
            *to_rows(old_history, turn_count, REMEMBERED),
            *to_rows(new_history, turn_count + incoming_count, KEPT),
        ],
        columns=columns,
    )


def _add_context(messages_df: DataFrame, keep: int) -> DataFrame:
    """Assign turn numbers continuing from the history, then add each message as context to the next ``keep`` turns."""
    order_by = [F.asc_nulls_last("turn"), "message_id"]
    numbered_df = running_totals(
        messages_df, order_by, {"own_turn": F.col("stands_for")}, by=["user_id"]
    )
    target_turns = F.sequence(F.col("own_turn"), F.col("own_turn") + keep)
    exploded_df = numbered_df.withColumn("words", F.size(words("body"))).withColumn(
        "turn", F.explode(target_turns)
    )
    is_context = F.col("own_turn") < F.col("turn")
    message = F.struct("own_turn", "message_id", "body")
    turns_df = exploded_df.groupBy("user_id", "turn").agg(
        F.max(F.when(~is_context & (F.col("role") == ARRIVED), message)).alias("own"),
        F.sort_array(F.collect_list(F.when(is_context, message))).alias("earlier"),
        F.sum(F.when(is_context, F.col("words")).otherwise(0)).alias("context_words"),
    )
    return turns_df.where(F.col("own").isNotNull()).select(
        "*",
        "own.*",
        F.array_join("earlier.body", "\n").alias("context"),
        F.try_element_at("earlier.message_id", F.lit(-1)).alias("previous_id"),
    )


@job
def stream_reply_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep: int = MAX_CONTEXT_MESSAGES,
) -> DataFrame:
    """Stream all messages in order and return each support message's turn number and the user's preceding messages."""
    root = resolve_output_dir(spark, "stream_reply_context", output_dir)

    def process_available(messages_df: DataFrame) -> None:
        await_queries(start_reply_context(messages_df, root, keep))

    replay_in_order(
        read_table(spark, data_dir, "messages"),
        MESSAGE_SCHEMA,
        "message_id",
        root,
        process_available,
    )
    return context_table(spark, root).read().drop("body")
