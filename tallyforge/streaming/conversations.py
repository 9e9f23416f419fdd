"""Maintain each support user's conversation history and latest message from a message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyforge.catalog import job
from tallyforge.functions.text import words
from tallyforge.streaming.runner import (
    AVAILABLE_NOW,
    KeyedTable,
    Trigger,
    await_queries,
    replay_table,
    start_append_stream,
    start_foreach_batch,
)
from tallyforge.workspace import resolve_output_dir

MESSAGE_SCHEMA = (
    "message_id long, user_id long, channel string, sent_at timestamp_ntz, body string"
)
USER_SCHEMA = "user_id long, messages long, words long, first_at timestamp_ntz, last_message_id long, last_body string"


def user_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of per-user conversation summaries."""
    return KeyedTable(spark, f"{root}/users", USER_SCHEMA, ["user_id"])


def start_user_history(
    messages: DataFrame, root: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Append support messages to ``<root>/history`` and upsert one summary row per user into ``user_table``."""
    support_df = (
        messages.filter(F.col("channel") == "support")
        .drop("channel")
        .withColumn("words", F.size(words("body")))
    )
    last_message = F.max_by(
        F.struct("message_id", "body"), F.struct("sent_at", "message_id")
    )
    summary_df = support_df.groupBy("user_id").agg(
        F.count("*").alias("messages"),
        F.sum("words").alias("words"),
        F.min("sent_at").alias("first_at"),
        last_message["message_id"].alias("last_message_id"),
        last_message["body"].alias("last_body"),
    )
    return [
        start_append_stream(support_df, root, "history", trigger),
        start_foreach_batch(
            summary_df,
            user_table(messages.sparkSession, root).update,
            f"{root}/checkpoints/users",
            trigger,
        ),
    ]


@job
def stream_user_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all messages and return each support user's message and word counts, first timestamp and last message."""
    root = resolve_output_dir(spark, "stream_user_history", output_dir)
    await_queries(
        start_user_history(
            replay_table(spark, data_dir, "messages", MESSAGE_SCHEMA, root), root
        )
    )
    return user_table(spark, root).read()
