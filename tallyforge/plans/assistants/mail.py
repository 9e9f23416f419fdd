"""Mail assistant jobs: triage history and mailbox folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.columns import holds
from tallyforge.functions.json_text import json_object, without_code_fence
from tallyforge.functions.text import blank_to_null, fold
from tallyforge.operators.cleaning import with_column_computed_once
from tallyforge.operators.joins import salted_join
from tallyforge.operators.ordering import number_rows
from tallyforge.plans.content.messages import messages_of
from tallyforge.sources.store import AppendTable, publish_tables
from tallyforge.sources.tables import read_deduplicated, read_table
from tallyforge.workspace import materialize, resolve_output_dir

# Defaults for fields missing from a triage response.
LABEL_DEFAULTS = {"priority": "low", "category": "general"}
TEXT_DEFAULTS = {
    "reason": "No reason provided",
    "reply": "No reply generated",
    "followup": "No follow-up generated",
}
ANSWER_FIELDS = (*LABEL_DEFAULTS, *TEXT_DEFAULTS)
HISTORY_SCHEMA = (
    "message_id long, history_id long, user_id long, parsed boolean, priority string, category string, "
    "reason string, reply string, followup string, body string, processed_at timestamp"
)

STAR = "toggle_star"
TRASH = "toggle_trash"
DELETE = "delete_permanent"


def parse_triage_replies(emails_df: DataFrame) -> DataFrame:
    """Replace the raw LLM response in ``triage_reply`` with its JSON fields and a ``parsed`` success flag."""
    responses_df = with_column_computed_once(
        emails_df,
        "answer",
        json_object(without_code_fence("triage_reply"), ANSWER_FIELDS),
    )
    is_parsed = F.col("answer").isNotNull()
    label_cols = {
        name: F.coalesce(fold(f"answer.{name}"), F.lit(default))
        for name, default in LABEL_DEFAULTS.items()
    }
    text_cols = {
        name: F.when(is_parsed, F.coalesce(f"answer.{name}", F.lit(default))).otherwise(
            "Error"
        )
        for name, default in TEXT_DEFAULTS.items()
    }
    return responses_df.withColumns(
        {"parsed": is_parsed, **label_cols, **text_cols}
    ).drop("answer", "triage_reply")


def record_triage(emails_df: DataFrame, root: str) -> DataFrame:
    """Append new emails with sequential ids in ``sent_at`` order and return the history. Blank emails are rejected."""
    spark = emails_df.sparkSession
    is_blank = blank_to_null("body").isNull()
    publish_tables(
        spark,
        f"{root}/reports",
        {"rejected_blank": emails_df.filter(is_blank).select("message_id", "user_id")},
    )
    history_table = AppendTable(spark, f"{root}/history", HISTORY_SCHEMA)
    triaged_df = parse_triage_replies(
        history_table.not_yet_stored(emails_df.filter(~is_blank), ["message_id"])
    )
    timestamped_df = triaged_df.withColumn("processed_at", F.current_timestamp())
    history_table.append_numbered(
        timestamped_df, "history_id", [F.asc_nulls_last("sent_at"), "message_id"]
    )
    return history_table.read()


@job
def email_triage_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the history of all non-blank emails, with sequential ids and parsed triage responses."""
    emails_df = messages_of(
        spark, data_dir, "email", "user_id", "sent_at", "body", "triage_reply"
    )
    return record_triage(
        emails_df, resolve_output_dir(spark, "email_triage_history", output_dir)
    ).drop("body", "processed_at")


def compact_requests(requests_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated mailbox requests into net changes per message and user. Two toggles cancel out."""
    command = F.col("command")
    return (
        requests_df.filter(command.isin(STAR, TRASH, DELETE))
        .groupBy("message_id", "user_id")
        .agg(
            (F.count_if(command == STAR) % 2 == 1).alias("flips_star"),
            (F.count_if(command == TRASH) % 2 == 1).alias("flips_trash"),
            F.bool_or(command == DELETE).alias("deletes"),
            F.count("*").alias("requests"),
        )
    )


def apply_requests(emails_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Apply the star, trash and delete changes requested by each email's owner."""
    updated_flags = {
        "is_starred": holds(F.col("is_starred")) != holds(F.col("flips_star")),
        "is_deleted": holds(F.col("is_deleted")) != holds(F.col("flips_trash")),
    }
    joined_df = emails_df.join(changes_df, ["message_id", "user_id"], "left")
    return (
        joined_df.filter(~holds(F.col("deletes")))
        .withColumns(updated_flags)
        .select(*emails_df.columns)
    )


def refused_requests(emails_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return rejected request counts per message and user, with the reason: ``not found`` or ``unauthorised``."""
    owners_df = emails_df.select("message_id", F.col("user_id").alias("owner"))
    reason = F.when(F.col("owner").isNull(), "not found").when(
        F.col("owner") != F.col("user_id"), "unauthorised"
    )
    joined_df = salted_join(
        changes_df, owners_df, ["message_id"], spread_by=["user_id"]
    )
    return joined_df.select(
        "message_id", "user_id", "requests", reason.alias("reason")
    ).dropna(subset=["reason"])


def list_folders(emails_df: DataFrame) -> DataFrame:
    """Rank emails, newest first, within each user's ``inbox``, ``starred`` and ``trash`` folders."""
    active_folders = F.when(F.col("is_starred"), F.lit(["inbox", "starred"])).otherwise(
        F.lit(["inbox"])
    )
    folders = F.when(F.col("is_deleted"), F.lit(["trash"])).otherwise(active_folders)
    exploded_df = emails_df.select(
        "message_id", F.explode(folders).alias("folder"), "user_id", "sent_at"
    )
    newest_first = [F.desc_nulls_last("sent_at"), F.desc("message_id")]
    return number_rows(
        exploded_df, newest_first, ["user_id", "folder"], size="folder_size"
    ).drop("sent_at")


@job
def mailbox_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply logged star, trash and delete requests, write the emails and rejected requests, and list folder contents."""
    emails_df = read_table(spark, data_dir, "messages").filter(
        F.col("channel") == "email"
    )
    requests_df = read_deduplicated(
        spark, data_dir, "assistant_requests", "app", "user_id", "message_id", "command"
    )
    changes_df = materialize(
        compact_requests(requests_df.filter(F.col("app") == "mailbox"))
    )
    snapshot = {
        "emails": apply_requests(emails_df, changes_df),
        "refused_requests": refused_requests(emails_df, changes_df),
    }
    snapshot_dir = publish_tables(
        spark, resolve_output_dir(spark, "mailbox_folders", output_dir), snapshot
    )
    return list_folders(spark.read.parquet(f"{snapshot_dir}/emails"))
