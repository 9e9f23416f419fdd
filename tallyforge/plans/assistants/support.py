"""Keyword-based triage of support messages."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.text import (
    NON_SPACE_CLASS,
    SPACE_CLASS,
    contains_any,
    has_phrase,
    is_listed,
    words,
)
from tallyforge.plans.content.messages import messages_of
from tallyforge.sources.store import AppendTable
from tallyforge.sources.tables import spread
from tallyforge.workspace import resolve_output_dir

# Substrings that flag a message when found anywhere in its lowercased text.
FRAUD_FRAGMENTS = ("offer", "win", "cash", "prize", "lottery", "fraud", "free")
SENSITIVE_FRAGMENTS = (
    "bank",
    "account",
    "number",
    "pan",
    "card",
    "aadar",
    "ssn",
    "password",
    "pin",
)
# Keywords and phrases that require an exact, case-sensitive match.
QUEUE_WORDS = {
    "urgent": ("urgent", "quick"),
    "inquiry": ("inquiry", "help"),
    "technical": ("bug", "fix", "technical"),
}
NEGATIVE_PHRASES = ("bad", "not good")

ESCALATION_SCHEMA = (
    "escalation_id long, escalated_at timestamp, message_id long, user_id long, fraud boolean, sensitive boolean, "
    "body string"
)


def triage(messages_df: DataFrame) -> DataFrame:
    """Add a word count and flags for fraud, sensitive data, escalation, each queue and negative sentiment."""
    tokenized_df = messages_df.withColumns(
        {"_lowered": F.lower("body"), "_tokens": words("body")}
    )
    is_fraud = contains_any("_lowered", FRAUD_FRAGMENTS)
    is_sensitive = contains_any("_lowered", SENSITIVE_FRAGMENTS)
    triage_cols = {
        "words": F.size("_tokens"),
        "fraud": is_fraud,
        "sensitive": is_sensitive,
        "escalate": is_fraud | is_sensitive,
        **{
            queue: has_phrase("_tokens", keywords)
            for queue, keywords in QUEUE_WORDS.items()
        },
        "negative": has_phrase("_tokens", NEGATIVE_PHRASES),
    }
    return tokenized_df.withColumns(triage_cols).drop("_lowered", "_tokens")


@job
def support_triage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag and route every support message, and append new escalations to the escalation table."""
    triaged_df = triage(messages_of(spark, data_dir, "support", "user_id", "body"))
    escalation_table = AppendTable(
        spark,
        resolve_output_dir(spark, "support_triage", output_dir),
        ESCALATION_SCHEMA,
    )
    flagged_df = triaged_df.filter("escalate").select(
        "message_id", "user_id", "fraud", "sensitive", "body"
    )
    new_df = escalation_table.not_yet_stored(flagged_df, ["message_id"]).withColumn(
        "escalated_at", F.current_timestamp()
    )
    escalation_table.append_numbered(new_df, "escalation_id", ["message_id"])
    return triaged_df.drop("user_id", "body")


def word_polarity(messages_df: DataFrame) -> DataFrame:
    """Return the message count and polarity per ``word``. Each phrase in ``NEGATIVE_PHRASES`` counts as one token."""
    phrase_patterns = [
        f"{SPACE_CLASS}+".join(map(re.escape, phrase.split()))
        for phrase in NEGATIVE_PHRASES
    ]
    pattern = f"(?:{'|'.join(sorted(phrase_patterns, key=len, reverse=True))})(?!{NON_SPACE_CLASS})|{NON_SPACE_CLASS}+"
    matches = F.regexp_extract_all("body", F.lit(pattern), 0)
    tokens = F.array_distinct(
        F.transform(
            matches, lambda token: F.regexp_replace(token, f"{SPACE_CLASS}+", " ")
        )
    )
    counts_df = (
        messages_df.select(F.explode(tokens).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("messages"))
    )
    polarity = F.when(is_listed(F.col("word"), NEGATIVE_PHRASES), "negative").otherwise(
        "positive"
    )
    return counts_df.withColumn("polarity", polarity)


@job
def support_word_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count and polarity of each word and negative phrase in the support messages."""
    return word_polarity(spread(messages_of(spark, data_dir, "support", "body")))
