"""Route the office assistant's scheduling requests and store submitted insights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.catalog import job
from tallyforge.functions.text import first_contained, or_empty, strip
from tallyforge.sources.store import AppendTable
from tallyforge.sources.tables import read_deduplicated
from tallyforge.workspace import materialize, resolve_output_dir

# Supported scheduling topics, in priority order.
SCHEDULE_TOPICS = ("meeting", "email", "reports")
NO_DETAIL = "No insights provided"
INSIGHT_SCHEMA = "insight_id long, request_id long, topic string, detail string"


def route_requests(requests_df: DataFrame) -> DataFrame:
    """Parse each request's ``topic`` and ``detail``. Scheduling requests without a known topic are not ``accepted``."""
    command = or_empty("command")
    is_insight = F.col("app") == "insight"
    schedule_topic = first_contained(F.lower(command), SCHEDULE_TOPICS)
    command_parts = F.split(command, ":", 2)
    topic = F.when(is_insight, strip(F.get(command_parts, 0))).otherwise(schedule_topic)
    insight_detail = F.coalesce(strip(F.get(command_parts, 1)), F.lit(NO_DETAIL))
    detail = F.when(is_insight, insight_detail).otherwise(
        F.concat(F.lit("scheduled "), schedule_topic)
    )
    return requests_df.filter(F.col("app").isin("schedule", "insight")).select(
        "request_id",
        "app",
        topic.isNotNull().alias("accepted"),
        topic.alias("topic"),
        detail.alias("detail"),
    )


@job
def office_request_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route every scheduling and insight request, and append new insights to the insight table."""
    routed_df = materialize(
        route_requests(
            read_deduplicated(spark, data_dir, "assistant_requests", "app", "command")
        )
    )
    insight_table = AppendTable(
        spark,
        resolve_output_dir(spark, "office_request_log", output_dir),
        INSIGHT_SCHEMA,
    )
    new_df = insight_table.not_yet_stored(
        routed_df.filter(F.col("app") == "insight"), ["request_id"]
    )
    insight_table.append_numbered(new_df, "insight_id", ["request_id"])
    return routed_df
