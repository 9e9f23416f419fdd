"""Track the state of each home's devices from a stream of voice commands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyforge.catalog import job
from tallyforge.functions.columns import first_match
from tallyforge.streaming.runner import (
    AVAILABLE_NOW,
    KeyedTable,
    Trigger,
    await_queries,
    replay_table,
    start_foreach_batch,
)
from tallyforge.workspace import resolve_output_dir

COMMAND_SCHEMA = (
    "request_id long, ts timestamp_ntz, user_id long, app string, command string"
)
DEVICE_SCHEMA = (
    "user_id long, device string, is_on boolean, level string, changed_at timestamp_ntz"
)

ADJUSTABLE_DEVICES = ["fan", "ac", "geyser", "heater"]
DEVICES = ["lights", *ADJUSTABLE_DEVICES, "robot"]
LEVELS = ("high", "medium", "low")
ENERGY_PER_DEVICE = 0.2


def extract_device_actions(requests: DataFrame) -> DataFrame:
    """Return one row per command and target device, with the resulting device state."""
    tokens = F.regexp_extract_all(F.lower("command"), F.lit("[a-z]+"), 0)
    commands_df = (
        requests.filter(F.col("app") == "home")
        .withColumn("tokens", tokens)
        .withColumn("device", F.explode(F.array_intersect("tokens", F.lit(DEVICES))))
    )

    def has_keyword(*keywords: str) -> Column:
        return F.arrays_overlap("tokens", F.lit(list(keywords)))

    level = F.when(
        F.col("device").isin(ADJUSTABLE_DEVICES),
        first_match([(has_keyword(name), name) for name in LEVELS]),
    )
    is_switched_on = first_match(
        [(level.isNotNull() | has_keyword("on"), True), (has_keyword("off"), False)]
    )
    is_robot_running = first_match(
        [(has_keyword("clean", "resume"), True), (has_keyword("stop", "pause"), False)]
    )
    is_on = F.when(F.col("device") == "robot", is_robot_running).otherwise(
        is_switched_on
    )
    actions_df = commands_df.select(
        "user_id",
        "device",
        "ts",
        "request_id",
        is_on.alias("is_on"),
        level.alias("level"),
    )
    return actions_df.filter(F.col("is_on").isNotNull())


def device_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the device state table, keyed by user and device."""
    return KeyedTable(spark, f"{root}/devices", DEVICE_SCHEMA, ["user_id", "device"])


def start_device_state(
    requests: DataFrame, root: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Upsert into ``device_table`` on each micro-batch. Keeping the latest action handles late and duplicate events."""
    latest_action = F.max(
        F.struct(F.col("ts").alias("changed_at"), "request_id", "is_on", "level")
    ).alias("latest")
    states_df = (
        extract_device_actions(requests)
        .groupBy("user_id", "device")
        .agg(latest_action)
        .select("user_id", "device", "latest.*")
    )
    table = device_table(requests.sparkSession, root)
    return [
        start_foreach_batch(
            states_df, table.update, f"{root}/checkpoints/devices", trigger
        )
    ]


@job
def stream_device_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all commands and return each device's final state with its home's estimated energy use."""
    root = resolve_output_dir(spark, "stream_device_state", output_dir)
    await_queries(
        start_device_state(
            replay_table(spark, data_dir, "assistant_requests", COMMAND_SCHEMA, root),
            root,
        )
    )
    active_device_count = F.count_if("is_on").over(Window.partitionBy("user_id"))
    return (
        device_table(spark, root)
        .read()
        .withColumn("home_energy", ENERGY_PER_DEVICE * active_device_count)
    )
