"""Manage the shared directory used for checkpoints and, by default, job outputs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_DIR_ENV_VAR = "TALLYFORGE_LOCAL_DIR"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it as the checkpoint directory if none is set.

    It must be configured on a cluster. In local mode it defaults to the ``TALLYFORGE_LOCAL_DIR``
    environment variable, falling back to a subdirectory of the Spark warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        shared_dir = (
            os.environ.get(LOCAL_DIR_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/tallyforge"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{ensure_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    ensure_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Like ``materialize``, but write compressed Parquet so that Spark has an actual size rather than an estimate.

    Iterative self-joins need this. A checkpoint retains its plan's size estimate, which each self-join squares
    until computing it takes longer than the job. The shuffle files are never read again once the table is
    written, so eager cleanup is enabled to free them without waiting for the next garbage collection.
    """
    spark = rows.sparkSession
    output_dir = resolve_output_dir(spark, "table")
    cleanup_was_disabled = spark.conf.get(SHUFFLE_CLEANUP_SETTING).lower() != "true"
    if cleanup_was_disabled:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.options(compression="zstd", maxRecordsPerFile=rows_per_file).parquet(
            output_dir
        )
    finally:
        if cleanup_was_disabled:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")
    return spark.read.schema(rows.schema).parquet(output_dir)
