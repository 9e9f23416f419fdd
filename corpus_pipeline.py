"""Build a training data mixture from raw documents: filter, deduplicate, decontaminate and mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyforge.llm import stages

STAGES = [
    ("quality_classifier", stages.drop_low_quality),
    ("line_dedup", stages.drop_repeated_lines),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_benchmark_leaks),
    ("source_mixing", stages.mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order to the ``documents`` table in ``sf_dir`` and return the training mixture."""
    return stages.run_stages(spark, sf_dir, STAGES)
