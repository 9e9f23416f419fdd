"""Build training sets with oversampling, class weights and evenly sized partitions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.columns import constant_array
from tallyforge.functions.hashing import DEFAULT_SEED, draw
from tallyforge.learning.learners import TrainingSet
from tallyforge.learning.tasks import Oversampling
from tallyforge.learning.vectors import (
    FEATURES,
    nominal_metadata,
    sparse_entries,
    with_sparse_features,
)
from tallyforge.operators.neighbours import Search
from tallyforge.operators.oversampling import (
    interpolate,
    interpolate_sparse,
    repeat,
    class_deficits,
)
from tallyforge.parallel import run_concurrently
from tallyforge.sources.tables import union_all
from tallyforge.workspace import materialize

# MLlib launches a job for every pass over the data, and each task sends statistics for the entire model.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 250_000
BASE_TASK_COUNT = 4


def oversampled_class_counts(
    class_counts: Mapping[int, int], oversampling: Oversampling | None
) -> dict[int, int]:
    """Return the row count per label after oversampling."""
    deficits = (
        class_deficits(class_counts, oversampling.smallest_class)
        if oversampling
        else {}
    )
    return {
        label: count + deficits.get(label, 0) for label, count in class_counts.items()
    }


def build_regression_set(
    rows: DataFrame, unordered: Mapping[int, int] | None = None
) -> TrainingSet:
    """Build a regression training set from rows with an ``id``, a numeric ``label`` and ``features``."""
    size = rows.count()
    return TrainingSet(
        _repartition_deterministically(rows.withColumn("weight", F.lit(1.0)), size),
        size,
        0,
        unordered or {},
    )


def build_classification_set(
    rows: DataFrame,
    class_counts: Mapping[int, int],
    oversampling: Oversampling | None = None,
    balance: bool = False,
    unordered: Mapping[int, int] | None = None,
) -> TrainingSet:
    """Build a training set from rows with a 0-based class ``label``. ``class_counts`` is the row count per label."""
    target_counts = oversampled_class_counts(class_counts, oversampling)
    size = sum(target_counts.values())
    metadata = rows.schema[FEATURES].metadata
    if target_counts != dict(class_counts):
        oversample_calls = (
            partial(
                _generate_synthetic_rows,
                rows,
                label,
                class_counts[label],
                target_counts[label] - class_counts[label],
                oversampling,
            )
            for label in class_counts
            if target_counts[label] > class_counts[label]
        )
        rows = union_all([rows, *run_concurrently(rows.sparkSession, oversample_calls)])
        if oversampling.neighbours:
            # Interpolated one-hot features are no longer binary, so trees must treat all features as continuous.
            metadata = {"ml_attr": {"num_attrs": metadata["ml_attr"]["num_attrs"]}}
    num_present = sum(count > 0 for count in target_counts.values())
    weights = [
        size / (num_present * max(target_counts[label], 1)) if balance else 1.0
        for label in sorted(target_counts)
    ]
    weighted_df = rows.withColumn(
        "weight", constant_array(weights, "double")[F.col("label").cast("int")]
    )
    train_df = _repartition_deterministically(weighted_df, size).withMetadata(
        FEATURES, metadata
    )
    num_classes = max(len(target_counts), 2)
    return TrainingSet(
        train_df.withMetadata("label", nominal_metadata(num_classes)),
        size,
        num_classes,
        unordered or {},
    )


def _generate_synthetic_rows(
    rows: DataFrame, label: int, size: int, wanted: int, oversampling: Oversampling
) -> DataFrame:
    class_df = rows.filter(F.col("label") == label)
    k = oversampling.neighbours
    if k and size > 1 and oversampling.sparse:
        vectors_df = class_df.select("id", sparse_entries(FEATURES).alias("vector"))
        num_features = rows.schema[FEATURES].metadata["ml_attr"]["num_attrs"]
        synthetic_df = with_sparse_features(
            interpolate_sparse(vectors_df, size, wanted, k), "vector", num_features
        )
    elif k and size > 1:
        vectors_df = class_df.select("id", vector_to_array(FEATURES).alias("vector"))
        synthetic_df = interpolate(vectors_df, size, wanted, Search(k)).withColumn(
            FEATURES, array_to_vector("vector")
        )
    else:
        synthetic_df = repeat(class_df, size, wanted)
    synthetic_id = draw(f"synthetic {label}", DEFAULT_SEED, "synthetic_no")
    return synthetic_df.select(
        synthetic_id.alias("id"), F.lit(float(label)).alias("label"), FEATURES
    )


def _repartition_deterministically(rows: DataFrame, size: int) -> DataFrame:
    """Repartition and sort by ``id`` so the layout depends only on the data and MLlib's sampling is reproducible."""
    num_partitions = math.ceil(
        max(min(size / MIN_ROWS_PER_TASK, BASE_TASK_COUNT), size / MAX_ROWS_PER_TASK, 1)
    )
    return materialize(
        rows.repartition(num_partitions, "id").sortWithinPartitions("id")
    )
