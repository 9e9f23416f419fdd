"""Score a DataFrame with an externally trained classifier loaded from a file.

The file is a pickled dict with the keys ``model`` and ``inputs`` (the ordered feature column names). The model is
either a callable that maps a feature matrix, one row per sample, to class 1 probabilities, or an object whose
``predict_proba`` returns probabilities for both classes. Unpickling can execute code, so only load trusted files.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.columns import all_of, first_match
from tallyforge.functions.numeric import is_finite
from tallyforge.operators.matrices import as_matrix
from tallyforge.operators.schema import require_columns
from tallyforge.sources import files

ROWS_PER_CALL = 4_096

Predict = Callable[[np.ndarray], np.ndarray]


def save_model(
    spark: SparkSession, path: str, model: object, input_cols: Sequence[str]
) -> None:
    """Serialize a model and its input column names to a new file."""
    files.write_bytes(
        spark, path, cloudpickle.dumps({"model": model, "inputs": list(input_cols)})
    )


@dataclass(frozen=True)
class ExternalModel:
    """A serialized model and its input column names."""

    inputs: tuple[str, ...]
    content: bytes

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ExternalModel:
        """Load a model file from any file system accessible to Spark."""
        if not files.exists(spark, path):
            raise FileNotFoundError(f"There is no model file at {path}")
        content = files.read_bytes(spark, path)
        artifact = pickle.loads(content)
        if not isinstance(artifact, dict) or not {"model", "inputs"} <= artifact.keys():
            raise ValueError(f"{path} does not hold a dict of a model and its inputs")
        return cls(tuple(artifact["inputs"]), content)

    def score(self, df: DataFrame, rows_per_call: int = ROWS_PER_CALL) -> DataFrame:
        """Add ``status``, ``probability``, ``predicted`` and ``error`` columns to a batch or streaming DataFrame.

        All input columns must be present. Rows with an input that is not a finite number are marked ``invalid`` and
        never passed to the model. A row is marked ``failed`` if the model raises or returns no valid probability for
        that row in isolation. All other rows are ``scored``, regardless of failures in the same batch.
        The model is unpickled once per task.
        """
        require_columns(df, self.inputs)
        broadcast_content = df.sparkSession.sparkContext.broadcast(self.content)

        @F.arrow_udf("probability double, error string")
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predict = _positive_class_predictor(
                pickle.loads(broadcast_content.value)["model"]
            )
            for batch in batches:
                yield _predict_with_error_isolation(predict, batch, rows_per_call)

        feature_cols = [F.col(f"`{name}`").try_cast("double") for name in self.inputs]
        valid_features = F.when(
            all_of(map(is_finite, feature_cols)), F.array(*feature_cols)
        )
        probability = F.col("_outcome.probability")
        error = F.col("_outcome.error")
        output_cols = {
            "status": first_match(
                [(probability.isNotNull(), "scored"), (error.isNotNull(), "failed")],
                "invalid",
            ),
            "probability": probability,
            "predicted": (probability >= 0.5).cast("int"),
            "error": error,
        }
        # Mark the UDF nondeterministic so the optimiser does not rerun it for each downstream filter on its output.
        prediction = predict_udf.asNondeterministic()(valid_features)
        return (
            df.withColumn("_outcome", prediction)
            .withColumns(output_cols)
            .drop("_outcome")
        )


def _positive_class_predictor(model: object) -> Predict:
    if hasattr(model, "predict_proba"):
        return lambda features: np.asarray(model.predict_proba(features))[:, 1]
    return model


def _predict_with_error_isolation(
    predict: Predict, batch: pa.Array, rows_per_call: int
) -> pa.StructArray:
    """Score a batch in chunks, bisecting failed chunks to isolate bad rows with few extra model calls."""
    features = as_matrix(batch.drop_null())
    valid_idx = np.flatnonzero(batch.is_valid())
    probabilities = np.full(len(batch), np.nan)
    errors = np.full(len(batch), None)
    chunks = [
        range(len(valid_idx))[start : start + rows_per_call]
        for start in range(0, len(valid_idx), rows_per_call)
    ]
    while chunks:
        chunk = chunks.pop()
        try:
            scores = np.asarray(
                predict(features[chunk.start : chunk.stop].copy()), float
            ).reshape(len(chunk))
            if not ((scores >= 0) & (scores <= 1)).all():
                raise ValueError("The model's answer is not a probability")
            probabilities[valid_idx[chunk.start : chunk.stop]] = scores
        except Exception as error:
            if len(chunk) > 1:
                chunks += [chunk[: len(chunk) // 2], chunk[len(chunk) // 2 :]]
            else:
                errors[valid_idx[chunk.start]] = f"{type(error).__name__}: {error}"
    fields = [pa.array(probabilities, from_pandas=True), pa.array(errors, pa.string())]
    return pa.StructArray.from_arrays(fields, ["probability", "error"])
