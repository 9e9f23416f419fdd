"""Apply a user-supplied Python function or external model to a DataFrame with Arrow UDFs.

Native column expressions are much faster; use these helpers only for logic that requires Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tallyforge.functions.columns import ColumnLike
from tallyforge.functions.text import or_empty
from tallyforge.operators.matrices import as_list_array

# Maps a list of texts to an embedding matrix with one row per text.
Encoder = Callable[[list[str]], np.ndarray]


def apply_to_values(
    df: DataFrame,
    input_col: ColumnLike,
    func: Callable[[Any], Any],
    output_col: str,
    result_type: str,
    error_col: str | None = None,
) -> DataFrame:
    """Apply ``func`` to each non-null value and store the result in ``output_col``.

    An exception fails the job unless ``error_col`` is set, in which case that column holds the error message and
    the result is null.
    """
    result_schema = (
        StructType().add("result", DataType.fromDDL(result_type)).add("error", "string")
    )
    arrow_type = to_arrow_type(result_schema)

    def apply_to_value(value: Any) -> dict[str, Any]:
        try:
            return {"result": None if value is None else func(value)}
        except Exception as error:
            if error_col is None:
                raise
            return {"error": f"{type(error).__name__}: {error}"}

    @F.arrow_udf(result_schema)
    def apply_to_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [apply_to_value(value) for value in batch.to_pylist()], arrow_type
        )

    new_cols = {
        output_col: F.col("_outcome.result"),
        **({error_col: F.col("_outcome.error")} if error_col else {}),
    }
    return (
        df.withColumn("_outcome", apply_to_batch(input_col))
        .withColumns(new_cols)
        .drop("_outcome")
    )


def apply_to_rows(
    df: DataFrame,
    columns: Sequence[str],
    func: Callable[[dict[str, Any]], Any],
    output_col: str,
    result_type: str,
    error_col: str | None = None,
) -> DataFrame:
    """Apply ``func`` to a dict of the given columns for each row. See ``apply_to_values`` for error handling."""
    return apply_to_values(
        df, F.struct(*columns), func, output_col, result_type, error_col
    )


def embed_texts(
    df: DataFrame,
    text_col: ColumnLike,
    load_encoder: Callable[[], Encoder],
    output_col: str = "vector",
    batch_size: int = 256,
) -> DataFrame:
    """Add an L2-normalised embedding of each text. The encoder is loaded once per task."""

    @F.arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder()
        for batch in batches:
            texts = batch.to_pylist()
            chunks = [
                encode(texts[start : start + batch_size])
                for start in range(0, len(texts), batch_size)
            ]
            vectors = np.concatenate(chunks).astype(np.float32)
            norms = np.linalg.norm(vectors, axis=1, keepdims=True)
            yield as_list_array(vectors / np.where(norms > 0, norms, 1))

    return df.withColumn(output_col, embed(or_empty(text_col)))
