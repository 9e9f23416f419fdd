"""Score document quality with a factorisation machine (Rendle, "Factorization Machines", 2010).

The features are hashed words, structural statistics and hashed metadata. Pairwise feature interactions are modelled
as dot products of low-rank factors. Their total is computed as (square of the sum - sum of the squares) / 2, so
scoring a document takes time linear in its number of features.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.hashing import DEFAULT_SEED, hash_bucket
from tallyforge.llm.fitting import (
    Adagrad,
    Sample,
    SampleLimits,
    SparseRows,
    labelled_sample,
    minibatches,
    score_texts,
    sigmoid,
)
from tallyforge.llm.scanning import (
    DIGIT,
    LETTER,
    SPACE,
    UPPER,
    Alphabet,
    Characters,
    sizes_to_offsets,
    segment_sums,
    top_bits,
)

WORD_BITS = 17
NUM_STATISTICS = 11
# Each statistic lies in [0, 1] and gets a piecewise linear encoding with this many bins, allowing nonlinear effects.
STEPS = 10
STEP_HEIGHT = 0.3
METADATA_BUCKETS = 1 << 10


@dataclass(frozen=True)
class FactorisationMachine:
    """Model with a global bias, plus a linear weight and a latent factor vector per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, features: SparseRows) -> np.ndarray:
        """Return the log-odds for each row."""
        square_of_sum = (features.times(self.factors) ** 2).sum(axis=1)
        active_factors = self.factors.take(features.buckets, axis=0)
        sum_of_squares = segment_sums(
            np.einsum("ij,ij->i", active_factors, active_factors) * features.values**2,
            features.offsets,
        )
        return (
            self.bias
            + features.times(self.weights[:, None])[:, 0]
            + (square_of_sum - sum_of_squares) / 2
        )

    def __call__(
        self, characters: Characters, block: pa.RecordBatch
    ) -> list[np.ndarray]:
        return [
            sigmoid(
                self.margins(
                    _extract_features(characters, _metadata_buckets(block))
                ).astype(np.float64)
            )
        ]


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it uses as features."""

    machine: FactorisationMachine
    metadata: Mapping[str, Column]

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns and ``score``, the predicted probability of label 1, for each row.

        Null text is treated as empty, and null metadata as a separate category. Texts are never truncated. Duplicate
        rows and rows with a null ID are scored normally. Extra columns are ignored regardless of name. Empty input
        returns an empty result.
        """
        return score_texts(
            _select_inputs(docs, self.metadata, keep),
            self.machine,
            "score double",
            keep,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Mapping[str, Column] | None = None,
    rank: int = 8,
    sample_limits: SampleLimits = SampleLimits(),
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit a quality model on a bounded sample of the documents in ``labels`` (``doc_id``, ``label`` 0 or 1).

    ``metadata`` specifies the columns to use as categorical features. With no labels, every score is 0.5.
    """
    metadata = dict(metadata or {})
    sample = labelled_sample(
        _select_inputs(docs, metadata), labels, sample_limits, seed
    )
    n_features = (
        (1 << WORD_BITS) + NUM_STATISTICS * STEPS + len(metadata) * METADATA_BUCKETS
    )
    model = FactorisationMachine(
        *(np.zeros(shape, np.float32) for shape in (1, n_features, (n_features, rank)))
    )
    if sample.texts:
        _train(model, sample, np.random.default_rng(seed))
    return QualityModel(model, metadata)


def _select_inputs(
    docs: DataFrame, metadata: Mapping[str, Column], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    buckets = F.array(
        *(
            hash_bucket(METADATA_BUCKETS, column.cast("string"))
            for column in metadata.values()
        )
    )
    return docs.select(
        *dict.fromkeys([*keep, "text"]), buckets.cast("array<int>").alias("metadata")
    )


def _metadata_buckets(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.array(batch["metadata"].to_pylist(), np.int32)


def _extract_features(characters: Characters, metadata: np.ndarray) -> SparseRows:
    words = characters.words(~characters.having(SPACE))
    n_docs = len(metadata)
    word_buckets = top_bits(characters.hashes(words.starts, words.ends), WORD_BITS)
    bag_of_words = SparseRows.of_counts(words.rows, word_buckets, n_docs, WORD_BITS)

    encoded_stats = np.clip(
        _structural_features(characters, words.counts, bag_of_words)[:, :, None] * STEPS
        - np.arange(STEPS),
        0,
        1,
    )
    extra_values = (
        np.hstack([encoded_stats.reshape(n_docs, -1), np.ones(metadata.shape)]).astype(
            np.float32
        )
        * STEP_HEIGHT
    )
    metadata = (
        metadata
        + NUM_STATISTICS * STEPS
        + np.arange(metadata.shape[1]) * METADATA_BUCKETS
    )
    extra_buckets = np.hstack(
        [np.tile(np.arange(NUM_STATISTICS * STEPS), (n_docs, 1)), metadata]
    ) + (1 << WORD_BITS)

    rows, columns = np.nonzero(extra_values)
    insert_positions = bag_of_words.offsets[rows + 1]
    return SparseRows(
        bag_of_words.offsets + sizes_to_offsets(np.count_nonzero(extra_values, axis=1)),
        np.insert(bag_of_words.buckets, insert_positions, extra_buckets[rows, columns]),
        np.insert(bag_of_words.values, insert_positions, extra_values[rows, columns]),
    )


def _structural_features(
    characters: Characters, n_words: np.ndarray, bag_of_words: SparseRows
) -> np.ndarray:
    """Compute character-class ratios, word and sentence length statistics, and word repetition for each text."""

    def count_per_doc(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, characters.offsets)

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    n_letters = count_per_doc(characters.having(LETTER))
    n_digits = count_per_doc(characters.having(DIGIT))
    n_non_whitespace = count_per_doc(~characters.having(SPACE))
    n_lines = count_per_doc(characters.codes == ord("\n"))
    return np.column_stack(
        [
            safe_divide(count_per_doc(characters.having(UPPER)), n_letters),
            safe_divide(n_digits, n_non_whitespace),
            np.sqrt(
                safe_divide(n_non_whitespace - n_letters - n_digits, n_non_whitespace)
            ),
            safe_divide(count_per_doc(characters.codes == ord(".")), n_words),
            safe_divide(count_per_doc(characters.codes == ord(",")), n_words),
            safe_divide(
                count_per_doc(np.isin(characters.codes, [ord("!"), ord("?")])), n_words
            ),
            safe_divide(n_non_whitespace, n_words) / 15,
            np.sqrt(safe_divide(n_lines, n_words)),
            safe_divide(np.diff(bag_of_words.offsets), n_words),
            np.sqrt(segment_sums(bag_of_words.values**4, bag_of_words.offsets)),
            np.log1p(n_words) / 10,
        ]
    )


def _train(
    model: FactorisationMachine, sample: Sample, rng: np.random.Generator
) -> None:
    """Minimise the weighted log loss. Updates to word features are damped, since most occur in few documents."""
    metadata = _metadata_buckets(sample.table)
    feature_blocks = []
    offset = 0
    for characters in Alphabet().read_in_blocks(sample.texts):
        n_docs = len(characters.offsets) - 1
        feature_blocks.append(
            _extract_features(characters, metadata[offset : offset + n_docs])
        )
        offset += n_docs
    features = SparseRows.stacked(feature_blocks)
    observed_buckets = np.unique(features.buckets)
    model.factors[observed_buckets] = rng.normal(
        0, 0.02, (len(observed_buckets), model.factors.shape[1])
    )
    bias_optimizer = Adagrad(model.bias, 0.3)
    weight_optimizer = Adagrad(model.weights, 0.5, caution=1e-3)
    factor_optimizer = Adagrad(model.factors, 0.05, caution=1e-3)
    for batch in minibatches(len(sample.texts), epochs=3, random=rng):
        active_buckets, inputs = features.dense(batch)
        active_factors = model.factors[active_buckets]
        squared_inputs = inputs**2
        factor_sums = inputs @ active_factors
        interactions = (
            (factor_sums**2).sum(axis=1)
            - squared_inputs @ (active_factors**2).sum(axis=1)
        ) / 2
        errors = (
            sigmoid(model.bias + inputs @ model.weights[active_buckets] + interactions)
            - sample.labels[batch]
        )
        errors = (errors * sample.weights[batch] / len(batch)).astype(np.float32)
        bias_optimizer.step(errors.sum(keepdims=True))
        weight_optimizer.step(errors @ inputs, active_buckets)
        factor_optimizer.step(
            inputs.T @ (errors[:, None] * factor_sums)
            - (errors @ squared_inputs)[:, None] * active_factors,
            active_buckets,
        )
