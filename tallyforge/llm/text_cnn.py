"""A small convolutional text classifier in NumPy (Kim, "Convolutional Neural Networks for Sentence
Classification", 2014): hashed word embeddings, filters of several widths, max pooling and a logistic output.

The model is trained from scratch by gradient descent. Max pooling propagates the gradient to only one window out of
thousands, which is rarely the informative one. Training therefore uses log-sum-exp pooling, so every window receives
a gradient, and gradually anneals it towards the hard maximum used at inference.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyforge.llm.fitting import Adagrad, Sample, minibatches, sigmoid
from tallyforge.llm.scanning import (
    Alphabet,
    Characters,
    sizes_to_offsets,
    concat_ranges,
    top_bits,
)

# A word's features are hashes of the full word and of its prefixes of these lengths, so inflected forms share weights.
STEM_LENGTHS = (5, 7)
VIEWS = 1 + len(STEM_LENGTHS)
BUCKET_BITS = 21
# Hash bucket reserved for the padding around each text. Its embedding is zero.
PADDING = 0
# Buckets below this document frequency also get a zero embedding, since they could only memorize training texts.
MIN_DOC_FREQUENCY = 2
WORDS_PER_BATCH = 1 << 16

MIN_TRAINING_STEPS = 400
# Inverse temperature of log-sum-exp pooling at the start, middle and end of training.
SHARPNESS = (1.0, 1.0, 16.0)
# Fraction of training words that keep only their stem features, simulating unseen forms of known words.
WORD_DROPOUT = 0.3


@dataclass(frozen=True)
class Tokens:
    """Hash buckets of each word's features. Text ``i`` spans ``offsets[i]:offsets[i + 1]``, padded at both ends."""

    buckets: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, characters: Characters, padding: int) -> Tokens:
        """Hash the words of a block of texts."""
        words = characters.words()
        ends = np.column_stack(
            [
                words.ends,
                *(np.minimum(words.ends, words.starts + n) for n in STEM_LENGTHS),
            ]
        )
        hashes = characters.hashes(words.starts[:, None], ends) * np.arange(
            1, 2 * VIEWS, 2, dtype=np.uint64
        )
        offsets = sizes_to_offsets(words.counts + 2 * padding)
        buckets = np.full((offsets[-1], VIEWS), PADDING, np.int32)
        positions = np.arange(len(hashes)) + padding * (2 * words.rows + 1)
        buckets[positions] = np.maximum(top_bits(hashes, BUCKET_BITS), 1)
        return cls(buckets, offsets)


@dataclass(frozen=True)
class TextCnn:
    """Convolutional text classifier. ``rows`` maps each hash bucket to a row of the embedding matrix ``vectors``.

    ``filters[lag]`` applies to the word at offset ``lag`` in the window, and is zero beyond each filter's width.
    """

    rows: np.ndarray
    vectors: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def __call__(
        self, characters: Characters, block: pa.RecordBatch
    ) -> list[np.ndarray]:
        tokens = Tokens.of(characters, padding=len(self.filters))
        pooled = np.zeros((len(block), len(self.output)), np.float32)
        for start in range(0, len(tokens.buckets), WORDS_PER_BATCH):
            buckets = tokens.buckets[
                start : start + WORDS_PER_BATCH + len(self.filters)
            ]
            activations = self.convolve(self.embed(self.rows[buckets]))[
                :, :WORDS_PER_BATCH
            ]
            rows = np.flatnonzero(
                (tokens.offsets[1:] > start)
                & (tokens.offsets[:-1] < start + WORDS_PER_BATCH)
            )
            maxima = np.maximum.reduceat(
                activations, np.maximum(tokens.offsets[rows] - start, 0), axis=1
            )
            pooled[rows] = np.maximum(pooled[rows], maxima.T)
        return [sigmoid(pooled.astype(np.float64) @ self.output + self.output_bias)]

    def embed(self, feature_ids: np.ndarray) -> np.ndarray:
        """Return each word's embedding as the sum of its feature vectors."""
        return sum(self.vectors.take(ids, axis=0) for ids in feature_ids.T)

    def convolve(self, embeddings: np.ndarray) -> np.ndarray:
        """Return the activation of each filter (rows) for the window starting at each position (columns)."""
        activations = self.filters[0] @ embeddings.T + self.filter_bias[:, None]
        for lag in range(1, len(self.filters)):
            activations[:, :-lag] += self.filters[lag] @ embeddings[lag:].T
        return activations


def train_text_cnn(
    sample: Sample,
    widths: tuple[int, ...],
    filters_per_width: int,
    dimensions: int,
    epochs: int,
    seed: int,
) -> TextCnn:
    """Train on 0/1 labels by minimizing weighted log loss. An empty sample gives a model that scores all texts 0."""
    rng = np.random.default_rng(seed)
    sample = sample.without_copies() if sample.texts else sample
    bucket_to_row, feature_ids, offsets = _encode_training_texts(
        sample.texts, max(widths)
    )
    filter_widths = np.repeat(widths, filters_per_width)
    filter_mask = (np.arange(max(widths))[:, None] < filter_widths)[:, :, None]
    model = TextCnn(
        rows=bucket_to_row,
        vectors=rng.normal(0, 0.02, (bucket_to_row.max() + 1, dimensions)).astype(
            np.float32
        ),
        filters=(
            rng.normal(0, 0.3, (*filter_mask.shape[:2], dimensions)) * filter_mask
        ).astype(np.float32),
        filter_bias=np.full(len(filter_widths), -6, np.float32),
        output=np.full(len(filter_widths), 4 / len(filter_widths), np.float32),
        output_bias=np.full(1, -4 if sample.texts else -np.inf, np.float32),
    )
    model.vectors[PADDING] = 0
    if not sample.texts:
        return model

    dense_optimizers = [
        Adagrad(param, 0.05)
        for param in (model.filters, model.filter_bias, model.output, model.output_bias)
    ]
    vector_optimizer = Adagrad(model.vectors, 0.25, caution=1e-6)
    batches = list(minibatches(len(sample.texts), epochs, rng, MIN_TRAINING_STEPS))
    schedule = np.exp(
        np.interp(np.linspace(0, 2, len(batches)), range(3), np.log(SHARPNESS))
    )
    for batch, sharpness in zip(batches, schedule.tolist()):
        lengths = np.diff(offsets)[batch]
        batch_features = feature_ids[concat_ranges(offsets[batch], lengths)]
        batch_features[rng.random(len(batch_features)) < WORD_DROPOUT, 0] = PADDING
        embeddings = model.embed(batch_features)
        pooled, activation_grads = _logsumexp_pool(
            model.convolve(embeddings), lengths, sharpness
        )
        errors = (
            sigmoid(model.output @ pooled + model.output_bias) - sample.labels[batch]
        )
        errors = (errors * sample.weights[batch] / len(batch)).astype(np.float32)

        activation_grads *= np.repeat(model.output[:, None] * errors, lengths, axis=1)
        filter_grads = np.zeros_like(model.filters)
        word_grads = np.zeros_like(embeddings)
        for lag, filters in enumerate(model.filters):
            window_grads = activation_grads[:, : len(batch_features) - lag]
            filter_grads[lag] = window_grads @ embeddings[lag:]
            word_grads[lag:] += window_grads.T @ filters
        active_rows, vector_grads = _sums_by_row(batch_features, word_grads)
        vector_optimizer.step(
            vector_grads * (active_rows != PADDING)[:, None], active_rows
        )
        for optimizer, grad in zip(
            dense_optimizers,
            (
                filter_grads * filter_mask,
                activation_grads.sum(axis=1),
                pooled @ errors,
                errors.sum(),
            ),
        ):
            optimizer.step(grad)
    return model


def _encode_training_texts(
    texts: list[str], padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket-to-row mapping, the embedding rows of each word's features, and each text's word offset."""
    token_blocks = [
        Tokens.of(characters, padding)
        for characters in Alphabet().read_in_blocks(texts or [""])
    ]
    doc_frequency = np.zeros(1 << BUCKET_BITS, np.int32)
    for tokens in token_blocks:
        for start, end in zip(tokens.offsets, tokens.offsets[1:]):
            doc_frequency[tokens.buckets[start:end]] += 1
    doc_frequency[PADDING] = 0
    is_trainable = doc_frequency >= MIN_DOC_FREQUENCY
    bucket_to_row = np.cumsum(is_trainable, dtype=np.int32) * is_trainable
    offsets = sizes_to_offsets(
        np.concatenate([np.diff(tokens.offsets) for tokens in token_blocks])
    )
    return (
        bucket_to_row,
        np.concatenate(
            [
                bucket_to_row.take(tokens.buckets, out=tokens.buckets)
                for tokens in token_blocks
            ]
        ),
        offsets,
    )


def _logsumexp_pool(
    activations: np.ndarray, lengths: np.ndarray, sharpness: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp over 0 and each text's activations, and its gradient. Overwrites ``activations``."""
    starts = sizes_to_offsets(lengths)[:-1]
    maxima = np.maximum(np.maximum.reduceat(activations, starts, axis=1), 0)
    activations -= np.repeat(maxima, lengths, axis=1)
    activations *= sharpness
    weights = np.exp(np.maximum(activations, -30, out=activations), out=activations)
    totals = np.add.reduceat(weights, starts, axis=1) + np.exp(-sharpness * maxima)
    weights /= np.repeat(totals, lengths, axis=1)
    return maxima + np.log(totals) / sharpness, weights


def _sums_by_row(
    feature_ids: np.ndarray, word_grads: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct embedding rows in ``feature_ids`` and the sum of the word gradients for each."""
    encoded = pa.array(feature_ids.T.ravel()).dictionary_encode()
    active_rows = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    return active_rows, np.column_stack(
        [np.bincount(indices, np.tile(column, VIEWS)) for column in word_grads.T]
    )
