"""Batched Smith-Waterman local alignment of word sequences."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1
CELLS_PER_STEP = 1 << 15
# Each cell packs its alignment's start column into this many low bits, and its score into the high bits.
START_BITS = 32


def smith_waterman(
    queries: Sequence[np.ndarray], passages: Sequence[np.ndarray]
) -> np.ndarray:
    """Return each pair's best alignment score and its start and exclusive end word offsets in the passage."""
    results = np.zeros((len(queries), 3), np.int64)
    passage_lengths = np.array([len(passage) for passage in passages])
    length_buckets = np.frexp(passage_lengths)[1]
    for bucket in np.unique(length_buckets):
        indices = sorted(
            np.flatnonzero(length_buckets == bucket), key=lambda i: len(queries[i])
        )
        batch_size = max(1, CELLS_PER_STEP >> bucket)
        for batch in (
            indices[start : start + batch_size]
            for start in range(0, len(indices), batch_size)
        ):
            results[batch] = _align(
                _pad_sequences(queries, batch, filler=0),
                _pad_sequences(passages, batch, filler=1),
            )
    return results


def has_shared_ngram(
    query: np.ndarray, passage: np.ndarray, length: int, spans: Iterable[Sequence[int]]
) -> bool:
    """Return whether the passage contains a query n-gram of ``length`` words that covers one of the ``spans``."""

    def extract_ngrams(words: np.ndarray, starts: Iterable[int]) -> set[bytes]:
        return {
            words[start : start + length].tobytes()
            for start in starts
            if 0 <= start <= len(words) - length
        }

    covering_starts = {
        start
        for span_start, span_end in spans
        for start in range(span_end - length, span_start + 1)
    }
    return not extract_ngrams(query, covering_starts).isdisjoint(
        extract_ngrams(passage, range(len(passage)))
    )


def _pad_sequences(
    sequences: Sequence[np.ndarray], indices: Sequence[int], filler: int
) -> np.ndarray:
    matrix = np.full(
        (len(indices), max(len(sequences[i]) for i in indices)), filler, np.int64
    )
    for row, i in zip(matrix, indices):
        row[: len(sequences[i])] = sequences[i]
    return matrix


def _align(queries: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Fill the scoring matrices row by row. With a linear gap penalty, horizontal gaps reduce to a running maximum."""
    initial_row = np.arange(passages.shape[1] + 1)
    gap_penalties = initial_row * (GAP << START_BITS)
    row = np.tile(initial_row, (len(passages), 1))
    best = row.copy()
    for word in queries.T:
        diagonal = row[:, :-1] + np.where(
            passages == word[:, None], MATCH << START_BITS, MISMATCH << START_BITS
        )
        row[:, 1:] = np.maximum(
            np.maximum(diagonal, row[:, 1:] + (GAP << START_BITS)), initial_row[1:]
        )
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, row, out=best)
    ends = (best >> START_BITS).argmax(axis=1)
    best_cells = best[np.arange(len(best)), ends]
    return np.column_stack(
        [best_cells >> START_BITS, best_cells & ((1 << START_BITS) - 1), ends]
    )
