"""Block-max WAND over one shard of an inverted index (Ding and Suel, "Faster Top-k Document Retrieval Using
Block-Max Indexes", 2011).

A document becomes a pivot, and is fully scored, only if the summed upper bounds of the query's posting lists at that
document reach the threshold: the k-th best score so far, which rises as pivots are scored. Blocks are aligned on
document indices (Dimopoulos et al., 2013), so pivots are found with vectorized operations instead of by advancing
one cursor per list. A long list is bounded by its block maxima and its postings are read only at pivots. In a short
list each posting is its own block.

Similar queries are batched: one matrix product sums their block maxima, and a second tightens the bounds of their
pivots to single-document blocks. Only the few pivots that remain above a threshold are scored one query at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyforge.llm.scanning import sizes_to_offsets, concat_ranges

BLOCK_DOCUMENTS = 4
# A posting list is long if it contains at least this fraction of the shard's documents.
LONG_LIST_FRACTION = 1 / 20
INITIAL_PIVOTS = 16
QUERIES_PER_BATCH = 96
DOCUMENT_MASK = 0xFFFF
SCORE_DECIMALS = 6
# Bounds are summed in single precision, and this margin keeps them above the true sums.
BOUND_MARGIN = 1.001


@dataclass(frozen=True)
class Shard:
    """Posting lists by term, stored as document indices and impacts (the query-independent part of the BM25 score).

    ``packed`` holds a copy of each list at four bytes per posting. The low two bytes are the document index, and all
    four, read as a float32, give an upper bound slightly above the impact.
    """

    doc_ids: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray
    documents: np.ndarray
    impacts: np.ndarray
    packed: pa.LargeBinaryArray
    long_number: np.ndarray
    long_impacts: np.ndarray
    rough_impacts: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def of(
        cls,
        doc_ids: np.ndarray,
        terms: np.ndarray,
        sizes: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
    ) -> Shard:
        """Build a shard, storing the long lists densely by document index and computing their block maxima."""
        offsets = sizes_to_offsets(sizes)
        long_lists = np.flatnonzero(sizes >= max(2, LONG_LIST_FRACTION * len(doc_ids)))
        long_number = np.full(len(terms), -1, np.int32)
        long_number[long_lists] = np.arange(len(long_lists))
        n_blocks = -(-len(doc_ids) // BLOCK_DOCUMENTS)
        postings = concat_ranges(offsets[long_lists], sizes[long_lists])
        long_impacts = np.zeros((n_blocks * BLOCK_DOCUMENTS, len(long_lists)))
        long_impacts[
            documents[postings],
            np.repeat(np.arange(len(long_lists)), sizes[long_lists]),
        ] = impacts[postings]
        impacts_f32 = long_impacts.astype(np.float32)
        maxima = (
            impacts_f32.reshape(n_blocks, BLOCK_DOCUMENTS, len(long_lists))
            .max(axis=1)
            .T.copy()
        )
        postings = (
            (impacts.astype(np.float32).view(np.uint32) | DOCUMENT_MASK) + 1
        ) | documents.astype(np.uint32)
        buffers = [
            None,
            pa.py_buffer(offsets * postings.itemsize),
            pa.py_buffer(postings),
        ]
        packed = pa.Array.from_buffers(pa.large_binary(), len(terms), buffers)
        return cls(
            doc_ids,
            terms,
            offsets,
            documents,
            impacts,
            packed,
            long_number,
            long_impacts,
            impacts_f32,
            maxima,
        )

    def lists_of(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list index, or -1 if the term is not in the shard."""
        indices = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[indices] == terms, indices, -1).astype(np.int32)

    def top(
        self, list_ids: np.ndarray, weights: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` documents that reach the threshold, and the scored pivot count."""
        results = self.top_of_each(
            np.array([0, len(list_ids)]), list_ids, weights, k, np.array([threshold])
        )
        return next(results, (0, self.doc_ids[:0], np.zeros(0), 0))[1:]

    def top_of_each(
        self,
        offsets: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        k: int,
        thresholds: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
        """Yield the index and ``top`` result of each query with pivots. ``offsets`` splits ``list_ids`` by query."""
        long_ids = np.append(self.long_number, np.int32(-2))[list_ids]
        sizes = np.diff(offsets)
        order = _order_by_dominant_term(offsets, long_ids, weights)
        cutoffs = np.maximum(thresholds - 10.0**-SCORE_DECIMALS, 0).astype(np.float32)
        n_padded_docs, n_long_lists = self.long_impacts.shape
        bounds_buffer = np.empty(
            (min(QUERIES_PER_BATCH, len(order)), n_padded_docs), np.float32
        )

        for queries in (
            order[start : start + QUERIES_PER_BATCH]
            for start in range(0, len(order), QUERIES_PER_BATCH)
        ):
            entries = concat_ranges(offsets[queries], sizes[queries])
            rows = np.arange(len(queries)).repeat(sizes[queries])
            long_idx = np.flatnonzero(long_ids[entries] >= 0)
            short_idx = np.flatnonzero(long_ids[entries] == -1)
            long_weights = np.zeros((len(queries), n_long_lists))
            short_bounds = bounds_buffer[: len(queries)]
            long_weights[rows[long_idx], long_ids[entries[long_idx]]] = weights[
                entries[long_idx]
            ]
            short_offsets = np.searchsorted(
                rows[short_idx], np.arange(len(queries) + 1)
            )
            short_idx = entries[short_idx]
            self._bound_lists(
                short_offsets, list_ids[short_idx], weights[short_idx], short_bounds
            )
            pivots, bounds = self._pivots(
                long_weights, short_bounds, cutoffs[queries, None]
            )
            above_cutoff = bounds > cutoffs[queries, None]
            for row in np.flatnonzero(above_cutoff.any(axis=1)):
                query = int(queries[row])
                pivot_idx = np.flatnonzero(above_cutoff[row])
                term_idx = short_idx[short_offsets[row] : short_offsets[row + 1]]
                short_scores = self._sum_lists(list_ids[term_idx], weights[term_idx])
                yield query, *self._best(
                    pivots[pivot_idx],
                    bounds[row, pivot_idx],
                    long_weights[row],
                    short_scores,
                    k,
                    thresholds[query],
                )

    def _bound_lists(
        self,
        offsets: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Fill each row of ``out`` with per-document score upper bounds for the lists between its ``offsets``."""
        _, byte_offsets, data = self.packed.take(list_ids).buffers()
        list_offsets = np.frombuffer(byte_offsets, np.int64, len(list_ids) + 1) // 4
        postings = np.frombuffer(data, np.uint32, list_offsets[-1])
        sizes = np.diff(list_offsets)
        scaled_weights = (weights * BOUND_MARGIN).astype(np.float32)
        for row, (first, last), (start, end) in zip(
            out, pairwise(offsets.tolist()), pairwise(list_offsets[offsets].tolist())
        ):
            query_postings = postings[start:end]
            contributions = scaled_weights[first:last].repeat(sizes[first:last])
            contributions *= query_postings.view(np.float32)
            row.fill(0)
            np.add.at(
                row, (query_postings & DOCUMENT_MASK).astype(np.intp), contributions
            )

    def _sum_lists(self, list_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the exact contribution of the posting lists to each document's score."""
        starts = self.offsets[list_ids]
        sizes = self.offsets[list_ids + 1] - starts
        postings = concat_ranges(starts, sizes)
        contributions = self.impacts.take(postings) * weights.repeat(sizes)
        return np.bincount(
            self.documents.take(postings), contributions, len(self.long_impacts)
        )

    def _pivots(
        self, long_weights: np.ndarray, short_bounds: np.ndarray, cutoffs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents whose block-max bound exceeds any query's cutoff, and their tight per-query bounds."""
        scaled_weights = (long_weights * BOUND_MARGIN).astype(np.float32)
        active_lists = np.flatnonzero(long_weights.any(axis=0))
        deficits = cutoffs - scaled_weights.take(
            active_lists, axis=1
        ) @ self.block_maxima.take(active_lists, axis=0)
        pivot_masks = [
            (short_bounds[:, i::BLOCK_DOCUMENTS] > deficits).any(axis=0)
            for i in range(BLOCK_DOCUMENTS)
        ]
        pivots = np.flatnonzero(np.column_stack(pivot_masks))
        bounds = short_bounds.take(pivots, axis=1)
        bounds += scaled_weights @ self.rough_impacts.take(pivots, axis=0).T
        return pivots, bounds

    def _best(
        self,
        pivots: np.ndarray,
        bounds: np.ndarray,
        long_weights: np.ndarray,
        short_scores: np.ndarray,
        k: int,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Score one query's pivots in descending bound order, stopping once the rest cannot reach ``threshold``."""
        pending = np.argsort(-bounds)
        long_ids = np.flatnonzero(long_weights)
        ids = self.doc_ids[:0]
        scores = np.zeros(0)
        n_scored = 0
        batch_size = INITIAL_PIVOTS
        while len(pending):
            batch = pivots[pending[:batch_size]]
            pending = pending[batch_size:]
            exact = (
                short_scores[batch]
                + self.long_impacts.take(batch[:, None] * len(long_weights) + long_ids)
                @ long_weights[long_ids]
            )
            rounded = exact.round(SCORE_DECIMALS)
            is_hit = (rounded >= threshold) & (exact > 0)
            if is_hit.any():
                ids = np.append(ids, self.doc_ids[batch[is_hit]])
                scores = np.append(scores, rounded[is_hit])
                top_k = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                if len(top_k) == k:
                    threshold = scores[-1]
                    pending = pending[
                        bounds[pending] > threshold - 10.0**-SCORE_DECIMALS
                    ]
            n_scored = n_scored + len(batch)
            batch_size = 2 * batch_size
        return ids, scores, n_scored


def _order_by_dominant_term(
    offsets: np.ndarray, long_ids: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Order queries by their highest-weighted long list, since queries with the same one share pivots."""
    max_keys = np.zeros(len(offsets) - 1, np.int64)
    long_idx = np.flatnonzero(long_ids >= 0)
    keys = (
        weights[long_idx].astype(np.float32).view(np.int32).astype(np.int64) << 32
        | long_ids[long_idx]
    )
    np.maximum.at(
        max_keys,
        np.arange(len(max_keys)).repeat(np.diff(np.searchsorted(long_idx, offsets))),
        keys,
    )
    return np.argsort(max_keys & 0xFFFFFFFF, kind="stable")
