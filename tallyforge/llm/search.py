"""Exact top-k BM25 search over a sharded inverted index.

Shards are built and materialized once, then searched in place with block-max WAND. Document frequencies and mean
document length are computed over the whole corpus, so scores are comparable across shards and the merge is exact.
Queries are materialized in blocks of bounded size. Shards are searched in waves of increasing size, each starting
from the score thresholds reached by earlier waves. Within a wave, tasks read blocks and shards from storage and cross
join them, so queries never pass through the driver, shards are never shuffled, and more queries add tasks, not jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.hashing import DEFAULT_SEED, uniform
from tallyforge.llm.scanning import Alphabet, sizes_to_offsets, text_blocks
from tallyforge.llm.wand import Shard
from tallyforge.operators.joins import salted_join
from tallyforge.operators.ordering import running_totals, top_rows
from tallyforge.sources.tables import create_small_dataframe, spread, union_all
from tallyforge.workspace import materialize_as_parquet

BAG_SCHEMA = "doc_id long, terms array<long>, counts array<int>"
SHARD_SCHEMA = (
    "n_documents long, n_words long, doc_ids binary, lengths binary, "
    "terms array<long>, sizes array<int>, documents binary, counts binary"
)
HIT_SCHEMA = "query_id long, doc_id long, score double"
MAX_SHARD_DOCUMENTS = 1 << 16
FIRST_WAVE_SHARDS, WAVE_GROWTH = 6, 4
# Dtypes of a query block's serialized arrays. Each query has a slice of ``numbers`` (indices into the block's distinct
# terms) and the corresponding ``weights``.
BLOCK_ARRAYS = {
    "query_ids": np.int64,
    "thresholds": np.float64,
    "offsets": np.int64,
    "query_terms": np.int64,
    "numbers": np.int32,
    "weights": np.float64,
}


@dataclass(frozen=True)
class SearchIndex:
    """A materialized inverted index with one row per shard, plus corpus-level statistics."""

    shards: DataFrame
    n_shards: int
    n_documents: int
    n_words: int

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_terms: int = 2_000_000,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` for the top ``k`` documents per query.

        ``queries`` has columns ``query_id`` and ``text``. Every occurrence of a query term contributes to the score,
        with ``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``. Scores have six decimal places and ties are broken by
        ascending ID. Documents that share no term with a query are not returned, so a null or empty query has no hits.
        Query rows are deduplicated, different texts with the same ID are merged into one query, and queries with a
        null ID are dropped. A block holds at most ``block_terms`` distinct (query, term) pairs plus one more query;
        this setting affects only the execution plan.
        """
        spark = queries.sparkSession
        weighted_queries = self._weighted(
            queries.select(F.col("query_id").alias("doc_id"), "text").distinct()
        )
        with_running_totals = running_totals(
            weighted_queries, ["query_id"], {"through": F.size("terms")}
        )
        block_id = F.floor((F.col("through") - F.size("terms")) / block_terms)
        queries_by_block = materialize_as_parquet(
            with_running_totals.select("query_id", "terms", block_id.alias("block"))
        )
        search_partition = partial(
            _search_shards,
            k=k,
            k1=k1,
            b=b,
            mean_length=self.n_words / max(self.n_documents, 1),
        )

        top_hits = create_small_dataframe(spark, [], f"{HIT_SCHEMA}, rank int")
        for low, high in pairwise(self._wave_edges()):
            query_blocks = _build_query_blocks(
                queries_by_block,
                top_hits.filter(F.col("rank") == k).select("query_id", "score"),
            )
            wave_shards = self.shards.filter(
                (F.col("draw") >= low) & (F.col("draw") < high)
            )
            hits = wave_shards.join(
                query_blocks.hint("shuffle_replicate_nl")
            ).mapInArrow(search_partition, HIT_SCHEMA)
            candidates = hits.unionByName(top_hits.drop("rank"))
            top_hits = materialize_as_parquet(
                top_rows(candidates, ["query_id"], [F.desc("score"), "doc_id"], k)
            )
        return top_hits.select("query_id", "rank", "doc_id", "score")

    def _weighted(self, queries: DataFrame) -> DataFrame:
        """Compute TF-IDF weights for each query's indexed terms, using document frequencies across all shards."""
        term_counts = spread(
            queries.select(F.col("doc_id").cast("long"), "text").dropna()
        ).mapInArrow(_term_frequencies, BAG_SCHEMA)
        query_terms = term_counts.select(
            "doc_id", F.inline(F.arrays_zip("terms", "counts"))
        ).toDF("query_id", "term", "count")
        query_terms = materialize_as_parquet(query_terms)
        posting_sizes = self.shards.select(
            F.inline(F.arrays_zip("terms", "sizes"))
        ).toDF("term", "size")
        doc_freq = F.sum("size")
        idf = posting_sizes.groupBy("term").agg(
            F.log1p((self.n_documents - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
        )
        matched_terms = salted_join(
            query_terms, idf, ["term"], spread_by=["query_id"], how="inner"
        )
        weighted_term = F.struct(
            "term", (F.col("count") * F.col("idf")).alias("weight")
        )
        return materialize_as_parquet(
            matched_terms.groupBy("query_id").agg(
                F.sort_array(F.collect_list(weighted_term)).alias("terms")
            )
        )

    def _wave_edges(self) -> list[float]:
        """Return the wave boundaries as fractions of all shards.

        The first wave is small because it has no score thresholds to prune with.
        """
        boundaries = [0.0, FIRST_WAVE_SHARDS / max(self.n_shards, 1)]
        while boundaries[-1] < 1 / 2:
            boundaries.append(boundaries[-1] * WAVE_GROWTH)
        return [*boundaries[:-1], 1.0]


def build_index(docs: DataFrame, shard_postings: int = 1_500_000) -> SearchIndex:
    """Build an inverted index of all terms: case-insensitive runs of letters and digits, identified by a 64-bit hash.

    Null and empty texts count as documents with no terms. Texts are never truncated. Each row is a document, so
    duplicate rows produce duplicate hits. Rows with a null ID are dropped. Extra columns are ignored regardless of
    name. Empty input produces an index that returns no hits. ``shard_postings`` sets the target shard size and affects
    only the execution plan.
    """

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_shard, buffer, n_postings = [], [], 0
        for term_counts in _term_frequencies(batches):
            buffer.append(term_counts)
            n_postings += len(term_counts["terms"].values) + len(term_counts)
            # Each shard adds overhead to every query, so merge a small remainder into the last full shard.
            if pending_shard and n_postings >= shard_postings / 3:
                yield from _build_postings(pending_shard)
                pending_shard = []
            if n_postings >= shard_postings:
                pending_shard, buffer, n_postings = buffer, [], 0
        yield from (
            _build_postings(pending_shard + buffer) if pending_shard or buffer else ()
        )

    texts = spread(
        docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")
    )
    shards = texts.mapInArrow(index_partition, SHARD_SCHEMA).withColumn(
        "draw", uniform("wave", DEFAULT_SEED, "doc_ids")
    )
    shards = materialize_as_parquet(shards, rows_per_file=1)
    totals = shards.agg(F.count("*"), F.sum("n_documents"), F.sum("n_words")).first()
    return SearchIndex(
        shards.filter(F.col("n_words") > 0), *(total or 0 for total in totals)
    )


def _term_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches containing each document's distinct terms and their frequencies."""
    alphabet = Alphabet()
    for block, texts in text_blocks(batches):
        characters = alphabet.read(texts)
        words = characters.words()
        terms, term_indices = np.unique(
            characters.hashes(words.starts, words.ends).view(np.int64),
            return_inverse=True,
        )
        doc_term_keys, counts = np.unique(
            words.rows << 32 | term_indices, return_counts=True
        )
        offsets = np.searchsorted(
            doc_term_keys, np.arange(len(block) + 1) << 32
        ).astype(np.int32)
        flat_arrays = (terms[doc_term_keys & 0xFFFFFFFF], counts.astype(np.int32))
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values) for values in flat_arrays
        )
        yield pa.record_batch(
            [block["doc_id"].to_numpy().copy(), *list_arrays],
            ["doc_id", "terms", "counts"],
        )


def _build_postings(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Invert per-document term frequencies into posting lists, yielding one row per shard.

    Documents are numbered by their most frequent term and then by length. This clusters similar documents into the
    same block, which keeps the block-max upper bounds tight.
    """
    for batch in (
        pa.Table.from_batches(batches).combine_chunks().to_batches(MAX_SHARD_DOCUMENTS)
    ):
        terms, counts = (
            batch[name].flatten().to_numpy() for name in ("terms", "counts")
        )
        doc_indices = np.repeat(
            np.arange(len(batch), dtype=np.uint16),
            batch["terms"].value_lengths().to_numpy(),
        )
        doc_lengths = np.bincount(doc_indices, counts, len(batch)).astype(np.int64)
        top_term_keys = np.zeros(len(batch), np.int64)
        np.maximum.at(
            top_term_keys, doc_indices, counts.astype(np.int64) << 16 | terms & 0xFFFF
        )
        doc_order = np.lexsort((-doc_lengths, top_term_keys & 0xFFFF))
        term_order = np.argsort(terms)
        unique_terms, posting_sizes = np.unique(terms, return_counts=True)
        columns = {
            "n_documents": [len(batch)],
            "n_words": [int(doc_lengths.sum())],
            "doc_ids": [batch["doc_id"].to_numpy()[doc_order].tobytes()],
            "lengths": [doc_lengths[doc_order].tobytes()],
            "terms": pa.ListArray.from_arrays([0, len(unique_terms)], unique_terms),
            "sizes": pa.ListArray.from_arrays(
                [0, len(unique_terms)], posting_sizes.astype(np.int32)
            ),
            "documents": [
                np.argsort(doc_order)
                .astype(np.uint16)[doc_indices[term_order]]
                .tobytes()
            ],
            "counts": [counts[term_order].tobytes()],
        }
        yield pa.record_batch(columns)


def _build_query_blocks(
    queries_by_block: DataFrame, kth_scores: DataFrame
) -> DataFrame:
    """Materialize one row of ``BLOCK_ARRAYS`` per block, using each query's k-th best ``score`` as its threshold."""

    def serialize_block(block: pa.Table) -> pa.Table:
        term_lists = block["terms"].combine_chunks()
        terms, weights = (field.to_numpy() for field in term_lists.flatten().flatten())
        query_ids = block["query_id"].to_numpy()
        thresholds = block["score"].fill_null(0.0).to_numpy()
        offsets = sizes_to_offsets(term_lists.value_lengths().to_numpy())
        arrays = (
            query_ids,
            thresholds,
            offsets,
            *np.unique(terms, return_inverse=True),
            weights,
        )
        serialized = [
            [array.astype(dtype).tobytes()]
            for array, dtype in zip(arrays, BLOCK_ARRAYS.values())
        ]
        return pa.table(serialized, list(BLOCK_ARRAYS))

    schema = ", ".join(f"{name} binary" for name in BLOCK_ARRAYS)
    blocks = (
        queries_by_block.join(kth_scores, "query_id", "left")
        .groupBy("block")
        .applyInArrow(serialize_block, schema)
    )
    materialized = materialize_as_parquet(blocks, rows_per_file=1)
    # A large file is read as several splits, all but one empty. Coalesce to avoid cross joining each with every shard.
    return materialized.coalesce(max(materialized.count(), 1))


def _load_shard(row: pa.RecordBatch, k1: float, b: float, mean_length: float) -> Shard:
    def deserialize(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(row[name][0].as_py(), dtype)

    doc_indices = deserialize("documents", np.uint16)
    term_freqs = deserialize("counts", np.int32)
    length_norms = k1 * (1 - b + b * deserialize("lengths", np.int64) / mean_length)
    terms, posting_sizes = (
        row[name].flatten().to_numpy() for name in ("terms", "sizes")
    )
    impacts = term_freqs * (k1 + 1) / (term_freqs + length_norms[doc_indices])
    return Shard.of(
        deserialize("doc_ids", np.int64), terms, posting_sizes, doc_indices, impacts
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch], k: int, **bm25: float
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``k`` top hits per query and shard. Each input row pairs a shard with a query block."""
    for row in (
        batch[index : index + 1] for batch in batches for index in range(len(batch))
    ):
        arrays = (
            np.frombuffer(row[name][0].as_py(), dtype)
            for name, dtype in BLOCK_ARRAYS.items()
        )
        query_ids, thresholds, offsets, terms, term_indices, weights = arrays
        shard = _load_shard(row, **bm25)
        if hits := list(
            shard.top_of_each(
                offsets, shard.lists_of(terms)[term_indices], weights, k, thresholds
            )
        ):
            query_indices, doc_ids, scores, _ = zip(*hits)
            hit_query_ids = query_ids[list(query_indices)].repeat(
                list(map(len, doc_ids))
            )
            yield pa.record_batch(
                [hit_query_ids, *map(np.concatenate, (doc_ids, scores))],
                ["query_id", "doc_id", "score"],
            )
