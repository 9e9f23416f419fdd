"""Shared text classifier utilities: bounded sampling, sparse features, an optimiser and distributed scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.functions.hashing import DEFAULT_SEED, uniform
from tallyforge.llm.scanning import (
    Alphabet,
    Characters,
    decode_texts,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
    text_blocks,
)
from tallyforge.operators.joins import salted_join
from tallyforge.sources.tables import spread
from tallyforge.workspace import materialize_as_parquet

BATCH_ROWS = 32


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes of a training sample.

    Texts larger than an eighth of the byte limit are excluded from the sample, but are still scored.
    """

    rows: int = 8_000
    text_bytes: int = 32 << 20


@dataclass(frozen=True)
class Sample:
    """Labelled texts in deterministic order. ``weights`` restore the original class distribution and have mean 1."""

    table: pa.Table
    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray

    def without_copies(self) -> Sample:
        """Deduplicate by text and label to avoid overitting to rare words in heavily duplicated texts."""
        rows = sorted(
            {
                text_and_label: row
                for row, text_and_label in enumerate(zip(self.texts, self.labels))
            }.values()
        )
        return Sample(
            self.table.take(rows),
            [self.texts[row] for row in rows],
            self.labels[rows],
            self.weights[rows],
        )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits, seed: int = DEFAULT_SEED
) -> Sample:
    """Collect a training sample stratified by ``label``, as balanced as the class sizes allow.

    Sampling is keyed on document ids and is independent of partitioning. Null labels and null texts are excluded.
    """
    labels = (
        labels.select("doc_id", "label")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    labels = materialize_as_parquet(labels)
    with_counts = salted_join(
        labels,
        labels.groupBy("label").count(),
        ["label"],
        spread_by=["doc_id"],
        how="inner",
    )
    ranked = with_counts.withColumn(
        "rank", uniform("training sample", seed, "doc_id") * F.col("count")
    )
    sampled = docs.join(
        F.broadcast(ranked.orderBy("rank", "label").limit(limits.rows)), "doc_id"
    )
    sampled = sampled.withColumn("bytes", F.octet_length("text") + 1).filter(
        F.col("bytes") <= limits.text_bytes // 8
    )
    sampled = materialize_as_parquet(
        sampled.distinct().withColumn(
            "place", F.struct("rank", "label", F.hash("text"))
        )
    )

    text_sizes = (
        sampled.select("place", "bytes").orderBy("place").limit(limits.rows).toArrow()
    )
    row_limit = int(
        np.searchsorted(
            np.cumsum(text_sizes["bytes"].to_numpy()), limits.text_bytes, side="right"
        )
    )
    selected_keys = sampled.select("place").orderBy("place").limit(row_limit)
    table = (
        sampled.join(F.broadcast(selected_keys), "place", "left_semi")
        .drop("place")
        .toArrow()
    )
    order = pc.sort_indices(
        table, [(name, "ascending") for name in ("rank", "label", "text")]
    ).to_numpy()
    texts = decode_texts(table["text"])
    table = table.drop("text").take(order)
    pa.default_memory_pool().release_unused()

    sample_labels = table["label"].to_numpy()
    _, class_ids, sample_counts = np.unique(
        sample_labels, return_inverse=True, return_counts=True
    )
    weights = table["count"].to_numpy() / sample_counts[class_ids]
    return Sample(
        table,
        [texts[row] for row in order],
        sample_labels,
        weights * len(weights) / max(weights.sum(), 1),
    )


def score_texts(
    docs: DataFrame,
    score_fn: Callable[[Characters, pa.RecordBatch], Sequence],
    output_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Broadcast a fixed-size model and score texts in blocks. Return the ``keep`` columns, then the model outputs."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(score_fn)
    )
    schema = StructType(
        [*(docs.schema[name] for name in keep), *StructType.fromDDL(output_ddl)]
    )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        model = cloudpickle.loads(broadcast_model.value)
        for block, texts in text_blocks(batches):
            yield pa.record_batch(
                [*block.select(keep).columns, *model(alphabet.read(texts), block)],
                schema.names,
            )

    return spread(docs).mapInArrow(score_partition, schema)


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix: row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``buckets`` and ``values``."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def of_counts(
        cls, rows: np.ndarray, buckets: np.ndarray, n_rows: int, bits: int
    ) -> SparseRows:
        """Build L2-normalised rows from the square root of each bucket's relative frequency within its row."""
        dtype = np.int32 if n_rows << bits < 1 << 31 else np.int64
        keys, counts = np.unique(
            rows.astype(dtype) << bits | buckets, return_counts=True
        )
        offsets = np.searchsorted(keys, np.arange(n_rows + 1, dtype=dtype) << bits)
        totals = np.repeat(segment_sums(counts, offsets), np.diff(offsets))
        return cls(
            offsets,
            (keys & (1 << bits) - 1).astype(np.int32),
            np.sqrt(counts / totals).astype(np.float32),
        )

    @classmethod
    def stacked(cls, parts: Iterable[SparseRows]) -> SparseRows:
        """Stack sparse matrices vertically."""
        sizes, buckets, values = zip(
            *((np.diff(part.offsets), part.buckets, part.values) for part in parts)
        )
        return cls(
            sizes_to_offsets(np.concatenate(sizes)),
            np.concatenate(buckets),
            np.concatenate(values),
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per bucket."""
        return segment_sums(
            matrix.take(self.buckets, axis=0) * self.values[:, None], self.offsets
        )

    def dense(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the active buckets of a small batch of rows, and the batch as a dense matrix over those buckets."""
        sizes = np.diff(self.offsets)[rows]
        entry_indices = concat_ranges(self.offsets[rows], sizes)
        active_buckets, columns = np.unique(
            self.buckets[entry_indices], return_inverse=True
        )
        matrix = np.zeros((len(rows), len(active_buckets)), np.float32)
        matrix[np.repeat(np.arange(len(rows)), sizes), columns] = self.values[
            entry_indices
        ]
        return active_buckets, matrix


class Adagrad:
    """In-place Adagrad optimiser for one array. ``caution`` is the initial squared-gradient accumulator value."""

    def __init__(self, values: np.ndarray, rate: float, caution: float = 1e-4) -> None:
        self.values, self.rate = values, rate
        self.squares = np.full(values.shape, caution, np.float32)

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        """Apply one gradient descent update to ``rows``, which must be distinct."""
        self.squares[rows] += gradient**2
        self.values[rows] -= self.rate * gradient / np.sqrt(self.squares[rows])


def minibatches(
    n_rows: int, epochs: int, random: np.random.Generator, min_steps: int = 200
) -> Iterator[np.ndarray]:
    """Yield shuffled batches of row indices. Small samples get extra epochs to reach ``min_steps``."""
    steps_per_epoch = -(-n_rows // BATCH_ROWS)
    for _ in range(max(epochs, -(-min_steps // steps_per_epoch))):
        yield from np.array_split(random.permutation(n_rows), steps_per_epoch)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
