"""Align the tokens of two tokenizers by byte span, for cross-vocabulary distillation.

The tokens of both tokenizers, A and B, decode to a leading space plus the text, so each token is an interval of those
bytes. Merging overlapping intervals gives *groups*: the shortest sequences of A tokens and B tokens that cover the
same bytes. Within a group, an A token and a B token that overlap form a *link*.

Texts are encoded once and materialized as packed ids. Alignment is cheap and is recomputed in each later scan, so
the links (roughly one per two bytes) are neither stored nor shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.llm.byte_tokens import JointEncoder, Vocabulary, id_type
from tallyforge.llm.scanning import sizes_to_offsets, chunk_by_size
from tallyforge.sources.tables import spread
from tallyforge.workspace import materialize_as_parquet

TEXT_BLOCK_BYTES = 1 << 21
ID_BLOCK_BYTES = 1 << 18
LINKS_PER_COUNT_BATCH = 1 << 21
# An id pair is packed into one integer, with the B id in this many low bits and the A id in the high bits.
B_BITS = 32
COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
# Delimiter after an id in the text format: within a side, and at the end of the A side, a group and a document.
ID_DELIMITERS = (",", "|", ";", "")


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> Alignment:
    """Encode every text with two byte-level ``.json`` or SentencePiece ``.model`` tokenizers.

    No special tokens are added, and special-token strings in the input are treated as plain text. A text has no
    tokens, groups or links if it is null or empty, or does not round-trip exactly through both tokenizers. Texts are
    never truncated. Duplicate rows and rows with a null id are processed like any other. Extra columns are ignored
    regardless of name. Empty input produces empty results.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    vocabularies = broadcast([Vocabulary.load(a_file), Vocabulary.load(b_file)])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in _split_batches(batches, "text", TEXT_BLOCK_BYTES):
            encoder = encoder or JointEncoder(vocabularies.value)
            yield pa.record_batch(
                [block["doc_id"], *encoder.encode(block["text"])], ["doc_id", "a", "b"]
            )

    docs = docs.select("doc_id", "text")
    packed = spread(docs).mapInArrow(
        encode, _schema_with_doc_id(docs, "a binary, b binary")
    )
    materialized = materialize_as_parquet(
        packed.withColumn("row", F.monotonically_increasing_id())
    )
    return Alignment(
        materialized,
        broadcast([vocabulary.lengths for vocabulary in vocabularies.value]),
    )


@dataclass(frozen=True)
class Alignment:
    """The packed token ids of each document, and the byte ``lengths`` of the tokens in both vocabularies."""

    packed: DataFrame
    lengths: Broadcast

    def links(self) -> DataFrame:
        """Return one row per link, with the ids of its tokens and their 0-based positions in the document."""
        schema = _schema_with_doc_id(
            self.packed, "a_place long, b_place long, a_id int, b_id int"
        )
        return self._scan(self.packed, _link_rows, schema)

    def pair_counts(self) -> DataFrame:
        """Return the link ``count`` per ``a_id`` and ``b_id``, with ``is_best`` marking each B id's most frequent pair.

        Tied pairs are all marked. The best pairs map B's vocabulary onto A's.
        """
        a_id = F.shiftright("pair", B_BITS).cast("int")
        b_id = F.col("b_id").cast("int")
        return self._counts.select(a_id.alias("a_id"), b_id, "count", "is_best")

    def documents(
        self, max_broadcast_pairs: int = 2_000_000, groups_as_text: bool = False
    ) -> DataFrame:
        """Return each input row's ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups`` and ``n_links``, plus:

        * ``n_best``: the number of links whose id pair is marked ``is_best`` in ``pair_counts``.
        * ``count_sum``: the sum of the corpus-wide pair counts of its links.
        * ``groups``: in order, each group's ``a`` and ``b`` ids and its ``end`` byte offset in the text.
          The text format, which is far cheaper to transfer, is ``1,2|7;3|8,9``: a semicolon between groups and a pipe
          between their A and B ids.

        Up to ``max_broadcast_pairs`` of the most frequent pairs, including all hot keys, are broadcast and looked up
        during the scan. The rest use a shuffle join. The limit affects only the query plan, not the result.
        """
        min_count = self._least_common_count(max_broadcast_pairs)
        packed = self.packed
        is_common = F.col("count") >= min_count
        table = (
            self._counts.filter(is_common).select("pair", "count", "is_best").toArrow()
        )
        common = packed.sparkSession.sparkContext.broadcast(_CommonPairs.of(table))
        if min_count > 1:
            rare_links = self._scan(
                packed, partial(_rare_links, common), "row long, pair long"
            )
            aggregations = (
                F.count_if("is_best").alias("rare_best"),
                F.sum("count").alias("rare_sum"),
            )
            rare_stats = (
                rare_links.join(self._counts.filter(~is_common), "pair")
                .groupBy("row")
                .agg(*aggregations)
            )
            packed = packed.join(rare_stats, "row", "left")
        else:
            packed = packed.withColumns(
                dict.fromkeys(["rare_best", "rare_sum"], F.lit(0))
            )
        counts_ddl = ", ".join(
            f"{name} long" for name in (*COUNT_COLUMNS, "n_best", "count_sum")
        )
        groups_type = (
            "string"
            if groups_as_text
            else "array<struct<a: array<int>, b: array<int>, end: long>>"
        )
        build_rows = partial(
            _document_rows,
            common,
            max(map(len, self.lengths.value)) if groups_as_text else 0,
        )
        return self._scan(
            packed,
            build_rows,
            _schema_with_doc_id(packed, f"{counts_ddl}, groups {groups_type}"),
        )

    @cached_property
    def _counts(self) -> DataFrame:
        partial_counts = self._scan(
            self.packed.select("a", "b"), _count_pairs, "pair long, count long"
        )
        counts = materialize_as_parquet(
            partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
        )
        counts = counts.withColumn("b_id", F.col("pair") % (1 << B_BITS))
        # Small enough to broadcast: at most one row per id in B's vocabulary.
        max_counts = F.broadcast(
            counts.groupBy("b_id").agg(F.max("count").alias("highest"))
        )
        return counts.join(max_counts, "b_id").withColumn(
            "is_best", F.col("count") == F.col("highest")
        )

    def _least_common_count(self, limit: int) -> int:
        """Return the smallest power-of-two count threshold that selects at most ``limit`` pairs."""
        histogram = (
            self._counts.groupBy(F.length(F.bin("count"))).agg(F.count("*")).collect()
        )
        for bit_length, num_pairs in sorted(histogram, reverse=True):
            limit -= num_pairs
            if limit < 0:
                return 1 << bit_length
        return 1

    def _scan(
        self, packed: DataFrame, emit: Callable, schema: StructType | str
    ) -> DataFrame:
        lengths = self.lengths

        def align_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return emit(
                _AlignedBlock.of(rows, *lengths.value)
                for rows in _split_batches(batches, "a", ID_BLOCK_BYTES)
            )

        return packed.mapInArrow(align_batches, schema)


def coalesce_intervals(
    a_bounds: np.ndarray, b_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's first A and B token and each link's A and B token, as 2-row arrays of token indices.

    Both boundary arrays tokenize the same bytes. Sorted by start offset, a token begins a new group if it starts where
    all earlier tokens have ended. Any other token overlaps the latest token of the other side, and no earlier one.
    """
    starts = np.concatenate([a_bounds[:-1], b_bounds[:-1]])
    ends = np.concatenate([a_bounds[1:], b_bounds[1:]])
    is_b = np.arange(len(starts)) >= len(a_bounds) - 1
    order = np.lexsort((is_b, starts))
    running_max_end = np.maximum.accumulate(np.concatenate([[0], ends[order]]))
    is_group_start = starts[order] >= running_max_end[:-1]
    b_cumcount = np.cumsum(is_b[order])
    group_starts = np.flatnonzero(is_group_start)
    overlap_indices = np.flatnonzero(~is_group_start)
    groups = np.stack(
        [group_starts - b_cumcount[group_starts], b_cumcount[group_starts]]
    )
    return groups, np.stack(
        [overlap_indices - b_cumcount[overlap_indices], b_cumcount[overlap_indices] - 1]
    )


@dataclass(frozen=True)
class _TokenSequence:
    """One tokenizer's token ``ids`` for a block, with per-document ``offsets`` and per-token byte ``bounds``."""

    ids: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, packed: pa.Array, lengths: np.ndarray) -> _TokenSequence:
        ids = np.frombuffer(b"".join(packed.to_pylist()), id_type(len(lengths)))
        offsets = sizes_to_offsets(pc.binary_length(packed).to_numpy() // ids.itemsize)
        return cls(ids.astype(np.int32), offsets, sizes_to_offsets(lengths[ids]))


@dataclass(frozen=True)
class _AlignedBlock:
    """Documents aligned as one byte sequence. Both sides split at document boundaries, so no group crosses one."""

    rows: pa.RecordBatch
    a: _TokenSequence
    b: _TokenSequence
    groups: np.ndarray
    links: np.ndarray

    @classmethod
    def of(
        cls, rows: pa.RecordBatch, a_lengths: np.ndarray, b_lengths: np.ndarray
    ) -> _AlignedBlock:
        a = _TokenSequence.of(rows["a"], a_lengths)
        b = _TokenSequence.of(rows["b"], b_lengths)
        return cls(rows, a, b, *coalesce_intervals(a.bounds, b.bounds))

    def offsets_among(self, items: np.ndarray) -> np.ndarray:
        """Return each document's start offset into the given groups or links."""
        return np.searchsorted(items[0], self.a.offsets)

    def owners_of(self, items: np.ndarray) -> np.ndarray:
        """Return the document index of each group or link."""
        return np.repeat(np.arange(len(self.rows)), np.diff(self.offsets_among(items)))

    def pairs(self) -> np.ndarray:
        """Return the packed id pair of each link."""
        return (
            self.a.ids[self.links[0]].astype(np.int64) << B_BITS
            | self.b.ids[self.links[1]]
        )

    def group_lists(self) -> pa.ListArray:
        """Return each document's groups. End offsets exclude the leading space."""
        a_splits, b_splits = np.column_stack(
            [self.groups, [len(self.a.ids), len(self.b.ids)]]
        )
        ends = (
            self.a.bounds[a_splits[1:]]
            - self.a.bounds[self.a.offsets][self.owners_of(self.groups)]
            - 1
        )
        fields = [
            pa.ListArray.from_arrays(a_splits, self.a.ids),
            pa.ListArray.from_arrays(b_splits, self.b.ids),
            ends,
        ]
        groups = pa.StructArray.from_arrays(fields, ["a", "b", "end"])
        return pa.ListArray.from_arrays(self.offsets_among(self.groups), groups)

    def group_texts(self, id_strings: pa.StringArray) -> pa.StringArray:
        """Serialize each document's groups as text. ``id_strings`` holds every id with each of ``ID_DELIMITERS``."""
        a_splits, b_splits = np.column_stack(
            [self.groups, [len(self.a.ids), len(self.b.ids)]]
        )
        a_ends = a_splits[1:] + b_splits[:-1]
        b_ends = a_splits[1:] + b_splits[1:]
        offsets = self.a.offsets + self.b.offsets
        ids = np.empty(offsets[-1], np.int32)
        delimiter_codes = np.zeros(offsets[-1], np.int8)
        ids[np.arange(a_splits[-1]) + np.repeat(b_splits[:-1], np.diff(a_splits))] = (
            self.a.ids
        )
        ids[np.arange(b_splits[-1]) + np.repeat(a_splits[1:], np.diff(b_splits))] = (
            self.b.ids
        )
        for code, positions in enumerate([a_ends, b_ends, offsets[offsets > 0]], 1):
            delimiter_codes[positions - 1] = code
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, id_strings.take(ids * len(ID_DELIMITERS) + delimiter_codes)
            ),
            "",
        )


@dataclass(frozen=True)
class _CommonPairs:
    """Lookup table of sorted id pairs and their counts. A trailing sentinel with count 0 represents all other pairs."""

    pairs: np.ndarray
    counts: np.ndarray
    is_best: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _CommonPairs:
        columns = zip(table.sort_by("pair").columns, (np.iinfo(np.int64).max, 0, False))
        return cls(
            *(np.append(column.to_numpy(), sentinel) for column, sentinel in columns)
        )

    def places_of(self, pairs: np.ndarray) -> np.ndarray:
        encoded = pa.array(pairs).dictionary_encode()
        unique_pairs = encoded.dictionary.to_numpy()
        indices = np.searchsorted(self.pairs, unique_pairs)
        return np.where(self.pairs[indices] == unique_pairs, indices, -1)[
            encoded.indices.to_numpy()
        ]


def _split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        yield from (batch[chunk] for chunk in chunk_by_size(sizes, max_bytes))


def _schema_with_doc_id(df: DataFrame, ddl: str) -> StructType:
    return StructType([df.schema["doc_id"], *StructType.fromDDL(ddl)])


def _link_rows(blocks: Iterable[_AlignedBlock]) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        (a, b), doc_indices = block.links, block.owners_of(block.links)
        positions = {
            "a_place": a - block.a.offsets[doc_indices],
            "b_place": b - block.b.offsets[doc_indices],
        }
        ids = {"a_id": block.a.ids[a], "b_id": block.b.ids[b]}
        yield pa.record_batch(
            {"doc_id": block.rows["doc_id"].take(doc_indices), **positions, **ids}
        )


def _count_pairs(blocks: Iterable[_AlignedBlock]) -> Iterator[pa.RecordBatch]:
    def aggregate(buffer: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(buffer), return_counts=True)),
            ["pair", "count"],
        )

    buffer = []
    for block in blocks:
        buffer.append(block.pairs())
        if sum(map(len, buffer)) >= LINKS_PER_COUNT_BATCH:
            yield aggregate(buffer)
            buffer = []
    if buffer:
        yield aggregate(buffer)


def _rare_links(
    common: Broadcast, blocks: Iterable[_AlignedBlock]
) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        pairs = block.pairs()
        is_rare = common.value.places_of(pairs) < 0
        row_ids = block.rows["row"].take(block.owners_of(block.links)[is_rare])
        yield pa.record_batch({"row": row_ids, "pair": pairs[is_rare]})


def _document_rows(
    common: Broadcast, ids_as_text: int, blocks: Iterable[_AlignedBlock]
) -> Iterator[pa.RecordBatch]:
    """Yield per-document counts and groups. ``ids_as_text`` is the vocabulary size for text output, or 0 for arrays."""
    ids, delimiter_codes = np.divmod(
        np.arange(ids_as_text * len(ID_DELIMITERS)), len(ID_DELIMITERS)
    )
    id_strings = pc.binary_join_element_wise(
        pa.array(ids).cast(pa.string()),
        pa.array(ID_DELIMITERS).take(delimiter_codes),
        "",
    )
    for block in blocks:
        pair_indices = common.value.places_of(block.pairs())
        link_offsets = block.offsets_among(block.links)
        offsets = (
            block.a.offsets,
            block.b.offsets,
            block.offsets_among(block.groups),
            link_offsets,
        )
        columns = {
            "doc_id": block.rows["doc_id"],
            **dict(zip(COUNT_COLUMNS, map(np.diff, offsets))),
        }
        metrics = {
            "n_best": (common.value.is_best, "rare_best"),
            "count_sum": (common.value.counts, "rare_sum"),
        }
        for name, (values, rare_column) in metrics.items():
            columns[name] = (
                np.diff(sizes_to_offsets(values[pair_indices])[link_offsets])
                + block.rows[rare_column].fill_null(0).to_numpy()
            )
        yield pa.record_batch(
            columns
            | {
                "groups": (
                    block.group_texts(id_strings)
                    if ids_as_text
                    else block.group_lists()
                )
            }
        )
