"""Find verbatim, edited and paraphrased copies of benchmark items in a corpus using seeds and local alignment.

Seeds are word n-grams that occur in few benchmark items. This excludes benchmark boilerplate, whereas filtering on
corpus document frequency would also exclude widely duplicated leaks. A single scan extracts the passages around seeds.
Each distinct passage is joined to its candidate items and scored once with Smith-Waterman alignment, and the matches
are joined back to the passage's documents. The corpus is never shuffled, and only a fixed-size filter is broadcast.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.llm.alignment import MATCH, has_shared_ngram, smith_waterman
from tallyforge.llm.scanning import (
    Alphabet,
    Words,
    sizes_to_offsets,
    concat_ranges,
    text_blocks,
    top_bits,
)
from tallyforge.operators.joins import salted_join
from tallyforge.operators.matrices import mix_bits
from tallyforge.sources.tables import spread
from tallyforge.workspace import materialize_as_parquet

FILTER_BITS = 24
# A passage extends at least this many item lengths on each side of a seed, to allow for inserted words.
CONTEXT_WINDOW_FACTOR = 2


@dataclass(frozen=True)
class MatchConfig:
    """Seed selection settings and match thresholds.

    A seed is an n-gram of ``seed_words`` words, an n-gram one word shorter with at least ``seed_letters`` letters, or
    an entire item that is shorter still. It may occur in at most ``rare_items`` distinctly worded items; an item with
    no such n-gram falls back to its rarest ones. A passage is aligned with every item it shares a seed with. Items with
    fewer than ``least_item_words`` words are skipped; increase it if a benchmark has items such as "Yes".

    A match must reach ``min_similarity`` of the item's maximum score, and also the score of ``seed_words`` matching
    words if the item is that long. Regardless of item length, the score of ``enough_words`` matching words is also a
    match, as is a contiguous verbatim run of ``sure_words`` words that contains a seed.
    """

    seed_words: int = 4
    seed_letters: int = 12
    rare_items: int = 10
    least_item_words: int = 1
    sure_words: int = 8
    min_similarity: float = 0.4
    enough_words: int = 25

    def __post_init__(self) -> None:
        if (
            not 1 <= self.seed_words <= self.sure_words
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "Seeds need from 1 to sure_words words, and min_similarity lies in (0, 1]"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each document and each benchmark item (``item_id``, ``text``) found in it.

    The columns are ``doc_id``, ``item_id``, the alignment ``score``, its ``similarity`` from 0 to 1, and its word span
    in the document, from ``start_word`` up to ``end_word``. Words are runs of letters and digits, compared
    case-insensitively. The best match is returned, with ties broken by earliest position.

    Null and empty texts match nothing. Texts are never truncated. Duplicate rows count once, and rows with a null id
    are dropped. Extra columns are ignored regardless of name. If either input is empty, the result is empty.
    """
    docs = spread(docs.select("doc_id", "text").dropna())
    items = materialize_as_parquet(
        _prepare_benchmark_items(
            benchmark.select("item_id", "text").dropna().distinct(), matching
        )
    )
    seeds = materialize_as_parquet(_extract_seed_ngrams(items, matching))
    occurrences = materialize_as_parquet(
        _extract_candidate_passages(docs, seeds, matching)
    )
    passages = materialize_as_parquet(
        occurrences.select("passage", "words", "grams").dropDuplicates(["passage"])
    )

    hits = passages.select(
        "passage", F.explode(F.array_distinct("grams")).alias("gram")
    )
    pairs = salted_join(
        hits, seeds, ["gram"], spread_by=["passage"], how="inner"
    ).select("passage", "item")
    pairs = materialize_as_parquet(pairs.distinct())
    spans = seeds.groupBy("item").agg(
        F.collect_list(F.array("start", "end")).alias("seed_spans")
    )
    pairs = salted_join(
        pairs,
        items.drop("grams").join(spans, "item"),
        ["item"],
        spread_by=["passage"],
        how="inner",
    )
    matches = materialize_as_parquet(
        _copies(pairs.join(passages.drop("grams"), "passage"), matching)
    )

    occurrences = occurrences.select("passage", "doc_id", "first_word")
    leaks = salted_join(
        occurrences,
        matches,
        ["passage"],
        spread_by=["doc_id", "first_word"],
        how="inner",
    )
    leaks = leaks.withColumns(
        {name: F.col("first_word") + F.col(name) for name in ("start_word", "end_word")}
    )
    alignment = F.struct("score", "similarity", "start_word", "end_word")
    best = F.min_by(
        alignment, F.struct(-F.col("score"), "start_word", "end_word", "similarity")
    ).alias("best")
    return (
        leaks.groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", "best.*")
    )


@dataclass(frozen=True)
class _HashedNgrams:
    """Word hashes for a block of texts, plus n-gram hashes, start positions and sizes, sorted by start position."""

    words: Words
    word_hashes: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls,
        alphabet: Alphabet,
        texts: list[str],
        matching: MatchConfig,
        is_item_candidate: Callable[[Words, int], np.ndarray | bool],
        passes: Callable[[np.ndarray], np.ndarray | slice] = lambda hashes: slice(None),
    ) -> _HashedNgrams:
        """Hash the candidate seeds in ``texts`` and keep those selected by ``passes``.

        Candidates include shorter n-grams that could be entire items, flagged by start position by ``is_item_candidate``.
        """
        characters = alphabet.read(texts)
        words = characters.words()
        rows = words.rows
        letter_offsets = sizes_to_offsets(words.ends - words.starts)
        hashes = word_hashes = characters.hashes(words.starts, words.ends)
        has_seed = np.zeros(len(rows), bool)
        candidates = []
        for size in range(1, matching.seed_words + 1):
            in_bounds = np.zeros_like(has_seed)
            is_seed = np.full_like(has_seed, size == matching.seed_words)
            in_bounds[: len(hashes)] = rows[: len(hashes)] == rows[size - 1 :]
            if size == matching.seed_words - 1:
                is_seed[: len(hashes)] = (
                    letter_offsets[size:] - letter_offsets[: len(hashes)]
                    >= matching.seed_letters
                )
            starts = np.flatnonzero(
                in_bounds & (is_seed & ~has_seed | is_item_candidate(words, size))
            )
            starts = starts[passes(hashes[starts])]
            candidates.append(
                [hashes[starts].view(np.int64), starts, np.full(len(starts), size)]
            )
            hashes = mix_bits(hashes[:-1]) + word_hashes[size:]
            has_seed = is_seed
        ngrams = np.concatenate(candidates, axis=1)
        return cls(
            words,
            word_hashes.view(np.int64),
            *ngrams[:, np.argsort(ngrams[1], kind="stable")],
        )


def _to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _schema_with_ids(rows: DataFrame, ids: list[str], columns: str) -> StructType:
    return StructType(
        [*(rows.schema[name] for name in ids), *StructType.fromDDL(columns)]
    )


def _prepare_benchmark_items(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        for block, texts in text_blocks(batches):
            ngrams = _HashedNgrams.of(
                alphabet,
                texts,
                matching,
                lambda words, size: words.counts[words.rows] == size,
            )
            fields = [ngrams.hashes, ngrams.starts, ngrams.starts + ngrams.sizes]
            spans = pa.StructArray.from_arrays(fields, ["gram", "start", "end"])
            words = _to_list_array(ngrams.word_hashes, ngrams.words.offsets)
            item_spans = _to_list_array(
                spans, np.searchsorted(ngrams.starts, ngrams.words.offsets)
            )
            yield pa.record_batch(
                {"item_id": block["item_id"], "item_words": words, "grams": item_spans}
            )

    columns = "item_words array<long>, grams array<struct<gram: long, start: long, end: long>>"
    items = benchmark.mapInArrow(
        tokenize, _schema_with_ids(benchmark, ["item_id"], columns)
    )
    eligible_items = items.filter(F.size("item_words") >= matching.least_item_words)
    return eligible_items.withColumn("item", F.monotonically_increasing_id())


def _extract_seed_ngrams(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return each item's seed n-grams with their word spans and the item's ``length``."""
    hashed_items = items.withColumns(
        {"wording": F.xxhash64("item_words"), "length": F.size("item_words")}
    )
    ngrams = hashed_items.select("item", "wording", "length", F.inline("grams"))
    frequencies = ngrams.groupBy("gram").agg(
        F.count_distinct("wording").alias("holders")
    )
    with_freq = salted_join(
        ngrams, frequencies, ["gram"], spread_by=["item"], how="inner"
    )
    max_freq = F.greatest(
        F.min("holders").over(Window.partitionBy("item")), F.lit(matching.rare_items)
    )
    return (
        with_freq.withColumn("most", max_freq)
        .filter("holders <= most")
        .select("item", "length", "gram", "start", "end")
    )


def _build_length_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a 16 MB Bloom filter whose slots store the log2 length, rounded up, of the longest item with a seed there.

    False positives are dropped by the downstream joins.
    """
    slots = F.array(
        F.shiftrightunsigned("gram", 64 - FILTER_BITS),
        F.pmod("gram", F.lit(1 << FILTER_BITS)),
    )
    seed_slots = seeds.select(
        F.explode(slots).alias("slot"),
        F.length(F.bin(F.col("length") - 1)).alias("bits"),
    )
    slot_max_bits = (
        seed_slots.groupBy(F.col("slot").cast("int"))
        .agg(F.max("bits").cast("byte"))
        .toArrow()
    )
    length_filter = np.zeros(1 << FILTER_BITS, np.int8)
    length_filter[slot_max_bits[0].to_numpy()] = slot_max_bits[1].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(length_filter)


def _extract_candidate_passages(
    docs: DataFrame, seeds: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Extract the context windows around seed hits in each document.

    Hits with the same window radius share a passage if they fall in the same radius-sized interval. ``passage`` is a
    digest of the passage's words and seeds, so identical passages get the same key wherever they occur.
    """
    length_filter = _build_length_bloom_filter(seeds)
    short_lengths = (
        seeds.filter(F.col("length") < matching.seed_words)
        .agg(F.collect_set("length"))
        .first()[0]
    )

    def length_bits(hashes: np.ndarray) -> np.ndarray:
        slots = (
            top_bits(hashes, FILTER_BITS),
            hashes.view(np.int64) & (1 << FILTER_BITS) - 1,
        )
        return np.minimum(*map(length_filter.value.take, slots)).astype(np.int64)

    def extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        for block, texts in text_blocks(batches):
            ngrams = _HashedNgrams.of(
                alphabet,
                texts,
                matching,
                lambda _, size: size in short_lengths,
                lambda h: length_bits(h) > 0,
            )
            offsets = ngrams.words.offsets
            bits = length_bits(ngrams.hashes.view(np.uint64))
            order = np.argsort(bits, kind="stable")
            bits = bits[order]
            positions = ngrams.starts[order]
            rows = np.searchsorted(offsets, positions, side="right") - 1
            radius = CONTEXT_WINDOW_FACTOR << bits
            _, first_hits = np.unique(
                bits * offsets[-1] + positions - (positions - offsets[rows]) % radius,
                return_index=True,
            )
            group_offsets = np.append(first_hits, len(rows))
            rows = rows[first_hits]
            radius = radius[first_hits]
            starts = np.maximum(offsets[rows], positions[first_hits] - radius)
            sizes = (
                np.minimum(offsets[rows + 1], positions[group_offsets[1:] - 1] + radius)
                - starts
            )
            words = _to_list_array(
                ngrams.word_hashes[concat_ranges(starts, sizes)],
                sizes_to_offsets(sizes),
            )
            seed_hashes = _to_list_array(ngrams.hashes[order], group_offsets)
            digests = pa.array(map(_digest, words, seed_hashes), pa.binary())
            columns = [
                block["doc_id"].take(rows),
                starts - offsets[rows],
                digests,
                words,
                seed_hashes,
            ]
            yield pa.record_batch(columns, schema.names)

    schema = _schema_with_ids(
        docs,
        ["doc_id"],
        "first_word long, passage binary, words array<long>, grams array<long>",
    )
    return docs.mapInArrow(extract_passages, schema)


def _digest(words: pa.ListScalar, seeds: pa.ListScalar) -> bytes:
    content = np.concatenate(
        [[len(words)], words.values.to_numpy(), seeds.values.to_numpy()]
    )
    return hashlib.blake2b(content.tobytes(), digest_size=16).digest()


def _copies(pairs: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the best alignment of each matching pair. A verbatim run counts even if it is outside that alignment."""

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, passages = (
                [cell.values.to_numpy() for cell in batch[name]]
                for name in ("item_words", "words")
            )
            score, start, end = smith_waterman(items, passages).T
            lengths = batch["item_words"].value_lengths().to_numpy()
            similarity = score / (MATCH * lengths)
            min_score = MATCH * np.minimum(lengths, matching.seed_words)
            is_similar = (similarity >= matching.min_similarity) & (score >= min_score)
            is_match = is_similar | (score >= MATCH * matching.enough_words)
            for i in np.flatnonzero(~is_match & (score >= MATCH * matching.sure_words)):
                seeds = batch["seed_spans"][i].as_py()
                is_match[i] = has_shared_ngram(
                    items[i], passages[i], matching.sure_words, seeds
                )
            columns = [
                batch["passage"],
                batch["item_id"],
                score,
                similarity,
                start,
                end,
            ]
            yield pa.record_batch(columns, schema.names).filter(is_match)

    schema = _schema_with_ids(
        pairs,
        ["passage", "item_id"],
        "score long, similarity double, start_word long, end_word long",
    )
    return pairs.mapInArrow(align, schema)
