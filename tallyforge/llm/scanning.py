"""Vectorized NumPy utilities for processing blocks of text inside ``mapInArrow`` tasks."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyforge.operators.matrices import mix_bits

BLOCK_BYTES = 1 << 18

LETTER = 1
DIGIT = 2
SPACE = 4
UPPER = 8
IDEOGRAPH = 16
MARK = 32
# Kana and Han characters. These scripts have no spaces between words, so each character is treated as a word.
IDEOGRAPH_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)
# Code point range containing the combining marks (accents and vowel signs) of alphabetic and Indic scripts.
MARK_RANGE = range(0x0300, 0x2000)

HASH_BASE = 0x9E3779B97F4A7C15
HASH_BASE_INVERSE = pow(HASH_BASE, -1, 1 << 64)


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + max_size, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def text_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Yield blocks of about ``BLOCK_BYTES`` of text, each with its decoded strings. Null text is treated as empty."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        for chunk in chunk_by_size(sizes, BLOCK_BYTES):
            block = batch[chunk]
            yield block, decode_texts(block["text"])


def decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode an Arrow array to Python strings. Invalid UTF-8, which Spark allows, becomes replacement characters."""
    return [
        (raw.as_py() or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary())
    ]


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each 64-bit hash to one of ``2 ** bits`` buckets using its most significant bits."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int32)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows in each segment delimited by ``offsets``. Empty segments sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.float32)
    )
    non_empty = offsets[:-1] < offsets[1:]
    if non_empty.any():
        sums[non_empty] = np.add.reduceat(
            values, offsets[:-1][non_empty], dtype=sums.dtype
        )
    return sums


@dataclass(frozen=True)
class Words:
    """Word spans for a block of texts. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


@dataclass(frozen=True)
class Characters:
    """Code points and character-class flags for a block of texts. Each text is followed by one newline."""

    codes: np.ndarray
    kinds: np.ndarray
    folded: np.ndarray
    offsets: np.ndarray

    def having(self, flags: int) -> np.ndarray:
        """Return a boolean mask of the characters with any of the given class flags."""
        return (self.kinds & flags) != 0

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        """Split into words: runs of characters selected by ``word_mask`` (letters and digits by default)."""
        word_mask = self.having(LETTER | DIGIT) if word_mask is None else word_mask
        is_joinable = word_mask & ~self.having(IDEOGRAPH)
        is_continuation = is_joinable & np.roll(is_joinable, 1)
        starts = np.flatnonzero(word_mask & ~is_continuation)
        ends = np.flatnonzero(word_mask & ~np.roll(is_continuation, -1)) + 1
        return Words(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a case-insensitive 64-bit hash of each span from the prefix sums of a single rolling hash."""
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(
            self.folded * np.full(len(self.codes), HASH_BASE, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        inverse_powers = np.full(
            len(self.codes), HASH_BASE_INVERSE, np.uint64
        ).cumprod()
        return mix_bits(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )


class Alphabet:
    """Character-class and lowercase lookup tables for all code points. Build once per task to amortize setup cost."""

    def __init__(self) -> None:
        self.lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        chars = self.lower.view("U1")
        self.kinds = np.zeros(len(chars), np.uint8)
        self.kinds[np.char.isalpha(chars)] = LETTER
        self.kinds[
            [code for code in MARK_RANGE if unicodedata.category(chr(code))[0] == "M"]
        ] = (LETTER | MARK)
        self.kinds[np.char.isdecimal(chars)] = DIGIT
        self.kinds[np.char.isspace(chars)] = SPACE
        uppercase_codes = np.flatnonzero(np.char.isupper(chars))
        self.kinds[uppercase_codes] |= UPPER
        self.lower[uppercase_codes] = [
            ord(chr(code).lower()[0]) for code in uppercase_codes
        ]
        for first, last in IDEOGRAPH_RANGES:
            self.kinds[first : last + 1] |= IDEOGRAPH

    def read(self, texts: Sequence[str]) -> Characters:
        """Convert a block of texts to ``Characters``."""
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        return Characters(
            codes, self.kinds.take(codes), self.lower.take(codes), offsets
        )

    def read_in_blocks(self, texts: Sequence[str]) -> Iterator[Characters]:
        """Yield ``Characters`` for any number of texts, in blocks of about ``BLOCK_BYTES`` characters."""
        for chunk in chunk_by_size(
            np.array([len(text) + 1 for text in texts], np.int64), BLOCK_BYTES
        ):
            yield self.read(texts[chunk])
