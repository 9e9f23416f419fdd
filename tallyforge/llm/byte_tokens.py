"""Byte-level tokenizer vocabularies and fast encoding of the same texts with multiple tokenizers."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from tallyforge.functions.text import WHITE_SPACE
from tallyforge.llm.pretokens import (
    BYTE_LEVEL_PATTERN,
    AMBIGUOUS_CHARACTER_PATTERN,
    WORD_MARK,
)
from tallyforge.llm.scanning import decode_texts, sizes_to_offsets, chunk_by_size

MAX_CACHED_WORDS = 500_000
MAX_CACHED_BYTES = 32 << 20
BYTES_PER_CALL = 1 << 16
WORDS_PER_PHRASE = 64

# Byte-level vocabularies map these bytes to the same code point, and the rest to consecutive code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Possible final bytes of a UTF-8 encoded whitespace or control character.
WHITESPACE_END_BYTES = (
    *range(0x21),
    *(char.encode()[-1] for char in WHITE_SPACE + WORD_MARK),
)

# Maps space-prefixed texts to their token ids.
Encode = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's vocabulary and encoder factory.

    ``tokens`` holds the bytes of each token id, ``start`` loads the encoder inside a task, and ``keeps_words_apart``
    is true if no token crosses a word boundary.
    """

    tokens: pa.BinaryArray
    start: Callable[[], Encode]
    keeps_words_apart: bool

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a byte-level ``.json`` file from the tokenizers library or a SentencePiece ``.model`` file."""
        readers = {".json": _byte_level_vocabulary, ".model": _sentencepiece_vocabulary}
        if Path(path).suffix not in readers:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return readers[Path(path).suffix](Path(path).read_bytes())

    @property
    def lengths(self) -> np.ndarray:
        """The byte length of each token, indexed by id."""
        return pc.binary_length(self.tokens).to_numpy()

    def spell(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        return pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), b""
        )


def id_type(vocab_size: int) -> np.dtype:
    """Return the smallest little-endian dtype that fits the token ids of a vocabulary of this size."""
    return np.min_scalar_type(vocab_size - 1).newbyteorder("<")


def _byte_level_vocabulary(content: bytes) -> Vocabulary:
    tokenizer = Tokenizer.from_buffer(content)
    unprintable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
    to_latin_1 = {0x100 + index: byte for index, byte in enumerate(unprintable)}
    id_to_token = {token_id: token for token, token_id in tokenizer.get_vocab().items()}
    translated = (
        id_to_token.get(token_id, "").translate(to_latin_1)
        for token_id in range(max(id_to_token) + 1)
    )
    tokens = pa.array(
        [token.encode("latin-1", "replace") for token in translated], pa.binary()
    )
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_words = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    is_plain = (
        splits_words
        and tokenizer.normalizer is None
        and all(token.special for token in added_tokens)
    )
    num_ranks = (
        _count_mergeable_ranks(
            tokenizer, json.loads(content)["model"].get("merges", ())
        )
        if is_plain
        else 0
    )
    loader = (
        partial(_load_rank_encoder, content, tokens[:num_ranks])
        if num_ranks
        else partial(_load_byte_level_encoder, content)
    )
    return Vocabulary(tokens, loader, is_plain)


def _count_mergeable_ranks(
    tokenizer: Tokenizer, merges: Sequence[str | list[str]]
) -> int:
    """Return the number of byte and merged tokens if token ids can be used as BPE merge ranks, otherwise 0.

    They can if the ids follow the merge order and every merged token encodes to itself.
    """
    for token_id, merge in enumerate(merges, 256):
        if [
            token.id
            for token in tokenizer.model.tokenize("".join(merge).replace(" ", ""))
        ] != [token_id]:
            return 0
    return 256 + len(merges) if merges else 0


def _load_rank_encoder(content: bytes, tokens: pa.BinaryArray) -> Encode:
    """Build a tiktoken encoder, which is several times faster than the original tokenizer.

    Texts with characters that the two libraries might classify differently fall back to the original tokenizer.
    """
    ranks = dict(zip(tokens.to_numpy(zero_copy_only=False), range(len(tokens))))
    encoder = tiktoken.Encoding(
        "ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    get_fallback = cache(partial(_load_byte_level_encoder, content))
    ambiguous_re = re.compile(AMBIGUOUS_CHARACTER_PATTERN)
    return lambda texts: [
        (
            get_fallback()([text])[0]
            if ambiguous_re.search(text)
            else encoder.encode_ordinary(text)
        )
        for text in texts
    ]


def _load_byte_level_encoder(content: bytes) -> Encode:
    # Disable tokenizer parallelism because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _sentencepiece_vocabulary(content: bytes) -> Vocabulary:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(len(model))))
    tokens = [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(WORD_MARK, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]
    spans_words = any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in pieces)
    return Vocabulary(
        pa.array(tokens, pa.binary()),
        partial(_load_sentencepiece_encoder, content),
        not spans_words,
    )


def _load_sentencepiece_encoder(content: bytes) -> Encode:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    dummy_prefix_len = int(model.normalize("a").startswith(WORD_MARK))
    return lambda texts: model.encode(
        [text[dummy_prefix_len:] for text in texts], num_threads=1
    )


class JointEncoder:
    """Encodes each text, prefixed with a space, with every vocabulary.

    If no token crosses a word boundary, a text's token ids are the concatenation of its words' ids. Only uncached
    words are then passed to the tokenizers, which is several times faster and produces the same ids.
    """

    def __init__(self, vocabularies: Sequence[Vocabulary]) -> None:
        self.vocabularies = vocabularies
        self.encoders = [vocabulary.start() for vocabulary in vocabularies]
        can_split_words = all(
            vocabulary.keeps_words_apart for vocabulary in vocabularies
        )
        self.ends_word = can_split_words & ~np.isin(
            np.arange(256), WHITESPACE_END_BYTES
        )
        self.known = self._encode_words(pa.array([b" "]))

    def encode(self, texts: pa.Array) -> list[pa.BinaryArray]:
        """Return one array per vocabulary, with each text's token ids packed as that vocabulary's ``id_type``.

        A text gets no ids in any array if it is null or empty, or if it fails to round-trip in any vocabulary.
        """
        prefixed = pc.binary_join_element_wise(
            b"", texts.cast(pa.binary()).fill_null(b""), b" "
        )
        words, word_offsets = self._words(prefixed)
        table, indices = self._look_up(words)
        round_trips = table["is_spelled"].to_numpy(zero_copy_only=False)[indices]
        has_ids = np.logical_and.reduceat(round_trips, word_offsets[:-1]) & (
            pc.binary_length(prefixed).to_numpy() > 1
        )
        word_counts = np.diff(word_offsets)
        indices, offsets = indices[np.repeat(has_ids, word_counts)], sizes_to_offsets(
            word_counts * has_ids
        )
        return [
            pc.binary_join(pa.ListArray.from_arrays(offsets, ids.take(indices)), b"")
            for ids in table.columns[2:]
        ]

    def _words(self, texts: pa.BinaryArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split texts into words, returning the words and the offset of each text's first word.

        Texts are split before each space that follows a word, unless that space ends the text.
        """
        text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8, text_offsets[-1])
        is_boundary = np.concatenate(
            [[True], (data[1:] == ord(" ")) & self.ends_word[data[:-1]], [True]]
        )
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return _binary_array(boundaries, buffer), np.searchsorted(
            boundaries, text_offsets
        )

    def _look_up(self, words: pa.BinaryArray) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return a lookup table covering ``words`` and each word's row index in it, encoding any cache misses."""
        dict_encoded = words.dictionary_encode()
        rows = (
            pc.index_in(dict_encoded.dictionary, self.known["word"])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        uncached = dict_encoded.dictionary.filter(rows < 0)
        rows[rows < 0] = len(self.known) + np.arange(len(uncached))
        chunks = chunk_by_size(pc.binary_length(uncached).to_numpy(), BYTES_PER_CALL)
        table = pa.concat_batches(
            [self.known, *(self._encode_words(uncached[chunk]) for chunk in chunks)]
        )
        if len(table) <= MAX_CACHED_WORDS and table.nbytes <= MAX_CACHED_BYTES:
            self.known = table
        return table, rows[dict_encoded.indices.to_numpy()]

    def _encode_words(self, words: pa.BinaryArray) -> pa.RecordBatch:
        """Return each ``word``, whether it round-trips in all vocabularies (``is_spelled``), and its packed ids in each."""
        round_trips, packed = True, {}
        for vocabulary, encode in zip(self.vocabularies, self.encoders):
            ids = self._ids_in_phrases(vocabulary, encode, words)
            if vocabulary.spell(ids) != words:
                ids = pa.array(encode(decode_texts(words)), pa.list_(pa.int32()))
            round_trips = pc.and_(round_trips, pc.equal(vocabulary.spell(ids), words))
            downcast = ids.values.to_numpy().astype(id_type(len(vocabulary.tokens)))
            packed[f"ids_{len(packed)}"] = _binary_array(
                ids.offsets.to_numpy() * downcast.itemsize, pa.py_buffer(downcast)
            )
        return pa.record_batch({"word": words, "is_spelled": round_trips, **packed})

    def _ids_in_phrases(
        self, vocabulary: Vocabulary, encode: Encode, words: pa.BinaryArray
    ) -> pa.ListArray:
        """Encode words concatenated into phrases, then split the token ids back into words by byte offset.

        A single byte that does not round-trip invalidates the result.
        """
        data = b"".join(words.to_numpy(zero_copy_only=False))
        offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        is_boundary = np.append(
            True, ~self.ends_word[np.frombuffer(data, np.uint8)[offsets[1:] - 1]]
        )
        is_boundary[::WORDS_PER_PHRASE] = is_boundary[-1] = True
        phrases = decode_texts(_binary_array(offsets[is_boundary], pa.py_buffer(data)))
        ids = pa.array(encode(phrases), pa.list_(pa.int32())).values
        return pa.ListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(vocabulary.lengths[ids])[:-1], offsets),
            ids,
        )


def _binary_array(offsets: np.ndarray, data: pa.Buffer) -> pa.BinaryArray:
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), data],
    )
