"""Count subword tokens in two stages: split text into pre-tokens, then split each pre-token into subwords."""

from __future__ import annotations

import json
import re
from collections import Counter
from typing import Protocol

import regex
import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

# Pre-tokenization regex used by byte-level BPE tokenizers.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches anything except Latin, Greek, Cyrillic, punctuation, kana, and the original Han and Hangul blocks. Regex
# engines with different Unicode versions may classify these characters differently.
AMBIGUOUS_CHARACTER_PATTERN = (
    r"[^\x00-\u052f\u1e00-\u206f\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]"
)
WORD_MARK = "▁"


class PieceCounter(Protocol):
    """Token-counting interface for tokenizers whose subwords never cross pre-token boundaries."""

    def frequencies(self, text: str) -> tuple[Counter[str], int]:
        """Return the pre-token frequencies and the number of special tokens in ``text``."""

    def pieces(self, pretoken: str) -> int:
        """Return the number of subword tokens in ``pretoken``."""


def load_counter(file_name: str, content: bytes) -> PieceCounter:
    """Load a counter from a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""
    if file_name.endswith(".model"):
        return _SentencePieceCounter(content)
    if not file_name.endswith(".json"):
        raise ValueError(f"{file_name} is neither a .json nor a .model tokenizer")
    tokenizer = Tokenizer.from_buffer(content)
    added_tokens = json.loads(content)["added_tokens"]
    if any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    ):
        raise ValueError(f"{file_name} has added tokens that are not matched literally")
    splitter = tokenizer.pre_tokenizer
    is_standard_byte_level = (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    counter_cls = (
        _ByteLevelCounter
        if is_standard_byte_level and tokenizer.normalizer is None
        else _TokenizersCounter
    )
    return counter_cls(tokenizer, [token["content"] for token in added_tokens])


class _TokenizersCounter:
    def __init__(self, tokenizer: Tokenizer, special_tokens: list[str]) -> None:
        self.model = tokenizer.model
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )

    def frequencies(self, text: str) -> tuple[Counter[str], int]:
        counts = Counter()
        segments = self.special.split(text)
        for segment in filter(None, segments):
            counts.update(self.split(segment))
        return counts, len(segments) - 1

    def split(self, text: str) -> list[str]:
        text = text if self.normalizer is None else self.normalizer.normalize_str(text)
        return (
            [text]
            if self.splitter is None
            else [pretoken for pretoken, _ in self.splitter.pre_tokenize_str(text)]
        )

    def pieces(self, pretoken: str) -> int:
        return len(self.model.tokenize(pretoken))


class _ByteLevelCounter(_TokenizersCounter):
    """Byte-level fast path: splits several times faster and maps only distinct pre-tokens to the byte alphabet."""

    def __init__(self, tokenizer: Tokenizer, special_tokens: list[str]) -> None:
        super().__init__(tokenizer, special_tokens)
        self.pattern = regex.compile(BYTE_LEVEL_PATTERN)
        self.unsettled = re.compile(AMBIGUOUS_CHARACTER_PATTERN)
        self.to_bytes = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )

    def split(self, text: str) -> list[str]:
        if self.unsettled.search(text):
            return [
                text[start:end]
                for _, (start, end) in self.splitter.pre_tokenize_str(text)
            ]
        return self.pattern.findall(text, concurrent=False)

    def pieces(self, pretoken: str) -> int:
        return super().pieces(self.to_bytes.pre_tokenize_str(pretoken)[0][0])


class _SentencePieceCounter:
    """SentencePiece counter that treats each word and its leading whitespace markers as one pre-token."""

    def __init__(self, content: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.adds_mark = self.model.normalize("a").startswith(WORD_MARK)
        if any(
            WORD_MARK in piece.lstrip(WORD_MARK)
            for piece in self.model.id_to_piece(list(range(len(self.model))))
        ):
            raise ValueError("The model has pieces that span several words")
        self.word = re.compile(f"{WORD_MARK}*[^{WORD_MARK}]+|{WORD_MARK}+")

    def frequencies(self, text: str) -> tuple[Counter[str], int]:
        return Counter(self.word.findall(self.model.normalize(text))), 0

    def pieces(self, pretoken: str) -> int:
        return max(
            1, len(self.model.encode(pretoken[1:] if self.adds_mark else pretoken))
        )
