"""Tests that token counts match those of the tokenizer libraries."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyforge.llm.pretokens import load_counter
from tallyforge.llm.token_counts import count_tokens
from tests.llm.corpora import (
    TEXT_SCHEMA,
    generate_text,
    generate_vocabulary,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
EDGE_CASE_STRINGS = [
    *(
        "it's",
        "WE'LL",
        "'",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u200b",
        "▁",
    ),
    *(
        "<|endoftext|>",
        "<s>",
        "é",
        "e\u0301",
        "ß",
        "İ",
        "漢字",
        "😀",
        "٣",
        "²",
        "2024",
        "...",
        "word",
        " the",
    ),
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_token_counter(name):
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        )
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pretoken_piece_counts_sum_to_library_count(name):
    counter = load_counter(name, Path(get_tokenizer_path(name)).read_bytes())
    reference_counter = make_reference_token_counter(name)
    arbitrary_text = st.text(
        st.characters(codec="utf-8") | st.characters(max_codepoint=0x52F), max_size=3
    )

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | arbitrary_text, max_size=12).map(
            "".join
        )
    )
    def assert_count_matches(text):
        frequencies, num_special_tokens = counter.frequencies(text)
        assert num_special_tokens + sum(
            counter.pieces(pretoken) * count for pretoken, count in frequencies.items()
        ) == reference_counter(text)

    assert_count_matches()


@pytest.mark.parametrize(
    "name, common_limit",
    [
        (TOKENIZER_FILES[0], 0),
        (TOKENIZER_FILES[0], 300),
        (TOKENIZER_FILES[0], 10**5),
        (TOKENIZER_FILES[2], 300),
    ],
)
def test_counts_match_library_regardless_of_common_pretoken_limit(
    table, name, common_limit
):
    rng = random.Random(0)
    words = generate_vocabulary(0) + EDGE_CASE_STRINGS
    rows = [
        (doc_id, generate_text(rng, words, rng.randrange(200))) for doc_id in range(80)
    ]
    rows += [
        (80, None),
        (81, ""),
        (82, "twice"),
        (82, "twice"),
        (None, "no id"),
        (83, generate_text(rng, words, 60_000)),
    ]
    reference_counter = make_reference_token_counter(name)
    assert_same_rows(
        count_tokens(
            add_conflicting_columns(table(TEXT_SCHEMA, rows)),
            get_tokenizer_path(name),
            common_limit,
            40,
        ).collect(),
        [
            (doc_id, len((text or "").encode()), reference_counter(text or ""))
            for doc_id, text in rows
        ],
    )


def test_empty_input_returns_no_counts(table):
    assert (
        count_tokens(
            table(TEXT_SCHEMA, []), get_tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )
