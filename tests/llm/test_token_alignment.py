"""Tests for token alignment against a byte-by-byte reference built on whole-text library tokenization."""

import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tallyforge.llm import jobs
from tallyforge.llm.byte_tokens import JointEncoder, Vocabulary
from tallyforge.llm.token_alignment import align_tokens
from tests.llm.corpora import (
    TEXT_SCHEMA,
    generate_text,
    generate_vocabulary,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_data_dir


def get_tokenizer_paths():
    return [
        f"{os.environ['TOKENIZER_DIR']}/{name}"
        for name in (jobs.TOKENIZER_FILE, jobs.SECOND_TOKENIZER_FILE)
    ]


@cache
def libraries():
    a_path, b_path = get_tokenizer_paths()
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    printable_bytes = [ord(char) for char in alphabet if ord(char) < 256]
    char_to_byte = dict(
        zip(alphabet, printable_bytes + sorted(set(range(256)) - set(printable_bytes)))
    )
    return (
        a_tokenizer,
        sentencepiece.SentencePieceProcessor(model_file=b_path),
        char_to_byte,
    )


def reference_alignment(text):
    """Return groups as (A ids, B ids, end byte offset) and links as (A position, B position, A id, B id)."""
    if not text:
        return [], []
    a_tokenizer, b_tokenizer, char_to_byte = libraries()
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text)
    a_bytes = [
        bytes(char_to_byte[char] for char in a_tokenizer.id_to_token(token_id))
        for token_id in a_ids
    ]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, b_tokenizer.id_to_piece(b_ids))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], []
    a_positions, b_positions = (
        [position for position, token in enumerate(tokens) for _ in token]
        for tokens in (a_bytes, b_bytes)
    )
    shared_boundaries = sorted(
        set(accumulate(map(len, a_bytes))) & set(accumulate(map(len, b_bytes)))
    )
    groups = [
        (
            a_ids[a_positions[start] : a_positions[end - 1] + 1],
            b_ids[b_positions[start] : b_positions[end - 1] + 1],
            end - 1,
        )
        for start, end in zip([0, *shared_boundaries], shared_boundaries)
    ]
    return groups, [
        (a_pos, b_pos, a_ids[a_pos], b_ids[b_pos])
        for a_pos, b_pos in sorted(set(zip(a_positions, b_positions)))
    ]


def reference_results(rows):
    """Return the expected document, link and pair count rows."""
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text in rows]
    pair_counts = Counter(link[2:] for _, _, links in aligned for link in links)
    max_count_by_b_id = Counter()
    for (_, b_id), count in pair_counts.items():
        max_count_by_b_id[b_id] = max(max_count_by_b_id[b_id], count)
    documents = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(pair_counts[link[2:]] == max_count_by_b_id[link[3]] for link in links),
            sum(pair_counts[link[2:]] for link in links),
            groups,
        )
        for doc_id, groups, links in aligned
    ]
    pairs = [
        (*pair, count, count == max_count_by_b_id[pair[1]])
        for pair, count in pair_counts.items()
    ]
    return (
        documents,
        [(doc_id, *link) for doc_id, _, links in aligned for link in links],
        pairs,
    )


def make_edge_case_rows():
    rng = random.Random(3)
    fragments = [
        *" \n\t\r\xa0 　\x85\x1c\x00.é0",
        " ",
        "  ",
        "'s",
        "the",
        "ing",
        "語",
        "😀",
        "<s>",
        "<0x41>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(200)]
    texts += [
        None,
        "",
        " ",
        "a ",
        "a  ",
        "<|endoftext|> ends",
        "a ▁ mark",
        "z" * 20_000,
    ]
    return [*enumerate(texts), (None, "no id"), (5, "twice"), (5, "twice")]


def test_per_word_encoding_matches_whole_text_encoding():
    rng = random.Random(5)
    encoder = JointEncoder([Vocabulary.load(path) for path in get_tokenizer_paths()])
    vocab_tokens = [
        libraries()[0].decode([token_id]) for token_id in range(0, 50_256, 7)
    ]
    chars = [
        chr(code_point)
        for code_point in (
            *range(0x250),
            *range(0x2000, 0x2070),
            0x3000,
            0x1C89,
            0x1F600,
            0x31350,
        )
    ]
    texts = [
        "".join(
            map(
                rng.choice,
                rng.choices([vocab_tokens, vocab_tokens, chars, " \n"], k=12),
            )
        )
        for _ in range(3_000)
    ]
    for batch in (
        texts[:1_500],
        [*texts[1_000:], *(text for _, text in make_edge_case_rows())],
    ):
        for text, *encodings in zip(batch, *encoder.encode(pa.array(batch))):
            groups = reference_alignment(text)[0]
            expected = [
                [token_id for group in groups for token_id in group[side]]
                for side in (0, 1)
            ]
            assert [
                np.frombuffer(packed.as_py(), "<u2").tolist() for packed in encodings
            ] == expected


def test_groups_links_and_counts_match_reference_for_both_plans(table):
    rows = make_edge_case_rows()
    expected_documents, expected_links, expected_pairs = reference_results(rows)
    assert (
        max(Counter(b_id for _, b_id, _, is_best in expected_pairs if is_best).values())
        > 1
    )
    docs_df = add_conflicting_columns(table(TEXT_SCHEMA, rows)).withColumns(
        {"a": F.lit(1), "pair": F.lit(2)}
    )
    alignment = align_tokens(docs_df, *get_tokenizer_paths())
    assert_same_rows(alignment.links().collect(), expected_links)
    assert_same_rows(alignment.pair_counts().collect(), expected_pairs)
    for common_limit in (len(expected_pairs), 40):
        actual = alignment.documents(common_limit).collect()
        assert_same_rows(
            [(*row[:-1], list(map(tuple, row.groups))) for row in actual],
            expected_documents,
        )


def test_text_longer_than_block_size_is_fully_aligned(table):
    rows = [
        (1, generate_text(random.Random(4), generate_vocabulary(4), 60_000)),
        (2, "short"),
    ]
    result_df = (
        align_tokens(table(TEXT_SCHEMA, rows), *get_tokenizer_paths())
        .documents()
        .drop("groups")
    )
    assert_same_rows(
        result_df.collect(), [row[:-1] for row in reference_results(rows)[0]]
    )


def test_handles_invalid_utf8_empty_input_and_unsupported_tokenizer(spark, table):
    invalid_utf8_df = spark.sql(
        "SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text"
    )
    assert align_tokens(
        invalid_utf8_df, *get_tokenizer_paths()
    ).documents().collect() == [(1, 0, 0, 0, 0, 0, 0, [])]
    assert (
        align_tokens(table(TEXT_SCHEMA, []), *get_tokenizer_paths())
        .documents()
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="neither"):
        align_tokens(invalid_utf8_df, "ranks.txt", "ranks.txt")


def test_job_outputs_sha256_of_groups(spark, tmp_path):
    documents = pd.read_parquet(f"{get_data_dir('sf0.001')}/documents.parquet")
    documents.loc[0, "text"] = None
    documents.to_parquet(tmp_path / "documents.parquet")

    def hash_groups(groups):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group[:2]) for group in groups
        )
        return hashlib.sha256(serialized.encode()).hexdigest() if groups else ""

    expected = [
        (*row[:-1], hash_groups(row[-1]))
        for row in reference_results(zip(documents.doc_id, documents.text))[0]
    ]
    result_df = jobs.aligned_tokens(spark, str(tmp_path))
    assert (
        result_df.columns
        == "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256".split()
    )
    assert_same_rows(result_df.collect(), expected)
