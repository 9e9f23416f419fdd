"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score label row key line count rank kind value path tokens epoch domain fingerprint node place metadata n_bytes"
).split()


def generate_vocabulary(
    seed: int, size: int = 2_000, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate random words of three to eight letters."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(size)]


def generate_text(rng: random.Random, words: Sequence[str], num_words: int) -> str:
    """Generate a string of random words separated by spaces."""
    return " ".join(rng.choices(words, k=num_words))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit("in the way") for name in CONFLICTING_COLUMN_NAMES}
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
