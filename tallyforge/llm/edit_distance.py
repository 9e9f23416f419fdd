"""Bounded edit distance as a column expression, using a banded bit-parallel algorithm.

This is the diagonal-band variant (Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit
Distances", 2003) of Myers' algorithm. The ``2 * max_edits + 1`` relevant cells of each DP matrix column are packed into
one integer, so each character costs a few bit operations.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.columns import evaluate_once

MAX_EDITS = 30


def banded_edit_distance(shorter: Column, longer: Column, max_edits: int) -> Column:
    """Return the character-level Levenshtein distance, or null if it exceeds ``max_edits``.

    ``shorter`` must not have more characters than ``longer``.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(
            f"The band fits one integer only for a limit from 0 to {MAX_EDITS}"
        )
    distance = evaluate_once(
        _strip_common_affixes(shorter, longer),
        lambda pair: _band_distance(pair[0], pair[1], max_edits),
    )
    bounded_distance = evaluate_once(
        distance, lambda value: F.when(value <= max_edits, value)
    )
    return F.when(F.length(longer) - F.length(shorter) <= max_edits, bounded_distance)


def _strip_common_affixes(shorter: Column, longer: Column) -> Column:
    """Return both strings as character arrays without their common prefix and suffix, which need no edits."""

    def strip_affix(texts: Column, take_affix: Callable, take_rest: Callable) -> Column:
        affix_len = _find_max_size(
            F.length(texts[0]),
            lambda size: take_affix(texts[0], size) == take_affix(texts[1], size),
        )
        return evaluate_once(
            affix_len,
            lambda size: F.transform(
                texts, lambda text: take_rest(text, F.length(text) - size)
            ),
        )

    without_prefix = evaluate_once(
        F.array(shorter, longer), lambda texts: strip_affix(texts, F.left, F.right)
    )
    stripped = evaluate_once(
        without_prefix, lambda texts: strip_affix(texts, F.right, F.left)
    )
    return F.transform(stripped, lambda text: F.array_remove(F.split(text, ""), ""))


def _find_max_size(
    upper_bound: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Binary search for the largest size up to ``upper_bound`` that satisfies ``predicate``.

    The predicate must be monotonic: if it is true for one size, it is true for all smaller sizes.
    """

    def try_bit(size: Column, bit: Column) -> Column:
        candidate = size + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            (candidate <= upper_bound) & predicate(candidate), candidate
        ).otherwise(size)

    return F.aggregate(
        F.sequence(F.length(F.bin(upper_bound)) - 1, F.lit(0), F.lit(-1)),
        F.lit(0),
        try_bit,
    )


def _band_distance(shorter: Column, longer: Column, max_edits: int) -> Column:
    """Compute the distance along the diagonal that ends in the last cell of the DP matrix.

    Bit ``b`` of column ``j`` represents row ``j - max_edits + b``.
    """
    width = 2 * max_edits + 1
    mask = F.lit((1 << width) - 1).cast("long")
    length_diff = F.size(longer) - F.size(shorter)

    def match_mask(char: Column, j: Column) -> Column:
        bits = (
            F.when(F.get(longer, j + (b - max_edits)) == char, 1 << b).otherwise(0)
            for b in range(width)
        )
        return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits).cast("long")

    def advance(state: Column, matches: Column) -> Column:
        vert_pos = state["rises"]
        vert_neg = state["falls"]
        diag_zero = (
            (matches.bitwiseAND(vert_pos) + vert_pos)
            .bitwiseXOR(vert_pos)
            .bitwiseOR(matches)
            .bitwiseOR(vert_neg)
            .bitwiseAND(mask)
        )
        horiz_pos = vert_neg.bitwiseOR(F.bitwise_not(diag_zero.bitwiseOR(vert_pos)))
        diag_shifted = F.shiftright(diag_zero, 1)
        next_vert_pos = diag_zero.bitwiseAND(vert_pos).bitwiseOR(
            F.bitwise_not(diag_shifted.bitwiseOR(horiz_pos))
        )
        distance = state["distance"] + 1 - F.getbit(diag_zero, length_diff + max_edits)
        return _column_state(
            next_vert_pos.bitwiseAND(mask), diag_shifted.bitwiseAND(horiz_pos), distance
        )

    initial = _column_state(
        F.lit(((1 << max_edits + 1) - 1) << max_edits).cast("long"),
        F.lit(0).cast("long"),
        length_diff,
    )
    return F.aggregate(
        F.transform(shorter, match_mask),
        initial,
        advance,
        lambda state: state["distance"],
    )


def _column_state(vert_pos: Column, vert_neg: Column, distance: Column) -> Column:
    return F.struct(
        vert_pos.alias("rises"), vert_neg.alias("falls"), distance.alias("distance")
    )
