"""Randomness derived from row content, so that a retried task or a new partitioning draws the same."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyforge.functions.columns import ColumnLike

DEFAULT_SEED = 42
MANTISSA_BITS = 53


def draw(purpose: str, seed: int, *keys: ColumnLike) -> Column:
    """A 64-bit random number for each key. Draws for different purposes are independent."""
    return F.xxhash64(F.lit(f"{purpose}:{seed}"), *keys)


def uniform(purpose: str, seed: int, *keys: ColumnLike) -> Column:
    """A random number in [0, 1) for each key."""
    return F.shiftrightunsigned(draw(purpose, seed, *keys), 64 - MANTISSA_BITS) / float(
        2**MANTISSA_BITS
    )


def hash_bucket(buckets: int | Column, *keys: ColumnLike) -> Column:
    """A stable bucket from 0 to ``buckets - 1`` for each key."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def code_point_bucket(buckets: int, text: ColumnLike) -> Column:
    """The sum of a text's code points modulo ``buckets``, which any other system can reproduce; 0 if it is empty."""
    total = F.aggregate(
        F.split(text, ""),
        F.lit(0).cast("long"),
        lambda so_far, sign: so_far + F.ascii(sign),
    )
    return (total % buckets).cast("int")
