"""Dictionary encoding for high-cardinality columns. The dictionary is a DataFrame, so it need not fit in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.functions.columns import constant_array
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import number_rows

# Dictionaries with up to this many entries are inlined in the query plan, so encoding avoids a shuffle.
MAX_INLINE_ENTRIES = 512


def build_dictionary(
    entries: DataFrame, value_col: str, first_code: int = 0
) -> DataFrame:
    """Assign a sequential ``code`` to already-distinct values in code-point order, dropping nulls."""
    numbered = number_rows(
        entries.filter(F.col(value_col).isNotNull()), [value_col], name="code"
    )
    return numbered.withColumn("code", F.col("code") - 1 + first_code)


def unseen_code(policy: str, n_entries: int) -> int:
    """Return the code that ``policy`` assigns to values missing from a zero-based dictionary."""
    codes = {
        "zero": 0,
        "middle": n_entries // 2,
        "lower_middle": max(n_entries - 1, 0) // 2,
        "minus_one": -1,
    }
    if policy not in codes:
        raise ValueError(
            f"Unknown policy {policy!r} for unseen values; choose from {sorted(codes)}"
        )
    return codes[policy]


def encode_slots(
    df: DataFrame,
    key: str,
    slot_cols: Sequence[str],
    dictionary: DataFrame,
    value_col: str,
    max_inline_entries: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Return the key and a ``codes`` array with one code per slot column, using 0 for values not in the dictionary.

    The dictionary is one-based and shared by all slots.
    """
    entries = (
        dictionary.select("code", value_col).limit(max_inline_entries + 1).collect()
    )
    if len(entries) <= max_inline_entries:
        categories = constant_array([entry[value_col] for entry in sorted(entries)])
        codes = F.transform(
            F.array(*slot_cols),
            lambda value: _null_to_zero(F.array_position(categories, value)),
        )
        return df.select(key, codes.alias("codes"))
    exploded_df = df.select(
        key, F.posexplode(F.array(*slot_cols)).alias("slot", value_col)
    )
    encoded_df = lookup_join(
        exploded_df, dictionary.select(value_col, "code"), [value_col], spread_by=[key]
    )
    sorted_slots = F.sort_array(
        F.collect_list(F.struct("slot", _null_to_zero(F.col("code")).alias("code")))
    )
    return encoded_df.groupBy(key).agg(sorted_slots["code"].alias("codes"))


def _null_to_zero(code: Column) -> Column:
    return F.coalesce(code, F.lit(0))
