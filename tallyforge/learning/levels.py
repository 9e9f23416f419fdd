"""Ordinal encoding of categorical columns of any cardinality, using the levels seen in training.

A level's code is its 0-based index in code-point order. Low-cardinality columns are inlined in the query plan. The
others are joined to a lookup table of ``column_name``, ``value`` and ``code``, which gives the same codes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tallyforge.functions.columns import constant_array
from tallyforge.functions.text import fold
from tallyforge.learning.preparation import State
from tallyforge.operators.dictionary import MAX_INLINE_ENTRIES
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import number_rows, top_rows
from tallyforge.operators.schema import columns_of_type
from tallyforge.operators.statistics import value_counts
from tallyforge.sources.tables import create_small_dataframe
from tallyforge.workspace import materialize


@dataclass(frozen=True)
class CategoryLevels:
    """Each column's cardinality, inline levels for low-cardinality columns, and a lookup table for the rest."""

    sizes: Mapping[str, int]
    inline: Mapping[str, list[str]]
    table: DataFrame | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], shared: bool = False
    ) -> CategoryLevels:
        """Learn each column's distinct non-null values as strings. With ``shared``, all columns use their union."""
        if not columns:
            return cls({}, {})
        levels_df = value_counts(df, columns).select("column_name", "value")
        if shared:
            levels_df = (
                levels_df.select("value")
                .distinct()
                .withColumn("column_name", F.explode(constant_array(columns)))
            )
        head_rows = top_rows(
            levels_df, ["column_name"], ["value"], MAX_INLINE_ENTRIES + 1
        ).collect()
        col_levels = {
            name: sorted(
                row["value"] for row in head_rows if row["column_name"] == name
            )
            for name in columns
        }
        inline = {
            name: levels
            for name, levels in col_levels.items()
            if len(levels) <= MAX_INLINE_ENTRIES
        }
        cardinalities = {name: len(levels) for name, levels in inline.items()}
        if len(inline) == len(col_levels):
            return cls(cardinalities, inline)
        high_cardinality_df = levels_df.filter(
            F.col("column_name").isin(*col_levels.keys() - inline.keys())
        )
        numbered_df = number_rows(
            high_cardinality_df, ["value"], ["column_name"], name="code"
        )
        lookup_df = materialize(numbered_df.withColumn("code", F.col("code") - 1))
        return cls(
            cardinalities | dict(lookup_df.groupBy("column_name").count().collect()),
            inline,
            lookup_df,
        )

    @classmethod
    def of(cls, state: State) -> CategoryLevels:
        """Restore the levels from a step's state."""
        return cls(state["sizes"], state["inline"], state["table"])

    def as_state(self) -> State:
        """Return the levels as entries for a step's state."""
        return {"sizes": self.sizes, "inline": self.inline, "table": self.table}

    def respell(self, df: DataFrame, col_name: str, ignored: str) -> DataFrame:
        """Normalize a column to its known levels, ignoring case and padding. Unmatched values get the first level.

        The null placeholder ``ignored`` is never selected.
        """
        if col_name in self.inline:
            levels_df = create_small_dataframe(
                df.sparkSession, zip(self.inline[col_name]), "value string"
            )
        else:
            levels_df = self._entries(col_name)
        levels_df = levels_df.filter(F.col("value") != ignored)
        canonical_df = levels_df.groupBy(fold("value").alias("_level")).agg(
            F.min("value").alias("_spelling")
        )
        default_level = F.lit(levels_df.agg(F.min("value")).first()[0])
        joined_df = _join_level_lookup(
            df.withColumn("_level", fold(col_name)), canonical_df
        )
        return joined_df.withColumn(
            col_name, F.coalesce("_spelling", default_level)
        ).drop("_spelling")

    def code_of(self, col_name: str, value: str | None, unseen_code: int) -> int:
        """Return the code for a value, or ``unseen_code`` if it is not a known level."""
        if col_name in self.inline or value is None:
            return (
                self.inline[col_name].index(value)
                if value in self.inline.get(col_name, ())
                else unseen_code
            )
        row = self._entries(col_name).filter(F.col("value") == value).first()
        return row["code"] if row else unseen_code

    def with_codes(
        self, df: DataFrame, encodings: Mapping[str, tuple[str, int]]
    ) -> DataFrame:
        """Add or replace encoded columns as doubles. ``encodings`` maps each to its source column and unseen code."""
        encoded_cols, temp_cols = {}, []
        for output_col, (input_col, unseen_code) in encodings.items():
            value = F.col(input_col).cast("string")
            if input_col in self.inline:
                code = (
                    F.nullif(
                        F.array_position(constant_array(self.inline[input_col]), value),
                        F.lit(0),
                    )
                    - 1
                )
            else:
                temp_cols.append(f"_code_{len(temp_cols)}")
                code = F.col(temp_cols[-1])
                df = _join_level_lookup(
                    df.withColumn("_level", value),
                    self._entries(input_col).toDF("_level", temp_cols[-1]),
                )
            encoded_cols[output_col] = F.coalesce(code, F.lit(unseen_code)).cast(
                "double"
            )
        return df.withColumns(encoded_cols).drop(*temp_cols) if encoded_cols else df

    def _entries(self, col_name: str) -> DataFrame:
        return self.table.filter(F.col("column_name") == col_name).select(
            "value", "code"
        )


def _join_level_lookup(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    if df.isStreaming:
        return df.join(lookup_df, "_level", "left").drop("_level")
    return lookup_join(
        df, lookup_df, ["_level"], spread_by=columns_of_type(df, AtomicType)
    ).drop("_level")
