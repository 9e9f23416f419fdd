"""Feature preprocessing as a pipeline of steps that are fitted on training data and then applied to any data.

Fitted state is stored separately from step logic: plain values as JSON and DataFrames as Parquet. Nothing is
pickled. Steps whose state holds only plain values compile to column expressions, so they also support streaming.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tallyforge.functions.bands import count_edges_below
from tallyforge.functions.numeric import finite
from tallyforge.operators.cleaning import map_columns
from tallyforge.operators.joins import lookup_join
from tallyforge.operators.ordering import first_rows
from tallyforge.operators.quantiles import (
    column_medians,
    column_quantiles,
    count_values,
    unpivot_columns,
)
from tallyforge.operators.schema import columns_of_type
from tallyforge.operators.statistics import value_counts
from tallyforge.operators.target_encoding import SMOOTHING, TargetStatistics
from tallyforge.sources import files
from tallyforge.sources.store import write_tables
from tallyforge.workspace import materialize

State = dict[str, Any]
# Training rows carry this column so that steps can avoid leaking a row's own label into its features.
FOLD = "_fold"


class Step(ABC):
    """A preprocessing step. If ``reads_folds`` is set, it transforms rows differently in training and scoring."""

    reads_folds: ClassVar[bool] = False

    def fit(self, df: DataFrame) -> State:
        """Compute the state that ``apply`` needs from the training data."""
        return {}

    @abstractmethod
    def apply(self, df: DataFrame, state: State) -> DataFrame:
        """Add or replace columns, preserving every row."""


@dataclass(frozen=True)
class Preparation:
    """A pipeline of preprocessing steps and their fitted states."""

    steps: tuple[Step, ...]
    states: tuple[State, ...]

    @classmethod
    def fit(cls, steps: Sequence[Step], df: DataFrame) -> Preparation:
        """Fit each step on the output of the preceding steps."""
        states = []
        for step in steps:
            states.append(step.fit(df))
            if len(states) < len(steps):
                df = step.apply(df, states[-1])
        return cls(tuple(steps), tuple(states))

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply all steps in order."""
        for step, state in zip(self.steps, self.states):
            df = step.apply(df, state)
        return df

    def undo_scaling(self, df: DataFrame) -> DataFrame:
        """Invert every ``Scale`` step, restoring its columns to their original units."""
        for step, state in reversed(list(zip(self.steps, self.states))):
            if isinstance(step, Scale):
                df = step.undo(df, state)
        return df

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the fitted states to a new folder."""
        manifest, tables = [], {}
        for i, (step, state) in enumerate(zip(self.steps, self.states)):
            table_paths = {
                name: f"{i}_{name}"
                for name, value in state.items()
                if isinstance(value, DataFrame)
            }
            values = {
                name: value for name, value in state.items() if name not in table_paths
            }
            tables.update({path: state[name] for name, path in table_paths.items()})
            manifest.append(
                {"step": type(step).__name__, "values": values, "tables": table_paths}
            )
        write_tables(folder, tables)
        files.write_json(spark, f"{folder}/steps.json", manifest)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, steps: Sequence[Step]
    ) -> Preparation:
        """Load the fitted states saved for the same sequence of steps."""
        manifest = files.read_json(spark, f"{folder}/steps.json")
        if [entry["step"] for entry in manifest] != [
            type(step).__name__ for step in steps
        ]:
            raise ValueError(
                f"The preparation in {folder} was fitted with other steps; train again"
            )
        states = (
            entry["values"]
            | {
                name: spark.read.parquet(f"{folder}/{path}")
                for name, path in entry["tables"].items()
            }
            for entry in manifest
        )
        return cls(tuple(steps), tuple(states))


@dataclass(frozen=True)
class Derive(Step):
    """Add or replace columns using expressions that need no fitting."""

    formulas: Callable[[], Mapping[str, Column]]

    def apply(self, df: DataFrame, state: State) -> DataFrame:
        return df.withColumns(dict(self.formulas()))


@dataclass(frozen=True)
class Convert(Step):
    """Apply the same function to several columns."""

    columns: tuple[str, ...]
    function: Callable[[str], Column]

    def apply(self, df: DataFrame, state: State) -> DataFrame:
        return map_columns(df, self.columns, self.function)


def _number(col_name: str) -> Column:
    return finite(F.col(col_name).cast("double"))


def _aggregate_columns(
    df: DataFrame, columns: Sequence[str], agg_func: Callable[[Column], Column]
) -> dict[str, Any]:
    return (
        df.agg(*(agg_func(_number(name)).alias(name) for name in columns))
        .first()
        .asDict()
    )


def _most_frequent_values(counts_df: DataFrame) -> dict[str, Any]:
    modes_df = first_rows(counts_df, ["column_name"], [F.desc("frequency"), "value"])
    return dict(modes_df.select("column_name", "value").collect())


def compute_fill_values(
    df: DataFrame, columns: Sequence[str], statistic: str
) -> dict[str, float | None]:
    """Compute the exact ``mean``, ``median`` or ``mode`` (smallest on ties) of each numeric column's finite values.

    Columns with no finite values map to ``None``.
    """
    if statistic == "mean":
        return _aggregate_columns(df, columns, F.avg)
    if statistic == "median":
        return column_medians(df, columns)
    if statistic == "mode":
        modes = _most_frequent_values(
            count_values(unpivot_columns(df, columns), "value", ["column_name"])
        )
        return {name: modes.get(name) for name in columns}
    raise ValueError(f"Unknown statistic {statistic!r}")


@dataclass(frozen=True)
class Impute(Step):
    """Cast columns to double and impute null, NaN and infinite values with the fitted ``statistic``.

    ``fallback`` is used for columns with no finite training values.
    """

    columns: tuple[str, ...]
    statistic: str = "median"
    fallback: float | None = 0.0

    def fit(self, df: DataFrame) -> State:
        fill_values = compute_fill_values(df, self.columns, self.statistic)
        return {
            name: self.fallback if value is None else value
            for name, value in fill_values.items()
        }

    def apply(self, df: DataFrame, state: State) -> DataFrame:
        return map_columns(
            df, self.columns, lambda name: F.coalesce(_number(name), F.lit(state[name]))
        )


@dataclass(frozen=True)
class ImputeText(Step):
    """Impute null strings with the column's most frequent value, choosing the smallest on ties."""

    columns: tuple[str, ...]

    def fit(self, df: DataFrame) -> State:
        return _most_frequent_values(value_counts(df, self.columns))

    def apply(self, df: DataFrame, state: State) -> DataFrame:
        return map_columns(
            df, self.columns, lambda name: F.coalesce(name, F.lit(state.get(name)))
        )


@dataclass(frozen=True)
class RepairOutliers(Step):
    """Replace out-of-range values with the column's ``statistic`` (median by default), computed before replacement."""

    columns: tuple[str, ...]
    low: float
    high: float
    statistic: str = "median"

    def fit(self, df: DataFrame) -> State:
        return compute_fill_values(df, self.columns, self.statistic)

    def apply(self, df: DataFrame, state: State) -> DataFrame:
        def replace_outliers(col_name: str) -> Column:
            return F.when(
                ~F.col(col_name).between(self.low, self.high), state[col_name]
            ).otherwise(F.col(col_name))

        return map_columns(df, self.columns, replace_outliers)


@dataclass(frozen=True)
class Scale(Step):
    """Rescale columns; a constant column becomes 0, except with ``max``.

    ``standard`` uses the mean and population standard deviation, ``minmax`` the range, and ``max`` the maximum.
    ``offset`` only subtracts the minimum.
    """

    columns: tuple[str, ...]
    method: str = "standard"

    def fit(self, df: DataFrame) -> State:
        def compute_offset_and_scale(col: Column) -> Column:
            min_value, max_value = F.min(col), F.max(col)
            offset, scale = {
                "standard": (
                    F.when(min_value == max_value, min_value).otherwise(F.avg(col)),
                    F.stddev_pop(col),
                ),
                "minmax": (min_value, max_value - min_value),
                "max": (F.lit(0.0), max_value),
                "offset": (min_value, F.lit(1.0)),
            }[self.method]
            return F.array(offset, F.when(scale != 0, scale).otherwise(1.0))

        return _aggregate_columns(df, self.columns, compute_offset_and_scale)

    def apply(self, df: DataFrame, state: State) -> DataFrame:
        return map_columns(
            df,
            self.columns,
            lambda name: (F.col(name) - state[name][0]) / state[name][1],
        )

    def undo(self, df: DataFrame, state: State) -> DataFrame:
        """Restore scaled columns to their original units."""
        return map_columns(
            df, self.columns, lambda name: F.col(name) * state[name][1] + state[name][0]
        )


@dataclass(frozen=True)
class QuantileBin(Step):
    """Add a column's 0-based bin index, using ``bins`` equal-frequency bins fitted on the training data."""

    column: str
    name: str
    bins: int

    def fit(self, df: DataFrame) -> State:
        probabilities = [i / self.bins for i in range(1, self.bins)]
        edges = column_quantiles(df, [self.column], probabilities)[self.column]
        return {"edges": [edge for edge in edges if edge is not None]}

    def apply(self, df: DataFrame, state: State) -> DataFrame:
        return df.withColumn(self.name, count_edges_below(self.column, state["edges"]))


@dataclass(frozen=True)
class GroupStatistics(Step):
    """Join per-key aggregates of the training data; keys not seen in training get null."""

    by: tuple[str, ...]
    aggregates: Callable[[], Mapping[str, Column]]

    def fit(self, df: DataFrame) -> State:
        agg_exprs = (expr.alias(name) for name, expr in self.aggregates().items())
        return {"groups": materialize(df.groupBy(*self.by).agg(*agg_exprs))}

    def apply(self, df: DataFrame, state: State) -> DataFrame:
        return lookup_join(
            df, state["groups"], self.by, spread_by=columns_of_type(df, AtomicType)
        )


@dataclass(frozen=True)
class TargetMeans(Step):
    """Target-encode categories with the smoothed mean of ``actual``, computed out-of-fold for training rows."""

    reads_folds: ClassVar[bool] = True
    columns: tuple[str, ...]
    smoothing: float = SMOOTHING

    def fit(self, df: DataFrame) -> State:
        return vars(TargetStatistics.fit(df, self.columns, "actual", FOLD))

    def apply(self, df: DataFrame, state: State) -> DataFrame:
        column_mapping = {name: name for name in self.columns}
        fold_col = FOLD if FOLD in df.columns else None
        return TargetStatistics(**state).encode(
            df, column_mapping, fold_col, self.smoothing
        )
