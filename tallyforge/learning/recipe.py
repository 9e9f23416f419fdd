"""Recipes that configure prediction jobs, and the fitted models trained from them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tallyforge.functions.columns import ColumnLike, as_column, recode
from tallyforge.functions.numeric import clip, is_finite
from tallyforge.learning.learners import Learner
from tallyforge.learning.predictors import Predictor, load_predictor
from tallyforge.learning.preparation import FOLD, Preparation, Step
from tallyforge.learning.tasks import Classes, Task
from tallyforge.learning.vectors import FEATURES, named_importances
from tallyforge.operators.ordering import number_rows
from tallyforge.operators.schema import (
    columns_of_type,
    conform_to_schema,
    find_text_column,
    require_columns,
)
from tallyforge.sources import files
from tallyforge.sources.csv_files import CsvLayout, read_csv_text, write_csv
from tallyforge.sources.store import VersionedDirectory
from tallyforge.sources.tables import to_struct_type


@dataclass(frozen=True)
class Recipe:
    """Configuration for a single prediction job.

    * ``source`` reads the job's denormalized input from a directory of tables.
    * ``key``, ``inputs`` and ``outcome`` are DDL schemas for the columns that identify a training row, the columns
      required for inference, and the columns required only for training. ``optional`` inputs may be missing. If the
      key is not unique, ``identity`` lists the columns that uniquely identify an example.
    * ``examples`` filters the input to usable examples and adds the ``actual`` label. The test set is a random 20%
      of them, or the most recent 20% if ``time_order`` is set.
    * ``steps`` transform the inputs into a feature vector and are fitted on the training set only.
    * The best of the ``candidates`` is selected, unless ``keep`` names one. The others score only the test set,
      unless ``all_verdicts`` is set.
    * ``interpret`` returns extra columns for scored rows. They can reference the original input columns and the
      ``carry`` columns produced by the steps.
    * ``reports`` returns custom report tables to write alongside the standard ones.
    * ``result`` lists the job's output columns as SQL expressions.
    * ``csv`` describes the job's CSV format. If ``text_aliases`` is set, text is read from the first of these
      columns present in the input file, falling back to the file's first column.
    """

    name: str
    source: Callable[[SparkSession, str], DataFrame]
    key: str
    inputs: str
    outcome: str
    examples: Callable[[DataFrame], DataFrame]
    steps: tuple[Step, ...]
    task: Task
    candidates: tuple[Learner, ...]
    result: tuple[str, ...]
    identity: tuple[str, ...] = ()
    time_order: tuple[str, ...] = ()
    keep: str | None = None
    all_verdicts: bool = False
    interpret: Callable[[Model], Mapping[str, Column]] | None = None
    carry: tuple[str, ...] = ()
    reports: Callable[[DataFrame, Model], Mapping[str, DataFrame]] | None = None
    optional: tuple[str, ...] = ()
    csv: CsvLayout = CsvLayout()
    text_aliases: tuple[str, ...] = ()

    @property
    def training_schema(self) -> str:
        """The DDL schema of the training input."""
        return ", ".join(ddl for ddl in (self.key, self.inputs, self.outcome) if ddl)

    @property
    def example_key(self) -> list[str]:
        """The columns hashed to derive deterministic random values for each example."""
        return list(self.identity) or to_struct_type(self.key).names

    def prepare(self, df: DataFrame, preparation: Preparation) -> DataFrame:
        """Add the ``features`` and ``carry`` columns, leaving the other input columns unchanged."""
        input_schema = to_struct_type(self.inputs)
        require_columns(
            df, (name for name in input_schema.names if name not in self.optional)
        )
        original_row = F.struct(
            *(f"`{name}`" for name in df.columns if name not in (FEATURES, *self.carry))
        )
        typed_df = conform_to_schema(
            df.withColumn("_given", original_row), input_schema, self.optional
        )
        prepared_df = preparation.apply(
            typed_df.select("_given", *input_schema.names, *{FOLD} & set(df.columns))
        )
        return prepared_df.select("_given.*", *self.carry, FEATURES)


@dataclass(frozen=True)
class Model:
    """A fitted ``candidate`` of a recipe, with its test set metrics in ``measures``."""

    recipe: Recipe
    preparation: Preparation
    predictor: Predictor
    candidate: str
    classes: Classes
    measures: Mapping[str, float]

    def score(self, df: DataFrame, reorder: bool = False) -> DataFrame:
        """Add prediction and interpretation columns to a DataFrame containing the recipe's inputs.

        ``reorder`` lets forest models sort rows within partitions, which speeds up scoring without changing scores.
        """
        prepared_df = self.recipe.prepare(df, self.preparation)
        if reorder:
            prepared_df = self.predictor.in_scoring_order(prepared_df)
        predictions_df = self.predictor.predict(prepared_df, "_output").drop(FEATURES)
        return self.read_output(predictions_df, F.col("_output")).drop("_output")

    def read_output(self, df: DataFrame, output: Column) -> DataFrame:
        """Convert the predictor's raw output into the recipe's result columns."""
        df = df.withColumns(
            {
                "model": F.lit(self.candidate),
                **self.recipe.task.read_output(output, self.classes),
            }
        )
        return (
            df.withColumns(dict(self.recipe.interpret(self)))
            if self.recipe.interpret
            else df
        )

    def score_csv(
        self,
        spark: SparkSession,
        path: str,
        output_dir: str,
        layout: CsvLayout | None = None,
    ) -> None:
        """Score a CSV file or directory and write the rows with their result columns to a new CSV directory."""
        df = read_csv_text(spark, path, layout or self.recipe.csv)
        if self.recipe.text_aliases:
            text_column = find_text_column(df, self.recipe.text_aliases)
            df = df.withColumn(
                to_struct_type(self.recipe.inputs).names[0], F.col(f"`{text_column}`")
            )
        write_csv(select_csv_columns(self.score(df)), output_dir)

    def estimate_range(
        self, least_margin: float, rmse_share: float, center: ColumnLike = "predicted"
    ) -> dict[str, Column]:
        """Return ``low`` and ``high`` bounds for a regression prediction, with a margin that grows with test RMSE."""
        margin = max(least_margin, rmse_share * (self.measures.get("rmse") or 0.0))
        task = self.recipe.task
        predicted = as_column(center)
        return {
            "low": clip(predicted - margin, task.low, task.high),
            "high": clip(predicted + margin, task.low, task.high),
        }

    def importance_table(self, spark: SparkSession) -> DataFrame:
        """Return ranked feature importances with their vector index (``entry``); empty if the learner has none."""
        importances_df = named_importances(
            spark, self.preparation.states[-1], self.predictor.importances()
        )
        ranked_df = number_rows(
            importances_df, [F.desc("importance"), "feature"], name="rank"
        )
        return ranked_df.select(
            F.col("rank").cast("int"), "feature", "importance", "entry"
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its fitted preprocessing steps to a new directory."""
        self.preparation.save(spark, f"{folder}/preparation")
        self.predictor.save(spark, f"{folder}/predictor")
        metadata = {
            "candidate": self.candidate,
            "classes": asdict(self.classes),
            "measures": dict(self.measures),
        }
        files.write_json(
            spark, f"{folder}/model.json", {"recipe": self.recipe.name, **metadata}
        )

    @classmethod
    def read(cls, spark: SparkSession, recipe: Recipe, folder: str) -> Model:
        """Load a model saved by ``write``."""
        metadata = files.read_json(spark, f"{folder}/model.json")
        if metadata["recipe"] != recipe.name:
            raise ValueError(
                f"{folder} holds a {metadata['recipe']} model, not a {recipe.name} model"
            )
        preparation = Preparation.load(spark, f"{folder}/preparation", recipe.steps)
        predictor = load_predictor(spark, f"{folder}/predictor")
        return cls(
            recipe,
            preparation,
            predictor,
            metadata["candidate"],
            Classes(**metadata["classes"]),
            metadata["measures"],
        )

    @classmethod
    def load(cls, spark: SparkSession, recipe: Recipe, output_dir: str) -> Model:
        """Load the latest model published to ``output_dir``, or raise ``FileNotFoundError`` if there is none."""
        return cls.read(
            spark,
            recipe,
            f"{VersionedDirectory(spark, output_dir).latest(f'{recipe.name} model')}/model",
        )


def select_csv_columns(df: DataFrame) -> DataFrame:
    """Select the columns with atomic types, since CSV cannot store complex types."""
    return df.select(*(f"`{name}`" for name in columns_of_type(df, AtomicType)))


def classification_examples(
    column: str, label_map: Mapping[object, object]
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``Recipe.examples`` function that maps ``column`` to class labels and drops unmapped rows."""
    return lambda df: df.filter(F.col(column).isin(*label_map)).withColumn(
        "actual", recode(column, label_map)
    )


def flagged(column: str) -> Callable[[DataFrame], DataFrame]:
    """Build a ``Recipe.examples`` function for a binary label, keeping rows where ``column`` is 0 or 1."""
    return classification_examples(column, {0: 0, 1: 1})


def regression_examples(column: str) -> Callable[[DataFrame], DataFrame]:
    """Build a ``Recipe.examples`` function for a numeric target, keeping rows where ``column`` is finite."""
    return lambda df: df.filter(is_finite(column)).withColumn("actual", F.col(column))
