"""Run a recipe: split the data, prepare features, fit and evaluate the candidates, and publish the selected model.

To avoid leakage, the test set is used only for evaluation. All fitted statistics, vocabularies and synthetic rows
come from the training set.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyforge.functions.hashing import DEFAULT_SEED, draw
from tallyforge.learning.balancing import (
    build_classification_set,
    oversampled_class_counts,
    build_regression_set,
)
from tallyforge.learning.learners import TrainingSet
from tallyforge.learning.predictors import Predictor
from tallyforge.learning.preparation import FOLD, Preparation
from tallyforge.learning.recipe import Model, Recipe, select_csv_columns
from tallyforge.learning.tasks import Classes, Classification, OrdinalRegression
from tallyforge.learning.vectors import FEATURES
from tallyforge.operators.sampling import split, split_by_time
from tallyforge.operators.schema import conform_to_schema
from tallyforge.operators.target_encoding import FOLDS
from tallyforge.parallel import run_concurrently
from tallyforge.sources.csv_files import CsvLayout, read_csv_text, write_csv
from tallyforge.sources.store import VersionedDirectory, write_tables
from tallyforge.sources.tables import to_struct_type, create_small_dataframe, spread
from tallyforge.workspace import materialize, resolve_output_dir


@dataclass(frozen=True)
class ModelComparison:
    """A recipe's fitted candidate models and their evaluation reports.

    ``outputs`` holds the examples scored by all candidates, with each candidate's raw output. ``unscored`` holds the
    remaining examples, if any, with their features.
    """

    recipe: Recipe
    models: Mapping[str, Model]
    outputs: DataFrame
    unscored: DataFrame | None
    reports: Mapping[str, DataFrame]

    @property
    def winner(self) -> Model:
        """The selected model: the one named by ``recipe.keep``, or else the best. Ties go to the first candidate."""
        if self.recipe.keep:
            return self.models[self.recipe.keep]
        selection_score = self.recipe.task.merit
        return max(
            self.models.values(),
            key=lambda model: (
                selection_score(model.measures) if model.measures else 0.0
            ),
        )

    def scored(self) -> DataFrame:
        """Score all examples with the selected model. ``verdicts`` holds each candidate's prediction, if available."""
        selected = self.winner
        task = self.recipe.task
        outputs = F.col("outputs")
        preds = (
            task.read_output(outputs[name], selected.classes)["predicted"].alias(name)
            for name in self.models
        )
        comparison_df = self._all_outputs.withColumn("verdicts", F.struct(*preds))
        return selected.read_output(comparison_df, outputs[selected.candidate]).drop(
            "outputs"
        )

    @cached_property
    def _all_outputs(self) -> DataFrame:
        if self.unscored is None:
            return self.outputs
        remaining_df = _with_outputs(
            self.unscored, {self.winner.candidate: self.winner.predictor}
        )
        return self.outputs.unionByName(remaining_df, allowMissingColumns=True)


def split_train_test(recipe: Recipe, df: DataFrame) -> DataFrame:
    """Build the recipe's examples from deduplicated input, adding the ``actual`` label and ``is_test`` flag."""
    columns = to_struct_type(recipe.training_schema).names
    examples_df = recipe.examples(
        conform_to_schema(df, recipe.training_schema, recipe.optional).select(*columns)
    )
    if recipe.time_order:
        return split_by_time(examples_df, recipe.time_order)
    if isinstance(recipe.task, Classification) and recipe.task.stratify:
        # Every split materializes its rows, but only this one ends in a window that later scans would recompute.
        return materialize(split(examples_df, recipe.example_key, ["actual"]))
    return split(examples_df, recipe.example_key)


def compare_candidates(
    recipe: Recipe, examples_df: DataFrame, defer_scoring: bool = False
) -> ModelComparison:
    """Fit each candidate on the training set and evaluate it on the test set, as marked by ``is_test``.

    With a single candidate, training rows are scored in the same pass, or on demand if ``defer_scoring`` is set.
    """
    spark = examples_df.sparkSession
    fold = F.pmod(draw("fold", DEFAULT_SEED, *recipe.example_key), FOLDS)
    train_df = examples_df.filter(~F.col("is_test")).withColumn(FOLD, fold)
    if train_df.isEmpty():
        raise ValueError(
            f"There are no labelled rows to train the {recipe.name} model on"
        )
    preparation = Preparation.fit(recipe.steps, train_df)
    prepared_df = materialize(recipe.prepare(spread(examples_df), preparation))
    if any(step.reads_folds for step in recipe.steps):
        prepared_train_df = materialize(recipe.prepare(spread(train_df), preparation))
    else:
        prepared_train_df = prepared_df.filter(~F.col("is_test"))
    training_set, classes, reports = _build_training_set(
        recipe, prepared_train_df, preparation
    )
    if isinstance(recipe.task, OrdinalRegression):
        prepared_df = prepared_df.withColumn("actual", classes.place_of("actual"))

    names = [candidate.name for candidate in recipe.candidates]
    predictors = run_concurrently(
        spark, (partial(candidate.fit, training_set) for candidate in recipe.candidates)
    )
    score_all = recipe.all_verdicts or (len(names) == 1 and not defer_scoring)
    outputs_df = _with_outputs(
        prepared_df if score_all else prepared_df.filter("is_test"),
        dict(zip(names, predictors)),
    )

    reports |= recipe.task.judge(_test_predictions(recipe, outputs_df, classes))
    leaderboard = reports["leaderboard"].collect()
    reports["leaderboard"] = create_small_dataframe(
        spark, leaderboard, reports["leaderboard"].schema
    )
    test_metrics = {
        row["model"]: {name: row[name] for name in row.asDict() if name != "model"}
        for row in leaderboard
    }
    models = {
        name: Model(
            recipe, preparation, predictor, name, classes, test_metrics.get(name, {})
        )
        for name, predictor in zip(names, predictors)
    }
    return ModelComparison(
        recipe,
        models,
        outputs_df,
        None if score_all else prepared_df.filter("NOT is_test"),
        reports,
    )


def publish(comparison: ModelComparison, output_dir: str) -> None:
    """Publish the selected model and its reports as a new version under ``output_dir``."""
    spark = comparison.outputs.sparkSession
    recipe = comparison.recipe
    model = comparison.winner
    scored_df = comparison.scored()

    def build_curves() -> Mapping[str, DataFrame]:
        return recipe.task.curves(
            _test_predictions(recipe, comparison.outputs, model.classes), model.classes
        )

    def build_custom_reports() -> Mapping[str, DataFrame]:
        return recipe.reports(scored_df, model) if recipe.reports else {}

    with VersionedDirectory(spark, output_dir).publish() as version_dir:
        report_dir = f"{version_dir}/reports"
        write_tasks = [
            lambda: model.write(spark, f"{version_dir}/model"),
            lambda: write_tables(
                report_dir,
                {
                    **comparison.reports,
                    "feature_importances": model.importance_table(spark),
                },
            ),
            lambda: write_tables(report_dir, build_curves()),
            lambda: write_tables(report_dir, build_custom_reports()),
            lambda: write_csv(
                select_csv_columns(scored_df.filter("is_test")),
                f"{report_dir}/test_predictions",
            ),
        ]
        run_concurrently(spark, write_tasks)


def train(
    recipe: Recipe, df: DataFrame, output_dir: str | None = None
) -> ModelComparison:
    """Train on deduplicated input with the recipe's columns and publish the selected model to ``output_dir``."""
    comparison = compare_candidates(recipe, split_train_test(recipe, df))
    publish(comparison, resolve_output_dir(df.sparkSession, recipe.name, output_dir))
    return comparison


def train_from_csv(
    recipe: Recipe,
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    layout: CsvLayout | None = None,
) -> ModelComparison:
    """Train on a CSV file or directory after deduplicating its rows. Fails if a required column is missing.

    ``layout`` overrides the recipe's CSV layout, e.g. to rename columns or supply names for a headerless file.
    """
    return train(
        recipe, read_csv_text(spark, path, layout or recipe.csv).distinct(), output_dir
    )


def run_recipe(
    recipe: Recipe, spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the recipe's tables in ``data_dir``, and return its result columns for every example."""
    return (
        train(recipe, recipe.source(spark, data_dir), output_dir)
        .scored()
        .selectExpr(*recipe.result)
    )


def ensure_trained(
    recipe: Recipe, spark: SparkSession, data_dir: str, output_dir: str
) -> str:
    """Train on the recipe's tables unless ``output_dir`` already contains a model, and return ``output_dir``."""
    if not VersionedDirectory(spark, output_dir).published():
        train(recipe, recipe.source(spark, data_dir), output_dir)
    return output_dir


def _with_outputs(
    prepared_df: DataFrame, predictors: Mapping[str, Predictor]
) -> DataFrame:
    """Replace the features column with an ``outputs`` struct holding each predictor's raw output."""
    df = prepared_df
    for name, predictor in predictors.items():
        df = predictor.predict(predictor.in_scoring_order(df), f"_by_{name}")
    outputs_struct = F.struct(
        *(F.col(f"_by_{name}").alias(name) for name in predictors)
    )
    return materialize(
        df.select(*prepared_df.columns, outputs_struct.alias("outputs")).drop(FEATURES)
    )


def _test_predictions(
    recipe: Recipe, outputs_df: DataFrame, classes: Classes
) -> DataFrame:
    """Return predictions in long format, with one row per test example and ``model``."""
    test_df = (
        outputs_df.filter("is_test")
        .select("actual", "outputs.*")
        .unpivot("actual", None, "model", "output")
    )
    return test_df.withColumns(recipe.task.read_output(F.col("output"), classes))


def _build_training_set(
    recipe: Recipe, df: DataFrame, preparation: Preparation
) -> tuple[TrainingSet, Classes, dict[str, DataFrame]]:
    task = recipe.task
    cardinalities = dict(preparation.states[-1].get("unordered", ()))
    row_id = draw("row", DEFAULT_SEED, *recipe.example_key).alias("id")
    if not isinstance(task, Classification):
        labelled_df = df.select(
            row_id, F.col("actual").cast("double").alias("label"), FEATURES
        )
        return build_regression_set(labelled_df, cardinalities), Classes(), {}

    counts = dict(df.groupBy("actual").count().collect())
    if len(counts) < 2:
        raise ValueError(
            f"The {recipe.name} model needs training rows of 2 or more classes"
        )
    classes = Classes(
        [0, 1] if task.binary else sorted(counts), dict(df.dtypes)["actual"]
    )
    sizes = {label: counts.get(value, 0) for label, value in enumerate(classes.values)}
    labelled_df = df.select(
        row_id, classes.place_of("actual").cast("double").alias("label"), FEATURES
    )
    if isinstance(task, OrdinalRegression):
        return build_regression_set(labelled_df, cardinalities), classes, {}
    training_set = build_classification_set(
        labelled_df, sizes, task.oversampling, task.balance, cardinalities
    )

    count_rows = zip(
        classes.values,
        sizes.values(),
        oversampled_class_counts(sizes, task.oversampling).values(),
    )
    schema = f"label {classes.type}, before_oversampling long, after_oversampling long"
    return (
        training_set,
        classes,
        {"class_counts": create_small_dataframe(df.sparkSession, count_rows, schema)},
    )
